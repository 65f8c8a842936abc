"""Extract the leaf text blocks of an HTML page, with features derived from their text and ancestors."""

from __future__ import annotations

import re
from bisect import bisect, bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser
from itertools import accumulate

from nameloom.functions.python import register_pickle_by_value

register_pickle_by_value(__name__)

# Block-level elements start a new text block; all other elements are treated as inline.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table "
    "tbody td tfoot th thead tr ul".split()
)
# Void elements, and elements whose content is never rendered as body text.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
# Maps a start tag to the open elements it implicitly closes, in addition to <p>.
_IMPLICITLY_CLOSED_BY = {
    **dict.fromkeys(["dt", "dd"], {"dt", "dd"}),
    **dict.fromkeys(["td", "th"], {"td", "th"}),
    "li": {"li"},
    "tr": {"tr", "td", "th"},
}
_ARTICLE_TAGS = ("article", "main")
_HEADING_TAGS = ("h1", "h2", "h3", "h4", "h5", "h6")

# Keywords in tag names and in class, id and role attributes that commonly indicate an element's role.
_KEYWORDS_BY_ROLE = {
    "content": "article body content entry main post story text",
    "menu": "breadcrumb breadcrumbs menu nav navbar navigation pager pagination toolbar",
    "header": "header masthead topbar",
    "footer": "colophon contentinfo copyright foot footer legal",
    "sidebar": "aside complementary popular rail recommended related side sidebar trending widget",
    "notice": "alert banner consent cookie cookies dialog gdpr modal notice overlay popup",
    "advert": "ad ads adsbygoogle advert advertisement advertising promo promotion sponsor sponsored",
    "form": "form login newsletter search signup subscribe",
    "social": "share sharing social tags",
    "comment": "comment comments discussion replies reply respond responses",
}
_ROLE_BY_KEYWORD = {
    word: role for role, words in _KEYWORDS_BY_ROLE.items() for word in words.split()
}
_NON_BOILERPLATE_ROLES = frozenset(["content", "header"])
# Role keywords that could also be the topic of an article section.
_AMBIGUOUS_WORDS = frozenset(
    "advertising alert consent cookie cookies copyright dialog discussion foot form gdpr legal login menu navigation "
    "notice overlay pagination popular promotion rail recommended responses search sharing side social".split()
)
# Words that only describe position or container type, so they do not change the meaning of a role keyword.
_LAYOUT_WORDS = frozenset(
    "area articles author bar block bottom box buttons col column container global inline inner item items left links "
    "list meta page panel posts primary reader right secondary section site slot stories thread top unit user wrap "
    "wrapper".split()
)
# Prefixes of class names that describe a page's topic or state, such as "tag-social-media" or "has-sidebar".
_LABEL_PREFIXES = frozenset(
    "category format has is no status tag topic type with without".split()
)
_NAME_TOKEN_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)

# Transition type from the previous block: same parent, shared parent or grandparent, unrelated, or across the
# boundary of an element marked as boilerplate.
_SIBLING, _RELATIVE, _STRANGER, _ACROSS_FURNITURE = range(JOINT_KINDS := 4)


@dataclass(frozen=True)
class _ElementRoles:
    """Roles inferred from an element's tag and attributes: ``stated`` by a full match, ``hinted`` by a partial one."""

    stated: frozenset[str] = frozenset()
    hinted: frozenset[str] = frozenset()
    # Whether the element is unambiguously marked as boilerplate, and whether only its id suggests a boilerplate role.
    certain: bool = False
    by_id: bool = False

    @classmethod
    def of(cls, tag: str, attributes: dict[str, str | None]) -> _ElementRoles | None:
        """Infer an element's roles, or return None if its tag and attributes indicate none."""
        names = [
            (key, name)
            for key in ("class", "id", "role")
            for name in (attributes.get(key) or "").split()
        ]
        if not names and tag not in _ROLE_BY_KEYWORD and "-" not in tag:
            return None
        stated = set()
        hinted = set()
        certain = False
        origins = set()
        for origin, name in [("tag", tag), *names]:
            words = [word.lower() for word in _NAME_TOKEN_PATTERN.findall(name)]
            keywords = [word for word in words if word in _ROLE_BY_KEYWORD]
            if not keywords or words[0] in _LABEL_PREFIXES:
                continue
            # Plugins prefix class names with their own name, as in "acme-ad".
            allow_prefix = (tag, origin) == (
                "div",
                "class",
            ) and not _AMBIGUOUS_WORDS.issuperset(keywords)
            full_match = _LAYOUT_WORDS.issuperset(
                set(words[allow_prefix:]) - set(keywords)
            )
            (stated if full_match else hinted).update(
                map(_ROLE_BY_KEYWORD.get, keywords)
            )
            if boilerplate := {
                word
                for word in keywords
                if _ROLE_BY_KEYWORD[word] not in _NON_BOILERPLATE_ROLES
            }:
                origins.add(origin)
                certain |= full_match and (
                    origin in ("tag", "role") or not boilerplate <= _AMBIGUOUS_WORDS
                )
        roles = cls(
            frozenset(stated), frozenset(hinted - stated), certain, origins == {"id"}
        )
        return roles if stated or hinted else None


@dataclass(eq=False)
class _Element:
    tag: str
    parent: _Element | None
    naming: _ElementRoles | None = None
    # ``embedded``: inside one of ``_INVISIBLE_TAGS``. ``unseen``: embedded, or hidden by an attribute or style.
    embedded: bool = False
    unseen: bool = False
    in_link: bool = False
    # The nearest block-level ancestor (or self), and the index range of the text blocks this element contains.
    box: _Element | None = None
    first: int = 0
    end: int = 0
    # The number of block-level ancestors of ``box``, and the nearest ``article`` or ``main`` ancestor (or self).
    depth: int = 0
    marked_story: _Element | None = None


@dataclass
class Block:
    """The text between block-level tags, with character references decoded and whitespace collapsed."""

    text: str
    features: list[str] = field(default_factory=list)
    joint: int = _STRANGER


def extract_leaf_blocks(html: str) -> list[Block]:
    """Return the visible blocks in document order, handling unclosed and unmatched tags much as a browser would."""
    parser = _PageParser()
    parser.feed(replace_oversized_charrefs(html))
    parser.close()
    return _FeatureExtractor(parser).describe()


def replace_oversized_charrefs(html: str) -> str:
    """Replace very long numeric character references with U+FFFD, since Python may refuse to parse them."""
    return re.sub("&#[0-9]{100,};?", "\ufffd", html)


class _PageParser(HTMLParser):
    """Collects all ``elements``, plus each block's text, containing element (``holders``) and link character count."""

    def __init__(self):
        super().__init__()
        root = _Element("html", None)
        root.box = root
        self.elements = [root]
        self._open = [root]
        self._open_by_tag = defaultdict(list)
        self.texts: list[str] = []
        self.holders: list[_Element] = []
        self.link_chars: list[int] = []
        self._pieces: list[tuple[str, _Element]] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.handle_data(" ")
        if tag in _BLOCK_TAGS and not self._open[-1].embedded:
            self._end_block()
            while (
                open_block := self._open[-1].box
            ).tag == "p" or open_block.tag in _IMPLICITLY_CLOSED_BY.get(tag, ()):
                self._close(open_block)
        if tag in _VOID_TAGS or tag in ("html", "body"):
            return
        parent, attributes = self._open[-1], dict(attrs)
        hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
        )
        element = _Element(
            tag,
            parent,
            _ElementRoles.of(tag, attributes),
            embedded=parent.embedded or tag in _INVISIBLE_TAGS,
            unseen=parent.unseen or hidden or tag in _INVISIBLE_TAGS,
            in_link=parent.in_link or tag == "a" and "href" in attributes,
            first=len(self.texts),
        )
        element.box = element if tag in _BLOCK_TAGS else parent.box
        element.depth = parent.depth + (element.box is element)
        element.marked_story = element if tag in _ARTICLE_TAGS else parent.marked_story
        self.elements.append(element)
        self._open.append(element)
        self._open_by_tag[tag].append(element)

    def handle_endtag(self, tag: str) -> None:
        if open_elements := self._open_by_tag[tag]:
            # A misnested inline end tag must not close a block that was opened inside the inline element.
            if (
                tag in _BLOCK_TAGS
                or tag in _INVISIBLE_TAGS
                or open_elements[-1].box is self._open[-1].box
            ):
                self._close(open_elements[-1])

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unseen:
            self._pieces.append((data, self._open[-1]))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        # Browsers treat marked sections as comments, whereas the standard library parser raises on unknown types.
        return self.parse_bogus_comment(i)

    def close(self) -> None:
        # If the page was truncated inside a tag or comment, drop the partial markup so it is not emitted as text.
        if re.match("<[A-Za-z/!?]", self.rawdata):
            self.rawdata = ""
        super().close()
        self._close(self._open[0])

    def _close(self, element: _Element) -> None:
        closed = None
        while closed is not element:
            closed = self._open.pop()
            if closed.box is closed and not closed.unseen:
                self._end_block()
            closed.end = len(self.texts) + bool(self._pieces)
            del self._open_by_tag[closed.tag][-1:]

    def _end_block(self) -> None:
        fragments, self._pieces = self._pieces, []
        if fragments and (
            text := " ".join("".join(data for data, _ in fragments).split())
        ):
            containers = {element for data, element in fragments if not data.isspace()}
            container = next(iter(containers))
            self.texts.append(text)
            self.holders.append(container if len(containers) == 1 else container.box)
            self.link_chars.append(
                sum(len(data.strip()) for data, element in fragments if element.in_link)
            )


class _FeatureExtractor:
    """Computes block features, including those that need page-level context: the headline and article container."""

    def __init__(self, page: _PageParser):
        self._page = page
        plain_chars = (
            max(len(text) - link_chars, 0)
            for text, link_chars in zip(page.texts, page.link_chars)
        )
        self._plain_before = list(accumulate(plain_chars, initial=0))
        self._links_before = list(accumulate(page.link_chars, initial=0))
        self._headline, self._story = self._find_story()
        self._chapters = dict(self._find_chapters())

    def describe(self) -> list[Block]:
        inherited: dict[_Element | None, frozenset[str]] = {None: frozenset()}
        for element in self._page.elements:
            from_parent = inherited[element.parent]
            adds_features = element.box is element or element.naming
            inherited[element] = (
                from_parent | self._ancestor_features(element, from_parent)
                if adds_features
                else from_parent
            )
        blocks, prev_ancestors = [], (None, None)
        for position, (text, container) in enumerate(
            zip(self._page.texts, self._page.holders)
        ):
            parent = (
                _parent_block(container.box)
                if container.box.end - container.box.first == 1
                else container.box
            )
            ancestors = parent, _parent_block(parent)
            transition = (
                _SIBLING
                if parent is prev_ancestors[0]
                else _RELATIVE if set(ancestors) & set(prev_ancestors) else _STRANGER
            )
            if blocks and ("furniture" in blocks[-1].features) != (
                "furniture" in inherited[container]
            ):
                transition = _ACROSS_FURNITURE
            features = [
                *inherited[container],
                f"tag:{container.box.tag}",
                f"parent:{parent.tag}",
                f"parent text:{bisect((0.02, 0.1, 0.25, 0.5), self._share(parent))}",
                f"parent links:{self._link_level(parent.first, parent.end)}",
                f"links:{self._link_level(position, position + 1)}",
                f"length:{bisect((12, 30, 80, 200, 500), len(text))}",
                f"ending:{'sentence' if text[-1] in '.!?。' else 'open'}",
                f"place:{self._place(position)}",
                *(["parent is story"] if parent is self._story else []),
                *(["parent is chapter"] if parent in self._chapters else []),
                *(["copyright"] if "©" in text else []),
            ]
            blocks.append(Block(text, features, transition))
            prev_ancestors = ancestors
        return blocks

    def _ancestor_features(
        self, element: _Element, inherited: frozenset[str]
    ) -> set[str]:
        features = (
            {f"in:{element.tag}"}
            if element.box is element and element.tag not in ("div", "p")
            else set()
        )
        if element.tag == "article" and "in:article" in inherited:
            features.add("in:inner article")
        if not (roles := element.naming):
            return features
        # An element that wraps the whole article, such as a page-wide form, is a weak signal.
        if (
            self._holds(element, self._story)
            if self._story
            else self._share(element) > 0.8
        ):
            return features | {f"wrapper:{role}" for role in roles.stated}
        features |= {
            f"purpose:{role}"
            for role in (roles.stated | roles.hinted) & _NON_BOILERPLATE_ROLES
        }
        if element in self._chapters:
            return features | self._chapters[element]
        # A heading's id is a link anchor and does not indicate a role.
        if element.box.tag in _HEADING_TAGS and roles.by_id and not roles.certain:
            return features
        if stated := roles.stated - _NON_BOILERPLATE_ROLES:
            return features | {"furniture", *(f"purpose:{role}" for role in stated)}
        if hinted := roles.hinted - _NON_BOILERPLATE_ROLES:
            tag_group = (
                element.tag if element.tag in ("div", "section", "article") else "other"
            )
            return features | {
                f"hint on:{tag_group}",
                *(f"hint:{role}" for role in hinted),
            }
        return features

    def _find_chapters(self) -> Iterator[tuple[_Element, set[str]]]:
        """Yield the elements named like boilerplate but structured like an article section, with their features."""
        sections = [
            element for element in self._page.elements[1:] if self._has_title(element)
        ]
        sibling_counts = Counter((element.parent, element.tag) for element in sections)
        boilerplate_chars = Counter()
        for element in reversed(self._page.elements):
            is_entry = (
                element.naming and element.naming.certain or element.tag == "article"
            )
            boilerplate_chars[element.parent] += (
                self._plain(element) if is_entry else boilerplate_chars[element]
            )
        for element in (element for element in sections if element.naming):
            roles = element.naming
            link_level = self._link_level(element.first, element.end)
            is_prose = (
                link_level < 2 and boilerplate_chars[element] < self._plain(element) / 2
            )
            if (
                is_prose
                and not roles.certain
                and (roles.stated | roles.hinted) - _NON_BOILERPLATE_ROLES
            ):
                in_article = (
                    element.marked_story
                    or self._story
                    and self._holds(self._story, element)
                )
                traits = (
                    element.tag,
                    f"by id {roles.by_id}",
                    f"in series {sibling_counts[element.parent, element.tag] > 1}",
                )
                yield element, {
                    f"chapter {'inside' if in_article else 'outside'}:{trait}"
                    for trait in traits
                }

    def _has_title(self, element: _Element) -> bool:
        has_blocks = (
            element.box is element
            and not element.unseen
            and element.end - element.first > 1
        )
        return has_blocks and self._page.holders[element.first].box.tag in _HEADING_TAGS

    def _find_story(self) -> tuple[int | None, _Element | None]:
        """Return the headline's position and the smallest element containing both it and enough of the page text."""
        candidates, ancestors = [], []
        for position, container in enumerate(self._page.holders):
            if container.box.tag == "h1":
                _update_ancestors(container.box, ancestors)
                min_chars = min(0.2 * self._plain_before[-1], 200) + len(
                    self._page.texts[position]
                )
                num_eligible = bisect_left(
                    ancestors,
                    True,
                    key=lambda ancestor: self._plain(ancestor) < min_chars,
                )
                article = ancestors[
                    max(
                        num_eligible - 1,
                        container.marked_story.depth if container.marked_story else 0,
                    )
                ]
                score = (
                    article.tag in _ARTICLE_TAGS,
                    article.parent is not None,
                    self._share(article) > 0.3,
                )
                candidates.append((score, position, article))
        # The site name is often an h1 too, but it comes first and only the root contains both it and the main text.
        score, headline, article = max(candidates, default=((False, False), None, None))
        return (
            (headline, article)
            if score[1]
            else next(self._articles_with_lesser_headline(), (headline, article))
        )

    def _articles_with_lesser_headline(self) -> Iterator[tuple[int, _Element]]:
        for position, container in enumerate(self._page.holders):
            article = container.marked_story
            if (
                article
                and article.tag == "article"
                and article.first == position
                and container.box.tag == "h2"
            ):
                if not container.in_link and self._share(article) > 0.1:
                    yield position, article

    def _place(self, position: int) -> str:
        if self._story is None:
            return "no headline"
        side = (
            "headline"
            if position == self._headline
            else "before" if position < self._headline else "after"
        )
        in_article = self._story.first <= position < self._story.end
        return f"{side} {'on page' if not self._story.parent else 'in story' if in_article else 'outside'}"

    def _plain(self, element: _Element) -> int:
        return (
            self._plain_before[min(element.end, len(self._page.texts))]
            - self._plain_before[element.first]
        )

    def _share(self, element: _Element) -> float:
        return self._plain(element) / max(self._plain_before[-1], 1)

    def _link_level(self, start: int, end: int) -> int:
        link_chars, plain_chars = (
            sums[end] - sums[start] for sums in (self._links_before, self._plain_before)
        )
        return bisect(
            (0.01, 0.25, 0.5, 0.9), link_chars / max(link_chars + plain_chars, 1)
        )

    @staticmethod
    def _holds(outer: _Element, inner: _Element) -> bool:
        return outer.first <= inner.first and inner.end <= outer.end


def _parent_block(element: _Element) -> _Element:
    return element.parent.box if element.parent else element


def _update_ancestors(element: _Element, ancestors: list[_Element]) -> None:
    """Update ``ancestors`` in place to the path of block-level elements from the root to ``element``.

    When called in document order, each element is inserted only once.
    """
    missing, current = [], element
    while current and ancestors[current.depth : current.depth + 1] != [current]:
        missing.append(current)
        current = current.parent and current.parent.box
    ancestors[element.depth + 1 - len(missing) :] = reversed(missing)
