"""Synthetic training pages for the main-text extractor, generated by filling random layouts with words from a crawl.

Hand-labelled pages are scarce, and pages labelled from their markup share a few clean templates. These layouts cover
the missing cases: elements marked only by class names or not at all, and articles whose names look like boilerplate.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from html import escape

import pyarrow as pa
from pyspark.sql import DataFrame

from nameloom.functions.python import register_pickle_by_value
from nameloom.llm.frames import ColumnOrName, hash_sample
from nameloom.llm.language import extract_prose
from nameloom.llm.words import iter_texts

register_pickle_by_value(__name__)

# Maps each page role to its semantic tag, if any, and the class names that sites commonly use for it.
MARKUP_BY_ROLE = {
    "menu": ("nav", "menu navbar main-nav breadcrumbs pagination"),
    "header": ("header", "header masthead site-header topbar"),
    "footer": ("footer", "footer site-footer legal copyright"),
    "sidebar": ("aside", "sidebar widget related-posts side popular"),
    "notice": ("", "cookie-banner notice consent alert popup"),
    "advert": ("", "ad ads advert sponsored promo ad-slot"),
    "form": ("form", "newsletter search login subscribe"),
    "social": ("", "share social tags"),
    "comments": ("", "comments discussion comment-list responses"),
    "comment": ("", "comment reply comment-body"),
    "story": ("article", "post entry article story content"),
    "main": ("main", "main content page-content"),
}

# Article and section topics, used as ids and class names, that contain a boilerplate keyword.
TOPIC_SLUGS = """
    ad-hoc-networks advertising binary-search comments-on-style cookie-recipes copyright discussion election-promotion
    form-and-function immune-responses informed-consent legal legal-history market-share navigation popular-culture
    rail-transport related-work responses results-and-discussion search side-effects social-media tasting-menu
""".split()
# Prefixes that plug-ins and themes add to standard class names.
VENDOR_PREFIXES = "bx gpt jetpack mw td wp".split()

# Relative sampling weight of each kind of article part.
ARTICLE_PART_WEIGHTS = {
    "long": 12,
    "short": 5,
    "head": 2,
    "list": 1,
    "quote": 1,
    "table": 1,
    "other": 2,
}


def generate_synthetic_pages(
    pages: DataFrame,
    page_id: ColumnOrName = "page_id",
    html: ColumnOrName = "html",
    num_texts: int = 100,
    num_layouts: int = 2_000,
) -> DataFrame:
    """Generate about ``num_layouts`` rows of ``html`` and ``main_text`` using words from about ``num_texts`` pages."""
    layouts_per_text = num_layouts // max(min(num_texts, pages.count()), 1)

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for seed, text in zip(batch["seed"].to_pylist(), iter_texts(batch["text"])):
                rows = [
                    RandomPageLayout(text, f"{seed}/{index}").page()
                    for index in range(layouts_per_text)
                ]
                yield pa.record_batch(
                    list(map(pa.array, zip(*rows))), ["html", "main_text"]
                )

    sample = (
        hash_sample(pages, num_texts, page_id)
        .select(page_id, extract_prose(html))
        .toDF("seed", "text")
    )
    return sample.mapInArrow(generate_batches, "html string, main_text string")


class RandomPageLayout:
    """One random page. Its parts are marked by semantic tags, by telling class names, or not at all."""

    def __init__(self, text: str, seed: str):
        self.random = random.Random(seed)
        self.vocabulary = text.split() or ["word"]
        self.style = self.random.choices(["tags", "classes", "bare"], [5, 4, 2])[0]
        self.main: list[str] = []

    def page(self) -> tuple[str, str]:
        """Return the page's HTML and its main text."""
        article = (
            self.story()
            + self.some(0.4, self.comments)
            + self.some(0.2, self.advert, self.social, self.sidebar)
        )
        columns = [self.some(0.2, self.menu) + article, self.some(0.6, self.sidebar)]
        columns[0] = self.box("main", columns[0]) if self.chance(0.5) else columns[0]
        self.random.shuffle(columns)
        body = (
            self.some(0.3, self.notice)
            + self.some(0.7, self.header, self.menu)
            + self.some(0.3, self.advert)
            + "".join(columns)
            + self.some(0.25, self.form, self.advert, self.comments)
            + self.some(0.9, self.footer)
            + self.some(0.2, self.notice)
        )
        wrappers = [
            "{}",
            "{}",
            "{}",
            "<div>{}</div>",
            '<div class="page has-sidebar">{}</div>',
            "<form>{}</form>",
        ]
        html = f"<html><head><title>{self.words(3, 8)}</title></head><body>{self.random.choice(wrappers).format(body)}"
        return html, "\n\n".join(self.main)

    def story(self) -> str:
        if self.chance(0.02):
            return ""
        headline = (
            self.content(self.random.choice(["h1"] * 6 + ["h2"]), 1, 12)
            if self.chance(0.9)
            else ""
        )
        if self.style == "tags" and self.chance(0.2):
            headline = f"<header>{headline}</header>"
        paragraph_tag, parts, use_anchors = (
            self.random.choice(["p"] * 5 + ["div"]),
            [],
            self.chance(0.3),
        )
        for index in range(self.random.choice([1, 2, 3, 5, 8, 14])):
            kind = self.random.choices(
                list(ARTICLE_PART_WEIGHTS), ARTICLE_PART_WEIGHTS.values()
            )
            parts.append(
                self.story_part(
                    kind[0] if index or self.chance(0.2) else "long",
                    paragraph_tag,
                    use_anchors,
                )
            )
        if self.chance(0.3):
            parts += self.chapters(paragraph_tag)
        elif self.chance(0.15):
            parts = [
                f"<section>{''.join(parts[start : start + 3])}</section>"
                for start in range(0, len(parts), 3)
            ]
        body = (
            self.box("story", "".join(parts), tagged=False)
            if self.chance(0.3)
            else "".join(parts)
        )
        boilerplate = (
            self.some(0.2, self.social, self.comments, self.sidebar, self.footer)
            if self.style != "bare"
            else ""
        )
        if self.chance(0.1):
            return headline + self.box("story", body + boilerplate)
        return (
            headline + body
            if self.chance(0.08)
            else self.box("story", headline + body + boilerplate)
        )

    def chapters(self, paragraph_tag: str) -> Iterator[str]:
        tag = self.random.choice(["section", "section", "div"])
        heading_tag = self.random.choice(["h2", "h2", "h3"])
        attribute = self.random.choice(["id"] * 4 + ["class"])
        for _ in self.times(1, 4):
            title = (
                self.content(heading_tag, 1, 5)
                if tag == "div" or self.chance(0.85)
                else ""
            )
            kinds = self.random.choices(
                ["long"] * 6 + ["short", "short", "list", "table"],
                k=self.random.randint(1, 3),
            )
            body = "".join(self.story_part(kind, paragraph_tag) for kind in kinds)
            yield f'<{tag} {attribute}="{self.subject(titled=bool(title))}">{title}{body}</{tag}>'

    def subject(self, titled: bool = True) -> str:
        """Pick a topic slug. Single words such as "discussion" need a title to distinguish them from boilerplate."""
        slugs = [slug for slug in TOPIC_SLUGS if titled or "-" in slug]
        return (
            self.random.choice(slugs)
            if self.chance(0.7)
            else f"part-{self.random.randrange(9)}"
        )

    def story_part(
        self, kind: str, paragraph_tag: str, use_anchors: bool = False
    ) -> str:
        if kind == "other" and self.style != "bare":
            return self.random.choice(
                [self.advert, self.advert, self.sidebar, self.form, self.notice]
            )()
        if kind == "head":
            return self.content(
                self.random.choice(["h2", "h3"]), 1, 8, use_anchors
            ) + self.content(paragraph_tag, 10, 90)
        if kind == "list":
            tag = self.random.choice(["ul", "ol"])
            return f"<{tag}>{''.join(self.content('li', 1, 20) for _ in self.times(2, 5))}</{tag}>"
        if kind == "quote":
            outer_tag, inner_tag = self.random.choice(
                [("blockquote", "p"), ("figure", "figcaption"), ("div", "pre")]
            )
            return f"<{outer_tag}>{self.content(inner_tag, 4, 40)}</{outer_tag}>"
        if kind == "table":
            cell_tags = ("th", "td", "td")
            rows = "".join(
                f"<tr>{self.content(cell_tag, 1, 4)}{self.content(cell_tag, 1, 6)}</tr>"
                for cell_tag in cell_tags
            )
            return f"<table>{rows}</table>"
        length_range = (1, 10) if kind == "short" else (15, 140)
        return self.content(
            paragraph_tag,
            *length_range,
            use_anchors and paragraph_tag == "p" and self.chance(0.3),
        )

    def content(
        self, tag: str, min_words: int, max_words: int, has_anchor: bool = False
    ) -> str:
        words = self.pick(min_words, max_words)
        self.main.append(" ".join(words))
        html_words = list(map(escape, words))
        if len(html_words) > 3 and self.chance(0.3):
            position = self.random.randrange(len(html_words))
            html_words[position] = self.random.choice(
                ['<a href="/x">{}</a>', "<em>{}</em>"]
            ).format(html_words[position])
        anchor = f' id="{self.subject(titled=tag != "p")}"' if has_anchor else ""
        return f"<{tag}{anchor}>{' '.join(html_words)}</{tag}>"

    def menu(self) -> str:
        return self.box("menu", self.links(1, 2))

    def header(self) -> str:
        tag = self.random.choice(["div", "div", "p", "h1", "h2"])
        site_name = self.link(1, 3) if self.chance(0.6) else self.words(1, 3)
        return self.box(
            "header",
            f"<{tag}>{site_name}</{tag}>" + self.some(0.4, self.line, self.menu),
        )

    def footer(self) -> str:
        notice = f"{self.random.choice(['&copy; ', ''])}{self.words(3, 30)}"
        return self.box(
            "footer",
            self.some(0.4, self.menu)
            + (f"<p>{notice}</p>" if self.chance(0.6) else notice),
        )

    def sidebar(self) -> str:
        teasers = "".join(
            f"<div><h4>{self.link(3, 8)}</h4>{self.line()}</div>"
            for _ in self.times(1, 3)
        )
        body = self.random.choice(
            [
                self.links(2, 9),
                self.links(2, 9),
                teasers,
                f"<p>{self.words(10, 60)}</p>",
            ]
        )
        return self.box("sidebar", self.some(0.7, self.heading) + body)

    def notice(self) -> str:
        text = f"{self.words(6, 40)} {self.some(0.5, lambda: self.link(1, 2))}"
        return self.box(
            "notice",
            (f"<p>{text}</p>" if self.chance(0.5) else text) + "<button>OK</button>",
        )

    def advert(self) -> str:
        return self.box(
            "advert",
            self.random.choice([self.words(2, 30), self.link(3, 12), self.line()]),
        )

    def form(self) -> str:
        return self.box(
            "form",
            f"{self.some(0.5, self.heading, self.line)}<label>{self.words(1, 4)}</label><input>",
        )

    def social(self) -> str:
        return self.box("social", self.links(1, 2))

    def comments(self) -> str:
        render_author = self.random.choice([self.link, self.words])
        has_author = self.chance(0.8)
        entries = [
            f"<div>{render_author(1, 3)}</div>" * has_author
            + f"<p>{self.words(3, 70)}</p>"
            for _ in self.times(1, 5)
        ]
        use_article_tag = self.style == "tags" and self.chance(0.4)
        wrapped = (
            (
                f"<article>{entry}</article>"
                if use_article_tag
                else self.box("comment", entry)
            )
            for entry in entries
        )
        return self.box(
            "comments",
            self.some(0.7, self.heading) + "".join(wrapped) + self.some(0.3, self.form),
        )

    def box(self, role: str, inner_html: str, tagged: bool = True) -> str:
        tag, class_names = MARKUP_BY_ROLE[role]
        prefix = self.random.choice(["tag-", "category-", ""])
        topic_class = (
            prefix + self.subject(titled=False)
            if role == "story" and self.chance(0.3)
            else ""
        )
        if (
            tag
            and tagged
            and (role == "form" or self.style == "tags" and self.chance(0.85))
        ):
            return f'<{tag} class="{topic_class}">{inner_html}</{tag}>'
        use_descriptive_name = self.style != "bare" and self.chance(0.9)
        name = (
            self.random.choice(class_names.split())
            if use_descriptive_name
            else f"c{self.random.randrange(99)}"
        )
        tag = self.random.choice(["div"] * 5 + ["section"])
        name = (
            f"{self.random.choice(VENDOR_PREFIXES)}-{name}"
            if tag == "div" and self.chance(0.15)
            else name
        )
        return f'<{tag} {self.random.choice(["class", "class", "id"])}="{name} {topic_class}">{inner_html}</{tag}>'

    def links(self, min_words: int, max_words: int) -> str:
        links = [self.link(min_words, max_words) for _ in self.times(2, 6)]
        return (
            f"<ul><li>{'<li>'.join(links)}</ul>"
            if self.chance(0.7)
            else " | ".join(links)
        )

    def link(self, min_words: int, max_words: int) -> str:
        return f'<a href="/x">{self.words(min_words, max_words)}</a>'

    def heading(self) -> str:
        tag = self.random.choice(["h2", "h3", "h4"])
        return f"<{tag}>{self.words(1, 3)}</{tag}>"

    def line(self) -> str:
        return f"<p>{self.words(3, 25)}</p>"

    def words(self, min_words: int, max_words: int) -> str:
        return escape(" ".join(self.pick(min_words, max_words)))

    def pick(self, min_words: int, max_words: int) -> list[str]:
        words = self.random.choices(
            self.vocabulary, k=self.random.randint(min_words, max_words)
        )
        return (
            [*words[:-1], words[-1] + "."]
            if max_words > 9 and self.chance(0.7)
            else words
        )

    def some(self, probability: float, *renderers) -> str:
        return "".join(render() for render in renderers if self.chance(probability))

    def times(self, min_count: int, max_count: int) -> range:
        return range(self.random.randint(min_count, max_count))

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability
