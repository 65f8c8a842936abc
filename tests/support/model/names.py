"""Reference model for the registry, name hierarchy, resolver records and name resolution."""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from functools import cached_property
from itertools import groupby

from tests.support.hashes import (
    ROOT_NODE,
    ZERO_ADDRESS,
    child,
    label_hash,
    compute_namehash,
    compute_reverse_node,
)
from tests.support.model.events import (
    AS_OF,
    Events,
    Row,
    bare,
    decode_content_hash,
    group_by_key,
    latest_by_key,
    drop_nulls,
)

PROVENANCE_COLUMNS = "block_timestamp block_number transaction_hash"
TEXT_KINDS = "text_changed_v3 text_changed_v4"
PROFILE_COLUMNS = "texts addresses contenthash raw_contenthash decoded_contenthash content_type reverse_name"


def to_compact_json(value) -> str:
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def summarize_activity(events: list[Row]) -> tuple:
    event_names = sorted({event.event_name for event in events})
    first_seen = events[0].block_timestamp
    last_seen = events[-1].block_timestamp
    days = (last_seen - first_seen).days
    return (
        len(events),
        len(event_names),
        event_names,
        first_seen,
        last_seen,
        days,
        len(events) / (days or 1),
    )


def newest(events: list[Row], columns: str = "block_timestamp") -> tuple:
    return tuple(max(event[column] for event in events) for column in columns.split())


class RegistryModel(Events):
    def about_nodes(self, kinds: str) -> list[Row]:
        """Return registry events with ``node`` set to the affected node (the child node if the event has a label)."""
        return [
            (
                Row(event, node=child(event.node, event.label), parent=event.node)
                if event.label
                else event
            )
            for event in self.events(kinds)
            if event.node and (event.label or event.kind != "new_owner")
        ]

    @cached_property
    def tree(self) -> dict[str, Row]:
        parent_types = {
            ROOT_NODE: "root",
            **{
                compute_namehash(name): name
                for name in ("eth", "reverse", "addr.reverse")
            },
        }
        tree = {}
        for (node,), (first_event, *_) in group_by_key(
            self.about_nodes("new_owner"), "node"
        ).items():
            text = self.dictionary.get(first_event.label)
            parent_type = parent_types.get(first_event.parent)
            display_label = text or f"[{first_event.label[2:10]}...]"
            names = {
                "eth": f"{display_label}.eth",
                "reverse": f"{display_label}.reverse",
            }
            name = (
                names | {"addr.reverse": f"{first_event.label[2:44]}.addr.reverse"}
            ).get(parent_type, display_label)
            tree[node] = Row(
                first_event,
                text=text,
                shown=display_label,
                name=name,
                parent_type=parent_type,
            )
        return tree

    def chain(self, node: str) -> list[Row]:
        path = []
        while node in self.tree:
            path.append(self.tree[node])
            node = path[-1].parent
        return path

    def child_nodes(self):
        groups = group_by_key(
            self.about_nodes("new_owner"), "node block_number transaction_hash"
        ).values()
        columns = "transaction_hash log_index block_timestamp parent label owner node"
        return [
            min(events, key=lambda event: event.log_index).take(columns)
            for events in groups
        ]

    def registry_owners(self):
        changes = latest_by_key(
            self.about_nodes("new_owner registry_transfer"), "node"
        ).values()
        return [change.take(f"node owner {PROVENANCE_COLUMNS}") for change in changes]

    def registry_resolvers(self):
        changes = latest_by_key(self.events("new_resolver"), "node").values()
        return [
            change.take(f"node resolver {PROVENANCE_COLUMNS}") for change in changes
        ]

    def registry_first_labels(self):
        return [
            entry.take(f"node parent label owner {PROVENANCE_COLUMNS}")
            for entry in self.tree.values()
        ]

    def name_hierarchy(self):
        columns = f"node parent label text name parent_type owner {PROVENANCE_COLUMNS}"
        return [entry.take(columns) for entry in self.tree.values()]

    def _readable_name(self, node: str) -> str | None:
        path = self.chain(node)
        if path and not path[0].name.endswith((".eth", ".reverse")):
            for depth, ancestor in enumerate(path[:4]):
                labels = [entry.text for entry in path[:depth]]
                if ancestor.name.endswith(".eth") and None not in labels:
                    return ".".join([*labels, ancestor.name])
        return path[0].name if path else None

    def registry_table(self):
        owners = {node: owner for node, owner, *_ in self.registry_owners()}
        resolvers = {node: resolver for node, resolver, *_ in self.registry_resolvers()}
        rows = []
        for node in {*owners, *resolvers}:
            entry, owner, resolver = (
                self.tree.get(node, Row()),
                owners.get(node),
                resolvers.get(node) or ZERO_ADDRESS,
            )
            if entry or owner or resolver != ZERO_ADDRESS:
                rows.append(
                    (
                        node,
                        entry.label,
                        entry.parent,
                        owner or ZERO_ADDRESS,
                        resolver,
                        self._readable_name(node),
                    )
                )
        return rows

    def registry_activity(self):
        groups = group_by_key(
            self.about_nodes("new_owner registry_transfer new_resolver"), "node"
        )
        return [
            (
                node,
                len({*drop_nulls(event.owner or event.resolver for event in events)}),
                *summarize_activity(events),
            )
            for (node,), events in groups.items()
        ]

    def ownership_history(self):
        rows = []
        changes = [
            change
            for change in self.about_nodes("new_owner registry_transfer")
            if change.owner
        ]
        for (node,), events in group_by_key(changes, "node").items():
            versions = [
                next(group) for _, group in groupby(events, lambda event: event.owner)
            ]
            for version_no, (version, next_version) in enumerate(
                zip(versions, [*versions[1:], Row()]), 1
            ):
                rows.append(
                    (
                        node,
                        version_no,
                        version.owner,
                        version.block_timestamp,
                        next_version.block_timestamp,
                    )
                )
        return rows

    def full_names(self):
        return [
            (
                path[0].node,
                ".".join(entry.shown for entry in path),
                len(path),
                path[-1].parent == ROOT_NODE,
            )
            for path in map(self.chain, self.tree)
        ]

    def subtree_sizes(self):
        depths_by_node = defaultdict(list)
        for node in self.tree:
            for depth, ancestor in enumerate(self.chain(node)):
                depths_by_node[ancestor.node].append(depth)
        return [
            (node, depths.count(1), len(depths) - 1, max(depths))
            for node, depths in depths_by_node.items()
        ]

    def _uncovered_by(self, words) -> list[tuple]:
        unknown_counts = Counter(
            entry.label for entry in self.tree.values() if entry.text is None
        )
        preimages = {label_hash(word): word for word in words if word}
        return [
            (labelhash, preimages[labelhash], count)
            for labelhash, count in unknown_counts.items()
            if labelhash in preimages
        ]

    def recover_labels(self):
        return self._uncovered_by(row.name for row in self.tables["wordlist"])

    def harvest_labels(self):
        words = [
            event.name
            for event in self.events("registered_v3 registered_v4 controller_renewed")
        ]
        words += [
            label
            for event in self.events("name_changed")
            for label in (event.name or "").split(".")
        ]
        words += [
            bare(event.owner)
            for event in self.events("new_owner")
            if event.node == compute_namehash("addr.reverse")
        ]
        for event in self.events("name_wrapped"):
            if wire_name := bytes.fromhex(bare(event.wire_name) or ""):
                words.append(wire_name[1 : 1 + wire_name[0]].decode(errors="replace"))
        return self._uncovered_by(words)


class RecordsModel(Events):
    def _current(self, kinds: str, key: str = "") -> list[Row]:
        return list(latest_by_key(self.events(kinds), f"address node {key}").values())

    def resolver_eth_addresses(self):
        return [
            event.take(f"address node addr {PROVENANCE_COLUMNS}")
            for event in self._current("addr_changed")
        ]

    def resolver_contenthashes(self):
        return [
            event.take(f"address node data {PROVENANCE_COLUMNS}")
            for event in self._current("contenthash_changed")
        ]

    def resolver_pubkeys(self):
        pubkeys = [
            Row(event, x=bare(event.x), y=bare(event.y))
            for event in self._current("pubkey_changed")
        ]
        return [
            pubkey.take(f"address node x y {PROVENANCE_COLUMNS}") for pubkey in pubkeys
        ]

    def resolver_reverse_names(self):
        columns = (
            "block_number block_timestamp transaction_hash address node name".split()
        )
        writes = [Row(zip(columns, call)) for call in self.set_name_calls()]
        writes += [
            event for event in self.events("name_changed") if event.name is not None
        ]
        writes.sort(
            key=lambda w: (
                w.log_index or 0,
                w.transaction_hash or "",
                w.name,
                w.block_number,
            )
        )
        writes.sort(key=lambda w: (w.block_timestamp, w.kind is not None))
        return [
            write.take(f"address node name {PROVENANCE_COLUMNS}")
            for write in latest_by_key(writes, "address node").values()
        ]

    def _lists(
        self, events: list[Row], columns: str, key: str = "address node"
    ) -> list[tuple]:
        return [
            (
                *group_key,
                sorted(event.take(columns) for event in group),
                *newest(group, "block_timestamp block_number"),
            )
            for group_key, group in group_by_key(events, key).items()
        ]

    def resolver_abis(self):
        return self._lists(
            self._current("abi_changed", "abi_content_type"),
            f"abi_content_type {PROVENANCE_COLUMNS}",
        )

    def resolver_interfaces(self):
        current = self._current("interface_changed", "interface_id")
        return self._lists(
            [e for e in current if e.implementer not in (None, ZERO_ADDRESS)],
            "interface_id implementer",
        )

    def resolver_authorizations(self):
        grants = [
            event
            for event in self._current("authorisation_changed", "owner target")
            if event.is_authorised
        ]
        grouped_grants = self._lists(grants, "target", key="address node owner")
        return [
            (*key, [target for (target,) in targets], time, block)
            for *key, targets, time, block in grouped_grants
        ]

    def resolver_coin_addresses(self):
        current = self._current("address_changed", "coin_type")
        nonempty_records = [
            event
            for event in current
            if event.new_address not in (None, "0x", ZERO_ADDRESS)
        ]
        return [
            (
                address,
                node,
                coins,
                to_compact_json(dict(coins)),
                ",".join(map(str, dict(coins))),
                len(coins),
                time,
            )
            for address, node, coins, time, _ in self._lists(
                nonempty_records, "coin_type new_address"
            )
        ]

    def _texts(self) -> list[Row]:
        latest_events = [
            event for event in self._current(TEXT_KINDS, "text_key") if event.text_key
        ]
        records = [
            Row(
                event, value="" if event.kind == "text_changed_v3" else event.text_value
            )
            for event in latest_events
        ]
        return [record for record in records if record.value is not None]

    def resolver_text_records(self):
        return [
            (address, node, records, ",".join(dict(records)), len(records), time)
            for address, node, records, time, _ in self._lists(
                self._texts(), "text_key value"
            )
        ]

    def resolver_text_keys(self):
        keyed_events = [
            event for event in self.events(TEXT_KINDS) if event.text_key is not None
        ]
        latest_events = [
            event
            for event in latest_by_key(
                keyed_events, "address node indexed_key"
            ).values()
            if event.text_key
        ]
        return [
            (address, node, keys, ",".join(keys), len(keys), time)
            for address, node, entries, time, _ in self._lists(
                latest_events, "text_key"
            )
            for keys in [[key for (key,) in entries]]
        ]

    def text_record_lookup(self):
        return [
            (
                address,
                node,
                "url" in texts,
                texts.get("url"),
                texts.get("notice") == "for sale",
            )
            for address, node, records, *_ in self.resolver_text_records()
            if "url" in (texts := dict(records)) or texts.get("notice") == "for sale"
        ]

    def live_text_records(self):
        live_records = defaultdict(dict)
        for event in self.events(f"{TEXT_KINDS} version_changed"):
            if event.kind == "version_changed":
                live_records[event.address, event.node].clear()
            elif event.text_key:
                live_records[event.address, event.node][event.text_key] = event
        return [
            event.take("node text_key address text_value block_timestamp")
            for node, resolver, *_ in self.registry_resolvers()
            for event in live_records[resolver, node].values()
            if event.text_value or event.kind == "text_changed_v3"
        ]

    def text_key_usage(self):
        rows = []
        for (key,), records in group_by_key(self._texts(), "text_key").items():
            counts = Counter(record.value for record in records if record.value)
            top_value = max(sorted(counts), key=counts.get, default=None)
            rows.append(
                (
                    key,
                    len(records),
                    len({record.node for record in records}),
                    counts.total(),
                    len(counts),
                    top_value,
                )
            )
        return rows

    def resolver_activity(self):
        updates = [
            e
            for e in self.unique
            if e.family == "resolver" and e.kind not in (None, "version_changed")
        ]
        return [
            (*key, *summarize_activity(events))
            for key, events in group_by_key(updates, "address node").items()
        ]


class ResolutionModel(RegistryModel, RecordsModel):
    @cached_property
    def profiles(self) -> dict[tuple, Row]:
        profiles = defaultdict(
            lambda: Row(text_records=[], texts="", addresses="{}", address_count=0)
        )
        for address, node, addr, *_ in self.resolver_eth_addresses():
            if addr:
                profiles[address, node].update(addr=addr)
        for address, node, records, keys, *_ in self.resolver_text_records():
            profiles[address, node].update(text_records=records, texts=keys)
        for (
            address,
            node,
            _,
            addresses_json,
            _,
            count,
            _,
        ) in self.resolver_coin_addresses():
            profiles[address, node].update(
                addresses=addresses_json, address_count=count
            )
        for address, node, name, *_ in self.resolver_reverse_names():
            profiles[address, node].update(reverse_name=name)
        for event in self._current("contenthash_changed"):
            if event.data is not None:
                content_fields = zip(
                    ["raw_contenthash", "content_type", "decoded_contenthash"],
                    decode_content_hash(event.hash),
                )
                profiles[event.address, event.node].update(
                    content_fields, contenthash=event.data
                )
        return dict(profiles)

    def resolvers_table(self):
        return [
            key + profile.take(f"addr text_records {PROFILE_COLUMNS}")
            for key, profile in self.profiles.items()
        ]

    def nonempty_resolvers(self):
        return [
            key + p.take(f"addr text_records {PROFILE_COLUMNS}")
            for key, p in self.profiles.items()
            if p.addr not in (None, ZERO_ADDRESS)
            or p.text_records
            or p.contenthash
            or p.reverse_name
        ]

    def resolvers_extended(self):
        reverse_nodes = {
            node
            for node, entry in self.tree.items()
            if entry.parent_type == "addr.reverse"
        }
        return [
            (
                address,
                node,
                *p.take(f"addr {PROFILE_COLUMNS}"),
                len(p.text_records),
                p.address_count,
                node in reverse_nodes,
            )
            for (address, node), p in self.profiles.items()
        ]

    def resolvers_clustered(self):
        rows = [
            Row(address=key[0], node=key[1], texts=len(p.text_records))
            for key, p in sorted(self.profiles.items())
        ]
        return [
            (
                address,
                len(group),
                group[0].node,
                group[-1].node,
                sum(row.texts for row in group),
            )
            for (address,), group in group_by_key(rows, "address").items()
        ]

    def resolver_stats(self):
        def count_populated(column, empty_value=None):
            return sum(
                profile.get(column) != empty_value for profile in self.profiles.values()
            )

        type_counts = Counter(
            profile.content_type for profile in self.profiles.values()
        )
        totals = [
            len(self.profiles),
            *(len({key[index] for key in self.profiles}) for index in (0, 1)),
        ]
        totals += [
            count_populated("addr"),
            count_populated("texts", ""),
            count_populated("addresses", "{}"),
        ]
        totals += map(
            count_populated, ["contenthash", "raw_contenthash", "decoded_contenthash"]
        )
        return [
            (
                *totals,
                type_counts["ipfs"],
                type_counts["ipns"],
                type_counts["swarm"],
                count_populated("reverse_name"),
                AS_OF,
            )
        ]

    def resolutions_table(self):
        rows = []
        for node, _, _, _, resolver, name in self.registry_table():
            profile = self.profiles.get((resolver, node), Row())
            if profile.addr or profile.text_records or profile.address_count:
                texts_json = to_compact_json(
                    [
                        {"key": key, "value": value}
                        for key, value in profile.text_records
                    ]
                )
                rows.append((node, name, profile.addr, texts_json, profile.addresses))
        return rows

    def resolved_addrs(self):
        return {
            (node, addr)
            for _, node, addr, *_ in self.resolver_eth_addresses()
            if addr not in (None, ZERO_ADDRESS)
        }

    def name_nodes(self):
        names = [event.name for event in self.events("name_changed")] + [
            call[5] for call in self.set_name_calls()
        ]
        return {(name, compute_namehash(name)) for name in drop_nulls(names)}

    def reverse_claims_unvalidated(self):
        return {
            (node[:42], name)
            for _, node, name, *_ in self.resolver_reverse_names()
            if name
        }

    def reverse_records_table(self):
        forward_records = self.resolved_addrs()
        wallets_by_node = {
            compute_reverse_node(addr): addr for _, addr in forward_records
        }
        claims = [
            (wallets_by_node.get(node), name)
            for _, node, name, *_ in self.resolver_reverse_names()
        ]
        return {
            (wallet, name)
            for wallet, name in claims
            if (compute_namehash(name), wallet) in forward_records
        }

    def primary_names(self):
        current_resolvers = {
            node: resolver for node, resolver, *_ in self.registry_resolvers()
        }

        def get_profile(node):
            return self.profiles.get((current_resolvers.get(node), node), Row())

        claims = {
            wallet: get_profile(compute_reverse_node(wallet)).reverse_name
            for _, wallet in self.resolved_addrs()
        }
        return [
            (wallet, name)
            for wallet, name in claims.items()
            if name and get_profile(compute_namehash(name)).addr == wallet
        ]

    def reverse_claim_audit(self):
        addrs_by_node, rows = defaultdict(list), []
        for node, addr in self.resolved_addrs():
            addrs_by_node[node].append(addr)
        for address, node, name, *_ in self.resolver_reverse_names():
            forward_addrs = addrs_by_node[compute_namehash(name)]
            wallet = next(
                (addr for addr in forward_addrs if compute_reverse_node(addr) == node),
                None,
            )
            checks = {
                "cleared": not name,
                "invalid_name": not compute_namehash(name),
                "no_forward_address": not forward_addrs,
            }
            checks |= {"verified": wallet, "other_address": True}
            rows.append(
                (
                    address,
                    node,
                    name,
                    next(status for status, matched in checks.items() if matched),
                    wallet,
                )
            )
        return rows

    def transactions_with_names(self):
        names = dict(sorted(self.reverse_records_table(), reverse=True))
        columns = "transaction_hash block_timestamp from_address to_address"
        return [
            (*tx.take(columns), names.get(tx.from_address), names.get(tx.to_address))
            for tx in self.tables["chain_txs"]
        ]
