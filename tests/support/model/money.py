"""Reference model for prices, registrations, expiry and wallets."""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter, defaultdict
from datetime import UTC, date, datetime, timedelta
from functools import cached_property
from itertools import combinations
from os.path import commonprefix

from nameloom.defaults import PRICE_POOL
from tests.support.hashes import ZERO_ADDRESS, label_hash
from tests.support.model.events import (
    AS_OF,
    GRACE_PERIOD,
    Row,
    group_by_key,
    latest_by_key,
    drop_nulls,
    total_cost,
)
from tests.support.model.names import ResolutionModel

REGISTRATION_KINDS = "registered_v3 registered_v4"
PAYMENT_KINDS = f"{REGISTRATION_KINDS} controller_renewed"
PERIOD_COLUMNS = (
    "transaction_hash log_index labelhash label event start_time end_time cost"
)


def in_eth(wei: int | None) -> float | None:
    return None if wei is None else wei / 1e18


def times(left: float | None, right: float | None) -> float | None:
    return None if None in (left, right) else left * right


def truncate_to_month(timestamp: datetime) -> date:
    return timestamp.date().replace(day=1)


def get_expiry_status(expiry: datetime | None, as_of: datetime = AS_OF) -> str:
    if expiry is None:
        return "unregistered"
    return (
        "registered"
        if expiry > as_of
        else "in_grace" if expiry > as_of - GRACE_PERIOD else "released"
    )


def is_one_edit_apart(a: str, b: str) -> bool:
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    prefix_len = len(commonprefix([a, b]))
    return a[prefix_len + (len(a) >= len(b)) :] == b[prefix_len + (len(b) >= len(a)) :]


class RevenueModel(ResolutionModel):
    @cached_property
    def ticks(self) -> list[tuple]:
        ticks = set()
        for sync in self.tables["pool_syncs"]:
            reserves = [
                int(text)
                for text in sync.take("reserve0 reserve1")
                if re.fullmatch("[0-9]{1,38}", text or "")
            ]
            if (
                sync.contract_address == PRICE_POOL
                and len(reserves) == 2
                and all(reserves)
            ):
                ticks.add(
                    (
                        *sync.take("block_timestamp block_number log_index"),
                        1e12 * reserves[0] / reserves[1],
                    )
                )
        return sorted(ticks)

    def rate(self, as_of: datetime) -> float | None:
        index = bisect_right(self.ticks, as_of, key=lambda tick: tick[0])
        return self.ticks[index - 1][-1] if index else None

    def price_ticks(self):
        return [
            (block, log_index, timestamp, price)
            for timestamp, block, log_index, price in self.ticks
        ]

    @cached_property
    def ledger(self) -> list[Row]:
        rows, labels = [], {}
        for event in self.events(f"{PAYMENT_KINDS} name_migrated"):
            if not event.labelhash:
                continue
            kind = "registered"
            name = event.name
            amounts = (total_cost(event), event.base_cost, event.premium)
            if event.kind == "controller_renewed":
                kind = "renewed"
                amounts = (event.cost, event.cost, 0)
            if event.kind == "name_migrated":
                kind = "migrated"
                name = self.dictionary.get(event.labelhash)
                amounts = (0, None, None)
            if name is not None:
                labels[event.labelhash] = name
            row = Row(event, event=kind, start_time=event.block_timestamp)
            row.update(zip(["cost", "base_cost", "premium"], map(in_eth, amounts)))
            if event.expires is not None and event.expires < 253402300800:
                row["end_time"] = datetime.fromtimestamp(event.expires, UTC)
            rows.append(row)
        return [Row(row, label=labels.get(row.labelhash)) for row in rows]

    @cached_property
    def periods(self) -> list[Row]:
        rows = []
        for entry in self.ledger:
            years = (
                entry.end_time
                and int((entry.end_time - entry.start_time) / timedelta(days=1))
                / 365.25
            )
            annual_usd = {3: 640, 4: 160}.get(len(entry.label or ""), 5)
            rate = self.rate(entry.start_time)
            row = Row(
                entry,
                years=years,
                yearly=annual_usd,
                list_usd=times(annual_usd, years),
                rate=rate,
            )
            if row.premium is None and None not in row.take("cost list_usd rate"):
                row["premium"] = max(0, row.cost - row.list_usd / row.rate)
            rows.append(
                Row(
                    row,
                    premium_usd=times(row.premium, row.rate),
                    month=truncate_to_month(row.start_time),
                )
            )
        return rows

    def registration_ledger(self):
        return [
            entry.take(f"{PERIOD_COLUMNS} base_cost premium") for entry in self.ledger
        ]

    def registration_periods(self):
        columns = PERIOD_COLUMNS.replace("start_time", "start_time start_time")
        return [
            period.take(f"{columns} years yearly list_usd rate premium premium_usd")
            for period in self.periods
        ]

    def periods_with_daily_prices(self):
        prices = dict(
            row.take("price_date eth_usd") for row in self.tables["daily_prices"]
        )
        priced = [
            (entry, prices.get(entry.start_time.date()))
            for entry in self.ledger
            if entry.event != "migrated"
        ]
        return [
            (*entry.take(PERIOD_COLUMNS), price, times(entry.cost, price))
            for entry, price in priced
        ]

    def periods_with_transactions(self):
        txs = defaultdict(
            Row, {tx.transaction_hash: tx for tx in self.tables["chain_txs"]}
        )
        tx_columns = "from_address to_address gas_used gas_price"
        return [
            period.take(f"{PERIOD_COLUMNS} rate")
            + txs[period.transaction_hash].take(tx_columns)
            for period in self.periods
        ]

    def monthly_revenue(self):
        rows = []
        for key, periods in group_by_key(self.periods, "month event yearly").items():
            counts = (
                len(periods),
                len({p.labelhash for p in periods}),
                sum(p.rate is None for p in periods),
            )
            amounts = zip(
                *((p.cost, times(p.cost, p.rate), p.premium_usd) for p in periods)
            )
            rows.append(
                (*key, *counts, *(sum(drop_nulls(column)) for column in amounts))
            )
        return rows

    def earned_revenue(self):
        payments = []
        for rows in group_by_key(self.periods, "labelhash").values():
            for previous_end, row in zip([None, *(row.end_time for row in rows)], rows):
                is_extension = (
                    row.event == "renewed"
                    and previous_end
                    and previous_end > row.start_time
                )
                payments += (
                    [Row(row, begins=previous_end if is_extension else row.start_time)]
                    if row.cost
                    else []
                )

        def prorate_cost(row: Row, start: datetime, end: datetime) -> float:
            if not row.end_time or row.end_time <= row.begins:
                return row.cost * (start <= row.start_time < end)
            return row.cost * max(
                (min(end, row.end_time) - max(start, row.begins))
                / (row.end_time - row.begins),
                0,
            )

        payment_times = sorted(row.start_time for row in payments)
        monthly_rows = []
        start = datetime(payment_times[0].year, payment_times[0].month, 1, tzinfo=UTC)
        while start <= payment_times[-1]:
            end = (start + timedelta(days=31)).replace(day=1)
            payments_to_date = [row for row in payments if row.start_time < end]
            totals = (
                sum(row.cost for row in payments_to_date if row.start_time >= start),
                sum(prorate_cost(row, start, end) for row in payments_to_date),
                sum(
                    prorate_cost(row, start, end) * (self.rate(row.start_time) or 0)
                    for row in payments_to_date
                ),
                sum(
                    prorate_cost(row, end, datetime.max.replace(tzinfo=UTC))
                    for row in payments_to_date
                ),
            )
            monthly_rows.append((start.date(), *totals))
            start = end
        return monthly_rows

    def expiries(self, as_of: datetime | None = None) -> dict[str, datetime]:
        entries = [
            entry
            for entry in self.ledger
            if entry.end_time and not (as_of and entry.start_time > as_of)
        ]
        return {
            key[0]: max(entry.end_time for entry in group)
            for key, group in group_by_key(entries, "labelhash").items()
        }

    def active_names(self):
        names = {
            entry.labelhash: f"{entry.label}.eth"
            for entry in self.ledger
            if entry.label
        }
        return [
            (key, names.get(key), end)
            for key, end in self.expiries().items()
            if get_expiry_status(end) != "released"
        ]

    def active_names_by_month(self):
        rows = []
        for month_offset in range(5, 79):
            month_start = datetime(
                2019 + month_offset // 12, month_offset % 12 + 1, 1, tzinfo=UTC
            )
            counts = Counter(
                get_expiry_status(expiry, month_start)
                for expiry in self.expiries(month_start).values()
            )
            rows.append(
                (
                    month_start.date(),
                    counts["registered"],
                    counts["in_grace"],
                    counts["released"],
                )
            )
        return rows

    def active_registry(self):
        active_rows = self.active_names()
        hashes = {row[0] for row in active_rows}
        names = set(drop_nulls(row[1] for row in active_rows))
        return [
            row for row in self.registry_table() if row[-1] in names or row[0] in hashes
        ]

    def active_resolutions(self):
        names = set(drop_nulls(name for _, name, _ in self.active_names()))
        return [
            row
            for row in self.resolutions_table()
            if row[1] in names or row[2] not in (None, ZERO_ADDRESS)
        ]

    def word_availability(self):
        expiries = self.expiries()
        hashes = {
            row.name: label_hash(row.name)
            for row in self.tables["wordlist"]
            if row.name
        }
        return [
            (word, key, expiries.get(key), get_expiry_status(expiries.get(key)))
            for word, key in hashes.items()
        ]

    def subname_status(self):
        expiries = self.expiries()
        return [
            (
                node,
                ancestor.node,
                depth,
                expiries.get(ancestor.label),
                get_expiry_status(expiries.get(ancestor.label)),
            )
            for node in self.tree
            for depth, ancestor in enumerate(self.chain(node))
            if depth and ancestor.parent_type == "eth"
        ]

    def dangling_addresses(self):
        expiries = self.expiries()
        return [
            (node, addr, ancestor.node, depth, expiries[ancestor.label])
            for node, _, addr, *_ in self.resolutions_table()
            for depth, ancestor in enumerate(self.chain(node))
            if addr not in (None, ZERO_ADDRESS)
            and ancestor.parent_type == "eth"
            and get_expiry_status(expiries.get(ancestor.label)) == "released"
        ]

    @cached_property
    def spells(self) -> dict[tuple, Row]:
        """The first ledger entry and totals of each registration spell, keyed by label hash and spell number."""
        spell_counts, numbered_entries = Counter(), []
        for entry in self.ledger:
            spell_counts[entry.labelhash] += entry.event != "renewed"
            numbered_entries.append(
                Row(entry, number=spell_counts[entry.labelhash] or None)
            )
        return {
            key: Row(
                entries[0],
                last_end=max(
                    drop_nulls(entry.end_time for entry in entries), default=None
                ),
                renewals=len(entries) - 1,
                total=sum(drop_nulls(entry.cost for entry in entries)),
            )
            for key, entries in group_by_key(
                numbered_entries, "labelhash number"
            ).items()
        }

    def registration_spells(self):
        columns = "labelhash number event start_time end_time last_end renewals total"
        return [spell.take(columns) for spell in self.spells.values()]

    def reregistrations(self):
        rows = []
        for (labelhash, spell_no), spell in self.spells.items():
            if spell.event == "registered" and (
                previous := self.spells.get((labelhash, spell_no - 1))
            ):
                gap_days = previous.last_end and int(
                    (spell.start_time - previous.last_end) / timedelta(days=1)
                )
                spell_values = spell.take("labelhash number name start_time owner cost")
                rows.append(
                    (*spell_values, previous.owner, previous.last_end, gap_days)
                )
        return rows

    def renewal_cohorts(self):
        cohorts = defaultdict(Counter)
        for (
            _,
            _,
            first_event,
            started_at,
            first_end,
            _,
            renewals,
            _,
        ) in self.registration_spells():
            due = get_expiry_status(first_end) == "released"
            cohorts[truncate_to_month(started_at), first_event].update(
                all=1, due=int(due), renewed=int(due and renewals > 0)
            )
        return [
            (
                *key,
                counts["all"],
                counts["due"],
                counts["renewed"],
                counts["renewed"] / counts["due"] if counts["due"] else None,
            )
            for key, counts in cohorts.items()
        ]

    def token_holders(self):
        active_hashes = {labelhash for labelhash, _, _ in self.active_names()}
        transfers = latest_by_key(
            self.events("registrar_transfer"), "labelhash"
        ).values()
        counts = Counter(
            t.to_address
            for t in transfers
            if t.labelhash in active_hashes and t.to_address not in (None, ZERO_ADDRESS)
        )
        return [
            (
                holder,
                name_count,
                name_count / counts.total(),
                1 + sum(other > name_count for other in counts.values()),
            )
            for holder, name_count in counts.items()
        ]

    def registration_bursts(self):
        rows = []
        for (owner,), events in group_by_key(
            self.events(REGISTRATION_KINDS), "owner"
        ).items():
            bursts = [[]]
            for event in events:
                if bursts[-1] and event.block_timestamp - bursts[-1][
                    -1
                ].block_timestamp > timedelta(hours=1):
                    bursts.append([])
                bursts[-1].append(event)
            for burst in (burst for burst in bursts if len(burst) >= 3):
                cost = in_eth(sum(drop_nulls(map(total_cost, burst))))
                rows.append(
                    (
                        owner,
                        burst[0].block_timestamp,
                        burst[-1].block_timestamp,
                        len(burst),
                        cost,
                    )
                )
        return rows

    def buyer_profiles(self):
        return [
            (
                owner,
                len(events),
                len({e.block_timestamp.date() for e in events}),
                in_eth(sum(drop_nulls(costs))),
            )
            for (owner,), events in group_by_key(
                self.events(REGISTRATION_KINDS), "owner"
            ).items()
            for costs in [map(total_cost, events)]
        ]

    def lookalike_labels(self):
        labels = sorted(
            {
                event.name
                for event in self.events(PAYMENT_KINDS)
                if len(event.name or "") >= 5
            }
        )
        pairs = [pair for pair in combinations(labels, 2) if is_one_edit_apart(*pair)]
        return [(a, b, "replace" if len(a) == len(b) else "insert") for a, b in pairs]

    def wallet_clusters(self):
        clusters = {}
        for event in self.events("registrar_transfer"):
            wallets = {event.from_address, event.to_address} - {
                None,
                ZERO_ADDRESS,
                *self.contracts,
            }
            if len(wallets) == 2:
                merged_cluster = set().union(
                    *(clusters.get(wallet, {wallet}) for wallet in wallets)
                )
                clusters.update(dict.fromkeys(merged_cluster, merged_cluster))
        return [
            (wallet, min(cluster), len(cluster)) for wallet, cluster in clusters.items()
        ]

    @cached_property
    def interactions(self) -> list[Row]:
        return [
            Row(
                tx,
                family=self.contracts[tx.to_address].family,
                month=truncate_to_month(tx.block_timestamp),
            )
            for tx in self.tables["chain_txs"]
            if tx.to_address in self.contracts
        ]

    def contract_interactions(self):
        columns = "transaction_hash family block_number block_timestamp from_address to_address"
        return [
            tx.take(f"{columns} value_wei gas_used gas_price")
            for tx in self.interactions
        ]

    def gas_spend_usd(self):
        rows = []
        for key, txs in group_by_key(self.interactions, "month family").items():
            fees = [in_eth(times(tx.gas_used, tx.gas_price)) for tx in txs]
            rates = [self.rate(tx.block_timestamp) for tx in txs]
            counts = len(txs), len({tx.from_address for tx in txs}), rates.count(None)
            rows.append(
                (
                    *key,
                    *counts,
                    sum(drop_nulls(fees)),
                    sum(drop_nulls(map(times, fees, rates))),
                )
            )
        return rows

    def stream_priced_registrations(self):
        columns = (
            "transaction_hash log_index kind labelhash name block_timestamp cost rate"
        )
        return [
            (*p.take(columns), times(p.cost, p.rate))
            for p in self.periods
            if p.event != "migrated"
        ]
