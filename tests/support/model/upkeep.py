"""Reference model for rebuilds, refreshes and streaming jobs."""

from __future__ import annotations

from collections import Counter
from datetime import UTC, datetime, timedelta

from tests.support.hashes import ZERO_ADDRESS
from tests.support.model.events import AS_OF, Row, group_by_key, drop_nulls, total_cost
from tests.support.model.names import ResolutionModel, newest

RUN_TIMES = [
    datetime(*day, tzinfo=UTC) for day in [(2022, 7, 1), (2024, 1, 1), (9999, 1, 1)]
]
FORK_TIME = datetime(2025, 6, 1, tzinfo=UTC)


def compute_payment_totals(rows: list[Row]) -> tuple:
    payers, amounts, timestamps = zip(
        *(row.take("from_address value_wei block_timestamp") for row in rows)
    )
    return (
        len(rows),
        len(set(payers)),
        sum(map(int, amounts)) / 1e18,
        min(timestamps),
        max(timestamps),
    )


def simulate_incremental_appends(
    logs: list[Row],
    run_times: list[datetime],
    arrival_column: str,
    group_columns: str,
    watermark_columns: str,
) -> list[Row]:
    """Return the rows stored after each run appends the available logs that exceed their group's high watermarks."""
    stored_logs = []
    for run_no, run_time in enumerate(run_times, 1):
        watermarks = {
            key: newest(rows, watermark_columns)
            for key, rows in group_by_key(stored_logs, group_columns).items()
        }
        for log in logs:
            exceeds_watermarks = all(
                value > watermark
                for value, watermark in zip(
                    log.take(watermark_columns),
                    watermarks.get(log.take(group_columns), ()),
                )
            )
            if log[arrival_column] < run_time and exceeds_watermarks:
                stored_logs.append(Row(log, run_no=run_no))
    return stored_logs


class MaintenanceModel(ResolutionModel):
    def _raw_store(self, run_times=RUN_TIMES, arrival_column="loaded_at") -> list[Row]:
        return simulate_incremental_appends(
            self.tracked,
            run_times,
            arrival_column,
            "family",
            "block_timestamp block_number",
        )

    def _with_logs(self, logs: list[Row]):
        return type(self)(self.folder, logs)

    def _resolver_blocks(self, cutoff: datetime) -> list[int]:
        return [
            log.block_number
            for log in self.tracked
            if log.family == "resolver" and log.block_timestamp < cutoff
        ]

    def outputs(self) -> dict[str, list]:
        """Return the rows of the five output tables, keyed by table name."""
        return {
            "registry": self.registry_table(),
            "resolvers": self.resolvers_table(),
            "resolutions": self.resolutions_table(),
            "reverse_records": self.reverse_records_table(),
            "registration_periods": self.registration_periods(),
        }

    def full_rebuild(self):
        key_positions = {"resolvers": 1, "registration_periods": 2}
        return [
            (name, len(rows), len({row[key_positions.get(name, 0)] for row in rows}))
            for name, rows in {
                "label_dict": self.load_label_dict(),
                **self.outputs(),
            }.items()
        ]

    def incremental_refresh(self):
        counts = []
        for run_no in (1, 2, 3):
            logs = self._raw_store(RUN_TIMES[:run_no], "block_timestamp")
            tables = {"raw_logs": logs, **self._with_logs(logs).outputs()}
            counts += [(run_no, name, len(rows)) for name, rows in tables.items()]
        return counts

    def _before(self, cutoff: datetime):
        return self._with_logs(
            [log for log in self.logs if log.block_timestamp < cutoff]
        )

    def atomic_republish(self):
        old = self._before(RUN_TIMES[1]).outputs()
        new = self.outputs()
        return [
            (
                run_no,
                name,
                writer_run_no,
                len((old if writer_run_no == 1 else new)[name]),
            )
            for name in new
            for run_no, writer_run_no in enumerate(
                (1, 2, 2) if name in ("resolvers", "registry") else (1, 1, 3), 1
            )
        ]

    def published_views(self):
        counts = []
        for run_no, model in enumerate([self._before(RUN_TIMES[1]), self], 1):
            counts += [
                (run_no, *row) for row in model.full_rebuild() if row[0] != "label_dict"
            ]
            nodes_by_view = {
                "view_registry": [row[0] for row in model.active_registry()],
                "view_resolvers": [row[1] for row in model.nonempty_resolvers()],
                "view_resolutions": [row[0] for row in model.active_resolutions()],
            }
            counts += [
                (run_no, name, len(keys), len(set(keys)))
                for name, keys in nodes_by_view.items()
            ]
        return counts

    def version_retention(self):
        row_counts = {
            (run_no, name): count for run_no, name, count in self.incremental_refresh()
        }
        rows = []
        for name in ("raw_logs", *self.outputs()):
            current_count = row_counts[3, name]
            previous_count = row_counts[2, name]
            total_count = (
                current_count if name == "raw_logs" else current_count + previous_count
            )
            rows += [
                (1, name, current_count, previous_count, total_count),
                (2, name, current_count, None, current_count),
            ]
        return rows

    def restore_from_backup(self):
        caught_up = self._with_logs(
            self._raw_store([FORK_TIME, RUN_TIMES[-1]], "block_timestamp")
        )
        counts = []
        for phase, model in {
            "restored": self.without_blocks_from(FORK_TIME),
            "caught_up": caught_up,
        }.items():
            tables = dict(
                raw_logs=model.tracked,
                set_name_calls=model.set_name_calls(),
                label_dict=self.dictionary,
            )
            counts += [
                (phase, name, len(rows))
                for name, rows in (tables | model.outputs()).items()
            ]
        return counts

    def refresh_audit(self):
        rows = []
        for run_no, model in enumerate(map(self._before, RUN_TIMES), 1):
            events, row_count = model._family("controller"), len(
                model.resolvers_table()
            )
            groups = events, [
                event for event in events if event.kind == "registered_v4"
            ]
            costs = (sum(drop_nulls(map(total_cost, group))) / 1e18 for group in groups)
            rows.append(
                (run_no, *map(len, groups), *costs, row_count, row_count, 0, row_count)
            )
        return rows

    def without_blocks_from(self, fork_time: datetime):
        """Return a model that excludes logs and calls at or after ``fork_time``."""
        model = self._before(fork_time)
        model.tables["chain_traces"] = [
            trace
            for trace in self.tables["chain_traces"]
            if trace.block_timestamp < fork_time
        ]
        return model

    def reorg_rollback(self):
        changes = []
        rolled_back = self.without_blocks_from(FORK_TIME).outputs()
        for name, rows in self.outputs().items():
            key_length = 1 if name in ("registry", "resolutions") else 2
            old, new = (
                {"/".join(map(str, row[:key_length])): row for row in snapshot}
                for snapshot in (rows, rolled_back[name])
            )
            changes += [
                (
                    name,
                    key,
                    (
                        "removed"
                        if key not in new
                        else "restored" if key not in old else "reverted"
                    ),
                )
                for key in {*old, *new}
                if old.get(key) != new.get(key)
            ]
        return changes

    def with_missed_resolvers(self):
        """Return a model with the untracked resolvers added to its contract list."""
        model = self._with_logs(self.logs)
        for address in {event.resolver for event in self.events("new_resolver")} - {
            None,
            ZERO_ADDRESS,
            *self.contracts,
        }:
            logs = [log for log in self.logs if log.address == address]
            if any(
                log.topics and ("resolver", log.topics[0]) in self.layouts
                for log in logs
            ):
                start = min(log.block_timestamp for log in logs)
                model.contracts[address] = Row(
                    address=address,
                    family="resolver",
                    start_time=start,
                    mine_calls=False,
                )
        return model

    def onboard_resolvers(self):
        existing_nodes = {row[0] for row in self.resolutions_table()}
        resolvers = dict(row[:2] for row in self.registry_resolvers())
        added_rows = [
            row
            for row in self.with_missed_resolvers().resolutions_table()
            if row[0] not in existing_nodes
        ]
        return [(node, resolvers[node], *rest) for node, *rest in added_rows]

    def address_history(self):
        versions = []
        for (node,), events in group_by_key(
            self.events("new_resolver addr_changed"), "node"
        ).items():
            resolver, addr_by_resolver, changes = None, {}, [(None,)]
            for event in events:
                if event.kind == "new_resolver":
                    resolver = event.resolver
                else:
                    addr_by_resolver[event.address] = (
                        None if event.addr == ZERO_ADDRESS else event.addr
                    )
                if addr_by_resolver.get(resolver) != changes[-1][0]:
                    changes.append(
                        (
                            addr_by_resolver.get(resolver),
                            event.kind,
                            event.block_timestamp,
                        )
                    )
            end_times = [*(change[2] for change in changes[2:]), None]
            versions += [
                (node, version_no, *change, end)
                for version_no, (change, end) in enumerate(
                    zip(changes[1:], end_times), 1
                )
            ]
        return versions

    def payments_by_name(self):
        payments = [
            Row(tx, node=node)
            for node, _, addr, _, valid_from, valid_to in self.address_history()
            for tx in self.tables["chain_txs"]
            if addr and tx.to_address == addr and tx.value_wei > 0
            if valid_from <= tx.block_timestamp
            and (valid_to is None or tx.block_timestamp < valid_to)
        ]
        return [
            (node, *compute_payment_totals(rows))
            for (node,), rows in group_by_key(payments, "node").items()
        ]

    def stray_payments(self):
        versions = [
            version
            for version in self.address_history()
            if version[2] and version[4] != version[5]
        ]
        rows = []
        for node, version_no, addr, _, _, valid_to in (v for v in versions if v[5]):
            reuse_times = [
                v[4]
                for v in versions
                if (v[0], v[2]) == (node, addr) and v[1] > version_no
            ]
            window_end = min([valid_to + timedelta(days=30), *reuse_times])
            payments = (
                tx
                for tx in self.tables["chain_txs"]
                if tx.to_address == addr and tx.value_wei > 0
            )
            if stale_payments := [
                tx for tx in payments if valid_to <= tx.block_timestamp < window_end
            ]:
                rows.append(
                    (
                        node,
                        version_no,
                        addr,
                        valid_to,
                        *compute_payment_totals(stale_payments),
                    )
                )
        return rows

    def scheduled_stage_refresh(self):
        return self._with_logs(self._raw_store(RUN_TIMES[1:])).resolutions_table()

    def dataset_backup(self):
        row_counts = Counter(
            {f"raw_{contract.family}": 0 for contract in self.contracts.values()}
        )
        row_counts.update(f"raw_{log.family}" for log in self.tracked)
        row_counts.update(
            label_dict=len(self.dictionary), set_name_calls=len(self.set_name_calls())
        )
        return [(name, count, count) for name, count in row_counts.items()]

    def extract_logs_incremental(self):
        columns = (
            "family transaction_hash log_index block_number block_timestamp run_no"
        )
        return [log.take(columns) for log in self._raw_store()]

    def late_log_backfill(self):
        key = "transaction_hash log_index"
        stored_logs = group_by_key(self._raw_store(), key)
        late_logs = [log for log in self.unique if log.take(key) not in stored_logs]
        return [
            log.take(f"{key} family block_number block_timestamp loaded_at")
            for log in late_logs
        ]

    def registrar_events_append(self):
        kinds = "name_migrated", "registrar_registered", "registrar_renewed"
        events = [log for log in self.tracked if log.kind in kinds]
        columns = "kind transaction_hash log_index block_timestamp labelhash owner expires run_no"
        return [
            event.take(columns)
            for event in simulate_incremental_appends(
                events, RUN_TIMES, "loaded_at", "kind", "block_timestamp"
            )
        ]

    def ingest_checkpoint(self):
        rows = [(0, "initialized", 0, 0, 0, 0)]
        for blocks in map(self._resolver_blocks, RUN_TIMES):
            totals = len(set(blocks)), len(blocks) - rows[-1][-1], len(blocks)
            rows.append((len(rows), "completed", max(blocks, default=None), *totals))
        return rows

    def ingest_lag(self):
        recent_blocks = [
            log.block_number
            for log in self.logs
            if log.block_timestamp > AS_OF - timedelta(days=2)
        ]
        head = max(recent_blocks, default=None)
        last_processed = max(self._resolver_blocks(RUN_TIMES[1]), default=0)
        return [
            (
                head,
                last_processed,
                max(head - last_processed, 0) if recent_blocks else 0,
            )
        ]

    def resolution_changes(self):
        previous_model = self._before(RUN_TIMES[1])
        old, new = (
            {row[0]: row[1:] for row in model.resolutions_table()}
            for model in (previous_model, self)
        )
        null_row = (None,) * 4
        return [
            (node, change_type, old.get(node, null_row)[1], *new.get(node, null_row))
            for node in {*old, *new}
            if old.get(node) != new.get(node)
            for change_type in [
                (
                    "added"
                    if node not in old
                    else "removed" if node not in new else "changed"
                )
            ]
        ]

    def stream_ingest(self):
        columns = "transaction_hash log_index block_timestamp address family kind node labelhash owner"
        return [log.take(columns) for log in self.tracked]

    def stream_dedupe(self):
        columns = "transaction_hash log_index family block_number block_timestamp address data topics"
        return [log.take(columns) for log in self.unique]

    def stream_latest_addresses(self):
        return self.resolver_eth_addresses()

    def stream_registry_upsert(self):
        sources = self.registry_owners(), self.registry_resolvers()
        owners, resolvers = (
            {node: (address or ZERO_ADDRESS, time) for node, address, time, *_ in rows}
            for rows in sources
        )
        defaults = ZERO_ADDRESS, None
        return [
            (node, *owners.get(node, defaults), *resolvers.get(node, defaults))
            for node in {*owners, *resolvers}
        ]

    def stream_daily_activity(self):
        daily_groups = group_by_key(
            (Row(log, day=log.block_timestamp.date()) for log in self.unique),
            "day kind",
        )
        blocks_by_key = {
            key: [event.block_number for event in events]
            for key, events in daily_groups.items()
        }
        return [
            (*key, len(blocks), min(blocks), max(blocks))
            for key, blocks in blocks_by_key.items()
        ]
