"""Extract the service's logs, calls and transactions from the full chain data.

A list of contracts is compiled to a filter on literals: one scan, no shuffle, and predicate pushdown to Parquet.
A DataFrame of contracts is joined instead. The functions that take logs also work on streaming DataFrames.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nameloom.functions import abi
from nameloom.functions.sqltext import any_of, constant_map, literal, in_list
from nameloom.operators.filters import filter_without_pushdown
from nameloom.operators.joins import bloom_prefilter, size_aware_join
from nameloom.operators.ordering import LOG_KEY
from nameloom.protocol import SET_NAME_SELECTOR
from nameloom.sources.catalog import Contract
from nameloom.sources.scratch import collect_bounded

_SELECTOR_BYTES = 4


def tracked_logs(
    logs: DataFrame,
    contracts: Sequence[Contract] | DataFrame,
    family_filters: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return the logs of ``contracts`` from their start times onwards, with ``family`` as the first column.

    ``family_filters`` maps families to additional SQL predicates, which are pushed down with the other filters.
    """
    if isinstance(contracts, DataFrame):
        return _join_logs_to_contracts(logs, contracts, family_filters or {})
    address_groups = defaultdict(list)
    for contract in contracts:
        address_groups[contract.family, contract.start_micros].append(contract.address)
    is_tracked = any_of(
        f"{in_list('address', addresses)} AND block_timestamp >= timestamp_micros({start})"
        f" AND ({(family_filters or {}).get(family, 'true')})"
        for (family, start), addresses in address_groups.items()
    )
    return logs.where(is_tracked).selectExpr(
        f"{_contract_family_sql('address', contracts)} AS family", "*"
    )


def filter_contract_transactions(
    transactions: DataFrame, contracts: Sequence[Contract]
) -> DataFrame:
    """Return the transactions sent to ``contracts``, regardless of start time, with the contract's ``family``."""
    matched = transactions.where(
        in_list("to_address", (contract.address for contract in contracts))
    )
    return matched.withColumn(
        "family", F.expr(_contract_family_sql("to_address", contracts))
    )


def filter_contract_traces(
    traces: DataFrame, contracts: Sequence[Contract]
) -> DataFrame:
    """Return the traces of calls to ``contracts``, including failed calls, with the ``action`` struct flattened."""
    matched = traces.where(
        in_list("action.to_address", (contract.address for contract in contracts))
    )
    return matched.selectExpr(
        "* EXCEPT (action)", "action.to_address", "action.input AS call_input"
    )


def set_name_calls(traces: DataFrame, contracts: Sequence[Contract]) -> DataFrame:
    """Extract the names set by successful calls to legacy resolvers that do not emit an event for them.

    The call arguments are a node, an offset and a string. The string is read from its standard position,
    directly after the offset. Calls that have truncated input or set an empty name are dropped.
    """
    calls = filter_contract_traces(
        traces, [contract for contract in contracts if contract.mine_calls]
    )
    name_hex = abi.dynamic_data_at("call_input", _SELECTOR_BYTES + 2 * abi.WORD_BYTES)
    successful_calls = calls.where(
        f"trace_type = 'call' AND error IS NULL AND call_input LIKE '{SET_NAME_SELECTOR}%'"
    )
    decoded = successful_calls.selectExpr(
        "block_number",
        "block_timestamp",
        "transaction_hash",
        "to_address AS resolver_address",
        f"{abi.add_hex_prefix(abi.word_at('call_input', _SELECTOR_BYTES))} AS node",
        f"{abi.strip_nuls(abi.text(name_hex))} AS domain_name",
        "'historical_trace' AS source",
    )
    return filter_without_pushdown(decoded, "domain_name != ''")


def _join_logs_to_contracts(
    logs: DataFrame, contracts: DataFrame, family_filters: Mapping[str, str]
) -> DataFrame:
    """Join logs to contracts, prefiltering unrelated logs at the scan and shuffling only if ``contracts`` is large."""
    families = [
        family
        for (family,) in collect_bounded(
            contracts.select("family").distinct(), "contract families"
        )
    ]
    conditions = {
        family: family_filters.get(family, "true") for family in sorted(families)
    }
    candidate_logs = bloom_prefilter(
        logs.where(any_of(conditions.values())), contracts, "address"
    )
    start_times = contracts.select("address", "family", "start_time")
    spread_by = () if logs.isStreaming else LOG_KEY
    return (
        size_aware_join(
            candidate_logs,
            start_times,
            "address",
            spread_by=spread_by,
            row_bytes=96,
            how="inner",
        )
        .where("block_timestamp >= start_time")
        .where(
            any_of(
                f"family = {literal(family)} AND ({condition})"
                for family, condition in conditions.items()
            )
        )
        .select("family", *logs.columns)
    )


def _contract_family_sql(address_col: str, contracts: Sequence[Contract]) -> str:
    """Return SQL that looks up the family of an address, assuming it belongs to one of ``contracts``."""
    family_by_address = {
        contract.address: literal(contract.family) for contract in contracts
    }
    if len(set(family_by_address.values())) <= 1:
        return next(iter(family_by_address.values()), "cast(NULL AS string)")
    return f"{constant_map(family_by_address)}[{address_col}]"
