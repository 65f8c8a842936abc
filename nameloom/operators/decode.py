"""Decode tracked logs into typed events, driven by the event catalog.

There is no event-specific code: all expressions are generated from the layouts. Decoding is a filter and
a projection in native SQL, so it needs no shuffle and also works on streaming DataFrames.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nameloom.functions import abi
from nameloom.functions.sqltext import (
    case_when,
    constant_map,
    quote_identifier,
    literal,
    in_list,
)
from nameloom.sources.catalog import EventField, EventLayout, distinct_families

# Metadata columns that identify where an event was emitted.
ENVELOPE_COLUMNS = (
    "transaction_hash",
    "log_index",
    "block_number",
    "block_timestamp",
    "block_hash",
    "address",
)

# Fields that are decoded according to their semantics rather than their ABI type.
WEI_FIELDS = frozenset({"cost", "base_cost", "premium"})
TOKEN_ID_FIELDS = frozenset({"token_id", "token_ids"})
NUL_FREE_FIELDS = frozenset({"text_key", "text_value"})


def classify_logs(logs: DataFrame, layouts: Sequence[EventLayout]) -> DataFrame:
    """Add ``kind`` and ``event_name`` to tracked logs. Both are null if no layout matches."""

    def catalog_lookup_sql(attribute: str) -> str:
        entries = {
            layout.topic0 + layout.family: literal(getattr(layout, attribute))
            for layout in layouts
        }
        return f"{constant_map(entries)}[concat(get(topics, 0), family)] AS {attribute}"

    return logs.selectExpr(
        "*", catalog_lookup_sql("kind"), catalog_lookup_sql("event_name")
    )


def select_matching_logs(logs: DataFrame, layouts: Sequence[EventLayout]) -> DataFrame:
    """Return the tracked logs that match one of ``layouts``, classified but not decoded."""
    return classify_logs(
        logs.where(in_list("family", distinct_families(layouts))), layouts
    ).where("kind IS NOT NULL")


def decode(logs: DataFrame, layouts: Sequence[EventLayout]) -> DataFrame:
    """Decode matching tracked logs into events, with one typed column per field name in ``layouts``.

    A field is null if the event's kind does not define it or its data is missing or truncated. Catalyst
    prunes the expressions for fields that a job does not use.
    """
    return select_matching_logs(logs, layouts).selectExpr(
        "*", *typed_field_exprs(layouts)
    )


def drop_payload(events: DataFrame) -> DataFrame:
    """Prepare decoded events for storage by dropping the log columns that are only needed for decoding.

    Content hash events keep their ``data``, because that record is also published in raw form.
    """
    pruned = events.drop("topics", "transaction_index", "loaded_at")
    if "hash" not in pruned.columns:
        return pruned.drop("data")
    return pruned.withColumn(
        "data", F.expr("if(kind = 'contenthash_changed', data, NULL)")
    )


def field_head_sql(field: EventField) -> str:
    """Return SQL for the topic or data word in the field's slot."""
    if field.indexed:
        return f"get(topics, {field.slot})"
    return abi.word_at("data", field.slot * abi.WORD_BYTES)


def dynamic_content_sql(field: EventField) -> str:
    """Return SQL for the hex content that a dynamic field's offset points to."""
    return abi.content(
        "data", field_head_sql(field), abi.WORD_BYTES if field.shape == "list" else 1
    )


def typed_field_exprs(layouts: Sequence[EventLayout]) -> list[str]:
    """Build one aliased SQL expression over classified logs for each field name in ``layouts``.

    Kinds that store a field at the same position share one decoding expression. A field whose type
    differs between kinds is cast to string.
    """
    kinds_by_field_expr: dict[str, dict[tuple[str, str], list[str]]] = defaultdict(
        lambda: defaultdict(list)
    )
    for layout in layouts:
        for field in layout.fields:
            kinds_by_field_expr[field.name][_field_expr_and_type(field)].append(
                layout.kind
            )

    columns = []
    for name, kinds_by_expr in kinds_by_field_expr.items():
        has_single_type = len({sql_type for _, sql_type in kinds_by_expr}) == 1
        branches = {
            in_list("kind", kinds): expr if has_single_type else f"string({expr})"
            for (expr, _), kinds in kinds_by_expr.items()
        }
        columns.append(f"{case_when(branches)} AS {quote_identifier(name)}")
    return columns


def parameters(events: DataFrame, layouts: Sequence[EventLayout]) -> DataFrame:
    """Explode classified events into one row per field, with ``param_name`` and a string ``param_value``.

    The layouts are treated as data: each event is paired with its field descriptors, and a single
    expression decodes them all by ABI type, so the generated code does not grow with the catalog.
    """

    def field_struct_sql(field: EventField) -> str:
        return (
            f"struct({literal(field.name)} AS param_name, '{field.shape}' AS shape, "
            f"{field.indexed} AS indexed, {field.slot} AS slot)"
        )

    fields_by_kind = {
        layout.kind: f"array({', '.join(map(field_struct_sql, layout.fields))})"
        for layout in layouts
    }
    head = f"if(indexed, get(topics, slot), {abi.word_at('data', f'slot * {abi.WORD_BYTES}')})"
    content = abi.content("data", "head", f"if(shape = 'list', {abi.WORD_BYTES}, 1)")
    exprs_by_shape = {
        "topic": "head",
        "address": abi.address("head"),
        "string": abi.text("content"),
        "number": f"coalesce(string({abi.decode_decimal('head')}), {abi.add_hex_prefix('head')})",
        "bytes": abi.add_hex_prefix("content"),
        "word": abi.add_hex_prefix("head"),
        "bool": f"string({abi.decode_boolean('head')})",
        "list": "substring(regexp_replace(content, '.{64}', ',0x$0'), 2)",
    }
    value = case_when(
        {f"shape = '{shape}'": expr for shape, expr in exprs_by_shape.items()}
    )
    return (
        events.selectExpr("*", f"inline({constant_map(fields_by_kind)}[kind])")
        .selectExpr("*", f"{head} AS head")
        .selectExpr(
            "*", f"if(shape IN ('list', 'string', 'bytes'), {content}, NULL) AS content"
        )
        .selectExpr(*events.columns, "param_name", f"{value} AS param_value")
    )


def _field_expr_and_type(field: EventField) -> tuple[str, str]:
    """Return the SQL expression that decodes a field, and its SQL type."""
    head = field_head_sql(field)
    match field.shape:
        case "topic":
            return head, "string"
        case "address":
            return abi.address(head), "string"
        case "bool":
            return abi.decode_boolean(head), "boolean"
        case "number" if field.name in WEI_FIELDS:
            return abi.decode_decimal(head), "decimal(38,0)"
        case "number" if field.name not in TOKEN_ID_FIELDS:
            return abi.decode_long(head), "bigint"
        case "bytes":
            return abi.add_hex_prefix(dynamic_content_sql(field)), "string"
        case "string":
            text = abi.text(dynamic_content_sql(field))
            return (
                abi.strip_nuls(text) if field.name in NUL_FREE_FIELDS else text
            ), "string"
        case "list":
            is_numeric = (
                field.abi_type.startswith("uint") and field.name not in TOKEN_ID_FIELDS
            )
            item_expr, item_type = (
                (abi.decode_long("item"), "bigint")
                if is_numeric
                else (abi.add_hex_prefix("item"), "string")
            )
            return (
                f"transform({abi.words(dynamic_content_sql(field))}, item -> {item_expr})",
                f"array<{item_type}>",
            )
        case _:
            return abi.add_hex_prefix(head), "string"
