"""Tests for onboarding contracts listed in a table and extracting their logs."""

import pytest

from nameloom.operators import incremental
from nameloom.plans import derive, store, tables
from nameloom.sources.chain import ChainSource
from nameloom.sources.scratch import MAX_LOCAL_ROWS
from tests.support.compare import assert_rows_equal
from tests.support.plans import get_executed_plan

CONTRACT_COUNT = MAX_LOCAL_ROWS + 500


@pytest.mark.parametrize("broadcast_bytes", ["10m", "-1"])
def test_contract_table_and_list_select_same_logs(
    spark, configure, unruly_dir, broadcast_bytes
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": broadcast_bytes,
            "spark.sql.maxMetadataStringLength": "9999",
        }
    )
    source = ChainSource(spark, unruly_dir)
    marks = incremental.high_water_marks(
        derive.tracked_logs(source).where("block_timestamp < '2024-01-01'")
    )
    all_marks = {
        contract.family: marks["registry"] for contract in source.contracts()
    } | marks
    for known_marks in ({}, {"resolver": marks["resolver"]}, all_marks):
        logs_from_table = incremental.filter_logs_after_marks(
            source.logs(), source.contract_table(), known_marks
        )
        assert_rows_equal(
            logs_from_table,
            incremental.filter_logs_after_marks(
                source.logs(), source.contracts(), known_marks
            ),
        )
    assert "GreaterThan(block_number" in get_executed_plan(logs_from_table)
