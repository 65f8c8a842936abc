"""Tests for registration prices, premiums and expiry against hand-calculated values."""

from datetime import date

from nameloom.plans import holders, terms
from tests.support.chain import at, to_epoch_seconds, wallet
from tests.support.compare import assert_rows_equal
from tests.support.hashes import label_hash


def test_premium_is_amount_paid_above_base_cost(chain, run):
    chain.tick(2000)
    chain.register("abc", "2025-01-01", wei=2 * 10**18)
    chain.register("abcd", "2025-01-01", wei=1)
    periods = run(terms.registration_periods).select(
        "duration_years", "base_cost_usd", "premium", "premium_usd"
    )
    assert_rows_equal(periods, [(4.0, 2560.0, 0.72, 1440.0), (4.0, 640.0, 0.0, 0.0)])


def test_only_reported_premiums_are_populated_without_exchange_rate(chain, run):
    chain.register("abc", "2025-01-01")
    chain.renew("abc", "2026-01-01")
    chain.go_to("2021-01-01T00:00:01").tick(2000)
    periods = run(terms.registration_periods).select(
        "event", "eth_usd_rate", "premium", "premium_usd"
    )
    assert_rows_equal(
        periods, [("registered", None, None, None), ("renewed", None, 0.0, None)]
    )


def test_renewal_starts_at_event_time_and_backfills_migration_label(chain, run):
    chain.go_to("2020-02-01").emit(
        "name_migrated", label_hash("alice"), wallet(1), to_epoch_seconds("2022-01-01")
    )
    chain.go_to("2021-03-01").renew("alice", "2023-01-01")
    ledger = run(terms.registration_ledger).select(
        "event", "label", "start_time", "cost"
    )
    assert_rows_equal(
        ledger,
        [
            ("migrated", "alice", at("2020-02-01"), 0.0),
            ("renewed", "alice", at("2021-03-01"), 1.0),
        ],
    )


def test_name_is_released_exactly_ninety_days_after_expiry(chain, run):
    chain.register("gone", "2025-04-02T00:00:00")
    chain.register("kept", "2025-04-02T00:00:01")
    assert_rows_equal(run(terms.active_names).select("name"), [("kept.eth",)])
    assert run(terms.active_names, as_of=at("2025-06-30")).count() == 2


def test_monthly_counts_are_point_in_time_correct(chain, run):
    chain.go_to("2021-02-01").register("alice", "2021-03-01")
    chain.go_to("2021-06-01T00:00:01").renew("alice", "2030-01-01")
    counts = run(
        terms.active_names_by_month,
        first_month=date(2021, 1, 1),
        as_of=at("2021-07-15"),
    )
    expected_counts = [
        (0, 0, 0),
        (1, 0, 0),
        (0, 1, 0),
        (0, 1, 0),
        (0, 1, 0),
        (0, 0, 1),
        (1, 0, 0),
    ]
    assert_rows_equal(
        counts,
        [(date(2021, month, 1), *row) for month, row in enumerate(expected_counts, 1)],
    )


def test_gap_of_exactly_one_hour_does_not_end_burst(chain, run):
    for time in ["00:59:59", "01:59:59", "02:59:59", "04:00:00", "04:00:00"]:
        chain.go_to(f"2021-01-01T{time}").register("name", "2030-01-01")
    expected_burst = (
        wallet(1),
        at("2021-01-01T00:59:59"),
        at("2021-01-01T02:59:59"),
        3,
        3.0,
    )
    assert_rows_equal(run(holders.registration_bursts), [expected_burst])
