"""Tests for recognizing revenue over the registration term each payment covers."""

from datetime import date

from nameloom.plans.terms import earned_revenue
from tests.support.chain import to_epoch_seconds, wallet
from tests.support.compare import assert_rows_equal
from tests.support.hashes import label_hash

WEI_PER_ETH = 10**18


def test_renewal_revenue_is_deferred_until_previous_term_ends(chain, run):
    chain.go_to("2021-01-22").register("alice", "2021-03-01", 38 * WEI_PER_ETH)
    chain.emit(
        "name_migrated", label_hash("older"), wallet(1), to_epoch_seconds("9000-01-01")
    )
    chain.go_to("2021-02-01").tick(1000)
    chain.renew("alice", "2021-04-11", 82 * WEI_PER_ETH)
    chain.renew("older", "9001-01-01", 7 * WEI_PER_ETH)
    chain.go_to("2021-05-31").register("ended", "2020-01-01", 5 * WEI_PER_ETH)
    chain.go_to("2021-08-01").register("gratis", "2030-01-01", 0)
    chain.tables["chain_logs"] *= 2
    monthly_totals = [
        (38, 10, 0, 28),
        (89, 28, 0, 89),
        (0, 62, 62_000, 27),
        (0, 20, 20_000, 7),
        (5, 5, 5000, 7),
    ]
    assert_rows_equal(
        run(earned_revenue),
        [
            (date(2021, month, 1), *totals)
            for month, totals in enumerate(monthly_totals, 1)
        ],
    )


def test_earned_revenue_is_empty_without_payments(run):
    assert run(earned_revenue).collect() == []
