"""Sampling a training mix that meets target token shares on several dimensions at once, using DataFrame operations.

Tokens are summed per *cell*, a combination of one value from each dimension. Iterative proportional
fitting (Deming and Stephan, 1940) rakes the cells to all the marginal targets, and each document is sampled
with its cell's probability. The iteration runs only on the aggregated cells.

Each update increases a concave dual objective. When dimensions are strongly correlated, such as source and
language, plain sweeps converge very slowly, so every few sweeps a Newton step along the recent update directions
accelerates convergence. A direction along which the objective is unbounded proves that the targets are infeasible.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nameloom.llm.frames import (
    ColumnOrName,
    column,
    isolate_columns,
    null_to_empty,
    restore,
)
from nameloom.operators.joins import size_aware_join
from nameloom.sources.scratch import materialize

log = logging.getLogger(__name__)

# Number of sweeps batched into one query between convergence checks.
_SWEEPS_AT_A_TIME = 8
# Up to this many cells are raked in a single task, which saves two jobs per dimension and sweep. The sums are the same.
_CELLS_PER_TASK = 1_000_000
# Number of previous iterates to keep. Their differences from the current one are the Newton search directions.
_HISTORY_SIZE = 5
# Maximum change in a cell's log weight in one Newton step.
_MAX_STEP_SIZE = 8.0
# Numerical tolerance as a fraction of the sample, well above the rounding error of its sums.
_EPSILON = 1e-12


@dataclass(frozen=True)
class Tempered:
    """Target shares proportional to the corpus shares raised to ``exponent``: 1 preserves them, 0 makes them uniform.

    Null is treated as a regular value.
    """

    exponent: float


# Relative weights by value. The key None covers null and all unlisted values, which otherwise get zero weight.
Target = Mapping[str | None, float] | Tempered
# Adds a ``margin`` column: the sum of an amount over all cells with the same value on one axis.
_MarginalFn = Callable[[DataFrame, int, Column], DataFrame]


def mix_to_targets(
    documents: DataFrame,
    targets: Mapping[str, Target],
    tokens: ColumnOrName,
    sample_by: Sequence[ColumnOrName] = ("doc_id",),
    *,
    token_share: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Add each document's ``tokens``, its calibrated sampling ``probability`` and a ``sampled`` flag.

    ``targets`` maps each column to the share of sampled tokens that each of its values should have. The
    expected sample size is ``token_share`` of all tokens, capped at the tokens available in the targeted values.
    Sampling is without replacement, so a value with too few tokens for its share is included in full, the other
    values of that column fill the shortfall in proportion to their targets, and a warning is logged. If the
    targets are infeasible, the sample size is preserved, a warning reports the error, and the last column's
    targets are met most closely. The target of a value with no tokens is redistributed among the others.

    Sampling uses a hash of ``sample_by`` and ``seed``, so it is deterministic across runs and retries, and rows
    with equal values in those columns, including nulls, get the same draw. Null or negative token counts are
    treated as 0, and a cell with no tokens has probability 0. No text is read, and empty input gives empty output.
    Existing columns with the three output names are overwritten; all other columns are preserved.
    """
    working_df = isolate_columns(
        documents,
        tokens=F.greatest(column(tokens).cast("long"), F.lit(0)),
        draw=F.shiftrightunsigned(F.xxhash64(F.lit(seed), *sample_by), 11)
        / float(1 << 53),
        cell=F.array(
            *(_target_category(name, target) for name, target in targets.items())
        ),
    )
    cells = working_df.groupBy("cell").agg(F.sum("tokens").alias("tokens"))
    cell_probabilities = rake(cells, list(targets.values()), token_share)
    joined_df = size_aware_join(
        working_df,
        cell_probabilities,
        "cell",
        spread_by=["draw"],
        row_bytes=_estimate_row_bytes("cell"),
    )
    probability = F.coalesce("probability", F.lit(0.0))
    output_columns = {
        "tokens": "tokens",
        "probability": probability,
        "sampled": F.col("draw") < probability,
    }
    return restore(joined_df, documents, output_columns)


def rake(
    cells: DataFrame,
    targets: Sequence[Target],
    token_share: float,
    tolerance: float = 1e-6,
    max_sweeps: int | None = None,
) -> DataFrame:
    """Fit a sampling ``probability`` for each ``cell`` (an array with one value per target) from its ``tokens``.

    Iterates until every value's share of the expected sample is within ``tolerance`` of its target, or until the
    targets are proved infeasible and the sample has stabilised. There is no iteration limit unless ``max_sweeps`` is set.
    """
    cells = materialize(cells.where("tokens > 0"))
    num_cells, total_tokens = cells.selectExpr(
        "count(*)", "coalesce(sum(tokens), 0)"
    ).first()
    with_marginal = (
        _with_marginal_single_partition
        if num_cells <= _CELLS_PER_TASK
        else _with_marginal_distributed
    )
    axes = range(len(targets))
    cells = _with_demand(cells, targets, with_marginal)
    budget = min(
        token_share * total_tokens, cells.select(F.sum("tokens")).first()[0] or 0
    )
    if budget < token_share * total_tokens:
        log.warning(
            "the wanted values hold only %d of the %.0f tokens asked for",
            budget,
            token_share * total_tokens,
        )
    if budget <= 0:
        return cells.select("cell", F.lit(0.0).alias("probability"))
    for axis in axes:
        cells = _with_share(cells, axis, budget)
    state = _RakingState(cells, axes, budget, budget / total_tokens, with_marginal)
    infeasible = False
    for sweeps in count(_SWEEPS_AT_A_TIME, _SWEEPS_AT_A_TIME):
        max_error, sample_change = state.sweep()
        if max_error <= tolerance:
            return state.probabilities()
        if (
            infeasible
            and sample_change <= 1000 * tolerance
            or max_sweeps
            and sweeps >= max_sweeps
        ):
            break
        infeasible = infeasible or not state.jump()
    # Preserve the sample size even when the target shares are not met.
    reason = (
        "the corpus cannot meet all targets at once"
        if infeasible
        else f"raking stopped after {sweeps} sweeps"
    )
    log.warning("%s; a share is off by %.1f points", reason, 100 * state.restore_size())
    return state.probabilities()


def word_count(text: ColumnOrName) -> Column:
    """Count whitespace-separated words as a proxy for tokens. Null counts as 0."""
    return F.regexp_count(null_to_empty(text), F.lit(r"\S+"))


class _RakingState:
    """Per-cell solver state for raking.

    ``mass`` is a cell's token count as a fraction of the sample size. ``lift`` is its log weight: the sum of the logs
    of all scaling factors applied to its values. ``promise`` is the objective's linear term: the same sum, with each
    log weighted by the value's target sampling rate. The objective is ``sum(mass * (promise - _cost_sql(lift)))``.
    """

    def __init__(
        self,
        cells: DataFrame,
        axes: range,
        budget: float,
        start: float,
        with_marginal: _MarginalFn,
    ):
        self._axes = axes
        self._budget = budget
        self._with_margin = with_marginal
        fully_sampled = F.expr(" OR ".join(f"taken_{axis} = 1" for axis in axes))
        state = {
            "lift": F.lit(math.log(start)),
            "promise": math.log(start) * F.col("taken_0"),
        }
        history = {
            f"{name}_{lag}": value
            for name, value in state.items()
            for lag in range(_HISTORY_SIZE)
        }
        self._cells = cells.withColumns(
            {"mass": F.col("tokens") / budget, "whole": fully_sampled} | state | history
        )

    def probabilities(self) -> DataFrame:
        return self._cells.select(
            "cell", F.expr(_probability_sql("lift")).alias("probability")
        )

    def sweep(self) -> tuple[float, float]:
        """Run a batch of sweeps over all axes. Return the maximum share error and the sample fraction that changed."""
        for iteration in range(_SWEEPS_AT_A_TIME):
            if iteration in (0, _SWEEPS_AT_A_TIME - 1):
                self._remember()
            for axis in self._axes:
                step = f"ln(share_{axis} / greatest(margin, 1e-300))"
                updates = {
                    "lift": F.expr(f"lift + {step}"),
                    "promise": F.expr(f"promise + taken_{axis} * {step}"),
                }
                self._cells = self._with_sample_margin(self._cells, axis).withColumns(
                    updates
                )
        return self._measure()

    def jump(self) -> bool:
        """Take a Newton step with line search. Return False without stepping if the targets prove infeasible."""
        directions = [
            (f"(lift - lift_{lag})", f"(promise - promise_{lag})")
            for lag in range(_HISTORY_SIZE)
        ]
        gradient_exprs = [
            f"{linear_term} - {_probability_sql('lift')} * {log_weight}"
            for log_weight, linear_term in directions
        ]
        # A fully sampled cell has zero curvature, so use a small positive value to keep the step finite.
        hessian_exprs = [
            f"if(whole OR lift > 0, 1e-9, exp(lift)) * {a} * {b}"
            for a, _ in directions
            for b, _ in directions
        ]
        gradient, *hessian = np.reshape(
            self._totals(*gradient_exprs, *hessian_exprs), (-1, _HISTORY_SIZE)
        )
        coefficients = np.linalg.lstsq(np.array(hessian), gradient, rcond=1e-13)[
            0
        ].tolist()
        newton = [
            f"({' + '.join(map('{:.17e} * {}'.format, coefficients, deltas))})"
            for deltas in zip(*directions)
        ]

        max_delta = self._cells.selectExpr(f"max(abs({newton[0]}))").first()[0]
        step_sizes = [
            min(_MAX_STEP_SIZE / (max_delta or 1), 2) / 2**halvings
            for halvings in range(12)
        ]
        candidates = [
            (f"(lift + {step:e} * {newton[0]})", f"(promise + {step:e} * {newton[1]})")
            for step in step_sizes
        ]
        gains = [
            f"{linear_term} - promise - {_cost_sql(log_weight)} + {_cost_sql('lift')}"
            for log_weight, linear_term in candidates
        ]
        # Infeasibility check: along any direction, a sample can at best include all upweighted cells and no others.
        rays = [("lift", "promise"), *directions]
        violations = [
            f"{linear_term} - if(whole, {log_weight}, greatest({log_weight}, 0))"
            for log_weight, linear_term in rays
        ]
        totals = self._totals(*gains, *violations)
        if max(totals[len(gains) :]) > _EPSILON:
            return False
        best_gain, (log_weight, linear_term) = max(zip(totals, candidates))
        if best_gain > 0:
            self._cells = self._cells.withColumns(
                {"lift": F.expr(log_weight), "promise": F.expr(linear_term)}
            )
        return True

    def restore_size(self) -> float:
        """Rescale all weights to match the token budget, and return the maximum share error."""
        weighted_cells = self._cells.withColumn(
            "weight", F.expr("exp(if(whole, 30, least(lift, 30)))")
        )
        factor = _solve_scale_factor(weighted_cells, "weight", self._budget)
        self._cells = self._cells.withColumn("lift", F.col("lift") + math.log(factor))
        return self._measure()[0]

    def _remember(self) -> None:
        for name in ("lift", "promise"):
            names = [name, *(f"{name}_{lag}" for lag in range(_HISTORY_SIZE))]
            self._cells = self._cells.withColumns(
                dict(zip(names[1:], map(F.col, names)))
            )

    def _measure(self) -> tuple[float, float]:
        cells = self._cells.withColumn("gap", F.lit(0.0))
        for axis in self._axes:
            max_error = F.expr(f"greatest(gap, abs(margin - share_{axis}))")
            cells = self._with_sample_margin(cells, axis).withColumn("gap", max_error)
        self._cells = materialize(cells)
        sample_change = f"sum(mass * abs({_probability_sql('lift')} - {_probability_sql('lift_1')}))"
        return tuple(self._cells.selectExpr("max(gap)", sample_change).first())

    def _with_sample_margin(self, cells: DataFrame, axis: int) -> DataFrame:
        return self._with_margin(
            cells, axis, F.expr(f"mass * {_probability_sql('lift')}")
        )

    def _totals(self, *exprs: str) -> list[float]:
        return list(
            self._cells.selectExpr(*(f"sum(mass * ({expr}))" for expr in exprs)).first()
        )


def _probability_sql(log_weight: str) -> str:
    return f"if(whole, 1, exp(least({log_weight}, 0)))"


def _cost_sql(log_weight: str) -> str:
    """Return SQL for the cost term, whose derivative with respect to the log weight is the sampling probability."""
    return f"if(whole OR {log_weight} > 0, 1 + {log_weight}, exp({log_weight}))"


def _target_category(name: str, target: Target) -> Column:
    value = F.col(name).cast("string")
    return (
        value
        if isinstance(target, Tempered)
        else F.when(value.isin(list(target)), value)
    )


def _with_marginal_single_partition(
    cells: DataFrame, axis: int, amount: Column
) -> DataFrame:
    return cells.coalesce(1).withColumn(
        "margin", F.sum(amount).over(Window.partitionBy(f"value_{axis}"))
    )


def _with_marginal_distributed(
    cells: DataFrame, axis: int, amount: Column
) -> DataFrame:
    """Add ``margin`` by partial aggregation and a join, avoiding skew on hot keys such as a dominant language."""
    cells = materialize(cells.drop("margin"))
    join_key = f"value_{axis}"
    marginals = materialize(cells.groupBy(join_key).agg(F.sum(amount).alias("margin")))
    return size_aware_join(
        cells,
        marginals,
        join_key,
        spread_by=["cell"],
        row_bytes=_estimate_row_bytes(join_key),
    )


def _estimate_row_bytes(array_col: str) -> Column:
    return F.octet_length(F.to_json(array_col)) + 128


def _with_demand(
    cells: DataFrame, targets: Sequence[Target], with_marginal: _MarginalFn
) -> DataFrame:
    """Filter to targeted cells and add each axis's value, ``supply`` (its tokens) and ``demand`` (target per token)."""
    axes = range(len(targets))

    def target_weight(axis: int, target: Target) -> Column:
        if isinstance(target, Tempered):
            return F.col("margin") ** target.exponent
        cases = (
            F.when(F.col("cell")[axis].eqNullSafe(value), float(weight))
            for value, weight in target.items()
        )
        return F.coalesce(*cases, F.lit(0.0))

    # Wrap each value in a single-element array to make equality null-safe.
    cells = cells.withColumns(
        {f"value_{axis}": F.slice("cell", axis + 1, 1) for axis in axes}
    )
    for axis, target in enumerate(targets):
        cells = with_marginal(cells, axis, F.col("tokens")).withColumn(
            f"target_{axis}", target_weight(axis, target)
        )
    cells = cells.where(" AND ".join(f"target_{axis} > 0" for axis in axes))
    for axis in axes:
        cells = with_marginal(cells, axis, F.col("tokens")).withColumn(
            f"supply_{axis}", F.col("margin")
        )
    return materialize(
        cells.withColumns(
            {
                f"demand_{axis}": F.expr(f"target_{axis} / supply_{axis}")
                for axis in axes
            }
        )
    )


def _with_share(cells: DataFrame, axis: int, budget: float) -> DataFrame:
    """Add each value's ``share`` of the budget on one axis, and its target sampling rate as ``taken``."""
    tokens = F.col("tokens")
    demand = F.col(f"demand_{axis}")
    requested_rate = demand * budget / cells.select(F.sum(tokens * demand)).first()[0]
    shortfall = cells.select(
        F.sum(tokens * F.greatest(requested_rate - 1, F.lit(0.0)))
    ).first()[0]
    if round(shortfall):
        message = "scarce values of target %d are taken whole and fall %.0f tokens short, which the others make up"
        log.warning(message, axis + 1, shortfall)
    rate = F.least(
        (
            demand * _solve_scale_factor(cells, f"demand_{axis}", budget)
            if shortfall
            else requested_rate
        ),
        F.lit(1.0),
    )
    return cells.withColumns(
        {
            f"share_{axis}": rate * F.col(f"supply_{axis}") / budget,
            f"taken_{axis}": rate,
        }
    )


def _solve_scale_factor(cells: DataFrame, rate_col: str, budget: float) -> float:
    """Find the multiplier for ``rate_col`` at which the cells yield ``budget`` tokens, with rates capped at 1.

    Each pass caps the cells saturated by the current factor, then raises it so the others fill the remaining budget.
    """
    tokens, factor = F.col("tokens"), 0.0
    while True:
        is_capped = F.col(rate_col) * factor >= 1
        capped_tokens, uncapped_weight = cells.select(
            F.sum(F.when(is_capped, tokens)),
            F.sum(F.when(~is_capped, tokens * F.col(rate_col))),
        ).first()
        if (
            not uncapped_weight
            or (next_factor := (budget - (capped_tokens or 0)) / uncapped_weight)
            <= factor
        ):
            return factor
        factor = next_factor
