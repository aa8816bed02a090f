"""Recompute statuses over a full run history, where each new status feeds the trend of later runs.

This is a sequential fold with a small state. DEGRADED never depends on the trend, so a run only needs to know which
of the previous seven runs were GOOD: one of 128 bitmasks. Each block of runs is therefore reduced to a transition
table from start state to end state. The tables are composed, and all blocks are then replayed in parallel from
their actual start states.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from lapsewatch.functions import health
from lapsewatch.functions.literals import double, case_when
from lapsewatch.operators.ordered import BLOCK_ROWS, with_lookback_columns
from lapsewatch.operators.run_history import RUN_ORDER
from lapsewatch.session import checkpoint
from lapsewatch.settings import LIMITS, HealthLimits


def replay_statuses(
    runs: DataFrame, limits: HealthLimits = LIMITS, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Recompute ``trend`` and ``status`` for each ``run_id`` using only drift and anomaly rate."""
    lookback = limits.trend_runs
    blocks = _with_required_good_count(runs, limits, block_rows)

    def compute_transitions(block: pa.Table) -> pa.Table:
        required_counts = block.sort_by("position")["good_needed"].to_pylist()
        block_id = block["block"][0].as_py()
        # Transitions are monotonic (more GOOD runs never worsen a later run), so if both extremes agree, all states do.
        worst_state = _compute_states(required_counts, 0, lookback)[-1]
        if (
            block_id == 0
            or worst_state
            == _compute_states(required_counts, 2**lookback - 1, lookback)[-1]
        ):
            end_states = [worst_state] * 2**lookback
        else:
            end_states = [
                _compute_states(required_counts, state, lookback)[-1]
                for state in range(2**lookback)
            ]
        return pa.table({"block": [block_id], "leaving": [end_states]})

    def count_good_runs(block: pa.Table, start_state: pa.Table) -> pa.Table:
        block = block.sort_by("position")
        states = _compute_states(
            block["good_needed"].to_pylist(),
            sum(start_state["state"].to_pylist()),
            lookback,
        )
        n_good = np.bitwise_count(np.array(states)[:-1]).astype(np.int64)
        return block.select(
            ["run_id", "verdict", "n_previous", "n_degraded"]
        ).append_column("n_good", [n_good])

    grouped = blocks.select("block", "position", "good_needed").groupBy("block")
    start_states = _compute_block_start_states(
        grouped.applyInArrow(compute_transitions, "block bigint, leaving array<bigint>")
    )
    cogrouped = blocks.groupBy("block").cogroup(start_states.groupBy("block"))
    should_downgrade = f"verdict = 'GOOD' AND trend < {double(limits.min_trend)}"
    return (
        cogrouped.applyInArrow(
            count_good_runs,
            "run_id long, verdict string, n_previous long, n_degraded long, n_good long",
        )
        .selectExpr("run_id", "verdict", f"{_trend_expr('n_good')} AS trend")
        .selectExpr(
            "run_id", "trend", f"IF({should_downgrade}, 'WARNING', verdict) AS status"
        )
    )


def _trend_expr(n_good: str | int) -> str:
    return (
        f"coalesce(try_divide(n_previous - n_degraded + {n_good}, 2 * n_previous), 1D)"
    )


def _with_required_good_count(
    runs: DataFrame, limits: HealthLimits, block_rows: int
) -> DataFrame:
    """Split runs into blocks and add ``verdict`` and ``good_needed``.

    ``verdict`` is the status ignoring trend; ``good_needed`` is the number of recent GOOD runs required to be GOOD.
    """

    def build_lookback_counts(window: WindowSpec) -> dict[str, Column]:
        lookback_window = window.rowsBetween(-limits.trend_runs, -1)
        n_degraded = F.count_if(F.col("verdict") == "DEGRADED")
        return {
            "n_previous": F.count("*").over(lookback_window),
            "n_degraded": n_degraded.over(lookback_window),
        }

    base_status_expr = health.health_status(
        "ks_distance", "anomaly_rate_pct", "NULL", limits
    )
    threshold_cases = (
        (
            f"verdict = 'GOOD' AND {_trend_expr(n_good)} >= {double(limits.min_trend)}",
            str(n_good),
        )
        for n_good in range(limits.trend_runs + 1)
    )
    base_statuses = runs.selectExpr(*RUN_ORDER, f"{base_status_expr} AS verdict")
    blocks = with_lookback_columns(
        base_statuses, RUN_ORDER, limits.trend_runs, build_lookback_counts, block_rows
    ).drop("logged_at")
    return blocks.withColumn(
        "good_needed", F.expr(case_when(threshold_cases, str(limits.trend_runs + 1)))
    )


def _compute_states(required_counts: list[int], state: int, lookback: int) -> list[int]:
    """Return the state bitmask before each run and after the last. Each set bit marks a recent GOOD run."""
    mask = 2**lookback - 1
    return list(
        accumulate(
            required_counts,
            lambda acc, n: (2 * acc + (acc.bit_count() >= n)) & mask,
            initial=state,
        )
    )


def _compute_block_start_states(transitions: DataFrame) -> DataFrame:
    """Compute each block's start state with a parallel prefix scan over the transition tables.

    Tables are composed at doubling offsets until none depends on its input state. States converge quickly, so this
    usually needs no joins; the worst case is log2(blocks) joins.
    """
    transitions, offset = checkpoint(transitions), 1
    while not transitions.filter("array_min(leaving) != array_max(leaving)").isEmpty():
        preceding = transitions.selectExpr(
            f"block + {offset} AS block", "leaving AS entering"
        )
        composed = "coalesce(transform(entering, state -> leaving[int(state)]), leaving) AS leaving"
        transitions = checkpoint(
            transitions.join(preceding, "block", "left").selectExpr("block", composed)
        )
        offset = 2 * offset
    return transitions.selectExpr("block + 1 AS block", "leaving[0] AS state")
