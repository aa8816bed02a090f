"""Validation of the training method: daily walk-forward backtests and sensitivity to the random seed."""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict
from datetime import date
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.errors import NoCustomersError
from lapsewatch.functions.literals import double
from lapsewatch.kernels.trees import Forest
from lapsewatch.operators.forests import (
    chunk_count_expr,
    fit_forest_from_pool,
    pack_forest,
    sample_order_expr,
    score_by_group,
    estimate_sort_partitions,
)
from lapsewatch.operators.percentiles import compute_exact_percentiles
from lapsewatch.operators.preparation import Preparation
from lapsewatch.operators.scoring import to_matrix, score_with_models
from lapsewatch.operators.training import fit_seeded_models
from lapsewatch.schemas import FOREST_TYPE
from lapsewatch.session import (
    checkpoint,
    collect_at_most,
    create_local_df,
    ensure_parallelism,
)
from lapsewatch.settings import FOREST, MAX_DAYS, ForestSettings

_MIN_WINDOW_SIZE = 2
_DAYS_PER_TASK = 8  # Windows of consecutive days mostly overlap, so batch them to shuffle their candidate rows once
_CELL_BITS = 6

# A histogram bin of one day's ids: (min id, max id, row count).
_Bin = tuple[int, int, int]


def run_walk_forward_backtest(
    customers: DataFrame, preparation: Preparation, settings: ForestSettings = FOREST
) -> DataFrame:
    """Score each day's customers with a forest fitted on the window of highest ids created before that day.

    All days are fitted in parallel, and only rows that can fall in a training window are shuffled.
    """
    dated_df = customers.withColumn("arrival_date", F.expr("date(created_at)"))
    days = _compute_daily_id_bounds(dated_df, settings.window_size)
    n_partitions = estimate_sort_partitions(
        customers, sum(day["n_rows"] for day in days)
    )
    if not any(day["has_window"] for day in days):
        raise NoCustomersError("no day has earlier customers to train on")
    span_lower_bounds = [day["window_floor"] for day in days[::_DAYS_PER_TASK]]
    for day in days:
        day["first_span"] = (day["day_no"] + 1) // _DAYS_PER_TASK
        day["span_floors"] = span_lower_bounds[
            day["first_span"] : bisect_right(span_lower_bounds, day["high"])
        ]
    schema = """arrival_date date, day_no int, n_rows long, own_floor long, has_window boolean, first_span int,
        span_floors array<long>"""
    calendar_df = create_local_df(customers.sparkSession, days, schema)
    calendar_df = F.broadcast(
        calendar_df.withColumn(
            "n_chunks", F.expr(chunk_count_expr("n_rows", n_partitions))
        )
    )
    dated_df = dated_df.join(calendar_df, "arrival_date")

    forests_df = _fit_windows(
        dated_df, len(span_lower_bounds), len(days), preparation, settings
    )
    forests_df = checkpoint(forests_df.join(calendar_df, "day_no"))
    scores_df = score_by_group(
        preparation.apply(dated_df.filter("has_window")),
        forests_df,
        "day_no",
        n_partitions,
    )
    group_columns = (
        "arrival_date",
        "trained_on_records",
        "first_id",
        "last_id",
        "cutoff",
    )
    return (
        scores_df.join(
            F.broadcast(forests_df.select("day_no", *group_columns)), "day_no"
        )
        .groupBy(*group_columns)
        .agg(
            F.expr("count(*) AS n_scored"),
            F.expr("avg(anomaly_score) AS mean_anomaly_score"),
            F.expr(
                "100 * count_if(anomaly_score > cutoff) / count(*) AS anomaly_rate_pct"
            ),
        )
    )


def compute_seed_stability(
    customers: DataFrame, n_forests: int = 5, settings: ForestSettings = FOREST
) -> DataFrame:
    """Return each customer's score mean, standard deviation and flag count across forests with consecutive seeds."""
    models = fit_seeded_models(customers, n_forests, settings)
    scores_df = checkpoint(
        score_with_models(ensure_parallelism(customers, "id"), models, ["id"])
    )
    score_columns = scores_df.columns[1:]
    cutoffs = [
        result.values[0]
        for result in compute_exact_percentiles(
            scores_df, score_columns, [settings.cutoff_percentile]
        )
    ]
    sum_squares_expr = " + ".join(
        f"power({column} - mean_score, 2)" for column in score_columns
    )
    flag_count_expr = " + ".join(
        f"int({column} > {double(cutoff)})"
        for column, cutoff in zip(score_columns, cutoffs)
    )
    return scores_df.selectExpr(
        "*", f"({' + '.join(score_columns)}) / {n_forests} AS mean_score"
    ).selectExpr(
        "id",
        "mean_score",
        f"sqrt(({sum_squares_expr}) / {n_forests}) AS std_score",
        f"{flag_count_expr} AS n_flagged",
    )


def _compute_daily_id_bounds(dated_df: DataFrame, window_size: int) -> list[dict]:
    """Return one record per day, in date order, with the id lower bounds used to prune training rows.

    ``own_floor`` is the day's lowest id that could fall in any training window, and ``window_floor`` is a lower bound
    on the ids in the day's own window. Both are derived from id histograms to avoid shuffling the ids.
    """
    daily_stats_df = dated_df.groupBy("arrival_date").agg(
        *map(F.expr, ("min(id) low", "max(id) high", "count(*) n_rows"))
    )
    days = sorted(
        collect_at_most(daily_stats_df, MAX_DAYS, "days with arrivals"),
        key=lambda day: day["arrival_date"],
    )
    top_bins = {
        day["arrival_date"]: [(day["low"], day["high"], day["n_rows"])] for day in days
    }
    days_to_refine = list(top_bins)
    while days_to_refine:
        for day, bins in _split_bins(
            dated_df, {day: top_bins[day].pop() for day in days_to_refine}
        ).items():
            top_bins[day] = _select_top_bins(top_bins[day] + bins, window_size)
        days_to_refine = [
            day
            for day, (*_, (low, high, count)) in top_bins.items()
            if low < high and count > window_size / 4
        ]
    prior_bins, n_prior_rows = [], 0
    for day_no, day in enumerate(days):
        day_bins = top_bins[day["arrival_date"]]
        lower_bound = (
            prior_bins[-1][0] if n_prior_rows >= window_size else np.iinfo(np.int64).min
        )
        day.update(
            day_no=day_no,
            own_floor=day_bins[-1][0],
            window_floor=lower_bound,
            has_window=n_prior_rows >= _MIN_WINDOW_SIZE,
        )
        prior_bins = _select_top_bins(prior_bins + day_bins, window_size)
        n_prior_rows = n_prior_rows + day["n_rows"]
    return days


def _split_bins(
    dated_df: DataFrame, bin_by_day: dict[date, _Bin]
) -> dict[date, list[_Bin]]:
    """Split each given day's bin into a few dozen sub-bins in a single pass."""
    ranges = [
        {
            "arrival_date": day,
            "low": low,
            "high": high,
            "shift": max(0, (high - low).bit_length() - _CELL_BITS),
        }
        for day, (low, high, _) in bin_by_day.items()
    ]
    ranges = create_local_df(
        dated_df.sparkSession,
        ranges,
        "arrival_date date, low long, high long, shift int",
    )
    in_range_df = dated_df.join(F.broadcast(ranges), "arrival_date").filter(
        "id BETWEEN low AND high"
    )
    histogram_df = in_range_df.groupBy("arrival_date", F.expr("id >> shift")).agg(
        F.min("id"), F.max("id"), F.count("*")
    )
    sub_bins = defaultdict(list)
    for day, _, *bin_stats in zip(*histogram_df.toArrow().to_pydict().values()):
        sub_bins[day].append(tuple(bin_stats))
    return sub_bins


def _select_top_bins(bins: list[_Bin], count: int) -> list[_Bin]:
    """Take bins in descending order of their minimum id until they cover at least ``count`` ids."""
    sorted_bins = sorted(bins, reverse=True)
    return [
        id_bin
        for id_bin, n_above in zip(
            sorted_bins, accumulate((n for *_, n in sorted_bins), initial=0)
        )
        if n_above < count
    ]


def _fit_windows(
    dated_df: DataFrame,
    n_spans: int,
    n_days: int,
    preparation: Preparation,
    settings: ForestSettings,
) -> DataFrame:
    """Fit a forest on each day's training window, with one partition per span of consecutive days.

    Each row is replicated to the spans of later days whose id lower bound it meets.
    """
    candidates_df = (
        preparation.apply(dated_df.filter("id >= own_floor"))
        .selectExpr(
            "day_no",
            "id",
            "prepared",
            "first_span",
            "posexplode(span_floors) AS (further, floor)",
        )
        .filter("id >= floor")
        .selectExpr(
            "first_span + further AS span",
            "day_no",
            "id",
            f"{sample_order_expr(settings.seed)} AS draw",
            "prepared",
        )
    )

    def fit_span(span: pa.Table) -> pa.Table:
        first_day = span["span"][0].as_py() * _DAYS_PER_TASK
        span = span.sort_by([("id", "descending")])
        results = []
        for day_no in range(first_day, min(first_day + _DAYS_PER_TASK, n_days)):
            window = span.filter(pc.less(span["day_no"], day_no))[
                : settings.window_size
            ]
            if len(window) >= _MIN_WINDOW_SIZE:
                results.append(_fit_window(day_no, window, settings))
        return pa.concat_tables(results) if results else pa.table({})

    schema = f"day_no int, trained_on_records long, first_id long, last_id long, cutoff double, forest {FOREST_TYPE}"
    return (
        candidates_df.repartitionById(n_spans, "span")
        .groupBy("span")
        .applyInArrow(fit_span, schema)
    )


def _fit_window(day_no: int, window: pa.Table, settings: ForestSettings) -> pa.Table:
    nodes = fit_forest_from_pool(window, len(window), settings, settings.seed)
    forest = Forest(nodes)
    scores = forest.anomaly_scores(forest.path_lengths(to_matrix(window["prepared"])))
    return pa.table(
        {
            "day_no": pa.array([day_no], pa.int32()),
            "trained_on_records": [len(window)],
            "first_id": window["id"][-1:],
            "last_id": window["id"][:1],
            "cutoff": [np.percentile(scores, settings.cutoff_percentile)],
            "forest": pack_forest(nodes),
        }
    )
