"""Synthetic customers for testing an installation: a stable cohort, an at-risk cohort and four anomaly types.

Every random value is derived from a hash of the seed, cohort, column and row number, so each cohort is deterministic
regardless of partitioning and independent of the other cohorts.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.features import ADD_ON_COLUMNS, FEATURE_COLUMNS, FEATURES
from lapsewatch.functions.literals import text
from lapsewatch.functions.numbers import uniform
from lapsewatch.settings import SEED

_ROWS_PER_TASK = 2_000_000


@dataclass(frozen=True)
class CohortSizes:
    stable: int = 50
    at_risk: int = 30
    anomaly: int = 20

    @classmethod
    def in_proportion_to(cls, n_customers: int) -> CohortSizes:
        return cls(n_customers // 2, 3 * n_customers // 10, n_customers // 5)


def _random_choice_expr(
    probability: float, value: str = "Yes", otherwise: str = "No"
) -> str:
    return f"IF({{draw}} < {probability}D, {text(value)}, {text(otherwise)})"


def _random_int_expr(low: int, high: int) -> str:
    return f"({low} + floor({{draw}} * {high - low + 1}))"


def _random_amount_expr(low: int, high: int) -> str:
    return f"({_random_int_expr(100 * low, 100 * high)} / 100)"


_YES, _NO = "'Yes'", "'No'"
_PROTECTION = ADD_ON_COLUMNS[:4]
_STREAMING = ADD_ON_COLUMNS[4:]

# Customer profiles map columns to SQL templates. {draw} is replaced by a per-column uniform random value.
_DEFAULT_PROFILE = {
    "gender": _random_choice_expr(0.5, "Male", "Female"),
    "seniorcitizen": "0",
    "partner": _NO,
    "dependents": _NO,
    "phoneservice": _YES,
    "multiplelines": _YES,
    "internetservice": "'Fiber optic'",
    **dict.fromkeys(ADD_ON_COLUMNS, _YES),
    "contract": "'Month-to-month'",
    "paperlessbilling": _YES,
    "paymentmethod": "'Electronic check'",
}
STABLE_PROFILE = {
    "seniorcitizen": _random_choice_expr(0.16, "1", "0"),
    "partner": _random_choice_expr(0.55),
    "dependents": _random_choice_expr(0.40),
    "tenure": _random_int_expr(24, 64),
    "multiplelines": _random_choice_expr(0.55),
    "internetservice": _random_choice_expr(0.55, "DSL", "Fiber optic"),
    **dict.fromkeys(_STREAMING, _random_choice_expr(0.5)),
    "contract": _random_choice_expr(0.45, "One year", "Two year"),
    "paperlessbilling": _random_choice_expr(0.45),
    "paymentmethod": _random_choice_expr(
        0.5, "Bank transfer (automatic)", "Credit card (automatic)"
    ),
    "monthlycharges": _random_amount_expr(45, 80),
    "totalcharges": f"monthlycharges * tenure + {_random_amount_expr(-50, 50)}",
}
AT_RISK_PROFILE = {
    "seniorcitizen": _random_choice_expr(0.30, "1", "0"),
    "tenure": _random_int_expr(1, 11),
    "multiplelines": _NO,
    **dict.fromkeys(_PROTECTION, _NO),
    **dict.fromkeys(_STREAMING, _random_choice_expr(0.6)),
    "monthlycharges": _random_amount_expr(80, 110),
    "totalcharges": f"monthlycharges * tenure + {_random_amount_expr(0, 20)}",
}
BILLED_AT_ZERO_TENURE = {
    "tenure": "0",
    "contract": "'Two year'",
    "monthlycharges": _random_amount_expr(90, 120),
    "totalcharges": _random_amount_expr(400, 600),
}
NEVER_BILLED = {
    "seniorcitizen": "1",
    "partner": _YES,
    "dependents": _YES,
    "tenure": "72",
    "phoneservice": _NO,
    "multiplelines": "'No phone service'",
    "internetservice": _NO,
    **dict.fromkeys(ADD_ON_COLUMNS, "'No internet service'"),
    "contract": "'Two year'",
    "paperlessbilling": _NO,
    "paymentmethod": "'Mailed check'",
    "monthlycharges": "0",
    "totalcharges": "0",
}
CHARGE_SPIKE = {
    "seniorcitizen": _random_choice_expr(0.5, "1", "0"),
    "tenure": "1",
    "multiplelines": _NO,
    **dict.fromkeys(_PROTECTION, _NO),
    "monthlycharges": _random_amount_expr(90, 115),
    "totalcharges": _random_amount_expr(500, 800),
}
ADD_ONS_WITHOUT_INTERNET = {
    "partner": _random_choice_expr(0.5),
    "dependents": _random_choice_expr(0.5),
    "tenure": _random_int_expr(10, 39),
    "internetservice": _NO,
    "contract": _random_choice_expr(0.5, "Month-to-month", "One year"),
    "monthlycharges": _random_amount_expr(20, 30),
    "totalcharges": f"monthlycharges * {_random_int_expr(10, 39)}",
}
ANOMALY_PROFILES = {
    "A": BILLED_AT_ZERO_TENURE,
    "B": NEVER_BILLED,
    "C": CHARGE_SPIKE,
    "D": ADD_ONS_WITHOUT_INTERNET,
}


def generate_normal_cohorts(
    spark: SparkSession, sizes: CohortSizes, seed: int = SEED
) -> DataFrame:
    """Generate the ``stable`` and ``at_risk`` cohorts, each with ``row_no`` starting at 1."""
    stable_df = _generate_cohort(
        spark, "stable", STABLE_PROFILE, range(1, sizes.stable + 1), seed
    )
    return stable_df.unionByName(
        _generate_cohort(
            spark, "at_risk", AT_RISK_PROFILE, range(1, sizes.at_risk + 1), seed
        )
    )


def generate_anomaly_cohort(
    spark: SparkSession, size: int, seed: int = SEED
) -> DataFrame:
    """Generate ``size`` anomalous customers with ``row_no`` starting at 1.

    Each ``kind`` gets a quarter of the rows, and the last also gets the remainder.
    """
    starts = [
        1 + index * (size // len(ANOMALY_PROFILES))
        for index in range(len(ANOMALY_PROFILES))
    ]
    row_ranges = map(range, starts, [*starts[1:], size + 1])
    anomaly_dfs = (
        _generate_cohort(spark, kind, profile, row_range, seed)
        for (kind, profile), row_range in zip(ANOMALY_PROFILES.items(), row_ranges)
    )
    return reduce(DataFrame.unionByName, anomaly_dfs).withColumnRenamed(
        "cohort", "kind"
    )


def generate_all_cohorts(
    spark: SparkSession, sizes: CohortSizes, first_id: int, seed: int = SEED
) -> DataFrame:
    """Generate stable, at-risk and anomalous customers, with ids in that order from ``first_id`` and no cohort label."""
    normal_df = generate_normal_cohorts(spark, sizes, seed).selectExpr(
        f"{first_id - 1} + row_no + IF(cohort = 'stable', 0, {sizes.stable}) AS id",
        *FEATURE_COLUMNS,
    )
    id_offset = first_id - 1 + sizes.stable + sizes.at_risk
    return normal_df.union(
        generate_anomaly_cohort(spark, sizes.anomaly, seed).selectExpr(
            f"{id_offset} + row_no", *FEATURE_COLUMNS
        )
    )


def _generate_cohort(
    spark: SparkSession,
    cohort: str,
    profile: Mapping[str, str],
    row_numbers: range,
    seed: int,
) -> DataFrame:
    column_exprs = {
        column: template.format(draw=uniform(seed, text(cohort), text(column), "id"))
        for column, template in {**_DEFAULT_PROFILE, **profile}.items()
    }
    total_charges_expr = (
        f"rint(100 * ({column_exprs.pop('totalcharges')})) / 100 AS totalcharges"
    )
    cast_exprs = (
        f"CAST({column_exprs[f.column]} AS {f.sql_type}) AS {f.column}"
        for f in FEATURES
        if f.column in column_exprs
    )
    n_partitions = max(
        spark.sparkContext.defaultParallelism, len(row_numbers) // _ROWS_PER_TASK
    )
    ids_df = spark.range(
        row_numbers.start, row_numbers.stop, numPartitions=n_partitions
    )
    cohort_df = ids_df.selectExpr(
        f"{text(cohort)} AS cohort", "id", *cast_exprs
    ).selectExpr("*", total_charges_expr)
    return cohort_df.withColumnRenamed("id", "row_no")
