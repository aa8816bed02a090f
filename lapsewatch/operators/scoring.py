"""Model scoring: anomaly scores, Shapley attributions, adjusted scores and risk drivers.

Scoring needs no shuffle and also supports streaming DataFrames. Rows make one Arrow round trip to a Python worker, and
Spark prunes the path length or attribution UDF if a query does not use its output.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.errors import NoCustomersError
from lapsewatch.features import FEATURE_NAMES, FeatureSpec
from lapsewatch.functions import explanations, risk
from lapsewatch.functions.literals import double, text
from lapsewatch.functions.numbers import clip
from lapsewatch.kernels.shapley import Explainer
from lapsewatch.kernels.trees import MAX_DEPTH, Forest, expected_depth
from lapsewatch.operators.customers import PROCESSED
from lapsewatch.operators.ordered import get_top_n
from lapsewatch.operators.preparation import Preparation, build_feature_exprs
from lapsewatch.settings import BACKGROUND_SIZE, MAX_NODES, SEED


@dataclass(frozen=True, eq=False)
class RiskModel:
    """An isolation forest with its fitted feature preparation, anomaly cutoff and score bounds."""

    version: str
    preparation: Preparation
    nodes: dict[str, np.ndarray]
    cutoff: float = 1.0
    global_min: float = 0.0
    global_max: float = 1.0

    def __post_init__(self) -> None:
        if (
            len(self.nodes["node"]) > MAX_NODES
            or self.nodes["node"].max() >= 2 << MAX_DEPTH
        ):
            raise ValueError(
                f"{self.version} has more than {MAX_NODES} nodes or {MAX_DEPTH} levels"
            )

    @property
    def spec(self) -> FeatureSpec:
        return self.preparation.spec

    @cached_property
    def path_length(self) -> Callable[[Column | str], Column]:
        """An Arrow UDF that maps prepared feature vectors to mean path lengths."""
        get_forest = _cache_per_worker(Forest, self.nodes)

        @F.arrow_udf("double")
        def path_length(features: pa.Array) -> pa.Array:
            return pa.array(get_forest().path_lengths(to_matrix(features)))

        return path_length

    def anomaly_score(self, path_length: str) -> str:
        return risk.anomaly_score(
            path_length, float(expected_depth(self.nodes["n_rows"].max()))
        )

    def is_anomaly(self, anomaly_score: str) -> str:
        return f"({anomaly_score} > {double(self.cutoff)})"

    def base_score(self, anomaly_score: str) -> str:
        return risk.base_score(
            anomaly_score, double(self.global_min), double(self.global_max)
        )

    def score(self, customers: DataFrame) -> DataFrame:
        """Add ``prepared``, ``path_length``, ``anomaly_score``, ``anomaly_label`` and ``base_score``."""
        return self.score_prepared(self.preparation.apply(customers))

    def score_prepared(self, prepared_df: DataFrame, **extra_cols: Column) -> DataFrame:
        """Score rows that already have ``prepared``. UDFs on it in ``extra_cols`` share the same Arrow round trip."""
        label = F.expr(risk.anomaly_label("anomaly_score", double(self.cutoff)))
        return (
            prepared_df.withColumns(
                {"path_length": self.path_length("prepared"), **extra_cols}
            )
            .withColumn("anomaly_score", F.expr(self.anomaly_score("path_length")))
            .withColumns(
                {
                    "anomaly_label": label,
                    "base_score": F.expr(self.base_score("anomaly_score")),
                }
            )
        )


@dataclass(frozen=True, eq=False)
class ExplainedModel:
    """A model with its Shapley background dataset: a matrix of prepared features with one row per customer.

    An attribution is positive where a feature shortens a customer's paths; ``towards_length`` reverses the sign.
    """

    model: RiskModel
    background: np.ndarray
    towards_length: bool = False

    @classmethod
    def against(cls, customers: DataFrame, model: RiskModel) -> ExplainedModel:
        """Create an instance with a background sampled from the processed customers."""
        sample_table = (
            sample_background(customers, model.preparation)
            .toArrow()
            .sort_by("sample_no")
        )
        return cls(
            model,
            to_matrix(sample_table["prepared"]).reshape(-1, len(model.spec.features)),
        )

    @property
    def can_explain(self) -> bool:
        return len(self.background) > 0

    def require_background(self) -> None:
        if not self.can_explain:
            raise NoCustomersError(
                "no explanation is possible without processed customers"
            )

    def explain(self, customers: DataFrame) -> DataFrame:
        """Add the model's scores, ``attributions``, ``risk_share``, ``factor`` and ``adjusted_score``.

        If the background is empty, the attributions are null and the adjusted score equals the base score.
        """
        scored_df = self.model.score_prepared(
            self.model.preparation.apply(customers), attributions=self.attributions()
        )
        return with_adjustment(scored_df, self.model.spec.names)

    def attributions(self) -> Column:
        """Return the attributions for the ``prepared`` column, or null if the background is empty."""
        return (
            self._attributions("prepared")
            if self.can_explain
            else F.lit(None).cast("array<double>")
        )

    @cached_property
    def _attributions(self) -> Callable[[str], Column]:
        get_explainer = _cache_per_worker(
            _build_explainer, self.model.nodes, self.background
        )
        towards_length = self.towards_length

        @F.arrow_udf("array<double>")
        def attributions(features: pa.Array) -> pa.Array:
            values = get_explainer().attributions(to_matrix(features)) * (
                -1 if towards_length else 1
            )
            return pa.ListArray.from_arrays(
                np.arange(0, values.size + 1, values.shape[1], np.int32), values.ravel()
            )

        return attributions


def sample_background(
    customers: DataFrame,
    preparation: Preparation,
    size: int = BACKGROUND_SIZE,
    seed: int = SEED,
) -> DataFrame:
    """Return ``id``, ``sample_no`` and ``prepared`` for the ``size`` processed customers with the lowest seeded hash.

    The top-N step reads only ids and is merged on the executors; features are then fetched for the sampled ids.
    """
    processed_df = customers.filter(PROCESSED)
    hashed_df = processed_df.selectExpr(
        f"md5(concat('{seed}:background:', id)) AS digest", "id"
    )
    top_n_df = get_top_n(
        hashed_df, ["digest", "id"], size, "sample_no", descending=False
    )
    id_type = processed_df.schema["id"].dataType.simpleString()
    id_rows = top_n_df.selectExpr("string(id)").collect()
    ids_sql = (
        ", ".join(f"CAST({text(value)} AS {id_type})" for (value,) in id_rows) or "NULL"
    )
    sample_df = preparation.apply(processed_df.filter(f"id IN ({ids_sql})"))
    return sample_df.selectExpr(
        "id", f"int(array_position(array({ids_sql}), id)) AS sample_no", "prepared"
    )


def with_adjustment(df: DataFrame, names: Sequence[str] = FEATURE_NAMES) -> DataFrame:
    """Add ``risk_share``, ``factor`` and ``adjusted_score`` to rows with a base score and attributions."""
    return (
        df.withColumn("risk_share", F.expr(risk.risk_share("attributions", names)))
        .withColumn("factor", F.expr(risk.adjustment_factor("risk_share")))
        .withColumn("adjusted_score", F.expr(clip("base_score * factor", 0, 1)))
    )


def with_drivers(
    df: DataFrame,
    n_drivers: int,
    fallback: str = "",
    names: Sequence[str] = FEATURE_NAMES,
) -> DataFrame:
    """Add the top ``n_drivers`` features as ``drivers``, and their one-line ``summary``, to rows with attributions."""
    return (
        df.withColumn(
            "drivers",
            F.expr(explanations.top_features("attributions", n_drivers, names)),
        )
        .withColumn("drivers", F.expr(explanations.ranked_drivers("drivers", names)))
        .withColumn("summary", F.expr(explanations.driver_summary("drivers", fallback)))
    )


def score_with_models(
    customers: DataFrame, models: Sequence[RiskModel], keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Return ``keep_cols`` and each model's anomaly score (``score_0``, ``score_1``, ...) in a single scan."""
    preparations = list(dict.fromkeys(model.preparation for model in models))
    customers, feature_exprs = build_feature_exprs(customers, preparations)
    vectors = {
        prep: F.expr(f"array({', '.join(exprs)})")
        for prep, exprs in zip(preparations, feature_exprs)
    }
    length_cols = (
        m.path_length(vectors[m.preparation]).alias(f"length_{i}")
        for i, m in enumerate(models)
    )
    score_exprs = (
        f"{model.anomaly_score(f'length_{i}')} AS score_{i}"
        for i, model in enumerate(models)
    )
    return customers.select(*keep_cols, *length_cols).selectExpr(
        *keep_cols, *score_exprs
    )


def to_matrix(features: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column of prepared feature vectors to a matrix with one row per customer."""
    if isinstance(features, pa.ChunkedArray):
        features = features.combine_chunks()
    values = features.flatten().to_numpy()
    return values.reshape(len(features), len(values) // max(len(features), 1))


def _build_explainer(nodes: dict[str, np.ndarray], background: np.ndarray) -> Explainer:
    return Explainer(Forest(nodes), background)


def _cache_per_worker(factory: Callable, *args) -> Callable:
    """Broadcast the compact ``args`` and return a getter that calls ``factory`` on them once per Python worker."""
    broadcast = SparkSession.active().sparkContext.broadcast({"arguments": args})

    def get_or_create():
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(*cache["arguments"])
        return cache["built"]

    return get_or_create
