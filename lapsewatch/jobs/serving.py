"""Process requests idempotently with the serving model and report on the customer base."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Sequence
from functools import cached_property, partial, reduce
from typing import Any

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.errors import MissingInput, NoCustomersError, ModelNotFoundError
from lapsewatch.features import FEATURES
from lapsewatch.functions.literals import text
from lapsewatch.functions.validation import concat_matching_names
from lapsewatch.operators import (
    projections,
    registry,
    reports,
    requests,
    run_history,
    tiers,
)
from lapsewatch.operators.customers import PROCESSED
from lapsewatch.operators.requests import Route
from lapsewatch.operators.scoring import ExplainedModel, RiskModel
from lapsewatch.session import (
    checkpoint,
    run_concurrently,
    create_local_df,
    ensure_parallelism,
)
from lapsewatch.settings import Tiers
from lapsewatch.sources.installation import Installation
from lapsewatch.sources.stored import StoredTable, collect_request_dates
from lapsewatch.sources.tables import Tables

log = logging.getLogger(__name__)


class ServingModel:
    """A model (the active one by default) with the background sample and tier thresholds needed to serve it.

    Both are computed lazily and persisted with the model, so later jobs only read them. They are invalidated when
    the model package or the processed customers change; new pending customers do not affect them.
    """

    def __init__(self, site: Installation, model: RiskModel | None = None):
        self.site = site
        self.model = model or site.serving_model()
        self._state = site.customers.processed_state()
        self._name = f"{self.model.version}/{site.models.package_of(self.model.version)}/{self._state}"
        self._tiers: dict[str, Tiers] = {}

    @cached_property
    def explained(self) -> ExplainedModel:
        def sample_background() -> dict:
            background = ExplainedModel.against(self._processed, self.model).background
            return {
                "model_version": self.model.version,
                "background": background.tolist(),
            }

        row = _get_or_create_batch_row(
            self.site.results("backgrounds"), self._name, sample_background
        )
        return ExplainedModel(
            self.model, np.array(row["background"]).reshape(-1, len(FEATURES))
        )

    def tiers(self, score_col: str, scores_df: DataFrame | None = None) -> Tiers:
        """Return the tier thresholds for ``base_score`` or ``adjusted_score``.

        Pass the processed customers' scores as ``scores_df``, if available, to avoid rescoring.
        """

        def calibrate() -> dict:
            thresholds = (
                self._calibrate(score_col)
                if scores_df is None
                else tiers.calibrate_thresholds(scores_df, [score_col])[0]
            )
            metadata = {
                "model_version": self.model.version,
                "score": score_col,
                "processed_state": self._state,
            }
            return metadata | thresholds.as_columns()

        if score_col not in self._tiers:
            row = _get_or_create_batch_row(
                self.site.results("tiers"), f"{self._name}/{score_col}", calibrate
            )
            self._tiers[score_col] = Tiers.from_columns(row)
        return self._tiers[score_col]

    def adjusted_scores(self) -> DataFrame:
        """Return the processed customers' adjusted scores, computed once and shared by calibration and all reports."""
        table = self.site.results("adjusted_scores")
        if table.noted("calibration") != self._name:
            explained_df = self.explained.explain(
                ensure_parallelism(self._processed, "id")
            )
            table.replace(
                explained_df,
                f"scores/{uuid.uuid4().hex}",
                calibration=self._name,
                has_base_scores=True,
            )
        return table.read()

    def get_ready(self, route: Route) -> None:
        """Precompute a route's background sample and thresholds. Only adjusted-score thresholds need the sample."""
        if route.score == "base_score":
            run_concurrently(
                self.site.spark, lambda: self.explained, lambda: self.tiers(route.score)
            )
        else:
            self.tiers(route.score)

    def answer(self, validated_df: DataFrame, route: Route) -> DataFrame:
        """Respond to checkpointed, validated requests. Routes without fallback text require a background sample."""
        if route.fallback is None:
            self.explained.require_background()
        return requests.build_responses(
            validated_df, route, self.explained, self.tiers(route.score)
        )

    @cached_property
    def _processed(self) -> DataFrame:
        return self.site.customers.read().filter(PROCESSED)

    def _calibrate(self, score_col: str) -> Tiers:
        """Calibrate thresholds. Stored explanations also include base scores, so reuse them to avoid rescoring."""
        table = self.site.results("adjusted_scores")
        if score_col == "adjusted_score" or (
            table.noted("calibration") == self._name and table.noted("has_base_scores")
        ):
            return tiers.calibrate_thresholds(self.adjusted_scores(), [score_col])[0]
        return tiers.compute_base_tiers(self._processed, self.model)


def load_model(site: Installation) -> dict[str, Any]:
    """Prepare the active model for serving and return its registry entry with its adjusted-score thresholds."""
    thresholds = ServingModel(site).tiers("adjusted_score")
    return (
        registry.get_active_entry(site.registry.read()).asDict()
        | thresholds.as_columns()
    )


def get_model_info(site: Installation) -> dict[str, Any]:
    """Return the active registry entry, ``n_processed``, and the version's latest calibrated thresholds, if any.

    Read-only: no customers are scored and nothing is written.
    """
    active_entry = registry.get_active_entry(site.registry.read())
    if active_entry is None:
        raise ModelNotFoundError("no model version is active")
    is_active_version = F.col("model_version") == active_entry.model_version
    calibrations_df = (
        site.results("tiers")
        .read()
        .filter(is_active_version)
        .filter("score = 'adjusted_score'")
    )
    latest_calibration, n_processed, is_package_missing = run_concurrently(
        site.spark,
        calibrations_df.orderBy(F.desc("processed_state")).first,
        site.customers.read().filter(PROCESSED).count,
        site.models.packaged().filter(is_active_version).isEmpty,
    )
    if is_package_missing:
        log.warning("version %s has no saved package", active_entry.model_version)
    info = {
        name: active_entry[name]
        for name in ("model_version", "training_date", "trained_on_records", "notes")
    }
    info |= {"has_package": not is_package_missing, "n_processed": n_processed}
    return info | (
        Tiers.from_columns(latest_calibration).as_columns()
        if latest_calibration
        else {}
    )


def unseen(
    site: Installation, received: DataFrame, table_names: Sequence[str]
) -> DataFrame:
    """Deduplicate requests and drop those whose id (the first column) is already in one of the given result tables.

    Duplicates of a request share a timestamp, so only results for the incoming requests' dates are read.
    """
    join_key = received.columns[0]
    existing_tables = [
        table for table in map(site.results, table_names) if not table.is_new()
    ]
    if not existing_tables:
        return received.distinct()
    dates = collect_request_dates(received)
    seen_ids_df = reduce(
        DataFrame.union,
        (table.read_dates(dates).select(join_key) for table in existing_tables),
    ).distinct()
    # Avoid an anti-join: Spark would push it below the distinct, shuffling all duplicates of a request to one task.
    joined_df = received.distinct().join(
        seen_ids_df.withColumn("is_seen", F.lit(True)), join_key, "left"
    )
    return joined_df.filter("is_seen IS NULL").drop("is_seen")


def validate_new_requests(
    site: Installation, received: DataFrame, table_name: str, batch: str
) -> DataFrame:
    """Validate requests not yet quarantined or in the result table ``table_name``, and quarantine rejected ones.

    Return a checkpoint of all validated requests, both accepted and rejected.
    """
    validated_df = checkpoint(
        requests.parse_and_validate_requests(
            unseen(site, received, [table_name, "refused_requests"])
        )
    )
    site.results("refused_requests").append(
        requests.refused_requests(validated_df), batch
    )
    return validated_df


def ingest_request_batch(
    site: Installation, received: DataFrame, batch: str
) -> DataFrame:
    """Run ``validate_new_requests`` and append accepted requests' customers to ``request_customers`` as typed rows."""
    validated_df = validate_new_requests(site, received, "request_customers", batch)
    site.results("request_customers").append(
        requests.explode_accepted_customers(validated_df), batch
    )
    return validated_df


def process_requests(
    site: Installation, received: DataFrame, route: Route, batch: str
) -> DataFrame:
    """Validate and respond to a route's unprocessed requests. Return the new responses with their drivers."""
    response_table, batch = site.results("answers"), f"{batch}/{route.name}"
    if not response_table.has(batch):
        serving = ServingModel(site)
        validated_df, _ = run_concurrently(
            site.spark,
            lambda: validate_new_requests(
                site, received.filter(f"route = {text(route.name)}"), "answers", batch
            ),
            lambda: serving.get_ready(route),
        )
        response_table.append(serving.answer(validated_df, route), batch)
    return response_table.read_batch(batch)


def compare_pairs(site: Installation, pairs: DataFrame, batch: str) -> DataFrame:
    """Store and return each new pair with its customers in ``a`` and ``b``. Quarantine pairs with an unknown id."""
    comparison_table = site.results("compared_pairs")
    if not comparison_table.has(batch):
        serving = ServingModel(site)
        pending_df = checkpoint(
            unseen(site, pairs, ["compared_pairs", "unmatched_pairs"])
        )
        thresholds = serving.tiers("adjusted_score")
        explained_df = requests.explain_customer_pairs(
            pending_df, site.customers.read(), serving.explained, thresholds
        )
        unknown_sides_expr = concat_matching_names(
            {"id_a": "a IS NULL", "id_b": "b IS NULL"}
        )
        explained_df = checkpoint(
            explained_df.selectExpr("*", f"{unknown_sides_expr} AS unknown_sides")
        )
        site.results("unmatched_pairs").append(
            explained_df.filter("unknown_sides != ''"), batch
        )
        comparison_table.append(explained_df.filter("unknown_sides = ''"), batch)
    return comparison_table.read_batch(batch)


def compare_supplied(site: Installation, received: DataFrame, batch: str) -> DataFrame:
    """Like ``compare_pairs``, but with both customers in the payload. Quarantine the request if either is invalid."""
    comparison_table = site.results("comparisons")
    if not comparison_table.has(batch):
        serving = ServingModel(site)
        pending_df = unseen(site, received, ["comparisons", "refused_comparisons"])
        validated_df, thresholds = run_concurrently(
            site.spark,
            lambda: checkpoint(requests.parse_and_validate_comparisons(pending_df)),
            lambda: serving.tiers("adjusted_score"),
        )
        site.results("refused_comparisons").append(
            requests.refused_requests(validated_df), batch
        )
        comparison_table.append(
            requests.explain_supplied_pairs(
                validated_df, serving.explained, thresholds
            ),
            batch,
        )
    return comparison_table.read_batch(batch)


def validate_projection_requests(
    site: Installation, received: DataFrame, batch: str
) -> DataFrame:
    """Return valid, unprocessed projection requests. Quarantine invalid ones with their rejection reasons."""
    validated_df = checkpoint(
        projections.validate_timeline_requests(
            unseen(site, received, ["projections", "refused_timelines"])
        )
    )
    site.results("refused_timelines").append(
        validated_df.filter("bad_fields != ''"), batch
    )
    return ensure_parallelism(validated_df.filter("bad_fields = ''"), "timeline_id")


def project_timelines(site: Installation, received: DataFrame, batch: str) -> DataFrame:
    """Store and return the projection of each new, valid request."""
    projection_table = site.results("projections")
    if not projection_table.has(batch):
        projection_table.append(
            projections.project_timelines(
                validate_projection_requests(site, received, batch), "received_at"
            ),
            batch,
        )
    return projection_table.read_batch(batch)


def process_inbox(
    site: Installation,
    inbox: Tables,
    batch: str,
    condition: str = "true",
    supplied: bool = True,
) -> None:
    """Process pending requests matching ``condition`` from each request table present in the inbox.

    Set ``supplied=False`` to skip comparisons with customers in the payload. Explanation requests stay pending
    until a background sample is available.
    """

    def process_all_routes(site: Installation, received: DataFrame, batch: str) -> None:
        for route in requests.ROUTES.values():
            try:
                process_requests(site, received, route, batch)
            except NoCustomersError as error:
                log.warning("%s requests keep waiting: %s", route.name, error)

    handlers = {
        "api_requests": process_all_routes,
        "compare_pairs": compare_pairs,
        "timeline_requests": project_timelines,
    }
    handlers |= {"compare_requests": compare_supplied} if supplied else {}
    jobs = [
        partial(handlers[name], site, inbox.read(name).filter(condition), batch)
        for name in filter(inbox.has, handlers)
    ]
    if not jobs:
        raise MissingInput(f"there are no request tables at {inbox.path}")
    # The jobs run concurrently, so persist their shared model state first.
    load_model(site)
    run_concurrently(site.spark, *jobs)


def publish_dashboard(site: Installation, batch: str) -> DataFrame:
    """Store the overview as one row, with the serving version, its thresholds, the latest runs and their status."""

    def build_dashboard_row() -> dict:
        serving = ServingModel(site)
        thresholds, n_customers, last_runs = run_concurrently(
            site.spark,
            lambda: serving.tiers("adjusted_score"),
            site.customers.read().count,
            lambda: run_history.last_runs(site.runs.read()).toArrow().to_pylist(),
        )
        tiered_df = tiers.with_tier(
            serving.adjusted_scores(), "adjusted_score", thresholds
        )
        overview_df = reports.build_overview(
            tiered_df, "adjusted_score", n_customers, thresholds.n_calibrated
        )
        return {
            "model_version": serving.model.version,
            **thresholds.as_columns(),
            "latest_status": last_runs[0]["status"] if last_runs else "GOOD",
            "last_runs": last_runs,
            "figures": overview_df.toArrow().to_pylist(),
        }

    _get_or_create_batch_row(site.results("dashboards"), batch, build_dashboard_row)
    return site.results("dashboards").read_batch(batch)


def get_highest_risk_customers(
    site: Installation, limit: int = reports.TOP_CUSTOMERS
) -> DataFrame:
    """Return the processed customers with the highest stored adjusted scores, including their tier and details."""
    serving = ServingModel(site)
    tiered_df = tiers.with_tier(
        serving.adjusted_scores(), "adjusted_score", serving.tiers("adjusted_score")
    )
    return reports.get_top_risk_customers(
        tiered_df, site.customers.read(), "adjusted_score", limit
    )


def _get_or_create_batch_row(
    table: StoredTable, batch: str, make_row: Callable[[], dict]
) -> dict:
    """Return the single row stored for ``batch``, creating and appending it if it does not exist."""
    if table.has(batch):
        return table.read_batch(batch).first().asDict()
    row = make_row()
    table.append(create_local_df(table.spark, [row], table.columns), batch)
    return row
