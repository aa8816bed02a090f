"""Streaming jobs that process each scoring request exactly once, despite late or duplicate delivery.

Without a watermark, ``dropDuplicates`` would keep every request id in executor state indefinitely. Instead, each
micro-batch is deduplicated against the stored results. Duplicates share a timestamp, so only results for the dates
in the micro-batch are read, and the cost per batch does not grow over the lifetime of the stream.
"""

from __future__ import annotations

from functools import lru_cache, reduce
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lapsewatch.functions import risk
from lapsewatch.functions.literals import text
from lapsewatch.jobs.serving import ServingModel, validate_new_requests, unseen
from lapsewatch.operators import registry, requests, tallies
from lapsewatch.operators.ordered import as_of_join
from lapsewatch.session import checkpoint, run_concurrently
from lapsewatch.sources.installation import Installation
from lapsewatch.sources.models import MODEL_BATCH_SIZE
from lapsewatch.streaming.runner import start


def answer(
    site: Installation,
    received: DataFrame,
    route: requests.Route = requests.PREDICT,
    every: str | None = None,
) -> StreamingQuery:
    """Validate one route's requests and write responses to ``answers``, using the model active at processing time."""
    get_serving_model = lru_cache(maxsize=1)(
        lambda model, processed_state: ServingModel(site, model)
    )
    site.serving_model()  # Fail at startup rather than on the first micro-batch if there is no model.

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        serving_model = get_serving_model(
            site.serving_model(), site.customers.processed_state()
        )
        validated_df, _ = run_concurrently(
            site.spark,
            lambda: validate_new_requests(site, batch_df, "answers", batch_name),
            lambda: serving_model.get_ready(route),
        )
        site.results("answers").append(
            serving_model.answer(validated_df, route), batch_name
        )

    return start(
        site,
        f"answer_{route.name}",
        received.filter(f"route = {text(route.name)}"),
        process_batch,
        every,
    )


def score_as_received(
    site: Installation, received: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Score accepted customers with the model that was active at ``received_at`` and append to ``request_scores``.

    The registry is reloaded for each micro-batch, so newly registered models are picked up without a restart. An
    event that only updates an existing version does not activate it.
    """

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        validated_df = validate_new_requests(
            site, batch_df, "request_scores", batch_name
        )
        site.results("request_scores").append(
            _score_with_active_versions(
                site, requests.explode_accepted_customers(validated_df)
            ),
            batch_name,
        )

    return start(site, "request_scores", received, process_batch, every)


def watch_quality(
    site: Installation, received: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain ``request_quality``: counts of accepted, invalid and malformed requests per day and caller."""
    validation_table = site.results("request_verdicts")
    quality_table = site.results("request_quality")

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        if not validation_table.has(batch_name):
            validation_table.append(
                requests.parse_and_validate_requests(
                    unseen(site, batch_df, ["request_verdicts"])
                ),
                batch_name,
            )
        quality_table.append(
            tallies.request_quality(validation_table.read_batch(batch_name)), batch_name
        )

    return start(
        site,
        "request_quality",
        received.filter("caller_id IS NOT NULL"),
        process_batch,
        every,
    )


def _score_with_active_versions(site: Installation, customers: DataFrame) -> DataFrame:
    """As-of join customers to the latest switch to a packaged model version, then score each row with that version."""
    switches_df = registry.get_version_switches(site.registry.read()).join(
        site.models.packaged(), "model_version", "left_semi"
    )
    matched_df = as_of_join(
        customers, "received_at", switches_df, ["training_date", "entry_id"], []
    )
    matched_df = checkpoint(
        matched_df.selectExpr("* EXCEPT (latest)", "latest.model_version")
    )
    key_columns = ("request_id", "received_at", "item_no", "model_version")
    scores_df = matched_df.filter("model_version IS NULL").selectExpr(
        *key_columns, "NULL AS risk_score", "NULL AS anomaly_label"
    )
    active_versions = [
        version
        for (version,) in matched_df.select("model_version")
        .dropna()
        .distinct()
        .collect()
    ]

    def score_with_version(version: str) -> DataFrame:
        scored_df = site.models.load(version).score(
            matched_df.filter(f"model_version = {text(version)}")
        )
        return scored_df.selectExpr(
            *key_columns, risk.risk_score("base_score"), "anomaly_label"
        )

    for versions in batched(active_versions, MODEL_BATCH_SIZE):
        scores_df = scores_df.union(
            checkpoint(reduce(DataFrame.union, map(score_with_version, versions)))
        )
    return scores_df
