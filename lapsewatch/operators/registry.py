"""The model registry: an append-only table with multiple entries per version.

Entries are ordered by ``training_date`` and ``entry_id``. Entries appended by an installation sort after these by
``step``, regardless of date. Activate and update changes are also stored as entries, with a ``change_type`` and
``change_id``. Consecutive changes share a step, so a late-arriving change is ordered among them by timestamp.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from lapsewatch.errors import ModelNotFoundError
from lapsewatch.operators.joins import join_lookup_tables
from lapsewatch.operators.ordered import with_row_number, with_running_totals
from lapsewatch.schemas import REGISTRY_LOG
from lapsewatch.session import checkpoint, create_local_df, conform_to_schema
from lapsewatch.wording import ROLLBACK_NOTES

VERSION_PREFIX = "model_v"

_SORT_KEY_EXPR = "struct(coalesce(step, 0L) AS step, training_date, coalesce(change_id, entry_id) AS id) AS place"
_VALUE_COLUMNS = (
    "model_version",
    "model_path",
    "trained_on_records",
    "notes",
    "training_date",
)
_ENTRY_STRUCT = f"struct(place, entry_id, {', '.join(_VALUE_COLUMNS)})"
# An update does not change the model path unless it is the first entry for its version.
_SETS_PATH = "change_type IS DISTINCT FROM 'update'"


def get_latest_entry(entries: DataFrame) -> Row | None:
    return _with_sort_key(entries).orderBy(F.desc("place")).drop("place").first()


def get_active_entry(entries: DataFrame) -> Row | None:
    """Return the latest entry flagged active, which determines the serving version."""
    return get_latest_entry(entries.filter("is_active = 1"))


def active_version(entries: DataFrame) -> str:
    """Return the active model version, or raise ``ModelNotFoundError`` if no entry is active."""
    active = get_active_entry(entries)
    if active is None:
        raise ModelNotFoundError("no model version is active")
    return active.model_version


def get_version_switches(entries: DataFrame) -> DataFrame:
    """Return the entries that activated a version, i.e. all except updates to an existing version."""
    columns = ("training_date", "entry_id", "model_version")
    keyed_df = _with_sort_key(entries)
    first_df = keyed_df.groupBy("model_version").agg(
        F.expr(f"min(struct(place, change_type, {', '.join(columns)})) first")
    )
    inserts = first_df.select("first.*").filter("change_type = 'update'")
    return keyed_df.filter(_SETS_PATH).select(*columns).union(inserts.select(*columns))


def get_current_state(entries: DataFrame) -> DataFrame:
    """Return one row per version with its latest values, ``n_entries`` and a boolean ``is_active``."""
    active = get_active_entry(entries)
    state = _aggregate_by_version(entries).select(
        "entry_id", *_VALUE_COLUMNS, "n_entries"
    )
    return state.withColumn(
        "is_active", F.col("model_version").eqNullSafe(active and active.model_version)
    )


def get_version_state(entries: DataFrame, version: str) -> dict[str, Any] | None:
    """Return a version's current values, or None if it has no entries."""
    state = (
        _aggregate_by_version(entries.filter(F.col("model_version") == version))
        .select(*_VALUE_COLUMNS)
        .first()
    )
    return state and state.asDict()


def build_revision_history(entries: DataFrame) -> DataFrame:
    """Return each entry as a ``revision`` of its version, with its source and validity interval.

    Avoids a window partitioned by version because entries can be heavily skewed towards one version.
    """
    active = get_active_entry(entries)
    counters_df = _with_sort_key(entries).selectExpr(
        "*", "1 AS revisions", f"int({_SETS_PATH}) AS paths"
    )
    revisions = checkpoint(
        with_running_totals(
            counters_df, ["model_version"], ["place"], ["revisions", "paths"]
        ).selectExpr(
            "*",
            "struct(model_version, paths_upto) AS path_of",
            "struct(model_version, revisions_upto AS n) AS this",
        )
    )
    paths = revisions.filter(f"{_SETS_PATH} OR revisions_upto = 1").select(
        "path_of", "model_path"
    )
    end_dates = revisions.selectExpr(
        "struct(model_version, revisions_upto - 1 AS n) AS this",
        "training_date AS valid_to",
    )
    is_active_version = F.col("model_version").eqNullSafe(
        active and active.model_version
    )
    is_active = is_active_version & F.expr("revisions_upto = revisions_total")
    return join_lookup_tables(
        revisions.drop("model_path"), [paths, end_dates], ["entry_id"]
    ).select(
        "model_version",
        F.col("revisions_upto").alias("revision"),
        F.expr("coalesce(change_type, 'entry') AS source"),
        F.col("place.id").alias("source_id"),
        "model_path",
        "trained_on_records",
        "notes",
        F.col("training_date").alias("valid_from"),
        "valid_to",
        is_active.alias("is_active"),
    )


def rank_by_recency(state: DataFrame) -> DataFrame:
    return with_row_number(
        state, [F.desc("training_date"), F.desc("entry_id")], "recency"
    )


def summarise(entries: DataFrame) -> DataFrame:
    """Return one row with counts, the active version and the next version name.

    Versions without a number are ignored when deriving the next name.
    """
    digits_expr = rf"regexp_extract(replace(model_version, '{VERSION_PREFIX}', ''), r'\A[0-9]{{1,18}}\z', 0)"
    active_expr = f"max(IF(is_active = 1, {_ENTRY_STRUCT}, NULL))"
    return _with_sort_key(entries).selectExpr(
        "count(*) AS n_entries",
        "count(DISTINCT model_version) AS n_versions",
        "max(training_date) AS latest_training_date",
        f"{active_expr}.model_version AS active_version",
        f"{active_expr}.trained_on_records AS active_records",
        f"concat('{VERSION_PREFIX}', coalesce(max(try_cast({digits_expr} AS BIGINT)), 0) + 1) AS next_version",
    )


def get_next_version(entries: DataFrame) -> str:
    return summarise(entries).select("next_version").first()[0]


def build_entry(entries: DataFrame, values: Mapping[str, Any]) -> tuple[DataFrame, int]:
    """Build an entry from ``values`` that sorts after all ``entries``, and return it with its id."""
    entry_id, step, _ = _get_high_water_marks(entries)
    entry = {name: values[name] for name in _VALUE_COLUMNS} | {
        "entry_id": entry_id + 1,
        "step": step + 1,
        "is_active": 1,
    }
    return create_local_df(entries.sparkSession, [entry], REGISTRY_LOG), entry_id + 1


def build_rollback_entry(
    entries: DataFrame, degraded_version: str, rolled_back_at: datetime
) -> dict[str, Any] | None:
    """Build an entry restoring the latest other version that is inactive or noted GOOD; return None if none exists."""
    candidates = entries.filter(F.col("model_version") != degraded_version)
    target = get_latest_entry(
        candidates.filter("is_active = 0 OR contains(notes, 'GOOD')")
    )
    if target is None:
        return None
    overrides = {
        "trained_on_records": target.trained_on_records,
        "notes": ROLLBACK_NOTES,
        "training_date": rolled_back_at,
    }
    return get_version_state(entries, target.model_version) | overrides


def build_change_entries(
    entries: DataFrame, changes: DataFrame
) -> tuple[DataFrame, int | None]:
    """Return an entry for each unapplied change, and the id of the active entry once they are appended.

    An activation sets all values and activates its version. An update preserves the path and the active version,
    unless its version is new, in which case it acts as an activation. The id is None if there are no new changes
    or no version is active.
    """
    entry_id, step, is_change_step = _get_high_water_marks(entries)
    step += not is_change_step
    applied = (
        _with_sort_key(entries)
        .filter("change_id IS NOT NULL")
        .selectExpr("change_id", "true AS applied")
    )
    pending = (
        changes.distinct().join(applied, "change_id", "left").filter("applied IS NULL")
    )
    pending = with_row_number(
        pending, ["changed_at", "change_id"], "entry_id", start=entry_id + 1
    )
    pending = pending.selectExpr(
        "*", "changed_at AS training_date", f"{step} AS step", "0 AS is_active"
    )
    new_entries = conform_to_schema(pending, REGISTRY_LOG)
    if new_entries.isEmpty():
        return new_entries, None
    versions = _aggregate_by_version(
        conform_to_schema(entries, REGISTRY_LOG, fill=True).union(new_entries)
    )
    candidates = versions.selectExpr(
        "entry_id", f"IF(activated.step = {step}, activated, NULL) AS called", "flagged"
    )
    candidates = candidates.filter("coalesce(called, flagged) IS NOT NULL")
    active = candidates.orderBy(F.desc("called"), F.desc("flagged")).first()
    return new_entries, active and active.entry_id


def _with_sort_key(entries: DataFrame) -> DataFrame:
    """Conform entries to the ``REGISTRY_LOG`` schema and add the sort key ``place``."""
    return conform_to_schema(entries, REGISTRY_LOG, fill=True).selectExpr(
        "*", _SORT_KEY_EXPR
    )


def _aggregate_by_version(entries: DataFrame) -> DataFrame:
    """Aggregate entries into each version's current values.

    ``flagged`` is the sort key of its last entry flagged active, and ``activated`` that of its last activating change.
    """
    return (
        _with_sort_key(entries)
        .groupBy("model_version")
        .agg(
            F.expr(f"max({_ENTRY_STRUCT}) AS newest"),
            F.expr("min(struct(place, model_path, change_type)) AS first"),
            F.expr(
                f"max(IF({_SETS_PATH}, struct(place, model_path, change_type), NULL)) AS path"
            ),
            F.expr("max(IF(change_type = 'activate', place, NULL)) AS activated"),
            F.expr("max(IF(is_active = 1, place, NULL)) AS flagged"),
            F.count("*").alias("n_entries"),
        )
        .select("newest.*", "n_entries", "first", "path", "activated", "flagged")
        .withColumn("model_path", F.expr("coalesce(path, first).model_path"))
        .withColumn(
            "activated",
            F.expr(
                "coalesce(activated, IF(first.change_type = 'update', first.place, NULL))"
            ),
        )
    )


def _get_high_water_marks(entries: DataFrame) -> Row:
    """Return the maximum entry id and step, and whether that step consists of change entries."""
    is_change_step = "coalesce(max_by(change_id IS NOT NULL, place.step), false)"
    return (
        _with_sort_key(entries)
        .selectExpr(
            "coalesce(max(entry_id), 0)", "coalesce(max(step), 0)", is_change_step
        )
        .first()
    )
