"""Manage the active model version.

A single commit appends the registry entries and sets the active one, so two versions are never active at once.
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame

from lapsewatch.jobs.alerts import log_critical
from lapsewatch.operators import registry
from lapsewatch.sources.installation import Installation
from lapsewatch.wording import ACTIVATION_NOTES, ROLLBACK_ALERT

log = logging.getLogger(__name__)


def register_version(
    site: Installation,
    version: str,
    n_records: int,
    notes: str,
    now: datetime,
    batch: str,
) -> None:
    """Register a saved version and make it the only active one."""
    entry = {
        "model_path": site.models.path_of(version),
        "trained_on_records": n_records,
    }
    _append_active_entry(
        site,
        {**entry, "model_version": version, "notes": notes, "training_date": now},
        batch,
    )


def activate_version(
    site: Installation,
    version: str,
    now: datetime,
    batch: str,
    notes: str = ACTIVATION_NOTES,
) -> None:
    """Manually activate a version. Raise ``ModelNotFoundError`` without activating it if it cannot be loaded."""
    site.models.load(version)
    version_state = registry.get_version_state(site.registry.read(), version)
    if version_state is None:
        register_version(site, version, 0, notes, now, batch)
    else:
        _append_active_entry(
            site, {**version_state, "notes": notes, "training_date": now}, batch
        )


def apply_changes(site: Installation, changes: DataFrame, batch: str) -> None:
    """Apply a table of activate and update operations exactly once and in order, preserving registry history."""
    if not site.registry.has(batch):
        new_entries_df, active_entry_id = registry.build_change_entries(
            site.registry.read(), changes
        )
        site.registry.append(new_entries_df, batch, active_entry=active_entry_id)


def roll_back(
    site: Installation, now: datetime, batch: str, only_from: str | None = None
) -> None:
    """Roll back to the latest eligible version other than the active one, and log a ROLLBACK alert.

    No-op if there is no such version, or if the version given in ``only_from`` is no longer active.
    """
    if site.registry.has(batch):
        return
    registry_df = site.registry.read()
    active_entry = registry.get_active_entry(registry_df)
    if active_entry is None or only_from not in (None, active_entry.model_version):
        return
    rollback_entry = registry.build_rollback_entry(
        registry_df, active_entry.model_version, now
    )
    if rollback_entry is None:
        log.warning(
            "there is no version to roll back to; %s stays active",
            active_entry.model_version,
        )
        return
    # Write the alert first: until the registry changes, a retry resolves the same source and target versions.
    message = ROLLBACK_ALERT.format(
        degraded=active_entry.model_version, target=rollback_entry["model_version"]
    )
    log_critical(site, "ROLLBACK", message, rollback_entry["model_version"], now, batch)
    _append_active_entry(site, rollback_entry, batch)


def _append_active_entry(site: Installation, entry: dict, batch: str) -> None:
    if not site.registry.has(batch):
        entry_df, entry_id = registry.build_entry(site.registry.read(), entry)
        site.registry.append(entry_df, batch, active_entry=entry_id)
