"""Ingest customers into an installation and quarantine invalid records."""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from lapsewatch.functions.literals import timestamp
from lapsewatch.operators import cohorts, customers, uploads
from lapsewatch.operators.ordered import with_stored_row_number
from lapsewatch.session import run_concurrently
from lapsewatch.settings import SEED, utc_now
from lapsewatch.sources.installation import Installation

log = logging.getLogger(__name__)


def seed(
    site: Installation,
    lines_df: DataFrame,
    force: bool = False,
    now: datetime | None = None,
) -> bool:
    """Load uploaded lines into an empty customer table with ids starting at 1. Return whether the load ran.

    A non-empty table is left unchanged unless ``force`` is set, in which case it is overwritten.
    """
    if not force and not site.customers.read().isEmpty():
        log.info("the customer table has rows already; nothing was loaded")
        return False
    _load_batch(
        site,
        lines_df,
        1,
        site.customers.replace,
        f"seed/{site.customers.position()}",
        now,
    )
    return True


def append_uploads(
    site: Installation, lines_df: DataFrame, batch: str, now: datetime | None = None
) -> None:
    """Append uploaded lines as pending customers with new ids. Rows are not deduplicated."""
    if not site.customers.has(batch):
        _load_batch(
            site,
            lines_df,
            site.customers.next_id("id"),
            site.customers.append,
            batch,
            now,
        )


def append_synthetic_cohorts(
    site: Installation,
    sizes: cohorts.CohortSizes,
    batch: str,
    seed: int = SEED,
    now: datetime | None = None,
) -> None:
    """Append synthetic stable, at-risk and impossible customer cohorts as pending rows with new ids."""
    synthetic_df = cohorts.generate_all_cohorts(
        site.spark, sizes, site.customers.next_id("id"), seed
    )
    site.customers.append(_mark_pending(synthetic_df, now), batch)


def quarantine_invalid(site: Installation, batch: str) -> DataFrame:
    """Validate all customers, copy invalid rows to ``invalid_customers``, and return all validation results."""
    customers_df = site.customers.read()
    site.results("invalid_customers").append(
        customers.get_invalid_customers(customers_df), batch
    )
    return customers.validate(customers_df)


def _load_batch(
    site: Installation,
    lines_df: DataFrame,
    first_id: int,
    write_customers: Callable[[DataFrame, str], None],
    batch: str,
    now: datetime | None,
) -> None:
    """Write file audits and rejected lines, then the customers. The customer commit marks the batch as complete."""
    parsed = uploads.parse_lines(lines_df, in_order=True)
    reports = {
        "file_audits": uploads.audit_files(lines_df),
        "rejected_lines": parsed.rejected,
    }
    if "file_path" in lines_df.columns:
        reports["file_names"] = lines_df.filter("line_no = 0")
    customers_df, *_ = run_concurrently(
        site.spark,
        lambda: with_stored_row_number(parsed.accepted, "id", first_id),
        *(
            partial(site.results(name).append, report_df, batch)
            for name, report_df in reports.items()
        ),
    )
    write_customers(_mark_pending(customers_df, now), batch)


def _mark_pending(df: DataFrame, now: datetime | None) -> DataFrame:
    created_at = f"{timestamp(now or utc_now())} AS created_at"
    return df.selectExpr(
        "*", "0 AS is_processed", created_at, f"{customers.LOADED} AS origin"
    )
