"""Score customers for risk, explain the scores, and keep the model healthy."""

from __future__ import annotations

import argparse
import json
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import datetime
from inspect import signature
from pathlib import Path

from pyspark.sql import DataFrame, Row, SparkSession

from lapsewatch.errors import (
    BrokenPackage,
    IdCollision,
    MissingFeatures,
    MissingInput,
    NothingToDo,
    TooManyRemovals,
    UnusableIds,
)
from lapsewatch.features import FeatureSpec
from lapsewatch.jobs import (
    daily,
    evaluation,
    exchange,
    loading,
    preparing,
    scorers,
    serving,
    sync,
    training,
    versions,
)
from lapsewatch.ml import load_scorer
from lapsewatch.operators.cohorts import CohortSizes
from lapsewatch.operators.reports import TOP_CUSTOMERS
from lapsewatch.operators.requests import ROUTES
from lapsewatch.operators.table_drift import evaluate_table_health
from lapsewatch.plans import catalog
from lapsewatch.schemas import RESULT_TABLES
from lapsewatch.session import build_session
from lapsewatch.settings import SEED, HealthLimits, utc_now
from lapsewatch.sources.application import CustomerSource, DatabaseSource, StoredSource
from lapsewatch.sources.csv_files import read_lines
from lapsewatch.sources.database import Database
from lapsewatch.sources.installation import Installation
from lapsewatch.sources.tables import Tables
from lapsewatch.streaming import customers, registry, requests
from lapsewatch.streaming.scorers import score_into

Arguments = argparse.Namespace

USER_FACING_ERRORS = (
    MissingInput,
    MissingFeatures,
    UnusableIds,
    BrokenPackage,
    IdCollision,
    TooManyRemovals,
    NothingToDo,
    FileExistsError,
)

# Streaming jobs by name, with the input table that each follows.
STREAMING_JOBS = {
    "ingest": (customers.ingest_lines, "upload_lines"),
    "retrain": (customers.retrain, "raw_customers"),
    "training-window": (customers.keep_training_window, "raw_customers"),
    "daily-risk": (customers.keep_daily_risk, "raw_customers"),
    "predict": (requests.answer, "api_requests"),
    "model-switch": (requests.score_as_received, "api_requests"),
    "request-quality": (requests.watch_quality, "api_requests"),
    "registry-changes": (registry.follow_changes, "registry_changes"),
}


def seed(site: Installation, args: Arguments) -> object:
    """Load CSV files into an empty customer table."""
    loaded = loading.seed(site, read_lines(site.spark, args.csv), args.force, args.now)
    return (
        "loaded"
        if loaded
        else "the table has rows already; use --force to replace them"
    )


def append(site: Installation, args: Arguments) -> None:
    """Add the customers in CSV files as pending rows."""
    loading.append_uploads(site, read_lines(site.spark, args.csv), args.batch, args.now)


def cohorts(site: Installation, args: Arguments) -> None:
    """Add made-up stable, at-risk and impossible customers."""
    loading.append_synthetic_cohorts(
        site,
        CohortSizes(args.stable, args.at_risk, args.anomaly),
        args.batch,
        args.seed,
        args.now,
    )


def train(site: Installation, args: Arguments) -> object:
    """Refit on the newest customers, or train from scratch if no model serves."""
    plan = training.train(site, args.full, now=args.now)
    return asdict(plan) if plan else "nothing to train on"


def evaluate(site: Installation, args: Arguments) -> object:
    """Judge the serving model, log the run, alert and roll back."""
    return _get_run_metrics(
        evaluation.evaluate(site, args.batch, _build_health_limits(args), args.now)
    )


def run_now(site: Installation, args: Arguments) -> object:
    """Run the daily job: train, calibrate, evaluate, alert and roll back."""
    report = daily.run_daily(site, limits=_build_health_limits(args), now=args.now)
    return (
        {**_get_run_metrics(report.run), **report.tiers.as_columns()}
        if report
        else "nothing is pending"
    )


def snapshot(site: Installation, args: Arguments) -> None:
    """Write the pending customers' prepared features as today's snapshot."""
    preparing.write_feature_snapshot(site, args.now.date())


def activate(site: Installation, args: Arguments) -> None:
    """Make a saved version the active one."""
    versions.activate_version(site, args.version, args.now, args.batch)


def rollback(site: Installation, args: Arguments) -> None:
    """Replace the active version by the newest eligible other one."""
    versions.roll_back(site, args.now, args.batch)


def compact(site: Installation, args: Arguments) -> object:
    """Merge small writes, and list the folders that can then be removed."""
    return "\n".join(site.compact())


def answer(site: Installation, args: Arguments) -> DataFrame:
    """Check and answer the scoring requests of one route."""
    received = Tables(site.spark, args.tables).read("api_requests")
    return serving.process_requests(site, received, ROUTES[args.route], args.batch)


def compare(site: Installation, args: Arguments) -> DataFrame:
    """Put pairs of stored customers side by side."""
    return serving.compare_pairs(
        site, Tables(site.spark, args.tables).read("compare_pairs"), args.batch
    )


def compare_supplied(site: Installation, args: Arguments) -> DataFrame:
    """Check and answer the requests that carry two customers."""
    return serving.compare_supplied(
        site, Tables(site.spark, args.tables).read("compare_requests"), args.batch
    )


def project(site: Installation, args: Arguments) -> DataFrame:
    """Project the requested scores over twelve months."""
    return serving.project_timelines(
        site, Tables(site.spark, args.tables).read("timeline_requests"), args.batch
    )


def serve(site: Installation, args: Arguments) -> None:
    """Answer all waiting requests, of every kind."""
    serving.process_inbox(site, Tables(site.spark, args.tables), args.batch)


def dashboard(site: Installation, args: Arguments) -> object:
    """Publish and print the overview of the customer base."""
    return serving.publish_dashboard(site, args.batch).first().asDict(recursive=True)


def top_risk(site: Installation, args: Arguments) -> DataFrame:
    """List the riskiest processed customers, from the scores kept with the model."""
    return serving.get_highest_risk_customers(site, args.count)


def model_info(site: Installation, args: Arguments) -> object:
    """Print the active model and its kept thresholds, without scoring anyone."""
    return serving.get_model_info(site)


def reload(site: Installation, args: Arguments) -> object:
    """Calibrate the active model on the present processed customers, unless it is already."""
    serving.load_model(site)
    return serving.get_model_info(site)


def stream(site: Installation, args: Arguments) -> None:
    """Run a streaming job on the files that arrive in an input table."""
    start, table = STREAMING_JOBS[args.job]
    arrivals = Tables(site.spark, args.tables).stream(table, args.files_per_trigger)
    start(site, arrivals, every=args.every).awaitTermination()


def watch(site: Installation, args: Arguments) -> None:
    """Load the CSV files that are dropped into a folder, each once."""
    customers.ingest_csv_folder(site, args.folder, args.every).awaitTermination()


def pull(site: Installation, args: Arguments) -> object:
    """Take over the customers that the application has added, re-queued, edited or removed."""
    return exchange.pull(
        site, _source(site.spark, args), args.flags_only, args.max_removed
    )._asdict()


def preview_pull(site: Installation, args: Arguments) -> DataFrame:
    """List the customers that a pull would add, flag, edit or remove, and change nothing."""
    return exchange.preview(site, _source(site.spark, args), args.flags_only)


def push(site: Installation, args: Arguments) -> object:
    """Add the customers that were loaded here to the application's table, and flag the consumed ones in it."""
    source = _source(site.spark, args)
    return {
        "added": exchange.push(site, source),
        "flagged": exchange.report_processed(site, source),
    }


def sync_database(site: Installation, args: Arguments) -> object:
    """Pull customers from a database, and write loaded customers, flags, registry, runs and alerts back."""
    database = _build_database(site.spark, args)
    return {
        "pulled": sync.pull_customers(site, database),
        "pushed": sync.push_state(site, database),
    }


def show(site: Installation, args: Arguments) -> DataFrame:
    """Read stored answers, quarantined rows or other results."""
    return site.results(args.table).read()


def export(site: Installation, args: Arguments) -> None:
    """Save the serving model, its background and its thresholds as a scorer that needs no installation."""
    scorers.export_serving_model(site, args.scorer, ROUTES[args.route])


def fit_table(spark: SparkSession, args: Arguments) -> None:
    """Fit a scorer on chosen columns of any Parquet table."""
    spec = FeatureSpec.of(args.id, args.features, args.categories)
    scorers.train_on_table(
        spark.read.parquet(args.table), spec, args.scorer, args.version
    )


def refit_table(spark: SparkSession, args: Arguments) -> None:
    """Refit a saved scorer on the newest rows of its table, and save it as a new one."""
    scorers.refit_on_table(
        spark.read.parquet(args.table), args.scorer, args.new_scorer, args.version
    )


def table_drift(spark: SparkSession, args: Arguments) -> DataFrame:
    """Measure how far a table's features and scores have moved from a baseline, under a saved scorer."""
    return scorers.compute_scorer_drift(
        args.scorer, spark.read.parquet(args.baseline), spark.read.parquet(args.table)
    )


def judge_table(spark: SparkSession, args: Arguments) -> object:
    """Say whether a saved scorer is GOOD, WARNING or DEGRADED on a table, and which features have drifted."""
    return evaluate_table_health(table_drift(spark, args)).first().asDict()


def score(spark: SparkSession, args: Arguments) -> DataFrame:
    """Score, explain and tier a Parquet table with a saved scorer."""
    return load_scorer(spark, args.scorer).transform(spark.read.parquet(args.table))


def score_stream(spark: SparkSession, args: Arguments) -> None:
    """Score the Parquet files that arrive in a folder with a saved scorer, each once."""
    arrivals = spark.readStream.schema(spark.read.parquet(args.table).schema).parquet(
        args.table
    )
    score_into(
        load_scorer(spark, args.scorer), arrivals, args.answers, every=args.every
    ).awaitTermination()


def query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a ready-made query on input tables or on an installation, changing neither."""
    run = catalog.queries()[args.name]
    given = {
        name: getattr(args, name)
        for name in ("now", "days", "count", "versions")
        if getattr(args, name)
    }
    return run(
        spark,
        args.folder,
        **{name: given[name] for name in given.keys() & signature(run).parameters},
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lapsewatch", description=__doc__)
    parser.add_argument(
        "--now",
        type=datetime.fromisoformat,
        default=utc_now(),
        help="the time to act at, in UTC",
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        added.set_defaults(run=run)
        return added

    def job(
        run: Callable[[Installation, Arguments], object], batch: bool = False
    ) -> argparse.ArgumentParser:
        added = command(run)
        added.add_argument("home", help="the installation's folder")
        added.add_argument(
            "--existing",
            metavar="FOLDER",
            help="input tables that a new installation starts from",
        )
        if batch:
            default = f"{run.__name__}/{utc_now().isoformat()}"
            added.add_argument(
                "--batch",
                default=default,
                help="a name for this run; a retry under it acts only once",
            )
        added.set_defaults(
            run=lambda spark, args: run(_build_installation(spark, args), args)
        )
        return added

    seeding = job(seed)
    for options in (seeding, job(append, batch=True)):
        options.add_argument(
            "csv", help="a headed CSV file, or a folder or pattern of them"
        )
    seeding.add_argument(
        "--force", action="store_true", help="replace the customers that are there"
    )

    options = job(cohorts, batch=True)
    for cohort, size in vars(CohortSizes()).items():
        options.add_argument(
            f"--{cohort.replace('_', '-')}", type=int, default=size, metavar="ROWS"
        )
    options.add_argument("--seed", type=int, default=SEED)

    job(train).add_argument(
        "--full", action="store_true", help="train from scratch even if a model serves"
    )
    for options in (job(evaluate, batch=True), job(run_now)):
        options.add_argument(
            "--drift-from-quantiles",
            action="store_true",
            help="compare with the last run's stored score quantiles",
        )
    job(compact)
    job(snapshot)
    job(activate, batch=True).add_argument("version")
    job(rollback, batch=True)

    options = job(answer, batch=True)
    options.add_argument("route", choices=ROUTES)
    options.add_argument("tables", help="the folder that holds api_requests.parquet")

    for run in (compare, compare_supplied, project, serve):
        job(run, batch=True).add_argument(
            "tables", help="the folder that holds the request tables"
        )
    job(dashboard, batch=True)
    job(top_risk).add_argument("--count", type=int, default=TOP_CUSTOMERS)
    job(model_info)
    job(reload)

    exporting = job(export)
    fitting = command(fit_table)
    scoring = command(score)
    following = command(score_stream)
    refitting = command(refit_table)
    drifting = command(table_drift)
    judging = command(judge_table)
    for options in (
        exporting,
        fitting,
        refitting,
        drifting,
        judging,
        scoring,
        following,
    ):
        options.add_argument("scorer", help="the scorer's folder")
    for options in (fitting, refitting, drifting, judging, scoring, following):
        options.add_argument("table", help="a Parquet table")
    exporting.add_argument(
        "--route",
        choices=ROUTES,
        default="predict",
        help="whose score and drivers to give",
    )
    fitting.add_argument(
        "--id", required=True, metavar="COLUMN", help="the column that tells rows apart"
    )
    fitting.add_argument("--features", required=True, nargs="+", metavar="COLUMN")
    fitting.add_argument(
        "--categories",
        nargs="+",
        default=(),
        metavar="COLUMN",
        help="features that are no numbers",
    )
    fitting.add_argument(
        "--version", default="model_v1", help="the name that answers carry"
    )
    refitting.add_argument("new_scorer", help="the folder of the refitted scorer")
    refitting.add_argument(
        "--version", required=True, help="the name that answers carry"
    )
    for options in (drifting, judging):
        options.add_argument(
            "--baseline",
            required=True,
            metavar="TABLE",
            help="the Parquet table to compare with",
        )
    following.add_argument("answers", help="the folder of the scored rows")

    streaming, watching = job(stream), job(watch)
    streaming.add_argument("job", choices=STREAMING_JOBS)
    streaming.add_argument("tables", help="the folder that holds the job's input table")
    streaming.add_argument(
        "--files-per-trigger",
        type=int,
        metavar="N",
        help="work off a backlog in smaller steps",
    )
    watching.add_argument("folder")
    for options in (streaming, watching, following):
        options.add_argument(
            "--every",
            metavar="INTERVAL",
            help='keep looking, e.g. "1 minute"; else catch up and end',
        )

    pulling = job(pull)
    previewing = job(preview_pull)
    pushing = job(push)
    syncing = job(sync_database)
    syncing.add_argument("url", help="the JDBC URL")
    for options in (pulling, previewing, pushing):
        options.add_argument(
            "url",
            metavar="source",
            help="a JDBC URL, or the folder of a stored customer table",
        )
    for options in (pulling, previewing, pushing, syncing):
        options.add_argument(
            "--properties",
            metavar="FILE",
            help="a JSON file of JDBC options, such as the user",
        )
    for options in (pulling, previewing):
        options.add_argument(
            "--flags-only",
            action="store_true",
            help="look for changes in ids and flags alone",
        )
    pulling.add_argument(
        "--max-removed",
        type=int,
        metavar="ROWS",
        help="change nothing if more customers are gone",
    )

    options = command(query)
    options.add_argument(
        "name", choices=catalog.queries(), metavar="name", help="one of: %(choices)s"
    )
    options.add_argument(
        "folder", help="the folder of the input tables or of an installation"
    )
    options.add_argument(
        "--days", type=int, help="how far a monitoring report looks back"
    )
    options.add_argument("--count", type=int, help="the length of a ranking")
    options.add_argument("--versions", nargs="+", help="the saved models to compare")

    showing = job(show)
    showing.add_argument(
        "table", choices=RESULT_TABLES, metavar="table", help="one of: %(choices)s"
    )
    for reading in (options, showing, scoring, drifting, previewing):
        reading.add_argument(
            "--output",
            metavar="FOLDER",
            help="write all rows as Parquet instead of showing some",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        result = args.run(SparkSession.getActiveSession() or build_session(), args)
    except USER_FACING_ERRORS as error:
        print(f"lapsewatch: {error}", file=sys.stderr)
        return 1
    _output_result(result, getattr(args, "output", None))
    return 0


def _output_result(result: object, output: str | None) -> None:
    if output:
        result.write.parquet(output)
    elif isinstance(result, DataFrame):
        result.show(truncate=80)
    elif isinstance(result, dict):
        print(json.dumps(result, indent=2, default=str))
    elif result is not None:
        print(result)


def _get_run_metrics(run: Row) -> dict:
    return {
        name: value for name, value in run.asDict().items() if name != "score_quantiles"
    }


def _build_health_limits(args: Arguments) -> HealthLimits:
    return HealthLimits(drift_from_quantiles=args.drift_from_quantiles)


def _build_database(spark: SparkSession, args: Arguments) -> Database:
    return Database(
        spark,
        args.url,
        json.loads(Path(args.properties).read_text()) if args.properties else {},
    )


def _source(spark: SparkSession, args: Arguments) -> CustomerSource:
    if args.url.startswith("jdbc:"):
        return DatabaseSource(_build_database(spark, args))
    # A mistyped folder would otherwise pass for a table from which every customer has been removed.
    if (stored := StoredSource(spark, args.url)).is_new():
        raise MissingInput(f"there is no customer table at {args.url}")
    return stored


def _build_installation(spark: SparkSession, args: Arguments) -> Installation:
    return Installation(
        spark, args.home, Tables(spark, args.existing) if args.existing else None
    )
