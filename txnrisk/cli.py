"""Card-payment risk analytics on Apache Spark: ingest, train, score, alert and monitor."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from txnrisk.functions.draws import DEFAULT_SEED
from txnrisk.jobs.generating import generate_dataset
from txnrisk.jobs.loading import load_by_position, load_exports
from txnrisk.jobs.publishing import publish_by_position, publish_exports
from txnrisk.jobs.replaying import replay_rejects
from txnrisk.jobs.reporting import compare_reported_models
from txnrisk.jobs.training import train_by_position, train_from_exports
from txnrisk.operators import monitor as views
from txnrisk.operators.reports import HEADINGS
from txnrisk.operators.sampling import count_classes
from txnrisk.operators.synthetic import FRAUD_SHARE
from txnrisk.plans import (
    evaluation,
    ingest,
    live,
    monitoring,
    preparation,
    scoring,
    training,
)
from txnrisk.session import build_session
from txnrisk.sources.alert_store import AlertStore
from txnrisk.sources.filesystem import find_first_existing_path
from txnrisk.sources.tables import overwrite_parquet
from txnrisk.sources.topics import open_topic
from txnrisk.streaming.alerts import ModelAlertStream, RuleAlertStream
from txnrisk.streaming.job import StreamJob
from txnrisk.streaming.monitor import REFRESH_INTERVAL, LiveMonitor

log = logging.getLogger("txnrisk")

PLAN_MODULES = (ingest, preparation, training, scoring, live, monitoring, evaluation)
MAX_DISPLAY_ROWS = 50


def generate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a stand-in CSV training set with planted fraud."""
    payments = generate_dataset(
        spark, args.size, args.output, args.fraud_share, args.seed
    )
    log.info("Wrote %s to %s", count_classes(payments), args.output)


def load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load CSV exports into a typed table, and quarantine malformed lines."""
    job = load_by_position if args.by_position else load_exports
    log.info("Loaded %d payments", job(spark, args.inputs, args.output).count())


def train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train and compare both classifiers on CSV exports; save the metrics and the forest."""
    if args.by_position:
        metrics = train_by_position(spark, args.inputs, args.output, args.seed)
    else:
        _, metrics = train_from_exports(spark, args.inputs, args.output, args.seed)
    _show(metrics)


def publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Send CSV exports to the payment topic as shuffled JSON messages."""
    job = publish_by_position if args.by_position else publish_exports
    job(spark, args.inputs, open_topic(spark, args.topic, args.batch_size), args.seed)


def score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Turn the topic's messages into alerts, with a saved model or else the fallback rule."""
    if args.model:
        job = ModelAlertStream(spark, args.output, args.model, args.ingest_clock)
    else:
        job = RuleAlertStream(spark, args.output, ingest_clock=args.ingest_clock)
    _run_streaming_job(
        job, open_topic(spark, args.topic, args.batch_size).stream(), args.every
    )


def replay(spark: SparkSession, args: argparse.Namespace) -> None:
    """Repair the messages that a stopped scorer has quarantined, and add their alerts."""
    scorer = ModelAlertStream(
        spark, find_first_existing_path(spark, args.output), args.model
    )
    replay_rejects(scorer)
    log.info("%d messages stay in quarantine", scorer.rejects.read().count())


def monitor(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep the live view of an alert table current."""
    job = LiveMonitor(spark, args.output)
    _run_streaming_job(job, AlertStore(spark, args.alerts).stream(), args.every)
    for part in (views.headline_counts, views.latest_high_risk, views.raw_feed):
        _show(part(job.read()))


def merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add an alert table's unseen alerts to another, such as an archive, in few large files."""
    archive = AlertStore(spark, args.output)
    archive.merge(
        AlertStore(spark, find_first_existing_path(spark, args.alerts)).read()
    )
    log.info("%s now holds %d alerts", args.output, archive.read().count())


def compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rewrite an alert table's many small batches into a few large files per date."""
    store = AlertStore(spark, find_first_existing_path(spark, args.alerts))
    store.compact()
    log.info("%s now has %d files", args.alerts, len(store.read().inputFiles()))


def report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the model comparison table of one or more metrics reports."""
    table = compare_reported_models(spark, args.path).orderBy("report_id", "entry_no")
    _show(table.select(*HEADINGS).withColumnsRenamed(HEADINGS))


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query over a folder of tables."""
    function = get_named_queries()[args.name]
    if args.output and "output" not in inspect.signature(function).parameters:
        raise ValueError(
            f"{args.name} stores nothing of its own; use --save to keep its result"
        )
    result = function(
        spark, args.tables, **({"output": args.output} if args.output else {})
    )
    _show(overwrite_parquet(result, args.save) if args.save else result)


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The public functions of ``txnrisk.plans``."""
    return {
        name: function
        for module in PLAN_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    spark.sparkContext.setLogLevel(args.spark_log_level)
    try:
        args.run(spark, args)
    except (FileNotFoundError, FileExistsError, ValueError) as error:
        log.error("%s", error)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="txnrisk", description=__doc__)
    parser.add_argument(
        "--spark-log-level", choices=["INFO", "WARN", "ERROR"], default="ERROR"
    )
    commands = parser.add_subparsers(required=True, metavar="command")
    shared = {
        "inputs": {
            "nargs": "+",
            "help": "CSV files, folders or patterns; the first found is used",
        },
        "--output": {"required": True, "help": "folder to write to"},
        "--topic": {"required": True, "help": "kafka://host:port/name, or a folder"},
        "--seed": {"type": int, "default": DEFAULT_SEED},
        "--by-position": {
            "action": "store_true",
            "help": "31 standard columns; headers optional",
        },
        "--batch-size": {
            "type": int,
            "help": "most messages scored at a time; give a folder topic's to publish as well",
        },
        "--every": {
            "nargs": "?",
            "const": REFRESH_INTERVAL,
            "metavar": "INTERVAL",
            "help": f"keep running, every {REFRESH_INTERVAL} by default; else stop when caught up",
        },
    }

    def command(run: Callable, *options: str) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__
        )
        added.set_defaults(run=run)
        for option in options:
            added.add_argument(option, **shared[option])
        return added

    generating = command(generate, "--output", "--seed")
    generating.add_argument("--size", type=int, default=10_000)
    generating.add_argument("--fraud-share", type=float, default=FRAUD_SHARE)
    command(load, "inputs", "--output", "--by-position")
    command(train, "inputs", "--output", "--seed", "--by-position")
    command(publish, "inputs", "--topic", "--seed", "--by-position", "--batch-size")
    scorer = command(score, "--topic", "--output", "--every", "--batch-size")
    scorer.add_argument("--model", help="saved model")
    scorer.add_argument(
        "--ingest-clock", action="store_true", help="time alerts by their write"
    )
    command(replay, "--output").add_argument(
        "--model", required=True, help="saved model"
    )
    command(monitor, "--output", "--every").add_argument("alerts", help="alert table")
    command(merge, "--output").add_argument("alerts", help="alert table")
    command(compact).add_argument("alerts", help="alert table")
    command(report).add_argument("path", help="metrics file, or a folder of them")

    querying = command(query)
    querying.add_argument("name", choices=get_named_queries(), metavar="name")
    querying.add_argument("tables", help="folder of Parquet tables")
    querying.add_argument("--save", help="Parquet folder for the whole result")
    querying.add_argument(
        "--output", help="folder for the models, tables and state that it stores"
    )
    querying.formatter_class = argparse.RawDescriptionHelpFormatter
    querying.epilog = "\n".join(
        f"{n}\n    {f.__doc__}" for n, f in get_named_queries().items()
    )
    return parser


def _run_streaming_job(job: StreamJob, source: DataFrame, every: str | None) -> None:
    job.start(source, every).awaitTermination()


def _show(rows: DataFrame) -> None:
    rows.show(MAX_DISPLAY_ROWS, truncate=False)
