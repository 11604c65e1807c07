"""The command line: run the whole load, purge its staging, or run any single job."""

import argparse
import datetime as dt
import logging
import pkgutil
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import SparkSession

from clicksieve.datasets import ENRICHED_SCHEMA
from clicksieve.errors import EmptyInputError, MissingInputError, UnfinishedIngestError
from clicksieve.operators.messages import DELIMITED, JSON
from clicksieve.plans.load import Load
from clicksieve.sources.database import Database, DatabaseTable
from clicksieve.sources.topics import KafkaTopic
from clicksieve.streaming.sinks import RejectConfig

EXIT_QUALITY_CHECK_FAILED = 3
EXIT_BAD_INPUT = 4
EXIT_TIMEOUT = 5

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, otherwise an `EXIT_*` constant."""
    options = _parser().parse_args(argv)
    spark = SparkSession.builder.appName("clicksieve").getOrCreate()
    try:
        return options.command(spark, options)
    except (MissingInputError, EmptyInputError) as error:
        log.error("%s", error)
        return EXIT_BAD_INPUT
    except UnfinishedIngestError as error:
        log.error("%s; continue with --run-name %s", error, options.run_name)
        return EXIT_TIMEOUT


def _load(spark: SparkSession, options: argparse.Namespace) -> int:
    overrides = {"encoding": DELIMITED if options.delimited else JSON}
    overrides["rejects"] = RejectConfig(options.reject_path, options.reject_format)
    if options.kafka:
        for role in ("click_topic", "item_topic"):
            receipts_dir = f"{options.folder}/receipts/{role}"
            overrides[role] = KafkaTopic(
                spark, options.kafka, getattr(options, role), receipts_dir
            )
    load = Load.under(
        spark, options.folder, **overrides, **_database_tables(spark, options)
    )
    inputs = options.clicks, options.items
    quality_result = load.run(
        *inputs, options.run_name, options.format, options.timeout
    )
    print(f"The quality gate {quality_result}")
    return 0 if quality_result.passed else EXIT_QUALITY_CHECK_FAILED


def _purge(spark: SparkSession, options: argparse.Namespace) -> int:
    load = Load.under(spark, options.folder, **_database_tables(spark, options))
    load.purge(options.run_name)
    print(f"{load.purged.read_delivery(options.run_name).count()} rows left staging")
    return 0


def _database_tables(
    spark: SparkSession, options: argparse.Namespace
) -> dict[str, DatabaseTable]:
    if not options.jdbc_url:
        return {}
    database = Database(spark, options.jdbc_url, options.jdbc_properties)
    return {
        role: DatabaseTable(
            database, getattr(options, role), "event_timestamp", ENRICHED_SCHEMA
        )
        for role in ("staging", "production")
    }


def _run_job(spark: SparkSession, options: argparse.Namespace) -> int:
    result = options.job(spark, options.data)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()
    return 0


def _resolve_job(name: str) -> Callable:
    try:
        return pkgutil.resolve_name(f"clicksieve.{name}")
    except (ImportError, AttributeError) as error:
        raise argparse.ArgumentTypeError(f"there is no job {name}") from error


def _read_properties(path: str) -> dict[str, str]:
    lines = (
        line.strip() for line in Path(path).read_text(encoding="utf-8").splitlines()
    )
    pairs = (line.split("=", 1) for line in lines if line and not line.startswith("#"))
    return {name.strip(): value.strip() for name, value in pairs}


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="clicksieve", description=__doc__)
    commands = parser.add_subparsers(required=True)

    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--folder", required=True, help="durable folder for progress and results"
    )
    common.add_argument(
        "--run-name",
        default=dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d-%H%M%S"),
        help="give the name of a stopped run to resume it (default: the current time)",
    )
    common.add_argument("--jdbc-url", help="use database tables rather than folders")
    common.add_argument(
        "--jdbc-properties",
        type=_read_properties,
        default={},
        metavar="FILE",
        help="name=value lines, such as user and password",
    )
    common.add_argument(
        "--staging", default="staging", help="database table (default: staging)"
    )
    common.add_argument(
        "--production", default="prod", help="database table (default: prod)"
    )

    load = commands.add_parser(
        "load", parents=[common], help="take raw files to production"
    )
    load.set_defaults(command=_load)
    load.add_argument(
        "--clicks", required=True, help="file, folder or glob of raw clicks"
    )
    load.add_argument(
        "--items", required=True, help="file, folder or glob of raw listings"
    )
    load.add_argument(
        "--format", default="csv", help="format of both inputs (default: csv)"
    )
    load.add_argument(
        "--delimited", action="store_true", help="comma-joined messages, not JSON"
    )
    load.add_argument(
        "--kafka", metavar="HOST:PORT", help="use Kafka topics rather than folders"
    )
    load.add_argument(
        "--click-topic", default="clicks", help="Kafka topic (default: clicks)"
    )
    load.add_argument(
        "--item-topic", default="items", help="Kafka topic (default: items)"
    )
    load.add_argument(
        "--reject-path", help="folder for rejects (default: FOLDER/topic-rejects)"
    )
    load.add_argument(
        "--reject-format", default="orc", help="their format (default: orc)"
    )
    load.add_argument(
        "--timeout",
        type=lambda seconds: dt.timedelta(seconds=float(seconds)),
        metavar="SECONDS",
        help="stop ingesting after this long; the rest and the gate wait for the next run",
    )

    purge = commands.add_parser(
        "purge", parents=[common], help="set incomplete staged rows aside"
    )
    purge.set_defaults(command=_purge)

    job = commands.add_parser("job", help="run one job over a folder of stored tables")
    job.set_defaults(command=_run_job)
    job.add_argument(
        "job", type=_resolve_job, help="such as analytics.traffic.trending_items"
    )
    job.add_argument("--data", required=True, help="folder of the stored tables")
    job.add_argument(
        "--output", help="new Parquet folder (default: show the first rows)"
    )
    return parser
