"""The quality gate between staging and production."""

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, sequence

from clicksieve.datasets import CLICKS, REQUIRED_IN_PRODUCTION
from clicksieve.errors import EmptyInputError
from clicksieve.operators.keys import rejected_rows, valid_rows
from clicksieve.operators.quality import quality_report
from clicksieve.scratch import new_scratch_path
from clicksieve.sources.inputs import read_input
from clicksieve.sources.tables import FolderTable, Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Verdict:
    """Result of the quality gate for one staging snapshot."""

    staged_rows: int
    bad_rows: int
    surplus_rows: int

    @classmethod
    def of(cls, report: Row) -> "Verdict":
        """Build a verdict from a row returned by `compute_gate_counts`."""
        return cls(report["staged_rows"], report["bad_rows"], report["surplus_rows"])

    @property
    def failed_checks(self) -> list[str]:
        """The names of the checks that failed."""
        failed = {
            "emptiness": self.staged_rows == 0,
            "null": self.bad_rows > 0,
            "duplicate": self.surplus_rows > 0,
        }
        return [name for name in failed if failed[name]]

    @property
    def passed(self) -> bool:
        """Whether the snapshot can be promoted to production."""
        return not self.failed_checks

    def __str__(self) -> str:
        outcome = (
            "passed" if self.passed else f"failed ({', '.join(self.failed_checks)})"
        )
        return (
            f"{outcome}: {self.staged_rows} rows, {self.bad_rows} with a missing id, "
            f"{self.surplus_rows} repeating a key"
        )


def compute_gate_counts(staged_df: DataFrame, *group_cols: str) -> DataFrame:
    """Compute the quality gate's counts in a single scan, overall or per group."""
    return quality_report(
        staged_df, REQUIRED_IN_PRODUCTION, CLICKS.keys, group_cols
    ).select(
        *group_cols,
        col("total_rows").alias("staged_rows"),
        col("bad_id").alias("bad_ids"),
        col("bad_session_id").alias("bad_sessions"),
        col("bad_visitor_id").alias("bad_visitors"),
        "bad_rows",
        "surplus_rows",
    )


def build_daily_gate_report(staged_df: DataFrame) -> DataFrame:
    """Report counts and pass status for each day in the `load_date` range, including empty days."""
    date_range = sequence(F.min("load_date"), F.max("load_date"))
    calendar_df = staged_df.agg(date_range.alias("days")).select(
        explode("days").alias("load_date")
    )
    passed = (col("staged_rows") > 0) & (col("bad_rows") + col("surplus_rows") == 0)
    counts_df = calendar_df.join(
        compute_gate_counts(staged_df, "load_date"), "load_date", "left"
    ).fillna(0)
    return counts_df.withColumn("passed", passed)


def promote(staging: Table, production: Table) -> Verdict:
    """Validate a staging snapshot and, if it passes, overwrite production with that snapshot."""
    snapshot_df = staging.snapshot()
    verdict = Verdict.of(compute_gate_counts(snapshot_df).first())
    _log_verdict("Staging", verdict)
    if verdict.passed:
        production.replace(snapshot_df)
    return verdict


def purge_staging(staging: Table, quarantine: Table, batch_id: str) -> None:
    """Move the rows that fail the null check from staging to `quarantine`.

    Ingestion is append-only, so one invalid row would otherwise block every later promotion.
    Pass the quarantined rows to the ingest as `purged`, as `Load` does, so that corrections are
    accepted. If an earlier `batch_id` is reused, rows staged since that batch remain in staging.
    """
    snapshot_df = staging.snapshot()
    invalid_df = rejected_rows(snapshot_df, REQUIRED_IN_PRODUCTION)
    quarantine.append(invalid_df, batch_id)
    columns = snapshot_df.columns
    unquarantined_df = invalid_df.select(*columns).exceptAll(
        quarantine.read().select(*columns)
    )
    staging.replace(
        valid_rows(snapshot_df, REQUIRED_IN_PRODUCTION).union(unquarantined_df)
    )


def promote_snapshots(staging: Table, production: Table) -> dict[dt.date, Verdict]:
    """Validate each `load_date` snapshot in staging and promote the latest one that passes.

    All dates are validated in one pass. Earlier passing snapshots are not written, since the
    latest would immediately overwrite them.

    Raises:
        EmptyInputError: Staging has no rows.
    """
    snapshots_df = staging.snapshot()
    reports = sorted(compute_gate_counts(snapshots_df, "load_date").collect())
    if not reports:
        raise EmptyInputError("Staging has no rows")
    verdicts = {report["load_date"]: Verdict.of(report) for report in reports}
    for day, verdict in verdicts.items():
        _log_verdict(f"The snapshot of {day}", verdict)
    if passing_days := [day for day, verdict in verdicts.items() if verdict.passed]:
        production.replace(
            snapshots_df.filter(col("load_date") == passing_days[-1]).drop("load_date")
        )
    return verdicts


def promote_staging_to_production(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stored staging snapshots through the quality gate and return production."""
    folder = new_scratch_path(spark, "promotion")
    staged_df, prod_df = (
        read_input(spark, sf_dir, name) for name in ("staged_clicks", "prod_clicks")
    )
    production = FolderTable(spark, f"{folder}/production", initial=prod_df)
    promote_snapshots(
        FolderTable(spark, f"{folder}/staging", initial=staged_df), production
    )
    return production.read()


def staging_gate_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `build_daily_gate_report` on the stored staging snapshots."""
    return build_daily_gate_report(read_input(spark, sf_dir, "staged_clicks"))


def _log_verdict(label: str, verdict: Verdict) -> None:
    log.log(
        logging.INFO if verdict.passed else logging.WARNING, "%s %s", label, verdict
    )
