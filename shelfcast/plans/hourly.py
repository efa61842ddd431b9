"""Hourly entry point: refresh sales, shows and episodes as concurrent, independent jobs."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators.relational import union_by_name
from shelfcast.plans.podcasts.mentions import KEYWORD_SPELLINGS, MENTIONS_VIEW
from shelfcast.plans.podcasts.refresh import (
    TargetCounts,
    refresh_episodes,
    refresh_shows,
)
from shelfcast.plans.sales.reports import REPORTS, SALES_TABLE
from shelfcast.plans.workbooks.refresh import (
    RefreshError,
    refresh_sales,
    refresh_sales_in_stages,
)
from shelfcast.session import run_concurrently
from shelfcast.sinks.catalog import Database
from shelfcast.sinks.files import ManagedFolder
from shelfcast.sinks.scratch import get_checkpoint_folder
from shelfcast.sources.landing import read_table
from shelfcast.sources.responses import EPISODES, SHOWS

log = logging.getLogger(__name__)

FEEDS = (SALES_TABLE, SHOWS.name, EPISODES.name)


@dataclass(frozen=True)
class JobOutcome:
    """Result of one job. ``job`` is also the output table name, and ``database`` is None if ``error`` is set."""

    job: str
    views: Sequence[str]
    database: Database | None = None
    targets: TargetCounts | None = None
    error: Exception | None = None

    @property
    def problem(self) -> str | None:
        """The failure reason if the job should be retried, otherwise None.

        If every target of a podcast job failed, data from earlier runs is still published, but the API is
        down or the token has expired. A few failed targets are expected and are only reported.
        """
        if self.error:
            return str(self.error).strip().partition("\n")[0] or repr(self.error)
        if self.targets and self.targets.tried and not self.targets.succeeded:
            return f"the latest run of every target failed; see {self.job}_failures"
        return None


def refresh_all(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    spellings: Sequence[str] = KEYWORD_SPELLINGS,
    *,
    feeds: Sequence[str] = FEEDS,
    prefix: str = "",
    read: Callable[[SparkSession, str, str], DataFrame] = read_table,
    run_id: str | None = None,
) -> list[JobOutcome]:
    """Refresh the ``feeds`` into the databases ``<prefix>sales`` and ``<prefix>podcasts`` under ``output_dir``.

    A failure in one job never stops the others. ``read`` loads an input table by name from
    ``data_dir``. Repeating a call with the same ``run_id`` does not re-read the workbooks.
    """

    def run_job(
        job: str, refresh_fn: Callable, source: str, db_name: str, views: Sequence[str]
    ) -> JobOutcome:
        try:
            database = Database(spark, prefix + db_name, f"{output_dir}/{db_name}")
            df = read(spark, data_dir, source)
            if job != SALES_TABLE and df.isEmpty():
                raise RefreshError(f"{source} holds no response")
            result = refresh_fn(df, database)
        except Exception as error:
            log.exception("the %s job failed", job)
            return JobOutcome(job, views, error=error)
        outcome = JobOutcome(
            job, views, database, targets=None if job == SALES_TABLE else result
        )
        if outcome.problem:
            log.error("the %s job failed: %s", job, outcome.problem)
        else:
            log.info("the %s job succeeded", job)
        return outcome

    sales_job = (
        partial(refresh_sales_in_stages, run_id=run_id) if run_id else refresh_sales
    )
    jobs = {
        SALES_TABLE: (
            sales_job,
            "workbook_files",
            "sales",
            [report.view for report in REPORTS],
        ),
        SHOWS.name: (refresh_shows, SHOWS.table, "podcasts", []),
        EPISODES.name: (
            partial(refresh_episodes, spellings=spellings),
            EPISODES.table,
            "podcasts",
            [MENTIONS_VIEW],
        ),
    }
    return run_concurrently(
        spark, [partial(run_job, feed, *jobs[feed]) for feed in dict.fromkeys(feeds)]
    )


def summarise_published_objects(
    spark: SparkSession, outcomes: Sequence[JobOutcome]
) -> DataFrame:
    """Return the row count of each job's table and views, or 0 if the job raised an error."""

    def summarise_object(outcome: JobOutcome, name: str) -> DataFrame:
        df = spark.range(0) if outcome.error else outcome.database.scan(name)
        return df.agg(
            F.lit(outcome.job).alias("job"),
            F.lit(name).alias("object_name"),
            F.lit("view" if name in outcome.views else "table").alias("kind"),
            F.count("*").alias("n_rows"),
        )

    return union_by_name(
        summarise_object(outcome, name)
        for outcome in outcomes
        for name in (outcome.job, *outcome.views)
    )


def refresh_all_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh all three feeds into a new location and return the row count of each table and view."""
    output = ManagedFolder(get_checkpoint_folder(spark), "hourly")
    return summarise_published_objects(
        spark, refresh_all(spark, data_dir, output.uri, prefix=f"{output.name}_")
    )
