"""Command-line interface: ``python -m shelfcast {refresh,load,run,locate}``."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession

from shelfcast.functions.text import Regex
from shelfcast.jobs import Job, discover_jobs
from shelfcast.plans.hourly import FEEDS, summarise_published_objects, refresh_all
from shelfcast.plans.podcasts.mentions import KEYWORD_SPELLINGS
from shelfcast.plans.staged import FEED_SCHEMAS, load_staged_folders
from shelfcast.session import build_session
from shelfcast.sinks.catalog import Database
from shelfcast.sources.folders import read_folder
from shelfcast.sources.landing import read_table


def _get_spark_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _get_database(options: argparse.Namespace) -> Database:
    return Database(
        _get_spark_session(),
        options.prefix + options.database,
        f"{options.output}/{options.database}",
    )


def _parse_setting(default: object, raw_value: str) -> object:
    """Parse ``raw_value`` into the same type as ``default``."""
    if isinstance(default, tuple):
        return tuple(_parse_setting(default[0], part) for part in raw_value.split(","))
    if isinstance(default, date):
        return date.fromisoformat(raw_value)
    return int(raw_value) if isinstance(default, int) else raw_value


def _get_job_defaults(job: Job) -> dict[str, object]:
    """Return the job parameters that ``--set`` can override, mapped to their defaults."""
    parameters = inspect.signature(job).parameters.values()
    return {
        param.name: param.default
        for param in parameters
        if param.name not in ("spark", "data_dir", "database")
    }


def _parse_overrides(job: Job, assignments: Sequence[str]) -> dict[str, object]:
    defaults, overrides = _get_job_defaults(job), {}
    for name, _, raw_value in (assignment.partition("=") for assignment in assignments):
        if name not in defaults:
            raise SystemExit(
                f"{job.__name__} has no setting {name!r}; it has {', '.join(defaults) or 'none'}"
            )
        try:
            overrides[name] = _parse_setting(defaults[name], raw_value)
        except ValueError as error:
            raise SystemExit(f"cannot set {name}: {error}") from None
    return overrides


def _refresh(options: argparse.Namespace) -> int:
    outcomes = refresh_all(
        _get_spark_session(),
        options.input,
        options.output,
        options.keyword or KEYWORD_SPELLINGS,
        feeds=options.feed or FEEDS,
        prefix=options.prefix,
        read=read_folder if options.loose_files else read_table,
        run_id=options.run_id,
    )
    summarise_published_objects(_get_spark_session(), outcomes).show(truncate=False)
    for outcome in outcomes:
        target_summary = (
            f" ({outcome.targets.failed} of {outcome.targets.tried} targets failed)"
            if outcome.targets
            else ""
        )
        print(f"{outcome.job}: {outcome.problem or 'succeeded'}{target_summary}")
    return int(any(outcome.problem for outcome in outcomes))


def _load(options: argparse.Namespace) -> int:
    folders = {feed: uri for feed in FEED_SCHEMAS if (uri := getattr(options, feed))}
    if not folders:
        raise SystemExit(
            f"name the folder of at least one feed: {', '.join(f'--{feed}' for feed in FEED_SCHEMAS)}"
        )
    report_df = load_staged_folders(folders, _get_database(options), options.share_out)
    report_df.groupBy("feed", "status").count().withColumnRenamed(
        "count", "n_files"
    ).orderBy("feed", "status").show()
    return 0


def _run(options: argparse.Namespace) -> int:
    job = discover_jobs()[options.job]
    job_kwargs = _parse_overrides(job, options.set)
    accepts_database = "database" in inspect.signature(job).parameters
    if options.output and accepts_database:
        job_kwargs["database"] = _get_database(options)
    result_df = job(_get_spark_session(), options.input, **job_kwargs)
    if options.output and not accepts_database:
        result_df = _get_database(options).publish(options.job, result_df)
    result_df.show()
    return 0


def _locate(options: argparse.Namespace) -> int:
    for snapshots in _get_database(options).snapshots():
        for uri in (
            snapshots.superseded() if options.superseded else snapshots.current()
        ):
            print(uri)
    return 0


def _format_job_list() -> str:
    def format_job(name: str, job: Job) -> str:
        settings = "".join(f" [{setting}]" for setting in _get_job_defaults(job))
        return f"  {name}{settings}\n      {inspect.getdoc(job).splitlines()[0].replace('``', '')}"

    return "\n".join(
        [
            "jobs, with their settings:",
            *(format_job(name, job) for name, job in discover_jobs().items()),
        ]
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shelfcast")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    refresh = subparsers.add_parser(
        "refresh",
        help="refresh sales, shows and episodes; exits with 1 if a job failed",
    )
    refresh.add_argument(
        "--feed",
        action="append",
        choices=FEEDS,
        help="refresh only this; may be repeated",
    )
    refresh.add_argument(
        "--keyword",
        action="append",
        help="a spelling of the watched keyword; may be repeated",
    )
    refresh.add_argument(
        "--pattern",
        action="append",
        dest="keyword",
        type=Regex,
        help="one as a regular expression",
    )
    refresh.add_argument(
        "--loose-files",
        action="store_true",
        help="read folders of files even where tables exist",
    )
    refresh.add_argument(
        "--run-id", help="a retry with the same id goes on from the staged sales"
    )

    load = subparsers.add_parser(
        "load",
        help="load folders of CSV files into typed tables and report on every file",
    )
    for feed in FEED_SCHEMAS:
        load.add_argument(
            f"--{feed}", metavar="FOLDER", help=f"the folder of staged {feed}"
        )
    load.add_argument(
        "--share-out",
        action="store_true",
        help="deal the records of huge files among all tasks",
    )

    help_kwargs = {
        "epilog": _format_job_list(),
        "formatter_class": argparse.RawDescriptionHelpFormatter,
    }
    run = subparsers.add_parser(
        "run",
        help="run one job and show its first rows; --output keeps its tables",
        **help_kwargs,
    )
    run.add_argument(
        "job", choices=discover_jobs(), metavar="job", help="one of those listed below"
    )
    run.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="change a setting of the job",
    )

    locate = subparsers.add_parser(
        "locate", help="list the folders with the current files of a database"
    )
    locate.add_argument(
        "--superseded",
        action="store_true",
        help="list those that are no longer in use instead",
    )

    for subparser, handler in (
        (refresh, _refresh),
        (load, _load),
        (run, _run),
        (locate, _locate),
    ):
        subparser.set_defaults(action=handler)
        subparser.add_argument(
            "--output",
            required=subparser is not run,
            help="the folder that holds the databases",
        )
        subparser.add_argument(
            "--prefix",
            default="",
            help="put before database names, to keep environments apart",
        )
    for subparser in (refresh, run):
        subparser.add_argument("--input", required=True, help="the landing area")
    for subparser in (load, run, locate):
        subparser.add_argument(
            "--database",
            default="reports",
            help="the database under --output (default: reports)",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run the requested command and return its exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("shelfcast").setLevel(logging.INFO)
    return options.action(options)
