"""Command-line interface: ``python -m shelfcast.llm <report> --input <corpus folder> --output <new folder>``."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from shelfcast.llm import queries
from shelfcast.session import build_session

REPORTS = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested report on a corpus directory."""
    report_help = [
        f"  {name}\n      {inspect.getdoc(report).replace('``', '')}"
        for name, report in REPORTS.items()
    ]
    parser = argparse.ArgumentParser(
        prog="python -m shelfcast.llm",
        epilog="\n".join(["reports:", *report_help]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "report", choices=REPORTS, metavar="report", help="one of those listed below"
    )
    parser.add_argument("--input", required=True, help="the corpus folder")
    parser.add_argument(
        "--output",
        help="a new folder for the result as Parquet; without it, show the first rows",
    )
    options = parser.parse_args(argv)
    result_df = REPORTS[options.report](
        SparkSession.getActiveSession() or build_session(), options.input
    )
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show()
