"""Write one corpus report: ``python -m tickloom.llm REPORT --input TABLES --output NEW_FOLDER``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tickloom.llm import queries
from tickloom.session import build_session
from tickloom.sources.scratch import scratch_scope

REPORTS = (
    queries.document_languages,
    queries.page_texts,
    queries.personal_data,
    queries.url_verdicts,
    queries.quality_verdicts,
    queries.benchmark_overlap,
    queries.near_duplicates,
    queries.source_mix,
    queries.repeated_passages,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="tickloom.llm", description="Reports on a text corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="REPORT")
    for report in REPORTS:
        subparser = subparsers.add_parser(
            report.__name__.replace("_", "-"), help=report.__doc__
        )
        subparser.set_defaults(report=report)
        subparser.add_argument(
            "--input", default=".", help="the folder of input tables"
        )
        subparser.add_argument(
            "--output", required=True, help="a new folder for the report"
        )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    with scratch_scope(spark):
        args.report(spark, args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
