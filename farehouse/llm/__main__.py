"""Command-line interface that runs one text operator on a data directory and writes the result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from farehouse.llm import queries
from farehouse.session import build_session

JOBS = (
    queries.page_texts,
    queries.document_languages,
    queries.quality_scores,
    queries.personal_data,
    queries.exact_copies,
    queries.near_copies,
    queries.benchmark_contamination,
    queries.formatted_chats,
    queries.piece_tokens,
    queries.document_shards,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m farehouse.llm", description="Prepare text for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        subparser = subparsers.add_parser(job.__name__, help=job.__doc__)
        subparser.add_argument(
            "--data-dir", required=True, help="the folder with the source tables"
        )
        subparser.add_argument(
            "--output", required=True, help="a new folder for the result"
        )
        subparser.add_argument(
            "--master",
            help="a Spark master such as 'local[*]'; leave it out under spark-submit",
        )
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(spark or build_session(args.master), args.data_dir).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
