"""Command-line interface: ``python -m ampyard.llm JOB --input DIR``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from ampyard.llm import jobs
from ampyard.llm.support.workspace import workspace
from ampyard.session import session_builder

JOBS = (
    jobs.bpe_round_trip,
    jobs.token_budget,
    jobs.archive_pages,
    jobs.embedding_neighbours,
    jobs.repeated_substrings,
    jobs.document_shards,
    jobs.packed_sequences,
    jobs.near_duplicate_documents,
    jobs.document_languages,
    jobs.near_duplicate_embeddings,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and write or show its result."""
    parser = argparse.ArgumentParser(
        "ampyard.llm", description="Prepare corpora for language models."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument(
            "--input", required=True, help="the folder that holds the tables"
        )
        subparser.add_argument(
            "--result",
            help="write the result to this new folder, rather than show some rows",
        )
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)

    spark = session_builder(f"ampyard {args.job.__name__}").getOrCreate()
    with workspace(spark):
        result_df = args.job(spark, args.input)
        if args.result:
            result_df.write.parquet(args.result)
        else:
            result_df.show(truncate=40)


if __name__ == "__main__":
    main()
