"""CLI entry point: `python -m marketlake.llm JOB --corpus FOLDER --output FOLDER`."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from marketlake.llm import jobs
from marketlake.session import build_session, settings, get_shuffle_settings
from marketlake.sources import storage
from marketlake.sources.parquet import write_table

JOBS = {
    job.__name__: job
    for job in (
        jobs.toxicity_scores,
        jobs.document_licenses,
        jobs.page_verdicts,
        jobs.exact_copy_groups,
        jobs.near_copy_groups,
        jobs.nearest_embeddings,
        jobs.chat_transcripts,
        jobs.piece_round_trip,
        jobs.packed_documents,
        jobs.stored_tokens,
    )
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one job, scaling the shuffle partition count to the corpus size."""
    parser = argparse.ArgumentParser(
        prog="marketlake.llm", description="Prepare training data."
    )
    parser.add_argument("job", choices=JOBS, metavar="job", help="%(choices)s")
    parser.add_argument(
        "--corpus", required=True, help="folder with one Parquet table per name"
    )
    parser.add_argument(
        "--output", required=True, help="replace this folder with the result"
    )
    parser.add_argument(
        "--store", help="for stored_tokens: the new folder of the token store"
    )
    parser.add_argument(
        "--master", help="such as local[8]; leave it out under spark-submit"
    )
    args = parser.parse_args(argv)
    if bool(args.store) != (JOBS[args.job] is jobs.stored_tokens):
        parser.error("--store is needed by stored_tokens, and by no other job")

    spark = spark or build_session(args.master)
    options = {"path": args.store} if args.store else {}
    with settings(
        spark,
        get_shuffle_settings(spark, storage.get_data_size_bytes(spark, args.corpus)),
    ):
        write_table(JOBS[args.job](spark, args.corpus, **options), args.output)


if __name__ == "__main__":
    main()
