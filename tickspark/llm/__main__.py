"""Command-line interface for the corpus operators: ``python -m tickspark.llm --help``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tickspark.llm import plans
from tickspark.session import build_session, cleanup_scratch

PLANS = {
    plan.__name__: plan
    for plan in (
        plans.quality_verdicts,
        plans.toxicity_scores,
        plans.predicted_languages,
        plans.near_duplicate_groups,
        plans.embedding_duplicates,
        plans.repeated_passages,
        plans.source_mix,
        plans.encoded_documents,
        plans.document_shards,
        plans.hard_negatives,
        plans.pages_through_archives,
        plans.web_captures,
        plans.conversation_prefixes,
    )
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one plan and write its result as Parquet. Clean up scratch tables unless the caller supplied the session."""
    parser = argparse.ArgumentParser(
        prog="tickspark.llm", description="Prepare a text corpus for training."
    )
    parser.add_argument(
        "plan", choices=list(PLANS), metavar="plan", help="one of %(choices)s"
    )
    parser.add_argument(
        "--data",
        required=True,
        help="folder of tables as <name>.parquet, or of web archives",
    )
    parser.add_argument(
        "--result", required=True, help="new folder to save the result in as Parquet"
    )
    parser.add_argument("--master", help="the Spark master's address")
    args = parser.parse_args(argv)
    session = spark or build_session(args.master)
    try:
        PLANS[args.plan](session, args.data).write.parquet(args.result)
    finally:
        if spark is None:
            cleanup_scratch(session)


if __name__ == "__main__":
    main()
