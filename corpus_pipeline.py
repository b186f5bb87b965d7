"""Turn raw documents into training tokens: quality filtering, document and substring deduplication, mixing, encoding.

Each stage takes a Spark session, the output of the previous stage, and the input table directory. All stages but
the last preserve their input columns. See each stage's operator for how it handles nulls, duplicate rows and
empty tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickspark.llm.minhash import CirculantMinHash
from tickspark.llm.plans import PASSAGE_BYTES, encoded_mix, read_table, training_mix
from tickspark.llm.quality import keep_good
from tickspark.llm.repeats import SubstringDeduplicator
from tickspark.llm.scratch import Workspace, saved


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, using thresholds calibrated per language on ``labels``."""
    return keep_good(docs, read_table(spark, sf_dir, "labels"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document of each near-duplicate group (Jaccard similarity >= 80% on five-word shingles)."""
    return CirculantMinHash(shingle_words=5, min_percent=80).deduplicate(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove long duplicate passages, recompute ``n_chars``, and drop documents that become empty."""
    deduplicated_df = SubstringDeduplicator(min_bytes=PASSAGE_BYTES).remove(
        docs, drop_emptied=True
    )
    return deduplicated_df.withColumn("n_chars", F.length("text").cast("long"))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Return the sampled documents in training mix order. Each document appears at most twice."""
    return training_mix(docs).take(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as piece ids, with the three next-best segmentations and its ``position`` in the mix."""
    return encoded_mix(docs)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("minhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_target_weights),
    ("sentencepiece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing intermediate results as Parquet to the session's shared directory."""
    *filters, (_, mix), (_, encode) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with Workspace(spark) as workspace:
        for _, stage in filters:
            docs = workspace.table(stage(spark, docs, sf_dir))
        docs = saved(mix(spark, docs, sf_dir))
    return encode(spark, docs, sf_dir)
