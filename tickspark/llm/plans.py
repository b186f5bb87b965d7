"""Pipelines that apply the corpus operators to the tables in a data folder, using production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickspark.llm.captures import archived_pages, assemble_captures
from tickspark.llm.columns import text_bytes
from tickspark.llm.language import LanguageModel
from tickspark.llm.minhash import CirculantMinHash
from tickspark.llm.mixing import (
    MixPlan,
    select_with_position,
    mix_sources,
    round_robin_weights,
)
from tickspark.llm.negatives import HardNegativeMiner
from tickspark.llm.pieces import encode, load_vocabulary
from tickspark.llm.polytope import CrossPolytopeLSH
from tickspark.llm.prefix_trie import BurstTrie
from tickspark.llm.quality import score_quality
from tickspark.llm.repeats import SubstringDeduplicator, remaining_bytes, remaining_text
from tickspark.llm.sharding import assign_shards
from tickspark.llm.toxicity import ToxicityChain, sample_labelled_texts
from tickspark.llm.warc import read_records, write_archives
from tickspark.session import new_scratch_path

ANCHOR_INTERVAL = 100
N_SHARDS = 24
N_TOXICITY_CATEGORIES = 3
# About 40 words: comfortably shorter than any 50-word passage and longer than a licence line.
PASSAGE_BYTES = 200
RECORD_HEADER_BYTES = 8


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def training_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix 1.5 times the corpus size, with round-robin source weights 5, 2, 1 and at most 2 epochs per source."""
    return mix_sources(
        docs, round_robin_weights([5, 2, 1]), total_share=1.5, max_epochs=2
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's sampled word count and slots in the training mix, along with its source's target."""
    return training_mix(read_table(spark, folder, "documents")).usage()


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to slots in 24 byte-balanced shards. Identical texts are adjacent; null text counts as empty."""
    data = text_bytes(F.col("text"))
    records = read_table(spark, folder, "documents").select(
        "doc_id",
        (F.length(data).cast("long") + RECORD_HEADER_BYTES).alias("size"),
        F.crc32(data).alias("text_crc32"),
        F.xxhash64(data).alias("text_hash"),
    )
    assigned = assign_shards(
        records, F.col("text_hash"), F.col("doc_id"), F.col("size"), N_SHARDS
    )
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return assigned.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document quality metrics and filter results, rejecting at most 5% of good documents per language."""
    scored = score_quality(
        read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return scored.select(
        "doc_id", *count_columns, "base_failed", "kept", "severity", "cutoff"
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents using two-word shingles and a Jaccard similarity of at least 80%."""
    return CirculantMinHash(shingle_words=2, min_percent=80).groups(
        read_table(spark, folder, "documents")
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove every 400-byte substring that occurs more than once, and return what remains of each document.

    The counts, digest and ``spans`` are byte-exact. ``text`` also drops any character split by a span boundary.
    A 50-word passage is often under 400 bytes and is not removed, so ``has_repeat`` flags those documents too.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    annotated = SubstringDeduplicator(min_bytes=400).with_spans(
        docs, flag_bytes=PASSAGE_BYTES
    )
    removed_bytes = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["stop"] - span["start"],
    )
    return annotated.select(
        "doc_id",
        F.length(text_bytes(F.col("text"))).cast("long").alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2(remaining_bytes(F.col("text"), F.col("spans")), 256).alias(
            "kept_sha256"
        ),
        remaining_text(F.col("text"), F.col("spans")).alias("text"),
        "spans",
        "has_repeat",
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's toxicity and category, with probabilities. Categories are learned from toxic texts."""
    docs = read_table(spark, folder, "documents")
    labelled = sample_labelled_texts(
        docs, read_table(spark, folder, "labels"), ["toxic"]
    )
    return ToxicityChain.fit(
        labelled, ["toxic"], n_kinds=N_TOXICITY_CATEGORIES
    ).predict(docs)


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language. The third of the documents marked ``held_out`` is excluded from training."""
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False)
    )
    predictions = LanguageModel.fit(docs.filter(~held_out)).predict(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def piece_encoding(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Return the four best segmentations of each text, using the given SentencePiece model or the default."""
    encoded = encode(docs, load_vocabulary(model_path), n_best=4)
    return encoded.select(
        "doc_id",
        F.array_size("ids").cast("long").alias("n_pieces"),
        *encoded.columns[1:],
    )


def encoded_mix(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Apply :func:`piece_encoding` to a stored mix, including each document's ``position`` in training order."""
    keyed = select_with_position(docs, "doc_id", "text").select(
        F.struct("doc_id", "position").alias("doc_id"), "text"
    )
    encoded = piece_encoding(keyed, model_path)
    return encoded.select("doc_id.doc_id", *encoded.columns[1:], "doc_id.position")


def encoded_documents(
    spark: SparkSession, folder: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's piece ids, its three next-best segmentations, and whether the text round-trips."""
    return piece_encoding(read_table(spark, folder, "documents"), model_path)


def embedding_duplicates(
    spark: SparkSession, folder: str, hash_depth: int | None = None
) -> DataFrame:
    """Return each embedding's neighbour count and connected component at a cosine similarity of at least 0.95.

    ``hash_depth`` is the number of hashes per table. By default it scales with the row count, at constant recall.
    """
    vectors = read_table(spark, folder, "embeddings")
    return CrossPolytopeLSH.sized_for(
        vectors, min_cosine=0.95, hash_depth=hash_depth
    ).groups(vectors)


def training_triplets(embeddings: DataFrame) -> DataFrame:
    """Mine ten hard negatives for each of five positives, using every 100th id as an anchor against all rows."""
    return HardNegativeMiner().mine(embeddings, F.col("vec_id") % ANCHOR_INTERVAL == 0)


def hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Return (anchor, positive, negative) triplets where the negative's score is 30% to 90% of the positive's."""
    return training_triplets(read_table(spark, folder, "embeddings"))


def pages_through_archives(
    spark: SparkSession, folder: str, archives: str | None = None
) -> DataFrame:
    """Write pages to WARC files, deduplicating large payloads, then read them back and return their metadata."""
    archives = archives or new_scratch_path(spark, "archives")
    write_archives(read_table(spark, folder, "pages"), archives)
    return archived_pages(
        assemble_captures(read_records(spark, archives, bodies=False))
    ).drop("html")


def web_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of WARC files into one nested row per capture."""
    return assemble_captures(read_records(spark, folder))


def conversation_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    """Build the conversation prefix trie, with the savings from each shared prefix."""
    return BurstTrie().nodes(read_table(spark, folder, "conversations"))
