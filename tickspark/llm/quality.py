"""Rule-based quality filtering with a guaranteed bound on the false rejection rate. Uses only DataFrame functions.

Two fixed base rules remove texts that are very short or highly repetitive. The other rules each have a nominal
threshold, and one factor per stratum scales them all. The factor is calibrated on a labelled holdout set following
Learn then Test (Angelopoulos et al. 2021): candidates are tested from lenient to strict with the exact binomial
tail, and the significance level is split across the strata. The guarantee holds simultaneously for all passing
candidates, so the one that best separates the holdout set can be selected without weakening it.

A null or empty text has no words, so all its counts are 0 and it fails the base rules. Null is treated as a
separate stratum. Null labels and null ids are excluded from the holdout set, which is deduplicated by text, and a
document with conflicting labels counts as bad. Duplicate rows get the same result. Output columns overwrite input
columns of the same name, and empty input gives empty output. Each text is tokenized in full, whatever its length.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickspark.llm.columns import WHITESPACE_CHARS, bind, row_struct, words
from tickspark.llm.scratch import Workspace, saved

COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_others",
)
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
WINDOW_WORDS = 8

# Rule name -> (numerator column, denominator column, nominal upper threshold).
RULES: Mapping[str, tuple[str, str, float]] = {
    "symbols_per_word": ("n_symbols", "n_words", 0.1),
    "duplicate_line_share": ("n_dup_lines", "n_lines", 0.3),
    "repeated_word_share": ("n_repeat_words", "n_words", 0.2),
    "capital_share": ("n_capitals", "word_chars", 0.2),
    "non_letter_share": ("n_others", "word_chars", 0.25),
    "mean_word_length": ("word_chars", "n_words", 10.0),
}

# Candidate scale factors are 2 ** (level / 4), from 1/16 to 64 times the nominal thresholds.
_LEVELS_PER_DOUBLING = 4
_STRICTEST = -16
_MOST_LENIENT = 24


def with_counts(docs: DataFrame) -> DataFrame:
    """Add the ``COUNTS`` columns, computed over the full ``text``, and the ``base_failed`` flag."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(f"[^{WHITESPACE_CHARS}]")
    )

    def count_matching_chars(pattern: str) -> Column:
        return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))

    word_list = F.col("_words")
    line_list = F.col("_lines")
    counts = {
        "n_words": F.size(word_list),
        "word_chars": F.length(F.concat_ws("", word_list)),
        "n_symbols": count_matching_chars("[#*$%&|<>]+"),
        "n_dup_lines": F.size(line_list) - F.size(F.array_distinct(line_list)),
        "n_repeat_words": _count_repeated_words(word_list),
        "n_lines": F.size(line_list),
        "n_capitals": count_matching_chars(r"\p{Lu}+"),
        "n_others": count_matching_chars(rf"[^\p{{L}}\p{{M}}{WHITESPACE_CHARS}]+"),
    }
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return (
        docs.withColumns({"_words": words(text), "_lines": lines})
        .withColumns({name: count.cast("long") for name, count in counts.items()})
        .withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | is_repetitive)
        .drop("_words", "_lines")
    )


def calibrate(
    doc_counts: DataFrame,
    labels: DataFrame,
    stratum: str,
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
    pool_small_strata: bool = False,
) -> DataFrame:
    """Calibrate a cutoff per stratum on the labelled rows of ``doc_counts``, which must include doc_id and text_hash.

    ``labels`` has doc_id and quality (1 good, 0 bad). With the given confidence, simultaneously across strata, the
    rules reject at most ``max_false_rejection`` of the good documents that pass the base rules. A stratum with too
    few labels to reach significance gets no cutoff. With ``pool_small_strata`` all such strata share one cutoff,
    whose guarantee applies only to the pool as a whole. Returns pooled, stratum, n_good, allowed_rejections and
    cutoff_level, which is null if no candidate both passes the test and rejects more bad documents than good ones.
    """
    doc_labels = (
        labels.groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .filter("quality IS NOT NULL")
    )
    holdout = (
        doc_counts.filter(~F.col("base_failed"))
        .select(
            "doc_id",
            "text_hash",
            F.col(stratum).alias("stratum"),
            _level().alias("level"),
        )
        .join(doc_labels, "doc_id")
        .groupBy("stratum", "level", "text_hash")
        .agg((F.min("quality") > 0).alias("is_good"))
    )
    label_counts = [
        F.count_if("is_good").alias("good"),
        F.count_if(~F.col("is_good")).alias("bad"),
    ]
    with Workspace(doc_counts.sparkSession) as workspace:
        histogram = workspace.table(
            holdout.groupBy("stratum", "level").agg(*label_counts)
        )
        alpha = (1 - confidence) / (histogram.select("stratum").distinct().count() + 1)
        min_samples = math.log(alpha) / math.log1p(-max_false_rejection)
        is_pooled = F.lit(pool_small_strata) & (
            F.sum("good").over(Window.partitionBy("stratum")) < min_samples
        )
        unpooled_stratum = F.when(~F.col("pooled"), F.col("stratum"))
        strata = histogram.withColumn("pooled", is_pooled).withColumn(
            "stratum", unpooled_stratum
        )
        return saved(_select_cutoffs(strata, max_false_rejection, alpha))


def with_quality_flag(
    doc_counts: DataFrame, cutoffs: DataFrame, stratum: str
) -> DataFrame:
    """Add ``severity`` (the highest metric-to-threshold ratio), the stratum's severity ``cutoff``, and ``kept``."""
    pooled_row = cutoffs.filter("pooled").select("cutoff_level").first()
    stratum_cutoffs = cutoffs.filter("NOT pooled").select(
        F.col("stratum").alias("_stratum"),
        F.col("cutoff_level").alias("_level"),
        F.lit(True).alias("_listed"),
    )
    level = F.when(F.col("_listed"), F.col("_level")).otherwise(
        F.lit(pooled_row and pooled_row.cutoff_level).cast("int")
    )
    quality_cols = {
        "kept": ~F.col("base_failed") & F.coalesce(_level() <= level, F.lit(True)),
        "severity": _severity(),
        "cutoff": F.pow(F.lit(2.0), level / _LEVELS_PER_DOUBLING),
    }
    joined = doc_counts.join(
        stratum_cutoffs, F.col(stratum).eqNullSafe(F.col("_stratum")), "left"
    )
    return joined.withColumns(quality_cols).drop("_stratum", "_level", "_listed")


def score_quality(
    docs: DataFrame, labels: DataFrame, stratum: str = "lang", **options: float
) -> DataFrame:
    """Compute counts, calibrate and flag documents in one pass over the texts. ``text_hash`` replaces ``text``."""
    projected = docs.select(
        "doc_id", "text", stratum, F.xxhash64("text").alias("text_hash")
    )
    doc_counts = saved(with_counts(projected).drop("text"))
    return with_quality_flag(
        doc_counts, calibrate(doc_counts, labels, stratum, **options), stratum
    )


def keep_good(
    docs: DataFrame, labels: DataFrame, stratum: str = "lang", **options: float
) -> DataFrame:
    """Return the rows of ``docs`` that pass :func:`score_quality`."""

    def build_key(text_hash: Column) -> Column:
        return F.struct("doc_id", text_hash.alias("text_hash"), stratum).alias(
            "identity"
        )

    rejected = (
        score_quality(docs, labels, stratum, **options)
        .filter("NOT kept")
        .select(build_key(F.col("text_hash")))
    )
    keyed_docs = docs.select(build_key(F.xxhash64("text")), row_struct())
    return keyed_docs.join(rejected, "identity", "left_anti").select("row.*")


def _count_repeated_words(word_list: Column) -> Column:
    """Count words covered by a repeated n-gram. A hash prefilter lets most texts skip the exact comparison."""

    def double_ngram_size(hashes: Column, width: int) -> Column:
        def hash_pairs(halves: Column) -> Column:
            n = F.size(halves) - width
            return F.zip_with(
                F.slice(halves, 1, n),
                F.slice(halves, width + 1, n),
                lambda a, b: F.xxhash64(a, b),
            )

        return bind(hashes, hash_pairs)

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(F.get(starts, i + 1) - start, F.lit(WINDOW_WORDS)),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, n: acc + n)

    def count_exact_repeats(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return (F.get(ngrams, i - 1)["text"] == ngram["text"]) | (
                F.get(ngrams, i + 1)["text"] == ngram["text"]
            )

        return bind(
            F.sort_array(F.filter(ngrams, is_duplicate)["at"]), count_covered_words
        )

    def build_ngram(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", F.slice(word_list, start, WINDOW_WORDS)).alias("text"),
            start.alias("at"),
        )

    n_ngrams = F.size(word_list) - (WINDOW_WORDS - 1)
    hashes = F.transform(word_list, lambda word: F.xxhash64(word))
    for exponent in range(WINDOW_WORDS.bit_length() - 1):
        hashes = double_ngram_size(hashes, 2**exponent)
    exact_count = bind(
        F.sort_array(F.transform(F.sequence(F.lit(1), n_ngrams), build_ngram)),
        count_exact_repeats,
    )
    return (
        F.when(n_ngrams < 2, 0)
        .when(F.size(F.array_distinct(hashes)) == n_ngrams, 0)
        .otherwise(exact_count)
    )


def _severity() -> Column:
    ratios = (
        F.try_divide(numerator, denominator) / threshold
        for numerator, denominator, threshold in RULES.values()
    )
    return F.greatest(*ratios, F.lit(0.0))


def _level() -> Column:
    """Return the strictest candidate level that the document passes."""
    level = F.ceil(F.log2(_severity()) * _LEVELS_PER_DOUBLING)
    return F.least(F.greatest(level, F.lit(_STRICTEST)), F.lit(_MOST_LENIENT + 1)).cast(
        "int"
    )


def allowed_failures(trials: Column, rate: float, alpha: float) -> Column:
    """Return the largest k with P(Binomial(trials, rate) <= k) <= alpha, or -1 if there is none.

    The probability mass further than ``radius`` from the mean is below double precision and is skipped, so the cost
    is O(sqrt(trials)). Each weight is computed from the previous one, and the weights are normalized by their total.
    """
    mean = trials * rate
    radius = 12 * F.sqrt(mean * (1 - rate)) + 50
    min_k = F.greatest(F.floor(mean - radius), F.lit(0))
    max_k = F.least(F.ceil(mean + radius), trials)

    def accumulate_tail(limit: Column) -> Column:
        def build_state(weight: Column, tail: Column, allowed: Column) -> Column:
            return F.struct(
                weight.alias("weight"),
                tail.alias("tail"),
                allowed.cast("long").alias("allowed"),
            )

        def add_term(acc: Column, k: Column) -> Column:
            tail = acc["tail"] + acc["weight"]
            next_weight = acc["weight"] * (trials - k) / (k + 1) * (rate / (1 - rate))
            return build_state(
                next_weight, tail, F.when(tail <= limit, k).otherwise(acc["allowed"])
            )

        return F.aggregate(
            F.sequence(min_k, max_k),
            build_state(F.lit(1.0), F.lit(0.0), min_k - 1),
            add_term,
        )

    return bind(
        accumulate_tail(F.lit(0.0))["tail"],
        lambda total: accumulate_tail(total * alpha)["allowed"],
    )


def _select_cutoffs(histogram: DataFrame, rate: float, alpha: float) -> DataFrame:
    """Select each stratum's passing candidate that maximizes bad minus good rejections, using the median on ties."""
    candidate = F.explode(F.sequence(F.lit(_STRICTEST), F.lit(_MOST_LENIENT)))
    is_rejected = F.col("level") > F.col("candidate")
    levels = histogram.groupBy("pooled", "stratum", "level").agg(
        F.sum("good").alias("good"), F.sum("bad").alias("bad")
    )
    candidate_stats = (
        levels.groupBy("pooled", "stratum")
        .agg(
            F.sum("good").alias("n_good"),
            F.collect_list(F.struct("level", "good", "bad")).alias("levels"),
        )
        .withColumn(
            "allowed_rejections", allowed_failures(F.col("n_good"), rate, alpha)
        )
        .select("*", F.inline("levels"))
        .withColumn("candidate", candidate)
        .groupBy("pooled", "stratum", "n_good", "allowed_rejections", "candidate")
        .agg(
            F.sum(F.when(is_rejected, F.col("good")).otherwise(0)).alias("lost"),
            F.sum(F.when(is_rejected, F.col("bad")).otherwise(0)).alias("caught"),
        )
        .withColumn(
            "gain",
            F.when(
                F.col("lost") <= F.col("allowed_rejections"),
                F.col("caught") - F.col("lost"),
            ),
        )
        .withColumn("best", F.max("gain").over(Window.partitionBy("pooled", "stratum")))
    )
    best_candidates = F.sort_array(
        F.collect_list(
            F.when(
                (F.col("gain") == F.col("best")) & (F.col("best") > 0),
                F.col("candidate"),
            )
        )
    )
    return candidate_stats.groupBy(
        "pooled", "stratum", "n_good", "allowed_rejections"
    ).agg(
        F.get(best_candidates, F.shiftright(F.size(best_candidates), 1)).alias(
            "cutoff_level"
        )
    )
