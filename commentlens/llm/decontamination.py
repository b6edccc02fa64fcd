"""Find documents that contain exact or near-duplicate benchmark items, using only built-in Spark functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    explode,
    expr,
    inline,
    lit,
    log1p,
    min_by,
    spark_partition_id,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from commentlens.llm.corpus import tokenize_words, select_texts, exclude_ids
from commentlens.llm.simhash import hamming_join, with_fingerprint
from commentlens.operators.partitioning import lookup_join, repartition_if_needed
from commentlens.sources.workspace import materialize

# Maps each sliding window width to the stride used for documents, both in words.
STRIDES = {
    width: max(round(width / 6), 1)
    for width in (1, 3, 5, 7, 9, 13, 17, 23, 31, 41, 53, 63)
}
SHORT_ITEM_WORDS = 512
_WEIGHT_UNIT = 1_000


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    min_similarity: float = 0.8,
    shingle_words: int = 5,
    radius: int = 7,
    n_blocks: int = 4,
) -> DataFrame:
    """Return the best matching passage for each document and each ``benchmark`` item (item_id, text) it contains.

    The columns are ``doc_id``, ``item_id``, ``similarity``, ``first_word`` (zero-based), ``n_words`` and ``distance``.
    Words are lowercase alphanumeric tokens, so matching ignores case, punctuation and whitespace.

    1. For each item, choose the largest width in ``STRIDES`` for which any copy of the item contains a full document
       window. Compute a SimHash fingerprint for each of the item's windows of that width.
    2. Fingerprint sliding windows over every document at each width in use.
    3. Use a multi-index search to find all fingerprint pairs within Hamming distance ``radius``.
    4. For each pair, align the item with a passage of the same length. The passage matches if the weighted Jaccard
       similarity of their shingle sets is at least ``min_similarity``. Shingles are IDF-weighted across items, so
       shared templates contribute little; shingles absent from the item get the maximum weight.

    Exact copies are always found. Candidate passages are shuffled, but document windows never are. Candidates for
    items longer than ``SHORT_ITEM_WORDS`` words require an extra join with the documents.

    Documents and items that are null, empty or shorter than a shingle never match; long texts are searched in full.
    Similarity ties go to the earliest passage. Rows with the same id, including null, are treated as one document or
    item. If either input is empty, the output is empty. Other columns are ignored.
    """
    items = materialize(
        benchmark.select("item_id", tokenize_words("text").alias("words"))
        .filter(F.size("words") >= shingle_words)
        .distinct()
        .selectExpr(
            "*",
            "monotonically_increasing_id() AS item_no",
            f"{_window_width_sql('size(words)')} AS width",
        )
    )
    counts_by_width = dict(items.groupBy("width").count().collect())
    texts = select_texts(docs)
    # Every column is copied several times per window, so add the join key only when long items need it.
    if not items.filter(F.size("words") > SHORT_ITEM_WORDS).isEmpty():
        texts = texts.withColumn("row_key", xxhash64("doc_id", "text"))
    candidates = materialize(
        _find_candidates(texts, items, sorted(counts_by_width) or [1], radius, n_blocks)
    )
    passages = _extract_passages(candidates, texts)
    weighted_items = materialize(
        _weight_item_shingles(items, shingle_words, sum(counts_by_width.values()))
    )
    hits = expr(
        "transform(tiers, tier -> (tier.weight, size(array_intersect(tier.shingles, shingles)) AS n))"
    )
    overlaps = (
        lookup_join(
            passages, weighted_items, "item_no", struct("doc_id", "first_word"), "inner"
        )
        .withColumn("shingles", _shingles(shingle_words))
        .withColumn("hits", hits)
    )
    intersection_weight = expr(
        "aggregate(hits, 0L, (total, hit) -> total + hit.weight * hit.n)"
    )
    n_unmatched = expr("aggregate(hits, size(shingles), (rest, hit) -> rest - hit.n)")
    similarity = intersection_weight / (
        col("item_weight") + col("foreign_weight") * n_unmatched
    )
    passage = struct(
        (-similarity).alias("rank"),
        "first_word",
        "distance",
        F.size("words").alias("n_words"),
    )
    return (
        overlaps.groupBy("doc_id", "item_id")
        .agg(F.min(passage).alias("best"))
        .selectExpr(
            "doc_id",
            "item_id",
            "-best.rank AS similarity",
            "best.first_word",
            "best.n_words",
            "best.distance",
        )
        .filter(col("similarity") >= min_similarity)
    )


def contamination_report(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Return one row per ``doc_id`` with a ``contaminated`` flag, ``n_items``, and the best match's ``item_id`` and
    ``similarity`` (null for clean documents; ties go to the smallest id)."""
    summary = matches.groupBy(col("doc_id").alias("found_id")).agg(
        count("*").alias("n_items"),
        min_by("item_id", struct(-col("similarity"), "item_id")).alias("item_id"),
        F.max("similarity").alias("similarity"),
    )
    joined = (
        select_texts(docs)
        .select("doc_id")
        .distinct()
        .join(summary, expr("doc_id <=> found_id"), "left")
    )
    return joined.selectExpr(
        "doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "item_id",
        "similarity",
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop documents flagged by ``find_benchmark_matches``, preserving all columns and rows with a null ``doc_id``."""
    return exclude_ids(
        docs, find_benchmark_matches(docs, benchmark, **options).select("doc_id")
    )


def _window_width_sql(n_words: str) -> str:
    cases = [
        f"WHEN {n_words} >= {width + stride - 1} THEN {width}"
        for width, stride in reversed(STRIDES.items())
    ]
    return f"CASE {' '.join(cases)} END"


def _fingerprint_windows(texts: DataFrame, max_width: int) -> DataFrame:
    """Fingerprint sliding windows over each row's word ``hashes``, using its ``width`` and ``stride``."""
    starts = expr(
        "if(size(hashes) >= width, sequence(0, size(hashes) - width, stride), NULL)"
    )
    return with_fingerprint(
        texts.withColumn("start", explode(starts)).drop("stride"), max_width
    )


def _find_candidates(
    texts: DataFrame, items: DataFrame, widths: list[int], radius: int, n_blocks: int
) -> DataFrame:
    """Return distinct candidate match positions, including the ``passage`` text for short items."""
    hashes = transform("words", lambda word: xxhash64(word))
    item_windows = _fingerprint_windows(
        items.withColumns({"hashes": hashes, "stride": lit(1)}), widths[-1]
    ).selectExpr(
        "item_no",
        "size(words) AS item_words",
        "start AS item_start",
        "width",
        "fingerprint AS known_fingerprint",
    )
    window_specs = ", ".join(
        f"({width} AS width, {STRIDES[width]} AS stride)" for width in widths
    )
    keys = texts.drop("text").columns
    tokenized = (
        repartition_if_needed(texts)
        .select(*keys, tokenize_words("text").alias("words"))
        .withColumn("hashes", hashes)
    )
    doc_windows = _fingerprint_windows(
        tokenized.selectExpr("*", f"inline(array({window_specs}))"), widths[-1]
    )
    return (
        hamming_join(doc_windows, materialize(item_windows), radius, n_blocks)
        .withColumn(
            "first_word",
            expr("greatest(least(start - item_start, size(words) - item_words), 0)"),
        )
        .withColumn(
            "passage",
            when(
                col("item_words") <= SHORT_ITEM_WORDS, array_join(_passage_words(), " ")
            ),
        )
        .groupBy(*keys, "item_no", "item_words", "first_word", "passage")
        .agg(F.min("distance").alias("distance"))
    )


def _extract_passages(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """Extract the passage ``words`` for each of the materialized ``candidates``.

    The number of matching windows grows with item length, so extracting a passage per hit would be quadratic. For long
    items, candidate positions are instead joined back to their texts, which are then tokenized only once.
    """
    cols = ["item_no", "first_word", "distance"]
    short_df = candidates.filter("passage IS NOT NULL").select(
        "doc_id", *cols, split("passage", " ").alias("words")
    )
    pending = candidates.filter("passage IS NULL")
    if pending.isEmpty():
        return short_df
    spans = materialize(
        pending.groupBy("row_key").agg(
            collect_list(struct(*cols, "item_words")).alias("places")
        )
    )
    long_df = (
        lookup_join(texts, spans, "row_key", spark_partition_id(), "inner")
        .select("doc_id", "places", tokenize_words("text").alias("words"))
        .select("doc_id", "words", inline("places"))
        .select("doc_id", *cols, _passage_words().alias("words"))
    )
    return short_df.union(materialize(long_df))


def _passage_words() -> Column:
    return expr("slice(words, first_word + 1, item_words)")


def _shingles(size: int) -> Column:
    """Return the distinct shingles of ``words``. A passage with fewer than ``size`` words becomes a single shingle."""
    starts = f"sequence(1, greatest(size(words) - {size - 1}, 1))"
    return expr(
        f"array_distinct(transform({starts}, at -> array_join(slice(words, at, {size}), ' ')))"
    )


def _weight_item_shingles(
    items: DataFrame, shingle_words: int, n_items: int
) -> DataFrame:
    """Group each item's shingles into ``tiers`` of equal IDF weight. Weights are integers so that sums are exact."""

    def idf_weight(doc_freq: Column) -> Column:
        return F.round(_WEIGHT_UNIT * log1p(n_items / doc_freq)).cast("bigint")

    item_shingles = items.select(
        "item_no", "item_id", explode(_shingles(shingle_words)).alias("shingle")
    )
    weights = item_shingles.groupBy("shingle").agg(
        idf_weight(count("*")).alias("weight")
    )
    return (
        lookup_join(item_shingles, weights, "shingle", "item_no", "inner")
        .groupBy("item_no", "item_id", "weight")
        .agg(collect_list("shingle").alias("shingles"))
        .groupBy("item_no", "item_id")
        .agg(
            collect_list(struct("weight", "shingles")).alias("tiers"),
            F.sum(col("weight") * F.size("shingles")).alias("item_weight"),
        )
        .withColumn("foreign_weight", idf_weight(lit(1)))
    )
