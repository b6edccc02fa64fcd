"""Test the execution plan properties needed to scale to large and skewed tables."""

import re
from itertools import combinations

import pytest
from pyspark.sql.functions import desc, spark_partition_id
from commentlens.operators import partitioning
from commentlens.operators.labeling import pack_batches
from commentlens.operators.ordering import cumulative_counts, with_global_row_number
from commentlens.operators.selection import limit_rows
from commentlens.operators.topics import cooccurrence
from commentlens.operators.vocabulary import corpus_vocabulary
from commentlens.plans import corpus, exploration, labeling, replies, screening, topics
from commentlens.sources.dataset import load
from tests.helpers import (
    assert_rows_equal,
    collect_column,
    get_executed_plan,
    finished_stages,
    collect_rows,
    settings,
)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows share a hot key and another third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id % 1000) END"
    return spark.range(30_000).selectExpr("id AS row_no", f"{key_expr} AS key")


def largest_partition_fraction(df):
    sizes = collect_column(
        df.select(spark_partition_id().alias("task")).groupBy("task").count(), "count"
    )
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["left", "inner", "left_anti"])
def test_salted_join_matches_unsalted_join_and_balances_partitions(
    spark, skewed, at_scale, monkeypatch, how
):
    monkeypatch.setattr(partitioning, "ROWS_PER_SALT", 100)
    lookup_df = spark.range(500).selectExpr(
        "if(id = 0, 'hot', string(id)) AS key", "id AS value"
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        salted_df = partitioning.lookup_join(skewed, lookup_df, "key", "row_no", how)
        unsalted_df = skewed.join(lookup_df, "key", how)
        assert_rows_equal(salted_df, collect_rows(unsalted_df))
        assert (
            largest_partition_fraction(salted_df)
            < 0.15
            < 0.33
            < largest_partition_fraction(unsalted_df)
        )


def test_row_numbers_and_cumulative_counts_avoid_single_partition(skewed, at_scale):
    numbered_df = with_global_row_number(skewed, ["key", desc("row_no")], "place")
    assert "SinglePartition" not in get_executed_plan(numbered_df)
    assert collect_column(numbered_df.orderBy("key", desc("row_no")), "place") == list(
        range(1, 30_001)
    )

    hot_key_counts_df = cumulative_counts(skewed.filter("key = 'hot'"), "key", "row_no")
    assert (
        hot_key_counts_df.filter(
            "n_at_most = row_no / 3 + 1 AND n_total = 10000"
        ).count()
        == 10_000
    )
    assert "band" in get_executed_plan(hot_key_counts_df)


def test_large_row_limit_avoids_single_partition(spark):
    limited_df = limit_rows(spark.range(300_000).selectExpr("-id AS row_no"), 200_000)
    assert "TakeOrdered" not in get_executed_plan(limited_df)
    assert tuple(limited_df.selectExpr("count(*)", "max(row_no)").first()) == (
        200_000,
        -100_000,
    )


def test_prompt_batches_are_evenly_partitioned_and_independent_of_input_order(skewed):
    assert largest_partition_fraction(pack_batches(skewed)) < 0.4
    assert_rows_equal(
        pack_batches(skewed.repartition(9)), collect_rows(pack_batches(skewed))
    )


def test_blockwise_cooccurrence_counts_all_pairs_in_long_list(spark):
    topic_names = [f"topic {i:03}" for i in range(192)]
    pairs_df = cooccurrence(
        spark.createDataFrame([(topic_names,)] * 2, ["topics"])
    ).select("topic_a", "topic_b", "n_both")
    assert sorted(map(tuple, pairs_df.collect())) == [
        (*pair, 2) for pair in combinations(topic_names, 2)
    ]


def test_vocabulary_terms_per_task_stay_bounded_as_corpus_grows(spark, tmp_path):
    def measure_terms_per_task(n_rows):
        text_expr = (
            "concat('everywhere everywhere ', md5(string(id))) AS normalized_text"
        )
        df = spark.range(n_rows, numPartitions=4).selectExpr(
            "'en' AS source_lang", "string(id) AS video_id", text_expr
        )
        df.write.parquet(path := f"{tmp_path}/{n_rows}")
        with settings(
            spark, {"spark.sql.files.maxPartitionBytes": "1m"}
        ), finished_stages(spark) as stages:
            vocabulary = corpus_vocabulary(spark.read.parquet(path)).collect()
        assert (
            len(vocabulary) == n_rows + 1
            and ("en", "everywhere", 2 * n_rows, n_rows, n_rows) in vocabulary
        )
        count_stage = max(stages, key=lambda stage: stage.shuffleWriteRecords())
        return count_stage.shuffleWriteRecords() / count_stage.numTasks()

    assert measure_terms_per_task(40_000) < 1.5 * measure_terms_per_task(10_000)


def test_only_small_inputs_are_repartitioned(spark, tiny_dir):
    comments = load(spark, tiny_dir, "raw_comments")
    assert (
        partitioning.repartition_if_needed(comments).rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        assert partitioning.repartition_if_needed(comments) is comments


def test_medium_input_is_repartitioned_only_with_too_few_row_groups(
    spark, tiny_dir, awkward_dir
):
    single_row_group_df = load(spark, tiny_dir, "raw_comments")
    multi_row_group_df = load(spark, awkward_dir, "raw_comments")
    with settings(spark, {"spark.sql.files.openCostInBytes": "1k"}):
        assert (
            partitioning.repartition_if_needed(single_row_group_df)
            is not single_row_group_df
        )
        assert (
            partitioning.repartition_if_needed(multi_row_group_df) is multi_row_group_df
        )


def test_top_comments_apply_limit_before_shuffle_and_prune_text_column(spark, tiny_dir):
    plan = get_executed_plan(labeling.pending_comments(spark, tiny_dir))
    assert re.search(
        r"(?s)Exchange hashpartitioning\(video_id.*WindowGroupLimit.*Partial", plan
    )
    assert "text#" not in plan


def test_language_filter_is_pushed_down_to_scan(spark, tiny_dir):
    assert "EqualTo(source_lang,pt)" in get_executed_plan(
        corpus.normalize_portuguese(spark, tiny_dir)
    )


@pytest.mark.parametrize(
    ("query", "costly", "times"),
    [
        (corpus.word_count_features, r"\p{L}+", 1),
        (corpus.word_count_ecdf, "ArrowEvalPython", 1),
        (corpus.corpus_vocabulary, "ArrowEvalPython", 1),
        (corpus.collapse_transcript_repeats, "ArrowEvalPython", 1),
        (labeling.top_comment_topics, r"\p{L}+", 1),
        (replies.reply_failure_rates, '"END"', 1),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_optimizer_does_not_duplicate_expensive_expressions(
    spark, tiny_dir, query, costly, times
):
    assert get_executed_plan(query(spark, tiny_dir)).count(costly) == times


@pytest.mark.parametrize(
    "query",
    [
        corpus.distinctive_video_terms,
        exploration.ai_label_share,
        labeling.label_coverage,
        screening.channel_spam_rates,
        topics.topic_cooccurrence,
        topics.topic_language_contrast,
        topics.channel_label_summary,
    ],
)
def test_plans_at_scale_avoid_cross_joins_and_broadcast_only_hot_keys(
    spark, tiny_dir, at_scale, monkeypatch, query
):
    monkeypatch.setattr(partitioning, "ROWS_PER_SALT", 1)
    plan = get_executed_plan(query(spark, tiny_dir))
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan
    broadcast_sources = re.findall(
        r"- BroadcastExchange.*\n(?:.* (?:Filter|ColumnarToRow).*\n)*(.*)", plan
    )
    assert all(
        re.search(r"FileScan parquet \[\w+#\d+,_n_salts", source)
        for source in broadcast_sources
    )
