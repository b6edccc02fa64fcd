"""Test exact statistics against NumPy, sketches against their error bounds, and sampling behavior."""

import math
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from commentlens.functions.html import WATCH_URL
from commentlens.jobs.explore import sample_ai_videos
from commentlens.operators import sketches, statistics
from commentlens.operators.selection import sample_rows
from commentlens.operators.topics import get_latest_labels, sample_for_review
from commentlens.plans import collection, corpus, exploration, topics
from commentlens.plans.common_sql import LATEST_LABELS, GUIDE_TOPICS, utc_timestamp_sql
from commentlens.sources.dataset import load, load_guide
from tests import brute_force
from tests.helpers import (
    assert_rows_equal,
    collect_column,
    collect_rows,
    run_duckdb_query,
    read_table_rows,
)


def create_values_df(spark, values):
    return spark.createDataFrame([(value,) for value in values], "x double")


def assert_within_rank_error(row, values):
    quantile, n = row["pct"] / 100, len(values)
    assert row["n_values"] == n
    assert (
        sum(value < row["estimate"] for value in values) <= (quantile + 0.001) * n + 1
    )
    assert (
        sum(value <= row["estimate"] for value in values) >= (quantile - 0.001) * n - 1
    )


def test_statistics_match_numpy_for_skewed_values_with_outlier(spark, at_scale):
    rng = random.Random(0)
    values = [rng.lognormvariate(0, 1) for _ in range(2_000)] + [1.0] * 1_000 + [60.0]
    df = create_values_df(spark, [*values, None, math.nan, -math.inf])
    np_values = np.array(values)

    summary = statistics.describe_numeric(df, ["x"]).first()
    five_number_summary = np.percentile(np_values, [0, 25, 50, 75, 100])
    assert summary[1:] == pytest.approx(
        (3_001, np_values.mean(), np_values.std(ddof=1), *five_number_summary)
    )

    counts, edges = np.histogram(np_values, "fd")
    bins_df = statistics.histogram(df, ["x"]).orderBy("bin_no")
    assert collect_column(bins_df, "n_values") == counts.tolist()
    assert collect_column(bins_df, "upper_edge") == pytest.approx(edges[1:])

    bandwidth = np_values.std(ddof=1) * len(np_values) ** -0.2
    distances = (
        np.linspace(np_values.min(), np_values.max(), 200)[:, None] - np_values
    ) / bandwidth
    density = np.exp(-(distances**2) / 2).mean(axis=1) / (
        bandwidth * math.sqrt(2 * math.pi)
    )
    curve_df = statistics.density_curve(df, ["x"]).orderBy("point_no")
    assert collect_column(curve_df, "density") == pytest.approx(
        density, rel=1e-10, abs=0
    )


def test_histogram_matches_numpy_for_values_on_bin_edges(spark):
    values = [i / 10 for i in range(11)]
    df = create_values_df(spark, values)
    axes = statistics.compute_chart_axes(
        statistics.describe_numeric(df, ["x"]), bins=10
    )
    counts = collect_column(
        statistics.histogram(df, ["x"], axes).orderBy("bin_no"), "n_values"
    )
    assert counts == np.histogram(values, 10)[0].tolist()


def test_statistics_handle_constant_column(spark):
    df = create_values_df(spark, [0.1] * 7).selectExpr("x", "rand(1) AS y")
    assert tuple(statistics.histogram(df, ["x"]).first()) == ("x", 1, -0.4, 0.6, 7)
    assert statistics.density_curve(df, ["x"]).isEmpty()
    assert collect_column(
        statistics.correlation_matrix(df, ["x", "y"]), "correlation"
    ) == [None, None, None, 1.0]


def test_approx_percentiles(spark, data_dir):
    videos = read_table_rows(data_dir, "scored_videos")
    quartiles = collect_rows(exploration.approx_confidence_quartiles(spark, data_dir))
    assert len(quartiles) == 9
    for row in quartiles:
        scores = [video[row["measure"]] for video in videos]
        assert_within_rank_error(
            row,
            [score for score in scores if score is not None and math.isfinite(score)],
        )

    texts = {
        "comments": [row["text"] for row in read_table_rows(data_dir, "raw_comments")],
        "transcripts": [
            row["transcript"] for row in read_table_rows(data_dir, "transcripts")
        ],
    }
    length_percentiles = collect_rows(
        corpus.approx_text_length_percentiles(spark, data_dir)
    )
    assert len(length_percentiles) == 10
    for row in length_percentiles:
        assert_within_rank_error(
            row, [len(text) for text in texts[row["corpus"]] if text is not None]
        )


def test_approx_distinct_counts(spark, data_dir):
    sql = f"""
        SELECT source_lang, unnest([strftime(published, '%Y-%m'), 'all']) AS year_month, comment_id, video_id
        FROM (SELECT *, {utc_timestamp_sql("published_at")} AS published FROM raw_comments) WHERE published IS NOT NULL"""
    counts_sql = "count(*), count(DISTINCT comment_id), count(DISTINCT video_id)"
    exact = run_duckdb_query(
        data_dir,
        f"SELECT source_lang, year_month, {counts_sql} FROM ({sql}) GROUP BY ALL ORDER BY ALL",
    )
    estimated = sorted(collection.approx_monthly_distinct(spark, data_dir).collect())
    for actual, expected in zip(
        estimated, (tuple(row.values()) for row in exact), strict=True
    ):
        assert actual[:3] == expected[:3]
        assert actual[3:] == pytest.approx(expected[3:], rel=0.05, abs=2)


def assert_frequency_estimates(estimates, counts):
    total = sum(counts.values())
    assert {
        item for item, count in counts.items() if count >= 0.002 * total
    } <= estimates.keys()
    assert all(
        counts[item] >= 0.001 * total >= abs(counts[item] - estimate)
        for item, estimate in estimates.items()
    )


def test_frequent_phrases(spark, data_dir):
    stop_words = {row["word"] for row in read_table_rows(data_dir, "stop_words")}
    actual = corpus.approx_frequent_phrases(spark, data_dir).collect()
    for lang in ("en", "pt"):
        texts = [
            row["text"]
            for row in read_table_rows(data_dir, "raw_comments")
            if row["source_lang"] == lang
        ]
        bigrams = (
            bigram
            for text in texts
            for bigram in pairwise(brute_force.letter_words(text))
        )
        counts = Counter(
            " ".join(bigram) for bigram in bigrams if stop_words.isdisjoint(bigram)
        )
        assert_frequency_estimates(
            {row.phrase: row.est_uses for row in actual if row.source_lang == lang},
            counts,
        )


def test_frequent_items_when_cardinality_exceeds_sketch_capacity(spark):
    item_expr = "if(id % 3 = 0, 'hot', if(id % 330 = 1, 'just', if(id % 1200 = 2, 'not quite', string(id))))"
    df = spark.range(300_000).selectExpr("'all' AS kind", f"{item_expr} AS item")
    estimates = dict(sketches.frequent_items(df, "kind", "item").drop("kind").collect())
    assert estimates.keys() == {"hot", "just"}
    assert_frequency_estimates(estimates, Counter(df.toArrow()["item"].to_pylist()))


def test_video_sample_is_subset_of_input_and_deterministic_per_seed(spark, data_dir):
    videos = load(spark, data_dir, "scored_videos")
    sample_df = exploration.sample_ai_videos(spark, data_dir)
    population_df = videos.filter("is_ai_related").selectExpr(
        f"concat('{WATCH_URL}', video_id) AS url", *sample_df.columns[1:]
    )
    assert sample_df.count() == 10 and sample_df.exceptAll(population_df).isEmpty()
    assert sample_df.exceptAll(sample_ai_videos(videos.repartition(7))).isEmpty()
    assert not sample_ai_videos(videos, seed=1).exceptAll(sample_df).isEmpty()
    assert sample_ai_videos(videos, n=10_000).count() == population_df.count()


def test_duplicate_rows_are_sampled_proportionally(spark):
    df = spark.range(30_000).selectExpr("if(id % 3 = 0, -1, id) AS value")
    assert 270 < collect_column(sample_rows(df, 1_000), "value").count(-1) < 400


def test_review_sample(spark, data_dir):
    mentions_sql = f"SELECT unnest(list_distinct(topics)) AS topic, comment_id, text FROM {LATEST_LABELS}"
    select_list = "*, count(*) OVER (PARTITION BY topic) AS stratum_size"
    population = run_duckdb_query(
        data_dir,
        f"SELECT {select_list} FROM ({mentions_sql}) WHERE topic IN {GUIDE_TOPICS}",
    )
    sample = collect_rows(topics.review_sample_by_topic(spark, data_dir))
    assert all(row in population and sample.count(row) == 1 for row in sample)
    assert Counter(row["topic"] for row in sample) == {
        row["topic"]: min(20, row["stratum_size"]) for row in population
    }
    repartitioned_df = get_latest_labels(
        load(spark, data_dir, "labeled_comments")
    ).repartition(7)
    assert_rows_equal(
        sample_for_review(repartitioned_df, load_guide(spark, data_dir)), sample
    )
