"""Tests for the compression-based toxicity classifier. All texts and insults are synthetic."""

import random

import pytest

from commentlens.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from tests.helpers import collect_column, get_executed_plan
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    corpus,
    with_clashing_columns,
    words,
)

INSULTS = ["blockhead", "numbskull", "buffoon", "nitwit"]
NEUTRAL_WORDS = words(800, "ordinary")


def generate_document(rng, insults=(), length=60):
    return " ".join(
        rng.sample(
            [*rng.choices(NEUTRAL_WORDS, k=length), *insults], length + len(insults)
        )
    )


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    texts = [
        generate_document(rng, rng.sample(INSULTS, 1 + n % 2) if n % 5 == 0 else ())
        for n in range(400)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(400)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    return train_toxicity(
        with_clashing_columns(corpus(spark, texts)), create_labels_df(spark, labels)
    )


def test_classifies_unseen_documents(spark, model):
    rng = random.Random(1)
    texts = [generate_document(rng, rng.sample(INSULTS, n % 3)) for n in range(150)]
    texts += [
        generate_document(rng, length=100_000) + suffix
        for suffix in (" fine.", " “NUMBSKULL”!")
    ]
    scored_rows = (
        score_toxicity(corpus(spark, texts), model).orderBy("doc_id").collect()
    )
    assert [row.predicted for row in scored_rows] == [
        int(n % 3 > 0) for n in range(150)
    ] + [0, 1]
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
        for row in scored_rows
    )


def test_model_generalizes_to_word_variants(model):
    exact, variant, unknown, neutral = model.window_margins(
        ["blockhead", "blockheaded", "qwxzvbkjhgf", NEUTRAL_WORDS[0]]
    )
    assert exact > variant > unknown > neutral


def test_edge_case_rows_are_not_flagged_or_dropped(odd_docs, model):
    scored_df = score_toxicity(odd_docs, model)
    assert collect_column(scored_df, "predicted") == [0] * len(EDGE_CASE_ROWS)
    assert (
        len(set(collect_column(scored_df.filter("doc_id IN (1, 2, 3)"), "score"))) == 1
    )
    assert_columns_preserved(scored_df, replaced=["score"])

    filtered_df = drop_toxic(odd_docs, model)
    assert (
        filtered_df.count() == len(EDGE_CASE_ROWS)
        and get_executed_plan(filtered_df).count("ArrowEvalPython") == 1
    )
    assert_columns_preserved(filtered_df)


@pytest.mark.parametrize(
    ("labels", "low", "high"), [([], 0.5, 0.5), ([(n, 0) for n in range(7)], 0, 0.3)]
)
def test_training_without_toxic_examples_flags_nothing(
    spark, odd_docs, labels, low, high
):
    scores = collect_column(
        score_toxicity(
            odd_docs, train_toxicity(odd_docs, create_labels_df(spark, labels))
        ),
        "score",
    )
    assert low <= min(scores) and max(scores) <= high


def test_small_dictionary_still_scores_every_word(spark, model):
    rng = random.Random(2)
    texts = [
        generate_document(rng, rng.sample(INSULTS, 2) if n % 5 == 0 else ())
        for n in range(300)
    ]
    docs_df = corpus(spark, texts)
    labels_df = create_labels_df(spark, [(n, int(n % 5 == 0)) for n in range(200)])
    small_model = train_toxicity(docs_df, labels_df, dictionary_windows=50)
    assert len(small_model.ordinary_dictionary) < len(model.ordinary_dictionary) / 4
    flagged_df = score_toxicity(docs_df, small_model).filter("predicted = 1")
    assert sorted(collect_column(flagged_df, "doc_id")) == list(range(0, 300, 5))
    with pytest.raises(ValueError, match="at least one"):
        train_toxicity(docs_df, labels_df, dictionary_windows=0)
