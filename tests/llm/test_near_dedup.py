"""Test near-duplicate grouping against a brute-force all-pairs comparison. All texts are synthetic."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from commentlens.llm import corpus as corpus_steps
from commentlens.llm import near_dedup
from commentlens.llm.minhash import MinHasher, shingle_sets
from commentlens.operators import partitioning
from tests import brute_force
from tests.helpers import collect_column
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    corpus,
    generate_text,
    with_clashing_columns,
    words,
)


def shingles(text, size):
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[start : start + size])
        for start in range(max(len(tokens) - size + 1, min(len(tokens), 1)))
    }


def brute_force_duplicate_groups(texts, shingle_size):
    doc_shingles = [shingles(text, shingle_size) for text in texts]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(doc_shingles), 2)
        if a and 100 * len(a & b) >= 80 * len(a | b)
    ]
    component_ids = {
        node: min(component)
        for node, component in brute_force.connected_components(edges).items()
    }
    return [
        (i, len(shingle_set), component_ids.get(i, i), component_ids.get(i, i) == i)
        for i, shingle_set in enumerate(doc_shingles)
    ]


def make_near_duplicate(rng, original, n_edits):
    variant = list(original)
    for _ in range(n_edits):
        position = rng.randrange(len(variant))
        variant[position : position + rng.randint(0, 1)] = words(
            rng.randint(0, 1), rng.random()
        )
    return variant


def test_hashed_shingle_sets_match_reference_cardinalities():
    rng = random.Random(0)
    alphabet = ["a", "A", "b", "É", "é", " ", " ", "\n", "\x0b", "\x1c", " "]
    texts = [
        None,
        *("".join(rng.choices(alphabet, k=rng.randrange(30))) for _ in range(1_500)),
    ]
    actual = [set(hashes) for hashes in shingle_sets(pa.array(texts), 3)]
    expected = [shingles(text, 3) for text in texts]
    assert list(map(len, actual)) == list(map(len, expected))
    assert len(set().union(*actual)) == len(set().union(*expected))


@pytest.mark.parametrize("size", [10, 100, 5_000])
def test_minhash_estimates_jaccard_similarity_even_with_empty_bins(size):
    rng = np.random.default_rng(0)
    hasher = MinHasher(40, 5)
    estimates = []
    for _ in range(200):
        union = rng.integers(2**64, size=size, dtype=np.uint64)
        left = np.sort(union[size // 10 :])
        right = np.sort(union[: -size // 10])
        estimates.append((hasher.signature(left) == hasher.signature(right)).mean())
        assert set(hasher.buckets(left)) & set(hasher.buckets(right))
    assert (
        np.mean(estimates) == pytest.approx(0.8, abs=0.01) and np.std(estimates) < 0.045
    )


def test_star_pairing_matches_brute_force_with_few_comparisons(
    spark, at_scale, monkeypatch
):
    rng = random.Random(0)
    passage = generate_text(70, "passage")
    texts = [
        " ".join(make_near_duplicate(rng, words(100, "base"), rng.randint(1, 9)))
        for _ in range(300)
    ]
    for cluster_seed in range(10):
        variants = [words(80, cluster_seed)]
        for _ in range(15):
            variants.append(make_near_duplicate(rng, rng.choice(variants[-3:]), 2))
        texts += map(" ".join, variants)
    texts += [f"{passage} {generate_text(20, seed)}" for seed in range(200)] + [
        generate_text(30, "copied")
    ] * 330
    rng.shuffle(texts)

    call_stats = []
    original_confirmed = near_dedup._confirmed

    def spy_confirmed(candidate_pairs, *args):
        edges = original_confirmed(candidate_pairs, *args)
        call_stats.append((candidate_pairs.distinct().count(), edges.count()))
        return edges

    monkeypatch.setattr(near_dedup, "_confirmed", spy_confirmed)
    monkeypatch.setattr(near_dedup, "ROWS_PER_SALT", 5)
    monkeypatch.setattr(partitioning, "ROWS_PER_SALT", 20)
    assert sorted(
        near_dedup.find_near_duplicate_groups(corpus(spark, texts), 4).collect()
    ) == brute_force_duplicate_groups(texts, 4)
    (n_star_pairs, _), (n_second_pass_pairs, n_second_pass_edges) = call_stats
    assert n_second_pass_edges > 0 and n_star_pairs + n_second_pass_pairs < 5 * len(
        texts
    )


def test_threshold_is_exact_and_short_texts_have_one_shingle(spark):
    at_threshold = words(13, 1)
    below_threshold = words(22, 2)
    texts = [
        *map(
            " ".join,
            [at_threshold, at_threshold[:11], below_threshold, below_threshold[:18]],
        )
    ]
    texts += ["Two words", "two\tWORDS ", "words two"]
    groups_df = near_dedup.find_near_duplicate_groups(
        corpus(spark, texts), shingle_words=4
    ).orderBy("doc_id")
    assert collect_column(groups_df, "n_shingles") == [10, 8, 19, 15, 1, 1, 1]
    assert collect_column(groups_df, "component_id") == [0, 0, 2, 3, 4, 4, 6]


def test_handles_edge_case_rows(spark, monkeypatch):
    rows = [
        *EDGE_CASE_ROWS,
        (7, EDGE_CASE_ROWS[-1][1] + " more"),
        (8, None),
        (9, "the LEAST id"),
    ]
    docs = with_clashing_columns(corpus(spark, rows))
    groups = (
        near_dedup.find_near_duplicate_groups(docs)
        .select("doc_id", "component_id")
        .collect()
    )
    singletons = {doc_id: doc_id for doc_id, _ in rows if doc_id is not None}
    assert sorted(groups) == sorted({**singletons, 7: 6, 9: -(2**63)}.items())

    monkeypatch.setattr(corpus_steps, "MAX_BROADCAST_IDS", 0)
    deduped_df = near_dedup.drop_near_duplicates(docs)
    assert Counter(collect_column(deduped_df, "doc_id")) == Counter(
        doc_id for doc_id, _ in rows if doc_id not in (7, 9)
    )
    assert_columns_preserved(deduped_df)
