"""Test SimHash fingerprints, the Hamming join and benchmark matching against brute force. All texts are synthetic."""

import math
import random
import re
from collections import Counter

import pytest

from commentlens.llm import decontamination, simhash
from commentlens.llm.decontamination import (
    find_benchmark_matches,
    contamination_report,
    drop_contaminated,
)
from tests.helpers import collect_column, get_executed_plan
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    corpus,
    generate_text,
    with_clashing_columns,
    words,
)


def create_benchmark_df(spark, rows):
    return with_clashing_columns(
        corpus(spark, rows).withColumnRenamed("doc_id", "item_id")
    )


def shingles(tokens):
    return {tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)}


def brute_force_max_similarities(texts, items):
    """Yield the best weighted Jaccard similarity over all item-length passages, per overlapping document and item."""
    texts, items = (
        [re.findall(r"[^\W_]+", text.lower()) for text in group]
        for group in (texts, items)
    )
    item_freqs = Counter(shingle for item in items for shingle in shingles(item))
    for item_id, item in enumerate(items):
        weights = {
            shingle: round(1_000 * math.log1p(len(items) / item_freqs[shingle]))
            for shingle in shingles(item)
        }
        unmatched_weight = round(1_000 * math.log1p(len(items)))
        for doc_id, text in enumerate(texts):
            if not shingles(text).isdisjoint(weights):
                passages = [
                    shingles(text[start : start + len(item)])
                    for start in range(max(len(text) - len(item), 0) + 1)
                ]
                overlap_weights = [
                    sum(weights[shingle] for shingle in passage & weights.keys())
                    for passage in passages
                ]
                union_weights = [
                    sum(weights.values())
                    + unmatched_weight * len(passage - weights.keys())
                    for passage in passages
                ]
                yield (doc_id, item_id), max(
                    overlap / union
                    for overlap, union in zip(overlap_weights, union_weights)
                )


@pytest.mark.parametrize("widest", [1, 13, 63])
def test_fingerprint_is_bitwise_majority_of_hashes(spark, capsys, widest):
    rng = random.Random(0)
    hashes = [rng.randrange(-(2**63), 2**63) for _ in range(70)]
    windows = [
        (hashes, start, width)
        for width in range(1, widest + 1, 2)
        for start in (0, 3, 70 - width)
    ]
    result_df = simhash.with_fingerprint(
        spark.createDataFrame(windows, "hashes array<long>, start int, width int"),
        widest,
    )
    for start, width, fingerprint in result_df.collect():
        bit_counts = [
            sum(value >> bit & 1 for value in hashes[start : start + width])
            for bit in range(64)
        ]
        assert [fingerprint >> bit & 1 for bit in range(64)] == [
            int(2 * n > width) for n in bit_counts
        ]
    assert "Exchange" not in get_executed_plan(result_df)

    result_df.explain("codegen")
    jit_method_size_limit = 8_000
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < jit_method_size_limit
    )


@pytest.mark.parametrize(("radius", "n_blocks"), [(7, 4), (5, 3), (3, 2)])
def test_hamming_join_returns_exactly_the_pairs_within_radius(
    spark, monkeypatch, radius, n_blocks
):
    monkeypatch.setattr(simhash, "MAX_BROADCAST_KEYS", 600)
    rng = random.Random(0)
    known = [(5 + 2 * (n % 2), rng.getrandbits(64)) for n in range(20)]
    bit_flips = (rng.sample(range(64), rng.randint(0, radius + 2)) for _ in known * 100)
    windows = [
        (rng.choice([5, 7]), value ^ sum(1 << bit for bit in next(bit_flips)))
        for _, value in known * 100
    ]

    def create_fingerprint_df(rows, column):
        return spark.createDataFrame(
            [(width, value - 2**63) for width, value in rows],
            f"width int, {column} long",
        )

    joined_df = simhash.hamming_join(
        create_fingerprint_df(windows, "fingerprint"),
        create_fingerprint_df(known, "known_fingerprint"),
        radius,
        n_blocks,
    )
    assert set(joined_df.select("fingerprint", "known_fingerprint").collect()) == {
        (a - 2**63, b - 2**63)
        for width, a in windows
        for known_width, b in known
        if width == known_width and (a ^ b).bit_count() <= radius
    }


@pytest.mark.parametrize("short_item_words", [decontamination.SHORT_ITEM_WORDS, 14])
def test_benchmark_matches_agree_with_brute_force(
    spark, at_scale, monkeypatch, short_item_words
):
    monkeypatch.setattr(decontamination, "SHORT_ITEM_WORDS", short_item_words)
    template = generate_text(12, "template")
    items = [
        generate_text(length, f"item {length}")
        for length in (5, 6, 9, 10, 14, 18, 19, 30, 47, 59, 62, 73, 150)
    ]
    items += [f"{template} {generate_text(3, f'question {i}')}" for i in range(6)]
    texts = [
        f"{generate_text(30, 'a')} {template} {generate_text(30, 'b')}",
        generate_text(500, "clean"),
    ]
    for i, item in enumerate(items):
        tokens = item.split()
        middle = len(tokens) // 2
        texts += [
            item,
            ",\n".join(tokens).upper(),
            *(f"{generate_text(offset, i)} {item}" for offset in range(1, 11, 3)),
        ]
        for variant in (
            [*tokens[:-1], "other"],
            [*tokens[:middle], "other", *tokens[middle + 1 :]],
            tokens[:middle],
            tokens[::-1],
        ):
            texts.append(" ".join([*words(20, i), *variant, *words(20, -i)]))
    expected = {
        pair: similarity
        for pair, similarity in brute_force_max_similarities(texts, items)
        if similarity >= 0.8
    }
    matches = find_benchmark_matches(
        corpus(spark, texts), create_benchmark_df(spark, items)
    ).collect()
    assert {
        (row.doc_id, row.item_id): row.similarity for row in matches
    } == pytest.approx(expected)
    assert (
        sum(similarity < 1 for similarity in expected.values()) > 10
        and min(expected)[0] == 2
    )


def test_finds_exact_and_fuzzy_matches_of_very_long_item(spark):
    item = words(12_000, "long item")
    variant = ["other" if i % 100 == 50 else word for i, word in enumerate(item)]
    texts = {
        1: [*words(7, "before"), *item],
        None: variant,
        2: item[:6_000],
        3: words(12_000, "clean"),
    }
    docs = corpus(
        spark, [(doc_id, " ".join(tokens)) for doc_id, tokens in texts.items()]
    )
    matches = {
        row.doc_id: row
        for row in find_benchmark_matches(
            docs, create_benchmark_df(spark, [" ".join(item)])
        ).collect()
    }
    assert matches.keys() == {1, None} and matches[1] == (1, 0, 1.0, 7, 12_000, 0)
    assert matches[None].similarity == pytest.approx((11_996 - 600) / (11_996 + 600))


def test_handles_edge_case_documents_and_items(spark, odd_docs):
    suffix = " ".join(EDGE_CASE_ROWS[-1][1].split()[-20:])
    rows = [
        (1, None),
        (2, ""),
        (3, "The least id"),
        (8, suffix),
        (8, suffix),
        (7, suffix),
        (None, EDGE_CASE_ROWS[7][1]),
    ]
    benchmark_df = create_benchmark_df(spark, rows)
    matches_df = find_benchmark_matches(odd_docs, benchmark_df)
    expected = [
        (6, 7, 1.0, 59_980, 20, 0),
        (6, 8, 1.0, 59_980, 20, 0),
        (None, None, 1.0, 0, 7, 0),
    ]
    assert Counter(matches_df.collect()) == Counter(expected)

    report = {
        row.doc_id: row[1:]
        for row in contamination_report(odd_docs, matches_df).collect()
    }
    clean_report = {doc_id: (False, 0, None, None) for doc_id, _ in EDGE_CASE_ROWS}
    assert report == {**clean_report, 6: (True, 2, 7, 1.0), None: (True, 1, None, 1.0)}

    clean_df = drop_contaminated(odd_docs, benchmark_df)
    assert Counter(collect_column(clean_df, "doc_id")) == Counter(
        doc_id for doc_id, _ in EDGE_CASE_ROWS if doc_id != 6
    )
    assert_columns_preserved(clean_df)
    assert find_benchmark_matches(odd_docs, benchmark_df.limit(0)).isEmpty()
