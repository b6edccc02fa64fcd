"""Test line deduplication against hand-computed results. All texts are synthetic."""

from collections import Counter

from commentlens.llm.line_dedup import drop_repeated_lines
from commentlens.operators import partitioning
from tests.llm.corpora import EDGE_CASE_ROWS, assert_columns_preserved, corpus


def collect_dedup_results(docs, **options):
    return Counter(
        drop_repeated_lines(docs, **options)
        .select("doc_id", "text", "n_lines", "n_dropped")
        .collect()
    )


def test_dedup_normalizes_keys_applies_thresholds_and_keeps_line_in_one_document(spark):
    cases = [
        (1, "first\n\tNOTICE \r\nlast\n", "first\nlast\n", 4, 1),
        (2, "notice\nnotice", "", 2, 2),
        (2, "notice\nnotice", "", 2, 2),
        (2, "other text\nnotice", "other text", 2, 1),
        (None, "notice\nno id", "no id", 2, 1),
        (9, "Notice\nnotice", "Notice\nnotice", 2, 0),
    ]
    # Not deduplicated: short keys, keys in only two documents (however frequent), and non-ASCII whitespace or case variants.
    unchanged_texts = [
        "😀😀😀😀😀\nonly two\nonly two\nÉclair",
        "😀😀😀😀😀\nonly two\néclair",
        "😀😀😀😀😀\n notice\néclair",
    ]
    cases += [
        (20 + i, text, text, text.count("\n") + 1, 0)
        for i, text in enumerate(unchanged_texts)
    ]
    actual = collect_dedup_results(
        corpus(spark, [case[:2] for case in cases]), min_documents=3, min_chars=6
    )
    assert actual == Counter((doc_id, *expected) for doc_id, _, *expected in cases)


def test_handles_hot_key_and_very_long_document(spark, at_scale, monkeypatch):
    monkeypatch.setattr(partitioning, "ROWS_PER_SALT", 50)
    shared_line = "x" * 40
    texts = [
        f"{shared_line}\n" * 100_000 + "end",
        *(f"own {n}\n{shared_line}" for n in range(1, 500)),
    ]
    expected = [
        (0, "end", 100_001, 100_000),
        *((n, f"own {n}", 2, 1) for n in range(1, 499)),
        (499, texts[-1], 2, 0),
    ]
    assert collect_dedup_results(corpus(spark, texts)) == Counter(expected)


def test_preserves_edge_case_rows(odd_docs):
    expected = [
        (doc_id, text or "", (text or "").count("\n") + 1, 0)
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert collect_dedup_results(odd_docs, min_documents=2, min_chars=5) == Counter(
        expected
    )
    assert_columns_preserved(drop_repeated_lines(odd_docs), replaced=["n_lines"])
