"""Tests for text functions, normalization and language detection. Edge-case texts and addresses are synthetic."""

import random
import time
from collections import Counter, defaultdict
from datetime import date
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql.functions import expr

from commentlens.functions import repeats, times
from commentlens.functions import text as T
from commentlens.functions.literals import sql_array
from commentlens.jobs.profile import profile_corpus
from commentlens.models.detectors import StopWordDetector
from commentlens.operators import normalization
from commentlens.plans import corpus
from commentlens.sources.tables import read_table
from tests import brute_force
from tests.helpers import (
    assert_rows_equal,
    collect_column,
    evaluate_expression,
    collect_rows,
    read_table_rows,
)

STOP_WORDS = {
    "en": {"i", "or", "the", "don't"},
    "pt": {"eu", "de", "não", "vocês", "até"},
}
TEXT_FRAGMENTS = [
    *[
        "a",
        "b",
        "ab",
        "com",
        "www",
        "1",
        "x1",
        "A",
        "_",
        "é",
        "e\u0301",
        "²",
        "™",
        "𝐚",
        "😀",
        "ß",
        "İ",
    ],
    *[" ", " ", " ", "  ", "\n", "\r", "\t", "\u00a0", "\u200b", "\x1c"],
    *[".", ".", ".", ",", "-", "@", "+", "http://"],
]


def generate_random_texts(count, seed=0):
    rng = random.Random(seed)
    for _ in range(count):
        fragments = rng.sample(TEXT_FRAGMENTS, rng.randint(2, 9))
        phrase = "".join(rng.choices(fragments, k=rng.choice([3, 8, 40])))
        yield rng.choice(TEXT_FRAGMENTS) + rng.choice([" ", "  ", "\n"]).join(
            [phrase] * rng.randint(1, 3)
        )


def create_texts_df(spark, texts):
    return spark.createDataFrame([(text,) for text in texts], "text string")


@pytest.fixture
def lemmas(spark):
    return spark.createDataFrame(
        [("cats", "cat"), ("cat", "kitten")], "form string, lemma string"
    )


@pytest.fixture
def lexicon(data_dir):
    return brute_force.Lexicon(data_dir, normalization.PORTUGUESE_KEPT_WORDS)


@pytest.mark.parametrize(
    "inline_limit", [100, 1], ids=["inline_lemmas", "joined_lemmas"]
)
def test_normalize_english_examples(spark, lemmas, inline_limit, monkeypatch, at_scale):
    monkeypatch.setattr(normalization, "MAX_INLINE_LEMMAS", inline_limit)
    cases = [
        (
            "Visit https://Example.com/a.html or mail bob@example.org",
            "visit mail",
            "example.com a.html example.org",
        ),
        ("the 2 cats, mp3!", "cat mp3", ""),
        ("the 2 cats, mp3!", "cat mp3", ""),
        ("well-known 3.14", "wellknown", ""),
        ("I don't know", "dont know", ""),
        ("very good very good very good job", "very good job", ""),
        ("x x y x x y", "x y x y", ""),
        ("go the go", "go go", ""),
        ("go " * 20_000, "go", ""),
        ("ﬁne café ß 😀 ™", "fine cafe TM", ""),
        (None, "", ""),
    ]
    normalized_df = normalization.normalize_english(
        create_texts_df(spark, [case[0] for case in cases]), STOP_WORDS, lemmas
    )
    assert_rows_equal(
        normalized_df,
        [
            {"text": t, "normalized_text": n, "extracted_domains": d.split()}
            for t, n, d in cases
        ],
    )


def test_portuguese_keeps_negations_and_strips_stop_word_accents(spark):
    texts = ["Eu NÃO gosto de vocês até", "gostei muito.legal", "ação.com"]
    normalized_df = normalization.normalize_portuguese(
        create_texts_df(spark, texts), STOP_WORDS
    )
    assert collect_column(normalized_df, "normalized_text") == [
        "nao gosto voces",
        "gostei",
        "acaocom",
    ]
    assert collect_column(normalized_df, "extracted_domains") == [
        [],
        ["muito.legal"],
        [],
    ]


def test_normalization_matches_reference_on_random_texts(spark):
    texts = list(generate_random_texts(20_000))
    expected = [
        {
            "text": text,
            "normalized_text": " ".join(brute_force.cleaned_words(text)),
            "extracted_domains": brute_force.domains(text),
        }
        for text in texts
    ]
    assert_rows_equal(
        normalization.normalize_portuguese(create_texts_df(spark, texts), {}), expected
    )


@pytest.fixture
def as_for_long_texts(monkeypatch):
    monkeypatch.setattr(repeats, "SHORT_TEXT_CHARS", 0)


def test_collapse_matches_reference_on_random_texts(as_for_long_texts):
    for text in generate_random_texts(30_000, seed=1):
        assert repeats.collapse(text) == brute_force.collapse(text), repr(text)


def test_collapse_matches_reference_on_short_texts():
    rng = random.Random(2)
    fragments = [
        "a",
        "b",
        "ab",
        "é",
        "_",
        " ",
        " ",
        " ",
        "  ",
        "\n",
        "\t",
        ".",
        "!",
        "-",
    ]
    short_texts = (
        "".join(rng.choices(rng.sample(fragments, 5), k=rng.randrange(16)))
        for _ in range(30_000)
    )
    for text in [*generate_random_texts(10_000, seed=2), *short_texts]:
        assert repeats.collapse(text) == brute_force.collapse(text), repr(text)


def test_collapse_matches_reference_on_nearly_periodic_texts(as_for_long_texts):
    rng = random.Random(3)
    for _ in range(3_000):
        fragments = [
            rng.choice(["la, ", "la,", "a, b. ", ", la ", "la,  "])
        ] * rng.randint(5, 16)
        for _ in range(rng.randint(0, 2)):
            fragments.insert(rng.randrange(len(fragments)), rng.choice(TEXT_FRAGMENTS))
        text = rng.choice(["", " ", "  "]).join(
            ["".join(fragments).strip()] * 2
        ) + rng.choice(["", "x", " x"])
        assert repeats.collapse(text) == brute_force.collapse(text), repr(text)


def test_collapse_is_fast_on_very_long_lines():
    phrase = " ".join(f"w{i % 997}x{i % 13}" for i in range(10_000))
    start_time = time.monotonic()
    assert repeats.collapse(f"start {phrase} {phrase} end") == f"start {phrase} end"
    assert all(
        repeats.collapse(text) == text for text in ("la, " * 30_000, "la - " * 30_000)
    )
    assert time.monotonic() - start_time < 10


@pytest.mark.parametrize(
    "beats",
    [
        ["la, ", "la,  "],
        ["la,  "],
        ["la - ", "la -  ", "la -   "],
        ["la,  "] * 30 + ["la, "],
    ],
)
def test_collapse_is_fast_on_irregularly_spaced_repeats(beats):
    text = "".join(random.Random(0).choices(beats, k=30_000))[:120_000]
    assert repeats.collapse(text[:3_000]) == brute_force.collapse(text[:3_000])
    start_time = time.process_time()
    repeats.collapse(text)
    assert time.process_time() - start_time < 4


def test_long_hyphenated_tokens_are_scanned_once(spark):
    token = "a-" * 100_000
    start_time = time.monotonic()
    normalized_df = normalization.normalize_portuguese(
        create_texts_df(spark, [f"{token} x.example {token}@b {token}b.example"]), {}
    )
    assert normalized_df.first()[1:] == (
        f"{'a' * 100_000} {'a' * 100_000}b",
        ["x.example", f"{token}b.example"],
    )
    assert time.monotonic() - start_time < 60


def test_domain_with_many_labels_does_not_overflow_stack(spark):
    domain = "a." * 20_000 + "example"
    assert evaluate_expression(spark, T.extract_domains, [domain]) == [[domain]]


def test_words_split_on_unicode_whitespace(spark):
    texts = [
        None,
        "",
        " ",
        "a\u00a0b",
        "a\u200bb",
        "😀",
        *generate_random_texts(2_000, seed=2),
    ]
    counts = [len((text or "").split()) for text in texts]
    assert evaluate_expression(spark, T.word_count, texts) == counts
    assert evaluate_expression(
        spark, lambda text: T.has_more_words_than(text, 3), texts
    ) == [count > 3 for count in counts]
    assert evaluate_expression(spark, T.trim_space, texts) == [
        (text or "").strip() for text in texts
    ]
    assert evaluate_expression(spark, T.letter_words, texts) == [
        brute_force.letter_words(text) for text in texts
    ]


def test_utc_date_accepts_only_rfc_3339(spark):
    cases = {
        "2024-01-31T23:30:00-03:00": date(2024, 2, 1),
        "2024-03-01T00:10:00.123456789012+23:59": date(2024, 2, 29),
        "2016-12-31t23:59:60z": date(2016, 12, 31),
        **dict.fromkeys(
            [
                "2023-02-29T10:00:00Z",
                "0000-00-00T00:00:00Z",
                "2024-01-01T24:00:00Z",
                "2024-01-01",
            ]
        ),
        **dict.fromkeys(
            ["2024-01-01T10:00:00", "2024-01-01T10:00:00Z\n", "3 weeks ago", "", None]
        ),
    }
    assert evaluate_expression(spark, times.utc_date, cases) == list(cases.values())


def test_sql_array_round_trips_special_characters(spark):
    words = [
        "don't",
        "back\\slash",
        "${env:HOME}",
        "') OR ('1",
        "line\nfeed",
        "%_",
        "😀",
    ]
    assert spark.range(1).select(expr(sql_array(words))).first()[0] == words


def test_detector_handles_ties_and_blank_text(spark):
    cases = {
        "The eu": "en",
        "eu\nde the": "pt",
        "nao": "und",
        "😀": "und",
        "\u00a0": None,
        None: None,
    }
    detected_df = StopWordDetector(STOP_WORDS).detect(create_texts_df(spark, cases))
    assert dict(detected_df.collect()) == cases
    assert collect_column(
        StopWordDetector({}).detect(create_texts_df(spark, ["the"])),
        "detected_language",
    ) == ["und"]


@pytest.mark.parametrize(
    ("query", "lang"),
    [(corpus.normalize_english, "en"), (corpus.normalize_portuguese, "pt")],
)
def test_corpus_normalization_matches_reference(spark, data_dir, lexicon, query, lang):
    expected = [
        {
            "row_no": row["row_no"],
            "comment_id": row["comment_id"],
            "normalized_text": " ".join(lexicon.terms(row["text"], lang)),
            "extracted_domains": brute_force.domains(row["text"]),
        }
        for row in read_table_rows(data_dir, "raw_comments")
        if row["source_lang"] == lang
    ]
    assert_rows_equal(query(spark, data_dir), expected)


def test_normalization_step_effects(spark, awkward_dir):
    totals = defaultdict(Counter)
    for row in read_table_rows(awkward_dir, "raw_comments"):
        for step_no, (before, after) in enumerate(
            pairwise(brute_force.clean_up_stages(row["text"])), 1
        ):
            metrics = {
                "n_comments": 1,
                "n_changed": int(before != after),
                "chars_removed": len(before) - len(after),
            }
            totals[row["source_lang"], step_no].update(metrics)
    expected = [
        {"source_lang": lang, "step_no": step_no, **metrics}
        for (lang, step_no), metrics in totals.items()
    ]
    assert_rows_equal(
        corpus.normalization_step_effects(spark, awkward_dir).drop("step"), expected
    )


def test_word_count_features_and_ecdf(spark, data_dir, lexicon):
    feature_rows = [
        {
            "row_no": row["row_no"],
            "source_lang": lang,
            **lexicon.word_counts(row["text"], lang),
        }
        for row in read_table_rows(data_dir, "raw_comments")
        if (lang := row["source_lang"]) in ("en", "pt")
        and lexicon.language(row["text"]) == lang
    ]
    assert_rows_equal(corpus.word_count_features(spark, data_dir), feature_rows)

    expected = []
    for (lang, length), n_comments in Counter(
        (row["source_lang"], row["word_count"]) for row in feature_rows
    ).items():
        lengths = [
            row["word_count"] for row in feature_rows if row["source_lang"] == lang
        ]
        cum_share = sum(other <= length for other in lengths) / len(lengths)
        view_flags = {
            "in_lower_view": length <= 100 and cum_share <= 0.5,
            "in_upper_view": length <= 250 and cum_share >= 0.51,
        }
        expected.append(
            dict(
                source_lang=lang,
                word_count=length,
                n_comments=n_comments,
                cum_share=cum_share,
                **view_flags,
            )
        )
    assert_rows_equal(corpus.word_count_ecdf(spark, data_dir), expected)


def test_corpus_vocabulary(spark, data_dir, lexicon):
    occurrences = defaultdict(list)
    for row in read_table_rows(data_dir, "raw_comments"):
        if row["source_lang"] in ("en", "pt"):
            for term in lexicon.terms(row["text"], row["source_lang"]):
                occurrences[row["source_lang"], term].append(row)
    expected = [
        {
            "source_lang": lang,
            "term": term,
            "n_uses": len(rows),
            "n_rows": len({row["row_no"] for row in rows}),
            "n_videos": len({row["video_id"] for row in rows} - {None}),
        }
        for (lang, term), rows in occurrences.items()
    ]
    assert_rows_equal(corpus.corpus_vocabulary(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("query", "lang", "number"),
    [
        (corpus.profile_english_corpus, "en", int),
        (corpus.profile_portuguese_corpus, "pt", float),
    ],
)
def test_corpus_profile_statistics(spark, data_dir, lexicon, query, lang, number):
    exports = [
        export
        for export in read_table_rows(data_dir, "comment_exports")
        if export["source_lang"] == lang
    ]
    loaded_texts = [
        comment["text"]
        for export in exports
        for comment in brute_force.parse_exported_comments(export)
    ]
    retained_counts = [
        lexicon.word_counts(text, lang)
        for text in loaded_texts
        if lexicon.language(text) == lang
    ]
    expected = []
    for measure in normalization.WORD_COUNTS:
        values = np.array([counts[measure] for counts in retained_counts])
        stats = [
            values.mean(),
            values.std(ddof=1),
            *np.percentile(values, [0, 25, 50, 75, 100]),
        ]
        stat_names = [
            "mean_value",
            "std_value",
            "min_value",
            "p25",
            "p50",
            "p75",
            "max_value",
        ]
        expected.append(
            dict(
                zip(stat_names, map(number, stats)),
                measure=measure,
                n_loaded=len(loaded_texts),
                n_kept=len(retained_counts),
            )
        )
    assert_rows_equal(query(spark, data_dir), expected)


def test_profile_corpus_writes_output_tables(spark, lemmas, tmp_path):
    rows = [
        ("en", "the cats of a.example"),
        ("en", "eu de"),
        ("en", None),
        ("pt", "the cat"),
    ]
    comments_df = spark.createDataFrame(rows, "source_lang string, text string")
    profile_corpus(comments_df, "en", str(tmp_path), STOP_WORDS, lemmas)
    assert tuple(read_table(spark, f"{tmp_path}/retention").first()) == (3, 1, 2, 1 / 3)
    retained_rows = (
        read_table(spark, f"{tmp_path}/comments").drop("source_lang", "text").collect()
    )
    assert list(map(tuple, retained_rows)) == [("en", "cat of", ["a.example"], 2, 4, 2)]
    assert collect_column(
        read_table(spark, f"{tmp_path}/length_distribution"), "cum_share"
    ) == [1.0]

    empty_corpus_summary = collect_rows(
        profile_corpus(comments_df, "pt", str(tmp_path), STOP_WORDS).summary
    )
    assert [
        (row["n_loaded"], row["n_kept"], row["p50"]) for row in empty_corpus_summary
    ] == [(1, 0, None)] * 3


def test_collapse_transcript_repeats(spark, data_dir):
    expected = [
        {
            "video_id": row["video_id"],
            "collapsed": text,
            "chars_removed": len(row["transcript"] or "") - len(text),
        }
        for row in read_table_rows(data_dir, "transcripts")
        for text in [brute_force.collapse(row["transcript"])]
    ]
    assert_rows_equal(corpus.collapse_transcript_repeats(spark, data_dir), expected)
