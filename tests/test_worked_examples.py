"""Query tests against hand-computed results on a small dataset. All comments and replies are synthetic."""

import math

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from commentlens.operators.catalog import build_video_catalog
from commentlens.plans import all_queries
from commentlens.sources.dataset import SCHEMAS, load, table_path
from tests.helpers import assert_rows_equal

JANUARY = "2024-01-05T10:00:00Z"
FEBRUARY_IN_UTC = "2024-01-31T23:30:00-03:00"
APRIL = "2024-04-01T00:00:00Z"

# Video v1 has eleven rows, so its spam comment with a null like_count falls outside the top ten.
TABLES = {
    "raw_comments": [
        ("row_no", "comment_id", "video_id", "text", "like_count", "source_lang"),
        (1, "a", "v1", "the robot paints art", 5, "en"),
        (2, "a", "v1", "the robot paints art", 5, "en"),
        (3, "b", "v1", "buy my thing now", None, "en"),
        *((row_no, f"f{row_no}", "v1", "ok", 1, "en") for row_no in range(4, 12)),
        (12, "c", "v2", "o robot pinta bem", 0, "pt"),
        (13, "d", "v2", None, 0, "pt"),
        (14, "e", None, "the fine fine day", 9, "pt"),
        (15, "b", "v3", "buy my thing now", 2, "en"),
    ],
    "labeled_comments": [
        (
            *(
                "row_no",
                "comment_id",
                "video_id",
                "text",
                "like_count",
                "published_at",
                "detected_lang",
            ),
            *(
                "keywords",
                "topics",
                "is_ai_related",
                "is_ai_generated_content",
                "raw_output",
            ),
        ),
        (
            1,
            "a",
            "v1",
            "robot paints",
            5,
            JANUARY,
            "en",
            [],
            ["jobs"],
            True,
            False,
            None,
        ),
        (
            2,
            "a",
            "v1",
            "robot paints",
            10,
            JANUARY,
            "en",
            [],
            ["art", "art"],
            True,
            False,
            None,
        ),
        (
            3,
            "g",
            "v1",
            "paints",
            0,
            FEBRUARY_IN_UTC,
            "pt",
            [],
            ["art", "jobs"],
            True,
            False,
            None,
        ),
        (
            4,
            "h",
            "v2",
            "Paints art",
            -1,
            APRIL,
            "en",
            [],
            ["art", "Art"],
            False,
            False,
            None,
        ),
        (5, "i", "v2", "paints", None, "soon", "en", [], None, None, False, None),
        (6, "d", "v9", None, None, JANUARY, "en", [], [], False, False, ""),
    ],
    "screen_replies": [
        ("comment_id", "reply"),
        *[
            ("a", "fine"),
            ("b", "spam: yes"),
            ("e", " "),
            ("f4", "spam: yes"),
            ("unknown", "spam: yes"),
        ],
    ],
    "videos": [
        ("row_no", "video_id", "title", "channel_title", "source_lang"),
        (1, "v1", "English", "Channel", "en"),
        (2, "v1", None, "Canal", "pt"),
        (3, "v1", "Later", "Outro", "pt"),
        (4, "v3", "Third", "Canal", "en"),
        (5, None, "No id", "Canal", "en"),
    ],
    "scored_videos": [
        ("video_id", "is_ai_related", "conf_classification"),
        *[
            ("v1", True, 1.0),
            ("v1", False, 0.96),
            ("v2", False, 0.0),
            ("v2", True, math.nan),
            ("v7", True, 0.5),
        ],
    ],
    "cue_terms": [
        ("term", "topic", "marks_ai", "marks_generated"),
        *[
            ("robot", "jobs", True, False),
            ("art", "art", False, False),
            ("moon", "space", False, False),
        ],
    ],
    "stop_words": [("lang", "word"), ("en", "the"), ("pt", "o")],
    "transcripts": [("video_id", "transcript"), ("v1", "😀 hi"), ("v1", None)],
}


def build_ranked_term_rows(video_id, *terms):
    """Build expected ``distinctive_video_terms`` TF-IDF rows from (term, tf, doc_freq) tuples for three videos."""
    return [
        (video_id, rank, term, tf, doc_freq, tf * math.log(3 / doc_freq))
        for rank, (term, tf, doc_freq) in enumerate(terms, 1)
    ]


ADVERT_TERMS = [(term, 1, 2) for term in ("buy", "my", "now", "thing")]
THREE_OK_COMMENTS_PROMPT = 'Comments:\n1. "ok"\n2. "ok"\n3. "ok"'

EXPECTED = {
    "batch_prompts": [
        (
            1,
            1,
            ["f4", "f5", "f6", "f7", "f8"],
            f'{THREE_OK_COMMENTS_PROMPT}\n4. "ok"\n5. "ok"',
        ),
        (
            2,
            1,
            ["f9", "f10", "f11", "c", "b"],
            f'{THREE_OK_COMMENTS_PROMPT}\n4. "o robot pinta bem"\n5. "buy my thing now"',
        ),
    ],
    "label_coverage": [
        ("v1", 10, 2, 8, 2, 1, 0),
        ("v2", 2, 1, 1, 2, 2, 0),
        ("v3", 1, 0, 1, 0, 0, 0),
        ("v9", 0, 0, 0, 1, 1, 1),
    ],
    "inference_budget": [
        ("screen", 6, 6, 106),
        ("group", 13, 3, 89),
        ("classify", 10, 2, 49),
        ("transcript", 2, 2, 4),
    ],
    "screening_funnel": [("en", 12, 8, 2, 2, 0, 2 / 12), ("pt", 3, 1, 0, 2, 2, 2 / 3)],
    "channel_spam_rates": [("Canal", 2, 4, 3, 0.75, "v1")],
    "top_comment_topics": [("art", 2, 1, 1), ("jobs", 3, 2, 1)],
    "topic_monthly_trend": [
        ("2024-01", "art", 1, 1.0, None),
        ("2024-02", "art", 1, 1.0, 1.0),
        ("2024-02", "jobs", 1, 1.0, 0.0),
        ("2024-04", "art", 1, 1.0, None),
        ("2024-04", "Art", 1, 1.0, None),
    ],
    "topic_language_contrast": [
        ("art", 1, 1, 1.0, 1.0, None),
        ("jobs", 1, 0, 1.0, 0.0, math.sqrt(2)),
    ],
    "topic_engagement": [
        ("art", 3, 2, 10, 5.0, 5.0, 9.0),
        ("jobs", 1, 1, 0, 0.0, 0.0, 0.0),
        ("Art", 1, 0, 0, None, None, None),
    ],
    "channel_label_summary": [
        ("Canal", 1, 2, 1.0, 0.0, "art"),
        (None, 1, 2, 0.0, 0.0, "Art"),
    ],
    "label_model_agreement": [
        ("flag", "is_ai_related", 1, 1, 0, 1, 1.0, 0.5, 0.4),
        ("flag", "is_ai_generated_content", 0, 0, 0, 4, None, None, None),
        ("topic", "art", 1, 2, 0, 0, 1.0, 1 / 3, 0.0),
        ("topic", "jobs", 0, 1, 1, 1, 0.0, 0.0, -0.5),
        ("topic", "space", 0, 0, 0, 3, None, None, None),
    ],
    "suggest_cue_terms": [("art", "paints", 4, 3, 0.75)],
    "distinctive_video_terms": [
        *build_ranked_term_rows(
            "v1",
            ("ok", 8, 1),
            ("art", 2, 1),
            ("paints", 2, 1),
            ("robot", 2, 2),
            *ADVERT_TERMS,
        ),
        *build_ranked_term_rows("v2", ("bem", 1, 1), ("pinta", 1, 1), ("robot", 1, 2)),
        *build_ranked_term_rows("v3", *ADVERT_TERMS),
    ],
    "validate_labels": [
        (2, "a", ["repeated_topic"], []),
        (4, "h", ["unknown_topic"], ["Art"]),
        (5, "i", ["null_value"], []),
        (6, "d", ["failed"], []),
    ],
    "label_consistency": [
        ("keywords", 1, 1, 1.0),
        ("topics", 1, 0, 0.0),
        ("is_ai_related", 1, 1, 1.0),
        ("is_ai_generated_content", 1, 1, 1.0),
    ],
    "confidence_calibration": [(0.95, 2, 0.5), (0.0, 1, 1.0)],
    "top_comment_bias": [
        (
            lang,
            kind,
            name,
            n,
            n,
            n * has_label,
            n * has_label,
            float(has_label),
            float(has_label),
            1.0 if has_label else None,
        )
        for lang, n, labels in [
            ("en", 2, {"is_ai_related", "art", "jobs"}),
            ("pt", 1, {"is_ai_related", "jobs"}),
        ]
        for kind, names in [
            ("flag", ["is_ai_related", "is_ai_generated_content"]),
            ("topic", ["art", "jobs", "space"]),
        ]
        for name in names
        for has_label in [name in labels]
    ],
}


@pytest.fixture(scope="module")
def collection(tiny_dir, tmp_path_factory):
    dataset_dir = str(tmp_path_factory.mktemp("by hand"))
    for name in SCHEMAS:
        columns, *rows = TABLES.get(name, [()])
        records, schema = [dict(zip(columns, row)) for row in rows], pq.read_schema(
            table_path(tiny_dir, name)
        )
        nullable_schema = pa.schema(field.with_nullable(True) for field in schema)
        pq.write_table(
            pa.Table.from_pylist(records, nullable_schema),
            table_path(dataset_dir, name),
        )
    return dataset_dir


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, collection, name):
    result_df = all_queries()[name](spark, collection)
    assert_rows_equal(
        result_df,
        [dict(zip(result_df.columns, row, strict=True)) for row in EXPECTED[name]],
    )


def test_catalog_prefers_first_portuguese_record_even_with_nulls(spark, collection):
    catalog_df = build_video_catalog(load(spark, collection, "videos"))
    assert sorted(catalog_df.collect()) == [
        ("v1", None, "Canal", "pt", 3),
        ("v3", "Third", "Canal", "en", 1),
    ]
