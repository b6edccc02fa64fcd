"""Build small test corpora and compute reference token ids directly with ``tokenizers``. All texts are synthetic."""

import random
from functools import cache

import numpy as np
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

# Names that collide with the operators' intermediate and output columns.
CLASHING_COLUMNS = """
    row row_key words hashes lines dropped place target node bucket start width key ids partition listed_id toxic
    score n_tokens n_lines slot kept""".split()


def words(count, seed):
    rng = random.Random(seed)
    return [
        "".join(rng.choices("aeinorstdl", k=rng.randint(2, 7))) for _ in range(count)
    ]


def generate_text(n_words, seed):
    return " ".join(words(n_words, seed))


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n "),
    (4, "Twice the same row."),
    (4, "Twice the same row."),
    (5, "One id with"),
    (5, "two different texts"),
    (None, "No id, but <|endoftext|> and 😀 and é."),
    (-(2**63), "The least id"),
    (2**63 - 1, "The greatest id"),
    (6, generate_text(60_000, "long")),
]


def corpus(spark, rows):
    """Create a DataFrame from ``(doc_id, text)`` tuples, or from plain texts using their 0-based index as the id."""
    rows = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    return spark.createDataFrame(rows, "doc_id bigint, text string")


def with_clashing_columns(rows):
    return rows.withColumns(
        {**dict.fromkeys(CLASHING_COLUMNS, lit("own")), "a.b": lit(None).cast("int")}
    )


def assert_columns_preserved(df, replaced=()):
    """Assert that each clashing column appears once and is unchanged, except for the output columns in ``replaced``."""
    assert len(set(df.columns)) == len(df.columns) and "a.b" in df.columns
    preserved_columns = [name for name in CLASHING_COLUMNS if name not in replaced]
    assert set(df.select(*preserved_columns).first()) == {"own"}


@cache
def _tokenizer(vocabulary):
    return Tokenizer.from_buffer(vocabulary.content)


def reference_token_ids(vocabulary, text):
    return _tokenizer(vocabulary).encode(text or "", add_special_tokens=False).ids


def unpack_token_ids(packed_ids):
    return np.frombuffer(packed_ids, "<u4").tolist()
