"""Tests for the built-in corpus queries and the pipeline, on sample and empty tables."""

import os
import zlib
from itertools import accumulate

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import contains, lit

import corpus_pipeline
from commentlens.llm import queries, queries_sql
from commentlens.sources.dataset import table_path
from tests.helpers import assert_rows_equal, collect_column, read_table_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    corpus,
    reference_token_ids,
    generate_text,
)
from tests.llm.test_near_dedup import brute_force_duplicate_groups

TABLES = ["documents", "labels", "benchmark", "embeddings"]


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def texts_by_id(rows):
    return dict(sorted((row["doc_id"], row["text"]) for row in rows))


def load_document_texts(data_dir):
    return texts_by_id(read_table_rows(data_dir, "documents"))


def find_contaminated_doc_ids(texts, data_dir):
    benchmark_items = [
        " ".join(row["text"].lower().split())
        for row in read_table_rows(data_dir, "benchmark")
    ]
    normalized = {
        doc_id: " ".join(text.lower().split()) for doc_id, text in texts.items()
    }
    return {
        doc_id
        for doc_id, text in normalized.items()
        if any(item in text for item in benchmark_items)
    }


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.deduplicated_lines, queries_sql.DEDUPLICATED_LINES),
        (queries.near_duplicates, queries_sql.NEAR_DUPLICATES),
    ],
    ids=["lines", "near_duplicates"],
)
def test_query_matches_sql(spark, sample_dir, query, sql):
    with duckdb.connect() as connection:
        connection.read_parquet(table_path(sample_dir, "documents")).create_view(
            "documents"
        )
        assert_rows_equal(
            query(spark, sample_dir), connection.sql(sql).to_arrow_table().to_pylist()
        )


def test_token_queries_match_reference_tokenizer(
    spark, tiny_dir, byte_vocabulary, word_vocabulary
):
    texts = load_document_texts(tiny_dir)
    ids = [[*reference_token_ids(byte_vocabulary, text), 0] for text in texts.values()]
    expected_rows = zip(
        texts, accumulate(map(len, ids), initial=0), map(len, ids), map(checksum, ids)
    )
    assert sorted(queries.stored_token_ids(spark, tiny_dir).collect()) == list(
        expected_rows
    )
    counts = [
        (doc_id, len(texts[doc_id].encode()), len(seq) - 1, len(seq) > 513)
        for doc_id, seq in zip(texts, ids)
    ]
    assert sorted(queries.token_counts(spark, tiny_dir).collect()) == counts

    ids = {
        doc_id: [*reference_token_ids(word_vocabulary, text), 2]
        for doc_id, text in texts.items()
    }
    pieces = queries.packed_pieces(spark, tiny_dir).collect()
    assert all(
        row.ids_crc32 == checksum(ids[row.doc_id][row.start :][: row.length])
        for row in pieces
    )
    assert sum(row.length for row in pieces) == sum(map(len, ids.values()))


def test_shards_are_complete_and_balanced(spark, tiny_dir):
    sharded_df = queries.shuffled_shards(spark, tiny_dir)
    expected = [
        (n, len(text.encode()) + 8, zlib.crc32(text.encode()))
        for n, text in load_document_texts(tiny_dir).items()
    ]
    assert sorted(row[:3] for row in sharded_df.collect()) == expected
    sizes = collect_column(sharded_df.groupBy("shard").count(), "count")
    assert len(sizes) == 24 and max(sizes) - min(sizes) <= 1


def test_toxicity_f1_on_held_out_set(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = {
        row["doc_id"]: row["toxic"] for row in read_table_rows(data_dir, "labels")
    }
    scored_rows = queries.toxicity_scores(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in scored_rows
    )
    pairs = [
        (row.predicted, labels[row.doc_id])
        for row in scored_rows
        if row.held_out and row.doc_id in labels
    ]
    assert 2 * pairs.count((1, 1)) / sum(map(sum, pairs)) > 0.85


def test_contamination_matches_substring_search(spark, sample_dir):
    flagged_df = queries.benchmark_contamination(spark, sample_dir).filter(
        "contaminated"
    )
    assert set(collect_column(flagged_df, "doc_id")) == find_contaminated_doc_ids(
        load_document_texts(sample_dir), sample_dir
    )


def test_nearest_embeddings_recall(spark, sample_dir):
    vectors = {
        row["vec_id"]: np.array(row["embedding"])
        for row in read_table_rows(sample_dir, "embeddings")
    }

    def find_exact_knn(query_id):
        return sorted(
            vectors.keys() - {query_id},
            key=lambda n: np.linalg.norm(vectors[n] - vectors[query_id]),
        )[:10]

    expected = {
        (query_id, vec_id)
        for query_id in vectors
        if query_id % 100 == 0
        for vec_id in find_exact_knn(query_id)
    }
    actual = set(
        queries.nearest_embeddings(spark, sample_dir)
        .select("query_id", "vec_id")
        .collect()
    )
    assert len(actual) == len(expected) and len(actual & expected) >= 0.9 * len(
        expected
    )


def test_pipeline_applies_every_stage(
    spark, tiny_dir, word_vocabulary, tmp_path, monkeypatch
):
    pieces = corpus_pipeline.run(spark, tiny_dir, str(tmp_path)).collect()
    outputs = [
        pq.read_table(tmp_path / name) for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        output.column_names == pq.read_schema(table_path(tiny_dir, "documents")).names
        for output in outputs
    )
    non_toxic, line_deduped, near_deduped, decontaminated = (
        texts_by_id(output.to_pylist()) for output in outputs
    )

    dropped_ids = load_document_texts(tiny_dir).keys() - non_toxic.keys()
    assert dropped_ids and not any(
        row["doc_id"] in dropped_ids and not row["toxic"]
        for row in read_table_rows(tiny_dir, "labels")
    )
    assert line_deduped.keys() == non_toxic.keys() and line_deduped != non_toxic
    assert all(row["n_chars"] == len(row["text"]) for row in outputs[1].to_pylist())
    assert list(near_deduped) == [
        n
        for n, group in zip(
            line_deduped, brute_force_duplicate_groups(line_deduped.values(), 5)
        )
        if group[-1]
    ]
    assert near_deduped.keys() - decontaminated.keys() == find_contaminated_doc_ids(
        near_deduped, tiny_dir
    )
    lengths = {
        doc_id: len(reference_token_ids(word_vocabulary, text)) + 1
        for doc_id, text in decontaminated.items()
    }
    assert {row.doc_id: row.doc_tokens for row in pieces} == lengths

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, None) for name, _ in corpus_pipeline.STAGES]
    )
    assert corpus_pipeline.run(spark, tiny_dir, str(tmp_path)).count() == len(pieces)


def test_removes_benchmark_leaks_and_emptied_documents_after_line_dedup(
    spark, tmp_path
):
    item = "\n".join(
        [
            generate_text(6, "first"),
            generate_text(30, "inner"),
            "short line",
            generate_text(6, "last"),
        ]
    )
    corpus(spark, [item]).toDF("item_id", "text").write.parquet(
        table_path(tmp_path, "benchmark")
    )
    leaks = [
        f"{generate_text(20, seed)} {item} {generate_text(20, -seed)}"
        for seed in range(5)
    ]
    deduped_df = corpus_pipeline.remove_repeated_lines(
        spark, corpus(spark, [*leaks, *[generate_text(50, "copied")] * 5]), ""
    )
    assert collect_column(deduped_df.filter(contains("text", lit(item))), "doc_id") == [
        4
    ]
    assert collect_column(
        corpus_pipeline.remove_benchmark_leaks(spark, deduped_df, str(tmp_path)),
        "doc_id",
    ) == [9]


def test_edge_case_rows_pass_through_all_stages(spark, tiny_dir, odd_docs, tmp_path):
    docs_df = odd_docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, tiny_dir).write.parquet(f"{tmp_path}/{name}")
        docs_df = spark.read.parquet(f"{tmp_path}/{name}")
        assert docs_df.columns == odd_docs.columns
        assert sorted(
            map(tuple, docs_df.select("doc_id", "text").collect()), key=repr
        ) == sorted(EDGE_CASE_ROWS, key=repr)
    assert_columns_preserved(docs_df)
    assert corpus_pipeline.pack_documents(spark, docs_df, tiny_dir).filter(
        "start = 0"
    ).count() == len(EDGE_CASE_ROWS)


@pytest.mark.parametrize(
    "query",
    [
        queries.stored_token_ids,
        queries.token_counts,
        queries.toxicity_scores,
        queries.benchmark_contamination,
        queries.shuffled_shards,
        queries.nearest_embeddings,
        corpus_pipeline.run,
    ],
)
def test_empty_tables_give_empty_results(spark, tiny_dir, tmp_path, query):
    for name in TABLES:
        pq.write_table(
            pq.read_schema(table_path(tiny_dir, name)).empty_table(),
            table_path(tmp_path, name),
        )
    assert query(spark, str(tmp_path)).collect() == []
