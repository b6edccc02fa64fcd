"""Tests for token encoding, counting, storage and packing against the reference tokenizers. Texts are synthetic."""

import io
import json
import math
import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from commentlens.llm import packing, tokenization
from commentlens.llm.elias_fano import EliasFano
from commentlens.llm.token_counts import with_token_counts
from commentlens.llm.token_store import TokenFile, read_token_store, write_token_store
from commentlens.llm.tokenization import Encoder, Vocabulary, iter_piece_offsets
from tests.helpers import get_executed_plan
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    corpus,
    reference_token_ids,
    generate_text,
    unpack_token_ids,
)

TEXT_FRAGMENTS = [
    *[
        "a",
        "the",
        "Σ",
        "İ",
        "'s",
        "'",
        "l",
        "7",
        "é",
        "́",
        "à",
        "😀",
        "。",
        "字",
        "<|endoftext|>",
        "<|startoftext|>",
    ],
    *[
        " ",
        " ",
        "\n",
        "\n",
        "\r",
        "\t",
        "\x0b",
        "\x1c",
        "\x00",
        "\x85",
        " ",
        " ",
        "　",
        ".",
        ",",
        "!",
    ],
]


def generate_edge_case_texts(count):
    rng = random.Random(0)
    return [
        "".join(rng.choices(rng.sample(TEXT_FRAGMENTS, 6), k=rng.randrange(25)))
        for _ in range(count)
    ]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@pytest.mark.parametrize(
    ("batch_bytes", "cache_bytes"), [(1 << 20, 1 << 20), (97, 2_000)]
)
def test_splitting_and_caching_preserve_token_ids(
    name, batch_bytes, cache_bytes, monkeypatch
):
    monkeypatch.setattr(tokenization, "CACHE_BYTES", cache_bytes)
    vocabulary = Vocabulary.load(name)
    texts = [None, *generate_edge_case_texts(6_000), "x" * 3_000, ""]
    encoder = Encoder(vocabulary, batch_bytes)
    expected = [reference_token_ids(vocabulary, text) for text in texts]
    column = pa.array(["sliced off", *texts])[1:]
    ids, end_offsets = encoder.encode(column, 70_000)
    assert encoder.cuts_texts
    assert [seq.tolist() for seq in np.split(ids, end_offsets[:-1])] == [
        [*seq, 70_000] for seq in expected
    ]
    assert encoder.lengths(column).tolist() == list(map(len, expected))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_reference_across_code_points(name):
    vocabulary = Vocabulary.load(name)
    texts = [f" a{char}b {char}.\n{char}," for char in map(chr, range(1, 0x600))]
    ids, _ = Encoder(vocabulary).encode(pa.array(texts), 0)
    assert ids.tolist() == [
        n for text in texts for n in [*reference_token_ids(vocabulary, text), 0]
    ]


def test_batch_byte_sizes_are_balanced_for_skewed_text_lengths():
    texts = [b"short one"] * 500 + [generate_text(20_000, 0).encode(), b"", b"end"]
    data = np.frombuffer(b"".join(texts), np.uint8)
    offsets = np.cumsum([0, *map(len, texts)])
    sizes = [
        bounds[-1] - bounds[0]
        for bounds in iter_piece_offsets(data, offsets, 1_000, cuts_texts=True)
    ]
    assert sum(sizes) == len(data) and all(980 <= size <= 1_020 for size in sizes)


@pytest.mark.parametrize("batch_bytes", [1 << 20, 97])
def test_sentencepiece_splitting_preserves_token_ids(batch_bytes):
    vocabulary = Vocabulary.load("piece_bpe_32k.model")
    metaspace_texts = [
        text.replace("l", "▁").replace("7", ";")
        for text in generate_edge_case_texts(2_000)
    ]
    texts = [
        None,
        "",
        " ",
        "▁",
        "a" + " " * 40 + "b ",
        "<s> <unk>",
        generate_text(20_000, 0),
        *generate_edge_case_texts(3_000),
        *metaspace_texts,
    ]
    expected = sentencepiece.SentencePieceProcessor(
        model_proto=vocabulary.content
    ).encode([t or "" for t in texts])
    encoder = Encoder(vocabulary, batch_bytes)
    column = pa.array(["sliced off", *texts])[1:]
    ids, end_offsets = encoder.encode(column, 2)
    assert encoder.cuts_texts
    assert [seq.tolist() for seq in np.split(ids, end_offsets[:-1])] == [
        [*seq, 2] for seq in expected
    ]
    assert encoder.lengths(column).tolist() == list(map(len, expected))
    assert encoder.lengths(column[:0]).tolist() == [] and encoder.lengths(
        column[:1]
    ).tolist() == [0]


def test_other_tokenizer_configs_encode_without_splitting(byte_vocabulary):
    config = json.loads(byte_vocabulary.content)
    texts = generate_edge_case_texts(300)
    config["pre_tokenizer"]["add_prefix_space"] = True
    prefix_vocab = Vocabulary(json.dumps(config).encode(), is_sentencepiece=False)
    assert Encoder(prefix_vocab, 50).lengths(pa.array(texts)).tolist() == [
        len(reference_token_ids(prefix_vocab, t)) for t in texts
    ]

    # Appending this protobuf field to a SentencePiece model enables remove_extra_whitespaces.
    whitespace_field = b"\x1a\x02\x20\x01"
    sp_vocab = Vocabulary(
        Vocabulary.load("piece_bpe_32k.model").content + whitespace_field,
        is_sentencepiece=True,
    )
    expected = sentencepiece.SentencePieceProcessor(
        model_proto=sp_vocab.content
    ).encode(texts)
    assert not Encoder(sp_vocab).cuts_texts
    assert Encoder(sp_vocab, 50).lengths(pa.array(texts)).tolist() == list(
        map(len, expected)
    )
    with pytest.raises(ValueError, match="neither"):
        Vocabulary.load("byte_bpe_50k.tiktoken")


def test_token_counts_for_edge_case_rows(odd_docs, byte_vocabulary):
    limit = len(reference_token_ids(byte_vocabulary, "Twice the same row."))
    counts_df = with_token_counts(odd_docs, byte_vocabulary, limit)
    lengths = [
        len(reference_token_ids(byte_vocabulary, text)) for _, text in EDGE_CASE_ROWS
    ]
    expected = [
        (doc_id, len((text or "").encode()), n, n > limit)
        for (doc_id, text), n in zip(EDGE_CASE_ROWS, lengths)
    ]
    result_df = counts_df.select("doc_id", "n_bytes", "n_tokens", "over_limit")
    assert Counter(result_df.collect()) == Counter(expected)
    assert get_executed_plan(result_df).count("count_tokens(") == 1
    assert_columns_preserved(counts_df, replaced=["n_tokens"])


@settings(deadline=None, database=None)
@given(st.lists(st.integers(-(2**63), 2**63 - 1)) | st.lists(st.integers(0, 20)))
def test_elias_fano_round_trip(values):
    stream = io.BytesIO(EliasFano.encode(sorted(values)).to_bytes() + b"rest")
    assert EliasFano.read(stream).select(range(len(values))).tolist() == sorted(values)
    assert stream.read() == b"rest"


def test_elias_fano_has_near_optimal_size_and_selects_across_large_gaps():
    rng = np.random.default_rng(0)
    offsets = np.cumsum(
        np.where(rng.random(50_000) < 1e-4, 3_000_000, rng.integers(1, 2_000, 50_000))
    )
    encoded = EliasFano.encode(offsets)
    ranks = rng.permutation(len(offsets))
    assert np.array_equal(encoded.select(ranks), offsets[ranks])
    assert (
        8 * len(encoded.to_bytes()) / len(offsets)
        < math.log2(offsets[-1] / len(offsets)) + 2.2
    )
    with pytest.raises(IndexError):
        encoded.select([len(offsets)])
    with pytest.raises(ValueError, match="never fall"):
        EliasFano.encode([2, 1])


def test_token_store_round_trips_edge_case_rows_in_id_order(
    spark, odd_docs, byte_vocabulary, tmp_path
):
    write_token_store(
        odd_docs, f"{tmp_path}/a store", byte_vocabulary, end_id=0, tokens_per_file=4
    )
    stored_rows = (
        read_token_store(spark, f"{tmp_path}/a store").orderBy("start").collect()
    )
    sorted_rows = sorted(
        EDGE_CASE_ROWS, key=lambda row: (row[0] is None, row[0] or 0, row[1] or "")
    )
    expected = [
        (doc_id, [*reference_token_ids(byte_vocabulary, text), 0])
        for doc_id, text in sorted_rows
    ]
    assert [(row.doc_id, unpack_token_ids(row.ids)) for row in stored_rows] == expected
    assert [row.start + row.n_tokens for row in stored_rows] == list(
        accumulate(len(ids) for _, ids in expected)
    )
    with pytest.raises(FileExistsError):
        write_token_store(odd_docs, f"{tmp_path}/a store", byte_vocabulary, end_id=0)


def test_token_files_are_flat_arrays_with_random_access(
    spark, byte_vocabulary, tmp_path
):
    texts = {3 * i: generate_text(i % 9, i) for i in range(2_000)}
    write_token_store(
        corpus(spark, reversed(texts.items())),
        str(tmp_path),
        byte_vocabulary,
        end_id=50_256,
    )
    stored_ids = np.concatenate(
        [np.memmap(path, "<u2", "r") for path in sorted(tmp_path.glob("*.tokens"))]
    )
    assert stored_ids.tolist() == [
        n
        for text in texts.values()
        for n in [*reference_token_ids(byte_vocabulary, text), 50_256]
    ]

    (entry,) = (
        spark.read.parquet(f"{tmp_path}/manifest")
        .filter("3003 BETWEEN first_doc_id AND last_doc_id")
        .collect()
    )
    token_file = TokenFile(str(tmp_path), entry.name)
    assert token_file[token_file.find(3_003)].tolist() == [
        *reference_token_ids(byte_vocabulary, texts[3_003]),
        50_256,
    ]
    assert token_file.find(3_004) is None and len(token_file) == entry.n_documents

    (tmp_path / "tokens-of-a-lost-executor.tokens").write_bytes(b"half")
    assert read_token_store(spark, str(tmp_path)).count() == len(texts)


@pytest.mark.parametrize(
    ("length", "sequences_per_block"), [(7, 1), (100, 3), (4_096, 64)]
)
def test_packs_each_token_exactly_once(
    spark, odd_docs, word_vocabulary, monkeypatch, length, sequences_per_block
):
    monkeypatch.setattr(packing, "SEQUENCES_PER_BLOCK", sequences_per_block)
    extra_rows = [(i, generate_text(i % 60, i)) for i in range(100, 300)]
    docs_df = odd_docs.unionByName(corpus(spark, extra_rows), allowMissingColumns=True)
    packed_df = packing.pack_sequences(
        docs_df, word_vocabulary, end_id=2, sequence_length=length
    )
    sequences = sorted(packed_df.collect(), key=lambda row: row.sequence_id)
    assert [row.sequence_id for row in sequences] == list(range(len(sequences)))
    assert {(row.n_tokens, len(row.ids)) for row in sequences[:-1]} == {
        (length, 4 * length)
    }

    rebuilt_docs, position = [], 0
    for piece in sorted(
        packing.explode_sequence_pieces(packed_df).collect(),
        key=lambda row: (row.sequence_id, row.offset),
    ):
        if piece.start == 0:
            rebuilt_docs.append((piece.doc_id, piece.doc_tokens, []))
        doc_id, _, ids = rebuilt_docs[-1]
        assert (
            piece.doc_id,
            piece.start,
            piece.sequence_id * length + piece.offset,
        ) == (doc_id, len(ids), position)
        ids += unpack_token_ids(piece.ids)
        position += piece.length
    expected = [
        (doc_id, [*reference_token_ids(word_vocabulary, text), 2])
        for doc_id, text in EDGE_CASE_ROWS + extra_rows
    ]
    assert sorted(rebuilt_docs, key=repr) == sorted(
        ((doc_id, len(ids), ids) for doc_id, ids in expected), key=repr
    )


@pytest.mark.parametrize(
    ("n_docs", "last"), [(13, [2] * 5 + [9] * 3), (12, [2] * 4), (16, [2] * 8)]
)
def test_last_sequence_is_padded_unless_length_is_power_of_two(
    spark, word_vocabulary, n_docs, last
):
    packed_df = packing.pack_sequences(
        corpus(spark, [""] * n_docs), word_vocabulary, 2, sequence_length=8, pad_id=9
    )
    assert {
        row.sequence_id: unpack_token_ids(row.ids) for row in packed_df.collect()
    } == {0: [2] * 8, 1: last}
