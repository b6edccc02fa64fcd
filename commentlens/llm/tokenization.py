"""Tokenize Arrow text columns in batches of similar byte size, producing the same ids as the tokenizer library."""

from __future__ import annotations

import json
import os
import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import chain, pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

BATCH_BYTES = 4 << 20
CACHE_BYTES = 24 << 20
PIECES_PER_CALL = 1_000

# Pre-tokenizer pattern for vocabularies that use end-of-word markers and drop whitespace.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# A space or newline, then Latin, Greek or Cyrillic letters that remain letters after lowercasing and NFC normalization.
_PLAIN_WORD = "^[ \n][A-Za-zÀ-ÖØ-öø-įı-ſΑ-ΡΣ-ώЀ-џ]+$"
_SPACE_AS_BYTE_LEVEL = "Ġ"
_SPACE_AS_PIECE = "▁"

# UTF-8 encodings of non-ASCII whitespace, as integers. U+180E was whitespace in earlier Unicode versions.
_WIDE_SPACES = [
    int.from_bytes(chr(c).encode(), "big")
    for c in range(0x80, 0x3001)
    if chr(c).isspace() or c == 0x180E
]
_OPENS_PIECE = np.isin(np.arange(256), list(b" \t\r\n,."))
_IS_LETTER = np.array([chr(code).isalpha() for code in range(256)])


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a tokenizer file. It is serialized with the tasks, so executors need no local copy."""

    content: bytes = field(repr=False)
    is_sentencepiece: bool

    @classmethod
    def load(cls, name: str, folder: str | None = None) -> Vocabulary:
        """Load a tokenizers ``.json`` or sentencepiece ``.model`` file from ``folder`` (default: ``TOKENIZER_DIR``)."""
        path = Path(folder or os.environ.get("TOKENIZER_DIR", ""), name)
        if path.suffix not in (".json", ".model"):
            raise ValueError(f"{path} is neither a .json nor a .model file.")
        return cls(path.read_bytes(), path.suffix == ".model")


class EncodedBatch(NamedTuple):
    """Consecutive documents, their concatenated token ids, and their boundary offsets from 0 to ``len(ids)``."""

    doc_ids: pa.Array
    ids: np.ndarray
    edges: np.ndarray


@lru_cache(maxsize=1)
def encoder_for(vocabulary: Vocabulary) -> Encoder:
    """Return this Python worker's encoder, which is reused across tasks along with its word cache."""
    return Encoder(vocabulary)


class Encoder:
    """Encodes full texts without BOS/EOS tokens, truncation or padding. Null texts are treated as empty.

    Texts are split at boundaries that no token can span, and the pieces are processed ``batch_bytes`` at a time, so
    batches stay small for both many short texts and one very long text. Most pieces are words, and each is tokenized
    only once while it remains in a cache limited to ``CACHE_BYTES``. If splitting is not known to be safe for a
    tokenizer, texts are passed to it unsplit.
    """

    def __init__(self, vocabulary: Vocabulary, batch_bytes: int = BATCH_BYTES):
        self._batch_bytes = batch_bytes
        self._library = (
            _SentencePieceBackend if vocabulary.is_sentencepiece else _TokenizersBackend
        )(vocabulary.content)
        self.cuts_texts, self.largest_id = (
            self._library.keeps_words_apart,
            self._library.largest_id,
        )
        self._known_pieces = pa.array([], pa.large_string())
        self._known_ids = pa.array([], pa.list_(pa.from_numpy_dtype(self.id_type())))

    def id_type(self, end_id: int = 0) -> np.dtype:
        """Return uint16 if it can hold every token id and ``end_id``, otherwise uint32."""
        return np.dtype("<u2" if max(self.largest_id, end_id) < 1 << 16 else "<u4")

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text without materializing its full id sequence."""
        lengths = np.zeros(len(texts), np.int64)
        for _, _, token_counts in self._batches(texts):
            lengths += token_counts
        return lengths

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` after each text, and the end offset of each text."""
        chunks = [np.zeros(0, self.id_type(end_id))]
        lengths = np.zeros(len(texts), np.int64)
        for ids, indices, token_counts in self._batches(texts):
            chunks.append(ids.take(indices).flatten().to_numpy())
            lengths += token_counts
        return np.insert(np.concatenate(chunks), np.cumsum(lengths), end_id), np.cumsum(
            lengths + 1
        )

    def runs(
        self, docs: pa.RecordBatch, end_id: int, n_tokens: int
    ) -> Iterator[EncodedBatch]:
        """Lazily encode ``doc_id`` and ``text`` rows into batches of about ``n_tokens``, keeping documents whole."""
        for chunk_start, chunk_stop in batch_document_ranges(
            _bytes_and_offsets(docs["text"])[1], self._batch_bytes
        ):
            ids, end_offsets = self.encode(docs["text"][chunk_start:chunk_stop], end_id)
            offsets = np.concatenate([[0], end_offsets])
            for start, stop in batch_document_ranges(offsets, n_tokens):
                bounds = offsets[start : stop + 1]
                yield EncodedBatch(
                    docs["doc_id"][chunk_start + start : chunk_start + stop],
                    ids[bounds[0] : bounds[-1]],
                    bounds - bounds[0],
                )

    def _batches(
        self, texts: pa.Array
    ) -> Iterator[tuple[pa.ListArray, np.ndarray, np.ndarray]]:
        """Yield each batch's token ids per distinct piece, dictionary index per piece, and token count per text."""
        data, offsets = _bytes_and_offsets(self._library.prepared(texts))
        for piece_offsets in iter_piece_offsets(
            data,
            offsets,
            self._batch_bytes,
            self.cuts_texts,
            self._library.cuts_only_at_spaces,
        ):
            pieces = pa.LargeStringArray.from_buffers(
                len(piece_offsets) - 1, pa.py_buffer(piece_offsets), pa.py_buffer(data)
            )
            dict_encoded = pieces.dictionary_encode()
            ids = self._ids_of(dict_encoded.dictionary)
            indices = dict_encoded.indices.to_numpy()
            token_offsets = np.concatenate(
                [[0], np.cumsum(ids.value_lengths().to_numpy()[indices])]
            )
            text_boundaries = np.searchsorted(
                piece_offsets, offsets.clip(piece_offsets[0], piece_offsets[-1])
            )
            yield ids, indices, np.diff(token_offsets[text_boundaries])
        pa.default_memory_pool().release_unused()

    def _ids_of(self, pieces: pa.Array) -> pa.ListArray:
        """Return token ids for distinct pieces. A full cache is reset to these pieces, which include the common words."""
        piece_indices = (
            pc.index_in(self._known_pieces, value_set=pieces).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(piece_indices >= 0)
        cache_indices = np.full(len(pieces), -1)
        cache_indices[piece_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        is_plain_word = (
            np.array(pc.match_substring_regex(pieces.take(misses), _PLAIN_WORD))
            & self.cuts_texts
        )
        word_indices = misses[is_plain_word]
        other_indices = misses[~is_plain_word]
        misses = np.concatenate([word_indices, other_indices])
        cache_indices[misses] = len(self._known_pieces) + np.arange(len(misses))

        new_ids = [
            *self._asked(self._library.encode_words, pieces.take(word_indices)),
            *self._asked(self._library.encode, pieces.take(other_indices)),
        ]
        self._known_pieces = pa.concat_arrays([self._known_pieces, pieces.take(misses)])
        self._known_ids = pa.concat_arrays([self._known_ids, *new_ids])
        ids = self._known_ids.take(cache_indices)
        if self._known_pieces.nbytes + self._known_ids.nbytes > CACHE_BYTES:
            self._known_pieces, self._known_ids = pieces, ids
        return ids

    def _asked(
        self, encode: Callable[[list[str]], list[list[int]]], pieces: pa.Array
    ) -> Iterator[pa.ListArray]:
        for start in range(0, len(pieces), PIECES_PER_CALL):
            ids = encode(
                pieces.slice(start, PIECES_PER_CALL)
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            yield pa.ListArray.from_arrays(
                offsets,
                np.fromiter(chain.from_iterable(ids), self.id_type(), offsets[-1]),
            )


class _SentencePieceBackend:
    cuts_only_at_spaces = True

    def __init__(self, content: bytes):
        self._processor = sentencepiece.SentencePieceProcessor(model_proto=content)
        self.keeps_words_apart = _supports_space_splits(self._processor)
        self.largest_id = self._processor.vocab_size() - 1

    def prepared(self, texts: pa.Array) -> pa.Array:
        """Prepend the model's dummy prefix explicitly, so that every piece of a split text starts with a space."""
        if not self.keeps_words_apart:
            return texts
        normalized = pc.replace_substring(texts, _SPACE_AS_PIECE, " ")
        return pc.if_else(
            pc.equal(normalized, ""),
            normalized,
            pc.binary_replace_slice(normalized, 0, 0, " "),
        )

    def encode(self, texts: list[str]) -> list[list[int]]:
        if not self.keeps_words_apart:
            return self._processor.encode(texts, num_threads=1)
        space_ids = [self._processor.piece_to_id(_SPACE_AS_PIECE)]
        return [
            ids or space_ids
            for ids in self._processor.encode(
                [text[1:] for text in texts], num_threads=1
            )
        ]

    encode_words = encode


class _TokenizersBackend:
    cuts_only_at_spaces = False

    def __init__(self, content: bytes):
        # A task has one core, so the library's thread pool would only compete with other tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.keeps_words_apart = _supports_safe_splits(json.loads(content))
        self._tokenizer = tokenizers.Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._to_bytes = tokenizers.pre_tokenizers.ByteLevel(
            add_prefix_space=False, use_regex=False
        )
        self.largest_id = max(self._tokenizer.get_vocab().values())

    def prepared(self, texts: pa.Array) -> pa.Array:
        return texts

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """Encode plain words by normalizing them in bulk and calling the model directly, 5x as fast as ``encode``."""
        normalizer = self._tokenizer.normalizer
        tokenize = self._tokenizer.model.tokenize
        text = "".join(words).replace("\n", " ")
        ((byte_level_text, _),) = self._to_bytes.pre_tokenize_str(
            normalizer.normalize_str(text) if normalizer else text
        )
        ((probe, _),) = self._tokenizer.pre_tokenizer.pre_tokenize_str(" a")
        space_prefix, (newline_ids,) = probe.removesuffix("a"), self.encode(["\n"])
        return [
            (
                [token.id for token in tokenize(space_prefix + letters)]
                if word[0] == " "
                else newline_ids + [token.id for token in tokenize(letters)]
            )
            for word, letters in zip(
                words, byte_level_text.split(_SPACE_AS_BYTE_LEVEL)[1:], strict=True
            )
        ]


def iter_piece_offsets(
    data: np.ndarray,
    offsets: np.ndarray,
    batch_bytes: int,
    cuts_texts: bool,
    only_at_spaces: bool = False,
) -> Iterator[np.ndarray]:
    """Yield the byte offsets of the piece boundaries in each batch of about ``batch_bytes``, including both ends."""
    start = offsets[0]
    n_batches = max(round((offsets[-1] - offsets[0]) / batch_bytes), 1)
    for low, high in pairwise(
        np.linspace(start, offsets[-1], n_batches + 1, dtype=np.int64)
    ):
        is_boundary = np.zeros(high - low + 1, bool)
        is_boundary[offsets[(offsets > low) & (offsets <= high)] - low] = True
        if cuts_texts:
            split_points = _find_safe_split_points(data, low + 1, high + 1)
            is_boundary[
                (
                    split_points[data[split_points] == ord(" ")]
                    if only_at_spaces
                    else split_points
                )
                - low
            ] = True
        piece_offsets = np.concatenate([[start], np.flatnonzero(is_boundary) + low])
        if len(piece_offsets) > 1:
            yield piece_offsets
            start = piece_offsets[-1]


def _find_safe_split_points(data: np.ndarray, start: int, stop: int) -> np.ndarray:
    """Return the offsets where a whitespace run begins, or where a comma or period follows a Latin-1 letter."""
    candidates = np.flatnonzero(_OPENS_PIECE[data[start:stop]]) + start
    prev_byte = data[candidates - 1]
    is_accented = (data.take(candidates - 2, mode="clip") == 0xC3) & _IS_LETTER[
        prev_byte | 0x40
    ]
    is_safe = np.where(
        data[candidates] <= 0x20,
        prev_byte > 0x20,
        np.where(prev_byte < 0x80, _IS_LETTER[prev_byte], is_accented),
    )
    multibyte = np.flatnonzero(is_safe & (prev_byte >= 0x80))
    last_bytes = sum(
        data.take(candidates[multibyte] - 1 - i, mode="clip").astype(np.int32) << 8 * i
        for i in range(3)
    )
    is_safe[multibyte] = ~(
        np.isin(last_bytes, _WIDE_SPACES) | np.isin(last_bytes & 0xFFFF, _WIDE_SPACES)
    )
    return candidates[is_safe]


def _bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    texts = (texts.fill_null("") if texts.null_count else texts).cast(pa.large_string())
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return np.frombuffer(data or b"", np.uint8, offsets[-1]), offsets


def _supports_safe_splits(config: dict) -> bool:
    """Return whether every step of the tokenizer processes the two sides of a safe split point independently."""

    def get_steps(stage: dict | None, key: str) -> list[dict]:
        return stage.get(key, [stage]) if stage else []

    def is_safe_normalizer(step: dict) -> bool:
        collapses_whitespace = step == {
            "type": "Replace",
            "pattern": {"Regex": r"\s+"},
            "content": " ",
        }
        return collapses_whitespace or step["type"] in ("NFC", "Lowercase")

    def is_safe_added_token(token: dict) -> bool:
        depends_on_context = token["lstrip"] or token["rstrip"] or token["single_word"]
        can_match_in_word = token["content"].isalpha()
        return (
            not (depends_on_context or can_match_in_word)
            and not _OPENS_PIECE[list(token["content"].encode())].any()
        )

    first, *rest = get_steps(config.get("pre_tokenizer"), "pretokenizers") or [{}]
    is_byte_level = (
        first.get("type") == "ByteLevel"
        and first.get("use_regex", True)
        and not first["add_prefix_space"]
    )
    is_word_split = first == {
        "type": "Split",
        "pattern": {"Regex": WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    }
    return (
        (
            is_byte_level
            and not rest
            or is_word_split
            and [step["type"] for step in rest] == ["ByteLevel"]
        )
        and all(
            map(is_safe_normalizer, get_steps(config.get("normalizer"), "normalizers"))
        )
        and all(map(is_safe_added_token, config.get("added_tokens", [])))
        and not config["model"].get("dropout")
    )


def _supports_space_splits(processor: sentencepiece.SentencePieceProcessor) -> bool:
    """Return whether the model's normalization only adds a leading space and no piece spans a word boundary."""
    all_chars = "".join(
        map(chr, chain(range(1, 0xD800), range(0xE000, sys.maxunicode + 1)))
    )
    probe = f"  {all_chars}  a "
    pieces = processor.id_to_piece(list(range(processor.vocab_size())))
    return (
        processor.normalize(probe) == f" {probe}".replace(" ", _SPACE_AS_PIECE)
        and _SPACE_AS_PIECE in pieces
        and not any(
            _SPACE_AS_PIECE in piece.lstrip(_SPACE_AS_PIECE) for piece in pieces
        )
        # BPE merge ranks are integers. A unigram model sums its scores, so rounding could change a tie-break after a split.
        and all(
            processor.get_score(piece_id).is_integer()
            for piece_id in range(len(pieces))
        )
    )


def pack_ids(ids: np.ndarray, edges: np.ndarray) -> pa.BinaryArray:
    """Pack the ids between consecutive offsets in ``edges`` as little-endian uint32, the format of ``ids`` columns."""
    data = pa.py_buffer(ids[edges[0] : edges[-1]].astype("<u4"))
    offsets = pa.array(4 * (edges - edges[0])).cast(pa.int32()).buffers()[1]
    return pa.Array.from_buffers(pa.binary(), len(edges) - 1, [None, offsets, data])


def batch_document_ranges(
    edges: np.ndarray, n_tokens: int
) -> Iterator[tuple[int, int]]:
    """Group the documents delimited by ``edges`` into index ranges of about ``n_tokens``, never splitting a document."""
    starts = np.flatnonzero(np.diff(edges[:-1] // n_tokens, prepend=-1)).tolist()
    return zip(starts, [*starts[1:], len(edges) - 1])
