"""Collapse consecutively repeated phrases (tandem repeats).

Equivalent to ``REPEAT.sub(r"\\1", text)``, which tries every phrase length at every word and takes minutes on a long
single-line transcript. A repeat is a periodic run of tokens, so all such runs are found first with vectorised
operations (Main and Lorentz, 1984), and the regex is applied only where it will match. For short texts, it is faster
to compare the token sequences between occurrences of the same token.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import accumulate

import numpy as np

# Matches the shortest newline-free phrase followed by one or more whitespace-separated copies of itself.
REPEAT = re.compile(r"\b([^\n]+?)(?:\s+\1\b)+")

SHORT_TEXT_CHARS = 1_000

_TOKEN = re.compile(r"(\w+|[^\w\s]+)")
_WORD = re.compile(r"\w")
_BOUNDARY = re.compile(r"\b")
_WIDE_GAP = re.compile(r"\s(?<=\w\s)\s\s+(?=\w)")
_ANCHORS_PER_STEP = 200_000


def collapse(text: str) -> str:
    """Replace each repeat with its first occurrence in a single left-to-right pass."""
    gap_starts = (
        gap.start()
        for gap in _WIDE_GAP.finditer(text)
        if REPEAT.match(text, gap.start(), gap.end() + 1)
    )
    phrase_starts = (
        _find_candidate_starts(text)
        if len(text) <= SHORT_TEXT_CHARS
        else _find_repeat_starts(text)
    )
    output_parts, cursor = [], 0
    for start in sorted({*gap_starts, *phrase_starts}):
        if start >= cursor and (repeat := REPEAT.match(text, start)):
            output_parts.append(text[cursor : repeat.end(1)])
            cursor = repeat.end()
    return "".join(output_parts) + text[cursor:]


def _find_candidate_starts(text: str) -> Iterator[int]:
    """Yield the start offsets of each consecutively repeated token sequence and of its leading whitespace."""
    pieces = _TOKEN.split(text)
    tokens = pieces[1::2]
    end_offsets = list(accumulate(map(len, pieces)))
    positions_by_token = {}
    for i in reversed(range(len(tokens))):
        later_positions = positions_by_token.setdefault(tokens[i], [])
        if later_positions and any(
            tokens[i:j] == tokens[j : 2 * j - i] for j in reversed(later_positions)
        ):
            yield from (end_offsets[2 * i] - len(pieces[2 * i]), end_offsets[2 * i])
        later_positions.append(i)


def _find_repeat_starts(text: str) -> Iterator[int]:
    """Yield the start offset of each repeat containing a token. ``pieces`` alternates whitespace and tokens."""
    pieces = _TOKEN.split(text)
    offsets = [0, *accumulate(map(len, pieces))]
    is_interior = np.zeros(len(pieces), bool)
    for period, first, last in _find_periodic_runs(pieces):
        is_interior[first + 2 : last : 2] = True
        for token_idx in {first, last}:
            # A phrase starts at a token or its leading whitespace, and may include some trailing whitespace.
            for start in {offsets[token_idx - 1], offsets[token_idx]}:
                copy_start = offsets[token_idx + period] - (offsets[token_idx] - start)
                ends = (
                    range(offsets[token_idx + period - 1], copy_start)
                    if _BOUNDARY.match(text, start)
                    else ()
                )
                if ends and any(
                    _is_repeated_at(text, start, end, copy_start) for end in ends
                ):
                    yield start
    # Inside a run, a phrase and its copy have the same context, so the phrase must start and end with a word.
    for token_idx in np.flatnonzero(is_interior).tolist():
        if _WORD.match(pieces[token_idx]) and _WORD.match(pieces[token_idx - 2]):
            yield offsets[token_idx]


def _is_repeated_at(text: str, start: int, end: int, copy_start: int) -> bool:
    is_valid_phrase = (
        _BOUNDARY.match(text, copy_start + end - start)
        and text.find("\n", start, end) < 0
    )
    return bool(is_valid_phrase) and text.startswith(text[start:end], copy_start)


def _find_periodic_runs(pieces: list[str]) -> Iterator[tuple[int, int, int]]:
    """Yield ``(period, first, last)`` for each periodic run, all measured in elements of ``pieces``.

    Every token from ``first`` to ``last`` starts a phrase of length ``period`` that is immediately repeated. Anchors
    are spaced one period apart, so each such phrase covers one and only the anchors need to be checked.
    """
    vocab: dict[str | int, int] = {}
    # Phrases cannot span lines, so whitespace containing a newline gets a unique ID.
    piece_ids = [
        vocab.setdefault(i if "\n" in piece else piece, len(vocab))
        for i, piece in enumerate(pieces)
    ]
    levels = _build_rank_levels(np.array([*piece_ids, len(vocab)]))
    all_periods = np.arange(2, len(pieces) // 2 + 1, 2)
    n_anchors = (len(pieces) - 2) // all_periods
    anchor_offsets = np.cumsum(n_anchors) - n_anchors
    total_anchors = n_anchors.sum()
    for batch_start in range(0, total_anchors, _ANCHORS_PER_STEP):
        anchor_idx = np.arange(
            batch_start, min(batch_start + _ANCHORS_PER_STEP, total_anchors)
        )
        period_idx = np.searchsorted(anchor_offsets, anchor_idx, side="right") - 1
        period = all_periods[period_idx]
        anchor = 1 + (anchor_idx - anchor_offsets[period_idx]) * period
        is_match = levels[0][anchor] == levels[0][anchor + period]
        period = period[is_match]
        anchor = anchor[is_match]
        start, end = anchor.copy(), anchor.copy()
        for level, ranks in reversed(list(enumerate(levels))):
            end += (ranks[end] == ranks[end + period]) << level
            left_idx = np.maximum(start - (1 << level), 0)
            start -= (
                (start >= 1 << level) & (ranks[left_idx] == ranks[left_idx + period])
            ) << level
        first, last = start | 1, (end - period) | 1
        is_new_run = (first <= last) & (anchor - period < first)
        yield from zip(
            period[is_new_run].tolist(),
            first[is_new_run].tolist(),
            last[is_new_run].tolist(),
        )


def _build_rank_levels(piece_ids: np.ndarray) -> list[np.ndarray]:
    """Build prefix-doubling rank arrays: at level ``k``, positions share a rank if their next ``2**k`` pieces match.

    The last ID must be a unique sentinel. Doubling stops once all ranks are distinct.
    """
    levels = [piece_ids]
    while levels[-1].max() + 1 < len(piece_ids):
        shifted_ranks = np.roll(levels[-1], -(1 << len(levels) - 1))
        levels.append(
            np.unique(levels[-1] * len(piece_ids) + shifted_ranks, return_inverse=True)[
                1
            ]
        )
    return levels
