"""SimHash fingerprinting of word windows and Hamming distance search, using built-in Spark expressions."""

from __future__ import annotations

import math
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from commentlens.llm.corpus import long_array
from commentlens.sources.tables import union_sources

MAX_WIDTH = 63
MAX_BROADCAST_KEYS = 1_000_000

_DIGITS = [f"digit_{i}" for i in range(MAX_WIDTH.bit_length())]
_VOTES_PER_STEP = 21


def with_fingerprint(windows: DataFrame, max_width: int) -> DataFrame:
    """Replace the 64-bit word ``hashes`` with the SimHash ``fingerprint`` of ``width`` words beginning at ``start``.

    Each fingerprint bit is a majority vote over the window's word hashes (Charikar, 2002). Widths must be odd, to
    avoid ties, and at most ``max_width``. A tree of bitwise full adders counts the votes for all 64 bits in parallel.
    This takes a few hundred operations per window in generated code, with no shuffle or per-vote explode.
    """
    if max_width > MAX_WIDTH:
        raise ValueError(f"A window has at most {MAX_WIDTH} words.")
    passthrough_cols = [name for name in windows.columns if name != "hashes"]
    # Bias the counters so that the most significant bit is set exactly when the votes reach a majority.
    bias = f"({MAX_WIDTH} - width) div 2"
    counters = windows.selectExpr(
        "*", *(f"-({bias} >> {n} & 1) AS {name}" for n, name in enumerate(_DIGITS))
    )
    for offset in range(0, max_width, _VOTES_PER_STEP):
        positions = range(offset, min(offset + _VOTES_PER_STEP, max_width))
        counters = _accumulate_bit_counts(
            _split_codegen_method(counters) if offset else counters,
            windows.columns,
            positions,
        )
    return _split_codegen_method(
        counters.selectExpr(*passthrough_cols, f"{_DIGITS[-1]} AS fingerprint")
    )


def _split_codegen_method(rows: DataFrame) -> DataFrame:
    """Insert a no-op generator over all columns to make Spark's codegen start a new method.

    The adders for a full window exceed the JVM's method size limit for JIT compilation, and interpreting is far slower.
    """
    return rows.select(inline(array(struct("*"))))


def _accumulate_bit_counts(
    counters: DataFrame, passthrough_cols: list[str], positions: range
) -> DataFrame:
    """Add the hashes at ``positions`` in each window to its bit-sliced counters (one column per binary digit)."""
    votes = {
        f"vote_{n}": f"if({n} < width, coalesce(get(hashes, start + {n}), 0L), 0L)"
        for n in positions
    }
    inputs = {**{name: f"coalesce({name}, 0L)" for name in _DIGITS}, **votes}
    counters = counters.selectExpr(
        *passthrough_cols, *(f"{expr} AS {name}" for name, expr in inputs.items())
    )
    digits = [[_DIGITS[0], *votes], *([name] for name in _DIGITS[1:])]
    while any(len(operands) > 1 for operands in digits):
        digits, layer_exprs = _adder_layer(digits)
        counters = counters.selectExpr(*passthrough_cols, *layer_exprs)
    return counters.selectExpr(
        *passthrough_cols,
        *(f"{operand} AS {name}" for (operand,), name in zip(digits, _DIGITS)),
    )


def _adder_layer(digits: list[list[str]]) -> tuple[list[list[str]], list[str]]:
    """Build one 3:2 carry-save adder layer. Return the remaining operands per digit and their SQL expressions."""
    remaining = [[] for _ in range(len(digits) + 1)]
    expressions = []
    for digit, operands in enumerate(digits):
        if len(operands) == 2 and all(len(lower) == 1 for lower in digits[:digit]):
            operands = [*operands, "0L"]
        n_leftover = len(operands) % 3
        remaining[digit] += operands[:n_leftover]
        expressions += operands[:n_leftover]
        for a, b, c in zip(
            operands[n_leftover::3],
            operands[n_leftover + 1 :: 3],
            operands[n_leftover + 2 :: 3],
        ):
            remaining[digit].append(f"{a}s")
            remaining[digit + 1].append(f"{a}c")
            expressions += [
                f"{a} ^ {b} ^ {c} AS {a}s",
                f"({a} & {b}) | ({c} & ({a} | {b})) AS {a}c",
            ]
    return remaining[:-1], expressions


def hamming_join(
    windows: DataFrame, reference: DataFrame, radius: int, n_blocks: int
) -> DataFrame:
    """Join windows to ``reference`` rows of the same ``width`` within ``radius`` bits, adding the Hamming ``distance``.

    ``reference`` is a materialized table with a ``known_fingerprint`` column. The join uses multi-index hashing
    (Norouzi et al., 2012): two fingerprints within the radius differ by at most ``radius // n_blocks`` bits in at least
    one of ``n_blocks`` blocks, so indexing every variant of each reference block with up to that many bit flips finds
    all matches. A pair is returned once per matching block.

    The index is broadcast in chunks of about ``MAX_BROADCAST_KEYS`` keys, with one scan of ``windows`` per chunk.
    """
    if not 2 <= n_blocks <= 64 or radius < 0:
        raise ValueError("The search needs 2 to 64 blocks and a radius of 0 or more.")
    block_bits = 64 // n_blocks
    flip_masks = [
        sum(1 << bit for bit in bits)
        for n_bits in range(radius // n_blocks + 1)
        for bits in combinations(range(block_bits), n_bits)
    ]
    blocks = explode(sequence(lit(0), lit(n_blocks - 1)))
    probes = (
        windows.withColumn("block", blocks)
        .withColumn("key", _block_key("fingerprint", block_bits))
        .drop("block")
    )
    index = (
        reference.withColumn("block", blocks)
        .withColumn("change", explode(long_array(flip_masks)))
        .withColumn(
            "key", _block_key("known_fingerprint", block_bits).bitwiseXOR(col("change"))
        )
        .drop("block", "change", "width")
    )
    n_chunks = max(
        math.ceil(reference.count() * n_blocks * len(flip_masks) / MAX_BROADCAST_KEYS),
        1,
    )
    chunk_id = pmod(xxhash64(*index.columns), lit(n_chunks))
    pairs = [
        probes.join(broadcast(index.filter(chunk_id == i)), "key")
        for i in range(n_chunks)
    ]
    candidates = union_sources(pairs).withColumn(
        "distance", F.expr("bit_count(fingerprint ^ known_fingerprint)")
    )
    return candidates.filter(col("distance") <= radius).drop("key")


def _block_key(fingerprint_col: str, block_bits: int) -> Column:
    """Pack the window width, block index and block bits into a single join key."""
    bits = f"shiftrightunsigned({fingerprint_col}, block * {block_bits}) & {(1 << block_bits) - 1}L"
    return F.expr(f"shiftleft(bigint(width * 64 + block), 32) | ({bits})")
