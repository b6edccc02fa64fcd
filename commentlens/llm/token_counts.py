"""Count tokens per document without storing the token ids."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, octet_length

from commentlens.llm.tokenization import Vocabulary, encoder_for
from commentlens.operators.partitioning import repartition_if_needed
from commentlens.sources.workspace import distribute_library


def with_token_counts(
    docs: DataFrame, vocabulary: Vocabulary, limit: int = 512
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) to every row.

    The Arrow UDF receives only the texts and returns only their token counts. It tokenizes in batches of similar byte
    size and splits long texts at safe boundaries, so the counts match those of the unsplit texts at any length.
    Large inputs are not shuffled.

    Null and empty texts have 0 bytes and 0 tokens. Duplicate rows are each counted, and empty input returns no rows.
    Other columns are preserved, including nulls, except that the three new columns overwrite any of the same name.
    """
    distribute_library(docs.sparkSession)

    @arrow_udf("bigint")
    def count_tokens(texts: pa.Array) -> pa.Array:
        return pa.array(encoder_for(vocabulary).lengths(texts))

    n_bytes = coalesce(octet_length("text"), lit(0)).cast("bigint")
    with_counts = repartition_if_needed(docs).withColumns(
        {"n_bytes": n_bytes, "n_tokens": count_tokens("text")}
    )
    return with_counts.withColumn("over_limit", col("n_tokens") > limit)
