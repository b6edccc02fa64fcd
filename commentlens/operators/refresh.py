"""Compare saved labels with the most recently fetched version of each comment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from commentlens.operators.partitioning import lookup_join


def with_latest_fetch(labels: DataFrame, fetches: DataFrame) -> DataFrame:
    """Update each labelled row's ``text`` and ``like_count`` from its comment's latest fetch and add ``outcome``.

    The outcome is ``gone`` if there is no matching fetch, ``kept`` if the text is unchanged, otherwise ``relabeled``.
    """
    latest = fetches.groupBy("comment_id").agg(
        expr("max_by(struct(text, like_count), struct(fetched_at, row_no)) AS _now")
    )
    updates = {
        name: expr(f"if(_now IS NULL, {name}, _now.{name})")
        for name in ("text", "like_count")
    }
    outcome = expr(
        "CASE WHEN _now IS NULL THEN 'gone' WHEN text <=> _now.text THEN 'kept' ELSE 'relabeled' END"
    )
    joined = lookup_join(labels, latest, "comment_id", "row_no").withColumn(
        "outcome", outcome
    )
    return joined.withColumns(updates).select(
        *labels.drop("outcome").columns, "outcome"
    )
