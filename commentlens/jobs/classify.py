"""Label comments, videos or transcripts as configured by ``LabelSettings``, and save the labels.

In every job, the ``model`` argument overrides the model in the settings.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnotnull, lit, pmod, xxhash64

from commentlens.jobs.settings import LabelSettings
from commentlens.models import tasks
from commentlens.models.base import Model
from commentlens.operators import labeling
from commentlens.operators.refresh import with_latest_fetch
from commentlens.operators.selection import (
    limit_rows,
    filter_pending_rows,
    top_comments,
)
from commentlens.sources.tables import (
    SavedTable,
    read_table,
    require_columns,
    union_sources,
    with_row_no,
)
from commentlens.sources.workspace import materialize

log = logging.getLogger(__name__)

_COMMENT_COLUMNS = ("comment_id", "video_id", "text", "like_count")
_MAX_FILES_PER_TASK = 16
_PENDING_ROW_OFFSET_KEY = "unfinished_row_shift"


def classify(
    spark: SparkSession, settings: LabelSettings, model: Model | None = None
) -> DataFrame:
    """Label the top comments missing from the output, append them in batches, and return the full output table.

    Top comments are selected before processed rows are excluded, so reruns are idempotent. Rows with an unparseable
    reply count as processed; see ``retry_failed``. The model is loaded only if there are pending rows.

    Each appended row keeps its input row number in ``source_row_no``. Its ``row_no`` is the same, unless an offset
    is needed to place this run's row numbers above those already in the output.
    """
    comments_df = _read_input(spark, settings, _COMMENT_COLUMNS)
    task = settings.task(spark)
    output = SavedTable(spark, settings.output_file)
    output.publish()
    is_resumed, row_offset = output.exists(), 0
    pending_df = materialize(
        top_comments(comments_df, settings.comments_per_video).drop("place")
    )
    if is_resumed:
        existing_df = require_columns(
            output.read(), ["comment_id"], f"Cannot resume: the output at {output.path}"
        )
        pending_df = materialize(filter_pending_rows(pending_df, existing_df))
        row_offset = _get_row_offset(pending_df, existing_df, output.last_tag())
    pending_df = pending_df.withColumns(
        {"source_row_no": col("row_no"), "row_no": col("row_no") + row_offset}
    )

    n_pending = pending_df.count()
    if n_pending:
        model = model or settings.model(spark)
        n_batches = max(
            settings.min_saves,
            math.ceil(n_pending / (settings.chunk_size * settings.comments_per_prompt)),
        )
        for batch_no, batch_df in enumerate(
            _split_into_commit_batches(pending_df, n_batches), 1
        ):
            labels_df = labeling.classify_comments(
                batch_df, model, task, settings.comments_per_prompt
            )
            output.append(
                labels_df,
                tag=(
                    {_PENDING_ROW_OFFSET_KEY: row_offset}
                    if batch_no < n_batches
                    else None
                ),
            )
            log.info(
                "Finished save %d of %d for %d pending rows.",
                batch_no,
                n_batches,
                n_pending,
            )
    elif not is_resumed:
        output.append(labeling.create_empty_labels(pending_df))
    return output.read()


def refresh_labels(
    spark: SparkSession, settings: LabelSettings, model: Model | None = None
) -> DataFrame:
    """Overwrite the output rows with their latest text and like counts, relabelling only those whose text changed.

    The input requires ``fetched_at``. ``outcome`` is ``kept``, ``relabeled``, or ``gone`` (missing from the input).
    """
    fetches_df = with_row_no(
        read_table(
            spark,
            settings.input_file,
            ["comment_id", "text", "like_count", "fetched_at"],
        )
    )
    labels_df = read_table(
        spark, settings.output_file, ["row_no", "comment_id", "text", "like_count"]
    )
    refreshed_df = materialize(with_latest_fetch(labels_df, fetches_df))
    edited_df = refreshed_df.filter("outcome = 'relabeled'")
    if not edited_df.isEmpty():
        model = model or settings.model(spark)
        task = settings.task(spark)
        relabelled_df = labeling.classify_comments(
            edited_df, model, task, settings.comments_per_prompt
        )
        refreshed_df = union_sources(
            [refreshed_df.filter("outcome <> 'relabeled'"), relabelled_df]
        )
    return SavedTable(spark, settings.output_file).replace(refreshed_df)


def retry_failed(
    spark: SparkSession, settings: LabelSettings, model: Model | None = None
) -> DataFrame:
    """Retry failed rows with one comment per prompt, and overwrite the output with the merged result.

    One problematic comment invalidates the reply for its whole batch, and at temperature 0 that batch would fail again.
    """
    output = SavedTable(spark, settings.output_file)
    labels_df = read_table(
        spark, settings.output_file, ["row_no", "text", "raw_output"]
    )
    has_failed = isnotnull("raw_output")
    if "parse_status" in labels_df.columns:
        has_failed |= expr("coalesce(parse_status <> 'ok', false)")
    failed_df = labels_df.filter(has_failed)
    if failed_df.isEmpty():
        return labels_df
    retried_df = labeling.classify_comments(
        failed_df, model or settings.model(spark), settings.task(spark), batch_size=1
    )
    return output.replace(union_sources([labels_df.filter(~has_failed), retried_df]))


def classify_videos(
    spark: SparkSession, settings: LabelSettings, model: Model | None = None
) -> DataFrame:
    """Label each video from its combined top comments and overwrite the output."""
    comments_df = _read_input(spark, settings, _COMMENT_COLUMNS)
    task = settings.task(spark, tasks.label_group())
    labels_df = labeling.classify_groups(
        comments_df, model or settings.model(spark), task, settings.comments_per_video
    )
    return SavedTable(spark, settings.output_file).replace(labels_df)


def classify_transcripts(
    spark: SparkSession, settings: LabelSettings, model: Model | None = None
) -> DataFrame:
    """Label each input row from its full ``transcript`` and overwrite the output."""
    transcripts_df = _read_input(spark, settings, ["transcript"])
    labels_df = labeling.classify_transcripts(
        transcripts_df, model or settings.model(spark), settings.task(spark)
    )
    return SavedTable(spark, settings.output_file).replace(labels_df)


def _read_input(
    spark: SparkSession, settings: LabelSettings, required_columns: Sequence[str]
) -> DataFrame:
    return limit_rows(
        with_row_no(read_table(spark, settings.input_file, required_columns)),
        settings.row_limit,
    )


def _get_row_offset(
    pending_df: DataFrame, existing_df: DataFrame, last_tag: object
) -> int:
    """Return the ``row_no`` offset for pending rows. A resumed run reuses its offset to match an uninterrupted run."""
    if "row_no" not in existing_df.columns:
        return 0
    if isinstance(last_tag, dict) and _PENDING_ROW_OFFSET_KEY in last_tag:
        shifted_df = pending_df.select(
            (col("row_no") + last_tag[_PENDING_ROW_OFFSET_KEY]).alias("row_no")
        )
        if shifted_df.join(existing_df, "row_no", "left_semi").isEmpty():
            return last_tag[_PENDING_ROW_OFFSET_KEY]
    row_numbers_df = union_sources(
        [
            existing_df.selectExpr("row_no AS saved"),
            pending_df.selectExpr("row_no AS new"),
        ]
    )
    return row_numbers_df.selectExpr("greatest(max(saved) + 1 - min(new), 0)").first()[
        0
    ]


def _split_into_commit_batches(
    pending_df: DataFrame, n_batches: int
) -> list[DataFrame]:
    """Hash-partition by ``comment_id``. If a comment spanned batches, a restart would skip its uncommitted rows."""
    if n_batches == 1:
        return [pending_df]
    batched_df = pending_df.withColumn(
        "save_no", pmod(xxhash64("comment_id"), lit(n_batches))
    )
    if n_batches > _MAX_FILES_PER_TASK:
        batched_df = batched_df.hint("rebalance", "save_no")
    staged_df = materialize(batched_df, partition_by="save_no")
    return [
        staged_df.filter(f"save_no = {batch_no}").select(*pending_df.columns)
        for batch_no in range(n_batches)
    ]
