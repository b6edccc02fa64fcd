"""Generate a test dataset with skewed keys and dirty values from a clean one. All injected values are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

from commentlens.sources.dataset import SCHEMAS, table_path

NON_NULLABLE_COLUMNS = {
    "raw_comments": {"row_no", "comment_id", "source_lang", "fetched_at"},
    "videos": {"row_no", "source_lang"},
    "transcripts": {"video_id"},
    "scored_videos": {"video_id"},
    "labeled_comments": {"row_no", "comment_id", "video_id"},
    "screen_replies": {"comment_id"},
    "batch_replies": {"batch_id", "replied_at", "comment_ids"},
    "group_replies": {"reply_id", "video_id"},
    "transcript_replies": {"reply_id", "video_id"},
}
TABLES_WITHOUT_KEY = ("transcripts", "scored_videos", "stop_words")

TEXTS = [
    "",
    " \u00a0\u3000\n",
    'the AI said "no"\n2. "music and art"\r\n3. "a deepfake" \\',
    "<b>robots &amp; jobs</b> are the the the end \\n of it",
    "write to bob@Mail.example or www.shop.example, www.www.shop.example and a.b.example.",
    "\ufeffnão não é ﬁcção™ 3.14 𝐚b.example x²y.example\r",
    "NA",
]
TIMES = [
    "2024-01-31T23:30:00-03:00",
    "2024-03-01T00:10:00.123456789+05:30",
    "2023-02-29T10:00:00Z",
    "2024-05-05",
    "",
]
LISTS = [
    [],
    [None],
    ["", " creativity", "creativity", "creativity", None],
    ["AI", "ai", "É", "é", "😀", "\uff21"],
]
SCORES = [float("nan"), float("inf"), float("-inf"), 0.0, 1.0]
EDGE_CASE_VALUES = {
    "text": TEXTS,
    "transcript": TEXTS,
    "title": TEXTS,
    "channel_title": TEXTS,
    "reply": TEXTS,
    "published_at": TIMES,
    "like_count": [-5, 0, 2**40],
    "topics": LISTS,
    "keywords": LISTS,
    "comment_ids": [[], [None, "twice", "twice"]],
    "source_lang": ["es"],
    "raw_output": [""],
    "conf_total": SCORES,
    "conf_rationale": SCORES,
}


def write_edge_case_tables(source_dir, target_dir):
    """Copy the tables with random nulls, edge-case values and key skew injected.

    About a third of the rows share one ``video_id``, and about a fifth share one ``comment_id``.
    """
    rng = random.Random(7)
    hot_key_row = pq.read_table(table_path(source_dir, "labeled_comments")).to_pylist()[
        0
    ]
    for table_name in SCHEMAS:
        table = pq.read_table(table_path(source_dir, table_name))
        rows = table.to_pylist()
        if table_name in NON_NULLABLE_COLUMNS:
            rows = [
                _inject_edge_cases(row, table_name, hot_key_row, rng) for row in rows
            ]
        if table_name in TABLES_WITHOUT_KEY:
            rows += rng.choices(rows[:3], k=len(rows) // 2)
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema),
            table_path(target_dir, table_name),
            row_group_size=100,
        )
    return str(target_dir)


def _inject_edge_cases(row, table_name, hot_key_row, rng):
    for column in row:
        random_value = rng.random()
        if random_value < 0.05 and column not in NON_NULLABLE_COLUMNS[table_name]:
            row[column] = None
        elif random_value < 0.15 and column in EDGE_CASE_VALUES:
            row[column] = rng.choice(EDGE_CASE_VALUES[column])
    if "row_no" in row:
        row["row_no"] = row["row_no"] * 2**33 + 1
    if "video_id" in row and rng.random() < 1 / 3:
        row["video_id"] = hot_key_row["video_id"]
    if "comment_id" in row and table_name != "screen_replies" and rng.random() < 1 / 5:
        row["comment_id"] = hot_key_row["comment_id"]
    return row
