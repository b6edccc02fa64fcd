"""Brute-force reference implementations of the operators that cannot be expressed in SQL."""

import csv
import io
import json
import re
import unicodedata
from collections import Counter, defaultdict
from itertools import groupby

import numpy as np

from tests.helpers import read_table_rows

# Unoptimised versions of the regexes that define text normalisation.
DOMAIN = r"\b(?:[a-z0-9-]+\.)+[a-z]{2,}\b"
URL = r"https?://\S+|www\.\S+"
EMAIL = r"\b[a-z0-9._%+-]+@[a-z0-9.-]+\.[a-z]{2,}\b"
NON_ASCII = r"[^\x00-\x7f]"
PUNCTUATION = r"[^a-zA-Z0-9\s]"
NUMBER = r"\b\d+\b"
REPEAT = r"\b([^\n]+?)(?:\s+\1\b)+"

INVALID_JSON = object()


def fold(text):
    return re.sub(NON_ASCII, "", unicodedata.normalize("NFKD", text))


def collapse(text):
    return re.sub(REPEAT, lambda match: match[1], text or "")


def domains(text):
    return list(Counter(re.findall(DOMAIN, (text or "").lower())))


def extract_hosts(text):
    return {domain.removeprefix("www.") for domain in domains(text)}


def clean_up_stages(text):
    """Return the lowercased text followed by the output of each cleaning step. Regex steps remove their matches."""
    steps = [URL, EMAIL, DOMAIN, fold, PUNCTUATION, NUMBER, collapse]
    stages = [(text or "").lower()]
    for step in steps:
        stages.append(
            step(stages[-1]) if callable(step) else re.sub(step, "", stages[-1])
        )
    return stages


def cleaned_words(text):
    return clean_up_stages(text)[-1].split()


def letter_words(text):
    return [
        "".join(chars)
        for is_letter, chars in groupby((text or "").lower(), str.isalpha)
        if is_letter
    ]


class Lexicon:
    """Text normalisation and language detection based on a dataset's stop words and lemmas."""

    def __init__(self, data_dir, protected_words=frozenset()):
        self.lists = defaultdict(set)
        for row in read_table_rows(data_dir, "stop_words"):
            self.lists[row["lang"]].add(row["word"])
        self.dropped = {
            "en": self.lists["en"],
            "pt": set(map(fold, self.lists["pt"] - protected_words)),
        }
        self.lemmas = {
            "en": {
                row["form"]: row["lemma"] for row in read_table_rows(data_dir, "lemmas")
            },
            "pt": {},
        }

    def terms(self, text, lang):
        return [
            self.lemmas[lang].get(word, word)
            for word in cleaned_words(text)
            if word not in self.dropped[lang]
        ]

    def language(self, text):
        if not (text or "").split():
            return None
        scores = Counter(
            lang
            for word in letter_words(text)
            for lang in self.lists
            if word in self.lists[lang]
        )
        return max(sorted(scores), key=scores.get, default="und")

    def word_counts(self, text, lang):
        n_terms = len(self.terms(text, lang))
        n_raw_words = len(text.split())
        return {
            "word_count": n_terms,
            "word_count_regular": n_raw_words,
            "word_count_delta": n_raw_words - n_terms,
        }


def parse_csv_records(text):
    """Return the header, the complete records, and whether the last record was truncated inside a quoted field."""
    records, is_truncated = [], False
    try:
        for record in csv.reader(
            io.StringIO(text.removeprefix("\ufeff"), newline=""), strict=True
        ):
            records += [record] if record else []
    except csv.Error:
        is_truncated = bool(records)
    return (records[0] if records else []), records[1:], is_truncated


def parse_exported_comments(export):
    header, records, _ = parse_csv_records(export["csv_text"])
    for record in records:
        if len(record) <= len(header):
            values = defaultdict(str, zip(header, record))
            likes_match = re.fullmatch(r"(-?[0-9]{1,18})(\.0)?", values["like_count"])
            yield {
                "file_name": export["file_name"],
                "source_lang": export["source_lang"],
                "like_count": likes_match and int(likes_match[1]),
                **{
                    name: values[name] or None
                    for name in ("video_id", "comment_id", "text", "published_at")
                },
            }


def audit_export(export):
    header, records, is_truncated = parse_csv_records(export["csv_text"])
    return {
        "file_name": export["file_name"],
        "source_lang": export["source_lang"],
        "n_records": len(records) + is_truncated,
        "n_loaded": sum(len(record) <= len(header) for record in records),
        "n_padded": sum(len(record) < len(header) for record in records),
        "n_too_long": sum(len(record) > len(header) for record in records),
        "n_unclosed": int(is_truncated),
    }


def payload(reply, open_brackets="[{", close_brackets="]}"):
    blocks = (reply or "").split("```", 2)
    if len(blocks) == 3:
        return blocks[1].removeprefix("json").strip()
    text = reply or ""
    starts = [text.index(bracket) for bracket in open_brackets if bracket in text]
    ends = [
        text.rindex(bracket) + 1 for bracket in close_brackets if bracket in text
    ] + [0]
    return (text[starts[0] : ends[0]] if starts else text).strip()


def parse_strict_json(text):
    try:
        return json.loads(text, parse_constant=int)
    except ValueError:
        return INVALID_JSON


def parse_reply_json(reply):
    parsed = parse_strict_json(payload(reply))
    kind = (
        "invalid"
        if parsed is INVALID_JSON
        else {list: "list", dict: "object"}.get(type(parsed), "scalar")
    )
    return {
        "payload": payload(reply),
        "kind": kind,
        "n_elements": len(parsed) if kind == "list" else None,
    }


def labels(answer):
    fields = defaultdict(list, answer if isinstance(answer, dict) else {})

    def as_string_list(value):
        return (
            value
            if isinstance(value, list)
            and all(isinstance(entry, str) for entry in value)
            else []
        )

    return {
        **{name: as_string_list(fields[name]) for name in ("keywords", "topics")},
        **{
            name: fields[name] is True
            for name in ("is_ai_related", "is_ai_generated_content")
        },
    }


def aligned_answers(batch):
    parsed = parse_strict_json(payload(batch["reply"]))
    answers = dict(enumerate(parsed, 1)) if isinstance(parsed, list) else {}
    for position, comment_id in enumerate(batch["comment_ids"], 1):
        error_flags = {
            "unparsed": not isinstance(parsed, list),
            "missing": position not in answers,
            "invalid": not isinstance(answers.get(position), dict),
        }
        yield {
            "batch_id": batch["batch_id"],
            "place": position,
            "comment_id": comment_id,
            **labels(answers.get(position)),
            "parse_status": next(
                (status for status, is_set in error_flags.items() if is_set), "ok"
            ),
            "raw_output": (
                (batch["reply"] or "").strip()[:200]
                if error_flags["unparsed"]
                else None
            ),
        }


def parse_group_answer(reply):
    parsed = parse_strict_json(payload(reply, "{", "}"))
    if isinstance(parsed, dict):
        return {**labels(parsed), "parse_status": "ok", "raw_output": None}
    return {
        **labels(None),
        "parse_status": "unparsed",
        "raw_output": (reply or "").strip()[:200],
    }


def connected_components(node_groups):
    """Map each node to the set of nodes in its connected component."""
    components = {}
    for nodes in node_groups:
        merged = set(nodes).union(*(components.get(node, ()) for node in nodes))
        components.update(dict.fromkeys(merged, merged))
    return components


def pagerank(edge_weights):
    """Return each node's degree, weighted degree and PageRank by solving the linear system for ``{(a, b): weight}``."""
    nodes = sorted({node for edge in edge_weights for node in edge})
    index = {node: position for position, node in enumerate(nodes)}
    matrix = np.zeros((len(nodes), len(nodes)))
    for (a, b), weight in edge_weights.items():
        matrix[index[a], index[b]] = matrix[index[b], index[a]] = weight
    ranks = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * matrix / matrix.sum(0),
        np.full(len(nodes), 0.15 / len(nodes)),
    )
    return {
        node: (np.count_nonzero(row), row.sum(), rank)
        for node, row, rank in zip(nodes, matrix, ranks)
    }
