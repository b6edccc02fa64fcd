"""Command-line interface: ``python -m commentlens COMMAND``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from commentlens.jobs.classify import (
    classify,
    classify_transcripts,
    classify_videos,
    refresh_labels,
    retry_failed,
)
from commentlens.jobs.explore import explore, summarize_charts
from commentlens.jobs.ingest import ingest_exports
from commentlens.jobs.profile import profile_corpus
from commentlens.jobs.report import REPORT_VIDEOS, report_from_files
from commentlens.jobs.screen import screen_in_chunks, screen_sources
from commentlens.jobs.settings import LabelSettings
from commentlens.models.detectors import StopWordDetector
from commentlens.models.engines import VllmEngine
from commentlens.models.hosted import HostedModel
from commentlens.models.offline import StoredReplies
from commentlens.operators.normalization import LANGUAGES
from commentlens.plans import AREAS, all_queries
from commentlens.session import get_session
from commentlens.sources.csv_files import COMMENT_COLUMNS, Source, read_sources
from commentlens.sources.tables import SavedTable, read_table
from commentlens.sources.word_lists import collect_stop_words

_CLASSIFY_JOBS = {
    "comments": classify,
    "videos": classify_videos,
    "transcripts": classify_transcripts,
    "failed": retry_failed,
    "edited": refresh_labels,
}
_QUERIES = all_queries([*AREAS, "with_models"])


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("commentlens").setLevel(logging.INFO)
    try:
        options.run(get_session(), options)
    except (FileNotFoundError, ValueError) as error:
        raise SystemExit(f"commentlens: {error}") from error


def _run_screen(spark: SparkSession, options: argparse.Namespace) -> None:
    """Drop short comments and spam from CSV files, and save the rest."""
    if options.replies:
        model = StoredReplies(
            read_table(spark, options.replies, ["comment_id", "reply"])
        )
    else:
        model = HostedModel(VllmEngine(options.model))
    common_args = (spark, options.sources, options.output, model)
    if options.chunk_size:
        clean_df = screen_in_chunks(
            *common_args, options.chunk_size, max_chars=options.max_chars
        )
    else:
        clean_df = screen_sources(*common_args, options.run_id, options.max_chars)
    print(f"{clean_df.count()} clean comments are in {options.output}.")


def _run_ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Incrementally load folders of CSV exports into one table, skipping malformed records."""
    print(
        f"{ingest_exports(spark, options.folders, options.output).count()} records are in {options.output}."
    )


def _run_classify(spark: SparkSession, options: argparse.Namespace) -> None:
    """Label each video's most-liked comments, resuming from an earlier run, or label videos or transcripts."""
    settings = LabelSettings.from_file(spark, options.settings)
    labels_df = _CLASSIFY_JOBS[options.what](spark, settings)
    print(f"{labels_df.count()} labelled rows are in {settings.output_file}.")


def _run_report(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write the HTML report of a label table."""
    paths = (options.labels, options.sources, options.output)
    report = report_from_files(
        spark, *paths, options.videos or None, options.rows_per_page
    )
    print(*report.pages, sep="\n")


def _run_profile(spark: SparkSession, options: argparse.Namespace) -> None:
    """Normalise one language's CSV files and describe their comment lengths."""
    sources = [Source(path, options.lang) for path in options.paths]
    comments_df = read_sources(spark, sources, COMMENT_COLUMNS, lenient=True)
    lemmas_df = (
        read_table(spark, options.lemmas, ["form", "lemma"]) if options.lemmas else None
    )
    if options.stop_words:
        stop_words = collect_stop_words(
            read_table(spark, options.stop_words, ["lang", "word"])
        )
    else:
        stop_words = StopWordDetector.bundled().stop_words
    profile_corpus(
        comments_df, options.lang, options.output, stop_words, lemmas_df
    ).summary.show()


def _run_explore(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compute and save the chart data for a table of classified videos."""
    summarize_charts(explore(read_table(spark, options.videos), options.output)).show(
        200, truncate=False
    )


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a predefined query over a folder of tables."""
    result_df = _QUERIES[options.name](spark, options.data_dir)
    (
        SavedTable(spark, options.output).replace(result_df)
        if options.output
        else result_df
    ).show(truncate=60)


def _parse_source(argument: str) -> Source:
    lang, _, path = argument.partition("=")
    if not path:
        raise argparse.ArgumentTypeError(f"expected LANG=PATH, not {argument!r}")
    return Source(path, lang)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="commentlens")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler, **kwargs) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, **kwargs
        )
        subparser.set_defaults(run=handler)
        return subparser

    screen = add_command("screen", _run_screen)
    screen.add_argument("sources", nargs="+", type=_parse_source, metavar="LANG=PATH")
    screen.add_argument("--output", required=True)
    screen.add_argument(
        "--run-id", help="skip the work if the output was written under this id"
    )
    screen.add_argument(
        "--chunk-size",
        type=int,
        help="save after this many records, and resume a stopped run",
    )
    screen.add_argument(
        "--max-chars", type=int, help="show the model only this much of each comment"
    )
    model_group = screen.add_mutually_exclusive_group(required=True)
    model_group.add_argument("--model", help="a small chat model for vLLM")
    model_group.add_argument(
        "--replies", help="a table of comment_id and reply, in place of a model"
    )

    ingest = add_command("ingest", _run_ingest)
    ingest.add_argument("folders", nargs="+", type=_parse_source, metavar="LANG=PATH")
    ingest.add_argument("--output", required=True)

    label = add_command("classify", _run_classify)
    label.add_argument("settings", help="a YAML or JSON file")
    label.add_argument(
        "--what",
        choices=_CLASSIFY_JOBS,
        default="comments",
        help="'failed' and 'edited' ask again",
    )

    report = add_command("report", _run_report)
    report.add_argument("labels")
    report.add_argument(
        "sources",
        nargs="+",
        type=_parse_source,
        metavar="LANG=PATH",
        help="CSV files of video metadata",
    )
    report.add_argument("--output", required=True)
    report.add_argument(
        "--videos",
        type=int,
        default=REPORT_VIDEOS,
        help="how many to show; 0 means all",
    )
    report.add_argument(
        "--rows-per-page", type=int, help="cut the report into pages of this length"
    )

    profile = add_command("profile", _run_profile)
    profile.add_argument("lang", choices=LANGUAGES)
    profile.add_argument("paths", nargs="+", metavar="PATH")
    profile.add_argument("--output", required=True)
    profile.add_argument(
        "--stop-words", help="a table of lang and word; by default Spark's own lists"
    )
    profile.add_argument("--lemmas", help="a table of form and lemma")

    charts = add_command("explore", _run_explore)
    charts.add_argument("videos")
    charts.add_argument("--output", required=True)

    query_help = "\n".join(
        f"{name}\n    {query_fn.__doc__.splitlines()[0]}"
        for name, query_fn in _QUERIES.items()
    )
    query = add_command(
        "query",
        _run_query,
        epilog=query_help,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    query.add_argument("name", choices=_QUERIES, metavar="NAME")
    query.add_argument("data_dir")
    query.add_argument("--output", help="also save the result here")
    return parser
