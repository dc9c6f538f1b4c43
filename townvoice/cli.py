"""The command line: ``python -m townvoice <command> ...``."""

import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from townvoice.jobs.answers import Answerer, answer_questions, refresh_answers
from townvoice.jobs.changes import apply_changes
from townvoice.jobs.end_to_end import run_pipeline
from townvoice.jobs.gold import (
    build_gold_layer,
    open_directory,
    report_rows,
    write_chunks,
)
from townvoice.jobs.ingest import ingest_dump, validate_raw_tables
from townvoice.jobs.owner_pages import OwnerPages
from townvoice.jobs.portal import browse_portal, get_page
from townvoice.jobs.publication import publish_delivery
from townvoice.jobs.review_index import ReviewIndex
from townvoice.jobs.search import to_requests_df, text_search
from townvoice.jobs.vectors import (
    build_vector_stores,
    open_stores,
    refresh_vector_stores,
    verify_vector_store,
)
from townvoice.models.encoders import Encoder, word_encoder
from townvoice.operators.directory import search_businesses
from townvoice.operators.filtered_search import prefiltered_hits
from townvoice.operators.kpis import business_dashboard
from townvoice.operators.recall import TARGET_RECALL
from townvoice.operators.search import semantic_search
from townvoice.operators.search_variants import format_hits
from townvoice.operators.slicing import slice_corpus
from townvoice.schemas import (
    CORPORA,
    RAW_TABLE,
    REVIEW,
    REVIEWS,
    SEARCH_OPTIONS,
    TABLES,
)
from townvoice.session import build_session
from townvoice.settings import get_generator, get_sentence_model
from townvoice.sources.raw import read_layer
from townvoice.sources.stores import get_gold_table, get_vector_store
from townvoice.sources.tables import Table
from townvoice.streaming.arrivals import Schedule, await_all, read_parquet_stream
from townvoice.streaming.dashboard import stream_owner_pages
from townvoice.streaming.documents import stream_review_documents, stream_review_vectors

_ARGUMENT_HELP = {
    "dump_lines": "Parquet file or folder of delivered JSON lines",
    "raw_dir": "folder for the raw tables and the rejected lines",
    "business_changes": "Parquet file or folder of changes to listings",
    "review_changes": "Parquet file or folder of changes to reviews",
    "checkpoint": "shared folder from which the stream resumes",
    "businesses": "Parquet file or folder of raw listings",
    "reviews": "Parquet file or folder of raw reviews",
    "failures": "table for the ids of failing rows",
    "gold_dir": "folder of the gold tables",
    "chunk_dir": "folder of the chunk tables",
    "store_dir": "folder of the vector stores",
    "index_dir": "folder of an approximate review index",
    "questions": "Parquet file or folder with query_id and question",
    "pages_dir": "folder of the stored pages and their selector",
    "answers": "table in which answers are kept",
    "work_dir": "folder for everything that the run builds",
    "data_dir": "folder with the input tables as <name>.parquet",
}
_FEEDS = ("business_changes", "review_changes")
_ANSWER_COLUMNS = ("question", "answer", "source_ids", "error")


def _get_encoder(spark: SparkSession) -> Encoder:
    return get_sentence_model(spark) or word_encoder()


def _build_requests(spark: SparkSession, args: Namespace) -> DataFrame:
    questions = Table(spark, args.questions).read() if args.questions else args.question
    options = {name: getattr(args, name) for name in SEARCH_OPTIONS.names}
    return to_requests_df(spark, questions, **options)


def _read_input(spark: SparkSession, args: Namespace, name: str) -> DataFrame:
    return read_layer(spark, getattr(args, name), TABLES[name])


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Turn a delivery of JSON lines into raw tables."""
    for entity, name in RAW_TABLE.items():
        table, rejected = (
            Table(spark, f"{args.raw_dir}/{n}") for n in (name, f"rejected_{name}")
        )
        ingest_dump(_read_input(spark, args, "dump_lines"), entity, table, rejected)
        report_rows(table)
        report_rows(rejected)


def validate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Check the raw tables."""
    return validate_raw_tables(
        spark, args.businesses, args.reviews, Table(spark, args.failures)
    )


def build_gold(spark: SparkSession, args: Namespace) -> DataFrame:
    """Turn the raw tables into gold documents."""
    return build_gold_layer(spark, args.businesses, args.reviews, args.gold_dir)


def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish the gold documents of the raw tables together with a delivery of JSON lines."""
    publish_delivery(
        spark, args.businesses, args.reviews, args.dump_lines, args.gold_dir
    )


def build_chunks(spark: SparkSession, args: Namespace) -> None:
    """Cut the gold documents into passages."""
    for corpus in CORPORA:
        documents = get_gold_table(spark, args.gold_dir, corpus).read()
        report_rows(write_chunks(documents, corpus, args.chunk_dir))


def build_stores(spark: SparkSession, args: Namespace) -> None:
    """Encode the gold documents into vector stores."""
    build_vector_stores(
        spark, args.gold_dir, args.store_dir, _get_encoder(spark), args.max_records
    )


def verify_stores(spark: SparkSession, args: Namespace) -> None:
    """Fail unless the vector stores match the gold documents."""
    for corpus in CORPORA:
        gold = get_gold_table(spark, args.gold_dir, corpus)
        verify_vector_store(
            gold, get_vector_store(spark, args.store_dir, corpus), _get_encoder(spark)
        )


def update_gold(spark: SparkSession, args: Namespace) -> None:
    """Merge change feeds into the gold documents."""
    apply_changes(args.gold_dir, *(_read_input(spark, args, feed) for feed in _FEEDS))


def update_stores(spark: SparkSession, args: Namespace) -> None:
    """Encode only what has changed in the gold documents."""
    refresh_vector_stores(spark, args.gold_dir, args.store_dir, _get_encoder(spark))


def follow(spark: SparkSession, args: Namespace) -> None:
    """Add arriving reviews to the gold documents and to the store."""
    inputs = read_parquet_stream(spark, args.reviews, REVIEWS), _read_input(
        spark, args, "businesses"
    )
    gold = get_gold_table(spark, args.gold_dir, REVIEW)
    store = get_vector_store(spark, args.store_dir, REVIEW)
    documents, vectors = (
        Schedule(f"{args.checkpoint}/{name}", args.interval)
        for name in ("documents", "vectors")
    )
    await_all(
        stream_review_documents(*inputs, gold, documents),
        stream_review_vectors(*inputs, store, _get_encoder(spark), vectors),
    )


def find(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the businesses in the gold tables whose name, city or category matches a term."""
    businesses, _ = open_directory(spark, args.gold_dir)
    terms = spark.createDataFrame([(0, args.term)], TABLES["lookup_terms"])
    return search_businesses(businesses, terms).drop("term_id").orderBy("rank")


def dashboard(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the profile and headline figures of the businesses in the gold tables."""
    pages = business_dashboard(*open_directory(spark, args.gold_dir))
    return (
        pages.filter(pages.business_id == args.business_id)
        if args.business_id
        else pages
    )


def portal(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the businesses that match a term, each with its whole dashboard page."""
    return (
        browse_portal(spark, args.gold_dir, args.term).drop("term_id").orderBy("rank")
    )


def page(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the whole dashboard page of one business, or of all locations with one name."""
    return get_page(spark, args.gold_dir, args.business_id, args.business_name)


def build_pages(spark: SparkSession, args: Namespace) -> None:
    """Store every business's page, and the selector's postings."""
    raw = _read_input(spark, args, "businesses"), _read_input(spark, args, "reviews")
    OwnerPages(spark, args.pages_dir).build(*raw)


def follow_pages(spark: SparkSession, args: Namespace) -> None:
    """Keep stored pages and their selector current as change files arrive."""
    feeds = (
        read_parquet_stream(spark, getattr(args, feed), TABLES[feed]) for feed in _FEEDS
    )
    schedule = Schedule(args.checkpoint, args.interval)
    await_all(stream_owner_pages(*feeds, OwnerPages(spark, args.pages_dir), schedule))


def look_up(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show one stored page, or those of the businesses that match a term, without a scan."""
    pages = OwnerPages(spark, args.pages_dir)
    if args.term is None:
        return pages.page(args.business_id)
    return pages.browse(args.term).drop("term_id").orderBy("rank")


def _index(spark: SparkSession, folder: str) -> ReviewIndex:
    return ReviewIndex(spark, folder, _get_encoder(spark))


def build_index(spark: SparkSession, args: Namespace) -> None:
    """Encode and index the gold reviews, or one range of them."""
    documents = get_gold_table(spark, args.gold_dir, REVIEW).read()
    if args.max_records or args.offset:
        distinct = documents.dropDuplicates(["document_id"])
        documents = slice_corpus(distinct, args.max_records, args.offset).drop(
            "position"
        )
    _index(spark, args.index_dir).build(documents)


def combine_indexes(spark: SparkSession, args: Namespace) -> None:
    """Make one index of several, without encoding anything again."""
    parts = [_index(spark, folder) for folder in args.parts]
    _index(spark, args.index_dir).combine(parts, _read_input(spark, args, "businesses"))


def update_index(spark: SparkSession, args: Namespace) -> None:
    """Carry change feeds into a combined index."""
    _index(spark, args.index_dir).apply_changes(
        *(_read_input(spark, args, feed) for feed in _FEEDS)
    )


def tune_index(spark: SparkSession, args: Namespace) -> DataFrame:
    """Set an index's effort by a sample of typical questions, and show the recall of them all."""
    index = _index(spark, args.index_dir)
    questions = Table(spark, args.questions).read()
    index.tune(questions, args.recall)
    return index.recall_curve(questions).orderBy("candidates")


def search_index(spark: SparkSession, args: Namespace) -> DataFrame:
    """List ten near-best reviews per question, reading only a part of an index."""
    questions = Table(spark, args.questions).read() if args.questions else args.question
    return _index(spark, args.index_dir).search(questions)


def search(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the documents that match questions."""
    requests = _build_requests(spark, args)
    hits = text_search(
        spark, requests, args.store_dir, _get_encoder(spark), retrieve=args.retrieve
    )
    return hits if args.output else format_hits(hits)


def ask(spark: SparkSession, args: Namespace) -> DataFrame:
    """Answer questions from the documents that match them."""
    corpora = open_stores(spark, args.store_dir, _get_encoder(spark))
    answerer = Answerer(spark, args.answers, get_generator(spark))
    answers = answer_questions(
        _build_requests(spark, args), corpora, answerer, retrieve=args.retrieve
    )
    return answers.select(*_ANSWER_COLUMNS)


def update_answers(spark: SparkSession, args: Namespace) -> DataFrame:
    """Search answered questions again, and answer anew those whose evidence has changed."""
    corpora = open_stores(spark, args.store_dir, _get_encoder(spark))
    answerer = Answerer(spark, args.answers, get_generator(spark))
    refreshed = refresh_answers(
        _build_requests(spark, args), corpora, answerer, retrieve=args.retrieve
    )
    return refreshed.select(*_ANSWER_COLUMNS, "regenerated", "dropped_ids")


def run_all(spark: SparkSession, args: Namespace) -> DataFrame:
    """Go from raw tables to answers, skipping what an earlier run finished."""
    folders = args.businesses, args.reviews, args.work_dir
    models = _get_encoder(spark), get_generator(spark)
    return run_pipeline(_build_requests(spark, args), *folders, *models).select(
        *_ANSWER_COLUMNS
    )


def plan(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run one ready-made query over a data folder."""
    return args.name(spark, args.data_dir)


def _find_plan(name: str) -> Callable[[SparkSession, str], DataFrame]:
    module, _, function = name.partition(".")
    try:
        return getattr(import_module(f"townvoice.plans.{module}"), function)
    except (ModuleNotFoundError, AttributeError) as error:
        raise ArgumentTypeError(f"townvoice.plans has no {name}") from error


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="townvoice")
    parser.add_argument(
        "--master", help="like local[8]; leave it out under spark-submit"
    )
    parser.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE")
    parser.add_argument(
        "--output", help="store the result in this table instead of showing it"
    )
    parser.add_argument("--show", type=int, default=20, help="how many rows to show")
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable, *paths: str) -> ArgumentParser:
        added = commands.add_parser(run.__name__.replace("_", "-"), help=run.__doc__)
        added.set_defaults(run=run)
        for path in paths:
            added.add_argument(path, help=_ARGUMENT_HELP[path])
        return added

    def take_questions(asking: ArgumentParser) -> None:
        source = asking.add_mutually_exclusive_group(required=True)
        source.add_argument("--question", help="one question")
        source.add_argument(
            "--questions", help="Parquet with query_id, question and any options"
        )

    command(ingest, "dump_lines", "raw_dir")
    command(validate, "businesses", "reviews", "failures")
    command(build_gold, "businesses", "reviews", "gold_dir")
    command(publish, "businesses", "reviews", "dump_lines", "gold_dir")
    command(build_chunks, "gold_dir", "chunk_dir")
    command(build_stores, "gold_dir", "store_dir").add_argument(
        "--max-records", type=int, default=0, help="documents per corpus; 0 means all"
    )
    command(verify_stores, "gold_dir", "store_dir")
    command(update_gold, "business_changes", "review_changes", "gold_dir")
    command(update_stores, "gold_dir", "store_dir")
    for following in (
        command(follow, "businesses", "reviews", "gold_dir", "store_dir", "checkpoint"),
        command(follow_pages, *_FEEDS, "pages_dir", "checkpoint"),
    ):
        following.add_argument(
            "--interval",
            help='like "1 minute"; without it, stop after the files that are there',
        )
    command(build_pages, "businesses", "reviews", "pages_dir")
    wanted = command(look_up, "pages_dir").add_mutually_exclusive_group(required=True)
    wanted.add_argument("--business-id")
    wanted.add_argument("--term", help="any part of a name, city or category")
    indexing = command(build_index, "gold_dir", "index_dir")
    indexing.add_argument(
        "--offset", type=int, default=0, help="documents to skip, by id"
    )
    indexing.add_argument("--max-records", type=int, default=0, help="0 means all")
    command(combine_indexes, "businesses", "index_dir").add_argument(
        "parts", nargs="+", help="the folders of the indexes to combine"
    )
    command(update_index, *_FEEDS, "index_dir")
    command(tune_index, "index_dir", "questions").add_argument(
        "--recall",
        type=float,
        default=TARGET_RECALL,
        help="the share of exact hits to find",
    )
    for selector in (command(find, "gold_dir"), command(portal, "gold_dir")):
        selector.add_argument("term", help="any part of a name, city or category")
    selection = command(page, "gold_dir").add_mutually_exclusive_group(required=True)
    selection.add_argument("--business-id")
    selection.add_argument("--business-name", help="the exact name")
    command(dashboard, "gold_dir").add_argument(
        "--business-id", help="without it, all of them"
    )
    retrieving = (
        command(search, "store_dir"),
        command(ask, "store_dir", "answers"),
        command(update_answers, "store_dir", "answers"),
    )
    for asking in retrieving:
        asking.add_argument(
            "--filter-first",
            dest="retrieve",
            action="store_const",
            const=prefiltered_hits,
            default=semantic_search,
            help="rank all documents that pass the filters, instead of filtering the nearest",
        )
    for asking in (*retrieving, command(run_all, "businesses", "reviews", "work_dir")):
        take_questions(asking)
        for option in SEARCH_OPTIONS.names:
            asking.add_argument(f"--{option.replace('_', '-')}")
    take_questions(command(search_index, "index_dir"))
    command(plan, "data_dir").add_argument(
        "name", type=_find_plan, help="like dashboard.business_dashboard"
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the command that `arguments`, or else the process's arguments, describe."""
    args = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("townvoice").setLevel(logging.INFO)
    spark = build_session(
        args.master, dict(setting.split("=", 1) for setting in args.conf)
    )
    result = args.run(spark, args)
    if result is not None and args.output:
        Table(spark, args.output).replace(result)
    elif result is not None:
        result.show(args.show, truncate=False, vertical=True)
