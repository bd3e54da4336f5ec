"""The command line: `python -m threadlens <command>`, or the same arguments after `spark-submit`."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from threadlens.operators.deletions import DELETION_MARKER_COLUMNS
from threadlens.operators.ranking import PERIODS
from threadlens.plans.analyze import analyze
from threadlens.plans.collect import LATEST, TOP_LISTINGS, CollectionSettings, collect
from threadlens.plans.dumps import import_dumps
from threadlens.plans.incremental import ListingLoader
from threadlens.plans.purge import purge_archive, unpurged_files
from threadlens.queries.catalog import all_queries
from threadlens.session import build_session
from threadlens.sources import raw_records, resource_files
from threadlens.sources.archive import Archive
from threadlens.sources.listing_files import STANDARD_LAYOUT, ListingLayout
from threadlens.sources.sinks import write_table
from threadlens.streaming.comments import CommentSentiment, EarlyComments, ThreadBursts
from threadlens.streaming.ingest import ThreadIngest
from threadlens.streaming.job import read_inbox
from threadlens.streaming.posts import EnrichedPosts, LiveDailyActivity, LiveTopPosts

RESOURCE_READERS = {
    "taxonomy": resource_files.read_taxonomy,
    "lexicon": resource_files.read_lexicon,
    "stopwords": resource_files.read_stopwords,
    "lemmas": resource_files.read_wordnet_lemmas,
}

# How each stream job is made from an archive's resources and the job's own folder.
STREAM_JOBS = {
    "ingest-threads": lambda archive, folder: ThreadIngest(
        archive.spark, folder, archive.taxonomy
    ),
    "enrich-posts": lambda archive, folder: EnrichedPosts(
        archive.spark, folder, archive.resources
    ),
    "daily-activity": lambda archive, folder: LiveDailyActivity(
        archive.spark, folder, archive.lexicon
    ),
    "top-posts": lambda archive, folder: LiveTopPosts(archive.spark, folder),
    "comment-sentiment": lambda archive, folder: CommentSentiment(
        archive.spark, folder, archive.lexicon
    ),
    "thread-bursts": lambda archive, folder: ThreadBursts(archive.spark, folder),
    "early-comments": lambda archive, folder: EarlyComments(archive.spark, folder),
}


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    """Run a command, in the given session or a new one."""
    options = _build_parser().parse_args(arguments)
    if options.command is _list:
        _list()
        return
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    options.command(spark or build_session(options.master), options)


def _list() -> None:
    """List the ready-made queries."""
    for name, query in all_queries().items():
        print(f"{name:32} {inspect.getdoc(query).splitlines()[0]}")


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a ready-made query, and show its first rows or write them all."""
    query = all_queries()[options.name]
    writes_datasets = "output" in inspect.signature(query).parameters
    result = query(
        spark,
        options.archive,
        **({"output": options.output} if writes_datasets else {}),
    )
    if options.output:
        write_table(result, f"{options.output}/result", options.format)
    else:
        result.show(truncate=60)


def _collect(spark: SparkSession, options: argparse.Namespace) -> None:
    """Draw, enrich and write the listings of the configured subreddits."""
    archive = Archive(spark, options.archive)
    periods = dict(options.top) if options.top else TOP_LISTINGS
    settings = CollectionSettings(
        options.as_of, options.budget, periods, prefix=options.prefix
    )
    raw_posts = archive.table("raw_posts")
    raw_comments = archive.table("raw_comments")
    posts, _ = collect(
        raw_posts, raw_comments, archive.resources, settings, options.output
    )
    posts.groupBy("listing").count().show(len(settings.layout.listings))


def _analyze(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write every export, daily series, report and chart table for a folder of listings."""
    resources = Archive(spark, options.archive).resources
    output = options.output or options.source
    manifest = analyze(
        spark, options.source, output, resources, _layout(options), options.format
    )
    manifest.orderBy("dataset").show(100, truncate=False)


def _load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge the post listings that are new in a folder into a stored table."""
    ListingLoader(spark, options.output, _layout(options)).load(options.source)


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a stream job on the Parquet files that arrive in <inbox>/<table>."""
    job = STREAM_JOBS[options.job](Archive(spark, options.archive), options.output)
    streams = [
        read_inbox(spark, f"{options.inbox}/{table}", table) for table in job.inputs
    ]
    job.start(*streams, every=options.every).awaitTermination()


def _resources(spark: SparkSession, options: argparse.Namespace) -> None:
    """Add a taxonomy and language tables to an archive, from text files."""
    archive = Archive(spark, options.archive)
    for name, read in RESOURCE_READERS.items():
        if path := getattr(options, name):
            read(spark, path).write.parquet(archive.path(name))


def _add(spark: SparkSession, options: argparse.Namespace) -> None:
    """Add posts and comments to an archive, from files with one JSON object per line."""
    archive = Archive(spark, options.archive)
    if options.posts:
        posts = raw_records.read_posts(spark, options.posts, options.as_of)
        raw_records.append_snapshots(archive, "raw_posts", posts, options.listing)
    if options.comments:
        comments = raw_records.read_comments(spark, options.comments)
        raw_records.append_snapshots(archive, "raw_comments", comments, options.listing)


def _import(spark: SparkSession, options: argparse.Namespace) -> None:
    """Append the JSON-lines files that are new under <dumps>/posts and <dumps>/comments to an archive."""
    import_dumps(Archive(spark, options.archive), options.dumps)


def _purge(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write an archive anew without the texts and authors of deleted items, or show the files that hold them."""
    archive = Archive(spark, options.archive)
    if options.output:
        purge_archive(archive, options.output)
        print(
            f"{options.output} is purged. {options.archive} keeps the deleted texts until you remove it."
        )
        return
    for table in filter(archive.has_table, DELETION_MARKER_COLUMNS):
        unpurged_files(archive, table).orderBy("rows", ascending=False).show(
            truncate=False
        )


def _layout(options: argparse.Namespace) -> ListingLayout:
    return ListingLayout(options.prefix, options.listings)


def _top_listing(text: str) -> tuple[str, str]:
    name, _, period = text.partition("=")
    if period not in PERIODS:
        raise argparse.ArgumentTypeError(
            f"expected NAME=PERIOD with one of {', '.join(PERIODS)}"
        )
    return name, period


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="threadlens", description="Analytics for forum posts and comments."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    commands = parser.add_subparsers(required=True, metavar="command")
    shared = {
        "--archive": {"required": True, "help": "the folder of Parquet tables"},
        "--as-of": {
            "type": datetime.fromisoformat,
            "default": datetime.now(UTC),
            "help": "UTC unless zoned",
        },
        "--source": {"required": True, "help": "the folder tree of listing files"},
        "--format": {"default": "csv", "choices": ["csv", "parquet", "json", "orc"]},
        "--prefix": {
            "default": STANDARD_LAYOUT.prefix,
            "help": "what the names of listings begin with",
        },
        "--listings": {
            "nargs": "+",
            "help": "the listings to read; by default all that are found",
        },
    }

    def add(command, *shared_options: str) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            command.__name__.lstrip("_"), help=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in shared_options:
            subparser.add_argument(option, **shared[option])
        return subparser

    add(_list)

    query = add(_query, "--archive", "--format")
    query.add_argument("name", choices=list(all_queries()), metavar="name")
    query.add_argument("--output")

    collecting = add(_collect, "--archive", "--as-of", "--prefix")
    collecting.add_argument("--output", required=True)
    collecting.add_argument(
        "--budget",
        type=int,
        default=CollectionSettings.budget,
        help="posts per subreddit",
    )
    collecting.add_argument(
        "--top", type=_top_listing, action="append", metavar="NAME=PERIOD"
    )

    analyzing = add(
        _analyze, "--archive", "--source", "--format", "--prefix", "--listings"
    )
    analyzing.add_argument("--output", help="by default the source folder")

    add(_load, "--source", "--prefix", "--listings").add_argument(
        "--output", required=True
    )

    streaming = add(_stream, "--archive")
    streaming.add_argument("job", choices=list(STREAM_JOBS))
    streaming.add_argument("--inbox", required=True)
    streaming.add_argument("--output", required=True)
    streaming.add_argument(
        "--every",
        help="such as '1 minute'; without it the job stops when it has caught up",
    )

    resources = add(_resources, "--archive")
    for name, read in RESOURCE_READERS.items():
        resources.add_argument(
            f"--{name}", metavar="PATH", help=inspect.getdoc(read).splitlines()[0]
        )

    adding = add(_add, "--archive", "--as-of")
    adding.add_argument("--posts", metavar="PATH")
    adding.add_argument("--comments", metavar="PATH")
    adding.add_argument("--listing", default=LATEST)

    add(_import, "--archive").add_argument("--dumps", required=True)

    add(_purge, "--archive").add_argument(
        "--output", help="an empty folder; without it nothing is written"
    )
    return parser
