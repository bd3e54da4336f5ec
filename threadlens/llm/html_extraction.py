"""Extract the main text of web pages using per-host consensus.

Each page scores its containers and votes for the DOM path of the best one. Sites build their pages from a few
templates, so the winning paths also locate the article on pages where another container scores higher. Voting also
detects unlabelled boilerplate inside the article: fragments whose text is identical in most articles.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_sort,
    broadcast,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    explode,
    explode_outer,
    lower,
    regexp_extract,
    struct,
    trim,
    when,
    xxhash64,
)

from threadlens.llm.html_scoring import ScoredPage
from threadlens.llm.tasks import Columns, map_slices, text_or_empty
from threadlens.operators.joins import BROADCAST_ROWS, is_small, join_lookup
from threadlens.scratch import materialize

_HOST_PATTERN = (
    r"^(?:[a-z][a-z0-9+.-]*:)?(?://)?(?:[^/?#@]*@)?(?:www\.)?(\[[^\]]*\]|[^/?#:]+)"
)

_MIN_REPEATS = 3


def extract_main_text(
    pages: DataFrame,
    min_votes: int = 2,
    min_share: float = 0.2,
    broadcast_hosts: int = BROADCAST_ROWS,
) -> DataFrame:
    """Return `page_id`, `url`, the article `text`, its container's `path`, and whether it was chosen `by_consensus`.

    A winning path needs at least `min_votes` votes and `min_share` of its host's total, so a host has at most
    1 / `min_share` winners. Up to `broadcast_hosts` winners and repeated fragments are broadcast to avoid
    shuffling pages. Above that limit they are joined, with large hosts split to mitigate skew.

    The article consists of all containers on the path. Only clear boilerplate is removed from them: elements
    flagged by tag or name, link lists, and fragments repeated in most of the host's articles (at least three).

    Each page uses the top-voted winner that has text on that page. If there is none, or the url is null or
    invalid, it falls back to its own best container. Vote ties are broken by path hash and score ties by document
    order. Null or empty html, or a page without an article, yields empty text and a null path.
    Pages are never truncated. Every input row produces one output row and one vote, regardless of its id, and
    an empty input produces an empty output.
    """
    pages = pages.select(
        col("page_id").cast("long"), col("url").cast("string"), text_or_empty("html")
    )
    pages = pages.withColumn("host", _host_key(col("url")))
    consensus = materialize(
        _compute_host_consensus(pages, min_votes, min_share), "host-paths"
    )
    if is_small(
        consensus.select(explode_outer(concat("winners", "repeated"))), broadcast_hosts
    ):
        joined = pages.join(broadcast(consensus), "host", "left")
    else:
        joined = join_lookup(pages, consensus, "host", ["page_id", "url"], "left")

    def extract_batch(batch: pa.RecordBatch) -> Columns:
        inputs = zip(
            *(batch[name].to_pylist() for name in ("html", "winners", "repeated"))
        )
        results = (
            ScoredPage(html).extract(winners or (), set(repeated or ()))
            for html, winners, repeated in inputs
        )
        return batch["page_id"], batch["url"], *zip(*results)

    schema = "page_id long, url string, text string, path string, by_consensus boolean"
    return map_slices(
        joined.select("page_id", "url", "winners", "repeated", "html"),
        extract_batch,
        schema,
    )


def _host_key(url: Column) -> Column:
    host = regexp_extract(lower(trim(url)), _HOST_PATTERN, 1)
    return when(host != "", xxhash64(host))


def _compute_host_consensus(
    pages: DataFrame, min_votes: int, min_share: float
) -> DataFrame:
    """Return each `host` with its winning path hashes (`winners`, most votes first) and `repeated` fragment hashes."""

    def compute_votes(batch: pa.RecordBatch) -> Columns:
        return batch["host"], *zip(
            *(ScoredPage(html).ballot() for html in batch["html"].to_pylist())
        )

    schema = "host long, path long, opening long, boxes array<long>"
    votes = materialize(
        map_slices(
            pages.select("host", "html").dropna(), compute_votes, schema
        ).dropna(),
        "ballots",
    )
    path_votes = votes.groupBy("host", col("path").alias("key")).agg(
        count("*").alias("votes")
    )
    fragments = votes.select("host", "opening", explode("boxes").alias("key")).groupBy(
        "host", "key"
    )
    counts = path_votes.filter(col("votes") >= min_votes).unionByName(
        fragments.agg(count_distinct("opening").alias("repeats")).filter(
            col("repeats") >= _MIN_REPEATS
        ),
        allowMissingColumns=True,
    )
    totals = votes.groupBy("host").agg(
        count("*").alias("turnout"), count_distinct("opening").alias("articles")
    )
    winner = when(
        col("votes") >= min_share * col("turnout"), struct(-col("votes"), "key")
    )
    repeated = collect_list(when(2 * col("repeats") > col("articles"), col("key")))
    by_host = join_lookup(counts, totals, "host", ["key"]).groupBy("host")
    return by_host.agg(
        array_sort(collect_list(winner))["key"].alias("winners"),
        repeated.alias("repeated"),
    )
