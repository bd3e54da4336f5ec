"""Tests for reply trees, author influence and overlap metrics against brute-force references."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pytest

from tests.support import assert_rows_equal, make_comment, make_post, rows, table
from threadlens.operators import threads
from threadlens.operators.influence import author_influence, reply_links
from threadlens.operators.overlap import audience_overlap, listing_overlap
from threadlens.operators.threads import reply_trees
from threadlens.scratch import shared_root
from threadlens.sources.archive import Archive


def test_reply_trees_resolve_long_chains_and_detect_cycles(spark):
    rng = random.Random(2)
    parents = {f"chain{n}": f"chain{n - 1}" if n else None for n in range(300)}
    parents |= {f"ring{n}": f"ring{(n + 1) % 8}" for n in range(8)} | {
        "self": "self",
        "orphan": "missing",
    }
    parents |= {f"tail{n}": f"tail{n - 1}" if n else "orphan" for n in range(5)}
    for n in range(200):
        parents[f"reply{n}"] = rng.choice(list(parents))

    def resolve_root(comment_id: str) -> tuple:
        path = [comment_id]
        while parents[path[-1]] in parents:
            if parents[path[-1]] in path:
                return comment_id, None, None, "cycle"
            path.append(parents[path[-1]])
        return (
            comment_id,
            path[-1],
            len(path) - 1,
            "broken" if parents[path[-1]] else "complete",
        )

    resolved = list(map(resolve_root, parents))
    tree_sizes = Counter(root for _, root, _, _ in resolved if root)
    comments = table(
        spark,
        "raw_comments",
        [make_comment(name, "p", parent) for name, parent in parents.items()],
    )
    assert_rows_equal(
        rows(reply_trees(comments)),
        [(*row, tree_sizes.get(row[1])) for row in resolved],
    )


def test_later_iterations_join_only_unresolved_comments_and_their_ancestors(spark):
    comments = [
        make_comment(f"chain{n}", "p", f"chain{n - 1}" if n else None)
        for n in range(20)
    ]
    for n in range(200):
        comments += [
            make_comment(f"question{n}", "p"),
            make_comment(f"answer{n}", "p", f"question{n}"),
        ]
    join_sizes, join_lookup = [], threads.join_lookup

    def spy_join_lookup(facts, lookup, key, **options):
        join_sizes.append((facts.count(), lookup.count()))
        return join_lookup(facts, lookup, key, **options)

    with patch.object(threads, "join_lookup", spy_join_lookup):
        assert reply_trees(table(spark, "raw_comments", comments)).count() == 420
    assert join_sizes[0] == (219, 219) and all(
        ancestors <= unresolved < 20 for unresolved, ancestors in join_sizes[1:-1]
    )
    assert not list(Path(shared_root(spark)).glob("threadlens-reply-links-*"))


def test_reply_links_distinguish_posts_from_comments_with_same_id(spark):
    posts = table(spark, "raw_posts", [make_post("1", author="poster")])
    comments = [
        make_comment("1", "1", author="first"),
        make_comment("2", "1", "1", author="second"),
        make_comment("3", "1", "1", author="second"),
        make_comment("4", "1", "1", author="first"),
        make_comment("5", "1", "1", author="[deleted]"),
        make_comment("6", "1", "5", author="third"),
        make_comment("7", "gone", author="third"),
    ]
    links = reply_links(posts, table(spark, "raw_comments", comments))
    assert rows(links) == [("first", "poster", 1), ("second", "first", 2)]


def assert_is_page_rank(links) -> None:
    edges = rows(links)
    node_index = {
        name: i for i, name in enumerate({name for edge in edges for name in edge[:2]})
    }
    adjacency = np.zeros((len(node_index), len(node_index)))
    for source, target, count in edges:
        adjacency[node_index[target], node_index[source]] = count
    out_weights = adjacency.sum(axis=0)
    transitions = np.where(
        out_weights > 0, adjacency / np.maximum(out_weights, 1), 1 / len(node_index)
    )
    exact_ranks = np.linalg.solve(
        np.eye(len(node_index)) - 0.85 * transitions,
        np.full(len(node_index), 0.15 / len(node_index)),
    )

    ranked = rows(author_influence(links))
    assert len(ranked) == len(node_index) and sum(
        row[3] for row in ranked
    ) == pytest.approx(1)
    for author, *metrics in ranked:
        i = node_index[author]
        assert metrics == [
            out_weights[i],
            adjacency[i].sum(),
            pytest.approx(exact_ranks[i], rel=0.01),
        ]


def test_influence_matches_pagerank_on_sample_archive(spark, data_root):
    archive = Archive(spark, str(data_root / "sf0.01"))
    assert_is_page_rank(reply_links(archive.posts(), archive.comments()))


def test_influence_matches_pagerank_on_slow_mixing_graph(spark):
    chain_edges = [(f"n{n}", f"n{n + 1}", 1) for n in range(30)]
    fan_in_edges = [(f"fan{n}", "ping", n + 1) for n in range(20)]
    edges = [
        *chain_edges,
        *fan_in_edges,
        ("ping", "pong", 1),
        ("pong", "ping", 3),
        ("n3", "pong", 2),
    ]
    assert_is_page_rank(
        spark.createDataFrame(edges, "source string, target string, replies bigint")
    )


@pytest.mark.parametrize("tile_size", [1, 3, 256])
def test_audience_overlap_is_independent_of_tile_size(spark, tile_size):
    rng = random.Random(4)
    subreddits = [f"s{n:02d}" for n in range(13)]
    activity = [(f"a{rng.randrange(60)}", rng.choice(subreddits)) for _ in range(150)]
    activity += [("bot", name) for name in subreddits[:10]]
    audiences = {
        name: {author for author, subreddit in activity if subreddit == name}
        for name in subreddits
    }
    expected = [
        (
            a,
            b,
            len(audiences[a]),
            len(audiences[b]),
            len(shared),
            len(shared) / len(audiences[a] | audiences[b]),
        )
        for a, b in combinations(subreddits, 2)
        if (shared := audiences[a] & audiences[b])
    ]
    ignored = [("None", "s01"), ("None", "s12"), (None, "s02"), ("bot", None)]
    df = spark.createDataFrame(activity + ignored, "author string, subreddit string")
    assert_rows_equal(rows(audience_overlap(df, tile_size)), expected)


def test_listing_overlap_includes_disjoint_pairs(spark):
    snapshots = spark.createDataFrame(
        [("a", "1"), ("a", "1"), ("a", "2"), ("b", "2"), ("c", "3")], ["listing", "id"]
    )
    expected = [
        ("a", "b", 2, 1, 1, 0.5),
        ("a", "c", 2, 1, 0, 0.0),
        ("b", "c", 1, 1, 0, 0.0),
    ]
    assert rows(listing_overlap(snapshots)) == expected
