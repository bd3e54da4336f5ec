"""Tests that check implementation-defined or approximate results against exact values and documented bounds."""

from __future__ import annotations

import hashlib
import hmac
import math
import random
from collections import Counter
from statistics import fmean

import pytest
from pyspark.sql.functions import col, format_string, lit, when

from tests.support import make_post, rows, run_sql, table
from threadlens.operators import sketches
from threadlens.operators.authors import pseudonymize_authors
from threadlens.operators.evaluation import draw_validation_sample
from threadlens.queries import authors, sql
from threadlens.queries.defaults import SALT_ENV_VAR


def test_approx_active_authors_is_within_tolerance_of_exact_counts(spark, data_root):
    exact_counts = run_sql(
        data_root / "sf0.1",
        """
        SELECT subreddit, grain, period, count(DISTINCT author) FROM (
            SELECT subreddit, author, make_timestamp((created_utc * 1e6)::BIGINT)::VARCHAR AS moment,
                   unnest(['day', 'month', 'all']) AS grain, unnest([moment[:10], moment[:7], '']) AS period
            FROM (FROM raw_posts UNION ALL BY NAME FROM raw_comments)
            WHERE abs(created_utc) <= 9223372036 AND subreddit IS NOT NULL AND author NOT IN ('None', '[deleted]')
        ) GROUP BY ALL
        """,
    )
    approx_counts = rows(authors.approx_active_authors(spark, str(data_root / "sf0.1")))
    for (*key, exact_count), (*approx_key, estimate) in zip(
        rows(exact_counts), approx_counts, strict=True
    ):
        assert key == approx_key and abs(estimate - exact_count) <= max(
            1, 0.05 * exact_count
        )


def test_frequent_terms_stay_within_error_bounds_when_sketch_overflows(spark):
    rng = random.Random(5)
    tokens = [f"w{int(math.exp(rng.uniform(0, 16)))}" for _ in range(400_000)]
    counts = Counter(tokens)
    records = [
        ("g", tokens[start : start + 100]) for start in range(0, len(tokens), 100)
    ]
    comments_df = spark.createDataFrame(
        [*records, ("silent", []), (None, ["w1"])], ["category", "processed_tokens"]
    )
    term_estimates = rows(sketches.frequent_terms(comments_df.coalesce(2), "category"))
    assert len(counts) > 100_000
    assert {term for term, count in counts.items() if count >= 800} <= {
        term for _, term, _, _ in term_estimates
    }
    for category, term, estimate, total in term_estimates:
        assert (
            (category, total) == ("g", 400_000)
            and counts[term] >= 400
            and abs(estimate - counts[term]) <= 100
        )


def test_validation_sample_is_stratified_deterministic_and_uniform(spark):
    posts_df = spark.range(6003).select(
        format_string("%05d", "id").alias("id"),
        when(col("id") < 6000, col("id") % 30)
        .otherwise(-1)
        .cast("string")
        .alias("subreddit"),
        lit("neutral").alias("sentiment_category"),
    )
    labels_df = table(
        spark, "hand_labels", [(1, "06000", None, "unsure"), (2, "06000", None, None)]
    )
    sample = rows(draw_validation_sample(posts_df, labels_df, 20, seed=1))
    assert Counter((size, weight) for *_, size, weight in sample) == {
        (200, 10.0): 600,
        (2, 1.0): 2,
    }
    assert len({row[3] for row in sample} - {"06000"}) == 602
    assert abs(fmean(int(row[3]) / 6000 for row in sample) - 0.5) < 1.5 / math.sqrt(600)
    assert (
        rows(draw_validation_sample(posts_df.repartition(5), labels_df, 20, seed=1))
        == sample
    )
    assert rows(draw_validation_sample(posts_df, labels_df, 20, seed=2)) != sample


def test_pseudonyms_are_hmac_of_exact_author_name(spark, capsys):
    # Dummy salt, used only in tests.
    salt = "pepper for tests"
    names = ["ann", "Ann", "åsa", "", None, "None", "[deleted]"]
    posts_df = table(
        spark,
        "raw_posts",
        [make_post(str(n), author=name) for n, name in enumerate(names)],
    )
    pseudonymized_df = pseudonymize_authors(posts_df, salt)
    key = hashlib.sha256(salt.encode()).digest()
    expected = [
        (True, hmac.new(key, name.encode(), "sha256").hexdigest()) for name in names[:4]
    ] + [(False, None)] * 3
    assert [
        row[1:] for row in rows(pseudonymized_df, "id", "has_author", "author_key")
    ] == expected
    assert "author" not in pseudonymized_df.columns
    filtered_df = pseudonymized_df.filter("author_key > '8'")
    filtered_df.collect()
    for mode in ("extended", "formatted", "codegen"):
        filtered_df.explain(mode)
    plans = capsys.readouterr().out.lower()
    secrets = [
        salt,
        *(bytes(byte ^ pad for byte in key).hex()[:12] for pad in (0, 0x36, 0x5C)),
    ]
    assert "sha2" in plans and not any(secret in plans for secret in secrets)
    with pytest.raises(ValueError, match="salt"):
        pseudonymize_authors(pseudonymized_df, "")


def test_pseudonymization_requires_salt(spark, data_root, monkeypatch):
    monkeypatch.delenv(SALT_ENV_VAR, raising=False)
    with pytest.raises(ValueError, match="secret salt"):
        authors.pseudonymize_authors(spark, str(data_root / "sf0.001"))
