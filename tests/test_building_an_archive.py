"""Tests for building an archive from text files. The files are synthetic but follow the published formats."""

from __future__ import annotations

import json
from decimal import Decimal

from tests.support import rows, write_files
from threadlens.cli import main
from threadlens.operators.scoring import score_sentiment
from threadlens.sources.archive import Archive

NOUNS = "cat box wolf woman city dy die glass glasses ox axe axis ax ice_cream".split()
FILES = {
    "valences.txt": "good\t1.9\t0.9\t[2, 1]\nok\t1.2\nok\t1.6\n:D\t2.3\ndespite\t-0.5\nvery\t0.1\n\nbroken\n",
    "english": "the\nThe\n\ndon't\n",
    "wordnet/index.noun": "  1 The licence comes first\n"
    + "".join(f"{noun} n 1 0\n" for noun in NOUNS),
    "wordnet/noun.exc": "oxen ox\naxes axis axe\ngeese goose\n",
}


def test_loads_resource_files_into_tables(spark, tmp_path):
    source_dir = write_files(tmp_path / "source", FILES)
    archive_dir = str(tmp_path / "archive")
    resource_args = [
        "--lexicon",
        f"{source_dir}/valences.txt",
        "--stopwords",
        f"{source_dir}/english",
        "--lemmas",
        f"{source_dir}/wordnet",
    ]
    main(["resources", "--archive", archive_dir, *resource_args], spark)
    archive = Archive(spark, archive_dir)

    lexicon = {
        token: (kind, valence)
        for token, kind, valence in rows(archive.table("lexicon"))
    }
    assert (
        lexicon["ok"] == ("sentiment", Decimal("1.4"))
        and lexicon["despite"][0] == "sentiment"
    )
    assert lexicon["very"] == ("degree", Decimal("0.293")) and not {
        ":D",
        "broken",
        "",
    } & set(lexicon)
    scored_df = score_sentiment(
        spark.createDataFrame([("not very good",)], ["text"]), "text", archive.lexicon
    )
    assert rows(scored_df, "sentiment_compound") == [(-0.3865,)]

    assert set(rows(archive.table("stopwords"))) == {("the",), ("don't",)}
    lemmas = dict(rows(archive.table("lemmas")))
    regular_plurals = {
        "cats": "cat",
        "boxes": "box",
        "wolves": "wolf",
        "women": "woman",
        "cities": "city",
        "dies": "dy",
    }
    assert (
        regular_plurals | {"glasses": "glass", "oxen": "ox", "axes": "axe"}
    ).items() <= lemmas.items()
    assert not {"geese", "cat", "glass"} & set(lemmas)


def test_raw_records_are_typed_categorized_and_numbered_in_load_order(spark, tmp_path):
    files = {
        "taxonomy.json": json.dumps({"Games": ["go", "Chess"], "Arts": ["chess"]}),
        "first.jsonl": '{"id": "p", "created_utc": "60", "score": 1, "subreddit": "chess"}\n{"error": 429}\n<html>',
        "second.jsonl": '{"id": "p", "created_utc": 60, "score": 2}\n{"id": "q", "created_utc": 0, "score": "hidden"}',
        "comments.jsonl": '{"id": "c", "created_utc": 61, "link_id": "t3_p", "parent_id": "t3_p", "author": "ann"}',
    }
    source_dir = write_files(tmp_path / "source", files)
    archive_dir = str(tmp_path / "archive")
    main(
        [
            "resources",
            "--archive",
            archive_dir,
            "--taxonomy",
            f"{source_dir}/taxonomy.json",
        ],
        spark,
    )
    main(
        ["add", "--archive", archive_dir, "--posts", f"{source_dir}/first.jsonl"], spark
    )
    second_load_args = [
        "--posts",
        f"{source_dir}/second.jsonl",
        "--comments",
        f"{source_dir}/comments.jsonl",
    ]
    main(["add", "--archive", archive_dir, *second_load_args], spark)

    archive = Archive(spark, archive_dir)
    assert rows(archive.table("taxonomy")) == [
        ("Arts", "chess", 2, 1),
        ("Games", "Chess", 1, 2),
        ("Games", "go", 1, 1),
    ]
    posts = rows(archive.posts(), "id", "score", "author", "category")
    assert posts == [("p", 1, "None", "Games"), ("q", None, "None", "Unknown")]
    assert rows(archive.comments(), "id", "post_id", "author") == [("c", "p", "ann")]
