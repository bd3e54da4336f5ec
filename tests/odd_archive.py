"""A small archive of edge-case rows. All names, texts and malformed payloads are synthetic."""

from __future__ import annotations

import json
import math
import random
from pathlib import Path

from tests.support import (
    DAY,
    HOUR,
    LEXICON,
    MONDAY_NOON,
    make_comment,
    make_post,
    write_archive,
)
from threadlens.queries.defaults import AS_OF, SECOND_LOAD_FROM

WORDS = [
    *LEXICON,
    *"but BUT the and pot pots potses lbs thes ox a gonna cannot clay glaze kiln yarn wool rook pawn".split(),
    *"GOOD! VERY Bad, (good) ?? !!! Café ÜBER 😀 x² ٣ 日本語です 24/7 snake_case well-known 𝐚".split(),
    *[
        "https://example.org/a?b=1",
        "h.ttps://x",
        "[link](to)",
        "&amp;gt;",
        "\n> ",
        '"a, b"',
        "\\",
        "\r\n",
        "\xa0",
    ],
]
SUBREDDITS = [
    "pottery",
    "POTTERY",
    "knitting",
    "Knitting",
    "chess",
    "pixelquesting",
    "chess ",
    "é",
    None,
]
CATEGORIES = [
    "Arts & Crafts",
    "Arts & Crafts",
    "Games",
    "games",
    "Screens & Sounds",
    "Unknown",
    None,
]
AUTHORS = [
    "ann",
    "Ann",
    "bob",
    "cy",
    "dee",
    "bot",
    "bot",
    "",
    "None",
    "[deleted]",
    None,
]
LISTINGS = ["latest", "this_week", "this_month", "all_time", "rising"]
EDGE_CASE_TIMES = [
    None,
    math.nan,
    math.inf,
    1.7e12,
    0.0,
    -86400.5,
    MONDAY_NOON + 3599.75,
]
WINDOW_BOUNDARY_TIMES = [
    AS_OF.timestamp() + offset for offset in (1, 0, -HOUR, -DAY, -7 * DAY, -30 * DAY)
]
LABELS = ["positive", "negative", "neutral", "Positive", "unsure", None]


def random_text(rng: random.Random) -> str | None:
    if rng.random() < 0.2:
        return rng.choice(
            [None, "", " ", "k", "123!", "[deleted]", "[removed]", " [deleted]", "null"]
        )
    return " ".join(rng.choices(WORDS, k=rng.choice([1, 3, 8, 30, 150])))


def write_edge_case_archive(folder: Path) -> str:
    rng = random.Random(7)

    def random_shared_fields() -> dict:
        typical_time = (
            MONDAY_NOON
            + rng.choice([0, 0, 0, 1, 7, 8, 14, 21]) * DAY
            + rng.randrange(12) * 900.0
        )
        return {
            "listing": rng.choice(LISTINGS),
            "created_utc": (
                typical_time
                if rng.random() < 0.8
                else rng.choice(EDGE_CASE_TIMES + WINDOW_BOUNDARY_TIMES)
            ),
            "score": rng.choice([None, -3, 0, 1, 1, 5, 8, 40, 2**40]),
            "author": rng.choice(AUTHORS),
            "subreddit": rng.choice(SUBREDDITS),
            "category": rng.choice(CATEGORIES),
        }

    def random_post_id() -> str:
        return f"{rng.randrange(200):03d}"

    def random_post() -> dict:
        fetched_at = SECOND_LOAD_FROM.timestamp()
        return make_post(
            random_post_id(),
            title=random_text(rng),
            selftext=random_text(rng),
            num_comments=rng.choice([None, -1, 0, 3, 10, 500]),
            upvote_ratio=rng.choice([None, math.nan, math.inf, 0.5, 0.9, 1.0]),
            is_self=rng.choice([True, False, None]),
            collection_time=rng.choice(
                [
                    None,
                    math.nan,
                    math.inf,
                    fetched_at,
                    fetched_at - DAY,
                    fetched_at - 2 * DAY,
                ]
            ),
            **random_shared_fields(),
        )

    def random_comment() -> dict:
        post_id = rng.choice(
            [
                "000",
                "000",
                random_post_id(),
                random_post_id(),
                random_post_id(),
                "gone",
                None,
            ]
        )
        parent_comment_id = f"{rng.randrange(450):03d}" if rng.random() < 0.5 else None
        link_overrides = rng.choice(
            [{}] * 8
            + [{"parent_id": None}, {"link_id": None}, {"parent_id": "t3_other"}]
        )
        return make_comment(
            f"{rng.randrange(450):03d}",
            post_id,
            parent_comment_id,
            body=random_text(rng),
            **random_shared_fields(),
            **link_overrides,
        )

    def random_dump() -> dict:
        def perturb_fields(record: dict) -> dict:
            overrides = {
                "score": rng.choice([4, "7", "hidden", None]),
                "created_utc": rng.choice([1.5, "2.5", 1.7e12]),
            }
            items = (record | overrides | {"upvote_ratio": 0.5}).items()
            return {name: value for name, value in items if rng.random() < 0.9}

        comments = [
            perturb_fields(random_comment()) for _ in range(rng.choice([0, 2, 13]))
        ]
        extra_fields = {
            "top_comments": rng.choice(
                [comments, comments, [None, *comments], None, "none"]
            ),
            "flair": {"id": "x"},
        }
        valid_json = json.dumps(perturb_fields(random_post()) | extra_fields)
        malformed = [
            valid_json[:-1],
            valid_json[: len(valid_json) // 2],
            valid_json + "}",
            valid_json * 2,
            f"[{valid_json}]",
            "<html>",
            "",
            None,
        ]
        payload = (
            valid_json
            if rng.random() < 0.6
            else rng.choice([*malformed, "null", "{}", '{"id": null}', "{'id': 1}"])
        )
        return {
            "listing": rng.choice(LISTINGS),
            "collection_time": MONDAY_NOON,
            "payload": payload,
        }

    def simulate_redelivery(records: list[dict], sequence_col: str) -> list[dict]:
        numbered = [{sequence_col: i, **record} for i, record in enumerate(records)]
        return rng.sample(numbered + numbered[::9], k=len(numbered + numbered[::9]))

    cyclic_comments = [
        make_comment("self", "000", "self"),
        make_comment("x", "000", "y"),
        make_comment("y", "000", "x"),
    ]
    models = ["alpha", "beta", "lexicon"]
    return write_archive(
        folder,
        raw_posts=simulate_redelivery(
            [make_post("000"), *(random_post() for _ in range(400))], "row_no"
        ),
        raw_comments=simulate_redelivery(
            [
                *cyclic_comments,
                make_comment("z", "000", "x"),
                *(random_comment() for _ in range(800)),
            ],
            "row_no",
        ),
        thread_dumps=simulate_redelivery(
            [random_dump() for _ in range(120)], "dump_id"
        ),
        hand_labels=[
            (i, random_post_id(), None, rng.choice(LABELS)) for i in range(250)
        ],
        model_predictions=[
            (i, random_post_id(), rng.choice(models), rng.choice(LABELS))
            for i in range(900)
        ],
        listing_files=[
            ("a/forum_latest_data.csv", "id,title,created_utc\n1,good,0\n,bad,junk\n"),
            ("a/forum_latest_comments_data.csv", "body\nnull\n"),
            ("notes.txt", ""),
        ],
    )
