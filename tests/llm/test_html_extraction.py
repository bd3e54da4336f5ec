"""Test main text extraction from HTML. All pages are synthetic."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import generate_text, with_clashing_columns
from threadlens.llm.html_extraction import extract_main_text
from threadlens.llm.html_scoring import ScoredPage

BODY = generate_text(0, 60)
BOILERPLATE_HTML = """<header><h1>The site</h1></header><nav><ul><li><a href="/">Home<li><a href="/b">More</a></ul></nav>
    <div class="cookie-notice">We use cookies.</div><aside><p>Elsewhere on this site</aside>
    <form><label>Search <input name=q></label></form><div id="comments"><p>First! What a fine read.</div>"""


def extract_text(html: str) -> str:
    return ScoredPage(html).extract()[0]


def create_pages_df(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string")
    )


def render_page_template(article: str, sidebar: str, box_id: int) -> str:
    return f'<div class="page"><div class="b box-{box_id}"><p>{article}</div><div class="c"><p>{sidebar}</div></div>'


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        (
            f"{BOILERPLATE_HTML}<article><h1>Title</h1><p>{BODY}</article><footer>Imprint</footer>",
            f"Title\n{BODY}",
        ),
        (
            f"<div class='post'><p>{BODY}</p>{BOILERPLATE_HTML.split('</header>')[1]}<p>The end</div>",
            f"{BODY}\nThe end",
        ),
        (
            f"<article><header><h1>Title</h1><p>Lead</header><section>{BODY}</section></article>",
            f"Title\nLead\n{BODY}",
        ),
        (
            f"<form><div class='sidebar-layout'><main><h1>Title</h1>{BODY}</main></div></form>",
            f"Title\n{BODY}",
        ),
        (
            f"<div class='has-sidebar'><p>{BODY}<div><a href=1>One more</a> <a href=2>Two</a></div></div>",
            BODY,
        ),
        (
            "<p>a &amp;amp; b&nbsp;&lt;c&gt; &#233;&#x1F642;\n\t d < e</p>",
            "a &amp; b <c> é🙂 d < e",
        ),
        (
            "<p><b>bo<i>ld<br><p>next<ul><li>one<li>two</ul>after",
            "bold\nnext\none\ntwo\nafter",
        ),
        (
            "<P title='a > b'>x<script>t='</p>'</script><!-- <p>no --><STYLE>p{}</STYLE>y</P>",
            "xy",
        ),
        (
            "<p>press <button>Like <b>it</b></button>on<span hidden>secret</span></p>",
            "press on",
        ),
        ("<title>Only a title</title><p>cut off <a href='", "cut off"),
        (BOILERPLATE_HTML, ""),
    ],
)
def test_extracts_article_and_removes_boilerplate(html, expected):
    assert extract_text(html) == expected


@pytest.mark.parametrize(
    "layout",
    [
        "<div class='content-sidebar-wrap'><div><h2>{0}</h2><p>{1}<p>{2}</div><div class='sidebar'>About</div></div>",
        "<form><article><h2>{0}</h2><p>{1}<p>{2}</article></form>",
        "<form><div><h2>{0}</h2><p>{1}<p>{2}</div></form>",
        "<div><h1>{0}</h1><article class='post comments-open'><p>{1}<p>{2}</article></div>",
        "<article><h2 id='binary-search'>{0}</h2><p>{1}<section id='related-work'>{2}</section></article>",
        "<article><h1>{0}</h1><p>{1}<pre><code><span class='hljs-comment'>{2}</span></code></pre></article>",
        "<article><h1>{0}</h1><p>{1}<pre><span class='token comment'>{2}</span></pre><p class='ad'>Buy</article>",
        "<article><table><tr class='header'><td><a>{0}</a></table><p>{1}<table><td><a>{2}</a></table></article>",
        "<article><h1>{0}</h1><p>{1}<div><a>{2}</a></div><div class='share-buttons'>Share</div></article>",
        "<div><h2>{0}</h2><div class='entry-content'><p>{1}</div><p>{2}</div>",
        "<article><p>{0}</p><div class='entry-content'><p>{1}</div><div>{2}</div></article>",
        "<div><div>{0}</div><div>{1}</div><div>{2}</div></div>",
        "<div class='post'><div class='lead'>{0}</div><div class='text'>{1}</div><div class='end'>{2}</div></div>",
        "<div class='post'><h1>{0}</h1><section>{1}</section><section><h2>{2}</h2></section><form>Write</form></div>",
        "<div><header class='entry-header'><h2>{0}</h2></header><div class='entry-content'>{1}<p>{2}</div></div>",
        "<article>{0}<p>{1}<p>{2}</article><section class='user-comments'><article>{1} {1} {1}</article></section>",
        "<div class='post'>{0}<p>{1}<p>{2}</div><div class='sidebar'><h3>About</h3>{1} {1} {1}</div>",
    ],
)
def test_extracts_full_article_from_common_layouts(layout):
    parts = ["Title", BODY, "Paris"]
    assert extract_text(
        BOILERPLATE_HTML + layout.format(*parts) + "<footer>Imprint</footer>"
    ) == "\n".join(parts)


def test_long_and_deeply_nested_pages_are_not_truncated():
    assert extract_text("<div>" * 30_000 + "deep") == "deep"
    assert extract_text("<article>" + "<p><b>line" * 50_000) == "\n".join(
        ["line"] * 50_000
    )
    assert (
        extract_text("<p>a &#" + "9" * 5000 + "; b" + "<a x='" * 20_000) == "a \ufffd b"
    )


@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/\"'=&; ab!-",
                "<p>",
                "</p>",
                "<div",
                "</div>",
                "<svg>",
                "<h1>",
                "<li>",
                "<td>",
            ]
        )
    )
)
def test_normalizes_whitespace_for_arbitrary_markup(parts):
    text = extract_text("".join(parts))
    assert all(line and line == " ".join(line.split()) for line in text.splitlines())


@pytest.mark.parametrize("broadcast_hosts", [0, 100])
def test_host_consensus_selects_article_over_longer_sidebar(spark, broadcast_hosts):
    misleading = render_page_template("A short note.", BODY, 9)
    rows = [
        (
            i,
            f"https://www.Example.org:80/{i}",
            render_page_template(generate_text(i, 50), "Aside", i),
        )
        for i in range(6)
    ]
    rows += [
        (10, "http://example.org/x", misleading),
        (11, "http://example.net/x", misleading),
        (12, None, misleading),
    ]
    rows += [(13, "example.org/other-template", "<main>Its own way</main>")]
    extracted = extract_main_text(
        create_pages_df(spark, rows), broadcast_hosts=broadcast_hosts
    )
    actual = {row.page_id: row for row in extracted.collect()}
    assert [actual[i].text for i in range(6)] == [
        generate_text(i, 50) for i in range(6)
    ]
    assert tuple(actual[10])[2:] == ("A short note.", "body>div.page>div.b.box-", True)
    assert [(actual[i].text, actual[i].by_consensus) for i in (11, 12)] == [
        (BODY, False)
    ] * 2
    assert tuple(actual[13])[2:] == ("Its own way", "body>main", False)


def test_handles_edge_case_rows_and_tied_templates(spark):
    tied = [
        (5, "http://tie.example", "<main>one</main>"),
        (6, "http://tie.example", "<article>two</article>"),
    ] * 2
    rows = [
        (1, "http://a.example", None),
        (2, "", ""),
        (None, ":::", "plain text"),
        *tied,
    ]
    actual = (
        extract_main_text(create_pages_df(spark, rows))
        .select("page_id", "text", "by_consensus")
        .collect()
    )
    expected = [
        (1, "", False),
        (2, "", False),
        (None, "plain text", False),
        *[(5, "one", True), (6, "two", True)] * 2,
    ]
    assert Counter(map(tuple, actual)) == Counter(expected)
    assert extract_main_text(create_pages_df(spark, [])).collect() == []


def test_consensus_matches_reference_for_hosts_with_multiple_templates(spark):
    rng = random.Random(0)
    teaser = "<div class='note'>Read us every day!</div>"
    templates = [
        "<article>{}</article>",
        "<main>{}</main>",
        "<div class='a'>{}</div><div class='b'>{}</div>",
    ]
    rows = []
    for page_id in range(300):
        host = rng.randrange(25)
        article = f"<p>{generate_text(page_id, rng.choice([8, 60]))}</p>{teaser * (rng.randrange(25) < host)}"
        layout = rng.choices(templates, [host % 3, host % 4, 2])[0]
        sidebar = generate_text(1000 + page_id, rng.choice([2, 70]))
        rows.append(
            (page_id, f"http://host{host}.example", layout.format(article, sidebar))
        )

    expected = {}
    for url in {url for _, url, _ in rows}:
        host_pages = {
            page_id: ScoredPage(html)
            for page_id, page_url, html in rows
            if page_url == url
        }
        ballots = [page.ballot() for page in host_pages.values()]
        votes, box_counts = Counter(ballot.path for ballot in ballots), Counter(
            box for ballot in ballots for box in ballot.boxes
        )
        ranked_paths = sorted(votes, key=lambda path: (-votes[path], path))
        consensus_paths = [
            path
            for path in ranked_paths
            if votes[path] >= max(2, 0.2 * len(host_pages))
        ]
        boilerplate = {
            box
            for box, count in box_counts.items()
            if count >= 3 and 2 * count > len(host_pages)
        }
        expected |= {
            page_id: page.extract(consensus_paths, boilerplate)
            for page_id, page in host_pages.items()
        }
    assert {
        row.page_id: tuple(row)[2:]
        for row in extract_main_text(create_pages_df(spark, rows)).collect()
    } == expected
    urls_with_teaser = {
        url for page_id, url, _ in rows if "every day" in expected[page_id][0]
    }
    assert urls_with_teaser and "http://host24.example" not in urls_with_teaser


def test_duplicate_articles_are_not_treated_as_boilerplate(spark):
    parts = ["The title", BODY, "A closing word."]
    html = "<article><header><h1>{}</h1></header><div class='a'>{} {}</div><div class='b'>{}</div></article>"
    rows = [
        (page_id, "http://a.example", html.format(parts[0], BODY, page_id, parts[2]))
        for page_id in range(6)
    ]
    actual = extract_main_text(create_pages_df(spark, rows)).collect()
    assert all(
        row.text == f"{parts[0]}\n{BODY} {row.page_id}\n{parts[2]}" for row in actual
    )
