"""Main text of made-up web pages."""

from __future__ import annotations

import random

import pytest
from text_rows import sentences

from flowlearn.llm.page_text import extract_main_text

SCHEMA = "page_id long, url string, html string"


def _page(title: str, paragraphs: list[str], body: str) -> str:
    inside = f"<h1>{title}</h1>" + "".join(f"<p>{p}</p>" for p in paragraphs)
    return (f"<!DOCTYPE html><html><head><title>{title} - Site</title><style>p {{ x: 1 }}</style></head><body>"
            f"<nav><ul><li><a href='/'>Home</a></li><li>News</li></ul></nav><div class=\"cookie-notice\">We use cookies</div>"
            f"{body.format(inside)}<aside><p>Other stories</p></aside><form><input><button>Send</button></form>"
            f"<script>if (a < b) {{ var p = '<p>no</p>'; }}</script><footer><p>All rights reserved</p></footer></body></html>")


@pytest.mark.parametrize("body", [
    "<article>{}</article>", "<div id='content'>{}</div>", "<div class='x1'><div class='x2'>{}</div></div>",
    "<main><div>{}</div><section class='comments'><p>First!</p></section></main>"])
def test_the_article_is_left(spark, body):
    rng = random.Random(3)
    rows, want = [], {}
    for i in range(12):
        paragraphs = [sentences(rng, rng.randint(1, 4)) for _ in range(rng.randint(1, 6))]
        rows.append((i, f"https://www.site.example/{i}", _page(f"Title {i}", paragraphs, body)))
        want[i] = "\n".join([f"Title {i}", *paragraphs])
    assert {r["page_id"]: r["text"] for r in extract_main_text(spark.createDataFrame(rows, SCHEMA)).collect()} == want


def test_text_is_decoded_and_its_spaces_joined(spark):
    html = "<article><p>Fish &amp; chips,\n  <b>&eacute;t&#233;</b>&nbsp;now<!-- not this --></p><p> </p><p>1 &lt; 2<br>next</article>"
    found = extract_main_text(spark.createDataFrame([(1, "http://a.example/", html)], SCHEMA)).first()
    assert found["text"] == "Fish & chips, été now\n1 < 2 next"


def test_odd_pages_give_a_row_each(spark):
    rows = [(1, None, None), (2, "http://a.example", ""), (3, "not a url", "<p>plain"), (None, None, "<p>no id</p>"),
            (5, "http://b.example", "</div></p><<>> text <"), (5, "http://b.example", "no markup at all"),
            (6, "http://c.example", "<p>" + "long text " * 50_000)]
    found = extract_main_text(spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as site", "2 as slots")).collect()
    assert len(found) == len(rows) and all(r["text"] is not None for r in found)
    texts = [r["text"] for r in found]
    assert {"", "plain", "no id", "no markup at all", ("long text " * 50_000).strip()} <= set(texts)
    assert extract_main_text(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("body", [
    "<h1 class='post-title'>{0}</h1><div class='text'><p>{1}</p><p>{2}</p></div>",
    "<h1 class='post-title'>{0}</h1><div id='text-{3}'><p>{1}</p><p>{2}</p></div>",
    "<div class='x'><h1>{0}</h1><div class='a'><p>{1}</p></div></div><div class='b'><p>{2}</p></div>",
    "<article><header class='top'><h1>{0}</h1></header><p>{1}</p><p>{2}</p><footer>Tags</footer></article>"])
def test_no_part_of_the_article_is_missing(spark, body):
    rng = random.Random(9)
    parts = [(f"Title {i}", sentences(rng, 6), sentences(rng, 3), i) for i in range(8)]
    rows = [(p[3], "http://c.example/", f"<body><header>Site</header>{body.format(*p)}<footer>End</footer></body>") for p in parts]
    found = {r["page_id"]: r["text"] for r in extract_main_text(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {p[3]: "\n".join(p[:3]) for p in parts}


def test_lines_that_a_site_repeats_are_left_out(spark):
    rng = random.Random(10)
    own = [sentences(rng, 4) for _ in range(10)]
    html = "<article><p>{}</p><p>Read this in our app</p><div>{}</div></article>"
    rows = [(i, "http://d.example/", html.format(text, text[::-1])) for i, text in enumerate(own)]
    rows.append((10, "http://d.example/", "<article><p>Read this in our app</p></article>"))
    found = {r["page_id"]: r["text"] for r in extract_main_text(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {**{i: f"{text}\n{text[::-1]}" for i, text in enumerate(own)}, 10: "Read this in our app"}
