"""Page texts and web archives on made-up pages."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from pointmap.llm.html_text import extract_text, fit_weights, main_text
from pointmap.llm.warc import read_records, write_archives

MANY = "some words of an article " * 12
PAGES = {
    f"<nav><a>Home</a></nav><div class=ad>Buy</div><article><h1>T</h1><p>{MANY}<p>a<b>b</b>&amp;c<br>d</article><footer>x</footer>": f"T\n\n{MANY.strip()}\n\nab&c d",
    f"<script>var t='</p>'</script><div class='side-bar sidebar'>{MANY}</div><div class=text><p>{MANY}</p><form>Name</form><p>End</p></div>"
    f"<div id=comments><p>{MANY}</p></div>": f"{MANY.strip()}\n\nEnd",
    "": "", None: "", "<b": "<b", "<p>One</p>": "One",
}


def test_main_text(spark):
    df = spark.createDataFrame([(p,) for p in PAGES], "html string")
    weights = fit_weights(df)
    for row in df.select("html", extract_text(F.col("html"), weights).alias("text")).collect():
        assert row.text == PAGES[row.html]
    assert fit_weights(df.where("false"))["#word"] > 0


def test_names_of_outer_elements_leave_the_article():
    weights = {"#word": 1.0, "#tag": -1.0}
    for page in (f"<body class='has-sidebar'><p>{MANY}</p></body>", f"<div class='content with-sidebar'><p>{MANY}</p></div>",
                 f"<body class='search widget'><div id=sidebar-layout><article><p>{MANY}</p></article><div class=sidebar>Links</div></div></body>",
                 f"<form id=search><main><p>{MANY}</p></main></form><aside><article>Another one</article></aside>"):
        assert main_text(page, weights) == MANY.strip()


def test_scores_set_the_borders():
    """Menus and footers without a telling name, beside an article and in a page that marks none."""
    weights = {"#word": 0.3, "#tag": -2.0}
    links = "<a href=/a>Home</a> <a href=/b>News</a> <a href=/c>All topics</a>"
    marked = f"<div class=toplinks>{links}</div><article><h1>Title</h1><p>{MANY}</p><p>End</p></article><div class=legal>All rights are ours</div>"
    assert main_text(marked, weights) == f"Title\n\n{MANY.strip()}\n\nEnd"
    plain = f"<div>{links}</div><h1>Title</h1><p>{MANY}</p><p>End</p><div><ul><li>{links}<li>{links}</ul></div>"
    assert main_text(plain, weights) == f"Title\n\n{MANY.strip()}\n\nEnd"
    assert main_text(plain, weights | {"#tag": -0.01}).startswith("Home News")
    assert main_text(plain, weights | {"<h1": -9.0}) == f"{MANY.strip()}\n\nEnd"
    assert main_text(marked, weights | {"<p": -9.0}) == f"Title\n\n{MANY.strip()}"


def test_inline_elements_close_at_any_depth():
    weights = {"#word": 1.0, "#tag": -1.0}
    page = "<ul>" + "<li>one item of a list" * 3000 + f"<span class=share>Share</span><p>{MANY}</p>"
    assert main_text(page, weights).endswith(MANY.strip())


def test_archives_read_back(spark):
    pages = [(3, "http://a/%20é x", MANY), (1, None, MANY), (2, "u", "short"), (5, "u", "short"), (4, "u", None), (6, "u", "z" * 3_000_000), (6, "u", "z" * 3_000_000)]
    df = spark.createDataFrame(pages, "id long, url string, body string")
    index = write_archives(df, "id", "url", "body")
    got = sorted(((int(r.id), r.url, r.record_type, r.refers_to, r.payload_bytes, r.payload_digest, bytes(r.payload).decode())
                  for r in read_records(index).collect()), key=lambda r: r[0])
    want = sorted(((i, u, "revisit" if i == 3 else "response", "1" if i == 3 else None, len((b or "").encode()),
                    hashlib.sha256((b or "").encode()).hexdigest(), "" if i == 3 else b or "") for i, u, b in pages), key=lambda r: r[0])
    assert got == want
    assert read_records(index.where("id = '6'")).count() == 2
    assert write_archives(df.where("false"), "id", "url", "body").count() == 0
