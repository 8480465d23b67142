import html
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from taskloom.llm.main_text import extract_main_text
from taskloom.llm.queries import page_texts
from tests.llm.expect import assert_rows

# These pages and their reader comments are synthetic test data.
A = (
    "The river rose overnight, and by morning the lower town, with its market, was flooded. "
    * 2
)
PARAGRAPH_B = (
    "Officials said that nobody was hurt, but that the bridge, built in 1890, will stay shut. "
    * 2
)
MENU = "".join(f"<li><a href='/{n}'>Section {n}, news.</a>" for n in range(30))
COMMENT = (
    "<div><b>Kim</b><p>I saw it myself, and it was quite a sight, I must say.</p></div>"
)
LEGAL_NOTICE = "All rights reserved. Terms, privacy, imprint."

PAGES = {
    "marked parts": (
        f"""<header><h1>The Site</h1></header><nav><ul>{MENU}</ul></nav>
        <div id="cookieNotice"><p>{PARAGRAPH_B}</p></div><main><article><header><h1>Flood</h1></header>
        <p>{A}<div class="ad-slot">{PARAGRAPH_B}</div><section><h2>Why</h2><ul><li>Rain<li>Snow</ul></section>
        <form><label>Mail</label><p>Sign up, now.</p></form>
        <div class="table-wrap"><table><tr><td>1<td>2<tr><td>3</table></div>
        <section id="comments">{COMMENT * 30}</section></article></main>
        <aside><p>{A}{PARAGRAPH_B}</p></aside><footer>{LEGAL_NOTICE}</footer>""",
        f"Flood {A} Why Rain Snow 1 2 3",
    ),
    "nameless divisions": (
        f"""<div><div><ul>{MENU}</ul></div><div><h1>Flood</h1><p>{A}</p><p>No.</p><p>{PARAGRAPH_B}</p></div>
        <div>{COMMENT * 30}</div><div><p>{LEGAL_NOTICE}</p></div></div>""",
        f"Flood {A} No. {PARAGRAPH_B}",
    ),
    "meaningless names and no headline": (
        f"""<div class=q><div class=k>Buy now, pay later!</div><div class=z><div class=t>{A}</div>
        <div class=k>Cheap boats.</div><div class=t>{PARAGRAPH_B}</div><div class=t>End</div></div>
        <div class=v><p>{LEGAL_NOTICE}</p><ul>{MENU}</ul></div></div>""",
        f"{A} {PARAGRAPH_B} End",
    ),
    "misleading wrappers": (
        f"<form><div class=has-sidebar><h1>Flood</h1><p>{A}</p><div class=sidebar>{PARAGRAPH_B}</div></form>",
        f"Flood {A}",
    ),
    "a short article": (
        f"<div>{A}</div><article><h1>Hi</h1><p>Yes</article>",
        "Hi Yes",
    ),
    "inline markup": (
        """<title>T</title><script>var a = "</p>x";</script><style>p{}</style><!-- <p>no -->
        <p>un<b>believ</b>able<br>caf&eacute; &amp;amp; &#128512; &lt;p&gt; 1 < 2
        <a href=x>link</a><span hidden>no</span><![if x]><i><p>a</i>b""",
        "unbelievable café &amp; 😀 <p> 1 < 2 link ab",
    ),
    "cut off": (f"<p>{A}<a href='/x", A),
    "an endless reference": (f"<p>a&#{'9' * 5000};", "a�"),
    "no markup": ("Just text & more", "Just text & more"),
    "no article": (f"<ul>{MENU}</ul><footer>{LEGAL_NOTICE}</footer>", ""),
    "very deep": ("<div><span>" * 20_000 + A, A),
    "very long": (f"<p><b>{A}" * 5_000, A * 5_000),
    "empty": ("", ""),
    "null": (None, ""),
}


@pytest.fixture(scope="module")
def extracted(spark) -> dict[str, str]:
    pages = spark.createDataFrame(
        [(k, v[0]) for k, v in PAGES.items()], "url string, html string"
    )
    return dict(extract_main_text(pages, keep=["url"]).select("url", "text").collect())


@pytest.mark.parametrize("name", PAGES)
def test_extracts_only_article_text(extracted, name):
    assert extracted[name].split(" ") == " ".join(PAGES[name][1].split()).split(" ")


def test_extracts_articles_from_sample_pages(spark, larger_dir):
    expected = []
    for page in pq.read_table(f"{larger_dir}/pages.parquet").to_pylist():
        article = re.search("(?s)<article>(.*)</article>", page["html"])[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_rows(page_texts(spark, larger_dir), expected)


def test_handles_null_ids_duplicates_column_collisions_and_empty_input(spark):
    schema = "page_id long, url string, html string"
    pages = spark.createDataFrame([(None, None, "<p>😀")] * 2, schema)
    pages = pages.withColumns({"text": F.lit(1), "n_chars": F.lit("mine")})
    assert_rows(extract_main_text(pages), [(None, None, "😀", 1)] * 2)
    assert extract_main_text(pages.limit(0)).collect() == []
