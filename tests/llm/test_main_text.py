"""Main text of hand-made pages, and of the sample pages against their article elements."""

import html
import random
import re

import pytest
from pyspark.sql import functions as F

from dimhistory.llm.main_text import main_text, page_text

STORY = "<h1>A  title &amp; more</h1><p>First\n <b>bold</b> part.<p>Second&nbsp;one<br>goes on.</p><ul><li>Point</li></ul><p>End.</p>"
STORY_TEXT = "A title & more\nFirst bold part.\nSecond one goes on.\nPoint\nEnd."
MENU = "<ul>" + "".join(f'<li><a href="/{i}">Some menu entry {i}</a></li>' for i in range(9)) + "</ul>"


@pytest.mark.parametrize("page,text", [
    ("", ""),
    ("<p>only this", "only this"),
    (f"<html><head><title>t</title><style>p {{}}</style></head><body><nav>{MENU}</nav><header><h2>Site</h2></header><article>{STORY}</article>"
     "<footer>&copy; somebody</footer><script>var x = '<p>no</p>';</script></body></html>", STORY_TEXT),
    (f"<body><div class='cookie-notice'>We use cookies, accept them all</div>{MENU}<div>{STORY}</div>{MENU}<div id=footer>Owner</div>", STORY_TEXT),
    (f"<main><aside>Read this too</aside><article>{STORY}<div class='comments'><article><p>{'A reader wrote this. ' * 99}</p></article></div></article></main>", STORY_TEXT),
    (f"<article>{STORY.replace('<p>Second', '<div class=ad>Buy now</div><form><p>Your mail</p></form><p>Second')}</article>", STORY_TEXT),
    (f"<article><header>{STORY}</header></article><div>{'Other words beside it. ' * 99}</div>", STORY_TEXT),
    (f"<article>{STORY}<p>cut o<!-- never closed <p>x</p>", STORY_TEXT + "\ncut o"),
    (f"<article>{STORY}<p>cut o<a href='", STORY_TEXT + "\ncut o"),
    ("<article><p>1 &lt; 2 <![CDATA[x]]> &#x41;&bogus; < 3</p></article>", "1 < 2 A&bogus; < 3"),
])
def test_hand_made_pages(page, text):
    assert page_text(page) == text


def test_broken_markup_never_fails():
    pick = random.Random(5)
    pieces = ["<", ">", "<!", "<![", "--", "</", "<p", "<a href=\"", "&#x", "<!--", "text ", "'", "/>", "<script>", "<article>", "</article>", "<?", "é"]
    for _ in range(3000):
        page_text("".join(pick.choice(pieces) for _ in range(pick.randint(1, 30))))


def test_sample_pages_give_their_whole_article(spark, data_root):
    pages = spark.read.parquet(f"{data_root}/sf0.01/pages.parquet")
    for page in pages.select("html", main_text(F.col("html")).alias("text")).collect():
        article = page.html.split("<article>")[1].split("</article>")[0]
        blocks = [" ".join(html.unescape(re.sub("<[^>]*>", "", part)).split()) for part in re.split("</?(?:p|h1)>", article)]
        assert page.text == "\n".join(filter(None, blocks))


def test_null_and_repeated_pages(spark):
    pages = spark.createDataFrame([(None,), ("",), ("<p>x",), ("<p>x",)], "html string")
    assert [r.text for r in pages.select(main_text(F.col("html")).alias("text")).collect()] == ["", "", "x", "x"]
