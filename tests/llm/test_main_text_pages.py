"""Main text of pages of different make.  All pages are made up for the test."""

import random
import time

import pytest

from shoptrail.llm import main_text
from tests.llm.test_corpus import prose


def test_plain_page_keeps_its_text():
    parts = ["A heading", prose(1, 40), "Short one.", "first item", "second item"]
    page = (f"<html><body><nav><a href=x>Home</a></nav><h1>{parts[0]}</h1><p>{parts[1]}</p><p>{parts[2]}</p>"
            f"<ul><li>{parts[3]}</li><li>{parts[4]}</li></ul><ul><li><a href=y>Other page</a></li></ul><footer>Imprint</footer></body></html>")
    assert main_text.main_text(page) == "\n".join(parts)


@pytest.mark.parametrize("name", ["reader-comments", "user-comment", "comment", "comments-area", "userComments", "article-discussion"])
def test_comments_inside_an_article_go(name):
    text = prose(2, 60)
    nested = f'<div class="{name}"><p>{prose(3, 60)}</p><div class="{name}"><p>{prose(4, 5)}</p></div></div>'
    assert main_text.main_text(f"<article><p>{text}</p>{nested}</article>") == text


@pytest.mark.parametrize("name", ["comments-open", "no-comments", "has-comments post"])
def test_names_of_a_state_leave_the_article(name):
    assert main_text.main_text(f'<article class="{name}"><p>{prose(5, 50)}</p></article>') == prose(5, 50)


def test_very_long_pages_take_seconds():
    draw = random.Random(6)
    blocks = [f"<p>{'word ' * draw.randint(1, 40)}</p>" if draw.random() < 0.6 else "<p><a href=x>a link to read</a></p>" for _ in range(100_000)]
    start = time.monotonic()
    text = main_text.main_text(f"<body><h2>Head</h2>{''.join(blocks)}</body>")
    assert text.count("\n") > 40_000 and time.monotonic() - start < 30


def test_pages_table_with_odd_rows(spark):
    rows = [(1, "u", None, 5), (2, None, "", 5), (3, "u", "<p>", 5), (4, "u", "plain &amp; simple", 5), (4, "u", "plain &amp; simple", 5), (None, "u", "<b>x", 5)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, n_chars int")
    got = sorted(map(str, main_text.extract_main_text(pages).collect()))
    assert len(got) == 6 and sum("plain & simple" in row for row in got) == 2
    assert main_text.extract_main_text(pages.limit(0)).count() == 0
