"""Pages with odd or broken markup; all pages are made up for the tests."""

import time

import pytest

from ratescope.llm import html_extraction


def texts(spark, page, n=4):
    rows = [(i, f"http://host.example/{i}", page(i)) for i in range(n)]
    got = html_extraction.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    return [r.text for r in sorted(got, key=lambda r: r.page_id)]


LONG = "a single long paragraph that is most of the page "


@pytest.mark.parametrize("page", [
    "<body><div><h1>Title {i}</h1><p>{i} {long}</p></div></body>",
    "<body><div class=story><header><h1>Title {i}</h1></header><p>{i} {long}</p></div><footer>f</footer></body>",
    "<body><header><h1>Title {i}</h1></header><div class=text><p>{i} {long}</div><div class=menu>m {i}</div></body>",
    "<body><header><h1>Site name</h1></header><div><h1>Title {i}</h1><div><p>{i} {long}</div></div></body>",
])
def test_titles_stay_with_the_article(spark, page):
    got = texts(spark, lambda i: page.format(i=i, long=LONG * 3))
    assert got == [f"Title {i}\n{i} {(LONG * 3).strip()}" for i in range(4)]


def test_apostrophes_in_unquoted_values(spark):
    assert texts(spark, lambda i: f"<body><div><p data-x=it's>First {i}</p><p title='a > b'>Second isn't</p></div></body>") == [
        f"First {i}\nSecond isn't" for i in range(4)]


@pytest.mark.parametrize("piece", ["<a '", "<a", "<a =\"", "<script ", "<!", "<p class='x' =", "<!--", "</", "<div id='", "<p>"])
def test_broken_tags_are_read_in_one_pass(piece):
    start = time.process_time()
    list(html_extraction._TOKEN.finditer(piece * (1_000_000 // len(piece))))
    assert time.process_time() - start < 2
