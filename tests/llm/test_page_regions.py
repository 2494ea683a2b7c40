"""Which parts of a page count as its article, on pages made up for the test."""

import time

import pytest

from cinderlake.llm.html_text import extract_text, read_page


def texts(spark, pages):
    rows = [(i, url, page) for i, (url, page) in enumerate(pages)]
    return [r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()]


def test_what_articles_repeat_stays_and_what_surrounds_them_goes(spark):
    # No element or class name tells menu, article and footer apart.
    recipe = ("<div><p>All recipes<p>About us</div><div><h2>Dish {0}</h2><h3>Ingredients</h3><ul><li>{0} eggs<li>Salt</ul>"
              "<h3>Method</h3><p>Boil for {0} minutes.</p><p>The end.</p></div><div><p>Made with care</div>")
    marked = "<div><p>Menu</div><article><h1>Story {0}</h1><p>As ever.</p><p>The end.</p></article>"
    found = texts(spark, [("http://food.example.com/", recipe.format(i)) for i in range(12)]
                  + [("http://news.example.com/", marked.format(i)) for i in range(12)])
    assert found[:12] == [f"Dish {i}\nIngredients\n{i} eggs\nSalt\nMethod\nBoil for {i} minutes.\nThe end." for i in range(12)]
    assert found[12:] == [f"Story {i}\nAs ever.\nThe end." for i in range(12)]


@pytest.mark.parametrize("page", [
    "<form action=x><article><p>Kept</p></article><input></form>", "<form><h1>Kept</h1></form>", "<p>Kept</p><form><label>Your name</label><input></form>",
    "<article><p>Kept</p><article class='comment'><p>First!</p></article></article>", "<article><p>Kept</p><ul class='user-comments'><li>First!</ul></article>",
    "<p>Kept</p><div style='color:red; display: none'>x</div>", "Kept<form><div><p>x</form>"])
def test_forms_comments_and_hidden_text(page):
    assert [text for _, text in read_page(page)[1]] == ["Kept"]


@pytest.mark.parametrize("page", ["<a " * 350_000, "<div>" * 100_000 + "x", '<a "<a \'' * 100_000 + ">", "<b>" * 50_000 + "</i>" * 50_000 + "x"])
def test_broken_pages_take_linear_time(page):
    start = time.process_time()
    read_page(page)
    assert time.process_time() - start < 15


def test_no_pages(spark):
    assert extract_text(spark.createDataFrame([], "page_id long, url string, html string, host string")).count() == 0
