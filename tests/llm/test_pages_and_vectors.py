"""Main text of pages and exact vector search. Pages and vectors are made up."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from faultline.llm import main_text, top_k


def test_main_text_of_a_marked_article(spark):
    page = ("<html><head><title>T</title><script>var a='</p>';</script></head><body><nav><a href=x>Menu</a></nav><div class='ad'>Buy!</div>"
            "<article><h1>Fish &amp; chips</h1><p>One<b> two</b><br>three<p>Four\n  five <em>six</em>.</article>"
            "<section class=comments><p>First!</p></section><footer>&copy; us</footer>")
    odd = [page, None, "", "plain < text", "<p>open", "<!-- <p>no</p>", "<div>a</div>" * 3000]
    pages = spark.createDataFrame([(i, "http://a.example/x" if i % 2 else None, h, "t") for i, h in enumerate(odd)],
                                  "page_id long, url string, html string, text string")
    texts = {r.page_id: r.text for r in main_text.extract_main_text(pages).collect()}
    assert texts[0] == "Fish & chips\nOne two three\nFour five six."
    assert (texts[1], texts[2], texts[4], texts[5]) == ("", "", "open", "") and texts[6].count("a") == 3000
    assert main_text.extract_main_text(pages.limit(0)).count() == 0


@pytest.mark.parametrize(("page", "text"), [
    ("<body class='single has-sidebar'><p>Story</p></body>", "Story"),
    ("<article class='post comments-open'><p>Story</p></article>", "Story"),
    ("<main id=widget><h2 id='social-housing'>Homes</h2><p id='share-prices'>Up</p></main>", "Homes\nUp"),
    ("<div class='article-header'><h1>Title</h1></div><p>Story</p>", "Title\nStory"),
    ("<p>Story</p><div class='site-header'>x</div><div id='ad-slot-3'>x</div><div class='wide Cookie_Banner'>x</div><div role=navigation>x</div>", "Story"),
    ("<p>5 < 6 is true", "5 < 6 is true"), ("<p>a < b and c<d</p>", "a < b and c"), ("<p>cut off <a href='x", "cut off"), ("1 <2", "1 <2")])
def test_names_of_elements_lose_no_article_text(page, text):
    assert "\n".join(main_text.main_blocks(main_text.parse(page)[0], set())) == text


def test_a_text_on_every_page_of_a_site_is_removed(spark):
    rows = [(i, "https://Site.example/%d" % i, f"<body><div><p>Story {i} is new.</p></div><section>Read more on our site</section></body>") for i in range(20)]
    rows += [(100 + i, "https://small.example/", "<body><section>Only text</section></body>") for i in range(3)]
    texts = {r.page_id: r.text for r in main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(texts[i] == f"Story {i} is new." for i in range(20)) and texts[100] == "Only text"


@pytest.mark.parametrize("tag", ["p", "div"])
def test_a_repeated_text_among_alike_ones_is_removed(spark, tag):
    def page(i):
        story = [f"Part {n} of story {i}." for n in range(1 + i % 4)]
        texts = [*story[:i % 3], "Read more on our site.", *story[i % 3:]]
        return "<body><article>" + "".join(f"<{tag}>{t}</{tag}>" for t in texts) + "</article></body>", "\n".join(story)

    rows = [(i, f"https://site.example/{i}", page(i)[0]) for i in range(40)]
    texts = {r.page_id: r.text for r in main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert texts == {i: page(i)[1] for i in range(40)}


@pytest.mark.parametrize("k", [1, 5, 500])
def test_search_matches_a_full_comparison(spark, k):
    rng = np.random.default_rng(4)
    vectors = [[float(np.float32(x)) for x in v] for v in np.round(rng.normal(size=(200, 8)), 1)]
    rows = [(i, v) for i, v in enumerate(vectors)] + [(200, None), (201, [None] * 8), (202, [float("nan")] * 8), (203, vectors[0]), (None, vectors[1])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(3)
    got = {}
    for r in top_k.top_k(table, F.col("vec_id") % 20 == 0, k).collect():
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    whole = {i: np.floor(64 * np.array(v, np.float64)) for i, v in [*enumerate(vectors), (203, vectors[0])]}
    assert set(got) == set(range(0, 200, 20))
    for query, found in got.items():
        scores = sorted((-int(v @ whole[query]), i) for i, v in whole.items() if i != query)[:k]
        assert sorted(found) == [(n + 1, i, -s) for n, (s, i) in enumerate(scores)]
    assert top_k.top_k(table.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_search_leaves_out_groups_that_cannot_reach_the_best():
    rng = np.random.default_rng(5)
    near, far = rng.normal(50, 1, (top_k.GROUP, 8)), rng.normal(-50, 1, (top_k.GROUP, 8))
    x, queries = np.floor(np.concatenate([near, far])), np.floor(near[:3])
    keys, pivots = np.arange(len(x)), x[:1]
    distances = [np.sqrt(((m - pivots) ** 2).sum(axis=1))[:, None] for m in (queries, x)]
    bounds = top_k.group_bounds(queries, distances[0], x, distances[1])
    products = queries @ x.T
    assert (bounds >= products.reshape(3, 2, -1).max(axis=2)).all()
    x[top_k.GROUP:] = 1e6  # would win if it were looked at
    found = top_k.search_block(queries, np.arange(3), keys, x, bounds, np.full((3, 5), -np.inf))
    assert len(found[0]) >= 15 and found[1].max() < top_k.GROUP
