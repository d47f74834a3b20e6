"""Page and vector operators on small inputs."""

import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordermart.llm import page_text, vector_duplicates


def test_article_without_its_surroundings(spark):
    # Made-up pages.
    furniture = "<header>Site</header><p>Shared line</p>"
    pages = [(1, "http://h/a/1", f"<title>t</title><nav>menu</nav>{furniture}<article><h1>One &amp; two</h1><p>A\n <b>b</b>&nbsp;c<div class='comments'>no</div></article><footer>f</footer>"),
             (2, "http://h/b/1", f"{furniture}<p>Only here<p>And here<script>var x='</p>'</script>"), (3, "http://h/b/2", f"{furniture}<p>Other text"),
             (4, None, None), (5, "http://alone/", "<p>Shared line"), (5, "http://alone/", ""), (6, "http://other/b/2", "plain < text"),
             (7, "http://single/", "<!DOCTYPE html><?xml version='1.0'?><p>No neighbour")]
    got = {(r.page_id, r.text) for r in page_text.extracted(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got == {(1, "One & two\nA b c"), (2, "Only here\nAnd here"), (3, "Other text"), (4, ""), (5, "Shared line"), (5, ""), (6, "plain < text"), (7, "No neighbour")}
    assert page_text.extracted(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_pages_of_one_path_fill_many_ranges(spark, monkeypatch):
    monkeypatch.setattr(page_text, "RANGE_PAGES", 50)
    # Made-up pages.
    pages = [(i, None if i % 2 else f"http://h/index.php?id={i}", f"<p>Shared line<p>Text {i}") for i in range(1000)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    assert len(set(page_text.range_bounds(frame.withColumn("place", F.lit("h\n/index.php"))))) == 20
    assert {(r.page_id, r.text) for r in page_text.extracted(frame).collect()} == {(i, f"Text {i}") for i in range(1000)}


@pytest.mark.parametrize("html, text", [  # made-up pages
    ("<head><meta charset=x><title>t</title><p>Text", "Text"),
    ("<div class='content no-sidebar'><p>Text</div>", "Text"),
    ("<article>A<div data-class='menu' title='x class=menu'>Text</div>B</article>", "A\nText\nB"),
    ("<article><header class=entry-header><h1>Head</h1></header>A<section id=comments><article class=comment>no</article></section>B</article>", "Head\nA\nB"),
    ("<p class=advert>no<p>Text<ul><li class=menu>no<li>Yes</ul>", "Text\nYes"),
    ("<p>Text</p><article class='comment'>no</article>", "Text"),
    ("<form id=page><article>Text</article></form>", "Text"),
    ("<p>Text</p><aside><article>Another story</article></aside>", "Text"),
    ("<div class=ad>no<div>no</div>no</div>Text <span class=share>no <span>no</span> no</span>", "Text"),
    ("<table><tr><td>A<td class=ads>no<tr><td>B</table><nav>never closed", "A\nB"),
    ("<svg/><p>a &lt; b<br>c</b></p></article></nope> d <a href='x>y'>e</a", "a < b c\nd e"),
    ("<div role=navigation>no</div><!-- <p>no --><script>'<p>no'</script >Text<!-- no", "Text")])
def test_markup_of_ordinary_pages(html, text):
    assert page_text.main_text(page_text.blocks(html), None) == text


@pytest.mark.parametrize("html", ["<a " * 20_000, "<a '" * 20_001, "<!" * 30_000, "<script" * 9000, "<div class=menu>" * 5000 + "</x>" * 9000, "<li>" * 20_000])
def test_broken_markup_takes_time_in_proportion(html):
    start = time.process_time()
    page_text.blocks(html)
    assert time.process_time() - start < 2


def test_copies_are_no_neighbours(spark):
    # Made-up pages: copies of an article and one more page of the host.
    article = "".join(f"<p>Sentence {i} of the story." for i in range(9))
    pages = [(i, f"http://h/a/{i}", f"<p>Shared line{article}" + (f"<p>Copy {i}" if i % 2 else "")) for i in range(40)]
    pages.append((99, "http://h/b/1", "<p>Shared line<p>Something else"))
    got = {r.page_id: r.text for r in page_text.extracted(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    story = "\n".join(f"Sentence {i} of the story." for i in range(9))
    assert got == {i: story + (f"\nCopy {i}" if i % 2 else "") for i in range(40)} | {99: "Something else"}


def test_common_lines_are_a_longest_common_subsequence():
    assert page_text.common_lines(list("abcbdab"), list("bdcaba")).__len__() == 4
    assert page_text.common_lines([], ["a"]) == set()


def test_close_vectors_are_counted_in_groups(spark, monkeypatch):
    monkeypatch.setattr(vector_duplicates, "BLOCK_ROWS", 7)  # so that groups take several blocks
    random = np.random.default_rng(6)
    centres = random.standard_normal((8, 16))
    vectors = np.concatenate([np.repeat(centres, 20, axis=0) + 0.1 * random.standard_normal((160, 16)), random.standard_normal((40, 16))])
    rows = [(i, [float(x) for x in v], i % 2) for i, v in enumerate(vectors)]
    odd = [(300, None, 1), (301, [0.0] * 16, 1), (302, [None, *[1.0] * 15], 1), (303, [float("nan")] * 16, 1), (304, rows[0][1], None), (305, [1.0, 2.0], 1)]
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vector_duplicates.near_vectors(
        spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>, label int")).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.93) & (np.arange(200)[:, None] % 2 == np.arange(200) % 2)
    least = np.arange(200)
    for _ in range(200):
        least = np.where(near, least, 999).min(1)
    assert got == {i: (int(near[i].sum()) - 1, int(least[i]), int(least[i]) == i) for i in range(200)} | {i: (0, i, True) for i in range(300, 306)}
    assert vector_duplicates.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


def test_copies_between_two_close_vectors_dont_part_them(spark):
    random = np.random.default_rng(1)
    x = random.standard_normal(16)
    y = x + 0.15 * random.standard_normal(16)
    others = np.concatenate([random.standard_normal((20000, 16)), x + 0.6 * random.standard_normal((100_000, 16))])
    cosine = lambda a, b: a @ b / np.linalg.norm(a, axis=-1) / np.linalg.norm(b)
    assert cosine(x, y) > 0.93
    others = others[(cosine(others, x) < 0.9) & (cosine(others, y) < 0.9)]
    between = []
    for turn in range(vector_duplicates.PASSES):  # one that lies between them in each pass
        side = lambda v: (v @ vector_duplicates._planes(turn, 16) > 0) @ (1 << np.arange(vector_duplicates.PLANES - 1, -1, -1, dtype=np.int64))
        low, high = sorted((side(x), side(y)))
        between.append(others[np.flatnonzero((side(others) > low) & (side(others) < high))[0]])
    vectors = [x, y, *(v for v in between for _ in range(20))]
    got = {r.vec_id: (r.n_links, r.component_id) for r in vector_duplicates.near_vectors(
        spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, label int")).collect()}
    assert got[0] == got[1] == (1, 0)
    assert all(n >= 19 for i, (n, _) in got.items() if i > 1)


def test_larger_labels_get_more_passes():
    passes = [vector_duplicates.passes_for(n, 0.93, 16) for n in (0, 10, 1000, 10**5, 10**6, 10**7)]
    assert passes == sorted(passes) and passes[0] == 1 and passes[3] > vector_duplicates.PASSES
    # Among 100,000 vectors spread evenly, pairs at a cosine of 0.93 lie within 16 places in one of the passes.
    random, found = np.random.default_rng(2), np.zeros(2000, bool)
    for _ in range(passes[3]):
        sides = random.standard_normal((2000, 2, 40))
        sides[:, 1] = 0.93 * sides[:, 0] + np.sqrt(1 - 0.93**2) * sides[:, 1]
        places = np.sort(((sides > 0) @ 0.5 ** np.arange(1, 41)), axis=1)
        crowd = np.sort(random.random(100_000))
        found |= np.diff(np.searchsorted(crowd, places), axis=1)[:, 0] < 16
    assert found.mean() >= vector_duplicates.RECALL - 0.01


def test_links_in_a_narrow_cone(spark):
    """Made-up vectors with a mean cosine of 0.7, among them 200 pairs that are just close enough."""
    pick = np.random.default_rng(5)
    size, pairs, c = 96, 200, 0.7
    unit = lambda x: x / np.linalg.norm(x, axis=-1, keepdims=True)
    axis = unit(np.ones(size))
    side = lambda n: (lambda x: unit(x - np.outer(x @ axis, axis)))(pick.standard_normal((n, size)))
    spread = side(5000)
    near = (0.938 - c) / (1 - c)  # cosine of the parts beside the axis
    other = side(pairs)
    other = unit(other - (other * spread[:pairs]).sum(1, keepdims=True) * spread[:pairs])
    beside = np.concatenate([spread, near * spread[:pairs] + np.sqrt(1 - near**2) * other])
    vectors = np.sqrt(c) * axis + np.sqrt(1 - c) * beside
    cosines = vectors[:5000] @ vectors[5000:].T
    assert (np.diagonal(cosines) >= 0.93).all() and 0.68 < cosines.mean() < 0.72
    rows = [(i, 1, v.tolist()) for i, v in enumerate(vectors)]
    got = vector_duplicates.near_vectors(spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")).filter("vec_id >= 5000").collect()
    assert np.mean([r.component_id == r.vec_id - 5000 for r in got]) >= 0.9
