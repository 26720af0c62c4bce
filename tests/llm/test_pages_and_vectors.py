"""Main text on arranged pages, and vector links against all cosines. All inputs are made up."""

from __future__ import annotations

import random
import re
import time

import numpy as np

from shoplens.llm import html_text, vector_dedup

PAGE = """<head><title>t</title><script>"<p>no</p>"</script></head><body><div class="cookie-notice">We use cookies.</div>
<div id=wrap><div class="post-body"><h1>Head&amp;line</h1><p><b>First,  text<br>that is long enough.<p>Second one, also long.
<aside>Related: x</aside></div><div id="comments"><p>Great post, thanks.</p></div></div><footer>&copy; us</footer>"""


def test_main_text(spark):
    rows = spark.createDataFrame([(1, "u", PAGE, "x"), (2, None, None, "x"), (3, "u", "", "x"), (None, "u", "<div" * 3, "x")], "page_id long, url string, html string, text string")
    got = {r.page_id: r.text for r in html_text.main_text(rows).collect()}
    assert got[1] == "Head&line\n\nFirst, text that is long enough.\n\nSecond one, also long."
    assert got[2] == got[3] == ""
    assert html_text.main_text(rows.limit(0)).count() == 0


def test_broken_markup_takes_linear_time():
    pieces = ["<a ", "<a '", "<a ' \" ", "<a b='c' \"", "<!x ", "<b></i>", "<b><hr>", "</b>", "<!--", "<a x='>", "<b><div></b>"]
    for piece in pieces:
        for tail in ("", ">", "'>", "\">"):
            times = []
            for n in (4_000, 32_000):
                began = time.perf_counter()
                html_text.Page("<p>Text</p>" + piece * n + tail)
                times.append(time.perf_counter() - began)
            assert times[1] < 0.5 + 20 * times[0], (piece, tail)


def test_tags_end_outside_quotes():
    """Against a search from every tag to the end of the page, on random markup."""
    rng = random.Random(5)
    whole = re.compile(r"""(?:"[^"]*+"|'[^']*+'|[^>"'])*+>""")
    for _ in range(3000):
        source = "".join(rng.choices(["<a", " ", "'", '"', ">", "x" * 120, "b="], k=rng.randint(1, 25)))
        tokens, at = html_text.Tokens(source), 0
        while at < len(source):
            end, tag, _, _ = tokens(at)
            if source[at] == "<":
                found = whole.match(source, html_text._TAG.match(source, at).end())
                assert (end, tag is None) == ((found.end(), False) if found else (at + 1, True))
            at = end


def test_unseen_layouts():
    pages = list(html_text._layouts(60, seed=5))
    found = " ".join(html_text.extract(pages, html_text.model())).split()
    wanted = sum(w[0] == "k" for source in pages for w in re.sub("<[^>]*>", " ", source).split())
    right = sum(w[0] == "k" for w in found)
    assert right >= 0.98 * wanted and right >= 0.98 * len(found)


def test_vector_links_match_all_cosines(spark):
    rng = np.random.default_rng(2)
    centers = rng.normal(size=(30, 24))
    x = np.repeat(centers, 20, 0) + rng.normal(size=(600, 24)) * rng.uniform(0.05, 0.5, (600, 1))
    x[5] = x[4]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [0.0] * 24), (902, [float("nan")] * 24), (903, [None] * 24), (904, []), (None, x[0].tolist())]
    got = {r.vec_id: r for r in vector_dedup.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    label = np.arange(600)
    for _ in range(600):
        label = np.where(near, label[None], 600).min(1)
    assert len(got) == len(rows)
    missed = sum(near[i].sum() - 1 - got[i].n_links for i in range(600))
    assert 0 <= missed <= 0.001 * near.sum()
    assert [got[i].component_id for i in range(600)] == label.tolist()
    assert all(got[i].n_links == 0 and got[i].kept for i in (900, 901, 902, 903, 904, None))


def test_links_of_a_crowded_cell_count_once(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "BLOCK", 7)
    rng = np.random.default_rng(3)
    x = rng.normal(size=24) + rng.normal(size=(60, 24)) * 0.02
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    got = vector_dedup.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {(r.n_links, r.component_id) for r in got} == {(59, 0)}


def test_no_vectors(spark):
    assert vector_dedup.near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
