"""Periodic runs against a direct search for every period, on made-up texts."""

from __future__ import annotations

import hashlib
import random
import time

import pytest

from shoplens.llm import periodic


def every_run(words):
    """All maximal stretches with period q of at least max(6, 4q) words, the smallest period of each."""
    found, n = [], len(words)
    for q in range(1, n // 4 + 1):
        i = 0
        while i + q < n:
            start = i
            while i + q < n and words[i] == words[i + q]:
                i += 1
            part = words[start : i + q]
            shorter = any(all(part[k] == part[k + d] for k in range(len(part) - d)) for d in range(1, q))
            if len(part) >= max(6, 4 * q) and not shorter:
                found.append((start, len(part), q))
            i += 1
    return sorted(set(found))


def collapsed(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


@pytest.fixture(scope="module")
def rows():
    rng, texts = random.Random(2), []
    for _ in range(150):
        words = []
        for _ in range(rng.randint(0, 8)):
            unit = rng.choices("abcdé", k=rng.randint(1, 9))
            words += unit * rng.randint(1, 6) + rng.choices("abxyz", k=rng.randint(0, 3))
        texts.append(rng.choice((" ", " \t", "\n")).join(words))
    found = list(enumerate(texts))
    return [*found, found[3], (500, None), (501, ""), (502, " \n"), (None, "la " * 9), (503, "a b " * 3 + "a"), (504, "ha " * 5), (505, "ha " * 6)]


def test_runs_and_collapsed_texts_match_direct_search(spark, rows):
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, runs int, n_words string")
    got = periodic.periodic_runs(docs).collect()
    want = [(i, (t or "").split(), every_run((t or "").split())) for i, t in rows]
    assert sorted([(r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.text) for r in got], key=str) == sorted(
        [(i, len(w), runs, collapsed(w, runs)) for i, w, runs in want], key=str
    )
    assert sum(len(runs) for _, _, runs in want) > 100


def test_summary_names_the_longest_run(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: tuple(r)[1:] for r in periodic.run_summary(periodic.periodic_runs(docs)).collect()}
    for i, t in rows:
        words = (t or "").split()
        runs = every_run(words)
        best = min(((-length, start, period) for start, length, period in runs), default=None)
        longest = (best[1], -best[0], best[2], -best[0] * 1000 // best[2]) if best else (None,) * 4
        digests = ("".join(f"{s},{n},{p}\n" for s, n, p in runs), collapsed(words, runs))
        assert got[i] == (len(runs), *longest, *(hashlib.sha256(x.encode()).hexdigest() for x in digests))


def test_no_documents(spark):
    assert periodic.periodic_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_time_grows_with_the_text(spark):
    rng = random.Random(4)
    unit = [rng.randrange(3000) for _ in range(5000)]
    seconds = []
    for copies in (4, 16):
        begin = time.process_time()
        assert periodic.runs_of(unit * copies) == [(0, 5000 * copies, 5000)]
        seconds.append(time.process_time() - begin)
    assert seconds[1] < 10 * seconds[0]
