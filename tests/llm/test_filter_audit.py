"""The filter audit against a direct run of every order, on small made-up documents."""

from __future__ import annotations

import itertools
import random

from shoplens.llm import filter_audit

LETTERS = "ABCDE"


def documents(spark, rows):
    """Documents with extra columns whose names the audit uses itself."""
    return spark.createDataFrame(
        [(i, t, s, 1, "x", 2) for i, t, s in rows], "doc_id long, text string, source string, mask int, part string, n int"
    )


def failures(rows):
    """For every row the letters of the filters that it fails."""
    out = []
    for i, t, _ in rows:
        text = t or ""
        words = [w for w in text.replace("\t", " ").replace("\n", " ").split(" ") if w]
        copies = [j for j, u, _ in rows if (u or "") == text and j is not None]
        out.append({
            *("A" if len(words) < 50 else ""),
            *("B" if 100 * len(set(words)) < 65 * len(words) else ""),
            *("C" if 100 * sum("A" <= c <= "Z" for c in text) > 5 * len(text) else ""),
            *("D" if set(text) & set("#$%&*|") else ""),
            *("E" if copies and (i is None or min(copies) < i) else ""),
        })
    return out


def every_order(rows, labels):
    want, failed = {}, failures(rows)
    parts = {s or "" for _, _, s in rows}
    for part in parts:
        inside = [(f, labels.get(i, (None, None))) for (i, _, s), f in zip(rows, failed) if (s or "") == part]
        share = dict.fromkeys(LETTERS, 0)
        for order in map("".join, itertools.permutations(LETTERS)):
            left = inside
            for step, letter in enumerate(order, 1):
                gone = [x for x in left if letter in x[0]]
                left = [x for x in left if letter not in x[0]]
                share[letter] += len(gone)
                want[part, order, step] = [
                    len(left), len(gone), sum(letter in f for f, _ in inside) - len(gone), sum(f == {letter} for f, _ in inside),
                    sum(quality == 1 for _, (quality, _) in gone), sum(toxic == 1 for _, (_, toxic) in gone), letter,
                ]
        for key, row in want.items():
            if key[0] == part:
                row[-1] = share[key[1][key[2] - 1]]
    return want


def test_audit_matches_every_order(spark):
    rng = random.Random(5)
    base = [" ".join(rng.choices([f"w{k}" for k in range(rng.choice((30, 400)))], k=rng.choice((10, 49, 50, 80)))) for _ in range(14)]
    extra = ["", " # ", " AB ", " $\tX ", "\n"]
    rows = [(i, rng.choice(base) + rng.choice(extra), rng.choice(("s1", "s2", None))) for i in range(90)]
    rows += [(200, None, "s1"), (201, "", ""), (202, None, None), (203, "É" * 60, "s2"), (204, "A" * 5 + "b" * 95, "s2"), (205, "A" * 6 + "b" * 94, "s2")]
    rows += [rows[0], (None, rows[1][1], "s1"), (300, "word " * 200_000, "s2")]
    labels = {i: (rng.choice((0, 1, None)), rng.choice((0, 1))) for i in range(0, 90, 2)}
    table = spark.createDataFrame([(i, *x) for i, x in labels.items()], "doc_id long, quality int, toxic int")
    got = filter_audit.audit_filters(documents(spark, rows), table.union(table)).collect()
    assert {(r.part, r.filter_order, r.step): list(r)[3:] for r in got} == every_order(rows, labels)
    assert len(got) == 600 * 3


def test_audit_of_no_documents_and_no_labels(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_filters(documents(spark, [(1, "x", "s")]).limit(0), labels).count() == 0
    assert filter_audit.audit_filters(documents(spark, [(1, "x", "s")]), labels).count() == 600


def test_registered_audit_reads_both_tables(spark, data_dir):
    table = filter_audit.filter_audit(spark, f"{data_dir}/odd")
    docs = spark.read.parquet(f"{data_dir}/odd/documents.parquet")
    first = table.filter("filter_order = 'ABCDE' and step = 1").selectExpr("sum(kept + removed) as n").first().n
    assert first == docs.count()
