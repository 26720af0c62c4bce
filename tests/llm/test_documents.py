"""Document operators against brute force, on small rows with nulls, repeats and empty tables.

All texts are made up for the tests, credentials and insults included.
"""

from __future__ import annotations

import random
import re
import time

import pytest

from shoplens.llm import decontaminate, licenses, mixing, near_dedup, quality, secrets, substring_dedup, toxicity

SCHEMA = "doc_id long, text string, source string, score string, spans int"


def prose(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefg", k=rng.randint(2, 7))) for _ in range(n)]


def frame(spark, rows):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, s, "x", 1) for i, t, s in rows], SCHEMA)


@pytest.fixture(scope="module")
def rows():
    base = [prose(i, 150) for i in range(12)]
    near = [[*b[:70], "changed", *b[71:]] for b in base[:4]]
    shared = prose(99, 60)
    long = prose(7, 6000)
    texts = [*base, *near, *[[*prose(50 + i, 30), *shared, *prose(80 + i, 20)] for i in range(5)], long, [*long[:5990], "end"]]
    found = [(i + 1, " ".join(t), f"s{i % 3}") for i, t in enumerate(texts)]
    return [*found, found[0], (40, found[1][1], None), (41, None, "s0"), (42, "", None), (43, " \n ", "s1"), (44, "one two", "s1"), (45, "one two", "s2"), (None, found[2][1], "s2")]


def grams(text):
    words = (text or "").split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_match_all_pairs(spark, rows):
    known = [(i, grams(t)) for i, t, _ in rows if i is not None]
    group = {i: i for i, _ in known}
    for _ in known:
        for i, a in known:
            for j, b in known:
                if a and b and len(a & b) >= 0.8 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    got = near_dedup.near_duplicates(frame(spark, rows)).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: r.group_id for r in got if r.doc_id} == group
    assert all(r.kept == (r.doc_id is None or r.doc_id == r.group_id) for r in got)


@pytest.mark.parametrize("block", [1000, 25])
def test_a_family_from_one_template_keeps_every_link(spark, monkeypatch, block):
    """Letters filled in from a template, most of them at a similarity of 0.5 to 0.85, and one that repeats itself."""
    monkeypatch.setattr(near_dedup, "BLOCK", block)
    rng, template = random.Random(9), prose(1, 160)
    letters = []
    for _ in range(130):
        words = list(template)
        for k in rng.sample(range(160), rng.randint(2, 11)):
            words[k] = f"name{rng.randint(0, 3)}"
        letters.append(" ".join(words))
    letters += [letters[3] + " dear all" * 12, letters[4] + " dear all" * 30]
    sets = [grams(t) for t in letters]
    group = list(range(len(letters)))
    near = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if len(a & b) >= 0.8 * len(a | b)]
    for _ in letters:
        for i, j in near:
            group[i] = group[j] = min(group[i], group[j])
    assert 10 < len(set(group)) < 120
    got = near_dedup.near_duplicates(frame(spark, [(i, t, "s") for i, t in enumerate(letters)])).collect()
    assert {r.doc_id: r.group_id for r in got} == dict(enumerate(group))


def test_a_pair_in_a_crowded_bucket_is_found(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK", 70, raising=False)
    texts = {i: " ".join(prose(i, 20)) for i in range(300)}
    texts[222] = texts[111] + " end"
    buckets = spark.createDataFrame([(i, 1) for i in texts], "text_id long, bucket long")
    marks = spark.createDataFrame([(i, bytearray(near_dedup.REGISTERS)) for i in texts], "text_id long, marks binary")
    groups = near_dedup.similar_texts(buckets, marks, spark.createDataFrame(list(texts.items()), "text_id long, text string"))
    assert {tuple(r) for r in groups.collect()} == {(111, 111), (222, 111)}


@pytest.mark.parametrize("hot", [10_000, 1])
def test_repeated_passages_match_all_windows(spark, rows, monkeypatch, hot):
    monkeypatch.setattr(substring_dedup, "HOT_HOLDERS", hot)
    monkeypatch.setattr(substring_dedup, "GROUP_ANCHORS", 20)
    order = lambda i: float("inf") if i is None else i
    first: dict = {}
    for i, t, _ in rows:
        w = (t or "").split()
        for k in range(len(w) - 49):
            first[tuple(w[k : k + 50])] = min(order(i), first.get(tuple(w[k : k + 50]), float("inf")))
    want = []
    for i, t, _ in rows:
        w = (t or "").split()
        gone = {k + j for k in range(len(w) - 49) if first[tuple(w[k : k + 50])] < order(i) for j in range(50)}
        want.append((i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    got = [tuple(r) for r in substring_dedup.remove_repeated_passages(frame(spark, rows)).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert sum(r[2] for r in got) > 0


def test_benchmark_items_inside_long_documents(spark, rows):
    item, short = prose(500, 40), prose(501, 9)
    docs = [*rows, (60, " ".join([*prose(1, 3000), *item, *prose(2, 500)]), "s"), (61, " ".join([*item[:20], *prose(3, 300)]), "s"), (62, " ".join(["a", *short]).upper(), "s")]
    bench = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(short)), (3, None), (4, "")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontaminate.contained_items(frame(spark, docs), bench).collect()}
    assert found == {(60, 1), (62, 2)}


def test_benchmark_items_of_every_size_match_brute_force(spark):
    rng, items, docs = random.Random(9), [], []
    for i, size in enumerate((3, 5, 12, 40, 70, 150, 400, 900)):
        item = prose(600 + i, size)
        items.append((i, " ".join(item)))
        for j, share in enumerate((1.0, 0.9, 0.83, 0.78, 0.5)):
            docs.append((10 * i + j, " ".join([*prose(700 + i, 300), *item[: round(size * share)], *prose(800 + j, rng.randint(0, 900))])))

    def runs(text):
        words = text.split()
        return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))}

    wanted = {(d, i) for d, text in docs for i, item in items if len(runs(item) & runs(text)) >= 0.8 * len(runs(item))}
    found = decontaminate.contained_items(spark.createDataFrame(docs * 2, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == wanted
    assert len(wanted) >= 16 and found.count() == len(wanted)


def test_credentials_by_owner(spark):
    copied, own = "AKIA" + "EXAMPLE1" * 2, "0123456789abcdef" * 2
    docs = [(1, f"key {copied}  \U0001f600 password = '{own}'", "a"), (2, f"see {copied}", "b"), (3, "token=secret: abcdefghijklmnop", "a"), (4, None, None), (5, "", "a")]
    docs += [(10 + i, f"as in {copied}", f"s{i % 4}") for i in range(12)]
    got = {r.doc_id: r.spans for r in secrets.scan_secrets(frame(spark, docs)).collect()}
    assert [(s.kind, s.start, s.end, s.live) for s in got[1]] == [("access", 4, 24, False), ("assign", 29, 73, True), ("hex", 41, 73, True)]
    assert [s.live for s in got[2]] == [False]
    assert got[3] == got[4] == got[5] == []
    marked = secrets.scan_secrets(frame(spark, docs)).filter("doc_id = 1").select("spans").crossJoin(frame(spark, docs).filter("doc_id = 1").select("text"))
    text = marked.select(secrets.redact(marked.text, marked.spans)).first()[0]
    assert own not in text and copied in text and text.count(secrets.PLACEHOLDER) == 1


def seconds(run) -> float:
    began = time.perf_counter()
    run()
    return time.perf_counter() - began


def test_texts_full_of_credentials(spark):
    """Checksum lists, made up: positions and redaction against plain Python, in time that grows with the text."""
    lists = ["\n".join(f"{random.Random(i).getrandbits(256):064x}  caf\u00e9-{i}.txt" for i in range(n)) for n in (1, 70, 5000, 40_000)]
    docs = frame(spark, [(i, t, "s") for i, t in enumerate(lists)])
    got = {r.doc_id: r.spans for r in secrets.scan_secrets(docs).collect()}
    for i, text in enumerate(lists):
        assert [(s.start, s.end) for s in got[i]] == [m.span() for m in re.finditer("[0-9a-f]{16,}", text)]
    found = secrets.scan_secrets(docs).withColumnRenamed("spans", "found").join(docs, "doc_id")
    redacted = {r.doc_id: r.text for r in found.select("doc_id", secrets.redact(found.text, found.found).alias("text")).collect()}
    assert redacted == {i: re.sub("[0-9a-f]{16,}", secrets.PLACEHOLDER, t) for i, t in enumerate(lists)}
    timed = lambda i: seconds(lambda: docs.filter(docs.doc_id == i).select(secrets.find_candidates(docs.text)).collect())
    assert timed(3) < 1 + 16 * timed(2)


def test_only_widely_copied_credentials_are_examples(spark):
    # made-up keys: (repositories, owners) that hold each
    held = {"AKIA" + letter * 16: n for letter, n in zip("ABCDE", [(1, 1), (3, 3), (40, 1), (9, 9), (40, 4)])}
    docs = [(100 * k + i, f"key {key}", f"s{i % owners}") for k, (key, (n, owners)) in enumerate(held.items()) for i in range(n)]
    got = secrets.scan_secrets(frame(spark, docs)).collect()
    assert {(r.doc_id // 100, s.live) for r in got for s in r.spans} == {(0, True), (1, True), (2, True), (3, True), (4, False)}


def test_whole_private_keys(spark):
    # made-up key material
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    lines = lambda seed: ["".join(random.Random(seed + i).choices("ABCxyz019+/", k=64 if i < 3 else 20)) for i in range(4)]
    keys = ["\n".join([begin, *lines(10), end]), "\\n".join([begin, *lines(20), end]), "\n".join([begin, "Proc-Type: 4,ENCRYPTED", "DEK-Info: AES-128-CBC,00", "", *lines(30)]), begin]
    docs = frame(spark, [(i, f"before {key}\nand after, {'x - ' * 50_000}", f"s{i}") for i, key in enumerate(keys)])
    found = secrets.scan_secrets(docs).withColumnRenamed("spans", "found").join(docs, "doc_id")
    got = {r.doc_id: r for r in found.select("doc_id", "found", secrets.redact(found.text, found.found).alias("text")).collect()}
    for i, key in enumerate(keys):
        assert [(s.start, s.end) for s in got[i].found if s.kind == "private_key"] == [(7, 7 + len(key))]
        assert got[i].text.startswith(f"before {secrets.PLACEHOLDER}\nand after, x")
    assert len({s.secret for r in got.values() for s in r.found if s.kind == "private_key"}) == len(keys)


def test_mix_meets_targets(spark):
    docs = [(i, "w " * (1 + i % 9), f"s{min(i % 10, 3)}") for i in range(4000)] + [(None, None, None), (5000, "a b", None)]
    got = mixing.mix_sources(frame(spark, docs)).select("source", "mix.*").collect()
    total = sum(r.size for r in got)
    by = {r.source: r for r in got}
    taken = {s: sum(r.size * r.copies for r in got if r.source == s) for s in by}
    assert len(got) == len(docs)
    assert sum(r.target for r in by.values()) == pytest.approx(1.5 * total)
    assert all(abs(taken[s] - by[s].target) <= 9 for s in by)
    assert max(r.copies for r in got) <= 2


def test_texts_full_of_license_names():
    text = "the mit license, " * 200_000
    assert licenses.scan(text)[:4] == (600_000, 200_000, 1, 599_998)
    assert seconds(lambda: licenses.scan(text)) < 1 + 16 * seconds(lambda: licenses.scan(text[: len(text) // 8]))


def test_license_phrases_match_brute_force():
    rng = random.Random(4)
    for _ in range(300):
        words = rng.choices("gnu general public license apache cc by mit x".split(), k=rng.randint(0, 30))
        places = [i for i in range(len(words)) for phrase in licenses.PHRASES if words[i : i + len(phrase.split())] == phrase.split()]
        got = licenses.scan("".join(w + rng.choice([" ", ", ", "\n"]) for w in words))
        assert got[:4] == (len(words), len(places), min(places, default=None), max(places, default=None))


def test_every_template_accepts_its_own_wording():
    for name, template in licenses.TEMPLATES.items():
        text = re.sub(r"\{\{\d+\}\}", "this", template)
        for wording in (re.sub(r"\[\[|\]\]", "", text), re.sub(r"\[\[.*?\]\]", "", text, flags=re.S)):
            assert name in licenses.scan(f"before {wording} after")[5].split(",")


def test_license_templates():
    scan = licenses.scan
    assert scan("Released under the MIT License.") == (5, 1, 3, 3, "mit", "mit,mit-notice", 1.0)
    assert scan("the Apache\n LICENSE, the apache license")[1:4] == (2, 1, 4)
    assert scan(None) == scan("") == (0, 0, None, None, "", "", 0.0)
    text = licenses.TEMPLATES["mit-text"].replace("{{6}}", "this software").replace("[[(including the next paragraph)]]", "")
    assert "mit-text" in scan("x " * 5000 + text)[5]
    assert "mit-text" not in scan(text.replace("without restriction", "with restriction"))[5]


def test_classifiers_on_made_up_labels(spark):
    good = [(i, " ".join(prose(i, 60)), "s") for i in range(150)]
    junk = [(i, " ".join(w.upper() + "!!" for w in prose(i, 60)), "s") for i in range(150, 220)]
    rude = [(i, " ".join([*prose(i, 30), "zorkwit", *prose(-i, 30)]), "s") for i in range(220, 300)]
    docs = frame(spark, [*good, *junk, *rude, (None, None, None), (900, "", "s")])
    labels = spark.createDataFrame([(i, int(not 150 <= i < 220), int(i >= 220)) for i in range(300)] + [(None, 1, None)], "doc_id long, quality int, toxic int")
    for score, positive in ((quality.score_quality, lambda i: not 150 <= i < 220), (toxicity.score_toxicity, lambda i: 220 <= i < 300)):
        got = score(docs, labels).collect()
        assert len(got) == 302 and all(0 <= r.score <= 1 for r in got)
        assert sum((r.score >= 0.5) == positive(r.doc_id) for r in got if r.doc_id is not None and r.doc_id < 300) >= 294


def test_empty_tables(spark, rows):
    docs = frame(spark, rows).limit(0)
    bench = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    results = [
        near_dedup.near_duplicates(docs), substring_dedup.remove_repeated_passages(docs), decontaminate.contained_items(docs, bench),
        secrets.scan_secrets(docs), mixing.mix_sources(docs), licenses.scan_licenses(docs), quality.score_quality(docs, labels), toxicity.score_toxicity(docs, labels),
    ]
    assert [r.count() for r in results] == [0] * len(results)
