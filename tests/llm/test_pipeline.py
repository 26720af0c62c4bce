"""Every stage of the corpus pipeline on small made-up documents whose extra columns clash with the stages' own names."""

from __future__ import annotations

import random
import tempfile

import pytest

import corpus_pipeline
from tests.llm.test_documents import prose

EXTRA = ("score", "stats", "kept", "group_id", "mix", "copies", "label", "spans", "text_key", "_id", "n_chars")
ITEM = " ".join(prose(70, 30))
# Made up for the test; it opens nothing.
SECRET = "api_key = Zq81LkfPw93nTx72"


@pytest.fixture(scope="module")
def folder(spark):
    path = tempfile.mkdtemp(prefix="shoplens-pipeline-")
    rng = random.Random(3)
    texts = [" ".join(prose(i, 120)) for i in range(30)]
    texts += [texts[0] + " end", texts[1], f"{texts[2][:300]} {ITEM} {texts[2][300:]}", f"{' '.join(prose(60, 90))} {SECRET} {' '.join(prose(61, 20))}"]
    texts += ["#### $$$ " * 40 + str(i) for i in range(12)] + ["", None]
    rows = [(i, t, rng.choice(("s1", "s2", None)), *[f"{c}{i}" for c in EXTRA[:-1]], len(t or "")) for i, t in enumerate(texts)]
    rows.append(rows[5])
    schema = "doc_id long, text string, source string, " + ", ".join(f"`{c}` string" for c in EXTRA[:-1]) + ", n_chars long"
    spark.createDataFrame(rows, schema).write.parquet(f"{path}/documents.parquet")
    labels = [(i, int(i < 34), 0) for i in range(46)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_returns_its_columns_untouched(spark, folder, name, stage):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    before = {r.doc_id: r for r in docs.collect()}
    result = stage(spark, docs, folder)
    rows = result.collect()
    kept = {r.doc_id for r in rows}
    last = name == "mix"
    assert sorted(result.columns) == sorted(docs.columns) if last else result.columns == docs.columns
    for r in rows:
        same = [c for c in docs.columns if not (last and c == "copies")]
        if name == "credentials" and r.doc_id == 33:
            assert "Zq81" not in r.text and r.n_chars == len(r.text)
            same = [c for c in same if c not in ("text", "n_chars")]
        assert all(r[c] == before[r.doc_id][c] for c in same)
    gone = {
        "quality": set(range(34, 46)), "near_duplicates": {30, 31}, "benchmarks": {32}, "credentials": set(),
    }
    if last:
        assert {r.copies for r in rows} <= {1, 2} and {r.source for r in rows} == {"s1", "s2", None}
    elif name == "quality":
        assert not kept & gone[name] and len(kept & set(range(34))) > 30
    else:
        assert set(before) - kept == gone[name]
    assert stage(spark, docs.limit(0), folder).count() == 0


def test_stages_follow_each_other(spark, folder):
    result = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert not set(result) & {*range(30, 33), *range(34, 46)}
    assert all("Zq81" not in (r.text or "") for r in result.values())
