"""Removing passages that repeat across documents: a count-min sketch, then exact groups.

A passage is a window of 50 consecutive words. Grouping every window of a corpus would move
far more bytes than the corpus has, so a first pass only counts:

1. Each window is represented by an anchor, the smallest hash among the 26-word runs inside
   it. Equal windows have equal anchors, so an anchor's count is never below its window's.
   Each task sketches its anchors; the sketches are summed cell by cell in the shuffle, where
   their width costs nothing. Only cells that reached two go into a bitmap of fixed size.
2. Only windows whose anchor may be repeated are grouped exactly. About a dozen neighbouring
   windows share an anchor and travel as one row. Within one slice of documents only the first
   holder of a window is sent on; later holders are known repeats already. A window that a
   third of all documents share therefore costs one entry per slice and not one per document.

Nothing is lost to the sketch: it can only overestimate. When the bitmap fills up, more windows
are grouped, and the result stays the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from . import common

WINDOW = 50
ANCHOR = 26
#: A sketch cell has two halves of so many bits. Each half is looked up in its own row of the bitmap.
HALF_BITS = 26
ROW = 1 << HALF_BITS
#: Windows of an anchor with more holders are dealt by their own hash, as one task could not hold
#: them. Only the ``HOT_ANCHORS`` most frequent need it: any other has at most that share of all.
HOT_HOLDERS, HOT_ANCHORS = 10_000, 1_000_000
#: Anchors, each with its windows, that one group should hold.
GROUP_ANCHORS = 100_000
LAST_ID = np.iinfo(np.int64).max


def _anchors(hashes: np.ndarray) -> np.ndarray:
    """The smallest run hash inside each window."""
    grams = common.gram_hashes(hashes, ANCHOR)
    width, least = 1, grams
    span = WINDOW - ANCHOR + 1
    while width * 2 <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    return np.minimum(least[: len(grams) - span + 1], least[span - width :])


def _cells(anchors: np.ndarray) -> np.ndarray:
    # the smallest of many hashes has few leading ones, so they are scrambled again
    return (common.mix(anchors) >> np.uint64(64 - 2 * HALF_BITS)).astype(np.int64)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in common.text_chunks(batches, "text"):
        found = [common.words(x) for x in rows.column("text").to_pylist()]
        once = [np.unique(_anchors(common.word_hashes(x))) for x in found if len(x) >= WINDOW]
        if once:
            cell, count = np.unique(_cells(np.concatenate(once)), return_counts=True)
            yield pa.record_batch({"cell": cell, "n": count.astype(np.int64)})


def repeated_cells(documents: DataFrame) -> DataFrame:
    """The sketch's cells that reached two, with the number ``n`` of documents counted there."""
    summed = documents.select("text").mapInArrow(_sketch, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    return summed.filter("n > 1")


def cell_bits(cells: DataFrame) -> np.ndarray:
    """Both halves of all ``cells`` as packed bits; the size does not depend on the data."""
    halves = F.array(F.col("cell").bitwiseAND(F.lit(ROW - 1)), F.shiftright("cell", HALF_BITS) + ROW)
    parts = (
        cells.select(F.explode(halves).alias("half")).select("half", F.expr("bitmap_bucket_number(half)").alias("part"))
        .repartition("part").groupBy("part")  # rows are moved, which are fewer than bytes of half-empty bitmaps
        .agg(F.expr("bitmap_construct_agg(bitmap_bit_position(half))").alias("bits"))
    )
    bits = np.zeros(2 * ROW // 8 + 8192, np.uint8)
    for part, found in parts.collect():
        # bucket p holds the numbers (p - 1) * 32768 + 1 .. p * 32768; 0 is in bucket 0
        at = part * 4096
        bits[at : at + len(found)] = np.frombuffer(found, np.uint8)
    return bits


def _positions(halves: np.ndarray) -> np.ndarray:
    """Bit numbers as Spark's bitmap functions lay them out."""
    bucket = np.where(halves > 0, 1 + (halves - 1) // 32768, 0)
    return bucket * 32768 + np.where(halves > 0, (halves - 1) % 32768, 0)


def _repeated(bits: np.ndarray, cells: np.ndarray) -> np.ndarray:
    at = _positions(np.stack([cells & (ROW - 1), (cells >> HALF_BITS) + ROW]))
    return ((bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1).all(axis=0)


def _has_earlier(anchor: np.ndarray, window: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Whether a document with a smaller id holds the same window."""
    order = np.lexsort((doc, window, anchor))
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(anchor[order]) != 0) | (np.diff(window[order]) != 0)
    first = doc[order][np.flatnonzero(new)][np.cumsum(new) - 1]
    earlier = np.empty(len(order), bool)
    earlier[order] = doc[order] > first
    return earlier


def _stretches(place: np.ndarray, *same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where stretches of consecutive places with the ``same`` values begin, and their lengths."""
    if not len(place):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    new = np.logical_or.reduce([np.diff(place) != 1, *(np.diff(x) != 0 for x in same)])
    start = np.concatenate([[0], np.flatnonzero(new) + 1])
    return start, np.diff(np.append(start, len(place)))


#: ``count`` windows from word ``start`` on: their hashes, or null where they are known repeats.
STRETCH = "bucket int, doc_id long, text_key long, anchor long, start int, count int, windows binary"
REPEATS = "doc_id long, text_key long, start int, count int"


def _windows(bits, hot, buckets: int):
    """Stretches of windows that may be repeated, as rows of ``STRETCH``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in common.text_chunks(batches, "text"):
            parts = []
            for doc, key, text in zip(*(rows.column(x).to_pylist() for x in ("doc_id", "text_key", "text"))):
                if len(found := common.words(text)) < WINDOW:
                    continue
                hashes = common.word_hashes(found)
                anchors = _anchors(hashes)
                cells = _cells(anchors)
                place = np.flatnonzero(_repeated(bits.value, cells))
                if len(place):
                    parts.append((anchors[place], cells[place], common.gram_hashes(hashes, WINDOW)[place], np.full(len(place), LAST_ID if doc is None else doc), np.full(len(place), key), place.astype(np.int32)))
            if not parts:
                continue
            anchor, cell, window, doc, key, place = map(np.concatenate, zip(*parts))
            earlier = _has_earlier(anchor, window, doc)
            dealt = (np.where(np.isin(cell, hot.value), window, anchor) % np.uint64(buckets)).astype(np.int32)
            for known in (True, False):
                own = np.flatnonzero(earlier == known)
                same = (doc[own], key[own]) if known else (doc[own], key[own], anchor[own], dealt[own])
                start, count = _stretches(place[own], *same)
                at = own[start]
                if known:
                    bucket, sent = (key[at] % buckets).astype(np.int32), pa.nulls(len(at), pa.binary())
                else:
                    ends = np.append(start, len(own)).astype(np.int32) * np.int32(8)
                    bucket, sent = dealt[at], pa.Array.from_buffers(pa.binary(), len(at), [None, pa.py_buffer(ends), pa.py_buffer(window[own])])
                yield pa.record_batch({"bucket": bucket, "doc_id": doc[at], "text_key": key[at], "anchor": anchor[at].view(np.int64), "start": place[at], "count": count.astype(np.int32), "windows": sent})

    return run


def _across(rows: pa.Table) -> pa.Table:
    """One bucket of stretches from all slices: those known, and those that an earlier document has."""
    names = ["doc_id", "text_key", "start", "count"]
    sent = rows.column("windows").is_valid()
    known, rows = rows.filter(rows.column("windows").is_null()).select(names), rows.filter(sent)
    count = rows.column("count").to_numpy()
    window = np.frombuffer(b"".join(rows.column("windows").to_pylist()), np.uint64)
    doc, key, anchor, start = (np.repeat(rows.column(x).to_numpy(), count) for x in ("doc_id", "text_key", "anchor", "start"))
    place = start + np.arange(len(window)) - np.repeat(np.cumsum(count) - count, count)
    later = np.flatnonzero(_has_earlier(anchor, window, doc))
    later = later[np.lexsort((place[later], key[later], doc[later]))]
    first, count = _stretches(place[later], doc[later], key[later])
    at = later[first]
    found = pa.table({"doc_id": doc[at], "text_key": key[at], "start": place[at].astype(np.int32), "count": count.astype(np.int32)})
    return pa.concat_tables([known.cast(found.schema), found])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in common.text_chunks(batches, "text"):
        out = {"doc_id": rows.column("doc_id"), "n_words": [], "n_removed": [], "kept_text": []}
        for text, repeats in zip(rows.column("text").to_pylist(), rows.column("repeats").to_pylist()):
            found = common.words(text)
            change = np.zeros(len(found) + 1, np.int32)
            for x in repeats or ():
                change[x["start"]] += 1
                change[x["start"] + x["count"] + WINDOW - 1] -= 1
            covered = np.cumsum(change[:-1]) > 0
            kept = [w for w, gone in zip(found, covered.tolist()) if not gone] if repeats else found
            out["n_words"].append(len(found))
            out["n_removed"].append(len(found) - len(kept))
            out["kept_text"].append(b" ".join(kept).decode("utf-8", "replace"))
        yield pa.record_batch({**out, "n_words": pa.array(out["n_words"], pa.int64()), "n_removed": pa.array(out["n_removed"], pa.int64()), "kept_text": pa.array(out["kept_text"], pa.string())})


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """Each document without the words that an earlier document's 50-word window covers.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns ``doc_id``, ``n_words``,
    ``n_removed`` and ``kept_text``, its words joined by one space. Earlier means a smaller
    ``doc_id``. Rows that share a ``doc_id`` do not shorten each other; a null ``doc_id``
    comes after all others. Null, empty and short texts stay as they are.
    """
    spark = documents.sparkSession
    texts = documents.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    cells = common.checkpoint(repeated_cells(texts))
    hot = cells.filter(F.col("n") > HOT_HOLDERS).orderBy(F.desc("n"), "cell").limit(HOT_ANCHORS)
    share = lambda value: spark.sparkContext.broadcast(value)
    holders = cells.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), holders // GROUP_ANCHORS)
    windows = _windows(share(cell_bits(cells)), share(np.array([r.cell for r in hot.select("cell").collect()], np.int64)), buckets)
    repeats = (
        texts.mapInArrow(windows, STRETCH).groupBy("bucket").applyInArrow(_across, REPEATS)
        .groupBy(F.col("doc_id").alias("id"), "text_key").agg(F.collect_set(F.struct("start", "count")).alias("repeats"))
    )
    keyed = texts.withColumn("id", F.coalesce("doc_id", F.lit(int(LAST_ID))))
    return keyed.join(repeats, ["id", "text_key"], "left").select("doc_id", "text", "repeats").mapInArrow(_cut, "doc_id long, n_words long, n_removed long, kept_text string")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, how many were removed, and a digest of those kept."""
    kept = remove_repeated_passages(common.table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
