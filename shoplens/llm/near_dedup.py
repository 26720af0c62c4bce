"""Near-duplicate documents by ProbMinHash signatures, banding and exact verification.

Each shingle of five words sends arrivals of a Poisson process, faster the more often it occurs.
Every arrival lands in a random register, and a register keeps its first one. A shingle stops as
soon as its next arrival comes after all registers are settled. Two texts agree in a register with
the probability Jaccard similarity of their weighted shingles.

Documents that agree in a band of registers meet in a bucket. A bucket of any size is first linked
through two leaders, so a group of thousands of copies costs thousands of comparisons and not
millions. Then every pair of a bucket that is not connected yet is compared, in blocks, so that no
task holds a whole bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from . import common

SIMILAR = 0.8
#: A pair at 0.8 shares at least one band of four registers in all but 3 of 100,000 cases.
BANDS, ROWS = 20, 4
REGISTERS = BANDS * ROWS
#: Members of a bucket that meet the members of another block at a time, by number and by bytes of text.
BLOCK, BLOCK_BYTES = 1000, 8_000_000
#: Text that a task takes for such meetings, and shingles that it compares at a time.
GROUP_BYTES, COLUMNS = 8_000_000, 2000
#: Registers in which a text must agree with its leader to be compared with it in full. One at 0.8 agrees in
#: 64 of 80 on average. A pair that fails here is compared later, if nothing else connects it.
LEAST_AGREEING = 44
#: Shingles that a task remembers between pairs, 80 MB.
HELD_SHINGLES = 10_000_000


def signatures(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """For each text with words its number in ``texts``, and the shingle that won each register."""
    found = [np.unique(common.shingles(common.words(x)), return_counts=True) for x in texts]
    rows = np.array([i for i, (s, _) in enumerate(found) if len(s)], np.int64)
    if not len(rows):
        return rows, np.empty((0, REGISTERS), np.uint32)
    owner = np.repeat(np.arange(len(rows)), [len(found[i][0]) for i in rows])
    shingle = np.concatenate([found[i][0] for i in rows])
    rate = 1 + np.log(np.concatenate([found[i][1] for i in rows]))
    # arrival time in the high half, so that a minimum also keeps who arrived
    first = np.full(len(rows) * REGISTERS, np.iinfo(np.uint64).max, np.uint64)
    time, state = np.zeros(len(shingle), np.float32), shingle
    while len(owner):
        state = common.mix(state + np.uint64(0x9E3779B97F4A7C15))
        time = time - np.log(((state >> np.uint64(40)).astype(np.float32) + 0.5) / (1 << 24)) / rate
        arrival = (time.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)) | (shingle >> np.uint64(32))
        at = owner * REGISTERS + (state & np.uint64(0xFFFFFF)).astype(np.int64) % REGISTERS
        np.minimum.at(first, at, arrival)
        settled = (first.reshape(-1, REGISTERS).max(1) >> np.uint64(32)).astype(np.uint32)
        going = time.astype(np.float32).view(np.uint32) < settled[owner]
        owner, shingle, state, time, rate = (x[going] for x in (owner, shingle, state, time, rate))
    return rows, (first & np.uint64(0xFFFFFFFF)).astype(np.uint32).reshape(-1, REGISTERS)


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each distinct text of a slice once: its hash, its smallest id, its buckets and a byte of each register."""
    for rows in common.text_chunks(batches, "text"):
        first: dict[str, tuple[int, int, int]] = {}
        for text, *found in zip(*(rows.column(x).to_pylist() for x in ("text", "doc_id", "key_1", "key_2"))):
            first[text] = min(tuple(found), first.get(text, tuple(found)))
        at, won = signatures(list(first))
        named = np.array(list(first.values()), np.int64).reshape(-1, 3)[at]
        bucket = np.tile(np.arange(BANDS, dtype=np.uint64), (len(at), 1))
        for k in range(ROWS):
            bucket = common.mix(bucket * np.uint64(0x9E3779B97F4A7C15) + won[:, k::ROWS])
        ends = pa.array(np.arange(len(at) + 1, dtype=np.int32) * BANDS)
        buckets = pa.ListArray.from_arrays(ends, pa.array(bucket.astype(np.int64).ravel()))
        marks = pa.array([x.tobytes() for x in won.astype(np.uint8)], pa.binary())
        yield pa.record_batch({"text_id": named[:, 0], "key_1": named[:, 1], "key_2": named[:, 2], "buckets": buckets, "marks": marks})


def _alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs whose registers agree often enough."""
    for rows in batches:
        a, b = (np.frombuffer(b"".join(rows.column(x).to_pylist()), np.uint8).reshape(-1, REGISTERS) for x in ("marks_a", "marks_b"))
        yield rows.select(["a", "b"]).filter(pa.array((a == b).sum(1) >= LEAST_AGREEING))


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: dict[int, np.ndarray] = {}
    size = 0
    for rows in batches:
        keep = []
        for a, b, *texts in zip(*(rows.column(x).to_pylist() for x in ("a", "b", "text_a", "text_b"))):
            if size > HELD_SHINGLES:
                held, size = {}, 0
            for text_id, text in zip((a, b), texts):
                if text_id not in held:
                    held[text_id] = np.unique(common.shingles(common.words(text)))
                    size += len(held[text_id])
            both = len(np.intersect1d(held[a], held[b], assume_unique=True))
            if both >= SIMILAR * (len(held[a]) + len(held[b]) - both):
                keep.append((a, b))
        yield pa.record_batch({"a": pa.array([x for x, _ in keep], pa.int64()), "b": pa.array([x for _, x in keep], pa.int64())})


def _led(members: DataFrame, rank: Column) -> DataFrame:
    """Every bucket member with its bucket's leader, unless both are connected already."""
    leaders = members.groupBy("bucket").agg(F.min(F.struct(rank.alias("rank"), "text_id", "component")).alias("leader"))
    led = members.join(leaders, "bucket").filter("component != leader.component")
    return led.select(F.greatest("text_id", "leader.text_id").alias("a"), F.least("text_id", "leader.text_id").alias("b")).distinct()


def _shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct shingles of each text, packed."""
    for rows in common.text_chunks(batches, "text"):
        found = [np.unique(common.shingles(common.words(x))).tobytes() for x in rows.column("text").to_pylist()]
        yield pa.record_batch({"text_id": rows.column("text_id"), "shingles": pa.array(found, pa.binary())})


def _in_common(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many shingles each text on the left shares with each on the right."""
    a, b = np.concatenate(left), np.concatenate(right)
    shared = np.intersect1d(a, b)
    total = np.zeros((len(left), len(right)), np.float32)
    sides = []
    for texts, joined in ((left, a), (right, b)):
        owner = np.repeat(np.arange(len(texts)), [len(x) for x in texts])
        known = np.isin(joined, shared)
        sides.append((owner[known], np.searchsorted(shared, joined[known])))
    for start in range(0, len(shared), COLUMNS):
        parts = []
        for texts, (owner, column) in zip((left, right), sides):
            here = (column >= start) & (column < start + COLUMNS)
            part = np.zeros((len(texts), min(COLUMNS, len(shared) - start)), np.float32)
            part[owner[here], column[here] - start] = 1
            parts.append(part)
        total += parts[0] @ parts[1].T
    return total


def _meet(rows: pa.Table) -> pa.Table:
    """Links that join the similar texts between the two sides of each cell: from each text to the smallest it reaches."""
    cell, side, ids, component = (rows.column(x).to_numpy() for x in ("cell", "side", "text_id", "component"))
    shingles = [np.frombuffer(x, np.uint64) for x in rows.column("shingles").to_pylist()]
    order = np.argsort(cell, kind="stable")
    a, b = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for part in np.split(order, np.flatnonzero(np.diff(cell[order])) + 1):
        left, right = part[side[part] <= 0], part[side[part] >= 0]
        if not len(left) or not len(right):
            continue
        both = _in_common([shingles[i] for i in left], [shingles[i] for i in right])
        sizes = np.array([len(x) for x in shingles], np.float64)
        near = both >= SIMILAR * (sizes[left][:, None] + sizes[right] - both)
        near &= component[left][:, None] != component[right]
        i, j = near.any(1), near.any(0)
        near, left, right = near[i][:, j], left[i], right[j]
        if not len(left):
            continue
        # A text may stand on both sides; its links then run through either place.
        low_left, low_right = ids[left], ids[right]
        while True:
            low = np.minimum(low_right, np.where(near, low_left[:, None], low_right).min(0))
            new = np.minimum(low_left, np.where(near, low, low_left[:, None]).min(1))
            if (new == low_left).all() and (low == low_right).all():
                break
            low_left, low_right = new, low
        a += [ids[left], ids[right]]
        b += [low_left, low_right]
    x, y = np.concatenate(a), np.concatenate(b)
    pairs = np.unique(np.stack([x, y], 1)[x != y], axis=0)
    return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})


def _unconnected(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Links between similar texts that share a bucket and are not connected yet.

    Every such pair is compared, by all its shingles. A bucket is cut into blocks, any two of which meet in
    a cell of their own, so neither a bucket nor its pairs are ever in one place.
    """
    sized = members.join(texts.select("text_id", F.octet_length("text").alias("size")), "text_id")
    mixed = sized.groupBy("bucket").agg(
        F.count("*").alias("n"), F.sum("size").alias("size"), F.min("component").alias("low"), F.max("component").alias("high")
    )
    blocks = F.ceil(F.greatest(F.col("n") / BLOCK, F.col("size") / BLOCK_BYTES))
    mixed = mixed.filter("low < high").select("bucket", blocks.alias("blocks"))
    own = F.pmod(F.xxhash64("text_id"), F.col("blocks"))
    placed = sized.join(mixed, "bucket").withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    placed = common.checkpoint(placed.select(
        "text_id", "component", "size", F.signum(F.col("own") - F.col("other")).cast("int").alias("side"),
        F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")).alias("cell"),
    ))
    groups = max(1, (placed.agg(F.sum("size")).first()[0] or 0) // GROUP_BYTES)
    compared = texts.join(common.sent_if_few(placed.select("text_id").distinct()), "text_id", "left_semi")
    shingles = compared.select("text_id", "text").mapInArrow(_shingled, "text_id long, shingles binary")
    carried = placed.drop("size").join(shingles, "text_id").withColumn("part", F.pmod("cell", F.lit(groups)))
    # As many tasks as there are parts, whatever the input's size.
    return carried.repartition(groups, "part").groupBy("part").applyInArrow(_meet, "a long, b long").distinct()


def similar_texts(buckets: DataFrame, marks: DataFrame, texts: DataFrame) -> DataFrame:
    """Components ``(id, component)`` of ``texts`` linked at a similarity of 0.8 or more.

    ``buckets(text_id, bucket)`` says who may be similar, ``marks(text_id, marks)`` which leaders are worth
    a comparison, and ``texts(text_id, text)`` is compared in full.
    """
    members = buckets.withColumn("component", F.col("text_id"))
    links = tried = None
    for rank in (F.col("text_id"), -F.col("text_id")):
        met = _led(members, rank).join(marks.toDF("a", "marks_a"), "a").join(marks.toDF("b", "marks_b"), "b")
        pairs = met.mapInArrow(_alike, "a long, b long")
        pairs = common.checkpoint(pairs if tried is None else pairs.join(tried, ["a", "b"], "left_anti"))
        needed = common.sent_if_few(common.checkpoint(pairs.select(F.explode(F.array("a", "b")).alias("text_id")).distinct()))
        compared = texts.join(needed, "text_id", "left_semi")
        left = compared.select(F.col("text_id").alias("a"), F.col("text").alias("text_a"))
        right = compared.select(F.col("text_id").alias("b"), F.col("text").alias("text_b"))
        new = common.checkpoint(pairs.join(left, "a").join(right, "b").mapInArrow(_verify, "a long, b long"))
        tried = pairs if tried is None else tried.union(pairs)
        links = new if links is None else links.union(new)
        groups = common.components(links)
        joined = buckets.join(groups, buckets.text_id == groups.id, "left")
        members = joined.select("bucket", "text_id", F.coalesce("component", "text_id").alias("component"))
    late = common.checkpoint(_unconnected(members, texts))
    return groups if late.isEmpty() else common.components(links.union(late))


def near_duplicates(documents: DataFrame) -> DataFrame:
    """``documents`` with ``group_id``, the smallest doc_id of each group, and ``kept``.

    Equal texts are grouped first and compared once. Texts without words are near nothing and keep
    their own id; so do rows with a null id, which are always kept. Of repeated rows with the
    smallest id of a group all are ``kept``.

    Only sketches of the texts are shuffled at first; whole texts follow for those that share a bucket.
    """
    keyed = documents.drop("group_id", "kept").withColumn("_text_key", F.struct(F.xxhash64("text").alias("a"), F.xxhash64(F.lit(1), "text").alias("b")))
    has_words = F.coalesce(F.col("text"), F.lit("")).rlike(r"[^\x20\x09-\x0D]")
    rows = keyed.filter(has_words & F.col("doc_id").isNotNull()).select("doc_id", "text", F.col("_text_key.a").alias("key_1"), F.col("_text_key.b").alias("key_2"))
    sketched = rows.mapInArrow(_sketches, "text_id long, key_1 long, key_2 long, buckets array<long>, marks binary")
    # equal texts have equal buckets and marks
    distinct = common.checkpoint(
        sketched.groupBy("key_1", "key_2").agg(F.min("text_id").alias("text_id"), F.first("buckets").alias("buckets"), F.first("marks").alias("marks"))
    )
    placed = distinct.select("text_id", F.explode("buckets").alias("bucket"))
    shared = placed.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1").select("bucket")
    buckets = common.checkpoint(placed.join(shared, "bucket").distinct())
    bucketed = buckets.select("text_id").distinct()
    candidates = common.checkpoint(distinct.drop("buckets").join(bucketed, "text_id"))
    first_rows = rows.join(common.sent_if_few(candidates.select(F.col("text_id").alias("doc_id"), "key_1", "key_2")), ["doc_id", "key_1", "key_2"], "left_semi")
    # two texts can share their smallest doc_id when ids repeat; they are then one document
    texts = common.checkpoint(first_rows.groupBy(F.col("doc_id").alias("text_id")).agg(F.min("text").alias("text")))
    marks = common.checkpoint(candidates.groupBy("text_id").agg(F.min("marks").alias("marks")))
    groups = similar_texts(buckets, marks, texts)
    named = distinct.join(groups, distinct.text_id == groups.id, "left").select(F.struct(F.col("key_1").alias("a"), F.col("key_2").alias("b")).alias("_key"), F.coalesce("component", "text_id").alias("group_id"))
    joined = keyed.join(named, F.col("_text_key") == F.col("_key"), "left").drop("_key", "_text_key")
    own = F.when(F.col("doc_id").isNull(), F.lit(None)).otherwise(F.coalesce("group_id", "doc_id"))
    return joined.withColumn("group_id", own).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("group_id"), F.lit(True)))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its group of near duplicates and whether it is the one kept."""
    return near_duplicates(common.table(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "group_id", "kept")
