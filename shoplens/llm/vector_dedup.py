"""Near-duplicate vectors by lattice hashing: E8 cells, neighbouring cells, exact cosines.

Each table projects the vectors to eight random directions and rounds them to the nearest point
of the E8 lattice, the densest packing in eight dimensions. A vector waits in its own cell and
also probes the cells just beyond its borders. Vectors that meet are compared by cosine in double
precision. Crowded cells are cut into blocks, and each task compares one block with another, so no
task holds a whole cell. Links are counted where they are found and never written out as pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from . import common

SIMILAR = 0.9
#: Lattice tables, step of the projections against the lattice, and how far probes look.
TABLES, SCALE, REACH, DIRECTIONS = 5, 1.4, 0.55, 8
BLOCK, GROUP_ROWS = 1500, 20_000


def nearest_e8(x: np.ndarray) -> np.ndarray:
    """The E8 point nearest to each row: the better of D8 and D8 shifted by one half."""

    def d8(y: np.ndarray) -> np.ndarray:
        point = np.rint(y)
        off = y - point
        worst, rows = np.abs(off).argmax(1), np.arange(len(y))
        turn = np.where(off[rows, worst] >= 0, 1, -1) * (point.sum(1) % 2 != 0)
        point[rows, worst] += turn
        return point

    whole, half = d8(x), d8(x - 0.5) + 0.5
    return np.where((((x - whole) ** 2).sum(1) <= ((x - half) ** 2).sum(1))[:, None], whole, half)


def _cell_id(points: np.ndarray) -> np.ndarray:
    key = np.zeros(len(points), np.uint64)
    for column in (2 * points).astype(np.int64).T:
        key = common.mix(key * np.uint64(0x9E3779B97F4A7C15) + column.astype(np.uint64))
    return key.astype(np.int64)


def cells(unit: np.ndarray, table: int) -> np.ndarray:
    """Cell ids of unit vectors in one table: the own cell first, then the probed ones."""
    size = unit.shape[1]
    rng = np.random.default_rng(1000 + table)
    basis = np.linalg.qr(rng.normal(size=(max(size, 8), 8)))[0][:size]
    at = unit @ basis * np.sqrt(max(size, 8) / 8) * SCALE + rng.random(8) * 2
    steps = np.linalg.qr(rng.normal(size=(8, 8)))[0][:DIRECTIONS] * REACH
    return np.stack([_cell_id(nearest_e8(at + s)) for s in (np.zeros(8), *steps, *-steps)], 1)


def _unit(raw: list[bytes]) -> np.ndarray:
    x = np.stack([np.frombuffer(r, np.float64) for r in raw])
    x = x / np.abs(x).max(1, keepdims=True)
    return x / np.sqrt((x * x).sum(1, keepdims=True))


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Usable vectors as bytes; null, zero, and non-finite ones are left out."""
    for batch in batches:
        ids, raw = [], []
        for i, x in zip(batch.column("vec_id").to_pylist(), batch.column("embedding").to_pylist()):
            if i is not None and x and None not in x and np.isfinite(v := np.array(x, np.float64)).all() and v.any():
                ids.append(i)
                raw.append((v + 0.0).tobytes())
        yield pa.record_batch({"vec_id": pa.array(ids, pa.int64()), "raw": pa.array(raw, pa.binary())})


def _visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, raw = np.array(batch.column("vec_id").to_pylist(), np.int64), batch.column("raw").to_pylist()
        lengths = np.array([len(r) for r in raw])
        for length in np.unique(lengths):
            own = np.flatnonzero(lengths == length)
            unit = _unit([raw[i] for i in own])
            for table in range(TABLES):
                found = np.sort(at := cells(unit, table), axis=1)
                fresh = np.ones(found.shape, bool)
                fresh[:, 1:] = found[:, 1:] != found[:, :-1]
                row, column = np.nonzero(fresh)
                cell = found[row, column]
                yield pa.record_batch({"vec_id": ids[own[row]], "cell": common.mix(cell.astype(np.uint64) + np.uint64(int(length) * TABLES + table)).astype(np.int64), "home": cell == at[row, 0]})


def _earlier(a: np.ndarray, b: np.ndarray, table_cell: np.ndarray, length: int) -> np.ndarray:
    """For pairs of unit vectors that met in a cell: whether an earlier cell already counted them.

    Pairs are counted at the first table where one waits in a cell that the other visits, in the
    cell of the first of the two if that holds, and else in the other's.
    """
    counted = np.zeros(len(a), bool)
    first = np.zeros(len(a), np.int64)
    for table in range(TABLES):
        ca, cb = cells(a, table), cells(b, table)
        name = lambda c: common.mix(c.astype(np.uint64) + np.uint64(length * TABLES + table)).astype(np.int64)
        for home, visits in ((ca[:, 0], cb), (cb[:, 0], ca)):
            meets = ~counted & (visits == home[:, None]).any(1)
            first[meets] = name(home)[meets]
            counted |= meets
    return first != table_cell


def _compare(rows: pa.Table) -> pa.Table:
    """Links within the cells of one group: counts by vector, and its local component."""
    cell, home, settled = rows.column("cell").to_numpy(), rows.column("home").to_numpy().astype(bool), rows.column("settled").to_numpy().astype(bool)
    ids, copies, raw = rows.column("vec_id").to_numpy(), rows.column("copies").to_numpy(), rows.column("raw").to_pylist()
    order = np.argsort(cell, kind="stable")
    out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for part in np.split(order, np.flatnonzero(np.diff(cell[order])) + 1):
        waits, visits = part[home[part]], part[~home[part]]
        if not len(waits) or not len(visits):
            continue
        left, right = _unit([raw[i] for i in waits]), _unit([raw[i] for i in visits])
        i, j = np.nonzero(left @ right.T >= SIMILAR)
        # both may wait here: then each also visits the other, perhaps in another block, and only the view in which the lower id waits counts
        both = np.isin(ids[visits], ids[visits[settled[visits]]])[j]
        once = np.where(both, ids[waits[i]] < ids[visits[j]], ids[waits[i]] != ids[visits[j]])
        i, j = i[once], j[once]
        if not len(i):
            continue
        a, b = ids[waits[i]], ids[visits[j]]
        low = a < b
        # different vectors can share an id, which then shows up more than once
        pair = np.unique(np.stack([np.where(low, a, b), np.where(low, b, a)], 1), axis=0, return_index=True)[1]
        i, j, a, b, low = i[pair], j[pair], a[pair], b[pair], low[pair]
        x, y = left[i], right[j]
        fresh = np.concatenate([
            ~_earlier(np.where(low[k : k + 4096, None], x[k : k + 4096], y[k : k + 4096]), np.where(low[k : k + 4096, None], y[k : k + 4096], x[k : k + 4096]), cell[part[0]], len(raw[part[0]]))
            for k in range(0, len(a), 4096)
        ])
        members, at = np.unique(np.concatenate([a, b]), return_inverse=True)
        ia, ib = at[: len(a)], at[len(a) :]
        links = np.bincount(ia, copies[visits[j]] * fresh, len(members)) + np.bincount(ib, copies[waits[i]] * fresh, len(members))
        label = np.arange(len(members))
        while True:
            new = label.copy()
            np.minimum.at(new, ia, label[ib])
            np.minimum.at(new, ib, label[ia])
            new = new[new]
            if (new == label).all():
                break
            label = new
        out.append((members, links.astype(np.int64), members[label]))
    a, n, b = map(np.concatenate, zip(*out)) if out else (np.empty(0, np.int64),) * 3
    return pa.table({"a": a, "n": n, "b": b})


def near_duplicate_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row of ``vectors``.

    Needs ``vec_id`` and ``embedding``. Equal vectors are compared once and linked to each other.
    Null, zero and non-finite vectors, and rows without an id, have no links and stay alone.
    Vectors of different lengths are never linked. Repeated rows count as vectors of their own.
    """
    usable = common.checkpoint(vectors.select("vec_id", "embedding").mapInArrow(_pack, "vec_id long, raw binary"))
    distinct = common.checkpoint(usable.groupBy("raw").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies")))
    # when ids repeat, different vectors can share their smallest id; both then count for that id
    visits = common.checkpoint(distinct.select(F.col("first").alias("vec_id"), "raw").mapInArrow(_visits, "vec_id long, cell long, home boolean"))
    sizes = visits.groupBy("cell").agg(F.count_if("home").alias("waiting"), F.count("*").alias("visiting")).filter("waiting > 0 and visiting > 1")
    cuts = [F.ceil(F.col(x) / BLOCK).cast("int").alias(x) for x in ("waiting", "visiting")]
    spread = visits.join(sizes.select(F.col("cell"), *cuts), "cell")
    block = lambda x: F.pmod(F.xxhash64("vec_id"), F.col(x))
    every = lambda x: F.sequence(F.lit(0).cast("long"), F.col(x).cast("long") - 1)
    # ``home`` is a row's part in the comparison, ``settled`` whether its vector waits in the cell
    waiting = spread.filter("home").select("vec_id", "cell", "home", F.col("home").alias("settled"), block("waiting").alias("i"), F.explode(every("visiting")).alias("j"))
    visiting = spread.select("vec_id", "cell", F.lit(False).alias("home"), F.col("home").alias("settled"), F.explode(every("waiting")).alias("i"), block("visiting").alias("j"))
    groups = max(1, visits.count() // GROUP_ROWS)
    placed = waiting.union(visiting).withColumn("part", F.pmod(F.xxhash64("cell", "i", "j"), F.lit(groups)))
    carried = placed.join(distinct.withColumnRenamed("first", "vec_id"), "vec_id")
    compared = common.checkpoint(carried.groupBy("part", "i", "j").applyInArrow(_compare, "a long, n long, b long"))
    counts = compared.groupBy(F.col("a").alias("first")).agg(F.sum("n").alias("n"))
    components = common.components(compared.select("a", "b").distinct())
    known = (
        distinct.join(counts, "first", "left").join(components, F.col("first") == F.col("id"), "left")
        .select("raw", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first").alias("component_id"))
    )
    by_id = usable.join(known, "raw").groupBy(F.col("vec_id").alias("id")).agg(F.max("n_links").alias("n_links"), F.min("component_id").alias("component_id"))
    named = vectors.select("vec_id").join(by_id, F.col("vec_id") == F.col("id"), "left")
    component = F.coalesce("component_id", "vec_id")
    return named.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"))


def vector_links(spark: SparkSession, folder: str) -> DataFrame:
    """Per vector: how many others are linked to it, its component, and whether it is kept."""
    return near_duplicate_vectors(common.table(spark, folder, "embeddings"))
