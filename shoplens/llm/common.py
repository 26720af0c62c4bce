"""Helpers shared by the training-data operators: word hashes, checkpoints, components."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import DataType, StructField, StructType

#: Text bytes that one task hashes at a time; a longer single text is still taken whole.
CHUNK_BYTES = 4_000_000
#: Ids that are sent to all tasks, about 50 MB; more are joined by a shuffle.
FEW_IDS = 1_000_000


def _checkpoint_folder(df: DataFrame) -> str:
    """The session's checkpoint folder.

    A cluster names a shared folder in ``spark.checkpoint.dir``. Where that is unset, a folder in
    the warehouse is used, which all executors can reach too.
    """
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        named = context.getConf().get("spark.checkpoint.dir")
        context.setCheckpointDir(named or f"{df.sparkSession.conf.get('spark.sql.warehouse.dir')}/operator-checkpoints")
    return context.getCheckpointDir()


def checkpoint(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored in the session's checkpoint folder."""
    _checkpoint_folder(df)
    return df.checkpoint()


def written(df: DataFrame) -> DataFrame:
    """``df`` written to the checkpoint folder and read back, for loops that join their own results.

    A checkpoint keeps the planner's size estimate, which such a loop squares at each step until
    planning takes minutes. Files have their real size.
    """
    path = f"{_checkpoint_folder(df)}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sent_if_few(ids: DataFrame) -> DataFrame:
    """``ids``, sent to all tasks if they are few, so that the texts they select stay in place."""
    return F.broadcast(ids) if ids.count() <= FEW_IDS else ids


def slices(batch: pa.RecordBatch, sizes: list[int]) -> Iterator[pa.RecordBatch]:
    """``batch`` in slices of rows whose ``sizes`` come to about ``CHUNK_BYTES``."""
    part = np.cumsum(np.array(sizes, dtype=np.int64)) // CHUNK_BYTES
    starts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
    for start, end in zip(starts, starts[1:]):
        if end > start:
            yield batch.slice(start, end - start)


def text_chunks(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices of about ``CHUNK_BYTES`` of text."""
    for batch in batches:
        yield from slices(batch, [len(x or "") for x in batch.column(text).to_pylist()])


def words(text: str | None) -> list[bytes]:
    """The words of a text: what stands between ASCII white space."""
    return (text or "").encode("utf-8", "surrogatepass").split()


def word_hashes(found: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def gram_hashes(hashes: np.ndarray, size: int, seed: int = 0x9E3779B97F4A7C15) -> np.ndarray:
    """One hash for each run of ``size`` consecutive words; none when there are fewer words.

    Runs of any length are built by doubling, so the work grows with the log of ``size``.
    """
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    factor, done, total = np.uint64(seed | 1), 0, np.zeros(n, np.uint64)
    power, width, step = hashes * np.uint64(1), 1, factor
    while True:
        if size & width:
            total = mix(total * step + power[done : done + n])
            done += width
        width *= 2
        if width > size:
            return total
        half = width // 2
        power = mix(power[:-half] * factor + (power[half:] ^ np.uint64(width)))


def shingles(found: list[bytes], size: int = 5) -> np.ndarray:
    """Hashes of all runs of ``size`` words; a shorter text is one shingle, an empty one none."""
    return gram_hashes(word_hashes(found), min(size, len(found))) if found else np.empty(0, np.uint64)


def components(links: DataFrame) -> DataFrame:
    """Connected components of ``links(a, b)``: rows ``(id, component)``, the smallest id reachable.

    Each step hands every vertex the smallest label of its neighbours and then follows labels
    to their own label, so long chains shrink fast. Only ids move.
    """
    both = written(links.select("a", "b").union(links.select("b", "a")).distinct())
    labels = written(both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.first("a")).alias("component")))
    while True:
        near = (
            both.join(labels, both.b == labels.id)
            .groupBy("a").agg(F.min("component").alias("near"))
        )
        step = labels.join(near, labels.id == near.a).select("id", "component", F.least("component", "near").alias("next"))
        jump = labels.select(F.col("id").alias("via"), F.col("component").alias("far"))
        new = written(
            step.join(jump, step.next == jump.via, "left")
            .select("id", F.least("next", F.coalesce("far", "next")).alias("component"), (F.least("next", F.coalesce("far", "next")) < F.col("component")).alias("moved"))
        )
        labels = new.select("id", "component")
        if new.filter("moved").isEmpty():
            return labels


def widened(df: DataFrame, name: str, kind: DataType) -> StructType:
    """The schema of ``df`` with one more column at its end."""
    return StructType([*df.schema.fields, StructField(name, kind)])


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")
