"""Byte-pair encoding of a corpus through a table of its distinct words, and back.

A tokenizer that drops white space encodes every word by itself, so each distinct word needs to be encoded
only once, however often it occurs, and its ids are joined back by their position in each text. Frequent
words make up nearly all positions; as many of them as fit a fixed number of bytes form a table that all tasks
hold. All other words are left open in the text, meet by word to be encoded, and return to their places; none
of them is frequent enough to crowd one task.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession, functions as F
from tokenizers import Tokenizer

from shoplens.llm import common

TOKENIZER_FILE = "word_bpe_49k.json"
#: Bytes of frequent words and their ids that every task may hold; in memory they take about ten times as much.
FREQUENT_BYTES = 6_000_000
#: Distinct words that a task counts before it hands them on.
COUNTED_WORDS = 500_000
MOST_IDS = 1 << 16

_LATIN, _OTHER = "A-Za-zÀ-ÖØ-öø-ɏ", r"[^\x00-\x7F]"
# Words end at white space, and within it where no token can reach across: after a run of Latin letters, a digit
# or a run of ASCII signs, if plain ASCII follows. An apostrophe stays with what comes after it, a control
# character with the signs around it.
WORD = re.compile(
    rf"[{_LATIN}]++(?!{_OTHER})|[0-9](?!{_OTHER})|[!-&(-/:-@\[-`{{-~]++(?!{_OTHER}|['\x00-\x1F\x7F](?<![\x09-\x0D]))|[^\x20\x09-\x0D]++"
)


def load(path: str) -> Tokenizer:
    """The tokenizer of a file, without truncation and padding."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if tokenizer.get_vocab_size() > MOST_IDS:
        raise ValueError(f"{path} has {tokenizer.get_vocab_size()} ids; the word table has 16 bits for each")
    return tokenizer


def splitter(tokenizer: Tokenizer) -> Callable[[str | None], list[str]]:
    """A function that cuts a text into words that the tokenizer encodes independently of each other."""
    special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    around = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None

    def split(text: str | None) -> list[str]:
        if not text:
            return []
        if around is None or not around.search(text):
            return WORD.findall(text)
        # Special tokens stand at the odd places.
        return [w for i, part in enumerate(around.split(text)) for w in ([part] if i % 2 else WORD.findall(part))]

    return split


def pack(codes: np.ndarray) -> bytes:
    """Compressed 32-bit codes. Bytes of the same weight stand together, as the upper ones are mostly 0."""
    return zstandard.compress(codes.view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def unpack(packed: bytes) -> np.ndarray:
    return np.frombuffer(np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(4, -1).T.tobytes(), "<u4")


def encoder(tokenizer: Tokenizer) -> Callable[[list[str]], list[bytes]]:
    """A function for use in tasks that gives words their ids in 16 bits each."""
    saved, own = tokenizer.to_str(), []

    def encode(words: list[str]) -> list[bytes]:
        if not own:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            own.append(Tokenizer.from_str(saved))
        return [np.array(x.ids, "<u2").tobytes() for x in own[0].encode_batch(words, add_special_tokens=False)]

    return encode


def repeated_words(documents: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Words of the texts with the number of their places, ``n``.

    Only words that some task sees twice are listed, and a count misses one place at most for each task. So
    the many words that stand in one text alone are not shuffled, and no frequent word is missed.
    """
    split = splitter(tokenizer)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def repeated() -> pa.RecordBatch:
            twice = {w: n for w, n in found.items() if n > 1}
            return pa.RecordBatch.from_arrays([pa.array(twice, pa.string()), pa.array(twice.values(), pa.int64())], ["word", "n"])

        found: Counter[str] = Counter()
        for batch in common.text_chunks(batches, "text"):
            for text in batch.column("text").to_pylist():
                found.update(split(text))
            if len(found) > COUNTED_WORDS:
                yield repeated()
                found = Counter()
        yield repeated()

    return documents.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def frequent_words(documents: DataFrame, tokenizer: Tokenizer) -> list[tuple[str, bytes]]:
    """The most frequent words with their ids, as many as ``FREQUENT_BYTES`` hold."""
    words = common.written(repeated_words(documents, tokenizer)).withColumn("level", F.floor(F.log2("n") * 4))
    # A count of n falls into one of at most 256 levels. Ids take two bytes for each few letters.
    levels = words.groupBy("level").agg(F.sum(F.octet_length("word") * 2).alias("bytes")).collect()
    room, lowest = FREQUENT_BYTES, float("inf")
    for row in sorted(levels, reverse=True):
        room -= row.bytes
        if room < 0:
            break
        lowest = row.level
    encode = encoder(tokenizer)

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = pa.array(encode(batch.column("word").to_pylist()), pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, ids], ["word", "n", "ids"])

    chosen = words.filter(F.col("level") >= lowest).select("word", "n").mapInArrow(coded, "word string, n long, ids binary")
    return [(r.word, bytes(r.ids)) for r in sorted(chosen.collect(), key=lambda r: (-r.n, r.word))]


def encode_texts(documents: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """The ids of every text: rows ``(doc_id, ids)``, ids packed as little-endian unsigned 32-bit integers.

    The result is that of the tokenizer on the whole text without added special tokens, if it drops white space
    and splits letters, digits and signs. Only ``doc_id`` and ``text`` are read. Null and empty texts have no ids;
    repeated rows and null ids come back as they are.
    """
    context, chosen = documents.sparkSession.sparkContext, frequent_words(documents, tokenizer)
    # A frequent word travels as its rank, every other one as the number of ranks.
    ranks = context.broadcast({word: i for i, (word, _) in enumerate(chosen)})
    coded_words = context.broadcast((b"".join(ids for _, ids in chosen), [len(ids) // 2 for _, ids in chosen]))
    split, encode_words, n_ranks = splitter(tokenizer), encoder(tokenizer), len(chosen)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rank = ranks.value.get
        for batch in common.text_chunks(batches, "text"):
            codes = [np.fromiter(map(rank, split(t), repeat(n_ranks)), "<u4") for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.drop_columns("text").columns, pa.array(map(pack, codes), pa.binary())], ["doc_id", "key", "check", "packed"]
            )

    def open_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = ranks.value
        for batch in common.text_chunks(batches, "text"):
            rows, words, places = [], [], []
            for i, text in enumerate(batch.column("text").to_pylist()):
                missing = [w for w in split(text) if w not in known]
                rows += [i] * len(missing)
                words += missing
                places += range(len(missing))
            keys = batch.select(["key", "check"]).take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([*keys.columns, pa.array(words, pa.string()), pa.array(places, pa.int32())], ["key", "check", "word", "place"])

    def encode_open(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column("word").dictionary_encode()
            ids = pa.array(encode_words(words.dictionary.to_pylist()), pa.binary()).take(words.indices)
            yield pa.RecordBatch.from_arrays([*batch.select(["key", "check", "place"]).columns, ids], ["key", "check", "place", "ids"])

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, sizes = np.frombuffer(coded_words.value[0], "<u2"), np.array(coded_words.value[1], np.int64)
        for batch in batches:
            for rows in common.slices(batch, [8 * len(x) for x in batch.column("packed").to_pylist()]):
                texts = [unpack(x) for x in rows.column("packed").to_pylist()]
                codes = np.concatenate(texts).astype(np.int64)
                # The open words of all texts, in order, continue the list of ranks.
                joined = rows.column("found").flatten().field("ids").to_pylist()
                codes[codes == n_ranks] += np.arange(len(joined))
                pool = np.concatenate((ids, np.frombuffer(b"".join(joined), "<u2")))
                length = np.concatenate((sizes, np.array([len(x) // 2 for x in joined], np.int64)))
                begin = (np.cumsum(length) - length)[codes]
                length = length[codes]
                ends = np.concatenate(([0], np.cumsum(length)))
                found = pool[np.repeat(begin - ends[:-1], length) + np.arange(ends[-1])].astype("<u4")
                bounds = ends[np.cumsum([0, *map(len, texts)])]
                done = [found[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(done, pa.binary())], ["doc_id", "ids"])

    # Rows with the same id and text share their key, and so do their open words.
    texts = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text")).alias("key"),
        F.hash("text").alias("check"),
        "text",
    )
    coded = texts.mapInArrow(encode, "doc_id long, key long, check int, packed binary")
    places = texts.mapInArrow(open_words, "key long, check int, word string, place int")
    # All places of a word meet in one task and follow each other there, so it is encoded once.
    found = places.repartition("word").sortWithinPartitions("word").mapInArrow(encode_open, "key long, check int, place int, ids binary")
    found = found.groupBy("key", "check").agg(F.sort_array(F.collect_set(F.struct("place", "ids"))).alias("found"))
    return coded.join(found, ["key", "check"], "left").select("doc_id", "packed", "found").mapInArrow(fill, "doc_id long, ids binary")


def decode_ids(encoded: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """``encoded`` as ``(doc_id, ids, text)``: the vocabulary's piece of every id, joined by spaces.

    That is how a tokenizer without a decoder of its own joins them, special tokens included. The vocabulary is
    a table of id and piece that every task holds, so ids are joined where they lie. No ids give an empty text.
    """
    pieces = [tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = pa.array(pieces, pa.string())
        for batch in batches:
            for rows in common.slices(batch, [len(x) for x in batch.column("ids").to_pylist()]):
                packed = rows.column("ids").to_pylist()
                starts = np.cumsum([0, *(len(x) // 4 for x in packed)])
                found = vocabulary.take(pa.array(np.frombuffer(b"".join(packed), "<u4")))
                text = pc.binary_join(pa.ListArray.from_arrays(pa.array(starts, pa.int32()), found), " ")
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), rows.column("ids"), text], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids binary, text string")


def token_digests(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Per document its number of tokens and digests of its ids and of the text decoded from them.

    ``tokenizers`` is the folder of the tokenizer file, by default that of ``TOKENIZER_DIR``.
    """
    tokenizer = load(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    decoded = decode_ids(encode_texts(common.table(spark, folder, "documents"), tokenizer), tokenizer)
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )
