"""Word runs that repeat at a fixed period, found and collapsed to one period.

A run is a stretch of words in which every word equals the one ``period`` words before it, which no
neighbouring word extends, and which holds its smallest period at least four times and at least six words:
a line pasted over and over, a table filled with one row, a chant.

A suffix automaton of the text is read word by word. The suffixes that end at a word are the path from
its state to the root, and each part of that path remembers where its suffixes ended last. Where that end
lies no further back than the suffix is long, the two occurrences touch and form a square, which reaches
as far as its words repeat. The path then takes the new end, as in the access step of a link-cut tree.

The automaton is only built for stretches that can hold a run. Past its first period every word of a run
has occurred at most one period earlier, and there are at least three more periods of such words.
"""

from __future__ import annotations

from array import array
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from shoplens.llm import common

LEAST_WORDS = 6
LEAST_PERIODS = 4
FOUND_SCHEMA = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, text string"


def suffix_states(codes: list[int]) -> tuple[array, array, array]:
    """Suffix links, lengths and the state of each prefix of ``codes``, in a few bytes a word.

    Most states lead on by one word only, which ``word`` and ``to`` hold; ``more`` has the rest.
    """
    link, length, word, to = array("q", [-1]), array("q", [0]), array("q", [-1]), array("q", [0])
    more: dict[int, dict[int, int]] = {}
    ends, last = array("q"), 0

    def target(state: int, code: int) -> int | None:
        if word[state] == code:
            return to[state]
        return more[state].get(code) if state in more else None

    def lead(state: int, code: int, new: int) -> None:
        if word[state] in (-1, code):
            word[state], to[state] = code, new
        else:
            more.setdefault(state, {})[code] = new

    def add(n: int, suffix: int) -> int:
        link.append(suffix), length.append(n), word.append(-1), to.append(0)
        return len(link) - 1

    for code in codes:
        new, state = add(length[last] + 1, 0), last
        while state >= 0 and (known := target(state, code)) is None:
            lead(state, code, new)
            state = link[state]
        if state >= 0:
            if length[known] != length[state] + 1:
                twin = add(length[state] + 1, link[known])
                word[twin], to[twin] = word[known], to[known]
                if known in more:
                    more[twin] = dict(more[known])
                while state >= 0 and target(state, code) == known:
                    lead(state, code, twin)
                    state = link[state]
                link[known] = known = twin
            link[new] = known
        ends.append(new)
        last = new
    return link, length, ends


def heavy_paths(link: array, length: array) -> array:
    """The top state of each state's heavy path: any way to the root crosses few of these paths."""
    order = np.argsort(np.frombuffer(length, np.int64), kind="stable").tolist()
    size, heavy, top = array("q", [1]) * len(link), array("q", [-1]) * len(link), array("q", range(len(link)))
    for state in reversed(order[1:]):
        above = link[state]
        size[above] += size[state]
        if heavy[above] < 0 or size[state] > size[heavy[above]]:
            heavy[above] = state
    for state in order[1:]:
        if heavy[link[state]] == state:
            top[state] = top[link[state]]
    return top


def runs_of(codes: list[int]) -> list[tuple[int, int, int]]:
    """All runs ``(start, length, period)`` of a sequence."""
    link, length, ends = suffix_states(codes)
    top = heavy_paths(link, length)
    # For each heavy path its parts as (longest suffix, last end), the shortest suffixes on top.
    parts: defaultdict[int, list[tuple[int, int]]] = defaultdict(list)
    found: dict[tuple[int, int], int] = {}
    for end, state in enumerate(ends):
        below = -1
        while state > 0:
            path, depth, shallowest = parts[top[state]], length[state], -1
            while path:
                longest, previous = path[-1]
                shallowest = previous if shallowest < 0 else shallowest
                # A part that goes on in the path below was seen there with its longest suffix.
                if previous != below:
                    period, common_words = end - previous, min(longest, depth)
                    if common_words >= (LEAST_PERIODS - 1) * period and common_words + period >= LEAST_WORDS:
                        found[end - period - common_words + 1, period] = end + 1
                if longest > depth:
                    break
                path.pop()
                if longest == depth:
                    break
            path.append((depth, end))
            below = shallowest
            state = link[top[state]]
    return sorted((start, end - start, period) for (start, period), end in found.items())


def repetitive_stretches(hashes: np.ndarray, starts: np.ndarray) -> list[tuple[int, int]]:
    """Stretches of the joined texts that hold every run; ``starts`` are the texts' first words.

    For periods over ``reach / 2`` and up to ``reach``, a run shows as over three half reaches of words
    that each stood at most ``reach`` words earlier.
    """
    n = len(hashes)
    text = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, n)))
    keys = hashes ^ common.mix(text.astype(np.uint64))
    order = np.argsort(keys, kind="stable")
    back = np.full(n, n + 1)
    same = keys[order[1:]] == keys[order[:-1]]
    back[order[1:][same]] = (order[1:] - order[:-1])[same]
    back[starts[starts < n]] = n + 1
    longest, reach, spans = int(np.diff(np.append(starts, n)).max(initial=0)), 1, []
    while True:
        least = max((LEAST_PERIODS - 1) * (reach // 2 + 1), LEAST_WORDS - reach)
        if least > longest:
            break
        edges = np.flatnonzero(np.diff(np.concatenate(([False], back <= reach, [False]))))
        begin, end = edges[::2], edges[1::2]
        wide = end - begin >= least
        begin, end = begin[wide], end[wide]
        first = starts[np.searchsorted(starts, begin, "right") - 1]
        spans += zip(np.maximum(begin - reach, first).tolist(), end.tolist())
        reach *= 2
    merged: list[tuple[int, int]] = []
    for begin, end in sorted(spans):
        if merged and begin < merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((begin, end))
    return merged


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in common.text_chunks(batches, "text"):
        texts = [common.words(t) for t in batch.column("text").to_pylist()]
        sizes = np.array([len(t) for t in texts], np.int64)
        starts = np.cumsum(sizes) - sizes
        hashes = common.word_hashes([w for t in texts for w in t])
        runs: list[list[dict]] = [[] for _ in texts]
        for begin, end in repetitive_stretches(hashes, starts):
            i = int(np.searchsorted(starts, begin, "right")) - 1
            codes = np.unique(hashes[begin:end], return_inverse=True)[1].tolist()
            offset = begin - int(starts[i])
            runs[i] += ({"start": s + offset, "length": n, "period": p} for s, n, p in runs_of(codes))
        kept = []
        for t, found in zip(texts, runs):
            if found:
                gone = np.zeros(len(t), bool)
                for r in found:
                    gone[r["start"] + r["period"] : r["start"] + r["length"]] = True
                t = [w for w, dropped in zip(t, gone.tolist()) if not dropped]
            kept.append(b" ".join(t).decode("utf-8", "surrogatepass"))
        kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes), pa.array(runs, kind), pa.array(kept, pa.string())],
            ["doc_id", "n_words", "runs", "text"],
        )


def periodic_runs(documents: DataFrame) -> DataFrame:
    """For each row of ``documents`` its runs, by start and period, and its text without their repetitions.

    Only ``doc_id`` and ``text`` are read. Words are what stands between ASCII white space, and ``text`` joins
    the kept ones by one space; of a run the first period stays, unless another run repeats it. A null or
    empty text has no words. Texts are handled where they lie, so nothing is shuffled, and repeated rows and
    null ids come back as they are.
    """
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_find, FOUND_SCHEMA)


def run_summary(found: DataFrame) -> DataFrame:
    """Per document the number of runs, the longest one, and digests of all runs and of the collapsed text.

    Of runs of the same length the first one counts, then the one with the smaller period.
    """
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("rank"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "longest.start",
        (-F.col("longest.rank")).alias("length"),
        "longest.period",
        F.expr("-longest.rank * 1000 div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("collapsed_sha256"),
    )
