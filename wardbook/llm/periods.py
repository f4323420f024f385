"""Stretches of words that repeat periodically in a text, and texts without the repeats.

A run is a stretch of consecutive words with smallest period q that is at least four
periods and six words long and cannot be extended. Runs are found by string synchronising
sets. At the scale s, a position is chosen if the hash of its next s words, or of the s
words after those, is the least of all that start between the two. So the next 2s words
alone decide, and every s positions in a row hold a chosen one. In a run with a period of
s to 2s words, the same words therefore choose positions one period apart: neighbouring
positions with equal next 2s words propose their distance as a period, and comparing the
words themselves gives the run. Scales double, so each period has one. Highly periodic
stretches, with periods below the first scale, are found apart by comparing each word with
those shortly before it.

Every text is searched by itself, in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardbook.llm.text import whole_text

LEAST_WORDS = 6
LEAST_PERIODS = 4
#: The smallest scale of the synchronising sets; shorter periods are searched directly.
FIRST_SCALE = 4
#: Texts are searched together up to about so many words.
WORDS_AT_ONCE = 200_000

RUNS = T.ArrayType(
    T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])
)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def _least(length: int) -> int:
    return max(LEAST_WORDS, LEAST_PERIODS * length)


def _short_periods(words: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Start, end and period of the runs with periods below the first scale."""
    for period in range(1, FIRST_SCALE):
        breaks = np.flatnonzero(words[:-period] != words[period:])
        edges = np.concatenate([[-1], breaks, [len(words) - period]])
        for k in np.flatnonzero(np.diff(edges) - 1 + period >= _least(period)):
            start, end = int(edges[k]) + 1, int(edges[k + 1]) + period
            # two and three are prime: a smaller period can only be one
            if period == 1 or (words[start : start + period] != words[start]).any():
                yield start, end, period


def _equal_words(words: np.ndarray, a: int, b: int, step: int) -> int:
    """How many words from ``a`` and ``b`` on, a before b, are equal in pairs, forwards or backwards."""
    found, size = 0, 16
    while True:
        room = min(size, len(words) - b - found if step > 0 else a - found + 1)
        if room <= 0:
            return found
        if step > 0:
            differ = words[a + found : a + found + room] != words[b + found : b + found + room]
        else:
            differ = (words[a - found - room + 1 : a - found + 1] != words[b - found - room + 1 : b - found + 1])[::-1]
        first = int(differ.argmax())
        if differ[first]:
            return found + first
        found, size = found + room, size * 4


def _proposals(words: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each scale, positions and the periods proposed there, by period and position."""
    blocks, scale = words, 1  # hashes of the next ``scale`` words
    while LEAST_PERIODS * scale <= longest:
        if scale >= FIRST_SCALE:
            least, width = blocks, 1
            while width < scale:
                least, width = np.minimum(least[:-width], least[width:]), 2 * width
            here, after = blocks[:-scale], blocks[scale:]
            least = np.minimum(least[: len(here)], after)
            chosen = np.flatnonzero((here == least) | (after == least))
        blocks = _mixed(blocks[:-scale] * np.uint64(0xD6E8FEB86659FD93) + blocks[scale:])
        if scale >= FIRST_SCALE:
            context = blocks[chosen]
            order = np.argsort(context, kind="stable")
            chosen, context = chosen[order], context[order]
            distance = np.diff(chosen)
            alike = (context[1:] == context[:-1]) & (distance >= scale) & (distance < 2 * scale)
            at, period = chosen[:-1][alike], distance[alike]
            order = np.lexsort((at, period))
            yield at[order], period[order]
        scale *= 2


def find_runs(words: np.ndarray, longest: int) -> np.ndarray:
    """Start, end and period of every run in 64-bit word hashes, by start and period.

    No run may be longer than ``longest`` words.
    """
    if len(words) < LEAST_WORDS:
        return np.empty((0, 3), np.int64)
    found = list(_short_periods(words))
    for places, periods in _proposals(words, longest):
        known, reach = 0, -1  # the last period, and where its last stretch of equal words ends
        for at, period in zip(places.tolist(), periods.tolist()):
            if period == known and at < reach:
                continue
            start = at - _equal_words(words, at - 1, at + period - 1, -1)
            known, reach = period, at + _equal_words(words, at, at + period, 1)
            if reach + period - start >= _least(period):
                found.append((start, reach + period, period))
    return np.array(sorted(found, key=lambda run: (run[0], run[2])), np.int64).reshape(-1, 3)


def _searched(texts: list[bytes]) -> Iterator[tuple[np.ndarray, bytes]]:
    """For each text its runs, as start, end and period, and the text without their repeats."""
    words = [text.split() for text in texts]
    sizes = np.array([len(w) for w in words])
    starts = np.cumsum(sizes + 1) - sizes - 1
    # a number of its own ends each text, so no run crosses it
    ends = _mixed(np.arange(1, len(texts) + 1, dtype=np.uint64))
    joined = np.concatenate([np.append(np.fromiter(map(hash, w), np.int64, len(w)).view(np.uint64), e) for w, e in zip(words, ends)])
    runs = find_runs(_mixed(joined), int(sizes.max()))
    cuts = np.searchsorted(runs[:, 0], np.append(starts, len(joined)))
    for place, (own, start) in enumerate(zip(words, starts)):
        found = runs[cuts[place] : cuts[place + 1]] - [start, start, 0]
        if len(found):
            change = np.zeros(len(own) + 1, np.int64)
            np.add.at(change, found[:, 0] + found[:, 2], 1)
            np.add.at(change, found[:, 1], -1)
            own = [own[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
        yield found, b" ".join(own)


def without_repeats(documents: DataFrame) -> DataFrame:
    """``doc_id, runs, text`` for every row of ``documents`` (doc_id, text).

    ``runs`` holds start (a word number from 0), length and period of each run, by start and
    period. ``text`` keeps all words but those that a run contains after its first period,
    joined by single spaces. Words end at ASCII white space. A NULL or blank text has no run
    and gives an empty text; repeated rows stay, and other columns are ignored.
    """

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.binary_length(batch.column(1)).to_numpy(zero_copy_only=False).astype(np.int64)
            # texts of like length are searched together, for the longest one decides the scales
            order = np.argsort(sizes, kind="stable")
            for some in np.split(order, np.flatnonzero(np.diff(np.cumsum(sizes[order]) // (6 * WORDS_AT_ONCE))) + 1):
                if not len(some):
                    continue
                found = list(_searched([batch.column(1)[int(i)].as_py() for i in some]))
                offsets = np.cumsum([0] + [len(runs) for runs, _ in found]).astype(np.int32)
                runs = np.concatenate([runs for runs, _ in found])
                fields = [runs[:, 0], runs[:, 1] - runs[:, 0], runs[:, 2]]
                structs = pa.StructArray.from_arrays([pa.array(f, pa.int64()) for f in fields], ["start", "length", "period"])
                texts = pa.array([text for _, text in found], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(some)), pa.ListArray.from_arrays(offsets, structs), texts], ["doc_id", "runs", "text"]
                )

    schema = T.StructType(
        [T.StructField("doc_id", documents.schema["doc_id"].dataType), T.StructField("runs", RUNS), T.StructField("text", T.BinaryType())]
    )
    texts = documents.select("doc_id", whole_text(F.col("text")).cast("binary").alias("text"))
    return texts.mapInArrow(each, schema).withColumn("text", F.col("text").cast("string"))


def run_digests(documents: DataFrame) -> DataFrame:
    """One row per document: its number of runs, the longest run, and digests of all runs and of the text without repeats.

    Of equally long runs the first counts, then that with the smaller period.
    """

    def line(run: Column) -> Column:
        return F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n"))

    def rank(run: Column) -> Column:
        return F.struct(run["length"].alias("length"), (-run["start"]).alias("earlier"), (-run["period"]).alias("shorter"))

    found = without_repeats(documents).withColumn("longest", F.array_max(F.transform("runs", rank)))
    start, length, period = -F.col("longest.earlier"), F.col("longest.length"), -F.col("longest.shorter")
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        start.alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )
