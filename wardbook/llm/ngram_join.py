"""Groups of near-duplicate documents by an exact size-aware Jaccard join on word shingles.

Two texts link when their sets of five-word shingles have a Jaccard similarity of
0.75 or more. Equal sets are joined as one class first. Small sets then enumerate
their subsets of the size that a partner must share, so that meeting in a subset is
already a link. Large sets scan inverted lists of their rarest shingles. The sizes of
the sets decide where small ends.

A list never becomes all pairs of its members. Each member is compared with a few
pivots of its list, which joins nearly all groups. Only members that are still apart
are compared with each other, so no link between two groups is missed.
"""

from __future__ import annotations

import functools
import itertools
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.llm.text import free_name, read_documents
from wardbook.session import cut_lineage

SHINGLE_WORDS = 5
#: Similarity in hundredths from which two texts link.
LEAST_PERCENT = 75
#: Enumerating subsets is considered up to this set size.
LARGEST_SMALL = 8
#: Cost of one inverted-list entry, with the comparisons it causes, in enumerated subsets.
LIST_ENTRY_COST = 8
#: Slots of the two fixed-size tables that go to every worker: 16 MB of counts, 2 MB of bits.
COUNT_SLOTS = 1 << 23
BIT_SLOTS = 1 << 24
#: Parts in which these tables are added up.
CHUNKS = 64
#: A task that fills less than one in so many slots sends only those.
SPARSE = 16
#: 64-bit numbers in a sketch of a set.
SKETCH_SIZE = 16
#: Members of a list that all others are compared with: both ends of the class numbers, and others by hash.
PIVOTS = 4

_MIX = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0xD6E8FEB86659FD93
_BYTES = np.random.default_rng(5).integers(1, 1 << 63, 256, np.uint64) | np.uint64(1)
_WORDS = np.random.default_rng(7).integers(1, 1 << 63, SHINGLE_WORDS, np.uint64) | np.uint64(1)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _MIX
    x = (x ^ (x >> np.uint64(29))) * _MIX
    return x ^ (x >> np.uint64(32))


@functools.lru_cache(maxsize=40)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse, modulo 2**64."""
    inverse = pow(_BASE, -1, 1 << 64)
    return tuple(
        np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(size, b, np.uint64)])) for b in (_BASE, inverse)
    )


def shingles(text: str | None) -> np.ndarray:
    """The distinct shingles of a whole text as sorted 64-bit hashes.

    A-Z are lower-cased and words end at ASCII white space. A text of fewer than five
    words is one shingle, a text without words has none.
    """
    data = np.frombuffer(b" " + (text or "").encode("utf-8", "replace").lower() + b" ", np.uint8)
    blank = (data == 32) | ((data >= 9) & (data <= 13))
    edges = np.flatnonzero(blank[1:] != blank[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.int64)
    power, inverse = _powers(1 << int(len(data)).bit_length())
    sums = np.concatenate([[np.uint64(0)], np.cumsum(_BYTES[data] * power[: len(data)], dtype=np.uint64)])
    word = _mixed((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))
    runs = max(1, len(word) - SHINGLE_WORDS + 1)
    total = np.full(runs, min(len(word), SHINGLE_WORDS), np.uint64)
    for k in range(min(len(word), SHINGLE_WORDS)):
        total += word[k : k + runs] * _WORDS[k]
    return np.unique(_mixed(total).view(np.int64))


def _class_of(tokens: np.ndarray) -> int:
    """One number for a set of shingles, the same for equal sets."""
    return int(_mixed(np.add.reduce(_mixed(tokens.view(np.uint64)), keepdims=True)).view(np.int64)[0])


def _sketch(tokens: np.ndarray) -> np.ndarray:
    """For each of the sketch's bits, whether an odd number of shingles falls on it."""
    odd = np.bincount(_slots(tokens, 64 * SKETCH_SIZE), minlength=64 * SKETCH_SIZE) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


def _prefix(size: int) -> int:
    """How many of a set's first shingles must include one that any linked set has among its own first."""
    return size - -(-LEAST_PERCENT * size // 100) + 1


def _least_overlap(a, b):
    """Shingles that linked sets of these sizes share at least; numbers or columns."""
    needed = LEAST_PERCENT * (a + b)
    return F.ceil(needed / (100 + LEAST_PERCENT)) if isinstance(a, Column) else -(-needed // (100 + LEAST_PERCENT))


def _pack(tokens: np.ndarray) -> bytes:
    """The upper 48 bits of sorted shingles as steps from each to the next, the high bytes of all steps first.

    The high bytes of steps are mostly zero and compress well, which shingles themselves do not.
    Two different shingles of a pair of texts fall together about once in 300 million pairs of
    a thousand words.
    """
    values = np.sort(tokens.view(np.uint64) >> np.uint64(16))
    steps = np.diff(values, prepend=np.uint64(0)).astype(">u8")
    return steps.view(np.uint8).reshape(-1, 8)[:, 2:].T.tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    """The sorted numbers that ``_pack`` stored."""
    steps = np.zeros((len(packed) // 6, 8), np.uint8)
    steps[:, 2:] = np.frombuffer(packed, np.uint8).reshape(6, -1).T
    return np.cumsum(steps.view(">u8").ravel().astype(np.uint64), dtype=np.uint64)


def _slots(values: np.ndarray, slots: int) -> np.ndarray:
    return (_mixed(values.view(np.uint64)) & np.uint64(slots - 1)).astype(np.int64)


def _slot_counts(
    df: DataFrame,
    slots: int,
    values: Callable[[pa.RecordBatch], list[np.ndarray]],
    finish: Callable[[np.ndarray], np.ndarray],
) -> np.ndarray:
    """``finish`` of how many ``values`` of ``df`` fall into each slot.

    Every task sends its own counts, packed and in ``CHUNKS`` parts, and each part is added
    up in one place. So no task holds more than a table of ``slots``, and the driver
    receives exactly one. A task with few values sends only the slots it filled, as steps
    from each to the next, so that its cost follows its rows.
    """
    width = slots // CHUNKS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(slots, np.uint32)
        for batch in batches:
            for found in values(batch):
                np.add.at(counts, found, 1)
        filled = np.flatnonzero(counts)
        if len(filled) < slots // SPARSE:
            ends = np.searchsorted(filled, np.arange(CHUNKS + 1) * width)
            places = [filled[a:b] - part * width for part, (a, b) in enumerate(itertools.pairwise(ends))]
            steps = [zlib.compress(np.diff(p, prepend=0).astype(np.uint32).tobytes(), 1) for p in places]
            counted = [counts[p + part * width] for part, p in enumerate(places)]
        else:
            steps, counted = [None] * CHUNKS, counts.reshape(CHUNKS, width)
        packed = [zlib.compress(np.minimum(part, 255).astype(np.uint8).tobytes(), 1) for part in counted]
        columns = [pa.array(range(CHUNKS), pa.int32()), pa.array(steps, pa.binary()), pa.array(packed, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, ["part", "steps", "counts"])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, steps, packed in zip(*(column.to_pylist() for column in batch.columns)):
                total = sums.setdefault(part, np.zeros(width, np.uint32))
                counts = np.frombuffer(zlib.decompress(packed), np.uint8)
                if steps is None:
                    total += counts
                else:
                    total[np.cumsum(np.frombuffer(zlib.decompress(steps), np.uint32))] += counts
        done = [finish(counts).tobytes() for counts in sums.values()]
        yield pa.RecordBatch.from_arrays([pa.array(sums, pa.int32()), pa.array(done, pa.binary())], ["part", "counts"])

    counted = df.mapInArrow(count, "part int, steps binary, counts binary")
    summed = counted.repartition(CHUNKS, "part").mapInArrow(add_up, "part int, counts binary")
    found = dict(map(tuple, summed.collect()))  # one table of fixed size
    blank = finish(np.zeros(width, np.uint32))
    return np.concatenate([np.frombuffer(found.get(part, blank.tobytes()), blank.dtype) for part in range(CHUNKS)])


def _shingle_counts(texts: DataFrame) -> np.ndarray:
    """For each slot, about how many shingles of the texts fall into it."""
    return _slot_counts(
        texts.select("text"),
        COUNT_SLOTS,
        lambda batch: [_slots(shingles(text.as_py()), COUNT_SLOTS) for text in batch.column(0)],
        lambda counts: np.minimum(counts, 65_535).astype(np.uint16),
    )


def _known(column: str, table: DataFrame) -> np.ndarray:
    """A bit for every slot that a value of ``column`` falls into: a filter that lets all its values pass."""
    return _slot_counts(
        table.select(column),
        BIT_SLOTS,
        lambda batch: [_slots(batch.column(0).to_numpy(zero_copy_only=False), BIT_SLOTS)],
        lambda counts: np.packbits(counts > 0),
    )


def _passes(bits: np.ndarray, values: np.ndarray) -> np.ndarray:
    slot = _slots(values, BIT_SLOTS)
    return (bits[slot >> 3] >> (7 - (slot & 7)).astype(np.uint8)) & 1 == 1


def _profiles(texts: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, class, sketch, tokens``: each text's set by number, and its shingles if it is small.

    The shingles of large sets would take more room than all else; :func:`_prefixes` finds them again.
    """

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, classes, sketches, tokens = [], [], [], []
            for value in batch.column(1):
                found = shingles(value.as_py())
                sizes.append(len(found))
                classes.append(_class_of(found) if len(found) else None)
                sketches.append(_sketch(found))
                tokens.append(found if len(found) <= LARGEST_SMALL else found[:0])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(sizes, pa.int64()),
                    pa.array(classes, pa.int64()),
                    pa.array(sketches, pa.list_(pa.int64())),
                    pa.array(tokens, pa.list_(pa.int64())),
                ],
                ["doc_id", "n_shingles", "class", "sketch", "tokens"],
            )

    columns = "doc_id long, n_shingles long, class long, sketch array<long>, tokens array<long>"
    return cut_lineage(texts.mapInArrow(profile, columns))


def _prefixes(texts: DataFrame, boundary: int) -> Callable[[DataFrame | None], DataFrame]:
    """A function that gives ``token, class, size, place``: the rarest shingles of each set that is not small, in order.

    They are the prefix that linked sets must meet in. Frequent shingles come last in the
    common order, so texts that only share a widespread passage do not meet. Their counts may
    be too high, which changes the order but no result. Given a table of ``token``, the
    function leaves out most shingles that are not in it.
    """
    spark = texts.sparkSession
    ranks = spark.sparkContext.broadcast(_shingle_counts(texts))

    def prefixes(only: DataFrame | None = None) -> DataFrame:
        bits = None if only is None else spark.sparkContext.broadcast(_known("token", only))

        def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rank = ranks.value
            for some in (batch.slice(i, 1000) for batch in batches for i in range(0, batch.num_rows, 1000)):
                tokens, classes, sizes, places = ([np.empty(0, np.int64)] for _ in range(4))
                for value in some.column(0):
                    found = shingles(value.as_py())
                    if 100 * len(found) <= LEAST_PERCENT * boundary:
                        continue
                    first = found[np.argsort(rank[_slots(found, COUNT_SLOTS)], kind="stable")][: _prefix(len(found))]
                    place = np.arange(len(first)) if bits is None else np.flatnonzero(_passes(bits.value, first))
                    tokens.append(first[place])
                    classes.append(np.full(len(place), _class_of(found)))
                    sizes.append(np.full(len(place), len(found)))
                    places.append(place)
                columns = [pa.array(np.concatenate(c), pa.int64()) for c in (tokens, classes, sizes, places)]
                yield pa.RecordBatch.from_arrays(columns, ["token", "class", "size", "place"])

        return texts.select("text").mapInArrow(entries, "token long, class long, size long, place long")

    return prefixes


def _boundary(profiles: DataFrame) -> int:
    """The largest size whose sets enumerate subsets, by the cost of doing so on these sizes."""
    rows = profiles.where(f"n_shingles between 1 and {LARGEST_SMALL}").groupBy("n_shingles").count().collect()
    sizes = {row["n_shingles"]: row["count"] for row in rows}

    def cost(boundary: int) -> int:
        total = 0
        for size, n in sizes.items():
            if size <= boundary:
                total += n * sum(1 for _ in _subsets(tuple(range(size)), boundary))
            if 100 * size > LEAST_PERCENT * boundary:
                total += n * _prefix(size) * LIST_ENTRY_COST
        return total

    return min(range(LARGEST_SMALL + 1), key=cost)


def _subsets(tokens: tuple[int, ...], boundary: int) -> Iterator[tuple[int, int, tuple[int, ...]]]:
    """Both sizes and the shared subset, for every size a linked small partner can have."""
    size = len(tokens)
    for other in range(1, boundary + 1):
        if 100 * min(size, other) >= LEAST_PERCENT * max(size, other):
            for subset in itertools.combinations(tokens, _least_overlap(size, other)):
                yield min(size, other), max(size, other), subset


def _small_links(profiles: DataFrame, boundary: int) -> DataFrame:
    """``a, b``: links among small sets. Sets of the two sizes that share a subset are all linked across."""

    def enumerate_subsets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (hash((low, high, subset)), low, high, len(tokens), own)
                for own, tokens in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
                for low, high, subset in _subsets(tuple(sorted(tokens)), boundary)
            ]
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["key", "low", "high", "size", "class"])

    small = profiles.where(F.col("n_shingles").between(1, boundary)).select("class", "tokens").dropDuplicates(["class"])
    keyed = small.mapInArrow(enumerate_subsets, "key long, low long, high long, size long, class long")
    keys = keyed.groupBy("key", "low", "high").agg(
        F.min(F.when(F.col("size") == F.col("low"), F.col("class"))).alias("a_low"),
        F.min(F.when(F.col("size") == F.col("high"), F.col("class"))).alias("a_high"),
    )
    partner = F.when(F.col("size") == F.col("low"), F.col("a_high")).otherwise(F.col("a_low"))
    return (
        keyed.join(keys, ["key", "low", "high"])
        .select(F.col("class").alias("a"), partner.alias("b"))
        .where("a != b")
        .distinct()
    )


def _lists(prefixes: Callable[..., DataFrame]) -> tuple[DataFrame, DataFrame]:
    """The inverted lists: ``a, b`` of those with two entries, and ``token, entries, class, size, place`` of longer ones.

    Most shared shingles are shared by two sets only. Sums over a list tell whether its two
    sets can link, so such lists are never brought together as rows.
    """
    summed = (
        prefixes()
        .groupBy("token")
        .agg(
            F.min("class").alias("a"),
            F.max("class").alias("b"),
            F.min(F.col("size") - F.col("place")).alias("overlap"),
            F.sum("size").alias("sizes"),
            F.count("*").alias("entries"),
        )
        .where("a < b")
    )
    summed = cut_lineage(summed.where((F.col("entries") > 2) | (F.col("overlap") >= _least_overlap(F.col("sizes"), F.lit(0)))))
    longer = summed.where("entries > 2").select("token", "entries")
    lists = prefixes(longer).distinct().join(longer, "token")
    return summed.where("entries = 2").select("a", "b").distinct(), cut_lineage(lists)


def _may_link(size_a: Column, place_a: Column, size_b: Column, place_b: Column) -> Column:
    """Whether two sets can be similar enough if this is the first shingle they share."""
    overlap = F.least(size_a - place_a, size_b - place_b)
    return overlap >= _least_overlap(size_a, size_b)


def _sketches_allow(size_a: Column, sketch_a: Column, size_b: Column, sketch_b: Column) -> Column:
    """Whether two sets can be similar enough by their sketches.

    Each bit that differs stands for at least one shingle that only one of the sets has.
    """
    differing = [F.bit_count(F.get(sketch_a, F.lit(i)).bitwiseXOR(F.get(sketch_b, F.lit(i)))) for i in range(SKETCH_SIZE)]
    return functools.reduce(Column.__add__, differing) <= size_a + size_b - 2 * _least_overlap(size_a, size_b)


def _pivot_pairs(lists: DataFrame) -> DataFrame:
    """``a, b``: every member of a list with each of the list's pivots.

    The first and the last class are pivots, so a list of up to three has all its pairs here.
    """
    member = F.struct("class", "size", "place")
    pivots = [F.min(member), F.max(member)]
    pivots += [F.min_by(member, F.xxhash64("class", F.lit(i))) for i in range(2, PIVOTS)]
    chosen = lists.groupBy("token").agg(F.array_distinct(F.array(*pivots)).alias("p"))
    met = lists.join(chosen.select("token", F.explode("p").alias("p")), "token")
    near = _may_link(F.col("size"), F.col("place"), F.col("p.size"), F.col("p.place"))
    return _pairs(met.where((F.col("class") != F.col("p.class")) & near), "class", "p.class")


def _pairs(df: DataFrame, one: str, other: str) -> DataFrame:
    return df.select(F.least(one, other).alias("a"), F.greatest(one, other).alias("b")).distinct()


def _alike(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """The pairs that can be similar enough by their sketches."""
    one, other = (sketches.select(*[F.col(c).alias(f"{c}_{side}") for c in sketches.columns]) for side in "ab")
    met = pairs.join(one, F.col("a") == F.col("class_a")).join(other, F.col("b") == F.col("class_b"))
    return met.where(_sketches_allow(*map(F.col, ("size_a", "sketch_a", "size_b", "sketch_b")))).select("a", "b")


def _sets(texts: DataFrame, pairs: DataFrame, profiles: DataFrame) -> DataFrame:
    """``class, packed``: the whole sets of at least the classes in ``pairs``, each from its first document."""
    no_id = F.lit(-(1 << 63))
    classes = pairs.select(F.col("a").alias("class")).union(pairs.select("b")).distinct()
    placed = profiles.select("class", F.coalesce("doc_id", no_id).alias("doc_id"))
    first = placed.join(classes, "class").groupBy("class").agg(F.min("doc_id").alias("first_id"))
    bits = texts.sparkSession.sparkContext.broadcast(_known("first_id", first))

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chosen = np.flatnonzero(_passes(bits.value, batch.column(0).to_numpy(zero_copy_only=False)))
            for some in np.array_split(chosen, len(chosen) // 500 + 1):
                sets = [shingles(batch.column(1)[int(i)].as_py()) for i in some]
                sets = [s for s in sets if len(s)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(map(_class_of, sets), pa.int64()), pa.array(map(_pack, sets), pa.binary())],
                    ["class", "packed"],
                )

    keyed = texts.select(F.coalesce("doc_id", no_id).alias("doc_id"), "text")
    return keyed.mapInArrow(whole, "class long, packed binary")


def _linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose whole sets are similar enough."""

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for one, other in zip(batch.column(2), batch.column(3)):
                a, b = _unpack(one.as_py()), _unpack(other.as_py())
                shared = len(np.intersect1d(a, b))
                kept.append(shared * 100 >= (len(a) + len(b) - shared) * LEAST_PERCENT)
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    one = sets.select(F.col("class").alias("a"), F.col("packed").alias("set_a"))
    other = sets.select(F.col("class").alias("b"), F.col("packed").alias("set_b"))
    met = pairs.join(one, "a").join(other, "b").select("a", "b", "set_a", "set_b")
    return met.mapInArrow(similar, "a long, b long").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node, root``: the smallest node that each node of ``edges`` (a, b) is connected with, if not itself.

    Every round ties each node's larger neighbours to its smallest one, then its smaller
    neighbours, until only stars are left. That takes few rounds also for long chains.
    """
    current, before = cut_lineage(edges.where("a != b")), None
    while True:
        both = current.union(current.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
        current = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        current = current.distinct()
        least = current.groupBy("a").agg(F.min("b").alias("root"))
        tied = current.join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).where("a != b")
        current = cut_lineage(tied.union(least).distinct())
        state = tuple(current.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
        if state == before:
            break
        before = state
    return current.select(F.col("a").alias("node"), F.col("b").alias("root"))


def near_duplicates(documents: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``documents`` (doc_id, text).

    ``component_id`` is the smallest id that links lead to. A document without words links
    with nothing. Rows that repeat an id each count with their own text; a row without an
    id can tie others together, and has the smallest id of its group.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    profiles = _profiles(texts)
    boundary = _boundary(profiles)
    pairs, lists = _lists(_prefixes(texts, boundary))
    sketches = profiles.where("class is not null").select("class", F.col("n_shingles").alias("size"), "sketch")
    sketches = cut_lineage(sketches.dropDuplicates(["class"]))
    compared = cut_lineage(_alike(pairs.union(_pivot_pairs(lists)).distinct(), sketches))
    links = _linked(compared, _sets(texts, compared, profiles))
    if boundary:
        links = links.union(_small_links(profiles, boundary))
    joined = components(links)

    # members of one list that are still in different groups; pivots compare all pairs of a list of three
    placed = lists.where("entries > 3").join(joined, F.col("class") == F.col("node"), "left").select(
        "token", "class", "size", "place", F.coalesce("root", "class").alias("root")
    )
    apart = placed.groupBy("token").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    placed = cut_lineage(placed.join(apart.select("token"), "token").join(sketches.drop("size"), "class"))
    other = placed.select("token", *[F.col(c).alias(f"other_{c}") for c in placed.columns if c != "token"])
    near = _may_link(F.col("size"), F.col("place"), F.col("other_size"), F.col("other_place"))
    alike = _sketches_allow(F.col("size"), F.col("sketch"), F.col("other_size"), F.col("other_sketch"))
    rest = placed.join(other, "token").where((F.col("root") < F.col("other_root")) & near & alike)
    rest = cut_lineage(_pairs(rest, "class", "other_class").join(compared, ["a", "b"], "left_anti"))
    late = rest if rest.isEmpty() else _linked(rest, _sets(texts, rest, profiles))
    groups = components(joined.select(F.col("node").alias("a"), F.col("root").alias("b")).union(late))

    # the smallest id of every class, then of every group
    classes = profiles.where("class is not null").groupBy("class").agg(F.min("doc_id").alias("first_id"))
    rooted = classes.join(groups, F.col("class") == F.col("node"), "left").withColumn("root", F.coalesce("root", "class"))
    named = rooted.select("class", "root").join(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")), "root")
    return (
        profiles.select("doc_id", "n_shingles", "class")
        .join(named.select("class", "component_id"), "class", "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
    )


def keep_one_of_each(documents: DataFrame) -> DataFrame:
    """``documents`` with one row of every group of near duplicates, that with the smallest id.

    Rows that share an id, or have none, each count with their own text. Rows that are
    equal in every column are one document.
    """
    key = free_name(documents, "row_key")
    keyed = documents.withColumn(key, F.xxhash64(*[F.col(f"`{c}`") for c in documents.columns]))
    groups = near_duplicates(keyed.select(F.col(key).alias("doc_id"), "text")).select(F.col("doc_id").alias(key), "component_id")
    ids = keyed.select(key, F.struct(F.col("doc_id").isNull(), "doc_id", key).alias("place"))
    first = groups.distinct().join(ids, key).groupBy("component_id").agg(F.min("place").alias("place"))
    return keyed.join(first.select(F.col(f"place.{key}")), key, "left_semi").select(*documents.columns).dropDuplicates()


def corpus_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(read_documents(spark, folder))
