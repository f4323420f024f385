"""Groups of near-duplicate documents by SimHash fingerprints a few bits apart.

Fingerprints link when at most three of their 64 bits differ. Each one emits the variants
of itself that lie within half that distance, so two linked fingerprints meet in a variant.
Three is odd, so one side has to go two bits far and the other one: fingerprints with an
odd number of set bits go the longer way. Two of any three bits lie in the same half of the
64, so only pairs of bits within one half have to be flipped.

All that meet in a variant are near its closest member, so each is tied to that one and a
variant's members never become all pairs. Fingerprints that share no three of six bit blocks
with another have no partner and emit nothing.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardbook.llm.ngram_join import components
from wardbook.llm.text import read_documents, whole_text
from wardbook.session import cut_lineage

SHINGLE_WORDS = 3
SEED = 42
#: Fingerprints link when at most this many of their bits differ.
MOST_BITS = 3
HALVES = (range(32), range(32, 64))
#: Three differing bits leave at least three of these blocks of bits equal.
BLOCKS = [range(64 * i // 6, 64 * (i + 1) // 6) for i in range(6)]


def _mask(bits: Iterator[int] | tuple[int, ...]) -> int:
    """The signed 64-bit number in which these bits are set."""
    value = sum(1 << b for b in bits)
    return value - (1 << 64) if value >> 63 else value


ONE_FLIP = [_mask((b,)) for b in range(64)]
#: The flips of fingerprints with an odd number of set bits: none, one, or two in one half.
UP_TO_TWO_FLIPS = [0, *ONE_FLIP, *(_mask(pair) for half in HALVES for pair in itertools.combinations(half, 2))]
HALF_MASKS = [_mask(itertools.chain(*blocks)) for blocks in itertools.combinations(BLOCKS, 3)]


def fingerprint(text: bytes) -> int:
    """The SimHash of a UTF-8 text over its three-word shingles, repeats included.

    A-Z are lower-cased and words end at ASCII white space. A bit is set if it is set in
    more than half of the shingles' hashes. A text of fewer than three words is one
    shingle, one without words gives 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    spans = zip(*(words[i:] for i in range(SHINGLE_WORDS))) if len(words) >= SHINGLE_WORDS else [words]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, spans), itertools.repeat(SEED)), "<u8")
    bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
    counts = np.add.reduce(bits, 0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes)).view("<i8")[0])


def fingerprints(documents: DataFrame) -> DataFrame:
    """``doc_id, simhash`` for every row of ``documents`` (doc_id, text); NULL text counts as empty."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], ["doc_id", "simhash"])

    schema = T.StructType([T.StructField("doc_id", documents.schema["doc_id"].dataType), T.StructField("simhash", T.LongType())])
    return documents.select("doc_id", whole_text(F.col("text")).cast("binary").alias("text")).mapInArrow(each, schema)


def _differing(a: Column, b: Column) -> Column:
    return F.bit_count(a.bitwiseXOR(b))


def _with_company(hashes: DataFrame) -> DataFrame:
    """The fingerprints that agree with another one in half of the bits, as all linked ones do."""
    masks = F.posexplode(F.lit(HALF_MASKS)).alias("place", "mask")
    keyed = hashes.select("simhash", masks).select("simhash", "place", F.col("simhash").bitwiseAND(F.col("mask")).alias("part"))
    shared = keyed.groupBy("place", "part").agg(F.min("simhash").alias("low"), F.max("simhash").alias("high")).where("low < high")
    return keyed.join(shared.select("place", "part"), ["place", "part"], "left_semi").select("simhash").distinct()


def links(hashes: DataFrame) -> DataFrame:
    """``a, b``: links between distinct fingerprints (``simhash``) that connect all that are near each other."""
    odd = F.bit_count("simhash") % 2 == 1
    flips = F.explode(F.when(odd, F.lit(UP_TO_TWO_FLIPS)).otherwise(F.lit(ONE_FLIP))).alias("flip")
    met = _with_company(hashes).select("simhash", flips).select("simhash", F.col("simhash").bitwiseXOR(F.col("flip")).alias("variant"))
    # the even ones are one flip away, and so near to all others; else the closest is
    far = F.when(odd, _differing(F.col("simhash"), F.col("variant"))).otherwise(-1)
    closest = F.min(F.struct(far, "simhash")).over(Window.partitionBy("variant"))
    tied = met.select(F.col("simhash").alias("a"), closest["simhash"].alias("b")).where("a != b")
    return tied.where(_differing(F.col("a"), F.col("b")) <= MOST_BITS).distinct()


def near_duplicates(documents: DataFrame) -> DataFrame:
    """``doc_id, simhash, component_id`` for every row of ``documents`` (doc_id, text).

    ``component_id`` is the smallest id that links lead to. Texts without words have the
    fingerprint 0 and link like any other. Rows that repeat an id each count with their own
    text; a row without an id can tie others together, and has the smallest id of its group.
    """
    rows = cut_lineage(fingerprints(documents))
    classes = rows.groupBy("simhash").agg(F.min("doc_id").alias("first_id"))
    groups = components(links(classes.select("simhash")))
    rooted = classes.join(groups, F.col("simhash") == F.col("node"), "left").withColumn("root", F.coalesce("root", "simhash"))
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return rows.join(rooted.select("simhash", "root").join(named, "root").drop("root"), "simhash").select(
        "doc_id", "simhash", "component_id"
    )


def corpus_simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint, in hexadecimal digits, and the near-duplicate group of every document."""
    found = near_duplicates(read_documents(spark, folder))
    return found.select("doc_id", F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"), "component_id")
