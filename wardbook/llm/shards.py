"""Contiguous shards of near-equal byte size, cut from global prefix sums.

Rows are laid in one global order by range partitioning. Every partition sums
its own sizes; the prefix sum over those few totals tells where each partition
starts, so every row knows how many bytes lie before it without any task
reading more than its own partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardbook.llm.text import free_name, read_documents, whole_text
from wardbook.session import cut_lineage

#: Shards of the corpus.
SHARDS = 40
#: Bytes that every stored document costs besides its text.
ROW_OVERHEAD = 16


def prefix_sums(
    df: DataFrame, size: str, order: list[str], names: tuple[str, str] = ("bytes_before", "rows_before")
) -> DataFrame:
    """``df`` with the sizes and rows ahead of each row in global order, as ``names``.

    Rows that tie on every ``order`` column take neighbouring places. The laid-out
    rows are kept in the shared checkpoint folder, because a second run of the range
    partitioning may cut elsewhere. Pass narrow rows: keys and sizes, not texts.
    """
    part, start, first = (free_name(df, name) for name in ("part", "part_start", "part_first"))
    laid = cut_lineage(df.repartitionByRange(*order).withColumn(part, F.spark_partition_id()))
    before = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        laid.groupBy(part)
        .agg(F.sum(size).alias("bytes"), F.count("*").alias("rows"))
        .select(
            part,
            F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias(start),
            F.coalesce(F.sum("rows").over(before), F.lit(0)).alias(first),
        )
    )
    inside = Window.partitionBy(part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    ahead = {names[0]: F.coalesce(F.sum(size).over(inside), F.lit(0)), names[1]: F.count(part).over(inside)}
    return (
        laid.withColumns(ahead)
        .join(F.broadcast(starts), part)  # one row for each partition
        .withColumns({names[0]: F.col(start) + F.col(names[0]), names[1]: F.col(first) + F.col(names[1])})
        .drop(part, start, first)
    )


def balanced_shards(df: DataFrame, size: str, order: list[str], shards: int) -> DataFrame:
    """``df`` with ``shard`` and ``slot``: contiguous runs of the global order with near-equal sizes.

    A row goes to the shard in whose share of all bytes its middle lies. Rows that are equal
    in the first ``order`` column stay together, as one row would, unless they are larger than
    a shard's share. So a shard misses its target by at most half a group at either end.
    ``slot`` counts the rows of a shard from 0. Sizes must be positive; an empty table gives
    no rows, and with fewer rows than shards some shards stay empty. Columns named ``shard``
    and ``slot`` are replaced, others stay.
    """
    df = df.drop("shard", "slot")
    ahead, rows, first, whole = (free_name(df, name) for name in ("bytes_before", "rows_before", "shard_first", "whole_group"))
    placed = prefix_sums(df, size, order, (ahead, rows))
    total = df.agg(F.sum(size)).first()[0] or 1

    def shard_of(before: Column, own: Column) -> Column:
        return F.least(F.floor((before * 2 + own) * shards / (2 * total)), F.lit(shards - 1)).cast("int")

    placed = placed.withColumn("shard", shard_of(F.col(ahead), F.col(size)))
    # at most one group lies across each cut
    cut = (
        placed.groupBy(order[0])
        .agg(F.min("shard").alias("low"), F.max("shard").alias("high"), F.min(ahead).alias("start"), F.sum(size).alias("bytes"))
        .where((F.col("low") < F.col("high")) & (F.col("bytes") * shards <= total))
        .select(F.col(order[0]).alias(whole), shard_of(F.col("start"), F.col("bytes")).alias(first))
    )
    placed = placed.join(F.broadcast(cut), F.col(order[0]).eqNullSafe(F.col(whole)), "left")
    placed = placed.withColumn("shard", F.coalesce(first, "shard")).drop(whole, first)
    firsts = placed.groupBy("shard").agg(F.min(rows).alias(first))
    return (
        placed.join(F.broadcast(firsts), "shard")  # one row for each shard
        .withColumn("slot", F.col(rows) - F.col(first))
        .drop(ahead, rows, first)
    )


def stored_size(text: Column) -> Column:
    """Bytes a document takes in a shard: its text in UTF-8 (NULL: none) and a fixed overhead."""
    return F.octet_length(whole_text(text)).cast("long") + ROW_OVERHEAD


def corpus_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard and its place there, equal texts side by side.

    Ordering by a hash of the text mixes sources within each shard and keeps copies
    together: only a group of equal texts that is larger than a shard's share is divided.
    """
    rows = read_documents(spark, folder).select(
        "doc_id",
        stored_size(F.col("text")).alias("size"),
        F.crc32(whole_text(F.col("text"))).alias("text_crc32"),
        F.xxhash64(whole_text(F.col("text"))).alias("text_hash"),
    )
    return balanced_shards(rows, "size", ["text_hash", "doc_id"], SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
