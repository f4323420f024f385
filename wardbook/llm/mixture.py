"""Mix sources to target weights by repeating or thinning their documents.

The words of every source are summed first. Its repetition rate is its target
over that sum: each document is taken floor(rate) times, and once more when a
hash of its id falls below the remaining fraction. The draw depends on nothing
but the id and the seed, so reruns and recovered tasks agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardbook.llm.text import free_name, read_documents, words
from wardbook.session import cut_lineage

#: Weights dealt to the sources in order of name, over and over.
WEIGHTS = (5.0, 2.0, 1.0)
#: Size of the mix as a share of all words.
BUDGET = 1.5
#: No source is repeated more often than this.
MOST_REPEATS = 2.0
#: The table of rates is broadcast up to this many bytes and joined by key beyond them.
BROADCAST_BYTES = 32 << 20


def source_targets(
    sizes: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    budget: float = BUDGET,
    most_repeats: float = MOST_REPEATS,
) -> DataFrame:
    """One row per source: ``source, source_size, target, rate``.

    ``sizes`` has ``source`` and ``size``. Targets share ``budget`` times all words by
    weight. A target above ``most_repeats`` times its source stops there and the rest is
    shared again, which ends at one common level: sorted by how soon they fill up, the
    sources before the first that stays below the level are full. Sources without words
    have target and rate 0. Beyond the first grouping, only one row per source is read.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    dealt = F.element_at(F.array(*[F.lit(w) for w in weights]), (place % len(weights)).cast("int") + 1)
    weighed = sources.withColumn("weight", dealt).withColumn("most", F.col("source_size") * F.lit(most_repeats))
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    fuller = order.rowsBetween(Window.unboundedPreceding, -1)
    rest = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (
        F.sum("source_size").over(everything) * F.lit(budget) - F.coalesce(F.sum("most").over(fuller), F.lit(0.0))
    ) / F.sum("weight").over(rest)
    levelled = weighed.withColumn("level", level)
    stays = F.when(F.col("level") * F.col("weight") <= F.col("most"), F.col("level"))
    # the level peaks at the first source that stays below its most, and that level holds for all
    target = F.least(F.col("most"), F.coalesce(F.max(stays).over(everything) * F.col("weight"), F.col("most")))
    return levelled.withColumn("target", target).select(
        "source",
        "source_size",
        "target",
        F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0).alias("rate"),
    )


def copies(rate: Column, doc_id: Column, seed: int) -> Column:
    """How often a document is taken: floor(rate), and once more with the fraction's probability."""
    draw = F.pmod(F.xxhash64(doc_id, F.lit(seed)), F.lit(1 << 53)) / F.lit(float(1 << 53))
    return (F.floor(rate) + F.when(draw < rate - F.floor(rate), 1).otherwise(0)).cast("int")


def with_copies(
    documents: DataFrame, size: Column, seed: int = 17, names: tuple[str, str, str] = ("source_size", "target", "copies")
) -> DataFrame:
    """``documents`` with its source's size and target, and how often the mix takes each row, as ``names``.

    Needs ``doc_id`` and ``source``; a NULL source is a source of its own, rows with equal
    or NULL ids draw alike, and columns of the added names are replaced. An empty table
    gives an empty table.
    """
    documents = documents.drop(*names)
    targets = cut_lineage(source_targets(documents.select("source", size.alias("size"))))
    sized = targets.agg(F.sum(F.coalesce(F.octet_length("source"), F.lit(0)) + 64)).first()[0] or 0
    source_size, target, taken = names
    key, rate = free_name(documents, "mixed_source"), free_name(documents, "rate")
    rates = targets.select(
        F.col("source").alias(key), F.col("source_size").alias(source_size), F.col("target").alias(target), F.col("rate").alias(rate)
    )
    joined = documents.join(
        F.broadcast(rates) if sized <= BROADCAST_BYTES else rates, F.col("source").eqNullSafe(F.col(key)), "left"
    )
    return joined.withColumn(taken, copies(F.col(rate), F.col("doc_id"), seed)).drop(key, rate)


def mix(documents: DataFrame, seed: int = 17) -> DataFrame:
    """The mix itself: the rows of ``documents``, each as often as its source's rate asks.

    Size is the number of words. Columns and their order stay as they were.
    """
    names = tuple(free_name(documents, name) for name in ("source_size", "target", "copies"))
    mixed = with_copies(documents, F.size(words(F.col("text"))), seed, names)
    taken = names[-1]
    mixed = mixed.withColumn(taken, F.explode(F.array_repeat(F.lit(1), F.col(taken))))
    return mixed.select(*[F.col(f"`{c}`") for c in documents.columns])


def corpus_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mix takes, next to its source's target."""
    sizes = read_documents(spark, folder).select(
        "doc_id", "source", F.size(words(F.col("text"))).cast("long").alias("size")
    )
    return with_copies(sizes, F.col("size")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies"
    )
