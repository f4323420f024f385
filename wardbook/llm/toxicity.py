"""Toxicity scores from two Kneser-Ney language models, one per class.

Both models spell words letter by letter, so they also know toxic words that were
never seen as a whole. They discount the counts of their own class and give the
freed mass to counts that both share, so an expression that is rare in either class
says little for either side. The difference of the two log-likelihoods of a text,
over the words that tell the classes apart and per word of the text, is set against
labelled texts that the models have not seen. That gives the score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from wardbook.llm.text import free_name, read_documents, whole_text, words
from wardbook.session import cut_lineage

#: Letters of a fragment: the last one is predicted from those before it.
ORDER = 6
#: Kneser-Ney discount of every count.
DISCOUNT = 2.0
#: Words whose log-likelihood ratio is lower are taken as ordinary use and add nothing.
LEAST_EVIDENCE = 2.0
#: Tables with at most this many rows are sent to every executor; larger ones are joined by shuffle.
BROADCAST_ROWS = 1_000_000
#: Words with evidence that a worker holds at once, 16 bytes each. With more, the texts are read in turns.
BROADCAST_WORDS = 8_000_000
#: Every fifth labelled row only sets the threshold and slope of the score.
_CALIBRATION_FOLDS = 5


@dataclass(frozen=True)
class Model:
    """Log-likelihood ratios (toxic over ordinary) of all fragments that were seen.

    ``fragments`` has ``fragment`` (a hash) and ``ratio``; it is None if there was nothing
    to compare. ``slope`` and ``middle`` turn a text's mean ratio into a score from 0 to 1.
    """

    fragments: DataFrame | None = None
    slope: float = 1.0
    middle: float = 0.0

    def score(self, mean: Column) -> Column:
        return 1 / (1 + F.exp(F.lit(self.slope) * (F.lit(self.middle) - mean)))


def _fragments(word: str) -> Column:
    """The fragments that predict each letter of a word and its end."""
    spelled = F.concat(F.lit("^" * (ORDER - 1)), F.col(word), F.lit("$"))
    return F.transform(F.sequence(F.lit(1), F.length(word) + 1), lambda i: F.substring(spelled, i, F.lit(ORDER)))


def _sent_if_small(table: DataFrame) -> DataFrame:
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def fit(counts: DataFrame) -> DataFrame:
    """``fragment, ratio`` from ``fragment, toxic, ordinary``: how often each fragment stands in either class.

    A context, or an ending, has at most one fragment per letter of the alphabet, so no key is large.
    """
    counts = counts.select(
        "*",
        (F.col("toxic") + F.col("ordinary")).alias("both"),
        F.substring("fragment", 1, ORDER - 1).alias("context"),
        F.substring("fragment", 2, ORDER - 1).alias("ending"),
    )
    kinds = ("toxic", "ordinary", "both")
    contexts = counts.groupBy("context").agg(
        *[F.sum(k).alias(f"{k}_total") for k in kinds],
        *[F.sum(F.least(F.col(k).cast("double"), F.lit(DISCOUNT))).alias(f"{k}_freed") for k in kinds],
    )
    # lowest level: in how many contexts a letter follows the shorter context
    endings = counts.groupBy("ending").agg(F.count("*").alias("n")).withColumn("short", F.substring("ending", 1, ORDER - 2))
    shorts = endings.groupBy("short").agg(F.sum("n").alias("of"))
    continued = endings.join(shorts, "short").select("ending", (F.col("n") / F.col("of")).alias("continued"))

    def smoothed(kind: str, backoff: str) -> Column:
        """Discounted share of each count in its context, the rest dealt out by ``backoff``."""
        own = F.greatest(F.col(kind) - F.lit(DISCOUNT), F.lit(0.0))
        share = (own + F.col(f"{kind}_freed") * F.col(backoff)) / F.greatest(F.col(f"{kind}_total"), F.lit(1))
        return F.when(F.col(f"{kind}_total") > 0, share).otherwise(F.col(backoff))

    placed = counts.join(contexts, "context").join(continued, "ending").withColumn("shared", smoothed("both", "continued"))
    ratio = F.log(smoothed("toxic", "shared")) - F.log(smoothed("ordinary", "shared"))
    return placed.select(F.xxhash64("fragment").alias("fragment"), ratio.alias("ratio"))


def calibrated(model: Model, means: pd.DataFrame) -> Model:
    """``model`` with a logistic curve through ``mean, toxic, n``: how many texts have each mean ratio.

    Texts of one class show no threshold. The score of a text without evidence is then the
    share of toxic texts, but below a half, as nothing speaks against such a text.
    """
    x, y, n = (means[c].to_numpy(float) for c in ("mean", "toxic", "n"))
    if len(np.unique(y)) < 2:
        share = min(0.499, (n @ y + 1) / (n.sum() + 2))
        return replace(model, slope=1.0, middle=float(np.log((1 - share) / share)))
    centre = np.average(x, weights=n)
    spread = np.sqrt(np.average((x - centre) ** 2, weights=n)) or 1.0
    features = np.column_stack([np.ones_like(x), (x - centre) / spread])
    weights = np.zeros(2)
    for _ in range(50):  # Newton steps of a lightly penalised logistic regression
        p = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (n * (y - p)) - 1e-2 * weights
        curve = (features * (n * p * (1 - p))[:, None]).T @ features + 1e-2 * np.eye(2)
        weights = weights + np.clip(np.linalg.solve(curve, slope), -2, 2)
    steep = weights[1] / spread
    return replace(model, slope=float(steep), middle=float(centre - weights[0] / (steep or 1.0)))


def learn(documents: DataFrame, labels: DataFrame) -> Model:
    """Both models, learnt from the texts of ``documents`` that ``labels`` (doc_id, toxic) covers.

    Spark counts words, then fragments over the distinct words. Rows with a NULL id or label
    are ignored; without labels of both kinds every text gets the same score.
    """
    chosen = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    labelled = documents.select("doc_id", whole_text(F.col("text")).alias("text")).join(_sent_if_small(chosen), "doc_id")
    held = F.pmod(F.xxhash64(F.lit("calibration"), F.col("doc_id")), F.lit(_CALIBRATION_FOLDS)) == 0
    counts = cut_lineage(
        labelled.where(~held)
        .select("toxic", F.explode(words(F.lower("text"))).alias("word"))
        .groupBy("word")
        .agg(F.sum("toxic").alias("toxic"), F.count("*").alias("all"))
        .select(F.explode(_fragments("word")).alias("fragment"), "toxic", (F.col("all") - F.col("toxic")).alias("ordinary"))
        .groupBy("fragment")
        .agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))
    )
    seen = counts.agg(F.sum("toxic"), F.sum("ordinary")).first()
    model = Model(cut_lineage(fit(counts)) if all(seen) else None)
    means = _mean_counts(labelled.where(held), model)
    if means["toxic"].nunique() < 2:  # too few labels of one kind to hold some back
        means = _mean_counts(labelled, model)
    return calibrated(model, means)


def _mean_counts(labelled: DataFrame, model: Model) -> pd.DataFrame:
    """``mean, toxic, n``: the number of labelled texts by mean ratio, to four decimals."""
    means = with_means(labelled.select("text", "toxic"), "text", model, "mean")
    return means.groupBy(F.round("mean", 4).alias("mean"), "toxic").agg(F.count("*").alias("n")).toPandas()


def word_ratios(texts: DataFrame, text: str, model: Model) -> DataFrame:
    """``word`` (a hash) and ``ratio``: the words of ``texts`` that speak for toxicity, with their summed ratio."""
    distinct = texts.select(F.explode(words(F.lower(F.col(f"`{text}`")))).alias("word")).distinct()
    spelled = distinct.select("word", F.explode(_fragments("word")).alias("fragment"))
    summed = (
        spelled.select("word", F.xxhash64("fragment").alias("fragment"))
        .join(_sent_if_small(model.fragments), "fragment")
        .groupBy("word")
        .agg(F.sum("ratio").alias("ratio"))
    )
    return summed.where(F.col("ratio") >= LEAST_EVIDENCE).select(F.xxhash64("word").alias("word"), "ratio")


def with_means(df: DataFrame, text: str, model: Model, name: str) -> DataFrame:
    """``df`` without the text, but with the mean ratio per word of each whole text as ``name``, 0 without words."""
    if model.fragments is None:
        return df.drop(text).withColumn(name, F.lit(0.0))
    known = cut_lineage(word_ratios(df, text, model))
    turns = max(1, -(-known.count() // BROADCAST_WORDS))
    hashes = free_name(df, "word_hashes")
    rated = df.withColumn(hashes, F.transform(words(F.lower(F.col(f"`{text}`"))), lambda w: F.xxhash64(w))).drop(text)
    rated = rated.withColumn(name, F.lit(0.0))
    for turn in range(turns):
        if turn:
            rated = cut_lineage(rated)
        rated = _with_evidence(rated, hashes, name, known.where(F.pmod("word", F.lit(turns)) == turn).toPandas())
    return rated.drop(hashes)


def _with_evidence(df: DataFrame, hashes: str, name: str, known: pd.DataFrame) -> DataFrame:
    """``df`` with the ratios of the ``known`` words of each text, divided by its length, added to ``name``."""
    known = known.sort_values("word")
    shared = df.sparkSession.sparkContext.broadcast((known["word"].to_numpy(np.int64), known["ratio"].to_numpy(float)))

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        listed, ratios = shared.value
        for batch in batches:
            column = batch.column(hashes)
            lengths = column.value_lengths().to_numpy(zero_copy_only=False)
            found = column.flatten().to_numpy(zero_copy_only=False)
            total = np.zeros(len(lengths))
            if len(listed) and len(found):
                places = np.minimum(np.searchsorted(listed, found), len(listed) - 1)
                evidence = np.where(listed[places] == found, ratios[places], 0.0)
                total = np.bincount(np.repeat(np.arange(len(lengths)), lengths), evidence, len(lengths))
            mean = batch.column(name).to_numpy(zero_copy_only=False) + total / np.maximum(lengths, 1)
            columns = [pa.array(mean) if c == name else batch.column(c) for c in batch.schema.names]
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names)

    return df.mapInArrow(rate, StructType(df.schema.fields[:-1]).add(name, DoubleType()))


def scored(documents: DataFrame, text: str, model: Model, name: str = "score") -> DataFrame:
    """``documents`` without the text, but with ``name``: from 0 to 1, higher for likelier toxic texts.

    NULL, empty and blank texts have a mean ratio of 0 and the score that goes with it.
    """
    return with_means(documents.drop(name), text, model, name).withColumn(name, model.score(F.col(name)))


def drop_toxic(documents: DataFrame, labels: DataFrame, limit: float = 0.5) -> DataFrame:
    """The rows of ``documents`` that score below ``limit``, columns unchanged."""
    model = learn(documents, labels)
    mean = free_name(documents, "mean_ratio")
    rated_text = free_name(documents, "rated_text")
    rated = with_means(documents.withColumn(rated_text, F.col("text")), rated_text, model, mean)
    return rated.where(model.score(F.col(mean)) < limit).select(*[F.col(f"`{c}`") for c in documents.columns])


def in_held_out_fold(doc_id: str = "doc_id"):
    """Whether a document belongs to the fifth that no label is learnt from."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % 5 == 0


def corpus_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity score, learnt from the labels outside the held-out fold."""
    documents = read_documents(spark, folder).select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    model = learn(documents, labels.where(~in_held_out_fold()))
    return scored(documents, "text", model).select(
        "doc_id", in_held_out_fold().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
