"""From raw documents to token counts: the corpus pipeline, stage by stage.

Each stage takes the documents that the one before kept, as a table of its own.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from wardbook.llm import bpe, mixture, ngram_join, quality, toxicity
from wardbook.llm.text import read_documents
from wardbook.session import new_run_dir


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.keep_good(docs)


def not_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the labelled examples do not show to be toxic."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", "toxic")
    return toxicity.drop_toxic(docs, labels)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near duplicates."""
    return ngram_join.keep_one_of_each(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The sources repeated or thinned to their target weights."""
    return mixture.mix(docs)


def token_digests(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mix encoded to tokens: their number, and digests of the ids and the decoded bytes."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return bpe.round_trip(docs, "text", path)


STAGES = [
    ("quality rules", good_quality),
    ("toxicity", not_toxic),
    ("n-gram jaccard join", one_of_each),
    ("source mixture", mixed_sources),
    ("byte-level bpe", token_digests),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; the tables between them lie in the shared folder."""
    folder = new_run_dir(spark, "corpus")
    docs = read_documents(spark, sf_dir)
    for place, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{place}")
        docs = spark.read.parquet(f"{folder}/{place}")
    return docs
