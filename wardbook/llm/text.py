"""What the corpus operators share: tables, words and sizes measured before a broadcast."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def whole_text(text: Column) -> Column:
    """The text, with NULL read as empty."""
    return F.coalesce(text, F.lit(""))


def words(text: Column) -> Column:
    """The words of a text in order; a NULL or blank text has none."""
    return F.regexp_extract_all(whole_text(text), F.lit(WORD), F.lit(0))


def once(value: Column) -> Column:
    """``value``, computed once per row however often it is read.

    The optimizer copies the parts of a struct into every expression that reads them,
    also into functions that run for each array element.
    """
    return F.get(F.transform(F.array(value), lambda v: v), F.lit(0))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it in any letter case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
