"""Token counts by a two-tier lookup of pre-token lengths.

A byte-level BPE tokenizer splits a text into pre-tokens and encodes each on its
own, so a text's length in tokens is the sum over its pre-tokens, and the same few
thousand of them make up most of any corpus. Their lengths are computed once and
broadcast. The others are encoded where they occur and kept in a bounded cache of
the worker. No pre-token is ever shuffled.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wardbook.llm.bpe import PATTERN, pieces
from wardbook.llm.text import read_documents, whole_text

#: Pre-tokens in the broadcast table, and the longest that it takes: under 2 MB in all.
FREQUENT = 20_000
LONGEST_FREQUENT = 64
#: Pre-tokens that a frequency sketch tracks.
TRACKED = 65_536
#: Pre-tokens that a worker remembers before it starts anew from the frequent ones.
CACHED = 300_000
#: A text with more tokens than this does not fit a context window.
CONTEXT_TOKENS = 1024

# Up to here the tokenizer's Unicode tables and ours agree on what is a letter or a number.
_UNSURE = regex.compile(r"[^\x00-՗]")
_SPLIT = regex.compile(PATTERN)
# The same split for Spark's sketches, but for contractions and spaces before a word.
_SKETCHED = r" ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"


def frequent_pre_tokens(texts: DataFrame, text: str) -> list[str]:
    """The most frequent pre-tokens of the whole column, found with mergeable sketches.

    Sketches have a fixed size and are merged in two steps, so neither a task nor the
    driver receives more than a bounded number of items. They may miss an item near the
    cut, which then costs time and changes no count.
    """
    items = texts.select(
        (F.spark_partition_id() % 64).alias("part"),
        F.explode(F.regexp_extract_all(whole_text(F.col(text)), F.lit(_SKETCHED), F.lit(0))).alias("item"),
    ).where(F.length("item") <= LONGEST_FREQUENT)
    sketches = items.groupBy("part").agg(F.expr(f"approx_top_k_accumulate(item, {TRACKED})").alias("sketch"))
    merged = sketches.withColumn("all", F.lit("all")).groupBy("all").agg(F.expr(f"approx_top_k_combine(sketch, {TRACKED})").alias("sketch"))
    found = merged.select(F.expr(f"approx_top_k_estimate(sketch, {FREQUENT})").alias("top")).first()
    return [row["item"] for row in found["top"]] if found else []


@functools.lru_cache(maxsize=4)
def _tokenizer(definition: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one core per task
    return Tokenizer.from_str(definition)


def _lengths(tokenizer: Tokenizer, items: list[str]) -> dict[str, int]:
    encodings = tokenizer.encode_batch_fast(items, add_special_tokens=False)
    return dict(zip(items, map(len, encodings)))


def count_tokens(text: str, tokenizer: Tokenizer, frequent: dict[str, int], cache: dict[str, int]) -> int:
    """Tokens of a whole text; ``cache`` starts as a copy of ``frequent`` and is extended here."""
    total = 0
    for piece in pieces(text):
        if _UNSURE.search(piece):
            spans = tokenizer.pre_tokenizer.pre_tokenize_str(piece)
            split = [piece[start:end] for _, (start, end) in spans]
        else:
            split = _SPLIT.findall(piece)
        missing = list(set(split).difference(cache))
        if missing:
            if len(cache) + len(missing) > CACHED:
                cache.clear()
                cache.update(frequent)
                missing = list(set(split).difference(cache))
            cache.update(_lengths(tokenizer, missing))
        total += sum(map(cache.__getitem__, split))
    return total


def with_token_counts(df: DataFrame, text: str, tokenizer_path: str) -> DataFrame:
    """``df`` without its text, but with ``n_tokens`` as the tokenizer's library gives them.

    For byte-level BPE definitions. No begin, end or other tokens are added; a special
    token's string inside a text counts as that one token, which is the library's default.
    NULL and empty texts have no tokens. A column ``n_tokens`` is replaced.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    df = df.drop("n_tokens")
    frequent = _lengths(_tokenizer(definition), frequent_pre_tokens(df.select(text), text))
    shared = df.sparkSession.sparkContext.broadcast((definition, frequent))
    place = df.columns.index(text)
    rest = [c for c in df.columns if c != text]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in df.select(rest).schema), "n_tokens long"])

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        definition, frequent = shared.value
        tokenizer = _tokenizer(definition)
        special = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
        cache = dict(frequent)
        for batch in batches:
            counts = []
            for value in batch.column(place):
                content = value.as_py() or ""
                if any(s in content for s in special):
                    counts.append(len(tokenizer.encode(content, add_special_tokens=False).ids))
                else:
                    counts.append(count_tokens(content, tokenizer, frequent, cache))
            carried = [batch.column(i) for i in range(batch.num_columns) if i != place]
            yield pa.RecordBatch.from_arrays([*carried, pa.array(counts, pa.int64())], [*rest, "n_tokens"])

    return df.mapInArrow(count_batches, schema)


def corpus_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context window."""
    documents = read_documents(spark, folder).select(
        "doc_id", F.octet_length(whole_text(F.col("text"))).cast("long").alias("n_bytes"), "text"
    )
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return with_token_counts(documents, "text", path).withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)
