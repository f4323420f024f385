"""Byte-level BPE: texts to token ids with a local rank file, and ids back to bytes.

The tokenizer library does the encoding. Long texts are cut first where its split
pattern can never join both sides, so a text of any length is encoded in pieces of
bounded size with the ids of the whole. Decoding returns raw bytes, because a
single id may hold part of a character.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from wardbook.llm.text import read_documents

#: How byte-level BPE vocabularies of this kind split a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Texts are encoded in pieces of about this many characters.
PIECE_CHARS = 100_000

# Long white space; U+001C to U+001F are none to the tokenizer.
_LONG_BLANK = re.compile(rf"[^\S\x1c-\x1f]{{{PIECE_CHARS},}}")
# A match begins with white space or has none, so it never runs from another character into a space.
_BOUNDARY = re.compile(r"(?<=[^\s\x1c-\x1f])(?= )")


@functools.lru_cache(maxsize=4)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    """The encoder of a rank file's content, built once per worker."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    merges = {base64.b64decode(token): int(rank) for token, rank in pairs}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=merges, special_tokens={})


def pieces(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """``text`` in order, cut at the first safe boundary after every ``size`` characters."""
    start = 0
    while len(text) - start > size:
        found = _BOUNDARY.search(text, start + size)
        if not found:
            break
        yield text[start : found.start()]
        start = found.start()
    yield text[start:]


def encode(text: str, ranks: bytes) -> list[int]:
    """Token ids of a whole text, special strings read as ordinary text.

    The split pattern fails on a million white-space characters in a row. It takes such a run
    as one match, at the end of a text whole and else without its last character, so long
    runs are merged as that match directly.
    """
    encoder = encoding(ranks)
    ids, start = [], 0
    for run in _LONG_BLANK.finditer(text):
        end = run.end() if run.end() == len(text) else run.end() - 1
        ids += [token for piece in pieces(text[start : run.start()]) for token in encoder.encode_ordinary(piece)]
        ids += encoder._encode_single_piece(text[run.start() : end])
        start = end
    return ids + [token for piece in pieces(text[start:]) for token in encoder.encode_ordinary(piece)]


def decode(ids: list[int], ranks: bytes) -> bytes:
    """The bytes that ``ids`` stand for."""
    return encoding(ranks).decode_bytes(ids)


def read_ranks(path: str) -> bytes:
    """A rank file's content. It is a few hundred kilobytes and goes to the workers as it is."""
    with open(path, "rb") as file:
        return file.read()


def encoded_columns(texts: pa.Array, ranks: bytes, digests: bool) -> list[pa.Array]:
    """The number of ids of each text, and either its ids or the digests of them and of the decoded bytes.

    Texts are finished one by one: ids of a whole batch, as Python numbers, take many times the room of its texts.
    """
    counts, joined, decoded, kept = [], [], [], []
    for value in texts:
        ids = encode(value.as_py() or "", ranks)
        counts.append(len(ids))
        if digests:
            joined.append(hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest())
            decoded.append(hashlib.sha256(decode(ids, ranks)).hexdigest())
        else:
            kept.append(np.array(ids, np.int32))
    found = [pa.array(joined, pa.string()), pa.array(decoded, pa.string())] if digests else [pa.array(kept, pa.list_(pa.int32()))]
    return [pa.array(counts, pa.int64()), *found]


def _mapped(df: DataFrame, text: str, ranks: bytes, digests: bool) -> DataFrame:
    shared = df.sparkSession.sparkContext.broadcast(ranks)
    added = "n_tokens long, ids_sha256 string, decoded_sha256 string" if digests else "n_tokens long, token_ids array<int>"
    names = [part.split()[0] for part in added.split(", ")]
    kept = df.drop(*names)
    columns = kept.columns
    if digests:
        columns = [c for c in columns if c != text]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.select(columns).schema), added])
    place = kept.columns.index(text)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = shared.value
        for batch in batches:
            results = encoded_columns(batch.column(place), ranks, digests)
            carried = [batch.column(i) for i, c in enumerate(batch.schema.names) if not digests or i != place]
            yield pa.RecordBatch.from_arrays([*carried, *results], [*columns, *names])

    return kept.mapInArrow(encode_batches, schema)


def encoded(df: DataFrame, text: str, ranks_path: str) -> DataFrame:
    """``df`` with ``n_tokens`` and ``token_ids`` of the text column; a NULL or empty text has no tokens.

    Columns of these names are replaced.
    """
    return _mapped(df, text, read_ranks(ranks_path), digests=False)


def round_trip(df: DataFrame, text: str, ranks_path: str) -> DataFrame:
    """``df`` without its text, but with ``n_tokens`` and digests of the ids and of the decoded bytes.

    Tells two encoders apart, or a text from its round trip, without storing any ids.
    """
    return _mapped(df, text, read_ranks(ranks_path), digests=True)


def corpus_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the ids and the decoded bytes of every document."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return round_trip(read_documents(spark, folder).select("doc_id", "text"), "text", path)
