"""Order MinHash fingerprints: alike when the edit distance of two texts is small.

Every run of three words (k-mer) is numbered by its occurrence, so repeated
passages count as often as they stand in the text. The hashes of the numbered
k-mers fall into buckets, and each bucket keeps its smallest ones. They are put
back into text order and hashed as a tuple. A tuple survives an edit only if its
k-mers and their order do, so moving text around lowers the likeness where a plain
MinHash sees no change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardbook.llm.text import free_name, read_documents, whole_text, words
from wardbook.session import cut_lineage

#: Words in a k-mer.
KMER_WORDS = 3
#: Smallest k-mers that a bucket keeps: the tuples are pairs.
LEAST_KMERS = 2

# A k-mer and its place share one 64-bit number, so that sorting numbers sorts k-mers: the
# place takes the low 30 bits (a text has fewer words than that), the hash the bits above.
# The top 6 bits of the hash choose one of 64 buckets.
_PLACE = (1 << 30) - 1


def _hash(kmer: str) -> str:
    return f"shiftright({kmer}, 30)"


def _bucket(kmer: str) -> str:
    return f"shiftright({kmer}, 58)"


# From the least k-mers, sorted by bucket: the bucket's number, and a hash of its one or two
# k-mers in text order, in 32 bits.
_TUPLES = f"""
transform(
  filter(sequence(0, size(LEAST) - 1), i -> not ({_bucket('get(LEAST, i)')} <=> {_bucket('get(LEAST, i - 1)')})),
  i -> transform(array(struct(get(LEAST, i) as a, get(LEAST, i + 1) as b)), p ->
    shiftleft(shiftrightunsigned(p.a, 58), 26) | shiftrightunsigned(
      case when not ({_bucket('p.a')} <=> {_bucket('p.b')}) then xxhash64({_hash('p.a')})
           when (p.a & {_PLACE}L) < (p.b & {_PLACE}L) then xxhash64({_hash('p.a')}, {_hash('p.b')})
           else xxhash64({_hash('p.b')}, {_hash('p.a')}) end, 38))[0])
"""


def fingerprinted(df: DataFrame, text: str, name: str) -> DataFrame:
    """``df`` with the fingerprint of column ``text`` as ``name``: up to 64 numbers, one per filled bucket.

    Equal texts have equal fingerprints. A text of one or two words is one k-mer, and a
    NULL or blank text is one empty k-mer, alike only to other blank texts.
    """
    w, h, k, s, t, least = (free_name(df, n) for n in ("w_", "h_", "k_", "s_", "t_", "least_"))
    runs = f"filter(sequence(0, size({s}) - 1), i -> not ({_hash('get(S, i)')} <=> {_hash('get(S, i - 1)')}))"
    runs = runs.replace("S", s)
    return (
        df.withColumn(w, words(F.col(text)))
        .withColumn(h, F.expr(f"if(size({w}) = 0, array(0L), transform({w}, x -> xxhash64(x)))"))
        .withColumn(
            k,
            F.expr(
                f"slice(transform({h}, (x, i) -> xxhash64(x, get({h}, i + 1), get({h}, i + 2))), "
                f"1, greatest(size({h}) - {KMER_WORDS - 1}, 1))"
            ),
        )
        # k-mers by hash, equal ones in text order
        .withColumn(s, F.expr(f"sort_array(transform({k}, (x, i) -> (x & ~{_PLACE}L) | i))"))
        # the first occurrence keeps its hash, later ones are hashed anew with their number
        .withColumn(
            t,
            F.expr(
                f"if(size(array_distinct({k})) = size({k}), {s}, sort_array(zip_with({s}, "
                f"transform(array({runs}), r -> flatten(transform(r, (a, j) -> "
                f"sequence(0, coalesce(get(r, j + 1), size({s})) - a - 1))))[0], "
                f"(x, n) -> if(n = 0, x, (xxhash64({_hash('x')}, n) & ~{_PLACE}L) | (x & {_PLACE}L)))))"
            ),
        )
        .withColumn(
            least,
            F.expr(f"filter({t}, (x, i) -> not ({_bucket('x')} <=> {_bucket(f'get({t}, i - {LEAST_KMERS})')}))"),
        )
        .withColumn(name, F.expr(_TUPLES.replace("LEAST", least)))
        .drop(w, h, k, s, t, least)
    )


def likeness(one: Column, other: Column) -> Column:
    """Share of the buckets filled in either fingerprint that agree in both, from 0 to 1."""
    buckets = F.size(F.array_distinct(F.transform(F.concat(one, other), lambda x: F.shiftright(x, 26))))
    return F.size(F.array_intersect(one, other)) / buckets


def readable(fingerprint: Column) -> Column:
    """The fingerprint as text, eight hexadecimal digits per bucket."""
    return F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.lower(F.hex(x)), 8, "0")), "")


def successors(keys: DataFrame) -> DataFrame:
    """``doc_id, next_id``: the id that follows each in descending order, the last one leading to the first.

    Only ids are laid out and sorted. Each partition knows its own successions, and the
    first id of every partition closes the gap to the one before. A single id follows
    itself, NULL ids have no place, and repeated ids count once.
    """
    laid = cut_lineage(
        keys.where("doc_id is not null")
        .select("doc_id")
        .distinct()
        .repartitionByRange(F.col("doc_id").desc())
        .withColumn("part", F.spark_partition_id())
    )
    parts = Window.orderBy("part")
    heads = (
        laid.groupBy("part")
        .agg(F.max("doc_id").alias("head"))
        .select(
            "part",
            F.coalesce(
                F.lead("head").over(parts),
                F.first("head").over(parts.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)),
            ).alias("after_part"),
        )
    )
    inside = Window.partitionBy("part").orderBy(F.col("doc_id").desc())
    return (
        laid.withColumn("inside", F.lead("doc_id").over(inside))
        .join(F.broadcast(heads), "part")  # one row for each partition
        .select("doc_id", F.coalesce("inside", "after_part").alias("next_id"))
    )


def edit_study(documents: DataFrame) -> DataFrame:
    """Fingerprints of all texts next to those of edited texts, to see how likeness follows edits.

    The last third of every text is replaced by as much of the start of the next document,
    in descending order of ``doc_id``. ``documents`` needs ``doc_id`` and ``text``. Every
    text moves once to its id's task; the piece for the edit, never longer than a third of
    the receiving text, moves once more. Rows that repeat an id share one next document,
    whose smallest text counts if it is repeated itself; rows without an id get no piece.
    """
    third = F.floor(F.length("text") / 3).cast("int")
    whole = documents.select("doc_id", whole_text(F.col("text")).alias("text"))
    # Both joins below read the same rows, so the texts are fingerprinted and moved once.
    texts = fingerprinted(whole.where("doc_id is not null"), "text", "fingerprint").repartition("doc_id")
    alone = fingerprinted(whole.where("doc_id is null"), "text", "fingerprint")
    order = successors(documents)
    asked = (
        documents.groupBy("doc_id")
        .agg(F.max(F.floor(F.length("text") / 3)).cast("int").alias("piece_chars"))
        .join(order, "doc_id")
        .select(F.col("next_id").alias("doc_id"), F.col("doc_id").alias("receiver"), "piece_chars")
    )
    pieces = (
        texts.join(asked, "doc_id")
        .select(
            F.col("receiver").alias("doc_id"),
            F.struct(
                F.substring("text", F.lit(1), F.coalesce("piece_chars", F.lit(0))).alias("text"), "fingerprint"
            ).alias("next"),
        )
        .groupBy("doc_id")
        .agg(F.min("next").alias("next"))
    )
    followed = texts.join(pieces, "doc_id", "left").unionByName(alone, allowMissingColumns=True)
    edited = followed.withColumn(
        "edited",
        F.concat(
            F.substring("text", F.lit(1), F.length("text") - third),
            F.substring(F.coalesce("next.text", F.lit("")), F.lit(1), third),
        ),
    )
    return fingerprinted(edited, "edited", "edited_fingerprint")


def corpus_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint, that of its edited text, and their likeness."""
    return edit_study(read_documents(spark, folder)).select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2(F.encode("edited", "UTF-8"), 256).alias("edited_sha256"),
        readable(F.col("fingerprint")).alias("fingerprint"),
        readable(F.col("edited_fingerprint")).alias("edited_fingerprint"),
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        F.coalesce(likeness(F.col("fingerprint"), F.col("next.fingerprint")), F.lit(0.0)).alias("near_next"),
    )
