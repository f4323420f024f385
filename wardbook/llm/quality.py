"""Quality rules: word repetition, and divergence from what a language looks like.

Two histograms describe a document: its characters by class, and its words by
common function word, all others together. Each is compared with the same histogram of every reference
language by Jensen-Shannon distance, and the nearest language counts. Markup,
tables, symbol noise and shouting differ from all of them. Short texts have
noisy histograms, so their limits are wider.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.llm.text import free_name, once, read_documents, words

#: The most common function words of each reference language.
COMMON_WORDS = {
    "de": "der die und in den von zu das mit sich des auf für ist".split(),
    "en": "the of and to in is it that was for with be are this".split(),
    "es": "de la que el en y los se del las un por con no una para".split(),
    "fr": "de la le et les des en un du une que est dans qui pour".split(),
}
VOCABULARY = sorted({w for listed in COMMON_WORDS.values() for w in listed})
SYMBOLS = "#*$%&|<>"

#: Documents with fewer words are rejected, and so are those that repeat more of their words than this.
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
#: Largest Jensen-Shannon distances (0 to 1) of a long document that is kept.
MOST_CHARACTER_DISTANCE = 0.27
MOST_WORD_DISTANCE = 0.28


def measured(documents: DataFrame, text: str) -> DataFrame:
    """``documents`` with one struct column ``measures`` about each whole text.

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines with a word that
    equal an earlier line), ``n_repeat_words`` (words inside any run of five words that
    occurs more than once), ``characters`` and ``common`` (the two histograms). A NULL
    or blank text has zeros throughout.
    """
    words_, lines, hashes, runs, ordered, starts = (
        free_name(documents, n) for n in ("w_", "l_", "h_", "r_", "o_", "p_")
    )
    body = f"coalesce(`{text}`, '')"
    listed = ", ".join(f"'{w}'" for w in VOCABULARY)
    return (
        documents.withColumn(words_, words(F.col(text)))
        .withColumn(lines, F.expr(rf"filter(split({body}, '\n'), x -> x rlike '[^\\x20\\x09-\\x0D]')"))
        .withColumn(hashes, F.expr(f"transform({words_}, w -> xxhash64(w))"))
        .withColumn(
            runs,
            F.expr(
                f"slice(transform({hashes}, (h, i) -> xxhash64(h, get({hashes}, i + 1), get({hashes}, i + 2), "
                f"get({hashes}, i + 3), get({hashes}, i + 4))), 1, greatest(size({hashes}) - 4, 0))"
            ),
        )
        # only texts that repeat a run sort their runs; equal runs then lie side by side
        .withColumn(
            ordered,
            F.expr(
                f"if(size(array_distinct({runs})) = size({runs}), null, "
                f"sort_array(transform({runs}, (h, i) -> struct(h as h, i as i))))"
            ),
        )
        .withColumn(
            starts,
            F.expr(
                f"sort_array(transform(filter({ordered}, (x, k) -> coalesce(x.h = get({ordered}, k - 1).h, false) "
                f"or coalesce(x.h = get({ordered}, k + 1).h, false)), x -> x.i))"
            ),
        )
        .withColumn(
            "measures",
            once(F.struct(
                F.size(words_).cast("long").alias("n_words"),
                F.length(F.array_join(words_, "")).cast("long").alias("word_chars"),
                F.expr(f"regexp_count({body}, '[{SYMBOLS}]')").cast("long").alias("n_symbols"),
                (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
                F.expr(
                    f"coalesce(aggregate(transform({starts}, (s, k) -> "
                    f"least(5, coalesce(get({starts}, k + 1) - s, 5))), 0L, (a, b) -> a + b), 0L)"
                ).alias("n_repeat_words"),
                _character_classes(body, words_).alias("characters"),
                F.expr(
                    f"transform(array(filter({words_}, x -> x in ({listed}))), c -> "
                    f"concat(transform(array({listed}), w -> size(c) - size(array_remove(c, w))), "
                    f"array(size({words_}) - size(c))))[0]"
                ).alias("common"),
            )),
        )
        .drop(words_, lines, hashes, runs, ordered, starts)
    )


def _character_classes(body: str, words_: str) -> Column:
    """Capitals, digits, marks, symbols, white space and all other characters, as an array of counts."""
    classes = ("[A-Z]", "[0-9]", "[.,;:!?()-]", f"[{SYMBOLS}]")
    counts = ", ".join(f"regexp_count({body}, '{c}')" for c in classes)
    return F.expr(
        f"transform(array(array({counts}, length({body}) - length(array_join({words_}, '')))), "
        f"c -> concat(c, array(length({body}) - aggregate(c, 0, (a, b) -> a + b))))[0]"
    )


def language_references(documents: DataFrame, text: str = "text", lang: str = "lang") -> list[dict]:
    """The two histograms of every reference language, summed over all its documents.

    At most one row per language of ``COMMON_WORDS`` comes back. Without any document
    in these languages the list is empty, and distances are then not judged.
    """
    known = documents.where(F.col(lang).isin(*COMMON_WORDS)).select(F.col(lang).alias("lang"), F.col(text).alias("text"))
    counts = measured(known, "text").select("lang", "measures.characters", "measures.common")
    sums = [F.sum(F.get("characters", F.lit(i))).alias(f"a{i}") for i in range(6)]
    sums += [F.sum(F.get("common", F.lit(i))).alias(f"b{i}") for i in range(len(VOCABULARY) + 1)]
    found = []
    for row in counts.groupBy("lang").agg(*sums).collect():
        characters = [row[f"a{i}"] or 0 for i in range(6)]
        common = [row[f"b{i}"] or 0 for i in range(len(VOCABULARY) + 1)]
        if sum(characters) and sum(common):
            found.append(
                {
                    "lang": row["lang"],
                    "characters": [x / sum(characters) for x in characters],
                    "common": [x / sum(common) for x in common],
                }
            )
    return sorted(found, key=lambda r: r["lang"])


def _distance(counts: str, reference: list[float]) -> Column:
    """Jensen-Shannon distance of an array of counts from a reference distribution; NULL without counts."""
    total = f"aggregate({counts}, 0L, (a, b) -> a + b)"
    shares = ", ".join(f"{x!r}D" for x in reference)
    # both halves of the divergence, term by term, with m the mean of the two distributions
    terms = (
        f"zip_with(transform(array({total}), t -> transform({counts}, x -> x / t))[0], array({shares}), (p, q) -> "
        "if(p > 0, p * log2(2 * p / (p + q)), 0D) + if(q > 0, q * log2(2 * q / (p + q)), 0D))"
    )
    return F.expr(f"if({total} > 0, sqrt(greatest(aggregate({terms}, 0D, (a, b) -> a + b) / 2, 0D)), null)")


def nearest(measures: str, histogram: str, references: list[dict]) -> Column:
    """Distance to the nearest reference language; NULL without references or counts."""
    distances = [_distance(f"{measures}.{histogram}", r[histogram]) for r in references]
    return F.array_min(F.array(*distances)) if distances else F.lit(None).cast("double")


def _limit(most: float, least: float, spread: float, n: Column) -> Column:
    """``most``, or more for histograms of few counts: chance moves their distance by the root of the number."""
    return F.greatest(F.lit(most), least + spread / F.sqrt(F.greatest(n, F.lit(1))))


def judged(documents: DataFrame, text: str = "text", lang: str = "lang", references: list[dict] | None = None) -> DataFrame:
    """``documents`` with one struct column ``quality``: the measures, both distances and the verdict.

    ``base_failed``: fewer than ten words, or over a fifth of the words in repeated runs.
    ``kept``: not failed, and near enough to some reference language by both
    histograms, for the length of the text. NULL and blank texts fail. The language
    column only says which documents a reference is learnt from. Columns named
    ``measures`` or ``quality`` are replaced.
    """
    references = language_references(documents, text, lang) if references is None else references
    rated = measured(documents.drop("measures", "quality"), text).withColumns(
        {
            "quality": F.struct(
                "measures.*",
                (
                    (F.col("measures.n_words") < LEAST_WORDS)
                    | (F.col("measures.n_repeat_words") * 100 > F.col("measures.n_words") * MOST_REPEATED_PERCENT)
                ).alias("base_failed"),
                *[
                    F.when(F.col("measures.n_words") >= LEAST_WORDS, nearest("measures", histogram, references)).alias(name)
                    for histogram, name in (("characters", "character_distance"), ("common", "word_distance"))
                ],
            )
        }
    )
    n_characters = F.aggregate("quality.characters", F.lit(0).cast("long"), lambda a, b: a + b)
    near = (
        F.coalesce("quality.character_distance", F.lit(0.0)) <= _limit(MOST_CHARACTER_DISTANCE, 0.1, 4, n_characters)
    ) & (F.coalesce("quality.word_distance", F.lit(0.0)) <= _limit(MOST_WORD_DISTANCE, 0.03, 2.5, F.col("quality.n_words")))
    return rated.withColumn("quality", F.col("quality").withField("kept", ~F.col("quality.base_failed") & near)).drop(
        "measures"
    )


def keep_good(documents: DataFrame) -> DataFrame:
    """The rows of ``documents`` that pass the quality rules, columns unchanged."""
    names = {c: f"c{i}" for i, c in enumerate(documents.columns)}  # input columns may be called like the measures
    plain = documents.select(*[F.col(f"`{c}`").alias(n) for c, n in names.items()])
    # a filter on the verdict alone would be pushed down, and the measures computed once for each use in it
    rated = judged(plain, names["text"], names["lang"]).withColumn("row", F.monotonically_increasing_id())
    kept = rated.where("quality.kept and row >= 0")
    return kept.select(*[F.col(n).alias(c) for c, n in names.items()])


def corpus_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures, distances and verdict for every document."""
    documents = read_documents(spark, folder).select("doc_id", "text", "lang")
    return judged(documents).select(
        "doc_id",
        *[f"quality.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        "quality.base_failed",
        "quality.kept",
        "quality.character_distance",
        "quality.word_distance",
    )
