"""Corpus operators against plain versions, on small made-up texts with odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import textwrap
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wardbook.llm import bpe, fingerprints, licences, mixture, ngram_join, pages, quality, shards, token_counts, toxicity

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed: int, n: int) -> str:
    # made up for the tests: words dealt by a seeded generator
    deal = random.Random(seed)
    common = "the of and to in is it that was for with".split()
    return " ".join(deal.choice(common) if deal.random() < 0.4 else f"w{deal.randrange(4000)}" for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    long = prose(1, 30_000)
    found = [None, "", " \t\n", "one two", "One TWO", "a b c d e", "a b c d f", long, prose(2, 300), prose(2, 300)]
    edited = prose(2, 300).split()
    edited[150] = "changed"
    found += [" ".join(edited), prose(3, 40), "x | y # z\n" * 30, "Ünïcode 数字 ½ \U0001f600 naïve space", prose(4, 200)]
    return [(i, t, "en", f"s{i % 3}" if i % 5 else None, len(t or "")) for i, t in enumerate(found)] + [(None, None, None, None, None)]


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame(texts, DOCUMENT)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCUMENT)


def test_near_duplicates_equal_brute_force(documents, texts, empty):
    sets = {}
    for doc_id, text, *_ in texts[:-1]:
        w = WORD.findall((text or "").encode().lower().decode())
        sets[doc_id] = {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if x & y and 100 * len(x & y) >= 75 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    rows = {r["doc_id"]: r for r in ngram_join.near_duplicates(documents).collect()}
    assert {i: rows[i]["component_id"] for i in sets} == group
    assert {i: rows[i]["n_shingles"] for i in sets} == {i: len(s) for i, s in sets.items()}
    assert ngram_join.near_duplicates(empty).count() == 0
    kept = {r["doc_id"] for r in ngram_join.keep_one_of_each(documents).collect()}
    assert kept == {i for i, g in group.items() if i == g} | {None}


def test_one_row_stays_of_each_group_whatever_the_ids(spark):
    # made up for the test: ids that are repeated or missing
    base = prose(11, 200)
    rows = [(1, base), (2, base + " end"), (2, prose(12, 200)), (None, base + " fin"), (None, prose(13, 200)), (3, prose(14, 200)), (3, prose(14, 200) + " end")]
    found = ngram_join.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["text"] for r in found} - {rows[5][1], rows[6][1]} == {rows[i][1] for i in (0, 2, 4)}
    assert len(found) == 4


def test_sketches_never_rule_out_a_link():
    words = prose(8, 600).split()
    for changed in range(0, 600, 40):
        one, other = (ngram_join.shingles(" ".join(w)) for w in (words, [f"x{i}" for i in range(changed)] + words[changed:]))
        bits = sum(int(a ^ b).bit_count() for a, b in zip(ngram_join._sketch(one).view("u8"), ngram_join._sketch(other).view("u8")))
        assert bits <= len(set(one) ^ set(other))


def test_groups_whose_members_are_mostly_apart(spark):
    # made up for the tests: versions of one text, each with its own words changed
    base, deal = prose(9, 120).split(), random.Random(9)
    rows = [(i, " ".join(f"v{i}" if deal.random() < 0.03 else w for w in base)) for i in range(60)]
    sets = {i: {tuple(t.split()[k : k + 5]) for k in range(116)} for i, t in rows}
    group = {i: i for i in sets}
    for _ in range(10):
        for a, x in sets.items():
            for b, y in sets.items():
                if 100 * len(x & y) >= 75 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    found = ngram_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == group
    assert 1 < len(set(group.values())) < 60


def test_packed_sets_keep_their_overlap():
    words = prose(15, 900).split()
    one, other = (ngram_join.shingles(" ".join(w)) for w in (words, words[300:]))
    a, b = (ngram_join._unpack(ngram_join._pack(s)) for s in (one, other))
    assert (len(a), len(b)) == (len(one), len(other))
    assert len(np.intersect1d(a, b)) == len(np.intersect1d(one, other)) > 0


def test_near_duplicates_store_less_than_half_the_texts(spark):
    # made up for the test: texts in pairs that differ in their last word
    rows = [(2 * i + k, f"{prose(100 + i, 1500)} end{k}") for i in range(60) for k in range(2)]
    folder = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))

    def stored() -> int:
        return sum(f.stat().st_size for f in folder.rglob("part-*") if f.is_file())

    before = stored()
    found = ngram_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert all(r["component_id"] == r["doc_id"] // 2 * 2 for r in found)
    assert 2 * (stored() - before) < sum(len(text) for _, text in rows)


def test_chains_end_at_their_smallest_node(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    roots = {r["node"]: r["root"] for r in ngram_join.components(chain).collect()}
    assert roots == {**{i: 0 for i in range(1, 41)}, 101: 100}


def test_quality_measures(documents, texts, empty):
    rows = {r["doc_id"]: r["quality"] for r in quality.judged(documents).collect()}
    for doc_id, text, *_ in texts:
        w = WORD.findall(text or "")
        runs = [tuple(w[i : i + 5]) for i in range(len(w) - 4)]
        repeated = {p for i, r in enumerate(runs) if runs.count(r) > 1 for p in range(i, i + 5)} if len(w) < 1000 else None
        got = rows[doc_id]
        assert (got["n_words"], got["word_chars"]) == (len(w), sum(map(len, w)))
        if repeated is not None:
            assert got["n_repeat_words"] == len(repeated)
            assert got["base_failed"] == (len(w) < 10 or 100 * len(repeated) > 20 * len(w))
    assert quality.keep_good(documents).columns == documents.columns
    assert quality.keep_good(empty).count() == 0


def test_symbol_noise_is_rejected_and_prose_kept(spark):
    good = [(i, prose(i, 200), "en", "s", 0) for i in range(30)]
    noise = [(99, " ".join(w + "***" for w in prose(99, 200).split()), "en", "s", 0)]
    kept = {r["doc_id"] for r in quality.keep_good(spark.createDataFrame(good + noise, DOCUMENT)).collect()}
    assert kept == set(range(30))


def test_short_noise_is_rejected_and_short_prose_kept(spark):
    good = [(i, prose(i, 200 if i < 30 else 50), "en", "s", 0) for i in range(60)]
    noise = [(99, " ".join(w + "***" for w in prose(99, 50).split()), "en", "s", 0)]
    kept = {r["doc_id"] for r in quality.keep_good(spark.createDataFrame(good + noise, DOCUMENT)).collect()}
    assert kept == set(range(60))


def test_fingerprints_follow_edits_and_order(spark, documents, empty):
    base = prose(5, 400).split()
    swapped = " ".join(base[200:] + base[:200])
    rows = [(0, " ".join(base)), (1, " ".join(base)), (2, " ".join(base[:390] + ["x"] * 10)), (3, swapped), (4, prose(6, 400))]
    found = fingerprints.fingerprinted(spark.createDataFrame(rows, "id long, text string"), "text", "f")
    first = found.where("id = 0").select(F.col("f").alias("g"))
    like = {r["id"]: r["l"] for r in found.join(first, F.lit(True)).select("id", fingerprints.likeness(F.col("f"), F.col("g")).alias("l")).collect()}
    assert like[0] == like[1] == 1 > like[2] > like[3] > like[4]
    study = {r["doc_id"]: r for r in fingerprints.edit_study(documents).collect()}
    assert len(study) == documents.count()
    assert study[14]["edited"] == study[14]["text"][: -(len(study[14]["text"]) // 3)] + "Ünïcode 数字 ½ \U0001f600 naïve space"
    assert fingerprints.edit_study(empty).count() == 0


def test_shards_are_contiguous_and_balanced(documents, empty):
    sized = documents.select("doc_id", shards.stored_size(F.col("text")).alias("size"), F.lit("x").alias("shard"))
    rows = sorted(shards.balanced_shards(sized, "size", ["doc_id"], 4).collect(), key=lambda r: (r["shard"], r["slot"]))
    assert len(rows) == documents.count()
    for shard in {r["shard"] for r in rows}:
        assert [r["slot"] for r in rows if r["shard"] == shard] == list(range(sum(r["shard"] == shard for r in rows)))
    ids = [-1 if r["doc_id"] is None else r["doc_id"] for r in rows]
    assert ids == sorted(ids)
    assert shards.balanced_shards(empty.select("doc_id", F.lit(1).alias("size")), "size", ["doc_id"], 4).count() == 0


def test_mixture_meets_its_targets(spark, documents, empty):
    sizes = spark.createDataFrame([("a", 100), ("b", 1000), ("c", 1000), (None, 400)], "source string, size long")
    targets = {r["source"]: r["target"] for r in mixture.source_targets(sizes).collect()}
    # 3750 words; a and the NULL source stop at twice their size, b and c share the rest 2 to 1 up to 2000
    assert targets == pytest.approx({"a": 200, None: 800, "b": 1833.33, "c": 916.67}, abs=0.01)
    many = spark.range(20_000).select(F.col("id").alias("doc_id"), (F.col("id") % 3).cast("string").alias("source"), F.lit(10).alias("size"))
    mixed = mixture.with_copies(many, F.col("size"))
    for row in mixed.groupBy("source").agg(F.sum(F.col("copies") * 10).alias("taken"), F.first("target").alias("target")).collect():
        assert row["taken"] == pytest.approx(row["target"], rel=0.03)
    assert mixture.mix(documents).columns == documents.columns
    assert mixture.mix(empty).count() == 0


def test_tokens_equal_the_libraries(documents, texts, empty):
    folder = os.environ["TOKENIZER_DIR"]
    ranks = f"{folder}/byte_bpe_50k.tiktoken"
    whole = bpe.encoding(bpe.read_ranks(ranks))
    library = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    digests = {r["doc_id"]: r for r in bpe.round_trip(documents, "text", ranks).collect()}
    counts = {r["doc_id"]: r["n_tokens"] for r in token_counts.with_token_counts(documents, "text", f"{folder}/byte_bpe_50k.json").collect()}
    for doc_id, text, *_ in texts:
        ids = whole.encode_ordinary(text or "")
        assert digests[doc_id]["ids_sha256"] == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert digests[doc_id]["decoded_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()
        assert counts[doc_id] == len(library.encode(text or "", add_special_tokens=False).ids)
    assert bpe.encoded(empty, "text", ranks).count() == token_counts.with_token_counts(empty, "text", f"{folder}/byte_bpe_50k.json").count() == 0


def test_cut_texts_encode_like_whole_ones():
    ranks = bpe.read_ranks(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken")
    text = "It's  a\n\n test 42,  of   white \t space 's " * 50
    for size in (1, 7, 50):
        assert "".join(bpe.pieces(text, size)) == text
        ids = [i for piece in bpe.pieces(text, size) for i in bpe.encoding(ranks).encode_ordinary(piece)]
        assert ids == bpe.encoding(ranks).encode_ordinary(text)


def test_licences(spark, documents):
    rows = [(1, "Text.\nLICENSED under the Apache Licence,  version 2.0"), (2, "Copyright 2020 A\nLicensed under the MIT License."), (3, "no licence"), (4, None)]
    found = licences.scanned(spark.createDataFrame(rows, "doc_id long, text string"), licences.known_licences(spark)).collect()
    assert sorted(map(tuple, found)) == [(1, "Apache-2.0", False), (2, "MIT", True)]


def test_full_licence_texts(spark):
    # made-up owners; the texts are wrapped anew, so that other words open their lines
    texts = {}
    for licence, text in licences.full_texts():
        texts.setdefault(licence, text)
    rows, expected = [], {}
    for licence, text in texts.items():
        for width in (50, 72, 100):
            # copyright statements keep their own lines
            paragraphs = (p if re.search(r"Copyright [(\[]", p) else textwrap.fill(" ".join(p.split()), width) for p in re.split(r"\n\s*\n", text))
            owner = "Copyright (c) 2020 Example Ltd. All rights reserved.\n\n" if licence in licences.HEADINGS else ""
            expected[len(rows)] = (licence, True)
            rows.append((len(rows), owner + "\n\n".join(paragraphs)))
    rows += [(1000, "Copyright 2020 X. All rights reserved."), (1001, texts["MIT"].replace("free of charge", "for a fee"))]
    expected[1000] = ("All-Rights-Reserved", True)
    found = licences.scanned(spark.createDataFrame(rows, "doc_id long, text string"), licences.known_licences(spark)).collect()
    assert {r["doc_id"]: (r["licence"], r["whole_text"]) for r in found if r["whole_text"]} == expected


def test_pages_lose_template_and_furniture(spark, empty):
    # made-up pages of one site
    page = "<html><title>t</title><body><div><b>Our</b> site</div>{}<script>var t='</p>'</script><div class='ad'>Buy</div><p>{} &amp;\n more<br>x<p>Last {}</body>"
    rows = [(i, f"http://a.example/{i}", page.format("<nav>Menu</nav>", f"Story {i}", i)) for i in range(12)]
    rows += [(20, None, None), (21, "::bad", "<article><h1>T</h1><p>One<aside>no</aside></article><div>out</div>")]
    found = {r["page_id"]: r["text"] for r in pages.extracted(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {**{i: f"Story {i} & more x\nLast {i}" for i in range(12)}, 20: "", 21: "T\nOne\nout"}


def test_repeated_pages_keep_their_text(spark):
    # made-up pages: one with an article and one without, each under twelve addresses of its host
    article = "<html><body><div><article><p>Story</p></article></div><p>Printed {}</p></body></html>"
    rows = [(i, f"http://a.example/?q={i}", article.format(i)) for i in range(12)]
    rows += [(i, f"http://b.example/?q={i}", "<html><body><div><p>Plain story</p></div></body></html>") for i in range(12, 24)]
    found = {r["page_id"]: r["text"] for r in pages.extracted(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all("Story" in found[i].split("\n") for i in range(12))
    assert all(found[i] == "Plain story" for i in range(12, 24))


def test_text_outside_articles_stays(spark):
    # made-up blog pages: the story in a div, comments and a box of the site in article elements
    page = (
        "<body><div>Site</div><div><p>Story {0}</p></div><article class='comment'>Nice {0}</article>"
        "<article class='post category-social'><p>More of {0}</p><p>Quoted</p><div>Share</div></article></body>"
    )
    rows = [(i, f"http://a.example/{i}", page.format(i)) for i in range(12)]
    found = {r["page_id"]: r["text"] for r in pages.extracted(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: f"Story {i}\nMore of {i}\nQuoted" for i in range(12)}


def test_toxicity_on_unseen_texts(spark, empty):
    # made up for the test: one harmless word stands for insults
    rows = [(i, prose(i, 80) + (" zorkish" + "abc"[i % 3]) * (2 if i % 4 == 0 else 0)) for i in range(400)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id long, toxic int")
    model = toxicity.learn(documents, labels)
    scores = {r["doc_id"]: r["score"] for r in toxicity.scored(documents, "text", model).collect()}
    assert all((scores[i] >= 0.5) == (i % 4 == 0) for i in range(300, 400))
    assert toxicity.drop_toxic(documents, labels).columns == ["doc_id", "text"]
    nothing = toxicity.learn(empty, labels)
    assert 0.49 < toxicity.scored(documents.limit(1), "text", nothing).first()["score"] < 0.5


def test_clean_texts_stay_with_few_or_no_toxic_labels(spark):
    # made up for the test: one harmless word stands for insults
    rows = [(i, prose(i, 80) + " zorkish" * (3 if i < 2 else 0)) for i in range(60)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    for toxic in (set(), {0}, {1}, {0, 1}):
        labels = spark.createDataFrame([(i, int(i in toxic)) for i in range(60)], "doc_id long, toxic int")
        kept = {r["doc_id"] for r in toxicity.drop_toxic(documents, labels).collect()}
        assert kept >= set(range(2, 60))
    assert toxicity.drop_toxic(documents, labels.limit(0)).count() == 60


@pytest.mark.parametrize("blank", [" ", "\n", " \n\t"])
def test_long_white_space_is_encoded_like_short(blank, monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    ranks = bpe.read_ranks(path)
    texts = [blank * 300, f"one{blank * 300}two", f"{blank * 300}3 x{blank * 100} y\x1c{blank * 200}"]
    want = [bpe.encoding(ranks).encode_ordinary(text) for text in texts]
    with monkeypatch.context() as patched:
        patched.setattr(bpe, "_LONG_BLANK", re.compile(r"[^\S\x1c-\x1f]{50,}"))
        assert [bpe.encode(text, ranks) for text in texts] == want
    long = f"a{blank * 2_000_000}b"
    assert bpe.decode(bpe.encode(long, ranks), ranks) == long.encode()


def test_the_mix_and_the_shards_keep_columns_named_like_their_own(spark, documents):
    names = ["rate", "target", "source_size", "copies", "mixed_source", "part", "part_start", "part_first", "bytes_before", "rows_before"]
    names += ["shard_first", "whole_group", "row_key", "mean_ratio"]
    named = documents.select("*", *[F.lit(name).alias(name) for name in names])
    mixed = mixture.mix(named)
    assert mixed.columns == named.columns
    assert all(r[name] == name for r in mixed.collect() for name in names)
    sized = named.withColumn("size", shards.stored_size(F.col("text")))
    placed = shards.balanced_shards(sized, "size", ["text", "doc_id"], 3)
    rows = placed.collect()
    assert len(rows) == documents.count() and all(r[name] == name for r in rows for name in names)


def test_equal_texts_share_a_shard_and_shards_are_balanced(spark):
    deal = random.Random(12)
    rows = [(i, f"t{deal.randrange(120)}", deal.randrange(20, 60)) for i in range(600)] + [(1000 + i, None, 50) for i in range(6)]
    placed = shards.balanced_shards(spark.createDataFrame(rows, "doc_id long, text string, size long"), "size", ["text", "doc_id"], 10).collect()
    groups, sizes, slots = {}, {}, {}
    for r in placed:
        groups.setdefault(r["text"], set()).add(r["shard"])
        sizes[r["shard"]] = sizes.get(r["shard"], 0) + r["size"]
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert all(len(found) == 1 for found in groups.values())
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())
    share = sum(sizes.values()) / 10
    assert all(abs(size - share) <= 600 for size in sizes.values())


def test_a_score_of_a_half_counts_as_toxic_and_no_evidence_scores_below(spark):
    # made up for the test: labels of one kind only
    rows = [(i, prose(i, 20)) for i in range(8)]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1) for i in range(8)], "doc_id long, toxic int")
    assert all(r["score"] < 0.5 for r in toxicity.scored(texts, "text", toxicity.learn(texts, labels)).collect())
    assert toxicity.drop_toxic(texts, labels).count() == 8
