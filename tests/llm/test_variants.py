"""SimHash groups, periodic runs and spelling variants against plain versions, on small made-up texts."""

from __future__ import annotations

import hashlib
import random
import re

import pyarrow as pa
import pytest
import xxhash

from wardbook.llm import bpe, periods, simhash, spellings

DOCUMENT = "doc_id long, text string, simhash string, word string, n string, runs string"


def table(spark, texts: list) -> object:
    """Documents with further columns that are named like the operators' own."""
    return spark.createDataFrame([(i, t, "x", "x", "x", "x") for i, t in enumerate(texts)], DOCUMENT)


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(values: list[int]) -> list[int]:
    found = list(range(len(values)))
    for _ in values:
        for i, a in enumerate(values):
            for j, b in enumerate(values):
                if (a ^ b).bit_count() <= 3:
                    found[i] = found[j] = min(found[i], found[j])
    return found


def test_simhash_groups_equal_brute_force(spark):
    deal = random.Random(2)
    base = [f"w{deal.randrange(500)}" for _ in range(400)]
    texts = [None, "", " \t\n", "one two", "One TWO", "one two three", "Ünïcode 数字 É é", " ".join(base), " ".join(base)]
    for changed in range(1, 30):
        words = list(base)
        words[deal.randrange(400)] = "changed"
        texts.append(" ".join(words[: 400 - changed % 5]))
    rows = sorted(simhash.near_duplicates(table(spark, texts)).collect())
    prints = [plain_fingerprint(t) for t in texts]
    assert [r["simhash"] % (1 << 64) for r in rows] == prints
    assert [r["component_id"] for r in rows] == groups(prints)
    assert simhash.near_duplicates(table(spark, [None]).limit(0)).count() == 0


def test_links_join_all_fingerprints_up_to_three_bits_apart(spark):
    deal = random.Random(3)
    values = [0, (1 << 64) - 1]
    for _ in range(40):
        start = deal.getrandbits(64)
        values.append(start)
        for _ in range(deal.randrange(4)):
            for bit in deal.sample(range(64), deal.randrange(1, 6)):
                start ^= 1 << bit
            values.append(start)
    values = sorted(set(values))
    signed = {v - (1 << 64) if v >> 63 else v: i for i, v in enumerate(values)}
    near = simhash.links(spark.createDataFrame([(v,) for v in signed], "simhash long")).collect()
    found = list(range(len(values)))
    for _ in near:
        for a, b in near:
            i, j = signed[a], signed[b]
            found[i] = found[j] = min(found[i], found[j])
    assert found == groups(values)


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    found = []
    for q in range(1, len(words) // 4 + 1):
        for start in range(len(words) - q):
            end = start
            while end < len(words) - q and words[end] == words[end + q]:
                end += 1
            length = end + q - start
            opens = start == 0 or words[start - 1] != words[start + q - 1]
            smaller = any(all(words[k] == words[k + p] for k in range(start, start + length - p)) for p in range(1, q))
            if opens and length >= max(6, 4 * q) and not smaller:
                found.append((start, length, q))
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_runs_equal_brute_force(spark):
    deal = random.Random(5)
    texts = [None, "", " \n", "a", "a " * 5, "a " * 6, "a b " * 4, "a b a b a b a", "x " + "p q r s t " * 5 + "p"]
    for _ in range(150):
        words = [str(deal.randrange(deal.choice([1, 2, 3, 40]))) for _ in range(deal.randrange(8, 120))]
        for _ in range(2):
            start = deal.randrange(len(words))
            period = deal.randrange(1, len(words) // 3 + 1)
            for i in range(start + period, deal.randrange(start, len(words)) + 1):
                words[i] = words[i - period]
        texts.append("\n ".join(words))
    rows = {r["doc_id"]: r for r in periods.without_repeats(table(spark, texts)).collect()}
    digests = {r["doc_id"]: r for r in periods.run_digests(table(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words = (text or "").split()
        want = plain_runs(words)
        repeats = {k for start, length, q in want for k in range(start + q, start + length)}
        assert [tuple(run) for run in rows[i]["runs"]] == want
        assert rows[i]["text"] == " ".join(w for k, w in enumerate(words) if k not in repeats)
        best = min(want, key=lambda run: (-run[1], run[0], run[2]), default=(None,) * 3)
        lines = "".join(f"{s},{length},{q}\n" for s, length, q in want)
        assert tuple(digests[i])[1:5] == (len(want), *best)
        assert digests[i]["runs_sha256"] == hashlib.sha256(lines.encode()).hexdigest()
    assert periods.run_digests(table(spark, [None]).limit(0)).count() == 0


def test_runs_in_a_very_long_text(spark):
    long = "a b c d e f g h i " * 60_000 + "end"
    found = periods.without_repeats(table(spark, [long, "q " * 500_000])).orderBy("doc_id").collect()
    assert [[tuple(run) for run in r["runs"]] for r in found] == [[(0, 540_000, 9)], [(0, 500_000, 1)]]
    assert [r["text"] for r in found] == ["a b c d e f g h i end", "q"]


def near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


@pytest.mark.parametrize("letters", ["a", "ab", "abcdé"])
def test_composition_accepts_exactly_the_words_one_edit_apart(letters):
    deal = random.Random(7)
    for _ in range(300):
        words = sorted({"".join(deal.choices(letters, k=deal.randrange(7))) for _ in range(20)})
        found = [tuple(sorted(pair)) for pair in spellings.one_edit_apart(words)]
        assert sorted(found) == [(i, j) for i, a in enumerate(words) for j in range(i + 1, len(words)) if near(a, words[j])]


def test_spelling_groups_equal_brute_force(spark):
    deal = random.Random(8)
    counts = {}
    for _ in range(30):
        word = "".join(deal.choices("abcdeé", k=deal.randrange(1, 12)))
        counts[word] = 10 ** deal.randrange(4)
        for _ in range(8):
            at = deal.randrange(len(word) + 1)
            word = word[:at] + deal.choice(["", "a", "é"]) + word[at + deal.randrange(2) :] or "a"
            counts.setdefault(word, 10 ** deal.randrange(4))
    form = {}
    for word, n in counts.items():
        best = min((w for w in counts if near(w, word)), key=lambda w: (-counts[w], w), default=None)
        if best and counts[best] >= 10 * n:
            form[word] = best

    def root(word: str) -> str:
        return root(form[word]) if word in form else word

    found = {tuple(r) for r in spellings.spelling_groups(spark.createDataFrame([*counts.items()], "word string, n long")).collect()}
    assert found == {
        (w, form.get(w), root(w), n, sum(near(w, other) for other in counts), counts.get(form.get(w))) for w, n in counts.items()
    }
    assert any(root(w) != form[w] for w in form)


def test_vocabulary_counts_whole_runs_of_letters(spark):
    texts = [None, "", "Letters, letters LETTERS! short", "Élégant élégant Élégants_élégant7letters", "数字letters数字"]
    found = dict(map(tuple, spellings.vocabulary(table(spark, texts)).collect()))
    assert found == {"letters": 5, "élégant": 2}
    empty = spellings.vocabulary(table(spark, texts).limit(0))
    assert spellings.spelling_groups(empty).count() == 0


def test_encoder_keeps_the_ids_of_one_text_at_a_time(monkeypatch):
    alive, most = set(), []

    class Ids(list):
        def __init__(self, values):
            super().__init__(values)
            alive.add(id(self))
            most.append(len(alive))

        def __del__(self):
            alive.discard(id(self))

    monkeypatch.setattr(bpe, "encode", lambda text, ranks: Ids(range(len(text))))
    monkeypatch.setattr(bpe, "decode", lambda ids, ranks: bytes(ids))
    counts, joined, decoded = bpe.encoded_columns(pa.array(["ab", None, "abc"] * 20), b"", digests=True)
    assert counts.to_pylist() == [2, 0, 3] * 20 and len(set(joined.to_pylist())) == len(set(decoded.to_pylist())) == 3
    assert max(most) <= 2
