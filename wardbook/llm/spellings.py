"""Groups of spelling variants in a corpus: words one edit apart, and the common form of each.

Near words are found by finite-state composition. A minimised acceptor of the vocabulary
is composed with a transducer that makes exactly one edit and with the acceptor again, and
the pairs that the composition accepts are the near words. The work is dealt by initial
states: words that share their first half reach the same state, so their pairs with an edit
after it are found there. Pairs with an edit in the first half share the other half and are
found from the end of the words. One task holds the acceptor of one such group at a time.
"""

from __future__ import annotations

import itertools
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.llm.text import whole_text
from wardbook.session import cut_lineage

#: Letters are A to Z, a to z and U+00C0 to U+00FF.
LETTERS = "A-Za-zÀ-ÿ"
LEAST_LETTERS = 7
LEAST_COUNT = 2
#: A form is at least so many times as frequent as its variant.
TIMES_AS_FREQUENT = 10
#: A task hands on its counts once it holds more than so many words.
WORDS_AT_ONCE = 500_000
PAIRS_AT_ONCE = 20_000

_PAIRS = "word string, near string, near_n long"


def vocabulary(documents: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """``word, n``: the corpus' words and how often each occurs in ``documents`` (text).

    Words are the longest runs of letters, with A-Z lower-cased. Shorter and rarer words
    than given are left out. A NULL text has none. Each task counts its own words first.
    """
    pattern = f"[{LETTERS}]{{{least_letters},}}"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs, counts = re.compile(pattern), Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(runs.findall(text.as_py().lower().decode("utf-8", "replace")))
                if len(counts) > WORDS_AT_ONCE:
                    yield counted(counts)
                    counts.clear()
        yield counted(counts)

    def counted(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts, pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    texts = documents.select(whole_text(F.col("text")).cast("binary").alias("text"))
    found = texts.mapInArrow(count, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


class Acceptor:
    """The smallest automaton that accepts some words; each state knows how many endings it accepts.

    ``arcs`` maps a letter to the next state and to the number of words that come before
    those behind it, so a path adds up to its word's place in order. ``signs`` has a bit for
    each letter that leads on, and the lowest one for the end of a word: states without a
    common bit accept no common ending.
    """

    def __init__(self, words: list[str]):
        """``words`` are distinct and sorted."""
        self.arcs: list[dict[str, tuple[int, int]]] = []
        self.final: list[bool] = []
        self.endings: list[int] = []
        self.signs: list[int] = []
        self._known: dict[tuple, int] = {}
        open_states: list[tuple[bool, dict[str, int]]] = [(False, {})]
        before = ""
        for word in words:
            shared = next((i for i, (a, b) in enumerate(zip(before, word)) if a != b), min(len(before), len(word)))
            self._close(open_states, before, shared)
            open_states += [(False, {}) for _ in word[shared:]]
            open_states[-1] = (True, open_states[-1][1])
            before = word
        self._close(open_states, before, 0)
        self.start = self._state(*open_states[0])

    def _close(self, open_states: list, word: str, depth: int) -> None:
        """End the states of ``word`` below ``depth``, for no later word passes them."""
        while len(open_states) > depth + 1:
            state = self._state(*open_states.pop())
            open_states[-1][1][word[len(open_states) - 1]] = state

    def _state(self, final: bool, arcs: dict[str, int]) -> int:
        key = (final, *arcs.items())
        if key not in self._known:
            self._known[key] = len(self.arcs)
            total, numbered, signs = int(final), {}, int(final)
            for letter, state in arcs.items():
                numbered[letter] = (state, total)
                total += self.endings[state]
                signs |= 2 << ord(letter) % 61
            self.arcs.append(numbered)
            self.final.append(final)
            self.endings.append(total)
            self.signs.append(signs)
        return self._known[key]


def one_edit_apart(words: list[str]) -> Iterator[tuple[int, int]]:
    """Places of all pairs of words with exactly one letter replaced, or left out of the first.

    ``words`` are distinct and sorted. Both sides walk the acceptor, in step until the edit
    and after it. Of equal letters in a row the last one counts as left out, so each pair
    comes once.
    """
    acceptor = Acceptor(words)
    arcs, final, signs = acceptor.arcs, acceptor.final, acceptor.signs
    # state and place of either side, and the letter that must not follow on the second one
    edited: list[tuple[int, int, int, int, str]] = []
    same = [(acceptor.start, 0)]
    while same:
        state, place = same.pop()
        out = list(arcs[state].items())
        for k, (letter, (after, skipped)) in enumerate(out):
            same.append((after, place + skipped))
            ahead = signs[after]
            if ahead & signs[state]:
                edited.append((after, place + skipped, state, place, letter))
            for _, (other, more) in out[k + 1 :]:
                if ahead & signs[other]:
                    edited.append((after, place + skipped, other, place + more, ""))
        while edited:
            a, i, b, j, barred = edited.pop()
            if final[a] and final[b]:
                yield i, j
            onward = arcs[b]
            for letter, (after, skipped) in arcs[a].items():
                if letter in onward and letter != barred:
                    other, more = onward[letter]
                    if signs[after] & signs[other]:
                        edited.append((after, i + skipped, other, j + more, ""))


def _initial_states(word: Column) -> Column:
    """The groups in which a word can meet near words: by the shorter length of a pair, and by the half that it shares."""
    length = F.length(word)
    groups = []
    for shorter in (length, length - 1):
        half = F.floor(shorter / 2).cast("int")
        groups += [
            F.struct(F.lit(False).alias("mirrored"), shorter.alias("shorter"), F.left(word, half).alias("half")),
            F.struct(F.lit(True).alias("mirrored"), shorter.alias("shorter"), F.right(word, shorter - half).alias("half")),
        ]
    return F.array(*groups)


def near_words(words: DataFrame) -> DataFrame:
    """``word, near, near_n``: every pair of words one inserted, left out or replaced letter apart, both ways round.

    ``words`` (word, n) holds each word once.
    """

    def compose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        pairs = (pair for state, group in itertools.groupby(rows, lambda row: row[:3]) for pair in met(*state, group))
        while some := list(itertools.islice(pairs, PAIRS_AT_ONCE)):
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*some)], ["word", "near", "near_n"])

    def met(mirrored: bool, shorter: int, half: str, group: Iterator[tuple]) -> Iterator[tuple[str, str, int]]:
        members = [(word[: len(word) - len(half)][::-1] if mirrored else word[len(half) :], word, n) for *_, word, n in group]
        if len(members) == 1 or all(len(word) > shorter for _, word, _ in members):
            return
        members.sort()
        first = shorter // 2
        for i, j in one_edit_apart([rest for rest, *_ in members]):
            (_, a, a_n), (_, b, b_n) = members[i], members[j]
            # two longer words meet by their own length, and a shared first half counts before a last one
            if min(len(a), len(b)) == shorter and not (mirrored and a[:first] == b[:first]):
                yield a, b, b_n
                yield b, a, a_n

    grouped = words.select(F.explode(_initial_states(F.col("word"))).alias("state"), "word", "n").select("state.*", "word", "n")
    state = ["mirrored", "shorter", "half"]
    return grouped.repartition(*state).sortWithinPartitions(*state).mapInArrow(compose, _PAIRS)


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root``: the last word that forms (word, form) lead to.

    Every round doubles the way that a word has gone. Each form is several times as frequent
    as its variant, so ways are short and end.
    """
    current = cut_lineage(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = current.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = cut_lineage(current.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"))
        current = moved.select("word", "root")
        if moved.where("next is not null").isEmpty():
            return current


def spelling_groups(words: DataFrame) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every word of ``words`` (word, n), each there once.

    ``form`` is the most frequent near word, of equally frequent ones the first in code-point
    order, if it is at least ten times as frequent as the word. ``root`` is where following
    forms ends, the word itself if it has none. An empty vocabulary gives no row.
    """
    words = cut_lineage(words.select("word", "n"))
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    frequent = -F.col("best.less") >= TIMES_AS_FREQUENT * F.col("n")
    found = cut_lineage(
        words.join(near, "word", "left").select(
            "word",
            F.when(frequent, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
            F.when(frequent, -F.col("best.less")).alias("form_n"),
        )
    )
    roots = _roots(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
