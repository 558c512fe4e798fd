"""Group the spelling variants of a corpus's words with a trie over letter counts.

One inserted, deleted or replaced letter changes a word's letter counts by at
most one surplus and one missing letter. Words are therefore arranged in a trie: by length,
then by how often each letter occurs, letter after letter. A depth-first search
for a word's neighbours may spend a budget of one surplus and one missing letter on its way down, and
the words in the leaves that it reaches are compared letter by letter.

The top levels of the trie split the vocabulary into subtries that tasks
search side by side. A word is sent to each subtrie that its budget lets it enter. The split goes deeper until every subtrie is small,
so that no task's work grows with the vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from optrisk.llm.tables import written

#: A word is a maximal run of these; only A to Z are put in lower case.
WORD = r"[A-Za-zÀ-ÿ]+"
MIN_LETTERS = 5
MIN_COUNT = 3
#: A form is at least so many times as frequent as its variant.
MIN_RATIO = 2
#: The trie's levels below the length; all other letters share a last level.
LEVELS = "enaoitrhsuldcfgbmzwyxvpqkjéóèñêçäöüßíáúà"
SUBTRIE_WORDS = 16_384
#: Levels that may split the vocabulary: enough for a thousand million words, each sent to 46 subtries.
MAX_SPLIT = 8

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_LEAF = 16


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """``word, n``: how often each word occurs in all texts, A to Z in lower case. Null texts have no words."""
    words = F.regexp_extract_all(F.translate(text, _UPPER, _LOWER), F.lit(WORD), F.lit(0))
    return docs.select(F.explode(words).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def letter_counts(letters: np.ndarray) -> np.ndarray:
    """How often each level's letter occurs in each row of code points; the last column counts all others."""
    level = np.full(max(int(letters.max(initial=0)), 255) + 1, len(LEVELS))
    level[[ord(c) for c in LEVELS]] = np.arange(len(LEVELS))
    width = len(LEVELS) + 1
    places = level[letters] + width * np.arange(len(letters))[:, None]
    counts = np.bincount(places.ravel(), minlength=width * len(letters)).reshape(-1, width)
    return counts.astype(np.int8 if letters.shape[1] < 128 else np.int64)


def search_trie(stored: np.ndarray, asked: np.ndarray, missing: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row pairs ``asked, stored`` whose counts differ by one surplus and ``missing`` missing letters at most.

    ``stored`` is sorted, so that each node of the trie is a range of its rows.
    """
    none = np.zeros(len(asked), asked.dtype)
    stack = [(0, 0, len(stored), np.arange(len(asked)), none, none)]
    while stack:
        level, start, stop, who, more, less = stack.pop()
        if stop - start <= _LEAF or level == stored.shape[1]:
            gap = stored[None, start:stop, level:] - asked[who, None, level:]
            # The lengths fix the surplus less the missing, so their sum tells both.
            ok = (more + less)[:, None] + np.abs(gap, out=gap).sum(axis=2, dtype=gap.dtype) <= 1 + missing
            i, j = np.nonzero(ok)
            yield who[i], j + start
            continue
        counts = stored[start:stop, level]
        cuts = [0, *(np.flatnonzero(np.diff(counts)) + 1).tolist(), stop - start]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            gap = counts[a] - asked[who, level]
            now_more, now_less = more + np.maximum(gap, 0), less + np.maximum(-gap, 0)
            ok = (now_more <= 1) & (now_less <= missing)
            if ok.any():
                stack.append((level + 1, start + a, start + b, who[ok], now_more[ok], now_less[ok]))


def one_edit(asked: np.ndarray, stored: np.ndarray) -> np.ndarray:
    """Which rows of code points differ by one letter replaced, or, if ``stored`` is wider, inserted."""
    if asked.shape[1] == stored.shape[1]:
        return (asked != stored).sum(axis=1) == 1
    before, after = asked != stored[:, :-1], asked != stored[:, 1:]
    width = asked.shape[1]
    first = np.where(before.any(axis=1), before.argmax(axis=1), width)
    last = np.where(after.any(axis=1), width - 1 - after[:, ::-1].argmax(axis=1), -1)
    return last < first


def _code_points(words: pa.ChunkedArray, size: int) -> np.ndarray:
    return np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32).reshape(-1, size)


def link_subtrie(rows: pa.Table) -> pa.Table:
    """The near words among those that live in a subtrie and those that ask there; each pair in both directions."""
    size = rows["size"][0].as_py()
    words, lives = rows["word"], rows["lives"].to_numpy()
    lengths = pc.utf8_length(words).to_numpy()
    home = np.flatnonzero(lives)
    letters = _code_points(words.take(home), size)
    counts = letter_counts(letters)
    order = np.lexsort(counts.T[::-1])
    home, letters, counts = home[order], letters[order], counts[order]
    found = [np.zeros((2, 0), np.int64)]
    for length, missing in ((size, 1), (size - 1, 0)):
        guests = np.flatnonzero(lengths == length)
        if not len(home) or not len(guests):
            continue
        theirs = _code_points(words.take(guests), length)
        for i, j in search_trie(counts, letter_counts(theirs), missing):
            near = one_edit(theirs[i], letters[j])
            i, j = guests[i[near]], home[j[near]]
            once = ~lives[i] | (i < j)  # those who live here meet twice
            found.append(np.stack([i[once], j[once]]))
    i, j = np.concatenate(found, axis=1)
    near = np.concatenate([j, i])
    return pa.table({"word": words.take(np.concatenate([i, j])), "near": words.take(near), "near_n": rows["n"].take(near)})


def _visits(own: Column, depth: int) -> Column:
    """The subtries that a word enters, as ``size, path, lives``: its own, later ones of its length, and those of longer words.

    Of two words of one length, the one with the earlier path asks.
    """

    def step(size: int, *changes: tuple[int, int]) -> Column:
        change = dict(changes)
        path = F.array(*(own[i] + change.get(i, 0) for i in range(depth))).cast("array<int>")
        return F.struct((F.length("word") + size).alias("size"), path.alias("path"), F.lit(not size and not change).alias("lives"))

    each = range(depth)
    return F.array(
        step(0),
        step(1),
        *(step(size, (i, 1)) for size in (0, 1) for i in each),
        *(step(0, (i, 1), (j, -1)) for i in each for j in each if i < j),
    )


def near_words(words: DataFrame, subtrie_words: int = SUBTRIE_WORDS) -> DataFrame:
    """``word, near, near_n``: all pairs of distinct words that differ by one inserted, deleted or replaced letter.

    ``words`` holds each ``word`` once, with its ``n``. Every pair comes in both directions.
    """
    counts = [F.length("word") - F.length(F.translate("word", c, "")) for c in LEVELS]
    depth = 0
    while depth < MAX_SPLIT:
        sizes = words.groupBy(F.length("word"), *counts[:depth]).count()
        if (sizes.agg(F.max("count")).first()[0] or 0) <= subtrie_words:
            break
        depth += 1
    # Written, so that the counts are not worked out again for each visit.
    located = written(words.withColumn("own", F.array(*counts[:depth]).cast("array<int>")), "trie-paths")
    visits = located.select("word", "n", F.explode(_visits(F.col("own"), depth)).alias("visit"))
    return (
        visits.select("word", "n", "visit.*")
        .groupBy("size", "path")
        .applyInArrow(link_subtrie, "word string, near string, near_n long")
    )


def last_forms(forms: DataFrame) -> DataFrame:
    """``word, root``: where the steps from each ``word`` to its ``form`` end.

    Each round doubles the steps taken, and forms grow in frequency, so a few rounds are enough.
    """
    steps = written(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        moved = Observation()
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = steps.join(onward, "root", "left").observe(moved, F.count("next").alias("n"))
        steps = written(joined.select("word", F.coalesce("next", "root").alias("root")), "forms")
        if not moved.get["n"]:
            return steps


def group_variants(words: DataFrame, min_ratio: int = MIN_RATIO, subtrie_words: int = SUBTRIE_WORDS) -> DataFrame:
    """Each word's usual spelling.

    ``words`` holds each ``word`` once, with its frequency ``n``. One row per
    word: ``word``; ``form``, its most frequent near word (of equals the first
    in code point order) if that is ``min_ratio`` times as frequent at least, else null; ``root``, where
    the forms lead in the end, the word itself if it has none; ``n``; ``n_near``, how many near words it has; and ``form_n``.
    """
    words = written(words.select("word", F.col("n").cast("long").alias("n")), "words")
    best = (
        near_words(words, subtrie_words)
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near", "near_n")).alias("best"))
    )
    known = F.when(F.col("best.near_n") >= min_ratio * F.col("n"), F.col("best"))
    judged = words.join(best, "word", "left").select(
        "word", "n", "n_near", known["near"].alias("form"), known["near_n"].alias("form_n")
    )
    judged = written(judged, "word-forms")
    return judged.join(last_forms(judged.where("form is not null")), "word", "left").select(
        "word",
        "form",
        F.coalesce("root", "word").alias("root"),
        "n",
        F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        "form_n",
    )


def spelling_groups(docs: DataFrame, text: str = "text", min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """The spelling variants among the words of all texts, as ``group_variants`` returns them.

    Words have ``min_letters`` letters and ``min_count`` occurrences at least.
    Null and empty texts have no words; repeated rows count as often as they occur; other columns are not read.
    """
    words = count_words(docs, text)
    return group_variants(words.where((F.length("word") >= min_letters) & (F.col("n") >= min_count)))
