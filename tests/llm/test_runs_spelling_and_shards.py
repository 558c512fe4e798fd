"""Periodic runs and spelling variants against plain versions, shards against the laws of a shuffle."""

import random
from math import comb

import numpy as np
import pytest

from optrisk.llm import periodic_runs, sharding, spelling


def plain_runs(words, min_words, min_periods):
    """Every stretch that each period allows; of equal stretches the smallest period counts."""
    runs = {}
    for period in range(1, len(words) // min_periods + 1):
        same = [a == b for a, b in zip(words, words[period:], strict=False)]
        at = 0
        while at < len(same):
            start = at
            while at < len(same) and same[at]:
                at += 1
            length = at - start + period
            if length >= max(min_words, min_periods * period):
                runs.setdefault((start, length), period)
            at += 1
    return sorted((start, length, period) for (start, length), period in runs.items())


@pytest.mark.parametrize(("min_words", "min_periods"), [(24, 3), (4, 2), (6, 3)])
def test_runs_equal_a_plain_search(min_words, min_periods):
    rng = random.Random(7)
    for _ in range(400):
        words = []
        while len(words) < rng.randint(0, 120):
            block = [rng.randint(0, rng.choice([0, 1, 2, 5])) for _ in range(rng.randint(1, 9))]
            words += (block * rng.randint(1, 12))[: rng.randint(1, 90)]
        found = periodic_runs.find_runs(np.array(words, np.int64), min_words, min_periods)
        assert found == plain_runs(words, min_words, min_periods)


def test_collapsed_texts_keep_one_period(spark):
    # Invented texts: a chorus, one word over and over, and odd rows.
    chorus = "so we sail the wide blue sea again "
    rows = [(1, f"Intro {chorus * 5}end", "x"), (2, "na\t" * 100_000, "x"), (3, None, "x"), (4, "", "x"), (4, " one  two ", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = {(r.doc_id, r.collapsed): [tuple(x) for x in r.runs] for r in periodic_runs.collapse_runs(docs).collect()}
    assert got == {
        (1, f"Intro {chorus}end"): [(1, 40, 8)],
        (2, "na"): [(0, 100_000, 1)],
        (3, ""): [],
        (4, ""): [],
        (4, "one two"): [],
    }
    report = {r.doc_id: r for r in periodic_runs.run_report(docs.where("doc_id < 4")).collect()}
    assert report[1][1:6] == (1, 1, 40, 8, 5000)
    assert report[3][1:6] == (0, None, None, None, None)
    assert not periodic_runs.run_report(docs.limit(0)).collect()


def is_near(a, b):
    short, long = sorted((a, b), key=len)
    rest = [(long[:i], long[i + 1 :]) for i in range(len(long))]
    if len(short) == len(long):
        return a != b and any(short[:i] == x and short[i + 1 :] == y for i, (x, y) in enumerate(rest))
    return len(long) - len(short) == 1 and any(short == x + y for x, y in rest)


def plain_groups(counts):
    near = {w: [v for v in counts if is_near(w, v)] for w in counts}
    forms = {}
    for w, n in counts.items():
        best = min(near[w], key=lambda v: (-counts[v], v), default=None)
        if best and counts[best] >= 2 * n:
            forms[w] = best
    out = {}
    for w, n in counts.items():
        root = w
        while root in forms:
            root = forms[root]
        out[w] = (forms.get(w), root, n, len(near[w]), counts.get(forms.get(w)))
    return out


@pytest.mark.parametrize("subtrie_words", [40, 100_000])
def test_spelling_groups_equal_a_plain_search(spark, subtrie_words):
    rng = random.Random(3)
    letters = "abeéz×"
    words = {"".join(rng.choices(letters, k=rng.randint(3, 6))): rng.choice([1, 2, 2, 5, 40]) for _ in range(500)}
    words |= {"a" * 300: 9, "a" * 299 + "b": 3, "a" * 299: 1}
    table = spark.createDataFrame(list(words.items()), "word string, n long")
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.group_variants(table, 2, subtrie_words).collect()}
    assert got == plain_groups(words)


def test_words_come_from_whole_texts(spark):
    text = "Colour colour COLOUR, color; Éclair x " + "filler " * 50_000
    rows = [(text, 1), (text, 1), (None, 2), ("", 2), ("color 12 3", 3)]
    docs = spark.createDataFrame(rows, "text string, word int")
    got = {r.word: (r.form, r.n) for r in spelling.spelling_groups(docs, min_count=2).collect()}
    assert got == {"colour": (None, 6), "color": ("colour", 3), "filler": (None, 100_000), "Éclair": (None, 2)}
    assert not spelling.spelling_groups(docs.limit(0)).collect()


def test_draws_follow_the_hypergeometric_distribution():
    rng, n = np.random.default_rng(1), 20_000
    drawn = np.bincount([sharding.draw_hypergeometric(rng, 12, 20, 9) for _ in range(n)], minlength=10)
    expected = np.array([n * comb(12, k) * comb(20, 9 - k) / comb(32, 9) for k in range(10)])
    assert ((drawn - expected) ** 2 / expected).sum() < 30
    # Half of forty thousand million rows; the spread is about 15,600.
    assert abs(sharding.draw_hypergeometric(rng, 10**9, 39 * 10**9, 2 * 10**10) - 5 * 10**8) < 200_000


def test_partitions_fill_every_shard_exactly():
    rows = [5, 0, 1, 700, 33, 33, 2]
    matrix = np.array([sharding.partition_counts(np.cumsum(rows), p, 7, seed=1) for p in range(len(rows))])
    assert (matrix >= 0).all() and matrix.sum(axis=1).tolist() == rows
    assert matrix.sum(axis=0).tolist() == sharding.shard_sizes(sum(rows), 7).tolist()


def test_shards_have_exact_sizes_and_slots_without_gaps(spark, scratch):
    rows = [(i if i % 5 else None, "same" if i % 3 else None) for i in range(1003)]
    docs = spark.createDataFrame(rows, "id int, Shard string").repartition(7)
    dealt = sharding.shuffle_into_shards(docs, 10, bin_rows=20)
    got = dealt.collect()
    assert sorted(r.id or 0 for r in got) == sorted(i or 0 for i, _ in rows)
    for shard in range(10):
        slots = sorted(r.slot for r in got if r.shard == shard)
        assert slots == list(range(len(slots))) and len(slots) in (100, 101)
    assert sharding.shuffle_into_shards(docs.limit(0), 10).columns == ["id", "shard", "slot"]
    assert not sharding.shuffle_into_shards(docs.limit(0), 10).collect()
    sharding.write_shards(docs, f"{scratch}/shards", 10)
    assert spark.read.parquet(f"{scratch}/shards/shard=3").count() in (100, 101)
