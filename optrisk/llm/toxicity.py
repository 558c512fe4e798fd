"""Score texts for toxicity with a learned lexicon that also catches misspellings.

The lexicon, whole words and stems, comes from labelled rows: terms far more
frequent in toxic texts than in others. A trie of the terms intersected with a
Levenshtein automaton becomes one table of states. All words of a shard step
through the table together, letter by letter, and most leave it after a few. A window of text around each
hit tells quotation from abuse. Each kind of hit (exact, misspelled, quoted) has
a weight of its own, fitted on the labelled rows.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from optrisk.llm.simhash import shingle_hashes
from optrisk.llm.tables import read_table, written
from optrisk.llm.text_arrays import slices, stretches

#: Labelled rows of either kind that the model is fitted on, at most.
FIT_ROWS = 6000
#: A term is this many times as frequent in toxic texts as in others, at least.
MIN_LIFT = 20
#: A term's toxic texts times the log of its lift, at least: chance alone gives less among 100,000 terms.
MIN_EVIDENCE = 14
#: Odd factors, one for each min-hash by which copies among the labelled texts are found.
COPY_HASHES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)
#: Shorter words are only matched exactly, since one edit makes too many other words of them.
FUZZY_LETTERS = 5
STEM_LETTERS = range(4, 9)
THRESHOLD = 0.3
QUOTE_WINDOW = 120
#: Share of an exact hit's weight that a misspelled or quoted one has before the data tell more.
PRIOR_SHARE = {"exact": 1.0, "near": 0.6, "quoted": 0.3}

Hit = tuple[int, str]  # term and kind


@dataclass
class Automaton:
    """Terms within one edit, as a table of states. State 0 is dead, state 1 the start.

    A stem's edit lies before its last letter, or every word that begins almost like it would match.
    Hits of a term that a stem covers count for the stem.
    """

    terms: list[str]  # a stem ends with "*"
    letters: str = field(init=False)
    step: np.ndarray = field(init=False)
    at_end: np.ndarray = field(init=False)  # the hit if the word ends here, else -1: twice the term, plus 1 if misspelled
    at_once: np.ndarray = field(init=False)  # the hit whatever follows

    def __post_init__(self) -> None:
        children: list[dict[str, int]] = [{}, {}]  # two tries: node 0 allows an edit, node 1 does not
        term_at: dict[int, int] = {}
        stems = {t: number for number, t in enumerate(self.terms) if t.endswith("*")}
        whole_stems = set()  # nodes that the "*" of a stem leads to; they stay whatever follows
        for number, term in enumerate(self.terms):
            body = term.removesuffix("*")
            node = 0 if len(body) >= FUZZY_LETTERS else 1
            for c in term:
                if c not in children[node]:
                    children[node][c] = len(children)
                    children.append({})
                node = children[node][c]
            term_at[node] = next((stems[s] for n in range(1, len(body) + 1) if (s := f"{body[:n]}*") in stems), number)
            if term in stems:
                whole_stems.add(node)
        self.letters = "".join(sorted({c for t in self.terms for c in t.removesuffix("*")}))

        def closure(states: set) -> frozenset:
            """With the states reached by letters that the text leaves out."""
            return frozenset(states | {(n, 1) for node, edits in states if not edits for n in children[node].values()})

        start = closure({(0, 0), (1, 1)})
        numbers, queue, rows = {frozenset(): 0, start: 1}, [frozenset(), start], []
        exact_only = self._below(children, 1)
        for states in queue:
            every = {(node, 1) for node, edits in states if not edits}
            every |= {(n, 1) for node, edits in states if not edits for n in children[node].values()}
            every |= {(node, edits) for node, edits in states if node in whole_stems}
            useful = {c for node, _ in states for c in children[node]}
            row = []
            for c in ("", *self.letters):
                if c and c not in useful:
                    row.append(row[0])
                    continue
                matched = {(children[node][c], edits) for node, edits in states if c in children[node]}
                matched |= {(children[node]["*"], edits) for node, edits in matched if "*" in children[node]}
                after = closure(every | matched)
                if after not in numbers:
                    numbers[after] = len(queue)
                    queue.append(after)
                row.append(numbers[after])
            rows.append(row)
        self.step = np.array(rows, np.int32)
        self.at_end, self.at_once = np.full(len(rows), -1, np.int32), np.full(len(rows), -1, np.int32)
        for number, states in enumerate(queue):
            found = sorted((edits and node not in exact_only, term_at[node], node in whole_stems) for node, edits in states if node in term_at)
            for near, term, _ in found[:1]:
                self.at_end[number] = 2 * term + near
            # A misspelled stem waits for the word's end: an exact one may follow.
            for term in [t for near, t, is_stem in found if is_stem and not near][:1]:
                self.at_once[number] = 2 * term

    @staticmethod
    def _below(children: list[dict[str, int]], node: int) -> set[int]:
        nodes = [node]
        for n in nodes:
            nodes += children[n].values()
        return set(nodes)

    def hits(self, texts: list[str]) -> Iterator[tuple[int, Hit]]:
        """The text's number and the hit, for each word that matches a term."""
        texts = [t.lower() for t in texts]
        sizes = np.array([len(t) for t in texts], np.int64)
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        codes = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
        starts, ends = stretches(letter_table()[codes], offsets)
        group = np.zeros(0x110000, np.int32)
        group[[ord(c) for c in self.letters]] = np.arange(1, len(self.letters) + 1)
        word, state = np.arange(len(starts)), np.ones(len(starts), np.int32)
        found = []
        at = starts.copy()
        while len(word):
            state = self.step[state, group[codes[at]]]
            at = at + 1
            over = at == ends[word]
            hit = np.where(over, self.at_end[state], self.at_once[state])
            found.append(np.stack([word[hit >= 0], hit[hit >= 0]], axis=1))
            live = ~over & (hit < 0) & (state > 0)
            word, state, at = word[live], state[live], at[live]
        for w, hit in np.concatenate(found).tolist() if found else ():
            text = int(np.searchsorted(offsets, starts[w], side="right")) - 1
            a, b = int(starts[w] - offsets[text]), int(ends[w] - offsets[text])
            kind = "quoted" if is_quoted(texts[text], a, b) else "near" if hit % 2 else "exact"
            yield text, (hit // 2, kind)


_LETTERS: list[np.ndarray] = []


def letter_table() -> np.ndarray:
    """Whether each code point is a letter."""
    if not _LETTERS:
        _LETTERS.append(np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000))
    return _LETTERS[0]


def is_quoted(text: str, start: int, end: int) -> bool:
    """Whether quotation marks enclose the word within the window on either side."""
    before, after = text[max(0, start - QUOTE_WINDOW) : start], text[end : end + QUOTE_WINDOW]
    if before.count('"') % 2 and '"' in after:
        return True
    return any(before.rfind(a) > before.rfind(b) and b in after for a, b in ("“”", "„“", "«»"))


def doc_terms(text: str) -> set[str]:
    """The words of a text and, marked with ``*``, the stems that longer words begin with."""
    letters = "".join(c if c.isalpha() else " " for c in text.lower())
    words = set(letters.split())
    return {w for w in words if len(w) > 2} | {f"{w[:n]}*" for w in words for n in STEM_LETTERS if len(w) > n}


def has_evidence(toxic: int, clean: int, n_toxic: int, n_clean: int) -> bool:
    """Whether a term in so many toxic and clean texts tells more than chance could."""
    lift = (toxic / n_toxic) / ((clean + 0.5) / n_clean)
    return lift >= MIN_LIFT and toxic * math.log(lift) >= MIN_EVIDENCE


def fewest_texts(n_toxic: int, n_clean: int) -> int:
    """The fewest toxic texts that are evidence for a term which no clean text holds; rarer terms need no count."""
    return next((k for k in range(1, n_toxic + 1) if has_evidence(k, 0, n_toxic, n_clean)), n_toxic + 1)


def choose_terms(rows: list[tuple[str, int, int]], n_toxic: int, n_clean: int) -> list[str]:
    """The lexicon: from ``(term, toxic texts, clean texts)`` the terms with enough lift, without stems that another covers.

    Words that a stem covers stay if they are long enough to be met misspelled.
    """
    scored = []
    for term, toxic, clean in rows:
        if has_evidence(toxic, clean, n_toxic, n_clean):
            lift = (toxic / n_toxic) / ((clean + 0.5) / n_clean)
            scored.append((-toxic * math.log(lift), term.endswith("*"), -len(term), term, toxic))
    chosen: dict[str, int] = {}
    covered: defaultdict[str, int] = defaultdict(int)
    for _, _, _, term, toxic in sorted(scored):
        body = term.removesuffix("*")
        inside = any(f"{body[:n]}*" in chosen for n in range(1, len(body) + 1))
        if inside and body == term and len(body) >= FUZZY_LETTERS:
            chosen[term] = toxic
            continue
        if inside or (term.endswith("*") and covered[body] >= 0.9 * toxic):
            continue
        chosen[term] = toxic
        for n in range(1, len(body) + 1):
            covered[body[:n]] = max(covered[body[:n]], toxic)
    return list(chosen)


def without_copies(rows: DataFrame) -> DataFrame:
    """``id, text, toxic`` with one row of each group of near copies, whose shared words would look telling.

    Two texts count as copies if they agree in a min-hash of their three-word shingles.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = [shingle_hashes(t.encode(), 3) for t in batch.column("text").to_pylist()]
            for i, factor in enumerate(COPY_HASHES):
                least = [int((h * np.uint64(factor)).min() >> np.uint64(1)) for h in hashes]
                batch = batch.append_column(f"hash{i}", pa.array(least, pa.int64()))
            yield batch

    names = [f"hash{i}" for i in range(len(COPY_HASHES))]
    rows = rows.mapInArrow(sign, rows.select("*", *(F.lit(0).cast("long").alias(n) for n in names)).schema)
    for name in names:
        rows = rows.groupBy(name).agg(F.min_by(F.struct(*rows.columns), "id").alias("row")).select("row.*")
    return rows.drop(*names)


@dataclass
class ToxicityModel:
    automaton: Automaton
    weights: dict[Hit, float]
    base: float  # log odds before any hit is weighed
    without: float  # log odds of a text without hits

    def score(self, texts: list[str]) -> list[float]:
        """The probability that each text is toxic."""
        hits = defaultdict(set)
        for text, hit in self.automaton.hits(texts):
            hits[text].add(hit)
        odds = (self.base + sum(self.weights[h] for h in hits[i]) if i in hits else self.without for i in range(len(texts)))
        return [1 / (1 + math.exp(-max(-50.0, min(50.0, x)))) for x in odds]


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", toxic: str = "toxic", fit_rows: int = FIT_ROWS
) -> ToxicityModel:
    """Fit the model on at most ``fit_rows`` toxic and as many other rows of ``labels``.

    ``labels`` holds ``doc_id`` and ``toxic`` (0 or 1; rows with a null are
    skipped). The rows with the smallest hash of their id are used, so reruns agree. Without
    toxic rows every text gets the base rate.
    """
    usable = labels.select(F.col(doc_id).alias("id"), F.col(toxic).alias("toxic")).dropna()
    counts = dict(usable.groupBy("toxic").count().collect())
    chosen = [usable.where(F.col("toxic") == kind).orderBy(F.xxhash64("id"), "id").limit(fit_rows) for kind in (1, 0)]
    chosen = written(chosen[0].union(chosen[1]), "toxicity-labels")
    texts = docs.select(F.col(doc_id).alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    rows = written(without_copies(texts.join(chosen, "id")).select("text", "toxic"), "toxicity-texts")
    n = dict(rows.groupBy("toxic").count().collect())
    n_toxic, n_clean = n.get(1, 0), n.get(0, 0)
    base = math.log((counts.get(1, 0) + 0.5) / (counts.get(0, 0) + 0.5))

    def count_terms(kind: int, among: frozenset | None, at_least: int) -> list[tuple[str, int]]:
        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                seen = Counter()
                for t in batch.column(0).to_pylist():
                    terms = doc_terms(t)
                    seen.update(terms if among is None else terms & among)
                yield pa.RecordBatch.from_arrays([pa.array(list(seen), pa.string()), pa.array(list(seen.values()), pa.int64())], ["term", "n"])

        counted = rows.where(F.col("toxic") == kind).select("text").mapInArrow(count, "term string, n long")
        return [tuple(r) for r in counted.groupBy("term").agg(F.sum("n").alias("n")).where(F.col("n") >= at_least).collect()]

    in_toxic = dict(count_terms(1, None, fewest_texts(n_toxic, max(1, n_clean))))
    in_clean = dict(count_terms(0, frozenset(in_toxic), 1)) if in_toxic else {}
    terms = choose_terms([(t, k, in_clean.get(t, 0)) for t, k in in_toxic.items()], n_toxic, max(1, n_clean))
    automaton = Automaton(terms)

    def count_hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = Counter()
        for batch in batches:
            texts, kinds = batch.column(0), batch.column(1).to_pylist()
            for a, b in slices(texts):
                found = set(automaton.hits(texts[a:b].to_pylist()))
                seen.update((kinds[a + i], *hit) for i, hit in found)
                seen.update((kinds[a + i], -1, "any") for i in {i for i, _ in found})
        out = [{"toxic": k, "term": t, "kind": how, "n": c} for (k, t, how), c in seen.items()]
        yield pa.RecordBatch.from_pylist(out, pa.schema([("toxic", pa.int32()), ("term", pa.int32()), ("kind", pa.string()), ("n", pa.int64())]))

    hits = rows.mapInArrow(count_hits, "toxic int, term int, kind string, n long")
    seen = {(r[0], r[1], r[2]): r[3] for r in hits.groupBy("toxic", "term", "kind").agg(F.sum("n")).collect()}

    def log_lift(toxic_rows: int, clean_rows: int) -> float:
        return math.log((toxic_rows + 0.5) / (n_toxic + 1)) - math.log((clean_rows + 0.5) / (n_clean + 1))

    weights = {}
    for kind, share in PRIOR_SHARE.items():
        # What all terms' hits of this kind tell together guides the terms that were rarely hit so.
        rows_hit = [sum(seen.get((k, t, kind), 0) for t in range(len(terms))) for k in (1, 0)]
        pooled = log_lift(*rows_hit)
        for term in range(len(terms)):
            exact = log_lift(seen.get((1, term, "exact"), 0), seen.get((0, term, "exact"), 0))
            guess = (sum(rows_hit) * min(pooled, exact) + 5 * share * exact) / (sum(rows_hit) + 5)
            a, b = seen.get((1, term, kind), 0), seen.get((0, term, kind), 0)
            weights[term, kind] = ((a + b) * log_lift(a, b) + 5 * guess) / (a + b + 5)
    without = base + log_lift(n_toxic - seen.get((1, -1, "any"), 0), n_clean - seen.get((0, -1, "any"), 0))
    return ToxicityModel(automaton, weights, base, without)


def add_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", into: str = "toxicity") -> DataFrame:
    """``docs`` with the score of each whole text, 0 to 1, in the column ``into``; an input column of that name is replaced.

    Null is scored as an empty text.
    """
    docs = docs.drop(into)
    at = docs.columns.index(text)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column(at)):
                part = batch.slice(a, b - a)
                scores = shared.value.score([t or "" for t in part.column(at).to_pylist()])
                yield part.append_column(into, pa.array(scores, pa.float64()))

    return docs.mapInArrow(score, docs.select("*", F.lit(0.0).alias(into)).schema)


def held_out(doc_id: str = "doc_id") -> Column:
    """The quarter of the rows whose labels are for evaluation only."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every text in ``documents``, learned from the rows of ``labels`` that are not held out."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    model = fit_toxicity(docs, labels.where(~held_out()))
    scored = add_toxicity(docs.select("doc_id", "text"), model, into="score")
    predicted = F.when(F.col("score") >= THRESHOLD, 1).otherwise(0)
    return scored.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score", predicted.alias("predicted"))
