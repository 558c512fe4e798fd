"""Count a byte-level BPE tokenizer's tokens without building them.

Texts are split into pre-tokens. Those not met before lie one after
another in ragged arrays; every round merges the lowest-ranked pair of each
sequence, in all sequences at once, until none is left, and the surviving
symbols are counted. A pair that holds a merged symbol always ranks after the
merge that made the symbol, so all occurrences of a sequence's lowest pair can merge in one
round.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from optrisk.llm.tables import read_table
from optrisk.llm.text_arrays import slices

MAX_TOKENS = 512
#: Pre-tokens whose counts a task remembers. More are counted again, so memory stays bounded.
REMEMBERED = 500_000


def pre_token_pattern(letters: str, numbers: str, spaces: str) -> str:
    """How byte-level BPE splits text, with the given members of character classes."""
    return (
        rf"'(?:s|t|re|ve|m|ll|d)| ?[{letters}]+| ?[{numbers}]+| ?[^{spaces}{letters}{numbers}]+"
        rf"|[{spaces}]+(?![^{spaces}])|[{spaces}]+"
    )


PRE_TOKEN = regex.compile(pre_token_pattern(r"\p{L}", r"\p{N}", r"\p{White_Space}"))
#: The same for texts within Latin-1, where the standard library is twice as fast.
LATIN_PRE_TOKEN = re.compile(pre_token_pattern("A-Za-zªµºÀ-ÖØ-öø-ÿ", "0-9²³¹¼-¾", r"\t-\r \x85\xa0"))


def pre_tokens(text: str) -> list[str]:
    latin = len(text.encode("latin-1", "ignore")) == len(text)
    return (LATIN_PRE_TOKEN if latin else PRE_TOKEN).findall(text)


def byte_symbols() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary: itself if printable, else the next free one from 256."""
    printable = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    free = iter(range(256, 512))
    return [chr(b if b in printable else next(free)) for b in range(256)]


class BpeCounter:
    """Counts tokens as the tokenizer file ``path`` (JSON, byte-level BPE) defines them."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model, vocab = spec["model"], spec["model"]["vocab"]
        if model["type"] != "BPE" or spec["normalizer"] or spec["pre_tokenizer"]["type"] != "ByteLevel":
            raise ValueError("not a plain byte-level BPE tokenizer")
        self.of_byte = np.array([vocab[c] for c in byte_symbols()], np.int64)
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        pairs = np.array([(vocab[a] << 32) | vocab[b] for a, b in merges])
        order = np.argsort(pairs)
        self.pairs, self.ranks = pairs[order], order
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int64)
        special = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self.known: dict[str, int] = {}

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge rank of each pair of symbols; the number of merges if there is none."""
        key = (left << 32) | right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.ranks[at], len(self.ranks))

    def count_symbols(self, words: list[bytes]) -> np.ndarray:
        """The tokens of each non-empty pre-token."""
        none = len(self.ranks)
        counts = np.array([len(w) for w in words], np.int64)
        symbols = self.of_byte[np.frombuffer(b"".join(words), np.uint8)]
        owner = np.repeat(np.arange(len(words)), counts)
        ranks = self._pair_ranks(symbols, owner)
        while len(symbols):
            first = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
            sizes = np.diff(np.append(first, len(owner)))
            lowest = np.minimum.reduceat(ranks, first)
            live = np.repeat(lowest < none, sizes)
            lowest = np.repeat(lowest, sizes)[live]
            symbols, owner, ranks = symbols[live], owner[live], ranks[live]
            merge = ranks == lowest
            # Where such pairs overlap, as in a run of one symbol, every second one merges.
            at = np.flatnonzero(merge)
            begins = np.concatenate([[True], np.diff(at) != 1])[: len(at)]
            place = np.arange(len(at)) - np.flatnonzero(begins)[np.cumsum(begins) - 1] if len(at) else at
            same = symbols[at] == symbols[np.minimum(at + 1, len(symbols) - 1)]
            at = at[~same | (place % 2 == 0)]
            symbols[at] = self.merged[ranks[at]]
            stays = np.ones(len(symbols), bool)
            stays[at + 1] = False
            counts -= np.bincount(owner[at], minlength=len(counts))
            changed = np.zeros(len(symbols), bool)
            changed[at] = True
            symbols, owner, ranks, changed = symbols[stays], owner[stays], ranks[stays], changed[stays]
            changed[:-1] |= changed[1:]  # the pair before a merged symbol changes too
            touched = np.flatnonzero(changed)
            if len(touched):
                after = np.minimum(touched + 1, len(symbols) - 1)
                fresh = self.rank_of(symbols[touched], symbols[after])
                ranks[touched] = np.where((owner[touched] == owner[after]) & (after > touched), fresh, none)
        return counts

    def _pair_ranks(self, symbols: np.ndarray, owner: np.ndarray) -> np.ndarray:
        ranks = np.full(len(symbols), len(self.ranks))
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        ranks[inner] = self.rank_of(symbols[inner], symbols[inner + 1])
        return ranks

    def count(self, texts: list[str]) -> list[int]:
        """The tokens of each text."""
        split, extra = [], []
        for text in texts:
            parts = self.special.split(text) if self.special else [text]
            extra.append(len(parts) - 1)
            split.append(pre_tokens(text) if len(parts) == 1 else [t for p in parts for t in pre_tokens(p)])
        new = list(set().union(*split).difference(self.known))
        if len(self.known) + len(new) > REMEMBERED:
            self.known = {}
            new = list(set().union(*split))
        if new:
            self.known.update(zip(new, self.count_symbols([w.encode() for w in new]).tolist(), strict=True))
        return [n + sum(map(self.known.__getitem__, tokens)) for n, tokens in zip(extra, split, strict=True)]


def count_tokens(
    docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text", max_tokens: int = MAX_TOKENS
) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` of each row's whole text.

    ``tokenizer`` is a JSON file that every executor can open. No begin or end
    tokens are added; an added token's string inside a text is one token. A null text is empty; other
    columns are not read. ``over_limit`` tells texts of more than ``max_tokens``.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = BpeCounter(tokenizer)
        for batch in batches:
            ids, sizes, texts = batch.columns
            for a, b in slices(texts, 2 << 20):
                n = pa.array(counter.count(texts[a:b].to_pylist()), pa.int64())
                yield pa.RecordBatch.from_arrays([ids[a:b], sizes[a:b], n], ["doc_id", "n_bytes", "n_tokens"])

    kind = docs.schema[doc_id].dataType.simpleString()
    whole = F.coalesce(F.col(text), F.lit(""))
    counted = docs.select(F.col(doc_id), F.octet_length(whole).cast("long").alias("n_bytes"), whole.alias("whole"))
    counted = counted.mapInArrow(count, f"doc_id {kind}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > max_tokens)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of ``documents`` with the byte-level BPE vocabulary in the folder ``TOKENIZER_DIR``."""
    return count_tokens(read_table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
