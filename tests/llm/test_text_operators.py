"""Operators on texts against plain Python versions, on small rows with odd ones among them."""

from __future__ import annotations

import hashlib
import os
import re

import numpy as np
import pytest
import xxhash

from optrisk.llm import decontamination, secrets, simhash, token_counts, toxicity

ASCII_LOWER = {i: i + 32 for i in range(ord("A"), ord("Z") + 1)}


def frame(spark, rows, schema="doc_id long, text string, source string"):
    return spark.createDataFrame(rows, schema)


# ---- benchmark phrases


def test_phrases_match_a_plain_search(spark):
    rng = np.random.default_rng(3)
    vocabulary = ["a", "b", "Öl", "d2", "中", "e"]

    def text(n):
        return " ,".join(rng.choice(vocabulary, n))

    items = [(i, text(n)) for i, n in enumerate((14, 12, 10, 3, 1, 0))] + [(9, None), (None, "zz yy"), (3, "again zz")]
    docs = [(i, text(n)) for i, n in enumerate((0, 2, 9, 40, 300, 2000))] + [(7, None), (8, items[0][1].upper()), (8, "x zz-yy x")]
    docs += [(20 + i, f"x {items[1][1]} y") for i in range(30)]
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(ASCII_LOWER))
    windows: dict = {}
    for item, t in items:
        w = words(t)
        for at in range(max(len(w) - 10, 0) + 1 if w else 0):
            windows.setdefault(tuple(w[at : at + 10]), set()).add(item)
    expected = []
    for doc, t in docs:
        w, hit, found = words(t), set(), set()
        for size in set(map(len, windows)):
            for at in range(len(w) - size + 1):
                if tuple(w[at : at + size]) in windows:
                    found |= windows[tuple(w[at : at + size])]
                    hit |= set(range(at, at + size))
        ids = sorted(str(i) for i in found if i is not None)
        expected.append((doc, len(w), len(hit), len(ids), hashlib.sha256(",".join(ids).encode()).hexdigest(), bool(hit)))
    benchmark = frame(spark, items, "item_id long, text string")
    for block_chars in (10**6, 40):  # one block, and several
        blocks = decontamination.benchmark_blocks(benchmark, block_chars=block_chars)
        got = decontamination.report_contamination(frame(spark, docs, "doc_id long, text string"), blocks).collect()
        assert sorted(map(tuple, got)) == sorted(expected)


def test_removal_cuts_only_the_passage(spark):
    item = " ".join(f"w{i}" for i in range(12))
    blocks = decontamination.benchmark_blocks(frame(spark, [(1, item)], "item_id long, text string"))
    rows = [(1, f"Keep, {item}. Ü end", "a"), (2, "Clean text!", "b"), (3, None, None), (4, "", "c"), (5, item, "c")]
    got = {r.doc_id: r.text for r in decontamination.remove_contamination(frame(spark, rows), blocks).collect()}
    assert got == {1: "Keep, . Ü end", 2: "Clean text!", 3: None, 4: "", 5: ""}
    assert decontamination.remove_contamination(frame(spark, []), blocks).count() == 0
    assert decontamination.benchmark_blocks(frame(spark, [], "item_id long, text string")) == []


# ---- near duplicates


def components(n, links):
    root = list(range(n))
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


@pytest.mark.parametrize("max_bits", [0, 1, 2])
@pytest.mark.parametrize("crowded", [1, 1000])
def test_fingerprint_links_connect_the_same_groups(spark, max_bits, crowded):
    rng = np.random.default_rng(5)
    base = rng.integers(0, 2**63, 12, dtype=np.uint64)
    near = [int(b) ^ (1 << int(x)) ^ (1 << int(y)) for b in base for x, y in rng.integers(0, 64, (12, 2))]
    bits = np.array(sorted({0, 2**64 - 1, 3, 7, *map(int, base), *near}), np.uint64)
    far = np.bitwise_count(bits[:, None] ^ bits[None])
    expected = components(len(bits), list(zip(*np.nonzero(far <= max_bits), strict=True)))
    prints = spark.createDataFrame([(i, int(b)) for i, b in enumerate(bits.view(np.int64))], "node long, bits long")
    links = simhash.link_fingerprints(prints, max_bits, crowded).collect()
    assert components(len(bits), [(r.a, r.b) for r in links]) == expected


def test_fingerprints_and_groups(spark):
    text = "One two  three\tfour five six seven eight nine ten"
    rows = [(5, text, "a"), (3, text.upper(), "b"), (9, "", "a"), (8, None, "a"), (7, " \n", "c"), (1, "lone words", None), (2, "Lone\nWords", "a")]
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicate_groups(frame(spark, rows)).collect()}
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(len(words) - 2)]
    bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert got[5] == got[3] == (f"{bits:016x}", 3)
    assert got[9] == got[8] == got[7] == ("0" * 16, 7)
    assert got[1] == got[2] == (f"{xxhash.xxh64_intdigest('lone words', 42):016x}", 1)
    kept = simhash.keep_one_of_each_group(frame(spark, rows))
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 7]
    assert simhash.near_duplicate_groups(frame(spark, [])).count() == 0


# ---- secrets


def test_secret_spans(spark):
    # All credentials here are made up for the test.
    shared, own = "aB3" * 8, "Qq9" + "rS4" * 8
    rows = [
        (1, "é TOKEN: secret: abcdefghij AKIAABCDEFGHIJKL1", "a"),
        (2, "f" * 31 + " " + "0a" * 16 + "g password='short'", "a"),
        (3, f"{shared} x", "a"),
        (4, f"{shared} y", "b"),
        (5, f"中 {own}", "b"),
        (6, f'api_key="{own}"', "b"),
        (7, None, None),
        (8, "", "a"),
        *((i, f"{shared} z", "c") for i in range(10, 20)),
    ]
    found = {r.doc_id: r for r in secrets.scan_secrets(frame(spark, rows)).select("doc_id", secrets.joined("found").alias("spans"), "n_copied").collect()}
    assert {k: r.spans for k, r in found.items() if k < 10} == {
        1: "access:28:45",
        2: "hex:32:64",
        3: "",
        4: "",
        5: "owned:2:29",
        6: "assign:0:36",
        7: "",
        8: "",
    }
    assert [found[i].n_copied for i in range(1, 9)] == [0, 0, 1, 1, 0, 0, 0, 0]
    masked = {r.doc_id: r.text for r in secrets.mask_secrets(frame(spark, rows)).collect()}
    assert masked[1] == "é TOKEN: secret: abcdefghij [secret]" and masked[5] == "中 [secret]" and masked[6] == '[secret]"'
    assert masked[3] == rows[2][1] and masked[7] is None and masked[8] == ""


def test_repositories_and_owners_tell_live_secrets_from_copies(spark):
    # All credentials here are made up for the test.
    few, many, spread = "aB3" * 8, "cD4" * 8, "eF5" * 8
    rows = [(1, few, "a"), (2, few, "b")] + [(10 + i, many, "a") for i in range(150)] + [(200 + i, spread, "abc"[i % 3]) for i in range(9)]
    rows += [(300 + i, "gH6" * 8, "a") for i in range(20)]
    found = {r.doc_id: (len(r.found), r.n_live, r.n_copied) for r in secrets.scan_secrets(frame(spark, rows)).collect()}
    assert found == {i: (1, 1, 0) if i < 10 or i >= 300 else (0, 0, 1) for i, _, _ in rows}
    masked = {r.doc_id: r.text for r in secrets.mask_secrets(frame(spark, rows)).collect()}
    assert masked == {i: "[secret]" if i < 10 or i >= 300 else text for i, text, _ in rows}


def plain_spans(text):
    """The pattern matches of a text in plain Python, as ``kind:start:end`` by start, then kind."""
    kinds = {
        "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 8),
        "access": (r"AKIA[A-Z0-9]+", 0, 16),
        "hex": (r"[0-9a-f]+", 0, 32),
    }
    found = [
        (m.start(), i, f"{kind}:{m.start()}:{m.end()}")
        for i, (kind, (pattern, group, least)) in enumerate(kinds.items())
        for m in re.finditer(pattern, text or "")
        if len(m[group]) >= least
    ]
    return ",".join(x for _, _, x in sorted(found))


def test_secret_spans_equal_plain_python(spark):
    # Random pieces, put together for the test.
    rng = np.random.default_rng(5)
    pieces = ["password", "Token", '"', "=", ": ", " ", "é中", "AKIA", "ABCD1234EFGH5678", "0123456789abcdef" * 2, "f" * 20, "/x.y", "\n", "api_key"]
    rows = [(i, "".join(rng.choice(pieces, rng.integers(0, 40))), "s") for i in range(400)] + [(400, None, "s"), (400, "", "s"), (401, "a" * 32, None)] * 2
    docs = frame(spark, rows).selectExpr("*", "doc_id AS row", "text AS found", "1 AS live")
    got = secrets.scan_secrets(docs).select("doc_id", secrets.joined("base").alias("spans")).collect()
    assert sorted(map(tuple, got)) == sorted((i, plain_spans(t)) for i, t, _ in rows)
    assert not secrets.scan_secrets(docs.limit(0)).collect() and not secrets.mask_secrets(docs.limit(0)).collect()


def test_texts_full_of_hashes_are_masked_in_proportion(spark):
    # A checksum list made for the test: 64,000 hashes in 2.5 MB, one in two after a letter of two bytes.
    text = "\n".join(f"{'é' * (i % 2)}file{i} {i:032x}" for i in range(64_000))
    [row] = secrets.mask_secrets(frame(spark, [(1, text, "s")])).collect()
    assert row.text == re.sub("[0-9a-f]{32}", "[secret]", text)


# ---- tokens


def test_tokens_equal_the_tokenizers_library(spark):
    tokenizers = pytest.importorskip("tokenizers")
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder of tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rng = np.random.default_rng(1)
    letters = list("aaabbb  \n\t\x85\x1c'stre.!?-_19²½éßДж中あ👍") + ["<|endoftext|>", "'ll", " the"]
    texts = ["", None, "a" * 5001, " " * 3000, "ab" * 4000, *("".join(rng.choice(letters, n)) for n in rng.integers(0, 60, 2000))]
    docs = frame(spark, [(i, t, None) for i, t in enumerate(texts)])
    got = {r.doc_id: tuple(r)[1:] for r in token_counts.count_tokens(docs, path).collect()}
    library = tokenizers.Tokenizer.from_file(path)
    for i, t in enumerate(texts):
        n = len(library.encode(t or "", add_special_tokens=False).ids)
        assert got[i] == (len((t or "").encode()), n, n > 512), repr(t)


# ---- toxicity


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_automaton_finds_words_within_one_edit():
    terms = ["dolt", "nitwit", "knucklehead", "grö*"]
    rng = np.random.default_rng(2)
    words = {"".join(rng.choice(list("nitwdolkgröß"), n)) for n in rng.integers(1, 9, 3000)}
    words |= {t[:i] + c + t[i + d :] for t in terms[:3] for i in range(len(t) + 1) for c in ("", "x", "t") for d in (0, 1)} - {""}
    words = sorted(words)
    got = {i: hit for i, hit in toxicity.Automaton(terms).hits(words)}
    for i, w in enumerate(words):
        exact = [k for k, t in enumerate(terms) if w == t or (t.endswith("*") and w.startswith(t[:-1]))]
        near = [k for k, t in enumerate(terms[1:3], 1) if edits(w, t) == 1]
        assert got.get(i) == ((exact[0], "exact") if exact else (near[0], "near") if near else None), w


def test_stems_are_found_misspelled():
    terms = ["knuckle*", "nitwit*", "nitwit", "dolt*"]
    rng = np.random.default_rng(6)
    bodies = [t.removesuffix("*") for t in terms]
    words = {b[:i] + c + b[i + d :] + end for b in bodies for i in range(len(b) + 1) for c in ("", "x", "t") for d in (0, 1) for end in ("", "head", "s")}
    words = sorted(words | {"".join(rng.choice(list("nitwkucle"), n)) for n in rng.integers(1, 10, 3000)} - {""})
    got = dict(toxicity.Automaton(terms).hits(words))
    for i, w in enumerate(words):
        exact = [k for k in (0, 1, 3) if w.startswith(bodies[k])]
        near = [k for k in (0, 1) if any(w[n] == bodies[k][-1] and edits(w[:n], bodies[k][:-1]) == 1 for n in range(len(w)))]
        near += [1] * (edits(w, "nitwit") == 1)
        assert got.get(i) == ((exact[0], "exact") if exact else (near[0], "near") if near else None), w


def test_evidence_alone_bounds_the_lexicon():
    words = [f"{a}{b}{c}" for a in "bdfgklmnp" for b in "aeiou" for c in ("rst", "lmp", "nkt", "xyz", "wvu", "qqq", "hhh")]
    rows = [(w, 50, 0) for w in words] + [("stupid*", 90, 0), ("stupidly", 40, 0), ("rare", 1, 0)]
    assert set(toxicity.choose_terms(rows, 1000, 1000)) == {*words, "stupid*", "stupidly"}


def test_rare_terms_with_evidence_are_counted():
    assert toxicity.fewest_texts(6000, 6000) <= 20
    for n_toxic, n_clean in ((45, 300), (6000, 6000), (6000, 200)):
        least = toxicity.fewest_texts(n_toxic, n_clean)
        assert toxicity.choose_terms([("term", least, 0)], n_toxic, n_clean) == ["term"]
        assert toxicity.choose_terms([("term", least - 1, 0)], n_toxic, n_clean) == []


def test_toxicity_is_learned_and_quotation_weighs_less(spark):
    rng = np.random.default_rng(4)
    filler = [f"{a}{b}{c}" for a in ("ba", "lo", "mi", "te") for b in ("ru", "so", "ni") for c in ("", "k", "ra", "lep")]
    rows, labels = [], []
    for i in range(600):  # made up for the test: one text in five holds the word
        words = rng.choice(filler, 40).tolist()
        if i % 5 == 0:
            words.insert(int(rng.integers(0, 40)), "nitwit")
        rows.append((i, " ".join(words), "s"))
        labels.append((i, int(i % 5 == 0)))
    docs = frame(spark, rows)
    model = toxicity.fit_toxicity(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
    scored = toxicity.add_toxicity(docs, model).collect()
    assert all((r.toxicity >= toxicity.THRESHOLD) == (r.doc_id % 5 == 0) for r in scored)
    plain, misspelled, quoted, clean, empty = model.score(["you nitwit", "you nittwit", 'he said "nitwit" once', "you baru", ""])
    assert plain > misspelled > clean and plain > quoted and empty == clean
    nothing = toxicity.fit_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity.add_toxicity(frame(spark, [(1, None, None)]), nothing).first().toxicity <= 0.5
