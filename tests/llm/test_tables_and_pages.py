"""Operators on vectors, pages and sources against plain Python versions."""

from __future__ import annotations

import base64
import gzip
import hashlib

import numpy as np

import corpus_pipeline
from optrisk.llm import embeddings, html_text, mixing, warc


def test_vector_links_match_all_pairs(spark):
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(9, 8))
    vectors = np.concatenate([centres[rng.integers(0, 9, 400)] + rng.normal(scale=0.25, size=(400, 8)), np.repeat(centres[:1], 150, 0)])
    labels = [int(x) if x < 3 else None for x in rng.integers(0, 4, len(vectors))]
    rows = [(i, v.tolist(), lab) for i, (v, lab) in enumerate(zip(vectors, labels, strict=True))]
    rows += [(900, None, 1), (901, [0.0] * 8, 1), (902, [1.0, None] + [0.0] * 6, 1), (903, [float("nan")] + [1.0] * 7, 1), (904, [1.0, 2.0], 1)]
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    same = np.array([[a is not None and a == b for b in labels] for a in labels])
    linked = (unit @ unit.T >= 0.93) & same
    np.fill_diagonal(linked, False)
    root = np.arange(len(vectors))
    for _ in range(len(vectors)):
        low = np.array([min([root[i], *root[linked[i]]]) for i in range(len(root))])
        if (low == root).all():
            break
        root = low
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    df = df.union(df.where("vec_id % 50 = 0"))  # repeated rows count once
    for block_rows in (1000, 30):
        got = {r.vec_id: tuple(r)[1:] for r in embeddings.near_duplicate_vectors(df, block_rows=block_rows).collect()}
        for i in range(len(vectors)):
            assert got[i] == (linked[i].sum(), root[i], root[i] == i)
        assert all(got[i] == (0, i, True) for i in range(900, 905))
    assert embeddings.near_duplicate_vectors(df.selectExpr("*", "1 AS size", "2 AS cell").limit(0)).count() == 0


def test_archives_give_back_every_page(spark, scratch):
    rng = np.random.default_rng(8)
    pages = [(i, f"http://h/{i}", f"<p>Ü {i % 40} " + "x" * int(rng.integers(0, 3000))) for i in range(300)]
    pages += [(400 + i, None, "same page") for i in range(100)] + [(600, "u", None), (601, "u", "")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    warc.write_warc(df, f"{scratch}/archive")
    first: dict = {}
    expected = []
    for i, _, html in pages:
        data = (html or "").encode()
        original = first.setdefault(data, i)
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        stored = original == i
        expected.append((i, "response" if stored else "revisit", len(data), digest, None if stored else original, data if stored else None))
    for range_bytes in (1 << 24, 777):  # records that cross many borders
        got = warc.read_warc(spark, f"{scratch}/archive", range_bytes).drop("uri", "record_id", "refers_to_id").collect()
        assert sorted(tuple(r)[:5] + (None if r.payload is None else bytes(r.payload),) for r in got) == expected
    warc.write_warc(df.limit(0), f"{scratch}/empty")
    assert warc.read_warc(spark, f"{scratch}/empty").count() == 0


def test_archives_of_other_writers_are_read(spark, scratch):
    # Records as other tools write them, made up for the test: few headers, other digests, one member for the whole file's info.
    def member(*head, block=b""):
        lines = "".join(f"{h}\r\n" for h in ("WARC/1.0", *head, f"Content-Length: {len(block)}"))
        return gzip.compress(lines.encode() + b"\r\n" + block + b"\r\n\r\n")

    page = b"HTTP/1.0 200 OK\r\n\r\n<p>\r\n\r\nhi"
    records = [
        member("WARC-Type: warcinfo", "WARC-Record-ID: <urn:uuid:0>", block=b"software: x"),
        member("WARC-Type: response", "WARC-Record-ID: <urn:uuid:1>", block=page),
        member("warc-type:response", "warc-record-id:<urn:uuid:2>", "WARC-Payload-Digest: md5:abc", block=page),
        member("WARC-Type: revisit", "WARC-Record-ID: <urn:uuid:3>", "WARC-Refers-To: <urn:uuid:1>"),
    ]
    with open(f"{scratch}/other.warc.gz", "wb") as out:
        out.write(b"".join(records))
    got = sorted(warc.read_warc(spark, scratch, range_bytes=100).collect(), key=lambda r: r.record_id)
    digest = base64.b32encode(hashlib.sha1(b"<p>\r\n\r\nhi").digest()).decode()
    assert [(r.record_id[-2], r.page_id, r.payload_bytes, r.payload_digest, r.refers_to_id) for r in got] == [
        ("1", None, 9, digest, None),
        ("2", None, 9, "md5:abc", None),
        ("3", None, None, None, "<urn:uuid:1>"),
    ]


def test_main_text(spark):
    page = (
        "<!DOCTYPE html><html><head><title>T</title><script>var x='</p><article>'</script></head><body><nav><ul><li><a href=/>Home</a></ul></nav>"
        "<!-- no --><div class='cookie-notice'>Accept</div><article><h1>A &amp; B</h1><p>One <b>two</b>\n  three<br>four<p>Caf&eacute; &lt;x&gt;"
        "<div class=ad>Buy</div><aside>See also</aside><form>Mail<input></form>{more}</article><section class=comments><p>First!</p></section><footer>(c)</footer></body></html>"
    )
    rows = [(i, "https://a.example/x", page.replace("{more}", f"<p>Part {i}</p>" * i)) for i in range(4)]
    rows += [(10, "https://b.example/", "<div id=story><p>Long story of the day.</p></div><div class=menu>Home</div>"), (11, None, None), (12, "x", ""), (13, "x", "plain <b")]
    got = {r.page_id: r for r in html_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    for i in range(4):
        assert got[i].text == "\n\n".join(["A & B", "One two three four", "Café <x>", *[f"Part {i}"] * i])
    assert got[10].text == "Long story of the day." and got[10].n_chars == 22
    assert [got[i].text for i in (11, 12, 13)] == ["", "", "plain"]


def test_text_that_all_pages_of_a_host_share_is_no_content(spark):
    page = "<article><h1>Titel {0}</h1><p>Text {0}<p class=hinweis>Jetzt abonnieren<div class=werbung><p>Kauf!<p>Billig!</div></article>"
    rows = [(i, "https://c.example/", page.format(i)) for i in range(30)]
    rows += [(100 + i, "https://d.example/", page.format(0)) for i in range(30)]  # copies of one page tell nothing
    got = {r.page_id: r.text for r in html_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    copied = "Titel 0\n\nText 0\n\nJetzt abonnieren\n\nKauf!\n\nBillig!"
    assert got == {i: f"Titel {i}\n\nText {i}" if i < 100 else copied for i, _, _ in rows}


def test_headings_that_introduce_content_stay_on_hosts_of_any_size(spark):
    page = (
        "<div class=top>Kochen heute</div><div id=post-{0}><h1>Kuchen {0}</h1><h2>Zutaten</h2><ul><li>{0} Eier<li>Mehl</ul>"
        "<div class=werbung><h3>Kauf!</h3><p>Billig!</div><h2>Zubereitung</h2><p>Alles {0} Minuten lang sehr gut verrühren</div>"
    )
    hosts = {"small": 9, "middle": 12, "large": 300}
    rows = [(i, f"https://{host}.example/", page.format(i)) for host, n in hosts.items() for i in range(n)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 AS host", "'x' AS template")
    for r in html_text.extract_main_text(table.union(table)).collect():
        advert = "Kauf!\n\nBillig!\n\n" if "small" in r.url else ""
        i = r.page_id
        assert r.text == f"Kuchen {i}\n\nZutaten\n\n{i} Eier\n\nMehl\n\n{advert}Zubereitung\n\nAlles {i} Minuten lang sehr gut verrühren"
    assert not html_text.extract_main_text(table.limit(0)).collect()


def test_a_very_long_page_is_read_whole(spark):
    body = "".join(f"<p class=c{i}>Satz {i}" for i in range(50_000))
    rows = [(1, "https://a.example/", f"<nav>Menu</nav><main>{body}</main>")]
    [row] = html_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert row.text == "\n\n".join(f"Satz {i}" for i in range(50_000))


def test_wrapper_marks_repeated_and_optional_parts():
    forms = {}
    for page in ("<article><h1>a</h1><p>b</article>", "<article><h1>a</h1><p>b<p>c</article>", "<article><h1>a</h1><p>b<p>c<section>d</section></article>"):
        form, slots = html_text.fold(*html_text.skeleton(page))
        forms[form] = [html_text.Slot(size, said, said) for size, said in slots]
    wrapper, article, template = html_text.infer_wrapper(forms)
    assert template == []
    assert article == "article"
    assert "(p,#)+" in wrapper and "(section)?" in wrapper


def test_mix_meets_its_targets(spark):
    rng = np.random.default_rng(9)
    rows = [(i, " ".join("w" * int(n)), s) for i, (n, s) in enumerate(zip(rng.integers(1, 90, 3000), rng.choice(["a", "b", "c", "é"], 3000, p=[0.6, 0.2, 0.15, 0.05]), strict=True))]
    rows += [(5000, None, "a"), (5001, "", None), (5002, "one two", None), (5003, "x", "tiny")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix_sources(df).collect()
    assert len(mixed) == len(rows)
    total = sum(r["size"] for r in mixed)
    targets = {r.source: (r.target, r.source_size) for r in mixed}
    assert abs(sum(t for t, _ in targets.values()) - total) < 1e-6
    assert all(t <= 3 * size + 1e-9 for t, size in targets.values())
    for source, (target, size) in targets.items():
        taken = sum(r.taken for r in mixed if r.source == source)
        assert abs(taken - target) <= max(2, 0.01 * size)
    assert all(r.taken % r["size"] == 0 and r.taken <= 3 * r["size"] if r["size"] else r.taken == 0 for r in mixed)
    again = mixing.mix_sources(df.repartition(7)).collect()
    assert sorted(map(tuple, again), key=str) == sorted(map(tuple, mixed), key=str)
    assert mixing.mix_sources(df.limit(0)).count() == 0


def test_small_sources_meet_their_targets_beside_a_large_one(spark):
    rng = np.random.default_rng(10)
    sources = ["large"] * 2500 + [f"s{i}" for i in range(12) for _ in range(100)]
    rows = [(i, "w " * int(n), s) for i, (n, s) in enumerate(zip(rng.integers(1, 400, len(sources)), sources, strict=True))]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    for source in set(sources):
        mine = [r for r in mixed if r.source == source]
        assert abs(sum(r.taken for r in mine) - mine[0].target) <= 0.002 * mine[0].source_size


def test_the_mix_keeps_rows_whose_ids_are_null_or_shared(spark):
    rows = [(None if i % 3 else 7, "w " * (i + 1), "ab"[i % 2]) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = corpus_pipeline.mix_sources(spark, docs, "").collect()
    assert all(r["size"] == len(r.text.split()) and r.taken % r["size"] == 0 and r.taken > 0 for r in got)
    assert len({r.text for r in got}) == len(got) and {r.doc_id for r in got} == {None, 7}
    taken = sorted((r["size"], r.taken) for r in mixing.mix_sources(docs).collect() if r.taken)
    assert sorted((r["size"], r.taken) for r in got) == taken
