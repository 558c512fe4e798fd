"""Extract the main text of web pages with wrappers inferred from each host's pages.

A wrapper is a union-free regular expression over a page's tags and text slots.
Pages of a host are folded, so that repeated groups become one, and the folded
forms are aligned one after another: what they share stays, what only some have
becomes optional. Where their texts differ, the wrapper has a slot for content; where all agree, the text is part of the template. The
element whose slots hold the most content is the article. Its template texts are left out, but for headings
that introduce content. Tasks fold pages and count equal forms first, so the
inference of even the largest host sees a few different forms, not its pages.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass, field
from difflib import SequenceMatcher
from html import unescape
from itertools import chain
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from optrisk.llm.tables import read_table, written
from optrisk.llm.text_arrays import slices

#: Comments, elements without markup inside, tags, and a tag that the page's end cuts off.
TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)"""
    r"""|<(?P<raw>script|style|noscript|template|iframe|svg|textarea|title)\b[^>]*+>.*?(?:</(?P=raw)\s*>|\Z)"""
    r"""|<(?P<end>/?)(?P<name>[a-z][^\s/>]*+)(?P<more>(?:"[^"]*"|'[^']*'|[^"'>])*+)>"""
    r"""|<[a-z/!?][^>]*(?:>|\Z)""",
    re.S | re.I,
)
NAMED = re.compile(r"""\b(?:class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

NUMBER_OR_MARK = re.compile(r"\d+|[^\w\s:-]")

#: Elements that do not interrupt a line of text.
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Elements whose end tags are optional or that have none: they separate blocks but do not nest here.
FLAT = frozenset("p li dt dd tr td th br hr input link meta option source col html head body thead tbody tfoot".split())
#: Elements, and words in class, id or role, that mark what does not belong to the article.
ASIDE = frozenset("nav header footer aside form menu dialog button select".split())
ASIDE_WORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer header "
    "menu nav navbar navigation newsletter notice popup promo related share sharing sidebar social sponsor sponsored subscribe".split()
)
ARTICLE = ("article", "main", "articlebody")
LONGEST_GROUP = 8
#: So many different pages must agree in a slot's text before it counts as template and not as chance.
TEMPLATE_PAGES = 10

#: Elements whose text names what follows.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6 dt th caption legend summary figcaption".split())


@dataclass
class Slot:
    """A place for text: its characters on all pages, the least and greatest checksum of a page's text, and where it stands.

    ``pages`` counts different pages. A place is the open elements, then the paragraph, list item or the like.
    """

    size: int
    low: int
    high: int
    pages: int = 1
    places: set[tuple[str, ...]] = field(default_factory=set)

    def add(self, other: Slot) -> None:
        self.size += other.size
        self.low, self.high = min(self.low, other.low), max(self.high, other.high)
        self.pages += other.pages
        self.places |= other.places

    @property
    def is_template(self) -> bool:
        return self.low == self.high and self.pages >= TEMPLATE_PAGES

    @property
    def is_heading(self) -> bool:
        return all((p[-1] or p[-2] if len(p) > 1 else p[-1]).split(".")[0] in HEADINGS for p in self.places)


@dataclass
class Part:
    """A group of the wrapper's symbols, with the slots among them."""

    symbols: tuple[str, ...]
    repeated: bool
    optional: bool
    slots: list[Slot]


def element(name: str, attributes: str) -> str:
    """An element's symbol: its name with its class, id and role."""
    named = " ".join(filter(None, (x for m in NAMED.finditer(attributes) for x in m.groups()))) if attributes else ""
    # Numbers differ from page to page, and the symbols' separators must not stand in names.
    return ".".join([name, *NUMBER_OR_MARK.sub("0", named.lower()).split()]) if named else name


def is_aside(symbol: str) -> bool:
    name, *words = symbol.split(".")
    return name in ASIDE or any(w in ASIDE_WORDS for word in words for w in re.split(r"[-_]", word))


def walk(page: str) -> Iterator[tuple[str, str]]:
    """``("text", ...)``, ``("break", symbol)`` for a block's border, ``("open", symbol)`` and ``("close", name)`` in page order."""
    at = 0
    for m in TOKEN.finditer(page):
        if m.start() > at:
            yield "text", page[at : m.start()]
        at = m.end()
        if not m["name"]:
            continue
        name = m["name"].lower()
        if name == "br":
            yield "text", " "
        elif name in FLAT:
            if not m["end"]:
                yield "break", element(name, m["more"])
        elif name not in INLINE:
            yield ("close", name) if m["end"] else ("open", element(name, m["more"]))
    if at < len(page):
        yield "text", page[at:]


def skeleton(page: str) -> tuple[list[str], list[tuple[int, int]]]:
    """The page's symbols, ``#`` for a text slot, and each slot's characters and checksum."""
    symbols, slots = [], []
    for kind, value in walk(page):
        if kind != "text":
            symbols.append("/" + value if kind == "close" else value)
        elif text := value.strip():
            if not symbols or symbols[-1] != "#":
                symbols.append("#")
                slots.append((0, 0))
            size, said = slots[-1]
            slots[-1] = (size + len(value), crc32(text.encode("utf-8", "replace"), said))
    return symbols, slots


def fold(symbols: list[str], slots: list[tuple[int, int]]) -> tuple[str, list[tuple[int, int]]]:
    """The symbols with each repeated group once, marked ``+``, and the characters and checksum per remaining slot.

    Groups are separated by spaces and the symbols within one by commas.
    """
    groups, totals, at, slot = [], [], 0, 0
    while at < len(symbols):
        n = times = 1
        for length in range(1, LONGEST_GROUP + 1):
            group = symbols[at : at + length]
            again = 1
            while symbols[at + again * length : at + (again + 1) * length] == group:
                again += 1
            if again > 1:
                n, times = length, again
                break
        group = symbols[at : at + n]
        width = group.count("#")
        for i in range(width):
            same = slots[slot + i : slot + width * times : width]
            said = same[0][1] if times == 1 else crc32(repr([x for _, x in same]).encode())
            totals.append((sum(x for x, _ in same), said))
        groups.append(",".join(group) + ("+" if times > 1 else ""))
        at, slot = at + n * times, slot + width * times
    return " ".join(groups), totals


def parts_of(folded: str, slots: list[Slot], repeated: set[str]) -> list[Part]:
    """The folded form in parts. A group that repeats on other pages is one part even where it stands once."""
    symbols = [(g.removesuffix("+"), g.endswith("+")) for g in folded.split(" ") if g]
    parts, at, rest = [], 0, iter(slots)
    stack: list[str] = []
    flat = ""

    def add(group: tuple[str, ...], more: bool) -> None:
        nonlocal flat
        own = []
        for symbol in group:
            if symbol == "#":
                own.append(next(rest))
                own[-1].places.add((*stack, flat))
            elif symbol.split(".")[0] in FLAT:
                flat = symbol
            else:
                flat = ""
                track(stack, symbol)
        parts.append(Part(group, more, False, own))

    while at < len(symbols):
        for length in range(min(LONGEST_GROUP, len(symbols) - at), 1, -1):
            group = ",".join(s for s, _ in symbols[at : at + length])
            if group in repeated and not any(r for _, r in symbols[at : at + length]):
                add(tuple(group.split(",")), True)
                at += length
                break
        else:
            add(tuple(symbols[at][0].split(",")), symbols[at][1])
            at += 1
    return parts


def align(wrapper: list[Part], page: list[Part]) -> list[Part]:
    """The wrapper widened to match the page too: parts that only one of them has become optional."""
    merged = []
    matcher = SequenceMatcher(None, [p.symbols for p in wrapper], [p.symbols for p in page], autojunk=False)
    for same, a, b, c, d in matcher.get_opcodes():
        if same == "equal":
            for x, y in zip(wrapper[a:b], page[c:d], strict=True):
                for slot, other in zip(x.slots, y.slots, strict=True):
                    slot.add(other)
                merged.append(Part(x.symbols, x.repeated or y.repeated, x.optional, x.slots))
        else:
            merged += [Part(x.symbols, x.repeated, True, x.slots) for x in wrapper[a:b] + page[c:d]]
    return merged


def infer_wrapper(forms: dict[str, list[Slot]]) -> tuple[str, str, list[tuple[str, ...]]]:
    """The wrapper of folded forms with their slots, the symbol of the element with the article, and the places of template text.

    That element is an article or main element if the wrapper has one with content, otherwise the one
    whose own slots hold the most content outside menus and the like; empty if there is none.
    """
    repeated = {g[:-1] for form in forms for g in form.split(" ") if g.endswith("+") and "," in g}
    wrapper: list[Part] = []
    for form in sorted(forms, key=lambda f: (-sum(s.size for s in forms[f]), f)):
        parts = parts_of(form, forms[form], repeated)
        wrapper = align(wrapper, parts) if wrapper else parts
    template: set[tuple[str, ...]] = set()
    content: set[tuple[str, ...]] = set()
    volume: Counter = Counter()
    introduces = False  # whether the text that follows is content
    for slot in (s for part in reversed(wrapper) for s in reversed(part.slots)):
        if slot.is_template and not (slot.is_heading and introduces):
            template |= slot.places
            introduces = False
            continue
        introduces = True
        content |= slot.places
        for *stack, _ in slot.places:
            if not any(map(is_aside, stack)):
                volume[stack[-1] if stack else ""] += slot.size / len(slot.places)
                for outer in {s for s in stack if not set(s.split(".")).isdisjoint(ARTICLE)}:
                    volume["article", outer] += slot.size / len(slot.places)
    named = sorted((-n, key[1]) for key, n in volume.items() if isinstance(key, tuple))
    others = sorted((-n, key) for key, n in volume.items() if isinstance(key, str))
    shown = [(",".join(p.symbols), p.repeated, p.optional) for p in wrapper]
    text = " ".join(f"({b}){'*' if r and o else '+' if r else '?'}" if r or o else b for b, r, o in shown)
    return text, (named or others or [(0, "")])[0][1], sorted(template - content)


def track(stack: list[str], symbol: str) -> None:
    """Keep the open elements current."""
    if symbol.startswith("/"):
        open_at = [i for i, s in enumerate(stack) if s.split(".")[0] == symbol[1:]]
        if open_at:
            del stack[open_at[-1] :]
    elif symbol not in FLAT:
        stack.append(symbol)


def blocks(tokens: Iterable[tuple[str, str]]) -> Iterator[tuple[tuple[str, ...], str]]:
    """Each block's slot and text. The slot is the open elements, then the paragraph, list item or the like."""
    line: list[str] = []
    stack: list[str] = []
    flat = ""
    for kind, value in chain(tokens, [("break", "")]):
        if kind == "text":
            line.append(unescape(value) if "&" in value else value)
            continue
        text = " ".join("".join(line).split())
        line.clear()
        if text:
            yield (*stack, flat), text
        flat = value if kind == "break" else ""
        if kind != "break":
            track(stack, "/" + value if kind == "close" else value)


def main_text(page: str, article: str, template: Collection[str] = ()) -> str:
    """The text in the element ``article`` without menus and the like, blocks joined by an empty line.

    The whole page counts if ``article`` is empty or the page has no such element. ``template`` names the
    places of template text, their elements joined by spaces; they are left out.
    """
    tokens = list(walk(page))
    everywhere = not article or ("open", article) not in tokens
    texts = []
    for slot, text in blocks(tokens):
        stack = slot[:-1]
        within = stack if everywhere else stack[stack.index(article) + 1 :] if article in stack else None
        if within is not None and not any(map(is_aside, within)) and not (template and " ".join(slot) in template):
            texts.append(text)
    return "\n\n".join(texts)


def infer_wrappers(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """``host, wrapper, article, template`` for every host, as ``infer_wrapper`` returns them."""

    def form(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: dict[tuple[str, str], tuple[list[Slot], set[int]]] = {}
            for host, page in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                folded, slots = fold(*skeleton(page))
                now = [Slot(size, said, said) for size, said in slots]
                known, different = seen.setdefault((host, folded), (now, set()))
                if known is not now:
                    for slot, other in zip(known, now, strict=True):
                        slot.add(other)
                different.add(crc32(repr(slots).encode()))
            rows = [
                {
                    "host": h,
                    "form": f,
                    "slots": [{"size": s.size, "low": s.low, "high": s.high} for s in slots],
                    "pages": sorted(different)[:TEMPLATE_PAGES],  # enough to tell that there are as many
                }
                for (h, f), (slots, different) in seen.items()
            ]
            yield pa.RecordBatch.from_pylist(rows, pa.schema(kinds))

    def infer(rows: pa.Table) -> pa.Table:
        forms = {r["form"]: [Slot(**s, pages=r["n"]) for s in r["slots"]] for r in rows.to_pylist()}
        wrapper, article, template = infer_wrapper(forms)
        host, places = rows["host"][0].as_py(), [" ".join(p) for p in template]
        result = {"host": host, "wrapper": wrapper, "article": article, "template": places}
        strings = [(c, pa.string()) for c in ("host", "wrapper", "article")]
        return pa.Table.from_pylist([result], pa.schema([*strings, ("template", pa.list_(pa.string()))]))

    figures = [(c, pa.int64()) for c in ("size", "low", "high")]
    kinds = [("host", pa.string()), ("form", pa.string()), ("slots", pa.list_(pa.struct(figures))), ("pages", pa.list_(pa.int64()))]
    texts = pages.select(host_of(F.col(url)).alias("host"), F.coalesce(html, F.lit("")).alias("html"))
    schema = "host string, form string, slots array<struct<size:long,low:long,high:long>>, pages array<long>"
    forms = written(texts.mapInArrow(form, schema), "page-forms")
    different = forms.select("host", "form", F.explode("pages").alias("page")).groupBy("host", "form").agg(F.count_distinct("page").alias("n"))
    each = forms.select("host", "form", F.posexplode_outer("slots").alias("at", "slot")).groupBy("host", "form", "at")
    summed = each.agg(F.sum("slot.size").alias("size"), F.min("slot.low").alias("low"), F.max("slot.high").alias("high"))
    in_order = F.array_sort(F.collect_list(F.when(F.col("at").isNotNull(), F.struct("at", "size", "low", "high"))))
    slots = F.transform(in_order, lambda s: F.struct(s["size"], s["low"], s["high"]))
    distinct = summed.groupBy("host", "form").agg(slots.alias("slots")).join(different, ["host", "form"])
    return distinct.groupBy("host").applyInArrow(infer, "host string, wrapper string, article string, template array<string>")


def host_of(url: Column) -> Column:
    """The host name; empty for null and for what is no address."""
    return F.coalesce(F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1), F.lit(""))


def extract_main_text(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """``page_id, url, text, n_chars``: the main text of each row's whole page.

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined by an empty line. Null and empty pages have an
    empty text. Pages without a host share one wrapper. Other columns are not read.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column(2)):
                part = batch.slice(a, b - a)
                texts = [main_text(p, w or "", t or ()) for p, w, t in zip(*(c.to_pylist() for c in part.columns[2:]), strict=True)]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    wrappers = written(infer_wrappers(pages, url, html), "wrappers").select("host", "article", "template")
    kind = pages.schema[page_id].dataType.simpleString()
    rows = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), F.coalesce(html, F.lit("")).alias("html"))
    joined = rows.withColumn("host", host_of(F.col("url"))).join(wrappers, "host", "left")
    texts = joined.select("page_id", "url", "html", "article", "template").mapInArrow(extract, f"page_id {kind}, url string, text string")
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of all ``pages``."""
    return extract_main_text(read_table(spark, data_dir, "pages"))
