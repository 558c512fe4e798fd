"""Find secrets in texts, and tell live ones from examples by who else holds them.

Matches of three patterns are always reported. Beyond them, other values that
look random are candidates; their hashes are counted over the corpus by distinct
repositories and owners. A value in many repositories is a copied example, and several owners need
fewer of them to show it than one does; any other is reported as a credential in use. Everything runs as
Spark SQL expressions. Distinct owners are found before they are counted, so a value copied a
million times costs a row per owner and task.

A checksum list can hold many thousand matches. Only their lengths and hashes leave a text, as rows, and
windows add up the places; so the work grows in proportion to the matches.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from optrisk.llm.tables import read_table, written


@dataclass(frozen=True)
class Pattern:
    kind: str
    regex: str
    group: int  # the part that is the secret
    min_length: int  # of that part
    cue: str  # every text with a match matches this cheaper pattern


PATTERNS = (
    Pattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
        r"(?i)passw|secret|token|api_?key",
    ),
    Pattern("access", r"AKIA[A-Z0-9]+", 0, 16, "AKIA"),
    Pattern("hex", r"[0-9a-f]{32,}", 0, 32, r"[0-9a-f]{32}"),
)
#: Values that may be secrets without a pattern of their own: long, with a digit, an upper-case and a lower-case letter.
CANDIDATE = Pattern("owned", r"[A-Za-z0-9+/_=-]{20,}", 0, 20, r"[A-Za-z0-9+/_=-]{20}")
#: A value that so many owners hold at most may be one that they use throughout their own work.
MAX_OWNERS = 1
#: A value in more repositories is a copied example: of so few owners, and of more.
MAX_OWN_REPOSITORIES = 100
MAX_SHARED_REPOSITORIES = 5
MASK = "[secret]"

_ORDER = [p.kind for p in PATTERNS] + [CANDIDATE.kind]


def matches(text: Column, pattern: Pattern) -> Column:
    """``kind, gap, length, gap_bytes, bytes, value_hash`` of each match, in order.

    ``gap`` is the text between the match before and this one, in code points. ``value_hash`` is null if the
    secret part is too short or, for candidates, does not look random.
    """
    expression = F.lit(pattern.regex)
    parts = F.arrays_zip(
        F.split(text, pattern.regex, -1).alias("gap"),
        F.regexp_extract_all(text, expression, F.lit(0)).alias("whole"),
        F.regexp_extract_all(text, expression, F.lit(pattern.group)).alias("value"),
    )

    def measure(part: Column) -> Column:
        value = part["value"]
        fits = F.length(value) >= pattern.min_length
        if pattern is CANDIDATE:
            fits &= value.rlike("[0-9]") & value.rlike("[a-z]") & value.rlike("[A-Z]")
        return F.struct(
            F.lit(pattern.kind).alias("kind"),
            F.length(part["gap"]).alias("gap"),
            F.length(part["whole"]).alias("length"),
            F.octet_length(part["gap"]).alias("gap_bytes"),
            F.octet_length(part["whole"]).alias("bytes"),
            F.when(fits, F.sha2(value, 256)).alias("value_hash"),
        )

    return F.when(text.rlike(pattern.cue), F.transform(parts, measure)).otherwise(F.array().cast(_MATCHES))


_MATCHES = "array<struct<kind:string,gap:int,length:int,gap_bytes:int,bytes:int,value_hash:string>>"


def joined(spans: Column) -> Column:
    """The spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_ownership(held: DataFrame) -> DataFrame:
    """``value_hash, owners, repositories``: how many distinct ones hold each value.

    ``held`` has a row per occurrence with ``value_hash, owner, repository``; null is an owner, or repository, of its own.
    """
    once = held.select("value_hash", "owner", "repository").distinct()
    by_owner = once.groupBy("value_hash", "owner").agg(F.count(F.lit(1)).alias("n"))
    return by_owner.groupBy("value_hash").agg(F.count(F.lit(1)).alias("owners"), F.sum("n").alias("repositories"))


def scan_secrets(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    repository: str = "doc_id",
    owner: str = "source",
    max_owners: int = MAX_OWNERS,
    max_own: int = MAX_OWN_REPOSITORIES,
    max_shared: int = MAX_SHARED_REPOSITORIES,
) -> DataFrame:
    """The secrets in each row's whole text.

    One row per input row: ``doc_id``, ``text_hash`` (xxHash of the text),
    ``base`` and ``found``, arrays with the ``start, end, kind, value_hash`` of each span, in order: the matches of the patterns,
    and these with the other values in use; and ``n_live`` and ``n_copied``, the values in use and the
    copied ones. A value is in use if at most ``max_shared`` repositories hold it, or ``max_own`` if these
    have at most ``max_owners`` owners. A null text is empty.
    Only hashes of values leave the texts. Other columns are not read.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    scanned = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(doc_id).alias("doc_id"),
        F.xxhash64(body).alias("text_hash"),
        F.col(repository).cast("string").alias("repository"),
        F.col(owner).cast("string").alias("owner"),
        F.concat(*(matches(body, p) for p in (*PATTERNS, CANDIDATE))).alias("matches"),
    )
    scanned = written(scanned, "secrets")
    so_far = Window.partitionBy("row", "kind").orderBy("pos")
    placed = (
        scanned.select("row", "repository", "owner", F.posexplode("matches").alias("pos", "match"))
        .select("row", "repository", "owner", "pos", "match.*")
        .withColumn("end", F.sum(F.col("gap") + F.col("length")).over(so_far).cast("int"))
        .withColumn("last_byte", F.sum(F.col("gap_bytes") + F.col("bytes")).over(so_far))
        .where("value_hash is not null")
        .withColumn("start", F.col("end") - F.col("length"))
        .withColumn("first_byte", F.col("last_byte") - F.col("bytes"))
    )
    placed = written(placed, "secret-places")
    in_use = F.col("repositories") <= F.when(F.col("owners") <= max_owners, max_own).otherwise(max_shared)
    judged = placed.join(count_ownership(placed), "value_hash").withColumn("live", in_use)
    is_base = F.col("kind") != CANDIDATE.kind
    reported = is_base | F.col("live")
    rank = F.create_map(*(F.lit(x) for i, k in enumerate(_ORDER) for x in (k, i)))[F.col("kind")]
    in_order = Window.partitionBy("row").orderBy("start", "rank")
    before, until_here = (in_order.rowsBetween(Window.unboundedPreceding, at) for at in (-1, 0))
    judged = (
        judged.withColumn("rank", rank)
        .withColumn("covered", F.coalesce(F.max(F.when(is_base, F.col("end"))).over(until_here) >= F.col("end"), F.lit(False)))
        .withColumn("clear_from", F.coalesce(F.max(F.when(reported, F.col("last_byte"))).over(before), F.lit(0).cast("long")))
    )
    span = F.struct("start", "rank", "end", "kind", "value_hash", "clear_from", "first_byte", "last_byte")
    per_row = judged.groupBy("row").agg(
        F.array_sort(F.collect_list(F.when(is_base, span))).alias("base"),
        F.array_sort(F.collect_list(F.when(is_base | (F.col("live") & ~F.col("covered")), span))).alias("found"),
        F.count(F.when(F.col("live"), 1)).alias("n_live"),
        F.count(F.when(~F.col("live"), 1)).alias("n_copied"),
    )
    none = F.array().cast(per_row.schema["found"].dataType)
    return scanned.join(per_row, "row", "left").select(
        "doc_id",
        "text_hash",
        *(F.coalesce(spans, none).alias(spans) for spans in ("base", "found")),
        *(F.coalesce(n, F.lit(0).cast("long")).alias(n) for n in ("n_live", "n_copied")),
    )


def masked(text: Column, spans: Column) -> Column:
    """``text`` with ``MASK`` in place of each of the ``found`` spans; overlapping ones become one."""

    def cut(data: Column) -> Column:
        # Bytes are cut out at once, whereas code points would be counted from the start for every piece.
        apart = F.filter(spans, lambda s: s["first_byte"] >= s["clear_from"])
        clear = F.transform(apart, lambda s: F.substring(data, s["clear_from"].cast("int") + 1, (s["first_byte"] - s["clear_from"]).cast("int")))
        rest = F.array_max(F.transform(spans, lambda s: s["last_byte"])).cast("int")
        pieces = F.concat(clear, F.array(F.substring(data, rest + 1, F.octet_length(data))))
        return F.array_join(F.transform(pieces, lambda piece: piece.cast("string")), MASK)

    return F.transform(F.array(text.cast("binary")), cut)[0]


def mask_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", owner: str = "source") -> DataFrame:
    """``docs`` with every secret that ``scan_secrets`` finds masked in ``text``. Rows and other columns stay as they are."""
    # Texts without a cue hold no secret and are not shuffled.
    cues = [F.col(text).rlike(p.cue) for p in (*PATTERNS, CANDIDATE)]
    suspect = F.coalesce(cues[0] | cues[1] | cues[2] | cues[3], F.lit(False))
    found = scan_secrets(docs.where(suspect), doc_id, text, doc_id, owner).where(F.size("found") > 0)
    found = written(found.groupBy("doc_id", "text_hash").agg(F.max("found").alias("found")), "secrets-to-mask")
    suspects = docs.where(suspect)
    same = suspects[doc_id].eqNullSafe(found["doc_id"]) & (F.xxhash64(suspects[text]) == found["text_hash"])
    changed = F.when(found["found"].isNull(), suspects[text]).otherwise(masked(suspects[text], found["found"]))
    known = suspects.join(found, same, "left").select(*(changed.alias(c) if c == text else suspects[c] for c in docs.columns))
    return docs.where(~suspect).union(known)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets in ``documents``: counts per pattern, a digest of the pattern matches, and all spans."""
    found = scan_secrets(read_table(spark, data_dir, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id",
        *(count(p.kind).alias(f"n_{p.kind}") for p in PATTERNS),
        F.sha2(joined(F.col("base")), 256).alias("base_sha256"),
        joined(F.col("found")).alias("spans"),
        "n_live",
        "n_copied",
    )
