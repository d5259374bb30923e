"""Find credentials in texts, and tell live ones from widely copied examples.

Three fixed patterns (assignments, access keys, long hex strings) always count.
Besides them, any long token that mixes letters and digits is a candidate. What
decides about a candidate is who owns it: its hash is counted over all texts by
distinct repositories and distinct owners. A token that many owners hold is an
example copied from documentation; one that stays with a few owners looks like a
live credential and is reported too.

Everything runs as DataFrame expressions. Positions of all matches come from running
sums over the lengths of the matches and of the texts between them.

Defined cases: a NULL text is empty and has no spans; NULL owners and
repositories count as one owner or repository each; repeated rows get the same
spans; an empty table gives an empty result; the caller's columns come back
unchanged, whatever their names.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kiln.llm.columns import fresh
from kiln.sources.workspace import freeze


@dataclass(frozen=True)
class Pattern:
    """A kind of secret: ``group`` of a match must have ``least`` characters."""

    kind: str
    regex: str
    group: int
    least: int


PATTERNS = (
    Pattern("assign", r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 6),
    Pattern("access", r"AKIA[A-Z0-9]+", 0, 20),
    Pattern("hex", r"[0-9a-f]{24,}", 0, 24),
)
#: Long tokens with letters and digits: secrets only if few owners hold them.
OWNED = Pattern("owned", r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*[0-9])(?=[0-9_-]*[A-Za-z])[A-Za-z0-9_-]{20,}", 0, 20)
CUTS = "array<struct<kind:string,fits:boolean,gap:int,size:int,gap_bytes:int,size_bytes:int,secret:string>>"
SPANS = (
    "array<struct<start:int,rank:int,kind:string,end:int,owners:bigint,repositories:bigint,live:boolean,"
    "first_byte:bigint,end_byte:bigint,clear_from:bigint>>"
)
MASKS = {True: "[SECRET]", False: "[EXAMPLE-SECRET]"}


def matches(text: Column, pattern: Pattern) -> Column:
    """All leftmost non-overlapping matches, in order: the secret, whether it passes,
    and the lengths of the match and of the text between it and the match before."""
    regex = F.lit(pattern.regex)
    whole = F.regexp_extract_all(text, regex, F.lit(0))
    secret = whole if pattern.group == 0 else F.regexp_extract_all(text, regex, F.lit(pattern.group))
    parts = F.arrays_zip(F.split(text, pattern.regex, -1).alias("gap"), whole.alias("whole"), secret.alias("secret"))
    cuts = F.transform(
        F.filter(parts, lambda p: p["whole"].isNotNull()),
        lambda p: F.struct(
            F.lit(pattern.kind).alias("kind"), (F.length(p["secret"]) >= pattern.least).alias("fits"),
            F.length(p["gap"]).alias("gap"), F.length(p["whole"]).alias("size"),
            F.octet_length(p["gap"]).alias("gap_bytes"), F.octet_length(p["whole"]).alias("size_bytes"), p["secret"].alias("secret"),
        ),
    )
    return F.when(text.rlike(pattern.regex), cuts).otherwise(F.array().cast(CUTS))


def scan_secrets(
    docs: DataFrame, text: str = "text", owner: str = "source", repository: str = "doc_id", max_owners: int = 2
) -> DataFrame:
    """One row per distinct (repository, text) that holds spans: ``repository``,
    ``text_hash`` and ``spans``, an array of kind, start, end, owners,
    repositories, live and places in bytes, by start and then kind as listed.

    Candidates outside the fixed patterns are spans only if at most
    ``max_owners`` owners hold them; the fixed patterns' spans always stay, and
    ``live`` tells whether few owners hold that secret. The work grows in step
    with the number of matches, also within one text."""
    body = F.coalesce(F.col(text), F.lit(""))
    cuts = F.concat(*[matches(body, p) for p in (*PATTERNS, OWNED)])
    held = docs.select(
        F.col(repository).alias("repository"), F.xxhash64(text).alias("text_hash"), F.col(owner).alias("owner"), cuts.alias("cuts")
    ).where(F.exists("cuts", lambda c: c["fits"]))
    held = freeze(held.withColumn("row", F.monotonically_increasing_id()), "secret-candidates")
    cut = held.select("row", "repository", "text_hash", "owner", F.posexplode("cuts").alias("turn", "cut")).select("*", "cut.*")
    so_far = Window.partitionBy("row", "kind").orderBy("turn").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    each = cut.withColumns(
        {
            "end": F.sum(F.col("gap") + F.col("size")).over(so_far).cast("int"),
            "end_byte": F.sum(F.col("gap_bytes") + F.col("size_bytes")).over(so_far),
            "secret_hash": F.sha2("secret", 256),
        }
    ).where("fits")
    named = each.select("secret_hash", F.struct("owner").alias("owner"), F.struct("repository").alias("repository"))
    owners = named.select("secret_hash", "owner").distinct().groupBy("secret_hash").agg(F.count("*").alias("owners"))
    places = named.select("secret_hash", "repository").distinct().groupBy("secret_hash").agg(F.count("*").alias("repositories"))
    rank = F.array_position(F.array(*[F.lit(p.kind) for p in (*PATTERNS, OWNED)]), F.col("kind")).cast("int")
    rated = each.join(owners.join(places, "secret_hash"), "secret_hash").select(
        "repository", "text_hash", (F.col("end") - F.col("size")).alias("start"), rank.alias("rank"), "kind", "end", "owners",
        "repositories", (F.col("owners") <= max_owners).alias("live"), (F.col("end_byte") - F.col("size_bytes")).alias("first_byte"), "end_byte",
    )
    found = _without_covered(rated.where((F.col("kind") != OWNED.kind) | F.col("live")).distinct())
    before = Window.partitionBy("repository", "text_hash").orderBy("start", "rank").rowsBetween(Window.unboundedPreceding, -1)
    found = found.withColumn("clear_from", F.coalesce(F.max("end_byte").over(before), F.lit(0)))
    return found.groupBy("repository", "text_hash").agg(
        F.array_sort(F.collect_list(F.struct(*[c for c in found.columns if c not in ("repository", "text_hash")]))).alias("spans")
    )


def _without_covered(spans: DataFrame) -> DataFrame:
    """Drop candidates that overlap a span of a fixed pattern."""
    fixed = F.col("kind") != OWNED.kind
    text = Window.partitionBy("repository", "text_hash")
    earlier = text.orderBy("start", "rank").rowsBetween(Window.unboundedPreceding, -1)
    later = text.orderBy(F.desc("start"), F.desc("rank")).rowsBetween(Window.unboundedPreceding, -1)
    reach, ahead = F.max(F.when(fixed, F.col("end"))).over(earlier), F.min(F.when(fixed, F.col("start"))).over(later)
    free = (F.coalesce(reach, F.lit(0)) <= F.col("start")) & F.coalesce(ahead >= F.col("end"), F.lit(True))
    return spans.withColumn("free", fixed | free).where("free").drop("free")


def with_spans(docs: DataFrame, spans: DataFrame, text_hash: str, repository: str, into: str) -> DataFrame:
    """``docs`` with their array of spans (NULL where there is none) as ``into``."""
    own_repository, own_hash = fresh(docs, "span_repository", "span_hash")
    mine = spans.select(F.col("repository").alias(own_repository), F.col("text_hash").alias(own_hash), F.col("spans").alias(into))
    same = F.col(repository).eqNullSafe(F.col(own_repository)) & (F.col(text_hash) == F.col(own_hash))
    return docs.join(mine, same, "left").select(*docs.columns, into)


def secret_spans(docs: DataFrame) -> DataFrame:
    """Per document: matches per fixed kind, a digest of their spans, all spans."""
    # Only ids and hashes are joined; the texts stay where they are read.
    hashed = docs.select("doc_id", F.xxhash64("text").alias("text_hash"))
    rows = with_spans(hashed, scan_secrets(docs.select("doc_id", "text", "source")), "text_hash", "doc_id", "spans").select(
        "doc_id", F.coalesce("spans", F.array().cast(SPANS)).alias("spans")
    )
    fixed = F.filter("spans", lambda s: s["kind"] != OWNED.kind)
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return rows.select(
        "doc_id",
        *[count(p.kind).alias(f"n_{p.kind}") for p in PATTERNS],
        F.sha2(written(fixed), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"),
        F.size(F.filter("spans", lambda s: s["live"])).cast("long").alias("n_live"),
    )


def mask_secrets(docs: DataFrame, text: str = "text", owner: str = "source", repository: str = "doc_id") -> DataFrame:
    """``docs`` with every secret replaced: live-looking credentials and copied
    examples get different marks. Texts without secrets stay as they are."""
    into, text_hash = fresh(docs, "secret_spans", "secret_text_hash")
    rows = with_spans(docs.withColumn(text_hash, F.xxhash64(text)), scan_secrets(docs, text, owner, repository), text_hash, repository, into)

    def part(body: Column, first: Column, end: Column) -> Column:
        return F.substring(body, (first + 1).cast("int"), F.greatest(end - first, F.lit(0)).cast("int")).cast("string")

    def masked(body: Column) -> Column:
        mark = lambda s: F.when(s["first_byte"] < s["clear_from"], "").when(s["live"], MASKS[True]).otherwise(MASKS[False])
        clear = F.transform(into, lambda s: F.concat(part(body, s["clear_from"], s["first_byte"]), mark(s)))
        last = F.array_max(F.transform(into, lambda s: s["end_byte"]))
        return F.concat(F.array_join(clear, ""), part(body, last, F.octet_length(body).cast("long")))

    # The text is bound as an element, so that each part is cut from its bytes without reading up to it.
    cleaned = F.transform(F.array(F.col(text).cast("binary")), masked)[0]
    return rows.withColumn(text, F.when(F.col(into).isNull(), F.col(text)).otherwise(cleaned)).select(*docs.columns)
