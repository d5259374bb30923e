"""Mix sources to target weights by packing their words into blocks.

Every source is one long stream of words, cut into blocks of equal length.
Output shards have a fixed number of slots. How many slots of a shard go to
each source is a multinomial draw by the sources' shares. Draws beyond a source's
target are settled in the last shards in favour of the others, so that the totals
meet the targets exactly. The i-th slot of a source takes the i-th block of a
pseudorandom permutation of the source's blocks; when all are used, the next pass
permutes them anew. A join on (source, block) brings the words.

All draws and permutations are hashes of positions, so reruns agree. The order
of a source's stream comes from hash buckets of the ids, each summed on its
own, so no task reads a whole source.

Defined cases: a NULL text has no words; a NULL source is a source of its own,
last in order; rows with equal ids are separate documents; documents without
words are never taken; an empty table gives an empty mix; the caller's columns come
back unchanged, whatever their names.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kiln.sources.workspace import freeze

WORD = r"[^\x20\x09-\x0D]+"
#: Cuts a text before each word, so that spaces stay with the word before them.
WORD_STARTS = r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])"
LEADING_SPACE = r"^[\x20\x09-\x0D]"
STREAM_BUCKETS = 4096
SLOT_CHUNK = 1 << 16
CELL = 256


@dataclass(frozen=True)
class Mix:
    """``documents``: the input rows without their texts (``doc``) with ``size``,
    ``source_size``, ``target`` and a key. ``pieces``: which words of which document
    each slot takes."""

    documents: DataFrame
    pieces: DataFrame

    def words_taken(self) -> DataFrame:
        """The documents with ``taken``, the words the mix takes, repeats counted."""
        taken = self.pieces.groupBy("mix_key").agg(F.sum("n_words").alias("taken"))
        return self.documents.join(taken, "mix_key", "left").withColumn("taken", F.coalesce("taken", F.lit(0).cast("long")))


def shuffled(index: Column, size: Column, *key: Column, rounds: int = 24) -> Column:
    """A pseudorandom permutation of 0..size-1: in each round an index and its
    mirror image around a keyed pivot swap places, or not, by one hashed bit."""
    size = F.greatest(size, F.lit(1).cast("long"))

    def swap(at: Column, step: Column) -> Column:
        mirror = F.pmod(F.pmod(F.xxhash64(*key, step), size) - at, size)
        swaps = F.xxhash64(*key, step, F.greatest(at, mirror)).bitwiseAND(F.lit(1).cast("long")) == 1
        return F.when(swaps, mirror).otherwise(at)

    return F.aggregate(F.array(*[F.lit(r) for r in range(rounds)]), index.cast("long"), swap)


def targets(sizes: DataFrame, weights: Sequence[float], share: float, cap: float) -> DataFrame:
    """``sizes`` (src, source_size) with ``target``: ``share`` of all words dealt
    by repeating ``weights`` in source order. No target exceeds ``cap`` times its
    source; what is above goes to the others by weight. One row per source."""
    everything, by_fill = Window.partitionBy(), Window.orderBy("fill", "src")
    before = F.coalesce(F.sum("most").over(by_fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(by_fill.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    return (
        sizes.withColumn("weight", F.element_at(cycle, (F.row_number().over(Window.orderBy("src")) - 1) % len(weights) + 1))
        .withColumn("most", F.col("source_size") * F.lit(float(cap)))
        .withColumn("fill", F.col("most") / F.col("weight"))
        .withColumn("level", (F.sum("source_size").over(everything) * F.lit(float(share)) - before) / rest)
        .withColumn("level", F.min(F.when(F.col("fill") > F.col("level"), F.struct("fill", "src", "level"))).over(everything)["level"])
        .select("src", "source_size", F.coalesce(F.least("most", F.col("level") * F.col("weight")), F.col("most")).alias("target"))
    )


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    cap: float = 2.0,
    block_words: int = 1024,
    shard_slots: int = 256,
    seed: int = 0,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    with_text: bool = True,
) -> Mix:
    """Mix ``docs``; each piece is (shard, slot, mix_key, from_word, n_words) and, if
    ``with_text``, the document's other columns (``doc``) and the piece's own text."""
    block = F.lit(block_words).cast("long")
    # The caller's columns travel as one, so that their names cannot meet those used here.
    sized = docs.select(
        F.struct(*[c for c in docs.columns if c != text]).alias("doc"),
        F.col(text).alias("text"),
        F.coalesce(F.concat(F.lit("0"), F.col(source).cast("string")), F.lit("1")).alias("src"),
        F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(doc_id, text).alias("place"),
    ).withColumn("at", F.pmod("place", F.lit(STREAM_BUCKETS)).cast("int"))
    # Small, and read by several steps below, each of which would count all words again.
    buckets = freeze(sized.groupBy("src", "at").agg(F.sum("size").alias("words")), "source-words")
    of_source = Window.partitionBy("src").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    offsets = buckets.select("src", "at", F.coalesce(F.sum("words").over(of_source), F.lit(0)).alias("words_before"))
    # One row per source, which every step of the draw reads.
    plan = freeze(targets(buckets.groupBy("src").agg(F.sum("words").alias("source_size")), weights, share, cap), "source-targets")

    in_bucket = Window.partitionBy("src", "at").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    placed = sized.withColumn("start", F.coalesce(F.sum("size").over(in_bucket), F.lit(0))).join(offsets.join(plan, "src"), ["src", "at"])
    placed = placed.withColumn("start", F.col("start") + F.col("words_before")).withColumn(
        "mix_key", F.when(F.col("size") > 0, F.concat_ws(":", F.col("start").cast("string"), "src"))
    )
    documents = placed.select("doc", "mix_key", "size", "source_size", "target")

    first, last = F.col("start"), F.col("start") + F.col("size")
    cuts = F.transform(
        F.sequence(F.floor(first / block), F.floor((last - 1) / block)),
        lambda b: F.struct(
            b.alias("block"),
            (F.greatest(first, b * block) - first).alias("from_word"),
            (F.greatest(first, b * block) - b * block).alias("in_block"),
            (F.least(last, (b + 1) * block) - F.greatest(first, b * block)).alias("n_words"),
        ),
    )
    spread = placed.where(F.col("size") > 0)
    if with_text:
        words, lead = F.split("text", WORD_STARTS), F.col("text").rlike(LEADING_SPACE).cast("int")
        spread = spread.withColumns({"words": words, "lead": lead})
        cuts = F.transform(cuts, lambda c: c.withField("piece", _joined(F.col("words"), F.col("lead"), c["from_word"], c["n_words"])))
    carried = ["mix_key", "doc"] if with_text else ["mix_key"]
    spread = spread.select(*carried, "src", F.explode(cuts).alias("cut")).select(*carried, "src", "cut.*")

    slots = draw_slots(plan, block_words, shard_slots, seed)
    met = spread.join(slots, (spread["src"] == slots["src"]) & (spread["block"] == slots["take_block"]))
    n_words = F.least(F.col("n_words"), F.col("slot_words") - F.col("in_block"))
    met = met.where(F.col("slot_words") > F.col("in_block")).withColumn("n_taken", n_words)
    out = ["shard", "slot", *carried, "from_word", F.col("n_taken").alias("n_words")]
    if with_text:
        cut = F.when(F.col("n_taken") == F.col("n_words"), F.col("piece")).otherwise(
            _joined(F.split("piece", WORD_STARTS), F.col("piece").rlike(LEADING_SPACE).cast("int"), F.lit(0), F.col("n_taken"))
        )
        out.append(cut.alias("piece_text"))
    return Mix(documents, met.select(*out))


def _joined(words: Column, lead: Column, from_word: Column, n_words: Column) -> Column:
    """``n_words`` words from ``from_word`` (0-based) with the spaces after them;
    spaces before a text's first word go with that word."""
    opening = F.when(from_word == 0, lead).otherwise(0)
    return F.array_join(F.slice(words, (from_word + lead - opening + 1).cast("int"), (n_words + opening).cast("int")), "")


def draw_slots(plan: DataFrame, block_words: int, shard_slots: int, seed: int) -> DataFrame:
    """One row per output slot: its place (shard, slot) and the block it takes
    (src, take_block), of which it keeps the first ``slot_words`` words."""
    block = F.lit(block_words).cast("long")
    sources = (
        plan.withColumn("take", F.floor("target").cast("long"))
        .withColumn("blocks", F.ceil(F.col("source_size") / block))
        .withColumn("passes", F.when(F.col("source_size") > 0, F.floor(F.col("take") / F.col("source_size"))).otherwise(0))
        .withColumn("rest", F.col("take") - F.col("passes") * F.col("source_size"))
        .withColumn("slots", F.col("passes") * F.col("blocks") + F.ceil(F.col("rest") / block))
        .where("slots > 0")
    )
    # A slot is a small row but its permutation takes time: the number of tasks is given.
    tasks = int(plan.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    drawn = draw_sources(sources.select("src", "slots"), seed).repartition(tasks, "src", "nth").join(sources, "src")
    seeded = F.lit(seed)
    turn, index = F.floor(F.col("nth") / F.col("blocks")), F.col("nth") % F.col("blocks")
    # A source's last block may be short; it ends each pass, the others are permuted.
    full = F.floor(F.col("source_size") / block)
    take_block = F.when(index < full, shuffled(index, full, seeded, F.col("src"), turn)).otherwise(index)
    left = F.when(turn < F.col("passes"), block).otherwise(F.col("rest") - index * block)
    return drawn.select(
        F.floor(F.col("at") / shard_slots).alias("shard"), (F.col("at") % shard_slots).alias("slot"), "src", take_block.alias("take_block"), F.least(left, block).alias("slot_words")
    ).repartition("src", "take_block")


def draw_sources(sources: DataFrame, seed: int) -> DataFrame:
    """Deal all output slots to ``sources`` (src, slots): one row (at, src, nth) per slot,
    the ``nth`` of its source.

    Each slot draws a source by the sources' shares, on its own, so the counts of every
    shard are a multinomial draw. A source that has all its slots leaves later draws open;
    those, near the end, go to the sources that were drawn too seldom."""
    ranges = _laid_out(sources, "slots")
    chunks = ranges.withColumn("chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("slots") - 1) / SLOT_CHUNK))))
    places = F.sequence(F.col("chunk") * SLOT_CHUNK, F.least((F.col("chunk") + 1) * SLOT_CHUNK, F.col("slots")) - 1)
    # A few small rows become many: the number of tasks is given, not left to their size.
    tasks = int(sources.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slots = chunks.repartition(tasks, "src", "chunk").select("total", F.explode(places).alias("place"), "first")
    slots = slots.select((F.col("first") + F.col("place")).alias("at"), "total")
    slots = slots.select("at", F.pmod(F.xxhash64(F.lit(seed), "at"), "total").alias("draw"))
    drawn = freeze(_numbered(_held_by(slots, "draw", ranges).select("at", "src", "slots"), "src"), "slot-draws")

    counts = drawn.groupBy("src").agg(F.count("*").alias("had"))
    short = sources.join(counts, "src", "left").withColumn("had", F.coalesce("had", F.lit(0)))
    short = _laid_out(short.withColumn("missing", F.col("slots") - F.col("had")).where("missing > 0"), "missing")
    open_ = _numbered(drawn.where("nth >= slots").select("at", F.lit(0).alias("all")), "all")
    settled = _held_by(open_.select("at", F.col("nth").alias("draw")), "draw", short)
    return drawn.where("nth < slots").select("at", "src", "nth").union(settled.select("at", "src", F.col("had") + F.col("draw") - F.col("first")))


def _laid_out(sources: DataFrame, length: str) -> DataFrame:
    """``sources`` side by side on a line: each starts at ``first``; all take ``total``."""
    before = Window.orderBy("src").rowsBetween(Window.unboundedPreceding, -1)
    return sources.withColumns({"first": F.coalesce(F.sum(length).over(before), F.lit(0).cast("long")), "end": F.col("first") + F.col(length), "total": F.sum(length).over(Window.partitionBy())})


def _held_by(points: DataFrame, at: str, ranges: DataFrame) -> DataFrame:
    """``points`` with the range that holds them. They meet in short cells of the line,
    so a point is compared with few ranges, and a long range lies in many cells."""
    cells = ranges.withColumn("cell", F.explode(F.sequence(F.floor(F.col("first") / CELL), F.floor((F.col("end") - 1) / CELL))))
    met = points.withColumn("cell", F.floor(F.col(at) / CELL)).join(cells, "cell")
    return met.where((F.col(at) >= F.col("first")) & (F.col(at) < F.col("end")))


def _numbered(slots: DataFrame, key: str) -> DataFrame:
    """``slots`` with ``nth``, their number (from 0) within ``key`` in order of ``at``.
    Stretches of the order are numbered on their own, then moved by what lies before."""
    slots = slots.withColumn("stretch", F.floor(F.col("at") / SLOT_CHUNK))
    before = Window.partitionBy(key).orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    counts = slots.groupBy(key, "stretch").agg(F.count("*").alias("n"))
    counts = counts.select(key, "stretch", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("n_before"))
    own = F.row_number().over(Window.partitionBy(key, "stretch").orderBy("at")) - 1
    return slots.withColumn("own", own).join(counts, [key, "stretch"]).withColumn("nth", F.col("own") + F.col("n_before")).drop("own", "n_before", "stretch")


def mixture_shares(docs: DataFrame) -> DataFrame:
    """Per document: its size, its source's size and target, and the words taken."""
    mix = mix_sources(docs.select("doc_id", "text", "source"), with_text=False)
    return mix.words_taken().select("doc.doc_id", "size", "source_size", "target", "taken")


def mixed_texts(docs: DataFrame) -> DataFrame:
    """The mix as rows with the columns of ``docs``: each holds the part of a
    document that one slot takes, so repeated parts are repeated rows."""
    pieces = mix_sources(docs).pieces
    changed = {"text": F.col("piece_text"), "n_chars": F.length("piece_text")}
    return pieces.select(*[(changed[c] if c in changed else F.col("doc")[c]).cast(docs.schema[c].dataType).alias(c) for c in docs.columns])
