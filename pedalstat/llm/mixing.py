"""Mixing sources to target weights with a low-discrepancy schedule.

The mix is a fixed number of slots. Golden-ratio points send the slots to sources, so
that every stretch of the mix has the sources near their weights. Each source's target is
cut into equal blocks of its shuffled words, one for each of its slots, and what falls
into the blocks is the mix. All steps are DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pedalstat.llm.tables import pinned, read_table, words

GOLDEN = 0.6180339887498949
# The slots of a mix of any size.
SLOTS = 1 << 17
# Sources are looked up by cells of the unit interval rather than one by one.
CELLS = 1 << 10
# Each source is shuffled in so many parts, so that no task orders a whole source.
SHUFFLE_BITS = 12
# Mixed documents are written in slot order, so many words to a file.
WORDS_PER_FILE = 4_000_000
WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3


def source_targets(sizes: DataFrame, weights: Sequence[float], max_repeats: int) -> DataFrame:
    """Share out the size of all sources by weight, within each source's limit.

    ``sizes`` has one ``source`` and ``source_size`` per row. Sources take the
    weights in turn, by code point, null last. No target exceeds ``max_repeats``
    times its source's size; what a source can't take is shared among the others by
    weight. Adds ``nth`` (the source's number, from 0), ``target``, and the source's
    stretch ``low`` to ``high`` of the unit interval.
    """
    everything = Window.partitionBy()
    in_order = sizes.select(
        "*", (F.row_number().over(everything.orderBy(F.asc_nulls_last("source"))) - 1).alias("nth")
    )
    cycle = F.array(*(F.lit(float(w)) for w in weights))
    limited = in_order.select(
        "*",
        F.get(cycle, F.col("nth") % len(weights)).alias("weight"),
        (F.col("source_size") * float(max_repeats)).alias("most"),
        F.sum("source_size").over(everything).alias("all_sizes"),
    )
    # From the source that its limit holds back most: those before are at their
    # limits, and the rest goes to this and the later ones by weight.
    by_limit = everything.orderBy(F.col("most") / F.col("weight"), "nth")
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.col("all_sizes") - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    levels = limited.select("*", (left / F.sum("weight").over(onward)).alias("level"))
    free = F.col("level") * F.col("weight") < F.col("most")
    level = F.min(F.when(free, F.struct(F.col("most") / F.col("weight"), F.col("nth"), F.col("level").alias("level"))))
    shared = levels.select("*", level.over(everything).level.alias("shared_level"))
    targets = shared.select(
        "source", "source_size", "nth", "all_sizes",
        F.least("most", F.coalesce(F.col("shared_level") * F.col("weight"), "most")).alias("target"),
    )
    up_to = F.sum("target").over(everything.orderBy("nth"))
    whole = F.sum("target").over(everything)
    return targets.select(
        "*",
        F.coalesce(F.try_divide(up_to - F.col("target"), whole), F.lit(0.0)).alias("low"),
        F.coalesce(F.try_divide(up_to, whole), F.lit(0.0)).alias("high"),
    )


def slot_schedule(targets: DataFrame) -> DataFrame:
    """The source of each slot, and the slot's rank among those of its source.

    Returns ``(slot, nth, rank)``, ranks from 0.
    """
    last = F.lit(CELLS - 1)
    cells = targets.where("target > 0").select(
        "nth", "low", "high",
        F.explode(
            F.sequence(F.least(F.floor(F.col("low") * CELLS), last), F.least(F.floor(F.col("high") * CELLS), last))
        ).alias("cell"),
    )
    slots = targets.sparkSession.range(SLOTS).select(
        F.col("id").alias("slot"), ((F.col("id") + 1) * GOLDEN % 1.0).alias("point")
    )
    there = (F.floor(slots.point * CELLS) == cells.cell) & (slots.point >= cells.low) & (slots.point < cells.high)
    # A source has SLOTS slots at most, whatever the size of the corpus.
    in_turn = Window.partitionBy("nth").orderBy("slot")
    return slots.join(cells, there).select("slot", "nth", (F.row_number().over(in_turn) - 1).alias("rank"))


def _laid_out(sized: DataFrame) -> DataFrame:
    """Each document's start among the shuffled words of its source.

    Sums per part of the shuffle order give the parts' starts, so that no task has to
    order all documents of a source.
    """
    parts = sized.groupBy("nth", "part").agg(F.sum("size").alias("part_size"))
    earlier = Window.partitionBy("nth").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("nth", "part", F.coalesce(F.sum("part_size").over(earlier), F.lit(0)).alias("part_start"))
    inside = Window.partitionBy("nth", "part").orderBy("order", "doc_id", "row").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return sized.join(starts, ["nth", "part"]).select(
        "*", (F.col("part_start") + F.coalesce(F.sum("size").over(inside), F.lit(0))).alias("start")
    )


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS, seed: int = 0
) -> DataFrame:
    """How many words of each document the mix takes, and where in the mix they go.

    ``docs`` has ``doc_id``, ``text`` and ``source``; other columns are ignored, and a
    null source is a source of its own. The mix is as long as all texts together. Each
    source repeats its shuffled documents up to ``max_repeats`` times, and its slots take
    equal blocks of these words, until it has given its target to the word, and one word at
    least. Returns one row per input row: ``doc_id``, ``size`` and ``source_size`` in words,
    ``target`` (the words its source should give), ``taken``, ``source``, and ``slots``:
    for each copy of the document that the mix takes, the slot in which it begins. Only
    the last copy can be cut short. Texts without words have size 0 and are never taken. An
    empty table gives an empty result. Reruns agree.
    """
    sized = pinned(
        docs.select(
            "doc_id", "source",
            F.size(words(F.col("text"))).cast("long").alias("size"),
            F.xxhash64(F.lit(seed), "doc_id").alias("order"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = pinned(source_targets(sizes, weights, max_repeats))
    schedule = slot_schedule(targets)
    blocks = schedule.groupBy("nth").agg(F.count("*").alias("blocks"))
    named = targets.join(blocks, "nth", "left").select(
        F.col("source").alias("name"), "nth", "source_size", "target",
        # A source too small for a slot of its own shares one.
        F.coalesce("blocks", F.lit(1)).alias("blocks"),
        F.when(F.col("target") > 0, F.greatest(F.lit(1), F.round("target").cast("long"))).otherwise(0).alias("quota"),
    )
    placed = _laid_out(
        sized.withColumn("part", F.shiftrightunsigned("order", 64 - SHUFFLE_BITS)).join(
            named, F.col("source").eqNullSafe(F.col("name"))
        )
    )
    # A source's words are numbered through all its repeats; word w lies in its block
    # w * blocks div quota. All documents together meet each block's edges once, so there are
    # no more rows than copies of documents and slots.
    repeats = F.expr("sequence(0L, (quota - 1 - start) div source_size)")
    copies = placed.select(
        "*", F.explode_outer(F.when((F.col("size") > 0) & (F.col("start") < F.col("quota")), repeats)).alias("copy")
    ).select(
        "*",
        F.expr("copy * source_size + start").alias("from"),
        F.expr("least(quota, copy * source_size + start + size)").alias("to"),
    )
    pieces = copies.select(
        "*",
        F.explode_outer(F.expr("sequence(from * blocks div quota, (to - 1) * blocks div quota)")).alias("rank"),
    ).join(F.broadcast(schedule), ["nth", "rank"], "left")
    # The first word of a block, and of the one after it.
    first, after = (f"((rank + {n}) * quota + blocks - 1) div blocks" for n in (0, 1))
    inside = F.expr(f"least(to, {after}) - greatest(from, {first})")
    begins = F.expr("rank = from * blocks div quota")
    shared = F.floor((F.col("nth") + 1) * GOLDEN % 1.0 * SLOTS)
    begun = F.when(begins, F.struct("copy", F.coalesce("slot", shared).alias("slot")))
    return (
        pieces.groupBy("row", "doc_id", "size", "source_size", "target", "source")
        .agg(F.coalesce(F.sum(inside), F.lit(0)).alias("taken"), F.sort_array(F.collect_list(begun)).slot.alias("slots"))
        .select("doc_id", "size", "source_size", "target", "taken", "source", "slots")
    )


def mixed_documents(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """The documents as often as a mix takes them, in the order of their slots.

    ``mix`` is what :func:`mix_sources` returns for ``docs``. A document comes once for each
    time that all its words are taken, and once more with its first words if the mix takes
    only those. All columns stay; ``n_chars``, if there, is counted anew. Partitions follow
    on each other, so any long stretch of the written files has the sources near their
    weights.
    """
    mix = pinned(mix)
    # Rows with one id are told apart by their sizes, and numbered where those are equal too.
    repeated = mix.groupBy("doc_id").count().where("count > 1").limit(1).count() > 0
    nth = F.row_number().over(Window.partitionBy("doc_id").orderBy("size", "source")) if repeated else F.lit(1)
    shares = mix.withColumn("nth", nth).select(
        F.col("doc_id").alias("mixed_doc"), F.col("nth").alias("mixed_nth"), "size", "taken",
        F.posexplode("slots").alias("copy", "slot"),
    ).select(
        "mixed_doc", "mixed_nth", "copy", "slot",
        # The words of each copy; null stands for all.
        F.when(F.expr("copy = taken div size"), (F.col("taken") % F.col("size")).cast("int")).alias("first_words"),
    )
    # Each piece is one word with the white space before it.
    pieces = F.split("doc.text", r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    text = F.when(F.col("first_words").isNull(), F.col("doc.text")).otherwise(
        F.array_join(F.slice(pieces, F.lit(1), F.col("first_words")), "")
    )
    held = docs.select(F.struct("*").alias("doc"))
    same = F.col("doc.doc_id") == F.col("mixed_doc")
    if repeated:
        in_turn = Window.partitionBy("doc.doc_id").orderBy(F.size(words(F.col("doc.text"))), "doc.source")
        held = held.withColumn("nth", F.row_number().over(in_turn))
        same &= F.col("nth") == F.col("mixed_nth")
    # All slots have about the same number of words, so equal stretches of them fill the files.
    taken = mix.agg(F.sum("taken")).first()[0] or 0
    files = min(SLOTS, max(docs.sparkSession.sparkContext.defaultParallelism, taken // WORDS_PER_FILE))
    copies = (
        held.join(shares, same)
        .repartitionById(files, F.expr(f"cast(slot * {files} div {SLOTS} as int)"))
        .sortWithinPartitions("slot", "doc.doc_id", "copy")
        .select("doc", text.alias("text"))
    )
    new = {"text": F.col("text"), "n_chars": F.char_length("text").cast("long")}
    return copies.select(*(new[c].alias(c) if c in new else F.col(f"doc.{c}") for c in docs.columns))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The mix of all documents, with sources weighing 1, 2, 3, and so on in turn."""
    return mix_sources(read_table(spark, folder, "documents"))
