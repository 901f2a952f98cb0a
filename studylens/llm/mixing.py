"""Mixing sources to target weights with a low-discrepancy schedule.

A training run reads the mix slot by slot.  Multiples of the golden ratio, which
spread evenly over the unit interval at every length, choose the source of each
slot, so that any stretch of the mix holds the sources in their target shares.  The
nth slot of a source takes the nth block of its shuffled words; all blocks of a
source are equally long.
"""

from __future__ import annotations

from math import sqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from studylens.config import ensure_checkpoint_dir

GOLDEN = (sqrt(5) - 1) / 2
# Parts into which each source is shuffled, so that no task lays out a whole source.
PARTS = 4096
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """rank, source_size, target, low and high for each row (source, source_size) of ``sizes``.

    ``weights`` repeat over the sources by name, null last.  Together the targets are
    ``share`` of all sizes.  None exceeds ``most`` times its source's size; what is
    over goes to the others by weight.  low and high bound the source's part of the
    unit interval.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    rank = F.row_number().over(by_name) - 1
    rows = sizes.select("source", "source_size", rank.alias("rank")).select(
        "*", F.element_at(F.array(*map(F.lit, weights)), (F.col("rank") % len(weights) + 1).cast("int")).alias("weight"),
        (F.col("source_size") * most).alias("cap"))
    # Sources reach their caps in this order.  The common level is highest when exactly those are full that must be.
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), "rank")
    full = F.coalesce(F.sum("cap").over(by_cap.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    others = F.sum("weight").over(by_cap.rowsBetween(0, Window.unboundedFollowing))
    every = Window.partitionBy()
    level = (F.sum("source_size").over(every) * share - full) / others
    rows = rows.withColumn("level", level).withColumn("level", F.max("level").over(every))
    rows = rows.withColumn("target", F.least("cap", F.col("weight") * F.col("level")))
    high = F.sum("target").over(Window.orderBy("rank")) / F.greatest(F.sum("target").over(every), F.lit(1e-9))
    rows = rows.withColumn("high", high)
    return rows.select("source", "rank", "source_size", "target", "high",
                       F.coalesce(F.lag("high").over(Window.orderBy("rank")), F.lit(0.0)).alias("low"))


def schedule(sources: DataFrame, slots: int) -> DataFrame:
    """slot, rank, nth and of_source: which source each slot takes, and its number among the source's slots."""
    cells = 4096
    point = F.pmod((F.col("id") + 0.5) * GOLDEN, F.lit(1.0))
    points = sources.sparkSession.range(slots).select(F.col("id").alias("slot"), point.alias("point"))
    points = points.withColumn("cell", F.floor(F.col("point") * cells))
    parts = sources.where("high > low").select(
        "rank", "low", "high", F.explode(F.sequence(F.floor(F.col("low") * cells), F.floor(F.col("high") * cells))).alias("cell"))
    chosen = points.join(parts, "cell").where("point >= low and point < high").select("rank", "slot")
    # A source too small for any point still gets a slot, at its place in the interval.
    every = sources.where("target >= 0.5").select(F.col("rank").alias("of"), F.floor(F.col("low") * slots).alias("own"))
    chosen = every.join(chosen, F.col("of") == F.col("rank"), "left").select(
        F.col("of").alias("rank"), F.coalesce("slot", "own").alias("slot"))
    source = Window.partitionBy("rank")
    return chosen.select("slot", "rank", (F.row_number().over(source.orderBy("slot")) - 1).alias("nth"),
                         F.count("*").over(source).alias("of_source"))


def _slot_at(position: Column) -> Column:
    """The number among its source's slots of the one that takes a place in the source's stream of words."""
    return F.floor((F.col("of_source") * (position + 1) - 1) / F.col("length")).cast("long")


def mix_sources(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
                weights: tuple[float, ...] = (5.0, 2.0, 1.0), share: float = 1.5, most: float = 2.0,
                slots: int = 1 << 16, seed: int = 0) -> DataFrame:
    """The mix as pieces of documents: row, ``key``, size, source_size, target, slot, first_word and words.

    Each row of ``docs`` has a row number, unique in the result, and a piece for every
    slot that takes words of it.  A row of which nothing is taken has one piece with a
    null slot and 0 words; so has a null or empty text, whose size is 0.  A null source
    is a source like any other.  Reruns give the same mix.  Repeated rows are mixed as
    rows of their own, and other columns play no part.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    size = F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")
    shuffled = F.xxhash64(F.col(key), F.lit(seed))
    rows = docs.select(F.col(key).alias("key"), F.col(source).alias("source"), size.alias("size"),
                       shuffled.alias("hash"), F.pmod(shuffled, F.lit(PARTS)).alias("part")).checkpoint()
    sums = rows.groupBy("source", "part").agg(F.sum("size").alias("part_size"), F.count("*").alias("part_rows")).checkpoint()
    sources = source_targets(sums.groupBy("source").agg(F.sum("part_size").alias("source_size")), weights, share, most)
    sources = sources.checkpoint()

    plan = schedule(sources, slots)
    counts = plan.select("rank", "of_source").distinct()
    known = sources.join(counts, "rank", "left").select(
        F.col("source").alias("name"), "rank", "source_size", "target", F.round("target").cast("long").alias("length"),
        F.coalesce("of_source", F.lit(1)).alias("of_source"))
    earlier = Window.partitionBy("source").orderBy("part")
    parts = sums.withColumn("before", F.sum("part_size").over(earlier) - F.col("part_size"))
    parts = parts.join(known, parts["source"].eqNullSafe(known["name"])).select(
        F.col("source").alias("of"), F.col("part").alias("p"), "before", "rank", "source_size", "target", "length", "of_source")

    inside = Window.partitionBy("source", "part").orderBy("hash", "key", "size")
    laid = rows.withColumn("end", F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)))
    laid = laid.withColumn("nth_row", F.row_number().over(inside))
    laid = laid.join(parts, laid["source"].eqNullSafe(parts["of"]) & (laid["part"] == parts["p"]))
    start = F.col("before") + F.col("end") - F.col("size")
    # The source's words are read again from the start, as often as its target asks for.
    rounds = int(-(-most // 1))
    passes = F.filter(F.transform(F.sequence(F.lit(0), F.lit(rounds - 1)), lambda n: start + n * F.col("source_size")),
                      lambda at: (at < F.col("length")) & (F.col("size") > 0))
    laid = laid.select("key", "size", "rank", "source_size", "target", "length", "of_source",
                       F.struct("rank", "part", "nth_row").alias("row"), F.explode_outer(passes).alias("at"))
    last = F.least(F.col("at") + F.col("size"), "length") - 1
    laid = laid.withColumn("taken_by", F.explode_outer(F.when(
        F.col("at").isNotNull(), F.sequence(_slot_at(F.col("at")), _slot_at(last)))))
    plan = plan.select(F.col("rank").alias("slot_rank"), F.col("nth"), "slot")
    pieces = laid.join(F.broadcast(plan), (F.col("rank") == F.col("slot_rank")) & (F.col("taken_by") == F.col("nth")), "left")
    def edge(nth: Column) -> Column:
        return F.floor(nth * F.col("length") / F.col("of_source")).cast("long")

    low = F.greatest("at", edge(F.col("nth")))
    high = F.least(F.col("at") + F.col("size"), edge(F.col("nth") + 1))
    return pieces.select("row", F.col("key").alias(key), "size", "source_size", "target", "slot",
                         (low - F.col("at")).alias("first_word"),
                         F.coalesce(high - low, F.lit(0)).alias("words"))


def words_taken(pieces: DataFrame, key: str = "doc_id") -> DataFrame:
    """``key``, size, source_size, target and taken: how many words the mix takes of each row, repeats counted."""
    return pieces.groupBy("row", key, "size", "source_size", "target").agg(
        F.sum("words").alias("taken")).drop("row")
