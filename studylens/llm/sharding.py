"""Shards by consistent hashing with bounded loads.

Every shard owns many points of a ring, and a row belongs to the first point
clockwise from its own hash.  A shard takes no more rows than its capacity: rows
beyond it go on clockwise to the next shard with room.  So shards are equally full,
and when their number changes, few rows move.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from studylens.config import ensure_checkpoint_dir

# The ring has this many places, so every table about it has a fixed size.
PLACES = 1 << 16


def ring(shards: int, points: int) -> list[tuple[int, int, list[int]]]:
    """The arcs between neighbouring points: first and last place, and the shards met clockwise."""
    owner: dict[int, int] = {}
    for shard in range(shards):
        for point in range(max(1, min(points, PLACES // (2 * shards)))):
            place = xxh64_intdigest(f"{shard}/{point}") % PLACES
            while place in owner:
                place = (place + 1) % PLACES
            owner[place] = shard
    at = sorted(owner)
    arcs = []
    for i, place in enumerate(at):
        order = list(dict.fromkeys(owner[p] for p in at[i:] + at[:i]))
        arcs.append((at[i - 1] + 1 if i else 0, place, order))
    first = arcs[0]
    return arcs + ([(at[-1] + 1, PLACES - 1, first[2])] if at[-1] < PLACES - 1 else [])


def fill(arcs: list[tuple[int, int, list[int]]], loads: dict[int, int], capacity: list[int]) -> list[dict]:
    """How the rows of each arc are dealt: runs of their ranks with a shard and its next free slots.

    First every arc fills its own shard, then what is left goes to the second shard
    clockwise, and so on.
    """
    left, done, used, runs = dict(loads), dict.fromkeys(loads, 0), [0] * len(capacity), []
    for step in range(len(capacity)):
        for arc in sorted(left):
            shard = arcs[arc][2][step]
            taken = min(left[arc], capacity[shard] - used[shard])
            if taken:
                runs.append({"arc": arc, "low": done[arc], "high": done[arc] + taken, "shard": shard,
                             "slot": used[shard]})
                left[arc] -= taken
                done[arc] += taken
                used[shard] += taken
    return runs


def _table(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """A small table written into the plan itself."""
    return spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")))


def assign_shards(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text", points: int = 128,
                  slack: float = 0.0) -> DataFrame:
    """``key``, size, text_crc32, shard and slot for every row.

    size is the text's UTF-8 bytes plus 1; text_crc32 is 0 for a null text.  Without
    ``slack`` the shards' row counts differ by one at most; with it a shard may hold
    that share more than the mean, and fewer rows leave their own shard.  Slots count
    from 0 in each shard without gaps.  Rows with a null key are placed by their text,
    repeated rows each get a slot, and an empty table gives an empty result.  Other
    columns play no part.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    body = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(key).alias("key"), (F.octet_length(body) + F.lit(1).cast("long")).alias("size"),
                       F.crc32(body).alias("text_crc32"))
    hashed = F.when(F.col("key").isNull(), F.xxhash64("text_crc32", "size")).otherwise(F.xxhash64("key"))
    rows = rows.withColumn("hash", hashed).withColumn("place", F.pmod("hash", F.lit(PLACES))).checkpoint()

    arcs = ring(shards, points)
    spans = _table(spark, [{"arc": i, "first": a, "last": b} for i, (a, b, _) in enumerate(arcs)],
                   "arc int, first long, last long")
    places = spans.select("arc", F.explode(F.sequence("first", "last")).alias("place"))
    loads = rows.groupBy("place").count().join(F.broadcast(places), "place")
    before = F.sum("count").over(Window.partitionBy("arc").orderBy("place")) - F.col("count")
    loads = loads.select("place", "arc", "count", before.alias("before")).checkpoint()

    by_arc = {r[0]: r[1] for r in loads.groupBy("arc").agg(F.sum("count")).collect()}
    total = sum(by_arc.values())
    even = [total // shards + (s < total % shards) for s in range(shards)]
    capacity = [max(n, int(total * (1 + slack) / shards)) for n in even]
    runs = _table(spark, fill(arcs, by_arc, capacity), "arc int, low long, high long, shard int, slot long")

    in_place = F.row_number().over(Window.partitionBy("place").orderBy("hash", "key", "text_crc32", "size"))
    ranked = rows.withColumn("nth", in_place).join(F.broadcast(loads.select("place", "arc", "before")), "place")
    ranked = ranked.withColumn("rank", F.col("before") + F.col("nth") - 1)
    inside: Column = (ranked["arc"] == runs["arc"]) & (F.col("rank") >= F.col("low")) & (F.col("rank") < F.col("high"))
    return ranked.join(F.broadcast(runs), inside).select(
        F.col("key").alias(key), "size", "text_crc32", "shard", (F.col("slot") + F.col("rank") - F.col("low")).alias("slot"))
