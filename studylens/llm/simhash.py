"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

Similar texts have 64-bit fingerprints that differ in few bits.  To find such pairs
without comparing all, each fingerprint is cut into two halves: if two fingerprints
differ in at most ``bits`` bits, then in one half they differ in half as many.  So
looking up a small ball of keys around one half, and a smaller one around the other,
meets every similar fingerprint; its complete distance is then checked.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from studylens.config import ensure_checkpoint_dir
from studylens.llm.graph import components

SEED = 42
AT_ONCE = 255 * 4096


def shingle_hashes(text: str | None, words: int) -> np.ndarray:
    """The hashes of all runs of ``words`` words, repeats included, of the text in ASCII lower case."""
    found = (text or "").encode("utf-8", "replace").lower().split()
    joined = b" ".join(found)
    if len(found) <= words:
        return np.array([xxh64_intdigest(joined, SEED)] if found else [], np.uint64)
    sizes = np.fromiter(map(len, found), np.int64, len(found))
    ends = np.cumsum(sizes + 1) - 1
    starts = (ends - sizes)[:len(found) - words + 1].tolist()
    return np.fromiter((xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, ends[words - 1:].tolist())),
                       np.uint64, len(starts))


def simhash(hashes: np.ndarray) -> int:
    """The bits that are set in over half the hashes, as a signed 64-bit number; 0 without hashes."""
    counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), AT_ONCE):
        part = hashes[start:start + AT_ONCE]
        # Eight one-byte counters share a 64-bit word, which up to 255 rows can't overflow.
        lanes = np.unpackbits(part.view(np.uint8), bitorder="little").view(np.uint64).reshape(-1, 8)
        sums = np.add.reduceat(lanes, np.arange(0, len(part), 255), axis=0)
        counts += sums.view(np.uint8).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprint(text: Column, words: int = 3) -> Column:
    """The fingerprint of the whole text as a long; null and empty texts have fingerprint 0."""
    def compute(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for series in texts:
            yield series.map(lambda text: simhash(shingle_hashes(text, words))).astype("int64")

    return F.pandas_udf(compute, "long")(text)


def _ball(width: int, radius: int) -> list[int]:
    """All patterns of ``width`` bits with at most ``radius`` set."""
    return [sum(1 << i for i in places) for n in range(radius + 1) for places in combinations(range(width), n)]


def _signed(pattern: int) -> int:
    return pattern - (1 << 64) if pattern >> 63 else pattern


def _halves(print_: Column) -> list[Column]:
    return [F.shiftrightunsigned(print_, 32), print_.bitwiseAND(F.lit(0xFFFFFFFF))]


def similar_prints(prints: DataFrame, bits: int = 2, crowd: int = 1000) -> DataFrame:
    """Links (a, b) that connect all fingerprints differing in at most ``bits`` bits.

    ``prints`` has distinct fingerprints in column ``print``.  Each pair that meets in
    a half is verified and linked.  Where over ``crowd`` fingerprints share a half, pairs
    would grow with the square of the crowd; there, fingerprints are linked through the
    patterns halfway between them, which joins up the same groups with a fixed number of
    rows for each fingerprint.
    """
    table = prints.select("print", F.posexplode(F.array(*_halves(F.col("print")))).alias("half", "key"))
    # The first half is searched with radius bits // 2, the other with what is then left.
    radius = [bits // 2, (bits - 1) // 2]
    probes = [table.where(F.col("half") == half).select(
        F.col("print").alias("near"), "half", F.explode(F.transform(
            F.array(*[F.lit(m) for m in _ball(32, r)]), lambda mask: F.col("key").bitwiseXOR(mask))).alias("probe"),
        "key").where("probe >= key").select("near", "half", F.col("probe").alias("key"))
        for half, r in enumerate(radius) if r >= 0]
    probes = probes[0] if len(probes) == 1 else probes[0].unionByName(probes[1])
    crowded = table.groupBy("half", "key").count().where(F.col("count") > crowd).select("half", "key").checkpoint()
    halfway = None
    if not crowded.isEmpty():
        inside = probes.join(crowded, ["half", "key"], "left_semi").select(F.col("near").alias("print")).distinct()
        halfway = _through_midpoints(inside, bits)
        table = table.join(crowded, ["half", "key"], "left_anti")
    pairs = (probes.join(table, ["half", "key"])
             .where((F.bit_count(F.col("near").bitwiseXOR(F.col("print"))) <= bits) & (F.col("near") != F.col("print")))
             .select(F.col("near").alias("a"), F.col("print").alias("b")))
    return pairs if halfway is None else pairs.unionByName(halfway)


def _through_midpoints(prints: DataFrame, bits: int) -> DataFrame:
    """Two patterns differ in at most ``bits`` bits if and only if one lies within half of it of a
    pattern that lies within the other half of the second one."""
    near = bits // 2
    masks = F.array(*[F.struct(F.lit(_signed(m)).alias("mask"), F.lit(m.bit_count() <= near).alias("inner"))
                      for m in _ball(64, bits - near)])
    around = prints.select("print", F.explode(masks).alias("m")).select(
        "print", F.col("print").bitwiseXOR(F.col("m.mask")).alias("middle"), "m.inner")
    hubs = around.where("inner").groupBy("middle").agg(F.min("print").alias("hub"))
    return around.join(hubs, "middle").where("print <> hub").select(
        F.col("print").alias("a"), F.col("hub").alias("b"))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 3, bits: int = 2,
                    crowd: int = 1000) -> DataFrame:
    """``key``, fingerprint (16 hex digits) and component_id for every row.

    Documents are linked if their fingerprints differ in at most ``bits`` bits;
    component_id is the smallest ``key`` that links lead to, the document's own
    included.  Null and empty texts have fingerprint zero and are linked like any
    other.  Repeated rows stay; rows with a null key take part, and only a group of
    nothing but such rows has a null component_id.  Other columns play no part.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    prints = docs.select(F.col(key), fingerprint(F.col(text), words).alias("print")).checkpoint()
    groups = prints.groupBy("print").agg(F.min(key).alias("first")).checkpoint()
    roots = components(similar_prints(groups.select("print"), bits, crowd))
    rooted = (groups.join(roots, groups["print"] == roots["node"], "left")
              .select("print", "first", F.coalesce("root", "print").alias("root")))
    lowest = rooted.where("root <> print").groupBy("root").agg(F.min("first").alias("others"))
    of_root = rooted.where("root = print").join(lowest, "root", "left").select(
        "root", F.least("first", "others").alias("component_id"))
    named = rooted.select("print", "root").join(of_root, "root").select("print", "component_id").checkpoint()
    return prints.join(named, "print").select(
        key, F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")
