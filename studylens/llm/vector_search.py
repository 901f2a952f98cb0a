"""Exact search for the largest inner products with a pivot-distance index.

One more component gives all vectors the same length; then the largest inner product
is the smallest distance.  Each vector is kept under its nearest pivot, in a ring of
vectors about equally far from it.  By the triangle inequality a ring holds nothing
nearer to a query than the difference of their distances to the pivot.  So a search
begins with the nearest rings and leaves out all that can't hold a better result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from studylens.config import ensure_checkpoint_dir

PIVOTS = 16
RINGS = 16
# Distances are compared with this much room for rounding.
ROOM = 1e-6


def whole_numbers(vector: Column, scale: float = 1024.0) -> Column:
    """Each component times ``scale``, rounded down."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double"))


def usable(vector: Column) -> Column:
    """Whether a vector is neither null nor empty, and has only finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vector.isNotNull() & (F.size(vector) > 0) & finite


def _stacked(values: pd.Series) -> np.ndarray:
    return np.stack([np.asarray(v, np.float64) for v in values])


def _to_pivots(vectors: np.ndarray, pivots: np.ndarray, length2: float, indexed: bool) -> np.ndarray:
    """Distances to the pivots, whose added component brings them to the common length.

    So does that of ``indexed`` vectors; a query's is 0, so that its distance to an
    indexed vector depends on their inner product alone.
    """
    squares = (vectors ** 2).sum(axis=1)
    products = vectors @ pivots.T
    if indexed:
        missing = np.sqrt(np.maximum(length2 - squares, 0))
        products += np.outer(missing, np.sqrt(np.maximum(length2 - (pivots ** 2).sum(axis=1), 0)))
        squares[:] = length2
    return np.sqrt(np.maximum(squares[:, None] + length2 - 2 * products, 0))


def _best(pairs: DataFrame, k: int) -> DataFrame:
    """The k best members of a block for each query of a group; square is the query's product with itself."""
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for group, asked, q, ids, v in zip(batch["group"], batch["q_ids"], batch["q_values"], batch["ids"], batch["values"]):
                wanted = np.reshape(q, (len(asked), -1))
                scores = wanted @ np.reshape(v, (len(ids), -1)).T
                scores[asked[:, None] == ids[None, :]] = -np.inf
                # Members come in ascending order of id, which a stable sort keeps among equals.
                order = np.argsort(-scores, axis=1, kind="stable")[:, :k]
                found, each = np.take_along_axis(scores, order, axis=1).ravel(), order.shape[1]
                real = found > -np.inf
                yield pd.DataFrame({"group": group, "query_id": np.repeat(asked, each)[real], "vec_id": ids[order.ravel()][real],
                                    "score": found[real].astype(np.int64),
                                    "square": np.repeat((wanted ** 2).sum(axis=1), each)[real]})

    return pairs.select("group", "q_ids", "q_values", "ids", "values").mapInPandas(
        compare, "group long, query_id long, vec_id long, score long, square double")


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def top_inner_products(vectors: DataFrame, queries: Column, key: str = "vec_id", vector: str = "embedding", k: int = 10,
                       size: int = 2048) -> DataFrame:
    """query_id, rank, vec_id and score of the ``k`` largest inner products of each query with all other rows.

    ``queries`` marks the rows to search for.  Components are compared as whole numbers
    (see :func:`whole_numbers`); ties go to the smaller key.  Rows with a null key, with
    an unusable vector or with a vector of another length than most take no part, and
    rows of one key count once.  With fewer than ``k`` others all are returned, and an
    empty table gives an empty result.  Other columns play no part.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    rows = vectors.where(F.col(key).isNotNull() & usable(F.col(vector))).select(
        F.col(key).cast("long").alias("id"), whole_numbers(F.col(vector)).alias("v"), queries.alias("asked"))
    squares = F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x)
    widths = rows.groupBy(F.size("v").alias("width")).agg(F.count("*").alias("n"), F.max(squares).alias("length2"))
    width, n, length2 = widths.orderBy(F.desc("n"), "width").first() or (0, 0, 0.0)
    rows = rows.where(F.size("v") == width)
    # More pivots for larger tables, so that rings stay narrow; 16 times as many at most.
    number = min(max(PIVOTS, math.isqrt(n) // 64), 16 * PIVOTS)
    chosen = rows.orderBy(F.xxhash64("id", F.lit("pivot")), "id").limit(number).select("v").collect()
    pivots = np.array([r[0] for r in chosen]) if chosen else np.zeros((1, 1))

    @F.pandas_udf("pivot int, distance double")
    def placed(v: pd.Series) -> pd.DataFrame:
        distances = _to_pivots(_stacked(v), pivots, length2, True) if len(v) else np.zeros((0, 1))
        return pd.DataFrame({"pivot": distances.argmin(axis=1), "distance": distances.min(axis=1)})

    step = max(length2, 1.0) ** 0.5 * 2 / RINGS
    index = rows.withColumn("p", placed("v")).select(
        "id", "v", "asked", "p.pivot", "p.distance", F.floor(F.col("p.distance") / step).alias("ring")).checkpoint()
    # One row for each ring of each pivot, however large the table is.
    rings = index.groupBy("pivot", "ring").agg(
        F.min("distance").alias("inner"), F.max("distance").alias("outer"), F.count("*").alias("members"),
        F.ceil(F.count("*") / size).alias("parts"), F.ceil(F.count_if("asked") / (size // 4)).alias("q_parts")).collect()
    pivot, inner, outer, members, parts = (
        np.array([r[name] for r in rings]) for name in ("pivot", "inner", "outer", "members", "parts"))

    @F.pandas_udf("array<struct<ring: long, parts: long, bound: double, first: boolean>>")
    def annuli(ids: pd.Series, values: pd.Series) -> pd.Series:
        """All rings by how near they can come to a group of queries; the first ones hold enough members to begin with."""
        out = []
        for own, flat in zip(ids, values):
            d = _to_pivots(np.reshape(flat, (len(own), -1)), pivots, length2, False)
            bound = np.maximum(np.maximum(d.min(axis=0)[pivot] - outer, inner - d.max(axis=0)[pivot]), 0)
            order = np.argsort(bound, kind="stable")
            first = np.cumsum(members[order]) - members[order] <= 4 * k
            out.append([{"ring": r, "parts": parts[r], "bound": bound[r], "first": f} for r, f in zip(order, first)])
        return pd.Series(out)

    def block(ring: str, part: str) -> Column:
        return (F.col(ring) * 2 ** 32 + F.col(part)).alias("block")

    # Rings are cut by hash into blocks of about ``size`` members, however many share a ring, and their queries into groups.
    numbered = spark.createDataFrame([(r["pivot"], r["ring"], i, r["parts"], r["q_parts"]) for i, r in enumerate(rings)],
                                     "pivot int, ring long, number long, parts long, q_parts long")
    uses = F.when(F.col("asked"), F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))
    spread = index.join(F.broadcast(numbered), ["pivot", "ring"]).select("*", F.explode(uses).alias("query"))
    spread = spread.withColumn("part", F.pmod(F.xxhash64("id"), F.when(F.col("query"), F.col("q_parts")).otherwise(F.col("parts"))))
    gathered = spread.groupBy("query", block("number", "part")).agg(F.sort_array(F.collect_set(F.struct("id", "v"))).alias("m"))
    gathered = gathered.select("query", "block", F.col("m.id").alias("ids"), F.flatten("m.v").alias("values")).checkpoint()
    blocks = gathered.where("not query").drop("query")
    groups = gathered.where("query").select(F.col("block").alias("group"), F.col("ids").alias("q_ids"),
                                            F.col("values").alias("q_values"), annuli("ids", "values").alias("annuli")).checkpoint()

    def searched(pairs: DataFrame) -> DataFrame:
        return _best(pairs.select("group", "q_ids", "q_values", block("ring", "part")).join(blocks, "block"), k)

    near = groups.select("group", "q_ids", "q_values", F.inline("annuli")).where("first").withColumn("part", F.lit(0))
    begun = _ranked(searched(near), k).checkpoint()
    # The distance of each query's kth result so far; a ring beyond it holds nothing better.
    far = F.sqrt(F.greatest(F.col("square") + length2 - 2 * F.col("score"), F.lit(0.0)))
    limits = begun.where(F.col("rank") == k).groupBy("group").agg(F.max(far).alias("limit"), F.count("*").alias("full"))
    limit = F.when(F.col("full") == F.size("q_ids"), F.col("limit") * (1 + ROOM) + ROOM).otherwise(float("inf"))
    rest = groups.join(limits, "group", "left").select("group", "q_ids", "q_values", limit.alias("limit"), F.inline("annuli"))
    rest = rest.where("bound <= limit").select("*", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    rest = rest.where("not first or part > 0")
    return _ranked(begun.drop("rank").unionByName(searched(rest)), k).select("query_id", "rank", "vec_id", "score")
