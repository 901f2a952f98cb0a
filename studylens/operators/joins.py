"""Joins against small, derived tables (one row per run, per status, per filter)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import ensure_checkpoint_dir

# Largest side, in rows, that is shipped to every executor.  These sides are a few
# short columns wide: a run summary, a status vocabulary or a saved-filter list.
BROADCAST_ROW_LIMIT = 200_000


def written_once(df: DataFrame) -> DataFrame:
    """``df`` computed now and read back from the shared folder.

    Unlike a cache it belongs to this result alone, so a later job over the same
    path sees newly landed files, and it survives a lost executor.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner",
               max_rows: int = BROADCAST_ROW_LIMIT, rows: int | None = None) -> DataFrame:
    """Join ``big`` with a side that is expected to be small, checking that it is.

    The small side is written once and counted.  Up to ``max_rows`` it is
    broadcast, so the big side is never shuffled on a key that may be hot (a
    backfill run, a common status).  Above it the join is left to the planner,
    where AQE's skew-join splitting handles hot keys.  ``rows``, when the caller
    has already written and counted the small side, skips both.
    """
    if rows is None:
        small = written_once(small)
        rows = small.count()
    return big.join(F.broadcast(small) if rows <= max_rows else small, on, how)
