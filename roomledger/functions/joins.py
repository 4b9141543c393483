"""Join helpers: broadcast only behind a checked size bound."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomledger.config import RULES


def rows_at_most(frames: Sequence[DataFrame], max_rows: int) -> bool:
    """True when the frames hold at most ``max_rows`` rows together.

    Reads at most ``max_rows + 1`` rows per frame, in one job, so the check
    stays cheap however large an input turns out to be.
    """
    capped = [f.select(F.lit(1).alias("_one")).limit(max_rows + 1) for f in frames]
    return reduce(lambda a, b: a.unionByName(b), capped).count() <= max_rows


def broadcast_if(
    df: DataFrame, small: bool | None = None, max_rows: int = RULES.max_broadcast_lookup_rows
) -> DataFrame:
    """Mark ``df`` for broadcast when its size bound was proven, else leave the
    choice of join to Spark (sort-merge, or adaptive broadcast at run time).

    A caller that has checked the bound passes the outcome as ``small``;
    otherwise the rows of ``df`` itself are checked here.
    """
    if small is None:
        small = rows_at_most([df], max_rows)
    return F.broadcast(df) if small else df
