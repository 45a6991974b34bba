"""Broadcasting a join side only when its size is known to be small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a dimension-like side (sites, per-cluster summaries, centre tables) may have to be
# broadcast; beyond it the join is left to a shuffle.
BROADCAST_ROW_BOUND = 1_000_000


def broadcast_if_small(side: DataFrame, bound: int = BROADCAST_ROW_BOUND) -> DataFrame:
    """The side with a broadcast hint if it has at most bound rows, else unchanged.

    One count job on the (small, usually cached or aggregated) side proves the bound; a side
    that outgrows it is joined by shuffle instead of being shipped to every task.
    """
    if side.count() <= bound:
        return F.broadcast(side)
    return side
