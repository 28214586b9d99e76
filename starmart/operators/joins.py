"""Join helpers with an explicit size check before broadcasting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count broadcast to every executor.  Sides joined through these
# helpers are narrow (a few ids and flags), so this stays well below executor memory.
BROADCAST_ROW_LIMIT = 2_000_000


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner",
               bound_rows: int | None = None, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Join ``big`` with ``small``, broadcasting ``small`` only when it is proven small.

    ``bound_rows`` is a known upper bound on ``small``'s row count (a constant
    such as the number of week numbers, or a count of an already materialized
    table).  Within the limit the side is broadcast.  Above it, or with no
    bound, the join is left to the planner: adaptive execution measures the
    small side once its stage has run and broadcasts it only if it really is
    small, and otherwise shuffles both sides (sort-merge join).
    """
    if bound_rows is not None and bound_rows <= limit:
        small = F.broadcast(small)
    return big.join(small, on, how)
