"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup, in rows, that is shipped whole to every task.
BROADCAST_MAX_ROWS = 2_000_000


def fits_broadcast(row_bound: int | None, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """Whether ``row_bound`` proves a lookup small enough to be broadcast."""
    return row_bound is not None and row_bound <= max_rows


def bounded_broadcast(small: DataFrame, row_bound: int | None, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a broadcast only when ``row_bound`` proves ``small`` has at most ``max_rows`` rows.

    Without a proven bound the side is left as is: Spark then shuffles both sides, and
    adaptive execution may still switch to a broadcast once it has measured the side.
    """
    if fits_broadcast(row_bound, max_rows):
        return F.broadcast(small)
    return small
