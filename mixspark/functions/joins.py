"""Join helpers: broadcast a side only after its size has been checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count a lookup side may have to be broadcast to every task.
DEFAULT_BROADCAST_ROWS = 100_000


def small_side(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """`df` with a broadcast hint when it holds at most `max_rows` rows.

    The check reads at most `max_rows + 1` rows. A larger side is returned
    without a hint, so the join falls back to a shuffled sort-merge join.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def collect_small(df: DataFrame, max_rows: int, what: str) -> list:
    """Collect a result that is small by construction, failing loudly if it is not."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"{what}: more than {max_rows} rows; refusing to bring it to the driver")
    return rows
