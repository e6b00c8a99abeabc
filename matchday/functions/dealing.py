"""How many partitions rows are dealt to before a step that holds or sorts them."""

from __future__ import annotations

from pyspark.sql import DataFrame

# So many rows of the feed take about 100 MB when sorted.
ROWS_PER_PARTITION = 250_000


def partitions_for(rows: int, least: int) -> int:
    """Enough partitions that none grows with the input, and `least` at any rate."""
    return max(least, -(-rows // ROWS_PER_PARTITION))


def session_partitions(df: DataFrame) -> int:
    """The number of partitions of a shuffle that isn't told another."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def deal(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """Rows dealt by key, to a given number of partitions unless one would do.

    Left to itself Spark joins partitions by their compressed size, and so into
    ones that take many times as much memory when sorted.
    """
    if rows <= ROWS_PER_PARTITION:
        return df.repartition(*keys)
    return df.repartition(partitions_for(rows, session_partitions(df)), *keys)
