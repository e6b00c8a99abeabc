"""CSV outputs: the historical-load exports and dated snapshot copies."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_WS = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
_CSV = {"header": True, "escape": '"', "nullValue": "", "emptyValue": '""', **_WS}
#: What a quoted empty field is read as, to tell it from a null.
EMPTY_MARK = "\x00"
_CSV_READ = {"header": True, "escape": '"', "nullValue": "", "emptyValue": EMPTY_MARK, "multiLine": True, "mode": "FAILFAST", **_WS}

# Header of a standings CSV export: position, team id, counters, then its key.
STANDINGS_CSV_NAMES = {
    "team_position": "index",
    "team_id": "Team",
    "mp": "MP",
    "w": "W",
    "d": "D",
    "l": "L",
    "gf": "GF",
    "ga": "GA",
    "gd": "GD",
    "pts": "Pts",
    "season": "season",
    "round": "round",
    "league_id": "league_id",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write a headered UTF-8 CSV output, replacing an earlier output at the same location."""
    df.write.mode("overwrite").options(**_CSV).csv(path)


def restore_empty(df: DataFrame) -> DataFrame:
    """Turn EMPTY_MARK back into empty text."""
    return df.select(
        *[
            F.when(df[f"`{c}`"] == EMPTY_MARK, "").otherwise(df[f"`{c}`"]).alias(c) if t == "string" else df[f"`{c}`"]
            for c, t in df.dtypes
        ]
    )


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read such an output back; nulls and empty texts stay apart."""
    return restore_empty(spark.read.schema(schema).options(**_CSV_READ).csv(path))


def standings_for_csv(standings: DataFrame) -> DataFrame:
    return standings.select(*[F.col(src).alias(dst) for src, dst in STANDINGS_CSV_NAMES.items()])


def dated_location(name: str, date: dt.date, tail: str | None = None) -> str:
    """``name_YYYY_MM_DD`` plus ``_tail`` when a tail is given; the date is a parameter, never the clock."""
    loc = f"{name}_{date.year:04d}_{date.month:02d}_{date.day:02d}"
    return f"{loc}_{tail}" if tail else loc
