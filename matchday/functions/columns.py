"""Scalar column expressions shared by the operators.

Everything here is a built-in Spark expression (JVM side, inside whole-stage
code generation) except :func:`clean_name`, which needs Unicode NFC
normalization that Spark SQL lacks and therefore runs as an Arrow-batched
pandas UDF.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# Round labels of the regular season contain this exact, case-sensitive text.
REGULAR_SEASON_TEXT = "Regular Season"

# Outcome codes and labels: 0 draw, 1 home win, 2 away win.
OUTCOME_LABELS = {0: "draw", 1: "home_win", 2: "away_win"}
OUTCOME_ORDER = ["home_win", "draw", "away_win"]

# Standings types of the warehouse: 1 overall, 2 home, 3 away.
STANDINGS_TYPES = [(1, "overall"), (2, "home"), (3, "away")]

def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ------------------------------------------------------------------ round labels
def round_number(label: str | Column) -> Column:
    """The whole run of digits ending the label (after trailing white space), or null."""
    digits = F.regexp_extract(col(label), r"(\d+)\s*$", 1)
    return F.when(digits != "", digits.try_cast("int"))


def is_regular_round(label: str | Column) -> Column:
    """True when the label contains the exact text 'Regular Season'; null label gives false."""
    return F.coalesce(col(label).contains(REGULAR_SEASON_TEXT), F.lit(False))


# ------------------------------------------------------------------ kickoff time
def kickoff_from_epoch(seconds: str | Column) -> Column:
    """Kickoff instant (TIMESTAMP) from epoch seconds."""
    return F.timestamp_seconds(col(seconds))


def utc_wall_clock(seconds: str | Column) -> Column:
    """UTC wall-clock time without zone, independent of the session time zone."""
    return F.timestamp_add("SECOND", col(seconds), F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"))


def utc_day(seconds: str | Column) -> Column:
    """UTC calendar day of an epoch-seconds value, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(col(seconds) / F.lit(86400)).cast("int"))


#: ISO-8601 date and time with an offset; seconds, their fraction and the offset's colon may be missing.
_ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)$"


def parse_iso_instant(text: str | Column) -> Column:
    """Instant denoted by ISO-8601 text with an offset; null when the text is not such a value."""
    full = F.regexp_replace(col(text), r"([+-]\d{2})(\d{2})$", "$1:$2")
    full = F.regexp_replace(full, r"(T\d{2}:\d{2})(?=[Z+-])", "$1:00")
    return F.when(col(text).rlike(_ISO_INSTANT), full.try_cast("timestamp"))


# ------------------------------------------------------------------ outcomes and labels
def match_result(goals_home: str | Column, goals_away: str | Column) -> Column:
    """0 draw, 1 home win, 2 away win; null when either side has no goals."""
    h, a = col(goals_home), col(goals_away)
    return F.when(h > a, F.lit(1)).when(h < a, F.lit(2)).when(h == a, F.lit(0))


def outcome_label(result: str | Column) -> Column:
    r = col(result)
    return F.when(r == 0, F.lit("draw")).when(r == 1, F.lit("home_win")).when(r == 2, F.lit("away_win"))


def score_label(home: str | Column, away: str | Column) -> Column:
    """'home:away' in decimal digits; null when either side is null."""
    return F.concat(col(home).cast("string"), F.lit(":"), col(away).cast("string"))


def winner_flag(text: str | Column) -> Column:
    """True only for exactly 'True', false only for exactly 'False', otherwise null."""
    t = col(text)
    return F.when(t == "True", F.lit(True)).when(t == "False", F.lit(False))


def season_info(start_date: str | Column, end_date: str | Column) -> Column:
    """'YYYY/YYYY' span of a season; null when either date is null."""
    return F.concat(F.year(col(start_date)).cast("string"), F.lit("/"), F.year(col(end_date)).cast("string"))


def surrogate_key(*parts: str | Column) -> Column:
    """Repeatable id: lower-case hex SHA-256 of the key values joined by '|'."""
    return F.sha2(natural_key(*parts), 256)


def natural_key(*parts: str | Column) -> Column:
    return F.concat_ws("|", *[col(p).cast("string") for p in parts])


# ------------------------------------------------------------------ rounding
def round_half_even_2(x: Column) -> Column:
    """Two decimals, half to even on the double value times 100 (NumPy's rounding)."""
    return F.rint(x * F.lit(100.0)) / F.lit(100.0)


def ratio_half_up_2(num: str | Column, den: str | Column) -> Column:
    """num / den to two decimals, half up in exact integer arithmetic; null when den is 0 or null.

    floor((200n + d) / 2d) is exact in double arithmetic for counts far below 2^53,
    since an integer quotient is represented exactly and any other lies at least
    1/(2d) away from the next integer.
    """
    n, d = col(num).cast("long"), col(den).cast("long")
    hundredths = F.floor((F.lit(200) * n + d) / (F.lit(2) * d))
    return F.when(d != 0, hundredths.cast("double") / F.lit(100.0))


# ------------------------------------------------------------------ team names
def _nfc_strip(names: pd.Series) -> pd.Series:
    return names.map(lambda s: unicodedata.normalize("NFC", s.strip()) if isinstance(s, str) else s)


_clean_name_udf = pandas_udf(_nfc_strip, StringType())


def clean_name(name: str | Column) -> Column:
    """Team name trimmed of outer white space and NFC-normalized."""
    return _clean_name_udf(col(name))
