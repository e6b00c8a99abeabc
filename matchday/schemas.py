"""Declared schemas of the raw inputs and of every stored table.

Raw inputs are read with these schemas instead of inferring them, so a file
with an unexpected shape fails or nulls out predictably and nested-field
pruning reaches the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


def _side() -> StructType:
    return _struct(("id", IntegerType()), ("name", StringType()), ("logo", StringType()), ("winner", BooleanType()))


def _pair() -> StructType:
    return _struct(("home", IntegerType()), ("away", IntegerType()))


FIXTURE_FEED = _struct(
    ("fetch_id", LongType()),
    ("fetched_at", TimestampType()),
    (
        "fixture",
        _struct(
            ("id", LongType()),
            ("referee", StringType()),
            ("timezone", StringType()),
            ("date", StringType()),
            ("timestamp", LongType()),
            ("periods", _struct(("first", LongType()), ("second", LongType()))),
            ("venue", _struct(("id", IntegerType()), ("name", StringType()), ("city", StringType()))),
            ("status", _struct(("long", StringType()), ("short", StringType()), ("elapsed", IntegerType()))),
        ),
    ),
    (
        "league",
        _struct(
            ("id", IntegerType()),
            ("name", StringType()),
            ("country", StringType()),
            ("logo", StringType()),
            ("flag", StringType()),
            ("season", IntegerType()),
            ("round", StringType()),
        ),
    ),
    ("teams", _struct(("home", _side()), ("away", _side()))),
    ("goals", _pair()),
    (
        "score",
        _struct(("halftime", _pair()), ("fulltime", _pair()), ("extratime", _pair()), ("penalty", _pair())),
    ),
)

FETCH_LOG = _struct(
    ("fetch_id", LongType()),
    ("endpoint", StringType()),
    ("parameters", _struct(("league", StringType()), ("season", StringType()), ("timezone", StringType()))),
    ("requested_at", TimestampType()),
    ("landed_at", TimestampType()),
    ("http_status", IntegerType()),
    ("errors", ArrayType(StringType())),
    ("results", IntegerType()),
    ("paging", _struct(("current", IntegerType()), ("total", IntegerType()))),
    ("file_path", StringType()),
)

LEAGUE_DIRECTORY = _struct(
    ("country_query", StringType()),
    ("league", _struct(("id", IntegerType()), ("name", StringType()), ("type", StringType()), ("logo", StringType()))),
    ("country", _struct(("name", StringType()), ("code", StringType()), ("flag", StringType()))),
    (
        "seasons",
        ArrayType(
            _struct(("year", IntegerType()), ("start", StringType()), ("end", StringType()), ("current", BooleanType()))
        ),
    ),
    ("fetched_at", TimestampType()),
)

SHEET_LINES = _struct(("file_name", StringType()), ("line_no", IntegerType()), ("line", StringType()))

RAW_TABLES = {
    "fixture_feed": FIXTURE_FEED,
    "fetch_log": FETCH_LOG,
    "league_directory": LEAGUE_DIRECTORY,
    "sheet_lines": SHEET_LINES,
}

# ---------------------------------------------------------------- flat payload
# The 18 payload fields the pipeline keeps, flattened with '_' for '.', plus the
# fetch the row arrived in.
PAYLOAD_FLAT = _struct(
    ("fixture_id", LongType()),
    ("fixture_date", StringType()),
    ("fixture_timestamp", LongType()),
    ("league_id", IntegerType()),
    ("league_name", StringType()),
    ("league_country", StringType()),
    ("league_season", IntegerType()),
    ("league_round", StringType()),
    ("teams_home_id", IntegerType()),
    ("teams_home_name", StringType()),
    ("teams_home_winner", BooleanType()),
    ("teams_away_id", IntegerType()),
    ("teams_away_name", StringType()),
    ("teams_away_winner", BooleanType()),
    ("goals_home", IntegerType()),
    ("goals_away", IntegerType()),
    ("score_halftime_home", IntegerType()),
    ("score_halftime_away", IntegerType()),
    ("fetch_id", LongType()),
)

# ---------------------------------------------------------------- staging tables
FIXTURES = _struct(
    ("fixture_id", LongType()),
    ("fixture_date", TimestampNTZType()),
    ("fixture_timestamp", LongType()),
    ("league_id", IntegerType()),
    ("league_name", StringType()),
    ("league_country", StringType()),
    ("league_season", IntegerType()),
    ("league_round", IntegerType()),
    ("teams_home_id", IntegerType()),
    ("teams_home_name", StringType()),
    ("teams_away_id", IntegerType()),
    ("teams_away_name", StringType()),
)

RESULTS = _struct(
    ("fixture_id", LongType()),
    ("teams_home_winner", BooleanType()),
    ("teams_away_winner", BooleanType()),
    ("goals_home", IntegerType()),
    ("goals_away", IntegerType()),
    ("score_halftime_home", IntegerType()),
    ("score_halftime_away", IntegerType()),
    ("halftime_goals_total", IntegerType()),
    ("fulltime_goals_total", IntegerType()),
    ("match_result", IntegerType()),
)

COUNTERS = ["mp", "w", "d", "l", "gf", "ga", "gd", "pts"]

STANDINGS = _struct(
    ("league_id", IntegerType()),
    ("season", IntegerType()),
    ("round", IntegerType()),
    ("team_id", IntegerType()),
    ("team_position", IntegerType()),
    *[(c, IntegerType()) for c in COUNTERS],
)

VENUE_STANDINGS = _struct(("venue", StringType()), *[(f.name, f.dataType) for f in STANDINGS.fields])

STREAKS = _struct(
    ("fixture_id", LongType()),
    ("no_draw_home", IntegerType()),
    ("draw_home", IntegerType()),
    ("no_draw_away", IntegerType()),
    ("draw_away", IntegerType()),
)

# ---------------------------------------------------------------- warehouse tables
DIM_FIXTURES = _struct(
    ("fixture_id", LongType()), ("fixture_date_utc", TimestampNTZType()), ("fixture_timestamp", LongType())
)

DIM_TEAM = _struct(("team_id", IntegerType()), ("team_name", StringType()))

DIM_LEAGUE_SEASON = _struct(
    ("league_id", IntegerType()),
    ("season", IntegerType()),
    ("league_level", IntegerType()),
    ("league_name", StringType()),
    ("league_country", StringType()),
    ("start_date", DateType()),
    ("end_date", DateType()),
    ("season_info", StringType()),
    ("rounds", IntegerType()),
)

DIM_STANDINGS_TYPE = _struct(("standings_type_id", IntegerType()), ("type_name", StringType()))

FACT_RESULTS = _struct(
    ("id", StringType()),
    ("fixture_id", LongType()),
    ("league_id", IntegerType()),
    ("season", IntegerType()),
    ("round", IntegerType()),
    ("team_home_id", IntegerType()),
    ("team_away_id", IntegerType()),
    ("no_draw_home", IntegerType()),
    ("draw_home", IntegerType()),
    ("no_draw_away", IntegerType()),
    ("draw_away", IntegerType()),
    ("goals_home", IntegerType()),
    ("goals_away", IntegerType()),
    ("score_halftime_home", IntegerType()),
    ("score_halftime_away", IntegerType()),
    ("halftime_goals_total", IntegerType()),
    ("fulltime_goals_total", IntegerType()),
    ("match_result", IntegerType()),
)

FACT_STANDINGS = _struct(
    ("id", StringType()),
    ("league_id", IntegerType()),
    ("season", IntegerType()),
    ("standings_type_id", IntegerType()),
    ("round", IntegerType()),
    ("team_position", IntegerType()),
    ("team_id", IntegerType()),
    *[(c, IntegerType()) for c in COUNTERS],
)

CURRENT_STANDINGS = _struct(
    ("league_id", IntegerType()),
    ("season", IntegerType()),
    ("round", IntegerType()),
    ("standings_type_id", IntegerType()),
    ("team_position", IntegerType()),
    ("team_id", IntegerType()),
    ("team_name", StringType()),
    *[(c, IntegerType()) for c in COUNTERS],
)

# Fetches whose rows a stream has applied to the stored tables.
APPLIED_FETCHES = _struct(
    ("league_id", IntegerType()), ("season", IntegerType()), ("fetch_id", LongType()), ("fetched_at", TimestampType())
)

MARKET_VALUE = _struct(
    ("team_id", IntegerType()),
    ("season", IntegerType()),
    ("squad", IntegerType()),
    ("age", DecimalType(3, 1)),
    ("foreigners", IntegerType()),
    ("market_value", LongType()),
    ("total_market_value", LongType()),
)
