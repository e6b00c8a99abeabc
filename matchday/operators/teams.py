"""Team-side view of matches and per-team / per-league identity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TEAM_MATCH_COLUMNS = [
    "fixture_id",
    "league_id",
    "season",
    "round",
    "kickoff",
    "is_home",
    "team_id",
    "team_name",
    "opponent_id",
    "opponent_name",
    "goals_for",
    "goals_against",
    "result",
    "points",
]


def team_matches(matches: DataFrame) -> DataFrame:
    """Two rows per match, one from each team's side, produced in one pass with inline().

    This is the base of tables, streaks and team reports: the home side is
    emitted with is_home true and the away side with goals swapped.
    """
    home = F.struct(
        F.lit(True).alias("is_home"),
        F.col("home_team_id").alias("team_id"),
        F.col("home_team_name").alias("team_name"),
        F.col("away_team_id").alias("opponent_id"),
        F.col("away_team_name").alias("opponent_name"),
        F.col("goals_home").alias("goals_for"),
        F.col("goals_away").alias("goals_against"),
    )
    away = F.struct(
        F.lit(False).alias("is_home"),
        F.col("away_team_id").alias("team_id"),
        F.col("away_team_name").alias("team_name"),
        F.col("home_team_id").alias("opponent_id"),
        F.col("home_team_name").alias("opponent_name"),
        F.col("goals_away").alias("goals_for"),
        F.col("goals_home").alias("goals_against"),
    )
    sides = matches.select("fixture_id", "league_id", "season", "round", "kickoff", F.inline(F.array(home, away)))
    gf, ga = F.col("goals_for"), F.col("goals_against")
    return sides.select(
        *[c for c in TEAM_MATCH_COLUMNS if c not in ("result", "points")],
        F.when(gf > ga, "W").when(gf == ga, "D").otherwise("L").alias("result"),
        F.when(gf > ga, 3).when(gf == ga, 1).otherwise(0).alias("points"),
    )


def latest_name(kickoff: str = "kickoff", fixture_id: str = "fixture_id", name: str = "team_name"):
    """Aggregate picking the name on the latest-kickoff row (ties: higher fixture id)."""
    return F.max(F.struct(F.col(kickoff), F.col(fixture_id), F.col(name)))[name]


def team_directory(matches: DataFrame) -> DataFrame:
    """One row per team id seen on either side, with its latest name and that match's season."""
    tm = team_matches(matches)
    latest = F.max(F.struct("kickoff", "fixture_id", "team_name", "season")).alias("m")
    return tm.groupBy("team_id").agg(latest).select(
        "team_id", F.col("m.team_name").alias("team_name"), F.col("m.season").alias("last_season")
    )


def dataset_summary(matches_with_league: DataFrame) -> DataFrame:
    """Identity of each league in the match data: name, country, seasons covered and match count.

    Expects the match set with league_name and league_country carried along.
    """
    latest = F.max(F.struct("kickoff", "fixture_id", "league_name", "league_country")).alias("m")
    return matches_with_league.groupBy("league_id").agg(
        latest,
        F.sort_array(F.collect_set("season")).alias("seasons"),
        F.count(F.lit(1)).alias("matches"),
    ).select(
        "league_id",
        F.col("m.league_name").alias("league_name"),
        F.col("m.league_country").alias("league_country"),
        "seasons",
        "matches",
    )
