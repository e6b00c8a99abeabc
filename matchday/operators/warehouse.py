"""Warehouse dimensions, facts, lookups and views.

Facts and dimensions are keyed joins on fixture_id or (league_id, season);
none of them assumes a particular league or round count. Lookups such as the
current season or round are per-league aggregates joined back, never scalar
subqueries evaluated row by row.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.functions import columns as C
from matchday.schemas import DIM_STANDINGS_TYPE

COUNTERS = ["mp", "w", "d", "l", "gf", "ga", "gd", "pts"]

# The natural keys that the ids of the facts are taken from.
RESULTS_KEY = ["fixture_id"]
STANDINGS_KEY = ["league_id", "season", "standings_type_id", "round", "team_id"]


def dim_fixtures(fixtures: DataFrame, extra: Iterable[Column] = ()) -> DataFrame:
    """Fixture id, UTC kickoff without zone and epoch value of every regular-season fixture."""
    return fixtures.select(
        "fixture_id", F.col("fixture_date").alias("fixture_date_utc"), "fixture_timestamp", *extra
    )


def dim_standings_type(spark: SparkSession) -> DataFrame:
    """The three standings types: 1 overall, 2 home, 3 away."""
    return spark.createDataFrame(C.STANDINGS_TYPES, DIM_STANDINGS_TYPE)


def fact_results(matches: DataFrame, streaks: DataFrame) -> DataFrame:
    """Played regular-season matches with teams, round, both sides' pre-match streaks and the result."""
    return matches.join(streaks, "fixture_id").select(
        C.surrogate_key(*RESULTS_KEY).alias("id"),
        "fixture_id",
        "league_id",
        "season",
        "round",
        F.col("home_team_id").alias("team_home_id"),
        F.col("away_team_id").alias("team_away_id"),
        "no_draw_home",
        "draw_home",
        "no_draw_away",
        "draw_away",
        "goals_home",
        "goals_away",
        F.col("ht_home").alias("score_halftime_home"),
        F.col("ht_away").alias("score_halftime_away"),
        F.col("ht_total").alias("halftime_goals_total"),
        F.col("ft_total").alias("fulltime_goals_total"),
        "match_result",
    )


def fact_standings(overall: DataFrame, venue: DataFrame) -> DataFrame:
    """The overall (1), home (2) and away (3) tables after every round, stacked and keyed."""
    typed_venue = venue.withColumn(
        "standings_type_id", F.when(F.col("venue") == "home", F.lit(2)).otherwise(F.lit(3))
    ).drop("venue")
    stacked = overall.withColumn("standings_type_id", F.lit(1)).unionByName(typed_venue)
    return stacked.select(
        C.surrogate_key(*STANDINGS_KEY).alias("id"),
        "league_id",
        "season",
        "standings_type_id",
        "round",
        "team_position",
        "team_id",
        *COUNTERS,
    )


def surrogate_keys(fact_results_df: DataFrame, fact_standings_df: DataFrame) -> DataFrame:
    """Natural key and its SHA-256 id for every row of both facts."""
    results = fact_results_df.select(
        F.lit("results").alias("fact"), C.natural_key(*RESULTS_KEY).alias("natural_key")
    )
    standings = fact_standings_df.select(
        F.lit("standings").alias("fact"), C.natural_key(*STANDINGS_KEY).alias("natural_key")
    )
    both = results.unionByName(standings)
    return both.withColumn("id", F.sha2("natural_key", 256))


# ------------------------------------------------------------------ current season and rounds
# These and the outcome shares take played matches, from the match set or from the stored facts.
def current_season(matches: DataFrame) -> DataFrame:
    """Each league's latest season with a result."""
    return matches.groupBy("league_id").agg(F.max("season").alias("current_season"))


def current_round(matches: DataFrame) -> DataFrame:
    """Each league's highest round with a result in its current season (scoped to that league)."""
    latest = matches.groupBy("league_id").agg(F.max(F.struct("season", "round")).alias("m"))
    return latest.select("league_id", F.col("m.season").alias("season"), F.col("m.round").alias("current_round"))


def next_round(current: DataFrame, league_seasons: DataFrame) -> DataFrame:
    """Current round + 1, capped at the league-season's number of rounds when that is known."""
    rounds = league_seasons.select("league_id", "season", "rounds")
    joined = current.join(rounds, ["league_id", "season"], "left")
    nxt = F.col("current_round") + 1
    capped = F.when(F.col("rounds").isNotNull(), F.least(nxt, F.col("rounds"))).otherwise(nxt)
    return joined.select("league_id", "season", capped.alias("next_round"))


def current_standings(fact_standings_df: DataFrame, current: DataFrame, team_names: DataFrame) -> DataFrame:
    """All three tables of each league at its current season and round, with team names."""
    at = current.select("league_id", "season", F.col("current_round").alias("round"))
    rows = fact_standings_df.join(at, ["league_id", "season", "round"])
    named = rows.join(team_names.select("team_id", "team_name"), "team_id", "left")
    return named.select(
        "league_id", "season", "round", "standings_type_id", "team_position", "team_id", "team_name", *COUNTERS
    )


def current_table(current_standings_df: DataFrame) -> DataFrame:
    """Each league's overall current standings in position order."""
    return (
        current_standings_df.filter(F.col("standings_type_id") == 1)
        .drop("standings_type_id")
        .orderBy("league_id", "team_position")
    )


# ------------------------------------------------------------------ views
def match_results_view(
    dim_fixtures_df: DataFrame, fixtures: DataFrame, matches: DataFrame, dim_team_df: DataFrame
) -> DataFrame:
    """Every fixture with kickoff, both team names and score text (null until played), by kickoff."""
    sched = fixtures.select(
        "fixture_id",
        "league_id",
        F.col("league_season").alias("season"),
        F.col("league_round").alias("round"),
        "teams_home_id",
        "teams_away_id",
    )
    home = dim_team_df.select(F.col("team_id").alias("teams_home_id"), F.col("team_name").alias("team_home_name"))
    away = dim_team_df.select(F.col("team_id").alias("teams_away_id"), F.col("team_name").alias("team_away_name"))
    score = matches.select(
        "fixture_id", C.score_label("goals_home", "goals_away").alias("match_result")
    )
    view = (
        dim_fixtures_df.join(sched, "fixture_id", "left")
        .join(home, "teams_home_id", "left")
        .join(away, "teams_away_id", "left")
        .join(score, "fixture_id", "left")
    )
    return view.select(
        "fixture_id",
        "league_id",
        "fixture_date_utc",
        "team_home_name",
        "team_away_name",
        "season",
        "round",
        "match_result",
    ).orderBy("fixture_date_utc", "fixture_id")


def match_performance(fact_results_df: DataFrame, fact_standings_df: DataFrame, round_offset: int = 0) -> DataFrame:
    """Each played match with both sides' overall standings row at round - round_offset.

    With the default 0 the standings include the match itself and so leak its
    result into any model trained on them; 1 uses only earlier rounds.
    """
    if round_offset not in (0, 1):
        raise ValueError("round_offset must be 0 or 1")
    overall = fact_standings_df.filter(F.col("standings_type_id") == 1).select(
        "league_id", "season", "round", "team_id", "team_position", "mp", "d", "gd", "pts"
    )

    def side(prefix: str) -> DataFrame:
        return overall.select(
            "league_id",
            "season",
            F.col("round").alias("at_round"),
            F.col("team_id").alias(f"team_{prefix}_id"),
            F.col("team_position").alias(f"team_{prefix}_table_pos"),
            F.col("d").alias(f"team_{prefix}_draws"),
            F.col("gd").alias(f"team_{prefix}_goals_diff"),
            F.col("pts").alias(f"team_{prefix}_pts"),
            F.col("mp").alias(f"team_{prefix}_mp"),
        )

    base = fact_results_df.withColumn("at_round", F.col("round") - F.lit(round_offset))
    keys = ["league_id", "season", "at_round"]
    joined = base.join(side("home"), keys + ["team_home_id"], "left").join(side("away"), keys + ["team_away_id"], "left")
    return joined.select(
        "league_id",
        "fixture_id",
        "season",
        "round",
        "team_home_id",
        "team_away_id",
        "no_draw_home",
        "draw_home",
        "no_draw_away",
        "draw_away",
        "goals_home",
        "goals_away",
        "score_halftime_home",
        "score_halftime_away",
        "match_result",
        "team_home_table_pos",
        "team_home_draws",
        "team_home_goals_diff",
        "team_home_pts",
        "team_away_table_pos",
        "team_away_draws",
        "team_away_goals_diff",
        "team_away_pts",
        F.abs(F.col("team_home_table_pos") - F.col("team_away_table_pos")).alias("table_pos_diff"),
        C.ratio_half_up_2("team_home_draws", "team_home_mp").alias("draw_home_pcts"),
        C.ratio_half_up_2("team_away_draws", "team_away_mp").alias("draw_away_pcts"),
    )


def last_round_results(view: DataFrame, current: DataFrame) -> DataFrame:
    """Rows of match_results_view at each league's current season and round (unplayed included)."""
    at = current.select("league_id", "season", F.col("current_round").alias("round"))
    return view.join(at, ["league_id", "season", "round"], "left_semi")


def next_round_fixtures(view: DataFrame, next_rounds: DataFrame) -> DataFrame:
    """Rows of match_results_view at each league's current season and next round."""
    at = next_rounds.select("league_id", "season", F.col("next_round").alias("round"))
    return view.join(at, ["league_id", "season", "round"], "left_semi")


def league_outcome_shares(matches: DataFrame, league_seasons: DataFrame) -> DataFrame:
    """Outcome fractions per league-season (half up to 2 decimals), with league name and country."""
    counts = matches.groupBy("league_id", "season", "match_result").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy("league_id", "season").agg(F.sum("n").alias("total"))
    names = league_seasons.select("league_id", "league_name", "league_country").distinct()
    shares = counts.join(totals, ["league_id", "season"]).join(names, "league_id")
    return shares.select(
        "league_id",
        "league_name",
        "league_country",
        "season",
        C.outcome_label("match_result").alias("match_result"),
        C.ratio_half_up_2("n", "total").alias("results_pcts"),
    )
