"""Chances of the three outcomes of every fixture, from earlier matches only.

The shares of home wins, draws and away wins among all earlier matches are the
start. They are then shifted by how much better the home team has done so far
than its opponent: by its wins less its losses over its matches, to which a
number of level ones is added, so that short records count for little.

Only matches with an earlier kickoff count, so results that come in later never
change a forecast. Windows hold one team's matches, one day's kickoffs or one
row a day, whatever the number of leagues.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchday.functions import columns as C
from matchday.operators.fixtures import regular_season_only

#: Level matches that every team's record starts with.
LEVEL_MATCHES = 20

_OUTCOMES = {"home_win": 1, "draw": 0, "away_win": 2}
_SIDES = ("home", "away")


def earlier_outcomes(fixtures: DataFrame) -> DataFrame:
    """For each kickoff second (`at`), how often each outcome occurred before it."""
    day = F.floor(F.col("at") / 86_400)
    counts = [F.count_if(F.col("match_result") == code).alias(name) for name, code in _OUTCOMES.items()]
    instants = fixtures.groupBy("at", day.alias("day")).agg(*counts)
    days = instants.groupBy("day").agg(*(F.sum(name).alias(f"{name}_of_day") for name in _OUTCOMES))
    before_day = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)  # one row a day, so never many
    earlier_days = days.select("day", *(F.sum(f"{name}_of_day").over(before_day).alias(f"{name}_before") for name in _OUTCOMES))
    same_day = Window.partitionBy("day").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)

    def total(name: str) -> Column:
        return F.coalesce(F.sum(name).over(same_day), F.lit(0)) + F.coalesce(f"{name}_before", F.lit(0))

    return instants.join(earlier_days, "day").select("at", *(total(name).alias(name) for name in _OUTCOMES))


def earlier_records(fixtures: DataFrame) -> DataFrame:
    """For each fixture, how well either team has done before it, from -1 to 1 (`home` and `away`)."""
    won = {"home": F.col("match_result") == 1, "away": F.col("match_result") == 2}
    points = F.when(F.col("match_result").isNotNull(), F.lit(0))
    sides = [
        F.struct(
            F.lit(side).alias("side"),
            F.col(f"{side}_team_id").alias("team_id"),
            F.when(won[side], 1).when(won[other], -1).otherwise(points).alias("balance"),
        )
        for side, other in zip(_SIDES, reversed(_SIDES))
    ]
    before = Window.partitionBy("team_id").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    record = F.coalesce(F.sum("balance").over(before), F.lit(0)) / (F.count("balance").over(before) + LEVEL_MATCHES)
    rows = fixtures.select("fixture_id", "at", F.inline(F.array(*sides))).select("fixture_id", "side", record.alias("record"))
    return rows.groupBy("fixture_id").agg(*(F.max(F.when(F.col("side") == s, F.col("record"))).alias(s) for s in _SIDES))


def match_forecast(state: DataFrame) -> DataFrame:
    """Every regular-season fixture, played or not, with the chances of its outcomes before kickoff."""
    result = C.match_result("goals_home", "goals_away").alias("match_result")
    columns = ["fixture_id", "league_id", "season", "kickoff", "home_team_id", "away_team_id"]
    # checkpoint: read for the outcomes, the records and the result
    fixtures = regular_season_only(state).select(*columns, result, F.col("fixture_timestamp").alias("at")).checkpoint()
    shift = F.exp(F.col("home") - F.col("away"))
    odds = {"home_win": (F.col("home_win") + 1) * shift, "draw": F.col("draw") + 1, "away_win": (F.col("away_win") + 1) / shift}
    total = odds["home_win"] + odds["draw"] + odds["away_win"]
    joined = fixtures.join(earlier_outcomes(fixtures), "at").join(earlier_records(fixtures), "fixture_id")
    return joined.select(
        *columns,
        *((odds[name] / total).alias(f"chance_{name}") for name in _OUTCOMES),
        "match_result",
    )
