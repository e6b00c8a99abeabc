"""Draw and no-draw streaks: pre-match run lengths and maximal episodes.

Pre-match streaks are window scans per (league, season, team): with n the
row number in kickoff order, the run before row n is
``n - 1 - (last earlier row that broke it, else 0)``. Episodes are gaps and
islands per team across seasons. Each window holds one team's matches, so it
stays small whatever the data size.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchday.functions import columns as C
from matchday.functions.dealing import deal
from matchday.operators.fixtures import select_seasons, select_team_rows, select_teams
from matchday.operators.teams import team_matches

STREAK_MODES = ("played", "schedule")
SERIES_TYPES = (0, 1)


def _check_mode(mode: str) -> str:
    if mode not in STREAK_MODES:
        raise ValueError(f"streak_mode must be 'played' or 'schedule', not {mode!r}")
    return mode


def _check_series(series_type: int) -> int:
    if series_type not in SERIES_TYPES:
        raise ValueError(f"series_type must be 0 (non-draws) or 1 (draws), not {series_type!r}")
    return series_type


def _prematch(sides: DataFrame) -> DataFrame:
    """sides: league_id, season, fixture_id, team_id, is_home, kickoff, played, is_draw."""
    order = Window.partitionBy("league_id", "season", "team_id").orderBy("kickoff", "fixture_id")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    n = F.row_number().over(order)
    # An unplayed fixture breaks both runs; a played one breaks the run of the other kind.
    breaks_draw = F.when(~F.col("played") | ~F.col("is_draw"), F.col("n"))
    breaks_no_draw = F.when(~F.col("played") | F.col("is_draw"), F.col("n"))
    numbered = sides.withColumn("n", n)
    return numbered.select(
        "league_id",
        "season",
        "fixture_id",
        "team_id",
        "is_home",
        (F.col("n") - 1 - F.coalesce(F.max(breaks_no_draw).over(before), F.lit(0))).cast("int").alias("no_draw_streak"),
        (F.col("n") - 1 - F.coalesce(F.max(breaks_draw).over(before), F.lit(0))).cast("int").alias("draw_streak"),
    )


def prematch_streaks_played(matches: DataFrame) -> DataFrame:
    """Runs of draws and non-draws before every played match; unplayed fixtures do not exist here.

    Matches are dealt by league-season once, which also serves what is grouped by
    league, season and more afterwards.
    """
    sides = team_matches(deal(matches, matches.count(), "league_id", "season")).select(
        "league_id",
        "season",
        "fixture_id",
        "team_id",
        "is_home",
        "kickoff",
        F.lit(True).alias("played"),
        (F.col("result") == "D").alias("is_draw"),
    )
    return _prematch(sides)


def prematch_streaks_schedule(fixtures: DataFrame, results: DataFrame) -> DataFrame:
    """Runs before every scheduled fixture; an unplayed fixture gets the running values, then resets both."""
    sched = fixtures.join(results.select("fixture_id", "match_result"), "fixture_id", "left")
    home = F.struct(F.lit(True).alias("is_home"), F.col("teams_home_id").alias("team_id"))
    away = F.struct(F.lit(False).alias("is_home"), F.col("teams_away_id").alias("team_id"))
    sides = sched.select(
        F.col("league_id"),
        F.col("league_season").alias("season"),
        "fixture_id",
        C.kickoff_from_epoch("fixture_timestamp").alias("kickoff"),
        F.col("match_result").isNotNull().alias("played"),
        F.coalesce(F.col("match_result") == 0, F.lit(False)).alias("is_draw"),
        F.inline(F.array(home, away)),
    )
    return _prematch(sides)


def fixture_streaks(prematch: DataFrame, extra: Iterable[Column] = ()) -> DataFrame:
    """Both sides' pre-match streaks on one row per fixture (a keyed aggregate, not a self-join).

    A fixture is of one league-season, so grouping by that too leaves rows where they are.
    """
    home = F.col("is_home")
    both = prematch.groupBy("league_id", "season", "fixture_id", *extra).agg(
        F.max(F.when(home, F.col("no_draw_streak"))).alias("no_draw_home"),
        F.max(F.when(home, F.col("draw_streak"))).alias("draw_home"),
        F.max(F.when(~home, F.col("no_draw_streak"))).alias("no_draw_away"),
        F.max(F.when(~home, F.col("draw_streak"))).alias("draw_away"),
    )
    return both.drop("league_id", "season")


def draw_chance_by_streak(matches: DataFrame) -> DataFrame:
    """How often a team draws after each length of run, beside the draws of its whole league.

    Every match counts once for either side, with the side's runs before it.
    Lengths that hardly occur are kept, so read `draw_pct` with `matches`.
    """
    drawn = matches.select("fixture_id", (F.col("match_result") == 0).alias("drawn"))
    lengths = prematch_streaks_played(matches).join(drawn, "fixture_id").groupBy("league_id", "no_draw_streak", "draw_streak")
    counts = lengths.agg(F.count(F.lit(1)).alias("matches"), F.count_if("drawn").alias("draws"))
    league = Window.partitionBy("league_id")

    def pct(draws: Column, of: Column) -> Column:
        return C.round_half_even_2(draws / of * F.lit(100.0))

    return counts.withColumn("draw_pct", pct(F.col("draws"), F.col("matches"))).withColumn(
        "league_draw_pct", pct(F.sum("draws").over(league), F.sum("matches").over(league))
    )


# ------------------------------------------------------------------ episodes
def all_episodes(matches: DataFrame, teams: object = "all") -> DataFrame:
    """Every maximal run of draws (series_type 1) and non-draws (0) in each team's whole history.

    One window pass per team over all its matches across seasons and leagues:
    islands of equal draw/non-draw kind are numbered with a running sum of
    kind changes, then each island is one aggregate row. An episode belongs to
    the league and season of its last match; its end day is the day of the
    match that broke it (null while open) and its start day null when it opens
    the team's history.
    """
    tm = select_team_rows(team_matches(select_teams(matches, teams)), teams).select(
        "team_id",
        "fixture_id",
        "league_id",
        "season",
        "kickoff",
        (F.col("result") == "D").cast("int").alias("kind"),
    )
    order = Window.partitionBy("team_id").orderBy("kickoff", "fixture_id")
    day = C.utc_day(F.unix_seconds(F.col("kickoff")))
    marked = tm.select(
        "*",
        day.alias("day"),
        F.lead(day).over(order).alias("next_day"),
        F.row_number().over(order).alias("n"),
        F.coalesce((F.lag("kind").over(order) != F.col("kind")).cast("int"), F.lit(0)).alias("change"),
    )
    islands = marked.withColumn(
        "island", F.sum("change").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    ep = islands.groupBy("team_id", "island").agg(
        F.first("kind").alias("series_type"),
        F.count(F.lit(1)).cast("int").alias("length"),
        F.min(F.struct("n", "fixture_id", "day")).alias("first"),
        F.max(F.struct("n", "league_id", "season", "next_day")).alias("last"),
    )
    start_day = F.when(F.col("first.n") > 1, F.col("first.day"))
    end_day = F.col("last.next_day")
    label = F.concat(
        F.coalesce(F.date_format(start_day, "yyyy-MM-dd"), F.lit("NoData")),
        F.lit("__"),
        F.coalesce(F.date_format(end_day, "yyyy-MM-dd"), F.lit("ToDate")),
    )
    return ep.select(
        "team_id",
        F.col("series_type").cast("int").alias("series_type"),
        F.col("first.fixture_id").alias("first_fixture_id"),
        F.col("last.league_id").alias("league_id"),
        F.col("last.season").alias("season"),
        "length",
        start_day.alias("start_day"),
        end_day.alias("end_day"),
        label.alias("label"),
        F.col("first.n").alias("first_n"),
    )


def streak_episodes(
    matches: DataFrame, series_type: int = 1, seasons: object = "all", teams: object = "all"
) -> DataFrame:
    """Maximal runs of one type; the season filter applies to episodes after they are found."""
    _check_series(series_type)
    ep = all_episodes(matches, teams).filter(F.col("series_type") == series_type)
    return select_seasons(ep, seasons).drop("first_n")


def longest_streak(
    matches: DataFrame, series_type: int = 1, seasons: object = "all", teams: object = "all"
) -> DataFrame:
    """Each team's longest episode; ties go to the one that started first."""
    _check_series(series_type)
    ep = select_seasons(all_episodes(matches, teams).filter(F.col("series_type") == series_type), seasons)
    best = ep.groupBy("team_id").agg(
        F.max(F.struct(F.col("length").alias("best_length"), (-F.col("first_n")).alias("neg_n"), *[F.col(c) for c in _EP_COLS])).alias("b")
    )
    return best.select(*[F.col(f"b.{c}").alias(c) for c in _EP_COLS])


_EP_COLS = [
    "team_id",
    "series_type",
    "first_fixture_id",
    "league_id",
    "season",
    "length",
    "start_day",
    "end_day",
    "label",
]


def mean_streak(
    matches: DataFrame, series_type: int = 1, seasons: object = "all", teams: object = "all"
) -> DataFrame:
    """Each team's episode count and mean episode length, rounded half to even to 2 decimals."""
    _check_series(series_type)
    ep = select_seasons(all_episodes(matches, teams).filter(F.col("series_type") == series_type), seasons)
    return ep.groupBy("team_id", "series_type").agg(
        F.count(F.lit(1)).alias("episodes"), C.round_half_even_2(F.avg("length")).alias("mean_length")
    )
