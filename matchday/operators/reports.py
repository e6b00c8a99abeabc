"""Outcome, scoreline and team draw reports over the played match set.

Reports are long-form DataFrames keyed by league (and season); wide forms are
thin pivots on top. Totals across seasons come from a second, tiny aggregate
over the per-season counts rather than a second pass over the matches.
Percentages follow two rounding rules, see :mod:`matchday.functions.columns`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from matchday.functions import columns as C
from matchday.operators.fixtures import _selection, select_seasons, select_team_rows
from matchday.operators.standings import league_table
from matchday.operators.streaks import all_episodes
from matchday.operators.teams import latest_name, team_matches

LS = ["league_id", "season"]
SCORE_TYPES = ("fulltime", "halftime", "draw")
MEASURES = ("count", "pcts")


def _outcome_counts_cols() -> list[Column]:
    r = F.col("match_result")
    return [
        F.count_if(r == 1).alias("home_win"),
        F.count_if(r == 0).alias("draw"),
        F.count_if(r == 2).alias("away_win"),
    ]


def _to_long(df: DataFrame, keys: list[str]) -> DataFrame:
    """Turn home_win / draw / away_win count columns into three (outcome, matches) rows."""
    rows = F.array(*[F.struct(F.lit(o).alias("outcome"), F.col(o).alias("matches")) for o in C.OUTCOME_ORDER])
    return df.select(*keys, F.inline(rows))


def draw_rate(matches: DataFrame, seasons: object = "all") -> DataFrame:
    """Share of played matches that ended level, per league, as an unrounded fraction."""
    agg = select_seasons(matches, seasons).groupBy("league_id").agg(
        F.count_if(F.col("match_result") == 0).alias("draws"), F.count(F.lit(1)).alias("matches")
    )
    return agg.withColumn("draw_rate", F.col("draws") / F.col("matches"))


def outcome_counts(matches: DataFrame, seasons: object = "all") -> DataFrame:
    """Home wins, draws and away wins per league and season, plus an all-season total (season null)."""
    per_season = select_seasons(matches, seasons).groupBy(*LS).agg(*_outcome_counts_cols())
    total = per_season.groupBy("league_id").agg(
        F.lit(None).cast("int").alias("season"), *[F.sum(o).alias(o) for o in C.OUTCOME_ORDER]
    )
    return _to_long(per_season.unionByName(total), LS)


def outcome_shares(matches: DataFrame, seasons: object = "all") -> DataFrame:
    """outcome_counts with pct = 100 * matches / slice total, rounded half to even."""
    counts = outcome_counts(matches, seasons)
    slice_total = F.sum("matches").over(Window.partitionBy("league_id", "season"))
    with_total = counts.withColumn("slice_total", slice_total)
    pct = C.round_half_even_2(F.lit(100.0) * F.col("matches") / F.col("slice_total"))
    return with_total.filter(F.col("slice_total") > 0).withColumn("pct", pct).drop("slice_total")


def _month(kickoff: str = "kickoff") -> Column:
    return F.month(C.utc_day(F.unix_seconds(F.col(kickoff))))


def monthly_outcomes(matches: DataFrame, seasons: object = "all") -> DataFrame:
    """Outcome counts per UTC calendar month, pooled over years and seasons."""
    per = select_seasons(matches, seasons).groupBy("league_id", _month().alias("month")).agg(*_outcome_counts_cols())
    return _to_long(per, ["league_id", "month"])


def monthly_outcome_shares(matches: DataFrame, seasons: object = "all") -> DataFrame:
    """Monthly outcome percentages and, with month null, the unweighted mean of those percentages."""
    counts = monthly_outcomes(matches, seasons)
    month_total = F.sum("matches").over(Window.partitionBy("league_id", "month"))
    monthly = counts.select(
        "league_id", "month", "outcome", C.round_half_even_2(F.lit(100.0) * F.col("matches") / month_total).alias("pct")
    )
    mean = monthly.groupBy("league_id", "outcome").agg(
        F.lit(None).cast("int").alias("month"), C.round_half_even_2(F.avg("pct")).alias("pct")
    )
    return monthly.unionByName(mean)


def _scores(matches: DataFrame, scores_type: str) -> DataFrame:
    if scores_type not in SCORE_TYPES:
        raise ValueError(f"scores_type must be one of {SCORE_TYPES}, not {scores_type!r}")
    if scores_type == "halftime":
        return matches.withColumn("score", F.col("ht_label"))
    scored = matches.withColumn("score", F.col("ft_label"))
    return scored.filter(F.col("match_result") == 0) if scores_type == "draw" else scored


def scoreline_distribution(matches: DataFrame, scores_type: str = "fulltime") -> DataFrame:
    """Matches and percentage per league, season and exact score."""
    counts = _scores(matches, scores_type).groupBy(*LS, "score").agg(F.count(F.lit(1)).alias("matches"))
    den = F.sum("matches").over(Window.partitionBy(*LS))
    return counts.select(
        *LS,
        F.lit(scores_type).alias("scores_type"),
        "score",
        "matches",
        C.round_half_even_2(F.col("matches") / den * F.lit(100.0)).alias("pct"),
    )


def scoreline_pooled(matches: DataFrame, scores_type: str = "fulltime", seasons: object = "all") -> DataFrame:
    """Score counts summed over the chosen seasons with percentages recomputed on the pooled total."""
    dist = select_seasons(scoreline_distribution(matches, scores_type), seasons)
    pooled = dist.groupBy("league_id", "scores_type", "score").agg(F.sum("matches").alias("matches"))
    den = F.sum("matches").over(Window.partitionBy("league_id"))
    return pooled.select(
        "league_id",
        F.lit(None).cast("int").alias("season"),
        "scores_type",
        "score",
        "matches",
        C.round_half_even_2(F.col("matches") / den * F.lit(100.0)).alias("pct"),
    )


def team_scorelines(matches: DataFrame, seasons: object = "all", teams: object = "all") -> DataFrame:
    """Home and away match counts per chosen team, season and full-time label (always home:away)."""
    ms = select_seasons(matches, seasons)
    sides = ms.select(
        "season",
        "ft_label",
        F.inline(
            F.array(
                F.struct(F.col("home_team_id").alias("team_id"), F.lit(True).alias("is_home")),
                F.struct(F.col("away_team_id").alias("team_id"), F.lit(False).alias("is_home")),
            )
        ),
    )
    sides = select_team_rows(sides, teams)
    return sides.groupBy("team_id", "season", F.col("ft_label").alias("score")).agg(
        F.count_if(F.col("is_home")).alias("home_matches"), F.count_if(~F.col("is_home")).alias("away_matches")
    )


def team_goal_profile(matches: DataFrame, seasons: object = "all", teams: object = "all") -> DataFrame:
    """(gf + ga) / mp to 2 decimals and gd per team-season; teams are filtered after ranking."""
    table = league_table(matches, seasons)
    table = select_team_rows(table, teams)
    goal_mean = C.round_half_even_2((F.col("gf") + F.col("ga")) / F.col("mp"))
    return table.select(*LS, "team_id", "mp", "gf", "ga", "gd", goal_mean.alias("goal_mean"))


def _draw_pct(draws: Column, matches: Column) -> Column:
    return F.when(matches > 0, C.round_half_even_2(draws / matches * F.lit(100.0))).otherwise(F.lit(0.0))


def _chosen_season_count(matches: DataFrame, seasons: object) -> int:
    """How many seasons the selection covers ('all': the distinct seasons in the data; one scalar)."""
    chosen = _selection(seasons)
    if chosen is None:
        return matches.select(F.count_distinct("season")).first()[0]
    return len(set(chosen))


def team_draw_summary(matches: DataFrame, seasons: object = "all") -> DataFrame:
    """Draws, matches and draw % per league, team and season, 0 where the team did not play.

    Each league's teams are crossed with that league's chosen seasons through
    a many-to-one join with the league's (small, bounded) season list. When the
    selection covers more than one season a total row with season null is added.
    """
    ms = select_seasons(matches, seasons)
    tm = team_matches(ms)
    played = tm.groupBy("league_id", "team_id", "season").agg(
        F.count_if(F.col("result") == "D").alias("draws"), F.count(F.lit(1)).alias("matches")
    )
    league_seasons = ms.groupBy("league_id").agg(F.collect_set("season").alias("seasons"))
    teams = played.select("league_id", "team_id").distinct()
    grid = teams.join(league_seasons, "league_id").select("league_id", "team_id", F.explode("seasons").alias("season"))
    per_season = grid.join(played, ["league_id", "team_id", "season"], "left").select(
        "league_id",
        "team_id",
        "season",
        F.coalesce("draws", F.lit(0)).cast("long").alias("draws"),
        F.coalesce("matches", F.lit(0)).cast("long").alias("matches"),
    )
    both = per_season
    if _chosen_season_count(ms, seasons) > 1:
        totals = per_season.groupBy("league_id", "team_id").agg(
            F.lit(None).cast("int").alias("season"), F.sum("draws").alias("draws"), F.sum("matches").alias("matches")
        )
        both = per_season.unionByName(totals)
    return both.withColumn("draw_pct", _draw_pct(F.col("draws"), F.col("matches")))


def top_draw_teams(
    matches: DataFrame, measure: str = "count", season: int | None = None, top: int = 15, seasons: object = "all"
) -> DataFrame:
    """Per league, teams ranked by draws ('count') or draw % ('pcts'); keep the head (top > 0) or tail (top < 0)."""
    if measure not in MEASURES:
        raise ValueError(f"measure must be 'count' or 'pcts', not {measure!r}")
    if not isinstance(top, int) or top == 0:
        raise ValueError("top must be a non-zero int")
    summary = team_draw_summary(matches, seasons)
    if season is None:
        # The total row when there is one, otherwise the only season.
        has_total = F.max(F.col("season").isNull().cast("int")).over(Window.partitionBy("league_id", "team_id"))
        rows = summary.withColumn("has_total", has_total).filter(
            F.col("season").isNull() | (F.col("has_total") == 0)
        )
    else:
        rows = summary.filter(F.col("season") == season)
    names = team_matches(select_seasons(matches, seasons)).groupBy("league_id", "team_id").agg(
        latest_name().alias("team_name")
    )
    rows = rows.join(names, ["league_id", "team_id"], "left")
    value = F.col("draws") if measure == "count" else F.col("draw_pct")
    w = Window.partitionBy("league_id").orderBy(value.desc(), F.col("team_name").asc(), F.col("team_id").asc())
    ranked = rows.withColumn("rank", F.row_number().over(w)).withColumn(
        "n", F.count(F.lit(1)).over(Window.partitionBy("league_id"))
    )
    keep = F.col("rank") <= top if top > 0 else F.col("rank") > F.col("n") + top
    return ranked.filter(keep).select("league_id", "team_id", "team_name", "draws", "draw_pct", F.col("rank").cast("int"))


PERFORMANCE_MEASURES = [
    "team_position",
    "draw_pct",
    "max_no_draw",
    "mean_no_draw",
    "max_draw",
    "mean_draw",
    "goal_mean",
    "gd",
]


def draw_performance_long(matches: DataFrame, seasons: object = "all", teams: object = "all") -> DataFrame:
    """Eight draw measures per league, season and team; missing measures are 0, all-zero rows dropped."""
    keys = ["league_id", "season", "team_id"]
    table = league_table(matches, seasons).select(*keys, "team_position", "gd", "mp", "gf", "ga")
    table = table.withColumn("goal_mean", C.round_half_even_2((F.col("gf") + F.col("ga")) / F.col("mp"))).drop(
        "mp", "gf", "ga"
    )
    draws = team_draw_summary(matches, seasons).filter(F.col("season").isNotNull()).select(*keys, "draw_pct")
    ep = select_seasons(all_episodes(matches), seasons)
    streaks = ep.groupBy(*keys).agg(
        F.max(F.when(F.col("series_type") == 0, F.col("length"))).alias("max_no_draw"),
        C.round_half_even_2(F.avg(F.when(F.col("series_type") == 0, F.col("length")))).alias("mean_no_draw"),
        F.max(F.when(F.col("series_type") == 1, F.col("length"))).alias("max_draw"),
        C.round_half_even_2(F.avg(F.when(F.col("series_type") == 1, F.col("length")))).alias("mean_draw"),
    )
    joined = table.join(draws, keys, "full").join(streaks, keys, "full")
    joined = select_team_rows(joined, teams)
    ints = {"team_position", "max_no_draw", "max_draw", "gd"}
    filled = joined.select(
        *keys,
        *[
            F.coalesce(F.col(m), F.lit(0) if m in ints else F.lit(0.0)).cast("int" if m in ints else "double").alias(m)
            for m in PERFORMANCE_MEASURES
        ],
    )
    any_nonzero = F.greatest(*[F.col(m) != 0 for m in PERFORMANCE_MEASURES])
    return filled.filter(any_nonzero)


def draw_performance(matches: DataFrame, seasons: object = "all", teams: object = "all") -> DataFrame:
    """One wide row per league and team: each season's eight measures as ``<measure>_<season>``
    columns, plus totals across the chosen seasons (draw %, longest and mean episodes).
    Missing values are 0."""
    long = draw_performance_long(matches, seasons, teams)
    season_list = sorted(r[0] for r in long.select("season").distinct().collect())
    wide = long.groupBy("league_id", "team_id").pivot("season", season_list).agg(
        *[F.first(m).alias(m) for m in PERFORMANCE_MEASURES]
    )
    renamed = wide.select(
        "league_id",
        "team_id",
        *[F.col(f"{s}_{m}").alias(f"{m}_{s}") for s in season_list for m in PERFORMANCE_MEASURES],
    )
    summary = team_draw_summary(matches, seasons)
    total_pct = summary.groupBy("league_id", "team_id").agg(
        _draw_pct(F.sum(F.when(F.col("season").isNotNull(), F.col("draws"))), F.sum(F.when(F.col("season").isNotNull(), F.col("matches")))).alias("draw_pct_total")
    )
    ep = select_seasons(all_episodes(matches), seasons)
    total_streaks = ep.groupBy("league_id", "team_id").agg(
        F.max(F.when(F.col("series_type") == 0, F.col("length"))).alias("max_no_draw_total"),
        C.round_half_even_2(F.avg(F.when(F.col("series_type") == 0, F.col("length")))).alias("mean_no_draw_total"),
        F.max(F.when(F.col("series_type") == 1, F.col("length"))).alias("max_draw_total"),
        C.round_half_even_2(F.avg(F.when(F.col("series_type") == 1, F.col("length")))).alias("mean_draw_total"),
    )
    out = renamed.join(total_pct, ["league_id", "team_id"], "left").join(
        total_streaks, ["league_id", "team_id"], "left"
    )
    return out.fillna(0)


def unknown_selection(
    matches: DataFrame, seasons: object = "all", teams: object = "all"
) -> DataFrame:
    """Requested seasons or team ids that never occur in the match data ('all' requests nothing)."""
    spark: SparkSession = matches.sparkSession
    schema = StructType([StructField("kind", StringType()), StructField("value", LongType())])
    wanted = [("season", int(s)) for s in (_selection(seasons) or [])]
    wanted += [("team", int(t)) for t in (_selection(teams) or [])]
    requested = spark.createDataFrame(sorted(set(wanted)), schema)
    present = matches.select(F.lit("season").alias("kind"), F.col("season").cast("long").alias("value")).unionByName(
        matches.select(
            F.lit("team").alias("kind"),
            F.explode(F.array(F.col("home_team_id").cast("long"), F.col("away_team_id").cast("long"))).alias("value"),
        )
    )
    return requested.join(present, ["kind", "value"], "left_anti")
