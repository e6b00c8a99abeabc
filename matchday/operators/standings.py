"""League tables: final, per venue, and after every round, with head-to-head tie-breaks.

Ordering rules (shared by every table here):

* counters are counted from the team's own side; pts = 3w + d, gd = gf - ga;
  teams without a match are omitted;
* the base order is pts desc, gd desc, team name (code-point order), team id;
  goals scored is not a criterion;
* overall tables then apply one adjacent-pair head-to-head pass: a team level
  on points with the team just above it, and winner of their direct meetings,
  moves above it. With base position i the final order is the rank of
  ``2i - 3`` when the team beats its predecessor and ``2i`` otherwise, so only
  the first of several consecutive winners moves (not a mini-league).

Every window is keyed by league-season (plus round or team), so a group is at
most one league-season's teams and rounds however large the data grows.
Tables after every round are running sums over a dense team x round grid;
nothing is recomputed per round prefix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchday.functions.dealing import partitions_for, session_partitions
from matchday.operators.fixtures import select_seasons
from matchday.operators.teams import latest_name, team_matches

LS = ["league_id", "season"]
COUNTER_COLUMNS = ["mp", "w", "d", "l", "gf", "ga", "gd", "pts"]
VENUES = ("home", "away")


def _counter_aggs() -> list[Column]:
    return [
        F.count(F.lit(1)).cast("int").alias("mp"),
        F.sum((F.col("result") == "W").cast("int")).cast("int").alias("w"),
        F.sum((F.col("result") == "D").cast("int")).cast("int").alias("d"),
        F.sum((F.col("result") == "L").cast("int")).cast("int").alias("l"),
        F.sum("goals_for").cast("int").alias("gf"),
        F.sum("goals_against").cast("int").alias("ga"),
    ]


def _with_points(df: DataFrame) -> DataFrame:
    return df.withColumn("gd", F.col("gf") - F.col("ga")).withColumn("pts", F.lit(3) * F.col("w") + F.col("d"))


def _base_order() -> list[Column]:
    return [F.col("pts").desc(), F.col("gd").desc(), F.col("team_name").asc(), F.col("team_id").asc()]


def _check_venue(venue: str) -> str:
    if venue not in VENUES:
        raise ValueError(f"venue must be 'home' or 'away', not {venue!r}")
    return venue


# ------------------------------------------------------------------ head to head
def _meetings(matches: DataFrame) -> DataFrame:
    """Each match as a meeting of an unordered pair (team_a < team_b) at the home team's ground."""
    h, a = F.col("home_team_id"), F.col("away_team_id")
    return matches.select(
        *LS,
        F.least(h, a).alias("team_a"),
        F.greatest(h, a).alias("team_b"),
        F.col("round").alias("meeting_round"),
        F.struct("kickoff", "fixture_id", h.alias("home"), a.alias("away"), "match_result").alias("meeting"),
    )


def _pair_points(first_meetings: DataFrame, keys: list[str]) -> DataFrame:
    """Sum head-to-head points per pair from the counted (first-at-each-ground) meetings."""
    m = F.col("first")
    winner = F.when(m["match_result"] == 1, m["home"]).when(m["match_result"] == 2, m["away"])
    pts_a = F.when(winner == F.col("team_a"), 3).otherwise(0)
    pts_b = F.when(winner == F.col("team_b"), 3).otherwise(0)
    summed = first_meetings.groupBy(*keys, "team_a", "team_b").agg(
        F.sum(pts_a).cast("int").alias("points_a"),
        F.sum(pts_b).cast("int").alias("points_b"),
        F.count(F.lit(1)).cast("int").alias("meetings"),
    )
    return summed.withColumn(
        "winner_id",
        F.when(F.col("points_a") > F.col("points_b"), F.col("team_a")).when(
            F.col("points_b") > F.col("points_a"), F.col("team_b")
        ),
    )


def head_to_head(matches: DataFrame, max_round: int | None = None) -> DataFrame:
    """Winner of each pair's direct meetings per league-season (null when level).

    Only the first meeting at each ground counts (by kickoff, then fixture id);
    a win is worth 3, a draw nothing, and margins are ignored.
    """
    meet = _meetings(matches)
    if max_round is not None:
        meet = meet.filter(F.col("meeting_round") <= F.lit(max_round))
    first = meet.groupBy(*LS, "team_a", "team_b", F.col("meeting.home").alias("ground")).agg(
        F.min("meeting").alias("first")
    )
    return _pair_points(first, LS).select(
        *LS, "team_a", "team_b", "points_a", "points_b", "meetings", "winner_id"
    )


def _level_pair_winners(ranked: DataFrame, keys: list[str], matches: DataFrame, by_round: bool) -> DataFrame:
    """Base positions of the rows that won their head-to-head with the row above, level on points.

    Only the level neighbour pairs are joined to the meetings (on league-season
    and the pair, plus meeting_round <= round for snapshots), so the join never
    pairs teams beyond those few candidates.
    """
    pairs = ranked.filter(F.col("pts") == F.col("prev_pts")).select(
        *keys,
        "base_position",
        "team_id",
        F.least("team_id", "prev_team_id").alias("team_a"),
        F.greatest("team_id", "prev_team_id").alias("team_b"),
    )
    meet = _meetings(matches)
    cond = [pairs[k] == meet[k] for k in LS] + [
        pairs["team_a"] == meet["team_a"],
        pairs["team_b"] == meet["team_b"],
    ]
    if by_round:
        cond.append(meet["meeting_round"] <= pairs["round"])
    row = [*keys, "base_position", "team_id"]
    joined = pairs.join(meet, cond, "inner").select(
        *[pairs[k] for k in row], pairs["team_a"], pairs["team_b"], meet["meeting"]
    )
    first = joined.groupBy(*row, "team_a", "team_b", F.col("meeting.home").alias("ground")).agg(
        F.min("meeting").alias("first")
    )
    return _pair_points(first, row).filter(F.col("winner_id") == F.col("team_id")).select(*keys, "base_position")


def apply_tiebreak(
    table: DataFrame, keys: list[str], matches: DataFrame, by_round: bool = False, partitions: int | None = None
) -> DataFrame:
    """Add base_position, beats_prev and team_position to a table keyed by ``keys`` + team_id.

    The few head-to-head winners are brought to the table's rows, which stay where
    they are if it was dealt by league-season to so many ``partitions``.
    """
    base = Window.partitionBy(*keys).orderBy(*_base_order())
    ranked = (
        table.withColumn("base_position", F.row_number().over(base))
        .withColumn("prev_team_id", F.lag("team_id").over(base))
        .withColumn("prev_pts", F.lag("pts").over(base))
    )
    winners = _level_pair_winners(ranked, keys, matches, by_round).withColumn("wins", F.lit(True))
    if partitions:
        winners = winners.repartition(partitions, *LS)
    rows = ranked.drop("prev_team_id", "prev_pts").withColumn("wins", F.lit(False))
    marked = rows.unionByName(winners, allowMissingColumns=True)
    positions = Window.partitionBy(*keys).orderBy("base_position")

    def wins_at(offset: int) -> Column:
        """Whether the row so many base positions further down beats the row above it."""
        return F.coalesce(F.max("wins").over(positions.rangeBetween(offset, offset)), F.lit(False))

    # by 2i - 3 or 2i, a winner moves up unless the row above does, and a row moves down if the next one wins
    i = F.col("base_position")
    position = F.when(F.col("beats_prev"), F.when(wins_at(-1), i).otherwise(i - 1)).otherwise(
        F.when(wins_at(1), i + 1).otherwise(i)
    )
    flagged = marked.withColumn("beats_prev", wins_at(0)).withColumn("team_position", position)
    return flagged.filter(~F.col("wins")).drop("wins")


# ------------------------------------------------------------------ final tables
def _season_counters(matches: DataFrame, venue: str | None = None) -> DataFrame:
    tm = team_matches(matches)
    if venue is not None:
        tm = tm.filter(F.col("is_home") == F.lit(venue == "home"))
    agg = tm.groupBy(*LS, "team_id").agg(*_counter_aggs(), latest_name().alias("team_name"))
    return _with_points(agg)


def tiebreak_positions(matches: DataFrame) -> DataFrame:
    """Base order and head-to-head-adjusted positions of every league-season's final table."""
    ranked = apply_tiebreak(_season_counters(matches), LS, matches)
    return ranked.select(*LS, "team_id", "pts", "gd", "base_position", "beats_prev", "team_position")


def league_table(matches: DataFrame, seasons: object = "all") -> DataFrame:
    """Final overall table per league-season with the head-to-head adjustment of level teams."""
    chosen = select_seasons(matches, seasons)
    ranked = apply_tiebreak(_season_counters(chosen), LS, chosen)
    return ranked.select(*LS, "team_id", "team_position", *COUNTER_COLUMNS)


def venue_table(matches: DataFrame, venue: str = "home", seasons: object = "all") -> DataFrame:
    """Home-only or away-only table per league-season, in base order (no head-to-head)."""
    _check_venue(venue)
    table = _season_counters(select_seasons(matches, seasons), venue)
    pos = F.row_number().over(Window.partitionBy(*LS).orderBy(*_base_order()))
    return table.select(*LS, F.lit(venue).alias("venue"), "team_id", pos.alias("team_position"), *COUNTER_COLUMNS)


# ------------------------------------------------------------------ tables after every round
def _running_grid(matches: DataFrame, venue_split: bool, partitions: int) -> DataFrame:
    """Running counters of every team after every snapshot round (dense team x round grid).

    Snapshots end before the first round number without a played match. Matches
    are dealt by league-season once; the windows and sums below need no other
    shuffle, as each is keyed by the league-season and more. They hold many times
    what a task reads, so the number of partitions is given, by the number of
    matches: Spark would join them into few large ones by their size alone.
    """
    keys = [*LS, "venue", "team_id"] if venue_split else [*LS, "team_id"]
    tm = team_matches(matches.filter(F.col("round") >= 1).repartition(partitions, *LS))
    if venue_split:
        tm = tm.withColumn("venue", F.when(F.col("is_home"), F.lit("home")).otherwise(F.lit("away")))
    # a round's number equals its rank as long as none is missing before it
    tm = tm.withColumn("rank", F.dense_rank().over(Window.partitionBy(*LS).orderBy("round")))
    last = F.max(F.when(F.col("round") == F.col("rank"), F.col("round"))).over(Window.partitionBy(*LS))
    per_round = (
        tm.withColumn("last_round", last)
        .filter(F.col("round") <= F.col("last_round"))
        .groupBy(*keys, "round", "last_round")
        .agg(*_counter_aggs(), F.max(F.struct("kickoff", "fixture_id", "team_name")).alias("name_key"))
    )
    by_round = Window.partitionBy(*keys).orderBy("round")
    running = by_round.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # a team's totals hold until the round before its next match
    until = F.coalesce(F.lead("round").over(by_round) - 1, F.col("last_round"))
    totals = per_round.select(
        *keys,
        F.sequence("round", until).alias("rounds"),
        *(F.sum(c).over(running).cast("int").alias(c) for c in ["mp", "w", "d", "l", "gf", "ga"]),
        F.max("name_key").over(running)["team_name"].alias("team_name"),
    )
    return _with_points(totals.withColumn("round", F.explode("rounds")).drop("rounds"))


def standings_by_round(matches: DataFrame) -> DataFrame:
    """Overall table after every round of every league-season.

    The snapshot at round r covers matches with round <= r (whatever their
    dates), head-to-head included, seeing only those matches. Snapshots stop
    before the first round without a played match; a partly played round is
    emitted, and a team that did not play in r carries its totals.
    """
    partitions = partitions_for(matches.count(), session_partitions(matches))
    grid = _running_grid(matches, venue_split=False, partitions=partitions)
    ranked = apply_tiebreak(grid, LS + ["round"], matches, by_round=True, partitions=partitions)
    return ranked.select(*LS, "round", "team_id", "team_position", *COUNTER_COLUMNS)


def venue_standings_by_round(matches: DataFrame) -> DataFrame:
    """Home and away tables after every snapshot round, in base order (no head-to-head)."""
    grid = _running_grid(matches, True, partitions_for(matches.count(), session_partitions(matches)))
    pos = F.row_number().over(Window.partitionBy(*LS, "round", "venue").orderBy(*_base_order()))
    return grid.select("venue", *LS, "round", "team_id", pos.alias("team_position"), *COUNTER_COLUMNS)


def draws_by_position(table: DataFrame) -> DataFrame:
    """Draws of the team at each final table position, per league-season (every position kept)."""
    return table.select(*LS, "team_position", "d")


def draws_by_position_wide(table: DataFrame) -> DataFrame:
    """One column per season, null where a season has no such position."""
    seasons = sorted(r[0] for r in table.select("season").distinct().collect())
    return table.groupBy("league_id", "team_position").pivot("season", seasons).agg(F.first("d"))
