"""What was known when: versions of fixtures, and league tables as they were first published.

Both start from the feed's reports instead of the newest state. A fixture has
as many reports as its league-season has fetches, so every window here stays
small, whatever the number of fixtures.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchday.functions import columns as C
from matchday.operators import fixtures as FX
from matchday.operators import standings as ST

_TRACKED = ["kickoff", "round_label", "status_short", "goals_home", "goals_away", "halftime_home", "halftime_away"]


def fixture_history(feed: DataFrame) -> DataFrame:
    """Every version of each fixture with the period in which the feed reported it.

    A version is a run of reports, in the order of `fetched_at`, whose kickoff,
    round, status and goals are all equal (nulls are equal to nulls), so a
    return to earlier values is a new one. Of several reports with the same
    `fetched_at` the one that the current state would take counts. The last
    version is still valid: its `valid_to` is null.
    """
    # dealt by fixture once; the reports, versions and periods below all stay in that order
    rows = feed.select(F.col("fixture.id").alias("fixture_id"), "fetched_at", FX.report().alias("report"))
    reports = rows.repartition("fixture_id").groupBy("fixture_id", "fetched_at").agg(F.max("report").alias("report"))
    known = reports.select("fixture_id", "fetched_at", "report.*").withColumn(
        "kickoff", C.kickoff_from_epoch("fixture_timestamp")
    )
    values = known.select("fixture_id", "fetched_at", F.struct(*_TRACKED).alias("values"))
    by_time = Window.partitionBy("fixture_id").orderBy("fetched_at")
    is_new = ~F.col("values").eqNullSafe(F.lag("values").over(by_time))
    versions = (
        values.withColumn("is_new", is_new.cast("int"))
        .withColumn("version", F.sum("is_new").over(by_time).cast("int"))
        .groupBy("fixture_id", "version")
        .agg(F.min("fetched_at").alias("valid_from"), F.first("values").alias("values"), F.count("*").alias("reports"))
    )
    next_from = F.lead("valid_from").over(Window.partitionBy("fixture_id").orderBy("version"))
    return versions.select("fixture_id", "version", "valid_from", next_from.alias("valid_to"), "values.*", "reports")


# ------------------------------------------------------------------ published tables
_WEEK = 7 * 86_400
#: Seconds from 1970-01-01 to the first Tuesday, 11:00 UTC: when the weekly load runs.
_FIRST_LOAD = 5 * 86_400 + 11 * 3_600

_COMPARED = ["team_position", "mp", "d", "gd", "pts"]


def next_load(instant: str | Column) -> Column:
    """Epoch seconds of the first weekly load that sees what was fetched at `instant`."""
    weeks = F.ceil((F.unix_micros(C.col(instant)) - _FIRST_LOAD * 1_000_000) / F.lit(_WEEK * 1_000_000))
    return weeks * _WEEK + _FIRST_LOAD


def matches_by_load(feed: DataFrame) -> DataFrame:
    """The played matches as each weekly load saw them; `league_id` holds the league and the `load`.

    A league-season has a table for each load that brought it new reports. In
    between nothing changes, so a match is repeated no more often than the feed
    repeats it.
    """
    seen = feed.select(F.col("fixture.id").alias("fixture_id"), next_load("fetched_at").alias("load"), "fetched_at", FX.report().alias("report"))
    states = seen.groupBy("fixture_id", "load").agg(F.max(F.struct("fetched_at", "report")).alias("newest"))
    until = F.lead("load").over(Window.partitionBy("fixture_id").orderBy("load"))
    known = states.select("fixture_id", "load", until.alias("until"), "newest.report.*").withColumn(
        "kickoff", C.kickoff_from_epoch("fixture_timestamp")
    )
    loads = feed.groupBy(F.col("league.id").alias("league_id"), F.col("league.season").alias("season")).agg(
        F.collect_set(next_load("fetched_at")).alias("loads")  # one number a week at most
    )
    played = FX.played_matches(known, [F.col("load"), F.col("until")]).join(loads, ["league_id", "season"])
    valid = F.filter("loads", lambda at: (at >= F.col("load")) & (F.col("until").isNull() | (at < F.col("until"))))
    repeated = played.withColumn("load", F.explode(valid)).drop("loads", "until")
    return repeated.withColumn("league_id", F.struct("league_id", "load")).drop("load")


def standings_as_published(feed: DataFrame) -> DataFrame:
    """Each row of the tables after every round as a weekly load first stored it, beside its present value.

    Loads run on Tuesdays at 11:00 UTC and see what was fetched until then. The
    present values are null if the table no longer has the row; `changed` tells
    whether any of them differs from the published one.
    """
    seen = matches_by_load(feed).checkpoint()  # read for the grid, the rounds and the head-to-heads
    tables = ST.standings_by_round(seen).select("league_id.*", "season", "round", "team_id", F.struct(*_COMPARED).alias("row"))
    # a league-season's newest load may have found no played match at all
    newest = feed.groupBy(F.col("league.id").alias("league_id"), F.col("league.season").alias("season")).agg(
        F.max(next_load("fetched_at")).alias("last_load")
    )
    rows = tables.join(newest, ["league_id", "season"]).groupBy("league_id", "season", "round", "team_id").agg(
        F.min(F.struct("load", "row")).alias("first"),
        F.max(F.when(F.col("load") == F.col("last_load"), F.col("row"))).alias("now"),
    )
    return rows.select(
        "league_id",
        "season",
        "round",
        "team_id",
        F.timestamp_seconds("first.load").alias("published_at"),
        *(F.col(f"first.row.{c}").alias(f"published_{c}") for c in _COMPARED),
        "now.*",
        (~F.col("first.row").eqNullSafe(F.col("now"))).alias("changed"),
    )
