"""Batch pipelines: build every staging and warehouse table, full and incremental loads.

The full rebuild computes all tables for all leagues and seasons in one Spark
application; an incremental load recomputes one league-season from its feed
rows and merges it into the stored tables under a ``restate`` (default; the
store then equals a full rebuild) or ``freeze`` policy. Both refresh the
current standings of the leagues they touched.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from matchday.operators import fixtures as FX
from matchday.operators import quality as Q
from matchday.operators import standings as ST
from matchday.operators import streaks as SK
from matchday.operators import teams as TM
from matchday.operators import warehouse as WH
from matchday.plans.store import Parts, TableStore, stored_once
from matchday.plans.together import at_once
from matchday.sources import sheets as SH

POLICIES = ("restate", "freeze")

# Tables written by a full rebuild, in write order (staging first, then warehouse).
REBUILD_TABLES = [
    "fixtures",
    "results",
    "standings",
    "standings_home",
    "standings_away",
    "streaks",
    "dim_fixtures",
    "dim_team",
    "dim_league_season",
    "dim_standings_type",
    "fact_results",
    "fact_standings",
    "current_standings",
]


def build_tables(
    spark: SparkSession,
    feed: DataFrame,
    sheets: SH.SheetLoad,
    streak_mode: str = "played",
    persist: bool = False,
    keep: Callable[[str, DataFrame], DataFrame] | None = None,
) -> dict[str, DataFrame]:
    """Every table a full rebuild writes, over the given feed rows and sheets.

    Facts are built from the tables before them. `keep` stores a table and returns
    what was stored, so that nothing is computed twice; it is called for several
    tables at once. With `persist` and without `keep` tables are stored in the checkpoint folder.
    """
    SK._check_mode(streak_mode)
    state = FX.current_state(feed)
    if persist:
        keep = keep or (lambda _, table: stored_once(table))
        state = stored_once(state)
    matches = FX.played_matches(state)
    if persist:
        matches = stored_once(matches)

    def kept(**tables: DataFrame) -> dict[str, DataFrame]:
        return at_once(spark, {name: partial(keep, name, table) for name, table in tables.items()}) if keep else tables

    part = F.col("season").cast("string").alias("part")
    fixtures, results = FX.fixtures_table(state), FX.results_table(state, [part])
    if streak_mode == "played":
        prematch = SK.prematch_streaks_played(matches)
    else:
        prematch = SK.prematch_streaks_schedule(fixtures, results)
    directory = TM.team_directory(matches)
    venue = ST.venue_standings_by_round(matches)
    if persist:
        venue = stored_once(venue)
    tables = kept(
        fixtures=fixtures,
        results=results,
        standings=ST.standings_by_round(matches),
        standings_home=venue.filter("venue = 'home'").drop("venue"),
        standings_away=venue.filter("venue = 'away'").drop("venue"),
        streaks=SK.fixture_streaks(prematch, [part]),
        dim_fixtures=WH.dim_fixtures(fixtures, [F.col("league_season").cast("string").alias("part")]),
        dim_team=SH.dim_team(directory, sheets),
        dim_league_season=SH.dim_league_season(sheets),
        dim_standings_type=WH.dim_standings_type(spark),
    )
    home, away = (tables[f"standings_{name}"].withColumn("venue", F.lit(name)) for name in ("home", "away"))
    tables |= kept(
        fact_results=WH.fact_results(matches, tables["streaks"]),
        fact_standings=WH.fact_standings(tables["standings"], home.unionByName(away)),
    )
    return tables | kept(
        current_standings=WH.current_standings(tables["fact_standings"], WH.current_round(matches), directory)
    )


class KeyGateError(RuntimeError):
    """Raised when tables about to be written carry duplicate or null keys."""


def key_gate(tables: dict[str, DataFrame]) -> None:
    """Fail before anything is written when a warehouse key is duplicated or null."""
    bad = Q.constraint_violations(tables, references=[]).filter(F.col("kind").isin("duplicate", "null_key"))
    found = bad.limit(20).collect()
    if found:
        raise KeyGateError(f"key violations, nothing written: {[r.asDict() for r in found]}")


_COUNTS = StructType([StructField("table_name", StringType()), StructField("row_count", LongType())])


def full_rebuild(
    spark: SparkSession,
    feed: DataFrame,
    fetch_log: DataFrame,
    sheet_lines: DataFrame,
    store_root: str,
    streak_mode: str = "played",
) -> DataFrame:
    """Rebuild every staging and warehouse table from all landed snapshots and sheets.

    Failed fetches are skipped; the sheets load in quarantine mode. Tables are
    written beside the stored ones, and take their places only after the key
    gate, so on failure the old tables stay.
    Returns one row per written table with its row count.
    """
    store = TableStore(spark, store_root)
    written: dict[str, Parts] = {}

    def write(name: str, table: DataFrame) -> DataFrame:
        written[name] = store.write(name, table)
        return store.read_parts(name, written[name])

    sheets = SH.load_sheets(sheet_lines, "quarantine")
    tables = build_tables(spark, Q.usable_feed(feed, fetch_log), sheets, streak_mode, persist=True, keep=write)
    key_gate(tables)
    with store.transaction():
        for name, parts in written.items():
            store.put(name, parts)
    counts = at_once(spark, {name: tables[name].count for name in REBUILD_TABLES})
    return spark.createDataFrame(list(counts.items()), _COUNTS)


# ------------------------------------------------------------------ current standings
def refresh_current_standings(spark: SparkSession, store_root: str, leagues: list[int] | None = None) -> DataFrame:
    """Rewrite the stored current standings of the touched leagues from the stored facts.

    Rows of other leagues stay as they are. Returns the stored rows of the touched leagues.
    """
    return _refresh_current_standings(TableStore(spark, store_root), leagues)[0]


def _refresh_current_standings(
    store: TableStore, leagues: list[int] | None, names: DataFrame | None = None
) -> tuple[DataFrame, int, int]:
    """The touched leagues' current standings, and how many rows were inserted and deleted."""
    facts = store.read("fact_results")
    if leagues is not None:
        facts = facts.filter(F.col("league_id").isin(leagues))
    latest = stored_once(WH.current_round(facts))
    seasons = [r.season for r in latest.select("season").distinct().collect()]
    standings = store.read("fact_standings", seasons)
    fresh = WH.current_standings(standings, latest, names or TM.team_directory(_stored_matches(store)))
    touched = F.lit(True) if leagues is None else F.col("league_id").isin(leagues)
    inserted, deleted = store.replace_where("current_standings", touched, fresh)
    return store.read("current_standings").filter(touched), inserted, deleted


def _stored_matches(store: TableStore) -> DataFrame:
    """The played match set as the stored schedule and results describe it (for team names)."""
    fx = store.read("fixtures")
    rs = store.read("results")
    joined = fx.join(rs, "fixture_id")
    return joined.select(
        "fixture_id",
        "league_id",
        F.col("league_season").alias("season"),
        F.col("league_round").alias("round"),
        F.col("fixture_date").alias("kickoff"),
        F.col("teams_home_id").alias("home_team_id"),
        F.col("teams_home_name").alias("home_team_name"),
        F.col("teams_away_id").alias("away_team_id"),
        F.col("teams_away_name").alias("away_team_name"),
        "goals_home",
        "goals_away",
    )


# ------------------------------------------------------------------ incremental load
_LOAD = StructType(
    [
        StructField("table_name", StringType()),
        StructField("rows_inserted", LongType()),
        StructField("rows_deleted", LongType()),
    ]
)


def incremental_season_load(
    spark: SparkSession,
    feed: DataFrame,
    fetch_log: DataFrame,
    sheet_lines: DataFrame,
    store_root: str,
    league_id: int,
    season: int,
    policy: str = "restate",
    streak_mode: str = "played",
) -> DataFrame:
    """Recompute one league-season from its feed rows and merge it into the stored tables.

    ``restate`` replaces that league-season in every table, so the store equals
    a full rebuild over the same feed. ``freeze`` keeps the first stored result
    per fixture, inserts only unseen standings keys, keeps the last streak
    version, and replaces the schedule, fixture dimension and result facts.
    Other league-seasons are never touched; repeating a load changes nothing.
    """
    return merge_league_seasons(
        spark, feed, fetch_log, sheet_lines, store_root, [(league_id, season)], policy, streak_mode
    )


def merge_league_seasons(
    spark: SparkSession,
    feed: DataFrame,
    fetch_log: DataFrame,
    sheet_lines: DataFrame,
    store_root: str,
    league_seasons: list[tuple[int, int]],
    policy: str = "restate",
    streak_mode: str = "played",
    store: TableStore | None = None,
) -> DataFrame:
    """Recompute a set of league-seasons from their feed rows and merge them in one pass per table.

    With a `store` the merge takes part in its transaction.
    """
    if policy not in POLICIES:
        raise ValueError(f"policy must be 'restate' or 'freeze', not {policy!r}")
    own = ["league_id", "season"]
    keys = spark.createDataFrame(sorted(set(league_seasons)), "league_id int, season int")
    seasons = sorted({s for _, s in league_seasons})
    leagues = sorted({lg for lg, _ in league_seasons})
    store = store or TableStore(spark, store_root)
    sheets = SH.load_sheets(sheet_lines, "quarantine")
    usable = Q.usable_feed(feed.filter(FX.in_league_seasons(league_seasons)), fetch_log)
    new = build_tables(spark, usable, sheets, streak_mode, persist=True)

    fx_keys = keys.select("league_id", F.col("season").alias("league_season"))
    old_ids = store.read("fixtures", seasons).join(fx_keys, ["league_id", "league_season"], "left_semi").select("fixture_id")
    ids = stored_once(old_ids.unionByName(new["fixtures"].select("fixture_id")).distinct())
    steps: dict[str, Callable[[], tuple[int, int]]] = {}

    def replace(table: str, drop: DataFrame, rows: DataFrame) -> None:
        steps[table] = partial(store.replace_where, table, drop, rows, seasons)

    def add_unseen(table: str, key: list[str]) -> None:
        unseen = new[table].join(store.read(table, seasons).select(*key), key, "left_anti")
        steps[table] = lambda: (store.append(table, unseen), 0)

    with store.transaction():
        replace("fixtures", fx_keys, new["fixtures"])
        replace("dim_fixtures", ids, new["dim_fixtures"])
        replace("fact_results", keys, new["fact_results"])
        if policy == "restate":
            replace("results", ids, new["results"])
            for t in ("standings", "standings_home", "standings_away"):
                replace(t, keys, new[t])
            replace("streaks", ids, new["streaks"])
            replace("fact_standings", keys, new["fact_standings"])
        else:
            add_unseen("results", ["fixture_id"])
            for t in ("standings", "standings_home", "standings_away"):
                add_unseen(t, ["league_id", "season", "round", "team_id"])
            replace("streaks", new["streaks"].select("fixture_id"), new["streaks"])
            add_unseen("fact_standings", ["league_id", "season", "standings_type_id", "round", "team_id"])
        if not store.exists("dim_league_season"):
            steps["dim_league_season"] = lambda: (store.append("dim_league_season", new["dim_league_season"]), 0)
        elif policy == "restate":
            replace("dim_league_season", keys, new["dim_league_season"].join(keys, own, "left_semi"))
        report = at_once(spark, steps)
        if not store.exists("dim_standings_type"):
            store.overwrite("dim_standings_type", new["dim_standings_type"])
        # Team names are global (latest kickoff anywhere), so the dimension is recomputed from the store.
        names = stored_once(TM.team_directory(_stored_matches(store)))
        report |= at_once(
            spark,
            {
                "dim_team": lambda: store.replace_where("dim_team", F.lit(True), SH.dim_team(names, sheets)),
                "current_standings": lambda: _refresh_current_standings(store, leagues, names)[1:],
            },
        )
    return spark.createDataFrame([(table, *counts) for table, counts in report.items()], _LOAD)


# ------------------------------------------------------------------ generic loads
def stamped_batch(
    stored: DataFrame, batch: DataFrame, load_time, columns: list[str] | None = None
) -> DataFrame:
    """Every batch row in the columns of the stored table, stamped with created and load_seq.

    Columns not supplied are null; load_seq is one more than the largest stored
    (1 when empty) for the whole batch. Nothing is deduplicated.
    """
    target = [c for c in stored.columns if c not in ("created", "load_seq")]
    supplied = columns if columns is not None else [c for c in batch.columns if c in target]
    next_seq = stored.agg(F.coalesce(F.max("load_seq"), F.lit(0)) + 1).first()[0]
    types = dict(stored.dtypes)
    aligned = batch.select(
        *[
            (F.col(c) if c in supplied else F.lit(None)).cast(types[c]).alias(c)
            for c in target
        ],
        F.lit(load_time).cast("timestamp").alias("created"),
        F.lit(next_seq).cast("long").alias("load_seq"),
    )
    return aligned


def insert_if_absent(stored: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Batch rows whose key is not stored yet (stored rows are never changed).

    A key repeated inside the batch is an error.
    """
    dup = batch.groupBy(*keys).count().filter(F.col("count") > 1).limit(1).collect()
    if dup:
        raise ValueError(f"key repeated in batch: {dup[0].asDict()}")
    return batch.join(stored.select(*keys), keys, "left_anti")

