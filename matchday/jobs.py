"""Runnable jobs: each takes a SparkSession and the folder holding the raw tables.

Every job reads the raw Parquet inputs with their declared schemas and returns
a lazy DataFrame; jobs that store tables write them under ``store_root``, which
defaults to a fresh folder inside the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from matchday.operators import fixtures as FX
from matchday.operators import forecast as FC
from matchday.operators import history as HS
from matchday.operators import planning as PN
from matchday.operators import quality as Q
from matchday.operators import reports as RP
from matchday.operators import standings as ST
from matchday.operators import streaks as SK
from matchday.operators import teams as TM
from matchday.operators import warehouse as WH
from matchday.plans import pipeline as PL
from matchday.plans.store import TableStore, ensure_checkpoint_dir, read_if_written, stored_once
from matchday.schemas import RESULTS
from matchday.sources import catalog as CT
from matchday.sources import sheets as SH
from matchday.sources import sinks as SN
from matchday.sources import tables as T


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.fixture_feed(spark, data_dir)


def _state(spark: SparkSession, data_dir: str) -> DataFrame:
    return FX.current_state(_feed(spark, data_dir))


def _matches(spark: SparkSession, data_dir: str, seasons: object = "all") -> DataFrame:
    """The played matches of the chosen seasons, materialized once: most queries read them
    several times (grid, round bounds, head-to-head), and storing them keeps the feed
    reduction and name cleaning from being recomputed for each reference."""
    feed = FX.feed_of_seasons(_feed(spark, data_dir), seasons)
    return stored_once(FX.played_matches(FX.current_state(feed)))


def _sheets(spark: SparkSession, data_dir: str, mode: str = "quarantine") -> SH.SheetLoad:
    return SH.load_sheets(T.sheet_lines(spark, data_dir), mode)


def fresh_store_root(spark: SparkSession, name: str) -> str:
    """A new folder for stored tables inside the session's shared checkpoint folder."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


# ------------------------------------------------------------------ fixture state and match set
def latest_fixture_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return FX.latest_fixture_state(_feed(spark, data_dir))


def fixture_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return HS.fixture_history(_feed(spark, data_dir))


def clean_fixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    return FX.clean_fixtures(_feed(spark, data_dir))


def regular_season_only(spark: SparkSession, data_dir: str) -> DataFrame:
    return FX.regular_season_only(FX.latest_fixture_state(_feed(spark, data_dir)))


def played_only(spark: SparkSession, data_dir: str) -> DataFrame:
    return FX.played_only(FX.latest_fixture_state(_feed(spark, data_dir)))


def fixtures_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return FX.fixtures_table(_state(spark, data_dir))


def results_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return FX.results_table(_state(spark, data_dir))


def select_seasons(spark: SparkSession, data_dir: str, seasons: object = "all") -> DataFrame:
    return FX.clean_fixtures(FX.feed_of_seasons(_feed(spark, data_dir), seasons))


def select_teams(spark: SparkSession, data_dir: str, teams: object = "all") -> DataFrame:
    return FX.select_teams(FX.clean_fixtures(_feed(spark, data_dir)), teams)


def team_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return TM.team_matches(_matches(spark, data_dir))


def fixtures_with_results(spark: SparkSession, data_dir: str) -> DataFrame:
    state = _state(spark, data_dir)
    return FX.fixtures_with_results(FX.fixtures_table(state), FX.results_table(state))


def unknown_selection(
    spark: SparkSession, data_dir: str, seasons: object = "all", teams: object = "all"
) -> DataFrame:
    return RP.unknown_selection(_matches(spark, data_dir), seasons, teams)


def unknown_catalog_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasons of the league catalog and teams of the sheets that never occur in the match data."""
    seasons = CT.league_season_details(T.league_directory(spark, data_dir)).select("season")
    sheets = _sheets(spark, data_dir).tables
    teams = sheets["teams"].select("team_id").union(sheets["team_market_value"].select("team_id"))
    chosen = [[r[0] for r in ids.dropna().distinct().collect()] for ids in (seasons, teams)]
    return unknown_selection(spark, data_dir, *chosen)


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    matches = FX.played_matches(_state(spark, data_dir), [F.col("league_name"), F.col("league_country")])
    return TM.dataset_summary(matches)


def team_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    return TM.team_directory(_matches(spark, data_dir))


# ------------------------------------------------------------------ scalar views
def parse_round(spark: SparkSession, data_dir: str) -> DataFrame:
    return FX.parse_round(_feed(spark, data_dir))


def parse_kickoff(spark: SparkSession, data_dir: str) -> DataFrame:
    return FX.parse_kickoff(_feed(spark, data_dir))


def match_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    return FX.match_outcome(_state(spark, data_dir))


def goal_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return FX.goal_totals(_matches(spark, data_dir))


def score_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return FX.score_labels(_state(spark, data_dir))


def winner_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return FX.winner_flags(_feed(spark, data_dir))


def season_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return SH.season_label(_sheets(spark, data_dir))


# ------------------------------------------------------------------ tables
def head_to_head(spark: SparkSession, data_dir: str, max_round: int | None = None) -> DataFrame:
    return ST.head_to_head(_matches(spark, data_dir), max_round)


def tiebreak_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return ST.tiebreak_positions(_matches(spark, data_dir))


def league_table(spark: SparkSession, data_dir: str, seasons: object = "all") -> DataFrame:
    return ST.league_table(_matches(spark, data_dir, seasons), seasons)


def venue_table(spark: SparkSession, data_dir: str, venue: str = "home", seasons: object = "all") -> DataFrame:
    return ST.venue_table(_matches(spark, data_dir, seasons), venue, seasons)


def standings_by_round(spark: SparkSession, data_dir: str) -> DataFrame:
    return ST.standings_by_round(_matches(spark, data_dir))


def standings_as_published(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return HS.standings_as_published(_feed(spark, data_dir))


def market_value_vs_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return SH.market_value_vs_table(league_table(spark, data_dir), _sheets(spark, data_dir))


def venue_standings_by_round(spark: SparkSession, data_dir: str) -> DataFrame:
    return ST.venue_standings_by_round(_matches(spark, data_dir))


def draws_by_position(spark: SparkSession, data_dir: str, wide: bool = False) -> DataFrame:
    """Draws at each final table position; ``wide`` has a column for each season."""
    table = league_table(spark, data_dir)
    return ST.draws_by_position_wide(table) if wide else ST.draws_by_position(table)


# ------------------------------------------------------------------ streaks
def prematch_streaks_played(spark: SparkSession, data_dir: str) -> DataFrame:
    return SK.prematch_streaks_played(_matches(spark, data_dir))


def prematch_streaks_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    state = _state(spark, data_dir)
    return SK.prematch_streaks_schedule(FX.fixtures_table(state), FX.results_table(state))


def _prematch(spark: SparkSession, data_dir: str, streak_mode: str) -> DataFrame:
    SK._check_mode(streak_mode)
    if streak_mode == "played":
        return prematch_streaks_played(spark, data_dir)
    return prematch_streaks_schedule(spark, data_dir)


def fixture_streaks(spark: SparkSession, data_dir: str, streak_mode: str = "played") -> DataFrame:
    return SK.fixture_streaks(_prematch(spark, data_dir, streak_mode))


def streak_episodes(
    spark: SparkSession, data_dir: str, series_type: int = 1, seasons: object = "all", teams: object = "all"
) -> DataFrame:
    return SK.streak_episodes(_matches(spark, data_dir), series_type, seasons, teams)


def longest_streak(
    spark: SparkSession, data_dir: str, series_type: int = 1, seasons: object = "all", teams: object = "all"
) -> DataFrame:
    return SK.longest_streak(_matches(spark, data_dir), series_type, seasons, teams)


def mean_streak(
    spark: SparkSession, data_dir: str, series_type: int = 1, seasons: object = "all", teams: object = "all"
) -> DataFrame:
    return SK.mean_streak(_matches(spark, data_dir), series_type, seasons, teams)


def draw_chance_by_streak(spark: SparkSession, data_dir: str) -> DataFrame:
    return SK.draw_chance_by_streak(_matches(spark, data_dir))


# ------------------------------------------------------------------ reports
def draw_rate(spark: SparkSession, data_dir: str, seasons: object = "all") -> DataFrame:
    return RP.draw_rate(_matches(spark, data_dir, seasons), seasons)


def outcome_counts(spark: SparkSession, data_dir: str, seasons: object = "all") -> DataFrame:
    return RP.outcome_counts(_matches(spark, data_dir, seasons), seasons)


def outcome_shares(spark: SparkSession, data_dir: str, seasons: object = "all") -> DataFrame:
    return RP.outcome_shares(_matches(spark, data_dir, seasons), seasons)


def monthly_outcomes(spark: SparkSession, data_dir: str, seasons: object = "all") -> DataFrame:
    return RP.monthly_outcomes(_matches(spark, data_dir, seasons), seasons)


def monthly_outcome_shares(spark: SparkSession, data_dir: str, seasons: object = "all") -> DataFrame:
    return RP.monthly_outcome_shares(_matches(spark, data_dir, seasons), seasons)


def scoreline_distribution(spark: SparkSession, data_dir: str, scores_type: str = "fulltime") -> DataFrame:
    return RP.scoreline_distribution(_matches(spark, data_dir), scores_type)


def scoreline_pooled(
    spark: SparkSession, data_dir: str, scores_type: str = "fulltime", seasons: object = "all"
) -> DataFrame:
    return RP.scoreline_pooled(_matches(spark, data_dir, seasons), scores_type, seasons)


def team_scorelines(spark: SparkSession, data_dir: str, seasons: object = "all", teams: object = "all") -> DataFrame:
    return RP.team_scorelines(_matches(spark, data_dir, seasons), seasons, teams)


def team_goal_profile(
    spark: SparkSession, data_dir: str, seasons: object = "all", teams: object = "all"
) -> DataFrame:
    return RP.team_goal_profile(_matches(spark, data_dir, seasons), seasons, teams)


def team_draw_summary(spark: SparkSession, data_dir: str, seasons: object = "all") -> DataFrame:
    return RP.team_draw_summary(_matches(spark, data_dir, seasons), seasons)


def top_draw_teams(
    spark: SparkSession,
    data_dir: str,
    measure: str = "count",
    season: int | None = None,
    top: int = 15,
    seasons: object = "all",
) -> DataFrame:
    return RP.top_draw_teams(_matches(spark, data_dir, seasons), measure, season, top, seasons)


def draw_performance_long(
    spark: SparkSession, data_dir: str, seasons: object = "all", teams: object = "all"
) -> DataFrame:
    return RP.draw_performance_long(_matches(spark, data_dir), seasons, teams)


def draw_performance(spark: SparkSession, data_dir: str, seasons: object = "all", teams: object = "all") -> DataFrame:
    return RP.draw_performance(_matches(spark, data_dir), seasons, teams)


# ------------------------------------------------------------------ warehouse
# Each job reads the feed once: what it needs several times is stored and passed on.
def _warehouse(spark: SparkSession, data_dir: str, streak_mode: str = "played") -> dict[str, DataFrame]:
    usable = Q.usable_feed(_feed(spark, data_dir), T.fetch_log(spark, data_dir))
    return PL.build_tables(spark, usable, _sheets(spark, data_dir), streak_mode, persist=True)


def _state_and_matches(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The current state of all fixtures and the played matches among them, both materialized."""
    state = stored_once(_state(spark, data_dir))
    return state, stored_once(FX.played_matches(state))


def _current_matches(matches: DataFrame) -> DataFrame:
    """The matches of each league's current season."""
    current = WH.current_season(matches).withColumnRenamed("current_season", "season")
    return stored_once(matches.join(current, ["league_id", "season"], "left_semi"))


def dim_fixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    return WH.dim_fixtures(fixtures_table(spark, data_dir))


def dim_team(spark: SparkSession, data_dir: str) -> DataFrame:
    return SH.dim_team(TM.team_directory(_matches(spark, data_dir)), _sheets(spark, data_dir))


def dim_league_season(spark: SparkSession, data_dir: str) -> DataFrame:
    return SH.dim_league_season(_sheets(spark, data_dir))


def dim_standings_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """The types among the standings that the feed gives rise to, with their names."""
    found = fact_standings(spark, data_dir).select("standings_type_id").distinct()
    return WH.dim_standings_type(spark).join(found, "standings_type_id", "left_semi")


def _fact_results(state: DataFrame, matches: DataFrame, streak_mode: str = "played") -> DataFrame:
    if SK._check_mode(streak_mode) == "played":
        prematch = SK.prematch_streaks_played(matches)
    else:
        prematch = SK.prematch_streaks_schedule(FX.fixtures_table(state), FX.results_table(state))
    return WH.fact_results(matches, SK.fixture_streaks(prematch))


def fact_results(spark: SparkSession, data_dir: str, streak_mode: str = "played") -> DataFrame:
    return _fact_results(*_state_and_matches(spark, data_dir), streak_mode)


def _fact_standings(matches: DataFrame) -> DataFrame:
    return WH.fact_standings(ST.standings_by_round(matches), ST.venue_standings_by_round(matches))


def fact_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fact_standings(_matches(spark, data_dir))


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _matches(spark, data_dir)
    return WH.surrogate_keys(m, _fact_standings(m))


def current_season(spark: SparkSession, data_dir: str) -> DataFrame:
    return WH.current_season(FX.played_matches(_state(spark, data_dir)))


def current_round(spark: SparkSession, data_dir: str) -> DataFrame:
    return WH.current_round(FX.played_matches(_state(spark, data_dir)))


def next_round(spark: SparkSession, data_dir: str) -> DataFrame:
    return WH.next_round(current_round(spark, data_dir), dim_league_season(spark, data_dir))


def current_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _matches(spark, data_dir)
    latest = _current_matches(m)
    return WH.current_standings(_fact_standings(latest), WH.current_round(latest), TM.team_directory(m))


def current_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return WH.current_table(current_standings(spark, data_dir))


def _results_view(spark: SparkSession, data_dir: str, state: DataFrame, matches: DataFrame) -> DataFrame:
    fx = FX.fixtures_table(state)
    names = SH.dim_team(TM.team_directory(matches), _sheets(spark, data_dir))
    return WH.match_results_view(WH.dim_fixtures(fx), fx, matches, names)


def match_results_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return _results_view(spark, data_dir, *_state_and_matches(spark, data_dir))


def match_performance(spark: SparkSession, data_dir: str, round_offset: int = 0) -> DataFrame:
    m = _matches(spark, data_dir)
    overall = ST.standings_by_round(m).withColumn("standings_type_id", F.lit(1))
    results = WH.fact_results(m, SK.fixture_streaks(SK.prematch_streaks_played(m)))
    return WH.match_performance(results, stored_once(overall), round_offset)


def last_round_results(spark: SparkSession, data_dir: str) -> DataFrame:
    state, m = _state_and_matches(spark, data_dir)
    return WH.last_round_results(_results_view(spark, data_dir, state, m), WH.current_round(m))


def next_round_fixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    state, m = _state_and_matches(spark, data_dir)
    upcoming = WH.next_round(WH.current_round(m), dim_league_season(spark, data_dir))
    return WH.next_round_fixtures(_results_view(spark, data_dir, state, m), upcoming)


def match_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return FC.match_forecast(_state(spark, data_dir))


def upcoming_fixtures_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return PN.upcoming_fixtures_preview(*_state_and_matches(spark, data_dir))


def league_outcome_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return WH.league_outcome_shares(FX.played_matches(_state(spark, data_dir)), dim_league_season(spark, data_dir))


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key and reference violations of the tables a full rebuild would write."""
    return Q.constraint_violations(_warehouse(spark, data_dir))


# ------------------------------------------------------------------ quality
def fetch_validation(spark: SparkSession, data_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Status of every fetch; the non-ok fetches are written as a quarantine list."""
    result = Q.fetch_validation(_feed(spark, data_dir), T.fetch_log(spark, data_dir))
    target = quarantine_path or f"{fresh_store_root(spark, 'quarantine')}/fetches"
    result.filter(F.col("status") != "ok").write.mode("overwrite").parquet(target)
    return result


def fetch_plan(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    log, directory = T.fetch_log(spark, data_dir), T.league_directory(spark, data_dir)
    return PN.fetch_plan(_feed(spark, data_dir), log, directory, as_of)


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.dedup_keep_first(_feed(spark, data_dir))


def dedup_keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.dedup_keep_last(_feed(spark, data_dir))


# ------------------------------------------------------------------ catalog
def league_catalog(spark: SparkSession, data_dir: str, country: str | None = None) -> DataFrame:
    """Leagues of one country; without ``country``, the union over every catalogued country name."""
    directory = T.league_directory(spark, data_dir)
    if country is not None:
        return CT.league_catalog(directory, country)
    return CT.league_catalog_all(directory)


def league_season_details(spark: SparkSession, data_dir: str, league_id: int | None = None) -> DataFrame:
    return CT.league_season_details(T.league_directory(spark, data_dir), league_id)


# ------------------------------------------------------------------ loads
def full_rebuild(
    spark: SparkSession, data_dir: str, store_root: str | None = None, streak_mode: str = "played"
) -> DataFrame:
    root = store_root or fresh_store_root(spark, "warehouse")
    return PL.full_rebuild(
        spark,
        _feed(spark, data_dir),
        T.fetch_log(spark, data_dir),
        T.sheet_lines(spark, data_dir),
        root,
        streak_mode,
    )


def latest_league_season(feed: DataFrame) -> tuple[int, int]:
    """The league-season of the newest fetch: the one a weekly load would pick up next."""
    row = feed.select(F.max(F.struct("fetched_at", "fetch_id", "league.id", "league.season")).alias("m")).first()
    return row["m"]["id"], row["m"]["season"]


def incremental_season_load(
    spark: SparkSession,
    data_dir: str,
    store_root: str | None = None,
    league_id: int | None = None,
    season: int | None = None,
    policy: str = "restate",
) -> DataFrame:
    """Rebuild the store, then restate (or freeze-merge) one league-season into it."""
    feed = _feed(spark, data_dir)
    root = store_root or fresh_store_root(spark, "warehouse")
    if store_root is None:
        full_rebuild(spark, data_dir, root)
    if league_id is None or season is None:
        league_id, season = latest_league_season(feed)
    return PL.incremental_season_load(
        spark, feed, T.fetch_log(spark, data_dir), T.sheet_lines(spark, data_dir), root, league_id, season, policy
    )


def refresh_current_standings(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    root = store_root or fresh_store_root(spark, "warehouse")
    if store_root is None:
        full_rebuild(spark, data_dir, root)
    return PL.refresh_current_standings(spark, root)


def append_rows(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Append the results batch to the stored results log and return the whole log."""
    path = f"{store_root or fresh_store_root(spark, 'append')}/results_log"
    schema = StructType(
        [*RESULTS.fields, StructField("created", TimestampType()), StructField("load_seq", LongType())]
    )
    log = read_if_written(spark, path, schema) or spark.createDataFrame([], schema)
    batch = PL.stamped_batch(log, results_table(spark, data_dir), latest_fetch_time(_feed(spark, data_dir)))
    batch.write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)


def latest_fetch_time(feed: DataFrame) -> dt.datetime:
    return feed.select(F.max("fetched_at")).first()[0]


def insert_if_absent(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Insert the standings batch into the stored standings table; returns the rows inserted."""
    store = TableStore(spark, store_root or fresh_store_root(spark, "warehouse"))
    key = ["league_id", "season", "round", "team_id"]
    batch = stored_once(standings_by_round(spark, data_dir))
    inserted = stored_once(PL.insert_if_absent(store.read("standings"), batch, key))
    store.append("standings", inserted)
    return inserted


def replace_season(
    spark: SparkSession, data_dir: str, store_root: str | None = None, league_id: int | None = None, season: int | None = None
) -> DataFrame:
    """Replace one league-season of the stored schedule with freshly computed rows."""
    feed = _feed(spark, data_dir)
    store = TableStore(spark, store_root or fresh_store_root(spark, "warehouse"))
    if not store.exists("fixtures"):
        store.overwrite("fixtures", FX.fixtures_table(FX.current_state(feed)))
    if league_id is None or season is None:
        league_id, season = latest_league_season(feed)
    ls_feed = feed.filter((F.col("league.id") == league_id) & (F.col("league.season") == season))
    new_rows = FX.fixtures_table(FX.current_state(ls_feed))
    is_ls = (F.col("league_id") == F.lit(league_id)) & (F.col("league_season") == F.lit(season))
    store.replace_where("fixtures", is_ls, new_rows, season)
    return store.read("fixtures")


def truncate_reload(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Empty the stored schedule and reload it completely with the declared schema."""
    store = TableStore(spark, store_root or fresh_store_root(spark, "warehouse"))
    store.overwrite("fixtures", fixtures_table(spark, data_dir))
    return store.read("fixtures")


def export_tables_csv(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Write the six historical-load CSV outputs and report their row counts as read back."""
    root = out_root or fresh_store_root(spark, "export")
    state, m = _state_and_matches(spark, data_dir)
    venue = stored_once(ST.venue_standings_by_round(m))
    outputs = {
        "results": FX.results_table(state),
        "fixtures": FX.fixtures_table(state),
        "standings": SN.standings_for_csv(ST.standings_by_round(m)),
        "standings_home": SN.standings_for_csv(venue.filter(F.col("venue") == "home")),
        "standings_away": SN.standings_for_csv(venue.filter(F.col("venue") == "away")),
        "streaks": SK.fixture_streaks(SK.prematch_streaks_played(m)),
    }
    counts = []
    for name, df in outputs.items():
        SN.write_csv(df, f"{root}/{name}")
        counts.append((name, SN.read_csv(spark, f"{root}/{name}", df.schema).count()))
    schema = StructType([StructField("output_name", StringType()), StructField("row_count", LongType())])
    return spark.createDataFrame(counts, schema)


def dated_backup(
    spark: SparkSession,
    data_dir: str,
    out_root: str | None = None,
    name: str = "fixtures",
    date: dt.date | None = None,
    tail: str | None = None,
) -> DataFrame:
    """Write a dated CSV snapshot of the schedule; the date defaults to the feed's newest fetch day."""
    root = out_root or fresh_store_root(spark, "backup")
    day = date or latest_fetch_time(_feed(spark, data_dir)).date()
    location = SN.dated_location(name, day, tail)
    table = fixtures_table(spark, data_dir)
    SN.write_csv(table, f"{root}/{location}")
    n = SN.read_csv(spark, f"{root}/{location}", table.schema).count()
    schema = StructType([StructField("location", StringType()), StructField("row_count", LongType())])
    return spark.createDataFrame([(location, n)], schema)


def market_value_load(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Load market values from the sheets (quarantine mode) and write them as the market value table."""
    store = TableStore(spark, store_root or fresh_store_root(spark, "warehouse"))
    store.overwrite("market_value", SH.market_values(_sheets(spark, data_dir)))
    return store.read("market_value")


def sql_surface(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Register the warehouse views and lookup functions for SQL users; returns what was registered.

    The views read the tables that a full rebuild has stored under `store_root`;
    without it the tables are built first. Later loads show in views that are
    registered after them.
    """
    from matchday.plans import sql_surface as SQ

    root = store_root or fresh_store_root(spark, "warehouse")
    if store_root is None:
        full_rebuild(spark, data_dir, root)
    return SQ.register_stored(spark, TableStore(spark, root))


def jdbc_table_io(spark: SparkSession, data_dir: str, url: str | None = None, table: str = "FIXTURES") -> DataFrame:
    """Write the schedule to a database in batches and read back its numbered rounds in parallel slices.

    Without ``url`` an in-process embedded Derby database is used, which only
    this Spark application can see.
    """
    from matchday.sources import jdbc as J

    target = url or f"jdbc:derby:memory:matchday_{uuid.uuid4().hex[:8]};create=true"
    fx = fixtures_table(spark, data_dir)
    J.write_table(fx, target, table, mode="overwrite")
    bounds = fx.agg(F.min("league_id"), F.max("league_id")).first()
    ddl = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in fx.schema.fields)
    return J.read_table(
        spark, target, table, ddl, "league_id", bounds[0], bounds[1] + 1, 8, "league_round IS NOT NULL"
    )
