"""From the snapshot feed to typed fixtures, results and the played match set.

The feed holds one row per fixture per fetch. Everything downstream starts
from each fixture's *current state*: the row of its newest fetch. That
reduction is one aggregation keyed by fixture id, after the only shuffle of the
fields it needs.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchday.functions import columns as C
from matchday.functions.dealing import deal

# Columns of a fixture's current state, as latest_fixture_state returns them.
STATE_COLUMNS = [
    "fixture_id",
    "league_id",
    "season",
    "round_label",
    "kickoff",
    "status_short",
    "home_team_id",
    "home_team_name",
    "away_team_id",
    "away_team_name",
    "goals_home",
    "goals_away",
    "halftime_home",
    "halftime_away",
    "fetched_at",
    "n_fetches",
]

MATCH_COLUMNS = [
    "fixture_id",
    "league_id",
    "season",
    "round",
    "kickoff",
    "home_team_id",
    "home_team_name",
    "away_team_id",
    "away_team_name",
    "goals_home",
    "goals_away",
    "ht_home",
    "ht_away",
    "ht_total",
    "ft_total",
    "match_result",
    "ht_label",
    "ft_label",
]


def _state_fields() -> list[Column]:
    """Feed fields carried by the current-state reduction (only these are read)."""
    return [
        F.col("fixture.timestamp").alias("fixture_timestamp"),
        F.col("fixture.status.short").alias("status_short"),
        F.col("league.id").alias("league_id"),
        F.col("league.name").alias("league_name"),
        F.col("league.country").alias("league_country"),
        F.col("league.season").alias("season"),
        F.col("league.round").alias("round_label"),
        F.col("teams.home.id").alias("home_team_id"),
        F.col("teams.home.name").alias("home_team_name"),
        F.col("teams.home.winner").alias("home_winner"),
        F.col("teams.away.id").alias("away_team_id"),
        F.col("teams.away.name").alias("away_team_name"),
        F.col("teams.away.winner").alias("away_winner"),
        F.col("goals.home").alias("goals_home"),
        F.col("goals.away").alias("goals_away"),
        F.col("score.halftime.home").alias("halftime_home"),
        F.col("score.halftime.away").alias("halftime_away"),
    ]


def report() -> Column:
    """What one row of the feed says of its fixture, led by its fetch; the greatest of equally old ones counts."""
    return F.struct("fetch_id", *_state_fields())


def current_state(feed: DataFrame) -> DataFrame:
    """One row per fixture id: the fields of its row with the greatest (fetched_at, fetch_id).

    The maximum is taken over a struct led by (fetched_at, fetch_id), so a stale
    or replayed snapshot can never replace a newer state whatever its landing
    order, and identical repeated rows collapse. Ties between differing rows of
    one fetch fall to the greater remaining fields, which keeps the result
    deterministic.

    A maximum of structs sorts its rows. They are dealt by fixture first, as the
    rows that one task reads from compressed files may be many times their size,
    and to more partitions the more rows there are.
    """
    version = F.struct(F.col("fetched_at"), F.col("fetch_id"), *_state_fields())
    versions = feed.select(F.col("fixture.id").alias("fixture_id"), version.alias("v"))
    reduced = deal(versions, feed.count(), "fixture_id").groupBy("fixture_id").agg(F.max("v").alias("v"))
    return reduced.select("fixture_id", "v.*").withColumn("kickoff", C.kickoff_from_epoch("fixture_timestamp"))


def fetch_counts(feed: DataFrame) -> DataFrame:
    """n_fetches: how many distinct fetches carried each fixture (reads the two ids only)."""
    return feed.groupBy(F.col("fixture.id").alias("fixture_id")).agg(F.count_distinct("fetch_id").alias("n_fetches"))


def latest_fixture_state(feed: DataFrame) -> DataFrame:
    """The newest state the feed reported for each fixture, names and labels as given."""
    return current_state(feed).join(fetch_counts(feed), "fixture_id", "left").select(*STATE_COLUMNS)


def regular_season_only(state: DataFrame) -> DataFrame:
    """Keep fixtures whose round label contains 'Regular Season' (exact case); drops play-offs."""
    return state.filter(C.is_regular_round("round_label"))


def played_only(state: DataFrame) -> DataFrame:
    """Keep fixtures with a result: a non-null home goal count. Status is not read."""
    return state.filter(F.col("goals_home").isNotNull())


def _match_projection(state: DataFrame, extra: Iterable[Column] = ()) -> DataFrame:
    ht_home = F.coalesce(F.col("halftime_home"), F.lit(0))
    ht_away = F.coalesce(F.col("halftime_away"), F.lit(0))
    return state.select(
        "fixture_id",
        "league_id",
        "season",
        C.round_number("round_label").alias("round"),
        "kickoff",
        "home_team_id",
        C.clean_name("home_team_name").alias("home_team_name"),
        "away_team_id",
        C.clean_name("away_team_name").alias("away_team_name"),
        "goals_home",
        "goals_away",
        ht_home.alias("ht_home"),
        ht_away.alias("ht_away"),
        (ht_home + ht_away).alias("ht_total"),
        (F.col("goals_home") + F.col("goals_away")).alias("ft_total"),
        C.match_result("goals_home", "goals_away").alias("match_result"),
        C.score_label(ht_home, ht_away).alias("ht_label"),
        C.score_label("goals_home", "goals_away").alias("ft_label"),
        *extra,
    )


def played_matches(state: DataFrame, extra: Iterable[Column] = ()) -> DataFrame:
    """M: played regular-season matches from current states, typed and cleaned.

    In-progress and abandoned matches count as played (goals are known); the
    status is never read. Half-time nulls read as 0.
    """
    return _match_projection(played_only(regular_season_only(state)), extra)


def clean_fixtures(feed: DataFrame) -> DataFrame:
    """The played regular-season match set every table, streak and report starts from."""
    return played_matches(current_state(feed)).select(*MATCH_COLUMNS)


def fixtures_table(state: DataFrame, extra: Iterable[Column] = ()) -> DataFrame:
    """The schedule: every regular-season fixture, played or not, with its latest date."""
    return regular_season_only(state).select(
        "fixture_id",
        C.utc_wall_clock("fixture_timestamp").alias("fixture_date"),
        "fixture_timestamp",
        "league_id",
        "league_name",
        "league_country",
        F.col("season").alias("league_season"),
        C.round_number("round_label").alias("league_round"),
        F.col("home_team_id").alias("teams_home_id"),
        C.clean_name("home_team_name").alias("teams_home_name"),
        F.col("away_team_id").alias("teams_away_id"),
        C.clean_name("away_team_name").alias("teams_away_name"),
        *extra,
    )


def results_table(state: DataFrame, extra: Iterable[Column] = ()) -> DataFrame:
    """One result row per played regular-season match; the outcome is decided by goals only."""
    played = played_only(regular_season_only(state))
    ht_home = F.coalesce(F.col("halftime_home"), F.lit(0))
    ht_away = F.coalesce(F.col("halftime_away"), F.lit(0))
    return played.select(
        "fixture_id",
        F.col("home_winner").alias("teams_home_winner"),
        F.col("away_winner").alias("teams_away_winner"),
        "goals_home",
        "goals_away",
        ht_home.alias("score_halftime_home"),
        ht_away.alias("score_halftime_away"),
        (ht_home + ht_away).alias("halftime_goals_total"),
        (F.col("goals_home") + F.col("goals_away")).alias("fulltime_goals_total"),
        C.match_result("goals_home", "goals_away").alias("match_result"),
        *extra,
    )


def fixtures_with_results(fixtures: DataFrame, results: DataFrame) -> DataFrame:
    """The schedule with its result columns appended (null when unplayed)."""
    return fixtures.join(results, "fixture_id", "left")


# ------------------------------------------------------------------ selections
def _selection(values: object) -> list | None:
    """None means 'all'; a scalar becomes a one-element list."""
    if isinstance(values, str):
        if values != "all":
            raise ValueError(f"selection must be a value, a list of values or 'all', not {values!r}")
        return None
    if values is None:
        return None
    if isinstance(values, (list, tuple, set, frozenset)):
        return list(values)
    if isinstance(values, int) and not isinstance(values, bool):
        return [values]
    raise TypeError(f"selection must be an int, a list of ints or 'all', not {type(values).__name__}")


def feed_of_seasons(feed: DataFrame, seasons: object = "all") -> DataFrame:
    """Feed rows of the chosen seasons.

    A fixture never changes its season, so its state can be taken from these
    rows alone, and the filter reaches the scan.
    """
    chosen = _selection(seasons)
    return feed if chosen is None else feed.filter(F.col("league.season").isin(chosen))


def in_league_seasons(league_seasons: Iterable[tuple[int, int]]) -> Column:
    """Whether a feed row is of one of a few league-seasons; the first two conditions reach the scan."""
    by_season: dict[int, list[int]] = {}
    for league, season in league_seasons:
        by_season.setdefault(season, []).append(league)
    exact = F.lit(False)
    for season, leagues in by_season.items():
        exact |= (F.col("league.season") == season) & F.col("league.id").isin(leagues)
    every = sorted({league for leagues in by_season.values() for league in leagues})
    return F.col("league.season").isin(sorted(by_season)) & F.col("league.id").isin(every) & exact


def select_seasons(matches: DataFrame, seasons: object = "all") -> DataFrame:
    """Matches of one season, a list of seasons, or all; an empty list keeps nothing."""
    chosen = _selection(seasons)
    return matches if chosen is None else matches.filter(F.col("season").isin(chosen))


def select_teams(matches: DataFrame, teams: object = "all") -> DataFrame:
    """Matches in which any selected team id plays, home or away (each match once)."""
    chosen = _selection(teams)
    if chosen is None:
        return matches
    return matches.filter(F.col("home_team_id").isin(chosen) | F.col("away_team_id").isin(chosen))


def select_team_rows(rows: DataFrame, teams: object = "all") -> DataFrame:
    """Rows of the chosen teams in a table with a team_id."""
    chosen = _selection(teams)
    return rows if chosen is None else rows.filter(F.col("team_id").isin(chosen))


# ------------------------------------------------------------------ per-fixture scalar views
def match_outcome(state: DataFrame) -> DataFrame:
    """Outcome code and label of each regular-season fixture; null when not played."""
    reg = regular_season_only(state)
    res = C.match_result("goals_home", "goals_away")
    return reg.select("fixture_id", res.alias("match_result"), C.outcome_label(res).alias("outcome"))


def goal_totals(matches: DataFrame) -> DataFrame:
    """Half-time (nulls read as 0) and full-time goal totals per played match."""
    return matches.select("fixture_id", "ht_home", "ht_away", "ht_total", "ft_total")


def score_labels(state: DataFrame) -> DataFrame:
    """'home:away' labels at half time and full time; both null for a fixture without goals."""
    reg = regular_season_only(state)
    played = F.col("goals_home").isNotNull() & F.col("goals_away").isNotNull()
    ht = C.score_label(F.coalesce("halftime_home", F.lit(0)), F.coalesce("halftime_away", F.lit(0)))
    return reg.select(
        "fixture_id",
        F.when(played, ht).alias("ht_label"),
        C.score_label("goals_home", "goals_away").alias("ft_label"),
    )


def parse_round(feed: DataFrame) -> DataFrame:
    """Round number and regular-season flag for each distinct round label of the feed."""
    labels = feed.select(F.col("league.round").alias("round_label")).where("round_label IS NOT NULL").distinct()
    return labels.select(
        "round_label",
        C.round_number("round_label").alias("round"),
        C.is_regular_round("round_label").alias("is_regular"),
    )


def parse_kickoff(feed: DataFrame) -> DataFrame:
    """UTC instant, day, month and day label of each distinct kickoff text of the feed."""
    texts = feed.select(F.col("fixture.date").alias("fixture_date")).where("fixture_date IS NOT NULL").distinct()
    instant = C.parse_iso_instant("fixture_date")
    seconds = F.unix_seconds(instant)
    day = C.utc_day(seconds)
    return texts.select(
        "fixture_date",
        instant.alias("kickoff"),
        day.alias("kickoff_day"),
        F.month(day).alias("kickoff_month"),
        F.date_format(day, "yyyy-MM-dd").alias("day_label"),
    )


def winner_flags(feed: DataFrame, extra_texts: DataFrame | None = None) -> DataFrame:
    """Nullable boolean of each distinct winner-flag text ('True', 'False', '' for null, others)."""

    def as_text(c: Column) -> Column:
        return F.when(c.isNull(), F.lit("")).when(c, F.lit("True")).otherwise(F.lit("False"))

    texts = feed.select(
        F.explode(F.array(as_text(F.col("teams.home.winner")), as_text(F.col("teams.away.winner")))).alias(
            "flag_text"
        )
    )
    if extra_texts is not None:
        texts = texts.unionByName(extra_texts.select(F.col(extra_texts.columns[0]).alias("flag_text")))
    texts = texts.distinct()
    return texts.select("flag_text", C.winner_flag("flag_text").alias("flag"))
