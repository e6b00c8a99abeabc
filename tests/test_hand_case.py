"""A hand-sized league-season (made up for the test) pinning tables, tie-breaks, streaks and shares.

Teams A-D (ids 1-4), rounds 1-3 played, round 4 scheduled but unplayed.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from matchday.functions import dealing
from matchday.operators import fixtures as FX
from matchday.operators import reports as RP
from matchday.operators import standings as ST
from matchday.operators import streaks as SK
from matchday.plans.store import stored_once
from matchday.schemas import FIXTURE_FEED

A, B, C, D = 1, 2, 3, 4
NAMES = {A: "A", B: "B", C: "C", D: "D"}
GAMES = [
    (1, 1, "2021-08-01", A, B, 0, 1),
    (2, 1, "2021-08-01", C, D, 1, 1),
    (3, 2, "2021-08-08", A, C, 4, 0),
    (4, 2, "2021-08-08", B, D, 0, 0),
    (5, 3, "2021-08-15", D, A, 2, 2),
    (6, 3, "2021-08-15", C, B, 1, 0),
    (7, 4, "2021-08-22", B, A, None, None),
    (8, 4, "2021-08-22", D, C, None, None),
]


def feed_rows(games, league=10, season=2021, fetched=dt.datetime(2021, 9, 1), fetch_id=1):
    rows = []
    for fid, rnd, day, home, away, gh, ga in games:
        kick = dt.datetime.fromisoformat(day).replace(hour=18, tzinfo=dt.timezone.utc)
        rows.append(
            (
                fetch_id,
                fetched,
                (fid, None, "UTC", kick.isoformat(), int(kick.timestamp()), None, None, ("FT", "FT", 90)),
                (league, "League", "Land", None, None, season, f"Regular Season - {rnd}"),
                ((home, NAMES[home], None, None), (away, NAMES[away], None, None)),
                (gh, ga),
                ((None if gh is None else gh // 2, None if ga is None else ga // 2), (gh, ga), (None, None), (None, None)),
            )
        )
    return rows


@pytest.fixture(scope="module")
def matches(spark):
    feed = spark.createDataFrame(feed_rows(GAMES), FIXTURE_FEED)
    return FX.played_matches(FX.current_state(feed)).cache()


@pytest.fixture(scope="module")
def state(spark):
    feed = spark.createDataFrame(feed_rows(GAMES), FIXTURE_FEED)
    return FX.current_state(feed).cache()


def table_at(df, rnd):
    rows = df.filter(F.col("round") == rnd).orderBy("team_position").collect()
    return [(NAMES[r.team_id], r.pts, r.gd) for r in rows]


def test_standings_by_round(matches):
    sbr = ST.standings_by_round(matches)
    assert table_at(sbr, 1) == [("B", 3, 1), ("C", 1, 0), ("D", 1, 0), ("A", 0, -1)]
    assert table_at(sbr, 2) == [("B", 4, 1), ("A", 3, 3), ("D", 2, 0), ("C", 1, -4)]
    # Base order A, B, C: B beat A and moves up despite a worse GD; C beat B but stays.
    assert table_at(sbr, 3) == [("B", 4, 0), ("A", 4, 3), ("C", 4, -3), ("D", 3, 0)]
    assert sbr.filter(F.col("round") == 4).count() == 0


def test_last_snapshot_equals_league_table(matches):
    last = ST.standings_by_round(matches).filter(F.col("round") == 3).drop("round")
    assert sorted(last.collect()) == sorted(ST.league_table(matches).collect())


def test_venue_tables_add_up(matches):
    home = ST.venue_table(matches, "home")
    away = ST.venue_table(matches, "away")
    total = home.unionByName(away).groupBy("team_id").agg(F.sum("pts").alias("pts"), F.sum("mp").alias("mp"))
    overall = ST.league_table(matches).select("team_id", "pts", "mp")
    assert sorted(total.collect()) == sorted(overall.collect())
    with pytest.raises(ValueError):
        ST.venue_table(matches, "neutral")


def test_prematch_streaks_schedule(state):
    got = SK.prematch_streaks_schedule(FX.fixtures_table(state), FX.results_table(state))
    by_team = {}
    for r in got.orderBy("fixture_id").collect():
        by_team.setdefault(NAMES[r.team_id], []).append((r.no_draw_streak, r.draw_streak))
    assert by_team["A"] == [(0, 0), (1, 0), (2, 0), (0, 1)]
    assert by_team["B"] == [(0, 0), (1, 0), (0, 1), (1, 0)]
    assert by_team["C"] == [(0, 0), (0, 1), (1, 0), (2, 0)]
    assert by_team["D"] == [(0, 0), (0, 1), (0, 2), (0, 3)]


def test_episodes(matches):
    def labels(series_type):
        rows = SK.streak_episodes(matches, series_type).collect()
        return sorted((NAMES[r.team_id], r.length, r.label) for r in rows)

    assert labels(0) == [
        ("A", 2, "NoData__2021-08-15"),
        ("B", 1, "2021-08-15__ToDate"),
        ("B", 1, "NoData__2021-08-08"),
        ("C", 2, "2021-08-08__ToDate"),
    ]
    assert labels(1) == [
        ("A", 1, "2021-08-15__ToDate"),
        ("B", 1, "2021-08-08__2021-08-15"),
        ("C", 1, "NoData__2021-08-08"),
        ("D", 3, "NoData__ToDate"),
    ]


def test_outcome_shares(matches):
    rows = {r.outcome: r.pct for r in RP.outcome_shares(matches).filter(F.col("season").isNotNull()).collect()}
    assert rows == {"draw": 50.0, "home_win": 33.33, "away_win": 16.67}


def test_rounding_rules(spark):
    from matchday.functions import columns as Cx

    row = spark.range(1).select(
        Cx.round_half_even_2(F.lit(23) / F.lit(40)).alias("goal_mean"),
        Cx.ratio_half_up_2(F.lit(1), F.lit(8)).alias("ratio"),
    ).first()
    assert row.goal_mean == 0.57
    assert row.ratio == 0.13


def test_round_labels(spark):
    from matchday.functions import columns as Cx

    df = spark.createDataFrame([("Regular Season - 7",), ("Regular Season - 107 ",), ("Play-offs",), (None,)], "l string")
    got = df.select(Cx.round_number("l").alias("r"), Cx.is_regular_round("l").alias("g")).collect()
    assert [(r.r, r.g) for r in got] == [(7, True), (107, True), (None, False), (None, False)]


def test_stale_snapshot_never_wins(spark):
    newer = feed_rows(GAMES, fetched=dt.datetime(2021, 9, 2), fetch_id=2)
    stale = feed_rows([(1, 1, "2021-08-01", A, B, 5, 0)], fetched=dt.datetime(2021, 8, 2), fetch_id=3)
    feed = spark.createDataFrame(newer + stale + newer[:1], FIXTURE_FEED)
    st = FX.latest_fixture_state(feed).filter(F.col("fixture_id") == 1).first()
    assert (st.goals_home, st.goals_away, st.n_fetches) == (0, 1, 2)


def test_feed_rows_are_sorted_only_after_they_are_dealt(spark):
    feed = spark.createDataFrame(feed_rows(GAMES), FIXTURE_FEED)
    plan = FX.current_state(feed)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning(fixture_id" in plan and "Sort" not in plan.split("Exchange")[-1]


def test_tables_by_round_keep_their_partitions(matches):
    partitions = int(matches.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    assert ST.venue_standings_by_round(matches).rdd.getNumPartitions() == partitions > 1


def test_more_rows_are_dealt_to_more_partitions(spark, matches, monkeypatch):
    monkeypatch.setattr(dealing, "ROWS_PER_PARTITION", 1)
    feed = spark.createDataFrame(feed_rows(GAMES) * 4, FIXTURE_FEED)
    assert FX.current_state(feed).rdd.getNumPartitions() == feed.count() > 8


def test_tables_by_round_stay_where_their_matches_were_dealt(spark, matches, monkeypatch):
    monkeypatch.setattr(dealing, "ROWS_PER_PARTITION", 1)
    many = matches.union(matches).union(matches)
    assert ST.standings_by_round(many).rdd.getNumPartitions() == many.count() > 8


def test_dealt_rows_are_not_joined_into_few_partitions(spark, monkeypatch):
    feed = spark.createDataFrame(feed_rows(GAMES) * 4, FIXTURE_FEED)
    monkeypatch.setattr(dealing, "ROWS_PER_PARTITION", feed.count() // 2)
    assert FX.current_state(feed).rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions")) > 2


def test_streaks_of_a_fixture_are_found_where_its_league_season_was_dealt(matches):
    streaks = SK.fixture_streaks(SK.prematch_streaks_played(stored_once(matches)))
    assert streaks._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
