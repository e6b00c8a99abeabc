"""Fixture versions, published tables, plans and previews over hand-sized seasons made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from matchday import jobs
from matchday.operators import fixtures as FX
from matchday.operators import history as HS
from matchday.operators import standings as ST
from matchday.schemas import FIXTURE_FEED, SHEET_LINES
from matchday.sources import sheets as SH
from matchday.sources import tables as T
from tests.conftest import data_dir
from tests.test_hand_case import GAMES, NAMES, A, B, C, D, feed_rows


def day(n):
    return dt.datetime(2021, 9, n)


def feed_of(spark, *fetches):
    rows = [r for k, (games, at) in enumerate(fetches) for r in feed_rows(games, fetched=at, fetch_id=k + 1)]
    return spark.createDataFrame(rows, FIXTURE_FEED)


def test_versions_of_a_fixture(spark):
    moved, played = (1, 1, "2021-08-09", A, B, None, None), (1, 1, "2021-08-01", A, B, 2, 1)
    open_ = (1, 1, "2021-08-01", A, B, None, None)
    feed = feed_of(spark, ([open_], day(1)), ([open_], day(2)), ([moved], day(3)), ([open_], day(4)), ([played], day(5)))
    feed = feed.union(feed.filter("fetch_id = 3")).union(feed.filter("fetch_id = 1").withColumn("fetch_id", F.lit(9).cast("long")))
    got = [tuple(r) for r in HS.fixture_history(feed).select("version", "valid_from", "valid_to", "goals_home", "reports").orderBy("version").collect()]
    assert got == [
        (1, day(1), day(3), None, 2), (2, day(3), day(4), None, 1), (3, day(4), day(5), None, 1), (4, day(5), None, 2, 1),
    ]


def test_last_version_is_the_current_state(spark):
    feed = T.fixture_feed(spark, data_dir("odd"))
    history = HS.fixture_history(feed).cache()
    last = history.filter("valid_to IS NULL").select("fixture_id", *HS._TRACKED)
    state = FX.current_state(feed).select("fixture_id", *HS._TRACKED)
    assert last.exceptAll(state).count() == 0 and state.exceptAll(last).count() == 0
    assert history.filter("valid_to <= valid_from").count() == 0


@pytest.mark.parametrize("at, expected", [
    ("2021-08-31T11:00:00", "2021-08-31T11:00:00"), ("2021-08-31T11:00:00.000001", "2021-09-07T11:00:00"),
    ("1969-12-30T10:59:59", "1969-12-30T11:00:00"), ("2025-03-01T00:00:00", "2025-03-04T11:00:00"),
])
def test_weekly_load(spark, at, expected):
    got = spark.range(1).select(HS.next_load(F.lit(at).cast("timestamp"))).first()[0]
    assert dt.datetime.fromtimestamp(got, dt.timezone.utc) == dt.datetime.fromisoformat(expected + "+00:00")


def test_published_tables_equal_a_table_for_every_load(spark):
    def without(*ids):
        return [(*g[:5], None, None) if g[0] in ids else g for g in GAMES]

    corrected = [(*g[:5], 3, 0) if g[0] == 1 else g for g in GAMES]
    fetches = [(without(2, 3, 4, 5, 6), day(1)), (without(5, 6), day(3)), (GAMES[:4], day(15)), (corrected, day(24)), (without(5, 6), day(29))]
    feed = feed_of(spark, *fetches)
    expected = {}
    loads = sorted({r[0] for r in feed.select(HS.next_load("fetched_at")).collect()})
    for load in loads:
        table = ST.standings_by_round(FX.clean_fixtures(feed.filter(HS.next_load("fetched_at") <= load)).checkpoint())
        now = {(r.round, r.team_id): (r.team_position, r.mp, r.d, r.gd, r.pts) for r in table.collect()}
        for key, row in now.items():
            expected.setdefault(key, (load, row))
    got = HS.standings_as_published(feed).collect()
    assert {(r.round, r.team_id): (r.published_at.replace(tzinfo=dt.timezone.utc).timestamp(), tuple(r)[5:10]) for r in got} == expected
    assert {(r.round, r.team_id): tuple(r)[10:15] for r in got if r.mp is not None} == now
    assert all(r.changed == (tuple(r)[5:10] != tuple(r)[10:15]) for r in got) and len(got) == len(expected)
    assert {r.mp for r in got if r.round == 3} == {None}


def fetch(n, league, season, errors=(), status=200, paging=(1, 1), results=None, at=None):
    """A made-up request of league and season."""
    return (n, "fixtures", (league, season, "UTC"), at or day(n), day(n), status, list(errors), results, paging, f"f{n}")


def test_squad_values_beside_the_table(spark):
    lines = ["team,season,squad,age,foreigners,market_value,total_market_value", "1,2021,20,25.0,3,5,500", "2,2021,20,25.0,3,5,900",
             "3,2021,20,25.0,3,5,900", "2,2020,20,25.0,3,5,7", "4,2021,20,25.0,3,5,100", "4,2021,20,25.0,3,5,"]
    sheet = spark.createDataFrame([("team_market_value_0001.csv", n, x) for n, x in enumerate(lines, 1)], SHEET_LINES)
    table = ST.league_table(FX.clean_fixtures(spark.createDataFrame(feed_rows(GAMES), FIXTURE_FEED)).checkpoint())
    got = SH.market_value_vs_table(table, SH.load_sheets(sheet, "quarantine")).collect()
    assert {(NAMES[r.team_id], r.squad_value, r.value_rank, r.rank_gain, r.value_per_point) for r in got} == {
        ("A", 500, 3, 1, 125.0), ("B", 900, 1, 0, 225.0), ("C", 900, 1, -2, 225.0), ("D", None, None, None, None),
    }


def test_published_tables_hold_every_present_row(spark):
    folder = data_dir("sf0.001")
    now = jobs.standings_by_round(spark, folder).select("league_id", "season", "round", "team_id", *HS._COMPARED)
    kept = jobs.standings_as_published(spark, folder).filter("mp IS NOT NULL").select(*now.columns)
    assert now.exceptAll(kept).count() == 0 and kept.exceptAll(now).count() == 0
