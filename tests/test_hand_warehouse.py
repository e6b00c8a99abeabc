"""Warehouse tables, and lookups over a hand-sized league-season (made up for the test)."""

import pytest
from pyspark.sql import functions as F

from matchday.operators import fixtures as FX
from matchday.operators import standings as ST
from matchday.operators import warehouse as WH
from matchday.plans import pipeline as PL
from matchday.schemas import FIXTURE_FEED, SHEET_LINES
from matchday.sources import sheets as SH
from tests.test_hand_case import GAMES, A, B, C, D, feed_rows


def sheet_lines(spark, rounds="3"):
    """Sheets that list the league-season, its number of rounds and no team."""
    files = {
        "leagues_0001.csv": ["league_id,league_level,league_name,league_country", "10,1,League,Land"],
        "seasons_0001.csv": ["season_id,league_id,start_date,end_date,rounds", f"2021,10,2021-08-01,2022-05-01,{rounds}"],
    }
    rows = [(name, n, line) for name, lines in files.items() for n, line in enumerate(lines, 1)]
    return spark.createDataFrame(rows, SHEET_LINES)


@pytest.fixture(scope="module")
def feed(spark):
    return spark.createDataFrame(feed_rows(GAMES), FIXTURE_FEED)


@pytest.fixture(scope="module")
def tables(spark, feed):
    built = PL.build_tables(spark, feed, SH.load_sheets(sheet_lines(spark), "quarantine"), persist=True)
    return {name: table.cache() for name, table in built.items()}


@pytest.fixture(scope="module")
def matches(feed):
    return FX.clean_fixtures(feed).cache()


def test_match_performance_uses_the_round_asked_for(tables):
    def sides(offset, fixture):
        got = WH.match_performance(tables["fact_results"], tables["fact_standings"], offset)
        r = got.filter(F.col("fixture_id") == fixture).first()
        return r.team_home_table_pos, r.team_away_table_pos, r.table_pos_diff, r.draw_home_pcts, r.draw_away_pcts

    assert sides(0, 5) == (4, 2, 2, 1.0, 0.33)
    assert sides(1, 5) == (3, 2, 1, 1.0, 0.0)
    assert sides(1, 1) == (None,) * 5


def test_current_and_next_round(spark, tables):
    latest = WH.current_round(tables["fact_results"])
    assert [tuple(r) for r in latest.collect()] == [(10, 2021, 3)]

    def upcoming(rounds):
        league_seasons = SH.dim_league_season(SH.load_sheets(sheet_lines(spark, rounds), "quarantine"))
        return WH.next_round(latest, league_seasons).first().next_round

    assert (upcoming("3"), upcoming("6"), upcoming("")) == (3, 4, 4)
    view = WH.match_results_view(*(tables[t] for t in ("dim_fixtures", "fixtures", "fact_results", "dim_team")))
    last = WH.last_round_results(view, latest).collect()
    assert sorted((r.fixture_id, r.team_home_name, r.match_result) for r in last) == [(5, "D", "2:2"), (6, "C", "1:0")]
    fourth = latest.select("league_id", "season", F.lit(4).alias("next_round"))
    assert sorted((r.fixture_id, r.match_result) for r in WH.next_round_fixtures(view, fourth).collect()) == [(7, None), (8, None)]


def test_current_table(tables):
    got = WH.current_table(tables["current_standings"]).collect()
    assert [(r.team_position, r.team_name, r.pts) for r in got] == [(1, "B", 4), (2, "A", 4), (3, "C", 4), (4, "D", 3)]


def test_second_of_three_level_teams_moves_up_once(matches):
    got = ST.tiebreak_positions(matches).orderBy("base_position").collect()
    assert [(r.team_id, r.beats_prev, r.team_position) for r in got] == [(A, False, 2), (B, True, 1), (C, True, 3), (D, False, 4)]
