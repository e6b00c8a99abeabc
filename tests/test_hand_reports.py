"""Reports, selections and key checks over two hand-sized seasons (made up for the test)."""

import pytest

from matchday import jobs
from matchday.operators import fixtures as FX
from matchday.operators import quality as Q
from matchday.operators import reports as RP
from matchday.operators import standings as ST
from matchday.operators import streaks as SK
from matchday.schemas import FIXTURE_FEED
from tests.conftest import data_dir
from tests.test_hand_case import GAMES, A, B, C, D, feed_rows

NEXT_SEASON = [(11, 1, "2022-08-01", A, B, 1, 1)]


@pytest.fixture(scope="module")
def feed(spark):
    return spark.createDataFrame(feed_rows(GAMES) + feed_rows(NEXT_SEASON, season=2022, fetch_id=2), FIXTURE_FEED)


@pytest.fixture(scope="module")
def matches(feed):
    return FX.clean_fixtures(feed).cache()


def test_seasons_are_selected_before_the_state_is_reduced(feed):
    def ids(seasons):
        return sorted(r.fixture_id for r in FX.clean_fixtures(FX.feed_of_seasons(feed, seasons)).collect())

    assert (ids([2022]), ids([2021]), ids("all")) == ([11], [1, 2, 3, 4, 5, 6], [1, 2, 3, 4, 5, 6, 11])


def test_draw_summary_has_every_team_in_every_season_and_a_total(matches):
    got = {(r.team_id, r.season): (r.draws, r.matches, r.draw_pct) for r in RP.team_draw_summary(matches).collect()}
    assert len(got) == 12
    assert [got[A, s] for s in (2021, 2022, None)] == [(1, 3, 33.33), (1, 1, 100.0), (2, 4, 50.0)]
    assert [got[D, s] for s in (2021, 2022, None)] == [(3, 3, 100.0), (0, 0, 0.0), (3, 3, 100.0)]


def test_top_draw_teams(matches):
    def ranked(**chosen):
        return sorted((r["rank"], r.team_name, r.draws) for r in RP.top_draw_teams(matches, **chosen).collect())

    assert ranked(top=2) == [(1, "D", 3), (2, "A", 2)]
    assert ranked(top=-1) == [(4, "C", 1)]
    assert ranked(top=1, measure="pcts", seasons=[2022]) == [(1, "A", 1)]


def test_unknown_selection_reports_each_absent_value_once(matches):
    got = RP.unknown_selection(matches, [2021, 1999, 1999], [A, 99]).collect()
    assert sorted(map(tuple, got)) == [("season", 1999), ("team", 99)]
    assert RP.unknown_selection(matches).count() == 0


def test_catalog_seasons_and_sheet_teams_without_a_match_are_reported(spark):
    folder = data_dir("sf0.001")
    got = {tuple(r) for r in jobs.unknown_catalog_selection(spark, folder).collect()}
    played = jobs.team_matches(spark, folder).select("season", "team_id").collect()
    catalog = jobs.league_season_details(spark, folder).select("season").collect()
    assert {v for kind, v in got if kind == "season"} == {r.season for r in catalog} - {r.season for r in played}
    assert got and not {v for kind, v in got if kind == "team"} & {r.team_id for r in played}


def test_draws_by_position(matches):
    table = ST.league_table(matches).cache()
    long = sorted((r.season, r.team_position, r.d) for r in ST.draws_by_position(table).collect())
    assert long == [(2021, 1, 1), (2021, 2, 1), (2021, 3, 1), (2021, 4, 3), (2022, 1, 1), (2022, 2, 1)]
    wide = {r.team_position: (r["2021"], r["2022"]) for r in ST.draws_by_position_wide(table).collect()}
    assert wide == {1: (1, 1), 2: (1, 1), 3: (1, None), 4: (3, None)}


def test_streak_reports_of_chosen_teams(matches):
    assert [(r.team_id, r.length) for r in SK.longest_streak(matches, teams=[D]).collect()] == [(D, 3)]
    means = {r.team_id: (r.episodes, r.mean_length) for r in SK.mean_streak(matches, 1, teams=[A, D]).collect()}
    assert means == {A: (1, 2.0), D: (1, 3.0)}
    assert {r.team_id for r in SK.streak_episodes(matches, 0, teams=[B, C]).collect()} == {B, C}


def test_constraint_violations(spark):
    tables = {
        "child": spark.createDataFrame([(1, 7), (1, 7), (2, 8), (3, None), (None, 7)], "id int, parent int"),
        "parent": spark.createDataFrame([(7,)], "id int"),
    }
    found = Q.constraint_violations(tables, {"child": ["id"], "parent": ["id"]}, [("child", ["parent"], "parent", ["id"])])
    assert sorted((r.table_name, r.kind, r.key_value, r.rows) for r in found.collect()) == [
        ("child", "duplicate", "1", 2),
        ("child", "null_key", "null", 1),
        ("child", "orphan", "8", 1),
    ]


def test_references_are_counted_before_they_are_looked_up(spark):
    tables = {"child": spark.range(9).selectExpr("id % 2 AS parent"), "parent": spark.range(1)}
    found = Q.constraint_violations(tables, {}, [("child", ["parent"], "parent", ["id"])])
    before_join = found._jdf.queryExecution().optimizedPlan().toString().split("Join Left")[1].splitlines()
    assert "Aggregate" in before_join[1]
    assert [(r.kind, r.key_value, r.rows) for r in found.collect()] == [("orphan", "1", 4)]
