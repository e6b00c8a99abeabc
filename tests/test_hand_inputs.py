"""Catalog searches and sheet files with unusual white space, case and content, made up for the tests."""

import datetime as dt

import pytest

from matchday import jobs
from matchday.operators import quality as Q
from matchday.plans.store import TableStore
from matchday.schemas import LEAGUE_DIRECTORY, SHEET_LINES
from matchday.sources import catalog as CT
from matchday.sources import payloads as P
from matchday.sources import sheets as SH
from tests.conftest import data_dir


@pytest.mark.parametrize("query", ["Österreich", "ÖSTERREICH", " österreich\t", " Österreich\n"])
def test_catalog_search_ignores_case_and_white_space(spark, query):
    def entry(league, country, day):
        return (country, (league, f"L{day}", "League", None), (country, None, None), [], dt.datetime(2021, 9, day))

    rows = [entry(1, "\tÖsterreich ", 1), entry(1, "Österreich", 2), entry(2, "Ost", 1)]
    found = CT.league_catalog(spark.createDataFrame(rows, LEAGUE_DIRECTORY), query).collect()
    assert [(r.league_id, r.league_name) for r in found] == [(1, "L2")]


def test_catalog_search_folds_letters_without_a_single_upper_case(spark):
    row = ("q", (1, "L", "League", None), ("Großland", None, None), [], dt.datetime(2021, 9, 1))
    assert CT.league_catalog(spark.createDataFrame([row], LEAGUE_DIRECTORY), "GROSSLAND").count() == 1


def test_every_sheet_file_is_reported(spark):
    files = {
        "teams_0001.csv": ["﻿team,id\r"],
        "teams_0002.csv": ["team,id", "A,1\r", '"B, C",2', '"D,3', "E", "F,x", f"{'G' * 51},4", ",5"],
        "seasons_0001.csv": ["season_id,league_id,start_date,end_date,rounds", "2021,1,01.08.2021,2022-05-01,3"],
    }
    lines = spark.createDataFrame([(f, n, x) for f, found in files.items() for n, x in enumerate(found, 1)], SHEET_LINES)
    expected = {"teams_0001.csv": (0, 0, None, 0), "teams_0002.csv": (7, 4, 4, 3), "seasons_0001.csv": (1, 1, 2, 0)}
    for mode in SH.MODES:
        load = SH.load_sheets(lines, mode)
        got = {r.file_name: tuple(r)[2:] for r in SH.typed_csv_load_report(load).collect()}
        if mode == "failfast":
            expected["teams_0002.csv"] = (7, 4, 4, 0)
        else:
            expected["teams_0002.csv"] = (7, 4, 4, 3)
            teams = {(r.team_name, r.team_id) for r in load.tables["teams"].collect()}
            assert teams == {("A", 1), ("B, C", 2), (None, 5)}
        assert got == expected


def test_key_violations(spark):
    results = spark.createDataFrame([(1, 7), (1, 7), (2, 8), (None, 8), (None, 8)], "fixture_id bigint, team_home_id int")
    teams = spark.createDataFrame([(7,), (None,)], "team_id int")
    got = Q.constraint_violations({"fact_results": results, "dim_team": teams}, references=[Q.WAREHOUSE_REFERENCES[0]])
    assert {tuple(r) for r in got.collect()} == {
        ("fact_results", "pk_fact_results", "duplicate", "1", 2),
        ("fact_results", "pk_fact_results", "null_key", "null", 2),
        ("dim_team", "pk_dim_team", "null_key", "null", 1),
        ("fact_results", "fk_fact_results_team_home_id", "orphan", "8", 3),
    }


def test_inserting_standings_twice_adds_nothing(spark, tmp_path):
    folder, root = data_dir("sf0.001"), str(tmp_path / "store")
    first = jobs.insert_if_absent(spark, folder, root).count()
    before = TableStore(spark, root)._folders()["standings"]
    assert first > 0 and jobs.insert_if_absent(spark, folder, root).count() == 0
    after = TableStore(spark, root)._folders()["standings"]
    assert all(set(folders) <= set(after[part]) for part, folders in before.items())
    assert TableStore(spark, root).read("standings").count() == first


def test_payload_fields_that_are_dropped_are_not_read():
    def leaves(fields, above=""):
        for f in fields:
            inner = getattr(f.dataType, "fields", None)
            yield from leaves(inner, f"{above}{f.name}.") if inner is not None else [above + f.name]

    assert set(leaves(P.READ_ENVELOPE["response"].dataType.elementType)) == set(P.FLAT_FIELDS.values())
