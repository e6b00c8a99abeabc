"""Loads: an incremental restate equals a full rebuild; schedule replacement touches one league-season."""

import os
import tempfile

from pyspark.sql import functions as F

from matchday import jobs
from matchday.plans import pipeline as PL
from matchday.plans.store import TableStore
from matchday.sources import tables as T
from tests.conftest import data_dir


def _root(name):
    return os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), name)


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_restate_equals_rebuild_and_is_idempotent(spark):
    folder = data_dir("sf0.001")
    root = _root("store")
    jobs.full_rebuild(spark, folder, root)
    feed = T.fixture_feed(spark, folder)
    league, season = jobs.latest_league_season(feed)
    for _ in range(2):
        PL.incremental_season_load(
            spark, feed, T.fetch_log(spark, folder), T.sheet_lines(spark, folder), root, league, season
        )
    fresh = _root("fresh")
    jobs.full_rebuild(spark, folder, fresh)
    a, b = TableStore(spark, root), TableStore(spark, fresh)
    for table in PL.REBUILD_TABLES:
        assert _same(a.read(table), b.read(table)), table


def test_replace_season_touches_one_league_season(spark):
    folder = data_dir("sf0.001")
    root = _root("store")
    before = jobs.fixtures_table(spark, folder)
    after = jobs.replace_season(spark, folder, root)
    league, season = jobs.latest_league_season(T.fixture_feed(spark, folder))
    other = ~((F.col("league_id") == league) & (F.col("league_season") == season))
    assert _same(before.filter(other), after.filter(other))
    first = sorted(after.collect())
    again = jobs.replace_season(spark, folder, root)
    assert first == sorted(again.collect())
