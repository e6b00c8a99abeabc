"""The freeze policy and a restarted stream, over a hand-sized league-season (made up for the test)."""

import datetime as dt
import os
import tempfile

from matchday.plans import pipeline as PL
from matchday.plans.store import TableStore
from matchday.schemas import FETCH_LOG, FIXTURE_FEED
from tests.test_hand_case import GAMES, A, B, C, feed_rows
from tests.test_hand_warehouse import sheet_lines

LATER = dt.datetime(2021, 9, 8)
CORRECTED = [(6, 3, "2021-08-15", C, B, 1, 1), (7, 4, "2021-08-22", B, A, 2, 0)]


def _scores(store):
    return {r.fixture_id: (r.goals_home, r.goals_away) for r in store.read("results").collect()}


def test_freeze_keeps_first_results_and_a_repeated_load_changes_nothing(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    store, log, sheets = TableStore(spark, root), spark.createDataFrame([], FETCH_LOG), sheet_lines(spark)
    first = spark.createDataFrame(feed_rows(GAMES), FIXTURE_FEED)
    PL.incremental_season_load(spark, first, log, sheets, root, 10, 2021, "freeze")
    assert _scores(store)[6] == (1, 0) and 7 not in _scores(store)
    later = first.union(spark.createDataFrame(feed_rows(CORRECTED, fetched=LATER, fetch_id=2), FIXTURE_FEED))
    kept = []
    for _ in range(2):
        PL.incremental_season_load(spark, later, log, sheets, root, 10, 2021, "freeze")
        assert _scores(store)[6] == (1, 0) and _scores(store)[7] == (2, 0)
        kept.append({t: sorted(map(str, store.read(t).collect())) for t in ("results", "standings", "fact_standings", "streaks")})
    assert kept[0] == kept[1]
