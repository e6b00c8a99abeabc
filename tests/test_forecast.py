"""Forecasts against a plain reckoning, and how good they are on held-out outcomes."""

import math

import pytest
from pyspark.sql import functions as F

from matchday.operators import fixtures as FX
from matchday.operators import forecast as FC
from matchday.schemas import FIXTURE_FEED
from matchday.sources import tables as T
from tests.conftest import data_dir
from tests.test_hand_case import GAMES, feed_rows


def chances(r):
    return {1: r.chance_home_win, 0: r.chance_draw, 2: r.chance_away_win}


def test_forecasts_equal_a_plain_reckoning(spark):
    earlier = [(20 + g[0], g[1], g[2].replace("2021", "2020"), *g[4:2:-1], *g[5:]) for g in GAMES]  # made up, sides swapped
    rows = feed_rows(GAMES) + feed_rows(earlier, season=2020)
    found = FC.match_forecast(FX.current_state(spark.createDataFrame(rows, FIXTURE_FEED))).collect()
    assert len(found) == 16
    for r in found:
        before = [m for m in found if m.kickoff < r.kickoff and m.match_result is not None]

        def record(team):
            own = [m for m in before if team in (m.home_team_id, m.away_team_id)]
            won = sum(m.match_result == (1 if m.home_team_id == team else 2) for m in own)
            drawn = sum(m.match_result == 0 for m in own)
            return (2 * won + drawn - len(own)) / (len(own) + FC.LEVEL_MATCHES)

        shift = record(r.home_team_id) - record(r.away_team_id)
        odds = {k: (1 + sum(m.match_result == k for m in before)) * math.exp(f * shift) for k, f in ((1, 1), (0, 0), (2, -1))}
        assert chances(r) == pytest.approx({k: o / sum(odds.values()) for k, o in odds.items()})


def test_forecasts_are_about_as_good_as_shares_and_learn_who_wins(spark):
    state = FX.current_state(T.fixture_feed(spark, data_dir("sf0.01"))).checkpoint()
    loss, plain, seen = [], [], {0: 0, 1: 0, 2: 0}
    for r in FC.match_forecast(state).filter("match_result IS NOT NULL").orderBy("kickoff").collect():
        if sum(seen.values()) >= 5000:
            loss.append(-math.log(chances(r)[r.match_result]))
            plain.append(-math.log(seen[r.match_result] / sum(seen.values())))
        seen[r.match_result] += 1
    assert len(loss) > 1000 and sum(loss) / len(loss) <= sum(plain) / len(plain) + 0.01

    # a made-up world in which the team with the smaller id wins every match
    home_wins = F.col("home_team_id") < F.col("away_team_id")
    played = F.col("goals_home").isNotNull()
    rigged = state.withColumn("goals_away", F.when(played, F.when(home_wins, 0).otherwise(2))).withColumn(
        "goals_home", F.when(played, F.lit(1))
    )
    right = [
        chances(r)[1 if r.home_team_id < r.away_team_id else 2] == max(chances(r).values())
        for r in FC.match_forecast(rigged).orderBy("kickoff").collect()[5000:]
    ]
    assert sum(right) >= 0.9 * len(right)
