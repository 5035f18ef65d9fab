"""Markov credit against hand-worked journeys, and nearest events against a plain search."""

import random

import pytest

from footfall.operators.journeys import conversion_paths, journey_steps, markov_credit, path_steps, touches
from footfall.operators.sessions import click_sessions

PATHS = "path array<string>, journeys bigint, conversions bigint"


def test_credit_of_worked_example(spark):
    # From the start half of the journeys go to A, half to B. A converts half the time, B always.
    paths = spark.createDataFrame([(["A"], 2, 1), (["B"], 2, 2)], PATHS)
    credit = {r[0]: r[1:] for r in markov_credit(path_steps(paths)).collect()}
    assert credit["A"] == pytest.approx((1 / 3, 1.0))
    assert credit["B"] == pytest.approx((2 / 3, 2.0))


def test_credit_with_repeats_and_without_conversions(spark):
    looped = markov_credit(path_steps(spark.createDataFrame([(["A", "A", "B"], 3, 3)], PATHS))).collect()
    assert [r["removal_effect"] for r in looped] == pytest.approx([1.0, 1.0])
    assert sum(r["credited_conversions"] for r in looped) == pytest.approx(3.0)
    assert [tuple(r) for r in markov_credit(path_steps(spark.createDataFrame([(["A"], 4, 0)], PATHS))).collect()] == [("A", 0.0, 0.0)]
    assert markov_credit(path_steps(spark.createDataFrame([], PATHS))).count() == 0


def test_steps_equal_those_of_whole_paths(spark):
    rng = random.Random(8)
    hour = 3600
    clicks = [(rng.choice("abc"), rng.choice("pqrs"), rng.randrange(0, 900) * hour) for _ in range(400)]
    visits = [(rng.choice("abc"), "s", rng.randrange(0, 900) * hour) for _ in range(60)]
    tables = (
        spark.createDataFrame(clicks, "userId string, campaignId string, clickTs long"),
        spark.createDataFrame(visits, "userId string, storeId string, visitTs long"),
        spark.createDataFrame([("p", "n", "P"), ("q", "n", "Q"), ("r", "n", "R"), ("r", "n", "P")], "campaignId string, campaignName string, chainName string"),
    )
    counted = sorted(map(tuple, journey_steps(touches(*tables, 5)).collect()))
    assert counted == sorted(map(tuple, path_steps(conversion_paths(*tables, 5)).collect()))
    assert len(counted) > 12


def test_sessions_equal_a_plain_walk(spark):
    rng = random.Random(6)
    clicks = [(rng.choice("ab"), rng.choice(["c1", "c2", None]), rng.randrange(0, 900)) for _ in range(150)]
    expected = []
    for user in "ab":
        open_session = None
        for ts, campaign in sorted(((t, c) for u, c, t in clicks if u == user), key=lambda x: x[0]):
            if open_session is None or ts - open_session[2] > 10:
                open_session = [user, ts, ts, 0, set()]
                expected.append(open_session)
            open_session[2] = ts
            open_session[3] += 1
            open_session[4] |= {campaign} - {None}
    rows = click_sessions(spark.createDataFrame(clicks, "userId string, campaignId string, clickTs long"), 10).collect()
    assert sorted(map(tuple, rows)) == sorted((u, a, b, n, len(c)) for u, a, b, n, c in expected)
