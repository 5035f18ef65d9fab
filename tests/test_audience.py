"""Reports on users and stores against plain calculations on small data. All rows here are made up for the tests."""

import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from footfall.operators import patterns, reach, stores
from footfall.operators.audience import matched_lift
from footfall.plans import nightly
from footfall.sources.tables import read_campaigns, read_click_feed, read_visit_feed, read_visits
from tests.support import rows_of, tables_dir

DAY = 86400
CLICKS, VISITS = "userId string, campaignId string, clickTs long", "userId string, storeId string, visitTs long"
CAMPAIGNS = "campaignId string, campaignName string, chainName string"


@pytest.fixture
def made(spark):
    """A few users with many clicks and visits, repeats and nulls."""
    draw = random.Random(11)
    users = [None, *"abcdefghijklmnopqrstuvwxyz"]
    clicks = [(draw.choice(users), draw.choice(["1", "2", "3", "9", None]), draw.randrange(20 * DAY) // 3600 * 3600) for _ in range(400)]
    visits = [(draw.choice(users), draw.choice(["s1", "s2", "s3", "s4", None]), draw.randrange(20 * DAY)) for _ in range(300)]
    campaigns = [("1", "x", "A"), ("2", "x", "B"), ("2", "y", "B"), ("3", "x", None), ("3", "x", "C")]
    frames = ((clicks + clicks[:9], CLICKS), (visits + visits[:9], VISITS), (campaigns, CAMPAIGNS))
    return [spark.createDataFrame(rows, schema) for rows, schema in frames]


def follows(touches, wanted):
    left = iter(touches)
    return all(any(t == w for t in left) for w in wanted)


def test_sequences_equal_a_search_over_all_of_them(made):
    clicks, _, campaigns = made
    chains = defaultdict(set)
    for c in campaigns.collect():
        chains[c.campaignId].add(c.chainName)
    touches = {(c.userId, c.clickTs, n) for c in clicks.collect() if c.userId for n in chains[c.campaignId] if n}
    users = defaultdict(list)
    for user, _, chain in sorted(touches):
        users[user].append(chain)
    for percent in (50, 90):
        least, expected = -(-len(users) * percent // 100), {}
        found = [()]
        while found:
            longer = [(*f, c) for f in found for c in "ABC"]
            counts = {s: sum(follows(t, s) for t in users.values()) for s in longer}
            found = [s for s, n in counts.items() if n >= least]
            expected |= {s: counts[s] for s in found if len(s) > 1}
        got = {tuple(r["sequence"]): r["users"] for r in patterns.chain_sequences(clicks, campaigns, percent).collect()}
        assert got == expected and (percent > 50 or max(map(len, got)) > 3)


def test_a_very_long_history_keeps_only_what_sequences_need(spark):
    rows = [(u, "1" if t % 50 else "2", t) for u, n in (("busy", 20_000), ("x", 4), ("y", 3)) for t in range(1, n + 1)]
    campaigns = spark.createDataFrame([("1", "x", "A"), ("2", "x", "B")], CAMPAIGNS)
    ordered = spark.createDataFrame([(u, "A" if c == "1" else "B") for u, c, _ in rows], "userId string, chain string").coalesce(1)
    assert max(len(r["sequence"]) for r in ordered.mapInArrow(patterns._needed(3), "sequence array<array<string>>").collect()) < 20
    got = patterns.chain_sequences(spark.createDataFrame(rows, CLICKS), campaigns, 60).collect()
    assert {(tuple(r["sequence"]), r["users"]) for r in got} == {(("A",) * n, users) for n, users in ((2, 3), (3, 3), (4, 2))}


def test_store_sets_equal_a_search_over_all_of_them(made):
    _, visits, _ = made
    baskets = defaultdict(set)
    for v in visits.collect():
        if v.userId and v.storeId:
            baskets[v.userId, (v.visitTs + 3 * DAY) // (7 * DAY)].add(v.storeId)
    counts = Counter(s for b in baskets.values() for n in range(1, 5) for s in itertools.combinations(sorted(b), n))
    expected = {s: n for s, n in counts.items() if len(s) > 1 and n >= 5}
    got = {tuple(r["stores"]): r for r in patterns.stores_together(visits).collect()}
    assert {s: r["baskets"] for s, r in got.items()} == expected
    for s, r in got.items():
        assert r["lift"] == pytest.approx(r["baskets"] / len(baskets) / np.prod([counts[x,] / len(baskets) for x in s]))
    assert patterns.stores_together(visits.limit(0)).collect() == []


def test_flow_rank_solves_the_dense_equation(spark, made):
    _, visits, _ = made
    # A store that nobody leaves and one that only an unknown user visits.
    visits = visits.union(spark.createDataFrame([("a", "end", 30 * DAY), ("b", "end", 30 * DAY), (None, "lonely", 5)], VISITS))
    users = defaultdict(set)
    for v in visits.collect():
        if v.userId and v.storeId:
            users[v.userId].add((v.visitTs, v.storeId))
    names = sorted({v.storeId for v in visits.collect() if v.storeId})
    moves = np.zeros((len(names), len(names)))
    for seen in users.values():
        for (_, a), (_, b) in itertools.pairwise(sorted(seen)):
            moves[names.index(a), names.index(b)] += a != b
    out = moves.sum(1)
    chance = np.where(out[:, None] > 0, moves / np.maximum(out, 1)[:, None], 1 / len(names))
    rank = np.linalg.solve(np.eye(len(names)) - 0.85 * chance.T, np.full(len(names), 0.15 / len(names)))
    got = {r["storeId"]: r for r in stores.flow_rank(visits).collect()}
    assert [(got[s]["moves_in"], got[s]["moves_out"]) for s in names] == list(zip(moves.sum(0), out))
    assert np.allclose([got[s]["flow_rank"] for s in names], rank, rtol=1e-4)
    assert stores.flow_rank(visits.limit(0)).collect() == []


def test_planted_outliers_are_found_and_few_ordinary_hours_are(spark):
    draw = random.Random(2)
    rows = [("u", "s", h * 3600 + i) for h in range(24 * 7 * 9) for i in range(9 + draw.randrange(3)) if h != 500]
    rows += [("u", "s", 700 * 3600 + i) for i in range(40)]
    found = {r["hour_start"] // 3600: r["deviation"] for r in stores.unusual_hours(spark.createDataFrame(rows, VISITS)).collect()}
    assert found[700] > 3 and found[500] < -3 and len(found) < 10


def test_reach_plan_equals_greedy_choice(made):
    clicks, _, campaigns = made
    users = {c.campaignId: set() for c in campaigns.collect()}
    for c in clicks.collect():
        if c.userId and c.campaignId in users:
            users[c.campaignId].add(c.userId)
    covered, expected, everyone = set(), [], set.union(*users.values())
    while users and (best := min(users, key=lambda c: (-len(users[c] - covered), c))) and users[best] - covered:
        new = len(users[best] - covered)
        covered |= users.pop(best)
        expected.append((len(expected) + 1, best, new, len(covered), len(covered) / len(everyone)))
    assert rows_of(reach.reach_plan(clicks, campaigns)) == expected


def test_matched_lift_recovers_a_known_effect_on_biased_data(spark):
    draw = random.Random(4)
    clicks, visits = [], [("edge", "s", 0), ("edge", "s", 40 * DAY)]
    for user in range(3000):
        # Keen users visit more anyway and also click more; the ad itself adds 20 points.
        keen = user % 2
        visits.append((f"{user}", "s", DAY))
        if keen:
            visits.append((f"{user}", "s", 12 * DAY))
        clicked = draw.random() < (0.8 if keen else 0.2)
        if clicked:
            clicks.append((f"{user}", "1", 15 * DAY))
        if draw.random() < (0.5 if keen else 0.1) + 0.2 * clicked:
            visits.append((f"{user}", "s", 16 * DAY))
    campaigns = spark.createDataFrame([("1", "x", "A")], CAMPAIGNS)
    found = matched_lift(spark.createDataFrame(clicks, CLICKS), spark.createDataFrame(visits, VISITS), campaigns).first()
    assert found["cases"] == len(clicks)
    assert found["visited_share"] == pytest.approx(0.8 * 0.7 + 0.2 * 0.3, abs=0.04)
    # All who did not click visit far less often, 0.18, since few of them are keen.
    assert found["expected_share"] == pytest.approx(0.8 * 0.5 + 0.2 * 0.1, abs=0.05)


def test_nights_resume_and_never_change_what_was_published(spark, tmp_path):
    tables, store = tables_dir("sf0.001"), str(tmp_path / "nightly")
    logs = read_click_feed(spark, tables), read_visit_feed(spark, tables), read_campaigns(spark, tables)
    early = [f.where(f"receivedTs < {20_530 * DAY}") for f in logs[:2]]
    first = set(rows_of(nightly.run_nights(*early, logs[2], store)))
    assert first and first == set(rows_of(nightly.run_nights(*early, logs[2], store)))
    late = [f.where(f"receivedTs < {20_536 * DAY}") for f in logs[:2]]
    then = set(rows_of(nightly.run_nights(*late, logs[2], store)))
    assert first < then


def test_store_visits_are_ranked_from_given_tables(spark):
    ranks = stores.flow_rank(read_visits(spark, tables_dir("sf0.001")))
    assert ranks.agg(F.sum("flow_rank")).first()[0] == pytest.approx(1)
