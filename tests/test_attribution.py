import random

import pytest
from pyspark.sql import functions as F

from footfall.operators import attribution as attr
from footfall.operators.joins import interval_join
from footfall.plans.attribution_reports import chain_stats, window_sweep_stats

CAMPAIGNS = [("a", "Campaign A", "North"), ("b", "Campaign B", "South")]
# Hand-made edge cases: window ends, shared visits, repeated clicks, unknown
# campaigns, null users, users with only clicks or only visits, a rounding tie.
CLICKS = [
    ("u1", "a", 1000),
    ("u2", "a", 0),
    ("u2", "b", 3600),
    ("u3", "a", 0),
    ("u3", "a", 0),
    ("u4", "z", 0),
    (None, "a", 0),
    ("u5", "a", 0),
    ("u7", "b", 0),
]
VISITS = [
    ("u1", "s1", 999),
    ("u1", "s1", 1000),
    ("u1", "s1", 260200),
    ("u1", "s1", 260201),
    ("u2", "s1", 7200),
    ("u3", "s1", 1800),
    ("u4", "s1", 60),
    (None, "s1", 60),
    ("u6", "s1", 60),
    ("u7", "s1", 3636),
]


@pytest.fixture()
def edge(spark):
    clicks = spark.createDataFrame(CLICKS, "userId string, campaignId string, clickTs bigint")
    visits = spark.createDataFrame(VISITS, "userId string, storeId string, visitTs bigint")
    campaigns = spark.createDataFrame(CAMPAIGNS, "campaignId string, campaignName string, chainName string")
    return clicks, visits, campaigns


def test_edge_cases_give_the_expected_chain_statistics(edge):
    clicks, visits, campaigns = edge
    stats = [tuple(r) for r in chain_stats(attr.attribute(clicks, visits, campaigns)).collect()]
    assert stats == [("North", 5, 3, 15.0), ("South", 2, 2, 1.01)]


def test_window_ends_are_inclusive(edge):
    clicks, visits, campaigns = edge
    u1 = attr.attribute(clicks, visits, campaigns).where(F.col("userId") == "u1")
    assert sorted(r["visitTs"] for r in u1.collect()) == [1000, 260200]


def test_a_repeated_dimension_row_multiplies_pairs(spark, edge):
    clicks, visits, campaigns = edge
    doubled = campaigns.unionByName(campaigns.where(F.col("campaignId") == "b"))
    stats = {r["chainName"]: r["total_attributed_visits"] for r in chain_stats(attr.attribute(clicks, visits, doubled)).collect()}
    assert stats["South"] == 4


def test_custom_window_and_sweep_agree(edge):
    clicks, visits, campaigns = edge
    sweep = {
        (r["window_hours"], r["chainName"]): r["total_attributed_visits"]
        for r in window_sweep_stats(clicks, visits, campaigns, (1, 72)).collect()
    }
    one_hour = chain_stats(attr.attribute(clicks, visits, campaigns, 1.0)).collect()
    assert {(1, r["chainName"]): r["total_attributed_visits"] for r in one_hour} == {
        k: v for k, v in sweep.items() if k[0] == 1
    }
    assert sweep[(72, "North")] == 5


def _random_events(spark, seed, users=6, n_clicks=120, n_visits=90, span=40_000):
    rnd = random.Random(seed)
    names = [f"u{i}" for i in range(users)] + [None]

    def user():
        return rnd.choice(names)

    clicks = [(user(), rnd.choice("ab"), rnd.randrange(span)) for _ in range(n_clicks)]
    clicks += clicks[:5]  # repeated rows
    visits = [(user(), rnd.choice(["s1", "s2", None]), rnd.randrange(span)) for _ in range(n_visits)]
    return (
        spark.createDataFrame(clicks, "userId string, campaignId string, clickTs bigint"),
        spark.createDataFrame(visits, "userId string, storeId string, visitTs bigint"),
    )


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize(
    "lower,upper,bucket,replicate",
    [(0, 3600, None, "right"), (0, 3600, 500, "left"), (-1800, 7200, None, "left"), (-7200, 0, 997, "right"), (5, 5, None, "right")],
)
def test_interval_join_equals_brute_force(spark, seed, lower, upper, bucket, replicate):
    clicks, visits = _random_events(spark, seed)
    got = interval_join(
        clicks, visits, key="userId", left_time="clickTs", right_time="visitTs",
        lower=lower, upper=upper, bucket_seconds=bucket, replicate=replicate,
    )
    delay = F.col("visitTs") - F.col("clickTs")
    want = clicks.join(visits, "userId").where((delay >= lower) & (delay <= upper))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.select(got.columns).collect()), key=str)


@pytest.mark.parametrize("how", ["left_semi", "left_anti"])
def test_semi_and_anti_interval_joins_equal_brute_force(spark, how):
    clicks, visits = _random_events(spark, 7)
    got = interval_join(
        visits, clicks, key="userId", left_time="visitTs", right_time="clickTs", lower=-3600, upper=0, how=how
    )
    delay = F.col("visitTs") - F.col("clickTs")
    matched = visits.alias("v").join(clicks.alias("c"), "userId").where((delay >= 0) & (delay <= 3600))
    keys = {tuple(r) for r in matched.select("userId", "storeId", "visitTs").collect()}
    rows = [tuple(r) for r in visits.collect()]
    want = [r for r in rows if (r in keys) == (how == "left_semi")]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)


@pytest.mark.parametrize("how", ["inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("replicate", ["right", "left"])
def test_salted_interval_join_equals_unsalted(spark, how, replicate):
    clicks, visits = _random_events(spark, 11)
    if how != "inner" and replicate == "left":
        pytest.skip("semi and anti joins always replicate the right side")
    args = dict(key="userId", left_time="clickTs", right_time="visitTs", lower=0, upper=3600, how=how, replicate=replicate)
    plain = interval_join(clicks, visits, **args)
    salted = interval_join(clicks, visits, salt=4, **args)
    assert salted.columns == plain.columns
    assert sorted(map(tuple, salted.collect()), key=str) == sorted(map(tuple, plain.collect()), key=str)
