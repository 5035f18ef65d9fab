"""A user holding a third of all rows stays exact and is split over many join keys."""

from pyspark.sql import functions as F

from footfall.functions.columns import floor_div
from footfall.operators import attribution as attr
from footfall.operators import pair_counts
from footfall.operators.attribution import window_seconds
from footfall.operators.joins import tiled_join

DAYS = 60


def _events(spark, n_clicks=30_000, n_visits=12_000):
    # Made-up load: user "hot" has a third of the clicks and visits, spread over 60 days.
    span = DAYS * 86_400
    user = F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("u"), (F.col("id") % 997).cast("string")))
    clicks = spark.range(n_clicks).select(
        user.alias("userId"),
        F.concat(F.lit("c"), (F.col("id") % 5).cast("string")).alias("campaignId"),
        (F.col("id") * 7919 % span).alias("clickTs"),
    )
    visits = spark.range(n_visits).select(
        user.alias("userId"),
        F.concat(F.lit("s"), (F.col("id") % 11).cast("string")).alias("storeId"),
        (F.col("id") * 104729 % span).alias("visitTs"),
    )
    return clicks, visits


def test_hot_user_results_are_exact(spark):
    clicks, visits = _events(spark)
    window = window_seconds(72.0)
    got = attr.attribution_candidates(clicks, visits).count()
    counts = {r["delay_class"]: r["pairs"] for r in pair_counts.delay_class_counts(clicks, visits, window).collect()}
    assert got == counts["in_window"]
    delay = F.col("visitTs") - F.col("clickTs")
    brute = clicks.join(visits, "userId").where((delay >= 0) & (delay <= window)).count()
    assert got == brute


def test_all_pairs_of_a_hot_user_are_dealt_out_in_tiles(spark):
    clicks, visits = _events(spark, 3000, 1200)
    nobody = spark.createDataFrame([(None, "x", 5), ("hot", None, 6)], "userId string, other string, ts long")
    clicks, visits = clicks.union(nobody), visits.union(nobody)
    whole = clicks.join(visits, "userId").select("userId", "campaignId", "storeId", "clickTs", "visitTs")
    tiled = tiled_join(clicks, visits, key="userId", tile=100)
    assert sorted(map(tuple, tiled.select(whole.columns).collect()), key=str) == sorted(map(tuple, whole.collect()), key=str)


def test_hot_user_is_spread_over_many_join_keys(spark):
    clicks, _ = _events(spark)
    width = window_seconds(72.0)
    hot = clicks.where(F.col("userId") == "hot")
    per_bucket = hot.groupBy(floor_div("clickTs", width).alias("bucket")).count()
    stats = per_bucket.agg(F.count(F.lit(1)).alias("keys"), F.max("count").alias("largest")).first()
    total = hot.count()
    assert stats["keys"] >= DAYS // 3
    assert stats["largest"] <= total / 10
