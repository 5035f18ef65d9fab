from pyspark.sql import functions as F

from footfall.operators import attribution as attr
from footfall.plans.attribution_reports import chain_stats
from footfall.sources import synthetic

# Job size: 500,000 clicks and 200,000 visits.
JOB_CLICKS, JOB_VISITS = 500_000, 200_000

EXPECTED_CHAINS = [
    ("Enseigne nationale", 714800, 82040, 31.53),
    ("Enseigne indépendante 1", 2960, 2504, 33.70),
    ("Enseigne indépendante 9", 2959, 2503, 33.71),
    ("Enseigne indépendante 8", 2958, 2502, 33.71),
    ("Enseigne indépendante 7", 2954, 2499, 33.73),
    ("Enseigne indépendante 2", 2951, 2498, 33.75),
    ("Enseigne indépendante 6", 2949, 2496, 33.77),
    ("Enseigne indépendante 3", 2946, 2495, 33.79),
    ("Enseigne indépendante 4", 2943, 2493, 33.81),
    ("Enseigne indépendante 5", 2940, 2490, 33.82),
]


def test_generated_tables_have_the_documented_shape(spark):
    clicks = synthetic.generate_clicks(spark, JOB_CLICKS)
    visits = synthetic.generate_store_visits(spark, JOB_VISITS)
    campaigns = synthetic.generate_campaign_ref(spark)
    assert campaigns.count() == 10
    assert clicks.where(F.col("campaignId") == "camp_A").count() == JOB_CLICKS * 85 // 100
    pairs = attr.click_visit_pairs(clicks, visits)
    delay = F.col("visitTs") - F.col("clickTs")
    counts = pairs.agg(
        F.count(F.lit(1)).alias("pairs"),
        F.sum(F.when(delay < 0, 1).otherwise(0)).alias("negative"),
        F.sum(F.when(delay > 259200, 1).otherwise(0)).alias("late"),
    ).first()
    assert (counts["pairs"], counts["negative"], counts["late"]) == (1_000_000, 125_680, 132_960)


def test_generated_job_size_chain_statistics(spark):
    clicks = synthetic.generate_clicks(spark, JOB_CLICKS)
    visits = synthetic.generate_store_visits(spark, JOB_VISITS)
    attributed = attr.attribute(clicks, visits, synthetic.generate_campaign_ref(spark))
    assert attributed.count() == 741_360
    assert [tuple(r) for r in chain_stats(attributed).collect()] == EXPECTED_CHAINS
