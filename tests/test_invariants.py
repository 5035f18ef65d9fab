"""Relations that must hold between queries, whatever the data."""

from pyspark.sql import functions as F

from footfall.operators import attribution as attr
from footfall.plans import attribution_reports as ar
from footfall.plans import campaign_reports as cr
from footfall.plans import credit_reports as vr
from footfall.sources.tables import read_attribution_inputs
from tests.support import rows_of, tables_dir


def _sorted(df):
    return sorted(rows_of(df), key=str)


def test_delay_classes_sum_to_all_pairs(spark):
    path = tables_dir("odd")
    classes = {r["delay_class"]: r["pairs"] for r in ar.delay_class_breakdown(spark, path).collect()}
    assert set(classes) == {"negative", "in_window", "late"}
    assert sum(classes.values()) == ar.click_visit_pairs(spark, path).count()
    assert classes["in_window"] == ar.attribution_candidates(spark, path).count()


def test_widening_the_window_never_removes_a_row(spark):
    path = tables_dir("odd")
    narrow = ar.attribution_window_custom(spark, path, 24.0)
    wide = ar.store_visit_attribution(spark, path)
    assert narrow.exceptAll(wide).count() == 0
    assert _sorted(ar.attribution_window_custom(spark, path, 72.0)) == _sorted(wide)


def test_chain_totals_sum_to_the_attributed_count(spark):
    path = tables_dir("odd")
    total = ar.attributed_pair_count(spark, path).first()["attributed_rows"]
    assert ar.chain_attribution_report(spark, path).agg(F.sum("total_attributed_visits")).first()[0] == total


def test_repartitioned_inputs_and_other_buckets_give_the_same_rows(spark):
    clicks, visits, campaigns = read_attribution_inputs(spark, tables_dir("odd"))
    base = _sorted(attr.attribute(clicks, visits, campaigns))
    shuffled = attr.attribute(clicks.repartition(7), visits.repartition(5, "storeId"), campaigns)
    assert _sorted(shuffled) == base
    assert _sorted(attr.attribute(clicks, visits, campaigns, bucket_seconds=3600)) == base
    assert _sorted(attr.attribute(clicks, visits, campaigns, salt=3)) == base


def test_attributed_and_unattributed_visits_partition_all_visits(spark):
    path = tables_dir("odd")
    rate = vr.visit_attribution_rate(spark, path).agg(F.sum("visits"), F.sum("attributed_visits")).first()
    unattributed = vr.unattributed_visits(spark, path).count()
    assert rate[0] - rate[1] == unattributed


def test_cleaning_counts_add_up(spark):
    path = tables_dir("odd")
    counts = cr.campaign_valid_count(spark, path).first()
    assert counts["input_rows"] == counts["malformed_rows"] + counts["rejected_rows"] + counts["valid_rows"]
    assert cr.campaign_cleaning_quarantine(spark, path).count() == counts["valid_rows"]
    assert cr.campaign_range_rejects(spark, path).count() == counts["rejected_rows"]
    assert cr.campaign_parsed_rows(spark, path).count() == counts["valid_rows"] + counts["rejected_rows"]


def test_linear_credit_sums_to_credited_visits(spark):
    path = tables_dir("odd")
    credited = vr.linear_attribution_credit(spark, path).agg(F.sum("credited_visits")).first()[0]
    assert abs(credited - vr.last_click_attribution(spark, path).count()) < 1e-6
