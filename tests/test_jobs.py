from footfall.plans import jobs
from footfall.plans.attribution_reports import attributed_pair_count
from footfall.plans.campaign_reports import campaign_cleaning_quarantine
from footfall.plans.tables import QUARANTINED_CAMPAIGN
from footfall.sources.runs import read_runs
from tests.support import tables_dir


def test_attribution_job_reports_count_preview_and_stats(spark, capsys):
    path = tables_dir("sf0.001")
    report = jobs.attribution_job(spark, path)
    expected = attributed_pair_count(spark, path).first()["attributed_rows"]
    assert report.attributed_rows == expected
    assert len(report.preview_rows) == min(10, expected)
    assert sum(r["total_attributed_visits"] for r in report.chain_stats.collect()) == expected
    assert f"attributed visits within 72 hours: {expected}" in capsys.readouterr().out
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()


def test_cleaning_writes_its_quarantine_and_counts(spark, tmp_path):
    valid = campaign_cleaning_quarantine(spark, tables_dir("odd"), str(tmp_path)).count()
    set_aside = read_runs(spark, f"{tmp_path}/quarantine", QUARANTINED_CAMPAIGN)
    counts = spark.read.parquet(f"{tmp_path}/counts").first()
    assert valid == counts["valid_rows"] > 0
    assert set_aside.where("reason <> ''").count() == counts["malformed_rows"] > 0
    assert counts["malformed_rows"] + counts["rejected_rows"] + valid == counts["input_rows"]


def test_retry_runs_a_failed_job_once_more():
    calls = []

    def flaky():
        calls.append(1)
        if len(calls) == 1:
            raise RuntimeError("lost executor")
        return "done"

    assert jobs.run_with_retry(flaky) == "done"
    assert len(calls) == 2
