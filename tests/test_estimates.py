"""Approximate queries stay within their error bounds; models beat or match trivial baselines."""

import pytest

from footfall.plans import attribution_reports as ar
from footfall.plans import campaign_reports as cr
from tests.support import duck, tables_dir


@pytest.fixture(scope="module")
def sf01():
    path = tables_dir("sf0.01")
    return path, duck(path)


def _within(estimates, exact, rel):
    assert set(estimates) == set(exact)
    for k, v in exact.items():
        assert abs(estimates[k] - v) <= rel * v, (k, estimates[k], v)


def _rank_ok(values, x, q, tol=0.01):
    n = len(values)
    return sum(v <= x for v in values) >= (q - tol) * n and sum(v >= x for v in values) >= (1 - q - tol) * n


def test_delay_quantiles_are_within_one_percent_of_rank(spark, sf01):
    path, con = sf01
    delays = {}
    for chain, d in con.execute(f"SELECT chainName, delayHours FROM ({ar.STORE_VISIT_ATTRIBUTION_SQL})").fetchall():
        delays.setdefault(chain, []).append(d)
    for r in ar.approx_delay_quantiles(spark, path).collect():
        assert _rank_ok(delays[r["chainName"]], r["p50_delay_hours"], 0.5)
        assert _rank_ok(delays[r["chainName"]], r["p90_delay_hours"], 0.9)


def test_roi_quartiles_are_within_one_percent_of_rank(spark, sf01):
    path, con = sf01
    values = {}
    for channel, roi in con.execute(f"SELECT channelUsed, roi FROM ({cr.CAMPAIGN_CLEANING_QUARANTINE_SQL})").fetchall():
        values.setdefault(channel, []).append(roi)
    for r in cr.approx_roi_quantiles_by_channel(spark, path).collect():
        for q, col in ((0.25, "q25_roi"), (0.5, "q50_roi"), (0.75, "q75_roi")):
            assert _rank_ok(values[r["channelUsed"]], r[col], q)
