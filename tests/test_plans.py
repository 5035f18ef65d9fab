"""The physical plans have the shape a large cluster needs."""

import contextlib
import io

from footfall.operators import attribution as attr
from footfall.plans import campaign_reports as cr
from footfall.sources.tables import read_attribution_inputs
from tests.support import tables_dir

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


def _explain(df, mode: str) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


def _plan(df) -> str:
    return _explain(df, "simple")


def _formatted(df) -> str:
    return _explain(df, "formatted")


def test_attribution_shuffles_facts_broadcasts_the_dimension_and_pushes_filters(spark):
    clicks, visits, campaigns = read_attribution_inputs(spark, tables_dir("sf0.01"))
    plan = _formatted(attr.attribute(clicks, visits, campaigns))
    assert "SortMergeJoin" in plan
    assert "BroadcastHashJoin" in plan
    assert "PushedFilters: [IsNotNull(userId)" in plan
    assert "ReadSchema: struct<userId:string,campaignId:string,clickTs:bigint>" in plan
    assert not any(op in plan for op in FORBIDDEN)


def test_campaign_cleaning_is_one_narrow_stage(spark):
    plan = _plan(cr.campaign_cleaning_quarantine(spark, tables_dir("sf0.001")))
    assert "Exchange" not in plan
