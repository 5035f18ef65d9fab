"""Every table query compared with its expected-result SQL (DuckDB) on small tables.

``odd`` holds nulls, repeated rows and repeated keys; ``sf0.001`` is the
smallest regular scale.
"""

import pytest

from footfall.plans import (
    attribution_reports,
    tables,
)
from tests.support import assert_matches_sql, duck, tables_dir


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def dataset(request):
    path = tables_dir(request.param)
    return path, duck(path)


def test_chain_report_is_ordered(spark, dataset):
    path, con = dataset
    df = attribution_reports.chain_attribution_report(spark, path)
    assert_matches_sql(df, con, attribution_reports.CHAIN_ATTRIBUTION_REPORT_SQL, rel=1e-9, ordered=True)


def test_attributed_visits_write_matches_sql_and_reruns_identically(spark, dataset, tmp_path):
    path, con = dataset
    table = str(tmp_path / "attributed")
    first = tables.attributed_visits_write(spark, path, table)
    assert_matches_sql(first, con, tables.ATTRIBUTED_VISITS_WRITE_SQL, rel=1e-9)
    again = tables.attributed_visits_write(spark, path, table)
    assert_matches_sql(again, con, tables.ATTRIBUTED_VISITS_WRITE_SQL, rel=1e-9)
