"""Test that flows avoid redundant recomputation and table listings."""

import pytest

from terrace.operators import checks
from tests.support import row_multiset, create_df

NIGHTLY_TABLE_CONFIG = {"name": "t", "keys": ["id"], "partition_by": "night"}


def make_landing_step(values_sql, where="true", **table_overrides):
    sql = f"SELECT int(id) AS id, night FROM VALUES {values_sql} AS feed(id, night) WHERE {where}"
    return {"name": "t", "sql": sql, "table": NIGHTLY_TABLE_CONFIG | table_overrides}


@pytest.mark.parametrize(("ids", "repeated"), [([], "0"), ([1, 1, 2, None, None], "2")])
def test_query_based_check_scans_table_once(spark, lake, ids, repeated):
    df = lake.store("t", create_df(spark, "id long", zip(ids)))
    report_df = checks.build_check_report(df, [checks.unique("id")])
    assert row_multiset(report_df.select("observed")) == row_multiset([(repeated,)])
    assert (
        "parquet"
        not in report_df._jdf.queryExecution().sparkPlan().collectLeaves().toString()
    )
