"""Plans stay on the JVM, avoid Cartesian products, and prune the scans."""

import pytest

from graphwright.plans import  profile_reports, ranking_reports


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "report",
    [
        profile_reports.degree_rankings,
        profile_reports.friend_network,
        profile_reports.vertex_count,
        ranking_reports.dead_end_targets,
        ranking_reports.titled_in_link_ranking,
    ],
)
def test_no_python_or_cartesian_nodes(spark, tiny_dir, report):
    plan = plan_of(report(spark, tiny_dir))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_scan_reads_only_the_value_column(spark, tiny_dir):
    df = profile_reports.vertex_count(spark, tiny_dir)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<value:string>" in plan.replace("\n", " ") or "struct<value:string>" in plan
