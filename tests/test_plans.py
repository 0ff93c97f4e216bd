"""Physical plans: pushed filters, pruned columns, no Python functions."""

from __future__ import annotations

from pyspark.sql import functions as F

from panelspark.plans.panel import PanelBuild
from panelspark.sources.tables import load_tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_panel_plan_has_no_python_and_pushes_line_filters(spark, small_dir):
    build = PanelBuild(load_tables(spark, small_dir))
    plan = _plan(build.panel)
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "GreaterThanOrEqual(line_no,1)" in plan
    assert "EqualTo(line_no,0)" in plan


def test_export_filter_reaches_the_scan(spark, small_dir):
    build = PanelBuild(load_tables(spark, small_dir))
    plan = _plan(build.panel.filter(F.col("export_id") == 1))
    assert "EqualTo(export_id,1)" in plan


def test_catalog_scans_read_only_needed_columns(spark, small_dir):
    build = PanelBuild(load_tables(spark, small_dir))
    plan = _plan(build.panel)
    assert "file_name" not in plan and "region_level" not in plan
