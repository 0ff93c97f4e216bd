"""Jobs that group cells by region have whole lines shuffled, and cells at most once more."""

from __future__ import annotations

import re
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from panelspark.operators import  series, slices
from panelspark.operators.cells import unpack_years
from panelspark.plans import jobs, storage
from panelspark.plans.panel import PanelBuild
from panelspark.session import job_dir
from panelspark.sources.tables import load_tables
from tests.test_repairs import _tables

BY_SERIES, BY_LISTED_REGION = ("stat_id", "region"), ("export_id", "region")


def _cell_shuffles(df) -> int:
    """Shuffles above the unpivot, which is the topmost step that makes rows out of a line's cells."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return len(re.findall(r"Exchange hashpartitioning|Exchange rangepartitioning", plan[:plan.index("Generate inline")]))


@pytest.mark.parametrize("gathered_by, job, shuffles", [
    (BY_SERIES, lambda b: series.series_gaps(b.values), 0),
    ((), lambda b: slices.ranked_slices(b.panel), 1),
])
def test_cells_are_shuffled_no_more_than_needed(spark, small_dir, gathered_by, job, shuffles):
    assert _cell_shuffles(job(PanelBuild(load_tables(spark, small_dir), gathered_by))) == shuffles


@pytest.mark.parametrize("job", [
    jobs.panel_revision_merge,
    jobs.merged_region_ranking,
    jobs.merged_heatmap_grid,
    jobs.merged_year_over_year,
    jobs.figure_outliers,
])
def test_the_merged_panel_is_stored_by_region(spark, small_dir, tmp_path, job):
    key = "spark.panelspark.output.dir"
    before = spark.conf.get(key)
    spark.conf.set(key, str(tmp_path))
    try:
        job(spark, small_dir).count()
        stored = spark.read.parquet(job_dir(spark, small_dir, "merged_panel"))
    finally:
        spark.conf.set(key, before)
    assert stored.count() == stored.select("stat_id", "region").distinct().count() > 0


@pytest.fixture
def large_dictionaries(spark):
    """Plans as for region codes and boundaries too large for the planner to broadcast."""
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    yield
    spark.conf.set(key, before)


def test_lines_are_shuffled_once_to_find_copies_codes_and_series(spark, small_dir, large_dictionaries):
    plan = jobs.region_trends(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert re.findall(r"Exchange hashpartitioning\(((?:first_cell|stat_id#\d+L?, region|region)\b)", plan) == ["region"]


def test_outliers_are_judged_where_their_series_lies(spark, small_dir):
    plan = jobs.figure_outliers(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert not re.findall(r"Exchange hashpartitioning\((?:stat_id#\d+L?, region)\b", plan)


def test_slices_are_ranked_and_compared_after_one_shuffle_of_lines(spark, small_dir, large_dictionaries):
    by_place = jobs.year_over_year_positional_all(spark, small_dir)
    plan = by_place._jdf.queryExecution().executedPlan().toString()
    assert _cell_shuffles(by_place) == 0 and re.findall(r"Exchange hashpartitioning\(export_id#\d+L?, year#\d+, \d+\)", plan)
    build = PanelBuild(load_tables(spark, small_dir))
    lines = storage.with_export_bucket(build.yearly_lines).repartition(8, "year", storage.EXPORT_BUCKET)
    assert _cell_shuffles(slices.ranked_slices(unpack_years(lines), ["year", storage.EXPORT_BUCKET])) == 0


def test_map_layers_shuffle_no_cells(spark, small_dir, large_dictionaries):
    assert _cell_shuffles(jobs.choropleth_all_slices(spark, small_dir)) == 0


def test_both_alignments_are_compared_after_one_shuffle_of_lines(spark, small_dir, large_dictionaries):
    plan = jobs.yoy_alignment_diffs(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"Exchange hashpartitioning\(export_id#\d+L?, year#\d+, \d+\)", plan)) == 1
    assert not re.findall(r"Exchange hashpartitioning\(export_id#\d+L?, year#\d+, category", plan)


def test_no_cell_is_unpivoted_by_an_interpreted_function(spark, small_dir):
    plan = PanelBuild(load_tables(spark, small_dir), ("region",)).cells._jdf.queryExecution().executedPlan().toString()
    assert "lambdafunction" not in plan.split("Generate inline")[1].splitlines()[0]


def test_the_busiest_export_is_found_without_moving_cells(spark, small_dir, large_dictionaries):
    build = PanelBuild(load_tables(spark, small_dir))
    sizes = build.line_sizes.groupBy("export_id").agg(F.sum("n").alias("n"))
    assert sorted(sizes.collect()) == sorted(build.panel.groupBy("export_id").agg(F.count(F.lit(1)).alias("n")).collect())
    assert "Generate" not in sizes._jdf.queryExecution().executedPlan().toString()


def test_copies_of_a_line_count_once(spark):
    """The tables are made up for this test."""
    lines = [["Region", "2019", "2020"], ["Region", "cases", "cases"], ["Old A", "1", "-"], ["B", "3", "5"]]
    tables = _tables(spark, {1: lines})
    build = PanelBuild(replace(tables, export_lines=tables.export_lines.unionAll(tables.export_lines)))
    assert [tuple(r) for r in slices.default_selection(build.panel, build.figures).collect()] == [(1, 2020, "share", 1)]
    got = {(r.line_no, r.col_pos): r.bar for r in slices.scaled_panel(build.panel, build.figures).collect()}
    assert set(got) == {(2, 1), (3, 1), (3, 2)} and got[3, 1] == got[3, 2] > got[2, 1]
    assert build.panel.count() == 3
