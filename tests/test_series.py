"""Versions, gaps, trends and sums of figures on small hand-made rows."""

from __future__ import annotations

import datetime as dt

import pytest

from panelspark.operators import regions, series


def _day(n):
    return dt.datetime(2024, 1, 1) + dt.timedelta(days=n)


def test_gaps_tell_missing_downloads_from_missing_numbers(spark):
    # Region A: 2021 is listed without a number by two exports, 2022 by none, 2019 and 2024 lie outside the series.
    cells = [("A", 2020, 1, True), ("A", 2021, 1, False), ("A", 2021, 1, False), ("A", 2021, 2, False), ("A", 2023, 2, True),
             ("A", 2019, 1, False), ("A", 2024, 2, False), ("A", 2023, 1, False), ("B", 2020, 1, True), ("C", 2020, 1, False), (None, 2020, 1, True)]
    values = spark.createDataFrame([(1, region, "c", year, export, number) for region, year, export, number in cells],
                                   "stat_id long, region string, category string, year int, export_id long, is_number boolean")
    assert sorted((r.region, r.year, r.n_listed) for r in series.series_gaps(values).collect()) == [("A", 2021, 2), ("A", 2022, 0)]


def test_trends_stay_exact_for_large_values(spark):
    rows = [(1, "A", "c", "11", year, 1e9 + 0.25 * (year - 2000)) for year in (2000, 2001, 2010, 2025)] + [(1, "B", "c", None, 2020, 3.0)]
    merged = spark.createDataFrame(rows, "stat_id long, region string, category string, code string, year int, value double").repartition(4)
    got = {r.region: (r.n_years, r.first_year, r.last_year, r.slope) for r in series.series_trends(merged).collect()}
    assert got["A"][:3] == (4, 2000, 2025) and got["A"][3] == pytest.approx(0.25, abs=1e-6)
    assert got["B"] == (1, 2020, 2020, None)


def test_outliers_stand_far_from_their_own_series(spark):
    series_of = {"A": [10.0, 12.0, 11.0, 13.0, 12.0, 90.0], "B": [5.0, 5.0, 5.0, 5.0, 6.0], "C": [1.0, 1.0, 1.0, 500.0], "D": [7.0] * 6}
    merged = spark.createDataFrame([(1, region, "c", 2000 + i, value, i) for region, values in series_of.items() for i, value in enumerate(values)],
                                   "stat_id long, region string, category string, year int, value double, export_id long")
    got = {(r.region, r.year): r for r in series.series_outliers(merged).collect()}
    assert set(got) == {("A", 2005), ("B", 2004)}  # C has too few figures to judge, D never changes
    a, b = got["A", 2005], got["B", 2004]
    assert (a.median, a.mad, a.export_id, a.sets_scale) == (12.0, 1.0, 5, True) and a.score == pytest.approx(0.6745 * 78)
    assert (b.median, b.mad, b.score, b.sets_scale) == (5.0, 0.0, None, False)


def test_a_figure_has_the_code_of_its_year(spark):
    day = dt.date
    periods = [(1, "A", "11", None, day(2010, 12, 31)), (2, "A", "12", day(2010, 12, 31), day(2015, 1, 1)), (3, "A", "13", day(2014, 6, 1), day(2016, 1, 1)),
               (4, "A", "14", day(2014, 6, 1), day(2015, 1, 1)), (5, "A", "15", day(2018, 1, 1), None), (6, None, "99", None, None)]
    register = spark.createDataFrame(periods, "period_id long, region_name string, code string, valid_from date, valid_to date")
    figures = spark.createDataFrame([("A", year, "15") for year in (2009, 2010, 2013, 2014, 2015, 2016, 2018)] + [("B", 2018, None)],
                                    "region string, year int, code string")
    got = sorted((r.region, r.year, r.code, r.latest_code) for r in regions.codes_in_force(figures, register).collect())
    assert got == [("A", 2009, "11", "15"), ("A", 2010, "12", "15"), ("A", 2013, "12", "15"), ("A", 2014, "14", "15"), ("A", 2015, "13", "15"),
                   ("A", 2016, None, "15"), ("A", 2018, "15", "15"), ("B", 2018, None, None)]
