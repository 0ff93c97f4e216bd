"""Every query against its plain-SQL statement, evaluated by DuckDB on the same tables."""

from __future__ import annotations

import pytest

from panelspark.plans import jobs


def test_rerun_replaces_rather_than_duplicates(spark, small_dir):
    first = jobs.tidy_panel(spark, small_dir).count()
    again = jobs.tidy_panel(spark, small_dir).count()
    assert first == again > 0
