"""Stored tables: replacing groups and upserting the merged panel."""

from __future__ import annotations

import datetime as dt
import tempfile
from panelspark.plans import storage

MERGED_SCHEMA = ("stat_id long, region string, year int, category string, code string, "
                 "value double, export_id long, downloaded_at timestamp_ntz")


def _rows(spark, rows):
    return spark.createDataFrame(rows, MERGED_SCHEMA)


def test_replaced_groups_lose_all_their_rows(spark):
    path = tempfile.mkdtemp(prefix="panelspark-store-") + "/t"
    schema = "export_id long, year int, v double"

    def update(rows, *exports):
        ids = spark.createDataFrame([(e,) for e in exports], "export_id long")
        storage.replace_groups(spark.createDataFrame(rows, schema), path, ids, ["year"])
        return sorted(tuple(r) for r in storage.read_stored(spark, path, schema).select("export_id", "year", "v").collect())

    assert update([], 1) == []
    assert update([(1, 2020, 1.0), (1, 2021, 2.0), (2, 2020, 3.0)], 1, 2) == [(1, 2020, 1.0), (1, 2021, 2.0), (2, 2020, 3.0)]
    for _ in range(2):  # export 1 loses a year, which leaves that partition empty
        assert update([(1, 2020, 9.0)], 1) == [(1, 2020, 9.0), (2, 2020, 3.0)]
    assert update([], 1) == [(2, 2020, 3.0)]
    assert update([], 2) == []
    assert update([(1, 2021, 4.0)], 1, 2) == [(1, 2021, 4.0)]
