"""CSV and GeoJSON files read across splits far smaller than their records. All contents are made up for these tests."""

from __future__ import annotations

import csv
import io
import json
import random
import tempfile

import pytest

from panelspark.plans import jobs
from panelspark.sources.geojson import read_boundary_features
from panelspark.sources.tables import SCHEMAS, Tables


@pytest.fixture
def small_splits(spark):
    """Files are split every 1500 bytes, inside records, quoted cells and strings."""
    settings = {"spark.sql.files.maxPartitionBytes": "1500", "spark.sql.files.openCostInBytes": "0"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield spark
    for name, value in before.items():
        spark.conf.set(name, value)


def test_an_export_file_loaded_again_replaces_its_rows(spark):
    folder = tempfile.mkdtemp(prefix="panelspark-csv-")
    catalogs = Tables(
        stat_tables=spark.createDataFrame([(1, "t", 1, "region", "all", ["count"])], SCHEMAS["stat_tables"]),
        export_files=spark.createDataFrame([(e, 1, "-", 1, None, None) for e in (7, 8, 9)], SCHEMAS["export_files"]),
        export_lines=spark.createDataFrame([], SCHEMAS["export_lines"]),
        region_codes=spark.createDataFrame([("A\nB", "1", 1, None)], SCHEMAS["region_codes"]),
        region_aliases=spark.createDataFrame([], SCHEMAS["region_aliases"]))

    def load(files):
        for number, text in files.items():
            with open(f"{folder}/export {number}.csv", "w", encoding="utf-8") as out:
                out.write(text)
        rows = jobs.csv_folder_panel(spark, folder, catalogs).collect()
        return sorted((r.export_id, r.line_no, r.region, r.code, r.year, r.value) for r in rows)

    first = load({7: 'region,2020,2021\nall,3,4\n"A\nB",1,2\n', 8: "region,2020\nC,5\n"})
    assert first == [(7, 2, "A\nB", "1", 2020, 1.0), (7, 2, "A\nB", "1", 2021, 2.0), (8, 1, "C", None, 2020, 5.0)]
    assert load({}) == first
    assert load({7: "region,2020\nC,9\n"}) == [(7, 1, "C", None, 2020, 9.0), (8, 1, "C", None, 2020, 5.0)]


def _feature(number, code, coordinates="[[[126.80, 37.4], [1e-7, 0.10]]]", key="CTPRVN_CD"):
    name = 'a "{quoted}" \\ }, {"type": "Feature"} name ' * (number % 4)
    geometry = None if coordinates is None else {"type": "Polygon", "coordinates": 0}
    text = json.dumps({"type": "Feature", "id": number, "properties": {key: code, "REGION_NM": name, "AREA": 1.5}, "geometry": geometry},
                      indent=number % 3 or None, ensure_ascii=False)
    return text.replace('"coordinates": 0', f'"coordinates": {coordinates}'), name


@pytest.mark.parametrize("head", ['{"type": "FeatureCollection", "features": [',
                                  '{\n"name": "x{y", "type": "FeatureCollection", "crs": {"type": "name", "properties": {"name": "z"}}, "features":\n['])
def test_geojson_features_across_splits(small_splits, head):
    folder, expected, aside = tempfile.mkdtemp(prefix="panelspark-geo-"), {}, {}
    number = 0
    for set_id in (11, 12, 21):
        texts = []
        for i in range(25):
            number += 1
            code, shape = (None if i % 7 == 3 else f"0{i}"), (None if i % 5 == 4 else "[[[126.80, 37.4],\n [1e-7, 0.10]]]")
            text, name = _feature(number, code, shape)
            texts.append(text)
            if code and shape:
                expected[number] = (set_id, code, name, "Polygon", "[[[126.80,37.4],[1e-7,0.10]]]")
            else:
                aside[number] = "no_code" if code is None else "no_geometry"
        with open(f"{folder}/boundaries {set_id}.geojson", "w", encoding="utf-8") as out:
            out.write(head + ",\n".join(texts) + "]}\n")
    for _ in range(2):
        got = {r.feature_id: tuple(r)[1:] for r in jobs.geojson_folder_layer(small_splits, folder).collect()}
        assert got == expected
    quarantine = small_splits.read.parquet(jobs.job_dir(small_splits, folder, "geojson_quarantine"))
    assert {r.feature_id: r.reason for r in quarantine.collect()} == aside


def test_features_without_an_own_id_do_not_clash(spark):
    folder = tempfile.mkdtemp(prefix="panelspark-geo-")
    for set_id in (1, 2):
        with open(f"{folder}/{set_id}.json", "w", encoding="utf-8") as out:
            json.dump({"type": "FeatureCollection", "features": [{"type": "Feature", "properties": {}, "geometry": None}] * 2}, out)
    ids = [sorted(r.feature_id for r in read_boundary_features(spark, folder).collect()) for _ in range(2)]
    assert ids[0] == ids[1] and len(set(ids[0])) == 4
