"""Recovered headers, suggested regions, clean exports and thinned boundaries. All rows are made up for these tests."""

from __future__ import annotations

import datetime as dt
import json
import random
import unicodedata

import numpy as np
import pytest

from panelspark.operators import suggestions, thinning
from panelspark.plans.panel import RecoveredBuild
from panelspark.sources.tables import SCHEMAS, Tables


def _tables(spark, exports, header_rows=2):
    """Tables of one statistic with the categories ``share`` and ``cases``; ``exports`` maps ids to lines."""
    rows = {
        "stat_tables": [(1, "Made up", 1, "Region", "Total", ["share", "cases"])],
        "export_files": [(i, 1, f"{i}.csv", header_rows, dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1)) for i in exports],
        "export_lines": [(i, n, cells) for i, lines in exports.items() for n, cells in enumerate(lines)],
        "region_codes": [("A", "01", 1, None)],
        "region_aliases": [("Old A", "A", dt.date(2023, 1, 1))],
    }
    return Tables(**{name: spark.createDataFrame([row[:len(SCHEMAS[name])] for row in rows[name]], SCHEMAS[name]) for name in rows})


def test_columns_are_labelled_from_the_sub_header(spark):
    below = [["Total", "9", "9", "9", "9"], ["Old A", "1", "2", "3", "4"], [None, "5", "-", "7"]]
    names = ["Region", "share", "cases", "cases", "share"]
    exports = {
        1: [["Region", "2019 p)", "2019 p)", "2020", "2020"], names, *below],
        2: [["Region", "2019", "2019", "2019", "2020"], ["Region", "cases", "other", "cases", None], *below],  # too many of a year
        3: [["Region", "Type", "2019", "2019", "2020"], names, *below],  # a second label column
        4: [["Region", "20190", "2019", "2020", "2020"], names, *below],
        5: [["Region", "2019", "2019", "2020", "2020"], names, *below],  # a sound header
        6: [["Region", None, "2019"]],
    }
    build = RecoveredBuild(_tables(spark, exports))
    got = {(r.export_id, r.line_no, r.col_pos): (r.region, r.code, r.year, r.category, r.value) for r in build.panel.collect()}
    assert got == {
        (1, 3, 1): ("A", "01", 2019, "share", 1.0), (1, 3, 2): ("A", "01", 2019, "cases", 2.0),
        (1, 3, 3): ("A", "01", 2020, "cases", 3.0), (1, 3, 4): ("A", "01", 2020, "share", 4.0),
        (1, 4, 1): (None, None, 2019, "share", 5.0), (1, 4, 3): (None, None, 2020, "cases", 7.0),
        (2, 3, 1): ("A", "01", 2019, "cases", 1.0), (2, 4, 1): (None, None, 2019, "cases", 5.0)}
    assert {r.export_id for r in build.parsed_headers.where("not accepted").collect()} == {3, 4, 6}
    assert RecoveredBuild(_tables(spark, {1: exports[1]}, header_rows=1)).panel.count() == 0


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


@pytest.mark.parametrize("distance", [0, 1, 2])
def test_suggestions_equal_comparing_all_names(spark, distance):
    pick = random.Random(distance)

    def name():
        return "".join(pick.choice("가나é b") for _ in range(pick.randint(0, 5)))

    codes = {name(): str(i) for i in range(40)}
    aliases = {name(): pick.choice([*codes, "gone"]) for _ in range(30)}
    unmapped = {name() for _ in range(60)} | {unicodedata.normalize("NFD", "가é나"), "　가  나\t", "long" * 500}
    known = [(c, c) for c in codes] + [(a, c) for a, c in aliases.items() if c in codes]

    def tidy(x):
        return " ".join(unicodedata.normalize("NFC", x).split())

    expected = {}
    for region in unmapped:
        for text, of in known:
            if (d := _edits(tidy(region)[:20], tidy(text))) <= distance:
                expected[region, of] = min(d, expected.get((region, of), d))
    got = suggestions.region_suggestions(
        spark.createDataFrame([(None, 3), *((x, len(x)) for x in unmapped)], "region string, n_rows long"),
        spark.createDataFrame(list(aliases.items()), "alias string, region_name string"),
        spark.createDataFrame(list(codes.items()), "region_name string, code string"), distance).collect()
    assert {(r.region, r.suggestion): r.distance for r in got} == expected and len(got) == len(expected)
    assert all(r.code == codes[r.suggestion] and r.n_rows == len(r.region) for r in got)


def _plainly_kept(ring, first, last, tolerance):
    """Indices kept between two points, stated recursively and in plain numbers."""
    (ax, ay), (bx, by) = ring[first], ring[last]
    found, far = None, tolerance
    for i in range(first + 1, last):
        x, y = ring[i]
        length = (bx - ax) ** 2 + (by - ay) ** 2
        t = min(1, max(0, ((x - ax) * (bx - ax) + (y - ay) * (by - ay)) / length)) if length else 0
        d = ((x - ax - t * (bx - ax)) ** 2 + (y - ay - t * (by - ay)) ** 2) ** 0.5
        if d > far + 1e-12:
            found, far = i, d
    return [] if found is None else [*_plainly_kept(ring, first, found, tolerance), found, *_plainly_kept(ring, found, last, tolerance)]


def test_rings_keep_the_points_that_a_plain_version_keeps():
    pick = random.Random(8)
    for size in [4, 5, 9, 40, 300]:
        ring = [(127 + pick.randrange(9000) / 1e5, 35 + pick.randrange(9000) / 1e5) for _ in range(size - 1)]
        ring.append(ring[0])
        middle = _plainly_kept(ring, 0, size - 1, -1)
        middle = next(i for i in middle if all(np.hypot(*np.subtract(ring[i], ring[0])) >= np.hypot(*np.subtract(p, ring[0])) - 1e-12 for p in ring))
        expected = [0, *_plainly_kept(ring, 0, middle, 0.03), middle, *_plainly_kept(ring, middle, size - 1, 0.03), size - 1]
        kept = thinning.kept_points(np.array(ring), 0.03).tolist()
        assert kept == (expected if len(expected) >= 4 else list(range(size)))


def test_thinned_layers_keep_spellings_and_odd_shapes(spark):
    ring = "[[0, 0.0], [0.50, 0.001], [1, 0], [1.0, 1e0], [0,1], [0,0]]"
    thin = "[[0,0.0],[1,0],[1.0,1e0],[0,1],[0,0]]"
    small = "[[0,0],[0.001,0],[0.001,0.001],[0,0.001],[0,0]]"
    shapes = [("Polygon", f"[{ring}, {small}]", f"[{thin},{small}]", 11, 10), ("MultiPolygon", f"[[{ring}],[{ring}]]", f"[[{thin}],[{thin}]]", 12, 10)]
    shapes += [(kind, text, text, None, None) for kind, text in [
        ("Point", "[1, 2]"), ("Polygon", "[[[0, 0], [1, 1], [0, 1], [2, 2]]]"), ("Polygon", "[]"), ("Polygon", "[[0, "), ("Polygon", None),
        (None, "[1]"), ("Polygon", '[[["0", 0], [1, 1], [0, 1], ["0", 0]]]'), ("Polygon", "[[[0, 0, 1], [1, 1, 1], [0, 1, 1], [0, 0, 1]]]")]]
    layer = spark.createDataFrame([(i, 1, "c", "r", kind, text) for i, (kind, text, *_) in enumerate(shapes)],
                                  "feature_id long, set_id long, code string, region_name string, geometry_type string, coordinates string")
    got = {r.feature_id: (r.coordinates, r.n_points, r.n_kept) for r in thinning.thinned_layer(layer).collect()}
    assert got == {i: tuple(shape[2:]) for i, shape in enumerate(shapes)}
    assert json.loads(got[0][0]) and thinning.thinned_layer(layer.limit(0)).count() == 0
