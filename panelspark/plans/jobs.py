"""Jobs over a folder of export tables: each takes ``(spark, tables_dir)`` and returns a DataFrame.

These are the entry points a scheduler or a notebook calls. They read the
tables with declared schemas, compose the operators, and for the tables meant
to be stored (the panel, the ranked slices, the merged panel, the boundary
layer) write them under the session's output folder before reading them back.
Parameterised views take their parameters as keywords; when omitted, they are
chosen from the data (the busiest export and its fullest slice, the busiest
statistic, the largest boundary set).
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.operators import audit, boundaries, change, headers, regions, revisions, rollup, series, shares, slices, suggestions, thinning, wide
from panelspark.functions.text import with_decimal_text
from panelspark.operators.cells import coerce_values, unpack_years
from panelspark.plans import storage, views
from panelspark.plans.panel import PanelBuild, RecoveredBuild
from panelspark.session import ensure_checkpoint_dir, job_dir
from panelspark.shipping import ship_package
from panelspark.sources.geojson import read_boundary_features
from panelspark.sources.tables import Tables, load_tables, read_table
from panelspark.sources.wide_csv import csv_record, export_ids_from_names, read_export_lines_csv


BY_REGION = ("region",)


def _build(spark: SparkSession, tables_dir: str, gathered_by: tuple[str, ...] = ()) -> PanelBuild:
    return PanelBuild(load_tables(spark, tables_dir), gathered_by)


def _layer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return boundaries.boundary_layer(read_table(spark, tables_dir, "boundary_features"))


# Ingest and its audits.

def store_panel(build: PanelBuild, path: str, rejected_path: str) -> DataFrame:
    """Store the panel of ``build`` in place of its exports' earlier rows, and its rejected exports beside it; the stored panel.

    The panel is partitioned by year and, below it, by buckets of exports.
    """
    exports = build.tables.export_files.select("export_id")
    storage.replace_groups(storage.with_export_bucket(build.panel), path, storage.with_export_bucket(exports),
                           ["year", storage.EXPORT_BUCKET])
    storage.replace_groups(headers.rejected_exports(build.parsed_headers), rejected_path, exports, ["stat_id"])
    return _read_table(build.tables.export_files.sparkSession, path, PANEL_SCHEMA)


def tidy_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the panel, store it partitioned by year (replacing rerun exports), return the stored rows.

    Rejected exports are stored beside it, so they can be fixed and reloaded.
    """
    return store_panel(_build(spark, tables_dir), job_dir(spark, tables_dir, "tidy_panel"),
                       job_dir(spark, tables_dir, "rejected_exports"))


def csv_folder_panel(spark: SparkSession, csv_dir: str, catalogs: Tables) -> DataFrame:
    """Load a folder of exported CSV files into the stored panel, replacing the rows of files loaded before.

    A file's export id is the last number of its name, as in ``export 7.csv``. The catalogs tell
    which statistic it exports and how many header rows it has; catalogued exports without a file stay as they are stored.
    """
    with storage.Staging(spark) as staging:  # the files are parsed once; the panel reads the lines several times
        lines = staging.add(export_ids_from_names(read_export_lines_csv(spark, csv_dir)))
        loaded = lines.where("line_no = 0").select("export_id").distinct()
        tables = replace(catalogs, export_lines=lines, export_files=catalogs.export_files.join(loaded, "export_id", "left_semi"))
        return store_panel(PanelBuild(tables), job_dir(spark, csv_dir, "csv_panel"), job_dir(spark, csv_dir, "csv_rejected"))


PANEL_SCHEMA = ("export_id bigint, stat_id bigint, line_no int, col_pos int, region string, code string, year int, "
                "category string, value double")


def _read_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A stored table with its columns in the declared order."""
    return storage.read_stored(spark, path, schema).select(*[c.split()[0] for c in schema.split(", ")])


def rejected_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return headers.rejected_exports(_build(spark, tables_dir).parsed_headers)


def recovered_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store and return the figures of rejected exports whose columns the sub-header can label.

    The exports that stay rejected are stored beside them as ``unrecovered_exports``, with the reason.
    """
    return store_panel(RecoveredBuild(load_tables(spark, tables_dir)), job_dir(spark, tables_dir, "recovered_panel"),
                       job_dir(spark, tables_dir, "unrecovered_exports"))


def export_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = load_tables(spark, tables_dir)
    return headers.export_headers(tables.export_lines, tables.export_files)


def numbered_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return headers.numbered_headers(load_tables(spark, tables_dir).export_lines)


def measure_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return headers.measure_labels(_build(spark, tables_dir).accepted)


def region_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _build(spark, tables_dir).region_lines.select(
        "export_id", "line_no", F.col("first_cell").alias("raw_region"),
        F.size("cells").cast("int").alias("n_cells"))


def region_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _build(spark, tables_dir).looked_up.select(
        "export_id", "line_no", F.col("first_cell").alias("raw_region"), "region", "code", "renamed")


def unpivoted_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _build(spark, tables_dir).cells.select(
        "export_id", "line_no", "col_pos", "region", "code", "year", "category", "cell")


def coerced_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _build(spark, tables_dir).values.select(
        "export_id", "line_no", "col_pos", "cell", "value", "is_number")


def export_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _build(spark, tables_dir).totals


def export_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = _build(spark, tables_dir)
    return audit.export_profile(b.tables.export_lines, b.parsed_headers, b.body, b.values, b.totals)


def unmapped_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.unmapped_regions(_build(spark, tables_dir).panel)


def region_name_suggestions(spark: SparkSession, tables_dir: str, distance: int = 1) -> DataFrame:
    """Known regions that each unmapped region name may stand for, so that aliases can be added."""
    build = _build(spark, tables_dir)
    return suggestions.region_suggestions(audit.unmapped_regions(build.panel), build.tables.region_aliases, build.tables.region_codes, distance)


def non_numeric_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.non_numeric_cells(_build(spark, tables_dir).values)


def alias_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.alias_collisions(_build(spark, tables_dir, BY_REGION).values)


# Per-slice tables for every export, year and category.

def distinct_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    return slices.distinct_years(_build(spark, tables_dir).figures)


def distinct_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return slices.distinct_categories(_build(spark, tables_dir).figures)


def default_selection(spark: SparkSession, tables_dir: str) -> DataFrame:
    build = _build(spark, tables_dir)
    return slices.default_selection(build.panel, build.figures)


def slice_extents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return slices.slice_extents(_build(spark, tables_dir).values)


def scaled_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    build = _build(spark, tables_dir)
    return slices.scaled_panel(build.panel, build.figures)


def slice_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return slices.slice_positions(_build(spark, tables_dir).panel)


def prior_year_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = change.prior_year_values(_build(spark, tables_dir, BY_REGION).panel)
    return rows.select("export_id", "line_no", "col_pos", "region", "year", "value", "prior_value")


def formatted_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = _build(spark, tables_dir).panel.select("export_id", "line_no", "col_pos", "value")
    return with_decimal_text(rows, "value", "value_text", grouped=True)


def slice_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return slices.slice_titles(_build(spark, tables_dir).figures)


def rate_shares(spark: SparkSession, tables_dir: str, category: str | None = None) -> DataFrame:
    """Donut segments of one share category; by default the busiest export's opening category."""
    build = _build(spark, tables_dir)
    panel = build.panel
    if category is None:
        export_id = views.busiest_export(build.line_sizes)
        first = (slices.distinct_categories(panel.filter(F.col("export_id") == F.lit(export_id)))
                 .filter("position = 1").first()) if export_id is not None else None
        category = first["category"] if first else ""
    return shares.share_and_remainder(panel, category)


def ranking_all_slices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranked tables of every slice, stored partitioned by year (exports replaced as a whole)."""
    build = _build(spark, tables_dir)
    path = job_dir(spark, tables_dir, "ranking_all_slices")
    stored_by = ["year", storage.EXPORT_BUCKET]
    # slices are ranked in the tasks that then write them
    lines = storage.with_export_bucket(build.yearly_lines)
    panel = unpack_years(lines.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), *stored_by))
    storage.replace_groups(slices.ranked_slices(panel, stored_by), path,
                           storage.with_export_bucket(build.tables.export_files.select("export_id")), stored_by, dealt=True)
    return read_ranking(spark, path)


RANKING_SCHEMA = ("export_id bigint, year int, category string, line_no int, region string, code string, value double, bar double, "
                  "position int")


def read_ranking(spark: SparkSession, path: str) -> DataFrame:
    return _read_table(spark, path, RANKING_SCHEMA)


def heatmap_all_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return slices.heatmap_grids(_build(spark, tables_dir, BY_REGION).panel)


def year_over_year_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    return change.change_by_region(_build(spark, tables_dir, BY_REGION).panel)


def year_over_year_positional_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    return change.yearly_change_by_position(_build(spark, tables_dir).yearly_lines)


def yoy_alignment_diffs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return change.yearly_alignment_differences(_build(spark, tables_dir).yearly_lines)


def dashboard_opening_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the panel and return every export's opening ranked table."""
    build = _build(spark, tables_dir)
    return views.opening_views(build.panel, build.figures)


def choropleth_all_slices(spark: SparkSession, tables_dir: str, set_id: int | None = None) -> DataFrame:
    layer = _layer(spark, tables_dir)
    if set_id is None:
        set_id = views.largest_boundary_set(layer)
    build = _build(spark, tables_dir)
    # boundaries join whole lines, which are far fewer than their cells
    lines = build.looked_up.join(layer.filter(F.col("set_id") == F.lit(set_id)).select(*slices.SHAPE), "code")
    rows = coerce_values(build.cells_of(lines, "feature_id", "geometry_type", "coordinates")).filter(F.col("value").isNotNull())
    return slices.coloured(rows, slices.slice_scales(build.figures))


# Single-slice views of one export.

def _slice_params(build: PanelBuild, export_id, year, category):
    if export_id is None:
        export_id = views.busiest_export(build.line_sizes)
    if year is None or category is None:
        chosen = views.fullest_slice(build.panel.filter(F.col("export_id") == F.lit(export_id)), ["export_id"])
        if chosen:
            year = chosen[0] if year is None else year
            category = chosen[1] if category is None else category
    return export_id, year, category


def region_ranking(spark: SparkSession, tables_dir: str, export_id: int | None = None,
                   year: int | None = None, category: str | None = None) -> DataFrame:
    build = _build(spark, tables_dir)
    e, y, c = _slice_params(build, export_id, year, category)
    return views.region_ranking(build.panel, e, y, c)


def heatmap_grid(spark: SparkSession, tables_dir: str, export_id: int | None = None,
                 category: str | None = None) -> DataFrame:
    build = _build(spark, tables_dir)
    e, _, c = _slice_params(build, export_id, None, category)
    return views.heatmap_grid(build.panel, e, c)


def choropleth_layer(spark: SparkSession, tables_dir: str, export_id: int | None = None,
                     year: int | None = None, category: str | None = None,
                     set_id: int | None = None) -> DataFrame:
    build = _build(spark, tables_dir)
    layer = _layer(spark, tables_dir)
    e, y, c = _slice_params(build, export_id, year, category)
    s = views.largest_boundary_set(layer) if set_id is None else set_id
    return views.choropleth_layer(build.panel, layer, e, y, c, s)


def year_over_year(spark: SparkSession, tables_dir: str, export_id: int | None = None,
                   year: int | None = None, category: str | None = None) -> DataFrame:
    build = _build(spark, tables_dir)
    e, y, c = _slice_params(build, export_id, year, category)
    return views.year_over_year(build.panel, e, y, c)


def year_over_year_positional(spark: SparkSession, tables_dir: str, export_id: int | None = None,
                              year: int | None = None, category: str | None = None) -> DataFrame:
    build = _build(spark, tables_dir)
    e, y, c = _slice_params(build, export_id, year, category)
    return views.year_over_year_positional(build.panel, e, y, c)


# Boundaries.

def store_layer(features: DataFrame, replaced: DataFrame, layer_path: str, quarantine_path: str,
                key: str = boundaries.CODE_KEY) -> DataFrame:
    """Store the map layer of ``features`` and those set aside, in place of the stored rows of ``replaced``; the stored layer."""
    storage.replace_groups(boundaries.boundary_layer(features, key), layer_path, replaced, ["set_id"])
    storage.replace_groups(boundaries.boundary_quarantine(features, key), quarantine_path, replaced, ["set_id"])
    return _read_table(features.sparkSession, layer_path, "feature_id bigint, set_id bigint, code string, region_name string, "
                                                          "geometry_type string, coordinates string")


def boundary_layer_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the feature layer keyed by code and the quarantined features; return the layer."""
    features = read_table(spark, tables_dir, "boundary_features")
    return store_layer(features, features.select("feature_id"), job_dir(spark, tables_dir, "boundary_layer"),
                       job_dir(spark, tables_dir, "boundary_quarantine"))


def thinned_boundaries(spark: SparkSession, tables_dir: str, tolerance: float = 0.01) -> DataFrame:
    """Store and return the map layer with its lines thinned to what a map can show: by default a hundredth of a degree."""
    ship_package(spark)
    rows = thinning.thinned_layer(_layer(spark, tables_dir), tolerance)
    path = job_dir(spark, tables_dir, "thinned_boundaries")
    rows.write.mode("overwrite").parquet(path)
    return storage.read_stored(spark, path, rows.schema)


def geojson_folder_layer(spark: SparkSession, geojson_dir: str, key: str = "CTPRVN_CD") -> DataFrame:
    """Load a folder of GeoJSON files into the stored map layer, keyed by the property ``key``.

    The number in a file's name is its boundary set; sets loaded before are replaced as a whole.
    """
    with storage.Staging(spark) as staging:
        features = staging.add(read_boundary_features(spark, geojson_dir))
        return store_layer(features, features.select("set_id"), job_dir(spark, geojson_dir, "geojson_layer"),
                           job_dir(spark, geojson_dir, "geojson_quarantine"), key)


def boundary_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Boundary features the layer sets aside: no code key, or no geometry."""
    return boundaries.boundary_quarantine(read_table(spark, tables_dir, "boundary_features"))


def unmatched_boundaries(spark: SparkSession, tables_dir: str, set_id: int | None = None) -> DataFrame:
    layer = _layer(spark, tables_dir)
    if set_id is None:
        set_id = views.largest_boundary_set(layer)
    return boundaries.unmatched_codes(_build(spark, tables_dir).panel,
                                      layer.filter(F.col("set_id") == F.lit(set_id)))


# Revisions across downloads.

def merged_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The merged current panel computed from all exports (not stored)."""
    return revisions.unpack(revisions.merge_packed(_build(spark, tables_dir).packed_figures)).select(*revisions.MERGED_COLUMNS)


def panel_revision_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert every export into the stored merged panel and return its content."""
    build = _build(spark, tables_dir)
    path = job_dir(spark, tables_dir, "merged_panel")
    upsert_merged(build.packed_figures, path, replaced=build.tables.export_files.select("export_id"))
    return read_merged(spark, path)


def upsert_merged(packed: DataFrame, path: str, replaced: DataFrame | None = None) -> None:
    """Merge ``packed`` figures into the merged panel at ``path``, which has one row per statistic and region."""
    storage.upsert_resolved(packed, path, ["stat_id"], revisions.merge_packed, replaced, revisions.unpack, revisions.pack)


def current_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The merged panel as ``panel_revision_merge`` last stored it, or stored now if it never was.

    A slice of it reads the files of its statistic alone. Run ``panel_revision_merge`` when exports have been added.
    """
    return revisions.unpack(packed_panel(spark, tables_dir)).select(*revisions.MERGED_COLUMNS)


def packed_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``current_panel`` as it is stored: one row per statistic and region."""
    path = job_dir(spark, tables_dir, "merged_panel")
    if not storage.exists(spark, path):
        panel_revision_merge(spark, tables_dir)
    return storage.read_stored(spark, path, PACKED_SCHEMA)


PACKED_SCHEMA = ("stat_id bigint, region string, code string, "
                 "figures array<struct<year:int,category:string,downloaded_at:timestamp_ntz,export_id:bigint,value:double>>")


def read_merged(spark: SparkSession, path: str) -> DataFrame:
    return revisions.unpack(storage.read_stored(spark, path, PACKED_SCHEMA)).select(*revisions.MERGED_COLUMNS)


def clean_wide_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write one clean CSV file per statistic from the stored merged panel (see ``current_panel``) and return the lines.

    The files lie in ``clean_exports/stat_id=<id>/``. Read as an export with two header rows, each gives the merged figures back.
    """
    ensure_checkpoint_dir(spark)
    lines = wide.wide_lines(current_panel(spark, tables_dir), load_tables(spark, tables_dir).stat_tables).checkpoint()
    (lines.repartition("stat_id").sortWithinPartitions("stat_id", "line_no").select("stat_id", csv_record(F.col("cells")).alias("value"))
     .write.mode("overwrite").partitionBy("stat_id").text(job_dir(spark, tables_dir, "clean_exports")))
    return lines


def revision_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revisions.revision_changes(revisions.merge_candidates(_build(spark, tables_dir, BY_REGION).dated_panel))


def panel_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every past state of the merged panel, so that a report can be reproduced as of any moment."""
    build = _build(spark, tables_dir, BY_REGION)
    arrivals = build.tables.export_files.select("export_id", "arrived_at")
    return revisions.panel_versions(revisions.merge_candidates(build.dated_panel).join(arrivals, "export_id"))


def panel_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Years missing inside a region's merged series, and whether any download lists them."""
    return series.series_gaps(_build(spark, tables_dir, BY_REGION).values)


def region_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The long-run trend of every region's merged figures."""
    return series.series_trends(merged_panel(spark, tables_dir))


def figure_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merged figures far out of line with their region's own series, such as misprints that flatten a slice's bars.

    Reads the stored merged panel (see ``current_panel``), once for the series and once for the slices.
    """
    packed = packed_panel(spark, tables_dir)
    return series.series_outliers(revisions.unpack(packed), gathered=series.packed_series(packed))


def codes_in_force(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every merged figure with its region's code in its own year, to match registers and maps of that time."""
    figures = regions.codes_in_force(merged_panel(spark, tables_dir), read_table(spark, tables_dir, "region_code_periods"))
    return figures.select("stat_id", "region", "year", "category", "value", "code", "latest_code")


def province_rollup(spark: SparkSession, tables_dir: str, total_category: str = "전체 사고건수") -> DataFrame:
    """District figures added up to provinces, for statistics whose third category is ``total_category``."""
    build = _build(spark, tables_dir)
    shares_of = rollup.share_statistics(build.tables.stat_tables, total_category)
    packed = build.packed_figures.join(F.broadcast(shares_of), "stat_id", "left_semi")
    merged = revisions.unpack(revisions.merge_packed(packed))
    return rollup.province_rollup(merged, shares_of, build.tables.region_codes, total_category)


def total_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every panel row's share of its export's published total, and whether the regions add up to it."""
    build = _build(spark, tables_dir)
    return rollup.total_share(build.panel, build.totals)


def stale_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exports none of whose figures are current, so they can be archived."""
    build = _build(spark, tables_dir, BY_REGION)
    stale = revisions.stale_exports(revisions.merge_candidates(build.dated_panel))
    return (build.tables.export_files.join(stale, "export_id")
            .select("export_id", "stat_id", "file_name", "downloaded_at", "n_figures", "replaced_by"))


def region_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every region's current figures with the export each comes from, stored sorted by region.

    Files hold ranges of regions, so a filter on one region skips nearly all of them.
    """
    tables = load_tables(spark, tables_dir)
    files = tables.export_files.select("export_id", "file_name", "downloaded_at")
    rows = (merged_panel(spark, tables_dir).join(files, "export_id").join(tables.stat_tables.select("stat_id", "title"), "stat_id")
            .select("region", "code", "stat_id", "title", "category", "year", "value", "export_id", "file_name", "downloaded_at"))
    path = job_dir(spark, tables_dir, "region_history")
    rows.repartitionByRange("region").sortWithinPartitions("region", "stat_id", "category", "year").write.mode("overwrite").parquet(path)
    return storage.read_stored(spark, path, rows.schema)


def _merged_params(merged: DataFrame, stat_id, year, category):
    if stat_id is None:
        stat_id = views.busiest_stat(merged)
    if year is None or category is None:
        chosen = views.fullest_slice(merged.filter(F.col("stat_id") == F.lit(stat_id)), ["stat_id"])
        if chosen:
            year = chosen[0] if year is None else year
            category = chosen[1] if category is None else category
    return stat_id, year, category


def merged_region_ranking(spark: SparkSession, tables_dir: str, stat_id: int | None = None,
                          year: int | None = None, category: str | None = None) -> DataFrame:
    merged = current_panel(spark, tables_dir)
    s, y, c = _merged_params(merged, stat_id, year, category)
    return views.merged_region_ranking(merged, s, y, c)


def merged_heatmap_grid(spark: SparkSession, tables_dir: str, stat_id: int | None = None,
                        category: str | None = None) -> DataFrame:
    merged = current_panel(spark, tables_dir)
    s, _, c = _merged_params(merged, stat_id, None, category)
    return views.merged_heatmap_grid(merged, s, c)


def merged_year_over_year(spark: SparkSession, tables_dir: str, stat_id: int | None = None,
                          year: int | None = None, category: str | None = None) -> DataFrame:
    merged = current_panel(spark, tables_dir)
    s, y, c = _merged_params(merged, stat_id, year, category)
    return views.merged_year_over_year(merged, s, y, c)


def merged_choropleth_layer(spark: SparkSession, tables_dir: str, stat_id: int | None = None,
                            year: int | None = None, category: str | None = None,
                            set_id: int | None = None) -> DataFrame:
    merged = current_panel(spark, tables_dir)
    layer = _layer(spark, tables_dir)
    s, y, c = _merged_params(merged, stat_id, year, category)
    b = views.largest_boundary_set(layer) if set_id is None else set_id
    return views.merged_choropleth_layer(merged, layer, s, y, c, b)
