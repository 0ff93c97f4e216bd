"""From export lines to the tidy panel, keeping every intermediate addressable.

The chain is: deduplicate lines, validate and label each export's header, keep
the lines below the header rows, set total lines aside, map region names to
canonical names and codes, unpivot the value columns by position, and keep the
cells that hold a plain number. Only the header lines and the small catalog
tables are joined to the lines, and the region lookup happens per line before
the unpivot, so the widest data (one row per cell) is produced last, in the
same stage as its filter. A line takes a fraction of the room that its cells
take, and lines are shuffled once: dealt by region, copies of a line meet, region
codes join without another shuffle, and so do groupings of cells by region.
Column labels, wider than most lines, are joined after that.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.functions.numbers import parse_number
from panelspark.operators import cells as cell_ops
from panelspark.operators import headers as header_ops
from panelspark.operators import lines as line_ops
from panelspark.operators.recovery import recover_headers
from panelspark.operators.regions import attach_codes, rename_regions
from panelspark.operators.sizing import broadcast_if_small, finely_dealt
from panelspark.sources.tables import Tables

PANEL_COLUMNS = ["export_id", "stat_id", "line_no", "col_pos", "region", "code",
                 "year", "category", "value"]


@dataclass
class PanelBuild:
    """Lazily built stages of the panel for one set of input tables.

    Region lines that agree in the columns ``gathered_by``, else in their region, are brought together before they are
    unpivoted. Groupings of cells by these and more columns then need no shuffle of their own.
    """

    tables: Tables
    gathered_by: tuple[str, ...] = ()

    @cached_property
    def catalog(self) -> DataFrame:
        return header_ops.export_catalog(self.tables.export_files, self.tables.stat_tables)

    @cached_property
    def parsed_headers(self) -> DataFrame:
        return header_ops.parse_headers(self.tables.export_lines, self.catalog)

    @cached_property
    def accepted(self) -> DataFrame:
        return header_ops.accepted_headers(self.parsed_headers)

    @cached_property
    def layouts(self) -> DataFrame:
        """The accepted headers, one row per export, marked for broadcast unless there are very many."""
        return broadcast_if_small(self.accepted, "labels")

    @cached_property
    def body(self) -> DataFrame:
        return line_ops.body_lines(self.tables.export_lines, self.layouts.drop("years", "labels"))

    @cached_property
    def region_lines(self) -> DataFrame:
        return line_ops.region_lines(self.body)

    @cached_property
    def total_lines(self) -> DataFrame:
        return line_ops.total_lines(self.body)

    @cached_property
    def _listed_lines(self) -> DataFrame:
        """The region lines with every copy, as they lie in the files."""
        return line_ops.region_lines(line_ops.listed_lines(self.tables.export_lines, self.layouts.drop("years", "labels")))

    @cached_property
    def looked_up(self) -> DataFrame:
        """The region lines with their region and code."""
        lines = rename_regions(self._listed_lines, self.tables.region_aliases).select(
            "export_id", "stat_id", "downloaded_at", "line_no", "cells", "region", "renamed")
        lines = finely_dealt(lines, *(self.gathered_by or ("region",)))
        return attach_codes(lines.distinct(), self.tables.region_codes).withColumn("first_cell", F.get(F.col("cells"), 0))

    def _labelled(self, lines: DataFrame) -> DataFrame:
        return lines.join(self.layouts.select("export_id", "years", "labels"), "export_id")

    @cached_property
    def cells(self) -> DataFrame:
        """Every existing value cell of every region line, numeric or not."""
        return self.cells_of(self.looked_up)

    def cells_of(self, lines: DataFrame, *more: str) -> DataFrame:
        """The value cells of looked-up ``lines``, each with the columns ``more`` of its line."""
        return cell_ops.unpivot_cells(
            self._labelled(lines),
            ["export_id", "stat_id", "downloaded_at", "line_no",
             F.col("first_cell").alias("raw_region"), "region", "code", *more])

    @cached_property
    def values(self) -> DataFrame:
        return cell_ops.coerce_values(self.cells)

    @cached_property
    def panel(self) -> DataFrame:
        return self.values.filter(F.col("value").isNotNull()).select(*PANEL_COLUMNS)

    @cached_property
    def line_sizes(self) -> DataFrame:
        """How many panel rows each line has: ``export_id, n``. Lines are shuffled without their cells, by which copies are told."""
        numbers = F.transform(F.slice("cells", 2, F.size("years")), parse_number)
        lines = rename_regions(self._labelled(self._listed_lines), self.tables.region_aliases).select(
            "export_id", "stat_id", "downloaded_at", "line_no", "region", "renamed",
            F.xxhash64(F.array_join("cells", "\x1f", "\0")).alias("text"),  # the hash of an array would pass over nulls
            F.size(F.filter(numbers, lambda number: number.isNotNull())).alias("n"))
        once = attach_codes(lines.where("n > 0").repartition("region").distinct(), self.tables.region_codes)
        return once.join(self.layouts.select("export_id"), "export_id").select("export_id", "n")

    @cached_property
    def yearly_lines(self) -> DataFrame:
        """The panel with a line's figures of a year in one row: ``export_id, line_no, region, code, year, categories, values``.

        ``cells.unpack_years`` makes panel rows of them, after a shuffle that moves a line's region once a year and not with every figure.
        """
        numbers = F.transform(header_ops.value_headers(F.col("cells")), parse_number)
        lines = rename_regions(self._listed_lines, self.tables.region_aliases).select("export_id", "line_no", "region", numbers.alias("numbers"))
        once = lines.repartition("region").dropDuplicates(["export_id", "line_no", "region"])
        # each header's columns are sorted by year beforehand, so that a line's figures are gone through once
        columns = self.layouts.select("export_id", header_ops.columns_by_year(F.col("years"), F.col("labels")).alias("columns"))
        by_year = attach_codes(once, self.tables.region_codes).join(columns, "export_id").select(
            "export_id", "line_no", "region", "code", "numbers", F.inline("columns"))
        return by_year.select("export_id", "line_no", "region", "code", "year", "categories",
                              F.transform("places", lambda place: F.get("numbers", place)).alias("values")).where(F.exists("values", F.isnotnull))

    @cached_property
    def figures(self) -> DataFrame:
        """``export_id, col_pos, year, category, value`` of every numeric cell, also of copies of a line.

        For minima, maxima and distinct values, which copies don't change. They are aggregated where the files are read, where
        an export's lines lie side by side.
        """
        cells = cell_ops.coerce_values(cell_ops.unpivot_cells(self._labelled(self._listed_lines), ["export_id"]))
        return cells.filter(F.col("value").isNotNull()).select("export_id", "col_pos", "year", "category", "value")

    @cached_property
    def dated_panel(self) -> DataFrame:
        """The panel with each export's download time, for merging revisions."""
        return self.values.filter(F.col("value").isNotNull()).select(*PANEL_COLUMNS, "downloaded_at")

    @cached_property
    def packed_figures(self) -> DataFrame:
        """The figures that ``dated_panel`` has for known regions, packed by line: ``stat_id, region, code, figures``.

        Copies of a line are kept, since merging takes no notice of them. Lines that agree in their region lie together.
        """
        numbers = F.transform(header_ops.value_headers(F.col("cells")), parse_number)
        lines = rename_regions(self._listed_lines, self.tables.region_aliases).where(F.col("region").isNotNull())
        lines = attach_codes(finely_dealt(lines.select("export_id", "region", numbers.alias("numbers")), "region"), self.tables.region_codes)
        labelled = lines.join(self.layouts.select("export_id", "stat_id", "downloaded_at", "years", "labels"), "export_id")
        figures = F.transform(F.slice("numbers", 1, F.size("years")), lambda number, i: F.struct(
            F.get("years", i).alias("year"), F.get("labels", i).alias("category"), "downloaded_at", "export_id", number.alias("value")))
        return labelled.select("stat_id", "region", "code", F.filter(figures, lambda f: f.value.isNotNull()).alias("figures"))

    @cached_property
    def totals(self) -> DataFrame:
        """Numeric cells of the total lines, as their own series per export."""
        cells = cell_ops.unpivot_cells(self._labelled(self.total_lines), ["export_id", "line_no"])
        return (cell_ops.coerce_values(cells)
                .filter(F.col("value").isNotNull())
                .select("export_id", "line_no", "col_pos", "year", "category", "value"))


class RecoveredBuild(PanelBuild):
    """The same stages for exports rejected for their header, with columns labelled from the sub-header where it can be done."""

    @cached_property
    def parsed_headers(self) -> DataFrame:
        return recover_headers(super().parsed_headers, self.tables.export_lines)

    @cached_property
    def cells(self) -> DataFrame:
        return super().cells.filter(F.col("category").isNotNull())


def tidy_panel(tables: Tables) -> DataFrame:
    """The tidy panel: one row per numeric cell of every region line of every accepted export."""
    return PanelBuild(tables).panel
