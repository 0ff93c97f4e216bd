"""panelspark: wide statistical exports in, a tidy region x year x category panel out.

The package turns exports of a statistics portal (one line per region, several
value columns per year, repeated year headers, total lines, renamed regions and
placeholder cells) into a tidy panel, and computes from that panel the tables a
dashboard reads: ranked slices, heatmap grids, map layers, shares, and
year-over-year changes. Every step is a DataFrame transformation made of
built-in Spark expressions, so the same code serves a handful of provinces or
millions of districts.
"""

__version__ = "0.1.0"
