"""Histograms and aggregations over rectangular and hexagonal bins."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from foldwise.functions.numbers import is_finite, non_finite_to_null
from foldwise.functions.sql import (
    aggregate,
    derive,
    number,
    project,
    quote,
    quote_all,
    explode_structs,
    struct,
    text,
)
from foldwise.operators.groups import with_share

HEX_ROW_HEIGHT = math.sqrt(3) / 2


class Extent(NamedTuple):
    """The minimum and maximum of a column. Both are 0 if the column has no non-null values."""

    low: float
    high: float

    @property
    def width(self) -> float:
        return self.high - self.low

    def bin_of(self, value: str, bins: int) -> str:
        """Return SQL for the zero-based, equal-width bin index of a value. The maximum falls into the last bin."""
        bin_index = f"floor({bins} * ({value} - {number(self.low)}) / {number(self.width or 1)})"
        return f"if({value} IS NULL, null, int(least({bin_index}, {bins - 1})))"

    def grid(self, n_points: int) -> list[float]:
        """Return evenly spaced values from ``low`` to ``high``, inclusive."""
        return [
            self.low + i * self.width / (n_points - 1) for i in range(n_points - 1)
        ] + [self.high]


def compute_extents(df: DataFrame, columns: Sequence[str]) -> list[Extent]:
    bounds = df.selectExpr(
        *(f"array(double(min({c})), double(max({c})))" for c in quote_all(columns))
    ).first()
    return [Extent(low or 0.0, high or 0.0) for low, high in bounds]


def histograms(
    df: DataFrame, bins: Mapping[str, int], by: Sequence[str] = ()
) -> DataFrame:
    """Compute counts and densities per feature, group and bin, including empty bins. Groups share bin edges."""
    cleaned_df = non_finite_to_null(df, bins)
    extents = dict(zip(bins, compute_extents(cleaned_df, list(bins))))
    bin_structs = (
        struct(feature=text(name), bin=extents[name].bin_of(quote(name), n))
        for name, n in bins.items()
    )
    binned_df = cleaned_df.selectExpr(
        *quote_all(by), explode_structs(bin_structs)
    ).where("bin IS NOT NULL")
    counts_df = aggregate(binned_df, ["feature", *by, "bin"], n="count(*)")
    histograms_df = aggregate(
        counts_df,
        ["feature", *by],
        total="sum(n)",
        known="map_from_entries(collect_list(struct(bin, n)))",
    )

    def build_case_expr(values: Mapping[str, str]) -> str:
        return (
            "CASE feature "
            + " ".join(
                f"WHEN {text(name)} THEN {value}" for name, value in values.items()
            )
            + " END"
        )

    histograms_df = derive(
        histograms_df,
        bins=build_case_expr({name: str(n) for name, n in bins.items()}),
        low=build_case_expr({name: number(extents[name].low) for name in bins}),
        width=build_case_expr({name: number(extents[name].width) for name in bins}),
    )
    all_bins_df = derive(
        histograms_df.where("width > 0"), bin="explode(sequence(0, bins - 1))"
    )
    return project(
        derive(all_bins_df, n="coalesce(try_element_at(known, bin), 0)"),
        ["feature", *by, "bin"],
        bin_low="low + bin * width / bins",
        bin_high="low + (bin + 1) * width / bins",
        n="n",
        density="n / (total * width / bins)",
    )


def count_fixed_width_bins(
    df: DataFrame, widths: Mapping[str, float], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the count and density of each non-empty bin over one or more columns. Edges are multiples of the width."""
    edges = {
        f"{c}_low": f"floor({quote(c)} / {number(width)}) * {number(width)}"
        for c, width in widths.items()
    }
    counts_df = aggregate(
        project(df.where(is_finite(*widths)), by, **edges), [*by, *edges], n="count(*)"
    )
    return derive(
        with_share(counts_df, by, "density"),
        density=f"density / {number(math.prod(widths.values()))}",
    )


def summarise_grid_bins(
    df: DataFrame, x: str, y: str, bins: int, /, **aggregates: str
) -> DataFrame:
    """Compute the count and the given SQL aggregates for each non-empty cell of a ``bins`` by ``bins`` grid."""
    points_df = df.where(is_finite(x, y))
    x_extent, y_extent = compute_extents(points_df, [x, y])
    binned_df = derive(
        points_df,
        x_bin=x_extent.bin_of(quote(x), bins),
        y_bin=y_extent.bin_of(quote(y), bins),
    )
    return aggregate(binned_df, ["x_bin", "y_bin"], n="count(*)", **aggregates)


def summarise_hex_bins(
    df: DataFrame, x: str, y: str, grid_size: int, /, **aggregates: str
) -> DataFrame:
    """Compute the centre, count and given SQL aggregates for each non-empty hexagonal bin.

    Both axes are scaled to ``grid_size`` units, and odd rows are offset by half a cell. Each point is assigned to
    the nearest centre in the row below or above it. Ties go to the lower row, then to the right.
    """
    points_df = df.where(is_finite(x, y))
    x_extent, y_extent = compute_extents(points_df, [x, y])
    row_height = number(HEX_ROW_HEIGHT)

    def scale(name: str, extent: Extent) -> str:
        return f"({quote(name)} - {number(extent.low)}) / {number(extent.width or 1)} * {grid_size}"

    def unscale(position: str, extent: Extent) -> str:
        return f"{number(extent.low)} + ({position}) / {grid_size} * {number(extent.width)}"

    def find_nearest_hex(row: str) -> str:
        column = f"floor(_u - {row} % 2 / 2 + 0.5D)"
        distance = f"pow(_u - ({column} + {row} % 2 / 2), 2) + pow(_v - {row} * {row_height}, 2)"
        return struct(
            distance=distance, hex_row=f"int({row})", hex_col=f"int({column})"
        )

    points_df = derive(
        derive(points_df, _u=scale(x, x_extent), _v=scale(y, y_extent)),
        _below=f"floor(_v / {row_height})",
    )
    points_df = derive(
        points_df,
        _cell=f"least({find_nearest_hex('_below')}, {find_nearest_hex('(_below + 1)')})",
    )
    return aggregate(
        derive(points_df, hex_col="_cell.hex_col", hex_row="_cell.hex_row"),
        ["hex_col", "hex_row"],
        **{
            f"centre_{x}": unscale("hex_col + hex_row % 2 / 2", x_extent),
            f"centre_{y}": unscale(f"hex_row * {row_height}", y_extent),
        },
        n="count(*)",
        **aggregates,
    )
