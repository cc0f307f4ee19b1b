"""Geometry of the fixed cell grid that points are binned into.

A grid is ``n_cols`` by ``n_rows`` square cells of side ``cell_size``. Column 0
starts at ``x_min`` and row 0 at ``y_min``::

    col     = floor((x - x_min) / cell_size)      0 <= col < n_cols
    row     = floor((y - y_min) / cell_size)      0 <= row < n_rows
    cell_id = row * n_cols + col + 1               1 is the bottom-left cell

The neighbours of a cell are the other cells of the grid at most one column and
one row away; edges never wrap. All methods return Spark column expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Grid:
    """An immutable grid description; the defaults cover x 1..10000 and y 0..999."""

    cell_size: int = 20
    n_cols: int = 500
    n_rows: int = 50
    x_min: int = 1
    y_min: int = 0

    def __post_init__(self) -> None:
        if self.cell_size <= 0 or self.n_cols <= 0 or self.n_rows <= 0:
            raise ValueError(f"grid sizes must be positive: {self}")

    @property
    def n_cells(self) -> int:
        return self.n_cols * self.n_rows

    @property
    def x_max(self) -> int:
        """Largest x inside the grid."""
        return self.x_min + self.n_cols * self.cell_size - 1

    @property
    def y_max(self) -> int:
        """Largest y inside the grid."""
        return self.y_min + self.n_rows * self.cell_size - 1

    def inside(self, x: Column, y: Column) -> Column:
        """Filter condition for points inside the grid; NULL when a coordinate is NULL.

        Plain range comparisons, so a Parquet scan can use them to skip row groups.
        """
        return x.between(self.x_min, self.x_max) & y.between(self.y_min, self.y_max)

    def contains(self, x: Column, y: Column) -> Column:
        """True when both coordinates are non-NULL and inside the grid (never NULL)."""
        return F.coalesce(self.inside(x, y), F.lit(False))

    def col_of(self, x: Column) -> Column:
        """Column index of an x coordinate (negative or too large outside the grid)."""
        return F.floor((x.cast("long") - self.x_min) / self.cell_size)

    def row_of(self, y: Column) -> Column:
        """Row index of a y coordinate (negative or too large outside the grid)."""
        return F.floor((y.cast("long") - self.y_min) / self.cell_size)

    def cell_id(self, col: Column, row: Column) -> Column:
        """Cell id of a column and row index."""
        return row.cast("long") * self.n_cols + col.cast("long") + 1

    def cell_of(self, x: Column, y: Column) -> Column:
        """Cell id of a point; NULL when the point lies outside the grid."""
        return F.when(self.contains(x, y), self.cell_id(self.col_of(x), self.row_of(y)))

    def col_of_cell(self, cell_id: Column) -> Column:
        return ((cell_id - 1) % self.n_cols).cast("int")

    def row_of_cell(self, cell_id: Column) -> Column:
        return F.floor((cell_id - 1) / self.n_cols).cast("int")

    def area_of_cell(self, cell_id: int) -> tuple[int, int, int, int]:
        """First and last x, first and last y of a cell's positions."""
        row, col = divmod(cell_id - 1, self.n_cols)
        x, y = self.x_min + col * self.cell_size, self.y_min + row * self.cell_size
        return x, x + self.cell_size - 1, y, y + self.cell_size - 1

    def valid_position(self, col: Column, row: Column) -> Column:
        """True when a column and row index lie inside the grid."""
        return col.between(0, self.n_cols - 1) & row.between(0, self.n_rows - 1)

    def neighbor_slots(self, col: Column, row: Column) -> Column:
        """Number of in-grid neighbours of a cell: 3 at a corner, 5 on an edge, 8 inside.

        Degenerate grids with a single column or row have fewer.
        """
        width = F.least(col + 1, F.lit(self.n_cols - 1)) - F.greatest(col - 1, F.lit(0)) + 1
        height = F.least(row + 1, F.lit(self.n_rows - 1)) - F.greatest(row - 1, F.lit(0)) + 1
        return (width * height - 1).cast("long")


DEFAULT_GRID = Grid()
"""The 500 x 50 grid of 20-unit cells: x 1..10000, y 0..999, cell ids 1..25000."""

# The eight offsets (d_col, d_row) from a cell to its neighbours, then (0, 0) for the cell itself.
NEIGHBOR_OFFSETS = [(-1, -1), (0, -1), (1, -1), (-1, 0), (1, 0), (-1, 1), (0, 1), (1, 1)]
BLOCK_OFFSETS = NEIGHBOR_OFFSETS + [(0, 0)]


def offsets_column(offsets: list[tuple[int, int]]) -> Column:
    """An array of ``struct(d_col, d_row)`` literals, for ``inline`` to expand rows by."""
    return F.array(*[F.struct(F.lit(dc).alias("d_col"), F.lit(dr).alias("d_row")) for dc, dr in offsets])
