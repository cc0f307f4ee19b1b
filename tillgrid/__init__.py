"""tillgrid: purchase analytics and point-grid density as lazy Spark DataFrame jobs.

Two families of work share one package:

* purchases -- threshold filters, spend statistics per basket size, per-customer
  aggregates and the ratio rule that selects customers whose purchases of 600 or
  more are few compared with the items they buy at 200 or more;
* points -- binning 2-D points into a fixed grid, comparing each cell's
  population with its neighbours' and ranking cells by relative density.

Every operator takes and returns DataFrames and never collects, prints or caches.
Jobs that read tables from a folder live in :mod:`tillgrid.plans`; streaming jobs
in :mod:`tillgrid.streaming`.
"""

from tillgrid.functions.grid import DEFAULT_GRID, Grid

__all__ = ["DEFAULT_GRID", "Grid"]
