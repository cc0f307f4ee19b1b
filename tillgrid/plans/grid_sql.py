"""Reference SQL for the point-grid jobs, written independently of the Spark plans.

Each statement runs in DuckDB over a view named ``points``. Neighbours are
found by joining cells to the cells at each of the eight offsets -- a join,
where the Spark plans spread populations and aggregate instead.
"""

# In-grid points of the default grid with their column, row and cell id.
_BINNED = """
binned AS (
    SELECT x, y, (x - 1) // 20 AS col, y // 20 AS row, (y // 20) * 500 + (x - 1) // 20 + 1 AS cell_id
    FROM points
    WHERE x BETWEEN 1 AND 10000 AND y BETWEEN 0 AND 999
), cells AS (
    SELECT cell_id, any_value(col) AS col, any_value(row) AS row, count(*) AS population
    FROM binned GROUP BY cell_id
), offsets(dc, dr) AS (
    VALUES (-1, -1), (0, -1), (1, -1), (-1, 0), (1, 0), (-1, 1), (0, 1), (1, 1)
), slots AS (
    SELECT c.cell_id, c.population, c.col, c.row, (c.row + o.dr) * 500 + (c.col + o.dc) + 1 AS neighbor_id
    FROM cells c, offsets o
    WHERE c.col + o.dc BETWEEN 0 AND 499 AND c.row + o.dr BETWEEN 0 AND 49
), pairs AS (
    SELECT s.cell_id, s.population, s.neighbor_id, n.population AS neighbor_population
    FROM slots s JOIN cells n ON n.cell_id = s.neighbor_id
), stats AS (
    SELECT c.cell_id, c.population,
           count(p.neighbor_id) AS neighbor_count,
           CAST(coalesce(sum(p.neighbor_population), 0) AS BIGINT) AS neighbor_sum
    FROM cells c LEFT JOIN pairs p ON p.cell_id = c.cell_id
    GROUP BY c.cell_id, c.population
), stats_all AS (
    SELECT s.cell_id, s.population, count(*) AS neighbor_count,
           CAST(coalesce(sum(n.population), 0) AS BIGINT) AS neighbor_sum
    FROM slots s LEFT JOIN cells n ON n.cell_id = s.neighbor_id
    GROUP BY s.cell_id, s.population
), density AS (
    SELECT cell_id, population,
           CASE WHEN neighbor_sum > 0 THEN CAST(population * neighbor_count AS DOUBLE) / neighbor_sum END AS density,
           neighbor_count, neighbor_sum
    FROM stats
), density_all AS (
    SELECT cell_id, population,
           CASE WHEN neighbor_sum > 0 THEN CAST(population * neighbor_count AS DOUBLE) / neighbor_sum END AS density
    FROM stats_all
)
"""

IN_GRID_POINTS_WITH_CELL = "WITH " + _BINNED + "SELECT x, y, CAST(cell_id AS BIGINT) AS cell_id FROM binned"

POINTS_OUTSIDE_GRID = """
SELECT x, y, CASE WHEN x IS NULL OR y IS NULL THEN 'null' ELSE 'outside' END AS reason
FROM points
WHERE NOT coalesce(x BETWEEN 1 AND 10000 AND y BETWEEN 0 AND 999, false)
"""

POPULATION_PER_CELL = "WITH " + _BINNED + "SELECT CAST(cell_id AS BIGINT) AS cell_id, population FROM cells"

NEIGHBORS_OF_OCCUPIED_CELLS = (
    "WITH " + _BINNED
    + "SELECT CAST(cell_id AS BIGINT) AS cell_id, CAST(neighbor_id AS BIGINT) AS neighbor_id FROM slots"
)

OCCUPIED_NEIGHBOR_PAIRS = (
    "WITH " + _BINNED + "SELECT CAST(cell_id AS BIGINT) AS cell_id, population, "
    "CAST(neighbor_id AS BIGINT) AS neighbor_id, neighbor_population FROM pairs"
)

ALL_NEIGHBOR_PAIRS = "WITH " + _BINNED + """
SELECT CAST(s.cell_id AS BIGINT) AS cell_id, s.population, CAST(s.neighbor_id AS BIGINT) AS neighbor_id,
       coalesce(n.population, 0) AS neighbor_population
FROM slots s LEFT JOIN cells n ON n.cell_id = s.neighbor_id
"""

OCCUPIED_NEIGHBOR_STATS = "WITH " + _BINNED + """
SELECT CAST(cell_id AS BIGINT) AS cell_id, population, neighbor_count, neighbor_sum,
       CASE WHEN neighbor_count > 0 THEN CAST(neighbor_sum AS DOUBLE) / neighbor_count END AS neighbor_mean
FROM stats
"""

ALL_NEIGHBOR_STATS = "WITH " + _BINNED + """
SELECT CAST(cell_id AS BIGINT) AS cell_id, population, neighbor_count, neighbor_sum,
       CAST(neighbor_sum AS DOUBLE) / neighbor_count AS neighbor_mean
FROM stats_all
"""

DENSITY_OVER_OCCUPIED_NEIGHBORS = (
    "WITH " + _BINNED + "SELECT CAST(cell_id AS BIGINT) AS cell_id, population, density FROM density"
)

DENSITY_OVER_ALL_NEIGHBORS = (
    "WITH " + _BINNED + "SELECT CAST(cell_id AS BIGINT) AS cell_id, population, density FROM density_all"
)

TOP_50_DENSE_CELLS = "WITH " + _BINNED + """
SELECT CAST(cell_id AS BIGINT) AS cell_id, population, density
FROM density ORDER BY density DESC NULLS LAST, cell_id LIMIT 50
"""

TOP_50_DENSE_CELLS_ALL_NEIGHBORS = "WITH " + _BINNED + """
SELECT CAST(cell_id AS BIGINT) AS cell_id, population, density
FROM density_all ORDER BY density DESC NULLS LAST, cell_id LIMIT 50
"""

LISTED_CELL_POPULATIONS = "WITH " + _BINNED + """
SELECT CAST(cell_id AS BIGINT) AS cell_id, population
FROM cells WHERE cell_id IN (1, 2, 500, 501, 1002, 15801, 24501, 25000)
"""

CELLS_WITHOUT_POINTS = "WITH " + _BINNED + """
SELECT CAST(g.cell_id AS BIGINT) AS cell_id,
       CAST((g.cell_id - 1) % 500 AS INTEGER) AS col,
       CAST((g.cell_id - 1) // 500 AS INTEGER) AS row
FROM range(1, 25001) AS g(cell_id)
WHERE g.cell_id NOT IN (SELECT cell_id FROM cells)
"""

CELLS_WITHOUT_OCCUPIED_NEIGHBORS = "WITH " + _BINNED + """
SELECT CAST(cell_id AS BIGINT) AS cell_id, population FROM stats WHERE neighbor_count = 0
"""

CELLS_AT_LEAST_THREE_TIMES_NEIGHBOR_MEAN = "WITH " + _BINNED + """
SELECT CAST(cell_id AS BIGINT) AS cell_id, population, density, neighbor_count, neighbor_sum
FROM density WHERE density >= 3
"""

CELLS_RANKED_BY_POPULATION = "WITH " + _BINNED + """
SELECT CAST(cell_id AS BIGINT) AS cell_id, population,
       CAST(rank() OVER (ORDER BY population DESC) AS INTEGER) AS pop_rank,
       population / (SELECT count(*) FROM binned) AS share
FROM cells
"""

GRID_SUMMARY = "WITH " + _BINNED + """
SELECT (SELECT count(*) FROM points) AS points,
       (SELECT count(*) FROM binned) AS in_grid_points,
       (SELECT count(*) FROM points) - (SELECT count(*) FROM binned) AS excluded_points,
       (SELECT count(*) FROM cells) AS occupied_cells,
       25000 - (SELECT count(*) FROM cells) AS empty_cells,
       (SELECT count(*) FROM slots) AS neighbor_pairs,
       (SELECT count(*) FROM pairs) AS occupied_pairs,
       (SELECT count(*) FROM stats WHERE neighbor_count = 0) AS isolated_cells,
       (SELECT max(population) FROM cells) AS max_population
"""

# Density on another grid: cell side, columns, rows; x from 1 and y from 0.
_OTHER_GRID_DENSITY = """
WITH binned AS (
    SELECT (x - 1) // {size} AS col, y // {size} AS row
    FROM points
    WHERE x BETWEEN 1 AND {size} * {cols} AND y BETWEEN 0 AND {size} * {rows} - 1
), cells AS (
    SELECT row * {cols} + col + 1 AS cell_id, col, row, count(*) AS population
    FROM binned GROUP BY col, row
), pairs AS (
    SELECT a.cell_id, b.population AS neighbor_population
    FROM cells a JOIN cells b
      ON b.row BETWEEN a.row - 1 AND a.row + 1 AND b.col BETWEEN a.col - 1 AND a.col + 1
     AND b.cell_id <> a.cell_id
), stats AS (
    SELECT c.cell_id, c.population, count(p.cell_id) AS neighbor_count,
           coalesce(sum(p.neighbor_population), 0) AS neighbor_sum
    FROM cells c LEFT JOIN pairs p ON p.cell_id = c.cell_id
    GROUP BY c.cell_id, c.population
)
SELECT CAST(cell_id AS BIGINT) AS cell_id, population,
       CASE WHEN neighbor_sum > 0 THEN CAST(population * neighbor_count AS DOUBLE) / neighbor_sum END AS density
FROM stats
"""

DENSITY_ON_SQUARE_GRID = _OTHER_GRID_DENSITY.format(size=20, cols=500, rows=500)
DENSITY_ON_COARSE_GRID = _OTHER_GRID_DENSITY.format(size=40, cols=250, rows=25)

POINTS_WITHIN_20_UNITS = """
WITH positions AS (
    SELECT CAST(x AS BIGINT) AS x, CAST(y AS BIGINT) AS y, count(*) AS population
    FROM points WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY ALL
), tiled AS (
    SELECT *, x // 20 AS tx, y // 20 AS ty FROM positions
), around AS (
    SELECT x, y, population, tx + dx AS tx, ty + dy AS ty
    FROM tiled, (VALUES (-1), (0), (1)) a(dx), (VALUES (-1), (0), (1)) b(dy)
)
SELECT CAST(p.x AS INTEGER) AS x, CAST(p.y AS INTEGER) AS y, p.population, CAST(sum(o.population) AS BIGINT) AS near_points
FROM tiled p JOIN around o ON o.tx = p.tx AND o.ty = p.ty
WHERE (p.x - o.x) * (p.x - o.x) + (p.y - o.y) * (p.y - o.y) <= 400
GROUP BY p.x, p.y, p.population
"""
