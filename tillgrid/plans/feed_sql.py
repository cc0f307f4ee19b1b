"""Reference SQL for the jobs over the raw line feeds, written independently of the Spark plans.

Each statement runs in DuckDB over views named ``purchase_lines``,
``point_lines`` and, for the merge, ``purchases``. The final results of the
streaming jobs equal these batch statements once every line is processed.
"""

# Purchase lines split on every comma and parsed by the strict rules.
_PARSED_PURCHASES = r"""
split_purchases AS (
    SELECT line_id, source_file, received_at, line, string_split(line, ',') AS f
    FROM purchase_lines
), typed_purchases AS (
    SELECT line_id, source_file, received_at, line, len(f) AS n_fields,
           TRY_CAST(regexp_extract(f[1], '^[ \t\n\x0B\f\r]*([+-]?[0-9]+)[ \t\n\x0B\f\r]*$', 1) AS BIGINT) AS trans_id,
           TRY_CAST(regexp_extract(f[2], '^[ \t\n\x0B\f\r]*([+-]?[0-9]+)[ \t\n\x0B\f\r]*$', 1) AS BIGINT) AS cust_id,
           TRY_CAST(regexp_extract(f[3],
               '^[ \t\n\x0B\f\r]*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[ \t\n\x0B\f\r]*$', 1)
               AS DOUBLE) AS total,
           TRY_CAST(regexp_extract(f[4], '^[ \t\n\x0B\f\r]*([+-]?[0-9]+)[ \t\n\x0B\f\r]*$', 1) AS BIGINT) AS num_items,
           f[5] AS description
    FROM split_purchases
), parsed_purchases AS (
    SELECT *, coalesce(n_fields >= 5 AND trans_id IS NOT NULL AND cust_id IS NOT NULL
                       AND total IS NOT NULL AND isfinite(total) AND num_items IS NOT NULL, false) AS is_valid
    FROM typed_purchases
), valid_purchases AS (
    SELECT line_id, source_file, received_at, line, trans_id, cust_id, total, num_items, description
    FROM parsed_purchases WHERE is_valid
)
"""

# Point lines split on every comma and parsed by the strict rules.
_PARSED_POINTS = r"""
split_points AS (
    SELECT line_id, source_file, received_at, line, string_split(line, ',') AS f
    FROM point_lines
), typed_points AS (
    SELECT line_id, source_file, received_at, line, len(f) AS n_fields,
           TRY_CAST(regexp_extract(f[1], '^[ \t\n\x0B\f\r]*([+-]?[0-9]+)[ \t\n\x0B\f\r]*$', 1) AS INTEGER) AS x,
           TRY_CAST(regexp_extract(f[2], '^[ \t\n\x0B\f\r]*([+-]?[0-9]+)[ \t\n\x0B\f\r]*$', 1) AS INTEGER) AS y
    FROM split_points
), parsed_points AS (
    SELECT *, coalesce(n_fields >= 2 AND x IS NOT NULL AND y IS NOT NULL, false) AS is_valid,
           coalesce(x BETWEEN 1 AND 10000 AND y BETWEEN 0 AND 999, false) AS in_grid
    FROM typed_points
), valid_points AS (
    SELECT line_id, source_file, received_at, x, y, in_grid,
           CASE WHEN in_grid THEN CAST(((y // 20) * 500 + (x - 1) // 20 + 1) AS BIGINT) END AS cell_id
    FROM parsed_points WHERE is_valid
)
"""

TYPED_PURCHASE_LINES = "WITH " + _PARSED_PURCHASES + """
SELECT line_id, trans_id, cust_id, total, num_items, description FROM valid_purchases
"""

MALFORMED_PURCHASE_LINES = "WITH " + _PARSED_PURCHASES + """
SELECT line_id, source_file, line FROM parsed_purchases WHERE NOT is_valid
"""

TYPED_POINT_LINES = "WITH " + _PARSED_POINTS + "SELECT line_id, x, y FROM valid_points"

MALFORMED_POINT_LINES = "WITH " + _PARSED_POINTS + """
SELECT line_id, source_file, line FROM parsed_points WHERE NOT is_valid
"""

CUSTOMERS_SELECTED_FROM_PURCHASE_LINES = "WITH " + _PARSED_PURCHASES + """
SELECT cust_id
FROM valid_purchases
GROUP BY cust_id
HAVING count(*) FILTER (WHERE total >= 600) > 0
   AND count(*) FILTER (WHERE total >= 600) * 5 < sum(num_items) FILTER (WHERE total >= 200)
"""

# Cell densities of the valid in-grid point lines.
_POINT_LINE_DENSITY = """
, cells AS (
    SELECT cell_id, (cell_id - 1) % 500 AS col, (cell_id - 1) // 500 AS row, count(*) AS population
    FROM valid_points WHERE in_grid GROUP BY cell_id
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
), density AS (
    SELECT cell_id, population,
           CASE WHEN neighbor_sum > 0 THEN CAST(population * neighbor_count AS DOUBLE) / neighbor_sum END AS density
    FROM stats
)
"""

TOP_50_DENSE_CELLS_FROM_POINT_LINES = "WITH " + _PARSED_POINTS + _POINT_LINE_DENSITY + """
SELECT cell_id, population, density FROM density
ORDER BY density DESC NULLS LAST, cell_id LIMIT 50
"""

PURCHASE_FILE_AUDIT = "WITH " + _PARSED_PURCHASES + """
SELECT source_file,
       count(*) AS lines,
       count(*) FILTER (WHERE is_valid) AS valid_lines,
       count(*) FILTER (WHERE NOT is_valid) AS malformed_lines,
       min(received_at) AS first_received_at,
       max(received_at) AS last_received_at
FROM parsed_purchases
GROUP BY source_file
"""

POINT_FILE_AUDIT = "WITH " + _PARSED_POINTS + """
SELECT source_file,
       count(*) AS lines,
       count(*) FILTER (WHERE is_valid) AS valid_lines,
       count(*) FILTER (WHERE NOT is_valid) AS malformed_lines,
       count(*) FILTER (WHERE is_valid AND NOT in_grid) AS out_of_grid_lines,
       min(received_at) AS first_received_at,
       max(received_at) AS last_received_at
FROM parsed_points
GROUP BY source_file
"""

PURCHASES_MERGED_WITH_LATEST_LINES = "WITH " + _PARSED_PURCHASES + """
, winners AS (
    SELECT trans_id, cust_id, total, num_items, description
    FROM valid_purchases
    QUALIFY row_number() OVER (PARTITION BY trans_id ORDER BY received_at DESC, line_id DESC) = 1
)
SELECT p.trans_id, p.cust_id, p.total, p.num_items, p.description
FROM purchases p
WHERE NOT EXISTS (SELECT 1 FROM winners w WHERE w.trans_id = p.trans_id)
UNION ALL
SELECT trans_id, cust_id, total, num_items, description FROM winners
"""

LANDED_PURCHASE_LINES = "WITH " + _PARSED_PURCHASES + """
SELECT line_id, source_file, received_at, trans_id, cust_id, total, num_items, description
FROM valid_purchases
"""

LANDED_POINT_LINES = "WITH " + _PARSED_POINTS + """
SELECT line_id, source_file, received_at, x, y, cell_id FROM valid_points
"""

ITEMS_PER_CUSTOMER_FROM_PURCHASE_LINES = "WITH " + _PARSED_PURCHASES + """
SELECT cust_id, CAST(sum(num_items) AS BIGINT) AS item_count
FROM valid_purchases WHERE total >= 200
GROUP BY cust_id
"""

SPEND_STATS_PER_BASKET_SIZE_FROM_PURCHASE_LINES = "WITH " + _PARSED_PURCHASES + """
SELECT num_items, sum(total) AS sum_total, avg(total) AS avg_total, min(total) AS min_total, max(total) AS max_total
FROM valid_purchases WHERE total >= 200
GROUP BY num_items
"""

PURCHASE_LINES_AT_600 = "WITH " + _PARSED_PURCHASES + """
SELECT line_id, trans_id, cust_id, total, num_items, description
FROM valid_purchases WHERE total >= 600
"""

FIRST_LINE_OF_EACH_TEXT = "WITH " + _PARSED_PURCHASES + """
SELECT line_id, trans_id, cust_id, total, num_items, description
FROM valid_purchases
QUALIFY row_number() OVER (PARTITION BY line ORDER BY line_id) = 1
"""

HOURLY_PURCHASE_THRESHOLDS = "WITH " + _PARSED_PURCHASES + """
SELECT date_trunc('hour', received_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS window_start,
       count(*) AS valid_lines,
       count(*) FILTER (WHERE total >= 200) AS lines_200,
       count(*) FILTER (WHERE total >= 600) AS lines_600,
       CAST(coalesce(sum(num_items) FILTER (WHERE total >= 200), 0) AS BIGINT) AS items_200
FROM valid_purchases
GROUP BY 1
"""

HOURLY_MALFORMED_LINES = "WITH " + _PARSED_PURCHASES + ", " + _PARSED_POINTS + """
, both_feeds AS (
    SELECT 'purchases' AS feed, received_at, is_valid FROM parsed_purchases
    UNION ALL
    SELECT 'points' AS feed, received_at, is_valid FROM parsed_points
)
SELECT feed,
       date_trunc('hour', received_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS window_start,
       count(*) AS lines,
       count(*) FILTER (WHERE NOT is_valid) AS malformed_lines
FROM both_feeds
GROUP BY 1, 2
"""

POPULATION_PER_CELL_FROM_POINT_LINES = "WITH " + _PARSED_POINTS + """
SELECT cell_id, count(*) AS population FROM valid_points WHERE in_grid GROUP BY cell_id
"""

HOURLY_CELL_COUNTS_FROM_POINT_LINES = "WITH " + _PARSED_POINTS + """
SELECT date_trunc('hour', received_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS window_start,
       cell_id, count(*) AS points
FROM valid_points WHERE in_grid
GROUP BY 1, 2
"""

DAILY_CELL_DENSITY_FROM_POINT_LINES = "WITH " + _PARSED_POINTS + """
, cells AS (
    SELECT date_trunc('day', received_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS day_start,
           cell_id, (cell_id - 1) % 500 AS col, (cell_id - 1) // 500 AS row, count(*) AS population
    FROM valid_points WHERE in_grid GROUP BY 1, 2
), pairs AS (
    SELECT a.day_start, a.cell_id, b.population AS neighbor_population
    FROM cells a JOIN cells b
      ON b.day_start = a.day_start
     AND b.row BETWEEN a.row - 1 AND a.row + 1 AND b.col BETWEEN a.col - 1 AND a.col + 1
     AND b.cell_id <> a.cell_id
), stats AS (
    SELECT c.day_start, c.cell_id, c.population, count(p.cell_id) AS neighbor_count,
           coalesce(sum(p.neighbor_population), 0) AS neighbor_sum
    FROM cells c LEFT JOIN pairs p ON p.day_start = c.day_start AND p.cell_id = c.cell_id
    GROUP BY c.day_start, c.cell_id, c.population
)
SELECT day_start, cell_id, population,
       CASE WHEN neighbor_sum > 0 THEN CAST(population * neighbor_count AS DOUBLE) / neighbor_sum END AS density
FROM stats
"""

DAILY_CUSTOMER_RATIO_FROM_PURCHASE_LINES = "WITH " + _PARSED_PURCHASES + """
, daily AS (
    SELECT cust_id,
           date_trunc('day', received_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS day_start,
           CAST(sum(num_items) FILTER (WHERE total >= 200) AS BIGINT) AS item_count,
           count(*) FILTER (WHERE total >= 600) AS trans_count
    FROM valid_purchases
    WHERE total >= 200
    GROUP BY 1, 2
), running AS (
    SELECT *,
           CAST(sum(item_count) OVER (PARTITION BY cust_id ORDER BY day_start) AS BIGINT) AS items_to_date,
           CAST(sum(trans_count) OVER (PARTITION BY cust_id ORDER BY day_start) AS BIGINT) AS trans_to_date
    FROM daily
)
SELECT cust_id, day_start, item_count, trans_count, items_to_date, trans_to_date,
       coalesce(trans_to_date > 0 AND trans_to_date * 5 < items_to_date, false) AS selected_to_date
FROM running
"""

ARRIVAL_GAPS_OVER_AN_HOUR = """
WITH arrivals AS (
    SELECT 'purchases' AS feed, source_file, received_at FROM purchase_lines
    UNION ALL
    SELECT 'points' AS feed, source_file, received_at FROM point_lines
), ordered AS (
    SELECT feed, source_file, received_at,
           lag(received_at) OVER (PARTITION BY feed, source_file ORDER BY received_at) AS previous
    FROM arrivals
)
SELECT feed, source_file, previous AS gap_start, received_at AS gap_end,
       (epoch_us(received_at) - epoch_us(previous)) / 1000000 AS gap_seconds
FROM ordered
WHERE epoch_us(received_at) - epoch_us(previous) > 3600000000
"""

LINES_MORE_THAN_AN_HOUR_LATE = """
WITH arrivals AS (
    SELECT 'purchases' AS feed, line_id, source_file, received_at FROM purchase_lines
    UNION ALL
    SELECT 'points' AS feed, line_id, source_file, received_at FROM point_lines
), stamped AS (
    SELECT *, max(received_at) OVER (PARTITION BY feed, source_file ORDER BY line_id
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_before
    FROM arrivals
)
SELECT feed, line_id, source_file, received_at, latest_before,
       (epoch_us(latest_before) - epoch_us(received_at)) / 1000000 AS late_seconds
FROM stamped
WHERE epoch_us(latest_before) - epoch_us(received_at) > 3600000000
"""

FIRST_DAY_EACH_CUSTOMER_MET_THE_RULE = "WITH " + _PARSED_PURCHASES + """
, daily AS (
    SELECT cust_id,
           date_trunc('day', received_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS day_start,
           sum(num_items) FILTER (WHERE total >= 200) AS item_count,
           count(*) FILTER (WHERE total >= 600) AS trans_count
    FROM valid_purchases
    WHERE total >= 200
    GROUP BY 1, 2
), running AS (
    SELECT cust_id, day_start,
           sum(item_count) OVER (PARTITION BY cust_id ORDER BY day_start) AS items_to_date,
           sum(trans_count) OVER (PARTITION BY cust_id ORDER BY day_start) AS trans_to_date
    FROM daily
)
SELECT cust_id, min(day_start) AS first_selected_day
FROM running
WHERE trans_to_date > 0 AND trans_to_date * 5 < items_to_date
GROUP BY cust_id
"""

DAILY_CELL_DENSITY_CHANGE_FROM_POINT_LINES = (
    "WITH daily AS (" + DAILY_CELL_DENSITY_FROM_POINT_LINES + ")\n"
    + """SELECT day_start, cell_id, density,
       lag(density) OVER (PARTITION BY cell_id ORDER BY day_start) AS previous_density,
       density - lag(density) OVER (PARTITION BY cell_id ORDER BY day_start) AS density_change
FROM daily
"""
)

DAYS_BETWEEN_PURCHASES_OF_EACH_CUSTOMER = "WITH " + _PARSED_PURCHASES + """
, days AS (
    SELECT DISTINCT cust_id, CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS day
    FROM valid_purchases
    WHERE total >= 200
), later AS (
    SELECT a.cust_id, a.day, min(b.day) AS next_day
    FROM days a LEFT JOIN days b ON b.cust_id = a.cust_id AND b.day > a.day
    GROUP BY a.cust_id, a.day
)
SELECT cust_id, day, next_day, CAST(next_day - day AS INTEGER) AS gap_days FROM later
"""

SELECTION_CHANGES_AFTER_MERGE = """
WITH merged AS (""" + PURCHASES_MERGED_WITH_LATEST_LINES + """), figures AS (
    SELECT cust_id, state,
           count(*) FILTER (WHERE total >= 600) AS trans_count,
           CAST(coalesce(sum(num_items), 0) AS BIGINT) AS item_count
    FROM (SELECT *, 'before' AS state FROM purchases UNION ALL SELECT *, 'after' AS state FROM merged)
    WHERE cust_id IS NOT NULL AND total >= 200 AND NOT isnan(total)
    GROUP BY cust_id, state
), judged AS (
    SELECT *, trans_count > 0 AND trans_count * 5 < item_count AS chosen FROM figures
)
SELECT cust_id, coalesce(a.chosen, false) AS selected_after,
       coalesce(b.trans_count, 0) AS trans_count_before, coalesce(b.item_count, 0) AS item_count_before,
       coalesce(a.trans_count, 0) AS trans_count_after, coalesce(a.item_count, 0) AS item_count_after
FROM (SELECT * FROM judged WHERE state = 'before') b
FULL JOIN (SELECT * FROM judged WHERE state = 'after') a USING (cust_id)
WHERE coalesce(a.chosen, false) <> coalesce(b.chosen, false)
"""

PURCHASE_VERSIONS = "WITH " + _PARSED_PURCHASES + """
, compared AS (
    SELECT *, row_number() OVER arrivals = 1 OR (cust_id, total, num_items, description) IS DISTINCT FROM
              (lag(cust_id) OVER arrivals, lag(total) OVER arrivals, lag(num_items) OVER arrivals, lag(description) OVER arrivals) AS opens
    FROM valid_purchases
    WINDOW arrivals AS (PARTITION BY trans_id ORDER BY received_at, line_id)
)
SELECT line_id, trans_id, cust_id, total, num_items, description, received_at AS valid_from,
       lead(received_at) OVER (PARTITION BY trans_id ORDER BY received_at, line_id) AS valid_to
FROM compared WHERE opens
"""

SILENCES_OVER_A_WEEK = "WITH " + _PARSED_PURCHASES + """
, buys AS (
    SELECT cust_id, received_at AS silent_since, lead(received_at) OVER (PARTITION BY cust_id ORDER BY received_at) AS ended_at
    FROM valid_purchases WHERE total >= 200
)
SELECT cust_id, silent_since, ended_at FROM buys
WHERE coalesce(ended_at, (SELECT max(received_at) FROM purchase_lines)) - silent_since > INTERVAL 168 HOURS
"""
