"""Reference SQL for the purchase-table jobs, written independently of the Spark plans.

Each statement runs in DuckDB over a view named ``purchases`` and states what
the job of the same topic returns; the tests compare the two. NaN totals are
excluded explicitly because NaN sorts above every number.
"""

PURCHASES_AT_LEAST_200 = """
SELECT trans_id, cust_id, total, num_items, description
FROM purchases
WHERE total >= 200 AND NOT isnan(total)
"""

PURCHASES_AT_LEAST_600 = """
SELECT trans_id, cust_id, total, num_items, description
FROM purchases
WHERE total >= 600 AND NOT isnan(total)
"""

SPEND_STATS_PER_BASKET_SIZE = """
SELECT num_items,
       sum(total) AS sum_total,
       avg(total) AS avg_total,
       min(total) AS min_total,
       max(total) AS max_total
FROM purchases
WHERE total >= 200 AND NOT isnan(total)
GROUP BY num_items
ORDER BY num_items NULLS FIRST
"""

CENT_EXACT_SPEND_STATS_PER_BASKET_SIZE = """
SELECT num_items,
       CAST(sum(CAST(round(total, 2) AS DECIMAL(18, 2))) AS DECIMAL(18, 2)) AS sum_total,
       CAST(sum(CAST(round(total, 2) AS DECIMAL(18, 2))) * 100 AS DOUBLE) / (100 * count(*)) AS avg_total,
       min(total) AS min_total,
       max(total) AS max_total
FROM purchases
WHERE total >= 200 AND NOT isnan(total)
GROUP BY num_items
ORDER BY num_items NULLS FIRST
"""

ITEMS_PER_CUSTOMER_AT_200 = """
SELECT cust_id, CAST(sum(num_items) AS BIGINT) AS item_count
FROM purchases
WHERE total >= 200 AND NOT isnan(total)
GROUP BY cust_id
ORDER BY cust_id NULLS FIRST
"""

PURCHASES_PER_CUSTOMER_AT_600 = """
SELECT cust_id, count(*) AS trans_count
FROM purchases
WHERE total >= 600 AND NOT isnan(total)
GROUP BY cust_id
ORDER BY cust_id NULLS FIRST
"""

HIGH_SPEND_PER_CUSTOMER = """
SELECT cust_id, count(*) AS trans_count, sum(total) AS spend_600
FROM purchases
WHERE total >= 600 AND NOT isnan(total)
GROUP BY cust_id
"""

# The ratio rule, with each customer's totals beside every one of their purchases.
CUSTOMERS_SELECTED_BY_RATIO = """
SELECT DISTINCT cust_id
FROM (
    SELECT cust_id, total,
           sum(num_items) OVER (PARTITION BY cust_id) AS items,
           sum(CASE WHEN total >= 600 THEN 5 ELSE 0 END) OVER (PARTITION BY cust_id) AS items_needed
    FROM purchases
    WHERE cust_id IS NOT NULL AND total >= 200 AND NOT isnan(total)
)
WHERE total >= 600 AND items > items_needed
"""

CUSTOMERS_SELECTED_BY_RATIO_WITH_ZERO_HIGH = """
SELECT cust_id,
       count(*) FILTER (WHERE total >= 600) AS trans_count,
       CAST(coalesce(sum(num_items), 0) AS BIGINT) AS item_count
FROM purchases
WHERE cust_id IS NOT NULL AND total >= 200 AND NOT isnan(total)
GROUP BY cust_id
HAVING coalesce(sum(num_items), 0) > 5 * count(*) FILTER (WHERE total >= 600)
"""

CUSTOMER_SPEND_PROFILES = """
SELECT cust_id,
       count(*) AS rows,
       count(*) FILTER (WHERE total >= 200 AND NOT isnan(total)) AS rows_200,
       CAST(coalesce(sum(num_items) FILTER (WHERE total >= 200 AND NOT isnan(total)), 0) AS BIGINT) AS item_count,
       count(*) FILTER (WHERE total >= 600 AND NOT isnan(total)) AS trans_count,
       coalesce(count(*) FILTER (WHERE total >= 600 AND NOT isnan(total)) > 0
                AND count(*) FILTER (WHERE total >= 600 AND NOT isnan(total)) * 5
                    < coalesce(sum(num_items) FILTER (WHERE total >= 200 AND NOT isnan(total)), 0),
                false) AS selected
FROM purchases
WHERE cust_id IS NOT NULL
GROUP BY cust_id
"""

CUSTOMERS_WITHOUT_PURCHASES_AT_600 = """
SELECT cust_id,
       CAST(sum(num_items) FILTER (WHERE total >= 200 AND NOT isnan(total)) AS BIGINT) AS item_count
FROM purchases
WHERE cust_id IS NOT NULL
GROUP BY cust_id
HAVING count(*) FILTER (WHERE total >= 200 AND NOT isnan(total)) > 0
   AND count(*) FILTER (WHERE total >= 600 AND NOT isnan(total)) = 0
"""

SELECTED_CUSTOMERS_PER_THRESHOLDS = """
WITH lows(low) AS (VALUES (100), (200), (300), (400)),
highs(high) AS (VALUES (400), (600), (800)),
factors(factor) AS (VALUES (3), (5), (8)),
combos AS (SELECT low, high, factor FROM lows, highs, factors),
per_customer AS (
    SELECT c.low, c.high, c.factor, p.cust_id,
           sum(p.num_items) FILTER (WHERE p.total >= c.low) AS item_count,
           count(*) FILTER (WHERE p.total >= c.high) AS trans_count
    FROM combos c
    JOIN purchases p
      ON p.cust_id IS NOT NULL AND NOT isnan(p.total) AND p.total >= least(c.low, c.high)
    GROUP BY c.low, c.high, c.factor, p.cust_id
), chosen AS (
    SELECT low, high, factor, cust_id
    FROM per_customer
    WHERE trans_count > 0 AND item_count IS NOT NULL AND trans_count * factor < item_count
)
SELECT CAST(c.low AS INTEGER) AS low,
       CAST(c.high AS INTEGER) AS high,
       CAST(c.factor AS INTEGER) AS factor,
       count(s.cust_id) AS selected_customers
FROM combos c
LEFT JOIN chosen s ON s.low = c.low AND s.high = c.high AND s.factor = c.factor
GROUP BY c.low, c.high, c.factor
"""

SPEND_STATS_OF_SELECTED_CUSTOMERS = """
WITH chosen AS (
    SELECT cust_id
    FROM purchases
    WHERE cust_id IS NOT NULL AND total >= 200 AND NOT isnan(total)
    GROUP BY cust_id
    HAVING max(total) >= 600 AND sum(num_items) > 5 * count(*) FILTER (WHERE total >= 600)
)
SELECT num_items,
       count(*) AS rows,
       sum(total) AS sum_total,
       sum(total) / count(*) AS avg_total,
       min(total) AS min_total,
       max(total) AS max_total
FROM purchases
WHERE total >= 200 AND NOT isnan(total) AND cust_id IN (SELECT cust_id FROM chosen)
GROUP BY num_items
"""

FIRST_20_PURCHASES_AT_200 = """
SELECT trans_id, cust_id, total, num_items, description
FROM purchases
WHERE total >= 200 AND NOT isnan(total)
ORDER BY trans_id NULLS FIRST, cust_id NULLS FIRST, total NULLS FIRST,
         num_items NULLS FIRST, description NULLS FIRST
LIMIT 20
"""

REPEATED_TRANSACTION_IDS = """
WITH versions AS (
    SELECT trans_id, cust_id, total, num_items, description, count(*) AS n
    FROM purchases
    GROUP BY trans_id, cust_id, total, num_items, description
)
SELECT trans_id,
       CAST(sum(n) AS BIGINT) AS rows,
       count(*) AS versions,
       count(DISTINCT cust_id) AS customers
FROM versions
GROUP BY trans_id
HAVING sum(n) >= 2
"""

DISTINCT_PURCHASE_ROWS = """
SELECT DISTINCT trans_id, cust_id, total, num_items, description
FROM purchases
"""

TEN_CUSTOMERS_WITH_MOST_ROWS = """
SELECT cust_id,
       count(*) AS rows,
       count(*) / (SELECT count(*) FROM purchases) AS share
FROM purchases
WHERE cust_id IS NOT NULL
GROUP BY cust_id
ORDER BY rows DESC, cust_id
LIMIT 10
"""

TOTAL_OVER_BASKET_SIZE_LINE = """
SELECT count(*) AS rows,
       CASE WHEN var_pop(num_items) > 0 THEN regr_intercept(total, num_items) ELSE avg(total) END AS intercept,
       CASE WHEN var_pop(num_items) > 0 THEN regr_slope(total, num_items) END AS slope,
       CASE WHEN var_pop(num_items) > 0 THEN regr_r2(total, num_items) END AS r2
FROM purchases
WHERE total >= 200 AND NOT isnan(total) AND num_items IS NOT NULL
"""

DESCRIPTIONS_BOUGHT_TOGETHER = r"""
WITH bought AS (
    SELECT DISTINCT cust_id, trim(regexp_replace(lower(description), '[ \t\r\n]+', ' ', 'g')) AS d
    FROM purchases WHERE cust_id IS NOT NULL AND description IS NOT NULL
), named AS (
    SELECT * FROM bought WHERE d <> ''
), each AS (
    SELECT d, count(*) AS customers FROM named GROUP BY d
), n AS (
    SELECT count(DISTINCT cust_id) AS everyone FROM named
), pairs AS (
    SELECT a.d AS description_a, b.d AS description_b, count(*) AS customers
    FROM named a JOIN named b ON a.cust_id = b.cust_id AND a.d < b.d
    GROUP BY ALL
)
SELECT description_a, description_b, pairs.customers, a.customers AS customers_a, b.customers AS customers_b,
       CAST(pairs.customers * everyone AS DOUBLE) / (a.customers * b.customers) AS lift
FROM pairs JOIN each a ON a.d = description_a JOIN each b ON b.d = description_b CROSS JOIN n
WHERE pairs.customers >= 0.01 * everyone
"""
