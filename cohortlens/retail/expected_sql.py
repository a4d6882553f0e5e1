"""DuckDB reference SQL that defines the expected result of each retail query in the tests."""

from cohortlens.survival.expected_sql import kaplan_meier_sql, logrank_sql

CLEAN_LINES = """
    SELECT * FROM retail_lines
    WHERE invoice_no IS NOT NULL AND stock_code IS NOT NULL AND invoice_date IS NOT NULL
      AND quantity > 0 AND unit_price > 0 AND isfinite(unit_price)
"""

VALUED_CLEAN_LINES = (
    f"SELECT *, quantity * unit_price AS line_value FROM ({CLEAN_LINES})"
)

_ORDERS_BY_TEMPLATE = f"""
    SELECT *, order_count / sum(order_count) OVER () AS share
    FROM (SELECT {{}}, count(DISTINCT invoice_no) AS order_count FROM ({CLEAN_LINES}) GROUP BY ALL)
"""

ORDERS_BY_HOUR = _ORDERS_BY_TEMPLATE.format("hour(invoice_date)::INT AS hour_of_day")

ORDERS_BY_COUNTRY = _ORDERS_BY_TEMPLATE.format("country")

TOP_PRODUCTS = f"""
    SELECT stock_code, sum(quantity)::BIGINT AS units,
           sum(quantity) / sum(sum(quantity)) OVER () AS share
    FROM ({CLEAN_LINES}) GROUP BY stock_code ORDER BY units DESC, stock_code LIMIT 10
"""

ORDER_REPORT = f"""
    SELECT 'hour' AS section, printf('%02d', hour_of_day) AS label, order_count AS total, share
    FROM ({ORDERS_BY_HOUR})
    UNION ALL SELECT 'country', * FROM ({ORDERS_BY_COUNTRY})
    UNION ALL SELECT 'product', * FROM ({TOP_PRODUCTS})
"""

PEAK_HOURS_BY_COUNTRY = f"""
    WITH orders AS (
        SELECT country, hour(min(invoice_date)) AS h
        FROM ({CLEAN_LINES}) GROUP BY country, invoice_no
    )
    SELECT country, sum(n)::BIGINT AS order_count,
           sum(if(h >= 10 AND h < 15, n, 0)) / sum(n) AS midday_share,
           first(h ORDER BY n DESC, h)::INT AS peak_hour, max(n) AS peak_orders
    FROM (SELECT country, h, count(*) AS n FROM orders GROUP BY ALL) GROUP BY country
"""

MONTHLY_TOP_PRODUCTS = f"""
    SELECT year_month,
           row_number() OVER (PARTITION BY year_month ORDER BY units DESC, stock_code)::INT
               AS place,
           * EXCLUDE (year_month)
    FROM (
        SELECT strftime(invoice_date, '%Y%m') AS year_month, stock_code,
               sum(quantity)::BIGINT AS units, count(DISTINCT invoice_no) AS order_count,
               sum(quantity * unit_price) AS revenue
        FROM ({CLEAN_LINES}) GROUP BY ALL
    )
    QUALIFY place <= 10
"""

KEY_SKEW_REPORT = " UNION ALL ".join(f"""
    SELECT '{key}' AS key_name, coalesce(sum(n) FILTER (v IS NULL), 0)::BIGINT AS null_rows,
           count(v) AS distinct_values,
           first(v ORDER BY n DESC, v) FILTER (v IS NOT NULL) AS top_value,
           max(n) FILTER (v IS NOT NULL) AS top_rows, top_rows / sum(n) AS top_share
    FROM (SELECT {key}::VARCHAR AS v, count(*) AS n FROM retail_lines GROUP BY ALL)
    """ for key in ("invoice_no", "stock_code", "customer_id", "country"))

HOURLY_ORDERS = f"""
    SELECT date_trunc('hour', invoice_date) AS hour_start,
           count(DISTINCT invoice_no) AS order_count, count(*) AS line_count,
           sum(quantity)::BIGINT AS units
    FROM ({CLEAN_LINES}) GROUP BY ALL
"""

SHOPPERS = f"""
    WITH timed AS (
        SELECT *, min(invoice_date) OVER (PARTITION BY customer_id, invoice_no) AS bought_at,
               min(invoice_date) OVER (PARTITION BY customer_id) AS first_at,
               max(invoice_date) OVER () AS end_at
        FROM ({CLEAN_LINES})
    )
    SELECT (epoch_us(min(if(bought_at > first_at, bought_at, end_at))) - epoch_us(min(first_at)))
               // 1000000 AS time,
           bool_or(bought_at > first_at)::INT AS event,
           ln(sum(quantity * unit_price) FILTER (bought_at = first_at)) AS log_value,
           ln(count(*) FILTER (bought_at = first_at)) AS log_lines,
           count(*) FILTER (bought_at = first_at AND country = 'United Kingdom') > 0 AS domestic,
           'country' AS factor, min(country) AS level
    FROM timed WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

REPURCHASE_CURVE = f"""
    SELECT time AS duration, at_risk, events, censored, survival FROM ({kaplan_meier_sql(SHOPPERS)})
"""

REPURCHASE_LOGRANK = (
    f"SELECT group_a, group_b, test_statistic FROM ({logrank_sql(SHOPPERS)})"
)
