"""DuckDB reference SQL used by the tests to verify the card query results."""

from cohortlens.cards.queries import CARD_TABLES, FOREIGN_KEYS
from cohortlens.inventory.expected_sql import build_column_profile_sql
from cohortlens.survival.expected_sql import kaplan_meier_sql

_MONEY_CAST_TEMPLATE = "if(isfinite({0}), {0}, NULL)::VARCHAR::DECIMAL(38, 2)"
_CONSUMPTION_SUM = f"sum({_MONEY_CAST_TEMPLATE.format('consumption')})"

SCHEMA_CHECK = build_column_profile_sql(CARD_TABLES)

CUSTOMERS_IN_SCOPE = "SELECT * FROM card_customers WHERE currency = 'CZK'"

BILLS_IN_SCOPE = (
    "SELECT * FROM card_yearmonth WHERE year_month BETWEEN '201301' AND '201312'"
)

BILLS_WITH_SEGMENT = """
    SELECT customer_id, segment, year_month, consumption
    FROM card_yearmonth JOIN card_customers USING (customer_id)
"""

_TOTALS = f"""
    SELECT segment, customer_id, {_CONSUMPTION_SUM} AS total
    FROM ({BILLS_IN_SCOPE}) JOIN ({CUSTOMERS_IN_SCOPE}) USING (customer_id) GROUP BY ALL
"""

CUSTOMER_TOTALS = f"""
    SELECT segment, customer_id, total::DOUBLE AS year_total_consumption FROM ({_TOTALS})
"""

AVERAGE_PER_CUSTOMER = f"""
    SELECT segment, sum(total)::DOUBLE / count(*) AS avg_per_customer FROM ({_TOTALS}) GROUP BY ALL
"""

_LOWEST_CONSUMERS = f"""
    SELECT DISTINCT ON (segment) * FROM ({_TOTALS}) ORDER BY total NULLS FIRST, customer_id
"""

LOWEST_ANNUAL_AVERAGES = f"""
    SELECT segment, customer_id, total::DOUBLE AS annual_avg_consumption FROM ({_LOWEST_CONSUMERS})
"""

_SEGMENT_PIVOT_COLUMNS = """
    min(total) FILTER (segment = 'SME') AS sme, min(total) FILTER (segment = 'LAM') AS lam,
    min(total) FILTER (segment = 'KAM') AS kam
"""
_PIVOTED_LOWEST_TOTALS = f"SELECT {_SEGMENT_PIVOT_COLUMNS} FROM ({_LOWEST_CONSUMERS})"
_GAP_UNPIVOT_COLUMNS = """
    unnest(['SME-LAM', 'LAM-KAM', 'KAM-SME']) AS difference_type,
    unnest([sme - lam, lam - kam, kam - sme])::DOUBLE AS difference_value
"""

LOWEST_TOTALS_SIDE_BY_SIDE = f"""
    SELECT sme::DOUBLE AS sme, lam::DOUBLE AS lam, kam::DOUBLE AS kam FROM ({_PIVOTED_LOWEST_TOTALS})
"""

WIDE_GAPS = f"""
    SELECT (sme - lam)::DOUBLE AS diff_sme_lam, (lam - kam)::DOUBLE AS diff_lam_kam,
           (kam - sme)::DOUBLE AS diff_kam_sme
    FROM ({_PIVOTED_LOWEST_TOTALS})
"""

LONG_GAPS = f"SELECT {_GAP_UNPIVOT_COLUMNS} FROM ({_PIVOTED_LOWEST_TOTALS})"

_YEARLY_CONSUMPTION = f"""
    SELECT customer_id, year_month[:4]::INT AS billing_year, count(*) AS row_count,
           {_CONSUMPTION_SUM} AS total
    FROM card_yearmonth
    WHERE regexp_matches(year_month, '^[0-9]{{4}}')
      AND year_month BETWEEN year_month[:4] || '01' AND year_month[:4] || '12'
    GROUP BY ALL
"""
_CUSTOMER_YEARS = f"({_YEARLY_CONSUMPTION}) JOIN card_customers USING (customer_id)"

YEARLY_TOTALS = f"""
    SELECT * EXCLUDE (total), total::DOUBLE AS year_total_consumption FROM ({_YEARLY_CONSUMPTION})
"""

CUSTOMER_YEAR_TOTALS = f"""
    SELECT customer_id, billing_year, segment, currency, row_count,
           total::DOUBLE AS year_total_consumption
    FROM {_CUSTOMER_YEARS}
"""

ANNUAL_AVERAGES = f"""
    SELECT segment, currency, billing_year, count(DISTINCT customer_id) AS customers,
           sum(total)::DOUBLE AS total_consumption,
           total_consumption / customers AS avg_per_customer
    FROM {_CUSTOMER_YEARS} GROUP BY segment, currency, billing_year
"""

_LOWEST_BY_YEAR = f"""
    SELECT DISTINCT ON (currency, billing_year, segment)
           customer_id, billing_year, segment, currency, row_count, total
    FROM {_CUSTOMER_YEARS} ORDER BY total NULLS FIRST, customer_id
"""

LOWEST_CONSUMERS_BY_YEAR = f"""
    SELECT * EXCLUDE (total), total::DOUBLE AS year_total_consumption FROM ({_LOWEST_BY_YEAR})
"""

GAPS_BY_YEAR_AND_CURRENCY = f"""
    SELECT currency, billing_year, {_GAP_UNPIVOT_COLUMNS}
    FROM (
        SELECT currency, billing_year, {_SEGMENT_PIVOT_COLUMNS}
        FROM ({_LOWEST_BY_YEAR}) WHERE currency IS NOT NULL GROUP BY ALL
    )
"""

MONTHLY_PIVOT = f"""
    SELECT year_month,
           ({_CONSUMPTION_SUM} FILTER (segment = 'SME'))::DOUBLE AS sme,
           ({_CONSUMPTION_SUM} FILTER (segment = 'LAM'))::DOUBLE AS lam,
           ({_CONSUMPTION_SUM} FILTER (segment = 'KAM'))::DOUBLE AS kam,
           ({_CONSUMPTION_SUM} FILTER (segment IS NULL OR segment NOT IN ('SME', 'LAM', 'KAM')))::DOUBLE
               AS other_segments
    FROM card_yearmonth JOIN ({CUSTOMERS_IN_SCOPE}) USING (customer_id) GROUP BY year_month
"""

FOREIGN_KEY_CHECK = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, '{key}' AS column_name, count(*) AS row_count,
           count(*) - count({key}) AS null_rows, count({key}) FILTER (NOT found) AS orphan_rows,
           count(DISTINCT {key}) FILTER (NOT found) AS orphan_keys
    FROM (SELECT {key}, {key} IN (SELECT {key} FROM {parent_table}) AS found FROM {table})
    """ for table, key, parent_table in FOREIGN_KEYS)

BILLING_DISAGREEMENTS = f"""
    WITH b AS (
        SELECT customer_id, year_month, {_CONSUMPTION_SUM} AS total, count(*) AS n
        FROM card_yearmonth GROUP BY ALL
    ), t AS (
        SELECT customer_id, strftime(transacted_at, '%Y%m') AS year_month,
               sum({_MONEY_CAST_TEMPLATE.format("price")}) AS total, count(*) AS n
        FROM card_transactions GROUP BY ALL
    )
    SELECT coalesce(b.customer_id, t.customer_id) AS customer_id,
           coalesce(b.year_month, t.year_month) AS year_month,
           CASE WHEN t.n IS NULL THEN 'only_billed' WHEN b.n IS NULL THEN 'only_transacted'
                ELSE 'different' END AS status,
           b.total::DOUBLE AS billed, t.total::DOUBLE AS transacted,
           (b.total - t.total)::DOUBLE AS diff_consumption
    FROM b FULL JOIN t ON b.customer_id IS NOT DISTINCT FROM t.customer_id
                      AND b.year_month IS NOT DISTINCT FROM t.year_month
    WHERE b.n IS NULL OR t.n IS NULL OR b.total IS DISTINCT FROM t.total
"""

DOUBLE_BOOKINGS = """
    SELECT transaction_id, customer_id, transacted_at, count(*) OVER same AS bookings,
           (bookings - 1) * price AS excess
    FROM card_transactions WHERE transacted_at IS NOT NULL
    WINDOW same AS (
        PARTITION BY transacted_at, customer_id, card_id, station_id, product_id, amount, price
    )
    QUALIFY bookings > 1 AND transaction_id = min(transaction_id) OVER same
"""

TOP_PRODUCTS_BY_COUNTRY = """
    SELECT country,
           row_number() OVER (PARTITION BY country ORDER BY sum(amount) DESC, product_id)::INT
               AS place,
           product_id, description, count(*) AS payments, sum(amount)::BIGINT AS total_amount
    FROM card_transactions JOIN gas_stations USING (station_id)
    JOIN card_products USING (product_id)
    WHERE amount IS NOT NULL
    GROUP BY country, product_id, description
    QUALIFY place <= 5
"""

UNIT_PRICES = """
    SELECT transaction_id, price / nullif(amount, 0) AS unit_price FROM card_transactions
"""

_LIFETIMES = """
    SELECT segment, max(month) - min(month) + 1 AS time,
           (max(month) <= max(max(month)) OVER () - 3)::INT AS event
    FROM (
        SELECT customer_id, year_month[:4]::INT * 12 + year_month[5:]::INT AS month
        FROM card_yearmonth WHERE regexp_full_match(year_month, '[0-9]{4}(0[1-9]|1[0-2])')
    ) JOIN card_customers USING (customer_id)
    GROUP BY customer_id, segment
"""

RETENTION_BY_SEGMENT = f"""
    SELECT segment, time AS duration, at_risk, events, survival
    FROM ({kaplan_meier_sql(_LIFETIMES, ["segment"])})
"""
