"""Check every query that can be expressed in SQL against its DuckDB reference result."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from cohortlens.cards import expected_sql as cards_sql
from cohortlens.cards import queries as cards
from cohortlens.churn import expected_sql as churn_sql
from cohortlens.churn import queries as churn
from cohortlens.churn import survival_queries as survival
from cohortlens.courses import expected_sql as courses_sql
from cohortlens.courses import queries as courses
from cohortlens.flights import expected_sql as flights_sql
from cohortlens.flights import queries as flights
from cohortlens.genes import expected_sql as genes_sql
from cohortlens.genes import queries as genes
from cohortlens.health import expected_sql as health_sql
from cohortlens.health import queries as health
from cohortlens.inventory import expected_sql as inventory_sql
from cohortlens.inventory import queries as inventory
from cohortlens.retail import expected_sql as retail_sql
from cohortlens.retail import queries as retail
from tests.helpers import LARGE_TABLE_SETTINGS, assert_matches_sql, settings

# Queries whose execution plan depends on the size of the input tables.
SIZE_DEPENDENT_SQL = {
    cards.bills_with_segment: cards_sql.BILLS_WITH_SEGMENT,
    cards.monthly_pivot: cards_sql.MONTHLY_PIVOT,
    cards.retention_by_segment: cards_sql.RETENTION_BY_SEGMENT,
    cards.segment_gap_report: cards_sql.LONG_GAPS,
    courses.interview_ranking: courses_sql.INTERVIEW_RANKING,
    courses.joined_courses: courses_sql.JOINED_COURSES,
    courses.search_report: courses_sql.SEARCH_REPORT,
    courses.streamed_matches: courses_sql.STREAMED_MATCHES,
    flights.auto_isolation: flights_sql.AUTO_ISOLATION,
    flights.hot_origin_audit: flights_sql.HOT_ORIGIN_AUDIT,
    flights.partition_assignment: flights_sql.PARTITION_ASSIGNMENT,
    genes.pair_report: genes_sql.PAIR_REPORT,
    retail.order_report: retail_sql.ORDER_REPORT,
    retail.repurchase_curve: retail_sql.REPURCHASE_CURVE,
    retail.repurchase_logrank: retail_sql.REPURCHASE_LOGRANK,
    survival.charge_concordance: churn_sql.CHARGE_CONCORDANCE,
    survival.curves_by_factor: churn_sql.CURVES_BY_FACTOR,
    survival.logrank_by_factor: churn_sql.LOGRANK_BY_FACTOR,
    survival.logrank_by_gender: churn_sql.LOGRANK_BY_GENDER,
    survival.medians_by_factor: churn_sql.MEDIANS_BY_FACTOR,
    survival.retention_by_contract: churn_sql.RETENTION_BY_CONTRACT,
    survival.retention_curve: churn_sql.RETENTION_CURVE,
    survival.streamed_curve: churn_sql.STREAMED_CURVE,
}
EXPECTED_SQL = SIZE_DEPENDENT_SQL | {
    cards.annual_averages: cards_sql.ANNUAL_AVERAGES,
    cards.average_per_customer: cards_sql.AVERAGE_PER_CUSTOMER,
    cards.billing_disagreements: cards_sql.BILLING_DISAGREEMENTS,
    cards.bills_in_scope: cards_sql.BILLS_IN_SCOPE,
    cards.customer_totals: cards_sql.CUSTOMER_TOTALS,
    cards.customer_year_totals: cards_sql.CUSTOMER_YEAR_TOTALS,
    cards.customers_in_scope: cards_sql.CUSTOMERS_IN_SCOPE,
    cards.double_bookings: cards_sql.DOUBLE_BOOKINGS,
    cards.foreign_key_check: cards_sql.FOREIGN_KEY_CHECK,
    cards.gaps_by_year_and_currency: cards_sql.GAPS_BY_YEAR_AND_CURRENCY,
    cards.long_gaps: cards_sql.LONG_GAPS,
    cards.lowest_annual_averages: cards_sql.LOWEST_ANNUAL_AVERAGES,
    cards.lowest_consumers_by_year: cards_sql.LOWEST_CONSUMERS_BY_YEAR,
    cards.lowest_totals_side_by_side: cards_sql.LOWEST_TOTALS_SIDE_BY_SIDE,
    cards.schema_check: cards_sql.SCHEMA_CHECK,
    cards.streamed_year_totals: cards_sql.YEARLY_TOTALS,
    cards.top_products_by_country: cards_sql.TOP_PRODUCTS_BY_COUNTRY,
    cards.unit_prices: cards_sql.UNIT_PRICES,
    cards.wide_gaps: cards_sql.WIDE_GAPS,
    cards.wide_gaps_from_sql: cards_sql.WIDE_GAPS,
    churn.account_measures: churn_sql.ACCOUNT_MEASURES,
    churn.accounts_with_numeric_charges: churn_sql.ACCOUNTS_WITH_NUMERIC_CHARGES,
    churn.aft_design_matrix: churn_sql.AFT_DESIGN_MATRIX,
    churn.all_contracts_design_matrix: churn_sql.ALL_CONTRACTS_DESIGN_MATRIX,
    churn.category_levels: churn_sql.CATEGORY_LEVELS,
    churn.churn_codes: churn_sql.CHURN_CODES,
    churn.cohort_funnel: churn_sql.COHORT_FUNNEL,
    churn.cohort_outcomes: churn_sql.COHORT_OUTCOMES,
    churn.cox_design_matrix: churn_sql.COX_DESIGN_MATRIX,
    churn.indicator_strings: churn_sql.INDICATOR_STRINGS,
    churn.internet_customers: churn_sql.INTERNET_CUSTOMERS,
    churn.known_outcomes: churn_sql.KNOWN_OUTCOMES,
    churn.raw_row_count: churn_sql.RAW_ROW_COUNT,
    churn.saved_silver_table: churn_sql.SILVER_TABLE,
    churn.silver_table: churn_sql.SILVER_TABLE,
    courses.best_course_per_instructor: courses_sql.BEST_COURSE_PER_INSTRUCTOR,
    courses.best_interview_courses: courses_sql.BEST_INTERVIEW_COURSES,
    courses.course_listing: courses_sql.COURSE_LISTING,
    courses.course_teachers: courses_sql.COURSE_TEACHERS,
    courses.csv_round_trip: courses_sql.CSV_ROUND_TRIP,
    courses.interview_courses: courses_sql.INTERVIEW_COURSES,
    courses.join_audit: courses_sql.JOIN_AUDIT,
    courses.joined_preview: courses_sql.JOINED_PREVIEW,
    courses.keyword_courses: courses_sql.KEYWORD_COURSES,
    courses.keyword_ranking: courses_sql.KEYWORD_RANKING,
    courses.ratings_by_year: courses_sql.RATINGS_BY_YEAR,
    courses.recent_courses: courses_sql.RECENT_COURSES,
    courses.rounded_ratings: courses_sql.ROUNDED_RATINGS,
    courses.searchable_titles: courses_sql.SEARCHABLE_TITLES,
    courses.sorted_catalogue: courses_sql.SORTED_CATALOGUE,
    courses.top_instructor: courses_sql.TOP_INSTRUCTOR,
    courses.top_instructor_from_sql: courses_sql.TOP_INSTRUCTOR,
    courses.top_instructors_by_topic: courses_sql.TOP_INSTRUCTORS_BY_TOPIC,
    flights.balanced_isolation: flights_sql.BALANCED_ISOLATION,
    flights.data_lines: flights_sql.DATA_LINES,
    flights.delay_by_origin: flights_sql.DELAY_BY_ORIGIN,
    flights.hot_lines_by_partition: flights_sql.HOT_LINES_BY_PARTITION,
    flights.line_origins: flights_sql.LINE_ORIGINS,
    flights.numbered_lines: flights_sql.NUMBERED_LINES,
    flights.partition_sizes: flights_sql.PARTITION_SIZES,
    flights.streamed_routing: flights_sql.STREAMED_ROUTING,
    flights.typed_load: flights_sql.TYPED_LOAD,
    genes.pair_frequencies: genes_sql.PAIR_FREQUENCIES,
    genes.pairs_by_sample: genes_sql.PAIRS_BY_SAMPLE,
    health.class_distribution: health_sql.CLASS_DISTRIBUTION,
    health.class_share_by_age_and_sex: health_sql.CLASS_SHARE_BY_AGE_AND_SEX,
    health.class_sizes: health_sql.CLASS_SIZES,
    health.column_profile: health_sql.COLUMN_PROFILE,
    health.formatted_means: health_sql.FORMATTED_MEANS,
    health.indicator_means: health_sql.INDICATOR_MEANS,
    health.indicator_trends: health_sql.INDICATOR_TRENDS,
    health.main_indicator_trends: health_sql.MAIN_INDICATOR_TRENDS,
    health.mean_differences: health_sql.MEAN_DIFFERENCES,
    health.means_reconciliation: health_sql.MEANS_RECONCILIATION,
    health.means_side_by_side: health_sql.MEANS_SIDE_BY_SIDE,
    health.named_class_sizes: health_sql.NAMED_CLASS_SIZES,
    health.observation_evidence: health_sql.OBSERVATION_EVIDENCE,
    health.profile_report: health_sql.PROFILE_REPORT,
    health.streamed_profile: health_sql.STREAMED_PROFILE,
    inventory.table_columns: inventory_sql.TABLE_COLUMNS,
    inventory.table_sizes: inventory_sql.TABLE_SIZES,
    retail.key_skew_report: retail_sql.KEY_SKEW_REPORT,
    retail.monthly_top_products: retail_sql.MONTHLY_TOP_PRODUCTS,
    retail.orders_by_country: retail_sql.ORDERS_BY_COUNTRY,
    retail.orders_by_hour: retail_sql.ORDERS_BY_HOUR,
    retail.peak_hours_by_country: retail_sql.PEAK_HOURS_BY_COUNTRY,
    retail.streamed_hourly_orders: retail_sql.HOURLY_ORDERS,
    retail.top_products: retail_sql.TOP_PRODUCTS,
    retail.valued_clean_lines: retail_sql.VALUED_CLEAN_LINES,
    retail.written_clean_lines: retail_sql.CLEAN_LINES,
    survival.bands_by_gender: churn_sql.BANDS_BY_GENDER,
    survival.logrank_by_contract: churn_sql.LOGRANK_BY_CONTRACT,
    survival.mean_lifetimes_by_factor: churn_sql.MEAN_LIFETIMES_BY_FACTOR,
    survival.median_tenure: churn_sql.MEDIAN_TENURE,
    survival.saved_retention_curve: churn_sql.RETENTION_CURVE,
}


def parametrize_queries(queries):
    test_ids = [
        f"{query.__module__.split('.')[1]}.{query.__name__}" for query in queries
    ]
    return pytest.mark.parametrize("query", list(queries), ids=test_ids)


def run_queries_concurrently(spark, queries, data_dir, session_settings):
    """Run the queries in a thread pool and map each to a future holding its result or exception."""

    def run_query(query):
        return query(spark, data_dir).toArrow()

    with settings(spark, session_settings), ThreadPoolExecutor(6) as pool:
        return {query: pool.submit(run_query, query) for query in queries}


@pytest.fixture(scope="module")
def on_awkward(spark, awkward):
    return run_queries_concurrently(
        spark, EXPECTED_SQL, awkward, {"spark.sql.session.timeZone": "America/New_York"}
    )


@pytest.fixture(scope="module")
def on_empty(spark, empty):
    return run_queries_concurrently(spark, EXPECTED_SQL, empty, {})


@pytest.fixture(scope="module")
def with_large_plans(spark, awkward):
    return run_queries_concurrently(
        spark, SIZE_DEPENDENT_SQL, awkward, LARGE_TABLE_SETTINGS
    )


@parametrize_queries(EXPECTED_SQL)
def test_matches_sql_on_edge_cases_in_dst_time_zone(on_awkward, awkward, query):
    assert_matches_sql(on_awkward[query].result(), EXPECTED_SQL[query], awkward)


@parametrize_queries(EXPECTED_SQL)
def test_matches_sql_on_empty_tables(on_empty, empty, query):
    assert_matches_sql(on_empty[query].result(), EXPECTED_SQL[query], empty)


@parametrize_queries(SIZE_DEPENDENT_SQL)
def test_matches_sql_with_large_table_plans(with_large_plans, awkward, query):
    assert_matches_sql(with_large_plans[query].result(), EXPECTED_SQL[query], awkward)
