"""Order patterns by time, country and product."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.dates import format_year_month
from cohortlens.operators.cleaning import CleaningRules, all_checks_pass
from cohortlens.operators.groups import with_share
from cohortlens.operators.ranking import top_k
from cohortlens.plans.joins import join_lookup
from cohortlens.plans.sketches import approx_distinct_counts
from cohortlens.plans.storage import snapshot_with_count, summary_snapshot

SCHEMA = (
    "invoice_no string, stock_code string, description string, quantity int, "
    "invoice_date timestamp_ntz, unit_price double, customer_id bigint, country string"
)
# Cancellations have a negative quantity, so these rules remove them too.
RULES = CleaningRules(
    required=("invoice_no", "stock_code", "invoice_date"),
    positive=("quantity", "unit_price"),
)
MIDDAY_HOURS = (10, 14)
# Grouping keys for the first aggregation of each order report section.
SECTIONS = {
    "hour": ("hour", "invoice_no"),
    "country": ("country", "invoice_no"),
    "product": ("stock_code",),
}


def compute_section_totals(lines: DataFrame, rules: CleaningRules = RULES) -> DataFrame:
    """Aggregate raw invoice lines by `section`, `label` and the `clean` flag in a single scan.

    `total` is the distinct order count for an hour or country, and the unit count for a product.
    `lines` counts all lines and `faulty` counts those flagged with errors. Each line is counted
    once per section.
    """
    is_clean = all_checks_pass(rules.checks()).eqNullSafe(True)
    has_errors = ~all_checks_pass(CleaningRules(faults=rules.faults).checks())
    grouping_sets = [["clean", *keys] for keys in SECTIONS.values()]
    section = "if(grouping(hour) = 0, 'hour', if(grouping(country) = 0, 'country', 'product'))"
    label = "coalesce(lpad(string(hour), 2, '0'), country, stock_code)"
    return (
        lines.withColumns(
            {"clean": is_clean, "faulty": has_errors, "hour": F.hour("invoice_date")}
        )
        .groupingSets(
            grouping_sets, "clean", "hour", "country", "stock_code", "invoice_no"
        )
        .agg(
            F.expr(section).alias("section"),
            F.sum("quantity").alias("units"),
            F.count("*").alias("lines"),
            F.count_if("faulty").alias("faulty"),
        )
        .groupBy("section", F.expr(label).alias("label"), "clean")
        .agg(
            F.expr("if(section = 'product', sum(units), count(invoice_no)) AS total"),
            F.sum("lines").alias("lines"),
            F.sum("faulty").alias("faulty"),
        )
    )


def build_section_report(
    totals: DataFrame, section: str, k: int | None = None
) -> DataFrame:
    """Return a section's clean totals, or its top `k`, with their `share` of the section total."""
    section_df = totals.filter(F.col("clean") & (F.col("section") == section))
    report_df = (
        section_df if k is None else top_k(section_df, [F.desc("total"), "label"], k)
    )
    return with_share(report_df, "total", among=section_df).select(
        "section", "label", "total", "share"
    )


def count_removed_lines(totals: DataFrame) -> tuple[int, int]:
    """Return the number of lines removed by cleaning and how many were flagged with errors."""
    rejected_df = totals.filter("NOT clean AND section = 'product'")
    removed_count, error_count = rejected_df.agg(
        F.sum("lines"), F.sum("faulty")
    ).first()
    return removed_count or 0, error_count or 0


def count_orders_by(clean: DataFrame, key: Column) -> DataFrame:
    """Count distinct orders per `key`, with each group's `share` of the summed counts."""
    counts = clean.groupBy(key).agg(F.count_distinct("invoice_no").alias("order_count"))
    return with_share(summary_snapshot(counts), "order_count")


def top_products(clean: DataFrame, k: int) -> DataFrame:
    """Return the top `k` products by `units`, with their `share` of all units.

    Ties are broken by stock code.
    """
    products = summary_snapshot(
        clean.groupBy("stock_code").agg(F.sum("quantity").alias("units"))
    )
    top_df = top_k(products, [F.desc("units"), "stock_code"], k).drop("place")
    return with_share(top_df, "units", among=products)


def peak_hours_by_country(clean: DataFrame) -> DataFrame:
    """Return each country's order count, share of orders from 10:00 to 15:00, and peak hour.

    An order's timestamp is that of its earliest line. Peak hour ties resolve to the earliest hour.
    """
    midday_orders = F.when(
        F.col("hour").between(*MIDDAY_HOURS), F.col("orders")
    ).otherwise(0)
    return (
        clean.groupBy("country", "invoice_no")
        .agg(F.hour(F.min("invoice_date")).alias("hour"))
        .groupBy("country", "hour")
        .agg(F.count("*").alias("orders"))
        .groupBy("country")
        .agg(
            F.sum("orders").alias("order_count"),
            (F.sum(midday_orders) / F.sum("orders")).alias("midday_share"),
            F.expr("min_by(hour, (-orders, hour)) AS peak_hour"),
            F.max("orders").alias("peak_orders"),
        )
    )


def monthly_top_products(clean: DataFrame, k: int) -> DataFrame:
    """Return each month's top `k` products by units, with their order counts and revenue.

    Counting distinct orders for every product would shuffle nearly every line, so products are
    ranked first and a second scan counts orders for the top `k` only.
    """
    keys = ["month", "stock_code"]
    lines = clean.withColumn(
        "month", F.trunc(F.col("invoice_date").cast("date"), "month")
    )
    products = lines.groupBy(*keys).agg(F.sum("quantity").alias("units"))
    top_df, row_count = snapshot_with_count(
        top_k(products, [F.desc("units"), "stock_code"], k, ["month"])
    )
    return (
        join_lookup(lines, top_df, keys, lookup_rows=row_count)
        .groupBy("month", "place", "stock_code", "units")
        .agg(
            F.count_distinct("invoice_no").alias("order_count"),
            F.expr("sum(quantity * unit_price) AS revenue"),
        )
        .withColumn("month", format_year_month("month"))
        .withColumnRenamed("month", "year_month")
    )


def approx_orders_by_country(clean: DataFrame) -> DataFrame:
    """Return each country's line count and approximate distinct order and customer counts."""
    distinct_cols = {"approx_orders": "invoice_no", "approx_customers": "customer_id"}
    counts = approx_distinct_counts(clean, ["country"], distinct_cols)
    return counts.withColumnRenamed("row_count", "line_count")
