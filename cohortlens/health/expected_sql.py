"""DuckDB reference SQL used by the tests to verify each health query."""

_MAIN_INDICATORS = ("high_bp", "high_chol", "bmi", "phys_activity", "age")
_CLEAN_RESPONSES = r"(SELECT if(isfinite(COLUMNS(*)), COLUMNS(*), NULL) AS '\0' FROM health_indicators)"
# Round half up to six decimal places using integer arithmetic.
_PERCENTAGE_TEMPLATE = (
    "(count(*) * 2000000 // sum(count(*)) OVER ({}) + 1) // 2 / 1e6 AS percentage"
)
_DECIMAL_FORMAT_TEMPLATE = "coalesce({}::VARCHAR::DECIMAL(38, 4)::VARCHAR, 'n/a')"


def _format_per_indicator(template: str) -> str:
    return ", ".join(map(template.format, _MAIN_INDICATORS))


STREAMED_PROFILE = f"""
    SELECT diabetes_012, count(*) AS row_count, {_PERCENTAGE_TEMPLATE.format("")},
           {_format_per_indicator("avg({0}) AS avg_{0}")}
    FROM {_CLEAN_RESPONSES} GROUP BY diabetes_012
"""

PROFILE_REPORT = f"SELECT * RENAME (row_count AS count) FROM ({STREAMED_PROFILE})"

CLASS_SIZES = f"SELECT diabetes_012, row_count FROM ({STREAMED_PROFILE})"

NAMED_CLASS_SIZES = f"""
    SELECT *, CASE diabetes_012 WHEN 0 THEN 'no diabetes' WHEN 1 THEN 'prediabetes'
                                WHEN 2 THEN 'diabetes' END AS class_name
    FROM ({CLASS_SIZES})
"""

CLASS_DISTRIBUTION = f"SELECT diabetes_012, count, percentage FROM ({PROFILE_REPORT})"

INDICATOR_MEANS = f"SELECT * EXCLUDE (row_count, percentage) FROM ({STREAMED_PROFILE})"

FORMATTED_MEANS = f"""
    SELECT diabetes_012, {_format_per_indicator(_DECIMAL_FORMAT_TEMPLATE.format("avg_{0}") + " AS avg_{0}")} FROM ({INDICATOR_MEANS})
"""

MEANS_SIDE_BY_SIDE = f"""
    SELECT diabetes_012, {_format_per_indicator("avg_{0} AS avg_{0}_dfapi")}, {_format_per_indicator("avg_{0} AS avg_{0}_sql")}
    FROM ({INDICATOR_MEANS})
"""

MEANS_RECONCILIATION = f"""
    SELECT *, {_format_per_indicator("avg_{0}_dfapi - avg_{0}_sql AS diff_{0}")} FROM ({MEANS_SIDE_BY_SIDE})
"""

MEAN_DIFFERENCES = f"SELECT diabetes_012, {_format_per_indicator('diff_{0}')} FROM ({MEANS_RECONCILIATION})"

COLUMN_PROFILE = """
    SELECT cid::INT AS column_position, name AS column_name,
           count(answer) - count(value) AS null_count,
           count(*) FILTER (NOT isfinite(value)) AS non_finite_count,
           count(*) FILTER (isfinite(value)) AS valid_count,
           min(value) FILTER (isfinite(value)) AS min_value,
           max(value) FILTER (isfinite(value)) AS max_value,
           avg(value) FILTER (isfinite(value)) AS mean_value
    FROM pragma_table_info('health_indicators')
    LEFT JOIN (FROM health_indicators UNPIVOT INCLUDE NULLS (value FOR answer IN (COLUMNS(*))))
           ON answer = name
    GROUP BY cid, name
"""

INDICATOR_TRENDS = f"""
    WITH means AS (
        SELECT indicator, diabetes_012, avg(value) AS mean_value,
               avg(value) - lag(avg(value)) OVER (PARTITION BY indicator ORDER BY diabetes_012)
                   AS step
        FROM {_CLEAN_RESPONSES} UNPIVOT (value FOR indicator IN (COLUMNS(* EXCLUDE (diabetes_012))))
        WHERE diabetes_012 IS NOT NULL GROUP BY indicator, diabetes_012
    ), changes AS (
        SELECT * EXCLUDE (step), if(abs(step) < 1e-12, 0, step) AS mean_change FROM means
    )
    SELECT *, CASE WHEN count(*) OVER own = 1 THEN NULL
                   WHEN bool_and(mean_change > 0) OVER own THEN 'rising'
                   WHEN bool_and(mean_change < 0) OVER own THEN 'falling'
                   WHEN bool_and(mean_change = 0) OVER own THEN 'flat'
                   ELSE 'mixed' END AS direction
    FROM changes WINDOW own AS (PARTITION BY indicator)
"""

MAIN_INDICATOR_TRENDS = (
    f"SELECT * FROM ({INDICATOR_TRENDS}) WHERE indicator IN {_MAIN_INDICATORS}"
)

OBSERVATION_EVIDENCE = " UNION ALL ".join(
    f"""
    SELECT {claim_number} AS observation, '{label}' AS label,
           if(a IS NULL OR b IS NULL OR c IS NULL, NULL, {condition}) AS holds,
           'Evidence: {label} class0=' || {_DECIMAL_FORMAT_TEMPLATE.format("a")} || ', class1='
               || {_DECIMAL_FORMAT_TEMPLATE.format("b")} || ', class2=' || {_DECIMAL_FORMAT_TEMPLATE.format("c")} || '.' AS evidence
    FROM (
        SELECT avg({column}) FILTER (diabetes_012 = 0) AS a,
               avg({column}) FILTER (diabetes_012 = 1) AS b,
               avg({column}) FILTER (diabetes_012 = 2) AS c
        FROM {_CLEAN_RESPONSES}
    )
    """
    for claim_number, label, column, condition in (
        (1, "avg_HighBP", "high_bp", "a < b AND b < c"),
        (2, "avg_BMI", "bmi", "c > greatest(a, b)"),
        (3, "avg_PhysActivity", "phys_activity", "a > b AND b > c"),
    )
)

CLASS_SHARE_BY_AGE_AND_SEX = f"""
    SELECT age, sex, diabetes_012, count(*) AS row_count,
           {_PERCENTAGE_TEMPLATE.format("PARTITION BY age, sex")},
           avg(high_bp) AS avg_high_bp, avg(bmi) AS avg_bmi, avg(phys_activity) AS avg_phys_activity
    FROM {_CLEAN_RESPONSES} GROUP BY age, sex, diabetes_012
"""
