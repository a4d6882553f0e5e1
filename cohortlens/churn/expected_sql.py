"""DuckDB reference SQL used by the tests to verify the churn query results.

Fitted models cannot be expressed in SQL; the tests check them against NumPy reference fits instead.
"""

from cohortlens.churn.cohort import FACTORS
from cohortlens.churn.job import ENCODED_COLUMNS
from cohortlens.survival.expected_sql import (
    concordance_sql,
    kaplan_meier_sql,
    logrank_sql,
    median_survival_sql,
)

_CHURN_CODE_EXPR = "CASE churn WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END"
_NUMERIC_CHARGES_EXPR = r"""
    if(regexp_full_match(total_charges, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'),
       try_cast(total_charges AS DOUBLE), NULL)
"""

RAW_ROW_COUNT = "SELECT count(*) AS raw_rows FROM churn_accounts"

INTERNET_CUSTOMERS = "SELECT * FROM churn_accounts WHERE internet_service <> 'No'"

CHURN_CODES = (
    f"SELECT customer_id, churn, {_CHURN_CODE_EXPR} AS churn_code FROM churn_accounts"
)

ACCOUNTS_WITH_NUMERIC_CHARGES = (
    f"SELECT *, {_NUMERIC_CHARGES_EXPR} AS total_charges_num FROM churn_accounts"
)

ACCOUNT_MEASURES = f"""
    SELECT customer_id, tenure::DOUBLE AS tenure,
           if(isfinite(monthly_charges), monthly_charges, NULL) AS monthly_charges,
           {_NUMERIC_CHARGES_EXPR} AS total_charges
    FROM churn_accounts
"""

_LABELLED = f"""
    SELECT * REPLACE (tenure::DOUBLE AS tenure, {_CHURN_CODE_EXPR} AS churn)
    FROM ({ACCOUNTS_WITH_NUMERIC_CHARGES}) WHERE churn IN ('Yes', 'No') AND tenure IS NOT NULL
"""

KNOWN_OUTCOMES = f"SELECT customer_id, tenure, churn FROM ({_LABELLED})"

SILVER_TABLE = (
    f"{_LABELLED} AND contract = 'Month-to-month' AND internet_service <> 'No'"
)

COHORT_OUTCOMES = f"""
    SELECT customer_id AS subject, tenure AS duration, churn AS event FROM ({SILVER_TABLE})
"""

COHORT_FUNNEL = """
    SELECT stage::INT AS stage, outcome, count(reached) AS row_count
    FROM unnest(['other_contract', 'no_internet', 'missing_tenure', 'bad_label', 'negative_tenure',
                 'zero_tenure', 'positive_tenure']) WITH ORDINALITY outcomes(outcome, stage)
    LEFT JOIN (
        SELECT CASE WHEN contract IS DISTINCT FROM 'Month-to-month' THEN 1
                    WHEN coalesce(internet_service, 'No') = 'No' THEN 2
                    WHEN tenure IS NULL THEN 3
                    WHEN coalesce(churn, '') NOT IN ('Yes', 'No') THEN 4
                    ELSE 6 + sign(tenure) END AS reached
        FROM churn_accounts
    ) ON reached = stage
    GROUP BY ALL
"""

CATEGORY_LEVELS = """
    SELECT column_name, level, count(*) AS row_count,
           count(*) / (SELECT count(*) FROM churn_accounts) AS share
    FROM (
        SELECT * EXCLUDE (customer_id, total_charges, senior_citizen, tenure, monthly_charges)
        FROM churn_accounts
    ) UNPIVOT INCLUDE NULLS (level FOR column_name IN (COLUMNS(*)))
    GROUP BY column_name, level
"""

_ONE_HOT_TEMPLATE = """
    array_to_string([
        ({0} IS NOT DISTINCT FROM level)::INT
        FOR level IN (SELECT list_sort(list_distinct(list({0}))) FROM silver)
    ], '')
"""

INDICATOR_STRINGS = f"""
    WITH silver AS ({SILVER_TABLE})
    SELECT customer_id, tenure, churn,
           concat({", ".join(map(_ONE_HOT_TEMPLATE.format, ENCODED_COLUMNS))}) AS indicators
    FROM silver
"""

_INDICATOR_CONDITIONS = {
    "internet_service_dsl": "internet_service = 'DSL'",
    "payment_bank_transfer": "payment_method = 'Bank transfer (automatic)'",
    "payment_credit_card": "payment_method = 'Credit card (automatic)'",
}
_COX_COLUMNS = "dependents_yes internet_service_dsl online_backup_yes tech_support_yes"
_AFT_COLUMNS = """
    partner_yes multiple_lines_yes internet_service_dsl online_security_yes online_backup_yes
    device_protection_yes tech_support_yes payment_bank_transfer payment_credit_card
"""


def _build_design_matrix_sql(source_sql: str, indicator_names: str) -> str:
    conditions = {
        name: _INDICATOR_CONDITIONS.get(name, f"{name.removesuffix('_yes')} = 'Yes'")
        for name in indicator_names.split()
    }
    columns = ", ".join(
        f"if({condition}, 1, 0)::DOUBLE AS {name}"
        for name, condition in conditions.items()
    )
    return f"SELECT customer_id, churn::DOUBLE AS churn, tenure, {columns} FROM ({source_sql})"


COX_DESIGN_MATRIX = _build_design_matrix_sql(SILVER_TABLE, _COX_COLUMNS)

AFT_DESIGN_MATRIX = _build_design_matrix_sql(SILVER_TABLE, _AFT_COLUMNS)

ALL_CONTRACTS_DESIGN_MATRIX = _build_design_matrix_sql(
    _LABELLED, _COX_COLUMNS + _AFT_COLUMNS
)

_SUBJECTS_TEMPLATE = (
    "SELECT *, tenure AS time, churn AS event FROM ({}) WHERE tenure >= 0"
)
_COHORT_SUBJECTS = _SUBJECTS_TEMPLATE.format(SILVER_TABLE)
_ALL_SUBJECTS = _SUBJECTS_TEMPLATE.format(_LABELLED)
_FACTOR_LEVEL_KEYS = ["factor", "level"]
_BY_FACTOR = f"""
    FROM (SELECT time, event, {", ".join(FACTORS)} FROM ({_COHORT_SUBJECTS}))
    UNPIVOT INCLUDE NULLS (level FOR factor IN ({", ".join(FACTORS)}))
"""

RETENTION_CURVE = kaplan_meier_sql(_COHORT_SUBJECTS, also_at=[0])

STREAMED_CURVE = f"SELECT * EXCLUDE (ci_lower, ci_upper) FROM ({RETENTION_CURVE})"

BANDS_BY_GENDER = f"""
    SELECT gender, time, survival, ci_lower, ci_upper FROM ({kaplan_meier_sql(_COHORT_SUBJECTS, ["gender"], [0])})
"""

MEDIAN_TENURE = median_survival_sql(_COHORT_SUBJECTS)

CURVES_BY_FACTOR = f"""
    SELECT factor, level, time, at_risk, events, survival
    FROM ({kaplan_meier_sql(_BY_FACTOR, _FACTOR_LEVEL_KEYS, [0])})
"""

MEDIANS_BY_FACTOR = f"""
    {median_survival_sql(_BY_FACTOR, _FACTOR_LEVEL_KEYS)}
    UNION ALL SELECT 'all', 'all', * FROM ({MEDIAN_TENURE}) WHERE subjects > 0
"""

MEAN_LIFETIMES_BY_FACTOR = f"""
    SELECT factor, level, max(at_risk) AS subjects, sum(survival * months) AS restricted_mean
    FROM (
        SELECT *, lead(time, 1, 60) OVER (PARTITION BY factor, level ORDER BY time) - time AS months
        FROM ({CURVES_BY_FACTOR}) WHERE time < 60
    )
    GROUP BY factor, level
"""

_HORIZONS = (6, 12, 24, 36, 60)

RETENTION_BY_CONTRACT = f"""
    SELECT contract, internet_service, time::INT AS horizon, at_risk, survival
    FROM ({kaplan_meier_sql(_ALL_SUBJECTS, ["contract", "internet_service"], _HORIZONS)})
    WHERE time IN {_HORIZONS}
"""


def _build_logrank_sql(subjects_sql: str, group_col: str) -> str:
    levels_sql = (
        f"SELECT time, event, '' AS factor, {group_col} AS level FROM ({subjects_sql})"
    )
    return f"SELECT * EXCLUDE (factor) FROM ({logrank_sql(levels_sql)})"


LOGRANK_BY_GENDER = _build_logrank_sql(_COHORT_SUBJECTS, "gender")

LOGRANK_BY_CONTRACT = _build_logrank_sql(_ALL_SUBJECTS, "contract")

LOGRANK_BY_FACTOR = logrank_sql(_BY_FACTOR)

CHARGE_CONCORDANCE = concordance_sql(
    f"SELECT time, event, monthly_charges AS risk FROM ({_COHORT_SUBJECTS}) WHERE isfinite(monthly_charges)"
)
