"""Class sizes and indicator means, computed both programmatically and from SQL text."""

from pyspark.sql import DataFrame

from cohortlens.functions.numbers import finite
from cohortlens.operators.classes import class_means
from cohortlens.operators.reconcile import reconcile
from cohortlens.operators.sql import run_sql
from cohortlens.plans.overlap import run_concurrently
from cohortlens.plans.storage import summary_snapshot

CLASS_COLUMN = "diabetes_012"
CLASS_NAMES = {0.0: "no diabetes", 1.0: "prediabetes", 2.0: "diabetes"}
MAIN_INDICATORS = ("high_bp", "high_chol", "bmi", "phys_activity", "age")
SUFFIXES = ("_dfapi", "_sql")
SCHEMA = """
    diabetes_012 double, high_bp double, high_chol double, chol_check double, bmi double,
    smoker double, stroke double, heart_disease double, phys_activity double, fruits double,
    veggies double, heavy_alcohol double, any_healthcare double, no_doctor_cost double,
    gen_health double, mental_days double, physical_days double, diff_walk double, sex double,
    age double, education double, income double
"""

MEANS_SQL = f"""
    SELECT {CLASS_COLUMN}, {", ".join(f"avg({name}) AS avg_{name}" for name in MAIN_INDICATORS)}
    FROM health_answers
    GROUP BY {CLASS_COLUMN}
"""


def clean_responses(
    answers: DataFrame, indicators: tuple[str, ...] = MAIN_INDICATORS
) -> DataFrame:
    """The class and the given indicators as doubles, with NaN and infinities as null."""
    return answers.select(
        *(finite(name).alias(name) for name in (CLASS_COLUMN, *indicators))
    )


def compute_class_profile(answers: DataFrame) -> DataFrame:
    """`row_count` and the main indicators' means per class. Works on streams too."""
    return class_means(clean_responses(answers), [CLASS_COLUMN], MAIN_INDICATORS)


def compute_means_sql(answers: DataFrame) -> DataFrame:
    """The same means, from SQL text over the view `health_answers`."""
    return run_sql(
        answers.sparkSession, MEANS_SQL, {"health_answers": clean_responses(answers)}
    )


def compute_profile_and_sql_means(answers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """`class_profile` and `means_from_sql`, as two jobs so that neither reuses the other's work."""
    classes, from_sql = run_concurrently(
        answers.sparkSession,
        lambda: summary_snapshot(compute_class_profile(answers)),
        lambda: summary_snapshot(compute_means_sql(answers)),
    )
    return classes, from_sql


def compare_means(
    programmatic: DataFrame, from_sql: DataFrame, how: str = "inner"
) -> DataFrame:
    """Both sets of means side by side, with their difference as `diff_<indicator>`."""
    differences = {f"diff_{name}": f"avg_{name}" for name in MAIN_INDICATORS}
    return reconcile(programmatic, from_sql, [CLASS_COLUMN], differences, SUFFIXES, how)
