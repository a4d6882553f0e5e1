"""Validate the health report's claims against the class means."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.numbers import format_fixed
from cohortlens.health.profile import CLASS_COLUMN


@dataclass(frozen=True)
class Claim:
    """A statement and the SQL predicate that tests it against an indicator's class means."""

    statement: str
    label: str
    indicator: str
    condition: str


CLAIMS = (
    Claim(
        "High blood pressure grows more common with each diabetes class.",
        "avg_HighBP",
        "high_bp",
        "mean0 < mean1 AND mean1 < mean2",
    ),
    Claim(
        "People with diabetes have the highest mean body mass index.",
        "avg_BMI",
        "bmi",
        "mean2 > mean0 AND mean2 > mean1",
    ),
    Claim(
        "Physical activity grows less common with each diabetes class.",
        "avg_PhysActivity",
        "phys_activity",
        "mean0 > mean1 AND mean1 > mean2",
    ),
)
_MEAN_COLUMNS = ("mean0", "mean1", "mean2")
# Format arguments: the claim label, followed by the mean of each class.
_EVIDENCE_TEMPLATE = "Evidence: %s class0=%s, class1=%s, class2=%s."


def evaluate_claims(means_df: DataFrame) -> DataFrame:
    """Return one row per claim with `holds` (null if a class mean is missing) and `evidence`."""
    claim_structs = F.array(
        *(
            _build_class_means_struct(n, claim)
            for n, claim in enumerate(CLAIMS, start=1)
        )
    )
    conditions = ", ".join(claim.condition for claim in CLAIMS)
    holds_sql = f"if({' + '.join(_MEAN_COLUMNS)} IS NULL, NULL, element_at(array({conditions}), observation))"
    evidence = F.format_string(
        _EVIDENCE_TEMPLATE, "label", *map(format_fixed, _MEAN_COLUMNS)
    )
    return (
        means_df.agg(claim_structs.alias("claims"))
        .select(F.inline("claims"))
        .select(
            "observation",
            "label",
            F.expr(holds_sql).alias("holds"),
            evidence.alias("evidence"),
        )
    )


def _build_class_means_struct(claim_number: int, claim: Claim) -> Column:
    mean_cols = (
        F.expr(
            f"max(avg_{claim.indicator}) FILTER (WHERE {CLASS_COLUMN} = {class_value})"
        ).alias(name)
        for class_value, name in enumerate(_MEAN_COLUMNS)
    )
    return F.struct(
        F.lit(claim_number).alias("observation"),
        F.lit(claim.label).alias("label"),
        *mean_cols,
    )
