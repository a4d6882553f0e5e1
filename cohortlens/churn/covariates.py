"""Covariates for the churn models. Unlisted levels form the reference category."""

from collections.abc import Sequence

from pyspark.sql import Column

from cohortlens.operators.encoding import Indicator

BANK_TRANSFER = "Bank transfer (automatic)"
CREDIT_CARD = "Credit card (automatic)"

# Indicators (source column, level, covariate name) for the Cox proportional hazards model.
COX_INDICATORS = (
    Indicator("dependents", "Yes", "dependents_Yes"),
    Indicator("internet_service", "DSL", "internetService_DSL"),
    Indicator("online_backup", "Yes", "onlineBackup_Yes"),
    Indicator("tech_support", "Yes", "techSupport_Yes"),
)

# Indicators for the accelerated failure time (AFT) model.
AFT_INDICATORS = (
    Indicator("partner", "Yes", "partner_Yes"),
    Indicator("multiple_lines", "Yes", "multipleLines_Yes"),
    Indicator("internet_service", "DSL", "internetService_DSL"),
    Indicator("online_security", "Yes", "onlineSecurity_Yes"),
    Indicator("online_backup", "Yes", "onlineBackup_Yes"),
    Indicator("device_protection", "Yes", "deviceProtection_Yes"),
    Indicator("tech_support", "Yes", "techSupport_Yes"),
    Indicator(
        "payment_method", BANK_TRANSFER, "paymentMethod_Bank transfer (automatic)"
    ),
    Indicator("payment_method", CREDIT_CARD, "paymentMethod_Credit card (automatic)"),
)

# Indicators for the all-contracts Cox model, which adds monthly charges as a continuous covariate.
WIDE_COX_INDICATORS = tuple(
    Indicator(source, level, f"{source}={level}")
    for source, level in (
        ("senior_citizen", 1),
        ("contract", "One year"),
        ("contract", "Two year"),
        ("internet_service", "DSL"),
        ("internet_service", "No"),
        ("payment_method", BANK_TRANSFER),
        ("payment_method", CREDIT_CARD),
        ("partner", "Yes"),
        ("dependents", "Yes"),
        ("multiple_lines", "Yes"),
        ("online_security", "Yes"),
        ("online_backup", "Yes"),
        ("device_protection", "Yes"),
        ("tech_support", "Yes"),
        ("paperless_billing", "Yes"),
    )
)

_PAYMENT_COLUMNS = {
    BANK_TRANSFER: "payment_bank_transfer",
    CREDIT_CARD: "payment_credit_card",
}


def names(indicators: Sequence[Indicator]) -> list[str]:
    """Return the covariate name of each indicator."""
    return [indicator.name for indicator in indicators]


def build_indicator_columns(indicators: Sequence[Indicator]) -> list[Column]:
    """Return a boolean column for each distinct indicator."""
    return [indicator.flag() for indicator in dict.fromkeys(indicators)]


def sanitize_indicator_names(indicators: Sequence[Indicator]) -> list[Indicator]:
    """Return the deduplicated indicators with database-safe names."""
    return [
        Indicator(
            indicator.source,
            indicator.level,
            _PAYMENT_COLUMNS.get(
                indicator.level, f"{indicator.source}_{indicator.level}".lower()
            ),
        )
        for indicator in dict.fromkeys(indicators)
    ]
