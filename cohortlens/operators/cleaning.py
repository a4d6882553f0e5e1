"""Rule-based data cleaning that records a reason for every rejected row."""

import math
import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.names import column


def all_checks_pass(checks: Mapping[str, Column]) -> Column:
    """Return whether all checks pass, as a plain conjunction that allows predicate pushdown."""
    return reduce(operator.and_, checks.values(), F.lit(True))


def first_failed_check(checks: Mapping[str, Column]) -> Column:
    """Return the name of the first check that is false or null, or null if all pass."""
    failures = (F.when(check, None).otherwise(name) for name, check in checks.items())
    return F.coalesce(*failures, F.lit(None).cast("string"))


@dataclass(frozen=True)
class CleaningRules:
    """Row-level validation rules.

    `required` columns must be non-null and `positive` columns must be finite and greater than 0.
    `faults` columns record errors, so they must be null.
    """

    required: Sequence[str] = ()
    positive: Sequence[str] = ()
    faults: Sequence[str] = ()

    def checks(self) -> dict[str, Column]:
        """Return the conditions a valid row must meet, keyed by rejection reason."""
        not_null_checks = {
            f"missing_{name}": column(name).isNotNull() for name in self.required
        }
        positive_checks = {
            f"bad_{name}": (column(name) > 0) & (column(name) < math.inf)
            for name in self.positive
        }
        return (
            {name: column(name).isNull() for name in self.faults}
            | not_null_checks
            | positive_checks
        )

    def kept(self, df: DataFrame) -> DataFrame:
        """Return the rows that pass all checks, unchanged. Supports streaming DataFrames."""
        return df.filter(all_checks_pass(self.checks()))

    def rejected(self, df: DataFrame) -> DataFrame:
        """Return the invalid rows, unchanged, with the first failed check as `reason`."""
        return df.withColumn("reason", first_failed_check(self.checks())).filter(
            "reason IS NOT NULL"
        )
