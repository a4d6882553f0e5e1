"""Fit Cox models in parallel, one per group or cross-validation fold."""

from collections.abc import Callable, Sequence
from functools import partial
from itertools import chain

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortlens.plans.literals import to_arrow_table, create_literal_df
from cohortlens.plans.overlap import run_concurrently
from cohortlens.plans.storage import (
    snapshot_with_count,
    get_rows_per_task,
    summary_snapshot,
)
from cohortlens.survival.concordance import concordance
from cohortlens.survival.cox import CoxModel, fit_cox, fit_cox_from_blocks
from cohortlens.survival.newton import FitError
from cohortlens.survival.tables import aggregate_by_time
from cohortlens.survival.training import TrainingData, select_model_columns

_ESTIMATES_SCHEMA = (
    "covariate string, subjects bigint, events bigint, coef double, se double"
)


def fit_cox_by_group(
    table: DataFrame, covariates: Sequence[str], group_col: str, min_events: int = 1
) -> DataFrame:
    """Fit a separate model to each non-null group with at least `min_events` events.

    Returns `subjects`, `events`, `coef` and `se` per group and covariate; the last two are null for
    a group without a unique finite fit. Groups whose aggregated rows fit in one task are fitted in
    parallel on the executors. Each larger group uses a distributed fit across the cluster.
    """
    spark = table.sparkSession
    max_rows = get_rows_per_task(table.sparkSession)
    counts_df = aggregate_by_time(
        table.filter(F.col(group_col).isNotNull()), [group_col, *covariates]
    )
    training_df, row_count = snapshot_with_count(
        select_model_columns(counts_df, covariates, group_col)
    )
    schema = StructType(
        [training_df.schema[group_col], *StructType.fromDDL(_ESTIMATES_SCHEMA)]
    )

    def compute_estimates(
        fit: Callable[[], CoxModel], key: object, subjects: int, events: int
    ) -> list:
        if events < min_events:
            return []
        try:
            model = fit()
        except FitError:
            return [(key, name, subjects, events, None, None) for name in covariates]
        estimates = zip(
            covariates, model.coefficients, model.standard_errors, strict=True
        )
        return [(key, name, subjects, events, coef, se) for name, coef, se in estimates]

    def fit_in_task(rows: pa.Table) -> pa.Table:
        def fit() -> CoxModel:
            return fit_cox_from_blocks(TrainingData.in_memory(rows, covariates))

        events, censored = (
            pc.sum(rows[name]).as_py() for name in ("events", "censored")
        )
        key = rows[group_col][0].as_py()
        return to_arrow_table(
            compute_estimates(fit, key, events + censored, events), schema
        )

    def fit_on_cluster(key: object, subjects: int, events: int) -> list:
        fit = partial(
            fit_cox,
            training_df.filter(F.col(group_col) == key),
            covariates,
            collapse=False,
        )
        return compute_estimates(fit, key, subjects, events)

    large_groups = (
        _find_large_groups(training_df, group_col, max_rows)
        if row_count > max_rows
        else []
    )
    large_group_estimates = run_concurrently(
        spark, *(partial(fit_on_cluster, *group) for group in large_groups)
    )
    return (
        training_df.filter(~F.col(group_col).isin([key for key, _, _ in large_groups]))
        .groupBy(group_col)
        .applyInArrow(fit_in_task, schema)
        .unionByName(create_literal_df(spark, chain(*large_group_estimates), schema))
    )


def _find_large_groups(
    counts_df: DataFrame, group_col: str, max_rows: int
) -> list[tuple]:
    """Collect the key, subject count and event count of each group with over `max_rows` rows.

    At most one row per `max_rows` input rows is collected to the driver.
    """
    group_sizes_df = counts_df.groupBy(group_col).agg(
        F.expr("sum(events + censored)"), F.sum("events"), F.count("*").alias("rows")
    )
    return group_sizes_df.filter(F.col("rows") > max_rows).drop("rows").collect()


def cross_validate_cox(
    table: DataFrame, covariates: Sequence[str], fold_col: str, num_folds: int
) -> DataFrame:
    """Compute Harrell's concordance on each fold, using a model fitted to all other folds.

    `fold_col` holds the zero-based fold number. Returns one row per fold with `train_rows`,
    `test_rows` and `concordance`. The table is scanned once, regardless of the number of folds.
    """
    if num_folds < 2:
        raise ValueError(f"cross-validation needs at least two folds, not {num_folds}")
    spark = table.sparkSession
    fold_id = F.col(fold_col)
    counts_df = summary_snapshot(aggregate_by_time(table, [fold_col, *covariates]))
    fit_fns = (
        partial(fit_cox, counts_df.filter(fold_id != n), covariates)
        for n in range(num_folds)
    )
    models = run_concurrently(spark, *fit_fns)

    total_subjects = sum(model.subjects for model in models) // (num_folds - 1)
    fold_sizes_df = create_literal_df(
        spark,
        [
            (n, model.subjects, total_subjects - model.subjects)
            for n, model in enumerate(models)
        ],
        f"{fold_col} int, train_rows bigint, test_rows bigint",
    )
    risk = F.coalesce(
        *(F.when(fold_id == n, model.risk()) for n, model in enumerate(models))
    )
    scores_df = concordance(counts_df.withColumn("risk", risk), "risk", [fold_col])
    return fold_sizes_df.join(
        scores_df.select(fold_col, "concordance"), fold_col, "left"
    )
