"""One-hot encoding of categorical columns."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import attrgetter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.names import column, quoted
from cohortlens.operators.profiling import count_levels
from cohortlens.plans.joins import can_broadcast
from cohortlens.plans.literals import create_literal_df


@dataclass(frozen=True)
class Indicator:
    """An indicator column `name` that flags rows where the `source` column equals `level`."""

    source: str
    level: str | int
    name: str

    def flag(self) -> Column:
        """Return true where the source equals the level and false otherwise, even for null."""
        return column(self.source).eqNullSafe(self.level).alias(self.name)

    def number(self, data_type: str = "double") -> Column:
        """Return the flag cast to 1 or 0."""
        return self.flag().cast(data_type).alias(self.name)


def find_indicators(
    df: DataFrame, columns: Sequence[str], max_levels: int | None = None
) -> list[Indicator]:
    """Return one indicator per non-null level, ordered by column and then by code point.

    Indicators are named `<column>_<level>`. Spark column names are case-insensitive, so colliding
    names get a numeric suffix: `partner_Yes`, `partner_yes_2`. Set `max_levels` to raise an error
    on high-cardinality columns, such as ids, instead of producing a very wide table.
    """
    levels_df = (
        count_levels(df, columns)
        .filter("level IS NOT NULL")
        .select("column_name", "level")
    )
    level_rows = (
        levels_df.collect() if max_levels is None else levels_df.take(max_levels + 1)
    )
    if max_levels is not None and len(level_rows) > max_levels:
        raise ValueError(
            f"{list(columns)} hold over {max_levels} levels; are they categories?"
        )

    used_names = {name.casefold() for name in df.columns}
    indicators = []
    for source, level in sorted(
        level_rows, key=lambda row: (columns.index(row[0]), row[1])
    ):
        name, suffix = f"{source}_{level}", 1
        while name.casefold() in used_names:
            suffix += 1
            name = f"{source}_{level}_{suffix}"
        used_names.add(name.casefold())
        indicators.append(Indicator(source, level, name))
    return indicators


def one_hot_encode(df: DataFrame, indicators: Sequence[Indicator]) -> DataFrame:
    """Replace the indicators' source columns with one integer column per indicator."""
    source_cols = {indicator.source for indicator in indicators}
    passthrough_cols = (quoted(name) for name in df.columns if name not in source_cols)
    return df.select(
        *passthrough_cols, *(indicator.number("int") for indicator in indicators)
    )


def with_indicator_digits(
    df: DataFrame, indicators: Sequence[Indicator], output_col: str
) -> DataFrame:
    """Add any number of indicators as a single bit string instead of one column each."""
    bit_strings, position_cols = [], []
    for source, group in groupby(indicators, attrgetter("source")):
        levels = [
            (str(indicator.level), position)
            for position, indicator in enumerate(group, start=1)
        ]
        position_cols.append(position_col := f"_place_{len(position_cols)}")
        lookup_df = create_literal_df(
            df.sparkSession, levels, f"_level string, {position_col} int"
        )
        if can_broadcast(lookup_df, len(levels)):
            lookup_df = F.broadcast(lookup_df)
        df = df.join(
            lookup_df, column(source).cast("string") == lookup_df["_level"], "left"
        )
        zeros = F.repeat(F.lit("0"), len(levels))
        bit_strings.append(
            F.coalesce(F.overlay(zeros, F.lit("1"), position_col), zeros)
        )
    return df.withColumn(output_col, F.concat_ws("", *bit_strings)).drop(
        "_level", *position_cols
    )


def build_indicator_lookup(
    spark: SparkSession, indicators: Sequence[Indicator]
) -> DataFrame:
    """Build a lookup table of each indicator's position, name, source column and level."""
    entries = [
        (i, ind.name, ind.source, str(ind.level)) for i, ind in enumerate(indicators)
    ]
    schema = "position int, indicator string, source_column string, level string"
    return create_literal_df(spark, entries, schema).coalesce(1)


def build_design_matrix(
    df: DataFrame,
    key_col: str,
    duration_col: str,
    event_col: str,
    indicators: Sequence[Indicator],
) -> DataFrame:
    """Build a survival model's design matrix, with the outcome and indicators as doubles.

    Levels without an indicator form the baseline, and an indicator whose level never occurs yields
    a column of zeros. Rows with a missing duration or event are dropped.
    """
    outcome_cols = (F.col(name).cast("double") for name in (event_col, duration_col))
    feature_cols = (indicator.number() for indicator in indicators)
    return df.dropna(subset=[duration_col, event_col]).select(
        key_col, *outcome_cols, *feature_cols
    )
