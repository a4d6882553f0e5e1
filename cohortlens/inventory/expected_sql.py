"""DuckDB reference SQL that the tests compare each inventory query against."""

from collections.abc import Sequence

from cohortlens.inventory.queries import TABLES

_TABLE_SIZE_TEMPLATE = """
    SELECT '{0}' AS table_name,
           (SELECT count(*) FROM pragma_table_info('{0}'))::INT AS column_count,
           count(*) AS row_count
    FROM {0}
"""

_COLUMN_PROFILE_TEMPLATE = """
    SELECT '{0}' AS table_name, cid::INT AS column_position, name AS column_name,
           replace(lower(type), 'varchar', 'string').replace('integer', 'int') AS data_type,
           NOT "notnull" AS is_nullable,
           (SELECT count(*) FROM {0}) AS row_count,
           (SELECT count(*) FROM {0}) - filled AS null_count
    FROM pragma_table_info('{0}')
    JOIN (FROM (SELECT count(COLUMNS(*)) FROM {0}) UNPIVOT (filled FOR name IN (COLUMNS(*))))
    USING (name)
"""


def build_column_profile_sql(tables: Sequence[str]) -> str:
    """Build the SQL that profiles the columns of the given tables."""
    return " UNION ALL ".join(map(_COLUMN_PROFILE_TEMPLATE.format, tables))


TABLE_SIZES = " UNION ALL ".join(map(_TABLE_SIZE_TEMPLATE.format, TABLES))

TABLE_COLUMNS = build_column_profile_sql(TABLES)
