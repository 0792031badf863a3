"""DuckDB SQL for the ``profiling`` queries."""

from collections.abc import Sequence

from evenkeel import census
from evenkeel.queries.common_sql import (
    CENSUS_COLUMNS,
    CLEANED_FEATURES,
    sentinel_to_null_sql,
    comma_join,
    union_all,
)

RECORDS_WITHOUT_SENTINELS = f"SELECT record_id, {CLEANED_FEATURES}, {sentinel_to_null_sql('income')} AS income FROM census_records"

NULLS_PER_COLUMN = union_all(f"""
SELECT '{name}' AS column_name, count(*) - count({name}) AS n_null_before,
       count(*) FILTER ({name}::VARCHAR = '?') AS n_sentinel, n_null_before + n_sentinel AS n_null_after,
       n_null_after > 0 AND {name != census.TARGET} AS needs_imputing
FROM census_records""" for name in census.COLUMNS)

COLUMN_PROFILES = union_all(
    f"""
SELECT '{table}' AS table_name, '{name}' AS column_name, {i} AS column_no,
       if(typeof(any_value({name})) = 'INTEGER', 'int', 'string') AS data_type,
       if(column_name = 'income', 'target', if(data_type = 'int', 'numeric', 'categorical')) AS column_role,
       count(*) AS n_rows, count({name}) AS n_non_null
FROM {table}"""
    for table in ("census_records", "prepared_train", "prepared_test")
    for i, name in enumerate(census.COLUMNS, 1)
)


def _list_complete_columns_sql(columns: Sequence[str], element_template: str) -> str:
    is_complete_template = "(SELECT count({}) = count(*) FROM census_records)"
    elements = comma_join(
        f"if({is_complete_template.format(sentinel_to_null_sql(name))}, {element_template.format(name)}, NULL)"
        for name in columns
    )
    return f"list_filter([{elements}], lambda element: element IS NOT NULL)"


COMPLETE_FEATURE_VALUES = f"""
SELECT record_id,
       {_list_complete_columns_sql(census.NUMERIC_FEATURES, "'{}'")} AS numeric_names,
       {_list_complete_columns_sql(census.NUMERIC_FEATURES, "{}")} AS numbers,
       {_list_complete_columns_sql(census.CATEGORICAL_FEATURES, "'{}'")} AS category_names,
       {_list_complete_columns_sql(census.CATEGORICAL_FEATURES, "{}")} AS categories
FROM census_records"""

_MISSING_COLUMN_NAMES = comma_join(
    f"if({sentinel_to_null_sql(name)} IS NULL, '{name}', NULL)"
    for name in census.COLUMNS
)
RECORDS_WITH_MISSING_VALUES = f"""
SELECT record_id, district_id, missing_columns, len(missing_columns)::INT AS n_missing
FROM (SELECT *, list_filter([{_MISSING_COLUMN_NAMES}], lambda name: name IS NOT NULL) AS missing_columns FROM census_records)
WHERE n_missing > 0"""

ROWS_PER_INCOME = f"""
SELECT income, count(*) AS n_rows, n_rows / (SELECT count(*) FROM census_records) AS row_share,
       income IN {census.CLASSES} AS is_class
FROM (SELECT coalesce(income, '?') AS income FROM census_records)
GROUP BY income"""

ROWS_PER_SPLIT_AND_INCOME = """
SELECT *, n_rows / sum(n_rows) OVER (PARTITION BY split) AS share_of_split,
       n_rows / sum(n_rows) OVER (PARTITION BY income) AS share_of_class
FROM (
  SELECT 'train' AS split, income, count(*) AS n_rows FROM prepared_train GROUP BY income
  UNION ALL
  SELECT 'test', income, count(*) FROM prepared_test GROUP BY income)"""

FIRST_RECORDS = f"SELECT record_id, {CENSUS_COLUMNS} FROM census_records ORDER BY record_id LIMIT 20"
