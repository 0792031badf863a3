"""DuckDB SQL for the ``csv_files`` queries."""

from evenkeel import census
from evenkeel.queries.common_sql import CENSUS_COLUMNS, DENSE_VECTOR, comma_join

_FIELD_PATTERN = '"(?:[^"]|"")*"|[^",]*'
_RAW_FIELDS = {
    name: f"nullif(fields[{i}], '')" for i, name in enumerate(census.COLUMNS, 1)
}


def _is_valid_integer_sql(expr: str, type_name: str) -> str:
    return f"(regexp_full_match({expr}, '-?[0-9]+') AND TRY_CAST({expr} AS {type_name}) IS NOT NULL)"


_SPLIT_LINES = f"""(
SELECT *, CASE WHEN regexp_full_match(line_text, '(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*') THEN list_transform(
    regexp_extract_all(line_text || ',', '({_FIELD_PATTERN}),', 1),
    lambda field: if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)) END AS fields
FROM census_lines)"""

_TYPED_COLUMNS = comma_join(
    (
        f"TRY_CAST({expr} AS INT) AS {name}"
        if name in census.NUMERIC_FEATURES
        else f"{expr} AS {name}"
    )
    for name, expr in _RAW_FIELDS.items()
)
_NUMERIC_FIELDS_VALID = " AND ".join(
    f"(coalesce({_RAW_FIELDS[name]}, '?') = '?' OR {_is_valid_integer_sql(_RAW_FIELDS[name], 'INT')})"
    for name in census.NUMERIC_FEATURES
)
VALIDATED_LINES = f"""(
SELECT line_id, file_name, line_no, received_at, {_TYPED_COLUMNS},
       CASE WHEN len(fields) IS DISTINCT FROM 15 THEN 'bad_shape'
            WHEN NOT ({_NUMERIC_FIELDS_VALID}) THEN 'bad_number'
            WHEN fields[15] NOT IN {census.CLASSES} THEN 'other_class'
            ELSE 'usable' END AS finding
FROM {_SPLIT_LINES})"""

TYPED_LINES = f"""
SELECT line_id, {CENSUS_COLUMNS} FROM {VALIDATED_LINES} WHERE line_no != 1 AND finding IN ('usable', 'other_class')"""

LINES_PER_FILE = f"""
SELECT file_name, bool_or(line_no = 1 AND finding != 'bad_shape') AS header_ok,
       count(*) FILTER (line_no != 1) AS n_lines,
       count(*) FILTER (line_no != 1 AND finding = 'bad_shape') AS n_bad_shape,
       count(*) FILTER (line_no != 1 AND finding = 'bad_number') AS n_bad_number,
       count(*) FILTER (line_no != 1 AND finding = 'other_class') AS n_other_class,
       count(*) FILTER (line_no != 1 AND finding = 'usable') AS n_usable
FROM {VALIDATED_LINES}
GROUP BY file_name"""

FILE_COLUMN_TYPES = f"""
WITH cells AS (
  SELECT file_name, line_no, len(fields) AS n_columns, unnest(fields) AS text,
         generate_subscripts(fields, 1)::INT AS column_no
  FROM {_SPLIT_LINES})
SELECT file_name, column_no, header.text AS source_name,
       if(n_columns = 15, {census.COLUMNS}[column_no], NULL) AS census_name,
       count(cell.text) AS n_values,
       CASE WHEN n_values = 0 THEN 'string'
            WHEN bool_and({_is_valid_integer_sql("cell.text", "INT")}) THEN 'int'
            WHEN bool_and({_is_valid_integer_sql("cell.text", "BIGINT")}) THEN 'bigint'
            WHEN bool_and(regexp_full_match(cell.text, '-?[0-9]+([.][0-9]+)?')) THEN 'double'
            ELSE 'string' END AS inferred_type
FROM (FROM cells WHERE line_no = 1) header
LEFT JOIN (FROM cells WHERE line_no != 1 AND text != '') cell USING (file_name, n_columns, column_no)
GROUP BY file_name, column_no, n_columns, header.text"""

PREPARED_ROWS = f"""
SELECT 'train' AS split, {CENSUS_COLUMNS} FROM prepared_train
UNION ALL
SELECT 'test', {CENSUS_COLUMNS} FROM prepared_test"""

EXPORTED_EXAMPLES = f"""
SELECT split, {DENSE_VECTOR} AS features, income_index::BIGINT AS label
FROM (SELECT 'train' AS split, * FROM train_vectors UNION ALL SELECT 'test', * FROM test_vectors)"""
