"""DuckDB SQL for the ``encoding`` queries."""

from collections.abc import Sequence

from evenkeel import census
from evenkeel.queries.common_sql import DENSE_VECTOR, comma_join, union_all

_INDEXED_COLUMNS = [*census.CATEGORICAL_FEATURES, census.TARGET]


def _all_not_null_sql(columns: Sequence[str]) -> str:
    return " AND ".join(f"{name} IS NOT NULL" for name in columns)


def _category_index_sql(name: str) -> str:
    return f"(list_position({name}_values, {name}) - 1)"


def _scaled(name: str) -> str:
    return f"if({name}_min = {name}_max, 0.5, ({name}::DOUBLE - {name}_min) / ({name}_max::DOUBLE - {name}_min))"


def _feature_vector_sql(category_slice: str) -> str:
    one_hot_exprs = [
        f"list_transform({name}_values{category_slice}, lambda value: (value IS NOT DISTINCT FROM {name})::DOUBLE)"
        for name in census.CATEGORICAL_FEATURES
    ]
    return f"flatten([[{comma_join(map(_scaled, census.NUMERIC_FEATURES))}], {comma_join(one_hot_exprs)}])"


_BOUNDS = comma_join(
    f"min({name}) AS {name}_min, max({name}) AS {name}_max"
    for name in census.NUMERIC_FEATURES
)
_VOCABULARIES = comma_join(
    f"""
  (SELECT coalesce(list({name} ORDER BY n DESC, {name}), [])
   FROM (SELECT {name}, count(*) AS n FROM train GROUP BY ALL)) AS {name}_values"""
    for name in _INDEXED_COLUMNS
)
_ENCODER_CTES = f"""
WITH train AS MATERIALIZED (FROM prepared_train WHERE {_all_not_null_sql(census.FEATURES)}),
encoder AS MATERIALIZED (SELECT count(*) AS n_train, {_BOUNDS}, {_VOCABULARIES} FROM train),
complete AS (
  FROM (SELECT 'train' AS split, * FROM prepared_train UNION ALL SELECT 'test', * FROM prepared_test), encoder
  WHERE {_all_not_null_sql(census.FEATURES)}),
accepted AS (FROM complete WHERE {_all_not_null_sql([_category_index_sql(name) for name in _INDEXED_COLUMNS])})"""

CATEGORY_RANKS = _ENCODER_CTES + union_all(f"""
SELECT '{name}' AS column_name, {name} AS category, count(*) AS n_rows,
       (row_number() OVER (ORDER BY count(*) DESC, {name}) - 1)::INT AS category_index
FROM train GROUP BY {name}""" for name in _INDEXED_COLUMNS)

INDEXED_ROWS = f"""{_ENCODER_CTES}
SELECT split, record_id, [{comma_join(map(_category_index_sql, census.CATEGORICAL_FEATURES))}] AS category_indexes,
       {_category_index_sql(census.TARGET)}::BIGINT AS label
FROM accepted"""

_N_NUMERIC = len(census.NUMERIC_FEATURES)
ONE_HOT_ROWS = f"""{_ENCODER_CTES}
SELECT split, record_id, len(indicators)::INT AS width,
       list_filter(range(len(indicators)), lambda slot: indicators[slot + 1] = 1)::INT[] AS hot_slots
FROM (SELECT split, record_id, {_feature_vector_sql("[:-2]")}[{_N_NUMERIC + 1}:] AS indicators FROM accepted)"""

SCALED_ROWS = f"""{_ENCODER_CTES}
SELECT split, record_id, {comma_join(f"{_scaled(name)} AS {name}" for name in census.NUMERIC_FEATURES)}
FROM complete WHERE n_train > 0"""

ENCODED_ROWS = f"""{_ENCODER_CTES}
SELECT split, record_id, {_feature_vector_sql("[:-2]")} AS features, {_category_index_sql(census.TARGET)}::BIGINT AS label FROM accepted"""

_N_UNKNOWN = " + ".join(
    f"({_category_index_sql(name)} IS NULL)::INT"
    for name in census.CATEGORICAL_FEATURES
)
ENCODED_ARRIVALS = f"""{_ENCODER_CTES}
SELECT arrival_id, {_feature_vector_sql("")} AS features, {_N_UNKNOWN} AS n_unknown
FROM (SELECT DISTINCT * FROM census_arrivals), encoder
WHERE {_all_not_null_sql(census.NUMERIC_FEATURES)}"""

_NUMERIC_SLOTS = comma_join(
    f"{{column_name: '{name}', category: NULL::VARCHAR, train_min: {name}_min, train_max: {name}_max}}"
    for name in census.NUMERIC_FEATURES
)
_CATEGORICAL_SLOTS = comma_join(
    f"""list_transform({name}_values[:-2],
        lambda value: {{column_name: '{name}', category: value, train_min: NULL::INT, train_max: NULL::INT}})"""
    for name in census.CATEGORICAL_FEATURES
)
SLOT_METADATA = f"""{_ENCODER_CTES}
SELECT (generate_subscripts(slots, 1) - 1)::INT AS slot, unnest(slots, recursive := true)
FROM (SELECT flatten([[{_NUMERIC_SLOTS}], {_CATEGORICAL_SLOTS}]) AS slots FROM encoder)"""


def _is_unseen_sql(name: str) -> str:
    out_of_range = f"n_train = 0 OR {name} NOT BETWEEN {name}_min AND {name}_max"
    return (
        out_of_range
        if name in census.NUMERIC_FEATURES
        else f"{_category_index_sql(name)} IS NULL"
    )


UNSEEN_TEST_VALUES = _ENCODER_CTES + union_all(f"""
SELECT '{name}' AS column_name, count(*) - count({name}) AS n_null,
       count({name}) FILTER ({_is_unseen_sql(name)}) AS n_novel_rows,
       count(DISTINCT {name}) FILTER ({_is_unseen_sql(name)}) AS n_novel_values
FROM prepared_test, encoder""" for name in census.FEATURES)

DENSE_EXAMPLES = f"SELECT example_id, {DENSE_VECTOR} AS features, income_index::BIGINT AS label FROM train_vectors"
