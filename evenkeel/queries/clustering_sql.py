"""DuckDB SQL for the ``clustering`` queries."""

from evenkeel import census
from evenkeel.queries.common_sql import CLEANED_FEATURES, comma_join

_RECORDS = (
    f"(SELECT record_id, district_id, {CLEANED_FEATURES}, income FROM census_records)"
)
_ARRIVALS = f"(SELECT DISTINCT arrival_id, record_id, recorded_at, {CLEANED_FEATURES} FROM census_arrivals)"
_IMPUTED_FEATURES = comma_join(
    f"coalesce(own.{name}, modes.{name}) AS {name}" for name in census.FEATURES
)


def _modes_sql(source: str, group: str) -> str:
    joins = "".join(f"""
LEFT JOIN (
  SELECT {group}, first({name} ORDER BY n DESC, {name}) AS {name}
  FROM (SELECT {group}, {name}, count(*) AS n FROM {source} WHERE {name} IS NOT NULL GROUP BY ALL)
  GROUP BY {group}) USING ({group})""" for name in census.FEATURES)
    return f"SELECT * FROM (SELECT {group}, count(*) AS n_rows FROM {source} WHERE {group} NOT NULL GROUP BY ALL) {joins}"


def _assign_prototypes_sql(source: str, key: str) -> str:
    squared_diffs = [
        f"coalesce((own.{name} - centre.{name}) ** 2, 0)"
        for name in census.NUMERIC_FEATURES
    ]
    mismatches = [
        f"if(own.{name} != centre.{name}, gamma, 0)"
        for name in census.CLUSTER_CATEGORICAL
    ]
    return f"""
SELECT own.*, prototype_id, {" + ".join(squared_diffs + mismatches)} AS distance
FROM {source} own, start_prototypes centre
QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY distance, prototype_id) = 1"""


DISTRICT_MODES = _modes_sql(_RECORDS, "district_id")

RECORDS_IMPUTED_BY_DISTRICT = f"""
SELECT record_id, district_id, {_IMPUTED_FEATURES}, income
FROM {_RECORDS} own LEFT JOIN ({DISTRICT_MODES}) modes USING (district_id)"""

NEAREST_PROTOTYPES = f"SELECT record_id, prototype_id, distance FROM ({_assign_prototypes_sql(_RECORDS, 'record_id')})"

_N_IMPUTED = " + ".join(
    f"(own.{name} IS NULL AND modes.{name} IS NOT NULL)::INT"
    for name in census.FEATURES
)
IMPUTED_ARRIVALS_WITH_TIMESTAMP = f"""
WITH members AS MATERIALIZED ({_assign_prototypes_sql(_RECORDS, "record_id")})
SELECT arrival_id, record_id, recorded_at, prototype_id, {_N_IMPUTED} AS n_filled, {_IMPUTED_FEATURES}
FROM ({_assign_prototypes_sql(_ARRIVALS, "arrival_id")}) own
LEFT JOIN ({_modes_sql("members", "prototype_id")}) modes USING (prototype_id)"""

IMPUTED_ARRIVALS = (
    f"SELECT * EXCLUDE (recorded_at) FROM ({IMPUTED_ARRIVALS_WITH_TIMESTAMP})"
)

_CATEGORICAL_COLUMNS = comma_join(census.CLUSTER_CATEGORICAL)
_SUPPORT = " + ".join(
    f"count(*) OVER (PARTITION BY {name})" for name in census.CLUSTER_CATEGORICAL
)
_HAMMING_DISTANCE = " + ".join(
    f"(own.{name} != seed.{name})::INT" for name in census.CLUSTER_CATEGORICAL
)
_SUBSEQUENT_SEED_CTES = comma_join(f"""
seeds_{n} AS MATERIALIZED (
  FROM seeds_{n - 1}
  UNION ALL
  (SELECT {n}, * EXCLUDE (merit)
   FROM (SELECT *, support * (SELECT min({_HAMMING_DISTANCE}) FROM seeds_{n - 1} seed) AS merit FROM candidates own)
   WHERE merit > 0 ORDER BY merit DESC, record_id LIMIT 1))""" for n in range(2, 6))
DENSITY_SEEDS = f"""
WITH candidates AS MATERIALIZED (
  SELECT record_id, {_SUPPORT} AS support, support / (5 * count(*) OVER ()) AS density, {_CATEGORICAL_COLUMNS}
  FROM {_RECORDS} WHERE {" AND ".join(f"{name} IS NOT NULL" for name in census.CLUSTER_CATEGORICAL)}),
seeds_1 AS MATERIALIZED (SELECT 1 AS seed_no, * FROM candidates ORDER BY support DESC, record_id LIMIT 1),
{_SUBSEQUENT_SEED_CTES}
SELECT seed_no, record_id, density, {_CATEGORICAL_COLUMNS} FROM seeds_5"""
