"""Corrupted census tables with extra nulls, edge-case strings, extreme numbers and hot keys (a third of all rows).

All edge-case values here are synthetic test data.
"""

import random

import pyarrow as pa
import pyarrow.parquet as pq

from evenkeel import census

FIXED_TABLES = ["grid_candidates", "start_prototypes"]
EDGE_CASE_STRINGS = [
    *[
        "",
        " ",
        "?",
        " ?",
        "NA",
        "None",
        "null",
        "\\N",
        "#note",
        "${path}",
        "it's",
        "a,b",
        'say "hi"',
        '"',
        '""',
        "\\",
    ],
    *[
        '\\"',
        "two\nlines",
        "cr\rlf\r\n",
        "\ttab ",
        "caf\u00e9",
        "cafe\u0301",
        "\uff5e",
        "\U0001f600",
        "\ufeffmark",
    ],
]
VALID_LINE = "39,Company-staff,164888,Basic-1,7,Unwed,Builder,Head,Group-D,M,0,0,38,Velmora,<=50K"
EDGE_CASE_AGES = [
    *[
        "",
        '""',
        "?",
        '"?"',
        "-0",
        "-7",
        "+7",
        "0" * 30 + "52",
        '"41"',
        " 41",
        "41 ",
        "4O",
        "1e3",
        "37.5",
        "37.",
        ".5",
    ],
    *[
        "2147483647",
        "2147483648",
        "-2147483648",
        "-2147483649",
        "9" * 19,
        "\u0664\u0661",
        "41\u2028",
        "-",
        "1_000",
    ],
]
EDGE_CASE_OCCUPATIONS = [
    '"a,b"',
    '"a""b"',
    '""""',
    'a"b',
    '"a"b',
    ' "a"',
    '"a" ',
    '"a',
    '"a""',
    "a\\",
    '"a\\"',
]
LONG_OCCUPATIONS = ['"x"' + "y" * 9000, '"' + 'x""' * 9000 + '"']
EDGE_CASE_LINES = [
    *[
        "",
        " ",
        "," * 14,
        "," * 15,
        VALID_LINE + ",",
        VALID_LINE + ".",
        VALID_LINE.rpartition(",")[0],
    ],
    *[VALID_LINE.replace("39", age, 1) for age in EDGE_CASE_AGES],
    *[
        VALID_LINE.replace("Builder", occupation)
        for occupation in EDGE_CASE_OCCUPATIONS + LONG_OCCUPATIONS
    ],
]


def _corrupt_features(rows, rng):
    for row in rows:
        for name in census.FEATURES:
            if name not in ("age", "race") and rng.random() < 0.01:
                row[name] = None
        if rng.random() < 0.25:
            row[rng.choice(["workclass", "education", "occupation"])] = rng.choice(
                EDGE_CASE_STRINGS
            )
        if rng.random() < 0.01:
            row["capital_loss"] = rng.choice([-(2**31), 2**31 - 1])
    return rows


def _lines(rows, rng):
    for i, text in enumerate(EDGE_CASE_LINES):
        for file_name, line_no, line in [
            (f"odd_{i}.csv", 1, rows[0]["line_text"]),
            (f"odd_{i}.csv", 2, text),
        ]:
            rows.append(
                rows[0]
                | {
                    "line_id": -len(rows),
                    "file_name": file_name,
                    "line_no": line_no,
                    "line_text": line,
                }
            )
        rows.append(
            rows[0]
            | {
                "line_id": -len(rows),
                "file_name": f"odd_header_{i}.csv",
                "line_text": text,
            }
        )
        rows.append(
            rows[1]
            | {"line_id": -len(rows), "file_name": "no_header.csv", "line_no": i + 2}
        )
    return rows


def _corrupt_records(rows, rng):
    for row in rows[::3]:
        row["district_id"] = 1
    return _corrupt_features(rows, rng)


def _corrupt_arrivals(rows, rng):
    rows = _corrupt_features(
        list({row["arrival_id"]: row for row in rows}.values()), rng
    )
    for row in rows[::3]:
        row.update(
            record_id=rng.choice([1, 1, 1, 2]),
            recorded_at=rng.choice([None, rows[1]["sent_at"]]),
        )
    for row in rows[1::30]:
        row.update(record_id=3, recorded_at=None)
    return rows + [rows[2]] * 200


def _vectors(rows, rng):
    for row in rows[::15]:
        row.update(slots=rows[1]["slots"], vals=rows[1]["vals"], income_index=1.0)
    rows[2].update(slots=[], vals=[])
    rows[3].update(slots=[0, rows[3]["width"] - 1], vals=[5e-324, 0.1 + 0.2])
    return rows


def _corrupt_model_scores(rows, rng):
    edge_case_probabilities = [
        None,
        [],
        [0.5],
        [0.5, None],
        [0.0, float("nan")],
        [0.0, 1.5],
        [1.0, -0.0],
        [0.1, 0.7, 0.2],
    ]
    for row in rows:
        if rng.random() < 0.1:
            row["probability"] = rng.choice(edge_case_probabilities)
        if rng.random() < 0.05:
            row.update(
                rng.choice(
                    [
                        {"label": 2},
                        {"split": "Train"},
                        {"model_name": "Tree", "label": 1},
                    ]
                )
            )
    for row in rows[::7]:
        row["record_id"] = 1
    return rows


def _corrupt_fold_scores(rows, rng):
    for row in rows:
        if row["candidate_id"] % 7 == 0 and row["score"]:
            row["score"] = row["score"] * 40 - 20
    return (
        rows
        + [row | {"candidate_id": row["candidate_id"] + 1000} for row in rows[:200]]
        + [rows[0]] * 1000
    )


def _corrupt_embeddings(rows, rng):
    valid_embedding = rows[0]["embedding"]
    invalid_embeddings = [None, [], valid_embedding[1:], [*valid_embedding, 0.0]]
    invalid_embeddings += [
        [value, *valid_embedding[1:]] for value in (None, float("nan"), float("inf"))
    ]
    for row, embedding in zip(rows[1:], invalid_embeddings):
        row["embedding"] = embedding
    for row, label in zip(rows[20:], [None, 77, -3, -3]):
        row["label"] = label
    return rows


CORRUPTORS_BY_TABLE = {
    "census_lines": _lines,
    "census_records": _corrupt_records,
    "census_arrivals": _corrupt_arrivals,
    "prepared_train": _corrupt_features,
    "prepared_test": _corrupt_features,
    "train_vectors": _vectors,
    "test_vectors": _vectors,
    "model_scores": _corrupt_model_scores,
    "fold_scores": _corrupt_fold_scores,
    "embeddings": _corrupt_embeddings,
}


def write_corrupted_tables(source_dir, target_dir):
    rng = random.Random(7)
    for name in [*CORRUPTORS_BY_TABLE, *FIXED_TABLES]:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        rows = (
            CORRUPTORS_BY_TABLE[name](table.to_pylist(), rng)
            if name in CORRUPTORS_BY_TABLE
            else table.to_pylist()
        )
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), f"{target_dir}/{name}.parquet"
        )


def write_empty_tables(source_dir, target_dir):
    for name in [*CORRUPTORS_BY_TABLE, *FIXED_TABLES]:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        pq.write_table(
            table.slice(0, 0) if name in CORRUPTORS_BY_TABLE else table,
            f"{target_dir}/{name}.parquet",
        )
