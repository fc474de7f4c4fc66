"""Synthetic input tables for the tests. No row describes a real person, site or calculator."""

import random
from datetime import datetime, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from cohortline.study.kidney import COLUMNS
from cohortline.study.row_rules import DOMAINS
from cohortline.study.tables import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}

# Values at and adjacent to every rule threshold.
_BOUNDARY_VALUES = {
    "age": [29.9, 30, 40, 50, 60],
    "weekly_km": [0, 0, 0, -0.0, 0.1, 19.99, 20, 39.99, 40, -1],
    "run_years": [3, 4, 11, -1, -5, 2.5],
    "sleep_hrs": [6.99, 7],
    "stress_score": [6.99, 7],
    "sugar_g": [100, 100.01],
    "fiber_g": [14.99, 15],
    "bmi": [18.49, 18.5, 24.99, 25, 29.99, 30],
    "sbp": [129.9, 130],
    "dbp": [79.9, 80],
}
_SCORES = [
    0.0,
    0.07,
    0.1999,
    0.2,
    0.29,
    0.4499,
    0.45,
    0.5,
    0.57,
    1.0,
    -1.0,
    35.0,
    nan,
    inf,
    None,
]
_SCORERS = ["alpha", "alpha", "alpha", "Alpha ", "beta", "émile", "😀", "ｚ", ""]
_TIMES = [
    datetime(2024, 12, 31, 23, 59),
    datetime(2025, 1, 1),
    datetime(2025, 3, 1, 0, 30),
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 10, 31, 23, 30),
]
# Synthetic, deliberately malformed or borderline field values.
_EDGE_CASE_FIELDS = [
    *[
        "",
        " ",
        "NA",
        "nan",
        "NaN",
        "NULL",
        " null\t",
        "nana",
        "n a",
        "none",
        "-nan",
        "\r",
    ],
    *[
        "+1",
        "-0",
        "007",
        "1.",
        ".85",
        "1e0",
        "1E+2",
        "1e",
        ".",
        "-",
        "1 1",
        "1.2.3",
        "\t1\r",
    ],
    *[
        "2147483647",
        "2147483648",
        "-2147483648",
        "-2147483649",
        "1e308",
        "1e309",
        "1e-400",
    ],
    *[
        "1d",
        "1f",
        "0x1",
        "Infinity",
        "inf",
        '"1"',
        "１",
        "1;2",
        "70kg",
        "1\n",
        " 1",
        "1_0",
    ],
]


def arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named table's schema. Missing columns are null."""
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in SCHEMAS[name].items()}
    )
    return pa.Table.from_pylist(rows, schema)


def write_tables(base_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write each input table as a single-file Parquet directory; omitted tables are empty."""
    for name in SCHEMAS:
        append_table_file(base_dir, name, tables.get(name, []))
    return str(base_dir)


def append_table_file(base_dir: Path | str, name: str, rows: list[dict]) -> None:
    """Append rows to a table as a new Parquet file."""
    table_dir = Path(base_dir) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        arrow_table(name, rows),
        table_dir / f"{len(list(table_dir.iterdir())):04}.parquet",
    )


def _generate_record(rng: random.Random, dirt: float) -> dict:
    record = {}
    for name, dtype in COLUMNS.items():
        domain = DOMAINS[name]
        if rng.random() < dirt:
            dirty_values = (
                [None, 9, -1]
                if dtype == "int"
                else [None, nan, inf, -inf, 0, -3, 2 * domain.high]
            )
            record[name] = rng.choice(dirty_values)
        elif name in _BOUNDARY_VALUES and rng.random() < 0.6:
            record[name] = rng.choice(_BOUNDARY_VALUES[name])
        elif domain.whole:
            record[name] = rng.randint(int(domain.low), int(domain.high))
        else:
            in_range_value = round(rng.uniform(domain.low, domain.high), 1)
            record[name] = rng.choice([domain.low, domain.high, *[in_range_value] * 8])
    return record


def _generate_lines(rng: random.Random) -> list[str | None]:
    header = ",".join(COLUMNS)
    lines = [
        None,
        "",
        " \t\r",
        "\n",
        ",",
        header,
        header.upper(),
        " Age ",
        "ages,1",
        "," * 26,
    ]
    for edge_case in _EDGE_CASE_FIELDS:
        for index in (0, 1, 22, 26):
            fields = [str(value) for value in _generate_record(rng, dirt=0).values()]
            fields[index] = edge_case
            lines.append(",".join(fields))
    line = lines[10]
    return [*lines, line, line + ",", line[:40], line.replace(",", ";"), line * 200]


def generate_adversarial_tables(
    seed: int = 1, size: int = 400
) -> dict[str, list[dict]]:
    """Generate small tables with boundary values, nulls, ties, duplicates and key skew.

    One hot key accounts for about a third of the rows.
    """
    rng = random.Random(seed)
    ids = [-(2**63), 2**63 - 1, 0, *rng.sample(range(-(10**12), 10**12), size - 3)]
    unmatched_ids = [rng.randrange(10**13, 10**14) for _ in range(size // 5)]

    def sample_site_id():
        return 7 if rng.random() < 1 / 3 else rng.choice([None, -1, *range(12)])

    def sample_subject_id():
        return ids[5] if rng.random() < 1 / 3 else rng.choice(ids + unmatched_ids)

    def with_duplicates(rows):
        duplicated = (
            rows + rng.choices(rows, k=len(rows) // 5) + [rows[0]] * (len(rows) // 2)
        )
        return rng.sample(duplicated, len(duplicated))

    def make_update(update_id):
        recorded_at = rng.choice(_TIMES)
        withdrawn = rng.random() < 0.2
        delay = timedelta(
            hours=rng.choice([0, 167, 168, 9000]), minutes=rng.choice([0, 0, 1])
        )
        keys = {
            "update_id": update_id,
            "subject_id": sample_subject_id(),
            "site_id": sample_site_id(),
        }
        metadata = {
            "recorded_at": recorded_at,
            "received_at": recorded_at + delay,
            "withdrawn": withdrawn,
        }
        return keys | metadata | ({} if withdrawn else _generate_record(rng, dirt=0.05))

    def make_score(score_id):
        value = rng.choice(_SCORES) if rng.random() < 0.6 else rng.random()
        keys = {
            "score_id": score_id,
            "subject_id": sample_subject_id(),
            "scorer": rng.choice(_SCORERS),
        }
        return keys | {"scored_at": rng.choice(_TIMES), "score": value}

    def make_screening(screening_id):
        extras = ("waist_base", "dbp_base", "diabetes_offset", "ckd_offset")
        values = {
            name: rng.choice([None, nan, inf, *[rng.gauss(0, 2)] * 9])
            for name in extras
        }
        return {
            "screening_id": screening_id,
            **_generate_record(rng, dirt=0.05),
            **values,
        }

    subjects = [
        {
            "subject_id": key,
            "site_id": sample_site_id(),
            "recorded_at": rng.choice([None, *_TIMES]),
        }
        | _generate_record(rng, dirt=0.03)
        for key in ids
    ]
    degenerate_scores = [
        {
            "score_id": 10**6 + 2 * index + offset,
            "subject_id": row["subject_id"],
            "scorer": name,
        }
        | {"scored_at": _TIMES[0], "score": value}
        for index, row in enumerate(subjects[:40])
        for offset, name, value in [
            (0, "constant", 0.5),
            (1, "cases only", rng.random()),
        ]
        if name == "constant" or row["ckd_risk"] == 1
    ]
    areas = [None, "North", "north", "South"]
    return {
        "subjects": subjects,
        "subject_updates": with_duplicates([make_update(n) for n in range(-20, size)]),
        "outside_scores": with_duplicates(
            [make_score(n) for n in range(-20, 5 * size)] + degenerate_scores
        ),
        "screenings": [make_screening(n) for n in range(size)],
        "intake_lines": [
            {
                "line_id": index,
                "file_name": "made_up.csv",
                "line_no": index + 1,
                "raw_line": line,
            }
            for index, line in enumerate(_generate_lines(rng))
        ],
        "sites": [
            {
                "site_id": key,
                "site_name": rng.choice([None, "Twin"]),
                "area": areas[key % 4],
            }
            for key in range(2, 15)
        ],
    }
