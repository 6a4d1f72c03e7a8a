"""Small edge-case tables with frequent key collisions and a wide range of dirty data.

All names, numbers and corrupt files are synthetic.
"""

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from sheetfold.learning.matching import PROFILE_FIELDS
from sheetfold.schema import FIELDS, KEY_FIELDS
from tests.support.workbooks import archive, build_raw_workbook, workbook

NBSP = "\N{NO-BREAK SPACE}"
WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"
ORDER_IDS = [f"T{n}" for n in range(70)] + [
    "t1",
    "T2 ",
    "007",
    "7",
    "00",
    " ",
    "-",
    "N/A",
    "--",
]
FIRST_NAMES = f"ada| ADA\t|Adda|bo|{NBSP}Cy|mary ann|Mary|stone|éLO|Elo".split("|")
LAST_NAMES = [
    "Stone",
    f"STONE{WIDE_SPACE}",
    "stne",
    "ann frost",
    "Frost",
    "ada",
    " NA",
    "Жук",
]
MISSING_NAMES = [None, None, " ", "NA", ""]
DATES = [
    *[
        "2021-03-04",
        "3/4/2021",
        " 2021-03-04 99:99:99",
        "2021-03-08",
        "03/15/2021",
        "2021-04-02",
    ],
    *[
        "2021-02-30",
        "1899-12-31",
        "1900-01-01",
        "2021-3-4",
        "13/1/2021",
        "soon",
        "2021-03-04\n",
    ],
]
FREE_TEXT = [
    "x",
    "y",
    "None",
    "none",
    "=1+1",
    'a\r\n"b" <c> & d',
    "\x01_x0041_",
    "🙂",
    "w" * 30_000,
]
VALUES_BY_FIELD = {
    "collection_date": DATES,
    "test_date": DATES,
    "date_of_birth": [
        "1990-01-02",
        "1/2/1990",
        "1990-01-02",
        "1985-05-05",
        "555-010-0001",
        "n/a",
    ],
    "test_result": [
        "Positive",
        " positive ",
        "Negative",
        "NEGATIVE",
        "Invalid",
        "?",
        "nan",
    ],
    "test_location": ["North", "north", "North ", "a/b%c", "..", "Зал", "unassigned"],
    "phone": [f"555-010-{n:04}" for n in range(60)]
    + ["(555) 010-0001", "555-0100", "a@b"],
    "email": ["a@b.example", "a@@b", "@b", "12345"],
    "zip": ["00501", "501", "none"],
    "street_1": [f"{n} Elm St" for n in range(25)] + ["none"],
    "patient_id": [f"P{n}" for n in range(150)] + ["none"] * 30,
    "ins_id": [f"P{n}" for n in range(400)],
}

# Timestamps at the boundaries of days, loads and the result-matching window.
_START = datetime(2021, 3, 30, tzinfo=UTC)
_TICK = timedelta(microseconds=1)
TIMESTAMPS = [
    _START + timedelta(days=d) - t * _TICK
    for d in (-14, 0, 1, 2, 16, 70)
    for t in (0, 1)
]

_TIME = pa.timestamp("us", "UTC")
_TEXTS = pa.list_(pa.string())
_PROFILE_TYPE = pa.struct(dict.fromkeys(PROFILE_FIELDS, pa.string()))
_COLUMN_TYPES = {
    **dict.fromkeys(
        "sheet_seq row_no sheet_index line_no list_id entry_id".split(), pa.int64()
    ),
    **dict.fromkeys(["received_at", "requested_at", "queued_at"], _TIME),
    **{
        "headers": _TEXTS,
        "cells": _TEXTS,
        "file_bytes": pa.binary(),
        "same_person": pa.bool_(),
    },
    **{"pair_id": pa.int64(), "record_a": _PROFILE_TYPE, "record_b": _PROFILE_TYPE},
}
_SOURCE_COLUMNS = {
    "order_manifests": "order_id first_name last_name test_location collection_date phone notes",
    "lab_results": "tube_number outcome run_date test_site instrument",
    "patient_rosters": "surname forename birth_date mobile email campus remarks",
}
_SOURCE_FIELDS = {
    "order_manifests": _SOURCE_COLUMNS["order_manifests"],
    "lab_results": "order_id test_result test_date test_location notes",
    "patient_rosters": "last_name first_name date_of_birth phone email school notes",
}
TABLE_COLUMNS = {
    "intake_records": f"sheet_seq row_no received_at {' '.join(FIELDS)}",
    "sheet_rows": "file_path sheet_index sheet_name row_no received_at headers cells",
    "workbook_files": "file_path received_at file_bytes",
    "column_catalogs": "catalog_name line_no line_text",
    "name_requests": "list_id line_no requested_at line_text",
    "reviewed_pairs": "pair_id queued_at record_a record_b same_person",
    **{
        name: f"entry_id received_at {columns}"
        for name, columns in _SOURCE_COLUMNS.items()
    },
}


def table(name: str, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table from rows using the named table's schema."""
    schema = pa.schema(
        {
            field: _COLUMN_TYPES.get(field, pa.string())
            for field in TABLE_COLUMNS[name].split()
        }
    )
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every table to a directory as Parquet; tables not provided are written empty."""
    for name in TABLE_COLUMNS:
        pq.write_table(
            table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def catalog_lines() -> list[tuple]:
    """Return rows for a standard catalog (two headers per field), a revised one and an invalid one."""
    markers = ["tube-number", *[field.replace("_", "-") for field in FIELDS[1:]]]
    catalogs = {
        "standard": [f"{m}: {f.upper()},\t{f} " for m, f in zip(markers, FIELDS)],
        "revised": [
            "last-name: Family, last_name",
            "",
            "first-name:Given, first_name, FIRST_NAME, LAST_NAME",
            "tube-number: It's `No.` ${1}\\, ORDER_ID, order_id",
            "no colon here",
            "Phone: Tel, phone, email",
            "phone: tel, PHONE, email: ignored",
            "row-no: Notes,, Notes",
        ],
        "_draft 1+1%": [" a: X, Y", ":", "a: X", "  ", "b: X", "a: Z", "c: W,", "d"],
    }
    return [
        (name, 2 * i + 1, line)
        for name, lines in catalogs.items()
        for i, line in enumerate(lines)
    ]


def _value(rng: random.Random, field: str) -> str | None:
    if field == "order_id":
        return rng.choice([None, None, "PENDING", *rng.choices(ORDER_IDS, k=3)])
    if field in ("first_name", "last_name"):
        return rng.choice(
            MISSING_NAMES + (FIRST_NAMES if field == "first_name" else LAST_NAMES)
        )
    if field in VALUES_BY_FIELD:
        return rng.choice(VALUES_BY_FIELD[field]) if rng.random() < 0.4 else None
    return rng.choice(FREE_TEXT) if rng.random() < 0.03 else None


def _generate_records(rng: random.Random) -> list[tuple]:
    sheets = [
        [
            [_value(rng, field) for field in FIELDS]
            for _ in range(rng.choice([1, 4, 10, 40]))
        ]
        for _ in range(30)
    ]
    sheets += [
        sheet[rng.choice([0, 0, 1, 2, 3]) :] for sheet in rng.choices(sheets[:8], k=16)
    ]
    rng.shuffle(sheets)
    # Add one roster twice, shifting the copy's patient IDs down a row to simulate a paste error.
    for row_offset in (0, 1):
        people = [
            {
                "first_name": first_name,
                "last_name": "Pasted",
                "patient_id": f"Q{i - row_offset}",
            }
            for i, first_name in enumerate("ABCDE")
        ]
        sheets.append([list(map(person.get, FIELDS)) for person in people])
    rows = []
    for sheet_index, sheet in enumerate(sheets):
        received_times = rng.choices(TIMESTAMPS, k=2)
        rows += [
            (7 * sheet_index - 20, i + 2, rng.choice(received_times), *row)
            for i, row in enumerate(sheet)
        ]
    return rng.sample(rows, len(rows))


def _generate_sheet(rng: random.Random) -> list[list[str | None]]:
    fields = rng.sample(
        [*KEY_FIELDS, *rng.choices([*KEY_FIELDS, *VALUES_BY_FIELD], k=7)], 9
    )
    header_variants = [[f, f.upper()] * 7 + [f"{f} ", "Notes", None] for f in fields]
    rows = [[rng.choice(variants) for variants in header_variants]]
    for _ in range(rng.choice([0, 3, 15])):
        cells = [_value(rng, field) for field in fields] + ["beyond"]
        rows.append(cells[: rng.choice([0, 5, 9, 9, 9, 10])])
    return [["A title"], [], *rows, rows[0]] if rng.random() < 0.2 else rows


def _entries(rng: random.Random, fields: str) -> list[tuple]:
    entries = [
        (
            i - 5,
            rng.choice(TIMESTAMPS),
            *[_value(rng, field) for field in fields.split()],
        )
        for i in range(150)
    ]
    return rng.sample(entries + entries[:20], 170)


def generate_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every table, keyed by table name."""
    rng = random.Random(seed)
    folders = ["", "a/", "a b/", "a/_old/", ".hidden/", "B [1]/100%/", "é:#?/"]
    workbooks = {
        f"{rng.choice(folders)}{rng.choice(['', '_', '~$'])}{i}.xlsx": (
            rng.choice(TIMESTAMPS),
            [_generate_sheet(rng) for _ in range(rng.randint(1, 3))],
        )
        for i in range(25)
    }
    files = [
        (path, received_at, workbook(*sheets))
        for path, (received_at, sheets) in workbooks.items()
    ]
    workbook_bytes = files[0][2]
    edge_case_files = {
        **dict.fromkeys(
            ["copy.xlsx", "z/copy.xlsx", "upper.XLSX", "old.xlsx.bak"], workbook_bytes
        ),
        **{"empty.xlsx": b"", "a/empty.xlsx": b"", "cut.xlsx": workbook_bytes[:200]},
        "memo.xlsx": archive({"memo.xml": "<memo/>"}),
        "half.xlsx": build_raw_workbook(
            {"Good": "<row/><row><c><v>1</v></c></row>", "Bad": "<row>"}
        ),
    }
    names = [f"{first} {last}" for first in FIRST_NAMES for last in LAST_NAMES]
    request_lines = rng.choices(names, k=40) + [
        "",
        "\t",
        "solo",
        "Stone  Ada",
        "ada ston",
        "No Body",
    ]

    def generate_profile():
        return {field: _value(rng, field) for field in PROFILE_FIELDS}

    return {
        "intake_records": _generate_records(rng),
        "sheet_rows": [
            (
                path,
                sheet_index,
                f"Tab {sheet_index}",
                row_no,
                received_at,
                sheet[0],
                cells,
            )
            for path, (received_at, sheets) in workbooks.items()
            for sheet_index, sheet in enumerate(sheets)
            for row_no, cells in enumerate(sheet[1:], start=2)
        ],
        "workbook_files": files
        + [
            (path, rng.choice(TIMESTAMPS), content)
            for path, content in edge_case_files.items()
        ],
        "column_catalogs": catalog_lines(),
        "name_requests": [
            (rng.randint(-1, 3), i + 1, rng.choice(TIMESTAMPS), line)
            for i, line in enumerate(request_lines)
        ],
        "reviewed_pairs": [
            (
                pair_id,
                rng.choice(TIMESTAMPS),
                generate_profile(),
                generate_profile(),
                rng.choice([True, False, None]),
            )
            for pair_id in range(60)
        ],
        **{name: _entries(rng, fields) for name, fields in _SOURCE_FIELDS.items()},
    }
