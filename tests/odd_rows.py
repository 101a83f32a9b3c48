"""Add edge-case rows to the source tables: nulls, ties, duplicates, boundary values and malformed lines.

All names and malformed lines here are synthetic test data.
"""

import random
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from starsmelt import schemas

IDS = [None, -7, 0, 1, 2, 3, 4, 5, 6, 7, 8, 9, 2**62]
CUSTOMER_NUMBERS = [
    None,
    "",
    " ",
    "K1",
    " K1\r",
    "k1",
    "K2",
    "K\n3",
    "K4",
    "K5\t",
    "\xa0K6",
]
NAMES = [
    None,
    "",
    " ",
    "Ann",
    "ann ",
    "Anne",
    "Anné",
    "An\nn",
    "Ann\r",
    "𝒜nn",
    "￮nn",
    'A "n", n',
    "A" * 2000,
]
CODES = [None, "", "M", " m ", "M\r", "\tM", "S", "s", "F", "f ", "R ", "t", "X", "n/a"]
DATES = [
    None,
    date(1, 1, 1),
    date(2020, 2, 29),
    date(2024, 12, 31),
    date(2025, 1, 1),
    date(2025, 1, 2),
]
BIRTH_DATES = [*DATES, date(1923, 12, 31), date(1924, 1, 1), *[date(1980, 5, 5)] * 8]
PRODUCT_KEYS = [
    None,
    "",
    "AB",
    "AB-CD-",
    "AB-CD-P1",
    "AB_CD-P1",
    "AB-CD+P1",
    "XY-ZZ-P1",
    " AB-CD-P2",
    "AB-CD-P2",
]
PRODUCT_NUMBERS = [
    None,
    "",
    " ",
    "P1",
    " P1\r",
    "p1",
    "P2",
    "-P2",
    "P|3",
    "𝒜",
    "￮",
    "AL-APSW-S",
]
START_TIMESTAMPS = [
    None,
    datetime(2022, 1, 1),
    datetime(2022, 1, 1, 13, 30),
    datetime(2022, 1, 2),
    datetime(2024, 3, 1),
]
INT_DATES = [
    None,
    0,
    -20220101,
    5489,
    202201011,
    20230229,
    20221301,
    20220100,
    *[20220101, 20220131, 20240229] * 4,
]
DUE_DATES = [*INT_DATES, 18991231, 19000101, 20500101, 20500102, 99991231, -(2**31)]
TEXT_DATES = [
    None,
    "",
    "0000-00-00",
    "0000-01-01",
    "0001-01-01",
    "2025-1-1",
    " 2025-01-01",
    "2025-01-01\n",
]
TEXT_DATES += [
    "+2025-01-01",
    "2025-02-29",
    "2025-01-01 10:00",
    "1582-10-10",
    *["2024-02-29", "2025-03-31"] * 5,
]
AMOUNTS = [
    None,
    *map(
        Decimal,
        [
            "0",
            "0.01",
            "0.49",
            "0.50",
            "2.50",
            "-2.50",
            "25",
            "-25",
            "50",
            "70",
            "99999999.99",
        ],
    ),
]

VALUES_BY_COLUMN = {
    "cst_id": IDS,
    "cst_key": CUSTOMER_NUMBERS,
    "cst_firstname": NAMES,
    "cst_lastname": [None, "", " Lee ", *["Lee"] * 6, "LEE", "Le"],
    "cst_marital_status": CODES,
    "cst_gndr": CODES,
    "cst_create_date": DATES,
    "prd_id": [*IDS, *range(10, 40)],
    "prd_key": [*PRODUCT_KEYS, "NV-AL-AL-APSW-S"],
    "prd_nm": NAMES,
    "prd_cost": [None, -1, 0, 1, 7, 100_000],
    "prd_line": CODES,
    "prd_start_dt": START_TIMESTAMPS,
    "prd_end_dt": START_TIMESTAMPS,
    "sls_ord_num": [None, "", " \r", " X1", *[f"X{number}" for number in range(25)]],
    "sls_prd_key": PRODUCT_NUMBERS,
    "sls_cust_id": [*IDS, 99],
    "sls_order_dt": INT_DATES,
    "sls_ship_dt": INT_DATES,
    "sls_due_dt": DUE_DATES,
    "sls_sales": AMOUNTS,
    "sls_quantity": [None, -2, 0, 1, 2, 2, 3, 99_999],
    "sls_price": AMOUNTS,
    "cid": [
        *CUSTOMER_NUMBERS,
        "NAS",
        "NASK1",
        "nasK2",
        "NASNASK4",
        "NAS K4",
        "K-1",
        "-K-4-",
        "K–2",
    ],
    "bdate": BIRTH_DATES,
    "gen": [*CODES, "female", " MALE", "Male\r", "\rF", "missing"],
    "cntry": [
        None,
        "",
        " ",
        "\r",
        "DE",
        "de",
        " US ",
        "US",
        "usa\r",
        "U.S.",
        "GERMANY",
        "n/a",
        "\tDE",
    ],
    "id": [
        None,
        "",
        "AB",
        "AB_CD",
        " AB_CD\r",
        *[f"QQ_{number:02}" for number in range(12)],
    ],
    "cat": [None, "", " Gear", "Gear\r", "Ge\nar"],
    "subcat": [None, "Tents ", "n/a"],
    "maintenance": [None, "", "Yes\r", "yes", "No \r"],
}

RAW_FIELDS = [
    "",
    '""',
    " ",
    "1",
    "-1",
    "007",
    "+1",
    " 1",
    "1 ",
    "1.5",
    "1.50",
    "1.505",
    ".5",
    "1e3",
    "2147483648",
]
RAW_FIELDS += [
    "100000000",
    "9" * 20,
    "20240229",
    "2024-02-29",
    "2023-02-29",
    "2/29/2024",
    "13/1/2024",
    "2024-2-9",
]
RAW_FIELDS += [
    "0000-00-00",
    "0000-01-01",
    '"2"',
    '"a,b"',
    '"a\tb"',
    '"say ""hi"""',
    '"x\r"',
    "x\ry",
    "\\N",
    "#",
    "K1",
    "１",
]


def _generate_edge_case_records(
    schema: pa.Schema, count: int, rng: random.Random
) -> list[dict]:
    def sample_value(field: pa.Field) -> object:
        is_text_date = field.name in schemas.SALES_DATES and not pa.types.is_integer(
            field.type
        )
        return rng.choice(TEXT_DATES if is_text_date else VALUES_BY_COLUMN[field.name])

    records = [
        {field.name: sample_value(field) for field in schema} for _ in range(count)
    ]
    return [*records, *rng.choices(records, k=count // 5), dict.fromkeys(schema.names)]


def _generate_edge_case_lines(separator: str, rng: random.Random) -> list[dict]:
    records = []
    for extract_name, schema in schemas.BRONZE.items():
        lines = [
            separator.join(schema.names),
            "",
            "\r",
            "\r\r",
            " ",
            separator * (len(schema) - 1),
        ]
        for _ in range(60):
            num_fields = len(schema) + rng.choice([-1, 0, 0, 0, 0, 1])
            lines.append(
                separator.join(rng.choices(RAW_FIELDS, k=num_fields))
                + rng.choice(["", "\r"])
            )
        rng.shuffle(lines)
        records += [
            {
                "file_name": f"odd/{extract_name}",
                "line_no": line_no,
                "extract_name": extract_name,
                "line_text": line,
            }
            for line_no, line in enumerate(lines, start=1)
        ]
    return records


def write_tables_with_edge_cases(
    source_dir: Path, target_dir: Path, seed: int = 1
) -> None:
    """Copy every source table to ``target_dir`` with edge-case rows appended."""
    rng = random.Random(seed)
    separators = {schemas.CSV_ARCHIVE: ",", schemas.TSV_ARCHIVE: "\t"}
    for name in schemas.SOURCES:
        table = pq.read_table(source_dir / f"{name}.parquet")
        if name in separators:
            edge_case_records = _generate_edge_case_lines(separators[name], rng)
        else:
            edge_case_records = _generate_edge_case_records(
                table.schema,
                600 if "sales" in name else 60 if "crm" in name else 25,
                rng,
            )
        combined_table = pa.concat_tables(
            [table, pa.Table.from_pylist(edge_case_records, table.schema)]
        )
        pq.write_table(combined_table, target_dir / f"{name}.parquet")
