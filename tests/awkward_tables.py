"""Generate small input tables that combine edge cases: nulls, ties, boundary values and duplicates.

All names, phone numbers and malformed files are synthetic test data.
"""

import csv
import io
import random
from datetime import UTC, date, datetime, timedelta

from casemill.schema import CASE_COLUMNS

PHONES = [f"+2336000000{n:02d}" for n in range(60)]
STORED_PHONES = [
    *PHONES,
    *[PHONES[0]] * 20,
    f" {PHONES[1]} ",
    "",
    " ",
    "N/A",
    *[None] * 8,
]
CUSTOMER_IDS = [*(f"C{n}" for n in range(150)), "", "é", "\U0001f64f", "\uff21", None]
PROFILES = [*(f"P{n}" for n in range(60)), "", "p1", *[None] * 60]
REGIONS = ["Volta Region", "Oti Region", "volta region", "Unknown", "", None]
STATUSES = ["Resolved", "Resolved", "Resolved.", "resolved", "Open", "", None]
NAMES = [
    *(
        "Ama Kofi",
        "Kofi Ama",
        "Ama  Kofi Ama",
        "Ama Koffi",
        "Ama",
        "ama kofi",
        "Yaw Ɔsei",
        "Yaw Osei",
    ),
    *("Unknown", " ", None),
]
CATEGORIES = [
    "complaint_source",
    "nature_of_complaint",
    "reason_for_reversal_request",
    "assign",
    "name_of_cc_rep",
]
BIRTH_DATES = [
    date(2000, 2, 29),
    date(1964, 2, 29),
    date(1900, 1, 1),
    date(1913, 3, 1),
    date(2024, 12, 30),
    None,
]

RAW_DATES = [
    *(
        "2024-12-30",
        "12/30/2024",
        "30/12/2024",
        "30-dec-2024",
        "2024-12-30T23:59:59",
        "\xa02025-01-02 00:00:00\n",
    ),
    *(
        "1/2/2025",
        "2025-01-05",
        "2025-01-05 24:00:00",
        "2025-02-29",
        "13/13/2025",
        "0/1/2025",
        "1677-12-31",
    ),
    *("2261-12-31", "2025-1-5", "5-Jan-2025", "45000", "", None),
]
RAW_CELLS = {
    "number": [
        *(
            "0600000000",
            "600000000",
            "+233 (60) 000-0001",
            "233600000002",
            "0600000059",
            "0700000000",
        ),
        *("n/a", "12", "", None),
    ],
    "name": ["o'neil", " O'NEIL\t", " NaN ", "none", "unknown", "ɔsei-ɛfua", "", None],
    "branch": ["Main", " Main", "MAIN", "", None],
    "region": [
        "volta",
        "VOLTA REG",
        "Western North Region",
        "Ho Region",
        "region",
        "Kumasi",
        "é",
        "\u3000",
        "",
        None,
    ],
    "date_of_birth": RAW_DATES,
    "log_date": RAW_DATES,
    "resolution_date": RAW_DATES,
    "turnaround_time": [
        "4",
        " 4.00 ",
        "+4",
        "-3",
        "-0",
        "2.5",
        "4.",
        "1e3",
        "9" * 18,
        "9" * 19,
        "",
        None,
    ],
    "status": STATUSES,
    "subject": ["urgent", "", None],
    "details_of_complaint": ['3rd call, "again"\r\n\U0001f64f', "", None],
}
OTHER_TEXT = ["a b", "A B ", "x", " ", "", None]

EDGE_CASE_FILES = [
    *(None, "", "\ufeff", "\n\r\n", "NAME", '""', ",,\n,"),
    *("\ufeff\ufeffNAME\nx", '\ufeff"NAME"\nx\n\n\ny', "NAME\n \n"),
    *(
        'NAME\n"cut off',
        'NAME\nst"ray',
        'NAME\n"a"b',
        "NAME\na\rb",
        "NAME\na\r",
        'NAME\n "a"',
    ),
    'NUMBER,number ,,Name,LOGDATE,tat,TURNAROUND TIME\n,0600000001,x,"""",2025-01-01,3,4,extra\n0600000002\n""\n',
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    cases = _generate_case_rows(rng, 900)
    return {
        "case_rows": cases,
        "sheet_files": _generate_sheet_files(rng),
        "client_profiles": [_generate_client(rng) for _ in range(90)],
        "customer_records": [
            _generate_customer(rng, record_id)
            for record_id in rng.sample(range(-50, 10_000), 160)
        ],
        "complaint_records": [
            _generate_complaint(rng, complaint_id)
            for complaint_id in rng.sample(range(-50, 99_000), 1500)
        ],
        "region_reviews": [
            _generate_review(rng, review_id, cases) for review_id in range(400)
        ],
    }


def _generate_case_rows(rng: random.Random, num_rows: int) -> list[dict]:
    cases: list[dict] = []
    for row_id in rng.sample(range(-50, 100 * num_rows), num_rows):
        cells = {
            name: rng.choice(RAW_CELLS.get(name, OTHER_TEXT)) for name in CASE_COLUMNS
        }
        if cases and rng.random() < 0.3:
            mutated_column = rng.choice(CASE_COLUMNS)
            cells = {**rng.choice(cases[:30]), mutated_column: cells[mutated_column]}
        delay = timedelta(
            rng.choice([0, 3, 4, 9]), 900 * rng.randrange(24), rng.choice([0, 0, 1])
        )
        entered_at = (
            datetime(2025, 3, 28, tzinfo=UTC) + delay if rng.random() < 0.95 else None
        )
        sheet = rng.choice(["January", "March", "October", "Unresolved", "unresolved"])
        cases.append(
            {**cells, "row_id": row_id, "sheet": sheet, "entered_at": entered_at}
        )
    return cases


def _generate_sheet_files(rng: random.Random) -> list[dict]:
    contents = list(EDGE_CASE_FILES)
    for _ in range(12):
        columns = rng.sample(CASE_COLUMNS, rng.choice([15, 21]))
        buffer = io.StringIO()
        writer = csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        )
        writer.writerow(
            rng.choice([str.upper, str.title])(f"\t{name.replace('_', '  ')} ")
            for name in columns
        )
        writer.writerows(
            [case[name] for name in columns][: rng.choice([3, 21, 21])]
            for case in _generate_case_rows(rng, 30)
        )
        contents += [buffer.getvalue()] * rng.choice([1, 2])
    sheets = ["May", "May", "March (2)", "Unresolved", "unresolved"]
    return [
        {
            "file_id": file_id,
            "workbook": "desk",
            "sheet": rng.choice(sheets),
            "content": content,
        }
        for file_id, content in zip(
            rng.sample(range(-5, 500), len(contents)), contents, strict=True
        )
    ]


def _generate_review(rng: random.Random, review_id: int, cases: list[dict]) -> dict:
    row_id = rng.choice(cases)["row_id"] + rng.choice([0, 0, 1])
    return {
        "review_id": review_id,
        "row_id": row_id,
        "confirmed_region": rng.choice(REGIONS),
    }


def _generate_client(rng: random.Random) -> dict:
    secondary_phone = rng.choice(
        [rng.choice(STORED_PHONES), "0700000000", f"{PHONES[2]}\t", None, None, None]
    )
    profile_id = rng.choice(PROFILES[:70])
    primary_phone = rng.choice(STORED_PHONES)
    return {
        "profile_id": profile_id,
        "phone_number": primary_phone,
        "phone_number2": secondary_phone,
    }


def _generate_customer(rng: random.Random, record_id: int) -> dict:
    return {
        "record_id": record_id,
        "customer_id": rng.choice([*CUSTOMER_IDS, *["C0", None] * 5]),
        "profile_id": rng.choice(PROFILES),
        "name": rng.choice(NAMES),
        "number": rng.choice(STORED_PHONES),
        "number2": rng.choice([PHONES[3], "", *[None] * 20]),
        "gender": rng.choice(OTHER_TEXT),
        "date_of_birth": rng.choice(BIRTH_DATES),
        "account_type": rng.choice(OTHER_TEXT),
        "branch": rng.choice(RAW_CELLS["branch"]),
    }


def _generate_complaint(rng: random.Random, complaint_id: int) -> dict:
    days_ago = rng.choice(
        [-59, -58, -1, 0, 2, 2, 3, 4, 30, 31, 32, 33, 90, 91, 366, rng.randrange(500)]
    )
    log_date = date(2025, 1, 1) - timedelta(days_ago)
    return {
        "complaint_id": complaint_id,
        "customer_id": rng.choice(
            ["C0", rng.choice(CUSTOMER_IDS), rng.choice(CUSTOMER_IDS)]
        ),
        "profile_id": rng.choice(PROFILES),
        "number": rng.choice(STORED_PHONES),
        "number2": rng.choice(STORED_PHONES),
        "region": rng.choice(REGIONS),
        "subject": rng.choice(["Urgent", "", None]),
        "details_of_complaint": rng.choice(["The App Closes", "", None]),
        "status": rng.choice(STATUSES),
        "log_date": log_date if rng.random() < 0.95 else None,
        "turnaround_time": rng.choice([-3, 0, 1, 24, 25, 72, 73, None]),
        "resolution_date": rng.choice(
            [log_date + timedelta(rng.choice([-2, 0, 1, 2, 30])), None]
        ),
        **{name: rng.choice(["A", "b", "", None]) for name in CATEGORIES},
    }
