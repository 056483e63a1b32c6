"""Generate a small dataset of synthetic and deliberately corrupted rows for edge-case tests.

Values are sampled from short lists so that ties, duplicates and all-null groups are common.
"""

import csv
import hashlib
import io
import math
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

from tests.builders import HEADER, utc_timestamp, write_data_dir
from tillhouse import schema

PRODUCT_LINE_NAMES = [
    "Food",
    "food",
    "Food ",
    "Café",
    "Café",
    'Pans 12" and up',
    "a|b",
    "Two\nlines",
    "ALL",
]
BRANCH_CODES = ["A", "a", "B", "C", "D", "ALL", "\U0001f6d2", "Ａ"]
AMOUNTS = [
    21.0,
    21.0,
    1.005,
    -1.005,
    0.00005,
    2.67495,
    0.0,
    40215733.5,
    None,
    math.nan,
    -math.inf,
]
DATES = ["1/5/2023", "2023-01-05", "12/31/2042", "2/30/2023", "3/1/2000"]
TIMES = [
    "13:08",
    "1:08:00 PM",
    "12:00 AM",
    "0:30 AM",
    "24:00",
    "9:60",
    "13:08\n",
    "",
    None,
]

# (key, code, city, valid_from, valid_to, is_current). A moves twice in one day, returning to its
# first city; B has two current rows; C has none; one version starts exactly at the rollback cutoff.
CUTOFF = datetime(2023, 10, 1, tzinfo=UTC)
BRANCH_VERSIONS = [
    (1, "A", "Northport", utc_timestamp(1, year=2022), utc_timestamp(2, year=2023), 0),
    (
        2,
        "A",
        "Southport",
        utc_timestamp(2, year=2023),
        utc_timestamp(2, year=2023) + timedelta(hours=9),
        0,
    ),
    (9, "A", "Northport", utc_timestamp(2, year=2023) + timedelta(hours=9), None, 1),
    (3, "a", " Northport", utc_timestamp(6, year=2023), None, 1),
    (5, "B", "Eastvale", utc_timestamp(1, year=2022), None, 1),
    (4, "B", "Westvale", utc_timestamp(3, year=2022), None, 1),
    (6, "C", "Eastvale", utc_timestamp(1, year=2022), utc_timestamp(11, year=2023), 2),
    (7, "ALL", "Upper, Tarn", utc_timestamp(1, year=2022), CUTOFF, 0),
    (8, "ALL", "Lower\r\nTarn", CUTOFF, None, 1),
    (20, "\U0001f6d2", "Eastvale", utc_timestamp(1, year=2022), None, 1),
    (21, "Ａ", "Eastvale", utc_timestamp(1, year=2022), None, 1),
]


def write_edge_case_data(data_dir: Path, seed: int = 7) -> str:
    rng = random.Random(seed)
    feed = _generate_feed(rng)
    facts = [_random_fact(rng, index) for index in range(260)] + _generate_resent_facts(
        feed
    )
    versions = [
        dict(zip(schema.BRANCHES.columns, version)) for version in BRANCH_VERSIONS
    ]
    return write_data_dir(
        data_dir,
        {
            schema.PRODUCT_LINES: [
                {"product_line_key": 3 * key, "product_line_name": name}
                for key, name in enumerate(PRODUCT_LINE_NAMES[1:])
            ],
            schema.BRANCHES: versions,
            schema.FACTS: facts,
            schema.BRONZE: _generate_bronze_rows(rng, facts),
            schema.FEED: feed,
            schema.LANDING_ARCHIVE: _generate_landing_files(rng, feed),
            schema.MIGRATED_BRANCHES: _corrupt_rows(rng, versions * 3, schema.BRANCHES),
            schema.MIGRATED_FACTS: _corrupt_rows(rng, facts, schema.FACTS)
            + [
                {"txn_date": text}
                for text in ("1/5/2023", "abcd-ef-gh", "", "2023-01-0\n")
            ],
        },
    )


def _random_measures(rng: random.Random) -> dict:
    base_date = rng.choice([date(2022, 1, 25), date(2023, 1, 25), date(2023, 9, 25)])
    return {
        "invoice_id": rng.choice([f"I-{rng.randrange(25)}", "I-1", "I-1 ", "", None]),
        "txn_date": base_date + timedelta(days=rng.choice([0, 0, 7, 8, 15, 28, 29])),
        "txn_time": rng.choice(TIMES + ["13:08"] * 9),
        "unit_price": rng.choice(
            [10.0, 10.005, 10.00504, 0.00004, -1.0, math.nan, None]
        ),
        "quantity": rng.choice([2, 2, 2, 7, 0, -1, 10**12, None]),
        "total": rng.choice(AMOUNTS),
        "gross_income": rng.choice(AMOUNTS),
        "cogs": rng.choice([20.0, 20.0, 20.2, math.inf, None]),
        "rating": rng.choice([0.0, 10.0, 7.5, 10.5, -1.0, math.nan, None]),
        "payment": rng.choice(["Cash", "cash", "Unknown", "", ' a,"b"\r\nc\\', None]),
        "customer_type": rng.choice(
            ["Member", "Normal", "Member", "Normal", "Unknown", None]
        ),
    }


def _random_fact(rng: random.Random, index: int) -> dict:
    return {
        "sales_key": (index - 100) * 300_007,
        "row_hash": hashlib.sha256(str(index).encode()).hexdigest(),
        "product_line_key": rng.choice([0, 0, 0, 3, 6, 9, 12, 15, 18, 21, 999]),
        "branch_key": rng.choice(
            [1, 9, 9, 9, 999] + [version[0] for version in BRANCH_VERSIONS]
        ),
        "loaded_at": rng.choice(
            [
                utc_timestamp(2, year=2022),
                utc_timestamp(2, 2, 2023),
                CUTOFF,
                utc_timestamp(12, year=2023),
            ]
        ),
        **_random_measures(rng),
    }


def _generate_bronze_rows(rng: random.Random, facts: list[dict]) -> list[dict]:
    city_by_branch = {
        "A": "Southport",
        "B": "Westvale",
        "C": "Eastvale",
        "a": " Northport",
        "D": None,
    }
    rows = []
    for index in range(60):
        branch = rng.choice([*city_by_branch, None])
        rows.append(
            {
                **_random_measures(rng),
                "row_hash": facts[index]["row_hash"] if index < 20 else f"new-{index}",
                "branch": branch,
                "city": rng.choice(
                    [city_by_branch.get(branch, "Nowhere")] * 3 + [None]
                ),
                "product_line": rng.choice([*PRODUCT_LINE_NAMES, None]),
                "extracted_at": rng.choice([utc_timestamp(1), utc_timestamp(2)]),
                **({"txn_date": None} if rng.random() < 0.1 else {}),
            }
        )
    return rows


def _generate_feed(rng: random.Random) -> list[dict]:
    """Generate seven batches with overlapping sales; three have one data quality issue each."""
    sales = [
        {
            "invoice_id": f"F-{index}",
            "branch": rng.choice([*BRANCH_CODES, "A", "D", "NA", None]),
            "product_line": rng.choice([*PRODUCT_LINE_NAMES, "null"]),
            "txn_date": rng.choice(DATES),
            "total": rng.choice(
                ["21", " 2.1e1 ", "1.005", "-1.005", "5e-4", "1e7", "12d", ""]
            ),
        }
        for index in range(70)
    ]
    record_ids = iter(rng.sample(range(-(2**21), 2**22), 400))
    rows = []
    for month in range(3, 10):
        city_by_branch = {
            code: rng.choice(["Northport", "Eastvale", "N/A"]) for code in BRANCH_CODES
        }
        city_by_branch["D"] = "Dunmere" if month > 6 else ""
        batch = [
            {
                **sale,
                "city": city_by_branch.get(sale["branch"]),
                "quantity": rng.choice(["2", "2.0", "+3", "0", "two", " ", "nan"]),
                "rating": rng.choice(["7", "7.00001", "11", "1e999", "?", None]),
            }
            for sale in rng.sample(sales, 30)
        ]
        batch += {
            4: [batch[0], {**batch[0], "rating": "1"}],
            6: [{"quantity": "7.5"}],
            8: [{"city": "Northport"}, {"city": "northport"}],
        }.get(month, [])
        rows += [
            {**row, "delivered_at": utc_timestamp(month), "record_id": next(record_ids)}
            for row in batch
        ]
    return rows


def _generate_resent_facts(feed: list[dict]) -> list[dict]:
    """Generate already-loaded facts whose row hashes match some of the feed records."""
    hash_inputs = {
        f"{row['invoice_id']}|{row['branch']}|{row['product_line']}|2023-01-05|13:08|21.0"
        for row in feed
        if row.get("total") in ("21", " 2.1e1 ")
        and row["txn_date"] in ("1/5/2023", "2023-01-05")
    }
    return [
        {
            "sales_key": 10**12 + index,
            "row_hash": hashlib.sha256(hash_input.encode()).hexdigest(),
        }
        for index, hash_input in enumerate(sorted(hash_inputs))
    ]


def _generate_landing_files(rng: random.Random, feed: list[dict]) -> list[dict]:
    """Generate CSV exports of feed batches in several dialects, plus unreadable files."""
    files = []
    for month in range(3, 8):
        columns = rng.sample(list(zip(schema.RECORD_COLUMNS, HEADER.split(","))), 17)
        buffer = io.StringIO()
        writer = csv.writer(
            buffer,
            quoting=csv.QUOTE_ALL if month == 5 else csv.QUOTE_MINIMAL,
            lineterminator="\n" if month == 3 else "\r\n",
        )
        writer.writerows([[], [header for _, header in columns] + ["Till\nnote", ""]])
        for row in feed:
            if row["delivered_at"] == utc_timestamp(month):
                extra_fields = rng.choice([[], ['"\r\n\r\n",\\'], ["", ""]])
                writer.writerow(
                    [row.get(column, "4") for column, _ in columns] + extra_fields
                )
        files.append(
            (
                f"export {month}/a+b/100% é.csv",
                utc_timestamp(month),
                "﻿" + buffer.getvalue(),
            )
        )
        files.append((f"export {month}/head.csv", utc_timestamp(month), HEADER))
    unreadable_files = {
        "empty/sales.csv": "",
        "blank/sales.csv": "\r\n\n",
        "long/sales.csv": HEADER + "\nI-1\n" + "," * 17,
        "doubled/sales.csv": HEADER + ",Sales\nI-1",
        "drifted/sales.csv": HEADER.replace("Rating", "Rating ") + "\nI-1",
        "none/SALES.CSV": HEADER + "\nI-1",
        "tie/b.csv": HEADER + "\nI-2",
        "tie/a.csv": HEADER + "\nI-3",
    }
    files += [(path, utc_timestamp(3), text) for path, text in unreadable_files.items()]
    return [dict(zip(schema.LANDING_ARCHIVE.columns, file)) for file in files]


def _corrupt_rows(
    rng: random.Random, rows: list[dict], table: schema.Table
) -> list[dict]:
    """Resample rows with replacement and set a random column to null in about half of them."""
    return [
        {**row, rng.choice(table.columns): None} if rng.random() < 0.5 else row
        for row in rng.choices(rows, k=len(rows))
    ]
