"""A full set of small input tables sampled from edge cases: nulls, ties, boundaries, duplicates, malformed documents.

All text is synthetic, and the corrupted values are intentional.
"""

import csv
import io
import json
import math
import random
from datetime import datetime, timedelta

from riskloom.functions.fields import CATEGORIES
from riskloom.schemas import FIELDS
from tests.building import days_ago, make_report

NAMES = [
    "Alder Works",
    "ALDER WORKS",
    "Ombrivane Tessark Freight",
    ' Birch, "B" ',
    "Éclair",
    "éclair",
    "ΟΔΟΣ",
    "😀",
    "ｚ",
    "",
]
TEXTS = [None, "", "a\r\nb", "a\rb", 'say "hi", \\n', " edge ", "null", "\\N", "#1"]
COUNTRIES = [None, None, "", "ALL", "United States", "united states", "Österreich"]
RAW_VALUES = {
    "event_id": [None, "", "N/A", "0", "TBD", "tbd", "A1", " A1\t", "a1", "B2", "C3"],
    "company_name": [
        *[
            "Alder Works",
            "alder  works, Inc.",
            "Alder\u00a0Works Pvt. Ltd.",
            "Alder Work",
            "Alder Worms",
            "Alder Wor",
        ],
        *[
            "Co",
            "Берёза",
            "null",
            "Birch ,",
            ",Birch",
            "Caféco",
            "Birch_co",
            "Birch Co Ltd",
            " , ",
            None,
        ],
    ],
    "category": [
        "cyber",
        "Cyber_Security",
        " cyber - security ",
        "FRAUD",
        "fraud",
        "fraud",
        "Data-Leak",
        "cybr",
        None,
    ],
    "severity": ["1", "2", "+3", "04", " 5\u2003", "5", "3", "1", "4.0", None],
    "confidence": [
        "0",
        "1.",
        ".5",
        "5e-1",
        "0.125",
        "+0.99",
        "0.00025",
        "1e-400",
        "0.7",
        "0.8",
        "0.5d",
        "NaN",
    ],
    "published_at": [
        *[
            "2025-06-24t00:00:00z",
            "2025-6-23 23:59:59",
            "2025/06/01 0:0",
            "31-5-2025",
            "MAY  1, 2025",
            "30 jun 2025",
        ],
        *[
            "March 31, 2025",
            "1-1-1969",
            "2031-01-01 00:00:00",
            "27-06-2025",
            "31-02-2025",
            "2025-06-01",
        ],
        *["9-1-0001", "9999-12-30 23:59:59"],
    ],
    "country": [
        None,
        "none",
        ".",
        "U.S.",
        "u s a",
        "GUINEA-BISSAU",
        "côte d'ivoire",
        "austria",
        "Jappan",
        "n/a",
    ],
    "source": [None, " ", "Wire", " Wire ", "WIRE", "Post", "Écho"],
    "description": [
        None,
        "",
        "!!!",
        "! !",
        "a - b",
        "a-b",
        "A B",
        "a b c d e",
        "e d c b a f",
        "a b c d",
        "x\ny",
        "Шум",
    ],
}


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate edge-case rows for every input table."""
    rng = random.Random(seed)
    pick = rng.choice

    def random_timestamp() -> datetime:
        day = pick([-400, -3, 0, 1, 3, 6, 6, 7, 7, 8, 9, 12, 14, 29, 30, 31, 61, 181])
        return days_ago(day) + pick(
            [timedelta(), timedelta(), timedelta(microseconds=-1), timedelta(hours=12)]
        )

    def random_arrival_time() -> datetime:
        return days_ago(pick([1, 3, 5, 30, 30.5, 61])) + timedelta(
            microseconds=pick([0, 0, 1])
        )

    def make_raw_record() -> dict:
        return {name: pick(values) for name, values in RAW_VALUES.items()}

    def make_typed_record() -> dict:
        return {
            "event_id": pick(TEXTS),
            "company_name": pick([pick(NAMES), f"Firm {rng.randrange(60)}"]),
            "category": pick([*CATEGORIES, "supply_chain", "SUPPLY_CHAIN", ""]),
            "severity": rng.randint(1, 5),
            "confidence": pick(
                [
                    0.0,
                    1.0,
                    1.0,
                    0.25,
                    0.249,
                    0.4,
                    0.5,
                    0.7,
                    0.875,
                    0.10025,
                    0.33375,
                    1e-9,
                ]
            ),
            "published_at": random_timestamp(),
            "country": pick(COUNTRIES),
            "source": pick(TEXTS),
            "description": pick(TEXTS),
        }

    def make_json_elements() -> list:
        overrides = {
            "severity": pick([4, 4.0, True]),
            "confidence": pick([1, 0.25]),
            "meta": {"source": "inner"},
        }
        malformed = [
            None,
            17,
            [],
            [make_raw_record()],
            "gone",
            json.dumps(make_raw_record()),
            {},
        ]
        return [
            pick(
                [
                    make_raw_record(),
                    make_raw_record(),
                    make_raw_record() | overrides,
                    pick(malformed),
                ]
            )
            for _ in range(rng.randrange(6))
        ]

    def make_response_body() -> str | None:
        envelope = {
            "total": pick([7, 7, None, "7", 7.5]),
            "has_more": pick([True] * 12 + [False, None, "true", 1]),
            "results": pick(
                [make_json_elements()] * 8 + [None, "[1]", make_raw_record()]
            ),
        }
        valid = json.dumps(envelope, indent=pick([None, 1]))
        return pick(
            [valid] * 20
            + [
                None,
                "",
                "{}",
                "null",
                f"[{valid}]",
                valid[:-1],
                valid + "]",
                valid + valid,
            ]
        )

    def make_csv_content() -> str | None:
        header = rng.sample([*FIELDS, "desk", "source", "Country"], pick([12, 12, 10]))
        buffer = io.StringIO()
        writer = csv.writer(
            buffer,
            lineterminator=pick(["\n", "\r\n"]),
            quoting=pick([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
        )
        writer.writerow(header)
        for _ in range(rng.randrange(15)):
            cells = [make_raw_record().get(name, "other") for name in header]
            writer.writerow(pick([cells] * 5 + [cells[:-2], [*cells, "surplus"], []]))
        return pick(
            [buffer.getvalue()] * 6 + [buffer.getvalue().rstrip("\r\n"), None, ""]
        )

    def make_snapshot_content() -> str | None:
        valid = json.dumps(make_json_elements(), indent=2)
        return pick(
            [valid] * 8 + [None, "", valid[:-1], json.dumps(make_raw_record()), "null"]
        )

    changes = [
        make_typed_record()
        | {
            "change_id": change_id,
            "incident_no": rng.randrange(380, 420),
            "changed_at": days_ago(pick([0, 0.5])),
        }
        | {"change_type": pick(["upsert", "upsert", "delete", "DELETE", None])}
        | pick(
            [
                {},
                {},
                {},
                {"severity": 6},
                {"confidence": math.nan},
                {"company_name": None},
                {"company_name": "New"},
            ]
        )
        for change_id in range(80)
    ]
    files = [
        {
            "file_name": "drop.csv",
            "delivered_at": random_arrival_time(),
            "content": make_csv_content(),
        }
        for _ in range(25)
    ]
    company_names = [
        *NAMES,
        None,
        "Unknown",
        *[f"Firm {number}" for number in range(20)],
    ]
    return {
        "raw_reports": [
            {
                "report_id": report_id,
                "feed": pick(["api", "api", "csv", "csv", "API"]),
                "received_at": random_arrival_time(),
                **make_raw_record(),
            }
            for report_id in rng.sample(range(-500, 500), 600)
        ]
        + [make_report(report_id=2**63 - 1, description="Wholly unheard wording")],
        "incidents": [
            make_typed_record() | {"stored_at": random_timestamp()} for _ in range(400)
        ]
        + [
            make_typed_record()
            | {"stored_at": random_timestamp(), "published_at": datetime(year, 1, 9)}
            for year in (1, 1582, 1969, 9999)
        ],
        "incident_changes": changes + changes[:20],
        "api_responses": [
            {
                "pull_id": rng.randrange(20),
                "page": rng.randrange(6),
                "attempt": pick([1, 1, 2, 3, 4, 5]),
                "requested_at": random_arrival_time(),
                "http_status": pick([200] * 6 + [503, None]),
                "body": make_response_body(),
            }
            for _ in range(330)
        ],
        "csv_files": files + files[:6],
        "json_snapshots": [
            {"saved_at": random_arrival_time(), "content": make_snapshot_content()}
            for _ in range(25)
        ],
        "watchlists": [{"list_id": 99}]
        + [
            {
                "list_id": rng.randrange(12),
                "company_name": pick(company_names),
                "alert_score": pick(
                    [None, math.nan, math.inf, -5.0, 0.0, 40.0, 59.999, 60.001, 100.0]
                ),
            }
            for _ in range(90)
        ],
        "company_renames": [
            {
                "old_name": pick(company_names),
                "new_name": pick(company_names),
                "decided_at": random_arrival_time(),
            }
            for _ in range(60)
        ],
        "name_reviews": [
            {
                "queued_at": random_arrival_time(),
                "name_a": pick(company_names),
                "name_b": pick(company_names),
                "same_company": pick([0, 1, 2, None]),
            }
            for _ in range(80)
        ],
        "saved_searches": [
            {
                "route": pick(["companies", "events", "events", "Events", None]),
                "company": pick([None, None, None, "alder works", "οδος", ""]),
                "category": pick([None, None, "Supply_Chain", ""]),
                "country": pick([None, *COUNTRIES]),
                "risk_level": pick([None, None, "low", "Medium", "HIGH", ""]),
                "min_score": pick([None, None, 0.0, 40.0, 40.0, 101.0, math.nan]),
                "start_at": pick([None, None, days_ago(30)]),
                "end_at": pick([None, days_ago(7)]),
                "row_limit": pick([None, None, 0, 1, 3]),
            }
            for _ in range(150)
        ],
        "alias_rules": [
            {
                "field_name": pick(["category", "country", "country", "Country", None]),
                "spelling": pick(
                    [
                        None,
                        "",
                        "data_leak",
                        " DATA  LEAK",
                        "cyber",
                        "u.s",
                        "n/a",
                        "Austria",
                    ]
                ),
                "canonical": pick([None, "cybersecurity", "financial", " Elsewhere"]),
            }
            for _ in range(60)
        ],
    }
