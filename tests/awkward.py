"""Small test tables sampled from a few edge-case values, so ties, gaps and boundaries are common.

All data here, including the malformed strings, is synthetic.
"""

import json
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from cupel.schemas import CHECK_NAMES, REVIEW_FIELDS, SNAPSHOT
from cupel.sources.tables import TABLE_SCHEMAS
from tests.rows import make_arrow_table

# Clocks in New York skip from 02:00 to 03:00 on this day.
DST_TRANSITION = datetime(2025, 3, 9, 2, 30)

APPS = ["a_pf"] * 6 + [
    "my_app_pj",
    "two words_pf",
    "a+b 5%_pj",
    "[é]_pf",
    "x_pfj",
    "a_PF",
]
TIMESTAMPS = [
    *("2025-04-01T09:00:00", "2025-04-01T09:00:00Z", "2025-04-01T09:10:00"),
    *("2025-04-01T09:20:00.000001", "2025-04-01T09:25:00.5Z", "2025-03-25T10:00:00"),
    *("2025-03-31T10:00:00", "2025-03-09T02:30:00", "1969-12-31T23:59:59.999999"),
    *("2031-01-01T00:00:00", "2025-02-30T10:00:00", "2025-04-01T24:00:00", ""),
    *("2025-04-01T09:00:00\n", "2025-04-01T09:00:00.1234567", "01/04/2025 09:00"),
]
COMMENTS = ["Ótimo app"] * 5 + [
    "otimo app",
    "ótimo",
    "zero",
    "Não abre — ﬁm…",
    "😡",
    "",
    " \t\n",
]
NORMALIZED_COMMENTS = [
    "OTIMO APP",
    "OTIMO",
    "NAO ABRE -- FIM...",
    "TRAVA TRAVA MUITO",
    "MUITO LENTO",
    "",
    "OK",
]
RATINGS = [1.0, 1.0, 1.5, 2.0, 3.0, 4.7, 5.0, 5.0, 10.0, -1.0, 0.0]
VALID_NUMBERS = [
    *("1.0", "1", "2", "1.5", "4.5", "5.0", "5.0", "5"),
    *(" 5 ", "05.", "+3", "-2.6", ".9", "10.0"),
]
INVALID_NUMBERS = [
    "",
    ".",
    "NaN",
    "4,5",
    "2e1",
    "five",
    "٥",
    "5\n",
    "2147483648",
    "-2147483648.5",
]
STORED_DATES = [
    "20250203",
    "20250209",
    "20250230",
    "20250310",
    "20250401",
    "20250405",
    "",
    "1/4",
]
SEGMENT_LISTS = [
    None,
    [],
    [None],
    ["pj", "pf", "pj"],
    ["", "pf", None],
    ["UNKNOWN_CLIENT"],
]
PAYLOADS = [
    *(
        None,
        "",
        " ",
        "{}",
        " {}\n",
        "[]",
        "null",
        "7",
        '"text"',
        "{",
        '{"a": 1} x',
        "{}{}",
    ),
    *(
        '{"a": 1}, {"b": 2}',
        '{"a": 1}]',
        "{'a': 1}",
        '{"a": 1, "a": 2}',
        '{"a": 01}',
        "{a: 1}",
    ),
]


class _DataGenerator(Random):
    def maybe(self, values: list, null_share: float = 0.08):
        return None if self.random() < null_share else self.choice(values)

    def review(self, null_share: float, **choices: list) -> dict:
        choices = {
            "customer_id": ["", "0", "p3", *(f"c{n}" for n in range(3))] * 2
            + [str(self.random())],
            "cpf": ["hot"] * 12 + ["", " p1", *(f"p{n}" for n in range(22))],
            "app": APPS,
            "rating": VALID_NUMBERS * 3 + INVALID_NUMBERS,
            "timestamp": TIMESTAMPS,
            "comment": NORMALIZED_COMMENTS,
            "app_version": [
                "1.9.2",
                "1.10.0",
                "01.10.0",
                "2.0.0",
                "v2.0.0",
                "1.0",
                "2.0.0\n",
            ],
            "os_version": ["14", "14", ""],
            "os": ["Android", " android ", "iOS", "ALL"],
        } | choices
        id_field = {"id": self.maybe([f"r{n}" for n in range(70)])}
        return id_field | {
            name: self.maybe(values, null_share) for name, values in choices.items()
        }

    def history(self, previous_rows: list[dict]) -> list | None:
        candidates = [*previous_rows, self.review(0.3), None]
        entries = [self.choice(candidates) for _ in range(self.randrange(5))]
        snapshots = [
            entry and {f: entry.get(f) for f in SNAPSHOT.names} for entry in entries
        ]
        return self.maybe([snapshots])


def _generate_bronze_rows(rng: _DataGenerator) -> list[dict]:
    cpfs = ["hot"] * 15 + [f"p{n}" for n in range(34)]
    rows = []
    for _ in range(350):
        day = rng.choice([1, 1, 2, 3, 4, 6, 7])
        delay_days = rng.choice([0, 0, 0, 2]) if day > 2 else 0
        bronze_fields = {
            "app": rng.choice(APPS),
            "age": rng.maybe(VALID_NUMBERS),
            "votes_count": rng.maybe([-1, 0, 3, 3, 9]),
            "odate": f"2025040{day}",
            "landed_at": rng.choice(
                [datetime(2025, 4, day + delay_days, 10)] * 9 + [DST_TRANSITION]
            ),
        }
        rows.append(
            rng.review(0.1, cpf=cpfs, rating=RATINGS, comment=COMMENTS) | bronze_fields
        )
    edited_rows = [row | {"comment": rng.choice(COMMENTS)} for row in rows[:40]]
    redelivered_rows = [row | {"odate": "20250407"} for row in rows[40:70]]
    invalid_date_rows = [
        row | {"odate": rng.choice(["", "202504011"])} for row in rows[70:80]
    ]
    return rows + rows[:20] + edited_rows + redelivered_rows + invalid_date_rows


def _generate_zone_rows(
    rng: _DataGenerator, count: int, null_share: float
) -> list[dict]:
    rows_by_key: dict[tuple, dict] = {}
    for _ in range(count):
        row = rng.review(null_share)
        same_cpf_rows = [
            other for other in rows_by_key.values() if other["cpf"] == row["cpf"]
        ]
        if same_cpf_rows and rng.random() < 0.4:
            row = rng.choice(same_cpf_rows) | rng.choice(
                [{}, {"rating": row["rating"]}]
            )
        row |= {
            "odate": rng.choice(STORED_DATES),
            "segmento": rng.maybe(["pf", "pj"], 0.3),
            "historical_data": rng.history(same_cpf_rows),
        }
        rows_by_key[row["id"], row["odate"]] = row
    return list(rows_by_key.values())


def _make_published_duplicates(bronze_rows: list[dict]) -> list[dict]:
    """Build silver rows that duplicate some bronze rows, with the rating formatted differently."""
    complete_rows = (
        row
        for row in bronze_rows
        if None not in [row[f] for f in ("id", *REVIEW_FIELDS)]
    )
    rows_by_id = {
        row["id"]: row for row in complete_rows if row["comment"] == "Ótimo app"
    }
    return [
        row
        | {"rating": f"{row['rating']:g}", "comment": "OTIMO APP", "odate": "20250331"}
        for row in list(rows_by_id.values())[:12]
    ]


def _generate_legacy_rows(rng: _DataGenerator) -> list[dict]:
    numbers = VALID_NUMBERS + INVALID_NUMBERS
    rows: list[dict] = []
    for _ in range(60):
        history = rng.maybe([[rng.history(rows[-2:]) for _ in range(rng.randrange(4))]])
        legacy_fields = {
            "odate": rng.choice(["20250101", "20250131"]),
            "historical_data": history,
        }
        rows.append(
            rng.review(0.1, age=numbers, votes_count=numbers, segmento=["pf"])
            | legacy_fields
        )
    return rows + rows[:5]


def _generate_file_inventory(rng: _DataGenerator) -> list[dict]:
    apps = [
        "a_pf",
        "a%20b_pj",
        "a+b_pf",
        "cr%C3%A9dito_pj",
        "bad%zz_pf",
        "bad%C3_pf",
        "x_PF",
        "",
    ]
    date_dirs = [
        f"odate={d}" for d in ("20250201", "20250408", "20250230", "2025-04-01", "")
    ] + ["x"]
    name_templates = [
        "{}.parquet",
        "_{}.parquet",
        ".{}.parquet.crc",
        "deep/{}.parquet",
        "odate=20250301/{}",
    ]
    paths = [
        "odate=20250201/first.parquet",
        "a_pf/odate=20250201",
        "b_pf/odate=20250201/c.parquet",
    ]
    paths += [
        f"/raw/{rng.choice(apps)}/{rng.choice(date_dirs)}/{rng.choice(name_templates).format(n)}"
        for n in range(200)
    ]
    modified_times = [datetime(2025, 2, 1, 23, 59), DST_TRANSITION]
    return [
        {
            "file_path": path,
            "size_bytes": rng.choice([0, 7, 7]),
            "modified_at": rng.choice(modified_times),
        }
        for path in paths
    ]


def _generate_timestamp(rng: _DataGenerator) -> datetime:
    return DST_TRANSITION + timedelta(
        days=rng.choice([0, 0, 1, 2]),
        minutes=30 * rng.randrange(-3, 3),
        microseconds=rng.choice([0, 0, 1, 999_999]),
    )


def _generate_runs(rng: _DataGenerator) -> list[dict]:
    counts = [0, 0, 50, 100, 100, 200, 1000]
    check_results = [
        {"message": 'Não há "nulos"\n\\', "status": True, "code": 200},
        {"message": "", "status": False, "code": 400},
        {"message": None, "status": None, "code": None},
    ]
    rows = []
    for run_id in rng.sample(range(1000), 200):
        started_at = _generate_timestamp(rng)
        duration_seconds = rng.maybe([-1, 0, 0.299999, 0.3, 30, 61.5, 900, 74040])
        rows.append(
            {
                "run_id": run_id,
                "application_id": f"application_{run_id // 2}",
                "job": rng.choice(["busy"] * 12 + ["calm"] * 6 + [f"once{run_id}"]),
                "env": rng.choice(["prod", "prod", "prod", "pre"]),
                "odate": rng.choice(
                    ["20250101", "20250102", "20250230", "20250407", "20250408"]
                ),
                "started_at": started_at,
                "ended_at": (
                    None
                    if duration_seconds is None
                    else started_at + timedelta(seconds=duration_seconds)
                ),
                "valid_count": rng.maybe(counts),
                "invalid_count": rng.maybe(counts[:3]),
                "segments": rng.choice(SEGMENT_LISTS),
                "validation_results": rng.maybe(
                    [{n: rng.maybe(check_results) for n in CHECK_NAMES}]
                ),
            }
        )
    return rows


def _generate_failures(rng: _DataGenerator) -> list[dict]:
    return [
        {
            "failure_id": failure_id,
            "timestamp": rng.choice(
                [_generate_timestamp(rng).isoformat()] * 60 + TIMESTAMPS
            ),
            **dict.fromkeys(("layer", "project", "tower"), "label"),
            "job": rng.choice(["busy"] * 4 + ["calm", "never ran"]),
            "priority": rng.choice(["10", "2"]),
            "client": rng.choice(SEGMENT_LISTS[1:]),
            "error": rng.choice(["full", "Full", ""]),
        }
        for failure_id in rng.sample(range(1000), 120)
    ]


def _generate_report(rng: _DataGenerator) -> str:
    choices = {
        "application_id": ["application_1"],
        "source": [{"app": "busy", "extra": [1]}, "text", []],
        "total_records": [5, "5", "many"],
        "valid_data": [
            {"count": 2},
            {"count": "n/a", "percentage": 1.5},
            [{"count": 2}],
        ],
        "invalid_data": [{"percentage": 1.5}, {"percentage": 2}, {"percentage": "NaN"}],
        "error_count": [1, ""],
        "validation_results": [
            {"duplicate_check": {"code": code}} for code in (409, "409", {})
        ],
        "type_client": ["PF,PJ", ""],
        "total_processing_time": ["3.25 min", "3.2 min", "3.25 min\n"],
        "_ts": [
            {"start_ts": t}
            for t in (str(DST_TRANSITION), "2025-02-30 10:00:00", TIMESTAMPS[0])
        ],
    }
    keys = rng.sample(sorted(choices), 8)
    report = {key: rng.maybe(choices[key]) for key in keys}
    return json.dumps(report, indent=rng.choice([None, 1]))


def _generate_messages(rng: _DataGenerator) -> list[dict]:
    kinds = [
        "success",
        "SUCCESS",
        "Success",
        "fail",
        "Fail",
        " fail",
        "success\n",
        "other",
        None,
    ]
    messages = [("success", payload) for payload in PAYLOADS]
    messages += [(rng.choice(kinds), _generate_report(rng)) for _ in range(150)]
    rows = [
        {
            "message_id": message_id,
            "sent_at": DST_TRANSITION,
            "kind": kind,
            "payload": payload,
            "error": rng.choice([None, "", " ", "full"]),
            "segments": rng.choice(SEGMENT_LISTS),
        }
        for message_id, (kind, payload) in enumerate(messages)
    ]
    return rows + rows[::7]


def write_tables(output_dir: Path, **tables: list[dict]) -> str:
    """Write every export table as Parquet. Tables that are not provided are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> str:
    rng = _DataGenerator(seed)
    bronze_rows = _generate_bronze_rows(rng)
    return write_tables(
        output_dir,
        bronze_reviews=bronze_rows,
        silver_reviews=_generate_zone_rows(rng, 260, null_share=0)
        + _make_published_duplicates(bronze_rows),
        quarantine_reviews=_generate_zone_rows(rng, 100, null_share=0.2),
        legacy_reviews=_generate_legacy_rows(rng),
        bronze_files=_generate_file_inventory(rng),
        job_runs=_generate_runs(rng),
        run_failures=_generate_failures(rng),
        run_messages=_generate_messages(rng),
    )
