"""Generate a small data folder of edge-case rows for tests. All values are synthetic."""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

SHARED_ACCOUNT = "shared"
EDGE_CASE_STUDENTS = [
    None,
    "",
    " ",
    "NA",
    "S1",
    "s1 ",
    'a,"b"',
    "two\nlines",
    "\uff5e",
    "\U0001f600",
]
LAB_TYPES = [
    "inlab",
    "prelab",
    "Prelab",
    "v2.0 `x`",
    "it's \\ ${a} 5%",
    "",
    "\u00e9",
    None,
]
TOPICS = ["a", "b", "A", "a ", "", "\u00e9", "e\u0301", "x" * 3000, 'q,"\r\n"', None]
GRADES = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -0.0,
    -0.1,
    -1.0,
    85.0,
    10.0,
    10.0,
    0.0,
]
INVALID_TIMESTAMPS = [
    None,
    "-",
    "",
    "31/04/2024 10:00",
    "12/03/2024",
    "1 Mar 2024 1:00 PM",
    "1/1/24 1:00",
]
# Timestamps in New York's daylight saving gap, plus one after the report date.
EDGE_CASE_TIMESTAMPS = [
    "10/03/2024 02:30",
    " 10 MARCH 2024  2:45 am\t",
    "4/7/2024 0:00:01",
]

_TEXT = pa.string()


def write_data_folder(folder: Path, rows: int) -> str:
    """Write all tables as Parquet, with about `rows` rows per log, and return the folder path."""
    rng = random.Random(7)
    students = [f"s{i}" for i in range(rows // 10)]
    all_keys = (
        [SHARED_ACCOUNT, *students, *filter(None, EDGE_CASE_STUDENTS), ""]
        if rows
        else []
    )

    def write_table(name: str, schema: dict, records: list) -> None:
        table = pa.Table.from_pylist(
            [dict(zip(schema, r)) for r in records], pa.schema(schema)
        )
        pq.write_table(table, folder / f"{name}.parquet")

    for cohort, time_columns in (
        ("train", ("started_on", "completed")),
        ("test", _TEST_LOG_TIME_COLUMNS),
    ):
        write_table(
            f"lab_reports_{cohort}",
            _log_schema(*time_columns),
            _log(rng, students, rows),
        )
    write_table(
        "lab_report_updates",
        {
            "update_id": pa.int64(),
            "changed_at": pa.timestamp("us"),
            **_log_schema(*_TEST_LOG_TIME_COLUMNS),
        },
        _generate_updates(rng, students, rows),
    )
    write_table(
        "results_train",
        {"student_pid": _TEXT, "passed": pa.int32()},
        [
            (key, _generate_label(rng, key))
            for key in _sample_with_unmatched_keys(rng, all_keys)
        ],
    )
    roster = _sample_with_unmatched_keys(rng, all_keys) + [SHARED_ACCOUNT] * (
        rows // 20
    )
    write_table(
        "roster",
        {
            "roster_pos": pa.int64(),
            "student_id": _TEXT,
            "pass_placeholder": pa.float64(),
        },
        [
            (pos, key, 0.5)
            for pos, key in zip(rng.sample(range(-50, rows), len(roster)), roster)
        ],
    )
    write_table(
        "events",
        {
            "event_id": pa.int64(),
            "ts": pa.timestamp("us"),
            "user_id": pa.int64(),
            "value": pa.float64(),
        },
        _generate_events(rng, rows),
    )
    return str(folder)


_TEST_LOG_TIME_COLUMNS = ("started", "completed_on")


def _log_schema(start_column: str, completion_column: str) -> dict:
    string_fields = dict.fromkeys(
        ["student_pid", start_column, completion_column], _TEXT
    )
    return {
        "row_id": pa.int64(),
        **string_fields,
        "grade": pa.float64(),
        "topic": _TEXT,
        "lab_type": _TEXT,
    }


def _log(rng: random.Random, students: list[str], rows: int) -> list[tuple]:
    records = [_generate_submission(rng, students) for _ in range(rows)]
    if rows:
        records += records[:20]
        records += [
            ("steady", "1/2/2024 9:00", "1/2/2024 9:07", 7.1, "a", "inlab")
        ] * 17
        records += [("ungraded", "-", None, math.nan, None, "feedback")] * 4
        records += [("backwards", "2/2/2024 9:00", "1/2/2024 9:00", -0.1, None, None)]
        records += [(None, "1/2/2024 9:00", "1/2/2024 9:30", 5.0, "a", "only unnamed")]
        for day in range(1, 31):
            records.append(
                ("climber", None, f"{day}/4/2024 9:00", day / 4, "a", "on paper")
            )
    row_ids = rng.sample(range(-100, 2 * len(records)), len(records))
    return [(row_id, *record) for row_id, record in zip(row_ids, records)]


def _generate_submission(rng: random.Random, students: list[str]) -> tuple:
    draw = rng.random()
    pool = (
        [SHARED_ACCOUNT]
        if draw < 0.35
        else EDGE_CASE_STUDENTS if draw < 0.45 else students
    )
    start = datetime(2024, 1, 15) + timedelta(hours=rng.randrange(0, 3100, 7))
    end = start + timedelta(seconds=rng.choice([0, -600, rng.randrange(20_000)]))
    student = rng.choice(pool)
    grade = int(600 * _latent_ability(student) + rng.randrange(400)) / 100
    return (
        student,
        _generate_timestamp_text(rng, start),
        _generate_timestamp_text(rng, end),
        rng.choice(GRADES) if rng.random() < 0.25 else grade,
        rng.choice(TOPICS),
        rng.choice(LAB_TYPES),
    )


def _latent_ability(student: str | None) -> float:
    """Return a latent score between 0 and 1 that increases both grades and pass probability."""
    return random.Random(str(student)).random()


def _generate_label(rng: random.Random, student: str) -> int | None:
    return (
        None
        if rng.random() < 0.03
        else int(rng.gauss(_latent_ability(student), 0.2) > 0.3)
    )


def _generate_timestamp_text(rng: random.Random, timestamp: datetime) -> str | None:
    if rng.random() < 0.2:
        return rng.choice(INVALID_TIMESTAMPS + EDGE_CASE_TIMESTAMPS)
    return timestamp.strftime(
        rng.choice(["%d/%m/%Y %H:%M", "%d/%m/%Y %X", "%d %B %Y  %I:%M %p"])
    )


def _generate_updates(
    rng: random.Random, students: list[str], rows: int
) -> list[tuple]:
    updates = [
        (
            update_id,
            datetime(2024, 6, rng.randint(1, 3)),
            rng.choice([5, rng.randrange(300), rng.randrange(300)]),
            *_generate_submission(rng, [*students, f"new{update_id}"]),
        )
        for update_id in range(rows // 3)
    ]
    return updates + updates[:10] + updates[:1] * (rows // 6)


def _generate_events(rng: random.Random, rows: int) -> list[tuple]:
    events = [
        (
            rng.randrange(rows // 2),
            rng.choice([None, datetime(2024, 3, 10, 2, 0, 0, rng.randrange(50))]),
            rng.choice([None, 1, rng.randrange(60), rng.randrange(60)]),
            rng.choice(GRADES) if rng.random() < 0.1 else rng.random(),
        )
        for _ in range(rows)
    ]
    return events + [(3, None, 2, 1.5)] * (rows // 2)


def _sample_with_unmatched_keys(rng: random.Random, keys: list[str]) -> list[str]:
    sampled_keys = [key for key in keys if rng.random() < 0.9]
    return sampled_keys + [f"absent{i}" for i in range(len(keys) // 10)]
