"""Reference parsers built on Python's csv module, used to verify the Spark loaders."""

import csv
import io
import re
from datetime import datetime

from labtrail.sources.layouts import NULL_MARKERS

REQUIRED_HEADERS = {
    "student": ["student_pid"],
    "start": ["Started on", "Started"],
    "completion": ["Completed", "Completed on"],
    "grade": ["Grade/10.00"],
}


def split(text: str) -> tuple[list[str], list[list[str]]]:
    """Split CSV text into its header and records."""
    rows = [
        row for row in csv.reader(io.StringIO(text.removeprefix("\ufeff"), "")) if row
    ]
    return (rows[0], rows[1:]) if rows else ([], [])


def audit_log(text: str) -> tuple:
    """Return the expected audit result for a log file: header checks and record counts."""
    header, records = split(text)
    missing = [
        field
        for field, names in REQUIRED_HEADERS.items()
        if not set(names) & set(header)
    ]
    return (
        not missing,
        ",".join(missing),
        "topic" in header,
        "labType" in header,
        len(records),
        sum(len(record) < len(header) for record in records),
        sum(len(record) > len(header) for record in records),
    )


def fields(text: str, *columns: list[str]) -> dict[int, list[str | None]]:
    """Return the string values of the requested columns, keyed by record number.

    Each column is a list of header aliases, and the first alias present is used.
    Records with more fields than the header are skipped.
    """
    header, records = split(text)
    indices = [
        next((header.index(n) for n in names if n in header), None) for names in columns
    ]

    def get_value(record: list[str], index: int | None) -> str | None:
        has_value = (
            index is not None
            and index < len(record)
            and record[index] not in NULL_MARKERS
        )
        return record[index] if has_value else None

    return {
        record_number: [get_value(record, index) for index in indices]
        for record_number, record in enumerate(records, start=1)
        if len(record) <= len(header)
    }


def parse_log_records(text: str) -> dict[int, tuple]:
    """Parse a log file into typed records, keyed by record number."""
    is_valid, _, has_topic, *_ = audit_log(text)
    records = (
        fields(text, *REQUIRED_HEADERS.values(), ["topic"], ["labType"])
        if is_valid
        else {}
    )
    return {
        record_number: (
            key,
            _parse_timestamp(start),
            _parse_timestamp(end),
            parse_decimal(grade),
            topic if has_topic else "0",
            lab_type,
        )
        for record_number, (key, start, end, grade, topic, lab_type) in records.items()
    }


def parse_decimal(text: str | None) -> float | None:
    """Parse a plain decimal string as a float, returning None for any other format."""
    return float(text) if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text or "") else None


def _parse_timestamp(text: str | None) -> datetime | None:
    text = " ".join((text or "").split())
    # Reject single-digit minutes and seconds, which strptime would accept.
    if re.search(r":\d\b", text):
        return None
    for fmt in ("%d/%m/%Y %H:%M", "%d/%m/%Y %H:%M:%S", "%d %B %Y %I:%M %p"):
        try:
            return datetime.strptime(text, fmt)
        except ValueError:
            continue
    return None
