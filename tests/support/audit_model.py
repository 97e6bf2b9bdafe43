"""Reference landing file audits using the csv module. ``texts`` maps paths to file contents."""

import csv
import io
import re

from advertmart.schema import POSTING_FIELDS
from tests.support.load_model import parse_file_records


def parse_csv_rows(text):
    """Parse non-empty CSV rows, stripping the final newline even inside an unclosed quote."""
    content = re.sub(r"\A\ufeff|\r?\n\Z", "", text)
    return list(filter(None, csv.reader(io.StringIO(content, newline=""))))


def expected_file_audit(text):
    if not (rows := parse_csv_rows(text)):
        return "empty", 0, 0, 0, None, None, None
    header = rows[0]
    is_truncated = parse_csv_rows(f"{text}\nmore")[-1] != ["more"]
    short_rows = [n for n, row in enumerate(rows) if len(row) < len(header)]
    long_rows = [n for n, row in enumerate(rows) if len(row) > len(header)]
    missing = [name for name in POSTING_FIELDS if name not in header]
    ignored = [
        x for n, x in enumerate(header) if x not in POSTING_FIELDS or x in header[:n]
    ]
    status_checks = {
        "cut_off": is_truncated,
        "no_known_column": len(missing) == len(POSTING_FIELDS),
        "ragged": short_rows or long_rows,
        "other_columns": missing or ignored,
    }
    return (
        next(filter(status_checks.get, status_checks), "sound"),
        *(len(rows) - 1, len(short_rows), len(long_rows)),
        min(short_rows + long_rows + [len(rows) - 1] * is_truncated, default=None),
        *map(",".join, (missing, ignored)),
    )


def expected_file_audits(texts):
    return [
        (path, *expected_file_audit(text))
        for path, text in texts.items()
        if path.endswith(".csv")
    ]


def expected_lost_records(texts):
    def get_record_key(record):
        return tuple(record[name] for name in (*POSTING_FIELDS, "unreadable_time"))

    paths = sorted(path for path in texts if path.endswith(".csv"))
    last_file_by_dir = {path.rpartition("/")[0]: path for path in paths}
    for path in paths:
        last_file = last_file_by_dir[path.rpartition("/")[0]]
        retained = list(parse_file_records(last_file, texts[last_file]))
        keys = set(map(get_record_key, retained))
        urls = {row["job_url"] for row in retained} - {None}
        for record in parse_file_records(path, texts[path]):
            if get_record_key(record) not in keys:
                yield {
                    **record,
                    "last_file": last_file,
                    "url_is_kept": record["job_url"] in urls,
                }
