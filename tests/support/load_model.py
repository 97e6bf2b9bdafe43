"""Row-by-row Python reference implementation of landing file parsing and warehouse loading."""

import csv
import io
import re
from collections import Counter
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from advertmart.functions.text import MISSING_MARKERS
from advertmart.operators.views import ROLE_VIEWS, VIEW_COLUMNS
from advertmart.schema import DIMENSIONS, POSTING_FIELDS, TEXT_DIMENSIONS, TEXT_FIELDS
from tests.support.tables import read_rows

WIDTHS = dict(zip(TEXT_FIELDS, (255, 255, 255, 255, 2000, 30000, 50)))


def cleaned(row):
    return {
        **row,
        **{
            n: None if row.get(n) in MISSING_MARKERS else row.get(n)
            for n in POSTING_FIELDS
        },
    }


def fits(row):
    too_long = any(len(row[name] or "") > width for name, width in WIDTHS.items())
    return not too_long and not row.get("bad_timestamp")


def parse_salary_measures(text):
    def parse_amount(raw_amount):
        try:
            pounds = Decimal(raw_amount.replace(",", "")).quantize(
                Decimal("0.01"), ROUND_HALF_UP
            )
        except InvalidOperation:
            return None
        return pounds if pounds < 1_000_000 else None

    salary_text = text or ""
    raw_amounts = re.findall("£([0-9,.]+)", salary_text)
    template = re.sub("£[0-9,.]+", "£0", salary_text.removesuffix("\n"))
    has_both_bounds = template in ("£0 - £0 a year", "£0 - £0 an hour")
    is_integer = "." not in salary_text
    has_min = template in ("From £0 a year", "£0 a year") or (
        template == "£0 - £0 a day" and is_integer
    )
    has_max = template in ("£0 - £0 a day", "£0 an hour", "£0 a day")
    has_max = has_max or (template == "Up to £0 a year" and is_integer)
    return {
        "min_salary": (
            parse_amount(raw_amounts[0]) if has_both_bounds or has_min else None
        ),
        "max_salary": (
            parse_amount(raw_amounts[-1]) if has_both_bounds or has_max else None
        ),
        "full_time_flag": bool(re.search("£|[Pp]ermanent|[Ff]ull-time", salary_text)),
        "contract_flag": bool(re.search("contract|hour|day|Temporary", salary_text)),
        "competitive_flag": text is None,
    }


def read_landing_texts(data_dir):
    return {
        row["file_path"]: row["file_text"]
        for row in read_rows(data_dir, "landing_files")
    }


def parse_file_records(path, text):
    if not path.endswith(".csv"):
        return
    content = text.removeprefix("\ufeff").lstrip("\r\n")
    reader = csv.DictReader(io.StringIO(content, newline=""))
    for row_number, row in enumerate(map(cleaned, reader), 1):
        raw_timestamp = row["date_extracted"]
        timestamp = None
        for pattern in ("%Y-%m-%d %H:%M:%S", "%Y-%m-%d %H:%M:%S.%f"):
            try:
                timestamp = datetime.strptime(raw_timestamp or "", pattern)
            except ValueError:
                continue
        yield {
            **row,
            "file_path": path,
            "row_in_file": row_number,
            "date_extracted": timestamp,
            "unreadable_time": None if timestamp else raw_timestamp,
            "bad_timestamp": raw_timestamp is not None and timestamp is None,
        }


def records_in_load_order(data_dir):
    ranks = {
        row["website_name"]: row["source_rank"]
        for row in read_rows(data_dir, "job_boards")
    }
    texts = read_landing_texts(data_dir)
    paths = sorted(
        texts, key=lambda path: (ranks.get(path.split("/")[0], float("inf")), path)
    )
    return [
        record for path in paths for record in parse_file_records(path, texts[path])
    ]


def postings_in_order(data_dir):
    return sorted(
        read_rows(data_dir, "job_postings"), key=lambda row: row["ingest_seq"]
    )


class ModelWarehouse:
    def __init__(self, *batches):
        self.ids = {dimension: {} for dimension in DIMENSIONS}
        self.copies, self.facts = Counter(), []
        for batch in batches:
            self.load(batch)

    def load(self, batch):
        batch_counts = Counter()
        for row in filter(fits, map(cleaned, batch)):
            for dimension, ids in self.ids.items():
                row[dimension.id_column] = ids.setdefault(
                    row[dimension.field], len(ids) + 1
                )
            record_key = tuple(row[name] for name in POSTING_FIELDS)
            batch_counts[record_key] += 1
            if batch_counts[record_key] > self.copies[record_key]:
                self.copies[record_key] += 1
                description = row["job_description"]
                timestamp = row["date_extracted"]
                row["description_length"] = description and len(description)
                row["date"] = timestamp and timestamp.date()
                self.facts.append(row | parse_salary_measures(row["salary_range"]))

    def member_usage(self):
        for dimension in TEXT_DIMENSIONS:
            counts = Counter(fact[dimension.field] for fact in self.facts)
            for value, member_id in self.ids[dimension].items():
                yield dimension.table, member_id, value, counts[value]

    def view_rows(self):
        return {
            (view, *(fact[name] for name in VIEW_COLUMNS))
            for fact in self.facts
            for view, keyword in ROLE_VIEWS.items()
            if keyword in (fact["job_title"] or "")
        }
