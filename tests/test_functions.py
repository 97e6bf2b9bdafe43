"""Example-based tests for the column functions."""

from datetime import datetime
from decimal import Decimal
from uuid import UUID

from pyspark.sql import functions as F

from advertmart.functions import dates, identity, salary, text, urls
from tests.support.tables import frame


def evaluate(spark, column_fn, inputs, input_type="string"):
    """Map each input to its ``column_fn`` result, returning multi-column results as tuples."""
    result = column_fn(F.col("input"))
    result = F.struct(*result.values()) if isinstance(result, dict) else result
    df = frame(spark, f"input {input_type}", [(value,) for value in inputs])
    return dict(df.select("input", result).collect())


def test_salary_bounds(spark):
    cases = {
        "£43,000 - £50,000 a year": ("43000", "50000"),
        "£50,000.50 - £40,000 a year\n": ("50000.50", "40000"),
        "From £48,000 a year": ("48000", None),
        "£75,000 a year": ("75000", None),
        "Up to £60,000 a year": (None, "60000"),
        "Up to £60,000.50 a year": (None, None),
        "£12.805 - £15.3049 an hour": ("12.81", "15.30"),
        "£31 an hour": (None, "31"),
        "£600 - £635 a day": ("600", "635"),
        "£600 - £635.50 a day": (None, "635.50"),
        "£.5 - £7. an hour": ("0.50", "7"),
        "£1.2.3 - £, a year": (None, None),
        "£. - £999,999.994 a year": (None, "999999.99"),
        "£999,999.995 - £1 a year": (None, "1"),
        f"£{'0' * 50}1.{'4' * 50} - £{'9' * 50} a year": ("1.44", None),
        "£5 a year\r\n": (None, None),
        "£5 a year\n\n": (None, None),
        " £5 a year": (None, None),
        "£٥ a year": (None, None),
        "£2,500 a month": (None, None),
        None: (None, None),
    }
    expected = {
        key: tuple(n and Decimal(n) for n in bounds) for key, bounds in cases.items()
    }
    assert evaluate(spark, salary.salary_bounds, cases) == expected


def test_employment_flags(spark):
    cases = {
        "£31 an hour": (True, True, False),
        "Full-time": (True, False, False),
        "Monday to Friday": (False, True, False),
        "Temporary": (False, True, False),
        **dict.fromkeys(
            ["Full Time", "Contract", "Competitive"], (False, False, False)
        ),
        **dict.fromkeys(["N/A", None], (False, False, True)),
    }
    assert evaluate(spark, salary.employment_flags, cases) == cases


def test_calendar_columns_ignore_session_time_zone(spark):
    def format_calendar_columns(timestamp):
        parts = dates.calendar_parts(timestamp)
        flags = dates.calendar_flags(timestamp)
        true_flags = (
            F.when(flag, name.removeprefix("is_")) for name, flag in flags.items()
        )
        names = ("timestamp", "day_of_week", "month_name")
        return F.concat_ws(" ", *(parts[name] for name in names), *true_flags)

    cases = {
        datetime(
            2024, 3, 31, 1, 30
        ): "01:30:00 Sunday March month_end leap_year quarter_end",
        datetime(
            2024, 2, 29, 23, 59, 59, 999999
        ): "23:59:59 Thursday February month_end leap_year",
        datetime(
            2000, 10, 1
        ): "00:00:00 Sunday October month_start leap_year quarter_start",
        datetime(2100, 2, 28, 7, 5): "07:05:00 Sunday February month_end",
        None: "",
    }
    assert evaluate(spark, format_calendar_columns, cases, "timestamp_ntz") == cases


def test_parse_time(spark):
    invalid_inputs = [
        "2024-02-30 00:00:00",
        "2024-01-01 24:00:00",
        "2024-01-01 00:00:60",
        "2024-01-01",
    ]
    invalid_inputs += [
        "2024-1-1 00:00:00",
        "2024-01-01 00:00:00.1234567",
        "2024-01-01 00:00:00\n",
        None,
    ]
    cases = {
        "2024-03-31 01:30:00": datetime(2024, 3, 31, 1, 30),
        "2024-01-01 00:00:00.5": datetime(2024, 1, 1, 0, 0, 0, 500000),
        **dict.fromkeys(invalid_inputs),
    }
    assert evaluate(spark, dates.parse_time, cases) == cases


def test_site_from_url(spark):
    cases = {
        "https://www.board.example/": "board",
        "https://board.example/a.html": "example/a",
        "https://board.example/": None,
        "a..B.c": "B",
    }
    assert evaluate(spark, urls.site_from_url, cases) == cases


def test_resolve_url_follows_rfc_3986(spark):
    cases = {
        "g:h": "g:h",
        "g": "http://a/b/c/g",
        "./g/": "http://a/b/c/g/",
        "/g": "http://a/g",
        "//g": "http://g",
        "?y": "http://a/b/c/d;p?y",
        "#s": "http://a/b/c/d;p?q#s",
        ";x": "http://a/b/c/;x",
        "": "http://a/b/c/d;p?q",
        ".": "http://a/b/c/",
        "..": "http://a/b/",
        "../../../g": "http://a/g",
        "/../g": "http://a/g",
        "..g": "http://a/b/c/..g",
        "./g/.": "http://a/b/c/g/",
        "g;x=1/../y": "http://a/b/c/y",
        "g?y/../x#s/./x": "http://a/b/c/g?y/../x#s/./x",
        "g//h?#": "http://a/b/c/g//h?#",
        "HTTP://A/x/../%7e y": "HTTP://A/%7e y",
        "//[broken/a": "http://[broken/a",
        None: None,
    }
    base = F.lit("http://a/b/c/d;p?q#f")
    assert evaluate(spark, lambda link: urls.resolve_url(base, link), cases) == cases

    bases = {
        "http://a": "http://a/g",
        "http://a?x=/y/": "http://a/g",
        "http://a/b?/": "http://a/g",
    }
    assert (
        evaluate(spark, lambda base: urls.resolve_url(base, F.lit("g")), bases) == bases
    )


def test_whitespace_normalization(spark):
    strip_cases = {
        "\xa0 a \n b\u2003\n": "a \n b",
        " \t": "",
        "a ": "a",
        "\u200ba": "\u200ba",
    }
    assert evaluate(spark, text.strip, strip_cases) == strip_cases
    line_cases = {"\n a\xa0\tb \n \n\nc\n ": "a b\nc", " \n ": ""}
    assert evaluate(spark, text.tidy_lines, line_cases) == line_cases


def test_content_uuid_avoids_concatenation_collisions(spark):
    pairs = [
        ("ab", "c"),
        ("a", "bc"),
        ("a", None),
        (None, "a"),
        ("", "a"),
        ("-1", "a"),
        (None, None),
    ]
    uuid = identity.content_uuid(F.col("a"), F.col("b"))
    uuids = {
        UUID(row[0])
        for row in frame(spark, "a string, b string", pairs).select(uuid).collect()
    }
    assert len(uuids) == len(pairs)
    assert {uuid.version for uuid in uuids} == {8}
