"""Parse salary amounts and employment flags from the free-text salary field of adverts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from advertmart.functions.text import NOT_FOUND
from advertmart.schema import AMOUNT

# Salary formats that provide a lower bound (the first amount) or an upper bound (the last amount).
# {n} matches digits, commas and dots; {whole} matches digits and commas only.
LOWER_BOUND_FORMATS = (
    "£{n} - £{n} a year",
    "From £{n} a year",
    "£{n} a year",
    "£{n} - £{n} an hour",
    "£{whole} - £{whole} a day",
)
UPPER_BOUND_FORMATS = (
    "£{n} - £{n} a year",
    "Up to £{whole} a year",
    "£{n} - £{n} an hour",
    "£{n} an hour",
    "£{n} - £{n} a day",
    "£{n} a day",
)

# Case-sensitive substrings of the salary text that indicate the employment type.
FULL_TIME_KEYWORDS = ("£", "permanent", "Permanent", "full-time", "Full-time")
CONTRACT_KEYWORDS = ("contract", "hour", "day", "Temporary")


def _extract_amount(
    text: Column, formats: tuple[str, ...], before_amount: str
) -> Column:
    format_pattern = "|".join(formats).format(n="[0-9,.]++", whole="[0-9,]++")
    amount = F.regexp_extract(
        text, rf"\A(?=(?:{format_pattern})\n?\z){before_amount}£([0-9,.]+)", 1
    )
    return F.nullif(F.replace(amount, F.lit(",")), F.lit("")).try_cast(AMOUNT)


def min_salary(text: Column) -> Column:
    """Return the lower bound per stated pay period; null if missing, malformed or >= 1,000,000."""
    return _extract_amount(text, LOWER_BOUND_FORMATS, before_amount="[^£]*")


def max_salary(text: Column) -> Column:
    """Return the upper bound per stated pay period; null if missing, malformed or >= 1,000,000."""
    return _extract_amount(text, UPPER_BOUND_FORMATS, before_amount=".*")


def salary_bounds(text: Column) -> dict[str, Column]:
    return {"min_salary": min_salary(text), "max_salary": max_salary(text)}


def employment_flags(text: Column) -> dict[str, Column]:
    """Return three non-null employment flags. Pay is competitive when the advert states none."""

    def contains_any(keywords: tuple[str, ...]) -> Column:
        return F.coalesce(text.rlike("|".join(keywords)), F.lit(False))

    return {
        "full_time_flag": contains_any(FULL_TIME_KEYWORDS),
        "contract_flag": contains_any(CONTRACT_KEYWORDS),
        "competitive_flag": F.coalesce(text == NOT_FOUND, F.lit(True)),
    }


def salary_midpoint(text: Column) -> Column:
    """Return the exact mean of the stated salary bounds, or null if there are none."""
    lower, upper = min_salary(text), max_salary(text)
    return ((F.least(lower, upper) + F.greatest(lower, upper)) / 2).cast("decimal(9,3)")


def annual_salary(text: Column) -> Column:
    """Return ``salary_midpoint`` for annual pay only. Daily and hourly rates are not converted."""
    return salary_midpoint(F.when(text.contains(" a year"), text))


def pay_period(text: Column) -> Column:
    """Extract the pay period ('year', 'day' or 'hour') from text that states an amount."""
    return F.regexp_extract(text, r"(year|day|hour)\n?\z", 1)
