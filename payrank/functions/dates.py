"""Date expressions and the billing calendar."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payrank.conventions import CALENDAR_START

# Age calculations ignore leap days, so ages increment a few days before the actual birthday.
DAYS_PER_YEAR = 365


def parse_leading_date(column: str) -> Column:
    """Parse the M/d/yyyy date at the start of a string; return null if missing or invalid."""
    date_str = F.regexp_extract(column, r"^\d{1,2}/\d{1,2}/(?!0000)\d{4}", 0)
    return F.try_to_date(date_str, "M/d/yyyy")


def age_in_years(birth_date: Column, run_date: date) -> Column:
    """Return the age in whole years as of the run date; negative for a future birth date."""
    return F.floor(F.datediff(F.lit(run_date), birth_date) / DAYS_PER_YEAR)


def count_calendar_months(run_date: date) -> int:
    """Count the months in the billing calendar, up to and including the run date's month."""
    num_months = (
        (run_date.year - CALENDAR_START.year) * 12
        + run_date.month
        - CALENDAR_START.month
        + 1
    )
    if num_months < 1:
        raise ValueError(f"the run date {run_date} is before the calendar starts")
    return num_months


def calendar_month(offset: Column) -> Column:
    """Return the first day of the month `offset` months after the billing calendar starts."""
    return F.add_months(F.lit(CALENDAR_START), offset.cast("int"))


def build_month_calendar(spark: SparkSession, run_date: date) -> DataFrame:
    """Build a DataFrame with one `month_start` row per month of the billing calendar."""
    offsets_df = spark.range(count_calendar_months(run_date), numPartitions=1)
    return offsets_df.select(calendar_month(F.col("id")).alias("month_start"))


def get_year_end_dates(run_date: date) -> list[date]:
    """Return each 31 December in the billing calendar before the run date, then the run date."""
    return [
        date(year, 12, 31) for year in range(CALENDAR_START.year, run_date.year)
    ] + [run_date]


def subtract_one_year(day: date) -> date:
    """Return the same date one year earlier, mapping 29 February to 28 February."""
    is_leap_day = (day.month, day.day) == (2, 29)
    return date(day.year - 1, day.month, 28 if is_leap_day else day.day)
