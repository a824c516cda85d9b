"""Report bands and decoded clock times."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def age_group(age) -> Column:
    """Under 25 Young Adult, under 40 Adult, under 60 Middle Age, else (null included) Senior."""
    a = _col(age)
    return (
        F.when(a < 25, "Young Adult")
        .when(a < 40, "Adult")
        .when(a < 60, "Middle Age")
        .otherwise("Senior")
    )


def balance_category(balance) -> Column:
    """Under 1000 Low, under 5000 Medium, under 10000 High, else (null included) Very High Balance."""
    b = _col(balance)
    return (
        F.when(b < 1000, "Low Balance")
        .when(b < 5000, "Medium Balance")
        .when(b < 10000, "High Balance")
        .otherwise("Very High Balance")
    )


def frequency_category(count) -> Column:
    """0 No Transactions, up to 2 Low, up to 5 Medium, else High Frequency."""
    n = _col(count)
    return (
        F.when(n == 0, "No Transactions")
        .when(n <= 2, "Low Frequency")
        .when(n <= 5, "Medium Frequency")
        .otherwise("High Frequency")
    )


def hour_of_day(packed_time) -> Column:
    """Hour of a clock time packed as the integer HHMMSS; null unless it is a valid time."""
    t = _col(packed_time).cast("bigint")
    hour = F.floor(t / 10000).cast("bigint")
    minute = F.floor(t / 100) % 100
    second = t % 100
    valid = (t >= 0) & (hour <= 23) & (minute <= 59) & (second <= 59)
    return F.when(valid, hour)


def time_of_day(hour) -> Column:
    """Hours 6-11 Morning, 12-16 Afternoon, 17-21 Evening, anything else (null included) Night."""
    h = _col(hour)
    return (
        F.when(h.between(6, 11), "Morning")
        .when(h.between(12, 16), "Afternoon")
        .when(h.between(17, 21), "Evening")
        .otherwise("Night")
    )


def time_of_day_literal(hour) -> Column:
    """The original banding, which compares the hour with HHMMSS bounds; every hour is Night."""
    h = _col(hour)
    return (
        F.when(h.between(60000, 110000), "Morning")
        .when(h.between(120000, 160000), "Afternoon")
        .when(h.between(170000, 210000), "Evening")
        .otherwise("Night")
    )


def percent_change(current, previous) -> Column:
    """(current - previous) / previous * 100; null when previous is null or zero."""
    cur, prev = _col(current), _col(previous)
    return F.when(prev != 0, (cur - prev) / prev * 100)
