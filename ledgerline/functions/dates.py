"""Date parsing policies, century repair, ages and calendar parts.

Raw dates arrive as ``a/b/y`` text with unpadded day and month and a two- or four-digit year. The
cleaning profiles disagree on how to read them, so the reading order is a parameter:

* ``dmy``  - ``a`` is the day, ``b`` the month
* ``mdy``  - ``a`` is the month, ``b`` the day
* ``iso``  - ``yyyy-m-d``

A policy tries its orders in turn and takes the first valid calendar date. Two-digit years 69-99
are 19xx and 00-68 are 20xx. Anything else, including impossible dates such as 31/2/80, is null.
All of it is plain column arithmetic, so it stays inside whole-stage code generation and never
raises, whatever the session's ANSI setting.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_PATTERN = r"^[0-9]{4}-(0?[1-9]|1[0-2])-(0?[1-9]|[12][0-9]|3[01])$"


def _col(c):
    return F.col(c) if isinstance(c, str) else c


@dataclass(frozen=True)
class DatePolicy:
    """How to read a raw date: orders tried in turn and the year widths accepted."""

    orders: tuple = ("dmy",)
    year_digits: tuple = (2,)

    def parse(self, c) -> Column:
        return parse_date(c, self.orders, self.year_digits)

    def add(self, df, source: str, target: str):
        return df.withColumn(target, self.parse(F.col(source)))


# The policies the cleaning profiles use.
TXN_DATE_CURATED = DatePolicy(("dmy",), (2,))
DOB_CURATED = DatePolicy(("mdy", "dmy"), (2, 4))
MONTH_FIRST = DatePolicy(("mdy", "dmy"), (2, 4))
DAY_FIRST = DatePolicy(("dmy",), (2, 4))
LAKE = DatePolicy(("dmy", "mdy", "iso"), (2, 4))


def _expand_year(y: Column, digits: Column) -> Column:
    """Two-digit years pivot at 69: 69-99 become 19xx, 00-68 become 20xx."""
    return F.when(digits == 2, F.when(y >= 69, y + 1900).otherwise(y + 2000)).otherwise(y)


def _pivot_two_digit_year(d: Column) -> Column:
    """Spark reads ``yy`` as 2000-2099; move 2069-2099 back a century so 69-99 mean 19xx."""
    return F.when(F.year(d) >= 2069, F.add_months(d, -1200)).otherwise(d)


_DAY = "(0?[1-9]|[12][0-9]|3[01])"
_MONTH = "(0?[1-9]|1[0-2])"


def _shape(order: str, year_digits: int) -> str:
    """Text shape of one reading; day and month ranges are checked here so the parser is only
    asked about plausible text (a failed parse costs far more than a pattern test)."""
    first, second = (_DAY, _MONTH) if order == "dmy" else (_MONTH, _DAY)
    return f"^{first}/{second}/[0-9]{{{year_digits}}}$"


def parse_date(c, orders=("dmy",), year_digits=(2,)) -> Column:
    """Parse raw date text under a reading order; null when no order gives a valid date.

    Each reading is guarded by the exact text shape and parsed with ``try_to_date``, which
    rejects impossible dates (31/2/80) and never raises.
    """
    c = _col(c)
    attempts = []
    for order in orders:
        if order in ("dmy", "mdy"):
            fmt = "d/M" if order == "dmy" else "M/d"
            if 2 in year_digits:
                attempts.append(
                    F.when(c.rlike(_shape(order, 2)), _pivot_two_digit_year(F.try_to_date(c, f"{fmt}/yy")))
                )
            if 4 in year_digits:
                attempts.append(F.when(c.rlike(_shape(order, 4)), F.try_to_date(c, f"{fmt}/yyyy")))
        elif order == "iso":
            attempts.append(F.when(c.rlike(_ISO_PATTERN), F.try_to_date(c, "yyyy-M-d")))
        else:
            raise ValueError(f"unknown date order {order!r}")
    return attempts[0] if len(attempts) == 1 else F.coalesce(*attempts)


def repair_century(dob, txn, inclusive: bool = True) -> Column:
    """Move a birth date back 100 years when it is not before the transaction date.

    ``inclusive`` repairs a birth date equal to the transaction date too (age 100 instead of 0).
    29 February moves to 28 February.
    """
    dob, txn = _col(dob), _col(txn)
    future = dob >= txn if inclusive else dob > txn
    return F.add_months(dob, F.when(future, -1200).otherwise(0))


def cutoff_date(txn) -> Column:
    """1 January of the year 100 years before the transaction: the oldest birth date kept."""
    return F.make_date(F.year(_col(txn)) - 100, F.lit(1), F.lit(1))


def age_years(txn, dob) -> Column:
    """Age as a difference of calendar years; birthdays are ignored."""
    return (F.year(_col(txn)) - F.year(_col(dob))).cast("bigint")


def age_exact(dob, on) -> Column:
    """Age in completed years on a given day."""
    dob, on = _col(dob), _col(on)
    before_birthday = (F.month(on) < F.month(dob)) | (
        (F.month(on) == F.month(dob)) & (F.dayofmonth(on) < F.dayofmonth(dob))
    )
    return (F.year(on) - F.year(dob) - F.when(before_birthday, 1).otherwise(0)).cast("bigint")


def month_name(d) -> Column:
    """Full English month name, for example ``March``."""
    return F.date_format(_col(d), "MMMM")


def date_key(d) -> Column:
    """Integer yyyymmdd."""
    d = _col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("bigint")


def utc_date(ts) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))


def midnight_utc(d) -> Column:
    """The instant at 00:00 UTC of a date."""
    return F.timestamp_seconds(F.unix_date(_col(d)).cast("bigint") * F.lit(86_400))


def hour_start_utc(ts) -> Column:
    """Start of the whole UTC hour that contains an instant."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(F.floor(micros / F.lit(3_600_000_000)).cast("bigint") * F.lit(3_600_000_000))
