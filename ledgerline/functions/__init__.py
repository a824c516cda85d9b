"""Column -> Column building blocks. All are native Spark expressions (no Python UDFs)."""

from ledgerline.functions.bands import (
    age_group,
    balance_category,
    frequency_category,
    hour_of_day,
    percent_change,
    time_of_day,
    time_of_day_literal,
)
from ledgerline.functions.dates import (
    DatePolicy,
    age_exact,
    age_years,
    date_key,
    midnight_utc,
    month_name,
    parse_date,
    repair_century,
    utc_date,
)
from ledgerline.functions.money import money_sum
from ledgerline.functions.nulls import NULL_TOKENS, is_null_token, null_tokens_to_null
from ledgerline.functions.numbers import is_decimal_text, is_integer_text

__all__ = [
    "NULL_TOKENS",
    "DatePolicy",
    "age_exact",
    "age_group",
    "age_years",
    "balance_category",
    "date_key",
    "frequency_category",
    "hour_of_day",
    "is_decimal_text",
    "is_integer_text",
    "is_null_token",
    "midnight_utc",
    "money_sum",
    "month_name",
    "null_tokens_to_null",
    "parse_date",
    "percent_change",
    "repair_century",
    "time_of_day",
    "time_of_day_literal",
    "utc_date",
]
