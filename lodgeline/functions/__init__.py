"""Column -> Column cleaners.  All are built-in Spark expressions (no UDFs)."""

from lodgeline.functions.dates import (
    key_date,
    legacy_day_number,
    legacy_partition_keys,
    partition_keys,
    utc_date,
    utc_timestamp,
)
from lodgeline.functions.flags import presence_flag, sentinel_to_null, to_boolean
from lodgeline.functions.lists import (
    array_to_text,
    brace_list_to_array,
    bracket_list_to_array,
    legacy_list_to_array,
    text_list_to_array,
)
from lodgeline.functions.numbers import (
    MONEY_TYPE,
    currency_to_decimal,
    digits_to_int,
    legacy_currency_to_long,
    percent_to_long,
)
from lodgeline.functions.text import normalize_text, trim_blank

__all__ = [
    "MONEY_TYPE",
    "array_to_text",
    "brace_list_to_array",
    "bracket_list_to_array",
    "currency_to_decimal",
    "digits_to_int",
    "key_date",
    "legacy_currency_to_long",
    "legacy_day_number",
    "legacy_list_to_array",
    "legacy_partition_keys",
    "normalize_text",
    "partition_keys",
    "percent_to_long",
    "presence_flag",
    "sentinel_to_null",
    "text_list_to_array",
    "to_boolean",
    "trim_blank",
    "utc_date",
    "utc_timestamp",
]
