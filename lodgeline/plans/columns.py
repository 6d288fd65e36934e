"""Per-column cleaning queries over the listings table.

Each query reads ``listings`` from a data folder, applies one family of
cleaners in a single projection (no shuffle) and keeps every row, repeats
included.  The SQL constants state the same results in portable SQL over a
``listings`` view; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodgeline import functions as lf
from lodgeline.session import load_table
from lodgeline.spec import LISTINGS

KEYS = list(LISTINGS.key_columns)


# Portable SQL of each cleaner, for the reference SQL of the queries.
def sql_text(c: str) -> str:
    """Portable SQL of the text normalisation of column ``c``."""
    step = f"trim(replace({c}, chr(13), '[NewLine]'), ' ')"
    step = f"replace(replace({step}, chr(10), '[NewLine]'), chr(9), '[Tab]')"
    return f"regexp_replace({step}, ' +', ' ', 'g')"


def sql_list(c: str, brackets: str, quote: str) -> str:
    """Portable SQL of list parsing: split on commas outside quotes, trim, drop empties."""
    q = quote.replace("'", "''")
    b = brackets.replace("'", "''")
    parts = f"string_split(translate({c}, '{b}', ''), '{q}')"
    marked = f"list_transform({parts}, lambda s, i: CASE WHEN i % 2 = 1 THEN replace(s, ',', chr(0)) ELSE s END)"
    items = f"list_transform(string_split(array_to_string({marked}, ''), chr(0)), lambda x: trim(x, ' '))"
    return f"list_filter({items}, lambda x: x <> '')"


def sql_legacy_list(c: str, strip: str) -> str:
    """Portable SQL of the pre-migration list parsing."""
    return f"string_split(translate({c}, '{strip.replace(chr(39), chr(39) * 2)}', ''), ',')"


def sql_flag(c: str, lower: bool = True) -> str:
    v = f"lower({c})" if lower else c
    return f"CASE WHEN {v} = 't' THEN TRUE WHEN {v} = 'f' THEN FALSE END"


def sql_money(c: str) -> str:
    return f"TRY_CAST(replace(replace({c}, '$', ''), ',', '') AS DECIMAL(18,2))"


def sql_legacy_money(c: str) -> str:
    return f"TRY_CAST(trunc(TRY_CAST(replace({c}, '$', '') AS DECIMAL(38,6))) AS BIGINT)"


def sql_percent(c: str) -> str:
    return f"CAST(trunc(TRY_CAST(replace({c}, '%', '') AS DECIMAL(38,6))) AS BIGINT)"


def sql_digits(c: str) -> str:
    return f"TRY_CAST(nullif(regexp_replace({c}, '[^0-9]', '', 'g'), '') AS INTEGER)"



def _listings(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "listings")


def date_partition_keys(spark: SparkSession, root: str) -> DataFrame:
    """``year``, ``month``, ``day`` of each row's scrape timestamp, in UTC."""
    df = _listings(spark, root)
    return df.select(*KEYS, LISTINGS.date_column, *[
        v.alias(k) for k, v in lf.partition_keys(LISTINGS.date_column).items()
    ])


DATE_PARTITION_KEYS_SQL = """
SELECT id, scrape_id, last_scraped,
       CAST(year(last_scraped AT TIME ZONE 'UTC') AS INTEGER) AS year,
       CAST(month(last_scraped AT TIME ZONE 'UTC') AS INTEGER) AS month,
       CAST(day(last_scraped AT TIME ZONE 'UTC') AS INTEGER) AS day
FROM listings
"""


def flags_to_boolean(spark: SparkSession, root: str, case_sensitive: bool = False) -> DataFrame:
    """The ten t/f flags as booleans (``case_sensitive`` rejects ``T``/``F``)."""
    df = _listings(spark, root)
    return df.select(*KEYS, *[
        lf.to_boolean(c, LISTINGS.true_token, LISTINGS.false_token, case_sensitive).alias(c)
        for c in LISTINGS.flag_columns
    ])


def flags_to_boolean_exact(spark: SparkSession, root: str) -> DataFrame:
    """The ten flags as booleans, matching ``t`` and ``f`` exactly."""
    return flags_to_boolean(spark, root, case_sensitive=True)


FLAGS_TO_BOOLEAN_SQL = ("SELECT id, scrape_id, " + ", ".join(f"{sql_flag(c)} AS {c}" for c in LISTINGS.flag_columns)
                        + " FROM listings")
FLAGS_TO_BOOLEAN_EXACT_SQL = ("SELECT id, scrape_id, "
                              + ", ".join(f"{sql_flag(c, lower=False)} AS {c}" for c in LISTINGS.flag_columns)
                              + " FROM listings")


def none_to_null(spark: SparkSession, root: str) -> DataFrame:
    """``experiences_offered`` with the exact sentinel ``none`` made NULL."""
    df = _listings(spark, root)
    return df.select(*KEYS, lf.sentinel_to_null("experiences_offered", LISTINGS.sentinel)
                     .alias("experiences_offered"))


NONE_TO_NULL_SQL = """
SELECT id, scrape_id, nullif(experiences_offered, 'none') AS experiences_offered FROM listings
"""


def parse_bracket_lists(spark: SparkSession, root: str) -> DataFrame:
    """``host_verifications`` text as an array of items."""
    df = _listings(spark, root)
    return df.select(*KEYS, *[lf.bracket_list_to_array(c).alias(c) for c in LISTINGS.bracket_list_columns])


PARSE_BRACKET_LISTS_SQL = ("SELECT id, scrape_id, "
                           + ", ".join(f"{sql_list(c, '[]', chr(39))} AS {c}" for c in LISTINGS.bracket_list_columns)
                           + " FROM listings")


def parse_brace_lists(spark: SparkSession, root: str) -> DataFrame:
    """``amenities`` and ``jurisdiction_names`` text as arrays of items."""
    df = _listings(spark, root)
    return df.select(*KEYS, *[lf.brace_list_to_array(c).alias(c) for c in LISTINGS.brace_list_columns])


PARSE_BRACE_LISTS_SQL = ("SELECT id, scrape_id, "
                         + ", ".join(f"{sql_list(c, '{}', chr(34))} AS {c}" for c in LISTINGS.brace_list_columns)
                         + " FROM listings")


def normalize_listing_text(spark: SparkSession, root: str) -> DataFrame:
    """The eleven free-text columns made single-line and tidy."""
    df = _listings(spark, root)
    return df.select(*KEYS, *[lf.normalize_text(c).alias(c) for c in LISTINGS.text_columns])


NORMALIZE_LISTING_TEXT_SQL = ("SELECT id, scrape_id, " + ", ".join(f"{sql_text(c)} AS {c}" for c in LISTINGS.text_columns)
                              + " FROM listings")


def parse_money(spark: SparkSession, root: str) -> DataFrame:
    """The six money columns as ``decimal(18,2)``."""
    df = _listings(spark, root)
    return df.select(*KEYS, *[lf.currency_to_decimal(c).alias(c) for c in LISTINGS.money_columns])


PARSE_MONEY_SQL = ("SELECT id, scrape_id, " + ", ".join(f"{sql_money(c)} AS {c}" for c in LISTINGS.money_columns)
                   + " FROM listings")


def parse_percent(spark: SparkSession, root: str) -> DataFrame:
    """``host_response_rate`` as a whole number (``95%`` -> 95)."""
    df = _listings(spark, root)
    return df.select(*KEYS, *[lf.percent_to_long(c).alias(c) for c in LISTINGS.percent_columns])


PARSE_PERCENT_SQL = f"SELECT id, scrape_id, {sql_percent('host_response_rate')} AS host_response_rate FROM listings"


def picture_presence(spark: SparkSession, root: str) -> DataFrame:
    """``has_picture``: whether the row has a picture URL."""
    df = _listings(spark, root)
    return df.select(*KEYS, lf.presence_flag(LISTINGS.picture_column).alias("has_picture"))


PICTURE_PRESENCE_SQL = "SELECT id, scrape_id, picture_url IS NOT NULL AS has_picture FROM listings"


def join_amenities_text(spark: SparkSession, root: str) -> DataFrame:
    """Parsed amenity lists joined back to one comma text per row ('' for none)."""
    df = _listings(spark, root)
    return df.select(*KEYS, lf.array_to_text(lf.brace_list_to_array("amenities")).alias("amenities"))


JOIN_AMENITIES_TEXT_SQL = ("SELECT id, scrape_id, "
                           f"coalesce(array_to_string({sql_list('amenities', '{}', chr(34))}, ','), '') AS amenities"
                           " FROM listings")


def zipcode_to_int(spark: SparkSession, root: str) -> DataFrame:
    """``zipcode`` reduced to its digits and read as an int."""
    df = _listings(spark, root)
    return df.select(*KEYS, lf.digits_to_int(LISTINGS.zipcode_column).alias("zipcode"))


ZIPCODE_TO_INT_SQL = f"SELECT id, scrape_id, {sql_digits('zipcode')} AS zipcode FROM listings"
