"""Shared parsing and normalization rules for the portal's inconsistently formatted values."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    date_from_unix_date,
    floor,
    lit,
    regexp_replace,
    replace,
    unix_seconds,
    when,
)

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

# Unicode whitespace characters for ``btrim``. Spark's ``trim`` removes only ASCII spaces.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

# Tonnage must be digits only: "1.234" and "980,5" could contain either a decimal or a thousands separator.
WHOLE_NUMBER_PATTERN = r"\A[0-9]{1,9}\z"

# A valid call number has a prefix such as "PKK.DN.IDJKT.", which includes the call type and port code.
CALL_NUMBER_PATTERN = r"\APKK\.[DL]N\.[A-Z]{5}\."

# Missing-value markers that spreadsheets and DataFrame libraries write to CSV.
MISSING_MARKERS = [
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
]

# Labels to strip from a captain's name, applied in this order.
CAPTAIN_LABELS = ["nakhoda", "NAKHODA", "Nakhoda", "captain", "CAPTAIN", "Captain"]

YEAR_FIRST_PATTERN = r"\A(?:19|20)\d\d-\d\d-\d\d \d\d:\d\d:\d\d\z"
DAY_FIRST_PATTERN = r"\A(\d\d)-(\d\d)-((?:19|20)\d\d) (\d\d:\d\d)\z"


def null_if_missing(text: Column) -> Column:
    """Replace empty strings and missing-value markers such as ``N/A`` with null."""
    return when(~text.isin("", *MISSING_MARKERS), text)


def clean_captain(text: Column) -> Column:
    """Strip labels and surrounding punctuation from a captain's name. Null becomes ``''``."""
    name = coalesce(text, lit(""))
    for label in CAPTAIN_LABELS:
        name = replace(name, lit(label))
    return btrim(btrim(name, lit(" :,-")), lit(WHITE_SPACE))


def parse_portal_timestamp(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` or ``dd-MM-yyyy HH:mm`` as a UTC timestamp, for years 1900 to 2099.

    Return null for date-only values, free text and invalid dates.
    """
    reordered = regexp_replace(text, DAY_FIRST_PATTERN, "$3-$2-$1 $4:00")
    normalized = when(text.rlike(YEAR_FIRST_PATTERN), text).when(
        text.rlike(DAY_FIRST_PATTERN), reordered
    )
    return concat(normalized, lit("Z")).try_cast("timestamp")


def to_utc_date(timestamp: Column) -> Column:
    """Return the UTC date of ``timestamp``. Spark's built-in date functions would use the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )
