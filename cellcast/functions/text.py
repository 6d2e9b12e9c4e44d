"""Text cleaning expressions for categories, flags and numeric text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.strip() removes: ASCII white space, the information
# separators 0x1C-0x1F, NEL 0x85 and every Unicode separator (Zs, Zl, Zp),
# which covers the no-break space.  The class is valid in both Java regex
# (Spark) and RE2 (DuckDB).
UNICODE_SPACE = r"[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]"
ASCII_SPACE = r"[ \t\n\r\f\x{0B}]"

# Flag words that mean "yes"; every other value, missing included, means 0.
TRUE_WORDS = ("true", "yes", "allowed", "1")

# Plain decimal or exponent number with an optional sign.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INFINITIES = {"inf": float("inf"), "-inf": float("-inf")}

# Text tokens a CSV reader with default settings treats as missing.
NA_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)


def strip_unicode(c: Column) -> Column:
    """Remove leading and trailing Unicode white space; null stays null."""
    return F.regexp_replace(c, rf"^{UNICODE_SPACE}+|{UNICODE_SPACE}+$", "")


def clean_category(c: Column) -> Column:
    """Stripped category text with case kept; a missing value becomes 'nan'."""
    return F.coalesce(strip_unicode(c), F.lit("nan"))


def flag_to_int(c: Column) -> Column:
    """Free-text yes/no flag to 0/1: case and surrounding space don't matter."""
    return F.when(F.lower(strip_unicode(c)).isin(*TRUE_WORDS), F.lit(1)).otherwise(F.lit(0))


def to_number(c: Column) -> Column:
    """Numeric text to double after trimming ASCII white space; else null.

    Commas, units, letters, 'NaN' and inner no-break spaces give null; only
    'inf' and '-inf' give infinities.
    """
    t = F.regexp_replace(c, rf"^{ASCII_SPACE}+|{ASCII_SPACE}+$", "")
    number = F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))
    for text, value in INFINITIES.items():
        number = number.when(t == text, F.lit(value))
    return number


def null_na_tokens(c: Column) -> Column:
    """Exact (case-sensitive, untrimmed) NA tokens become null."""
    return F.when(c.isin(*NA_TOKENS), F.lit(None).cast("string")).otherwise(c)
