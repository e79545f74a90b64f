"""Column expressions for parsing and formatting text.

All are built-in Spark SQL expressions, so they run inside whole-stage code
generation with no Python in the data path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One edge in text: ASCII digits, a comma, ASCII digits. Java's \d is ASCII-only.
EDGE_PATTERN = r"(\d+),(\d+)"
# The largest BIGINT, as text; longer or larger digit runs do not fit.
MAX_BIGINT_TEXT = "9223372036854775807"
# A saved rank line: "(" id "," JVM double text ")".
RANK_LINE_PATTERN = r"^\((\d+),([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?|NaN|-?Infinity)\)$"


def edge_matches(text: Column) -> Column:
    """Array of every non-overlapping 'digits,digits' match in the text, left to right."""
    return F.regexp_extract_all(text, F.lit(EDGE_PATTERN), 0)


def digits_fit_bigint(digits: Column) -> Column:
    """True when a run of ASCII digits is at most 9223372036854775807."""
    trimmed = F.regexp_replace(digits, r"^0+(?=\d)", "")
    return (F.length(trimmed) < F.lit(len(MAX_BIGINT_TEXT))) | (
        (F.length(trimmed) == F.lit(len(MAX_BIGINT_TEXT))) & (trimmed <= F.lit(MAX_BIGINT_TEXT))
    )


def jvm_double_text(value: Column) -> Column:
    """A double as the JVM prints it (``1.0E-4``, ``0.0123``); Spark's cast matches it."""
    return value.cast("double").cast("string")


def rank_line(id_col: Column, rank_col: Column) -> Column:
    """The saved line for one page: ``(id,rank)``."""
    return F.concat(F.lit("("), id_col.cast("string"), F.lit(","), jvm_double_text(rank_col), F.lit(")"))


def lines(content: Column) -> Column:
    """Split text into lines at '\\n'."""
    return F.split(content, "\n", -1)


def normalize_host(host: Column) -> Column:
    """Trim spaces, lower-case and drop one trailing dot."""
    h = F.lower(F.trim(host))
    return F.regexp_replace(h, r"\.$", "")


def url_host(url: Column) -> Column:
    """The text between '://' and the next '/', '?', '#' or the end, lower-cased."""
    return F.lower(F.regexp_extract(url, r"://([^/?#]*)", 1))
