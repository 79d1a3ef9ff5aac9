"""Column expressions shared by the jobs. All are built-in Spark SQL expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Valid review ratings: whole stars from one to five.
VALID_STARS = (1.0, 2.0, 3.0, 4.0, 5.0)

# The header line of the rating exports, which reappears inside concatenated files.
RATING_HEADER = ("user_id", "business_id", "stars")


def valid_stars(col: str | Column = "stars") -> Column:
    """True for a whole rating from 1 to 5; false for null, fractions and out-of-range values."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.isin(*VALID_STARS), F.lit(False))


def is_header_row(names=RATING_HEADER) -> Column:
    """True where every column holds its own name (a repeated CSV header line)."""
    cond = F.lit(True)
    for name in names:
        cond = cond & F.coalesce(F.col(name) == F.lit(name), F.lit(False))
    return cond


def parse_rating(col: str = "stars") -> Column:
    """Trim surrounding spaces and read a decimal number; null when empty or not a number."""
    trimmed = F.trim(F.col(col))
    number = F.expr(f"try_cast(trim({col}) AS DOUBLE)")
    # Only plain decimal notation counts as a number, so text such as 'NaN' is rejected.
    plain = trimmed.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")
    return F.when(plain, number)


def category_list(col: str = "categories") -> Column:
    """Split on the two-character separator ', ' in original order; null stays null."""
    return F.split(F.col(col), ", ", -1)


def clean_category_set(col: str = "categories") -> Column:
    """Split on commas, trim each label, drop empty labels and repeats (case kept)."""
    parts = F.transform(F.split(F.col(col), ",", -1), lambda x: F.trim(x))
    return F.array_distinct(F.filter(parts, lambda x: x != F.lit("")))


def python_tuple_text(items: Column) -> Column:
    """Render a sorted array of ids as a Python tuple literal: ('a') or ('a', 'b')."""
    quoted = F.transform(items, lambda x: F.concat(F.lit("'"), x, F.lit("'")))
    return F.concat(F.lit("("), F.array_join(quoted, ", "), F.lit(")"))
