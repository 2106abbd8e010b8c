"""Cleaning of hand-typed spreadsheet text: trimming, labels, numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space including tabs and no-break spaces.
EDGE_SPACE = r"(?U)^\s+|\s+$"
# A plain number as typed: sign, digits with optional fraction or a
# leading-dot fraction, optional exponent; no commas, no inf or nan.
NUMBER_TEXT = r"^[+-]?(\d+(\.\d+)?|\.\d+)([eE][+-]?\d+)?$"
# Lab cell texts that mean "no value" under the lenient lab-number rule.
LAB_NULL_MARKERS = ["", "-", "N/A", "NA", "NAN", "NONE", "NR", "NULL", "STOP"]


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_all(c) -> Column:
    """Trim spaces, tabs and no-break spaces at both ends."""
    return F.regexp_replace(col_(c), EDGE_SPACE, "")


def collapse_space(c) -> Column:
    """Trim and collapse every white space run to one space."""
    return F.regexp_replace(trim_all(c), r"(?U)\s+", " ")


def fold(c) -> Column:
    """Case-fold, trim and collapse white space: the loose sheet-name key."""
    return F.lower(collapse_space(c))


def label_key(c) -> Column:
    """Lower case, every run of non-alphanumerics one space, trimmed."""
    return F.trim(F.regexp_replace(F.lower(col_(c)), r"[^a-z0-9]+", " "))


def alnum_upper(c) -> Column:
    """Upper case with only letters and digits kept."""
    return F.regexp_replace(F.upper(col_(c)), r"[^A-Z0-9]", "")


def alnum_lower(c) -> Column:
    """Lower case with only letters and digits kept."""
    return F.regexp_replace(F.lower(col_(c)), r"[^a-z0-9]", "")


def number_from_text(c) -> Column:
    """The number a trimmed text spells, or NULL when it is not a plain number."""
    t = trim_all(c)
    return F.when(t.rlike(NUMBER_TEXT), t.try_cast("double"))


def strict_number(num, text) -> Column:
    """Typed number, else a text that is exactly a number (12.5% is not)."""
    return F.coalesce(col_(num), number_from_text(text))


def lab_number(num, text) -> Column:
    """Typed number, else lenient lab text: markers are NULL, commas and
    trailing percent signs are dropped before the number is read."""
    t = trim_all(text)
    cleaned = trim_all(F.regexp_replace(F.regexp_replace(t, ",", ""), "%+$", ""))
    from_text = F.when(~F.upper(t).isin(LAB_NULL_MARKERS), number_from_text(cleaned))
    return F.coalesce(col_(num), from_text)


def shortest_decimal(c) -> Column:
    """A double in shortest round-trip decimal form (9.05, 9.1, 12.0)."""
    return col_(c).cast("string")


def cell_text(num, text) -> Column:
    """The text of a cell as a person reads it: trimmed text, else the number."""
    return F.coalesce(trim_all(text), shortest_decimal(num))


def round_half_away(c, places: int) -> Column:
    """Round half away from zero at the given decimal places, on the scaled
    binary value: ``round(x * 10^d) / 10^d``, as SQL engines and column
    libraries round doubles (so 32.4085 at 3 places is 32.408)."""
    scale = float(10 ** places)
    return F.round(col_(c) * scale, 0) / scale


def exact_mean(c) -> Column:
    """Mean of doubles computed in exact decimal arithmetic, so the result
    (and any rounding of it) does not depend on row or partition order."""
    return F.avg(col_(c).cast("decimal(38,12)")).cast("double")
