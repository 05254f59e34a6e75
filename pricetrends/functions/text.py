"""Column expressions that parse raw delimited text lines.

Everything here is a built-in Spark expression (regular expressions, split,
higher-order array functions), so parsing runs inside whole-stage code
generation with no Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Header line of the raw comma-delimited price file.
PRICE_HEADER = "ticker,open,close,adj_close,low,high,volume,date"
# Field names of the listing files (the comma dialect starts with them, quoted).
LISTING_FIELDS = ["ticker", "exchange", "name", "sector", "industry"]

DECIMAL_RE = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
WHOLE_RE = r"^[+-]?[0-9]+$"
ISO_DATE_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def strip_cr(line: Column) -> Column:
    """Drop one trailing carriage return."""
    return F.regexp_replace(line, "\r$", "")


def comma_fields(line: Column) -> Column:
    """Split a line on every comma and trim spaces around each field."""
    return F.transform(F.split(strip_cr(line), ",", -1), lambda f: F.trim(f))


def is_decimal(text: Column) -> Column:
    return text.rlike(DECIMAL_RE)


def is_whole(text: Column) -> Column:
    return text.rlike(WHOLE_RE) & text.try_cast("long").isNotNull()


def is_iso_date(text: Column) -> Column:
    return text.rlike(ISO_DATE_RE) & text.try_cast("date").isNotNull()


def decimal_or_null(text: Column) -> Column:
    return F.when(is_decimal(text), text.try_cast("double"))


def whole_or_null(text: Column) -> Column:
    return F.when(is_whole(text), text.try_cast("long"))


def _field_re(sep: str) -> str:
    # A field is either double-quoted (a doubled quote stands for one quote)
    # or plain text without the separator or quotes.
    # Possessive repeats never go back, so a field of any length needs no deep stack.
    return f'"(?:[^"]++|"")*+"|[^{sep}"]*+'


def quoted_line_pattern(sep: str, n_fields: int) -> str:
    """Regular expression of a well-formed line with exactly ``n_fields`` fields."""
    field = _field_re(sep)
    return f"^(?:{field})(?:{sep}(?:{field})){{{n_fields - 1}}}$"


def quoted_fields(line: Column, sep: str) -> Column:
    """Quote-aware split: enclosing quotes removed, doubled quotes kept once.

    Only meaningful for lines that match :func:`quoted_line_pattern`.
    """
    # With a separator before every field, the first one too, no match is empty and none is skipped.
    raw = F.regexp_extract_all(F.concat(F.lit(sep), line), F.lit(f"{sep}({_field_re(sep)})"), 1)
    return F.transform(raw, lambda f: F.when(
        f.startswith('"'), F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))
    ).otherwise(f))
