"""The raw comma-delimited price file: parsing, validation, typed loading.

Lines look like ``ticker,open,close,adj_close,low,high,volume,date`` with no
quoting.  Deliveries are dirty: empty fields, ``N/A`` closes, ``yyyy/mm/dd``
dates, 7 or 9 fields, stray spaces, trailing carriage returns, blank lines.

Two rules apply:

* **load** -- a line becomes a typed row when it has 8 fields, a ticker, a
  numeric close and an ISO date; other bad fields become NULL.
* **strict** -- a line is good when, in addition, every price is numeric or
  empty and the volume is a whole number or empty.  The header is neither.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, functions as F

from pricetrends.functions.text import (
    PRICE_HEADER, comma_fields, decimal_or_null, is_decimal, is_iso_date, is_whole, whole_or_null,
)
from pricetrends.schemas import PRICE_COLUMNS, PRICE_LINES, PRICES
from pricetrends.session import point_table, replace_table, shared_dir

_PRICE_FIELDS = ["open", "close", "adj_close", "low", "high"]


def _field(i: int) -> Column:
    return F.get(F.col("_fields"), i)


def _with_fields(lines: DataFrame) -> DataFrame:
    return lines.withColumn("_fields", comma_fields(F.col("line")))


def _is_header() -> Column:
    return F.array_join(F.col("_fields"), ",") == F.lit(PRICE_HEADER)


def _loadable() -> Column:
    return ((F.size("_fields") == 8) & (_field(0) != "") & is_decimal(_field(2))
            & is_iso_date(_field(7)))


def _strictly_good() -> Column:
    cond = (F.size("_fields") == 8) & (_field(0) != "") & is_iso_date(_field(7))
    for i in range(1, 6):
        cond = cond & ((_field(i) == "") | is_decimal(_field(i)))
    return cond & ((_field(6) == "") | is_whole(_field(6)))


def _typed() -> list[Column]:
    cols = [_field(0).alias("ticker")]
    cols += [decimal_or_null(_field(i)).alias(name) for i, name in enumerate(_PRICE_FIELDS, start=1)]
    cols += [whole_or_null(_field(6)).alias("volume"), _field(7).try_cast("date").alias("date")]
    return cols


def parse_price_lines(lines: DataFrame) -> DataFrame:
    """Typed price rows from raw lines under the load rule; malformed lines are skipped."""
    return _with_fields(lines).where(_loadable()).select(*_typed())


def split_price_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Strict validation: (typed good rows, bad lines with ``line_id`` and ``line`` as stored)."""
    parsed = _with_fields(lines)
    good = parsed.where(_strictly_good()).select(*_typed())
    bad = parsed.where(~_strictly_good() & ~_is_header()).select("line_id", "line")
    return good, bad


def _sorted_out(lines: DataFrame, good: Column, name: str) -> tuple[str, str]:
    """Parse the lines once; typed rows and the lines that are no rows go to two folders, whose paths are returned."""
    parsed = _with_fields(lines).withColumn("_good", F.coalesce(good, F.lit(False))).where(F.col("_good") | ~_is_header())
    typed = [F.when(F.col("_good"), value).alias(column) for value, column in zip(_typed(), PRICE_COLUMNS)]
    as_sent = [F.when(~F.col("_good"), F.col(column)).alias(column) for column in ("line_id", "line")]
    path = f"{shared_dir(lines.sparkSession)}/tables/{name}/{uuid.uuid4().hex}"
    parsed.select(*typed, *as_sent, "_good").write.mode("errorifexists").partitionBy("_good").parquet(path)
    return f"{path}/_good=true", f"{path}/_good=false"


def load_price_lines(lines: DataFrame, good_table: str, bad_table: str, strict: bool = False) -> tuple[DataFrame, DataFrame]:
    """Replace two tables with the typed rows and with the lines that are no rows, from one pass over the text.

    Lines are judged by the load rule, or by the ``strict`` one; the header is in neither table.
    """
    spark = lines.sparkSession
    good, bad = _sorted_out(lines, _strictly_good() if strict else _loadable(), good_table)
    return point_table(spark, good_table, good, PRICES), point_table(spark, bad_table, bad, PRICE_LINES)


def price_line_quarantine(lines: DataFrame, good_table: str = "prices_validated",
                          bad_table: str = "price_lines_quarantine") -> DataFrame:
    """Write good lines as typed rows and set bad lines apart in a quarantine table, which is returned."""
    return load_price_lines(lines, good_table, bad_table, strict=True)[1]


def prices_load_table(lines: DataFrame, table: str = "prices_loaded") -> DataFrame:
    """Drop and recreate ``table`` with the typed rows of the raw price lines."""
    replace_table(parse_price_lines(lines).select(*PRICE_COLUMNS), table)
    return lines.sparkSession.table(table)


def scan_text_split(lines: DataFrame) -> DataFrame:
    """Split every non-blank line on commas and keep ticker, close and date as stored text."""
    fields = F.split(F.col("line"), ",", -1)
    return (lines.where(~F.col("line").rlike(r"^\s*$"))
            .select("line_id", F.get(fields, 0).alias("ticker"), F.get(fields, 2).alias("close"),
                    F.get(fields, 7).alias("date")))


_DEC = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
_PARSED_LINES = r"""
  SELECT line_id, line, list_transform(string_split(regexp_replace(line, '\r$', ''), ','), lambda x: trim(x, ' ')) AS f
  FROM price_lines
"""


def _num(i: int) -> str:
    return f"CASE WHEN regexp_matches(f[{i}], '{_DEC}') THEN TRY_CAST(f[{i}] AS DOUBLE) END"


_LOADABLE = (f"len(f) = 8 AND f[1] <> '' AND regexp_matches(f[3], '{_DEC}') "
             "AND regexp_matches(f[8], '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AND TRY_CAST(f[8] AS DATE) IS NOT NULL")

PRICES_LOAD_TABLE_SQL = f"""
WITH l AS ({_PARSED_LINES})
SELECT f[1] AS ticker, {_num(2)} AS open, {_num(3)} AS close, {_num(4)} AS adj_close,
       {_num(5)} AS low, {_num(6)} AS high,
       CASE WHEN regexp_matches(f[7], '^[+-]?[0-9]+$') THEN TRY_CAST(f[7] AS BIGINT) END AS volume,
       CAST(f[8] AS DATE) AS date
FROM l WHERE {_LOADABLE}
"""

_STRICT = (f"len(f) = 8 AND f[1] <> '' AND regexp_matches(f[8], '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') "
           "AND TRY_CAST(f[8] AS DATE) IS NOT NULL "
           + " ".join(f"AND (f[{i}] = '' OR regexp_matches(f[{i}], '{_DEC}'))" for i in range(2, 7))
           + " AND (f[7] = '' OR (regexp_matches(f[7], '^[+-]?[0-9]+$') AND TRY_CAST(f[7] AS BIGINT) IS NOT NULL))")

PRICE_LINE_QUARANTINE_SQL = f"""
WITH l AS ({_PARSED_LINES})
SELECT line_id, line FROM l
WHERE NOT coalesce({_STRICT}, false)
  AND array_to_string(f, ',') <> 'ticker,open,close,adj_close,low,high,volume,date'
"""

SCAN_TEXT_SPLIT_SQL = r"""
WITH l AS (SELECT line_id, string_split(line, ',') AS f FROM price_lines
           WHERE NOT regexp_full_match(line, '\s*'))
SELECT line_id, f[1] AS ticker, f[3] AS close, f[8] AS date FROM l
"""
