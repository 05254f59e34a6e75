"""The raw listing files in their two dialects.

* ``comma``: every field double-quoted, inner quotes doubled, a header first.
* ``semicolon``: no header; only names containing ``,``, ``;`` or ``"`` are quoted.

Fields are split outside quotes, enclosing quotes removed and doubled quotes
kept once.  Text is kept exactly: no trimming, no decoding of HTML entities.
Lines that are blank, have an unclosed quote or do not have exactly five
fields are skipped (or set apart by :func:`listing_line_quarantine`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from pricetrends.functions.text import LISTING_FIELDS, quoted_fields, quoted_line_pattern
from pricetrends.schemas import COMPANY_COLUMNS
from pricetrends.session import replace_table

DIALECT_SEPARATORS = {"comma": ",", "semicolon": ";"}


def _blank() -> Column:
    return F.col("line").rlike(r"^\s*$")


def _well_formed(sep: str) -> Column:
    return F.col("line").rlike(quoted_line_pattern(sep, len(LISTING_FIELDS)))


def _is_comma_header() -> Column:
    fields = quoted_fields(F.col("line"), ",")
    return (F.col("dialect") == "comma") & _well_formed(",") & (fields == F.array(*[F.lit(f) for f in LISTING_FIELDS]))


def parse_listing(lines: DataFrame, dialect: str) -> DataFrame:
    """Typed listing rows of one dialect, in ``line_id`` order; repeats kept."""
    sep = DIALECT_SEPARATORS[dialect]
    rows = lines.where((F.col("dialect") == dialect) & ~_blank() & _well_formed(sep))
    if dialect == "comma":
        rows = rows.where(~_is_comma_header())
    fields = quoted_fields(F.col("line"), sep)
    return (rows.select("line_id", *[F.get(fields, i).alias(name) for i, name in enumerate(LISTING_FIELDS)])
            .orderBy("line_id").select(*COMPANY_COLUMNS))


def scan_companies_csv(lines: DataFrame) -> DataFrame:
    """Listing rows from the quoted comma file with its header."""
    return parse_listing(lines, "comma")


def scan_companies_semicolon(lines: DataFrame) -> DataFrame:
    """Listing rows from the semicolon file, where only some names are quoted."""
    return parse_listing(lines, "semicolon")


def bad_listing_lines(lines: DataFrame) -> DataFrame:
    """Non-blank, non-header lines of either dialect that do not parse into five fields."""
    well_formed = (F.when(F.col("dialect") == "comma", _well_formed(","))
                   .when(F.col("dialect") == "semicolon", _well_formed(";"))
                   .otherwise(F.lit(False)))
    return (lines.where(~_blank() & ~well_formed & ~_is_comma_header())
            .select("line_id", "dialect", "line"))


def listing_line_quarantine(lines: DataFrame, table: str = "listing_lines_quarantine") -> DataFrame:
    """Write the bad listing lines to a quarantine table and return it."""
    replace_table(bad_listing_lines(lines), table)
    return lines.sparkSession.table(table)


def companies_load_table(lines: DataFrame, table: str = "companies_loaded") -> DataFrame:
    """Drop and recreate ``table`` with the rows of the quoted comma listing file."""
    replace_table(scan_companies_csv(lines), table)
    return lines.sparkSession.table(table)


def _field_sql(sep: str) -> str:
    return f'("(?:[^"]|"")*"|[^{sep}"]*)'


def _unquote_sql(expr: str) -> str:
    return f"""CASE WHEN {expr} LIKE '"%' THEN replace(substr({expr}, 2, length({expr}) - 2), '""', '"') ELSE {expr} END"""


def _listing_sql(dialect: str) -> str:
    sep = DIALECT_SEPARATORS[dialect]
    pattern = "^" + sep.join([_field_sql(sep)] * 5) + "$"
    fields = ", ".join(f"{_unquote_sql(f'regexp_extract(line, {chr(39)}{pattern}{chr(39)}, {i + 1})')} AS {name}"
                       for i, name in enumerate(LISTING_FIELDS))
    header = " AND ".join(f"{name} = '{name}'" for name in LISTING_FIELDS)
    skip_header = f"WHERE NOT ({header})" if dialect == "comma" else ""
    return f"""
SELECT ticker, exchange, name, sector, industry FROM (
  SELECT line_id, {fields} FROM listing_lines
  WHERE dialect = '{dialect}' AND NOT regexp_full_match(line, '\\s*') AND regexp_full_match(line, '{pattern}')
) {skip_header}
ORDER BY line_id
"""


SCAN_COMPANIES_CSV_SQL = _listing_sql("comma")
SCAN_COMPANIES_SEMICOLON_SQL = _listing_sql("semicolon")


def _bad_lines_sql() -> str:
    conds = []
    for dialect, sep in DIALECT_SEPARATORS.items():
        pattern = "^" + sep.join([_field_sql(sep)] * 5) + "$"
        conds.append(f"(dialect = '{dialect}' AND regexp_full_match(line, '{pattern}'))")
    header = '"' + '","'.join(LISTING_FIELDS) + '"'
    return f"""
SELECT line_id, dialect, line FROM listing_lines
WHERE NOT regexp_full_match(line, '\\s*') AND NOT ({' OR '.join(conds)})
  AND NOT (dialect = 'comma' AND line = '{header}')
"""


LISTING_LINE_QUARANTINE_SQL = _bad_lines_sql()


def listing_snapshot_merge(companies: DataFrame, lines: DataFrame, table: str = "listing_history") -> DataFrame:
    """The current listing merged with a newer snapshot, written to ``table``: what is new, kept or ended.

    ``ticker_change`` says the same for the ticker as a whole.  Rows compare
    by exact text, NULL equals NULL, and repeated listings count once.
    """
    newer = scan_companies_csv(lines).unionByName(scan_companies_semicolon(lines)).select(*COMPANY_COLUMNS)
    both = companies.select(*COMPANY_COLUMNS, F.lit(True).alias("old"), F.lit(False).alias("new")).unionByName(
        newer.select("*", F.lit(False).alias("old"), F.lit(True).alias("new")))
    rows = both.groupBy(*COMPANY_COLUMNS).agg(F.max("old").alias("old"), F.max("new").alias("new"))
    ticker = Window.partitionBy("ticker")
    status = F.when(~F.col("old"), "new").when(~F.col("new"), "ended").otherwise("kept")
    change = (F.when(~F.max("old").over(ticker), "added").when(~F.max("new").over(ticker), "dropped")
              .when(F.min(F.col("old") & F.col("new")).over(ticker), "same").otherwise("changed"))
    replace_table(rows.select(*COMPANY_COLUMNS, status.alias("status"), change.alias("ticker_change")), table)
    return companies.sparkSession.table(table)


LISTING_SNAPSHOT_MERGE_SQL = f"""
WITH n AS (SELECT * FROM ({SCAN_COMPANIES_CSV_SQL}) UNION SELECT * FROM ({SCAN_COMPANIES_SEMICOLON_SQL})),
o AS (SELECT DISTINCT ticker, exchange, name, sector, industry FROM companies),
r AS (SELECT *, 'kept' AS status FROM (SELECT * FROM o INTERSECT SELECT * FROM n)
      UNION ALL SELECT *, 'ended' FROM (SELECT * FROM o EXCEPT SELECT * FROM n)
      UNION ALL SELECT *, 'new' FROM (SELECT * FROM n EXCEPT SELECT * FROM o)),
t AS (SELECT ticker, list(DISTINCT status) AS found FROM r GROUP BY ticker)
SELECT r.*, CASE WHEN found = ['new'] THEN 'added' WHEN found = ['ended'] THEN 'dropped'
                 WHEN found = ['kept'] THEN 'same' ELSE 'changed' END
FROM r JOIN t ON t.ticker IS NOT DISTINCT FROM r.ticker
"""
