"""Declared schemas of the inputs and of the stored summary table."""

from pyspark.sql import types as T

# Daily price rows: one row per ticker and trading day, as delivered.
PRICES = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("adj_close", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("date", T.DateType()),
])

PRICE_COLUMNS = [f.name for f in PRICES.fields]

# The raw text delivery: one row per line.
PRICE_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("line", T.StringType()),
])

# Company listing: a small dimension keyed (loosely) by ticker.
COMPANIES = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("sector", T.StringType()),
    T.StructField("industry", T.StringType()),
])

COMPANY_COLUMNS = [f.name for f in COMPANIES.fields]

# Late rows and corrections: a price row plus the moment it was sent.
PRICE_UPDATES = T.StructType(
    PRICES.fields + [T.StructField("received_at", T.TimestampType())]
)

# Mergeable per-(ticker, year) summary of daily prices.  Every column can be
# combined across batches without rereading rows (see operators.summaries).
TICKER_YEAR_SUMMARY = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("first_date", T.DateType()),
    T.StructField("first_close", T.DoubleType()),
    T.StructField("last_date", T.DateType()),
    T.StructField("last_close", T.DoubleType()),
    T.StructField("min_close", T.DoubleType()),
    T.StructField("max_close", T.DoubleType()),
    T.StructField("sum_close", T.DoubleType()),
    T.StructField("n_rows", T.LongType()),
    T.StructField("sum_volume", T.LongType()),
    T.StructField("n_volume", T.LongType()),
])

SUMMARY_COLUMNS = [f.name for f in TICKER_YEAR_SUMMARY.fields]
