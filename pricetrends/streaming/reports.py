"""Streaming versions of the reports.

Price rows (or updates) arrive as a file stream, in any order and in any
number of micro-batches; no row is dropped for lateness, so there is no
watermark.  Each report keeps its state in two places:

* Spark's state store (through the query checkpoint) holds the running
  aggregate per key and emits, in ``update`` mode, the keys a batch changed;
* a :class:`~pricetrends.streaming.state.BatchLog` records those emitted
  rows batch by batch, so writing a batch costs in proportion to the keys it
  touched.

When the available input has been processed the current state (latest row
per key) is read from the log and the result table is published as a new
version folder.  A restart resumes from the checkpoint; a replayed batch
writes the same log entry again, so nothing is counted twice.  The final
result equals the batch report over all rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from pricetrends.functions.changes import pct_change
from pricetrends.functions.prices import (
    DEFAULT_SINCE, DEFAULT_YEARS, as_date, rows_in_years, rows_since, valid_prices, with_year,
)
from pricetrends.operators.summaries import (
    as_stored, endpoint_aggs, merge_summaries, summary_aggs, ticker_year_summary, volume_total,
)
from pricetrends.operators.upsert import apply_updates, latest_updates
from pricetrends.plans.sectors import year_trends_from_summaries
from pricetrends.plans.stored import ticker_bucket, write_prices_by_year
from pricetrends.plans.tickers import summary_order
from pricetrends.plans.trends import groups_from_ticker_endpoints
from pricetrends.schemas import PRICE_COLUMNS, PRICE_UPDATES, PRICES, SUMMARY_COLUMNS, TICKER_YEAR_SUMMARY
from pricetrends.session import latest_version, list_dirs, list_names, new_version_dir
from pricetrends.sources.inputs import list_files
from pricetrends.streaming.state import BatchLog


def read_stream(spark: SparkSession, source: str, schema=PRICES, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of Parquet rows under ``source`` (a folder or a glob)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def progress_dir(spark: SparkSession, base: str, streamed: str, fixed: tuple[str, ...] = ()) -> str:
    """The folder of a stream's progress under ``base``: the last one if it still fits the input, else a new one.

    Progress fits while the files of ``streamed`` that were there before are
    unchanged (more may have come) and those of ``fixed``, from which a
    starting table was built, are exactly the same.  After a table was
    replaced at its path the stream thus starts afresh, and its result equals
    the batch report again.
    """
    now = list_files(spark, [streamed]).withColumn("fixed", F.lit(False))
    if fixed:
        now = now.unionByName(list_files(spark, list(fixed)).withColumn("fixed", F.lit(True)))
    for name in reversed(list_dirs(spark, base)):
        root = f"{base}/{name}"
        known = latest_version(spark, f"{root}/inputs")
        if known is None:
            continue
        before = spark.read.schema(now.schema).parquet(known)
        added = now.exceptAll(before)
        if not before.exceptAll(now).isEmpty() or not added.where("fixed").isEmpty():
            break
        if not added.isEmpty():
            now.write.mode("errorifexists").parquet(new_version_dir(f"{root}/inputs"))
        return root
    root = new_version_dir(base)
    now.write.mode("errorifexists").parquet(new_version_dir(f"{root}/inputs"))
    return root


def run_to_end(stream: DataFrame, root: str, on_batch: Callable[[DataFrame, int], None],
               output_mode: str = "update") -> None:
    """Process everything available now, then stop; progress is kept under ``root``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        # The micro-batch is written once and read back, so the stateful plan
        # runs exactly once per batch however often on_batch uses the rows;
        # a replayed batch writes a fresh attempt folder next to the old one.
        staged = new_version_dir(f"{root}/batches/{batch_id:020d}")
        batch.write.mode("errorifexists").parquet(staged)
        on_batch(batch.sparkSession.read.parquet(staged), batch_id)

    query = (stream.writeStream.outputMode(output_mode).foreachBatch(handle)
             .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()


def _committed_batches(spark: SparkSession, root: str) -> int:
    return len([n for n in list_names(spark, f"{root}/checkpoint/commits") if n.isdigit()])


def _current_or_fail(spark: SparkSession, log: BatchLog, root: str, initial: DataFrame | None = None):
    """The current state after a snapshot of the log; an error if batches were committed without a log."""
    if not log.batches() and _committed_batches(spark, root) > 0:
        raise RuntimeError(f"stream under {root} has committed batches but no finished log entry")
    log.snapshot()
    return log.current(initial)


def _publish(df: DataFrame, base: str) -> DataFrame:
    """Write ``df`` as a new version folder under ``base`` and return it read back."""
    path = new_version_dir(base)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def _ensure_base(spark: SparkSession, base: str, build: Callable[[], DataFrame]) -> DataFrame:
    """The starting table stored under ``base``, built once (a finished earlier build is reused)."""
    path = latest_version(spark, base)
    if path is None:
        path = new_version_dir(base)
        build().write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def _empty(spark: SparkSession, like: DataFrame) -> DataFrame:
    return spark.createDataFrame([], like.schema)


def _or_empty(df: DataFrame | None, like: DataFrame) -> DataFrame:
    return df if df is not None else _empty(like.sparkSession, like)


def _keep_running(log: BatchLog) -> Callable[[DataFrame, int], None]:
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        log.append(batch, batch_id)
    return on_batch


# -- job 1 ----------------------------------------------------------------

def _ticker_report(per_ticker: DataFrame) -> DataFrame:
    return per_ticker.select(
        "ticker", pct_change("first_close", "last_close").alias("pct_change"), "min_close", "max_close",
        F.try_divide(F.col("sum_volume").cast("double"), F.col("n_volume")).alias("avg_volume"))


def stream_ticker_summary(spark: SparkSession, source: str, root: str, since=DEFAULT_SINCE,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """The whole-period ticker report kept current over streamed daily rows."""
    rows = rows_since(valid_prices(read_stream(spark, source, PRICES, max_files_per_trigger)), since)
    per_ticker = rows.groupBy("ticker").agg(
        *endpoint_aggs(), F.min("close").alias("min_close"), F.max("close").alias("max_close"),
        volume_total("volume"),
        F.count("volume").alias("n_volume"))
    log = BatchLog(spark, f"{root}/state", ["ticker"])
    run_to_end(per_ticker, root, _keep_running(log))
    state = _current_or_fail(spark, log, root)
    state = state if state is not None else _empty(spark, per_ticker)
    return _publish(_ticker_report(state).orderBy(*summary_order()), f"{root}/result")


# -- job 2 ----------------------------------------------------------------

def stream_sector_year_trends(spark: SparkSession, source: str, companies: DataFrame, root: str,
                              since=DEFAULT_SINCE, max_files_per_trigger: int | None = None) -> DataFrame:
    """Sector-year trends kept current over streamed daily rows and a static listing.

    The state is the ticker-year summary; the listing is joined only to it.
    """
    rows = rows_since(valid_prices(read_stream(spark, source, PRICES, max_files_per_trigger)), since)
    summaries = with_year(rows).groupBy("ticker", "year").agg(*summary_aggs())
    log = BatchLog(spark, f"{root}/state", ["ticker", "year"])
    run_to_end(summaries, root, _keep_running(log))
    state = _current_or_fail(spark, log, root)
    state = state if state is not None else _empty(spark, summaries)
    since_year = int(str(since)[:4])
    return _publish(year_trends_from_summaries(state, companies, "sector", since_year), f"{root}/result")


# -- job 3 ----------------------------------------------------------------

def stream_same_trend_groups(spark: SparkSession, source: str, companies: DataFrame, root: str,
                             years=DEFAULT_YEARS, max_files_per_trigger: int | None = None) -> DataFrame:
    """Same-trend groups kept current over streamed daily rows and a static listing.

    The state is one endpoint row per ticker and year; companies may move
    between groups while rows arrive, only the final state counts.
    """
    rows = rows_in_years(valid_prices(read_stream(spark, source, PRICES, max_files_per_trigger)), years)
    per_ticker = with_year(rows).groupBy("ticker", "year").agg(*endpoint_aggs())
    log = BatchLog(spark, f"{root}/state", ["ticker", "year"])
    run_to_end(per_ticker, root, _keep_running(log))
    state = _current_or_fail(spark, log, root)
    state = state if state is not None else _empty(spark, per_ticker)
    return _publish(groups_from_ticker_endpoints(state, companies, years), f"{root}/result")


# -- tables kept current, one folder per part --------------------------------

def _applied(spark: SparkSession, table: str, root: str) -> int | None:
    """The last batch of the stream under ``root`` that ``table`` holds."""
    if not spark.catalog.tableExists(table):
        return None
    found = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}
    return int(found["batch"]) if found.get("stream") == root and "batch" in found else None


def _point_parts(spark: SparkSession, table: str, path: str, column: str) -> None:
    """Point the partitions of ``table`` that have a folder under ``path`` there, each in one step."""
    known = {r.partition.partition("=")[2] for r in spark.sql(f"SHOW PARTITIONS {table}").collect()}
    written = {name.partition("=")[2] for name in list_dirs(spark, path) if name.startswith(f"{column}=")}
    new = [f"PARTITION ({column}='{part}') LOCATION '{path}/{column}={part}'" for part in sorted(written - known)]
    if new:
        spark.sql(f"ALTER TABLE {table} ADD {' '.join(new)}")
    for part in sorted(written & known):
        spark.sql(f"ALTER TABLE {table} PARTITION ({column}='{part}') SET LOCATION '{path}/{column}={part}'")


def keep_current(spark: SparkSession, table: str, root: str, log: BatchLog, schema: T.StructType, column: str, part: Column,
                 rows: Callable[[Callable[[DataFrame], DataFrame]], DataFrame], span: Callable[[list], Column] | None = None) -> DataFrame:
    """``table`` in one folder per value of ``part``, where only the parts that new batches touched are written again.

    ``rows`` gives the table's rows and takes a filter that narrows any of its
    inputs to the parts in question.  Parts are few, such as months or years.
    ``span`` is a wider condition for the same parts that scans can use.
    The table remembers the last batch it holds, so a run that stopped in
    between is made up for by the next; a missing table is written in full.
    """
    batches = log.batches()
    last, applied = (batches[-1][0] if batches else -1), _applied(spark, table, root)
    only: Callable[[DataFrame], DataFrame] = lambda df: df
    if applied is None:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        kind = schema[column].dataType.simpleString() if column in schema.names else "string"
        fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema if f.name != column)
        spark.sql(f"CREATE TABLE {table} ({fields}, {column} {kind}) USING parquet PARTITIONED BY ({column}) LOCATION '{root}/{table}'")
    elif last > applied:
        fresh = spark.read.parquet(*[path for number, path in batches if number > applied])
        touched = [r[0] for r in fresh.select(part).distinct().collect()]
        only = lambda df: df.where(part.isin(touched) & (span(touched) if span else F.lit(True)))
    if applied is None or last > applied:
        path = new_version_dir(f"{root}/{table}")
        rows(only).withColumn(column, part).hint("rebalance", column).write.mode("errorifexists").partitionBy(column).parquet(path)
        _point_parts(spark, table, path, column)
        spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('stream'='{root}', 'batch'='{last}')")
    return spark.table(table).select(*schema.names)


# -- stored summary fed by the update feed ----------------------------------

def stream_ticker_year_summary(spark: SparkSession, prices: DataFrame, updates_source: str, root: str,
                               max_files_per_trigger: int | None = None, table: str = "ticker_year_summary_streamed") -> DataFrame:
    """The stored ticker-year summary, updated key by key as update rows stream in as extra rows.

    The summary of ``prices`` is stored once; each batch writes the merged
    summary of only the ticker-years it touched (stored rows plus the running
    summary of the streamed rows).  Of ``table``, only the years that a run
    touched are written again.
    """
    base = _ensure_base(spark, f"{root}/base", lambda: ticker_year_summary(prices))
    extra = read_stream(spark, updates_source, PRICE_UPDATES, max_files_per_trigger).select(*PRICE_COLUMNS)
    running = with_year(valid_prices(extra)).groupBy("ticker", "year").agg(*summary_aggs())
    keys = ["ticker", "year"]
    log = BatchLog(spark, f"{root}/state", keys)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        touched_base = base.join(batch.select(*keys), keys, "left_semi")
        merged = merge_summaries(touched_base.unionByName(batch.select(*SUMMARY_COLUMNS))).select(*SUMMARY_COLUMNS)
        log.append(merged, batch_id)

    run_to_end(running, root, on_batch)
    _current_or_fail(spark, log, root, initial=base)
    return keep_current(spark, table, root, log, TICKER_YEAR_SUMMARY, "year", F.col("year"),
                        lambda only: as_stored(log.current(only(base), restrict=only)))


# -- price table fed by the update feed ------------------------------------

def stream_prices_upsert(spark: SparkSession, prices: DataFrame, updates_source: str, root: str,
                         max_files_per_trigger: int | None = None, table: str = "prices_streamed") -> DataFrame:
    """Apply the streamed update feed to the price table, newest correction winning per key.

    The stream keeps the winning update per ``(ticker, date)``.  The merged
    prices are ``table``, in one folder per month.  When the available input
    has been processed, only the months that it touched are written again,
    from the price rows and all winners of these months.
    """
    updates = read_stream(spark, updates_source, PRICE_UPDATES, max_files_per_trigger)
    winners = latest_updates(updates)
    log = BatchLog(spark, f"{root}/winners", ["ticker", "date"])
    run_to_end(winners, root, _keep_running(log))
    _current_or_fail(spark, log, root)
    # Rows without a date have a folder of their own.
    month = F.coalesce(F.date_format("date", "yyyy-MM"), F.lit("undated"))
    return keep_current(spark, table, root, log, PRICES, "month", month,
                        lambda only: apply_updates(only(prices), _or_empty(log.current(restrict=only), winners)),
                        span=lambda months: F.col("date").between(as_date(f"{min(months)}-01"), F.last_day(F.lit(as_date(f"{max(months)}-01")))))


# -- job 2 kept current under corrections -------------------------------------

def sector_year_trends_incremental(spark: SparkSession, prices: DataFrame, companies: DataFrame,
                                   updates_source: str, root: str, since=DEFAULT_SINCE,
                                   max_files_per_trigger: int | None = None, buckets: int = 16) -> DataFrame:
    """Sector-year trends kept equal to a full rerun on the merged prices, batch by batch.

    For each batch of corrections: the winning update per ``(ticker, date)``
    is updated for the keys the batch touches; only the ticker-years the batch
    touches are re-summarised from their daily rows with all winners applied;
    the stored ticker-year summary is updated for those keys (a ticker-year
    left without valid rows is removed).  The trends are computed from the
    stored summary.

    The price rows are stored once in folders by year and ``buckets`` of
    tickers, and a batch reads only the folders of its ticker-years.
    """
    keys = ["ticker", "year"]
    base = _ensure_base(spark, f"{root}/base", lambda: ticker_year_summary(rows_since(prices, since)))
    daily = latest_version(spark, f"{root}/prices") or write_prices_by_year(rows_since(prices, since), f"{root}/prices", buckets)
    winners_log = BatchLog(spark, f"{root}/winners", ["ticker", "date"])
    summary_log = BatchLog(spark, f"{root}/summary", keys)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch_winners = latest_updates(batch)
        earlier = winners_log.current(before=batch_id, only_keys=batch_winners)
        if earlier is not None:
            batch_winners = latest_updates(earlier.unionByName(batch_winners))
        winners_log.append(batch_winners, batch_id)
        touched = with_year(batch_winners).select(*keys).distinct()

        def in_touched_years(log: DataFrame) -> DataFrame:
            return with_year(log).join(touched, keys, "left_semi").drop("year")

        touched_winners = winners_log.current(before=batch_id + 1, restrict=in_touched_years)
        touched_rows = daily_rows_of(spark, daily, touched, buckets).drop("year")
        refreshed = ticker_year_summary(rows_since(apply_updates(touched_rows, touched_winners), since))
        emptied = touched.join(refreshed.select(*keys), keys, "left_anti")
        summary_log.append(refreshed, batch_id, deleted_keys=emptied)

    updates = read_stream(spark, updates_source, PRICE_UPDATES, max_files_per_trigger)
    run_to_end(updates, root, on_batch, output_mode="append")
    state = _current_or_fail(spark, summary_log, root, initial=base)
    since_year = int(str(since)[:4])
    return _publish(year_trends_from_summaries(state, companies, "sector", since_year), f"{root}/result")


def daily_rows_of(spark: SparkSession, path: str, ticker_years: DataFrame, buckets: int) -> DataFrame:
    """The rows of some ticker-years from prices that :func:`~pricetrends.plans.stored.write_prices_by_year` dealt into ``buckets``.

    Only their folders are read; there are at most years times buckets of them.
    """
    folders: dict[int, list[int]] = {}
    for row in ticker_years.select("year", ticker_bucket(buckets).alias("bucket")).distinct().collect():
        folders.setdefault(row.year, []).append(row.bucket)
    wanted = F.lit(False)
    for year, numbers in sorted(folders.items()):
        wanted |= (F.col("year") == year) & F.col("bucket").isin(sorted(numbers))
    schema = T.StructType([*PRICES.fields, T.StructField("year", T.IntegerType()), T.StructField("bucket", T.IntegerType())])
    rows = spark.read.schema(schema).parquet(path).where(wanted)
    return rows.drop("bucket").join(ticker_years.select("ticker", "year"), ["ticker", "year"], "left_semi").select(*PRICE_COLUMNS, "year")
