"""Current output has one name, changes in one step and is only made anew where its input changed."""

from __future__ import annotations

import datetime as dt
import threading

import pytest
from pyspark.sql import functions as F

from pricetrends.operators.upsert import prices_upsert
from pricetrends.plans import jobs, sectors, stored
from pricetrends.schemas import PRICE_UPDATES, PRICES
from pricetrends.session import replace_table
from pricetrends.sources import exports, sinks
from pricetrends.sources.tables import read_companies, read_price_lines, read_price_updates, read_prices
from pricetrends.streaming import reports as streams
from tests.helpers import same_rows


@pytest.mark.parametrize("partition_by", [None, ["part"]])
def test_readers_always_find_a_whole_table(spark, partition_by):
    name = f"read_in_a_loop_{bool(partition_by)}".lower()
    rows = spark.range(100).select("id", (F.col("id") % 3).cast("int").alias("part"))
    replace_table(rows, name, partition_by)
    seen, stop = [], threading.Event()

    def read():
        while not stop.is_set():
            try:
                seen.append(spark.table(name).count())
            except Exception as error:  # whatever a reader runs into is a finding
                seen.append(repr(error))

    reader = threading.Thread(target=read)
    reader.start()
    for _ in range(8):
        replace_table(rows, name, partition_by)
    stop.set()
    reader.join()
    assert len(seen) > 3 and set(seen) == {100}


def test_replaced_table_may_have_other_columns(spark):
    replace_table(spark.range(3), "other_columns")
    assert replace_table(spark.range(4).withColumn("x", F.lit("a")), "other_columns").columns == ["id", "x"]
    assert spark.table("other_columns").count() == 4


def test_report_keeps_its_name_and_a_stopped_run_the_old_output(spark, scratch, data_root, monkeypatch):
    lines, out = read_price_lines(spark, str(data_root / "sf0.001")), str(scratch / "named_report")
    jobs.ticker_report_job(lines, out, table="named_report")
    before = spark.table("named_report").collect()
    assert before
    # A run that stops after writing has not moved the name yet.
    monkeypatch.setattr(jobs, "point_table", lambda *a: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        jobs.ticker_report_job(lines, out, since="2012-01-01", table="named_report")
    assert spark.table("named_report").collect() == before
    monkeypatch.undo()
    jobs.ticker_report_job(lines, out, since="2012-01-01", table="named_report")
    assert spark.table("named_report").collect() != before


def test_stored_summary_is_reused_until_its_input_changes(spark, scratch, data_root):
    prices, path = read_prices(spark, str(data_root / "sf0.001")), str(scratch / "changing_prices")
    prices.write.parquet(path)
    first = stored.current_ticker_year_summary(spark.read.parquet(path), "reused_summary")
    again = stored.current_ticker_year_summary(spark.read.parquet(path), "reused_summary")
    assert again.inputFiles() == first.inputFiles()
    prices.limit(1).withColumn("ticker", F.lit("NEW")).write.mode("append").parquet(path)
    later = stored.current_ticker_year_summary(spark.read.parquet(path), "reused_summary")
    assert not set(later.inputFiles()) & set(first.inputFiles())
    assert same_rows(later.collect(), stored.ticker_year_summary(spark.read.parquet(path)).collect())


def test_corrections_rewrite_only_their_month(spark, scratch, data_root):
    folder = str(data_root / "sf0.001")
    prices, updates = read_prices(spark, folder), read_price_updates(spark, folder)
    feed, root = str(scratch / "one_day_feed"), str(scratch / "one_day_root")
    updates.write.parquet(feed)
    first = streams.stream_prices_upsert(spark, prices, feed, root, table="one_day").inputFiles()
    day = spark.createDataFrame([("AAA", 1.0, 2.0, 2.0, 1.0, 2.0, 5, dt.date(2011, 5, 4), dt.datetime(2030, 1, 1))], PRICE_UPDATES)
    day.write.mode("append").parquet(feed)
    merged = streams.stream_prices_upsert(spark, prices, feed, root, table="one_day")
    changed = set(first) ^ set(merged.inputFiles())
    assert changed and all("month=2011-05" in path for path in changed)
    assert same_rows(merged.collect(), prices_upsert(prices, spark.read.schema(PRICE_UPDATES).parquet(feed)).collect())
    # A table that was lost, or left behind by a stopped run, is made up for.
    spark.sql("ALTER TABLE one_day SET TBLPROPERTIES ('batch'='0')")
    assert same_rows(streams.stream_prices_upsert(spark, prices, feed, root, table="one_day").collect(), merged.collect())
    spark.sql("DROP TABLE one_day")
    assert same_rows(streams.stream_prices_upsert(spark, prices, feed, root, table="one_day").collect(), merged.collect())


def test_streamed_summary_rewrites_only_its_year(spark, scratch, data_root):
    folder = str(data_root / "sf0.001")
    prices, feed, root = read_prices(spark, folder), str(scratch / "summary_feed"), str(scratch / "summary_root")
    read_price_updates(spark, folder).write.parquet(feed)
    first = streams.stream_ticker_year_summary(spark, prices, feed, root, table="one_year").inputFiles()
    spark.createDataFrame([("AAA", 1.0, 2.0, 2.0, 1.0, 2.0, 5, dt.date(2011, 5, 4), dt.datetime(2030, 1, 1))], PRICE_UPDATES).write.mode("append").parquet(feed)
    found = streams.stream_ticker_year_summary(spark, prices, feed, root, table="one_year")
    changed = set(first) ^ set(found.inputFiles())
    assert changed and all("year=2011" in path for path in changed)
    extra = spark.read.schema(PRICE_UPDATES).parquet(feed).select(*prices.columns)
    assert same_rows(found.collect(), stored.ticker_year_summary(prices.unionByName(extra)).collect())


def test_a_batch_for_one_ticker_reads_only_its_folders(spark, scratch, data_root):
    prices = read_prices(spark, str(data_root / "sf0.01"))
    path = stored.write_prices_by_year(prices, str(scratch / "bucketed"), buckets=8)
    wanted = spark.createDataFrame([("ZQXV", 2012), ("ZQXV", 2013)], "ticker string, year int")
    found = streams.daily_rows_of(spark, path, wanted, 8)
    expected = prices.where("ticker = 'ZQXV' AND year(date) IN (2012, 2013)")
    assert found.count() == expected.count() > 0
    number = wanted.select(stored.ticker_bucket(8)).first()[0]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert f"bucket#" in plan and f"= {number}" in plan
    scan = next(l for l in found._jdf.queryExecution().executedPlan().toString().splitlines() if "bucketed" in l)
    filters = scan.split("PartitionFilters: [")[1].split("PushedFilters")[0]
    assert "year" in filters and "bucket" in filters


def test_incremental_trends_with_few_and_many_buckets(spark, scratch, data_root):
    folder = str(data_root / "sf0.001")
    prices, updates, companies = read_prices(spark, folder), read_price_updates(spark, folder), read_companies(spark, folder)
    feed = str(scratch / "bucket_feed")
    updates.repartition(3).write.parquet(feed)
    expected = sectors.sector_year_trends(prices_upsert(prices, updates), companies).collect()
    for buckets in (1, 5):
        out = streams.sector_year_trends_incremental(spark, prices, companies, feed, str(scratch / f"bucket_root_{buckets}"),
                                                     max_files_per_trigger=1, buckets=buckets)
        assert same_rows(out.collect(), expected)


def test_lines_are_numbered_by_their_place(spark, scratch):
    lines = spark.range(100).repartitionByRange(7, "id").sortWithinPartitions("id").select(F.format_string("line %d \\t x", "id").alias("line"))
    path = sinks.write_lines(lines, str(scratch / "numbered"))
    found = sinks.read_numbered_lines(spark, path).orderBy("line_no").collect()
    assert [tuple(r) for r in found] == [(n + 1, f"line {n} \\t x") for n in range(100)]
    empty = sinks.write_lines(lines.where("line = ''"), str(scratch / "numbered_empty"))
    assert sinks.read_numbered_lines(spark, empty).collect() == []


def test_inferred_names_and_types(spark, scratch):
    # Made-up files in the two comma dialects.
    prices, listing = scratch / "inferred" / "prices", scratch / "inferred" / "listing"
    for folder, text in ((prices, "ticker,close,volume,date\nAAA,1.5,3000000000,2010-01-04\nBBB,,7,2010-01-05\n"),
                         (listing, '"ticker","name"\n"AAA","ONE ""A"", INC."\n')):
        folder.mkdir(parents=True)
        (folder / "part.csv").write_text(text)
    assert exports.scan_csv_inferred(spark, str(prices)).dtypes == [("ticker", "string"), ("close", "double"), ("volume", "bigint"), ("date", "date")]
    found = exports.scan_csv_inferred(spark, str(listing))
    assert found.columns == ["ticker", "name"] and found.collect()[0].name == 'ONE "A", INC.'
