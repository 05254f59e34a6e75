"""Text files give the same rows as the line tables they were written from."""

from __future__ import annotations

from pyspark.sql import functions as F

from pricetrends.sources import files, listing_text, price_text, sinks
from pricetrends.sources.tables import read_listing_lines, read_price_lines
from tests.helpers import same_rows


def test_price_and_listing_files(spark, data_root, scratch):
    folder = str(data_root / "sf0.001")
    price_lines = read_price_lines(spark, folder)
    listing_lines = read_listing_lines(spark, folder)
    prices_path = sinks.write_lines(price_lines.orderBy("line_id"), str(scratch / "price_file"))
    comma_path = sinks.write_lines(listing_lines.where(F.col("dialect") == "comma").orderBy("line_id"),
                                   str(scratch / "comma_file"))
    semi_path = sinks.write_lines(listing_lines.where(F.col("dialect") == "semicolon").orderBy("line_id"),
                                  str(scratch / "semi_file"))
    assert same_rows(files.read_price_file(spark, prices_path).collect(),
                     price_text.parse_price_lines(price_lines).collect())
    assert same_rows(files.read_listing_file(spark, comma_path, "comma").collect(),
                     listing_text.scan_companies_csv(listing_lines).collect())
    assert same_rows(files.read_listing_file(spark, semi_path, "semicolon").collect(),
                     listing_text.scan_companies_semicolon(listing_lines).collect())
