"""A small hand-built price and listing fixture with the awkward cases.

All rows are made up for the tests.  AAA covers the inclusive 2008 bound, a
year with one row and an exact 2.5 % change; BBB arrives unsorted and is
listed twice; CCA and CCB are two tickers of one company trading on the same
days; DDD has a volume beyond 32 bits, sector ``N/A`` and no 2017 row; EEE is
listed without prices; ZZZ has prices but no listing and a first close of 0.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from pricetrends.schemas import COMPANIES, PRICES

PRICE_ROWS = """\
AAA,1,1,1,1,1,999,2007-12-31
AAA,9,10,8,7,11,100,2008-01-01
AAA,99,100,98,97,101,100,2016-01-04
AAA,109,110,108,107,111,100,2016-12-30
AAA,99,100,98,97,101,100,2017-01-03
AAA,99,99.75,98,97,101,100,2017-12-29
AAA,99,100,98,97,101,100,2018-01-02
AAA,101,102.5,100,99,103,800,2018-08-24
BBB,219,220,218,217,221,400,2016-12-30
BBB,199,200,198,197,201,400,2016-01-04
BBB,299,300,298,297,301,400,2016-06-01
BBB,199,200,198,197,201,400,2017-01-03
BBB,199,200.5,198,197,201,400,2017-12-29
BBB,199,200,198,197,201,400,2018-01-02
BBB,203,204,202,201,205,400,2018-08-24
CCA,9,10,8,7,11,10,2016-01-04
CCA,19,20,18,17,21,10,2016-12-30
CCA,19,20,18,17,21,10,2017-06-01
CCA,19,20,18,17,21,10,2018-06-01
CCB,29,30,28,27,31,30,2016-01-04
CCB,29,30,28,27,31,30,2016-12-30
DDD,49,50,48,47,51,3000000000,2016-01-01
DDD,24,25,23,22,26,1000,2016-12-30
DDD,24,25,23,22,26,2000,2018-06-01
ZZZ,0,0,0,0,0,1,2016-01-04
ZZZ,4,5,3,2,6,1,2016-12-30"""

COMPANY_ROWS = [
    ("AAA", "NYSE", "ALPHA, INC.", "TECHNOLOGY", "SOFTWARE"),
    ("BBB", "NASDAQ", "BETA&#39;S MART, INC.", "TECHNOLOGY", "HARDWARE"),
    ("BBB", "NASDAQ", "BETA&#39;S MART, INC.", "TECHNOLOGY", "HARDWARE"),
    ("CCA", "NYSE", "GAMMA CORP", "FINANCE", "BANKS"),
    ("CCB", "NYSE", "GAMMA CORP", "FINANCE", "BANKS"),
    ("DDD", "NASDAQ", "DELTA FUND", "N/A", "N/A"),
    ("EEE", "NYSE", "EPSILON LTD", "ENERGY", "OIL"),
]


def price_rows() -> list[tuple]:
    out = []
    for line in PRICE_ROWS.splitlines():
        t, o, c, a, lo, hi, v, d = line.split(",")
        out.append((t, float(o), float(c), float(a), float(lo), float(hi), int(v), dt.date.fromisoformat(d)))
    return out


def fixture_prices(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(price_rows(), PRICES)


def fixture_companies(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(COMPANY_ROWS, COMPANIES)
