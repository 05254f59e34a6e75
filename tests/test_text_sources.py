"""Raw text parsing compared with a plain Python reading of the same lines."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from pricetrends.functions.text import quoted_fields, quoted_line_pattern
from pricetrends.plans import tickers
from pricetrends.sources import listing_text, price_text
from pricetrends.sources.tables import read_listing_lines, read_price_lines

# Made-up delivery lines, including every kind of dirt the parsers must handle.
PRICE_LINES = [
    "ticker,open,close,adj_close,low,high,volume,date",
    "AAA,1.5,2.25,2.0,1.0,3.0,100,2016-01-04",
    " BBB ,1,2,3,4,5,3000000000,2016-01-05\r",
    "CCC,1,N/A,1,1,1,5,2016-01-06",
    "DDD,1,2,1,1,1,5,2016/01/07",
    "EEE,1,2,1,1,1,5",
    "FFF,1,2,1,1,1,5,2016-01-08,x",
    "",
    "GGG,,3.5,,,,,2016-01-09",
    "HHH,abc,4,1,1,1,7.5,2016-01-10",
    ",1,2,1,1,1,5,2016-01-11",
    "III,1,,1,1,1,5,2016-01-12",
    "JJJ,1,2,1,1,1,5,2016-02-30",
]

LISTING_LINES = [
    ("comma", '"ticker","exchange","name","sector","industry"'),
    ("comma", '"AAA","NYSE","ALPHA, INC.","TECHNOLOGY","SOFTWARE"'),
    ("comma", '"BBB","NASDAQ","BETA ""NEW"" CORP","N/A","N/A"'),
    ("comma", '"CCC","NYSE","GAMMA;S &#39;CO&#39;","FINANCE","BANKS"'),
    ("comma", '"DDD","NYSE","DELTA"'),
    ("comma", '"EEE","NYSE","EPS, UNCLOSED,"ENERGY","OIL"'),
    ("comma", ""),
    ("comma", '"FFF","NYSE","SOCIÉTÉ X ","ENERGY",""'),
    ("semicolon", "AAA;NYSE;ALPHA INC.;TECHNOLOGY;SOFTWARE"),
    ("semicolon", 'BBB;NASDAQ;"BETA, ""NEW""; CORP";N/A;N/A'),
    ("semicolon", 'CCC;NYSE;"GAMMA&#39;S";FINANCE;BANKS'),
    ("semicolon", "DDD;NYSE;DELTA;FINANCE"),
    ("semicolon", 'EEE;NYSE;"UNCLOSED;ENERGY;OIL'),
    ("semicolon", "   "),
    ("semicolon", "FFF;NYSE;;ENERGY;OIL;EXTRA"),
]


def _num(s):
    return float(s) if re.fullmatch(r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?", s) else None


def _date(s):
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", s or ""):
        return None
    try:
        return dt.date.fromisoformat(s)
    except ValueError:
        return None


def _whole(s):
    return int(s) if re.fullmatch(r"[+-]?[0-9]+", s) and -2**63 <= int(s) < 2**63 else None


def plain_price_parse(line):
    f = [x.strip(" ") for x in re.sub("\r$", "", line).split(",")]
    if len(f) != 8 or f[0] == "" or _num(f[2]) is None or _date(f[7]) is None:
        return None
    return (f[0], _num(f[1]), _num(f[2]), _num(f[3]), _num(f[4]), _num(f[5]), _whole(f[6]), _date(f[7]))


def plain_price_is_good(line):
    f = [x.strip(" ") for x in re.sub("\r$", "", line).split(",")]
    if ",".join(f) == price_text.PRICE_HEADER:
        return None
    return (len(f) == 8 and f[0] != "" and _date(f[7]) is not None
            and all(x == "" or _num(x) is not None for x in f[1:6])
            and (f[6] == "" or _whole(f[6]) is not None))


def plain_split(line, sep):
    """Character-by-character CSV field split; None for an unclosed quote or a stray quote."""
    fields, cur, i, quoted_field = [], "", 0, False
    at_start = True
    while i < len(line):
        ch = line[i]
        if at_start and ch == '"':
            j = i + 1
            buf = ""
            while True:
                if j >= len(line):
                    return None
                if line[j] == '"':
                    if j + 1 < len(line) and line[j + 1] == '"':
                        buf += '"'
                        j += 2
                        continue
                    break
                buf += line[j]
                j += 1
            cur, i, quoted_field, at_start = buf, j + 1, True, False
            if i < len(line) and line[i] != sep:
                return None
            continue
        if ch == sep:
            fields.append(cur)
            cur, at_start, quoted_field = "", True, False
        elif ch == '"':
            return None
        else:
            cur += ch
            at_start = False
        i += 1
    fields.append(cur)
    return fields


@pytest.fixture(scope="module")
def price_lines(spark):
    return spark.createDataFrame(list(enumerate(PRICE_LINES, start=1)), "line_id long, line string")


@pytest.fixture(scope="module")
def listing_lines(spark):
    rows = [(i, d, l) for i, (d, l) in enumerate(LISTING_LINES, start=1)]
    return spark.createDataFrame(rows, "line_id long, dialect string, line string")


def test_price_load_rule(price_lines):
    got = sorted(tuple(r) for r in price_text.parse_price_lines(price_lines).collect())
    want = sorted(t for t in (plain_price_parse(l) for l in PRICE_LINES) if t is not None)
    assert got == want
    assert ("BBB", 1.0, 2.0, 3.0, 4.0, 5.0, 3000000000, dt.date(2016, 1, 5)) in got


def test_price_quarantine_rule(price_lines):
    good, bad = price_text.split_price_lines(price_lines)
    bad_ids = sorted(r.line_id for r in bad.collect())
    want_bad = sorted(i for i, l in enumerate(PRICE_LINES, start=1) if plain_price_is_good(l) is False)
    assert bad_ids == want_bad
    assert good.count() == sum(1 for l in PRICE_LINES if plain_price_is_good(l))


def test_scan_text_split_keeps_text(price_lines):
    rows = {r.line_id: (r.ticker, r.close, r.date) for r in price_text.scan_text_split(price_lines).collect()}
    assert rows[3] == (" BBB ", "2", "2016-01-05\r")
    assert rows[6] == ("EEE", "2", None)
    assert 8 not in rows


@pytest.mark.parametrize("dialect,sep", [("comma", ","), ("semicolon", ";")])
def test_listing_dialects(listing_lines, dialect, sep):
    got = [tuple(r) for r in listing_text.parse_listing(listing_lines, dialect).collect()]
    want = []
    for d, line in LISTING_LINES:
        if d != dialect or not line.strip():
            continue
        fields = plain_split(line, sep)
        if fields is None or len(fields) != 5 or (dialect == "comma" and fields == ["ticker", "exchange", "name", "sector", "industry"]):
            continue
        want.append(tuple(fields))
    assert got == want


def test_listing_keeps_quotes_entities_and_separators(listing_lines):
    names = {r.ticker: r.name for r in listing_text.scan_companies_csv(listing_lines).collect()}
    assert names["AAA"] == "ALPHA, INC."
    assert names["BBB"] == 'BETA "NEW" CORP'
    assert names["CCC"] == "GAMMA;S &#39;CO&#39;"
    assert names["FFF"] == "SOCIÉTÉ X "
    semi = {r.ticker: r.name for r in listing_text.scan_companies_semicolon(listing_lines).collect()}
    assert semi["BBB"] == 'BETA, "NEW"; CORP'


def test_listing_quarantine(listing_lines):
    bad = sorted(r.line_id for r in listing_text.bad_listing_lines(listing_lines).collect())
    want = []
    for i, (d, line) in enumerate(LISTING_LINES, start=1):
        if not line.strip():
            continue
        fields = plain_split(line, "," if d == "comma" else ";")
        if fields is None or len(fields) != 5:
            want.append(i)
    assert bad == want


@pytest.mark.parametrize("folder_name", ["sf0.001", "sf0.01"])
def test_listing_parse_matches_plain_reader_on_tables(spark, data_root, folder_name):
    lines = read_listing_lines(spark, str(data_root / folder_name))
    rows = lines.collect()
    for dialect, sep in (("comma", ","), ("semicolon", ";")):
        got = [tuple(r) for r in listing_text.parse_listing(lines, dialect).collect()]
        want = []
        for r in sorted(rows, key=lambda r: r.line_id):
            if r.dialect != dialect or not r.line.strip():
                continue
            fields = plain_split(r.line, sep)
            if fields is None or len(fields) != 5 or fields == ["ticker", "exchange", "name", "sector", "industry"]:
                continue
            want.append(tuple(fields))
        assert got == want


def test_price_parse_matches_plain_reader_on_table(spark, data_root):
    lines = read_price_lines(spark, str(data_root / "sf0.001"))
    got = sorted(map(tuple, price_text.parse_price_lines(lines).collect()), key=repr)
    want = sorted((t for t in (plain_price_parse(r.line) for r in lines.collect()) if t), key=repr)
    assert got == want


def test_listing_quarantine_on_table_with_bad_lines(spark, data_root):
    lines = read_listing_lines(spark, str(data_root / "sf0.1"))
    got = sorted(r.line_id for r in listing_text.bad_listing_lines(lines).collect())
    want = []
    for r in lines.collect():
        if not r.line.strip():
            continue
        fields = plain_split(r.line, "," if r.dialect == "comma" else ";")
        if fields is None or len(fields) != 5:
            want.append(r.line_id)
    assert got == sorted(want) and got


@pytest.mark.parametrize("sep", [",", ";"])
@pytest.mark.parametrize("empty", [0, 1, 2])
def test_empty_and_very_long_fields_keep_their_place(spark, sep, empty):
    long = "x" * 200_000 + '""' * 20_000
    cells = ["a", f'"{long}"', "c"]
    cells[empty] = ""
    want = ["a", long.replace('""', '"'), "c"]
    want[empty] = ""
    df = spark.createDataFrame([(sep.join(cells),), ('"' + "y" * 200_000,)], "line string")
    rows = df.select(F.col("line").rlike(quoted_line_pattern(sep, 3)).alias("ok"), quoted_fields(F.col("line"), sep).alias("f")).collect()
    assert [r.ok for r in rows] == [True, False] and rows[0].f == want


def test_mean_volume_beyond_64_bits_and_quiet_histories(spark):
    day = dt.date(2010, 1, 1)
    rows = [("BIG", 1.0, 5 * 10**18, day + dt.timedelta(days=i)) for i in range(2)]
    rows += [("QUIET", 1.0, 0 if i < 20 else 7, day + dt.timedelta(days=i)) for i in range(21)]
    prices = spark.createDataFrame(rows, "ticker string, close double, volume long, date date")
    means = {r.ticker: r.avg_volume for r in tickers.ticker_summary(prices).collect()}
    assert means["BIG"] == 5e18
    assert [r.ratio for r in tickers.ticker_volume_spikes(prices.where("ticker = 'QUIET'")).collect()] == [None]
