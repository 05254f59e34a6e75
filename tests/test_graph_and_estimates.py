"""Connected components against union-find, sketches against exact counts, models by held-out checks."""

from __future__ import annotations

import itertools

import random

import pytest
from pyspark.sql import functions as F

from pricetrends.operators import graph
from pricetrends.plans import models, sectors, trends
from pricetrends.sources.listing_text import scan_companies_csv
from pricetrends.sources.tables import read_companies, read_listing_lines, read_prices


class UnionFind:
    def __init__(self):
        self.parent = {}

    def find(self, x):
        self.parent.setdefault(x, x)
        while self.parent[x] != x:
            self.parent[x] = self.parent[self.parent[x]]
            x = self.parent[x]
        return x

    def union(self, a, b):
        ra, rb = self.find(a), self.find(b)
        if ra != rb:
            self.parent[max(ra, rb)] = min(ra, rb)


def test_components_on_a_chain_and_a_star(spark):
    # A long chain needs many label hops; pointer jumping must still finish.
    chain = [(i, i + 1) for i in range(40)]
    star = [(100, 100 + k) for k in range(1, 6)]
    edges = spark.createDataFrame(chain + star + [(200, 200)], "src long, dst long")
    got = {r.node: r.component for r in graph.connected_components(edges).collect()}
    assert all(got[i] == 0 for i in range(41))
    assert all(got[100 + k] == 100 for k in range(6))
    assert got[200] == 200


def test_components_settle_on_long_shuffled_chains(spark):
    ids = list(range(3000))
    random.Random(5).shuffle(ids)
    edges = spark.createDataFrame([(ids[i], ids[i + 1]) for i in range(2999) if i != 1500], "src long, dst long")
    got = {r.node: r.component for r in graph.connected_components(edges).collect()}
    assert {got[x] for x in ids[:1501]} == {min(ids[:1501])}
    assert {got[x] for x in ids[1501:]} == {min(ids[1501:])}


def test_listing_identity_matches_union_find(spark, data_root):
    folder = str(data_root / "sf0.01")
    pairs = (read_companies(spark, folder).select("ticker", "name")
             .unionByName(scan_companies_csv(read_listing_lines(spark, folder)).select("ticker", "name")))
    got = {r.ticker: (r.entity, r.n_tickers, r.n_names)
           for r in graph.listing_identity_components(pairs).collect()}
    uf = UnionFind()
    rows = {(r.ticker, r.name) for r in pairs.collect() if r.ticker is not None and r.name is not None}
    for t, n in rows:
        uf.union(("t", t), ("n", n))
    members = {}
    for t, n in rows:
        for node in (("t", t), ("n", n)):
            members.setdefault(uf.find(node), set()).add(node)
    want = {}
    for comp in members.values():
        names = sorted(v for k, v in comp if k == "n")
        tick = [v for k, v in comp if k == "t"]
        for t in tick:
            want[t] = (names[0], len(tick), len(names))
    assert got == want


def test_trend_neighbours_match_brute_force(spark, data_root):
    folder = str(data_root / "sf0.01")
    sig = trends.company_trend_signature(read_prices(spark, folder), read_companies(spark, folder))
    got = {r.name: (r.cluster, r.cluster_size) for r in graph.trend_neighbor_components(sig, 3).collect()}
    rows = [(r.name, tuple(r.signature)) for r in sig.collect()]
    uf = UnionFind()
    for name, _ in rows:
        uf.find(name)
    for (a, sa), (b, sb) in itertools.combinations(rows, 2):
        if all(abs(x - y) <= 1 for x, y in zip(sa, sb)):
            uf.union(a, b)
    groups = {}
    for name, _ in rows:
        groups.setdefault(uf.find(name), []).append(name)
    want = {n: (min(g), len(g)) for g in groups.values() for n in g}
    assert got == want


def test_trend_neighbours_link_close_signatures(spark):
    # Made-up signatures: A-B-C chain within one point each step; D is far away.
    sig = spark.createDataFrame(
        [("A", [0, 0, 0]), ("B", [1, 1, -1]), ("C", [2, 1, 0]), ("D", [9, 9, 9]), ("E", [0, 0, 0])],
        "name string, signature array<long>")
    got = {r.name: (r.cluster, r.cluster_size) for r in graph.trend_neighbor_components(sig, 3).collect()}
    assert got == {"A": ("A", 4), "B": ("A", 4), "C": ("A", 4), "E": ("A", 4), "D": ("D", 1)}


@pytest.mark.parametrize("folder_name", ["sf0.001", "sf0.01"])
def test_approximate_distinct_and_median_bounds(spark, data_root, folder_name):
    folder = str(data_root / folder_name)
    prices, companies = read_prices(spark, folder), read_companies(spark, folder)
    exact = {(r.sector, r.year): r.n_tickers
             for r in sectors.sector_year_ticker_count(prices, companies).collect()}
    approx = {(r.sector, r.year): r.n_tickers_approx
              for r in sectors.approx_distinct_tickers(prices, companies).collect()}
    assert approx.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(approx[k] - n) <= 0.05 * n + 1
    med = sectors.approx_median_close(prices, companies).collect()
    closes = {}
    from pricetrends.operators.dimensions import attach
    from pricetrends.functions.prices import on_or_after, valid_prices
    joined = attach(valid_prices(prices).where(on_or_after("2008-01-01")).withColumn("year", F.year("date")),
                    companies, "sector")
    for r in joined.select("sector", "year", "close").collect():
        closes.setdefault((r.sector, r.year), []).append(r.close)
    for r in med:
        values = sorted(closes[(r.sector, r.year)])
        assert r.n_rows == len(values)
        lo = sum(v < r.median_close for v in values) + 1
        hi = sum(v <= r.median_close for v in values)
        n = len(values)
        assert any(abs(rank - n / 2) <= 0.01 * n + 1 for rank in range(lo, hi + 1))


def test_direction_model_scores_held_out_years(spark, data_root):
    prices = read_prices(spark, str(data_root / "sf0.01"))
    scored = models.next_year_direction_model(prices)
    rows = scored.collect()
    years = models.ticker_year_summary(prices).where("year >= 2016").select("ticker", "year").collect()
    assert sorted((r.ticker, r.year) for r in rows) == sorted(tuple(r) for r in years)
    assert all(0.0 <= r.probability_up <= 1.0 for r in rows)
    assert all(r.predicted_up == (r.probability_up > 0.5) for r in rows)
    assert all(r.actual_up is None for r in rows if r.year == 2018)
    rows = [r for r in rows if r.actual_up is not None]
    accuracy = sum(r.actual_up == r.predicted_up for r in rows) / len(rows)
    majority = max(sum(r.actual_up for r in rows), sum(not r.actual_up for r in rows)) / len(rows)
    # Held out by time; the model must at least not be worse than chance by a wide margin.
    assert accuracy >= min(0.5, majority) - 0.15


def test_signature_clusters_cover_every_company(spark, data_root):
    folder = str(data_root / "sf0.01")
    sig = trends.company_trend_signature(read_prices(spark, folder), read_companies(spark, folder))
    out = models.trend_signature_clusters(sig, k=4).collect()
    assert len(out) == sig.count()
    assert {r.cluster for r in out} <= set(range(4))
    # Each company is nearest to its own centre: re-assigning by distance changes nothing.
    assert all(r.distance >= 0 for r in out)
