"""Entities and clusters found as connected components: linked listings, neighbouring trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from pricetrends.operators.components import connected_components
from pricetrends.plans.trends import COMPANY_TREND_SIGNATURE_SQL
from pricetrends.sources.listing_text import SCAN_COMPANIES_CSV_SQL


def listing_identity_components(pairs: DataFrame) -> DataFrame:
    """Tickers and names linked by any listing row form one entity.

    ``pairs`` holds ``ticker``, ``name``.  One row per ticker: the entity is
    the smallest name in its component; ``n_tickers`` and ``n_names`` count
    the component's tickers and names.
    """
    clean = pairs.select("ticker", "name").where(F.col("ticker").isNotNull() & F.col("name").isNotNull()).distinct()
    # Node ids carry a kind tag so a ticker and a name with equal text stay distinct nodes.
    edges = clean.select(F.struct(F.lit(1).alias("kind"), F.col("ticker").alias("id")).alias("src"),
                         F.struct(F.lit(0).alias("kind"), F.col("name").alias("id")).alias("dst"))
    comp = connected_components(edges)
    members = comp.select(F.col("node.kind").alias("kind"), F.col("node.id").alias("id"), "component")
    per_comp = members.groupBy("component").agg(
        F.min(F.when(F.col("kind") == 0, F.col("id"))).alias("entity"),
        F.count_if(F.col("kind") == 1).alias("n_tickers"),
        F.count_if(F.col("kind") == 0).alias("n_names"),
    )
    return (members.where(F.col("kind") == 1).join(per_comp, "component")
            .select(F.col("id").alias("ticker"), "entity", "n_tickers", "n_names"))


def neighbour_offsets(dims: int) -> list[list[int]]:
    """All offset vectors with entries -1, 0 or 1 (3^dims of them)."""
    out = [[]]
    for _ in range(dims):
        out = [o + [d] for o in out for d in (-1, 0, 1)]
    return out


def trend_neighbor_components(signatures: DataFrame, dims: int) -> DataFrame:
    """Cluster companies whose signatures differ by at most 1 in every year, transitively.

    Candidate links come from an equi-join of each distinct signature with
    its 3^dims shifted copies, so no pair of companies is ever enumerated;
    components are found over distinct signatures, then mapped to names.
    """
    distinct_sigs = signatures.select("signature").distinct()
    offsets = F.array(*[F.array(*[F.lit(v).cast("long") for v in o]) for o in neighbour_offsets(dims)])
    shifted = distinct_sigs.select(
        F.col("signature").alias("src"),
        F.explode(offsets).alias("offset"),
    ).select("src", F.zip_with("src", "offset", lambda x, d: x + d).alias("dst"))
    edges = shifted.join(distinct_sigs.withColumnRenamed("signature", "dst"), "dst").select("src", "dst")
    comp = connected_components(edges).withColumnRenamed("node", "signature")
    named = signatures.select("name", "signature").join(comp, "signature")
    per_comp = named.groupBy("component").agg(F.min("name").alias("cluster"),
                                               F.count(F.lit(1)).alias("cluster_size"))
    return named.join(per_comp, "component").select("name", "cluster", "cluster_size")


def _components_sql(pairs: str) -> str:
    return f"""
WITH RECURSIVE
p AS (SELECT DISTINCT ticker, name FROM ({pairs}) AS q WHERE ticker IS NOT NULL AND name IS NOT NULL),
tt AS (SELECT DISTINCT a.ticker AS t1, b.ticker AS t2 FROM p a JOIN p b ON a.name = b.name),
r(t1, t2) AS (SELECT t1, t2 FROM tt UNION SELECT r.t1, tt.t2 FROM r JOIN tt ON r.t2 = tt.t1),
root AS (SELECT t1 AS ticker, min(t2) AS root FROM r GROUP BY t1),
tick AS (SELECT root, count(*) AS n_tickers FROM root GROUP BY root),
nm AS (SELECT root.root, min(p.name) AS entity, count(DISTINCT p.name) AS n_names
       FROM root JOIN p ON p.ticker = root.ticker GROUP BY root.root)
SELECT root.ticker, nm.entity, tick.n_tickers, nm.n_names
FROM root JOIN tick ON root.root = tick.root JOIN nm ON root.root = nm.root
"""


LISTING_IDENTITY_COMPONENTS_SQL = _components_sql(
    f"SELECT ticker, name FROM companies UNION ALL SELECT ticker, name FROM ({SCAN_COMPANIES_CSV_SQL})")

TREND_NEIGHBOR_COMPONENTS_SQL = f"""
WITH RECURSIVE
s AS ({COMPANY_TREND_SIGNATURE_SQL}),
e AS (SELECT a.name AS n1, b.name AS n2 FROM s a JOIN s b
      ON abs(a.signature[1] - b.signature[1]) <= 1 AND abs(a.signature[2] - b.signature[2]) <= 1
     AND abs(a.signature[3] - b.signature[3]) <= 1),
r(n1, n2) AS (SELECT n1, n2 FROM e UNION SELECT r.n1, e.n2 FROM r JOIN e ON r.n2 = e.n1),
c AS (SELECT n1 AS name, min(n2) AS cluster FROM r GROUP BY n1)
SELECT name, cluster, count(*) OVER (PARTITION BY cluster) AS cluster_size FROM c
"""
