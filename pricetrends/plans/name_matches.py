"""Companies listed under slightly different names.

Names are compared as sets of words, rare words weighing more.  Names with the
same words are one set, and two sets are compared only if they share a word
that either must share with any match: from the rarest word on, as many as
leave too little weight for a match in the rest.  Common words such as
``INC`` therefore bring few names together, and no match is missed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from pricetrends.sources.listing_text import SCAN_COMPANIES_CSV_SQL, SCAN_COMPANIES_SEMICOLON_SQL

#: Runs of letters and digits of any script.
WORD = r"[\p{L}\p{Nd}]+"


def company_name_matches(names: DataFrame, min_similarity: float = 0.75) -> DataFrame:
    """Pairs of different names in column ``name`` whose shared words have at least ``min_similarity`` of the weight of all their words.

    A word weighs ln(names / names with the word).  ``name_a`` comes first by code point.
    """
    least = min_similarity - 5e-7  # what six decimals round up
    listed = names.where(F.col("name").isNotNull()).select("name").distinct().withColumn(
        "words", F.array_sort(F.array_distinct(F.regexp_extract_all(F.upper("name"), F.lit(f"({WORD})"), 1))))
    sets = listed.groupBy("words").agg(F.count(F.lit(1)).alias("n")).withColumn("id", F.md5(F.array_join("words", " ")))
    total = listed.count()
    weights = sets.select(F.explode("words").alias("word"), "n").groupBy("word").agg(F.sum("n").alias("n")).select(
        "word", F.log(total / F.col("n")).alias("weight"))
    # The rarest word comes first in every set, by one order of all words.
    weighed = (sets.select("id", F.explode("words").alias("word")).join(weights, "word").groupBy("id")
               .agg(F.reverse(F.array_sort(F.collect_list(F.struct("weight", "word")))).alias("words"), F.sum("weight").alias("weight")))
    tail = lambda at: F.aggregate(F.slice("words", at + 1, F.size("words")), F.lit(0.0), lambda sum_, w: sum_ + w["weight"])
    needed = F.filter(F.transform("words", lambda w, i: F.struct(w["word"].alias("word"), i.alias("at"))),
                      lambda w: tail(w["at"]) >= least * F.col("weight") - 1e-9)
    keyed = weighed.where(F.col("weight") > 0).select("id", "words", "weight", F.explode(needed).alias("key")).select("id", "words", "weight", "key.word")
    a, b = [keyed.select("word", *[F.col(c).alias(f"{side}_{c}") for c in ("id", "words", "weight")]) for side in "ab"]
    close = (F.col("a_id") < F.col("b_id")) & (F.least("a_weight", "b_weight") >= least * F.greatest("a_weight", "b_weight") - 1e-9)
    shared = F.aggregate(F.array_intersect("a_words", "b_words"), F.lit(0.0), lambda sum_, w: sum_ + w["weight"])
    # A pair that shares several such words is looked at under the first.
    first = F.array_intersect("a_words", "b_words")[0]["word"] == F.col("word")
    matches = a.join(b, "word").where(close & first).select(
        "a_id", "b_id", F.round(shared / (F.col("a_weight") + F.col("b_weight") - shared), 6).alias("similarity")).where(F.col("similarity") >= min_similarity)
    same = weighed.where(F.col("weight") > 0).select(F.col("id").alias("a_id"), F.col("id").alias("b_id"), F.lit(1.0).alias("similarity"))
    members = listed.select("name", F.md5(F.array_join("words", " ")).alias("id"))
    found = (matches.unionByName(same).join(members.select(F.col("id").alias("a_id"), F.col("name").alias("one")), "a_id")
             .join(members.select(F.col("id").alias("b_id"), F.col("name").alias("other")), "b_id"))
    distinct = (F.col("a_id") != F.col("b_id")) | (F.col("one") < F.col("other"))
    return found.where(distinct).select(F.least("one", "other").alias("name_a"), F.greatest("one", "other").alias("name_b"), "similarity")


def company_name_matches_sql(names: str) -> str:
    """All pairs of the names that ``names`` selects, compared one by one."""
    return f"""
WITH l AS (SELECT DISTINCT name, list_distinct(regexp_extract_all(upper(name), '[\\p{{L}}\\p{{Nd}}]+')) AS words FROM ({names}) WHERE name IS NOT NULL),
w AS (SELECT word, ln((SELECT count(*) FROM l) / count(*)) AS weight FROM (SELECT unnest(words) AS word FROM l) GROUP BY word),
e AS (SELECT name, word, weight FROM (SELECT name, unnest(words) AS word FROM l) JOIN w USING (word)),
t AS (SELECT name, sum(weight) AS weight FROM e GROUP BY name),
s AS (SELECT a.name AS a, b.name AS b, sum(a.weight) AS shared FROM e a JOIN e b ON b.word = a.word AND b.name > a.name GROUP BY a.name, b.name)
SELECT a, b, round(shared / (x.weight + y.weight - shared), 6) AS similarity FROM s JOIN t x ON x.name = a JOIN t y ON y.name = b
WHERE x.weight + y.weight - shared > 0 AND similarity >= 0.75
"""


COMPANY_NAME_MATCHES_SQL = company_name_matches_sql(
    f"SELECT name FROM companies UNION ALL SELECT name FROM ({SCAN_COMPANIES_CSV_SQL}) UNION ALL SELECT name FROM ({SCAN_COMPANIES_SEMICOLON_SQL})")
