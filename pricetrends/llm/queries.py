"""The corpus operators over a folder of tables, each a function of ``(spark, folder)``.

``folder`` holds ``documents.parquet`` (doc_id, text, lang, source, n_chars),
``labels.parquet`` (doc_id, quality, toxic) and ``embeddings.parquet``
(vec_id, embedding, label).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from pricetrends.llm import bpe, exact_dedup, language, language_model, mixing, near_vectors, privacy, quality, sharding, simhash, top_vectors
from pricetrends.llm.text import fold_bucket, word_count
from pricetrends.session import stored
from pricetrends.sources.tables import read_table


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays for each distinct text."""
    return exact_dedup.mark_duplicates(read_table(spark, folder, "documents"))


def byte_shards(spark: SparkSession, folder: str, shards: int = 40) -> DataFrame:
    """All documents in shards of near-equal bytes, equal texts side by side."""
    docs = read_table(spark, folder, "documents")
    text = F.coalesce("text", F.lit(""))
    # A document costs its text and 16 bytes of ids and offsets.
    rows = stored(docs.select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"),
                              F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("same_text")), "document-sizes")
    placed = sharding.assign_shards(rows, "size", "same_text", "doc_id", shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes from each document, beside its source's target."""
    docs = read_table(spark, folder, "documents")
    sized = stored(docs.select("doc_id", "source", word_count("text").alias("size")), "document-sizes")
    placed = mixing.taken(sized, mixing.planned(sized, F.col("size")))
    return placed.select("doc_id", "size", "source_size", "target",
                         (F.col("size") * F.size("shards")).cast("long").alias("taken"), "shards")


def token_ids(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    encoded = bpe.encode(docs, path).drop("text")
    return bpe.decode(encoded, path).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate documents: three-word shingles, fingerprints at most two bits apart."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"), shingle=3, distance=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def quality_scores(spark: SparkSession, folder: str, threshold: float = 0.3) -> DataFrame:
    """Quality of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "n_chars")
    held_out = fold_bucket("doc_id", 5) == 0
    machine = quality.train(docs.where(~held_out), read_table(spark, folder, "labels"), "quality")
    return quality.scored(docs, machine).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def languages(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = fold_bucket("doc_id", 4) == 2
    pieces = language.train(docs.where(~held_out), path)
    return language.identified(docs.drop("lang"), pieces).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document under a model learned from six sevenths of them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = fold_bucket("doc_id", 7) == 2
    model = language_model.train(docs.where(~held_out), others=docs.where(held_out))
    return language_model.scored(docs, model, learned=~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate embeddings with the same label."""
    return near_vectors.near_duplicates(read_table(spark, folder, "embeddings"), threshold=0.98)


def top_inner_products(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """For every hundredth embedding, the ``k`` others with the highest inner product."""
    vectors = read_table(spark, folder, "embeddings")
    return top_vectors.top_k(vectors.where("vec_id % 100 = 0"), vectors, k=k, scale=1024)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts by kind, and all spans as ``kind:start:end``."""
    found = privacy.personal_data(read_table(spark, folder, "documents"))
    names = F.array(*[F.lit(k) for k in (*privacy.KINDS, "term")])

    def told(spans: Column) -> Column:
        return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")

    def number(kind: int) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")

    counts = [number(kind).alias(f"n_{name}") for kind, name in enumerate(privacy.KINDS)]
    return found.select("doc_id", *counts, F.sha2(told(F.col("base")), 256).alias("base_sha256"), told(F.concat("base", "terms")).alias("spans"))


def sanitised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without personal data and without the terms that give it away."""
    return privacy.sanitised_texts(read_table(spark, folder, "documents"))
