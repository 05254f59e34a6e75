"""From a table of raw documents to token ids for training.

Bad documents go, exact and near copies are reduced to one each, sources are
mixed to their target weights, and what is left is encoded.  Every stage
takes the session, the documents its predecessor kept and the folder of
tables, and returns documents with the same columns; the last one returns
token ids instead of text.  Stages are joined by Parquet tables in the shared
folder, so a lost executor costs at most the stage that was running.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from pricetrends.llm import bpe, exact_dedup, mixing, quality, simhash
from pricetrends.session import stored
from pricetrends.sources.tables import read_table

#: Documents with a lower quality score are rejected.
QUALITY = 0.3


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that the quality classifier, fitted on the labelled ones, does not reject.

    Empty and NULL texts are scored like any other.
    """
    machine = quality.train(docs, read_table(spark, folder, "labels"), "quality")
    scored = quality.scored(docs, machine, score="_score")
    return scored.where(F.col("_score") >= QUALITY).drop("_score")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each text; NULL counts as empty."""
    return exact_dedup.keep_first(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group whose fingerprints are at most two bits apart."""
    return simhash.keep_one_of_each(docs, shingle=3, distance=2)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that each source has its share of the words; NULL is a source."""
    return mixing.mixed(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document (none for empty and NULL texts), in place of its text."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return bpe.encode(docs, tokenizer).drop("text")


STAGES = [
    ("quality", drop_low_quality),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``, each written and read again."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
