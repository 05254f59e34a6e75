"""Byte-pair encoding against the tokenizers library, text by text."""

import os

import pytest
from tokenizers import Tokenizer

from pricetrends.llm import bpe

TEXTS = [None, "", " \n", "Hello  WORLD it's ΣΑΣ I'LL", "<|endoftext|>x<|ENDOFTEXT|> <|startoftext|>", "é ẛ̣ ﬁ İ", "a" * 5000,
         "the" * 20_000, "12345 #$%^&*" * 40, "naïve café — 日本語 😀😀", "x\x1cy z"]


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_ids_and_decoded_text_match_the_library(spark, tokenizer, data_root):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").unionByName(
        spark.read.parquet(str(data_root / "sf0.001" / "documents.parquet")).selectExpr("doc_id + 1000 AS doc_id", "text"))
    rows = bpe.decode(bpe.encode(docs, tokenizer), tokenizer).collect()
    assert len(rows) == docs.count()
    library = Tokenizer.from_file(tokenizer)
    library.no_padding()
    library.no_truncation()
    for r in rows:
        ids = library.encode(r.text or "", add_special_tokens=False).ids
        assert r.ids == ids, r.doc_id
        assert r.decoded == library.decode(ids, skip_special_tokens=False), r.doc_id


def test_result_columns_replace_input_columns(spark, tokenizer):
    docs = spark.createDataFrame([("old", "a b", 1)], "ids string, text string, decoded int")
    rows = bpe.decode(bpe.encode(docs, tokenizer), tokenizer).collect()
    assert len(rows) == 1 and len(rows[0].ids) == 2 and rows[0].decoded == "a</w> b</w>"
    assert bpe.encode(docs.where("text IS NULL"), tokenizer).collect() == []
