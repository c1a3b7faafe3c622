"""Production settings shared by the predefined queries and the corpus pipeline."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame

from quayside.llm import quality
from quayside.llm.line_dedup import LineRule
from quayside.llm.tokenizing import tokenize
from quayside.sources.tables import read_table

LINE_RULE = LineRule(min_length=20, min_docs=3)
REPEAT_WINDOW = 13
SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2

TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 2
SEQUENCE_TOKENS = 1024

SHARDS = [f"shard-{number:03d}" for number in range(256)]
URL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def evaluate_corpus_quality(docs: DataFrame, data_dir: str) -> DataFrame:
    """Evaluate ``docs`` with a model trained on those marked as good in the ``labels`` table."""
    good_ids = read_table(docs.sparkSession, data_dir, "labels").filter("quality = 1")
    return quality.evaluate_quality(docs, quality.train_model(docs, good_ids))


def tokenize_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize ``docs``. ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return tokenize(docs, tokenizer_path, END_OF_DOCUMENT_ID, SEQUENCE_TOKENS)
