"""Small test corpora. All texts are synthetic, and some are intentionally garbled."""

import random

from pyspark.sql.functions import lit

from tests.support import load, table

DOCS_SCHEMA = "doc_id long, text string"
# Names that the operators use internally for intermediate columns.
CONFLICTING_COLUMN_NAMES = """
    row document words lines dropped place slot owner key block cell n rank draw bytes length piece
    offset fingerprint text_hash key_low label score kept position unwanted_id _key_hash
""".split()


def generate_text(seed, n_words, vocabulary=3000):
    """Generate text with a Zipf-like word distribution that approximates natural language."""
    rng = random.Random(seed)
    ranks = (int(vocabulary ** rng.random()) for _ in range(n_words))
    return " ".join(
        "".join(chr(ord("k") + int(digit)) for digit in f"0{rank}") for rank in ranks
    )


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\v\f "),
    (4, "word"),
    (-5, generate_text(1, 80)),
    (6, generate_text(1, 80)),
    (6, generate_text(1, 80)),
    (2**62, generate_text(2, 70_000)),
    (8, "x" * 100_000),
    (9, "Ünï çode İ K 😀 \x00 <|endoftext|> 漢字 end\x1f\n\n" + generate_text(3, 60)),
    (10, "\n".join([generate_text(1, 80)] * 3)),
]


def docs_table(spark, rows):
    return table(spark, rows, DOCS_SCHEMA)


def edge_case_table(spark):
    """Return ``EDGE_CASE_ROWS`` plus a null-ID row, a null language and conflicting column names."""
    docs_df = docs_table(spark, [*EDGE_CASE_ROWS, (None, generate_text(4, 90))])
    conflicting_columns = {name: lit("other") for name in CONFLICTING_COLUMN_NAMES}
    return docs_df.withColumns(
        {"lang": lit(None).cast("string"), **conflicting_columns}
    )


def empty_table(spark):
    return edge_case_table(spark).filter("doc_id = 0")


def load_documents(data_dir):
    return [(row["doc_id"], row["text"]) for row in load(data_dir, "documents")]
