"""Small test corpora and helpers. All texts in this module are synthetic."""

import os
import random
import re

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.support import make_df

DOCS_SCHEMA = "doc_id bigint, text string"
EDGE_CASE_TEXTS = [
    *[
        None,
        "",
        " ",
        "\n\n",
        " \t\r\v\f",
        "one",
        "12 34 !?",
        "\x00",
        "a\xa0b\u2003c\x85d\u2028e",
    ],
    *[
        "Zoë and Zoe\u0308",
        "İstanbul ΟΔΟΣ Straße",
        "\U0001f409 龍 \U00010400",
        "line\r\nend\n",
    ],
    *[
        "<|endoftext|> <s> </s> <unk> <0x41>",
        "it's  we'll\t've",
        "a ~ b~ ~~",
        "x" * 3000,
    ],
]

_SYLLABLES = "ba de fi go hu ja ke li mo nu pa re si to vu".split()


def words_of(text):
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed, num_words):
    """Generate ``num_words`` random words, mostly unique apart from an occasional stop word."""
    rng = random.Random(seed)
    words = ["".join(rng.choices(_SYLLABLES, k=3)) for _ in range(num_words)]
    return " ".join(word if rng.random() < 0.8 else "the" for word in words)


def documents(spark, texts):
    """Create a documents DataFrame with three partitions and sequential IDs starting at 0."""
    return make_df(spark, enumerate(texts), DOCS_SCHEMA).repartition(3, "doc_id")


def with_conflicting_columns(df, *names):
    """Add collision-prone columns, including ``names``, plus a dotted column name and a map."""
    extra_columns = [
        F.lit(name).alias(name)
        for name in (*names, "row", "added", "doc", "_shard", "a.b")
    ]
    return df.select(
        "*", *extra_columns, F.create_map(F.lit("k"), F.lit(1)).alias("tags")
    )


def read_input_rows(data_root, scale, table):
    """Read an input table as a list of dictionaries."""
    return pq.read_table(f"{data_root}/{scale}/{table}.parquet").to_pylist()


def run_corpus_sql(statement, data_dir):
    """Run a DuckDB query against the corpus tables present in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            if os.path.exists(path := f"{data_dir}/{name}.parquet"):
                connection.sql(f"CREATE VIEW {name} AS FROM '{path}'")
        return connection.sql(statement).to_arrow_table()
