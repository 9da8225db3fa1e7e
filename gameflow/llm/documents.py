"""Document schema conventions and helpers shared by the operators.

A document is a row with an integer ``doc_id`` and a ``text``. Both are nullable, and duplicate rows
are allowed. Other columns are never read, regardless of their names. An operator that adds a column
overwrites any existing column with the same name.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DOC_KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, cast to the types that the operators expect."""
    return docs.selectExpr(
        "CAST(doc_id AS bigint) AS doc_id", "CAST(text AS string) AS text"
    )


def doc_key() -> Column:
    """Build the composite key that identifies and sorts documents: id (nulls first), text hash.

    The key is never null, and distinguishes different texts that share an id.
    """
    return F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )


def with_struct_fields(df: DataFrame, fields: Column) -> DataFrame:
    """Add each field of the struct ``fields`` as a column, computing the struct only once."""
    return unpack(df.select(F.struct("*").alias("row"), fields.alias("added")))


def unpack(packed: DataFrame) -> DataFrame:
    """Flatten the ``row`` and ``added`` structs in order, preferring ``added`` on name clashes."""
    added_cols = {name.lower() for name in packed.schema["added"].dataType.names}
    passthrough_cols = [
        name
        for name in packed.schema["row"].dataType.names
        if name.lower() not in added_cols
    ]
    return packed.select(
        *[F.col("row")[name].alias(name) for name in passthrough_cols], "added.*"
    )
