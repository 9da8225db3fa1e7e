"""Column helpers for strings and string arrays."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def prevent_inlining(value: Column) -> Column:
    """Wrap ``value`` so that downstream filters reuse the column instead of recomputing it.

    The optimizer inlines a projected expression into every filter that uses it, which is very
    expensive for parsing. Exploding a single-element array prevents this, because filters on a
    generator's output are not pushed down.
    """
    return F.explode(F.array(value))


def map_lookup(key: Column | str, mapping: Mapping) -> Column:
    """Look up ``key`` in ``mapping``, returning null if it is missing."""
    entries = [F.lit(part) for entry in mapping.items() for part in entry]
    return F.try_element_at(F.create_map(*entries), key)


def join_with_commas(items: Column | str) -> Column:
    """Join the non-null items in order with commas. An empty array yields an empty string."""
    return F.array_join(items, ",")


def remove_nulls(items: Column) -> Column:
    """Remove null elements from a string array.

    ``array_contains`` returns false only for arrays without nulls. It is much cheaper than
    filtering, so it serves as a fast path.
    """
    return F.when(~F.array_contains(items, ""), items).otherwise(F.array_compact(items))


def empty_string_array() -> Column:
    """Return an empty ``array<string>`` column."""
    return F.array().cast("array<string>")


def password_digest(username: Column | str, password: Column | str) -> Column:
    """Hash a password with its username so it can be compared without storing the plaintext."""
    return F.unhex(F.sha2(F.concat(username, F.lit(":"), password), 256))


def matching_labels(conditions: Mapping[str, str]) -> Column:
    """Return an array of the labels whose SQL condition is true."""
    labels = ", ".join(
        f"IF({cond}, '{label}', NULL)" for label, cond in conditions.items()
    )
    return F.expr(f"array_compact(array({labels}))")
