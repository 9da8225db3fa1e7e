"""Composite sort keys for ordering rows by two integer columns."""


def composite_sort_key_sql(major: str, minor: str) -> str:
    """Build SQL for a decimal that sorts like the integer pair ``(major, minor)``.

    ``major`` must have at most 18 digits. A numeric key lets min and max use hash aggregation,
    whereas a struct key forces sort-based aggregation.
    """
    return f"({major} * {10**20} + {minor})"
