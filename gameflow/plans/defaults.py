"""Default parameters for the built-in jobs."""

from datetime import UTC, datetime

from pyspark.sql import SparkSession

from gameflow.sources import scratch

# When the game store was dumped. The models also use it as the cutoff for historical data.
DUMP_TIME = datetime(2025, 3, 31, tzinfo=UTC)


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if set, otherwise a scratch folder kept for the application's lifetime."""
    return output or scratch.new_folder(spark, "output")
