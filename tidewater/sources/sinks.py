"""Stored outputs: the zone risk table, planning inputs and plans, and their audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ZONE_RISK_SCHEMA = T.StructType([
    T.StructField("reef_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("avg_sst", T.DoubleType()),
    T.StructField("avg_bleaching_risk", T.DoubleType()),
    T.StructField("avg_risk_score", T.DoubleType()),
])


class MissingOutput(RuntimeError):
    """A stored table that a job depends on is missing, unreadable or empty."""


def write_table(df: DataFrame, path: str, format: str = "parquet") -> None:
    """Replace the table at ``path`` completely."""
    df.write.mode("overwrite").format(format).save(path)


def write_zone_risk(zone_risk: DataFrame, path: str) -> None:
    """Replace the stored zone risk table (Parquet)."""
    write_table(zone_risk, path)


def read_zone_risk(spark: SparkSession, path: str, fallback: DataFrame | None = None) -> DataFrame:
    """Load the zone risk table; raise when unreadable unless a fallback table is given."""
    try:
        df = spark.read.schema(ZONE_RISK_SCHEMA).parquet(path)
        df.limit(1).collect()
        return df
    except Exception as err:
        if fallback is not None:
            return fallback
        raise MissingOutput(f"zone risk table unreadable at {path}") from err


def audit_output(spark: SparkSession, path: str, format: str = "parquet") -> DataFrame:
    """One row (row_count, file_count) for a stored table; raise when missing or empty.

    An existing but empty folder is a failure, as is a folder with no readable rows.
    """
    try:
        df = spark.read.format(format).load(path)
        counts = df.agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct(F.col("_metadata.file_path")).alias("file_count"),
        ).collect()[0]
    except Exception as err:
        raise MissingOutput(f"no readable table at {path}") from err
    if counts["row_count"] == 0:
        raise MissingOutput(f"table at {path} has no rows")
    return spark.createDataFrame(
        [(int(counts["row_count"]), int(counts["file_count"]))], "row_count bigint, file_count bigint"
    )


def write_plan(allocation: DataFrame, summary: DataFrame, path: str) -> None:
    """Write the allocation as Parquet and the summary as JSON, each replacing the last.

    A sorted allocation is written range by range, so file order follows the sort.
    """
    base = path.rstrip("/")
    allocation.write.mode("overwrite").parquet(f"{base}/allocation")
    summary.write.mode("overwrite").json(f"{base}/summary")
