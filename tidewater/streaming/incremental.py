"""Incremental batch update of the zone risk table from new log offsets.

State lives in a folder: per run ``n``, the merged per-zone totals (``totals/run=n``), the
last offset read per partition (``offsets/run=n``) and, written last, a commit marker
(``commits/run=n``). A run reads only offsets after the last committed ones, adds their
totals to the stored totals, writes the new totals and offsets, then commits. A run that
fails before its marker leaves the previous state in force; its folders are rewritten by
the next run.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.config import DEFAULTS, PlanParams
from tidewater.operators import messages as msg
from tidewater.operators import zones as zn
from tidewater.session import path_exists
from tidewater.sources import sinks

_TOTALS = ["sst_sum", "sst_large", "sst_n", "bleach_sum", "bleach_large", "bleach_n", "score_sum", "score_large", "n_messages"]


def last_commit(spark: SparkSession, state: str) -> int:
    """The last committed run number, 0 when nothing has been committed."""
    if not path_exists(spark, f"{state}/commits"):
        return 0
    rows = spark.read.schema("run bigint").parquet(f"{state}/commits").agg(F.max("run")).collect()
    return int(rows[0][0] or 0)


def _after_offsets(offsets: list, partition: str = "partition", offset: str = "offset") -> Column:
    # A scan predicate (pushed into the log scan) selecting offsets beyond the committed
    # ones; partitions never seen before are read in full. The offsets list has one entry
    # per log partition, so it stays small.
    known = [int(r["partition"]) for r in offsets]
    clauses = [(F.col(partition) == int(r["partition"])) & (F.col(offset) > int(r["max_offset"])) for r in offsets]
    unseen = ~F.col(partition).isin(known) if known else F.lit(True)
    return reduce(lambda a, b: a | b, clauses, unseen)


def run_once(log: DataFrame, state: str, p: PlanParams = DEFAULTS) -> int:
    """Fold the offsets added since the last commit into the stored totals; returns the run committed."""
    spark = log.sparkSession
    state = state.rstrip("/")
    n = last_commit(spark, state)
    offsets = spark.read.parquet(f"{state}/offsets/run={n}").collect() if n else []
    fresh = log.filter(_after_offsets(offsets))
    new_offsets = fresh.groupBy("partition").agg(F.max("offset").alias("max_offset")).collect()
    if not new_offsets:
        return n
    # Messages that arrive from here on are left to the next run.
    found = reduce(lambda a, b: a | b, ((F.col("partition") == r["partition"]) & (F.col("offset") <= r["max_offset"]) for r in new_offsets))
    fresh = fresh.filter(found)
    totals = zn.risk_totals(msg.score_observations(fresh, p))
    if n:
        totals = spark.read.parquet(f"{state}/totals/run={n}").unionByName(totals, allowMissingColumns=True)
    merged = totals.groupBy(*zn.ZONE_KEY).agg(*[F.sum(c).alias(c) for c in _TOTALS])
    sinks.write_table(merged, f"{state}/totals/run={n + 1}")
    seen = {int(r["partition"]): int(r["max_offset"]) for r in offsets}
    for r in new_offsets:
        seen[int(r["partition"])] = max(seen.get(int(r["partition"]), -1), int(r["max_offset"]))
    spark.createDataFrame(sorted(seen.items()), "partition int, max_offset bigint").write.mode(
        "overwrite").parquet(f"{state}/offsets/run={n + 1}")
    spark.createDataFrame([(n + 1,)], "run bigint").write.mode("overwrite").parquet(f"{state}/commits/run={n + 1}")
    return n + 1


def zone_risk_table(spark: SparkSession, state: str) -> DataFrame:
    """The zone risk table as of the last commit (empty before the first)."""
    n = last_commit(spark, state.rstrip("/"))
    if not n:
        return spark.createDataFrame([], "reef_id string, name string, lat double, lon double, avg_sst double, "
                                         "avg_bleaching_risk double, avg_risk_score double, n_messages bigint")
    return zn.means_from_totals(spark.read.parquet(f"{state.rstrip('/')}/totals/run={n}"))


def update(log: DataFrame, state: str, table_path: str, p: PlanParams = DEFAULTS) -> DataFrame:
    """One incremental run, then the zone risk table rewritten from the committed totals."""
    spark = log.sparkSession
    run_once(log, state, p)
    sinks.write_table(zone_risk_table(spark, state), table_path)
    return spark.read.parquet(table_path)
