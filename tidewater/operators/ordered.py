"""Distributed ranks and running sums over a total order.

A window with ``orderBy`` and no ``partitionBy`` runs in a single task. Here the rows
are range-partitioned on the order instead, materialized once in the shared checkpoint
folder (so partition ids stay stable under retries), counted per partition, and each
row's global position is its partition's offset plus its local position. Only one row
per partition reaches the offsets table, so what is broadcast is bounded by the
partition count, not by the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.session import cut_lineage

_PART = "_part"


def ordered_prefix(df: DataFrame, order: list[Column], sums: dict[str, Column] | None = None,
                   group: tuple[str, ...] = (), rank_col: str = "rank",
                   partitions: int | None = None, store_input: bool = True) -> DataFrame:
    """Add ``rank_col`` (1..n in ``order``) and, for each ``sums`` entry, the exclusive
    running total of that expression over the rows before it, 0 for the first row.

    With ``group`` set, ranks and totals restart in every group (the order is then taken
    within the group). Totals of decimals are exact; make them wide enough for the whole sum.

    Range partitioning samples its input in a job of its own before shuffling it, so the
    input is stored first. Pass ``store_input=False`` if it is cheap to compute twice.
    """
    spark = df.sparkSession
    sums = sums or {}
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    full_order = [F.col(g).asc_nulls_first() for g in group] + list(order)
    sum_names = [f"_v_{k}" for k in sums]
    staged = df.withColumns({f"_v_{k}": v for k, v in sums.items()})
    if store_input:
        staged = cut_lineage(staged)
    # The lower 33 bits of the generated id count the rows of a partition from 0.
    position = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) + 1
    ranged = (staged.repartitionByRange(parts, *full_order)
              .sortWithinPartitions(*full_order)
              .withColumns({_PART: F.spark_partition_id(), "_local_rank": position}))
    ranged = cut_lineage(ranged)

    # Totals within a range partition, in its order; each window holds one such partition.
    earlier = Window.partitionBy(_PART).orderBy("_local_rank").rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumns({f"_local_{c}": F.coalesce(F.sum(c).over(earlier), F.lit(0)) for c in sum_names})

    totals = ranged.groupBy(_PART).agg(
        F.count(F.lit(1)).alias("_n"), *[F.coalesce(F.sum(c), F.lit(0)).alias(f"_t{c}") for c in sum_names]
    )
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        _PART,
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_rank_off"),
        *[F.coalesce(F.sum(f"_t{c}").over(before), F.lit(0)).alias(f"_off{c}") for c in sum_names],
    )
    # One offsets row per partition: a broadcast of bounded size.
    placed = local.join(F.broadcast(offsets), _PART)
    out = placed.withColumn("_grank", F.col("_rank_off") + F.col("_local_rank"))
    for k, c in zip(sums, sum_names):
        out = out.withColumn(f"_gsum_{k}", F.col(f"_off{c}") + F.col(f"_local_{c}"))
    if group:
        firsts = out.groupBy(*group).agg(
            F.min("_grank").alias("_first_rank"),
            *[F.min(F.struct(F.col("_grank"), F.col(f"_gsum_{k}")))[f"_gsum_{k}"].alias(f"_first_{k}") for k in sums],
        )
        out = out.join(firsts, list(group))
        out = out.withColumn(rank_col, F.col("_grank") - F.col("_first_rank") + 1)
        for k in sums:
            out = out.withColumn(k, F.col(f"_gsum_{k}") - F.col(f"_first_{k}"))
    else:
        out = out.withColumn(rank_col, F.col("_grank"))
        for k in sums:
            out = out.withColumn(k, F.col(f"_gsum_{k}"))
    own = set(df.columns)
    helper = [c for c in out.columns if c not in own and c != rank_col and c not in sums]
    return out.drop(*helper)
