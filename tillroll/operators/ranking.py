"""Global and per-group ranking that stays distributed.

A window with no PARTITION BY sends every row to one task. ``global_ranks`` numbers
rows over the whole table instead with a range shuffle:

1. ``repartitionByRange`` on the sort keys plus a unique tie-breaker, so every
   partition holds one contiguous slice of the order and even a value shared by a
   third of all rows is split over several partitions;
2. a reliable checkpoint freezes that assignment (the range bounds come from a sample);
3. row number, rank and dense rank are computed inside each partition;
4. per-partition counts and boundary keys, one small row per partition, give each
   partition its offsets, which are broadcast back (their size is the partition
   count, not the data size).

The result equals ROW_NUMBER, RANK and DENSE_RANK over the whole table.

Top-n per group uses ROW_NUMBER over the group and a filter on it; Spark then keeps
only the first n rows of each group inside every task before the shuffle, so a group
holding a large share of the rows still sends only n rows per task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.sources.store import shared_work_dir


@dataclass(frozen=True)
class SortKey:
    """One sort key: column name, direction and where nulls go."""

    name: str
    descending: bool = False
    nulls_first: bool | None = None

    def expr(self) -> Column:
        c = F.col(self.name)
        nulls_first = self.nulls_first if self.nulls_first is not None else self.descending is False
        if self.descending:
            return c.desc_nulls_first() if nulls_first else c.desc_nulls_last()
        return c.asc_nulls_first() if nulls_first else c.asc_nulls_last()


def desc(name: str, nulls_first: bool = False) -> SortKey:
    return SortKey(name, True, nulls_first)


def asc(name: str, nulls_first: bool = False) -> SortKey:
    return SortKey(name, False, nulls_first)


def global_ranks(df: DataFrame, keys: list[SortKey], tiebreak: list[SortKey], partitions: int | None = None) -> DataFrame:
    """Add ``row_number``, ``rank`` and ``dense_rank`` (all long) and ``n_rows`` over the
    whole DataFrame. rank and dense_rank order by ``keys``; row_number orders by
    ``keys`` then ``tiebreak``, which must make the order total."""
    spark = df.sparkSession
    shared_work_dir(spark)
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    full = [k.expr() for k in keys + tiebreak]
    ranged = df.repartitionByRange(n_parts, *full).withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)

    in_part_full = Window.partitionBy("_part").orderBy(*full)
    local = (
        ranged.withColumn("_lrn", F.row_number().over(in_part_full))
        .withColumn("_lrank", F.rank().over(in_part_full_keys(keys)))
        .withColumn("_ldense", F.dense_rank().over(in_part_full_keys(keys)))
    )
    key_struct = F.struct(*[F.col(k.name) for k in keys])
    stats_rows = (
        local.groupBy("_part")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min_by(key_struct, "_lrn").alias("first_key"),
            F.max_by(key_struct, "_lrn").alias("last_key"),
            F.max_by("_lrank", "_lrn").alias("last_lrank"),
            F.max("_ldense").alias("last_ldense"),
        )
        .collect()
    )
    offsets = []
    rows_before = 0
    prev_last = None
    prev_last_rank = prev_last_dense = 0
    for r in sorted(stats_rows, key=lambda r: r["_part"]):
        first, last = tuple(r["first_key"]), tuple(r["last_key"])
        if prev_last is not None and first == prev_last:
            first_rank, first_dense = prev_last_rank, prev_last_dense
        else:
            first_rank, first_dense = rows_before + 1, prev_last_dense + 1
        offsets.append((r["_part"], rows_before, first_rank, first_dense))
        prev_last_rank = first_rank if r["last_lrank"] == 1 else rows_before + r["last_lrank"]
        prev_last_dense = first_dense + r["last_ldense"] - 1
        rows_before += r["n"]
        prev_last = last
    n_rows = rows_before

    offsets_df = spark.createDataFrame(offsets, "_part int, _row_offset long, _first_rank long, _first_dense long")
    return (
        local.join(F.broadcast(offsets_df), "_part")
        .withColumn("row_number", (F.col("_row_offset") + F.col("_lrn")).cast("long"))
        .withColumn(
            "rank",
            F.when(F.col("_lrank") == 1, F.col("_first_rank")).otherwise(F.col("_row_offset") + F.col("_lrank")).cast("long"),
        )
        .withColumn("dense_rank", (F.col("_first_dense") + F.col("_ldense") - 1).cast("long"))
        .withColumn("n_rows", F.lit(n_rows).cast("long"))
        .drop("_part", "_lrn", "_lrank", "_ldense", "_row_offset", "_first_rank", "_first_dense")
    )


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it as a reliable checkpoint in the shared folder,
    for results that are read more than once (a total and then a filter against it)
    and must not be recomputed from the raw tables each time."""
    shared_work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def in_part_full_keys(keys: list[SortKey]):
    return Window.partitionBy("_part").orderBy(*[k.expr() for k in keys])


def percent_rank(rank: Column | str, n_rows: Column | str) -> Column:
    """(rank - 1) / (n - 1) as a double; 0 when there is one row."""
    r = F.col(rank) if isinstance(rank, str) else rank
    n = F.col(n_rows) if isinstance(n_rows, str) else n_rows
    return F.when(n <= 1, F.lit(0.0)).otherwise((r - 1).cast("double") / (n - 1).cast("double"))


def ntile(row_number: Column | str, n_rows: Column | str, buckets: int) -> Column:
    """NTILE(buckets) from a row number and the row count: runs differ in size by at
    most one and the larger runs come first."""
    i = (F.col(row_number) if isinstance(row_number, str) else row_number).cast("long")
    n = (F.col(n_rows) if isinstance(n_rows, str) else n_rows).cast("long")
    q = F.floor(n / buckets).cast("long")
    r = (n % buckets).cast("long")
    big = r * (q + 1)
    in_big = F.floor((i - 1) / (q + 1)) + 1
    in_small = r + F.floor((i - 1 - big) / F.greatest(q, F.lit(1))) + 1
    return F.when(i <= big, in_big).otherwise(in_small).cast("int")


def top_n_per_group(df: DataFrame, group: list[str], order: list[SortKey], n: int, rank_name: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows of each group by ``order`` (which should be total),
    numbered 1..n in ``rank_name``."""
    w = Window.partitionBy(*group).orderBy(*[k.expr() for k in order])
    return df.withColumn(rank_name, F.row_number().over(w)).filter(F.col(rank_name) <= n).withColumn(rank_name, F.col(rank_name).cast("long"))


def keep_group_maxima(df: DataFrame, group: list[str], value: str) -> DataFrame:
    """Rows whose ``value`` equals the greatest non-null value of their group, ties kept."""
    w = Window.partitionBy(*group).orderBy(F.col(value).desc_nulls_last())
    return df.filter(F.col(value).isNotNull()).withColumn("_r", F.rank().over(w)).filter(F.col("_r") == 1).drop("_r")


def grouped_row_numbers(df: DataFrame, group: list[str], order: list[SortKey], name: str = "row_number", partitions: int | None = None) -> DataFrame:
    """ROW_NUMBER() OVER (PARTITION BY group ORDER BY order) without sending a group
    to one task: rows are range-partitioned on (group, order), so a group holding a
    large share of the rows spans several partitions, and each partition's first
    group continues the numbering where the previous partitions left it. ``order``
    must make the order total within a group."""
    spark = df.sparkSession
    shared_work_dir(spark)
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    full = [SortKey(g, False, True) for g in group] + order
    ranged = df.repartitionByRange(n_parts, *[k.expr() for k in full]).withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)
    in_group = Window.partitionBy("_part", *group).orderBy(*[k.expr() for k in order])
    in_part = Window.partitionBy("_part").orderBy(*[k.expr() for k in full])
    local = ranged.withColumn("_lrn", F.row_number().over(in_group)).withColumn("_pos", F.row_number().over(in_part))
    group_struct = F.struct(*[F.col(g) for g in group])
    stats = (
        local.groupBy("_part")
        .agg(
            F.min_by(group_struct, "_pos").alias("first_group"),
            F.max_by(group_struct, "_pos").alias("last_group"),
            F.max_by("_lrn", "_pos").alias("n_last"),
        )
        .collect()
    )
    offsets = []
    prev_group, prev_total = None, 0
    for r in sorted(stats, key=lambda r: r["_part"]):
        first, last = tuple(r["first_group"]), tuple(r["last_group"])
        offset = prev_total if prev_group is not None and first == prev_group else 0
        offsets.append((r["_part"], offset, *first))
        prev_total = offset + r["n_last"] if last == first else r["n_last"]
        prev_group = last
    group_fields = [f for f in df.schema.fields if f.name in group]
    from pyspark.sql import types as T

    schema = T.StructType(
        [T.StructField("_part", T.IntegerType()), T.StructField("_offset", T.LongType())]
        + [T.StructField(f"_first_{f.name}", f.dataType) for f in sorted(group_fields, key=lambda f: group.index(f.name))]
    )
    offsets_df = spark.createDataFrame(offsets, schema)
    same_group = F.lit(True)
    for g in group:
        same_group = same_group & F.col(g).eqNullSafe(F.col(f"_first_{g}"))
    return (
        local.join(F.broadcast(offsets_df), "_part")
        .withColumn(name, (F.col("_lrn") + F.when(same_group, F.col("_offset")).otherwise(F.lit(0))).cast("long"))
        .drop("_part", "_lrn", "_pos", "_offset", *[f"_first_{g}" for g in group])
    )
