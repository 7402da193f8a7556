"""Running values along each key's rows in time order, however many rows one key has.

A window per product would put all rows of a much-changed product in one task. Here rows are
dealt out by ranges of (key, time), so such a product spans several partitions. Each partition
works out its own running values; what it has to take over from its neighbours is one row per
partition, added up on the driver and sent back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.sources.store import shared_work_dir


def along(df: DataFrame, key: str, at: str, totals: Sequence[str] = (), before: Sequence[str] = (), after: Sequence[str] = ()) -> DataFrame:
    """``df`` with new columns for each row, over the rows of the same ``key`` in order of ``at``
    (unique for a key, null first):

    * ``<c>_so_far``: the sum of ``c`` up to and including the row, for each of ``totals`` (long);
    * ``<c>_before``: the last value of ``c`` in earlier rows that is not null;
    * ``<c>_after``: the first value of ``c`` in later rows that is not null."""
    spark = df.sparkSession
    shared_work_dir(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col(key).asc_nulls_first(), F.col(at).asc_nulls_first()]
    dealt = df.repartitionByRange(parts, *order).withColumn("_part", F.spark_partition_id()).checkpoint()

    up = Window.partitionBy("_part", key).orderBy(order[1])
    down = Window.partitionBy("_part", key).orderBy(F.col(at).desc_nulls_last())
    earlier = (Window.unboundedPreceding, -1)
    local = dealt.withColumns({f"{c}_so_far": F.sum(F.coalesce(F.col(c), F.lit(0)).cast("long")).over(up.rowsBetween(Window.unboundedPreceding, 0)) for c in totals})
    local = local.withColumns({f"{c}_before": F.last(c, ignorenulls=True).over(up.rowsBetween(*earlier)) for c in before})
    local = local.withColumns({f"{c}_after": F.last(c, ignorenulls=True).over(down.rowsBetween(*earlier)) for c in after})

    place = F.struct(key, at)
    first = F.struct(F.col(key).alias("key"), *[F.coalesce(c, f"{c}_after").alias(c) for c in after])
    last = F.struct(F.col(key).alias("key"), *[F.col(f"{c}_so_far").alias(f"{c}_so_far") for c in totals], *[F.coalesce(c, f"{c}_before").alias(c) for c in before])
    ends = sorted(local.groupBy("_part").agg(F.min_by(first, place).alias("first"), F.max_by(last, place).alias("last")).collect(), key=lambda r: r["_part"])

    carried = {r["_part"]: {} for r in ends}
    for previous, this in zip(ends, ends[1:]):
        if previous["last"]["key"] != this["first"]["key"]:
            continue
        # A key that fills the previous partition hands on what that one took over.
        passed = carried[previous["_part"]] if previous["first"]["key"] == previous["last"]["key"] else {}
        found = {f"{c}_so_far": previous["last"][f"{c}_so_far"] + passed.get(f"{c}_so_far", 0) for c in totals}
        found |= {f"{c}_before": passed.get(f"{c}_before") if previous["last"][c] is None else previous["last"][c] for c in before}
        carried[this["_part"]] |= found
    for this, following in reversed(list(zip(ends, ends[1:]))):
        if this["last"]["key"] != following["first"]["key"]:
            continue
        passed = carried[following["_part"]] if following["first"]["key"] == following["last"]["key"] else {}
        carried[this["_part"]] |= {f"{c}_after": passed.get(f"{c}_after") if following["first"][c] is None else following["first"][c] for c in after}

    names = [f"{c}_so_far" for c in totals] + [f"{c}_before" for c in before] + [f"{c}_after" for c in after]
    fields = [T.StructField("_part", T.IntegerType()), T.StructField("_first", df.schema[key].dataType), T.StructField("_last", df.schema[key].dataType)]
    fields += [T.StructField(f"_{n}", local.schema[n].dataType) for n in names]
    rows = [(r["_part"], r["first"]["key"], r["last"]["key"], *[carried[r["_part"]].get(n) for n in names]) for r in ends]
    # One row for each partition.
    known = F.broadcast(spark.createDataFrame(rows, T.StructType(fields)))
    opening, closing = F.col(key).eqNullSafe(F.col("_first")), F.col(key).eqNullSafe(F.col("_last"))
    full = {f"{c}_so_far": F.col(f"{c}_so_far") + F.when(opening, F.coalesce(f"_{c}_so_far", F.lit(0))).otherwise(0) for c in totals}
    full |= {f"{c}_before": F.coalesce(f"{c}_before", F.when(opening, F.col(f"_{c}_before"))) for c in before}
    full |= {f"{c}_after": F.coalesce(f"{c}_after", F.when(closing, F.col(f"_{c}_after"))) for c in after}
    return local.join(known, "_part").withColumns(full).select(*df.columns, *names)
