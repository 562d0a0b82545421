"""Distributed ranks, exact quantiles and exact medians.

A window over the whole table (``Window.orderBy`` without a partition) runs in
one task, and a window per class or per industry runs in a handful of tasks,
which does not survive a book where one industry holds a third of all rows.
These helpers rank through a range-partitioned sort instead:

1. ``repartitionByRange`` splits the ordered key space into balanced ranges,
   so even one hot group spreads over many tasks;
2. each row takes its position inside its range (``monotonically_increasing_id``
   after ``sortWithinPartitions``);
3. the per-range row counts, one row per partition, are turned into offsets
   and broadcast back, giving every row its global rank.

The ordered frame is checkpointed to shared storage before it is read twice,
so a lost executor cannot make the two reads disagree.

Exact quantiles count equal values first and rank the distinct ones by
cumulative count, so a column that is mostly zeros is no hot key. They then only
need the values at a few ranks, fetched with a join against a small target
table; no group is ever collected into one task or brought to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendlens.session import reliable_checkpoint

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def _order_exprs(order_cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order_cols]


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def global_rank(df: DataFrame, order_cols: Sequence[str | Column], rank_col: str = "rank",
                num_partitions: int | None = None) -> DataFrame:
    """Add a 1-based rank (row number) over a total order given by ``order_cols``.

    The order should be total (end with a unique key) for the rank to be
    reproducible; rows equal on every order column get distinct, arbitrary ranks.
    """
    order = _order_exprs(order_cols)
    n = _partitions(df, num_partitions)
    ordered = (df.repartitionByRange(n, *order)
               .sortWithinPartitions(*order)
               .withColumn("_pid", F.spark_partition_id())
               .withColumn("_mid", F.monotonically_increasing_id()))
    ordered = reliable_checkpoint(ordered)
    counts = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).cast("long").alias("_off"))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), _LOCAL_BITS)
    return (ordered.join(F.broadcast(offsets), "_pid")
            .withColumn(rank_col, (F.col("_off") + local + F.lit(1)).cast("long"))
            .drop("_pid", "_mid", "_off"))


def group_rank(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str | Column],
               rank_col: str = "rank", size_col: str | None = None,
               num_partitions: int | None = None) -> DataFrame:
    """1-based rank within each group, without a per-group window.

    Rows are ranked globally by (group, order); each group's first global rank
    comes from an aggregate that the planner can broadcast when it is small.
    """
    ranked = global_rank(df, [*group_cols, *order_cols], "_grank", num_partitions)
    aggs = [F.min("_grank").alias("_first")]
    if size_col:
        aggs.append(F.count(F.lit(1)).alias(size_col))
    firsts = ranked.groupBy(*group_cols).agg(*aggs)
    joined = ranked.join(firsts, [*group_cols]) if group_cols else ranked.crossJoin(firsts)
    return (joined.withColumn(rank_col, F.col("_grank") - F.col("_first") + F.lit(1))
            .drop("_grank", "_first"))


def value_ranks(counts: DataFrame, order_cols: Sequence[str], count_col: str, first_col: str, last_col: str,
                num_partitions: int | None = None) -> DataFrame:
    """First and last 1-based rank of each value, given how often it occurs.

    counts has one row per distinct value, so a value that most rows share is
    one row here and cannot fill a task of the sort.
    """
    order = _order_exprs(order_cols)
    ordered = reliable_checkpoint(counts.repartitionByRange(_partitions(counts, num_partitions), *order)
                                  .withColumn("_pid", F.spark_partition_id()))
    sizes = ordered.groupBy("_pid").agg(F.sum(count_col).alias("_n"))
    earlier = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)  # one row per partition
    offsets = sizes.select("_pid", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).cast("long").alias("_off"))
    inside = Window.partitionBy("_pid").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    last = F.col("_off") + F.sum(count_col).over(inside)
    return (ordered.join(F.broadcast(offsets), "_pid").withColumn(last_col, last.cast("long"))
            .withColumn(first_col, F.col(last_col) - F.col(count_col) + 1).drop("_pid", "_off"))


def grouped_quantiles(df: DataFrame, group_cols: Sequence[str], value_col: str,
                      probs: Sequence[float], num_partitions: int | None = None) -> DataFrame:
    """Exact, linearly interpolated quantiles of ``value_col`` per group.

    Nulls are skipped. Returns one row per (group, probability) with columns
    ``*group_cols, q_index, q, value``; a group with no non-null value has no rows.
    The interpolation is the one NumPy, pandas and SQL ``percentile_cont`` use:
    with the sorted values v[0..n-1] and h = (n - 1) * q, the result is
    v[floor(h)] + (h - floor(h)) * (v[ceil(h)] - v[floor(h)]). A probability is
    taken as the nearest fraction of whole numbers up to 1000, so that h is
    exact where it falls on a value.
    """
    counts = df.select(*group_cols, F.col(value_col).cast("double").alias("_v")).groupBy(*group_cols, "_v").agg(F.count(F.lit(1)).alias("_n"))
    return counted_quantiles(counts, group_cols, "_v", "_n", probs, num_partitions)


def counted_quantiles(counts: DataFrame, group_cols: Sequence[str], value_col: str, count_col: str,
                      probs: Sequence[float], num_partitions: int | None = None) -> DataFrame:
    """The quantiles of ``grouped_quantiles``, given how often each distinct value of a group occurs."""
    spark = counts.sparkSession
    keys = [f"_g{i}" for i in range(len(group_cols))]
    counts = counts.select(*[F.col(c).alias(k) for c, k in zip(group_cols, keys)], F.col(value_col).alias("_v"), F.col(count_col).alias("_n")).where(
        F.col("_v").isNotNull())
    ranked = value_ranks(counts, [*keys, "_v"], "_n", "_first", "_last", num_partitions)
    bounds = ranked.groupBy(*keys).agg(F.min("_first").alias("_start"), F.sum("_n").alias("_rows"))
    parts = [Fraction(p).limit_denominator(1000) for p in probs]
    wanted = spark.createDataFrame([(i, float(p), f.numerator, f.denominator) for i, (p, f) in enumerate(zip(probs, parts))],
                                   "q_index int, q double, _k long, _d long")
    steps = (F.col("_rows") - 1) * F.col("_k")
    low = F.col("_start") + F.floor(steps / F.col("_d")).cast("long")
    targets = (bounds.crossJoin(F.broadcast(wanted))  # one row per probability
               .withColumn("_frac", (steps % F.col("_d")) / F.col("_d"))
               .withColumn("_lo", low).withColumn("_hi", F.when(F.col("_frac") > 0, low + 1).otherwise(low)))
    same = [F.col(f"r.{k}").eqNullSafe(F.col(f"t.{k}")) for k in keys]
    met = [F.col(f"t.{c}").between(F.col("r._first"), F.col("r._last")) for c in ("_lo", "_hi")]
    on = met[0] | met[1]
    for condition in same:
        on = condition & on
    picked = ranked.alias("r").join(targets.alias("t"), on).groupBy(*[F.col(f"t.{k}") for k in keys], "t.q_index", "t.q", "t._frac").agg(
        F.max(F.when(met[0], F.col("r._v"))).alias("_vlo"), F.max(F.when(met[1], F.col("r._v"))).alias("_vhi"))
    value = F.when(F.col("_frac") == 0, F.col("_vlo")).otherwise(
        F.col("_vlo") + F.col("_frac") * (F.col("_vhi") - F.col("_vlo")))
    return picked.select(*[F.col(k).alias(c) for c, k in zip(group_cols, keys)], "q_index", "q", value.alias("value"))


def grouped_medians(df: DataFrame, group_cols: Sequence[str], value_cols: Sequence[str],
                    prefix: str = "median_", num_partitions: int | None = None) -> DataFrame:
    """Exact medians of several columns per group, in one ranking pass.

    The value columns are unpivoted so that every measure shares one sort.
    Returns one row per group that has at least one non-null value, with one
    ``<prefix><column>`` per value column (null when that column has no value).
    """
    stacked = df.select(*group_cols, *[F.col(c).cast("double").alias(c) for c in value_cols]).unpivot(
        list(group_cols), list(value_cols), "_measure", "_value")
    q = grouped_quantiles(stacked, [*group_cols, "_measure"], "_value", [0.5], num_partitions)
    return (q.groupBy(*group_cols).pivot("_measure", list(value_cols)).agg(F.first("value"))
            .select(*group_cols, *[F.col(c).alias(prefix + c) for c in value_cols]))


def segmented_running_sum(df: DataFrame, segment_cols: Sequence[str], order_cols: Sequence[str],
                          value_col: str, out_col: str, block_rows: int = 1 << 20,
                          num_partitions: int | None = None) -> DataFrame:
    """Inclusive running sum of ``value_col`` within each segment, in ``order_cols`` order.

    A plain window per segment puts a whole segment in one task; a hot segment
    (a pooled account) would then dominate the job. Here rows are globally
    ranked, cut into blocks of at most ``block_rows`` consecutive rows, and
    summed in two levels: a window per (segment, block), bounded in size,
    plus the running total of the earlier blocks of the same segment, taken
    from the (much smaller) table of block totals.
    """
    ranked = global_rank(df, [*segment_cols, *order_cols], "_r", num_partitions)
    with_block = ranked.withColumn("_blk", F.floor((F.col("_r") - 1) / F.lit(block_rows)).cast("long"))
    totals = with_block.groupBy(*segment_cols, "_blk").agg(F.sum(value_col).alias("_bt"))
    earlier = Window.partitionBy(*segment_cols).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*segment_cols, "_blk", F.coalesce(F.sum("_bt").over(earlier), F.lit(0)).alias("_bo"))
    inside = Window.partitionBy(*segment_cols, "_blk").orderBy("_r").rowsBetween(Window.unboundedPreceding, 0)
    return (with_block.join(offsets, [*segment_cols, "_blk"])
            .withColumn(out_col, F.col("_bo") + F.sum(value_col).over(inside))
            .drop("_r", "_blk", "_bo"))


def smallest_share(df: DataFrame, class_col: str, hash_col: str, share: float, step_bits: int = 10) -> dict[object, tuple[int, int]]:
    """Cut the smallest ``share`` of the 64-bit hashes of each class off, by counting rows per range of hashes.

    Returns class -> (bits, last): the share, rounded to whole rows, are the
    rows whose leading ``bits`` bits are at most ``last``. Each pass counts in
    narrower ranges around the cuts; nothing is sorted. There should be few
    classes. Rows with equal hashes stay on one side.
    """
    rows = df.select(F.col(class_col).alias("c"), F.col(hash_col).alias("h"))
    cuts: dict[object, tuple[int, int]] = {}
    partial: dict[object, tuple[int, int]] = {}  # class -> range that the cut falls into, rows to take from it
    for bits in range(step_bits, 61, step_bits):
        inside = F.lit(not cuts)
        for c, (prefix, _) in partial.items():
            inside = inside | (F.col("c").eqNullSafe(F.lit(c)) & (F.shiftrightunsigned("h", 64 - bits + step_bits) == prefix))
        ranges: dict[object, list[tuple[int, int]]] = {}
        for c, prefix, n in rows.where(inside).groupBy("c", F.shiftrightunsigned("h", 64 - bits)).count().collect():
            ranges.setdefault(c, []).append((prefix, n))
        taken = {c: wanted for c, (_, wanted) in partial.items()}
        partial = {}
        for c, own in ranges.items():
            wanted = taken.get(c, int(sum(n for _, n in own) * share + 0.5))
            for prefix, n in sorted(own):
                if n > wanted:
                    cuts[c] = (bits, prefix - 1)
                    if wanted:
                        partial[c] = (prefix, wanted)
                    break
                wanted -= n
                cuts[c] = (bits, prefix)
        if not partial:
            break
    return cuts
