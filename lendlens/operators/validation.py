"""Discrimination, calibration and stability measures for PD models.

Ranks come from ``lendlens.operators.ranking`` (range-partitioned, never a
single-task window). Quantile edges and model-sized results (at most eleven
edges, one shift) are the only values brought to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendlens.functions.exprs import clip, ladder, lit_double, safe_div, sigmoid
from lendlens.operators.ranking import global_rank, grouped_quantiles, value_ranks

# Risk bands by PD ceiling (inclusive); null or above 1 is E.
BAND_CEILINGS = ((0.025, "A"), (0.05, "B"), (0.09, "C"), (0.15, "D"), (1.0, "E"))
BANDS = ("A", "B", "C", "D", "E")
BAND_GRADES = {"A": "RG1", "B": "RG2", "C": "RG3", "D": "RG4", "E": "RG5"}
GRADES = ("RG1", "RG2", "RG3", "RG4", "RG5")

# Points scale: 600 points at good:bad odds of 20, 20 points to double the odds.
BASE_SCORE = 600.0
BASE_ODDS = 20.0
PDO = 20.0
PD_FLOOR = 1e-6


def score_factor(pdo: float = PDO) -> float:
    return pdo / math.log(2.0)


def score_offset(base_score: float = BASE_SCORE, base_odds: float = BASE_ODDS, pdo: float = PDO) -> float:
    return base_score - score_factor(pdo) * math.log(base_odds)


def band_of(pd_col) -> F.Column:
    return ladder(pd_col, BAND_CEILINGS, "E")


def grade_of_band(band_col) -> F.Column:
    expr = None
    for b, g in BAND_GRADES.items():
        expr = F.when(band_col == b, g) if expr is None else expr.when(band_col == b, g)
    return expr.otherwise("RG5")


def score_bands(df: DataFrame, pd_col: str = "pd") -> DataFrame:
    return df.withColumn("band", band_of(F.col(pd_col))).withColumn("grade", grade_of_band(F.col("band")))


def score_from_pd(pd_col) -> F.Column:
    """offset + factor * ln((1 - p) / p) with p clipped to [1e-6, 1 - 1e-6]; null stays null."""
    p = clip(pd_col, PD_FLOOR, 1.0 - PD_FLOOR)
    return lit_double(score_offset()) + lit_double(score_factor()) * F.ln((lit_double(1.0) - p) / p)


def score_scaling(df: DataFrame, pd_col: str = "pd") -> DataFrame:
    return df.withColumn("score", score_from_pd(F.col(pd_col)))


def labelled_facilities(book: DataFrame, flags: DataFrame) -> DataFrame:
    """Facilities whose borrower has a default label, each carrying that label."""
    return book.join(flags.select("borrower_id", F.col("default_12m").cast("int").alias("default_12m")),
                     "borrower_id")


def auc_gini(labelled: DataFrame, score_col: str = "pd", target_col: str = "default_12m") -> DataFrame:
    """Exact ROC AUC with ties counting one half, through mid-ranks (Mann-Whitney).

    Each distinct score gets the mean of the global ranks it spans; the AUC is
    (sum of bad mid-ranks - B(B+1)/2) / (B * G). Summing first + last rank keeps
    the arithmetic in exact integers.
    """
    rows = labelled.select(F.col(score_col).cast("double").alias("_s"),
                           F.col(target_col).cast("int").alias("_y")).where(F.col("_s").isNotNull())
    ties = value_ranks(rows.groupBy("_s").agg(F.sum("_y").cast("long").alias("_bads"), F.count(F.lit(1)).alias("_n")),
                       ["_s"], "_n", "_lo", "_hi")
    totals = ties.agg(F.sum("_n").alias("facilities"), F.sum("_bads").alias("bads"),
                      F.sum(F.col("_bads").cast("decimal(19,0)") * (F.col("_lo") + F.col("_hi")).cast("decimal(19,0)"))
                      .alias("_twice_rank_sum"))
    b, n = F.col("bads").cast("double"), F.col("facilities").cast("double")
    g = n - b
    auc = F.when((b > 0) & (g > 0),
                 (F.col("_twice_rank_sum").cast("double") / 2.0 - b * (b + 1.0) / 2.0) / (b * g))
    return totals.select(F.coalesce(F.col("facilities"), F.lit(0)).cast("long").alias("facilities"),
                         F.coalesce(F.col("bads"), F.lit(0)).cast("long").alias("bads"),
                         F.coalesce(g, lit_double(0.0)).cast("long").alias("goods"),
                         auc.alias("auc"), (lit_double(2.0) * auc - lit_double(1.0)).alias("gini"))


def grouped_auc(labelled: DataFrame, group_cols: Sequence[str], score_col: str, target_col: str = "default_12m") -> DataFrame:
    """The AUC of ``auc_gini`` within each group, as ``auc``; null without bads or goods.

    All groups share one ranking. Within a group, ranks count from its first row.
    """
    rows = labelled.select(*group_cols, F.col(score_col).cast("double").alias("_s"), F.col(target_col).cast("long").alias("_y"))
    ties = value_ranks(rows.groupBy(*group_cols, "_s").agg(F.sum("_y").alias("_bads"), F.count(F.lit(1)).alias("_n")),
                       [*group_cols, "_s"], "_n", "_lo", "_hi")
    wide = "decimal(19,0)"
    sums = ties.groupBy(*group_cols).agg(
        F.sum("_n").alias("_n"), F.sum("_bads").alias("_b"), (F.min("_lo") - 1).cast(wide).alias("_before"),
        F.sum(F.col("_bads").cast(wide) * (F.col("_lo") + F.col("_hi")).cast(wide)).alias("_twice"))
    b = F.col("_b").cast("double")
    mid_ranks = (F.col("_twice") - 2 * F.col("_b").cast(wide) * F.col("_before")).cast("double") / 2.0
    return sums.select(*group_cols, F.try_divide(mid_ranks - b * (b + 1.0) / 2.0, b * (F.col("_n") - b)).alias("auc"))


def decile_table(labelled: DataFrame, score_col: str = "pd", key_col: str = "facility_id",
                 target_col: str = "default_12m", n_bins: int = 10) -> DataFrame:
    """Rank deciles: decile = max(1, ceil(k (r - 1) / (n - 1))), rank r ascending by score then key."""
    rows = labelled.select(key_col, F.col(score_col).alias("_s"), F.col(target_col).alias("_y")).where(
        F.col("_s").isNotNull())
    ranked = global_rank(rows, ["_s", key_col], "_r")
    n = ranked.agg(F.count(F.lit(1)).alias("_n"))
    num = (F.lit(n_bins) * (F.col("_r") - 1)).cast("double")
    den = (F.col("_n") - 1).cast("double")
    decile = F.when(den <= 0, F.lit(1)).otherwise(F.greatest(F.lit(1), F.ceil(num / den).cast("int")))
    with_dec = ranked.crossJoin(F.broadcast(n)).withColumn("decile", decile.cast("int"))
    return (with_dec.groupBy("decile")
            .agg(F.count(F.lit(1)).alias("obs"), F.sum("_y").cast("long").alias("bads"),
                 F.min("_s").alias("min_pd"), F.max("_s").alias("max_pd"))
            .select("decile", "obs", "bads", (F.col("bads") / F.col("obs")).alias("bad_rate"), "min_pd", "max_pd"))


def quantile_edges(df: DataFrame, value_col: str, n_bins: int = 10) -> list[float]:
    """Distinct, ascending interpolated quantile edges at k / n_bins (k = 0..n_bins)."""
    probs = [k / n_bins for k in range(n_bins + 1)]
    q = grouped_quantiles(df, [], value_col, probs).orderBy("q_index").collect()
    edges: list[float] = []
    for r in q:
        if not edges or r["value"] > edges[-1]:
            edges.append(float(r["value"]))
    return edges


def bucket_expr(value_col, edges: Sequence[float]) -> F.Column:
    """Right-closed buckets (lower, upper], numbered from 1; the first also holds the minimum."""
    v = F.col(value_col) if isinstance(value_col, str) else value_col
    if len(edges) < 2:
        return F.when(v.isNotNull(), F.lit(1))
    expr = F.when(v.isNull(), F.lit(None).cast("int"))
    expr = expr.when(v < edges[0], F.lit(None).cast("int"))
    for i, upper in enumerate(edges[1:], start=1):
        expr = expr.when(v <= upper, F.lit(i))
    return expr.otherwise(F.lit(None).cast("int"))


def _bucket_frame(spark, edges: Sequence[float]) -> DataFrame:
    if len(edges) < 2:
        rows = [(1, edges[0] if edges else None, edges[0] if edges else None)]
    else:
        rows = [(i, edges[i - 1], edges[i]) for i in range(1, len(edges))]
    return spark.createDataFrame(rows, "bucket int, lower double, upper double")


def _bucket_counts(labelled: DataFrame, score_col: str, target_col: str, n_bins: int):
    rows = labelled.select(F.col(score_col).cast("double").alias("_s"),
                           F.col(target_col).cast("int").alias("_y")).where(F.col("_s").isNotNull())
    edges = quantile_edges(rows, "_s", n_bins)
    counts = (rows.withColumn("bucket", bucket_expr("_s", edges)).groupBy("bucket")
              .agg(F.count(F.lit(1)).alias("_total"), F.sum("_y").alias("_bads"), F.sum("_s").alias("_pd_sum")))
    frame = _bucket_frame(labelled.sparkSession, edges)
    return frame.join(F.broadcast(counts), "bucket", "left")


def ks_table(labelled: DataFrame, score_col: str = "pd", target_col: str = "default_12m",
             n_bins: int = 10) -> DataFrame:
    joined = _bucket_counts(labelled, score_col, target_col, n_bins)
    total = F.coalesce(F.col("_total"), F.lit(0)).cast("long")
    bads = F.coalesce(F.col("_bads"), F.lit(0)).cast("long")
    base = joined.select("bucket", "lower", "upper", total.alias("total"), bads.alias("bads"),
                         (total - bads).alias("goods"))
    # At most n_bins rows: a window over the whole (tiny) bucket table is fine here.
    cum = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(F.lit(0))
    out = base.withColumns({
        "cum_bad_share": F.sum("bads").over(cum) / F.greatest(F.sum("bads").over(whole), F.lit(1)),
        "cum_good_share": F.sum("goods").over(cum) / F.greatest(F.sum("goods").over(whole), F.lit(1)),
    })
    return out.withColumn("ks", F.abs(F.col("cum_bad_share") - F.col("cum_good_share")))


def calibration_table(labelled: DataFrame, score_col: str = "pd", target_col: str = "default_12m",
                      n_bins: int = 10) -> DataFrame:
    joined = _bucket_counts(labelled, score_col, target_col, n_bins)
    count = F.coalesce(F.col("_total"), F.lit(0)).cast("long")
    return joined.select("bucket", count.alias("count"),
                         F.when(count > 0, F.col("_bads") / F.col("_total")).alias("observed_default_rate"),
                         F.when(count > 0, F.col("_pd_sum") / F.col("_total")).alias("mean_pd"))


def band_default_rates(labelled: DataFrame, pd_col: str = "pd", target_col: str = "default_12m") -> DataFrame:
    return (labelled.withColumn("band", band_of(F.col(pd_col))).groupBy("band")
            .agg(F.count(F.lit(1)).alias("obs"), F.sum(target_col).cast("long").alias("bads"))
            .withColumn("default_rate", F.col("bads") / F.col("obs")))


def psi_table(df: DataFrame, band_col: str, is_actual, eps: float = 1e-6) -> DataFrame:
    """Population stability of the band mix: one conditional-count aggregate, then five rows."""
    aggs = []
    for b in BANDS:
        aggs.append(F.count_if((F.col(band_col) == b) & ~is_actual).alias(f"_e_{b}"))
        aggs.append(F.count_if((F.col(band_col) == b) & is_actual).alias(f"_a_{b}"))
    counts = df.agg(*aggs)
    stack = F.expr("stack(5, {})".format(", ".join(f"'{b}', _e_{b}, _a_{b}" for b in BANDS)))
    rows = counts.select(stack.alias("band", "expected_count", "actual_count"))
    whole = Window.partitionBy(F.lit(0))  # five rows
    e_tot = F.sum("expected_count").over(whole)
    a_tot = F.sum("actual_count").over(whole)

    def share(c, tot):
        s = safe_div(F.col(c), tot)
        return F.when(s.isNull() | (s == 0), lit_double(eps)).otherwise(s)

    out = rows.withColumns({"expected_share": share("expected_count", e_tot),
                            "actual_share": share("actual_count", a_tot)})
    out = out.withColumn("component", (F.col("actual_share") - F.col("expected_share"))
                         * F.ln(F.col("actual_share") / F.col("expected_share")))
    return out.withColumn("psi", F.sum("component").over(whole)).select(
        "band", F.col("expected_count").cast("long"), F.col("actual_count").cast("long"), "expected_share",
        "actual_share", "component", "psi")


def pd_ratio_calibration(book: DataFrame, labelled: DataFrame, target_rate: float = 0.11,
                         pd_col: str = "pd", target_col: str = "default_12m") -> DataFrame:
    observed = labelled.agg(F.avg(F.col(target_col).cast("double")).alias("_obs"))
    factor = F.when(F.col("_obs") > 0, lit_double(target_rate) / F.col("_obs")).otherwise(lit_double(1.0))
    return (book.crossJoin(F.broadcast(observed.select(factor.alias("factor"))))
            .withColumn("calibrated_pd", clip(F.col(pd_col) * F.col("factor"), PD_FLOOR, 1.0)))


def pd_intercept_calibration(book: DataFrame, target_rate: float = 0.11, pd_col: str = "pd",
                             lo: float = -10.0, hi: float = 10.0, tol: float = 1e-12,
                             max_passes: int = 40) -> DataFrame:
    """Shift c in [lo, hi] with mean sigmoid(logit(pd) + c) equal to the target.

    A PD of 0 or 1 has no finite logit: no shift moves it, and it counts in the
    mean as it is. Facilities without a PD are left out.

    The first pass evaluates the mean on a grid of 41 shifts in one aggregate
    to bracket the root; each later pass evaluates the mean and its derivative
    at one point (a safeguarded Newton step). Every pass is one distributed
    aggregate over the persisted logits; only a few numbers reach the driver.
    """
    given = F.col(pd_col).cast("double")
    certain = F.when(given <= 0, lit_double(0.0)).when(given >= 1, lit_double(1.0))
    logits = book.where(given.isNotNull()).select(
        certain.alias("_fixed"), F.when(certain.isNull(), F.ln(given / (lit_double(1.0) - given))).alias("_z")).persist()

    def shifted(c: float) -> F.Column:
        return F.coalesce("_fixed", sigmoid(F.col("_z") + lit_double(c)))

    try:
        grid = [lo + (hi - lo) * i / 40.0 for i in range(41)]
        row = logits.agg(F.count(F.lit(1)).alias("_n"),
                         *[F.avg(shifted(c)).alias(f"_m{i}")
                           for i, c in enumerate(grid)]).first()
        n = row["_n"]
        means = [row[f"_m{i}"] for i in range(41)]
        if n == 0:
            shift, mean = None, None
        elif target_rate <= means[0]:
            shift, mean = lo, means[0]
        elif target_rate >= means[-1]:
            shift, mean = hi, means[-1]
        else:
            k = next(i for i in range(1, 41) if means[i] >= target_rate)
            a, b = grid[k - 1], grid[k]
            c = a + (b - a) * (target_rate - means[k - 1]) / max(means[k] - means[k - 1], 1e-300)
            mean = None
            for _ in range(max_passes):
                r = logits.agg(F.avg(shifted(c)).alias("m"),
                               F.avg(shifted(c) * (lit_double(1.0) - shifted(c))).alias("d")).first()
                mean, deriv = r["m"], r["d"]
                err = mean - target_rate
                if abs(err) <= tol:
                    break
                if err < 0:
                    a = c
                else:
                    b = c
                step = c - err / deriv if deriv and deriv > 0 else (a + b) / 2.0
                c = step if a < step < b else (a + b) / 2.0
                if b - a <= 1e-15:
                    break
            shift = c
    finally:
        logits.unpersist()
    spark = book.sparkSession
    return spark.createDataFrame([(float(target_rate), shift, mean, int(n))],
                                 "target_rate double, shift double, calibrated_mean_pd double, facilities bigint")
