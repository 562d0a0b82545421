"""Weight-of-evidence binning: bin fitting, WoE / IV tables, feature selection and the WoE transform.

Fitting statistics for every feature share passes over the data: the numeric
features are unpivoted into one long (feature, value) table so a single
ranking pass yields every feature's quantile edges, and a single grouped
aggregate yields every (feature, bin) count. Quantile bins, a few per feature,
are kept on the driver and become ``when`` ladders. Features with one bin per
distinct value may have any number of them: their bins stay in the WoE table,
and rows are joined with it.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlens.functions.exprs import lit_double
from lendlens.operators.ranking import counted_quantiles, group_rank
from lendlens.session import reliable_checkpoint

MAX_BINS = 5
SMOOTHING = 0.5
MISSING_LABEL = "MISSING"
IV_THRESHOLD = 0.02
MIN_SELECTED = 8
MAX_SELECTED = 20


@dataclass
class Bin:
    bin_id: int
    lower: float | None
    upper: float | None
    is_missing: bool = False

    @property
    def label(self) -> str:
        if self.is_missing:
            return MISSING_LABEL
        left = "[" if self.bin_id == 1 else "("
        return f"{left}{self.lower!r}, {self.upper!r}]"


@dataclass
class FeatureBins:
    """The quantile bins of a feature; without any, each distinct value is a bin."""

    feature: str
    bins: list[Bin] = field(default_factory=list)

    def value_bins(self) -> list[Bin]:
        return [b for b in self.bins if not b.is_missing]


def _merge_edges(values: list[float]) -> list[float]:
    out: list[float] = []
    for v in values:
        if not out or v > out[-1]:
            out.append(v)
    return out


def fit_bins(df: DataFrame, numeric: list[str], categorical: list[str], max_bins: int = MAX_BINS) -> list[FeatureBins]:
    """Fit bins for every feature over the rows of ``df``.

    Numeric: with 2..max_bins distinct values, that many equal-width bins over
    [min, max]; with more, interpolated quantile edges for q = max_bins..2, the
    first q that leaves at least two bins after equal edges merge. A missing bin
    is added where the feature has nulls. Other numeric and all categorical
    features have one bin per distinct value.
    """
    fitted: dict[str, FeatureBins] = {f: FeatureBins(f) for f in [*numeric, *categorical]}
    if not numeric:
        return list(fitted.values())
    long = df.select(*[F.col(c).cast("double").alias(c) for c in numeric]).unpivot([], list(numeric), "feature", "value")
    counts = reliable_checkpoint(long.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("rows")))
    stats = {r["feature"]: r for r in counts.groupBy("feature").agg(
        F.count("value").alias("nd"), F.min("value").alias("lo"), F.max("value").alias("hi"),
        F.count_if(F.col("value").isNull()).alias("nulls")).collect()}
    probs = sorted({k / q for q in range(2, max_bins + 1) for k in range(q + 1)})
    many = [f for f, s in stats.items() if s["nd"] > max_bins]
    quant: dict[str, dict[float, float]] = {}
    if many:
        for r in counted_quantiles(counts.where(F.col("feature").isin(*many)), ["feature"], "value", "rows", probs).collect():
            quant.setdefault(r["feature"], {})[r["q"]] = r["value"]
    for f, s in stats.items():
        edges: list[float] = []
        if 2 <= s["nd"] <= max_bins:
            edges = [s["lo"] + (s["hi"] - s["lo"]) * i / s["nd"] for i in range(s["nd"])] + [s["hi"]]
        elif s["nd"] > max_bins:
            tried = (_merge_edges([quant[f][k / q] for k in range(q + 1)]) for q in range(max_bins, 1, -1))
            edges = next((e for e in tried if len(e) >= 3), [])
        fitted[f].bins = [Bin(i, edges[i - 1], edges[i]) for i in range(1, len(edges))]
        if edges and s["nulls"] > 0:
            fitted[f].bins.append(Bin(len(edges), None, None, is_missing=True))
    return list(fitted.values())


def bin_table(spark: SparkSession, fitted: list[FeatureBins]) -> DataFrame:
    """The quantile bins as rows; a feature with one bin per distinct value has a single row without a bin_id."""
    rows = [(fb.feature, b.bin_id, b.label, b.lower, b.upper, b.is_missing) for fb in fitted for b in fb.bins]
    rows += [(fb.feature, None, None, None, None, None) for fb in fitted if not fb.bins]
    return spark.createDataFrame(
        rows, "feature string, bin_id int, bin_label string, lower double, upper double, is_missing boolean")


def bins_of(table: DataFrame) -> list[FeatureBins]:
    """The fitted bins that bin_table wrote."""
    fitted: dict[str, FeatureBins] = {}
    for r in table.orderBy("feature", "bin_id").collect():
        own = fitted.setdefault(r["feature"], FeatureBins(r["feature"]))
        if r["bin_id"] is not None:
            own.bins.append(Bin(r["bin_id"], r["lower"], r["upper"], r["is_missing"]))
    return list(fitted.values())


def value_bin_table(df: DataFrame, features: list[str]) -> DataFrame:
    """Numbered bins of numeric features with one bin per distinct value, null last, with the rows in each."""
    values = df.select(*[F.col(c).cast("double").alias(c) for c in features]).unpivot([], list(features), "feature", "lower")
    counts = values.groupBy("feature", "lower").agg(F.count(F.lit(1)).alias("rows"))
    return group_rank(counts, ["feature"], [F.col("lower").asc_nulls_last()], "bin_id").select(
        "feature", F.col("bin_id").cast("int"), "lower", F.col("lower").alias("upper"), F.col("lower").isNull().alias("is_missing"), "rows")


def _ladder(fb: FeatureBins, missing: Column, outcomes: list[Column]) -> Column:
    """The outcome of the quantile bin that holds each row's value, null outside all of them."""
    x, bins = F.col(fb.feature).cast("double"), fb.value_bins()
    expr = F.when(x.isNull(), missing)
    for i, (b, outcome) in enumerate(zip(bins, outcomes, strict=True)):
        expr = expr.when((x <= b.upper) & ((x > b.lower) if i else (x >= b.lower)), outcome)
    return expr


def bin_label_expr(fb: FeatureBins) -> Column:
    """The bin label of each row's value; null when the value falls in no fitted bin."""
    if not fb.bins:
        return F.coalesce(F.col(fb.feature).cast("string"), F.lit(MISSING_LABEL))
    missing = F.lit(MISSING_LABEL if any(b.is_missing for b in fb.bins) else None).cast("string")
    return _ladder(fb, missing, [F.lit(b.label) for b in fb.value_bins()])


def bin_counts(df: DataFrame, fitted: list[FeatureBins], label_col: str) -> DataFrame:
    """(feature, bin_label, goods, bads) for every observed bin, in one unpivot + aggregate."""
    labelled = df.select(F.col(label_col).cast("int").alias("_y"),
                         *[bin_label_expr(fb).alias(fb.feature) for fb in fitted])
    long = labelled.unpivot(["_y"], [fb.feature for fb in fitted], "feature", "bin_label").where(
        F.col("bin_label").isNotNull())
    return long.groupBy("feature", "bin_label").agg(
        F.count_if(F.col("_y") == 0).alias("goods"), F.count_if(F.col("_y") == 1).alias("bads"))


def woe_iv(counts: DataFrame, smoothing: float = SMOOTHING) -> DataFrame:
    """Smoothed WoE per bin and IV per feature. Totals have a row per feature, so they are broadcast."""
    counts = reliable_checkpoint(counts)
    totals = counts.groupBy("feature").agg(F.sum("goods").alias("_g"), F.sum("bads").alias("_b"), F.count(F.lit(1)).alias("_k"))
    spread = lit_double(smoothing)
    out = counts.join(F.broadcast(totals), "feature").withColumns({
        "good_share": (F.col("goods") + spread) / (F.col("_g") + spread * F.col("_k")),
        "bad_share": (F.col("bads") + spread) / (F.col("_b") + spread * F.col("_k")),
    }).drop("_g", "_b", "_k")
    out = out.withColumn("woe", F.ln(F.col("good_share") / F.col("bad_share")))
    out = out.withColumn("iv_component", (F.col("good_share") - F.col("bad_share")) * F.col("woe"))
    return out.join(F.broadcast(out.groupBy("feature").agg(F.sum("iv_component").alias("iv"))), "feature")


def select_features(iv_by_feature: dict[str, float], fallback_top: int, threshold: float = IV_THRESHOLD,
                    min_selected: int = MIN_SELECTED, max_selected: int = MAX_SELECTED) -> list[tuple[str, float, int, bool]]:
    """Rank by IV (ties to the smaller name); keep IV >= threshold up to max_selected, else the top fallback_top."""
    ranked = sorted(iv_by_feature.items(), key=lambda kv: (-kv[1], kv[0]))
    passing = sum(1 for _, iv in ranked if iv >= threshold)
    out = []
    for r, (f, iv) in enumerate(ranked, start=1):
        if passing < min_selected:
            sel = r <= fallback_top
        else:
            sel = iv >= threshold and r <= max_selected
        out.append((f, iv, r, sel))
    return out


def woe_transform(df: DataFrame, fitted: list[FeatureBins], woe_rows: DataFrame, keep: list[str], prefix: str = "woe_") -> DataFrame:
    """The WoE of each row's value by fitted edges at full precision; unseen values get 0.

    ``woe_rows`` should be stored: Spark then knows its size, broadcasts the bins
    of a feature while they are few, and splits frequent values when it has to
    shuffle.
    """
    quantile = [fb.feature for fb in fitted if fb.bins]
    found: dict[str, dict[str, float]] = {f: {} for f in quantile}
    if quantile:  # a few bins each
        for r in woe_rows.where(F.col("feature").isin(*quantile)).select("feature", "bin_label", "woe").collect():
            found[r["feature"]][r["bin_label"]] = r["woe"]
    columns = {}
    for fb in fitted:
        name = prefix + fb.feature
        if fb.bins:
            own = found[fb.feature]
            ladder = _ladder(fb, lit_double(own.get(MISSING_LABEL, 0.0)), [lit_double(own.get(b.label, 0.0)) for b in fb.value_bins()])
            columns[name] = F.coalesce(ladder, lit_double(0.0))
        else:
            bins = woe_rows.where(F.col("feature") == fb.feature).select(F.col("bin_label").alias(f"_bin_{name}"), F.col("woe").alias(f"_{name}"))
            df = df.join(bins, bin_label_expr(fb) == F.col(f"_bin_{name}"), "left")
            columns[name] = F.coalesce(F.col(f"_{name}"), lit_double(0.0))
    return df.select(*keep, *[c.alias(n) for n, c in columns.items()])
