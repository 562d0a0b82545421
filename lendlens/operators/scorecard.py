"""Scorecard fitting and scoring: split, WoE bins, IV selection, logistic regression, points.

The fit is distributed end to end: bin statistics come from shared passes
(``lendlens.operators.binning``), the logistic regression is MLlib's
L-BFGS whose every iteration is a cluster-wide aggregate, and scoring is one
projection. Only quantile edges with their WoE, IVs and coefficients travel to
the driver. A fitted scorecard is saved as tables, from which any later session
scores new rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlens.functions.exprs import lit_double
from lendlens.operators import binning, validation
from lendlens.operators.ranking import smallest_share
from lendlens.operators.validation import auc_gini, band_of, score_factor, score_from_pd, score_offset
from lendlens.session import lasting_folder, reliable_checkpoint
from lendlens.sources.sinks import write_table
from lendlens.sources.tables import path_exists

TEST_SHARE = 0.3
DEFAULT_SEED = 42


def in_smallest_share(keys: DataFrame, key_col: str, label_col: str, share: float, seed: int) -> Column:
    """Whether a row's key is among the ``share`` of its label class with the smallest hashes of (seed, key).

    The cut points come from counts over ``keys``; the condition holds for any
    table with the same two columns.
    """
    hashed = F.xxhash64(F.lit(seed), F.col(key_col).cast("string"))
    inside = F.lit(False)
    for label, (bits, last) in smallest_share(keys.select(label_col, hashed.alias("_h")), label_col, "_h", share).items():
        inside = inside | (F.col(label_col).eqNullSafe(F.lit(label)) & (F.shiftrightunsigned(hashed, 64 - bits) <= last))
    return inside


def stratified_split(df: DataFrame, key_col: str, label_col: str, seed: int = DEFAULT_SEED,
                     test_share: float = TEST_SHARE, population: DataFrame | None = None) -> DataFrame:
    """Tag rows train / test, ``test_share`` of each label class (rounded) going to test.

    Membership depends only on the seed and the key. Adding rows only moves
    existing ones when the cut point passes them. ``population`` holds the same
    keys and labels without other columns, for where df is dear to compute; the
    split itself is a projection.
    """
    test = in_smallest_share(df if population is None else population, key_col, label_col, test_share, seed)
    return df.withColumn("data_split", F.when(test, "test").otherwise("train"))


def stratified_folds(df: DataFrame, key_col: str, label_col: str, folds: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """Add fold, 1 to ``folds``, by hash of (seed, key); within a class the folds' sizes differ by at most one."""
    fold = F.lit(1)
    for k in range(1, folds):
        fold = fold + (~in_smallest_share(df, key_col, label_col, k / folds, seed)).cast("int")
    return df.withColumn("fold", fold)


@dataclass
class LogisticModel:
    intercept: float
    coefficients: dict[str, float]

    def linear(self, prefix: str = "woe_") -> Column:
        expr = lit_double(self.intercept)
        for f, b in self.coefficients.items():
            expr = expr + lit_double(b) * F.col(prefix + f)
        return expr

    def terms(self, spark) -> DataFrame:
        rows = [("intercept", float(self.intercept))] + [(f, float(b)) for f, b in self.coefficients.items()]
        return spark.createDataFrame(rows, "term string, beta double")


def logistic_fit(df: DataFrame, features: list[str], label_col: str, prefix: str = "woe_",
                 max_iter: int = 500, tol: float = 1e-10) -> LogisticModel:
    """Minimise sum(log loss) + 0.5 * ||beta||^2 with a free intercept.

    MLlib minimises mean(log loss) + regParam / 2 * ||beta||^2, so regParam = 1 / n
    gives the same minimiser; standardisation is off so the penalty applies to
    the coefficients themselves.
    """
    if not features:
        rate = df.agg(F.avg(F.col(label_col).cast("double"))).first()[0]
        rate = min(max(rate or 0.5, 1e-12), 1 - 1e-12)
        return LogisticModel(math.log(rate / (1 - rate)), {})
    n = df.count()
    cols = [prefix + f for f in features]
    data = VectorAssembler(inputCols=cols, outputCol="_x").transform(
        df.select(*cols, F.col(label_col).cast("double").alias("_y")))
    lr = LogisticRegression(featuresCol="_x", labelCol="_y", regParam=1.0 / max(n, 1), elasticNetParam=0.0,
                            standardization=False, fitIntercept=True, maxIter=max_iter, tol=tol)
    # every optimiser step reads the training vectors: keep them (one row per borrower, a few dozen
    # doubles) in executor storage for the fit instead of re-deriving them each time
    data = data.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = lr.fit(data)
    finally:
        data.unpersist()
    return LogisticModel(float(model.intercept), {f: float(b) for f, b in zip(features, model.coefficients)})


def score(df: DataFrame, model: LogisticModel, prefix: str = "woe_") -> DataFrame:
    """predicted_pd = sigmoid(linear), the points score and the band, in one projection."""
    out = df.withColumn("linear", model.linear(prefix))
    out = out.withColumn("predicted_pd", lit_double(1.0) / (lit_double(1.0) + F.exp(-F.col("linear"))))
    return out.withColumns({"score": score_from_pd(F.col("predicted_pd")),
                            "score_band": band_of(F.col("predicted_pd"))})


def coefficient_table(model: LogisticModel, spark) -> DataFrame:
    rows = [(f, b, math.exp(b), "higher WoE lowers PD" if b < 0 else "higher WoE raises PD")
            for f, b in model.coefficients.items()]
    rows.sort(key=lambda r: (-abs(r[1]), r[0]))
    return spark.createDataFrame(rows, "feature string, beta double, odds_ratio double, direction string")


def points_table(woe_rows: DataFrame, model: LogisticModel) -> DataFrame:
    """points = offset / m - factor * (intercept / m + beta * woe) for every bin of the m fitted features."""
    m = max(len(model.coefficients), 1)
    spark = woe_rows.sparkSession
    betas = spark.createDataFrame(list(model.coefficients.items()), "feature string, beta double")
    pts = (lit_double(score_offset() / m)
           - lit_double(score_factor()) * (lit_double(model.intercept / m) + F.col("beta") * F.col("woe")))
    return woe_rows.join(F.broadcast(betas), "feature").select("feature", "bin_label", "woe", "beta",
                                                               pts.alias("points"))


def scorecard_metadata(scored: DataFrame, selected: list[str], label_col: str = "default_12m") -> DataFrame:
    """AUC and Gini on both splits, scaling constants, features and the default rate, as one row."""
    spark = scored.sparkSession
    train = auc_gini(scored.where(F.col("data_split") == "train"), "predicted_pd", label_col).first()
    test = auc_gini(scored.where(F.col("data_split") == "test"), "predicted_pd", label_col).first()
    rate = scored.agg(F.avg(F.col(label_col).cast("double"))).first()[0]
    row = (train["auc"], test["auc"], train["gini"], test["gini"], 20.0, score_factor(), score_offset(),
           len(selected), "|".join(selected), rate)
    return spark.createDataFrame([row], "train_auc double, test_auc double, train_gini double, test_gini double, "
                                        "pdo double, factor double, offset double, feature_count int, "
                                        "features string, default_rate double")


@dataclass
class Scorecard:
    """Everything that scoring needs: the bins, the stored WoE table, the ranked features and the coefficients."""

    bins: list[binning.FeatureBins]
    woe_table: DataFrame
    selection: list[tuple[str, float, int, bool]]  # feature, information value, rank, selected
    model: LogisticModel

    @property
    def selected(self) -> list[str]:
        return [f for f, _, _, chosen in sorted(self.selection, key=lambda t: t[2]) if chosen]

    def woe(self, df: DataFrame, features: list[str] | None = None, keep: list[str] | None = None) -> DataFrame:
        """The columns of df, or keep, followed by the WoE of the features, those of the model by default."""
        wanted = list(self.model.coefficients) if features is None else features
        by_name = {fb.feature: fb for fb in self.bins}
        return binning.woe_transform(df, [by_name[f] for f in wanted], self.woe_table, df.columns if keep is None else keep)

    def score(self, df: DataFrame) -> DataFrame:
        """df with predicted_pd, score and score_band; nothing is fitted."""
        return score(self.woe(df), self.model).drop(*[f"woe_{f}" for f in self.model.coefficients])

    def save(self, folder: str) -> None:
        """Write the scorecard as tables into a folder; the terms come last and mark it as complete."""
        spark = self.woe_table.sparkSession
        write_table(self.woe_table, f"{folder}/woe_iv")
        write_table(binning.bin_table(spark, self.bins), f"{folder}/bins")
        write_table(spark.createDataFrame(self.selection, "feature string, iv double, rank int, selected boolean"), f"{folder}/selection")
        write_table(self.model.terms(spark), f"{folder}/terms")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Scorecard:
        """The scorecard that save wrote, in this or an earlier session."""
        terms = {r["term"]: r["beta"] for r in spark.read.parquet(f"{folder}/terms").collect()}
        selection = [tuple(r) for r in spark.read.parquet(f"{folder}/selection").orderBy("rank").collect()]
        model = LogisticModel(terms["intercept"], {f: terms[f] for f, *_ in selection if f in terms})
        return cls(binning.bins_of(spark.read.parquet(f"{folder}/bins")), spark.read.parquet(f"{folder}/woe_iv"), selection, model)


def fit_bins_and_woe(train: DataFrame, label_col: str, numeric: list[str], categorical: list[str], fallback_top: int) -> Scorecard:
    """Bins, WoE and the ranking of all features, with a model still without coefficients."""
    bins = binning.fit_bins(train, numeric, categorical)
    woe_rows = reliable_checkpoint(binning.woe_iv(binning.bin_counts(train, bins, label_col)))
    iv = {fb.feature: 0.0 for fb in bins} | {r["feature"]: r["iv"] for r in woe_rows.groupBy("feature").agg(F.first("iv").alias("iv")).collect()}
    return Scorecard(bins, woe_rows, binning.select_features(iv, fallback_top), LogisticModel(0.0, {}))


def fit_scorecard(dataset: DataFrame, label_col: str, numeric: list[str], categorical: list[str], fallback_top: int,
                  split_col: str = "data_split") -> Scorecard:
    """Fit on the train rows of a split dataset.

    ``dataset`` should be stored (written or checkpointed): it is read by the
    bin fit, the WoE aggregate and the regression.
    """
    train = dataset.where(F.col(split_col) == "train")
    card = fit_bins_and_woe(train, label_col, numeric, categorical, fallback_top)
    card.model = logistic_fit(card.woe(train, card.selected, [label_col]), card.selected, label_col)
    return card


def write_fit_tables(card: Scorecard, scored: DataFrame, key_col: str, ks_col: str, folder: str) -> None:
    """Save the scorecard with its scored rows (stored, with data_split and default_12m), points and validation tables."""
    spark, test = scored.sparkSession, scored.where(F.col("data_split") == "test")
    write_table(coefficient_table(card.model, spark), f"{folder}/coefficients")
    write_table(points_table(card.woe_table.where(F.col("feature").isin(*card.selected)), card.model), f"{folder}/points")
    write_table(scorecard_metadata(scored, card.selected), f"{folder}/metadata")
    write_table(validation.decile_table(test, "predicted_pd", key_col), f"{folder}/decile_table")
    write_table(validation.ks_table(test, ks_col), f"{folder}/ks_table")
    write_table(validation.calibration_table(test, "predicted_pd"), f"{folder}/calibration_table")
    write_table(validation.band_default_rates(scored, "predicted_pd"), f"{folder}/band_default_rates")
    write_table(validation.psi_table(scored, "score_band", F.col("data_split") == "test"), f"{folder}/psi_table")
    card.save(folder)


def saved_scorecard(spark: SparkSession, name: str, version: str, fit: Callable[[str], None]) -> str:
    """The folder of a named scorecard; ``fit`` fills it if no session has done so yet.

    ``version`` stands for the tables behind the fit, so changed tables lead to
    a new scorecard. It lies below ``spark.checkpoint.dir`` and stays there.
    """
    folder = f"{lasting_folder(spark)}/lendlens-scorecards/{name}-{version}"
    if not path_exists(spark, f"{folder}/terms"):
        fit(folder)
    return folder
