"""Model validation jobs over the facility book's PDs and the borrowers' default labels."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from lendlens.operators import validation as ops
from lendlens.sources.tables import read_table


def _book(spark, data_dir):
    return read_table(spark, data_dir, "facility_book")


def _labelled(spark, data_dir):
    return ops.labelled_facilities(_book(spark, data_dir), read_table(spark, data_dir, "default_flags"))


def score_bands(spark: SparkSession, data_dir: str):
    return ops.score_bands(_book(spark, data_dir)).select("facility_id", "pd", "band", "grade")


def score_scaling(spark, data_dir):
    return ops.score_scaling(_book(spark, data_dir)).select("facility_id", "pd", "score")


def auc_gini(spark, data_dir):
    return ops.auc_gini(_labelled(spark, data_dir))


def decile_table(spark, data_dir):
    return ops.decile_table(_labelled(spark, data_dir))


def ks_table(spark, data_dir):
    return ops.ks_table(_labelled(spark, data_dir)).select(
        "bucket", "lower", "upper", "total", "bads", "goods", "cum_bad_share", "cum_good_share", "ks")


def calibration_table(spark, data_dir):
    return ops.calibration_table(_labelled(spark, data_dir))


def band_default_rates(spark, data_dir):
    return ops.band_default_rates(_labelled(spark, data_dir)).select("band", "obs", "bads", "default_rate")


def psi_table(spark, data_dir):
    """Band mix of facilities originated before 2024 (expected) against those since (actual)."""
    book = ops.score_bands(_book(spark, data_dir))
    actual = F.col("origination_date") >= F.lit("2024-01-01").cast("timestamp_ntz")
    return ops.psi_table(book.where(F.col("origination_date").isNotNull()), "band", actual)


def pd_ratio_calibration(spark, data_dir, target_rate: float = 0.11):
    return ops.pd_ratio_calibration(_book(spark, data_dir), _labelled(spark, data_dir), target_rate).select(
        "facility_id", "pd", "factor", "calibrated_pd")


def pd_intercept_calibration(spark, data_dir, target_rate: float = 0.11):
    return ops.pd_intercept_calibration(_book(spark, data_dir), target_rate)


LABELLED_CTE = """
WITH l AS (
  SELECT f.*, CAST(d.default_12m AS INTEGER) AS y
  FROM facility_book f JOIN default_flags d ON f.borrower_id = d.borrower_id
)
"""

BAND_CASE = """CASE WHEN pd <= 0.025::DOUBLE THEN 'A' WHEN pd <= 0.05::DOUBLE THEN 'B' WHEN pd <= 0.09::DOUBLE THEN 'C'
     WHEN pd <= 0.15::DOUBLE THEN 'D' ELSE 'E' END"""

SCORE_BANDS_SQL = f"""
SELECT facility_id, pd, {BAND_CASE} AS band,
  'RG' || CAST(CASE {BAND_CASE} WHEN 'A' THEN 1 WHEN 'B' THEN 2 WHEN 'C' THEN 3 WHEN 'D' THEN 4 ELSE 5 END AS VARCHAR)
    AS grade
FROM facility_book
"""

SCORE_SCALING_SQL = """
WITH p AS (
  SELECT facility_id, pd, CASE WHEN pd IS NULL THEN NULL ELSE LEAST(GREATEST(pd, 1e-6), 1.0 - 1e-6) END AS p
  FROM facility_book
)
SELECT facility_id, pd,
  (600.0 - (20.0 / ln(2.0)) * ln(20.0)) + (20.0 / ln(2.0)) * ln((1.0 - p) / p) AS score
FROM p
"""

AUC_GINI_SQL = LABELLED_CTE + """
, r AS (SELECT pd, y, row_number() OVER (ORDER BY pd, y) AS rn FROM l WHERE pd IS NOT NULL),
t AS (SELECT pd, MIN(rn) + MAX(rn) AS s2, SUM(y) AS b FROM r GROUP BY pd),
tot AS (SELECT COUNT(*) AS n, SUM(y) AS bads, (SELECT SUM(b * s2) FROM t) AS s FROM r),
a AS (
  SELECT n, bads, CASE WHEN bads > 0 AND n - bads > 0 THEN
    (CAST(s AS DOUBLE) / 2.0 - CAST(bads AS DOUBLE) * (CAST(bads AS DOUBLE) + 1.0) / 2.0)
    / (CAST(bads AS DOUBLE) * CAST(n - bads AS DOUBLE)) END AS auc
  FROM tot
)
SELECT CAST(n AS BIGINT) AS facilities, CAST(COALESCE(bads, 0) AS BIGINT) AS bads,
       CAST(n - COALESCE(bads, 0) AS BIGINT) AS goods, auc, 2.0 * auc - 1.0 AS gini
FROM a
"""

DECILE_TABLE_SQL = LABELLED_CTE + """
, r AS (SELECT facility_id, pd, y, row_number() OVER (ORDER BY pd, facility_id) AS rn,
               COUNT(*) OVER () AS n FROM l WHERE pd IS NOT NULL),
d AS (SELECT *, CASE WHEN n <= 1 THEN 1
                     ELSE GREATEST(1, CAST(ceil(10.0 * (rn - 1) / (n - 1)) AS INTEGER)) END AS decile FROM r)
SELECT CAST(decile AS INTEGER) AS decile, COUNT(*) AS obs, CAST(SUM(y) AS BIGINT) AS bads,
       SUM(y) / COUNT(*) AS bad_rate, MIN(pd) AS min_pd, MAX(pd) AS max_pd
FROM d GROUP BY decile
"""

QUANTILE_BUCKETS_CTE = LABELLED_CTE + """
, v AS (SELECT pd, y FROM l WHERE pd IS NOT NULL),
e AS (SELECT DISTINCT unnest(quantile_cont(pd, [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0])) AS edge
      FROM v),
ek AS (SELECT edge, row_number() OVER (ORDER BY edge) - 1 AS k FROM e),
bk AS (SELECT CAST(k AS INTEGER) AS bucket, LAG(edge) OVER (ORDER BY k) AS lower, edge AS upper FROM ek),
buckets AS (SELECT * FROM bk WHERE bucket >= 1),
assigned AS (
  SELECT v.pd, v.y, (SELECT MIN(b.bucket) FROM buckets b WHERE v.pd <= b.upper) AS bucket FROM v
),
counts AS (SELECT bucket, COUNT(*) AS total, SUM(y) AS bads, SUM(pd) AS pd_sum FROM assigned GROUP BY bucket),
bc AS (
  SELECT b.bucket, b.lower, b.upper, CAST(COALESCE(c.total, 0) AS BIGINT) AS total,
         CAST(COALESCE(c.bads, 0) AS BIGINT) AS bads, c.pd_sum
  FROM buckets b LEFT JOIN counts c ON b.bucket = c.bucket
)
"""

KS_TABLE_SQL = QUANTILE_BUCKETS_CTE + """
, g AS (SELECT *, total - bads AS goods FROM bc)
SELECT bucket, lower, upper, total, bads, goods,
  SUM(bads) OVER (ORDER BY bucket ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / GREATEST(SUM(bads) OVER (), 1)
    AS cum_bad_share,
  SUM(goods) OVER (ORDER BY bucket ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / GREATEST(SUM(goods) OVER (), 1)
    AS cum_good_share,
  abs(SUM(bads) OVER (ORDER BY bucket ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / GREATEST(SUM(bads) OVER (), 1)
      - SUM(goods) OVER (ORDER BY bucket ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
        / GREATEST(SUM(goods) OVER (), 1)) AS ks
FROM g
"""

CALIBRATION_TABLE_SQL = QUANTILE_BUCKETS_CTE + """
SELECT bucket, total AS count, CASE WHEN total > 0 THEN bads / total END AS observed_default_rate,
       CASE WHEN total > 0 THEN pd_sum / total END AS mean_pd
FROM bc
"""

BAND_DEFAULT_RATES_SQL = LABELLED_CTE + f"""
SELECT {BAND_CASE} AS band, COUNT(*) AS obs, CAST(SUM(y) AS BIGINT) AS bads, SUM(y) / COUNT(*) AS default_rate
FROM l GROUP BY 1
"""

PSI_TABLE_SQL = f"""
WITH b AS (SELECT {BAND_CASE} AS band, origination_date >= TIMESTAMP '2024-01-01' AS is_actual
           FROM facility_book WHERE origination_date IS NOT NULL),
bands(band) AS (VALUES ('A'), ('B'), ('C'), ('D'), ('E')),
c AS (
  SELECT bands.band, COUNT(*) FILTER (WHERE b.is_actual = false) AS expected_count,
         COUNT(*) FILTER (WHERE b.is_actual = true) AS actual_count
  FROM bands LEFT JOIN b ON b.band = bands.band GROUP BY bands.band
),
s AS (
  SELECT *, expected_count / NULLIF(SUM(expected_count) OVER (), 0) AS es,
            actual_count / NULLIF(SUM(actual_count) OVER (), 0) AS acs
  FROM c
),
s2 AS (
  SELECT band, expected_count, actual_count,
         CASE WHEN es IS NULL OR es = 0 THEN 1e-6 ELSE es END AS expected_share,
         CASE WHEN acs IS NULL OR acs = 0 THEN 1e-6 ELSE acs END AS actual_share
  FROM s
),
s3 AS (SELECT *, (actual_share - expected_share) * ln(actual_share / expected_share) AS component FROM s2)
SELECT band, CAST(expected_count AS BIGINT) AS expected_count, CAST(actual_count AS BIGINT) AS actual_count,
       expected_share, actual_share, component, SUM(component) OVER () AS psi
FROM s3
"""

PD_RATIO_CALIBRATION_SQL = LABELLED_CTE + """
, o AS (SELECT AVG(CAST(y AS DOUBLE)) AS obs FROM l),
f AS (SELECT CASE WHEN obs > 0 THEN 0.11::DOUBLE / obs ELSE 1.0 END AS factor FROM o)
SELECT facility_id, pd, factor, LEAST(GREATEST(pd * factor, 1e-6), 1.0) AS calibrated_pd
FROM facility_book, f
"""

# Bisection for the logit shift, 100 halvings of [-10, 10]: an independent statement of the calibration.
PD_INTERCEPT_CALIBRATION_SQL = """
WITH RECURSIVE z AS (SELECT ln(pd / (1 - pd)) AS z FROM facility_book WHERE pd > 0 AND pd < 1),
bis(i, lo, hi) AS (
  SELECT 0, CAST(-10.0 AS DOUBLE), CAST(10.0 AS DOUBLE)
  UNION ALL
  SELECT i + 1,
    CASE WHEN (SELECT avg(1 / (1 + exp(-(z + (lo + hi) / 2)))) FROM z) < 0.11 THEN (lo + hi) / 2 ELSE lo END,
    CASE WHEN (SELECT avg(1 / (1 + exp(-(z + (lo + hi) / 2)))) FROM z) < 0.11 THEN hi ELSE (lo + hi) / 2 END
  FROM bis WHERE i < 100),
c AS (SELECT (lo + hi) / 2 AS shift FROM bis WHERE i = 100)
SELECT CAST(0.11 AS DOUBLE) AS target_rate, c.shift, (SELECT avg(1 / (1 + exp(-(z + c.shift)))) FROM z) AS calibrated_mean_pd,
  (SELECT count(*) FROM z) AS facilities
FROM c
"""
