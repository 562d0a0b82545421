"""Jobs that watch a booked portfolio: exposures across lines, declared figures, debtors, and past PDs against defaults."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlens.functions.exprs import clip
from lendlens.operators.borrower import bank_statement_summary, borrowing_base_share, conduct_flag, distinct_bank_months, financial_ratios
from lendlens.operators.validation import grouped_auc
from lendlens.plans import cashflow, ingest
from lendlens.session import reliable_checkpoint
from lendlens.sources.invoices import POOLED_PROXY
from lendlens.sources.tables import read_table

ARREARS_DAYS = 30


def cross_line_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each borrower's exposure in both lending lines, and the part that looks sound while another facility is in arrears."""
    def facilities(df: DataFrame, line: str, exposure: str) -> DataFrame:
        return df.select("borrower_id", F.lit(line).alias("line"), F.coalesce(exposure, F.lit(0.0)).alias("exposure"),
                         F.coalesce("arrears_days", F.lit(0)).alias("arrears"))

    both = facilities(cashflow.scored_portfolio_reload(spark, data_dir), "cashflow", "recommended_limit").unionByName(
        facilities(read_table(spark, data_dir, "property_loans"), "property", "current_balance"))
    cash, sound = F.col("line") == "cashflow", F.col("arrears") < ARREARS_DAYS
    own = both.groupBy("borrower_id").agg(
        F.count_if(cash).alias("cashflow_facilities"), F.count_if(~cash).alias("property_facilities"),
        F.sum(F.when(cash, F.col("exposure")).otherwise(0.0)).alias("cashflow_exposure"),
        F.sum(F.when(~cash, F.col("exposure")).otherwise(0.0)).alias("property_exposure"),
        F.max("arrears").alias("worst_arrears_days"), F.sum(F.when(sound, F.col("exposure")).otherwise(0.0)).alias("sound"))
    total = both.agg(F.sum("exposure").alias("total"))
    return own.crossJoin(F.broadcast(total)).select(  # one row
        "borrower_id", "cashflow_facilities", "property_facilities", "cashflow_exposure", "property_exposure",
        F.try_divide(F.col("cashflow_exposure") + F.col("property_exposure"), "total").alias("exposure_share"), "worst_arrears_days",
        F.when(F.col("worst_arrears_days") >= ARREARS_DAYS, F.col("sound")).otherwise(0.0).alias("spill_over_exposure"))


def declared_figures_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """What borrowers declare next to what their bank statements and invoices show, one row per figure known from both."""
    def long(df: DataFrame, value: str, **columns: str) -> DataFrame:
        named = df.select("borrower_id", *[F.col(c).cast("double").alias(m) for m, c in columns.items()])
        return named.unpivot(["borrower_id"], list(columns), "measure", value).where(F.col(value).isNotNull())

    statements = ingest.statements(spark, data_dir, read_often=False).where(F.col("period") == "FY0")
    bank = bank_statement_summary(read_table(spark, data_dir, "bank_months")).withColumn("yearly", 12 * F.col("avg_monthly_credits"))
    base = ingest.receivables_borrowing_base(spark, data_dir).withColumnRenamed("seller_borrower_id", "borrower_id")
    declared = long(statements, "declared", revenue="revenue").unionByName(long(
        read_table(spark, data_dir, "underwriting"), "declared", debtor_book="debtor_book_value", aged_share="aged_receivables_90dpd_pct",
        top_5_share="top_5_debtor_concentration_pct", dilution_share="dilution_pct"))
    observed = long(bank, "observed", revenue="yearly").unionByName(long(
        base, "observed", debtor_book="debtor_book", aged_share="aged_share", top_5_share="top_5_share", dilution_share="dilution_share"))
    gap = F.col("observed") - F.col("declared")
    return declared.join(observed, ["borrower_id", "measure"]).select(
        "borrower_id", "measure", "declared", "observed", gap.alias("gap"), F.try_divide(gap, "declared").alias("relative_gap"))


def debtor_failure_impact(spark: SparkSession, data_dir: str, as_of_date: str = "2025-06-30") -> DataFrame:
    """The borrowing base that a debtor's sellers would lose together if it stopped paying.

    A seller's base without one customer follows from the seller's totals and
    its six largest debtors: the sixth moves up when one of the five goes.
    """
    c = F.col
    customers = reliable_checkpoint(ingest.customer_debts(ingest.clean_invoices(spark, data_dir), as_of_date))
    places = ingest.largest_debtors(customers.where("open_invoices > 0"), 6)
    top = places.groupBy("seller_borrower_id").agg(
        F.sum(F.when(c("place") <= 5, c("owed"))).alias("top"), F.coalesce(F.max(F.when(c("place") == 6, c("owed"))), F.lit(0.0)).alias("sixth"))
    sellers = customers.groupBy("seller_borrower_id").agg(
        F.sum("owed").alias("book"), F.sum("aged").alias("book_aged"), F.try_divide(F.sum("diluted"), F.sum("billed")).alias("dilution"),
        F.count_if(c("open_invoices") > 0).alias("debtors")).join(top, "seller_borrower_id")
    debts = (customers.where("open_invoices > 0").where(c("customer_id") != POOLED_PROXY)
             .join(places.where("place <= 5").select("seller_borrower_id", "customer_id", "place"), ["seller_borrower_id", "customer_id"], "left")
             .join(sellers, "seller_borrower_id"))
    rest = c("book") - c("owed")
    rest_top = F.when(c("place").isNull(), c("top")).otherwise(c("top") - c("owed") + c("sixth"))
    before = borrowing_base_share(c("top") / c("book"), c("book_aged") / c("book"), c("dilution")) * c("book")
    after = F.when(c("debtors") == 1, 0.0).otherwise(
        borrowing_base_share(F.try_divide(rest_top, rest), F.try_divide(c("book_aged") - c("aged"), rest), c("dilution")) * rest)
    return debts.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("sellers"), F.sum("owed").alias("open_amount"), F.max(c("owed") / c("book")).alias("max_dependence"),
        F.sum(before - after).alias("base_lost"))


def pd_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The PDs of every saved scoring run against the defaults observed since, per score band and over all."""
    flags = read_table(spark, data_dir, "default_flags").select("borrower_id", F.col("default_12m").alias("label"), F.to_date("observed_at").alias("observed"))
    scores = read_table(spark, data_dir, "saved_scores").dropDuplicates(["facility_id", "run_date"])
    known = F.col("predicted_pd").isNotNull() & F.col("label").isNotNull() & (F.col("observed") > F.to_date("run_date"))
    rows = reliable_checkpoint(scores.join(flags, "borrower_id", "left").select(
        "run_date", F.explode(F.array(F.coalesce("score_band", F.lit("unknown")), F.lit("all"))).alias("score_band"),
        F.when(known, F.col("label")).alias("default_12m"), F.when(known, clip(F.col("predicted_pd"), 0.0, 1.0)).alias("p")))
    groups, p = ["run_date", "score_band"], F.col("p")
    sums = rows.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("facilities"), F.count("p").alias("tested"), F.coalesce(F.sum("default_12m"), F.lit(0)).alias("defaults"),
        F.coalesce(F.sum("p"), F.lit(0.0)).alias("expected_defaults"), F.sum(p * (1 - p)).alias("variance"))
    return sums.join(grouped_auc(rows.where("p IS NOT NULL"), groups, "p"), groups, "left").select(
        *groups, "facilities", "tested", "defaults", "expected_defaults", F.try_divide("defaults", "tested").alias("default_rate"),
        F.try_divide(F.col("defaults") - F.col("expected_defaults"), F.sqrt("variance")).alias("z"), "auc")


def point_in_time_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every scored facility with what was known about its borrower by the end of the scoring day, and the default seen later."""
    scores = read_table(spark, data_dir, "saved_scores").select("run_date", "facility_id", "borrower_id").distinct()
    asked = reliable_checkpoint(scores.select("run_date", "borrower_id").distinct())
    key, by_then = ["run_date", "borrower_id"], F.date_add(F.to_date("run_date"), 1).cast("timestamp_ntz")

    def newest(table: str, at: str, order: list[str]) -> DataFrame:
        rows = asked.join(read_table(spark, data_dir, table), "borrower_id").where(F.col(at) < by_then)
        others = [c for c in rows.columns if c not in key]
        return rows.groupBy(*key).agg(F.max_by(F.struct(*others), F.struct(*order)).alias("_v")).select(*key, "_v.*")

    statement = financial_ratios(newest("fin_statements", "received_at", ["fiscal_year", "received_at", "statement_id"]))
    report = newest("bureau_reports", "pulled_at", ["pulled_at", "report_id"])
    month_end = F.last_day(F.to_date(F.concat("statement_month", F.lit("-01"))))
    months = asked.join(distinct_bank_months(read_table(spark, data_dir, "bank_months")), "borrower_id").where(month_end <= F.to_date("run_date"))
    bank = months.groupBy(*key).agg(
        F.count(F.lit(1)).alias("bank_statement_months"), F.sum("nsf_count").alias("nsf_count_12m"),
        F.count_if(F.col("end_balance") < 0).alias("months_overdrawn")).withColumn("conduct_flag", conduct_flag())
    flags = read_table(spark, data_dir, "default_flags")
    return (scores.join(statement.select(*key, "statement_id", "revenue", "dscr"), key, "left")
            .join(report.select(*key, "report_id", "bureau_score"), key, "left").join(bank, key, "left").join(flags, "borrower_id", "left")
            .select("run_date", "facility_id", "borrower_id", "statement_id", "revenue", "dscr", "report_id", "bureau_score",
                    F.coalesce("bank_statement_months", F.lit(0)).alias("bank_statement_months"), "nsf_count_12m", "conduct_flag",
                    F.when(F.to_date("observed_at") > F.to_date("run_date"), F.col("default_12m")).cast("int").alias("default_12m")))


# --- plain SQL statements of the same results, which the tests run in DuckDB over the raw tables ---

CROSS_LINE_EXPOSURE_SQL = """
WITH f AS (
  SELECT borrower_id, 1 AS cash, coalesce(recommended_limit, 0) AS x, coalesce(arrears_days, 0) AS late
  FROM (SELECT DISTINCT * FROM saved_scores WHERE run_date = (SELECT max(run_date) FROM saved_scores))
  UNION ALL SELECT borrower_id, 0, coalesce(current_balance, 0), coalesce(arrears_days, 0) FROM property_loans)
SELECT borrower_id, count(*) FILTER (cash = 1) AS cashflow_facilities, count(*) FILTER (cash = 0) AS property_facilities,
  coalesce(sum(x) FILTER (cash = 1), 0) AS cashflow_exposure, coalesce(sum(x) FILTER (cash = 0), 0) AS property_exposure,
  sum(x) / nullif((SELECT sum(x) FROM f), 0) AS exposure_share, max(late) AS worst_arrears_days,
  CASE WHEN max(late) >= 30 THEN coalesce(sum(x) FILTER (late < 30), 0) ELSE 0 END AS spill_over_exposure
FROM f GROUP BY 1
"""

DECLARED_FIGURES_CHECK_SQL = f"""
WITH fy0 AS (SELECT borrower_id, arg_max(struct_pack(r := revenue), (received_at, statement_id)).r AS r FROM fin_statements
             WHERE period = 'FY0' GROUP BY 1),
bank AS (SELECT borrower_id, 12 * avg(monthly_credits) AS r FROM (SELECT DISTINCT * FROM bank_months) GROUP BY 1),
base AS (SELECT seller_borrower_id AS borrower_id, * FROM ({ingest.RECEIVABLES_BORROWING_BASE_SQL})),
pairs AS (
  SELECT borrower_id, 'revenue' AS measure, fy0.r AS declared, bank.r AS observed FROM fy0 JOIN bank USING (borrower_id)
  UNION ALL SELECT borrower_id, 'debtor_book', debtor_book_value, debtor_book FROM underwriting JOIN base USING (borrower_id)
  UNION ALL SELECT borrower_id, 'aged_share', aged_receivables_90dpd_pct, aged_share FROM underwriting JOIN base USING (borrower_id)
  UNION ALL SELECT borrower_id, 'top_5_share', top_5_debtor_concentration_pct, top_5_share FROM underwriting JOIN base USING (borrower_id)
  UNION ALL SELECT borrower_id, 'dilution_share', dilution_pct, dilution_share FROM underwriting JOIN base USING (borrower_id))
SELECT *, observed - declared AS gap, (observed - declared) / nullif(declared, 0) AS relative_gap
FROM pairs WHERE declared IS NOT NULL AND observed IS NOT NULL
"""

DEBTOR_FAILURE_IMPACT_SQL = f"""
WITH {ingest.SQL_INVOICE_CTE},
owing AS (SELECT seller_borrower_id AS s, customer_id AS c, invoice_amount AS v, dilution,
    CASE WHEN DATE '2025-06-30' - CAST(due_date AS DATE) > 90 THEN invoice_amount ELSE 0 END AS old,
    invoice_amount > 0 AND payment_date IS NULL AND NOT dilution AND coalesce(lower(status) NOT LIKE '%written off%', true) AS is_open
  FROM kept),
dilution AS (SELECT s, coalesce(sum(abs(v)) FILTER (dilution), 0) / sum(abs(v)) AS d FROM owing GROUP BY 1),
debts AS (SELECT s, c, sum(v) AS v, sum(old) AS old FROM owing WHERE is_open GROUP BY ALL),
books AS (  -- each seller's debts as they are (gone is null) and once more without each of its debtors
  SELECT s, NULL AS gone, c, v, old FROM debts
  UNION ALL SELECT a.s, b.c, a.c, a.v, a.old FROM debts a JOIN debts b ON a.s = b.s AND a.c <> b.c),
ranked AS (SELECT *, row_number() OVER (PARTITION BY s, gone ORDER BY v DESC) AS place FROM books),
bases AS (SELECT s, gone, sum(v) * least(greatest(0.88 - 0.2 * sum(v) FILTER (place <= 5) / sum(v) - 0.45 * sum(old) / sum(v) - 0.3 * any_value(d), 0.35), 0.92) AS base
  FROM ranked JOIN dilution USING (s) GROUP BY ALL)
SELECT c AS customer_id, count(*) AS sellers, sum(v) AS open_amount, max(v / (SELECT sum(v) FROM debts x WHERE x.s = debts.s)) AS max_dependence,
  sum(whole.base - coalesce(without.base, 0)) AS base_lost
FROM debts JOIN bases whole ON whole.s = debts.s AND whole.gone IS NULL LEFT JOIN bases without ON without.s = debts.s AND without.gone = c
WHERE c <> 'portfolio_proxy' GROUP BY 1
"""

PD_BACKTEST_SQL = """
WITH s AS (SELECT DISTINCT * FROM saved_scores),
f AS (SELECT run_date, unnest([coalesce(score_band, 'unknown'), 'all']) AS score_band,
    CASE WHEN CAST(observed_at AS DATE) > CAST(run_date AS DATE) AND predicted_pd IS NOT NULL THEN least(greatest(predicted_pd, 0), 1) END AS p, default_12m AS y
  FROM s LEFT JOIN default_flags USING (borrower_id)),
pairs AS (SELECT b.run_date, b.score_band, avg(CASE WHEN b.p > g.p THEN 1 WHEN b.p = g.p THEN 0.5 ELSE 0 END) AS auc
  FROM f b JOIN f g ON b.run_date = g.run_date AND b.score_band = g.score_band AND b.y = 1 AND g.y = 0 AND b.p IS NOT NULL AND g.p IS NOT NULL GROUP BY ALL)
SELECT run_date, score_band, count(*) AS facilities, count(p) AS tested, coalesce(sum(y) FILTER (p IS NOT NULL), 0) AS defaults,
  coalesce(sum(p), 0) AS expected_defaults, sum(y) FILTER (p IS NOT NULL) / nullif(count(p), 0) AS default_rate,
  (sum(y) FILTER (p IS NOT NULL) - sum(p)) / nullif(sqrt(sum(p * (1 - p))), 0) AS z, any_value(auc) AS auc
FROM f LEFT JOIN pairs USING (run_date, score_band) GROUP BY 1, 2
"""

POINT_IN_TIME_PANEL_SQL = """
WITH s AS (SELECT DISTINCT run_date, facility_id, borrower_id, CAST(run_date AS DATE) AS day FROM saved_scores),
st AS (SELECT DISTINCT ON (run_date, facility_id) run_date, facility_id, statement_id, revenue,
    operating_cash_flow / nullif(interest_expense + scheduled_principal, 0) AS dscr
  FROM s JOIN fin_statements USING (borrower_id) WHERE received_at < day + 1
  ORDER BY run_date, facility_id, fiscal_year DESC, received_at DESC, statement_id DESC),
re AS (SELECT DISTINCT ON (run_date, facility_id) run_date, facility_id, report_id, bureau_score
  FROM s JOIN bureau_reports USING (borrower_id) WHERE pulled_at < day + 1 ORDER BY run_date, facility_id, pulled_at DESC, report_id DESC),
ba AS (SELECT run_date, facility_id, count(*) AS months, CAST(sum(nsf_count) AS BIGINT) AS nsf, count(*) FILTER (end_balance < 0) AS overdrawn
  FROM s JOIN (SELECT DISTINCT * FROM bank_months) USING (borrower_id) WHERE last_day(CAST(statement_month || '-01' AS DATE)) <= day GROUP BY ALL)
SELECT run_date, facility_id, borrower_id, statement_id, revenue, dscr, report_id, bureau_score, coalesce(months, 0) AS bank_statement_months,
  nsf AS nsf_count_12m, CASE WHEN months IS NULL THEN NULL WHEN overdrawn <= 1 AND nsf = 0 THEN 'Green' WHEN overdrawn <= 3 AND nsf <= 2 THEN 'Amber' ELSE 'Red' END AS conduct_flag,
  CASE WHEN CAST(observed_at AS DATE) > day THEN default_12m END AS default_12m
FROM s LEFT JOIN st USING (run_date, facility_id) LEFT JOIN re USING (run_date, facility_id) LEFT JOIN ba USING (run_date, facility_id)
LEFT JOIN default_flags USING (borrower_id)
"""
