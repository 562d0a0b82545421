"""Industry benchmarks from the bank feed, the receivables ledger and company statements.

Aggregation is staged month -> account -> industry. Each stage is a grouped
aggregate with map-side partial aggregation, so a pooled account or a national
customer that holds a large share of the lines is combined inside each map
task before it shuffles. Money is summed in integer cents, which is exact and
independent of partitioning. Exact medians use the range-partitioned ranking
in ``lendlens.operators.ranking``; approximate variants use Spark's
``percentile_approx`` and ``approx_count_distinct`` sketches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlens.functions.exprs import safe_div
from lendlens.operators.ranking import grouped_medians


def cents(c) -> F.Column:
    return F.rint(F.col(c) * 100.0).cast("long") if isinstance(c, str) else F.rint(c * 100.0).cast("long")


def sum_money(c) -> F.Column:
    """Exact sum of a money column through integer cents."""
    return F.sum(cents(c)) / 100.0


MONTHLY_KEYS = ("industry", "account_id", "month")
# Additive partial sums behind one monthly cash-flow row: money in cents, counts, balance sum and count.
MONTHLY_PARTIALS = ("credit_cents", "debit_cents", "failed_events", "cash_advances", "txn_count",
                    "balance_cents", "balance_count")


def monthly_partials(txns: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Additive per-(industry, account_id, month) sums of transactions with a ``running_balance``.

    ``extra_keys`` keeps a finer grain (a stream keeps one set of partials per
    feed file); summing partials over it and calling ``finish_monthly`` gives
    the same result as aggregating the transactions at once.
    """
    bal_cents = F.rint(F.col("running_balance") * 100.0).cast("long")
    return (txns.withColumn("month", F.date_format(F.col("txn_time"), "yyyy-MM"))
            .groupBy(*extra_keys, *MONTHLY_KEYS)
            .agg(F.sum(cents("credit")).alias("credit_cents"), F.sum(cents("debit")).alias("debit_cents"),
                 F.count_if(F.col("failed")).alias("failed_events"),
                 F.count_if(F.col("cash_advance")).alias("cash_advances"),
                 F.count(F.lit(1)).alias("txn_count"),
                 F.sum(bal_cents).alias("balance_cents"), F.count("running_balance").alias("balance_count")))


def finish_monthly(partials: DataFrame) -> DataFrame:
    """Monthly cash-flow rows from partial sums already at (industry, account_id, month) grain."""
    return partials.select(
        *MONTHLY_KEYS,
        (F.col("credit_cents") / 100.0).alias("credits"), (F.col("debit_cents") / 100.0).alias("debits"),
        ((F.col("credit_cents") - F.col("debit_cents")) / 100.0).alias("net_cash"),
        "failed_events", "cash_advances", "txn_count",
        F.when(F.col("balance_count") > 0,
               F.col("balance_cents") / F.col("balance_count") / 100.0).alias("mean_balance"))


def account_monthly_cashflow(txns: DataFrame) -> DataFrame:
    """Per (industry, account_id, month): flows, event counts and mean balance."""
    return finish_monthly(monthly_partials(txns))


def account_conduct(monthly: DataFrame) -> DataFrame:
    mean_credits = F.avg("credits")
    agg = (monthly.groupBy("industry", "account_id")
           .agg(F.count(F.lit(1)).alias("months"), mean_credits.alias("mean_monthly_credits"),
                F.avg("debits").alias("mean_monthly_debits"),
                F.count_if(F.col("net_cash") < 0).alias("negative_net_months"),
                F.count_if(F.col("failed_events") > 0).alias("_failed_months"),
                F.count_if(F.col("cash_advances") > 0).alias("_advance_months"),
                F.stddev_pop("credits").alias("_sd")))
    return agg.select(
        "industry", "account_id", "months", "mean_monthly_credits", "mean_monthly_debits", "negative_net_months",
        (F.col("_failed_months") / F.col("months")).alias("failed_month_share"),
        (F.col("_advance_months") / F.col("months")).alias("cash_advance_month_share"),
        F.when(F.col("mean_monthly_credits") == 0, F.lit(0.0))
        .otherwise(safe_div("_sd", "mean_monthly_credits")).alias("credit_cv"))


CONDUCT_MEASURES = ("mean_monthly_credits", "mean_monthly_debits", "negative_net_months", "failed_month_share",
                    "cash_advance_month_share", "credit_cv")
TXN_BENCHMARK_COLUMNS = ("median_monthly_credits", "median_monthly_debits", "median_negative_net_months",
                         "median_failed_month_share", "median_cash_advance_rate", "median_credit_cv")


def _rename_medians(df: DataFrame) -> DataFrame:
    return df.withColumnsRenamed({
        "median_mean_monthly_credits": "median_monthly_credits",
        "median_mean_monthly_debits": "median_monthly_debits",
        "median_cash_advance_month_share": "median_cash_advance_rate",
    })


def transaction_benchmarks(conduct: DataFrame) -> DataFrame:
    """Per industry (All Industries included): account counts and exact medians of account conduct.

    ``transaction_record_count`` counts accounts, as the benchmark's source defines it.
    """
    counts = conduct.groupBy("industry").agg(F.count(F.lit(1)).alias("account_count"))
    medians = _rename_medians(grouped_medians(conduct, ["industry"], CONDUCT_MEASURES))
    return (counts.join(medians, "industry", "left")
            .select("industry", "account_count", F.col("account_count").alias("transaction_record_count"),
                    *TXN_BENCHMARK_COLUMNS))


def approx_transaction_benchmarks(conduct: DataFrame, accuracy: int = 10000) -> DataFrame:
    """As transaction_benchmarks, medians from a quantile sketch (rank error about 1 / accuracy)."""
    aggs = [F.percentile_approx(F.col(c).cast("double"), 0.5, accuracy).alias("median_" + c)
            for c in CONDUCT_MEASURES]
    agg = conduct.groupBy("industry").agg(F.count(F.lit(1)).alias("account_count"), *aggs)
    return _rename_medians(agg).select("industry", "account_count",
                                       F.col("account_count").alias("transaction_record_count"),
                                       *TXN_BENCHMARK_COLUMNS)


def customer_totals(invoices: DataFrame) -> DataFrame:
    return (invoices.groupBy("industry", "customer_id")
            .agg(F.sum(cents("invoice_amount")).alias("_cust_cents")))


def customer_concentration(invoices: DataFrame, totals: DataFrame | None = None) -> DataFrame:
    """Largest customer's share of each industry's invoiced value; ties go to the smaller customer id."""
    per_customer = totals if totals is not None else customer_totals(invoices)
    top = F.min_by(F.struct(F.col("customer_id"), F.col("_cust_cents")),
                   F.struct(-F.col("_cust_cents"), F.col("customer_id")))
    agg = per_customer.groupBy("industry").agg(F.sum("_cust_cents").alias("_total"), top.alias("_top"),
                                               F.count(F.lit(1)).alias("customers"))
    return agg.select("industry", (F.col("_total") / 100.0).alias("total_value"),
                      F.col("_top.customer_id").alias("top_customer"),
                      F.when(F.col("_total") != 0, F.col("_top._cust_cents") / F.col("_total"))
                      .alias("top_customer_share"), "customers")


def invoice_benchmarks(invoices: DataFrame) -> DataFrame:
    conc = customer_concentration(invoices)
    counts = invoices.groupBy("industry").agg(
        F.count(F.lit(1)).alias("invoices"),
        F.avg(F.col("late").cast("double")).alias("late_rate"),
        F.avg(F.col("severe").cast("double")).alias("severe_late_rate"),
        F.avg(F.col("dilution").cast("double")).alias("dilution_rate"))
    medians = grouped_medians(invoices.withColumn("delay_days", F.col("delay_days").cast("double")),
                              ["industry"], ["invoice_amount", "delay_days"])
    return (counts.join(medians, "industry", "left").join(conc, "industry", "left")
            .select("industry", "invoices", "customers", F.col("median_invoice_amount").alias("median_amount"),
                    "median_delay_days", "late_rate", "severe_late_rate", "dilution_rate", "top_customer_share"))


def approx_invoice_customer_counts(invoices: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Exact invoice counts and sketched distinct customers per (industry, seller).

    The DataSketches HLL sketch keeps a small group's customers as an exact
    coupon list and switches to a fixed-size sketch (2^lg_config_k buckets,
    about 0.8% standard error at 14) only once a group grows large, so a
    seller with a handful of customers is counted exactly and a huge one in
    bounded memory.
    """
    return (invoices.groupBy("industry", "seller_borrower_id")
            .agg(F.count(F.lit(1)).alias("invoices"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_config_k)).cast("double")
                 .alias("approx_customers")))


LISTED_MEASURES = ("revenue", "ebitda_margin", "ocf_margin", "current_ratio", "debt_to_ebitda")


def _usable(statements: DataFrame) -> DataFrame:
    return statements.where(F.col("canonical_industry").isNotNull() & F.col("revenue").isNotNull())


def listed_companies(statements: DataFrame) -> DataFrame:
    """Per canonical industry with a usable statement: its number of companies."""
    return _usable(statements).groupBy(F.col("canonical_industry").alias("industry")).agg(
        F.count_distinct("borrower_id").alias("companies"))


def listed_benchmarks(statements: DataFrame) -> DataFrame:
    """Per canonical industry: companies and exact medians over company periods."""
    kept = _usable(statements).select(
        F.col("canonical_industry").alias("industry"), "borrower_id", "revenue",
        safe_div("ebitda", "revenue").alias("ebitda_margin"),
        safe_div("operating_cash_flow", "revenue").alias("ocf_margin"),
        safe_div("current_assets", "current_liabilities").alias("current_ratio"),
        safe_div("total_debt", "ebitda").alias("debt_to_ebitda"))
    medians = grouped_medians(kept, ["industry"], LISTED_MEASURES)
    return listed_companies(statements).join(medians, "industry", "left").select(
        "industry", "companies", *[f"median_{m}" for m in LISTED_MEASURES])


def _blend(x, bench, lo: float, hi: float) -> F.Column:
    """Halfway to the benchmark, clipped; with no benchmark the measure is left as it is."""
    from lendlens.functions.exprs import clip, lit_double
    return F.when(bench.isNull(), x).otherwise(clip((x + bench) / lit_double(2.0), lo, hi))


def blend_measures(df: DataFrame) -> DataFrame:
    """Nine borrower measures blended with their industry benchmarks, as ``blended_*`` columns.

    Expects the borrower's FY0 statement and ratios, bank and underwriting
    measures, the listed-company medians and margin of its own industry, and
    the transaction and invoice benchmark rows chosen with fallbacks.
    """
    from lendlens.functions.exprs import lit_double
    c = F.col
    margin_bench = F.coalesce(c("median_ebitda_margin"), c("ebitda_margin_pct_latest") / lit_double(100.0))
    out = df.withColumn("blended_ebitda_margin", _blend(c("ebitda_margin"), margin_bench, 0.03, 0.35))
    debt_bench = c("median_debt_to_ebitda") * F.greatest(c("blended_ebitda_margin"), lit_double(0.05))
    debtor_days = safe_div("debtors", "revenue") * lit_double(365.0)
    delay_bench = F.greatest(c("median_delay_days") + lit_double(30.0), lit_double(15.0))
    return out.withColumns({
        "blended_debt_to_revenue": _blend(safe_div("total_debt", "revenue"), debt_bench, 0.08, 0.55),
        "blended_debtor_days": _blend(debtor_days, delay_bench, 20.0, 95.0),
        "blended_current_ratio": _blend(c("current_ratio"), c("median_current_ratio"), 0.90, 1.80),
        "blended_turnover_volatility": _blend(c("credit_turnover_cv"), c("median_credit_cv"), 0.03, 0.30),
        "blended_top_5_debtor_share": _blend(c("top_5_debtor_concentration_pct"), c("top_customer_share"),
                                             0.10, 0.90),
        "blended_aged_receivables": _blend(c("aged_receivables_90dpd_pct"), c("severe_late_rate"), 0.0, 0.45),
        "blended_dilution": _blend(c("dilution_pct"), c("dilution_rate"), 0.0, 0.20),
        "blended_card_cash_advance": _blend(c("card_cash_advance_pct"), c("median_cash_advance_rate"), 0.0, 0.45),
    })


BLEND_COLUMNS = ("blended_ebitda_margin", "blended_debt_to_revenue", "blended_debtor_days", "blended_current_ratio",
                 "blended_turnover_volatility", "blended_top_5_debtor_share", "blended_aged_receivables",
                 "blended_dilution", "blended_card_cash_advance")
