"""Borrower features: statement ratios, trends, snapshot, bank conduct, balance roll-forward, policy gaps.

Per-borrower windows are bounded by construction (at most three fiscal
periods or twelve statement months per borrower), so they partition on the
borrower key without any risk of a hot group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendlens.functions.exprs import clip, lit_double, pos_or_zero, safe_div
from lendlens.session import join_by_key, spread_by_key

RATIO_COLUMNS = ("ebitda_margin", "ebit_margin", "ocf_margin", "free_cash_flow_margin", "requested_limit_to_revenue",
                 "debt_to_ebitda", "debt_to_cashflow", "current_ratio", "quick_ratio", "icr", "dscr", "fccr",
                 "working_capital", "free_cash_flow", "tangible_net_worth")


def financial_ratios(statements: DataFrame) -> DataFrame:
    """Fifteen margin, leverage, liquidity and coverage measures; null operand or zero divisor gives null."""
    c = F.col
    fcf = c("operating_cash_flow") - c("capex") - c("dividends")
    return statements.withColumns({
        "ebitda_margin": safe_div("ebitda", "revenue"),
        "ebit_margin": safe_div("ebit", "revenue"),
        "ocf_margin": safe_div("operating_cash_flow", "revenue"),
        "free_cash_flow_margin": safe_div(fcf, c("revenue")),
        "requested_limit_to_revenue": safe_div("requested_limit", "revenue"),
        "debt_to_ebitda": safe_div("total_debt", "ebitda"),
        "debt_to_cashflow": safe_div("total_debt", "operating_cash_flow"),
        "current_ratio": safe_div("current_assets", "current_liabilities"),
        "quick_ratio": safe_div(c("cash") + c("debtors"), c("current_liabilities")),
        "icr": safe_div("ebit", "interest_expense"),
        "dscr": safe_div(c("operating_cash_flow"), c("interest_expense") + c("scheduled_principal")),
        "fccr": safe_div(c("ebitda"), c("interest_expense") + c("lease_expense") + c("tax_expense")
                         + c("scheduled_principal")),
        "working_capital": c("current_assets") - c("current_liabilities"),
        "free_cash_flow": fcf,
        "tangible_net_worth": c("net_worth") - c("intangibles"),
    })


TREND_MEASURES = {"ebitda_margin": "ebitda_margin_slope", "operating_cash_flow": "ocf_slope",
                  "debt_to_ebitda": "debt_to_ebitda_slope", "dscr": "dscr_slope"}


def trend_features(ratios: DataFrame) -> DataFrame:
    """Revenue CAGR over an assumed two years and least-squares slopes against period position."""
    position = F.row_number().over(Window.partitionBy("borrower_id").orderBy("fiscal_year", "period"))
    ordered = ratios.withColumn("_pos", position.cast("double"))
    agg = ordered.groupBy("borrower_id").agg(
        F.count(F.lit(1)).alias("periods"),
        F.min_by("revenue", "_pos").alias("_first"), F.max_by("revenue", "_pos").alias("_last"),
        *[F.regr_slope(F.col(m), F.col("_pos")).alias(out) for m, out in TREND_MEASURES.items()])
    cagr = (F.when(F.col("_first").isNull() | (F.col("_first") <= 0), lit_double(0.0))
            .when(F.col("_last").isNotNull(), F.sqrt(F.col("_last") / F.col("_first")) - lit_double(1.0)))
    return agg.select("borrower_id", "periods", cagr.alias("revenue_cagr_2y"), *TREND_MEASURES.values())


def wc_flag(working_capital, current_ratio) -> F.Column:
    return (F.when((working_capital > 0) & (current_ratio >= 1.2), "Green")
            .when(working_capital > 0, "Amber").otherwise("Red"))


def borrower_snapshot(ratios: DataFrame, trends: DataFrame, profiles: DataFrame) -> DataFrame:
    """Latest-period (FY0) row per borrower with trends, industry profile and a working-capital flag.

    ``profiles`` has one row per canonical industry (broadcast); a borrower
    whose industry is unmapped keeps null profile fields.
    """
    fy0 = ratios.where(F.col("period") == "FY0")
    prof = profiles.select(F.col("industry").alias("canonical_industry"), "industry_risk_score", "risk_level",
                           "industry_overlay_source")
    return (join_by_key(fy0, "borrower_id", trends)
            .join(F.broadcast(prof), "canonical_industry", "left")
            .withColumns({
                "facility_id": F.concat(F.lit("CFL-"), F.col("borrower_id").cast("string")),
                "wc_flag": wc_flag(F.col("working_capital"), F.col("current_ratio")),
            }))


BANK_SUMMARY_COLUMNS = ("borrower_id", "bank_statement_months", "avg_monthly_credits", "avg_monthly_debits",
                        "avg_end_balance", "min_end_balance", "months_negative_net_cash", "months_overdrawn",
                        "unpaid_direct_debits_12m", "nsf_count_12m", "credit_sd", "peak_utilisation",
                        "credit_turnover_cv", "avg_end_balance_to_turnover", "conduct_flag")


def distinct_bank_months(bank: DataFrame) -> DataFrame:
    """Repeated statement months count once; partitioned by borrower so later per-borrower work reuses it."""
    return spread_by_key(bank, "borrower_id").dropDuplicates(["borrower_id", "month_index"])


def conduct_flag() -> Column:
    """Green, Amber or Red from the columns months_overdrawn and nsf_count_12m."""
    return (F.when((F.col("months_overdrawn") <= 1) & (F.col("nsf_count_12m") == 0), "Green")
            .when((F.col("months_overdrawn") <= 3) & (F.col("nsf_count_12m") <= 2), "Amber").otherwise("Red"))


def bank_statement_summary(bank: DataFrame) -> DataFrame:
    agg = distinct_bank_months(bank).groupBy("borrower_id").agg(
        F.count(F.lit(1)).alias("bank_statement_months"),
        F.avg("monthly_credits").alias("avg_monthly_credits"),
        F.avg("monthly_debits").alias("avg_monthly_debits"),
        F.avg("end_balance").alias("avg_end_balance"),
        F.min("end_balance").alias("min_end_balance"),
        F.count_if(F.col("net_cash_movement") < 0).alias("months_negative_net_cash"),
        F.count_if(F.col("end_balance") < 0).alias("months_overdrawn"),
        F.sum("unpaid_direct_debits").alias("unpaid_direct_debits_12m"),
        F.sum("nsf_count").alias("nsf_count_12m"),
        F.stddev_samp("monthly_credits").alias("credit_sd"),
        F.max("utilisation_pct").alias("peak_utilisation"))
    return agg.withColumns({
        "credit_turnover_cv": F.coalesce(safe_div("credit_sd", "avg_monthly_credits"), lit_double(0.0)),
        "avg_end_balance_to_turnover": F.coalesce(safe_div("avg_end_balance", "avg_monthly_credits"),
                                                  lit_double(0.0)),
        "conduct_flag": conduct_flag(),
    }).select(*BANK_SUMMARY_COLUMNS)


def floored_balance(bank: DataFrame, fy0: DataFrame) -> DataFrame:
    """Roll each balance forward with a floor, in closed form.

    b(t) = max(b(t-1) + x(t), L) has the solution b(t) = S(t) + max(b(0), L - min_{s<=t} S(s))
    with S the running sum of x, so one running sum and one running minimum
    (each over at most twelve months per borrower) replace the recursion.
    """
    months = distinct_bank_months(bank).select("borrower_id", "month_index", "net_cash_movement")
    terms = fy0.select("borrower_id", F.col("requested_limit").alias("_limit"), "cash", "facility_type")
    joined = join_by_key(months, "borrower_id", terms, how="inner")
    w = Window.partitionBy("borrower_id").orderBy("month_index").rowsBetween(Window.unboundedPreceding, 0)
    b0 = F.greatest(lit_double(0.55) * F.coalesce(F.col("cash"), lit_double(0.0)), lit_double(0.02) * F.col("_limit"))
    floor_ = F.when(F.col("facility_type") == "Business Overdraft", -F.col("_limit")).otherwise(
        lit_double(-0.10) * F.col("_limit"))
    stepped = joined.withColumn("_s", F.sum("net_cash_movement").over(w))
    stepped = stepped.withColumn("_m", F.min("_s").over(w))
    bal = F.col("_s") + F.greatest(b0, floor_ - F.col("_m"))
    out = stepped.withColumn("floored_balance", bal)
    util = F.when(F.col("_limit") == 0, lit_double(0.0)).otherwise(
        F.greatest(-F.col("floored_balance"), lit_double(0.0)) / F.col("_limit"))
    return out.select("borrower_id", "month_index", "floored_balance", util.alias("utilisation"))


def policy_gap_features(uw: DataFrame) -> DataFrame:
    """Distances outside product policy in five families; a term with a null input counts 0."""
    c = F.col

    def term(x):
        return F.coalesce(x, lit_double(0.0))

    return uw.select(
        "borrower_id",
        pos_or_zero((lit_double(30.0) - c("clean_down_days_12m")) / lit_double(30.0)).alias("clean_down_gap"),
        (pos_or_zero(lit_double(0.60) - c("eligible_receivables_pct"))
         + pos_or_zero(c("aged_receivables_90dpd_pct") - lit_double(0.15))
         + pos_or_zero(c("top_5_debtor_concentration_pct") - lit_double(0.60))).alias("receivables_gap"),
        (pos_or_zero(c("card_utilisation_avg_pct") - lit_double(0.85))
         + pos_or_zero(c("card_cash_advance_pct") - lit_double(0.20))
         + term(c("card_days_past_due_12m") / lit_double(10.0))).alias("card_gap"),
        (pos_or_zero(c("trade_cycle_days") - lit_double(150.0)) / lit_double(150.0)
         + pos_or_zero(c("supplier_concentration_pct") - lit_double(0.70))
         + term(c("documentary_discrepancies_12m") / lit_double(10.0))).alias("trade_gap"),
        (term(c("guarantee_call_flag"))
         + pos_or_zero(lit_double(2.0) - c("counterparty_strength_score")) / lit_double(2.0)).alias("contingent_gap"))


def borrowing_base_share(top_5: Column, aged: Column, dilution: Column) -> Column:
    return clip(lit_double(0.88) - lit_double(0.20) * top_5 - lit_double(0.45) * aged - lit_double(0.30) * dilution, 0.35, 0.92)


def eligible_receivables(uw: DataFrame) -> DataFrame:
    """Borrowing-base share from concentration, ageing and dilution, clipped; null when any input is null."""
    share = borrowing_base_share(F.col("top_5_debtor_concentration_pct"), F.col("aged_receivables_90dpd_pct"), F.col("dilution_pct"))
    out = uw.withColumn("borrowing_base_share", share)
    return out.select("borrower_id", "borrowing_base_share",
                      (F.col("borrowing_base_share") * F.col("debtor_book_value")).alias("borrowing_base"))
