"""Product terms and eligibility checks.

The product table has one row per facility type (eight rows) and is broadcast.
Each borrower's checks become an array of (number, failed, hard, reason)
structs evaluated in one projection; counts, failed numbers and the reason
text are taken from that array with higher-order functions, so there is no
per-row Python anywhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Product terms, one row per facility type:
# facility type, family, funding, min years trading, min turnover, max turnover,
# min accounting months, pricing add-on (% points), credit conversion factor.
PRODUCTS = (
    ("Business Overdraft", "Revolving Liquidity", "Funded", 1, 75_000.0, 75_000_000.0, 0, 0.20, 1.0),
    ("Working Capital Revolver", "Revolving Liquidity", "Funded", 1, 100_000.0, 75_000_000.0, 6, 0.15, 1.0),
    ("Unsecured Term Loan", "Term Cash Flow", "Funded", 2, 100_000.0, 75_000_000.0, 6, 0.10, 1.0),
    ("Trade Finance Line", "Trade Finance", "Funded", 1, 250_000.0, 100_000_000.0, 6, 0.30, 1.0),
    ("Invoice Finance", "Receivables Finance", "Funded", 1, 250_000.0, 100_000_000.0, 6, 0.35, 1.0),
    ("Trade Receivables Finance", "Receivables Finance", "Funded", 1, 250_000.0, 150_000_000.0, 6, 0.30, 1.0),
    ("Business Credit Card", "Business Cards", "Funded", 1, 75_000.0, 25_000_000.0, 0, 0.40, 1.0),
    ("Bank Guarantee", "Contingent Facilities", "Non-funded", 2, 150_000.0, 150_000_000.0, 6, 0.25, 0.5),
)
# Terms shared by every product.
MIN_GST_YEARS = 1
MIN_BANK_STATEMENT_MONTHS = 6
CLEAN_DOWN_PRODUCTS = ("Business Overdraft",)
DEBTOR_LEDGER_PRODUCTS = ("Invoice Finance", "Trade Receivables Finance")

ELIGIBLE, CONDITIONAL, OUTSIDE = "Eligible", "Conditional", "Outside Criteria"


def product_table(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        list(PRODUCTS),
        "facility_type string, product_family_rule string, funding_rule string, min_years_trading int, "
        "min_turnover double, max_turnover double, min_accounting_months int, pricing_addon double, "
        "product_ccf double")


def with_product_terms(df: DataFrame) -> DataFrame:
    """Attach the product terms; an unknown facility type fails the job when the rows are computed.

    The guard sits inside every term column, so it cannot be pruned away by a
    later projection that keeps any of the terms.
    """
    terms = product_table(df.sparkSession)
    term_cols = [c for c in terms.columns if c != "facility_type"]
    joined = df.join(F.broadcast(terms.withColumn("_known", F.lit(True))), "facility_type", "left")
    error = F.raise_error(F.concat(F.lit("unknown facility_type: "),
                                   F.coalesce(F.col("facility_type"), F.lit("null"))))
    return joined.withColumns({c: F.when(F.col("_known").isNull(), error).otherwise(F.col(c))
                               for c in term_cols}).drop("_known")


def _ok(cond) -> F.Column:
    """A check passes only when its condition is true; a null input fails it."""
    return F.coalesce(cond, F.lit(False))


def eligibility_checks(df: DataFrame) -> DataFrame:
    """Run the fifteen checks over a row per borrower that already carries its product terms.

    Expected inputs: years_trading, gst_registered_years, revenue (turnover),
    linked_bank_account_months, accounting_software_months, dscr, funding_type,
    commercial_defaults_24m, bureau_score, tax_arrears_clear, nsf_count_12m,
    months_negative_net_cash and the underwriting conduct columns.
    """
    c = F.col
    fam = c("product_family_rule")
    checks = [
        (1, True, None, _ok(c("years_trading") >= c("min_years_trading")), "below minimum years trading"),
        (2, True, None, _ok(c("gst_registered_years") >= MIN_GST_YEARS), "below minimum GST history"),
        (3, True, None, _ok(c("revenue") >= c("min_turnover")), "turnover below product minimum"),
        (4, True, None, _ok(c("revenue") <= c("max_turnover")), "turnover above product maximum"),
        (5, False, None, _ok(c("linked_bank_account_months") >= MIN_BANK_STATEMENT_MONTHS),
         "too few months of bank statements"),
        (6, False, None, _ok(c("accounting_software_months") >= c("min_accounting_months")),
         "too few months of accounting data"),
        (7, True, None, _ok(c("dscr") >= F.when(c("funding_type") == "Funded", F.lit(1.10)).otherwise(F.lit(1.00))),
         "debt service cover below threshold"),
        (8, True, None, _ok((c("commercial_defaults_24m") == 0) & (c("bureau_score") >= 520)),
         "recent commercial default or bureau score below 520"),
        (9, True, None, _ok(c("tax_arrears_clear")), "tax arrears not clear"),
        (10, True, None, _ok((c("nsf_count_12m") <= 2) & (c("months_negative_net_cash") <= 7)),
         "weak statement conduct"),
        (11, True, c("facility_type").isin(*CLEAN_DOWN_PRODUCTS),
         _ok((c("clean_down_days_12m") >= 30) & (c("peak_limit_utilisation_pct") <= 1.10)),
         "clean-down or peak utilisation outside policy"),
        (12, True, c("facility_type").isin(*DEBTOR_LEDGER_PRODUCTS),
         _ok((c("eligible_receivables_pct") >= 0.60) & (c("aged_receivables_90dpd_pct") <= 0.15)
             & (c("top_5_debtor_concentration_pct") <= 0.60) & (c("dilution_pct") <= 0.12)),
         "receivables quality outside borrowing-base policy"),
        (13, True, fam == "Business Cards",
         _ok((c("card_utilisation_avg_pct") <= 0.85) & (c("card_cash_advance_pct") <= 0.20)
             & (c("card_days_past_due_12m") <= 1)),
         "card utilisation or payment behaviour outside policy"),
        (14, False, fam == "Trade Finance",
         _ok((c("trade_cycle_days") <= 150) & (c("supplier_concentration_pct") <= 0.70)
             & (c("documentary_discrepancies_12m") <= 3)),
         "trade cycle or document controls outside policy"),
        (15, False, fam == "Contingent Facilities",
         _ok((c("guarantee_call_flag") == 0) & (c("counterparty_strength_score") >= 2.0)
             & (c("guarantee_tenor_months") <= 24)),
         "guarantee tenor, call history or counterparty outside policy"),
    ]
    structs = []
    for num, hard, applies, passed, reason in checks:
        failed = ~passed if applies is None else (_ok(applies) & ~passed)
        structs.append(F.struct(F.lit(num).alias("n"), failed.alias("failed"), F.lit(hard).alias("hard"),
                                F.lit(reason).alias("reason")))
    failed = F.filter(F.array(*structs), lambda s: s["failed"])
    out = df.withColumn("_failed", failed)
    hard_n = F.size(F.filter(F.col("_failed"), lambda s: s["hard"]))
    soft_n = F.size(F.filter(F.col("_failed"), lambda s: ~s["hard"]))
    out = out.withColumns({"hard_fail_count": hard_n.cast("int"), "soft_fail_count": soft_n.cast("int"),
                           "failed_checks": F.transform(F.col("_failed"), lambda s: s["n"]),
                           "reasons": F.array_join(F.transform(F.col("_failed"), lambda s: s["reason"]), "; ")})
    status = (F.when(F.col("hard_fail_count") > 0, OUTSIDE).when(F.col("soft_fail_count") > 0, CONDITIONAL)
              .otherwise(ELIGIBLE))
    return out.withColumn("eligibility_status", status).withColumn(
        "eligible_flag", F.col("eligibility_status") == ELIGIBLE).drop("_failed")
