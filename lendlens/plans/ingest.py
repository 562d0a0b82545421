"""Ingest and benchmark jobs: the bank feed, the receivables ledger, statements and reference tables.

Ingest jobs write their clean table and their quarantine next to each other in
a fresh run folder under the session's checkpoint root, then return the clean
table as read back, so downstream work starts from stored data rather than
from the raw lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendlens.functions.industry import ALL_INDUSTRIES, canonical_industry
from lendlens.operators import benchmarks as bm
from lendlens.operators.borrower import eligible_receivables
from lendlens.session import run_folder, shared_table, spread_by_key
from lendlens.sources import reference as ref
from lendlens.sources.bureau import latest_bureau_report
from lendlens.sources.invoices import ingest_invoices, latest_versions
from lendlens.sources.ledger import CLEAN_COLUMNS as LEDGER_COLUMNS
from lendlens.sources.ledger import ingest_ledger
from lendlens.sources.ledger import running_balance as fill_running_balance
from lendlens.sources.sinks import write_table
from lendlens.sources.statements import merge_statements
from lendlens.sources.tables import SCHEMAS, read_table, table_exists, table_path


def _t(spark, d, name):
    return read_table(spark, d, name)


# --- shared pieces ------------------------------------------------------------
# The de-duplicated, standardised fact tables are stored once per job, or once
# per shared run (in the shared checkpoint folder), because jobs read them along
# several branches: without that, each branch would re-scan and re-shuffle the raw
# table. Small aggregates that fan out (monthly cash flow, benchmarks) are stored too.

def clean_ledger(spark, d, read_often: bool = True) -> DataFrame:
    return shared_table(("ledger", d), lambda: ingest_ledger(_t(spark, d, "ledger_txns")).clean, read_often)


def ledger_with_balance(spark, d) -> DataFrame:
    return fill_running_balance(clean_ledger(spark, d))


def monthly_cashflow(spark, d) -> DataFrame:
    return shared_table(("monthly cash flow", d), lambda: bm.account_monthly_cashflow(ledger_with_balance(spark, d)))


def conduct(spark, d) -> DataFrame:
    return bm.account_conduct(monthly_cashflow(spark, d))


def clean_invoices(spark, d, read_often: bool = True) -> DataFrame:
    return shared_table(("invoices", d), lambda: ingest_invoices(latest_versions(_t(spark, d, "invoices"))).clean, read_often)


def statements(spark, d, read_often: bool = True) -> DataFrame:
    return shared_table(("statements", d), lambda: merge_statements(spread_by_key(_t(spark, d, "fin_statements"), "borrower_id")), read_often)


def txn_benchmarks(spark, d) -> DataFrame:
    return shared_table(("transaction benchmarks", d), lambda: bm.transaction_benchmarks(conduct(spark, d)))


def inv_benchmarks(spark, d) -> DataFrame:
    return shared_table(("invoice benchmarks", d), lambda: bm.invoice_benchmarks(clean_invoices(spark, d)))


def listed(spark, d) -> DataFrame:
    return bm.listed_benchmarks(statements(spark, d))


def score_scan(spark, d) -> DataFrame:
    return ref.industry_score_scan(_t(spark, d, "industry_scores"))


def overlay(spark, d) -> DataFrame:
    return ref.industry_overlay(spark, score_scan(spark, d))


def profiles(spark, d) -> DataFrame:
    return ref.industry_profiles(overlay(spark, d), listed(spark, d), txn_benchmarks(spark, d),
                                 inv_benchmarks(spark, d))


# --- ingest jobs ---------------------------------------------------------------

STATEMENT_COLUMNS = ("borrower_id", "period", "statement_id", "fiscal_year", "received_at", "canonical_industry", "versions")


def ledger_ingest(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Clean bank-feed transactions, one per txn_id; invalid lines go to a quarantine table with a reason."""
    out = output_dir or run_folder(spark, "ledger_ingest")
    result = ingest_ledger(_t(spark, data_dir, "ledger_txns"))
    write_table(result.quarantine, f"{out}/quarantine")
    write_table(result.clean, f"{out}/transactions")
    return spark.read.parquet(f"{out}/transactions").select(*LEDGER_COLUMNS)


def invoice_ingest(spark, data_dir, output_dir: str | None = None) -> DataFrame:
    """Latest valid version of every invoice with delay and dilution flags; bad invoices quarantined."""
    out = output_dir or run_folder(spark, "invoice_ingest")
    versions = write_table(latest_versions(_t(spark, data_dir, "invoices")), run_folder(spark, "invoice_versions"))
    result = ingest_invoices(spark.read.parquet(versions))
    write_table(result.quarantine, f"{out}/quarantine")
    write_table(result.clean, f"{out}/invoices")
    return spark.read.parquet(f"{out}/invoices")


def statement_ingest(spark, data_dir, output_dir: str | None = None) -> DataFrame:
    """Restated statements merged to the latest version per borrower period, all source columns kept."""
    out = output_dir or run_folder(spark, "statement_ingest")
    write_table(merge_statements(_t(spark, data_dir, "fin_statements")), f"{out}/statements")
    return spark.read.parquet(f"{out}/statements").select(*STATEMENT_COLUMNS)


def running_balance(spark, data_dir):
    return ledger_with_balance(spark, data_dir).select("txn_id", "source_file", "account_id", "txn_time",
                                                       "running_balance")


def account_monthly_cashflow(spark, data_dir):
    return monthly_cashflow(spark, data_dir)


def account_conduct(spark, data_dir):
    return conduct(spark, data_dir)


def transaction_benchmarks(spark, data_dir):
    return txn_benchmarks(spark, data_dir)


def approx_transaction_benchmarks(spark, data_dir):
    return bm.approx_transaction_benchmarks(conduct(spark, data_dir))


def customer_concentration(spark, data_dir):
    return bm.customer_concentration(clean_invoices(spark, data_dir)).select(
        "industry", "total_value", "top_customer", "top_customer_share")


def invoice_benchmarks(spark, data_dir):
    return inv_benchmarks(spark, data_dir)


def approx_invoice_customer_counts(spark, data_dir):
    return bm.approx_invoice_customer_counts(clean_invoices(spark, data_dir))


def listed_benchmarks(spark, data_dir):
    return listed(spark, data_dir)


def customer_debts(invoices: DataFrame, as_of_date: str) -> DataFrame:
    """Per seller and customer: open invoices and their amount, the part aged over 90 days, diluted and billed amounts."""
    c, zero = F.col, F.lit(0.0)
    rows = invoices.withColumn(
        "open", (c("invoice_amount") > 0) & c("payment_date").isNull() & ~c("dilution")
        & ~F.coalesce(F.lower("status").contains("written off"), F.lit(False)))
    aged = F.datediff(F.lit(as_of_date).cast("date"), "due_date") > 90
    return rows.groupBy("seller_borrower_id", "customer_id").agg(
        F.count_if("open").alias("open_invoices"),
        F.sum(F.when(c("open"), c("invoice_amount")).otherwise(zero)).alias("owed"),
        F.sum(F.when(c("open") & aged, c("invoice_amount")).otherwise(zero)).alias("aged"),
        F.sum(F.when(c("dilution"), F.abs("invoice_amount")).otherwise(zero)).alias("diluted"),
        F.sum(F.abs("invoice_amount")).alias("billed"))


def largest_debtors(customers: DataFrame, how_many: int) -> DataFrame:
    """The customers that owe each seller most, with their place from 1."""
    place = F.row_number().over(Window.partitionBy("seller_borrower_id").orderBy(F.desc("owed"), "customer_id"))
    return customers.select("seller_borrower_id", "customer_id", "owed").withColumn("place", place).where(F.col("place") <= how_many)


def receivables_borrowing_base(spark, data_dir, as_of_date: str = "2025-06-30"):
    """Each seller's open debtor book, its ageing, concentration and dilution, and the borrowing base they allow."""
    c = F.col
    customers = customer_debts(clean_invoices(spark, data_dir), as_of_date)
    place = F.row_number().over(Window.partitionBy("seller_borrower_id").orderBy(F.desc("owed"), "customer_id"))
    sellers = customers.withColumn("place", place).groupBy(c("seller_borrower_id").alias("borrower_id")).agg(
        F.sum("owed").alias("debtor_book_value"), F.sum("aged").alias("aged"), F.sum("diluted").alias("diluted"),
        F.sum("billed").alias("billed"), F.sum(F.when(c("place") <= 5, c("owed"))).alias("top"))
    measured = sellers.select(
        "borrower_id", "debtor_book_value", F.try_divide("aged", "debtor_book_value").alias("aged_receivables_90dpd_pct"),
        F.try_divide("top", "debtor_book_value").alias("top_5_debtor_concentration_pct"), F.try_divide("diluted", "billed").alias("dilution_pct"))
    return measured.join(eligible_receivables(measured), "borrower_id").select(
        c("borrower_id").alias("seller_borrower_id"), c("debtor_book_value").alias("debtor_book"),
        c("aged_receivables_90dpd_pct").alias("aged_share"), c("top_5_debtor_concentration_pct").alias("top_5_share"),
        c("dilution_pct").alias("dilution_share"), "borrowing_base_share", "borrowing_base")


def industry_canonicalise(spark, data_dir):
    """Every distinct raw industry spelling in the book (null as one row) with its canonical name."""
    raw = (_t(spark, data_dir, "fin_statements").select(F.col("industry").alias("raw_industry"))
           .unionByName(_t(spark, data_dir, "ledger_txns").select(F.col("industry").alias("raw_industry")))
           .unionByName(_t(spark, data_dir, "invoices").select(F.col("industry").alias("raw_industry")))
           .unionByName(_t(spark, data_dir, "industry_scores").select(F.col("industry_name").alias("raw_industry")))
           .distinct())
    return raw.select("raw_industry", canonical_industry(F.col("raw_industry")).alias("industry"))


def industry_score_scan(spark, data_dir):
    return score_scan(spark, data_dir)


def macro_enrich(spark, data_dir):
    return ref.macro_enrich(score_scan(spark, data_dir), _t(spark, data_dir, "industry_scores"))


def industry_overlay(spark, data_dir):
    return overlay(spark, data_dir)


def industry_profiles(spark, data_dir):
    return profiles(spark, data_dir).select(
        "industry", "industry_risk_score", "risk_level", "industry_overlay_source", "companies",
        "median_ebitda_margin", "median_current_ratio", "median_debt_to_ebitda", "account_count",
        "median_credit_cv", "median_cash_advance_rate", "invoices", "median_delay_days", "severe_late_rate",
        "dilution_rate", "top_customer_share")


def profile_join(stmts: DataFrame, prof: DataFrame) -> DataFrame:
    """Stamp statement rows with their industry's score, level and source labels (broadcast: nine rows)."""
    p = prof.select(F.col("industry").alias("canonical_industry"), "industry_risk_score", "risk_level",
                    "industry_overlay_source",
                    F.when(F.col("companies").isNotNull(), "listed_benchmarks").otherwise("not_available")
                    .alias("financial_benchmark_source"))
    return stmts.join(F.broadcast(p), "canonical_industry", "left")


def industry_profile_join(spark, data_dir):
    stmts = statements(spark, data_dir)
    known = bm.listed_companies(stmts)
    joined = profile_join(stmts, overlay(spark, data_dir).join(F.broadcast(known), "industry", "left"))
    return joined.select("borrower_id", "period", F.col("canonical_industry").alias("industry"),
                         "industry_risk_score", "risk_level", "industry_overlay_source", "financial_benchmark_source")


def fallback_join(borrowers: DataFrame, bench: DataFrame, prefix: str, cols: list[str]) -> DataFrame:
    """Attach one whole benchmark row per borrower: own industry, else All Industries, else the first row.

    The benchmark table has one row per industry, so it is broadcast; the two
    fallback rows are one-row tables cross-joined by broadcast.
    """
    payload = F.struct(F.col("industry").alias("bi"), *[F.col(c) for c in cols])
    own = bench.select(F.col("industry").alias("_k"), payload.alias("_own"))
    all_row = bench.where(F.col("industry") == ALL_INDUSTRIES).select(payload.alias("_all"))
    first_row = bench.agg(F.min_by(payload, F.col("industry")).alias("_first"))
    joined = (borrowers.join(F.broadcast(own), borrowers["industry"] == own["_k"], "left")
              .crossJoin(F.broadcast(first_row))
              .join(F.broadcast(all_row), F.lit(True), "left"))
    chosen = F.coalesce(F.col("_own"), F.col("_all"), F.col("_first"))
    level = (F.when(F.col("_own").isNotNull(), "industry").when(F.col("_all").isNotNull(), "all_industries")
             .when(F.col("_first").isNotNull(), "fallback"))
    return joined.select(*borrowers.columns, chosen.bi.alias(f"{prefix}_benchmark_industry"),
                         level.alias(f"{prefix}_match_level"), *[chosen[c].alias(c) for c in cols])


def borrower_fy0_industry(spark, data_dir, stmts: DataFrame | None = None) -> DataFrame:
    stmts = stmts if stmts is not None else statements(spark, data_dir)
    ids = _t(spark, data_dir, "fin_statements").select("borrower_id").distinct()
    fy0 = stmts.where(F.col("period") == "FY0").select("borrower_id",
                                                       F.col("canonical_industry").alias("industry"))
    return ids.join(fy0, "borrower_id", "left")


def benchmark_fallback_join(spark, data_dir, stmts: DataFrame | None = None):
    """One transaction and one invoice benchmark row per borrower; ``stmts`` reuses merged statements."""
    borrowers = borrower_fy0_industry(spark, data_dir, stmts)
    with_txn = fallback_join(borrowers, txn_benchmarks(spark, data_dir), "txn",
                             ["median_credit_cv", "median_cash_advance_rate"])
    with_inv = fallback_join(with_txn, inv_benchmarks(spark, data_dir), "inv",
                             ["median_delay_days", "severe_late_rate", "dilution_rate", "top_customer_share"])
    return with_inv.select("borrower_id", "industry", "txn_benchmark_industry", "txn_match_level",
                           "median_credit_cv", "median_cash_advance_rate", "inv_benchmark_industry",
                           "inv_match_level", "median_delay_days", "severe_late_rate", "dilution_rate",
                           "top_customer_share")


def scenario_table_scan(spark, data_dir):
    return ref.scenario_table_scan(_t(spark, data_dir, "downturn_overlays")).select(
        "scenario", "pd_multiplier", "lgd_multiplier", "ccf_multiplier", "property_value_haircut", "as_of_date",
        "updated_at")


def markets_or_none(spark, data_dir) -> DataFrame | None:
    return _t(spark, data_dir, "property_markets") if table_exists(spark, data_dir, "property_markets") else None


def reference_table_scan(spark, data_dir):
    return ref.reference_table_scan(spark, markets_or_none(spark, data_dir))


def property_segment_reference(spark, data_dir):
    markets = _t(spark, data_dir, "property_markets").dropDuplicates(["region", "property_segment"])
    region = markets.select("region", "property_segment", "region_group", "region_risk_score", "region_risk_band",
                            "as_of_date", F.concat_ws(" ", F.lit("region risk"), F.col("region_risk_band"))
                            .alias("note"))
    cycle = markets.select("region", "property_segment", "cycle_stage", "market_softness_score",
                           "market_softness_band", F.when(F.col("cycle_stage").isNotNull(), F.col("as_of_date"))
                           .alias("as_of_date"),
                           F.when(F.col("cycle_stage").isNotNull(),
                                  F.concat_ws(" ", F.lit("cycle"), F.col("cycle_stage"))).alias("note"))
    return ref.property_segment_reference(region, cycle)


def bureau_latest_report(spark, data_dir):
    return latest_bureau_report(_t(spark, data_dir, "bureau_reports"))


def scope_keyword_check(spark, data_dir, keywords=("property", "development", "subdivision", "land banking")):
    """Distinct borrowers whose facility type or purpose names each out-of-scope keyword (zeros kept)."""
    stm = _t(spark, data_dir, "fin_statements")
    hits = [F.max(F.coalesce(F.lower(F.col("facility_type")).contains(k), F.lit(False))
                  | F.coalesce(F.lower(F.col("purpose")).contains(k), F.lit(False))).alias(f"_k{i}")
            for i, k in enumerate(keywords)]
    per_borrower = stm.groupBy("borrower_id").agg(*hits)
    counts = per_borrower.agg(*[F.count_if(F.col(f"_k{i}")).alias(f"_c{i}") for i in range(len(keywords))])
    stack = F.expr("stack({}, {})".format(len(keywords), ", ".join(f"'{k}', _c{i}" for i, k in enumerate(keywords))))
    return counts.select(stack.alias("keyword", "borrowers"))


def source_provenance(spark, data_dir):
    """One audit row per input table: status, rows read, rows kept by its ingest rule.

    Within a shared run the kept rows are those of the tables it has stored;
    nothing is ingested a second time.
    """
    rows = []
    for name in SCHEMAS:
        if not table_exists(spark, data_dir, name):
            rows.append(spark.createDataFrame([(name, None, None)], "dataset string, rows_read bigint, "
                                                                    "rows_kept bigint"))
            continue
        raw = _t(spark, data_dir, name)
        if name == "ledger_txns":
            kept = clean_ledger(spark, data_dir, read_often=False)
        elif name == "invoices":
            kept = clean_invoices(spark, data_dir, read_often=False)
        elif name == "fin_statements":
            kept = statements(spark, data_dir, read_often=False)
        elif name == "industry_scores":
            kept = ref.industry_score_scan(raw)
        elif name == "downturn_overlays":
            kept = ref.clean_scenarios(raw)
        elif name == "bank_months":
            kept = raw.distinct()
        else:
            kept = None
        read_n = raw.agg(F.count(F.lit(1)).alias("rows_read"))
        if kept is None:
            part = read_n.select(F.lit(name).alias("dataset"), "rows_read", F.col("rows_read").alias("rows_kept"))
        else:
            part = read_n.crossJoin(kept.agg(F.count(F.lit(1)).alias("rows_kept"))).select(
                F.lit(name).alias("dataset"), "rows_read", "rows_kept")
        rows.append(part)
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    status = (F.when(F.col("rows_read").isNull(), "not_provided").when(F.col("rows_kept") > 0, "loaded")
              .otherwise("skipped"))
    return out.select("dataset", status.alias("status"), "rows_read", "rows_kept")


BENCHMARKS = {  # ready-made table -> (job over raw records, its columns)
    "listed_benchmarks": (listed, ("companies", *(f"median_{m}" for m in bm.LISTED_MEASURES))),
    "transaction_benchmarks": (txn_benchmarks, ("account_count", "transaction_record_count", *bm.TXN_BENCHMARK_COLUMNS)),
    "invoice_benchmarks": (inv_benchmarks, ("invoices", "customers", "median_amount", "median_delay_days", "late_rate",
                                            "severe_late_rate", "dilution_rate", "top_customer_share")),
}


def ready_benchmarks(spark: SparkSession, folder: str, name: str) -> DataFrame | None:
    """The ready-made benchmark table ``name`` by canonical industry, or None if there is no usable one.

    It is usable if it has an industry column and a row whose industry is known;
    unknown industries are dropped and "All Industries" is kept.
    """
    if not table_exists(spark, folder, name):
        return None
    ready = spark.read.parquet(table_path(folder, name))
    if "industry" not in ready.columns:
        return None
    industry = F.when(F.trim(F.col("industry")) == ALL_INDUSTRIES, F.lit(ALL_INDUSTRIES)).otherwise(
        canonical_industry(F.col("industry")))
    ready = ready.withColumn("industry", industry).where(F.col("industry").isNotNull())
    return None if ready.isEmpty() else ready


def precomputed_benchmark_scan(spark, data_dir, precomputed_dir: str | None = None) -> DataFrame:
    """Company, transaction and invoice benchmarks, each from its ready-made table if usable, else from raw records.

    One row per benchmark, industry and measure; ``benchmark_source`` says which
    path was taken. A measure that a ready-made table lacks is null.
    """
    parts = []
    for name, (from_records, columns) in BENCHMARKS.items():
        ready = ready_benchmarks(spark, precomputed_dir or data_dir, name)
        table = from_records(spark, data_dir) if ready is None else ready
        measures = [(F.col(c) if c in table.columns else F.lit(None)).cast("double").alias(c) for c in columns]
        long = table.select("industry", *measures).unpivot(["industry"], list(columns), "measure", "value")
        parts.append(long.select(F.lit(name).alias("benchmark"), "industry", "measure", "value",
                                 F.lit("raw_records" if ready is None else "precomputed").alias("benchmark_source")))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# --- plain SQL statements of the ingest results ---------------------------------
# Written directly from the rules above for DuckDB over the raw tables (each
# registered as a view under its name); the tests compare the Spark jobs with them.

def _sql_clean_industry(c: str) -> str:
    return (f"trim(regexp_replace(regexp_replace(replace(lower({c}), '&', ' and '), '[-/,]', ' ', 'g'), "
            r"'[\s\p{Z}\x{85}\x{0B}\x{1C}-\x{1F}]+', ' ', 'g'))")


# The nine canonical industries and the accepted aliases, as (spelling, canonical name).
_SQL_CANON = (
    "canon AS (SELECT " + _sql_clean_industry("spelling") + " AS k, canonical FROM (VALUES "
    "('Accommodation and Food Services', 'Accommodation and Food Services'), "
    "('Agriculture, Forestry and Fishing', 'Agriculture, Forestry and Fishing'), "
    "('Construction - Trade Services', 'Construction - Trade Services'), "
    "('Health Care and Social Assistance', 'Health Care and Social Assistance'), "
    "('Manufacturing', 'Manufacturing'), "
    "('Professional, Scientific and Technical Services', 'Professional, Scientific and Technical Services'), "
    "('Retail Trade', 'Retail Trade'), "
    "('Transport, Postal and Warehousing', 'Transport, Postal and Warehousing'), "
    "('Wholesale Trade', 'Wholesale Trade'), "
    "('construction', 'Construction - Trade Services'), "
    "('construction engineering and mining', 'Construction - Trade Services'), "
    "('health care', 'Health Care and Social Assistance'), "
    "('retail', 'Retail Trade'), "
    "('transport and logistics', 'Transport, Postal and Warehousing'), "
    "('transport logistics', 'Transport, Postal and Warehousing'), "
    "('wholesale and distribution', 'Wholesale Trade')) t(spelling, canonical))")


def _sql_has(c: str, words: tuple[str, ...]) -> str:
    return "coalesce(" + " OR ".join(f"contains(lower({c}), '{w}')" for w in words) + ", false)"


INDUSTRY_CANONICALISE_SQL = f"""
WITH {_SQL_CANON},
raw AS (SELECT industry AS raw_industry FROM fin_statements UNION SELECT industry FROM ledger_txns
        UNION SELECT industry FROM invoices UNION SELECT industry_name FROM industry_scores)
SELECT raw_industry, canon.canonical AS industry
FROM raw LEFT JOIN canon ON canon.k = {_sql_clean_industry("raw.raw_industry")}
"""

_SQL_LEDGER_BODY = f"""
lines AS (SELECT DISTINCT * FROM ledger_txns),
parsed AS (
  SELECT *, trim(transaction_date) AS td, trim(amount) AS ta, lower(direction) AS d FROM lines),
checked AS (
  SELECT *,
    CASE WHEN regexp_full_match(td, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}')
           THEN try_strptime(td, '%Y-%m-%d %H:%M:%S')
         WHEN regexp_full_match(td, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN try_strptime(td, '%Y-%m-%d') END AS tt,
    coalesce(regexp_full_match(ta, '[+-]?\\d+(\\.\\d+)?'), false) AS amount_ok
  FROM parsed),
clean AS (
  SELECT txn_id, coalesce(account_id, 'portfolio_proxy') AS account_id, tt AS txn_time,
    CASE WHEN {_sql_has("d", ("debit", "dr", "withdrawal", "purchase", "outflow", "payment made"))}
           THEN -abs(CAST(ta AS DOUBLE))
         WHEN {_sql_has("d", ("credit", "cr", "deposit", "inflow", "payment received"))}
           THEN abs(CAST(ta AS DOUBLE))
         ELSE CAST(ta AS DOUBLE) END AS amount,
    {_sql_has("status", ("declin", "fail", "reject", "reverse"))} AS failed,
    {_sql_has("category", ("cash advance", "atm", "cash withdrawal", "cashout"))} AS cash_advance,
    coalesce(canon.canonical, 'All Industries') AS industry, balance, posted_at, source_file
  FROM checked LEFT JOIN canon ON canon.k = {_sql_clean_industry("checked.industry")}
  WHERE tt IS NOT NULL AND amount_ok),
nobal AS (SELECT source_file FROM clean GROUP BY source_file HAVING count(balance) = 0),
with_balance AS (
  SELECT clean.*,
    CASE WHEN source_file IN (SELECT source_file FROM nobal)
           THEN sum(amount) OVER (PARTITION BY source_file, account_id ORDER BY txn_time, txn_id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         ELSE balance END AS running_balance
  FROM clean),
monthly AS (
  SELECT industry, account_id, strftime(txn_time, '%Y-%m') AS month,
    sum(greatest(amount, 0)) AS credits, sum(greatest(-amount, 0)) AS debits,
    sum(greatest(amount, 0)) - sum(greatest(-amount, 0)) AS net_cash,
    count(*) FILTER (WHERE failed) AS failed_events, count(*) FILTER (WHERE cash_advance) AS cash_advances,
    count(*) AS txn_count, avg(running_balance) AS mean_balance
  FROM with_balance GROUP BY ALL)
"""

_SQL_LEDGER_CTE = _SQL_CANON + ",\n" + _SQL_LEDGER_BODY

LEDGER_INGEST_SQL = f"""
WITH {_SQL_LEDGER_CTE}
SELECT txn_id, account_id, txn_time, amount, greatest(amount, 0) AS credit, greatest(-amount, 0) AS debit,
  failed, cash_advance, industry, balance, posted_at, source_file
FROM clean
"""

RUNNING_BALANCE_SQL = f"""
WITH {_SQL_LEDGER_CTE}
SELECT txn_id, source_file, account_id, txn_time, running_balance FROM with_balance
"""

ACCOUNT_MONTHLY_CASHFLOW_SQL = f"""
WITH {_SQL_LEDGER_CTE}
SELECT * FROM monthly
"""

ACCOUNT_CONDUCT_SQL = f"""
WITH {_SQL_LEDGER_CTE}
SELECT industry, account_id, count(*) AS months, avg(credits) AS mean_monthly_credits,
  avg(debits) AS mean_monthly_debits, count(*) FILTER (WHERE net_cash < 0) AS negative_net_months,
  count(*) FILTER (WHERE failed_events > 0) / count(*) AS failed_month_share,
  count(*) FILTER (WHERE cash_advances > 0) / count(*) AS cash_advance_month_share,
  CASE WHEN avg(credits) = 0 THEN 0.0 ELSE stddev_pop(credits) / avg(credits) END AS credit_cv
FROM monthly GROUP BY industry, account_id
"""

_SQL_INVOICE_BODY = f"""
versions AS (SELECT DISTINCT * FROM invoices),
counted AS (SELECT *, count(*) OVER (PARTITION BY invoice_id) AS versions,
                   row_number() OVER (PARTITION BY invoice_id ORDER BY updated_at DESC) AS rn FROM versions),
latest AS (SELECT * FROM counted WHERE rn = 1),
typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(trim(due_date), '\\d{{4}}-\\d{{2}}-\\d{{2}}')
         THEN CAST(try_strptime(trim(due_date), '%Y-%m-%d') AS DATE) END AS due,
    CASE WHEN regexp_full_match(trim(payment_date), '\\d{{4}}-\\d{{2}}-\\d{{2}}')
         THEN CAST(try_strptime(trim(payment_date), '%Y-%m-%d') AS DATE) END AS paid
  FROM latest),
kept AS (
  SELECT invoice_id, seller_borrower_id, coalesce(customer_id, 'portfolio_proxy') AS customer_id, invoice_amount,
    due AS due_date, paid AS payment_date, status,
    CAST(coalesce(paid - due, 0) AS INTEGER) AS delay_days,
    {_sql_has("status", ("credit", "revers", "cancel", "adjust"))}
      OR {_sql_has("type", ("credit", "adjust", "return"))} AS dilution,
    coalesce(canon.canonical, 'All Industries') AS industry, versions, updated_at
  FROM typed LEFT JOIN canon ON canon.k = {_sql_clean_industry("typed.industry")}
  WHERE invoice_amount IS NOT NULL AND due IS NOT NULL)
"""

SQL_INVOICE_CTE = _SQL_CANON + ",\n" + _SQL_INVOICE_BODY

INVOICE_INGEST_SQL = f"""
WITH {SQL_INVOICE_CTE}
SELECT invoice_id, seller_borrower_id, customer_id, invoice_amount, due_date, payment_date, status, delay_days,
  delay_days > 0 AS late, delay_days > 90 AS severe, dilution, industry, versions, updated_at
FROM kept
"""

CUSTOMER_CONCENTRATION_SQL = f"""
WITH {SQL_INVOICE_CTE},
per_customer AS (SELECT industry, customer_id, sum(invoice_amount) AS v FROM kept GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY industry ORDER BY v DESC, customer_id) AS rn,
                  sum(v) OVER (PARTITION BY industry) AS total_value FROM per_customer)
SELECT industry, total_value, customer_id AS top_customer,
  CASE WHEN total_value = 0 THEN NULL ELSE v / total_value END AS top_customer_share
FROM ranked WHERE rn = 1
"""

STATEMENT_INGEST_SQL = f"""
WITH {_SQL_CANON},
ranked AS (SELECT *, count(*) OVER (PARTITION BY borrower_id, period) AS versions,
                  row_number() OVER (PARTITION BY borrower_id, period ORDER BY received_at DESC, statement_id DESC)
                    AS rn FROM fin_statements)
SELECT borrower_id, period, statement_id, fiscal_year, received_at, canon.canonical AS canonical_industry, versions
FROM ranked LEFT JOIN canon ON canon.k = {_sql_clean_industry("ranked.industry")}
WHERE rn = 1
"""


def sql_truthy_text(c: str) -> str:
    t = f"lower(trim({c}))"
    return (f"coalesce({t} IN ('1', 'true', 'yes', 'y') OR "
            f"coalesce(abs(trunc(try_cast({t} AS DOUBLE))) >= 1 AND NOT isnan(try_cast({t} AS DOUBLE)), false), "
            f"false)")


BUREAU_LATEST_REPORT_SQL = f"""
WITH ranked AS (
  SELECT *, count(*) OVER (PARTITION BY borrower_id) AS reports,
         row_number() OVER (PARTITION BY borrower_id ORDER BY pulled_at DESC, report_id DESC) AS rn
  FROM bureau_reports)
SELECT borrower_id, report_id, pulled_at, bureau_score, commercial_defaults_24m, recent_credit_inquiries_6m,
  days_beyond_terms_avg, {sql_truthy_text("tax_arrears_flag")} AS tax_arrears,
  {sql_truthy_text("writs_judgements_flag")} AS writs_judgements,
  {sql_truthy_text("external_administration_flag")} AS external_administration,
  {sql_truthy_text("director_adverse_history_flag")} AS director_adverse_history,
  coalesce(tax_arrears_flag = 'No', false) AS tax_arrears_clear, reports
FROM ranked WHERE rn = 1
"""

SCENARIO_TABLE_SCAN_SQL = """
SELECT scenario, pd_multiplier, lgd_multiplier, ccf_multiplier, property_value_haircut, as_of_date, updated_at
FROM (SELECT lower(trim(scenario)) AS scenario, pd_multiplier, lgd_multiplier, ccf_multiplier,
             property_value_haircut, as_of_date, updated_at,
             row_number() OVER (PARTITION BY lower(trim(scenario)) ORDER BY updated_at DESC, scenario DESC) AS rn
      FROM downturn_overlays WHERE pd_multiplier IS NOT NULL)
WHERE rn = 1
"""

_SQL_SCORE_SCAN_BODY = f"""
named AS (SELECT canon.canonical AS industry, s.*
          FROM industry_scores s LEFT JOIN canon ON canon.k = {_sql_clean_industry("s.industry_name")}),
scan AS (
  SELECT industry, classification_score, macro_score, industry_risk_score,
    CASE WHEN risk_level IS NOT NULL THEN trim(risk_level)
         WHEN industry_risk_score <= 2 THEN 'Low' WHEN industry_risk_score <= 2.75 THEN 'Medium'
         WHEN industry_risk_score <= 3.5 THEN 'Elevated' ELSE 'High' END AS risk_level,
    ebitda_margin_pct_latest, employment_yoy_growth_pct, demand_yoy_growth_pct, cash_rate_pct, updated_at
  FROM (SELECT *, row_number() OVER (PARTITION BY industry ORDER BY updated_at DESC, industry_name DESC) AS rn
        FROM named WHERE industry IS NOT NULL AND industry_risk_score IS NOT NULL)
  WHERE rn = 1)
"""

_SQL_SCORE_SCAN_CTE = _SQL_CANON + ",\n" + _SQL_SCORE_SCAN_BODY

INDUSTRY_SCORE_SCAN_SQL = f"""
WITH {_SQL_SCORE_SCAN_CTE}
SELECT * FROM scan
"""


def _sql_macro_fill(c: str) -> str:
    return (f"coalesce(scan.{c}, "
            f"(SELECT n.{c} FROM named n WHERE n.industry = scan.industry AND n.{c} IS NOT NULL "
            f"ORDER BY n.updated_at DESC LIMIT 1), "
            f"(SELECT s.{c} FROM industry_scores s WHERE s.{c} IS NOT NULL ORDER BY s.updated_at LIMIT 1)) AS {c}")


MACRO_ENRICH_SQL = f"""
WITH {_SQL_SCORE_SCAN_CTE}
SELECT industry, {_sql_macro_fill("macro_score")}, {_sql_macro_fill("employment_yoy_growth_pct")},
  {_sql_macro_fill("demand_yoy_growth_pct")}, {_sql_macro_fill("cash_rate_pct")}
FROM scan
"""

# Built-in industry overlay: classification, macro and final score with the risk level, per canonical industry.
INDUSTRY_OVERLAY_SQL = f"""
WITH {_SQL_SCORE_SCAN_CTE},
defaults(industry, classification_score, macro_score, industry_risk_score, risk_level) AS (VALUES
  ('Agriculture, Forestry and Fishing', 3.75, 3.20, 3.09, 'Elevated'),
  ('Manufacturing', 3.75, 3.20, 3.09, 'Elevated'),
  ('Retail Trade', 3.25, 3.20, 2.91, 'Medium'),
  ('Wholesale Trade', 3.25, 3.20, 2.91, 'Medium'),
  ('Accommodation and Food Services', 2.75, 2.60, 2.56, 'Medium'),
  ('Construction - Trade Services', 2.75, 2.60, 2.56, 'Medium'),
  ('Health Care and Social Assistance', 1.75, 2.80, 2.27, 'Medium'),
  ('Professional, Scientific and Technical Services', 2.00, 2.40, 2.24, 'Medium'),
  ('Transport, Postal and Warehousing', 2.25, 2.00, 2.20, 'Medium'))
SELECT d.industry,
  CAST(coalesce(s.classification_score, d.classification_score) AS DOUBLE) AS classification_score,
  CAST(coalesce(s.macro_score, d.macro_score) AS DOUBLE) AS macro_score,
  CAST(coalesce(s.industry_risk_score, d.industry_risk_score) AS DOUBLE) AS industry_risk_score,
  coalesce(s.risk_level, d.risk_level) AS risk_level,
  CASE WHEN s.industry IS NULL THEN 'default' ELSE 'upstream' END AS industry_overlay_source
FROM defaults d LEFT JOIN scan s USING (industry)
"""

TRANSACTION_BENCHMARKS_SQL = f"""
WITH {_SQL_LEDGER_CTE},
conduct AS (
  SELECT industry, account_id, avg(credits) AS mean_monthly_credits, avg(debits) AS mean_monthly_debits,
    count(*) FILTER (WHERE net_cash < 0) AS negative_net_months,
    count(*) FILTER (WHERE failed_events > 0) / count(*) AS failed_month_share,
    count(*) FILTER (WHERE cash_advances > 0) / count(*) AS cash_advance_month_share,
    CASE WHEN avg(credits) = 0 THEN 0.0 ELSE stddev_pop(credits) / avg(credits) END AS credit_cv
  FROM monthly GROUP BY industry, account_id)
SELECT industry, count(*) AS account_count, count(*) AS transaction_record_count,
  median(mean_monthly_credits) AS median_monthly_credits, median(mean_monthly_debits) AS median_monthly_debits,
  median(CAST(negative_net_months AS DOUBLE)) AS median_negative_net_months,
  median(failed_month_share) AS median_failed_month_share,
  median(cash_advance_month_share) AS median_cash_advance_rate, median(credit_cv) AS median_credit_cv
FROM conduct GROUP BY industry
"""

INVOICE_BENCHMARKS_SQL = f"""
WITH {SQL_INVOICE_CTE},
per_customer AS (SELECT industry, customer_id, sum(invoice_amount) AS v FROM kept GROUP BY ALL),
top AS (SELECT industry, CASE WHEN sum(v) = 0 THEN NULL ELSE max(v) / sum(v) END AS top_customer_share
        FROM per_customer GROUP BY industry)
SELECT industry, count(*) AS invoices, count(DISTINCT customer_id) AS customers,
  median(invoice_amount) AS median_amount, median(CAST(delay_days AS DOUBLE)) AS median_delay_days,
  avg(CASE WHEN delay_days > 0 THEN 1.0 ELSE 0.0 END) AS late_rate,
  avg(CASE WHEN delay_days > 90 THEN 1.0 ELSE 0.0 END) AS severe_late_rate,
  avg(CASE WHEN dilution THEN 1.0 ELSE 0.0 END) AS dilution_rate,
  any_value(top.top_customer_share) AS top_customer_share
FROM kept JOIN top USING (industry) GROUP BY industry
"""

APPROX_INVOICE_CUSTOMER_COUNTS_SQL = f"""
WITH {SQL_INVOICE_CTE}
SELECT industry, seller_borrower_id, count(*) AS invoices, CAST(count(DISTINCT customer_id) AS DOUBLE)
  AS approx_customers
FROM kept GROUP BY industry, seller_borrower_id
"""

LISTED_BENCHMARKS_SQL = f"""
WITH {_SQL_CANON},
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY borrower_id, period
                                                       ORDER BY received_at DESC, statement_id DESC) AS rn
                          FROM fin_statements) WHERE rn = 1),
kept AS (SELECT canon.canonical AS industry, latest.*
         FROM latest JOIN canon ON canon.k = {_sql_clean_industry("latest.industry")}
         WHERE revenue IS NOT NULL)
SELECT industry, count(DISTINCT borrower_id) AS companies, median(revenue) AS median_revenue,
  median(ebitda / nullif(revenue, 0)) AS median_ebitda_margin,
  median(operating_cash_flow / nullif(revenue, 0)) AS median_ocf_margin,
  median(current_assets / nullif(current_liabilities, 0)) AS median_current_ratio,
  median(total_debt / nullif(ebitda, 0)) AS median_debt_to_ebitda
FROM kept GROUP BY industry
"""

SCOPE_KEYWORD_CHECK_SQL = """
WITH keywords(keyword) AS (VALUES ('property'), ('development'), ('subdivision'), ('land banking'))
SELECT k.keyword,
  count(DISTINCT CASE WHEN contains(lower(s.facility_type), k.keyword) OR contains(lower(s.purpose), k.keyword)
                      THEN s.borrower_id END) AS borrowers
FROM keywords k CROSS JOIN fin_statements s GROUP BY k.keyword
"""

# Composable pieces for the statements that join several benchmark tables.
_SQL_TXN_BENCH = """
conduct AS (
  SELECT industry, account_id, avg(credits) AS mean_monthly_credits,
    count(*) FILTER (WHERE cash_advances > 0) / count(*) AS cash_advance_month_share,
    CASE WHEN avg(credits) = 0 THEN 0.0 ELSE stddev_pop(credits) / avg(credits) END AS credit_cv
  FROM monthly GROUP BY industry, account_id),
txn_bench AS (
  SELECT industry, count(*) AS account_count, median(credit_cv) AS median_credit_cv,
    median(cash_advance_month_share) AS median_cash_advance_rate
  FROM conduct GROUP BY industry)
"""

_SQL_INV_BENCH = """
inv_customer AS (SELECT industry, customer_id, sum(invoice_amount) AS v FROM kept GROUP BY ALL),
inv_top AS (SELECT industry, CASE WHEN sum(v) = 0 THEN NULL ELSE max(v) / sum(v) END AS top_customer_share
            FROM inv_customer GROUP BY industry),
inv_bench AS (
  SELECT industry, count(*) AS invoices, median(CAST(delay_days AS DOUBLE)) AS median_delay_days,
    avg(CASE WHEN delay_days > 90 THEN 1.0 ELSE 0.0 END) AS severe_late_rate,
    avg(CASE WHEN dilution THEN 1.0 ELSE 0.0 END) AS dilution_rate,
    any_value(inv_top.top_customer_share) AS top_customer_share
  FROM kept JOIN inv_top USING (industry) GROUP BY industry)
"""

_SQL_STATEMENTS = f"""
merged AS (
  SELECT canon.canonical AS canonical_industry, m.*
  FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY borrower_id, period
                                                    ORDER BY received_at DESC, statement_id DESC) AS rn
                       FROM fin_statements) WHERE rn = 1) m
  LEFT JOIN canon ON canon.k = {_sql_clean_industry("m.industry")}),
listed AS (
  SELECT canonical_industry AS industry, count(DISTINCT borrower_id) AS companies,
    median(ebitda / nullif(revenue, 0)) AS median_ebitda_margin,
    median(current_assets / nullif(current_liabilities, 0)) AS median_current_ratio,
    median(total_debt / nullif(ebitda, 0)) AS median_debt_to_ebitda
  FROM merged WHERE canonical_industry IS NOT NULL AND revenue IS NOT NULL GROUP BY canonical_industry)
"""

# Built-in industry overlay: classification, macro and final score with the risk level, per canonical industry.
_SQL_OVERLAY = """
defaults(industry, classification_score, macro_score, industry_risk_score, risk_level) AS (VALUES
  ('Agriculture, Forestry and Fishing', 3.75, 3.20, 3.09, 'Elevated'),
  ('Manufacturing', 3.75, 3.20, 3.09, 'Elevated'),
  ('Retail Trade', 3.25, 3.20, 2.91, 'Medium'),
  ('Wholesale Trade', 3.25, 3.20, 2.91, 'Medium'),
  ('Accommodation and Food Services', 2.75, 2.60, 2.56, 'Medium'),
  ('Construction - Trade Services', 2.75, 2.60, 2.56, 'Medium'),
  ('Health Care and Social Assistance', 1.75, 2.80, 2.27, 'Medium'),
  ('Professional, Scientific and Technical Services', 2.00, 2.40, 2.24, 'Medium'),
  ('Transport, Postal and Warehousing', 2.25, 2.00, 2.20, 'Medium')),
overlay AS (
  SELECT d.industry, CAST(coalesce(s.industry_risk_score, d.industry_risk_score) AS DOUBLE) AS industry_risk_score,
    coalesce(s.risk_level, d.risk_level) AS risk_level,
    CASE WHEN s.industry IS NULL THEN 'default' ELSE 'upstream' END AS industry_overlay_source
  FROM defaults d LEFT JOIN scan s USING (industry))
"""

_SQL_PROFILES = f"""
{_SQL_CANON},
{_SQL_LEDGER_BODY},
{_SQL_TXN_BENCH},
{_SQL_INVOICE_BODY},
{_SQL_INV_BENCH},
{_SQL_SCORE_SCAN_BODY},
{_SQL_OVERLAY},
{_SQL_STATEMENTS},
profiles AS (
  SELECT o.industry, o.industry_risk_score, o.risk_level, o.industry_overlay_source, l.companies,
    l.median_ebitda_margin, l.median_current_ratio, l.median_debt_to_ebitda, t.account_count, t.median_credit_cv,
    t.median_cash_advance_rate, i.invoices, i.median_delay_days, i.severe_late_rate, i.dilution_rate,
    i.top_customer_share
  FROM overlay o LEFT JOIN listed l USING (industry) LEFT JOIN txn_bench t USING (industry)
  LEFT JOIN inv_bench i USING (industry))
"""

INDUSTRY_PROFILES_SQL = f"""
WITH {_SQL_PROFILES}
SELECT * FROM profiles
"""

INDUSTRY_PROFILE_JOIN_SQL = f"""
WITH {_SQL_PROFILES}
SELECT m.borrower_id, m.period, m.canonical_industry AS industry, p.industry_risk_score, p.risk_level,
  p.industry_overlay_source,
  CASE WHEN p.industry IS NULL THEN NULL WHEN p.companies IS NOT NULL THEN 'listed_benchmarks'
       ELSE 'not_available' END AS financial_benchmark_source
FROM merged m LEFT JOIN profiles p ON p.industry = m.canonical_industry
"""


def _sql_pick(bench: str, prefix: str, cols: tuple[str, ...]) -> str:
    """Columns of the chosen benchmark row: own industry, else All Industries, else the smallest industry."""
    pick = (f"CASE WHEN own_{prefix}.industry IS NOT NULL THEN own_{prefix}.{{c}} "
            f"WHEN all_{prefix}.industry IS NOT NULL THEN all_{prefix}.{{c}} ELSE first_{prefix}.{{c}} END")
    level = (f"CASE WHEN own_{prefix}.industry IS NOT NULL THEN 'industry' "
             f"WHEN all_{prefix}.industry IS NOT NULL THEN 'all_industries' ELSE 'fallback' END")
    return ", ".join([pick.format(c="industry") + f" AS {prefix}_benchmark_industry",
                      level + f" AS {prefix}_match_level",
                      *[pick.format(c=c) + f" AS {c}" for c in cols]])


BENCHMARK_FALLBACK_JOIN_SQL = f"""
WITH {_SQL_PROFILES},
borrowers AS (
  SELECT b.borrower_id, m.canonical_industry AS industry
  FROM (SELECT DISTINCT borrower_id FROM fin_statements) b
  LEFT JOIN merged m ON m.borrower_id = b.borrower_id AND m.period = 'FY0')
SELECT b.borrower_id, b.industry,
  {_sql_pick("txn_bench", "txn", ("median_credit_cv", "median_cash_advance_rate"))},
  {_sql_pick("inv_bench", "inv", ("median_delay_days", "severe_late_rate", "dilution_rate", "top_customer_share"))}
FROM borrowers b
LEFT JOIN txn_bench own_txn ON own_txn.industry = b.industry
LEFT JOIN (SELECT * FROM txn_bench WHERE industry = 'All Industries') all_txn ON true
LEFT JOIN (SELECT * FROM txn_bench ORDER BY industry LIMIT 1) first_txn ON true
LEFT JOIN inv_bench own_inv ON own_inv.industry = b.industry
LEFT JOIN (SELECT * FROM inv_bench WHERE industry = 'All Industries') all_inv ON true
LEFT JOIN (SELECT * FROM inv_bench ORDER BY industry LIMIT 1) first_inv ON true
"""

_SQL_PROVENANCE_COUNTS = """
SELECT 'fin_statements' AS dataset, (SELECT count(*) FROM fin_statements) AS rows_read,
  (SELECT count(*) FROM merged) AS rows_kept
UNION ALL SELECT 'bureau_reports', (SELECT count(*) FROM bureau_reports), (SELECT count(*) FROM bureau_reports)
UNION ALL SELECT 'bank_months', (SELECT count(*) FROM bank_months),
  (SELECT count(*) FROM (SELECT DISTINCT * FROM bank_months))
UNION ALL SELECT 'underwriting', (SELECT count(*) FROM underwriting), (SELECT count(*) FROM underwriting)
UNION ALL SELECT 'ledger_txns', (SELECT count(*) FROM ledger_txns), (SELECT count(*) FROM clean)
UNION ALL SELECT 'invoices', (SELECT count(*) FROM invoices), (SELECT count(*) FROM kept)
UNION ALL SELECT 'property_loans', (SELECT count(*) FROM property_loans), (SELECT count(*) FROM property_loans)
UNION ALL SELECT 'facility_book', (SELECT count(*) FROM facility_book), (SELECT count(*) FROM facility_book)
UNION ALL SELECT 'default_flags', (SELECT count(*) FROM default_flags), (SELECT count(*) FROM default_flags)
UNION ALL SELECT 'industry_scores', (SELECT count(*) FROM industry_scores), (SELECT count(*) FROM scan)
UNION ALL SELECT 'downturn_overlays', (SELECT count(*) FROM downturn_overlays),
  (SELECT count(DISTINCT lower(trim(scenario))) FROM downturn_overlays WHERE pd_multiplier IS NOT NULL)
UNION ALL SELECT 'property_markets', (SELECT count(*) FROM property_markets), (SELECT count(*) FROM property_markets)
"""

SOURCE_PROVENANCE_SQL = f"""
WITH {_SQL_CANON},
{_SQL_LEDGER_BODY},
{_SQL_INVOICE_BODY},
{_SQL_SCORE_SCAN_BODY},
{_SQL_STATEMENTS},
counts AS ({_SQL_PROVENANCE_COUNTS})
SELECT dataset, CASE WHEN rows_kept > 0 THEN 'loaded' ELSE 'skipped' END AS status, rows_read, rows_kept
FROM counts
"""

REFERENCE_TABLE_SCAN_SQL = """
SELECT region, property_segment, region_group, region_risk_score, region_risk_band, cycle_stage,
  market_softness_score, market_softness_band, 'upstream' AS source
FROM property_markets
"""


RECEIVABLES_BORROWING_BASE_SQL = f"""
WITH {SQL_INVOICE_CTE},
owing AS (SELECT *, invoice_amount > 0 AND payment_date IS NULL AND NOT dilution
            AND coalesce(lower(status) NOT LIKE '%written off%', true) AS is_open FROM kept),
per_customer AS (SELECT seller_borrower_id, customer_id, sum(invoice_amount) AS v FROM owing WHERE is_open GROUP BY ALL),
top AS (SELECT seller_borrower_id, sum(v) AS v FROM (SELECT *, row_number() OVER (PARTITION BY seller_borrower_id ORDER BY v DESC) AS rn
          FROM per_customer) WHERE rn <= 5 GROUP BY 1),
seller AS (SELECT seller_borrower_id, coalesce(sum(invoice_amount) FILTER (is_open), 0) AS debtor_book,
    coalesce(sum(invoice_amount) FILTER (is_open AND DATE '2025-06-30' - CAST(due_date AS DATE) > 90), 0) AS aged,
    coalesce(sum(abs(invoice_amount)) FILTER (dilution), 0) AS diluted, sum(abs(invoice_amount)) AS billed
  FROM owing GROUP BY 1),
shares AS (SELECT seller_borrower_id, debtor_book, aged / nullif(debtor_book, 0) AS aged_share, top.v / nullif(debtor_book, 0) AS top_5_share,
    diluted / nullif(billed, 0) AS dilution_share FROM seller LEFT JOIN top USING (seller_borrower_id)),
based AS (SELECT *, CASE WHEN aged_share IS NOT NULL AND dilution_share IS NOT NULL THEN
    least(greatest(0.88 - 0.20 * top_5_share - 0.45 * aged_share - 0.30 * dilution_share, 0.35), 0.92) END AS borrowing_base_share FROM shares)
SELECT *, borrowing_base_share * debtor_book AS borrowing_base FROM based
"""
