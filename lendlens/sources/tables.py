"""Declared schemas and readers for the lending-book tables.

Every table is read with a declared schema so that a scan never infers types,
and so that Catalyst can prune columns and push filters into the Parquet
reader. Callers pass the folder that holds ``<name>.parquet``; the library
never assumes where data lives.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

L, D, S, TS = T.LongType(), T.DoubleType(), T.StringType(), T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


_FIN_AMOUNTS = ("revenue ebitda ebit npat operating_cash_flow cash debtors inventory current_assets "
                "current_liabilities total_assets total_debt interest_expense scheduled_principal capex "
                "dividends lease_expense tax_expense share_capital net_worth intangibles").split()

SCHEMAS: dict[str, T.StructType] = {
    "fin_statements": _schema(
        ("statement_id", L), ("borrower_id", L), ("borrower_name", S), ("industry", S), ("period", S),
        ("fiscal_year", L), ("received_at", TS), ("years_trading", L), ("gst_registered_years", L),
        ("product_family", S), ("facility_type", S), ("funding_type", S), ("purpose", S),
        ("security_type", S), ("loan_term_months", L), ("requested_limit", D),
        *[(a, D) for a in _FIN_AMOUNTS]),
    "bureau_reports": _schema(
        ("report_id", L), ("borrower_id", L), ("borrower_name", S), ("bureau_provider", S),
        ("pulled_at", TS), ("bureau_score", D), ("commercial_defaults_24m", L),
        ("recent_credit_inquiries_6m", L), ("days_beyond_terms_avg", D), ("tax_arrears_flag", S),
        ("writs_judgements_flag", S), ("external_administration_flag", S),
        ("director_adverse_history_flag", S)),
    "bank_months": _schema(
        ("borrower_id", L), ("borrower_name", S), ("month_index", L), ("statement_month", S),
        ("monthly_credits", D), ("monthly_debits", D), ("net_cash_movement", D), ("end_balance", D),
        ("overdraft_limit", D), ("utilisation_pct", D), ("unpaid_direct_debits", L), ("nsf_count", L)),
    "underwriting": _schema(
        ("borrower_id", L), ("facility_type", S), ("accounting_software_months", L),
        ("linked_bank_account_months", L), ("bas_lodgement_days_avg", D),
        *[(c, D) for c in (
            "clean_down_days_12m peak_limit_utilisation_pct excess_days_12m debtor_book_value "
            "eligible_receivables_pct aged_receivables_90dpd_pct top_5_debtor_concentration_pct dilution_pct "
            "card_utilisation_avg_pct card_cash_advance_pct card_days_past_due_12m trade_cycle_days "
            "supplier_concentration_pct documentary_discrepancies_12m fx_exposure_pct guarantee_tenor_months "
            "counterparty_strength_score guarantee_call_flag").split()]),
    "ledger_txns": _schema(
        ("txn_id", L), ("account_id", S), ("transaction_date", S), ("posted_at", TS), ("amount", S),
        ("direction", S), ("status", S), ("category", S), ("industry", S), ("balance", D),
        ("source_file", S)),
    "invoices": _schema(
        ("invoice_id", S), ("seller_borrower_id", L), ("customer_id", S), ("invoice_amount", D),
        ("issue_date", S), ("due_date", S), ("payment_date", S), ("status", S), ("type", S),
        ("industry", S), ("updated_at", TS)),
    "property_loans": _schema(
        ("facility_id", S), ("borrower_id", L), ("borrower_name", S), ("product_type", S),
        ("loan_purpose", S), ("security_type", S), ("property_type", S), ("property_segment", S),
        ("region", S), ("completion_stage", S), ("loan_term_months", L), ("fund_to_complete_flag", L),
        ("guarantor_support_flag", L), ("arrears_days", L), ("loan_amount", D), ("current_balance", D),
        ("property_value", D), ("total_project_cost", D), ("current_lvr", D), ("ltc", D), ("dscr", D),
        ("interest_cover", D), ("presales_ratio", D), ("as_of_date", S), ("default_12m", L)),
    "facility_book": _schema(
        ("facility_id", S), ("borrower_id", L), ("segment", S), ("industry", S), ("product_type", S),
        *[(c, D) for c in (
            "limit drawn current_assets current_liabilities inventory receivables payables revenue "
            "ebitda net_debt debt_service collateral haircut pd lgd ead maturity").split()],
        ("origination_date", TS)),
    "default_flags": _schema(("borrower_id", L), ("default_12m", L), ("observed_at", TS)),
    "industry_scores": _schema(
        ("industry_name", S), ("classification_score", D), ("macro_score", D),
        ("industry_risk_score", D), ("risk_level", S), ("ebitda_margin_pct_latest", D),
        ("employment_yoy_growth_pct", D), ("demand_yoy_growth_pct", D), ("cash_rate_pct", D),
        ("updated_at", TS)),
    "downturn_overlays": _schema(
        ("scenario", S), ("pd_multiplier", D), ("lgd_multiplier", D), ("ccf_multiplier", D),
        ("property_value_haircut", D), ("notes", S), ("as_of_date", S), ("updated_at", TS)),
    "property_markets": _schema(
        ("region", S), ("property_segment", S), ("region_group", S), ("region_risk_score", D),
        ("region_risk_band", S), ("cycle_stage", S), ("market_softness_score", D),
        ("market_softness_band", S), ("approvals_change_pct", D), ("as_of_date", S)),
}

TABLES = tuple(SCHEMAS)

# Tables that scoring runs write, and that later jobs read again.
RUN_SCHEMAS: dict[str, T.StructType] = {
    "saved_scores": _schema(
        ("facility_id", S), ("run_date", S), ("borrower_id", L), ("data_split", S), ("product_family", S),
        ("facility_type", S), ("industry", S), ("score", D), ("score_band", S), ("predicted_pd", D),
        ("watchlist_flag", L), ("arrears_days", L), ("policy_override_flag", L), ("recommended_limit", D),
        ("decision", S), ("review_frequency", S), ("approval_authority", S), ("pricing_margin_pct", D),
        ("all_in_rate_pct", D)),
}

# Tables that a book may lack.
OPTIONAL_SCHEMAS: dict[str, T.StructType] = {
    "property_arrears_environment": _schema(("macro_housing_risk_score", D)),
}

# Files of other parties, landed as rows: one CSV file each, whose folder names its layout.
LANDED_SCHEMAS: dict[str, T.StructType] = {
    "outside_csv": _schema(("file_id", L), ("folder", S), ("file_name", S), ("content", S)),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether Spark finds a Parquet table at path, on any storage; other storage errors are raised."""
    try:
        spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return False
        raise
    return True


def table_exists(spark: SparkSession, data_dir: str, name: str) -> bool:
    return path_exists(spark, table_path(data_dir, name))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of the book with its declared schema; a column that the table lacks is an error."""
    path = table_path(data_dir, name)
    schema = (SCHEMAS | RUN_SCHEMAS | OPTIONAL_SCHEMAS | LANDED_SCHEMAS)[name]
    missing = sorted(set(schema.names) - set(spark.read.parquet(path).columns))
    if missing:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
    return spark.read.schema(schema).parquet(path)


def table_versions(spark: SparkSession, data_dir: str, names: list[str]) -> str:
    """A short text that changes when a file of the named tables is added, removed or rewritten.

    Files are listed, not read.
    """
    paths = [table_path(data_dir, n) for n in names if table_exists(spark, data_dir, n)]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths).select("path", "length", "modificationTime")
    total = files.agg(F.sum(F.xxhash64(*files.columns).cast("decimal(38,0)"))).first()[0]
    return f"{int(total or 0) % (1 << 64):016x}"


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], SCHEMAS[name])
