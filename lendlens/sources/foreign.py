"""CSV files from outside sources, conformed to the book's layouts.

Outside data (published company accounts, bank transaction dumps, receivables
exports) arrives as CSV files, each with its own header. The files are held as
rows of a table: (file_id, folder, file_name, content), where ``folder`` names
the layout: companies, transactions or invoices. ``parse_files`` cuts each text
into pieces between two records and spreads them, so that many tasks parse a
large file. The cells of a record come in the order of the layout's fields;
everything after that is column logic.
"""

from __future__ import annotations

import csv
import io
import os
import re
import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain, islice

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlens.functions.industry import canonical_industry, clean_industry_text
from lendlens.session import reliable_checkpoint
from lendlens.sources import invoices, ledger
from lendlens.sources.tables import LANDED_SCHEMAS

# Header aliases in priority order, per target column, as the outside sources name them.
LISTED_FINANCIALS_ALIASES = {
    "company_name": ["company", "company_name", "borrower_name", "borrower", "entity", "issuer", "name", "ticker"],
    "industry": ["industry", "sector", "industry_folder", "industry_group", "anzsic_industry", "anzsic_division",
                 "division", "gics_sector"],
    "revenue": ["revenue", "sales", "turnover", "total_revenue"],
    "period": ["period", "fiscal_year", "year", "reporting_period"],
    "ebitda": ["ebitda"],
    "ebit": ["ebit", "operating_profit"],
    "operating_cash_flow": ["operating_cash_flow", "operating_cashflow", "cash_from_operations"],
    "current_assets": ["current_assets"],
    "current_liabilities": ["current_liabilities"],
    "total_debt": ["total_debt", "borrowings", "interest_bearing_debt"],
    "interest_expense": ["interest_expense", "finance_costs"],
    "cash": ["cash", "cash_and_equivalents"],
    "debtors": ["debtors", "trade_receivables", "accounts_receivable"],
    "inventory": ["inventory", "inventories"],
    "net_worth": ["net_worth", "equity", "shareholders_equity"],
}
TRANSACTION_ALIASES = {
    "amount": ["amount", "transaction_amount", "amt", "value", "posted_amount"],
    "transaction_date": ["transaction_date", "date", "booking_date", "post_date", "timestamp"],
    "account_id": ["account_id", "card_id", "customer_id", "business_id", "entity_id"],
    "balance": ["balance", "running_balance", "current_balance"],
    "direction": ["direction", "debit_credit", "dr_cr", "type", "transaction_type"],
    "status": ["status", "transaction_status", "state", "response"],
    "category": ["category", "merchant_category", "description", "merchant"],
    "industry": ["industry", "sector"],
}
INVOICE_ALIASES = {
    "invoice_amount": ["invoice_amount", "amount", "total", "invoice_value"],
    "due_date": ["due_date", "payment_due_date"],
    "invoice_id": ["invoice_id", "id"],
    "payment_date": ["payment_date", "paid_date", "settlement_date"],
    "customer_id": ["customer_id", "debtor_id", "client_id", "buyer_id"],
    "status": ["status", "invoice_status", "state"],
    "type": ["type", "document_type"],
    "industry": ["industry", "sector"],
}


@dataclass(frozen=True)
class Layout:
    aliases: dict[str, list[str]]
    required: dict[str, str]  # field -> the name it is reported under

    def cell(self, field: str) -> Column:
        return F.col("cells")[list(self.aliases).index(field)]


LAYOUTS = {
    "companies": Layout(LISTED_FINANCIALS_ALIASES, {"industry": "industry", "revenue": "revenue"}),
    "transactions": Layout(TRANSACTION_ALIASES, {"transaction_date": "date", "amount": "amount"}),
    "invoices": Layout(INVOICE_ALIASES, {"due_date": "due_date", "invoice_amount": "amount"}),
}
COMPANY_AMOUNTS = ("revenue", "ebitda", "ebit", "operating_cash_flow", "current_assets", "current_liabilities",
                   "total_debt", "interest_expense", "cash", "debtors", "inventory", "net_worth")

TEMPLATE_PREFIX = "template_"
PIECE_SCHEMA = "file_id bigint, folder string, source_file string, piece bigint, header string, text string"
PARSED_SCHEMA = ("file_id bigint, folder string, source_file string, record bigint, readable boolean, "
                 "missing array<string>, cells array<string>")
RECORDS_PER_BATCH = 10_000
PIECE_CHARS = 4 << 20
RECORDS_PER_PIECE = 1 << 32  # room for the record numbers of one piece
# A quoted cell starts where a cell starts; quotes elsewhere are ordinary text.
QUOTED_CELL = re.compile(r'(?<![^,\r\n])"[^"]*(?:""[^"]*)*"?')


def read_csv_folder(spark: SparkSession, path: str, layout: str) -> DataFrame:
    """The CSV files directly in a storage folder as a table of texts; an absent folder gives no rows.

    Files without a single byte are left out, as Spark reads no row from them.
    """
    try:
        texts = spark.read.option("pathGlobFilter", "*.csv").text(path, wholetext=True)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LANDED_SCHEMAS["outside_csv"])
    return texts.select(F.xxhash64("_metadata.file_path").alias("file_id"), F.lit(layout).alias("folder"),
                        F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("content"))


def pick_column(columns: list[str], aliases: list[str]) -> int | None:
    """Position of the column that the first alias present names; headers are cleaned like industry text."""
    cleaned = [clean_industry_text(c) for c in columns]
    return next((cleaned.index(a) for a in map(clean_industry_text, aliases) if a in cleaned), None)


def csv_records(text: str) -> Iterator[list[str]]:
    """The records of a CSV text, header first, without blank lines; quoted cells may hold line breaks."""
    csv.field_size_limit(sys.maxsize)
    rows = csv.reader(io.StringIO(text.removeprefix("\ufeff"), newline=""))
    return (r for r in rows if len(r) > 1 or (r and r[0].strip()))


def cut_records(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """Consecutive pieces of a CSV text of at least ``size`` characters, each but the last ending with a record."""
    first = at = 0
    for start, end in chain(((m.start(), m.end()) for m in QUOTED_CELL.finditer(text)), [(len(text), len(text))]):
        while (line_end := text.find("\n", max(at, first + size - 1), start)) >= 0:
            yield text[first: line_end + 1]
            first = line_end + 1
        at = end
    yield text[first:]


def cut_file(file_id: int, folder: str, file_name: str, content: str | None, size: int = PIECE_CHARS) -> Iterator[tuple]:
    """The pieces of a file, numbered from 0; those after the first carry the header beside them."""
    header = None
    for piece, part in enumerate(cut_records((content or "").removeprefix("\ufeff"), size)):
        names = next(csv_records(part), None) if header is None else None
        if header is None and names is None:
            continue  # blank lines before the header
        yield file_id, folder, file_name, piece, header, part
        if names:
            line = io.StringIO(newline="")
            csv.writer(line).writerow(names)
            header = line.getvalue()
    if header is None:
        yield file_id, folder, file_name, 0, None, ""


def parse_piece(file_id: int, folder: str, file_name: str, piece: int, header: str | None, text: str) -> Iterator[tuple]:
    """One row about the piece (record 0), then one per record if no required column is missing.

    The piece of a blank file is unreadable, and one with a record that has more
    cells than the header.
    """
    about, whole = (file_id, folder, file_name), (header or "") + text
    records = csv_records(whole)
    names = next(records, None)
    if names is None or any(len(r) > len(names) for r in records):
        yield *about, 0, False, None, None
        return
    layout = LAYOUTS.get(folder, Layout({}, {}))
    places = {field: pick_column(names, aliases) for field, aliases in layout.aliases.items()}
    missing = [name for field, name in layout.required.items() if places[field] is None]
    yield *about, 0, True, missing, None
    if missing or not places:
        return
    absent = {"company_name": os.path.splitext(file_name)[0], "period": "Latest"}
    for n, r in enumerate(islice(csv_records(whole), 1, None), start=1 + piece * RECORDS_PER_PIECE):
        yield *about, n, True, None, [absent.get(field) if at is None else (r[at] or None) if at < len(r) else None
                                      for field, at in places.items()]


def _flat_map(df: DataFrame, rows_of: Callable[..., Iterator[tuple]], schema: str, batch_rows: int) -> DataFrame:
    names = [c.split()[0] for c in schema.split(", ")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = chain.from_iterable(rows_of(*r) for b in batches for r in b.astype(object).where(b.notna(), None).itertuples(index=False, name=None))
        while chunk := list(islice(rows, batch_rows)):
            yield pd.DataFrame(chunk, columns=names)

    return df.mapInPandas(run, schema)


def parse_files(files: DataFrame, piece_chars: int = PIECE_CHARS) -> DataFrame:
    """The records of every file that is no template, one row each, and one row (record 0) about each file.

    A record's number grows along its file; numbers skip ahead where a new piece
    begins. The parsed records are stored, because a file with one unreadable
    piece is unreadable as a whole.
    """
    given = files.where(~F.col("file_name").startswith(TEMPLATE_PREFIX)).select("file_id", "folder", "file_name", "content")
    pieces = _flat_map(given, lambda *f: cut_file(*f, piece_chars), PIECE_SCHEMA, 4).repartition("file_id", "piece")
    parsed = reliable_checkpoint(_flat_map(pieces, parse_piece, PARSED_SCHEMA, RECORDS_PER_BATCH))
    about = parsed.where("record = 0").groupBy("file_id", "folder", "source_file").agg(F.min("readable").alias("readable"), F.first("missing", True).alias("missing"))
    records = parsed.where("record > 0").join(about.where("NOT readable").select("file_id"), "file_id", "left_anti")
    return records.unionByName(about.select(
        "file_id", "folder", "source_file", F.lit(0).cast("long").alias("record"), "readable", F.when(F.col("readable"), F.col("missing")).alias("missing"),
        F.lit(None).cast("array<string>").alias("cells")))


def _records(parsed: DataFrame, folder: str) -> DataFrame:
    return parsed.where((F.col("folder") == folder) & (F.col("record") > 0))


def company_statements(parsed: DataFrame) -> DataFrame:
    """Company records with a known industry and a revenue, in one standard form."""
    cell = LAYOUTS["companies"].cell
    return _records(parsed, "companies").select(
        "file_id", "source_file", cell("company_name").alias("company_name"),
        canonical_industry(cell("industry")).alias("industry"), cell("period").alias("period"),
        *[ledger.plain_number(cell(c)).alias(c) for c in COMPANY_AMOUNTS],
    ).where(F.col("industry").isNotNull() & F.col("revenue").isNotNull())


def transactions(parsed: DataFrame) -> DataFrame:
    """Valid transaction records in the layout of the clean bank feed; ``txn_id`` is the record's place in its file."""
    layout = LAYOUTS["transactions"]
    raw = _records(parsed, "transactions").select(
        "file_id", "source_file", F.col("record").alias("txn_id"), F.lit(None).cast("timestamp_ntz").alias("posted_at"),
        *[(ledger.plain_number(layout.cell(c)) if c == "balance" else layout.cell(c)).alias(c) for c in layout.aliases])
    return ledger.clean_lines(ledger.standardise_lines(raw), "file_id")


def receivables(parsed: DataFrame) -> DataFrame:
    """Valid invoice records in the layout of the clean invoice table, each as its only version.

    An invoice without an id gets its place in the file.
    """
    layout = LAYOUTS["invoices"]
    raw = _records(parsed, "invoices").select(
        "file_id", "source_file", F.lit(None).cast("bigint").alias("seller_borrower_id"),
        F.lit(None).cast("timestamp_ntz").alias("updated_at"), F.lit(1).cast("bigint").alias("versions"), "record",
        *[(ledger.plain_number(layout.cell(c)) if c == "invoice_amount" else layout.cell(c)).alias(c)
          for c in layout.aliases])
    named = raw.withColumn("invoice_id", F.coalesce("invoice_id", F.col("record").cast("string")))
    return invoices.clean_versions(invoices.check_versions(named), "file_id", "source_file")


def file_report(files: DataFrame, parsed: DataFrame, amounts: DataFrame) -> DataFrame:
    """One row per file: whether it was loaded, and if so its usable records and their total.

    ``amounts`` holds (file_id, amount) of every usable record. A file is a
    template, unreadable, skipped (a required column or every usable record is
    missing) or loaded.
    """
    about = parsed.where(F.col("record") == 0).select("file_id", "readable", "missing")
    totals = amounts.groupBy("file_id").agg(F.count(F.lit(1)).alias("records"), F.sum("amount").alias("amount_total"))
    status = (F.when(F.col("file_name").startswith(TEMPLATE_PREFIX), "template")
              .when(~F.col("readable"), "unreadable")
              .when(F.col("records").isNull(), "skipped").otherwise("loaded"))
    return (files.select("file_id", "folder", "file_name").join(about, "file_id", "left").join(totals, "file_id", "left")
            .select("file_id", "folder", "file_name", status.alias("status"),
                    F.when(F.size("missing") > 0, F.array_join("missing", ",")).alias("missing_fields"),
                    F.coalesce("records", F.lit(0)).cast("bigint").alias("records_loaded"), "amount_total"))
