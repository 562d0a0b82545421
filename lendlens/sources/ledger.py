"""Bank-feed ingest: validate and standardise each line, keep each transaction once, quarantine the rest.

Validation is pure column logic (regular expressions and ``try_`` casts), so
it runs in the scan's codegen stage. The one shuffle is the de-duplication on
``txn_id``, which is skew-free because transaction ids are near-unique; the
pooled account only matters later, where partial aggregation absorbs it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlens.functions.exprs import contains_any
from lendlens.functions.industry import canonical_or_all
from lendlens.operators.ranking import segmented_running_sum
from lendlens.session import reliable_checkpoint

# Direction words, matched as substrings of the lower-cased text; debit wins over credit.
DEBIT_WORDS = ("debit", "dr", "withdrawal", "purchase", "outflow", "payment made")
CREDIT_WORDS = ("credit", "cr", "deposit", "inflow", "payment received")
# Status words that mark a failed event, and category words that mark a cash advance.
FAILED_WORDS = ("declin", "fail", "reject", "reverse")
CASH_ADVANCE_WORDS = ("cash advance", "atm", "cash withdrawal", "cashout")

POOLED_PROXY = "portfolio_proxy"

DATE_ONLY = r"^\d{4}-\d{2}-\d{2}$"
DATE_TIME = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
PLAIN_DECIMAL = r"^[+-]?\d+(\.\d+)?$"

CLEAN_COLUMNS = ("txn_id", "account_id", "txn_time", "amount", "credit", "debit", "failed", "cash_advance",
                 "industry", "balance", "posted_at", "source_file")


def parse_timestamp_text(text) -> F.Column:
    """yyyy-MM-dd or yyyy-MM-dd HH:mm:ss (trimmed) as a timestamp without zone; anything else null."""
    t = F.trim(text)
    parsed = (F.when(t.rlike(DATE_TIME), F.try_to_timestamp(t, F.lit("yyyy-MM-dd HH:mm:ss")))
              .when(t.rlike(DATE_ONLY), F.try_to_timestamp(t, F.lit("yyyy-MM-dd"))))
    return parsed.cast("timestamp_ntz")


def parse_date_text(text) -> F.Column:
    """A real yyyy-MM-dd date (trimmed), else null."""
    t = F.trim(text)
    return F.when(t.rlike(DATE_ONLY), F.try_to_date(t, "yyyy-MM-dd"))


def plain_number(text) -> F.Column:
    """A plain decimal (trimmed; optional sign, no thousands separators) as a number, else null."""
    t = F.trim(text)
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast("double"))


def signed_amount(amount, direction) -> F.Column:
    d = F.lower(direction)
    return (F.when(contains_any(d, DEBIT_WORDS), -F.abs(amount))
            .when(contains_any(d, CREDIT_WORDS), F.abs(amount))
            .otherwise(amount))


@dataclass
class LedgerIngest:
    clean: DataFrame
    quarantine: DataFrame


def standardise_lines(raw: DataFrame) -> DataFrame:
    """Validate and standardise every line (a pure projection, usable on a stream).

    Adds ``_reason`` (null for a valid line) and the standardised columns;
    invalid lines keep their raw text so that they can be quarantined.
    """
    amount = plain_number(F.col("amount"))
    txn_time = parse_timestamp_text(F.col("transaction_date"))
    reason = (F.when(txn_time.isNull(), F.lit("invalid transaction_date"))
              .when(amount.isNull(), F.lit("invalid amount")))
    signed = signed_amount(amount, F.col("direction"))
    return raw.withColumns({"txn_time": txn_time, "_reason": reason}).withColumns({
        "_amount": F.when(F.col("_reason").isNull(), signed),
        "_account_id": F.coalesce(F.col("account_id"), F.lit(POOLED_PROXY)),
        "_failed": contains_any(F.col("status"), FAILED_WORDS),
        "_cash_advance": contains_any(F.col("category"), CASH_ADVANCE_WORDS),
        "_industry": canonical_or_all(F.col("industry")),
    })


def clean_lines(checked: DataFrame, *extra: str) -> DataFrame:
    """The valid lines of ``standardise_lines`` in the clean-transaction layout, after any ``extra`` columns."""
    valid = checked.where(F.col("_reason").isNull())
    return valid.select(
        *extra, "txn_id", F.col("_account_id").alias("account_id"), "txn_time", F.col("_amount").alias("amount"),
        F.greatest(F.col("_amount"), F.lit(0.0)).alias("credit"),
        F.greatest(-F.col("_amount"), F.lit(0.0)).alias("debit"),
        F.col("_failed").alias("failed"), F.col("_cash_advance").alias("cash_advance"),
        F.col("_industry").alias("industry"), "balance", "posted_at", "source_file")


def once_per_transaction(lines: DataFrame) -> DataFrame:
    """One of the copies of each line. Few lines have any, so all are shuffled first and sorted only once, after it."""
    return lines.repartition("txn_id").dropDuplicates(["txn_id"])


def ingest_ledger(raw: DataFrame) -> LedgerIngest:
    """Split the feed into clean transactions (one per txn_id) and quarantined lines with a reason.

    Lines with the same txn_id are copies, so they are valid or invalid together.
    Judging them before copies are dropped leaves only standardised columns to
    shuffle for the one table and only the few bad lines for the other.
    """
    checked = standardise_lines(raw)
    quarantine = checked.where(F.col("_reason").isNotNull()).dropDuplicates(["txn_id"]).select(
        *raw.columns, F.col("_reason").alias("reason"))
    return LedgerIngest(once_per_transaction(clean_lines(checked)), quarantine)


def running_balance(clean: DataFrame) -> DataFrame:
    """Balance per line; files that carry no balance at all get the running signed amount.

    The running sum restarts in each (source_file, account_id), ordered by
    (txn_time, txn_id), and is carried in integer cents so it is exact. The
    list of files without balances is stored first: Spark then knows its size
    and broadcasts it below the session's limit instead of shuffling the feed by
    file.
    """
    no_balance_files = reliable_checkpoint(
        clean.groupBy("source_file").agg(F.count("balance").alias("_with_balance"))
        .where(F.col("_with_balance") == 0).select("source_file"))
    flagged = clean.join(no_balance_files.withColumn("_fill", F.lit(True)), "source_file", "left")
    given = flagged.where(F.col("_fill").isNull()).withColumn("running_balance", F.col("balance"))
    to_fill = flagged.where(F.col("_fill").isNotNull()).withColumn(
        "_cents", F.rint(F.col("amount") * 100.0).cast("long"))
    filled = segmented_running_sum(to_fill, ["source_file", "account_id"], ["txn_time", "txn_id"], "_cents",
                                   "_run_cents").withColumn("running_balance", F.col("_run_cents") / 100.0)
    cols = [*clean.columns, "running_balance"]
    return given.select(*cols).unionByName(filled.select(*cols))
