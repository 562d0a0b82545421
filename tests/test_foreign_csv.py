"""CSV files of other parties: headers, records, the conformed layouts and the report per file."""

import os
import random
import tempfile

import pytest

from lendlens.plans import outside
from lendlens.sources import foreign
from tests.conftest import data_root

# Made-up files for the test: (file_id, folder, file_name, content).
FILES = [
    (1, "transactions", "a.csv", "Transaction_Amount,Date,Card_ID,Sector,Balance\n12.5,2024-01-02,c1,Retail,7\n"
                                 "bad,2024-01-03,c2,,\n\"1,000\",2024-01-03,c2,,\n 3 ,2024-02-30,,,\n"),
    (2, "transactions", "b.csv", "﻿amt,booking_date,dr_cr\r\n4,2024-02-01 10:00:00,DR\r\n\r\n4,2024-02-01 10:00:00,DR\r\n"),
    (3, "transactions", "template_x.csv", "amount,date\n1,2024-01-01\n"),
    (4, "transactions", "c.csv", "merchant,memo\nshop,\n"),
    (5, "transactions", "d.csv", "  \n"),
    (6, "companies", "Beech.Ltd.csv", "Turnover, SECTOR ,revenue,note\n9,retail,100,\"two\nlines\"\n9,Retail Trade,,x\n"
                                      "9,mining,5,\n9,WHOLESALE trade,0\n"),
    (7, "companies", "wide.csv", "industry,revenue\nretail,1\nretail,2,3\n"),
    (8, "companies", "named.csv", "name,year,industry,sales,cash\n,,Health care,-2.5,1e3\nElm,2023,manufacturing,7,+8\n"),
    (9, "invoices", "inv.csv", "total,Payment_Due_Date,paid_date,state\n5,2024-01-01,2024-04-30,credited\n6,01/02/2024,,\n"),
    (10, "invoices", "none.csv", "total,due_date\n,2024-01-01\n"),
    (11, "companies", "null.csv", None),
    (12, "letters", "other.csv", "a,b\n1,2\n"),
]


@pytest.fixture(scope="module")
def book(spark):
    folder = tempfile.mkdtemp(prefix="run-csv-")
    spark.createDataFrame(FILES, "file_id bigint, folder string, file_name string, content string").write.parquet(
        f"{folder}/outside_csv.parquet")
    return folder


def test_report_per_file(spark, book):
    out = tempfile.mkdtemp(prefix="run-csv-out-")
    rows = {r.file_id: tuple(r)[3:] for r in outside.outside_csv_scan(spark, book, out).collect()}
    assert rows == {
        1: ("loaded", None, 1, 12.5), 2: ("loaded", None, 2, -8.0), 3: ("template", None, 0, None),
        4: ("skipped", "date,amount", 0, None), 5: ("unreadable", None, 0, None), 6: ("loaded", None, 2, 100.0),
        7: ("unreadable", None, 0, None), 8: ("loaded", None, 2, 4.5), 9: ("loaded", None, 1, 5.0),
        10: ("skipped", None, 0, None), 11: ("unreadable", None, 0, None), 12: ("skipped", None, 0, None)}

    lines = sorted(spark.read.parquet(f"{out}/transactions").collect(), key=lambda r: (r.source_file, r.txn_id))
    assert [(r.source_file, r.txn_id, r.amount, r.account_id, r.industry, r.balance) for r in lines] == [
        ("a.csv", 1, 12.5, "c1", "Retail Trade", 7.0), ("b.csv", 1, -4.0, "portfolio_proxy", "All Industries", None),
        ("b.csv", 2, -4.0, "portfolio_proxy", "All Industries", None)]
    invoice, = spark.read.parquet(f"{out}/invoices").collect()
    assert (invoice.source_file, invoice.invoice_id, invoice.delay_days, invoice.severe, invoice.dilution) == (
        "inv.csv", "1", 120, True, True)


def test_first_present_alias_serves_every_record(spark, book):
    rows = sorted(outside.financials_standardise(spark, book).collect(), key=lambda r: (r.source_file, r.revenue))
    # revenue goes before turnover, so the record with an empty revenue is dropped although it has a turnover
    assert [(r.source_file, r.company_name, r.industry, r.period, r.revenue, r.cash) for r in rows] == [
        ("Beech.Ltd.csv", "Beech.Ltd", "Wholesale Trade", "Latest", 0.0, None),
        ("Beech.Ltd.csv", "Beech.Ltd", "Retail Trade", "Latest", 100.0, None),
        ("named.csv", None, "Health Care and Social Assistance", None, -2.5, None),
        ("named.csv", "Elm", "Manufacturing", "2023", 7.0, 8.0)]


def test_column_order_and_case_change_nothing(spark):
    schema = "file_id bigint, folder string, file_name string, content string"
    plain = (1, "companies", "x.csv", "company,industry,revenue,ebitda\nElm,retail,5,1\nOak,retail,6,\n")
    moved = (1, "companies", "x.csv", "EBITDA,extra, Revenue ,Industry,COMPANY\n1,q,5,retail,Elm\n,q,6,retail,Oak\n")
    a, b = (foreign.company_statements(foreign.parse_files(spark.createDataFrame([f], schema))).collect()
            for f in (plain, moved))
    assert a == b and len(a) == 2


def test_headers_match_after_cleaning_but_underscores_stay():
    assert foreign.pick_column(["Due-Date"], ["due_date"]) is None
    assert foreign.pick_column(["DUE_DATE"], ["due_date"]) == 0
    assert foreign.pick_column(["payment_due_date", "due_date"], ["due_date", "payment_due_date"]) == 1


def test_reads_a_storage_folder(spark):
    folder = tempfile.mkdtemp(prefix="run-csv-")
    for name, text in (("a.csv", FILES[0][3]), ("notes.txt", "x")):
        with open(os.path.join(folder, name), "w") as fh:
            fh.write(text)
    files = foreign.read_csv_folder(spark, folder, "transactions")
    assert [(r.folder, r.file_name, r.content) for r in files.collect()] == [("transactions", "a.csv", FILES[0][3])]
    assert foreign.transactions(foreign.parse_files(files)).count() == 1
    assert foreign.read_csv_folder(spark, "/nonexistent/folder/for/test", "invoices").isEmpty()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_files_add_up(spark, folder):
    report = outside.outside_csv_scan(spark, f"{data_root()}/{folder}").collect()
    companies = sum(r.records_loaded for r in report if r.folder == "companies")
    assert {r.status for r in report} <= {"template", "unreadable", "skipped", "loaded"}
    assert companies == outside.financials_standardise(spark, f"{data_root()}/{folder}").count() > 0


def test_pieces_hold_the_same_records_as_the_whole_text():
    """Made-up texts with quotes at every odd place, cut after every few characters."""
    rng = random.Random(6)
    cells = ["a", "12", "", '"x,y"', '"two\nlines"', '"say ""hi""\r\n"', '5" pipe', '"end"more"', " "]
    for _ in range(300):
        text = "".join(rng.choice(cells) + rng.choice([",", ",", "\n", "\r\n", "\n\n"]) for _ in range(rng.randint(0, 40)))
        pieces = list(foreign.cut_records(text, rng.choice([1, 7, 50])))
        assert "".join(pieces) == text
        assert [r for p in pieces for r in foreign.csv_records(p)] == list(foreign.csv_records(text))


def test_a_large_file_is_parsed_in_pieces(spark):
    blank_start = (13, "invoices", "late.csv", "\n" * 50 + "total,due_date\n5,2024-01-01\n" * 2)
    files = spark.createDataFrame([*FILES, blank_start], "file_id bigint, folder string, file_name string, content string")
    parts = ["file_id", "readable", "missing", "cells"]
    whole, cut = foreign.parse_files(files), foreign.parse_files(files, piece_chars=20)
    assert sorted(map(str, whole.select(*parts).collect())) == sorted(map(str, cut.select(*parts).collect()))
    assert cut.agg({"record": "max"}).first()[0] > foreign.RECORDS_PER_PIECE
