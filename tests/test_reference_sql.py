"""Reference-table scans and underwriting measures against plain-SQL statements of their rules."""

import pytest

from lendlens.plans import cashflow as C
from lendlens.plans import ingest as I
from tests.conftest import data_root
from tests.oracle import compare, run_sql

CASES = [
    (I.scenario_table_scan, I.SCENARIO_TABLE_SCAN_SQL, ["scenario"]),
    (I.industry_score_scan, I.INDUSTRY_SCORE_SCAN_SQL, ["industry"]),
    (I.macro_enrich, I.MACRO_ENRICH_SQL, ["industry"]),
    (I.industry_overlay, I.INDUSTRY_OVERLAY_SQL, ["industry"]),
    (C.eligible_receivables, C.ELIGIBLE_RECEIVABLES_SQL, ["borrower_id"]),
    (C.policy_gap_features, C.POLICY_GAP_FEATURES_SQL, ["borrower_id"]),
    (I.source_provenance, I.SOURCE_PROVENANCE_SQL, ["dataset"]),
    (I.reference_table_scan, I.REFERENCE_TABLE_SCAN_SQL, ["region", "property_segment"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, keys, folder):
    d = f"{data_root()}/{folder}"
    compare(job(spark, d), run_sql(d, sql), keys, rel=1e-9)
