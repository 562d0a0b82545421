"""Property market matching, exit risk and flags, and the scope keyword count, against plain SQL."""

import pytest

from lendlens.plans import ingest as I
from lendlens.plans import property_lending as P
from tests.conftest import data_root
from tests.oracle import compare, run_sql

CASES = [
    (P.property_reference_join, P.PROPERTY_REFERENCE_JOIN_SQL, ["facility_id"]),
    (P.exit_risk_band, P.EXIT_RISK_BAND_SQL, ["facility_id"]),
    (P.property_risk_flags, P.PROPERTY_RISK_FLAGS_SQL, ["facility_id"]),
    (I.scope_keyword_check, I.SCOPE_KEYWORD_CHECK_SQL, ["keyword"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, keys, folder):
    d = f"{data_root()}/{folder}"
    compare(job(spark, d), run_sql(d, sql), keys, rel=1e-9)
