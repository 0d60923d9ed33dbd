"""Every job with reference SQL returns the same rows as that SQL, on the small and the odd tables."""

from __future__ import annotations

import pytest
from compare import diff, duckdb_over
from junta.plans import records as R
from junta.plans import records_sql as RS
from junta.plans import registry as G


@pytest.mark.parametrize("job", [R.derive_companies, G.registry_full_load, G.registry_delimited_export_load])
def test_loads_with_fixed_time(spark, odd_dir, job):
    at = "2024-03-05 06:07:08"
    sql = RS.derived_rows_sql(at) if job is R.derive_companies else RS.curated_table_sql(at)
    assert diff(job(spark, odd_dir, load_time=at), duckdb_over(odd_dir), sql) is None


def test_load_timestamp_fixed(spark, odd_dir):
    at = "2024-03-05 06:07:08"
    assert diff(R.load_timestamp(spark, odd_dir, at=at), duckdb_over(odd_dir), RS.stamped_rows_sql(at)) is None
