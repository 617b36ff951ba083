"""Jobs against independent DuckDB formulations over the same tables."""

from __future__ import annotations

import pytest

from changehouse.plans import feed, reference_sql, silver, reports, steps
from compare import duck, rows, spark_rows

JOBS = {
    "change_volume_daily": feed.change_volume_daily,
    "landing_lag_report": feed.landing_lag_report,
    "offset_gap_check": feed.offset_gap_check,
    "redelivery_report": feed.redelivery_report,
    "dedupe_redeliveries": feed.dedupe_redeliveries,
    "dim_level_build": steps.dim_level_build,
    "snapshot_diff_changes": reports.snapshot_diff_changes,
    "file_sink": silver.file_sink,
    "file_scan": silver.file_scan,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, odd, name):
    got = rows(spark_rows(JOBS[name](spark, odd)))
    want = rows(duck(odd, reference_sql.BY_JOB[name]))
    assert got == want


def test_metadata_keys_match(spark, odd):
    got = feed.cdc_metadata(spark, odd).select("id", "op", "table", "seq", "seq_row")
    assert rows(spark_rows(got)) == rows(duck(odd, reference_sql.CDC_METADATA_KEYS))
