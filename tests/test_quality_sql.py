"""Quality audits and the file inventory return what their expected-result SQL states, on sf0.01."""

from __future__ import annotations

import pytest

from marketlake.plans import files, quality
from tests.conftest import assert_same_rows

CASES = [
    ("table_row_counts", quality.run_table_row_counts, quality.TABLE_ROW_COUNTS_SQL),
    ("duplicate_key_audit", quality.run_duplicate_key_audit, quality.DUPLICATE_KEY_AUDIT_SQL),
    ("primary_key_check", quality.run_primary_key_check, quality.PRIMARY_KEY_CHECK_SQL),
    ("null_counts", quality.run_null_counts, quality.NULL_COUNTS_SQL),
    ("duplicate_keys", quality.run_duplicate_keys, quality.DUPLICATE_KEYS_SQL),
    ("key_frequency", quality.run_key_frequency, quality.KEY_FREQUENCY_SQL),
    ("missing_value_report", quality.run_missing_value_report, quality.MISSING_VALUE_REPORT_SQL),
    ("numeric_summary", quality.run_numeric_summary, quality.NUMERIC_SUMMARY_SQL),
    ("review_score_check", quality.run_review_score_check, quality.REVIEW_SCORE_CHECK_SQL),
    ("quarantine_audit", quality.run_quarantine_audit, quality.QUARANTINE_AUDIT_SQL),
    ("landing_file_inventory", files.run_landing_file_inventory, files.LANDING_FILE_INVENTORY_SQL),
    ("largest_landed_files", files.run_largest_landed_files, files.LARGEST_LANDED_FILES_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_audit_matches_sql(spark, sf_dir, duck, name, fn, sql):
    assert_same_rows(fn(spark, sf_dir), duck.sql(sql).df())
