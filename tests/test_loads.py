import collections
import os

import pytest

from tessera.plans import companies
from tessera.sources import stage
from tests.oracle import assert_same, duck


def staged_rows(root):
    return duck(root).execute(
        "SELECT file_name, line_no, line FROM staged_company_lines").fetchall()


SQL_CASES = [
    ("stage_file_listing", stage.stage_file_listing_job, stage.STAGE_FILE_LISTING_SQL),
    ("stage_pattern_match", stage.stage_pattern_match_job, stage.STAGE_PATTERN_MATCH_SQL),
    ("staged_duplicate_lines", stage.staged_duplicate_lines_job, stage.STAGED_DUPLICATE_LINES_SQL),
    ("company_ticker_conflicts", companies.company_ticker_conflicts_job,
     companies.COMPANY_TICKER_CONFLICTS_SQL),
    ("company_listing_explode", companies.company_listing_explode_job,
     companies.COMPANY_LISTING_EXPLODE_SQL),
]


@pytest.mark.parametrize("name,job,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
def test_matches_reference_sql(spark, sf001, odd, name, job, sql):
    for root in (sf001, odd):
        assert_same(job(spark, root), sql, root)
