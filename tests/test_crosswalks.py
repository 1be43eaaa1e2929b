import os

import pytest

from kiroku.plans import crosswalks as c
from tests.oracle import assert_same, duck

CASES = [
    (c.consolidate_crosswalks, c.CONSOLIDATE_CROSSWALKS_SQL),
    (c.remap_codes, c.REMAP_CODES_SQL),
    (c.convert_codes_with_rejects, c.CONVERT_CODES_WITH_REJECTS_SQL),
    (c.recover_old_codes, c.RECOVER_OLD_CODES_SQL),
    (c.crosswalk_conflicts, c.CROSSWALK_CONFLICTS_SQL),
    (c.distinct_rows, c.DISTINCT_ROWS_SQL),
    (c.normalize_codes, c.NORMALIZE_CODES_SQL),
    (c.lookup_column, c.LOOKUP_COLUMN_SQL),
    (c.move_by_membership, c.MOVE_BY_MEMBERSHIP_SQL),
    (c.crosswalk_coverage, c.CROSSWALK_COVERAGE_SQL),
    (c.correct_codes, c.CORRECT_CODES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_result_sql(spark, query, sql, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(query(spark, root), duck(root, sql))


def test_move_conserves_rows(spark, sf001):
    from kiroku.tables import table

    assert c.move_by_membership(spark, sf001).count() == table(spark, sf001, "ledger").count()


def test_correct_codes_corrects_and_writes(spark, sf001, scratch):
    got = c.correct_codes(spark, sf001, out=scratch + "/corrected").collect()
    assert sum(r.corrected for r in got) > 0
    assert all(r.corrected == (r.party_code != r.previous_code) for r in got if r.party_code is not None)
    assert spark.read.text(scratch + "/corrected").count() == len(got)
