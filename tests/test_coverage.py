"""Feed gaps and price disagreements, against SQL and on hand-made ticks."""

import pytest

from tests.support import assert_same_rows
from tickflow.plans import coverage


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["coin_coverage_gaps", "price_spread_by_source"])
def test_matches_sql(spark, data_root, name, tables):
    root = f"{data_root}/{tables}"
    job, sql = getattr(coverage, name), getattr(coverage, f"{name.upper()}_SQL")
    assert assert_same_rows(job(spark, root), sql, root) > 0
