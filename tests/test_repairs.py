import pytest

from starhouse.operators.repair import repair_star
from starhouse.plans.repairs import REPAIRED_FACT_SQL, repaired_fact
from starhouse.sources.tables import read_star
from tests.helpers import assert_matches_sql, rows_of, sort_key


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_repaired_fact_matches_sql(spark, request, folder):
    data = request.getfixturevalue(folder)
    assert_matches_sql(repaired_fact(spark, data), data, REPAIRED_FACT_SQL)


def test_second_repair_changes_nothing(spark, odd_dir):
    stored = read_star(spark, odd_dir)
    once = repair_star(stored)
    twice = repair_star(once.star)
    assert once.aside.count() > 0 and once.merged.count() > 0
    assert twice.aside.count() == 0 and twice.merged.count() == 0
    for name, table in once.star.tables().items():
        again = twice.star.tables()[name].select(*table.columns)
        assert sorted(rows_of(again), key=sort_key) == sorted(rows_of(table), key=sort_key)
