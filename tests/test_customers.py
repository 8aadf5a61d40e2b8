import pytest

from ledgerline import queries
from ledgerline.operators import customers
from tests.conftest import data_dir, duck_views
from tests.frames import assert_same_rows, rows_of_duck, rows_of_spark


@pytest.mark.parametrize("name", ["customer_segments", "cohort_retention", "trailing_week_metrics", "sale_lateness"])
@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_matches_expected_sql(spark, name, size):
    con = duck_views(data_dir(size))
    expected = rows_of_duck(con.sql(getattr(customers, f"{name.upper()}_SQL")))
    assert_same_rows(rows_of_spark(getattr(queries, name)(spark, data_dir(size))), expected)
