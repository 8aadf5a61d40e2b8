from pyspark.sql import functions as F

from ledgerline.schemas import TRANSACTION_SCHEMA
from ledgerline.sources.generate import generate_transactions


def test_generated_table_has_the_declared_shape_and_ranges(spark):
    df = generate_transactions(spark, 5000, seed=7, start="2025-03-01", days=10)
    assert df.schema.simpleString() == TRANSACTION_SCHEMA.simpleString()
    r = df.agg(
        F.count("*"), F.min("product_id"), F.max("product_id"), F.min("customer_id"), F.max("customer_id"),
        F.min("revenue"), F.max("revenue"), F.min("cost"), F.max("cost"), F.countDistinct("date"),
        F.min("date"), F.max("date"), F.countDistinct("transaction_id"),
    ).first()
    assert r[0] == 5000 and r[12] == 5000
    assert 0 <= r[1] and r[2] <= 49 and 0 <= r[3] and r[4] <= 1999
    assert 5 <= r[5] and r[6] < 105.01 and 3 <= r[7] and r[8] < 63.01
    assert r[9] == 10 and (r[10], r[11]) == ("2025-03-01", "2025-03-10")


def test_same_seed_same_table_whatever_the_partitioning(spark):
    a = generate_transactions(spark, 2000, seed=3, partitions=1).collect()
    b = generate_transactions(spark, 2000, seed=3, partitions=7).collect()
    c = generate_transactions(spark, 2000, seed=4, partitions=1).collect()
    assert sorted(a) == sorted(b)
    assert sorted(a) != sorted(c)
