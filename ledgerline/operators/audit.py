"""Auditing tables: a profile of every column, and stored sales against the arrival log."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions import is_positive_revenue
from ledgerline.operators.delta import MERGE_TRANSACTION_DELTA_SQL
from ledgerline.schemas import TRANSACTION_COLUMNS
from ledgerline.session import ROWS_PER_TASK, dealt_by


def _value(field: T.StructField) -> tuple[Column, Column]:
    """The value of a field of ``row`` as text that is the same for equal values only, and as a number."""
    column = F.col("row")[field.name]
    if isinstance(field.dataType, T.TimestampType):
        micros = F.unix_micros(column)
        return micros.cast("string"), micros / 1e6
    if isinstance(field.dataType, (T.FloatType, T.DoubleType)):
        column = column + F.lit(0).cast(field.dataType)  # turns -0.0 into 0.0, its equal
        return column.cast("string"), F.when(~F.isnan(column), column.cast("double"))
    if isinstance(field.dataType, T.StringType):
        return column, F.length(column).cast("double")
    return column.cast("string"), column.cast("double")


def table_profile(table: DataFrame, name: str) -> DataFrame:
    """One row per column: how many values are null, NaN, different and equal to the most frequent
    one, and the smallest and greatest as a number (times in seconds, text by its length).

    Rows are dealt out evenly and turned into one value per column; equal values are counted
    before they are shuffled, so a value that most rows share costs one row per task. No task holds
    many more than a million values. Columns are numbers, timestamps or text. An empty table gives
    a row of zeros per column."""
    fields = table.schema.fields
    total = table.count() * len(fields)
    values = F.array(*(
        F.struct(F.lit(k).alias("place"), text.alias("value"), number.alias("number"))
        for k, (text, number) in enumerate(map(_value, fields))
    ))
    slot = F.pmod(F.monotonically_increasing_id(), F.lit(16 * (total // ROWS_PER_TASK + 1)))
    each = dealt_by(table.select(slot.alias("slot"), F.struct("*").alias("row")), "slot", rows=total).select("slot", F.inline(values))
    each = each.groupBy("slot", "place", "value").agg(F.count("*").alias("n"), F.min("number").alias("number"))
    each = dealt_by(each.drop("slot"), "place", "value", rows=total).groupBy("place", "value").agg(F.sum("n").alias("n"), F.min("number").alias("number"))
    known = F.col("value").isNotNull()
    floats = [k for k, f in enumerate(fields) if isinstance(f.dataType, (T.FloatType, T.DoubleType))]
    found = each.groupBy("place").agg(
        F.sum("n").alias("row_count"),
        F.sum(F.when(~known, F.col("n")).otherwise(0)).alias("null_count"),
        F.sum(F.when((F.col("value") == "NaN") & F.col("place").isin(floats), F.col("n")).otherwise(0)).alias("nan_count"),
        F.count("value").alias("distinct_count"),
        F.max(F.when(known, F.col("n"))).alias("top_count"),
        F.min("number").alias("min_value"),
        F.max("number").alias("max_value"),
    )
    names = table.sparkSession.createDataFrame([(k, name, f.name) for k, f in enumerate(fields)], "place int, table_name string, column_name string")
    counts = ("row_count", "null_count", "nan_count", "distinct_count", "top_count")
    return names.join(found, "place", "left").select(
        "table_name", "column_name", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts), "min_value", "max_value"
    )


def warehouse_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """The profiles of several tables, by name."""
    return reduce(DataFrame.unionByName, (table_profile(table, name) for name, table in tables.items()))


def reconcile_sales(sales: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Recent sales that the stored table lacks (``missing``), holds only in other versions than the
    latest that arrived (``outdated``), or holds more than once (``repeated``).

    Both tables are reduced to one row for each version of an id before they meet, so an id
    with very many repeats doesn't burden one task."""
    version = F.struct(*TRANSACTION_COLUMNS)
    newest = Window.partitionBy("transaction_id").orderBy(F.desc("arrived_at"), F.desc("arrival_no"))
    single = arrivals.where("transaction_id is not null").groupBy(*TRANSACTION_COLUMNS)
    single = single.agg(F.max(F.struct("arrived_at", "arrival_no")).alias("last")).select(*TRANSACTION_COLUMNS, "last.*")
    latest = single.withColumn("place", F.row_number().over(newest)).where("place = 1").select("transaction_id", version.alias("latest"))

    def counted(revenue: str) -> Column:
        return F.when(is_positive_revenue(revenue), F.col(revenue).cast("double")).otherwise(0.0)

    stored = sales.where("transaction_id is not null").groupBy(*TRANSACTION_COLUMNS).agg(F.count("*").alias("n"))
    stored = stored.select(F.col("transaction_id").alias("stored_id"), version.alias("stored"), "n")
    found = latest.join(stored, F.col("transaction_id") == F.col("stored_id"), "left").groupBy("transaction_id").agg(
        F.first("latest.revenue").alias("revenue"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("stored_rows"),
        F.coalesce(F.sum(F.col("n") * counted("stored.revenue")), F.lit(0.0)).alias("stored_revenue"),
        F.coalesce(F.max(F.col("stored").eqNullSafe(F.col("latest"))), F.lit(False)).alias("current"),
    )
    status = F.when(F.col("stored_rows") == 0, "missing").when(~F.col("current"), "outdated").otherwise("repeated")
    return found.where("stored_rows <> 1 or not current").select(
        "transaction_id", status.alias("status"), "stored_rows", "stored_revenue", counted("revenue").alias("latest_revenue")
    )


def table_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """The rows that differ between two versions of a table, with ``copies``: how many more there
    are ``after`` than ``before``, negative if fewer. Null equals null and NaN equals NaN.

    Equal rows are added up before they are shuffled, and each table is read once."""
    if "copies" in before.columns:
        raise ValueError("the tables have a column named copies")
    columns = [F.col(f"`{c}`") for c in before.columns]
    both = before.select(*columns, F.lit(-1).alias("copies")).unionByName(after.select(*columns, F.lit(1).alias("copies")))
    return both.groupBy(*columns).agg(F.sum("copies").alias("copies")).where("copies <> 0")


def profile_sql(columns: dict[str, dict[str, str]]) -> str:
    """The expected profile as SQL (DuckDB dialect), given each table's columns and their
    types there."""
    parts = []
    for table, kinds in columns.items():
        for column, kind in kinds.items():
            number = {"VARCHAR": f"length({column})", "TIMESTAMP WITH TIME ZONE": f"epoch_us({column}) / 1e6"}.get(kind, column)
            nan = f"isnan({column})" if kind in ("FLOAT", "DOUBLE") else "false"
            parts.append(
                f"SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count, count(*) - count({column}) AS null_count, "
                f"count(*) FILTER ({nan}) AS nan_count, count(DISTINCT {column}) AS distinct_count, "
                f"coalesce((SELECT max(n) FROM (SELECT count({column}) AS n FROM {table} GROUP BY {column})), 0) AS top_count, "
                f"min({number}) FILTER (NOT {nan})::double AS min_value, max({number}) FILTER (NOT {nan})::double AS max_value FROM {table}"
            )
    return " UNION ALL ".join(parts)


# Expected results as SQL (DuckDB dialect, over the views txns, txns_delta and sale_arrivals).
TABLE_CHANGES_SQL = f"""
SELECT transaction_id, product_id, customer_id, revenue, cost, timestamp, date, sum(n)::bigint AS copies
FROM (SELECT *, -1 AS n FROM txns UNION ALL SELECT *, 1 FROM ({MERGE_TRANSACTION_DELTA_SQL})) GROUP BY ALL HAVING sum(n) <> 0
"""

RECONCILE_SALES_SQL = """
WITH a AS (
    SELECT * FROM sale_arrivals WHERE transaction_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY arrived_at DESC, arrival_no DESC) = 1
), j AS (
    SELECT a.transaction_id, count(t.transaction_id) AS stored_rows,
           coalesce(sum(t.revenue::double) FILTER (t.revenue > 0 AND NOT isnan(t.revenue)), 0) AS stored_revenue,
           coalesce(bool_or(t.product_id IS NOT DISTINCT FROM a.product_id AND t.customer_id IS NOT DISTINCT FROM a.customer_id
               AND t.revenue IS NOT DISTINCT FROM a.revenue AND t.cost IS NOT DISTINCT FROM a.cost
               AND t.timestamp IS NOT DISTINCT FROM a.timestamp AND t.date IS NOT DISTINCT FROM a.date)
               FILTER (t.transaction_id IS NOT NULL), false) AS current,
           any_value(CASE WHEN a.revenue > 0 AND NOT isnan(a.revenue) THEN a.revenue::double ELSE 0 END) AS latest_revenue
    FROM a LEFT JOIN txns t ON t.transaction_id = a.transaction_id GROUP BY a.transaction_id
)
SELECT transaction_id, CASE WHEN stored_rows = 0 THEN 'missing' WHEN NOT current THEN 'outdated' ELSE 'repeated' END AS status,
       stored_rows, stored_revenue, latest_revenue
FROM j WHERE stored_rows <> 1 OR NOT current
"""
