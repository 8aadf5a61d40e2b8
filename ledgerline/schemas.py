"""Declared schemas of the sales tables and of the metric tables derived from them."""

from pyspark.sql import types as T

TRANSACTION_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.LongType()),
        T.StructField("product_id", T.IntegerType()),
        T.StructField("customer_id", T.IntegerType()),
        T.StructField("revenue", T.FloatType()),
        T.StructField("cost", T.FloatType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("date", T.StringType()),
    ]
)

TRANSACTION_COLUMNS = [f.name for f in TRANSACTION_SCHEMA.fields]

ARRIVAL_SCHEMA = T.StructType(
    [T.StructField("arrival_no", T.LongType()), T.StructField("arrived_at", T.TimestampType()), *TRANSACTION_SCHEMA.fields]
)

ENRICHED_SCHEMA = T.StructType(
    TRANSACTION_SCHEMA.fields
    + [
        T.StructField("profit", T.FloatType()),
        T.StructField("profit_margin", T.DoubleType()),
        T.StructField("processing_date", T.DateType()),
    ]
)

ENRICHED_COLUMNS = [f.name for f in ENRICHED_SCHEMA.fields]

DAILY_METRICS_SCHEMA = T.StructType(
    [
        T.StructField("date", T.StringType()),
        T.StructField("total_revenue", T.DoubleType()),
        T.StructField("total_profit", T.DoubleType()),
        T.StructField("avg_profit_margin", T.DoubleType()),
        T.StructField("transaction_count", T.LongType()),
        T.StructField("unique_products", T.LongType()),
        T.StructField("unique_customers", T.LongType()),
    ]
)

DAILY_METRICS_COLUMNS = [f.name for f in DAILY_METRICS_SCHEMA.fields]

PRODUCT_METRICS_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.IntegerType()),
        T.StructField("total_revenue", T.DoubleType()),
        T.StructField("total_profit", T.DoubleType()),
        T.StructField("transaction_count", T.LongType()),
        T.StructField("avg_profit_margin", T.DoubleType()),
    ]
)

PRODUCT_METRICS_COLUMNS = [f.name for f in PRODUCT_METRICS_SCHEMA.fields]

LISTING_SCHEMA = T.StructType(
    [
        T.StructField("object_key", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("last_modified", T.TimestampType()),
        T.StructField("etag", T.StringType()),
    ]
)

REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("days", T.IntegerType()),
        T.StructField("min_revenue", T.DoubleType()),
        T.StructField("top_n", T.IntegerType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)
