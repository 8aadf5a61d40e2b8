"""Audits of the published snapshot listing (``processed-data/<dataset>/<run day>/...``).

Every audit starts from the listing reduced to distinct object keys, because
overlapping listing pages repeat rows. All work is string functions and
grouped aggregates on the listing, which grows with the number of runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SNAPSHOT_PREFIX = "processed-data"
DAILY_DATASET = "daily-metrics"
SAMPLE_DATASET = "sample-data"

# Spark data file names: part-<task digits>-<36-character write uuid>-c000...
WRITE_ID_PATTERN = r"^part-[0-9]+-(.{36})-c000"


def snapshot_objects(listing: DataFrame) -> DataFrame:
    """Distinct listing keys of the form ``processed-data/<dataset>/<run_date>/<rest>``,
    split at the first three '/', with ``is_data_file`` and ``write_id``.

    A data file's ``rest`` holds no '/', does not start with '.' or '_' and ends
    in '.parquet'. Its write id is null when the name has another form.
    """
    parts = F.split(F.col("object_key"), "/", 4)
    rest = F.col("rest")
    objects = (
        listing.dropDuplicates(["object_key"])
        .withColumn("_parts", parts)
        .filter((F.size("_parts") == 4) & (F.col("_parts")[0] == SNAPSHOT_PREFIX))
        .select(
            "object_key",
            "size_bytes",
            "last_modified",
            F.col("_parts")[1].alias("dataset"),
            F.col("_parts")[2].alias("run_date"),
            F.col("_parts")[3].alias("rest"),
        )
    )
    is_data = ~rest.contains("/") & ~rest.startswith(".") & ~rest.startswith("_") & rest.endswith(".parquet")
    write_id = F.nullif(F.regexp_extract(rest, WRITE_ID_PATTERN, 1), F.lit(""))
    return objects.withColumn("is_data_file", is_data).withColumn(
        "write_id", F.when(F.col("is_data_file"), write_id)
    )


def snapshot_inventory(listing: DataFrame) -> DataFrame:
    """Per dataset and run-day folder: data files, their bytes, empty data files,
    distinct writes and all other keys (nested ones included)."""
    data = F.col("is_data_file")
    return (
        snapshot_objects(listing)
        .groupBy("dataset", "run_date")
        .agg(
            F.count_if(data).alias("data_files"),
            F.coalesce(F.sum(F.when(data, F.col("size_bytes"))), F.lit(0)).cast("long").alias("data_bytes"),
            F.count_if(data & (F.col("size_bytes") == 0)).alias("empty_files"),
            F.count_distinct("write_id").alias("writes"),
            F.count_if(~data).alias("other_files"),
        )
    )


def latest_snapshot(listing: DataFrame) -> DataFrame:
    """Per dataset, the newest run-day folder (as text) holding a non-empty data
    file, with its count and bytes of non-empty data files."""
    folders = (
        snapshot_objects(listing)
        .filter(F.col("is_data_file") & (F.col("size_bytes") > 0))
        .groupBy("dataset", "run_date")
        .agg(F.count(F.lit(1)).alias("data_files"), F.sum("size_bytes").cast("long").alias("data_bytes"))
    )
    # max over a struct keyed by run_date: a partial aggregate, not a window.
    newest = folders.groupBy("dataset").agg(F.max(F.struct("run_date", "data_files", "data_bytes")).alias("_n"))
    return newest.select("dataset", "_n.run_date", "_n.data_files", "_n.data_bytes")


def snapshot_rerun_folders(listing: DataFrame) -> DataFrame:
    """Folders whose data files carry two or more write ids. The current write is
    the one whose files were modified last (ties to the greater id); every data
    file of another write is stale."""
    per_write = (
        snapshot_objects(listing)
        .filter(F.col("write_id").isNotNull())
        .groupBy("dataset", "run_date", "write_id")
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.sum("size_bytes").alias("bytes"),
            F.max("last_modified").alias("modified"),
        )
    )
    folders = per_write.groupBy("dataset", "run_date").agg(
        F.count(F.lit(1)).alias("writes"),
        F.sum("files").alias("_files"),
        F.sum("bytes").alias("_bytes"),
        F.max(F.struct("modified", "write_id", "files", "bytes")).alias("_current"),
    )
    return folders.filter(F.col("writes") >= 2).select(
        "dataset",
        "run_date",
        "writes",
        F.col("_current.write_id").alias("current_write"),
        (F.col("_files") - F.col("_current.files")).cast("long").alias("stale_files"),
        (F.col("_bytes") - F.col("_current.bytes")).cast("long").alias("stale_bytes"),
    )


def stray_kind():
    rest = F.col("rest")
    return (
        F.when(rest.startswith("_temporary/"), F.lit("temporary"))
        .when(rest.startswith("_"), F.lit("marker"))
        .when(rest.startswith(".") & rest.endswith(".crc"), F.lit("checksum"))
        .when(F.col("is_data_file") & (F.col("size_bytes") == 0), F.lit("empty"))
        .otherwise(F.lit("other"))
    )


def stray_files(listing: DataFrame) -> DataFrame:
    """Keys in snapshot folders that are not usable data: temporary files,
    markers, checksums, empty data files and anything else."""
    return (
        snapshot_objects(listing)
        .filter(~(F.col("is_data_file") & (F.col("size_bytes") > 0)))
        .select("object_key", "dataset", "run_date", stray_kind().alias("kind"), "size_bytes")
    )


def status_history(listing: DataFrame) -> DataFrame:
    """Per run day with any folder: whether each dataset landed a data file, and
    'completed' only when both did."""
    data = F.col("is_data_file")
    out = (
        snapshot_objects(listing)
        .groupBy("run_date")
        .agg(
            F.bool_or(data & (F.col("dataset") == DAILY_DATASET)).alias("daily_metrics"),
            F.bool_or(data & (F.col("dataset") == SAMPLE_DATASET)).alias("sample_data"),
        )
    )
    return out.withColumn(
        "etl_status",
        F.when(F.col("daily_metrics") & F.col("sample_data"), F.lit("completed")).otherwise(F.lit("no_data")),
    )


# Expected results as SQL (DuckDB dialect, over a view named landed_files). The first
# part splits the distinct keys into folders and marks data files.
SNAPSHOT_OBJECTS_SQL = """
WITH keys AS (
    SELECT DISTINCT object_key, size_bytes, last_modified FROM landed_files
), split AS (
    SELECT object_key, size_bytes, last_modified,
           regexp_extract(object_key, '^processed-data/([^/]*)/([^/]*)/(.*)$', 1) AS dataset,
           regexp_extract(object_key, '^processed-data/([^/]*)/([^/]*)/(.*)$', 2) AS run_date,
           regexp_extract(object_key, '^processed-data/([^/]*)/([^/]*)/(.*)$', 3) AS rest
    FROM keys
    WHERE regexp_matches(object_key, '^processed-data/[^/]*/[^/]*/')
), marked AS (
    SELECT *, (NOT contains(rest, '/') AND NOT starts_with(rest, '.') AND NOT starts_with(rest, '_')
               AND ends_with(rest, '.parquet')) AS is_data_file
    FROM split
), objects AS (
    SELECT *, CASE WHEN is_data_file
                   THEN NULLIF(regexp_extract(rest, '^part-[0-9]+-(.{36})-c000', 1), '') END AS write_id
    FROM marked
)
"""

SNAPSHOT_INVENTORY_SQL = SNAPSHOT_OBJECTS_SQL + """
SELECT dataset, run_date,
       COUNT(*) FILTER (WHERE is_data_file) AS data_files,
       CAST(COALESCE(SUM(size_bytes) FILTER (WHERE is_data_file), 0) AS BIGINT) AS data_bytes,
       COUNT(*) FILTER (WHERE is_data_file AND size_bytes = 0) AS empty_files,
       COUNT(DISTINCT write_id) AS writes,
       COUNT(*) FILTER (WHERE NOT is_data_file) AS other_files
FROM objects GROUP BY dataset, run_date
"""

LATEST_SNAPSHOT_SQL = SNAPSHOT_OBJECTS_SQL + """
, folders AS (
    SELECT dataset, run_date, COUNT(*) AS data_files, CAST(SUM(size_bytes) AS BIGINT) AS data_bytes
    FROM objects WHERE is_data_file AND size_bytes > 0 GROUP BY dataset, run_date
)
SELECT dataset, run_date, data_files, data_bytes FROM folders
QUALIFY row_number() OVER (PARTITION BY dataset ORDER BY run_date DESC) = 1
"""

SNAPSHOT_RERUN_FOLDERS_SQL = SNAPSHOT_OBJECTS_SQL + """
, per_write AS (
    SELECT dataset, run_date, write_id, COUNT(*) AS files, SUM(size_bytes) AS bytes, MAX(last_modified) AS modified
    FROM objects WHERE write_id IS NOT NULL GROUP BY dataset, run_date, write_id
), folders AS (
    SELECT dataset, run_date, COUNT(*) AS writes, SUM(files) AS all_files, SUM(bytes) AS all_bytes
    FROM per_write GROUP BY dataset, run_date HAVING COUNT(*) >= 2
), current AS (
    SELECT * FROM per_write
    QUALIFY row_number() OVER (PARTITION BY dataset, run_date ORDER BY modified DESC, write_id DESC) = 1
)
SELECT f.dataset, f.run_date, f.writes, c.write_id AS current_write,
       CAST(f.all_files - c.files AS BIGINT) AS stale_files, CAST(f.all_bytes - c.bytes AS BIGINT) AS stale_bytes
FROM folders f JOIN current c ON f.dataset = c.dataset AND f.run_date = c.run_date
"""

STRAY_FILES_SQL = SNAPSHOT_OBJECTS_SQL + """
SELECT object_key, dataset, run_date,
       CASE WHEN starts_with(rest, '_temporary/') THEN 'temporary'
            WHEN starts_with(rest, '_') THEN 'marker'
            WHEN starts_with(rest, '.') AND ends_with(rest, '.crc') THEN 'checksum'
            WHEN is_data_file AND size_bytes = 0 THEN 'empty'
            ELSE 'other' END AS kind,
       size_bytes
FROM objects WHERE NOT (is_data_file AND size_bytes > 0)
"""

STATUS_HISTORY_SQL = SNAPSHOT_OBJECTS_SQL + """
SELECT run_date,
       bool_or(is_data_file AND dataset = 'daily-metrics') AS daily_metrics,
       bool_or(is_data_file AND dataset = 'sample-data') AS sample_data,
       CASE WHEN bool_or(is_data_file AND dataset = 'daily-metrics') AND bool_or(is_data_file AND dataset = 'sample-data')
            THEN 'completed' ELSE 'no_data' END AS etl_status
FROM objects GROUP BY run_date
"""
