"""Landing tables bucketed by key, for point lookups without a full table scan.

A bucketed table is still a flat directory of Parquet files, so existing readers work unchanged and a crawler can keep
appending to it. Spark puts the bucket id in each file name, and a sidecar spec file records how the key was hashed.
Lookups therefore need no catalog. They read the matching buckets' files, plus any files appended after bucketing.
"""

import json
import re
from contextlib import closing
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, regexp_extract

from fairway.sources.storage import resolve_hadoop_path, write_small_file

BUCKET_SPEC_FILE = "_BUCKETS"
# A bucket file name contains the task id, the write id and the bucket id.
BUCKET_FILE_PATTERN = re.compile(r"part-\d+-(?P<write_id>[0-9a-f-]+)_\d+\..*")

# Spark's bucket count limit, and the maximum number of keys to push down as a scan filter.
MAX_BUCKETS, FEW_KEYS = 100_000, 1_000


def write_buckets(rows: DataFrame, output_dir: str, key: str, n_buckets: int) -> None:
    """Write ``rows`` to a new ``output_dir``, bucketed and sorted by ``key``. A skewed bucket gets multiple files."""
    spark = rows.sparkSession
    temp_name = f"buckets_{uuid4().hex}"
    fs, root = resolve_hadoop_path(spark, output_dir)
    if fs.exists(root):
        raise FileExistsError(f"{output_dir} already exists")

    rebalanced_df = (
        rows.withColumn(temp_name, _bucket(key, n_buckets))
        .hint("rebalance", temp_name)
        .drop(temp_name)
    )
    # Spark only writes buckets for a catalog table. This one is external, so dropping it keeps the files.
    rebalanced_df.write.bucketBy(n_buckets, key).sortBy(key).saveAsTable(
        temp_name, "parquet", path=root.toString()
    )
    spark.sql(f"DROP TABLE {temp_name}")

    statuses = fs.listStatusIterator(root)
    file_match = None
    while not file_match and statuses.hasNext():
        file_match = BUCKET_FILE_PATTERN.fullmatch(statuses.next().getPath().getName())
    if file_match:
        bucket_spec = {
            "key": key,
            "n_buckets": n_buckets,
            "write_id": file_match["write_id"],
        }
        write_small_file(
            fs, root.suffix(f"/{BUCKET_SPEC_FILE}"), json.dumps(bucket_spec)
        )


def read_buckets(table: str, schema: str, wanted: DataFrame, key: str) -> DataFrame:
    """Read ``table``, pruned to rows that may match a ``key`` value in ``wanted``. The caller must still join the two.

    If the table is not bucketed by that key, all rows are returned. The selected files are split as usual, so a hot
    key's bucket is read by many tasks.
    """
    spark = wanted.sparkSession
    rows = spark.read.schema(schema).parquet(table)
    bucket_spec = _read_bucket_spec(spark, table)
    if bucket_spec.get("key") != key:
        return rows

    bucket_id = _bucket(key, bucket_spec["n_buckets"]).alias("bucket")
    lookup_rows = (
        wanted.select(col(key).alias("value"), bucket_id).distinct().take(FEW_KEYS + 1)
    )
    if len(lookup_rows) <= FEW_KEYS:
        # Files are sorted by key, so Parquet statistics also let the scan skip most of each bucket.
        rows = rows.filter(col(key).isin([row.value for row in lookup_rows]))
    else:
        lookup_rows = wanted.select(bucket_id).distinct().collect()
    # Spark applies file name predicates during file listing. Files from any other write get an empty bucket id.
    file_bucket_id = regexp_extract(
        "_metadata.file_name", rf"{bucket_spec['write_id']}_(\d+)\.", 1
    )
    return rows.filter(
        file_bucket_id.isin("", *{f"{row.bucket:05d}" for row in lookup_rows})
    )


def _bucket(key: str, n_buckets: int) -> Column:
    return pmod(F.hash(key), n_buckets)


def _read_bucket_spec(spark: SparkSession, table: str) -> dict:
    fs, root = resolve_hadoop_path(spark, table)
    spec_path = root.suffix(f"/{BUCKET_SPEC_FILE}")
    if not (fs.isDirectory(root) and fs.exists(spec_path)):
        return {}
    with closing(fs.open(spec_path)) as file:
        return json.loads(bytes(file.readAllBytes()))
