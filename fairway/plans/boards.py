"""Ad hoc SQL over the data directory and its embedded HTML tables, and ship search across the portal's boards."""

from pyspark.sql import DataFrame, SparkSession

from fairway.functions.html_tables import register_html_functions
from fairway.plans.ships import ship_register
from fairway.schema import TABLE_PAGES_SCHEMA
from fairway.sources.markup import prefilter_by_keys
from fairway.sources.storage import resolve_hadoop_path

BOARD_CELLS_SQL = """
    SELECT cell.cell_text AS ship, table_page_id, url, fetched_at, line.table_index, line.row_index, line.cells
    FROM {pages}, LATERAL table_rows(html) AS line, LATERAL inline(line.cells) AS cell
"""

# Pre-aggregate by ship and URL to spread a frequently mentioned ship across many tasks and avoid skew.
SIGHTINGS_SQL = """
    WITH by_url AS (
        SELECT ship, count(DISTINCT table_page_id) AS n_pages, min(fetched_at) AS first_seen,
            max(struct(
                fetched_at, table_page_id, -table_index, -row_index, url, array_join(cells.cell_text, ' | ') AS line
            )) AS latest
        FROM {cells} GROUP BY ship, url
    ), by_ship AS (
        SELECT ship, sum(n_pages) AS n_pages, count(*) AS n_urls, min(first_seen) AS first_seen, max(latest) AS latest
        FROM by_url GROUP BY ship
    )
    SELECT imo, ship, coalesce(n_pages, 0) AS n_pages, coalesce(n_urls, 0) AS n_urls, first_seen,
        latest.fetched_at AS last_seen, latest.url AS last_url, latest.line AS last_row
    FROM {ships} LEFT JOIN (SELECT /*+ REBALANCE */ * FROM by_ship) USING (ship)
"""


def sql(spark: SparkSession, data_dir: str, statement: str) -> DataFrame:
    """Run a Spark SQL statement with each Parquet table in ``data_dir`` registered as a temp view of the same name.

    ``LATERAL table_cells(html)`` and ``LATERAL table_rows(html)`` join a row to the tables parsed from its HTML.
    """
    fs, data_path = resolve_hadoop_path(spark, data_dir)
    for table_path in (status.getPath() for status in fs.listStatus(data_path)):
        name, _, extension = table_path.getName().partition(".")
        if extension == "parquet" and name.isidentifier():
            spark.read.parquet(table_path.toString()).createOrReplaceTempView(name)
    register_html_functions(spark)
    return spark.sql(statement)


def board_ship_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find where and when each registered ship appears in the berth plans, arrival lists and queues.

    A cell's full text must equal the ship's name, so ships with the same name share sightings. Each page counts once.
    ``last_row`` is the first matching row on the latest matching page. Ships with no matches have zero counts.
    """
    pages = spark.read.schema(TABLE_PAGES_SCHEMA).parquet(
        f"{data_dir}/table_pages.parquet"
    )
    if pages.rdd.getNumPartitions() < spark.sparkContext.defaultParallelism:
        pages = pages.repartition(
            spark.sparkContext.defaultParallelism, "table_page_id"
        )
    ships = ship_register(spark, data_dir).select("imo", "ship")

    register_html_functions(spark)
    # Most cells contain times and berths. Filter them out before the shuffle, regardless of the ship register's size.
    cells = prefilter_by_keys(spark.sql(BOARD_CELLS_SQL, pages=pages), ships, "ship")
    return spark.sql(SIGHTINGS_SQL, cells=cells, ships=ships)
