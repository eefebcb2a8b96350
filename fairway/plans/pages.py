"""Jobs that process landed HTML pages: port call detail pages and other portal pages with tables to export.

A detail page is usable if it has HTTP status 200 and is not empty. Unless noted otherwise, jobs process every usable
fetch, including refetches. When ``store`` is given, jobs read parsed pages from it instead of parsing the raw HTML.
"""

import logging
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    count_if,
    get,
    inline,
    lit,
    map_from_entries,
    map_keys,
    posexplode,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    trunc,
    when,
)

from fairway.functions.call_page import (
    COMPOSITE_FIELDS,
    SHIP_TABLE_INDEX,
    fact_tables,
    merge_repeated_keys,
    page_services,
    slice_by_span,
    text_of,
    with_particulars,
    with_schedule,
    with_title,
)
from fairway.functions.values import CAPTAIN_LABELS, clean_captain, to_utc_date
from fairway.operators.ordered import running_window
from fairway.schema import (
    DETAIL_PAGES_SCHEMA,
    PILOTAGE_SERVICE,
    TABLE_PAGES_SCHEMA,
    TONNAGES_KEY,
)
from fairway.sources.csv_files import to_sparse_csv_lines, write_csv_lines
from fairway.sources.markup import (
    FETCH_KEYS,
    prefilter_by_keys,
    newest_per_call,
    parse_page_outlines,
    filter_usable_pages,
)
from fairway.sources.page_store import read_outlines
from fairway.sources.single_file import write_json_array
from fairway.sources.storage import ensure_checkpoint_dir

log = logging.getLogger(__name__)

UNREADABLE_PAGE_OUTCOMES = ["fetch_failed", "empty_page", "no_title", "no_tables"]

# Sort key for table record fields: by page, then record, then left-to-right position.
FIELD_ORDER = ["table_page_id", "record_index", "place"]


def page_text(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Extract each page's visible text, even from malformed HTML, and count its text fragments and tables."""
    return read_outlines(spark, data_dir, store, "page_id").select(
        "page_id",
        size("pieces").alias("n_pieces"),
        size("tables").alias("n_tables"),
        array_join("pieces", " ").alias("page_text"),
    )


def page_titles(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Extract each page's title and split it into call number and ship name. Pages without a title are dropped."""
    return (
        read_outlines(spark, data_dir, store, "page_id")
        .transform(with_title)
        .filter(col("title").isNotNull())
        .select("page_id", "title", "title_source", "no_pkk", "nama_kapal")
    )


def extract_captain_badge() -> Column:
    """Return the badge text of the first captain label with a nearby badge, falling back to the page's first badge."""
    label_pattern = "(?i)" + "|".join(CAPTAIN_LABELS)
    label_badges = F.filter(
        "nearby_badges",
        lambda entry: get("pieces", entry["piece"]).rlike(label_pattern),
    )
    label_badge_text = text_of(get("badges", get(label_badges, 0)["badge"]), "")
    first_badge_text = text_of(get("badges", 0), "")
    return coalesce(label_badge_text, when(first_badge_text != "", first_badge_text))


def captain_names(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Extract each page's raw and cleaned captain name from the badge nearest to a captain label."""
    return (
        read_outlines(spark, data_dir, store, "page_id", with_badges=True)
        .select("page_id", extract_captain_badge().alias("badge_text"))
        .withColumn("captain", clean_captain(col("badge_text")))
    )


def page_table_cells(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Explode each page's tables into one row per cell. Nested table cells also appear under their enclosing rows."""
    table = col("table")
    row = col("row")
    cell = col("cell")
    return (
        read_outlines(spark, data_dir, store, "page_id")
        .select("*", posexplode("tables").alias("table_index", "table"))
        .select(
            "*",
            posexplode(F.slice("rows", table["start"] + 1, table["size"])).alias(
                "row_index", "row"
            ),
        )
        .select(
            "*",
            posexplode(F.slice("cells", row["start"] + 1, row["size"])).alias(
                "cell_index", "cell"
            ),
        )
        .select(
            "page_id",
            "table_index",
            "row_index",
            "cell_index",
            cell["is_header"].alias("is_header"),
            array_join(F.slice("pieces", cell["start"] + 1, cell["size"]), " ").alias(
                "cell_text"
            ),
        )
    )


def page_facts(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Extract key-value pairs from each page's ship and dates tables, keeping the last value for duplicate keys."""
    return (
        read_outlines(spark, data_dir, store, "page_id")
        .select("page_id", posexplode(fact_tables()).alias("table_index", "facts"))
        .select(
            "page_id", "table_index", posexplode("facts").alias("fact_index", "fact")
        )
        .select(
            "page_id",
            "table_index",
            col("fact.key").alias("fact_key"),
            "fact_index",
            col("fact.value").alias("fact_value"),
        )
    )


def ship_particulars(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Split each page's ship facts into company, flag, identifiers, tonnages, drafts and dimensions, all as strings."""
    component_columns = [name for names in COMPOSITE_FIELDS.values() for name in names]
    return (
        read_outlines(spark, data_dir, store, "page_id")
        .withColumn("facts", fact_tables())
        .transform(with_particulars, *COMPOSITE_FIELDS)
        .select("page_id", "nama_perusahaan", *component_columns)
    )


def call_schedule(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Extract each page's ETA and ETD with their sources, along with the route type and next stop."""
    return (
        read_outlines(spark, data_dir, store, "page_id")
        .withColumn("facts", fact_tables())
        .transform(with_schedule)
        .select(
            "page_id",
            "eta",
            "eta_source",
            "etd",
            "etd_source",
            "jenis_trayek",
            "singgah",
        )
    )


def call_cards(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Summarize each call from its latest page: title, captain, ETA, ETD and one line per ship fact."""
    fact_lines = transform(
        get("facts", SHIP_TABLE_INDEX),
        lambda fact: concat_ws(": ", fact["key"], fact["value"]),
    )
    return (
        read_outlines(spark, data_dir, store, *FETCH_KEYS, with_badges=True)
        .transform(with_title)
        .withColumn("facts", fact_tables())
        .transform(with_schedule)
        .select(
            *FETCH_KEYS,
            "title",
            clean_captain(extract_captain_badge()).alias("captain"),
            "eta",
            "etd",
            concat_ws("\n", fact_lines).alias("ship_facts"),
        )
        .transform(newest_per_call)
        .drop("fetched_at")
    )


def page_validation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Label each fetch with the first reason it is excluded from the report, if any, and quarantine unreadable pages.

    ``title_matches`` indicates whether the title's call number matches the requested one. Quarantined pages are written
    to ``output`` with their raw HTML. Only usable pages are parsed, and only the HTML of unreadable pages is shuffled.
    """
    checkpoint_dir = ensure_checkpoint_dir(spark)
    output = output or f"{checkpoint_dir}/page-quarantine-{uuid4()}"
    fetches = spark.read.schema(DETAIL_PAGES_SCHEMA).parquet(
        f"{data_dir}/detail_pages.parquet"
    )

    page_outcome = (
        when(col("title").isNull(), "no_title")
        .when(size("tables") == 0, "no_tables")
        .when(size("departures") == 0, "no_departure")
        .when(get("departures", 0) == PILOTAGE_SERVICE, "reported")
        .when(array_contains("departures", PILOTAGE_SERVICE), "pilotage_not_first")
        .otherwise("no_pilotage")
    )
    fetch_error = when(~col("http_status").eqNullSafe(200), "fetch_failed")
    fetch_error = fetch_error.when(coalesce("html", lit("")) == "", "empty_page")
    unusable = fetches.select(
        "page_id", "nomor_pkk", fetch_error.alias("outcome")
    ).filter(col("outcome").isNotNull())
    outcomes = (
        parse_page_outlines(filter_usable_pages(fetches), "page_id", "nomor_pkk")
        .transform(with_title)
        .withColumn("departures", page_services("departure")["layanan"])
        .withColumns(
            {
                "outcome": page_outcome,
                "title_matches": col("no_pkk") == col("nomor_pkk"),
            }
        )
        .select("page_id", "nomor_pkk", "outcome", "title_matches")
        .unionByName(unusable, allowMissingColumns=True)
        .checkpoint()
    )

    unreadable = outcomes.filter(col("outcome").isin(UNREADABLE_PAGE_OUTCOMES)).drop(
        "title_matches"
    )
    raw_html = prefilter_by_keys(fetches, unreadable, "page_id").select(
        "page_id", "html"
    )
    unreadable.join(raw_html, "page_id").write.parquet(output)
    log.info("Quarantined the unreadable pages in %s", output)
    return outcomes


def page_layout_drift(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Track the portal's page layouts by month to detect drift before it causes blank values in the report.

    A layout is identified by the title source and the set of keys in the ship table.
    """
    ensure_checkpoint_dir(spark)

    layouts = (
        read_outlines(spark, data_dir, store, "fetched_at")
        .transform(with_title)
        .withColumn("facts", fact_tables())
        .transform(with_particulars, TONNAGES_KEY)
        .groupBy(
            trunc(to_utc_date(col("fetched_at")), "month").alias("fetch_month"),
            coalesce("title_source", lit("none")).alias("title_source"),
            concat_ws("|", sort_array(map_keys("ship"))).alias("fact_keys"),
        )
        .agg(count("*").alias("n_pages"), count_if(col("gt") == "").alias("n_blank_gt"))
        .checkpoint()
    )
    monthly_totals = layouts.groupBy("fetch_month").agg(
        F.sum("n_pages").alias("n_in_month")
    )
    # Window partitions stay small: each layout has at most one row per month.
    first_month = F.min("fetch_month").over(
        Window.partitionBy("title_source", "fact_keys")
    )
    return layouts.join(monthly_totals, "fetch_month").select(
        "fetch_month",
        "title_source",
        "fact_keys",
        "n_pages",
        (col("n_pages") / col("n_in_month")).alias("page_share"),
        "n_blank_gt",
        (col("fetch_month") == first_month).alias("is_new"),
    )


def extract_first_table_records(pages: DataFrame) -> DataFrame:
    """Parse each page's first table into ``table_page_id``, ``record_index`` and ``fields`` (ordered key-value pairs).

    The first row supplies field names if it has a header cell; other fields are named ``col_<position>``. Each body row
    with data cells becomes a record, ignoring its header cells. Duplicate field names keep the last value.
    """

    def extract_row_values(row: Column) -> Column:
        data_cells = F.filter(
            slice_by_span("cells", row), lambda cell: ~cell["is_header"]
        )
        return transform(data_cells, lambda cell: text_of(cell))

    def build_field(value: Column, index: Column) -> Column:
        name = coalesce(get("header", index), concat(lit("col_"), index.cast("string")))
        return struct(name.alias("key"), value.alias("value"))

    parallelism = pages.sparkSession.sparkContext.defaultParallelism
    if pages.rdd.getNumPartitions() < parallelism:
        pages = pages.repartition(parallelism, "table_page_id")

    table = get("tables", 0)
    first_row_cells = slice_by_span("cells", get("rows", table["start"]))
    has_header = array_contains(first_row_cells["is_header"], True)
    body_rows = F.filter(
        slice_by_span("rows", table), lambda _, i: (i > 0) | col("header").isNull()
    )
    non_empty_rows = F.filter(
        transform(body_rows, extract_row_values), lambda values: size(values) > 0
    )
    records = merge_repeated_keys(
        transform(non_empty_rows, lambda values: transform(values, build_field))
    )
    return (
        parse_page_outlines(pages, "table_page_id")
        .withColumn(
            "header",
            when(has_header, transform(first_row_cells, lambda cell: text_of(cell))),
        )
        .select("table_page_id", posexplode(records).alias("record_index", "fields"))
    )


def table_records_export(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_files: bool = False,
) -> DataFrame:
    """Export the records of each table page's first table as JSON Lines and CSV, and return one row per field.

    Each JSON record contains only its own fields. The CSV header lists all field names in first-seen order, and missing
    fields are left blank. Both outputs are directories of part files, unless ``as_files`` is set, which writes the
    sorted files ``records.json`` (a JSON array) and ``records.csv``. Nothing is written if there are no records.
    """
    checkpoint_dir = ensure_checkpoint_dir(spark)
    output = output or f"{checkpoint_dir}/table-records-{uuid4()}"
    pages = spark.read.schema(TABLE_PAGES_SCHEMA).parquet(
        f"{data_dir}/table_pages.parquet"
    )

    records = extract_first_table_records(pages).checkpoint()
    field_names = (
        records.select(
            "table_page_id",
            "record_index",
            posexplode("fields.key").alias("place", "field_name"),
        )
        .groupBy("field_name")
        .agg(F.min(struct(FIELD_ORDER)).alias("first_seen"))
        .orderBy("first_seen")
        .select("field_name")
    )
    cells = records.orderBy("table_page_id", "record_index") if as_files else records
    cells = cells.select(col("fields").alias("cells"))
    lines, headers = to_sparse_csv_lines(cells, field_names)

    if headers:
        if as_files:
            write_json_array(cells, f"{output}/records.json")
        else:
            cells.select(to_json(map_from_entries("cells"))).write.text(
                f"{output}/json"
            )
        write_csv_lines(
            lines,
            headers,
            f"{output}/records.csv" if as_files else f"{output}/csv",
            byte_order_mark=False,
        )
        log.info("Saved the table records to %s", output)
    else:
        log.info("No table records to save")
    return records.select(
        "table_page_id",
        "record_index",
        inline("fields").alias("field_name", "field_value"),
    )


def table_key_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct field names of all table records, indexed in first-seen order, with their frequencies."""
    pages = spark.read.schema(TABLE_PAGES_SCHEMA).parquet(
        f"{data_dir}/table_pages.parquet"
    )

    page_field_stats = (
        extract_first_table_records(pages)
        .select(
            "table_page_id",
            "record_index",
            posexplode("fields.key").alias("place", "field_name"),
        )
        .groupBy("field_name", "table_page_id", "place")
        .agg(F.min("record_index").alias("record_index"), count("*").alias("n_records"))
    )
    field_stats = page_field_stats.groupBy("field_name").agg(
        F.min(struct(FIELD_ORDER)).alias("first_seen"),
        F.sum("n_records").alias("n_records"),
        count_distinct("table_page_id").alias("n_pages"),
    )
    header_fields = field_stats.withColumn("header", lit(1))
    return running_window(
        header_fields, ["header"], ["first_seen"], totals={"number": lit(1)}
    ).select(
        "field_name",
        (col("number") - 1).cast("int").alias("column_index"),
        col("first_seen.table_page_id").alias("first_page_id"),
        "n_records",
        "n_pages",
    )
