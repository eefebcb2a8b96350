"""A store of parsed pages that deduplicates content and supports port call lookups without a full scan.

``contents`` holds one outline per distinct HTML document, identified by its SHA-256, along with the keys of the first
page that had it; that page's ID is the ``content_id``. ``fetches`` maps each page to its content. Both tables are
hash-bucketed and sorted by key, so a lookup reads only the matching buckets.

Refreshes are append-only: each atomically commits one new directory. The store supports a single writer.
"""

import logging
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    pmod,
    sha2,
    unhex,
    when,
    xxhash64,
)

from fairway.schema import DETAIL_PAGES_SCHEMA
from fairway.sources.markup import (
    BADGES_SCHEMA,
    FETCH_KEYS,
    USABLE_PAGE_FILTER,
    OUTLINE_SCHEMA,
    prefilter_by_keys,
    newest_per_call,
    parse_page_outlines,
    filter_usable_pages,
)
from fairway.sources.storage import (
    ensure_checkpoint_dir,
    resolve_hadoop_path,
    replacing,
)

log = logging.getLogger(__name__)

DEFAULT_BUCKETS = 16
# Maximum number of keys to push down as a scan filter, and maximum number of page IDs to broadcast.
FEW_KEYS, MAX_BROADCAST_IDS = 1_000, 2_000_000


class Table(NamedTuple):
    name: str
    key: str
    schema: str


PAGE_COLUMNS = [*FETCH_KEYS, "port_code"]
FETCHES_TABLE = Table(
    "fetches",
    "nomor_pkk",
    "nomor_pkk string, page_id long, fetched_at timestamp, port_code string, content_id long",
)
CONTENTS_TABLE = Table(
    "contents",
    "content_id",
    f"{FETCHES_TABLE.schema}, digest binary, parsed_in int, {OUTLINE_SCHEMA}, {BADGES_SCHEMA}",
)


class Refresh(NamedTuple):
    """Refresh statistics: the 1-based refresh number and counts of pages added, contents parsed and contents reused."""

    number: int
    n_added: int
    n_parsed: int
    n_reused: int


class PageStore:
    """A page store in ``folder``. A new store starts empty with ``n_buckets``; an existing one keeps its count."""

    def __init__(
        self, spark: SparkSession, folder: str, n_buckets: int = DEFAULT_BUCKETS
    ):
        ensure_checkpoint_dir(spark)
        fs, root = resolve_hadoop_path(spark, folder)
        names = (
            (entry.getPath().getName() for entry in fs.listStatus(root))
            if fs.exists(root)
            else ()
        )
        self.spark, self.folder = spark, folder
        self.refreshes = sorted(name for name in names if name.startswith("refresh-"))
        self.n_buckets = (
            int(self.refreshes[-1].split("-")[3]) if self.refreshes else n_buckets
        )

    def refresh(self, fetches_df: DataFrame) -> Refresh:
        """Ingest the usable pages in ``fetches_df``, parsing only content that is not already stored.

        Pages may arrive in any order and across any number of refreshes; a ``page_id`` keeps its original content.
        Only digests are compared, so previously parsed HTML is never shuffled.
        """
        number = self._last_number() + 1
        pages_df = fetches_df.filter(USABLE_PAGE_FILTER)
        digest = unhex(sha2("html", 256)).alias("digest")
        existing_df = self.fetches().select("page_id", lit(True).alias("is_known"))
        incoming_df = (
            pages_df.select(*PAGE_COLUMNS, digest)
            .join(existing_df, "page_id", "left")
            .checkpoint()
        )
        digests_df = (
            incoming_df.groupBy("digest")
            .agg(F.min(when(isnull("is_known"), col("page_id"))).alias("page_id"))
            .join(self.contents().select("digest", "content_id"), "digest", "left")
            .withColumns(
                {
                    "new": isnull("content_id"),
                    "content_id": coalesce("content_id", "page_id"),
                }
            )
            .drop("page_id")
            .dropna()
            .checkpoint()
        )
        n_digests, n_new = digests_df.agg(count("*"), count_if("new")).first()
        added_df = incoming_df.filter(isnull("is_known")).join(digests_df, "digest")
        added_df = added_df.select(*PAGE_COLUMNS, "content_id").checkpoint()
        stats = Refresh(number, added_df.count(), n_new, n_digests - n_new)

        new_ids_df = digests_df.filter(col("new")).select(
            col("content_id").alias("page_id")
        )
        if n_new <= MAX_BROADCAST_IDS:
            unparsed_df = pages_df.join(broadcast(new_ids_df), "page_id", "left_semi")
        else:
            unparsed_df = prefilter_by_keys(pages_df, new_ids_df, "page_id").join(
                new_ids_df, "page_id", "left_semi"
            )
        if fetches_df.rdd.getNumPartitions() < (
            parallelism := self.spark.sparkContext.defaultParallelism
        ):
            unparsed_df = unparsed_df.repartition(parallelism, "page_id")
        outlines_df = parse_page_outlines(
            unparsed_df.withColumn("digest", digest),
            *PAGE_COLUMNS,
            "digest",
            with_badges=True,
        )
        outlines_df = outlines_df.withColumns(
            {"content_id": col("page_id"), "parsed_in": lit(number)}
        )

        name = self._refresh_name(number)
        with replacing(self.spark, f"{self.folder}/{name}") as staging_dir:
            fs, path = resolve_hadoop_path(self.spark, staging_dir)
            fs.mkdirs(path)
            if stats.n_parsed:
                self._write(CONTENTS_TABLE, outlines_df, staging_dir)
            if stats.n_added:
                self._write(FETCHES_TABLE, added_df, staging_dir)
        self.refreshes.append(name)
        log.info("Refresh %d added %d pages, parsed %d contents and reused %d", *stats)
        return stats

    def compact(self, n_buckets: int | None = None) -> None:
        """Compact all refreshes into one, optionally rebucketing into ``n_buckets``. The old store is retained."""
        if self.refreshes:
            compacted = PageStore(self.spark, self.folder)
            compacted.n_buckets = n_buckets or self.n_buckets
            name = compacted._refresh_name(self._last_number())
            with replacing(self.spark, self.folder) as staging_dir:
                for table in FETCHES_TABLE, CONTENTS_TABLE:
                    compacted._write(table, self._read(table), f"{staging_dir}/{name}")
            self.refreshes, self.n_buckets = [name], compacted.n_buckets

    def fetches(self) -> DataFrame:
        return self._read(FETCHES_TABLE)

    def contents(self) -> DataFrame:
        return self._read(CONTENTS_TABLE)

    def outlines(self) -> DataFrame:
        """Return ``PAGE_COLUMNS`` and the outline for every page. Only content shared by multiple pages is joined."""
        contents_df = self.contents().drop("digest", "parsed_in")
        duplicates_df = self.fetches().filter(col("page_id") != col("content_id"))
        shared_df = prefilter_by_keys(
            contents_df.drop(*PAGE_COLUMNS), duplicates_df, "content_id"
        )
        return contents_df.unionByName(
            duplicates_df.join(shared_df, "content_id")
        ).drop("content_id")

    def current_outlines(self, calls_df: DataFrame) -> DataFrame:
        """Return ``PAGE_COLUMNS`` and the latest page's outline for each ``nomor_pkk`` in ``calls_df`` with a page."""
        latest_df = newest_per_call(
            self._look_up(FETCHES_TABLE, calls_df).join(
                calls_df, "nomor_pkk", "left_semi"
            )
        ).checkpoint()
        contents_df = self._look_up(CONTENTS_TABLE, latest_df).drop(
            *PAGE_COLUMNS, "digest", "parsed_in"
        )
        return latest_df.join(contents_df, "content_id").drop("content_id")

    def _look_up(self, table: Table, keys_df: DataFrame) -> DataFrame:
        """Return the rows whose key is in ``keys_df``.

        Large key sets touch every bucket anyway, so they use a Bloom filter and may return false positives.
        """
        keys = (
            keys_df.select(table.key, self._bucket(table)).distinct().take(FEW_KEYS + 1)
        )
        if len(keys) > FEW_KEYS:
            return prefilter_by_keys(self._read(table), keys_df, table.key)
        return self._read(table, {bucket for _, bucket in keys}).filter(
            col(table.key).isin([key for key, _ in keys])
        )

    def _read(self, table: Table, buckets: Iterable[int] | None = None) -> DataFrame:
        fs, root = resolve_hadoop_path(self.spark, self.folder)
        suffixes = (
            [""] if buckets is None else [f"/bucket={bucket}" for bucket in buckets]
        )
        paths = (
            root.suffix(f"/{refresh}/{table.name}{suffix}")
            for refresh in self.refreshes
            for suffix in suffixes
        )
        existing_paths = [path.toString() for path in paths if fs.exists(path)]
        return self.spark.read.schema(table.schema).parquet(
            *existing_paths, recursiveFileLookup=True
        )

    def _write(self, table: Table, df: DataFrame, folder: str) -> None:
        # Rebalance so a bucket skewed by a frequently fetched port call is split across multiple files.
        bucketed_df = df.withColumn("bucket", self._bucket(table)).hint(
            "rebalance", "bucket"
        )
        sorted_df = bucketed_df.sortWithinPartitions("bucket", table.key)
        sorted_df.write.parquet(f"{folder}/{table.name}", partitionBy="bucket")

    def _bucket(self, table: Table) -> Column:
        return pmod(xxhash64(table.key), self.n_buckets)

    def _last_number(self) -> int:
        return int(self.refreshes[-1].split("-")[1]) if self.refreshes else 0

    def _refresh_name(self, number: int) -> str:
        return f"refresh-{number:08d}-buckets-{self.n_buckets}"


def open_store(spark: SparkSession, folder: str) -> PageStore:
    """Open the store in ``folder`` for reading. Raise if it is missing, so a mistyped path is not read as empty."""
    store = PageStore(spark, folder)
    if not store.refreshes:
        raise FileNotFoundError(f"{folder} holds no page store")
    return store


def read_outlines(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None,
    *keep_cols: str,
    with_badges: bool = False,
) -> DataFrame:
    """Return each usable page's outline and the ``PAGE_COLUMNS`` listed in ``keep_cols``.

    Read from ``store_dir`` if given; otherwise parse the raw pages.
    """
    if store_dir:
        return (
            open_store(spark, store_dir)
            .outlines()
            .drop(*(name for name in PAGE_COLUMNS if name not in keep_cols))
        )
    fetches_df = spark.read.schema(DETAIL_PAGES_SCHEMA).parquet(
        f"{data_dir}/detail_pages.parquet"
    )
    return parse_page_outlines(
        filter_usable_pages(fetches_df), *keep_cols, with_badges=with_badges
    )
