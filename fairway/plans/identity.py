"""Entity resolution jobs for ship exports and company names.

Each job builds edges between records without an all-pairs comparison, then groups them by connected component.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_min,
    array_prepend,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    explode,
    floor,
    format_string,
    greatest,
    inline,
    least,
    left,
    lit,
    min_by,
    pmod,
    regexp_replace,
    row_number,
    sequence,
    sha2,
    size,
    split,
    struct,
    substr,
    substring,
    transform,
    upper,
    when,
    xxhash64,
    zip_with,
)

from fairway.functions.values import CALL_NUMBER_PATTERN, null_if_missing
from fairway.operators.graph import connected_components
from fairway.plans.ships import clean_exports
from fairway.schema import REPORT_ROWS_SCHEMA, SHIP_EXPORTS
from fairway.sources.storage import ensure_checkpoint_dir

# Names are normalized to uppercase alphanumerics: ASCII only for spelling groups, any script for company resolution.
SPELLING_STRIP_PATTERN = "[^A-Za-z0-9]+"
NAME_STRIP_PATTERN = r"[^\p{L}\p{M}\p{N}]+"
DIGEST_LENGTH = 64
SECTION_LENGTH = 128

# With these weights, a one-character typo needs some ship overlap to match, and names that differ in a quarter of
# their characters need almost complete overlap.
SPELLING_WEIGHT = 0.7
SHIP_WEIGHT = 0.2
PORT_WEIGHT = 0.1
MIN_LINK_SCORE = 0.8
# Maximum edit distance, as a fraction of the longer name, when two names share all ships and ports.
MAX_EDIT_RATIO = 1 - (MIN_LINK_SCORE - SHIP_WEIGHT - PORT_WEIGHT) / SPELLING_WEIGHT
# Target block size, so that pair generation for a ship with many company names is spread across tasks.
NAMES_PER_BLOCK = 200


def ship_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exports that are transitively linked by IMO number or call sign, even if the ship was renamed.

    The group ID is the lowest export ID. Groups with multiple IMO numbers should be reviewed. Graph nodes are
    identifiers rather than exports, so a ship with a million exports still has only two nodes.
    """
    ensure_checkpoint_dir(spark)
    exports = spark.read.schema(SHIP_EXPORTS).parquet(
        f"{data_dir}/ship_exports.parquet"
    )

    edges = (
        clean_exports(exports)
        .select(
            "export_id",
            concat(lit("imo "), "imo").alias("source"),
            concat(lit("sign "), "call_sign").alias("target"),
        )
        .withColumn(
            "node",
            coalesce("source", "target", format_string("export %d", "export_id")),
        )
        .checkpoint()
    )
    members = (
        edges.join(connected_components(edges), "node", "left")
        .select(
            "export_id",
            col("source").alias("imo"),
            coalesce("component", "node").alias("component"),
        )
        .checkpoint()
    )
    groups = members.groupBy("component").agg(
        F.min("export_id").alias("group_id"),
        count("*").alias("group_size"),
        count_distinct("imo").alias("n_imos"),
    )
    # AQE can only split a skewed group if the other side is not already partitioned by the join key.
    return members.join(groups.hint("rebalance"), "component").select(
        "export_id", "group_id", "group_size", "n_imos"
    )


def company_name_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the archive's company spellings that are transitively linked by an edit distance of one.

    The most frequent spelling in each group is ``canonical``. Spellings with no ASCII letters or digits are excluded.
    """
    ensure_checkpoint_dir(spark)
    archive = spark.read.schema(REPORT_ROWS_SCHEMA).parquet(
        f"{data_dir}/report_rows.parquet"
    )

    spellings = (
        archive.groupBy(col("nama_perusahaan").alias("company"))
        .agg(count("*").alias("n_rows"))
        .withColumn(
            "plain", upper(regexp_replace("company", SPELLING_STRIP_PATTERN, ""))
        )
        .withColumn("node", bounded_key(col("plain")))
        .checkpoint()
        .filter(col("plain") != "")
    )
    members = (
        spellings.join(
            connected_components(build_one_edit_edges(spellings)), "node", "left"
        )
        .select("company", "n_rows", coalesce("component", "node").alias("component"))
        .checkpoint()
    )
    groups = members.groupBy("component").agg(
        min_by("company", struct(-col("n_rows"), "company")).alias("canonical"),
        count("*").alias("n_spellings"),
    )
    return members.join(groups.hint("rebalance"), "component").select(
        "company", "canonical", "n_rows", "n_spellings"
    )


def company_master_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve company names to business entities so that shares can be reported per customer.

    Spelling alone merges distinct companies with similar names and misses larger typos; shared ships alone merge
    unrelated charterers. Two names are linked when their weighted spelling, ship and port score meets the threshold,
    and each connected component is one entity. Each spelling is returned with its entity's size and most frequent
    spelling (``master_company``). Placeholders with no letters or digits, such as ``-``, are excluded.
    """
    ensure_checkpoint_dir(spark)
    archive = spark.read.schema(REPORT_ROWS_SCHEMA).parquet(
        f"{data_dir}/report_rows.parquet"
    )
    exports = spark.read.schema(SHIP_EXPORTS).parquet(
        f"{data_dir}/ship_exports.parquet"
    )

    # Count rows per spelling, ship and port. Spellings with the same normalized name share a node.
    port = when(col("no_pkk").rlike(CALL_NUMBER_PATTERN), substring("no_pkk", 8, 5))
    occurrences = (
        archive.select(col("nama_perusahaan").alias("company"), "nama_kapal", "no_pkk")
        .unionByName(clean_exports(exports).select("company", "nama_kapal", "no_pkk"))
        .groupBy("company", "nama_kapal", port.alias("port"))
        .agg(count("*").alias("n_rows"))
        .withColumn(
            "plain",
            upper(
                regexp_replace(null_if_missing(col("company")), NAME_STRIP_PATTERN, "")
            ),
        )
        .withColumn(
            "ship",
            upper(
                regexp_replace(
                    null_if_missing(col("nama_kapal")), NAME_STRIP_PATTERN, ""
                )
            ),
        )
        .withColumn("node", bounded_key(col("plain")))
        .checkpoint()
        .filter(col("plain") != "")
    )
    names = (
        occurrences.groupBy("node", "plain")
        .agg(F.sum("n_rows").alias("n_rows"))
        .checkpoint()
    )
    features = (
        occurrences.unpivot(["node", "n_rows"], ["ship", "port"], "trait", "value")
        .filter(col("value") != "")
        .groupBy("node", "trait", "value")
        .agg(F.sum("n_rows").alias("n_rows"))
        .checkpoint()
    )

    # Prefix filtering: an edit changes at most two bigrams, which bounds how many a matching name can lack. With
    # bigrams sorted by ascending frequency, the first one shared by two matching names falls in a prefix of both.
    chars = split("plain", "")
    length = col("length")
    bigram_array = zip_with(
        array_prepend(chars, "^"), array_append(chars, "$"), lambda a, b: concat(a, b)
    )
    bigrams = (
        names.withColumn("bigrams", array_distinct(bigram_array))
        .withColumns({"length": F.length("plain"), "n_bigrams": size("bigrams")})
        .select(
            "node", "n_rows", "length", "n_bigrams", explode("bigrams").alias("bigram")
        )
    )
    frequencies = bigrams.groupBy("bigram").agg(count("*").alias("n_names"))
    prefixes = (
        bigrams.join(frequencies.hint("rebalance"), "bigram")
        .withColumn(
            "place",
            row_number().over(Window.partitionBy("node").orderBy("n_names", "bigram")),
        )
        .filter(col("place") <= floor(F.round(2 * MAX_EDIT_RATIO * length, 6)) + 1)
    )

    # Spelling and ports alone never link two names, so candidate pairs must share a ship and a prefix bigram.
    postings = (
        features.filter(col("trait") == "ship")
        .select("node", col("value").alias("ship"))
        .join(prefixes.hint("rebalance"), "node")
        .select(
            "ship",
            "bigram",
            struct("n_rows", "node", "length", "n_bigrams", "place").alias("name"),
        )
        .checkpoint()
    )
    block_counts = (
        postings.groupBy("ship", "bigram")
        .agg(count("*").alias("n_names"))
        .filter(col("n_names") > 1)
        .select(
            "ship", "bigram", ceil(col("n_names") / NAMES_PER_BLOCK).alias("n_blocks")
        )
    )
    postings = postings.join(block_counts.hint("rebalance"), ["ship", "bigram"])

    # Salted self-join: hash the source (less frequent) name to one block and replicate the target to every block.
    # Set the partition count explicitly, or AQE would coalesce the partitions before the join expands them into pairs.
    join_keys = ["ship", "bigram", "salt"]
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    source_names = (
        postings.withColumn("salt", pmod(xxhash64("name.node"), col("n_blocks")))
        .select(*join_keys, col("name").alias("rarer"))
        .repartition(n_partitions, *join_keys)
    )
    target_names = (
        postings.withColumn("salt", explode(sequence(lit(0), col("n_blocks") - 1)))
        .select(*join_keys, col("name").alias("commoner"))
        .repartition(n_partitions, *join_keys)
    )
    source, target = col("rarer"), col("commoner")
    max_distance = F.round(
        MAX_EDIT_RATIO * greatest(source["length"], target["length"]), 6
    )
    # Positional filtering: both names need enough bigrams after their first shared one to reach the required overlap.
    max_overlap = 1 + least(
        *(name["n_bigrams"] - name["place"] for name in (source, target))
    )
    required_overlap = greatest(source["n_bigrams"], target["n_bigrams"]) - 2 * floor(
        max_distance
    )
    candidates = (
        source_names.join(target_names, join_keys)
        .filter(
            (source < target)
            & (F.abs(source["length"] - target["length"]) <= max_distance)
        )
        .filter(max_overlap >= required_overlap)
        .select(
            source["node"].alias("source"),
            target["node"].alias("target"),
            source["n_rows"].alias("source_rows"),
        )
        .distinct()
    )

    # The score combines spelling similarity with the fractions of source rows that share a ship or port with the
    # target. Compute the overlap first: it sets each pair's edit threshold, which lets Levenshtein exit early.
    weight = when(col("trait") == "ship", SHIP_WEIGHT).otherwise(PORT_WEIGHT)
    allowed_edit_ratio = 1 - (MIN_LINK_SCORE - col("shared")) / SPELLING_WEIGHT
    max_edits = floor(
        F.round(allowed_edit_ratio * greatest(F.length("one"), F.length("other")), 6)
    ).cast("int")
    edges = (
        candidates.join(features.withColumnRenamed("node", "source"), "source")
        .join(
            features.withColumnRenamed("node", "target"),
            ["target", "trait", "value"],
            "left_semi",
        )
        .groupBy(candidates.columns)
        .agg((F.sum(weight * col("n_rows")) / col("source_rows")).alias("shared"))
        .filter(allowed_edit_ratio > 0)
        .join(
            names.select(col("node").alias("source"), col("plain").alias("one")),
            "source",
        )
        .join(
            names.select(col("node").alias("target"), col("plain").alias("other")),
            "target",
        )
        .filter(call_function("levenshtein", col("one"), col("other"), max_edits) >= 0)
    )

    members = (
        occurrences.groupBy("company", "node")
        .agg(F.sum("n_rows").alias("n_rows"))
        .join(connected_components(edges), "node", "left")
        .select("company", "n_rows", coalesce("component", "node").alias("component"))
        .checkpoint()
    )
    entities = members.groupBy("component").agg(
        min_by("company", struct(-col("n_rows"), "company")).alias("master_company"),
        count("*").alias("n_spellings"),
        F.sum("n_rows").alias("master_rows"),
    )
    return members.join(entities.hint("rebalance"), "component").select(
        "company", "master_company", "n_rows", "n_spellings", "master_rows"
    )


def bounded_key(text: Column) -> Column:
    """Return a bounded-length key: ``text`` if it is shorter than a SHA-256 hex digest, otherwise its digest."""
    return when(F.length(text) < DIGEST_LENGTH, text).otherwise(sha2(text, 256))


def build_one_edit_edges(names: DataFrame) -> DataFrame:
    """Build edges that connect nodes whose ``plain`` names are one edit apart, directly or via one intermediate node.

    Each name is indexed by every pattern formed by substituting or inserting one wildcard. Two names are one edit
    apart if and only if they share a pattern. A pattern matches at most one name per letter or digit, plus one where
    the wildcard is empty. These names are linked to the lowest ``node`` among them rather than pairwise.

    A pattern contains only the section around its wildcard. The remainder is hashed once per section, which avoids
    copying a very long name once per character.
    """
    name = col("plain")
    section = col("section")
    offset = col("at")
    n_replaced = col("n_replaced")

    def extract_section(start: Column) -> Column:
        length = SECTION_LENGTH - 1 + n_replaced
        remainder = concat(
            left(name, start), lit("*"), substr(name, start + length + 1)
        )
        return struct(
            substr(name, start + 1, length).alias("section"),
            bounded_key(remainder).alias("rest"),
        )

    section_starts = sequence(lit(0), F.length(name) - n_replaced, lit(SECTION_LENGTH))
    # Set the partition count explicitly, or AQE would coalesce the partitions before the rows are exploded.
    return (
        names.select("node", "plain")
        .repartition(
            int(names.sparkSession.conf.get("spark.sql.shuffle.partitions")), "node"
        )
        .distinct()
        .withColumn("n_replaced", explode(lit([0, 1])))
        .select(
            "node", "n_replaced", inline(transform(section_starts, extract_section))
        )
        .withColumn("at", explode(sequence(lit(0), F.length(section) - n_replaced)))
        .withColumn(
            "pattern",
            concat(
                left(section, offset),
                lit("?"),
                substr(section, offset + n_replaced + 1),
            ),
        )
        .groupBy("rest", "pattern")
        .agg(collect_list("node").alias("nodes"))
        .filter(size("nodes") > 1)
        .select(array_min("nodes").alias("source"), explode("nodes").alias("target"))
    )
