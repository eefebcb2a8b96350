"""Parse raw HTML pages into outlines that downstream code queries with column expressions.

Spark has no expression for matching start and end tags, so this step runs on Arrow batches. Missing tags are not
inferred: an end tag closes the nearest open element of the same name and its descendants, unmatched end tags are
ignored, and the end of the page closes everything. An unclosed cell therefore contains the next one. To stay linear in
the size of such a page, an outline stores each text node once and represents elements as ``(start, size)`` spans:

``pieces``
    The trimmed, non-empty text nodes, excluding comments, scripts and styles.
``headings``, ``badges``, ``cells``
    Spans of pieces.
``rows``
    Spans of cells. A row is ``marked`` if any text, comment or attribute in it contains the service header.
``tables``
    Spans of rows.
``nearby_badges``
    Maps a ``piece`` to the first ``badge`` in its parent element, falling back to the parent's next sibling.
"""

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    desc,
    lit,
    pmod,
    row_number,
    xxhash64,
)
from pyspark.sql.types import StructType

OUTLINE_SCHEMA = """
    pieces array<string>,
    headings array<struct<start: int, size: int, tag: string>>,
    cells array<struct<start: int, size: int, is_header: boolean>>,
    rows array<struct<start: int, size: int, marked: boolean>>,
    tables array<struct<start: int, size: int>>
"""
BADGES_SCHEMA = "badges array<struct<start: int, size: int>>, nearby_badges array<struct<piece: int, badge: int>>"

# Candidate title tags in priority order, the badge CSS class, and the header that identifies a service table.
TITLE_TAGS = ["h1", "h2", "h3", "h4", "title"]
BADGE_CLASS = "badge"
SERVICE_HEADER = "Layanan"

# Void elements. Script and style content is treated as a comment, so those tags also close immediately.
CHILDLESS_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr script style".split()
)

# Sentinel tags that wrap each page in a root element and cannot collide with real markup.
PAGE_START, PAGE_END = "#start", "#end"

# Sized so a chunk's tokens fit in the CPU cache. Parsing uses about 20x the chunk size in memory.
PAGES_PER_CHUNK, BYTES_PER_CHUNK = 512, 2**19

BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
BYTES_PER_BATCH = 2**22

ATTRIBUTE_LIST_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
REGULAR_TAG_PATTERN = (
    r"""(?!(?i:script|style))[a-zA-Z/][^<>"']*+(?:(?<==)"[^<>"]*+"[^<>"']*+)*+>"""
)
# Matches markup that may contain nested angle brackets or be unterminated, and any literal "<" in text.
IRREGULAR_MARKUP_PATTERN = re.compile(
    rf"""< (?! /t[dhr]> | t[dhr]> | {REGULAR_TAG_PATTERN} ) (?:
        (?P<start> (?i:(script|style)) (?=[\s/>]) {ATTRIBUTE_LIST_PATTERN} ) (?<!/)> (?P<content> .*? ) (?i: </\s*\2\s*> | \Z )
      | (?P<comment> !-- .*? (?: --\s*> | \Z ) | !\[CDATA\[ .*? (?: \]\]> | \Z ) )
      | (?P<tag> [a-zA-Z] {ATTRIBUTE_LIST_PATTERN} | [/!?] [^>]*+ ) (?P<finished> > )?
      | (?![a-zA-Z/!?])
    )""",
    re.VERBOSE | re.DOTALL | re.ASCII,
)
TAG_PATTERN = re.compile(r"(/\s*)?([a-zA-Z][^\s/]*)(.*)", re.DOTALL | re.ASCII)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
# Python rejects integer strings with thousands of digits. Eight significant digits already exceed the Unicode range.
LONG_ENTITY_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

# The port call key, plus the columns that distinguish its fetches.
FETCH_KEYS = ["nomor_pkk", "page_id", "fetched_at"]
USABLE_PAGE_FILTER = "http_status = 200 AND html != ''"

# Maximum Bloom filter size in 64-bit words. Gives a false positive rate of about 2% at ten million keys.
FILTER_WORDS = 2**21


def prefilter_by_keys(fetches_df: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """Prefilter fetches to those whose ``key`` may be in ``wanted``, without shuffling them.

    The key set may be too large to broadcast, so a fixed-size Bloom filter is broadcast instead. The caller must still
    join the result with ``wanted`` to remove false positives.
    """
    word_index = pmod(xxhash64(key), FILTER_WORDS)
    one = lit(1).cast("long")
    first_bit, second_bit = (
        call_function("shiftleft", one, F.hash(key, lit(seed))) for seed in (1, 2)
    )
    bitmask = first_bit.bitwiseOR(second_bit)
    bloom_df = broadcast(
        wanted.groupBy(word_index.alias("word")).agg(bit_or(bitmask).alias("bits"))
    )
    return fetches_df.join(
        bloom_df,
        (word_index == col("word")) & (bitmask.bitwiseAND(col("bits")) == bitmask),
        "left_semi",
    )


def filter_usable_pages(
    fetches_df: DataFrame, wanted: DataFrame | None = None
) -> DataFrame:
    """Return successful, non-empty fetches, repartitioning if the input has fewer partitions than cores.

    Pages compress so well that one input split can take minutes to parse. Inputs with at least one split per core keep
    their partitioning, so large tables are never shuffled. If given, ``wanted`` first prefilters the port calls.
    """
    pages = fetches_df.filter(USABLE_PAGE_FILTER)
    if wanted is not None:
        pages = prefilter_by_keys(pages, wanted, "nomor_pkk")
    parallelism = fetches_df.sparkSession.sparkContext.defaultParallelism
    if not fetches_df.isStreaming and fetches_df.rdd.getNumPartitions() < parallelism:
        pages = pages.repartition(parallelism, "page_id")
    return pages


def newest_per_call(readings: DataFrame) -> DataFrame:
    """Return the latest row for each port call, given one row per usable fetch with the ``FETCH_KEYS`` columns.

    Jobs parse pages before deduplicating, so only the extracted values are shuffled, never the HTML. Spark applies the
    window group limit in each input partition before the shuffle, so frequently fetched calls do not cause skew.
    """
    newest_first = Window.partitionBy("nomor_pkk").orderBy(
        desc("fetched_at"), desc("page_id")
    )
    return (
        readings.withColumn("age", row_number().over(newest_first))
        .filter(col("age") == 1)
        .drop("age")
    )


def parse_page_outlines(
    pages: DataFrame, *keep_cols: str, with_badges: bool = False
) -> DataFrame:
    """Return ``keep_cols`` and the outline parsed from each row's ``html``. Never fails on malformed HTML.

    Spark cannot apply predicate pushdown or column pruning through this step, so filter ``pages`` first and request
    the two badge columns only when needed.
    """
    limit_arrow_batch_size(pages.sparkSession)
    source_df = pages.select(
        *keep_cols, coalesce("html", lit("")).cast("binary").alias("markup")
    )
    outline_schema = StructType.fromDDL(
        f"{OUTLINE_SCHEMA}, {BADGES_SCHEMA}" if with_badges else OUTLINE_SCHEMA
    )

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_page_chunks(batch.columns[-1]):
                *passthrough_arrays, markup = batch[chunk].columns
                # Repeated fetches of a port call produce duplicates; dictionary-encode to parse each page once.
                encoded_pages = markup.dictionary_encode()
                distinct_pages = [
                    page.decode(errors="replace")
                    for page in encoded_pages.dictionary.to_pylist()
                ]
                outline = build_outlines(distinct_pages, with_badges)
                outline_arrays = [
                    array.take(encoded_pages.indices) for array in outline.values()
                ]
                yield pa.record_batch(
                    passthrough_arrays + outline_arrays, [*keep_cols, *outline]
                )

    return source_df.mapInArrow(
        parse_batches, StructType(source_df.schema.fields[:-1] + outline_schema.fields)
    )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to a few megabytes, unless the session already sets a limit.

    By default a batch holds up to 64 MB of pages, and a worker retains one while reading the next. Spark reads the
    setting at execution time, so it must remain set.
    """
    if spark.conf.get(BATCH_LIMIT, None) is None:
        spark.conf.set(BATCH_LIMIT, BYTES_PER_BATCH)


def iter_page_chunks(markup: pa.Array) -> Iterator[slice]:
    """Yield slices of pages to parse together, bounded by count and bytes. An oversized page gets its own chunk."""
    byte_offsets = np.cumsum(
        np.append(0, pc.binary_length(markup).fill_null(0)), dtype=np.int64
    )
    start = 0
    while start < len(markup):
        stop_by_size = (
            int(
                np.searchsorted(
                    byte_offsets, byte_offsets[start] + BYTES_PER_CHUNK, side="right"
                )
            )
            - 1
        )
        stop = min(max(stop_by_size, start + 1), start + PAGES_PER_CHUNK)
        yield slice(start, stop)
        start = stop


def build_outlines(pages: list[str], with_badges: bool = True) -> dict[str, pa.Array]:
    """Build the outline columns for ``pages`` from one token sequence. Each token is a tag and its preceding text."""
    wrapped = [
        f"{PAGE_START}>{IRREGULAR_MARKUP_PATTERN.sub(_normalise_markup, page)}<{PAGE_END}>"
        for page in pages
    ]
    tokens = pc.split_pattern(pa.array(wrapped, pa.string()), "<")
    page_offsets = tokens.offsets.to_numpy()
    tags_and_texts = pc.split_pattern(tokens.flatten(), ">", max_splits=1).flatten()
    tag_positions = np.arange(0, len(tags_and_texts), 2)

    # Align each text node with the tag that follows it.
    texts = tags_and_texts.take(np.roll(tag_positions + 1, 1))
    has_entity = pc.match_substring(texts, "&")
    decoded = pa.array(
        map(_decode_entities, texts.filter(has_entity).to_pylist()), pa.string()
    )
    texts = pc.utf8_trim_whitespace(pc.replace_with_mask(texts, has_entity, decoded))

    # Tags have low cardinality, so dictionary-encode them and parse each distinct tag once.
    encoded_tags = tags_and_texts.take(tag_positions).dictionary_encode()
    tag_ids = encoded_tags.indices.to_numpy().astype(np.intp)
    names, *flags = zip(*map(_parse_tag, encoded_tags.dictionary.to_pylist()))
    opens, closes, is_badge, mentions_header = (
        np.take(flag, tag_ids) for flag in flags
    )
    ends = _pair_tags(
        np.take(pa.array(names).dictionary_encode().indices.to_numpy(), tag_ids),
        opens,
        closes,
    )

    # Below, token sets are boolean masks and spans are differences between cumulative counts.
    def match_start_tags(*tag_names: str) -> np.ndarray:
        return opens & np.take([name in tag_names for name in names], tag_ids)

    def cumsum_by_page(mask: np.ndarray) -> np.ndarray:
        running_count = np.cumsum(mask, dtype=np.int32)
        return running_count - np.repeat(
            running_count[page_offsets[:-1]], np.diff(page_offsets)
        )

    def group_by_page(mask: np.ndarray, values: pa.Array) -> pa.Array:
        return pa.ListArray.from_arrays(
            np.searchsorted(np.flatnonzero(mask), page_offsets), values
        )

    def build_spans(
        mask: np.ndarray, counts: np.ndarray, **extra_fields: np.ndarray | pa.Array
    ) -> pa.Array:
        starts = counts[mask]
        fields = pa.record_batch(
            {"start": starts, "size": counts[ends[mask]] - starts, **extra_fields}
        )
        return group_by_page(mask, fields.to_struct_array())

    has_text = pc.binary_length(texts).to_numpy() > 0
    is_heading = match_start_tags(*TITLE_TAGS)
    is_cell = match_start_tags("td", "th")
    is_row = match_start_tags("tr")
    text_counts = cumsum_by_page(has_text)
    header_counts = np.cumsum(
        mentions_header
        | pc.match_substring(texts, SERVICE_HEADER).to_numpy(zero_copy_only=False)
    )
    has_service_header = mentions_header[is_row] | (
        header_counts[ends[is_row]] > header_counts[is_row]
    )
    outline = {
        "pieces": group_by_page(has_text, texts.filter(has_text)),
        "headings": build_spans(
            is_heading, text_counts, tag=pa.array(names).take(tag_ids[is_heading])
        ),
        "cells": build_spans(
            is_cell, text_counts, is_header=match_start_tags("th")[is_cell]
        ),
        "rows": build_spans(is_row, cumsum_by_page(is_cell), marked=has_service_header),
        "tables": build_spans(match_start_tags("table"), cumsum_by_page(is_row)),
    }
    if with_badges:
        badge_indices = _find_nearby_badges(
            np.flatnonzero(opens), ends, cumsum_by_page(is_badge)
        )
        has_badge = has_text & (badge_indices >= 0)
        nearby_badges = pa.record_batch(
            {"piece": text_counts[has_badge] - 1, "badge": badge_indices[has_badge]}
        )
        outline["badges"] = build_spans(is_badge, text_counts)
        outline["nearby_badges"] = group_by_page(
            has_badge, nearby_badges.to_struct_array()
        )
    return outline


def _normalise_markup(match: re.Match) -> str:
    """Rewrite the matched markup so angle brackets only delimit tags and the page can be split on them."""
    if match["start"]:
        tags = [match["start"], "!" + match["content"]]
    elif match["comment"]:
        tags = [match["comment"]]
    elif match["tag"]:
        tags = [match["tag"]] if match["finished"] else []
    else:
        return "&lt;"
    return "".join(f"<{tag.replace('<', '(').replace('>', ')')}>" for tag in tags)


class Tag(NamedTuple):
    name: str = ""
    opens: bool = False
    closes: bool = False
    is_badge: bool = False
    mentions_header: bool = False


def _parse_tag(markup: str) -> Tag:
    if markup in (PAGE_START, PAGE_END):
        return Tag("#page", opens=markup == PAGE_START, closes=markup == PAGE_END)
    match = TAG_PATTERN.match(markup)
    if not match:
        return Tag(mentions_header=SERVICE_HEADER in markup)
    is_end = match[1]
    name = match[2].lower()
    attributes = match[3]
    if is_end:
        return Tag(name, closes=True)
    values = {
        key.lower(): _decode_entities("".join(value))
        for key, *value in ATTRIBUTE_PATTERN.findall(attributes)
    }
    return Tag(
        name,
        opens=True,
        closes=name in CHILDLESS_TAGS
        or ATTRIBUTE_PATTERN.sub(" ", attributes).endswith("/"),
        is_badge=BADGE_CLASS in values.get("class", ""),
        mentions_header=any(SERVICE_HEADER in value for value in values.values()),
    )


def _decode_entities(text: str) -> str:
    return unescape(LONG_ENTITY_PATTERN.sub(r"&#\1", text))


def _pair_tags(
    name_ids: np.ndarray, opens: np.ndarray, closes: np.ndarray
) -> np.ndarray:
    """Return the index of each token's closing token, or its own index if it leaves no element open."""
    ends = np.arange(len(name_ids))
    unmatched = np.flatnonzero(opens != closes)

    # Adjacent start and end tags with the same name always match, and removing them exposes further pairs.
    while True:
        current, following = unmatched[:-1], unmatched[1:]
        pairs = np.flatnonzero(
            opens[current]
            & closes[following]
            & (name_ids[current] == name_ids[following])
        )
        if len(pairs) * 100 <= len(unmatched):
            break
        ends[current[pairs]] = following[pairs]
        unmatched = np.delete(unmatched, np.append(pairs, pairs + 1))

    # Fall back to a stack for the remaining malformed or deeply nested markup.
    stack, open_counts = [], Counter()
    for pos, name_id, is_start in zip(
        unmatched.tolist(), name_ids[unmatched].tolist(), opens[unmatched].tolist()
    ):
        if is_start:
            stack.append((pos, name_id))
            open_counts[name_id] += 1
        elif open_counts[name_id]:
            closed_id = None
            while closed_id != name_id:
                start, closed_id = stack.pop()
                ends[start] = pos
                open_counts[closed_id] -= 1
    return ends


def _find_nearby_badges(
    starts: np.ndarray, ends: np.ndarray, badge_counts: np.ndarray
) -> np.ndarray:
    """Return the index of the first badge in each token's parent, or else in the parent's next sibling; -1 if none."""
    n_tokens = len(ends)
    depth = np.cumsum(
        np.bincount(starts, minlength=n_tokens)
        - np.bincount(ends[starts], minlength=n_tokens)
    )

    # After a stable sort by depth, each token follows the start tag of the innermost element still open after it.
    depth_order = np.argsort(
        depth.astype(np.min_scalar_type(depth.max())), kind="stable"
    )
    last_start = np.maximum.accumulate(
        np.where(ends[depth_order] > depth_order, np.arange(n_tokens), 0)
    )
    innermost = np.empty_like(depth_order)
    innermost[depth_order] = depth_order[last_start]
    parents = np.roll(innermost, 1)

    first_badge = np.where(badge_counts[ends] > badge_counts, badge_counts, -1)
    without_badge = starts[(first_badge[starts] < 0) & (depth[starts] > 1)]
    next_starts = starts[
        np.searchsorted(starts, ends[without_badge], side="right").clip(
            max=len(starts) - 1
        )
    ]
    nearby_badges = first_badge.copy()
    nearby_badges[without_badge] = np.where(
        parents[next_starts] == parents[without_badge], first_badge[next_starts], -1
    )
    return nearby_badges[parents]
