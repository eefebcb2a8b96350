"""SQL table-valued functions for querying HTML tables with lateral joins.

    SELECT url, cell_text FROM table_pages, LATERAL table_cells(html) WHERE is_header

``table_cells(html)``
    Returns one row per cell: zero-based ``table_index``, ``row_index`` and ``cell_index``, plus ``is_header`` and
    ``cell_text``. A nested table's cells also appear under the enclosing rows.
``table_rows(html)``
    Returns one row per table row: ``table_index``, ``row_index`` and ``cells``, an array of structs with the last
    three columns above.
``table_cells_outer(html)``, ``table_rows_outer(html)``
    Outer variants that return one row of nulls when the result would be empty. Use these to preserve such pages: as
    with ``explode``, Spark drops them from a ``LEFT JOIN LATERAL`` without a join condition.

Null, empty and malformed HTML never raise errors. A Python UDTF would be called once per page and have the HTML copied
into every output row. These are instead SQL functions wrapping a single Arrow UDF, so pages are parsed in batches
without a shuffle, and Spark handles unnesting and column pruning.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from pyspark.sql.functions import arrow_udf

from fairway.sources.markup import (
    build_outlines,
    limit_arrow_batch_size,
    iter_page_chunks,
)

ROW_POSITION_SCHEMA = "table_index int, row_index int"
CELL_SCHEMA = "cell_index int, is_header boolean, cell_text string"
ROW_SCHEMA = f"{ROW_POSITION_SCHEMA}, cells array<struct<{CELL_SCHEMA}>>"

ALL_ROWS_SQL = "html_table_rows(cast(html AS binary))"
ALL_CELLS_SQL = f"""
    flatten(transform({ALL_ROWS_SQL}, r -> transform(r.cells, c ->
        struct(r.table_index, r.row_index, c.cell_index, c.is_header, c.cell_text))))
"""


def register_html_functions(spark: SparkSession) -> None:
    """Register the four table-valued functions in this session."""
    limit_arrow_batch_size(spark)

    @arrow_udf(f"array<struct<{ROW_SCHEMA}>>")
    def html_table_rows(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in iter_page_chunks(batch):
                dict_encoded = batch[chunk].fill_null(b"").dictionary_encode()
                unique_pages = [
                    page.decode(errors="replace")
                    for page in dict_encoded.dictionary.to_pylist()
                ]
                yield _build_table_rows(
                    build_outlines(unique_pages, with_badges=False)
                ).take(dict_encoded.indices)

    spark.udf.register("html_table_rows", html_table_rows)
    for name, schema, array_sql in ("table_rows", ROW_SCHEMA, ALL_ROWS_SQL), (
        "table_cells",
        f"{ROW_POSITION_SCHEMA}, {CELL_SCHEMA}",
        ALL_CELLS_SQL,
    ):
        for suffix in "", "_outer":
            spark.sql(f"""
                CREATE OR REPLACE TEMPORARY FUNCTION {name}{suffix}(html string) RETURNS TABLE ({schema})
                RETURN SELECT * FROM inline{suffix}({array_sql})
            """)


def _build_table_rows(outline: dict[str, pa.Array]) -> pa.Array:
    """Resolve the spans in ``outline`` into one array of table rows per page, with cells nested in each row."""

    def expand_spans(
        span_col: str, child_col: str, selection: np.ndarray | slice = slice(None)
    ) -> tuple[np.ndarray, ...]:
        """Return list offsets for the selected spans, plus each child's index within its span and its global index."""
        spans = outline[span_col].flatten()
        page_offsets = outline[child_col].offsets.to_numpy()
        starts = (
            spans.field("start").to_numpy()
            + page_offsets[outline[span_col].value_parent_indices().to_numpy()]
        )
        starts = starts[selection]
        sizes = spans.field("size").to_numpy()[selection]
        offsets = np.cumsum(np.append(0, sizes), dtype=np.int32)
        local_indices = np.arange(offsets[-1], dtype=np.int32) - np.repeat(
            offsets[:-1], sizes
        )
        return offsets, local_indices, np.repeat(starts, sizes) + local_indices

    cell_offsets, _, piece_indices = expand_spans("cells", "pieces")
    texts = pc.binary_join(
        pa.ListArray.from_arrays(
            cell_offsets, outline["pieces"].flatten().take(piece_indices)
        ),
        " ",
    )
    table_offsets, row_index, rows = expand_spans("tables", "rows")
    row_offsets, cell_index, cells = expand_spans("rows", "cells", rows)
    is_header = outline["cells"].flatten().field("is_header")
    cells = {
        "cell_index": cell_index,
        "is_header": is_header.take(cells),
        "cell_text": texts.take(cells),
    }

    page_starts = outline["tables"].offsets.to_numpy()
    table_index = np.arange(page_starts[-1], dtype=np.int32) - np.repeat(
        page_starts[:-1], np.diff(page_starts)
    )
    rows = {
        "table_index": np.repeat(table_index, np.diff(table_offsets)),
        "row_index": row_index,
        "cells": pa.ListArray.from_arrays(
            row_offsets, pa.record_batch(cells).to_struct_array()
        ),
    }
    return pa.ListArray.from_arrays(
        table_offsets[page_starts], pa.record_batch(rows).to_struct_array()
    )
