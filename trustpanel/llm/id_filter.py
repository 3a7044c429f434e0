"""Thin out a table of texts before a join on doc_id shuffles it."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import lean

# The filter takes one bit for each remainder of an id: 2 MB at most, however many ids.
BITS = 1 << 24


def remainders(ids: DataFrame, column: str = "doc_id", bits: int = BITS) -> np.ndarray:
    """The filter's bits, a power of two, for the numbers in a column."""
    place = F.pmod(F.col(column), F.lit(bits)) + 1
    found = ids.where(F.col(column).isNotNull()).groupBy(F.bitmap_bucket_number(place).alias("bucket")) \
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect()
    table = np.zeros(bits // 8, np.uint8)
    for row in found:
        part = np.frombuffer(row["bits"], np.uint8)
        table[(row["bucket"] - 1) * len(part):row["bucket"] * len(part)] = part
    return table


def may_occur(table: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Whether each 64-bit number may be among those that `remainders` was given."""
    place = values & (8 * len(table) - 1)
    return table[place >> 3] >> (place & 7).astype(np.uint8) & 1 == 1


def likely_rows(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of `docs` whose doc_id may occur in `ids`, a table with doc_id.

    No row that occurs is lost. Others stay if their id shares its remainder with one
    that occurs, so the join that follows still decides; when ids fill the filter, it
    lets everything pass.
    """
    table = remainders(ids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(may_occur(table, batch["doc_id"].fill_null(0).to_numpy(zero_copy_only=False))))

    return docs.mapInArrow(lean(run), docs.schema)
