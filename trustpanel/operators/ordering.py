"""Ordering helpers: first/last picks by an explicit order, and global row numbers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trustpanel.session import materialize

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def last_by(df: DataFrame, keys: Sequence[str], order: Column, columns: Sequence[str],
            skip_nulls: bool = False) -> DataFrame:
    """One row per key holding the given columns of the key's last row in `order`.

    An aggregation, not a window: partial aggregation bounds the work of a key
    that holds many rows. With skip_nulls, each column takes its last non-null value.
    """
    aggs = []
    for c in columns:
        o = F.when(F.col(c).isNotNull(), order) if skip_nulls else order
        aggs.append(F.max_by(F.col(c), o).alias(c))
    return df.groupBy(*keys).agg(*aggs)


def with_position(df: DataFrame, order: Sequence[Column | str], name: str = "position") -> DataFrame:
    """Number rows from 1 in a total order without moving them to one partition.

    The rows are range-partitioned and sorted; the count of each sorted
    partition gives the offset of its first row. The order must be total
    (unique) so that a recomputed partition gets the same numbers.
    """
    sorted_df = materialize(df.orderBy(*order).withColumn("_rid", F.monotonically_increasing_id()))
    part = F.shiftrightunsigned(F.col("_rid"), _ROW_BITS)
    counts = sorted_df.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition, so this window and the broadcast are small.
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).drop("_n")
    mask = (1 << _ROW_BITS) - 1
    out = sorted_df.join(F.broadcast(offsets), part == F.col("_part"))
    return out.withColumn(name, F.col("_offset") + F.col("_rid").bitwiseAND(F.lit(mask)) + 1).drop(
        "_rid", "_part", "_offset")


CHUNK_ROWS = 1_000_000


def first_following(df: DataFrame, key: str, order: Sequence[str], target: Column, take: Sequence[str],
                    chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Each row with the `take` columns of the first later row of the same key where `target` holds.

    Rows are numbered in one global (key, order) sequence and cut into chunks
    of at most `chunk_rows` consecutive rows. Within a chunk a window finds the
    next target position; a small table of each chunk's first target carries
    the answer across chunk ends. The next target is then joined by its
    position, so no key, however many rows it holds, is gathered into one task
    and no pairs of rows are formed.
    """
    numbered = with_position(df.withColumn("_target", target),
                             [F.col(key).asc()] + [F.col(c).asc() for c in order], "_pos")
    chunk = F.floor((F.col("_pos") - 1) / F.lit(chunk_rows))
    numbered = numbered.withColumn("_chunk", chunk)
    # Backwards, so that the frame only grows and each row costs the same.
    within = Window.partitionBy("_chunk").orderBy(F.desc("_pos")).rowsBetween(Window.unboundedPreceding, -1)
    local = numbered.withColumn("_next", F.min(F.when(F.col("_target"), F.col("_pos"))).over(within))
    firsts = numbered.where(F.col("_target")).groupBy("_chunk").agg(F.min("_pos").alias("_first"))
    # One row per chunk (rows / chunk_rows of them): the first target in any later chunk.
    per_chunk = numbered.select("_chunk").distinct().join(firsts, "_chunk", "left")
    carry = per_chunk.select("_chunk", F.min("_first").over(
        Window.orderBy(F.desc("_chunk")).rowsBetween(Window.unboundedPreceding, -1)).alias("_later"))
    resolved = local.join(F.broadcast(carry), "_chunk", "left").withColumn(
        "_next_pos", F.coalesce("_next", "_later"))
    targets = numbered.where(F.col("_target")).select(
        F.col("_pos").alias("_next_pos"), F.col(key).alias("_next_key"), *[F.col(c).alias(f"next_{c}") for c in take])
    out = resolved.join(targets, "_next_pos", "left")
    same = F.col("_next_key") == F.col(key)
    return out.select(*df.columns, *[F.when(same, F.col(f"next_{c}")).alias(f"next_{c}") for c in take])
