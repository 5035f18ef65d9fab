"""Reproducible shuffle of a corpus into shards of equal row counts.

Rows are numbered in the order of a hash of their key and text. A Feistel network
permutes the numbers: it is a one-to-one map on a power of four, and numbers that
leave the range are sent through again until they fall into it (cycle walking).
Shard and slot follow from the permuted number, so the place of a row can be
computed, and rerunning gives the same shards.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.llm.graph import saved
from footfall.llm.text_hash import mix


_LISTED = 10_000


def permute(numbers: np.ndarray, total: int, seed: int, rounds: int = 6) -> np.ndarray:
    """Pseudo-random permutation of 0 to ``total`` - 1, applied to some of these numbers."""
    half = np.uint64(max(1, (max(total - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = mix(np.arange(1, rounds + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed))
    out = numbers.astype(np.uint64)
    left = np.arange(len(out))
    while len(left):
        x = out[left]
        a, b = x >> half, x & mask
        for key in keys:
            a, b = b, a ^ (mix(b + key) & mask)
        out[left] = x = (a << half) | b
        left = left[x >= total]
    return out.astype(np.int64)


def shard_rows(docs: DataFrame, shards: int = 8, seed: int = 1, id_col: str = "doc_id", text_col: str = "text", per_bucket: int = 200_000) -> DataFrame:
    """One row per row of ``docs``: ``id_col``, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    ``size`` is the UTF-8 length of the text plus one. Row counts of the shards
    differ by one at most, and slots run from 0 without gaps. A null text has size
    1 and the CRC-32 of an empty text. Repeated rows are counted as one with a
    number of copies until they are numbered, so a row with very many copies is
    no burden; other columns are not looked at.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), (F.octet_length(text).cast("long") + 1).alias("size"), F.crc32(text.cast("binary")).alias("crc"), F.xxhash64(text).alias("hash"))
    kinds = saved(rows.groupBy("id", "size", "crc", "hash").agg(F.count("*").alias("copies")))
    sizes = kinds.agg(F.sum("copies").alias("rows"), F.count("*").alias("kinds")).first()
    total, buckets = sizes["rows"] or 0, max(1, (sizes["kinds"] or 0) // per_bucket)
    placed = kinds.withColumn("place", F.xxhash64("id", "hash", F.lit(seed))).withColumn("bucket", F.pmod("place", F.lit(buckets)))
    # One small row per bucket of about ``per_bucket`` rows.
    starts = placed.groupBy("bucket").agg(F.sum("copies").alias("n"))
    starts = starts.select("bucket", (F.sum("n").over(Window.orderBy("bucket")) - F.col("n")).alias("start"))
    within = Window.partitionBy("bucket").orderBy("place", "id", "size", "crc", "hash").rowsBetween(Window.unboundedPreceding, 0)
    counted = placed.withColumn("upto", F.sum("copies").over(within)).join(starts, "bucket")
    end = F.col("start") + F.col("upto")
    # Copies are listed in two steps, so that no list is long.
    begins = F.explode(F.sequence(end - F.col("copies"), end - 1, F.lit(_LISTED).cast("long"))).alias("begin")
    listed = counted.select("id", "size", "crc", end.alias("end"), begins)
    numbered = listed.select("id", "size", "crc", F.explode(F.sequence("begin", F.least(F.col("begin") + _LISTED, "end") - 1)).alias("number"))

    @F.pandas_udf("long")
    def permuted(number: pd.Series) -> pd.Series:
        return pd.Series(permute(number.to_numpy(np.int64), total, seed))

    moved = numbered.withColumn("moved", permuted("number"))
    return moved.select(
        F.col("id").alias(id_col), "size", F.col("crc").alias("text_crc32"), (F.col("moved") % shards).cast("int").alias("shard"), F.floor(F.col("moved") / shards).alias("slot")
    )
