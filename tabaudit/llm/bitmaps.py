"""Sets of 64-bit hashes as bitmaps of fixed size: membership may be wrongly true, never wrongly false."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PART_BYTES = 4096


def bitmap_of(rows: DataFrame, value: Column, bits: int) -> np.ndarray:
    """A bitmap with 2 ** ``bits`` slots, which Spark puts together; its size does not depend on the rows."""
    slot = value.bitwiseAND(F.lit((1 << bits) - 1)) + 1  # Spark's bitmaps count from 1
    parts = rows.select(F.bitmap_bucket_number(slot).alias("part"), F.bitmap_bit_position(slot).alias("bit"))
    out = np.zeros((1 << bits) // 8, np.uint8)
    for part in parts.groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bits")).collect():
        out[(part["part"] - 1) * PART_BYTES:part["part"] * PART_BYTES] = np.frombuffer(part["bits"], np.uint8)
    return out


def may_hold(bitmap: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Whether each of the values (64-bit) has its slot set."""
    slot = values.view(np.int64) & (len(bitmap) * 8 - 1)
    return (bitmap[slot >> 3] >> (slot & 7).astype(np.uint8) & 1).astype(bool)
