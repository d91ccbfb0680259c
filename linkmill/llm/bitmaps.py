"""Fixed-size bitmaps aggregated from any number of rows."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import bitmap_construct_agg, col, expr

# Size of Spark's bitmap aggregate in bytes. Larger bitmaps are collected in pages of this size.
PAGE_BYTES = 4096
PAGE_BITS = 8 * PAGE_BYTES


def collect_bitmaps(df: DataFrame, count: int, bits: int) -> np.ndarray:
    """Collect ``count`` bitmaps of ``bits`` bits to the driver, least significant bit first.

    Each row sets position ``bit`` in the bitmap indexed by its ``bitmap`` column.
    """
    page_agg = bitmap_construct_agg(col("bit") % PAGE_BITS)
    bitmaps = np.zeros((count, -(-bits // PAGE_BITS), PAGE_BYTES), np.uint8)
    for bitmap, page, page_data in (
        df.groupBy("bitmap", expr(f"bit div {PAGE_BITS}")).agg(page_agg).collect()
    ):
        bitmaps[bitmap, page] = np.frombuffer(page_data, np.uint8)
    return bitmaps.reshape(count, bitmaps.shape[1] * PAGE_BYTES)


def is_set(bitmap: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Return a boolean mask indicating which of the given bit positions are set."""
    return ((bitmap[bits >> 3] >> (bits & 7).astype(np.uint8)) & 1).astype(bool)
