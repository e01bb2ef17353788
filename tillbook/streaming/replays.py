"""Dropping requests that were delivered before, at one bit of memory for each request.

Request numbers are dense, so the numbers seen are kept as one bitmap for each
block of them, in the stream's keyed state.  However late a copy arrives, it is
known; however late an original arrives, it counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState

from tillbook.session import ensure_importable

#: As a power of two: how many request numbers share a bitmap (8 KB).
BLOCK_BITS = 16
_BLOCK = "_block"


def first_deliveries(_key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The rows of a block whose ``seq`` was never seen, one for each."""
    seen = np.frombuffer(state.get[0], np.uint8).copy() if state.exists else np.zeros((1 << BLOCK_BITS) // 8, np.uint8)
    for rows in batches:
        places = rows["seq"].to_numpy() & ((1 << BLOCK_BITS) - 1)
        bits = (1 << (places & 7)).astype(np.uint8)
        fresh = (seen[places >> 3] & bits == 0) & ~rows["seq"].duplicated().to_numpy()
        np.bitwise_or.at(seen, places >> 3, bits)
        if fresh.any():
            yield rows[fresh].drop(columns=_BLOCK)
    state.update((seen.tobytes(),))


def drop_seen(requests: DataFrame) -> DataFrame:
    """Stream the first delivery of each ``seq``, over all micro-batches and restarts."""
    ensure_importable(requests.sparkSession)
    blocks = requests.withColumn(_BLOCK, F.shiftright("seq", BLOCK_BITS)).groupBy(_BLOCK)
    return blocks.applyInPandasWithState(first_deliveries, requests.schema, "seen binary", "append", "NoTimeout")
