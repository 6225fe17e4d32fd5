"""Distinct records of a stream, with one bit of state for each offset."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

#: Offsets of a topic partition whose bits share one state entry.
OFFSETS_PER_BLOCK = 4096


def distinct_offsets(stream: DataFrame, span: int = OFFSETS_PER_BLOCK) -> DataFrame:
    """Each ``(topic, partition, offset)`` once, whenever it first arrives.

    Seen offsets are kept as a bitmap for every block of ``span`` successive
    ones, so the state has an entry for a block where one for each record would
    be thousands.  Blocks are keys of their own: a busy topic partition is
    spread over all tasks.  A missing offset counts as one value.
    """
    columns = stream.columns

    def unseen(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        seen = np.unpackbits(np.frombuffer(state.get[0], np.uint8)) if state.exists else np.zeros(-(-span // 8) * 8, np.uint8)
        for rows in batches:
            bits = rows["__bit"].to_numpy()
            first = (seen[bits] == 0) & ~rows["__bit"].duplicated().to_numpy()
            seen[bits] = 1
            yield rows.loc[first, columns]
        state.update((np.packbits(seen).tobytes(),))

    placed = stream.withColumn("__block", F.floor(F.col("offset") / span)).withColumn(
        "__bit", F.coalesce(F.pmod("offset", F.lit(span)), F.lit(0)).cast("int"))
    return placed.groupBy("topic", "partition", "__block").applyInPandasWithState(
        unseen, stream.schema, "seen BINARY", "append", GroupStateTimeout.NoTimeout)
