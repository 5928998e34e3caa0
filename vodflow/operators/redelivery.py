"""Messages delivered again under the same request id."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, functions as F

# A copy that arrives within this time of the last kept one is a redelivery.
HORIZON = pd.Timedelta(hours=1)


def _kept(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    request, last = None, None
    for frame in frames:
        keep = []
        for own, arrival in zip(frame["requestId"], frame["arrival"]):
            first = own != request or arrival - last > HORIZON
            if first:
                request, last = own, arrival
            keep.append(first)
        yield frame[keep]


def drop_redeliveries(events: DataFrame) -> DataFrame:
    """``events`` (partition, offset, requestId, arrival) without redelivered requests.

    In order of arrival, a copy is dropped if the last kept one of its request came at most an hour
    before. Rows without a request id stay. Requests are read in sorted order and only
    the last kept arrival is held, so a request with any number of copies fits in memory.
    """
    columns = ["partition", "offset", "requestId", "arrival"]
    known = events.where(F.col("requestId").isNotNull()).select(*columns)
    ordered = known.repartition("requestId").sortWithinPartitions("requestId", "arrival", "partition", "offset")
    rest = events.where(F.col("requestId").isNull()).select(*columns)
    return ordered.mapInPandas(_kept, known.schema).unionByName(rest)
