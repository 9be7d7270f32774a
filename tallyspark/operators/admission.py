"""Order-dependent admission of stay requests.

Whether a request is admitted can depend on every earlier admitted request of the
same listing (accepting A can free C by refusing B), so it is decided by a
sequential scan -- the only step that needs Python on the executors.  Requests
are first cut into *islands*: maximal runs of a listing's requests whose date
spans chain together.  Requests in different islands can never clash, so each
island is scanned on its own.

Islands are found on a calendar of one row per (listing, start day), so the
window over a listing sees at most one row per day however many requests it
holds.  Requests are then hash-partitioned by island, sorted by (listing,
island, call order) within each partition, and streamed through
``mapInPandas`` in Arrow batches.  The scan keeps only the current island's
admitted spans, which are disjoint whole days, so its memory is bounded by the
island's calendar, never by its number of requests."""

from __future__ import annotations

import bisect
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# The island scan runs in the executors' Python workers; shipping this module by
# value means they need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ADMIT_SCHEMA = "call_id long, admitted boolean"


def _scan_sorted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Scan one partition whose rows arrive sorted by (listing, island, call
    order): admit a request when it overlaps no request of its island admitted
    before it.  Start and end are day numbers.

    Admitted spans of an island are disjoint, so they are kept sorted by start
    and only the last span starting before the request's end can overlap it.
    The state carries over from one batch to the next, as an island may span
    several batches."""
    current = None
    starts: list[int] = []
    ends: list[int] = []
    for pdf in batches:
        admitted = np.zeros(len(pdf), dtype=bool)
        rows = zip(pdf["_key"].to_numpy(), pdf["island"].to_numpy(),
                   pdf["_s"].to_numpy(), pdf["_e"].to_numpy())
        for i, (key, island, s, e) in enumerate(rows):
            if (key, island) != current:
                current, starts, ends = (key, island), [], []
            j = bisect.bisect_left(starts, e)
            if j == 0 or ends[j - 1] <= s:
                starts.insert(j, s)
                ends.insert(j, e)
                admitted[i] = True
        yield pd.DataFrame({"call_id": pdf["call_id"].to_numpy(dtype="int64"), "admitted": admitted})


def islands(requests: DataFrame, key: str, start: str, end: str) -> DataFrame:
    """Add ``island``: the first start date of the run of overlapping spans that
    holds each request (spans sorted by start; a new run begins when a start is
    at or after the latest end of every span starting before it).

    Only the first span starting on a day can open a run (any later one on the
    same day starts before that span's end), so the runs are found on one row
    per (key, start day) carrying the day's latest end, then joined back."""
    days = requests.groupBy(key, start).agg(F.max(end).alias("_far"))
    w = Window.partitionBy(key).orderBy(start)
    reach = F.max("_far").over(w.rowsBetween(Window.unboundedPreceding, -1))
    opened = days.withColumn("_new", F.coalesce(F.col(start) >= reach, F.lit(True)))
    runs = opened.select(key, start, F.max(F.when(F.col("_new"), F.col(start))).over(
        w.rowsBetween(Window.unboundedPreceding, 0)).alias("island"))
    return requests.join(runs, [key, start])


def admit_in_order(requests: DataFrame, key: str = "property_id", start: str = "check_in",
                   end: str = "check_out", partitions: int | None = None) -> DataFrame:
    """``(call_id, admitted)`` for non-empty requests (``start < end``) that are
    already free of stored stays; columns ``called_at`` and ``call_id`` give the
    call order.  ``partitions`` fixes how many tasks share the islands; by
    default adaptive execution sizes them from the shuffled data."""
    cut = islands(requests.select("call_id", "called_at", key, start, end), key, start, end)
    cut = cut.select("call_id", "called_at", F.col(key).alias("_key"), "island",
                     F.unix_date(F.col(start)).alias("_s"), F.unix_date(F.col(end)).alias("_e"))
    spread = (cut.repartition(partitions, "_key", "island") if partitions
              else cut.repartition("_key", "island"))
    ordered = spread.sortWithinPartitions("_key", "island", "called_at", "call_id")
    return ordered.mapInPandas(_scan_sorted, ADMIT_SCHEMA)
