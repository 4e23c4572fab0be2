"""Interleave sources so that every stretch of the mix follows target weights.

Sources are cut into blocks of documents, and blocks are scheduled like jobs of
a proportionally fair (Pfair) processor. Picture all sources being poured at
once, each at the rate of its weight until it is empty: a block may take its
place from the slot on in which its pouring starts, and must do so before it
ends. Taking the released block with the earliest deadline keeps every source
within one block of its share at any time. Releases and deadlines follow from
the weights and a block's number in whole-number arithmetic, so no error adds up.
"""

from __future__ import annotations

from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from fractions import Fraction
from heapq import heapify, heappop, heappush
from itertools import accumulate, islice
from math import lcm

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larkspur.llm.numbering import numbered
from larkspur.session import work_folder

#: Slots that are handed to Spark at a time.
SLOTS = 1_000_000


def schedule(blocks: list[int], weights: list[float]) -> Iterator[int]:
    """The stream of every slot, until all streams have run out.

    When a stream runs out, the others share its slots by their weights.
    Streams without a weight follow behind all others, by their size.
    """
    exact = [Fraction(w) if n else Fraction(0) for n, w in zip(blocks, weights, strict=True)]
    scale = lcm(*(w.denominator for w in exact))
    rates = [int(w * scale) for w in exact]
    streams = sorted((i for i, rate in enumerate(rates) if rate > 0), key=lambda i: blocks[i] / rates[i])
    # While the first k streams have run out, time t is slot gone[k] + t * rate[k].
    ends = [blocks[i] / rates[i] for i in streams]
    gone = list(accumulate((blocks[i] for i in streams), initial=0))
    rate = list(accumulate((-rates[i] for i in streams), initial=sum(rates[i] for i in streams)))

    def window(stream: int, block: int) -> tuple[int, int]:
        """The slots from which on and before which a block is placed."""
        start, end, own = block / rates[stream], (block + 1) / rates[stream], rates[stream]
        return (min(gone[k] + block * rate[k] // own for k in (bisect_left(ends, start), bisect_right(ends, start))),
                min(gone[k] - (-(block + 1) * rate[k] // own) for k in (bisect_left(ends, end), bisect_right(ends, end))))

    waiting = [(*window(i, 0), i) for i in streams]  # release, deadline, stream
    heapify(waiting)
    ready: list[tuple[int, int]] = []
    done = [0] * len(blocks)
    for now in range(gone[-1]):
        while waiting and waiting[0][0] <= now:
            _, deadline, stream = heappop(waiting)
            heappush(ready, (deadline, stream))
        _, stream = heappop(ready)
        yield stream
        done[stream] += 1
        if done[stream] < blocks[stream]:
            heappush(waiting, (*window(stream, done[stream]), stream))
    rest = [n - d for n, d in zip(blocks, done, strict=True)]
    if any(rest):
        yield from schedule(rest, rest)


def _placed(docs: DataFrame, names: list[str | None], blocks: list[int], weights: list[float]) -> DataFrame:
    """(_of, _nth, _slot) for every block of every source."""
    folder = work_folder(docs.sparkSession, "slots")
    order, done, first = schedule(blocks, weights), [0] * len(blocks), 0
    while True:
        streams, nth = array("q", islice(order, SLOTS)), array("q")
        for stream in streams:
            nth.append(done[stream])
            done[stream] += 1
        table = pa.table({"_of": pa.array([names[i] for i in streams], pa.string()), "_nth": pa.array(nth, pa.int64()),
                          "_slot": pa.array(range(first, first + len(streams)), pa.int64())})
        docs.sparkSession.createDataFrame(table).write.mode("append").parquet(folder)
        first += len(streams)
        if len(streams) < SLOTS:
            return docs.sparkSession.read.schema("_of string, _nth long, _slot long").parquet(folder)


def mix(docs: DataFrame, weights: dict[str, float] | None = None, block: int = 64, id_col: str = "doc_id",
        source_col: str = "source") -> DataFrame:
    """Give every row its place in the mix.

    Returns the rows with ``slot`` (of their block) and ``position`` (unique and
    increasing along the mix, with gaps only behind a source's last block).
    Every row gets exactly one place. ``weights`` are target shares by source;
    all other rows are one more stream, weighted by its size. Without
    ``weights``, a source weighs the square root of its number of rows, and rows
    without a source are one stream. Columns of ``docs`` named slot or position
    are replaced.
    """
    source = F.col(source_col).cast("string")
    stream = source if weights is None else F.when(source.isin(list(weights)), source)
    sizes = {r["stream"]: r["count"] for r in docs.groupBy(stream.alias("stream")).count().collect()}
    names = sorted(sizes, key=lambda name: (name is None, -sizes[name], name))
    if weights is None:
        wanted = [sizes[n] ** 0.5 for n in names]
    else:
        named = sum(sizes[n] for n in names if n is not None)
        total = sum(weights[n] for n in names if n is not None)
        wanted = [total * sizes[n] / max(1, named) if n is None else weights[n] for n in names]
    slots = _placed(docs, names, [-(-sizes[n] // block) for n in names], wanted)

    rows = numbered(docs.withColumn("_stream", stream), "_stream", [id_col], "_number")
    placed = rows.join(slots, F.col("_stream").eqNullSafe(F.col("_of")) & (F.floor(F.col("_number") / block) == F.col("_nth")))
    return (placed.withColumn("slot", F.col("_slot")).withColumn("position", F.col("_slot") * block + F.col("_number") % block)
            .drop("_stream", "_number", "_of", "_nth", "_slot"))
