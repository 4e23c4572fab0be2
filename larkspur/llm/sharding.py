"""Cut documents into shards of equal size that keep linked documents together.

Balanced label propagation: documents start in shards chosen by a hash of their
id. Linked documents move to the shard where most of their neighbours are, as
far as that shard's quota allows. Groups that were refused try another shard in
the next round, until no shard can hold one of them. Documents without links then
fill the shards up to the same size.
"""

from __future__ import annotations

from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larkspur.llm.numbering import numbered
from larkspur.llm.stored import stored

#: Parts in which the groups that want to move to a shard are let in.
SLICES = 64


def _by_shard(values: list, shard: str = "shard") -> Column:
    """Look up a number per shard."""
    return F.get(F.array(*(F.lit(v) for v in values)), F.col(shard).cast("int"))


def _loads(rows: DataFrame, shards: int) -> list[int]:
    counts = {r["shard"]: r["count"] for r in rows.groupBy("shard").count().collect()}
    return [counts.get(s, 0) for s in range(shards)]


def _let_in(asking: list, room: list[int]) -> tuple[list[int], list[int]]:
    """For each shard, the first slice that it can't take as a whole; and the links of single groups that still fit.

    Takes what is let in off ``room``.
    """
    until, single = [SLICES] * len(room), []
    for r in sorted(asking, key=lambda r: (r["goal"], r["slice"])):
        goal = r["goal"]
        if until[goal] == SLICES and r["rows"] <= room[goal]:
            room[goal] -= r["rows"]
            continue
        until[goal] = min(until[goal], r["slice"])
        if r["least"]["members"] <= room[goal]:
            room[goal] -= r["least"]["members"]
            single.append(r["least"]["link"])
    return until, single


def propagate(linked: DataFrame, shards: int, quota: int) -> DataFrame:
    """Move rows with the same ``link`` to the same shard, at most ``quota`` rows to a shard.

    ``linked`` has ``doc``, ``link``, ``shard``. Only groups that fit nowhere
    stay as they are. Counts per link and shard are aggregated and joined back,
    so a link with very many rows is never gathered.
    """
    most = F.max(F.struct("count", F.xxhash64("link", "shard").alias("tie"), "shard"))
    groups = stored(linked.groupBy("link", "shard").count().groupBy("link").agg(
        F.sum("count").alias("members"), most["shard"].alias("goal")), "groups")
    room = [quota] * shards
    # Large groups, of which there are 50 to a shard at most, go first: each to the fullest shard that can hold it.
    large = F.col("members") * 50 > quota
    links, goals = [], []
    for r in groups.where(large).orderBy(F.desc("members"), "link").collect():
        if fits := [s for s in range(shards) if room[s] >= r["members"]]:
            goal = min(fits, key=room.__getitem__)
            room[goal] -= r["members"]
            links.append(r["link"])
            goals.append(goal)
    table = pa.table({"link": pa.array(links, pa.int64()), "goal": pa.array(goals, pa.int32())})
    placed = stored(linked.sparkSession.createDataFrame(table), "goals")

    left = groups.where(~large)
    for turn in count():
        least = left.agg(F.min("members")).first()[0]
        free = [s for s in range(shards) if least is not None and room[s] >= least]
        if not free:
            break
        goal = F.get(F.array(*map(F.lit, free)), F.pmod(F.xxhash64("link", F.lit(turn)), F.lit(len(free))).cast("int"))
        if turn == 0:
            goal = F.when(_by_shard([s in free for s in range(shards)], "goal"), F.col("goal")).otherwise(goal)
        asking = left.withColumn("goal", goal).withColumn(
            "slice", F.pmod(F.xxhash64("link", F.lit(turn), F.lit("slice")), F.lit(SLICES)))
        until, single = _let_in(asking.groupBy("goal", "slice").agg(
            F.sum("members").alias("rows"), F.min(F.struct("members", "link")).alias("least")).collect(), room)
        asked = stored(asking.withColumn("fits", (F.col("slice") < _by_shard(until, "goal")) | F.col("link").isin(single)), "asked")
        placed = placed.union(asked.where("fits").select("link", "goal"))
        left = asked.where("not fits").select("link", "members", "goal")
    moved = linked.join(placed, "link", "left").withColumn("shard", F.coalesce("goal", "shard")).drop("goal")
    return stored(moved, "shards")


def level(rows: DataFrame, shards: int) -> DataFrame:
    """Add ``slot``, gapless from 0 in each shard, moving as few rows as needed to make shards equal to within one row.

    Rows without a link move first.
    """
    loads = _loads(rows, shards)
    quota = [sum(loads) // shards + (s < sum(loads) % shards) for s in range(shards)]
    rows = numbered(rows, "shard", ["doc", "crc"], "slot", last=F.col("link").isNull())
    over, before = 0, []
    for load, most in zip(loads, quota, strict=True):
        before.append(over - most)
        over += max(0, load - most)
    spare = F.when(F.col("slot") >= _by_shard(quota), F.col("slot") + _by_shard(before))  # numbers all rows that must move
    shard, slot, at = F.col("shard"), F.col("slot"), 0
    for s, (load, most) in enumerate(zip(loads, quota, strict=True)):
        if load < most:
            here = (F.col("spare") >= at) & (F.col("spare") < at + most - load)
            shard, slot = F.when(here, s).otherwise(shard), F.when(here, F.col("spare") - at + load).otherwise(slot)
            at += most - load
    return rows.withColumn("spare", spare).withColumns({"shard": shard.cast("int"), "slot": slot.cast("long")}).drop("spare")


def shard_documents(docs: DataFrame, shards: int = 16, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc, size, crc, link, shard, slot) with one row per input row.

    Shards differ by one row at most, and documents with equal texts share a
    shard unless there are too many of them for one. ``size`` is the text's
    length in bytes plus one, ``crc`` its CRC-32 (null for a null text). A null
    text is like an empty one; repeated rows are documents of their own.
    """
    text = F.col(text_col)
    nodes = stored(docs.select(
        F.col(id_col).alias("doc"), (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(text).alias("crc"), F.xxhash64(F.coalesce(text, F.lit(""))).alias("hash")), "documents")
    quota = nodes.count() // shards
    start = F.pmod(F.xxhash64("doc"), F.lit(shards)).cast("int").alias("shard")
    # Groups that are too large for a shard are cut into parts of about a tenth of one.
    parts = F.when(F.col("count") > quota, F.ceil(F.col("count") * 10 / max(1, quota))).otherwise(1)
    shared = stored(nodes.groupBy("hash").count().where("count > 1").select(
        F.col("hash").alias("same"), parts.alias("parts")), "copied-texts")
    link = F.when(F.col("parts") > 1, F.xxhash64("same", F.pmod(F.xxhash64("doc", F.lit("part")), F.col("parts")))).otherwise(F.col("same"))
    rows = nodes.join(shared, F.col("hash") == F.col("same"), "left").select("doc", "size", "crc", link.alias("link"), start)
    rows = stored(rows, "linked")
    linked = propagate(rows.where("link is not null"), shards, quota)
    return level(stored(linked.select(rows.columns).union(rows.where("link is null")), "labels"), shards)
