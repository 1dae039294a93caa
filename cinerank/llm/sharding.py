"""Balanced label propagation: deals documents to shards so that counts stay
equal and linked documents end up together."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinerank.llm.common import runs_for, with_position, written

#: Moves into a shard are admitted in this many classes, best gain first.
CLASSES_PER_GAIN = 64


def _pick(values: list[int], at: Column) -> Column:
    return F.element_at(F.array(*[F.lit(v).cast("long") for v in values]), at + 1)


def _bounds(cells: Column) -> Column:
    """(shard, end) of each cell, where end is the running sum of sizes."""
    return F.transform(cells, lambda c, i: F.struct(
        c["shard"].alias("shard"),
        F.aggregate(F.slice(cells, 1, i + 1), F.lit(0).cast("long"), lambda s, x: s + x["n"]).alias("end")))


def _wishes(cells: DataFrame, open_to: Column, turn: int) -> DataFrame:
    """(link, shard, n, to, class): members of each link group want to go to the
    group's fullest cell that is ``open_to`` more.  Ties fall anew each turn."""
    weight = F.struct("n", F.xxhash64("link", "shard", F.lit(turn)).alias("tie"), "shard")
    goal = cells.where(open_to).groupBy("link").agg(F.max(weight).alias("goal"))
    return cells.join(goal, "link").where(weight < F.col("goal")).select(
        "link", "shard", "n", F.col("goal.shard").alias("to"),
        # Gain is the number of links closed per document that moves.
        (F.floor(F.log2(F.col("goal.n").cast("double"))) * CLASSES_PER_GAIN
         + F.pmod(F.xxhash64("link"), F.lit(CLASSES_PER_GAIN))).cast("int").alias("class")).checkpoint()


def _grant(cells: DataFrame, wish: DataFrame, most: DataFrame) -> DataFrame:
    """``cells`` after the best wishes came true, up to ``most`` rows for each
    value of its other columns."""
    by = [c for c in most.columns if c != "most"]
    # A row for each class and value of ``by``, whatever the input.
    asked = wish.groupBy(*by, "class").agg(F.sum("n").alias("asked")).join(F.broadcast(most), by)
    better = Window.partitionBy(*by).orderBy(F.desc("class")).rowsBetween(Window.unboundedPreceding, -1)
    left = asked.select(*by, "class", (F.col("most") - F.coalesce(F.sum("asked").over(better), F.lit(0))).alias("left"))
    ahead = Window.partitionBy(*by, "class").orderBy("link", "shard").rowsBetween(Window.unboundedPreceding, -1)
    moved = (wish.join(left.where("left > 0"), [*by, "class"])
             .withColumn("k", F.least(F.col("n"), F.col("left") - F.coalesce(F.sum("n").over(ahead), F.lit(0)))).where("k > 0"))
    return (cells.union(moved.select("link", "shard", -F.col("k")))
            .union(moved.select("link", F.col("to"), "k"))
            .groupBy("link", "shard").agg(F.sum("n").alias("n")).where("n > 0"))


def _fill(cells: DataFrame, room: list[int], turn: int) -> DataFrame:
    """Linked rows move to shards with room, as far as it goes."""
    most = cells.sparkSession.createDataFrame(list(enumerate(room)), "to int, most long")
    return _grant(cells, _wishes(cells, _pick(room, F.col("shard")) > 0, turn), most)


def _exchange(cells: DataFrame, room: list[int], quota: list[int], turn: int) -> DataFrame:
    """Linked rows move to any shard that as many others leave."""
    wish = _wishes(cells, F.col("n") < _pick(quota, F.col("shard")), turn)
    asked = np.zeros((len(room), len(room)), np.int64)
    for r in wish.groupBy("shard", "to").agg(F.sum("n").alias("n")).collect():
        asked[r["shard"], r["to"]] = r["n"]
    flow = balanced_flow(asked, room)
    most = [(int(i), int(j), int(flow[i, j])) for i, j in np.argwhere(flow)]
    return _grant(cells, wish, cells.sparkSession.createDataFrame(most, "shard int, to int, most long"))


def balanced_flow(asked: np.ndarray, room: list[int]) -> np.ndarray:
    """How many of the rows that ask to go from shard i to j may do so, such that
    no shard receives more than it has room for and gives away."""
    both = np.minimum(asked, asked.T)
    rest = asked - both
    while (over := rest.sum(0) - rest.sum(1) - room).max() > 0:
        to = int(over.argmax())
        excess = over[to]
        for i in np.argsort(-rest[:, to]):
            cut = min(excess, rest[i, to])
            rest[i, to] -= cut
            excess -= cut
    return both + rest


def balanced_shards(docs: DataFrame, link: str, order: list[str], n_shards: int = 40,
                    rounds: int = 12) -> DataFrame:
    """Adds ``shard`` (int) and ``slot`` (long, gapless from 0 in its shard).

    Documents with equal ``link`` (not null) are linked.  Labels start evenly
    dealt; in each round linked documents move towards the shard that holds
    most of their neighbours, but never more than its quota admits: they take
    the places of documents without links, then shards exchange equal numbers.
    Documents without links fill what is left, so that shard sizes always
    differ by at most one row.  A group larger than a shard fills one shard
    after another.  State is one count per group and shard, so a group of any
    size costs at most ``n_shards`` rows.

    Rows that agree in ``order`` must be interchangeable.  Repeated rows are
    placed like any other; an empty table gives an empty result.
    """
    total = docs.count()
    runs = runs_for(total)
    dealt = with_position(docs, [], order, runs, "_deal").select(
        link, (F.col("_deal") % n_shards).cast("int").alias("shard"))
    quota = [total // n_shards + (k < total % n_shards) for k in range(n_shards)]
    cells = dealt.groupBy(F.col(link).alias("link"), "shard").agg(F.count(F.lit(1)).alias("n"))
    linked = cells.groupBy("link").agg(F.sum("n").alias("all")).where("all > 1").select("link")
    cells = cells.join(linked, "link").select("link", "shard", "n").checkpoint()

    def state() -> tuple[list[int], float]:
        """Room left in each shard, and how many links lie inside shards."""
        held = {r["shard"]: r for r in cells.groupBy("shard").agg(
            F.sum("n").alias("n"), F.sum(F.col("n").cast("double") ** 2).alias("inside")).collect()}
        return [q - (held[k]["n"] if k in held else 0) for k, q in enumerate(quota)], sum(r["inside"] for r in held.values())

    free, inside = state()
    idle = 0
    for turn in range(2 * rounds):
        if turn % 2:
            cells = _exchange(cells, free, quota, turn).checkpoint()
        elif any(free):
            cells = _fill(cells, free, turn).checkpoint()
        else:
            continue
        last = inside
        free, inside = state()
        idle = 0 if inside > last else idle + 1
        if idle == 2:
            break
    groups = cells.groupBy("link").agg(F.sort_array(F.collect_list(F.struct("shard", "n"))).alias("cells"))
    groups = groups.select(F.col("link").alias(link), _bounds(F.col("cells")).alias("bounds"))
    ends = [sum(free[: k + 1]) for k in range(n_shards)]
    alone = F.array(*[F.struct(F.lit(k).alias("shard"), F.lit(e).cast("long").alias("end")) for k, e in enumerate(ends)])
    placed = (docs.join(groups, link, "left")
              .withColumn("_among", F.when(F.col("bounds").isNull(), F.lit(b"")).otherwise(F.col(link)))
              .withColumn("bounds", F.coalesce("bounds", alone)))
    placed = with_position(placed, ["_among"], order, runs, "_among_at")
    placed = placed.withColumn("shard", F.expr("filter(bounds, b -> b.end > _among_at)[0].shard")).drop("bounds", "_among_at", "_among")
    return with_position(written(placed, "shards"), ["shard"], order, runs, "slot")


def shard_documents(docs: DataFrame, n_shards: int = 40) -> DataFrame:
    """Places every document (doc_id, text) in one of ``n_shards`` shards of
    equal row counts, with equal texts together.

    Returns doc_id, size (UTF-8 bytes and 16 more for the row's header),
    text_crc32, law (``rows``: counts differ by one at most), shard, slot and
    grown_shard (null: rows move freely when the shard count changes).  A null
    text counts as an empty one.
    """
    text = F.coalesce("text", F.lit(""))
    slim = written(docs.select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.unhex(F.md5(text)).alias("_text")), "sizes")
    order = ["doc_id", "_text"]
    return balanced_shards(slim, "_text", order, n_shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
