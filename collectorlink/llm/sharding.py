"""Assignment of rows to shards on a consistent-hash ring with bounded loads.

Every shard stands at many points (virtual nodes) of a ring.  A row's key is
hashed to a place on the ring and belongs to the next node clockwise.  A shard
takes no more rows than its load bound; what doesn't fit goes on clockwise to
the next node whose shard has room.  So balance is guaranteed, rows with equal
keys stay together wherever the bound allows, and another shard, or one less,
moves a limited share of the rows.

Only row counts of the ring's arcs, one for each virtual node, are planned in
one place.  Rows are numbered in cells, which are parts of ring places that
hold about one in ``CELLS`` of all rows at most, so a very common key is spread
over many tasks.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from collectorlink.llm.common import stored

PLACES = 1 << 16  # places on the ring
CELLS = 1 << 12  # a place with more than one in so many rows is split


def ring(shards: int, nodes: int) -> list[tuple[int, int]]:
    """``(place, shard)`` of all virtual nodes, clockwise."""

    def place(shard: int, node: int) -> int:
        return int.from_bytes(hashlib.sha256(f"{shard}/{node}".encode()).digest()[:8], "big") % PLACES

    return sorted((place(s, n), s) for s in range(shards) for n in range(nodes))


def load_bounds(rows: int, shards: int, slack: float) -> list[int]:
    """Most rows of each shard: the mean and ``slack`` times as many on top, with bounds at most one apart."""
    room = max(rows, int(rows * (1 + slack)))
    return [room // shards + (s < room % shards) for s in range(shards)]


def overflow_plan(owners: Sequence[int], counts: Sequence[int], bounds: Sequence[int]) -> list[tuple[int, int, int, int, int]]:
    """``(arc, first, last, shard, slot)``: which shard takes which of the rows of each arc, and from which slot on.

    All arcs first fill their own shards; the rows left over then move on by one
    arc at a time.  A piece is split only where a shard becomes full, so there
    are at most as many pieces as arcs and shards together.
    """
    used, plan = [0] * len(bounds), []
    waiting = {arc: [(arc, 0, n)] for arc, n in enumerate(counts) if n}
    while waiting:
        onward: dict[int, list[tuple[int, int, int]]] = {}
        for at in sorted(waiting):
            shard = owners[at]
            for arc, first, n in waiting[at]:
                fits = min(n, bounds[shard] - used[shard])
                if fits:
                    plan.append((arc, first, first + fits, shard, used[shard]))
                    used[shard] += fits
                if fits < n:
                    onward.setdefault((at + 1) % len(owners), []).append((arc, first + fits, n - fits))
        waiting = onward
    return plan


def _table(like: DataFrame, rows: Sequence[tuple], columns: str) -> DataFrame:
    """A small table of whole numbers."""
    names = columns.split()
    text = json.dumps([dict(zip(names, r)) for r in rows])
    schema = f"array<struct<{','.join(f'{c}: bigint' for c in names)}>>"
    return like.sparkSession.range(1).select(F.inline(F.from_json(F.lit(text), schema)))


def assign_shards(df: DataFrame, key: str, identity: str, shards: int, nodes: int = 64, slack: float = 0.0) -> DataFrame:
    """``df`` with ``shard``, from 0, and ``slot``, the row's place in its shard without gaps from 0.

    Without ``slack``, row counts of shards are at most one apart.  With more of
    it, fewer rows leave their own shard, and fewer move when ``shards`` changes.

    Rows without a ``key`` share one place on the ring.  Rows with equal keys are
    ordered by ``identity``; where that is equal too, either may come first.
    Columns of ``df`` named ``shard`` or ``slot`` are replaced.  ``df`` is stored
    and shuffled once, so leave out wide columns.
    """
    row = F.monotonically_increasing_id()
    rows = df.select(
        F.struct(*[F.col(f"`{c}`") for c in df.columns if c not in ("shard", "slot")]).alias("given"),
        F.xxhash64(key).alias("hash"),
        F.col(identity).alias("identity"),
        # spreads the rows of a very common key
        F.when(F.col(identity).isNull(), F.xxhash64(row)).otherwise(F.xxhash64(identity)).alias("salt"),
    )
    rows = stored(rows.withColumn("place", F.pmod("hash", F.lit(PLACES))), "sharding-rows")
    total = max(rows.count(), 1)

    points = ring(shards, nodes)
    ends = [-1] + [place for place, _ in points]
    spans = [(arc, ends[arc] + 1, ends[arc + 1]) for arc in range(len(points)) if ends[arc] < ends[arc + 1]]
    if ends[-1] < PLACES - 1:
        spans.append((0, ends[-1] + 1, PLACES - 1))  # past the last node, the first one follows
    arcs = _table(df, spans, "arc low high").select("arc", F.explode(F.sequence("low", "high")).alias("place"))

    # whatever the input, tables by place and by cell have at most PLACES + CELLS rows
    split = rows.groupBy("place").count().select("place", F.ceil(F.col("count") * CELLS / total).alias("parts"))
    rows = rows.join(F.broadcast(split), "place").withColumn("part", F.pmod("salt", F.col("parts")))
    cells = stored(rows.groupBy("place", "part").count().join(F.broadcast(arcs), "place"), "sharding-cells")

    counts = [0] * len(points)
    for arc, n in cells.groupBy("arc").agg(F.sum("count")).collect():
        counts[arc] = n
    plan = overflow_plan([shard for _, shard in points], counts, load_bounds(sum(counts), shards, slack))
    pieces = F.broadcast(_table(df, plan, "arc first last shard slot"))

    along = Window.partitionBy("arc").orderBy("place", "part")
    cells = cells.withColumn("before", F.sum("count").over(along) - F.col("count")).join(pieces, "arc")
    cells = cells.filter("first < before + count and before < last").drop("arc", "count")

    in_cell = Window.partitionBy("place", "part").orderBy("hash", "identity")
    numbered = rows.withColumn("rank", F.row_number().over(in_cell) - 1)
    placed = numbered.join(F.broadcast(cells), ["place", "part"]).withColumn("at", F.col("before") + F.col("rank"))
    return placed.filter("first <= at and at < last").select(
        "given.*", F.col("shard").cast("int").alias("shard"), F.expr("slot + at - first").alias("slot")
    )
