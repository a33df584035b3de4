"""Sharding on a ring with bounded loads, on small rows made up for the tests."""

import random
from collections import Counter, defaultdict

from collectorlink.llm import sharding


def by_hand(owners, counts, bounds):
    """Load of each shard when single rows walk the ring one after the other."""
    load = Counter()
    walking = [arc for arc, n in enumerate(counts) for _ in range(n)]
    while walking:
        left = []
        for at in sorted(walking):
            if load[owners[at]] < bounds[owners[at]]:
                load[owners[at]] += 1
            else:
                left.append((at + 1) % len(owners))
        walking = left
    return load


def test_plan_equals_rows_that_walk_the_ring():
    rng = random.Random(1)
    for _ in range(50):
        shards = rng.randint(1, 6)
        owners = list(range(shards)) + [rng.randrange(shards) for _ in range(12)]
        counts = [rng.choice([0, 1, 5, 40]) for _ in owners]
        bounds = sharding.load_bounds(sum(counts), shards, rng.choice([0, 0.3]))
        plan = sharding.overflow_plan(owners, counts, bounds)
        taken = defaultdict(list)
        for arc, first, last, _, _ in plan:
            taken[arc] += range(first, last)
        assert all(sorted(taken[a]) == list(range(n)) for a, n in enumerate(counts))
        assert len(plan) <= len(owners) + shards
        load = Counter()
        for _, first, last, shard, slot in plan:
            assert slot == load[shard]
            load[shard] += last - first
        assert +load == +by_hand(owners, counts, bounds)


def shards_of(df, **options):
    rows = sharding.assign_shards(df, "text", "doc_id", **options).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    return rows, {s: len(x) for s, x in slots.items()}


def test_balance_with_a_hot_text_and_odd_rows(spark):
    texts = ["hot"] * 700 + [f"t{i // 3}" for i in range(1200)] + [None] * 50 + ["", "x" * 100_000]
    rows = [(i if i % 7 else None, t, i) for i, t in enumerate(texts)] + [(5, "same", -1)] * 9
    df = spark.createDataFrame(rows, "doc_id long, text string, slot int").selectExpr("*", "1 as place", "2 as `first`")
    out, loads = shards_of(df, shards=16)
    assert len(out) == len(rows) and len(loads) == 16 and max(loads.values()) - min(loads.values()) <= 1
    assert Counter((r.doc_id, r.text) for r in out) == Counter(r[:2] for r in rows)
    assert out[0].place == 1 and out[0]["first"] == 2
    apart = defaultdict(set)
    for r in out:
        apart[r.text].add(r.shard)
    # only texts at the edge of a full shard are parted
    assert sum(len(s) > 1 for t, s in apart.items() if t != "hot") <= 16
    assert len(apart["hot"]) >= 5
    assert sharding.assign_shards(df.limit(0), "text", "doc_id", 16).collect() == []


def test_one_more_shard_moves_few_rows(spark):
    df = spark.range(6000).selectExpr("id as doc_id", "cast(id as string) as text")
    before, loads = shards_of(df, shards=10, slack=0.2)
    assert max(loads.values()) <= 720
    after, _ = shards_of(df, shards=11, slack=0.2)
    old = {r.doc_id: r.shard for r in before}
    moved = sum(old[r.doc_id] != r.shard for r in after)
    assert moved < 6000 * 0.2  # dealing them anew would move ten in eleven
