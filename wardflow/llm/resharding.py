"""Move a corpus from its old shards to new ones of given capacities, with the fewest bytes on the way."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Documents move in blocks: so many for each old shard, and so many parts of a block too large to move whole.
BLOCKS, PARTS = 1024, 256


def min_cost_flow(supplies: list[int], capacities: list[int], cost: list[list[int]]) -> list[list[int]]:
    """Send all supplies to places with enough capacity at the least total cost; the amount for each pair.

    Sends along the cheapest path still open, time after time. A path may take back what an earlier one sent.
    """
    n, m = len(supplies), len(capacities)
    flow = [[0] * m for _ in range(n)]
    left, room = list(supplies), list(capacities)
    while any(left):
        # Cheapest way from any supply left to each place: origins are 0 .. n - 1, places n .. n + m - 1.
        best = [0 if left[i] else float("inf") for i in range(n)] + [float("inf")] * m
        came = [-1] * (n + m)
        changed = True
        while changed:
            changed = False
            for i in range(n):
                for j in range(m):
                    if best[i] + cost[i][j] < best[n + j]:
                        best[n + j], came[n + j], changed = best[i] + cost[i][j], i, True
                    if flow[i][j] and best[n + j] - cost[i][j] < best[i]:
                        best[i], came[i], changed = best[n + j] - cost[i][j], n + j, True
        goal = min((j for j in range(m) if room[j]), key=lambda j: best[n + j])
        path, node = [], n + goal
        while came[node] >= 0:
            path.append((came[node], node))
            node = came[node]
        amount = min([left[node], room[goal], *(flow[b][a - n] for a, b in path if a >= n)])
        for a, b in path:
            if a < n:
                flow[a][b - n] += amount
            else:
                flow[b][a - n] -= amount
        left[node] -= amount
        room[goal] -= amount
    return flow


def plan_blocks(blocks: dict[tuple, int], old_shards: int, shards: int) -> dict[tuple, int]:
    """The new shard of each block ``(old shard, block, part)``, given their bytes.

    New shards get equal capacities. Each old shard's blocks are dealt, largest first, to where most of its
    flow is still due, so that every shard ends within about a small block's size of its capacity.
    """
    total = sum(blocks.values())
    supplies = [0] * old_shards
    own = defaultdict(list)
    for key, size in blocks.items():
        supplies[key[0]] += size
        own[key[0]].append((size, key))
    capacities = [total // shards + (j < total % shards) for j in range(shards)]
    moves = [[int(i != j) for j in range(shards)] for i in range(old_shards)]
    due = min_cost_flow(supplies, capacities, moves)
    goes, over = {}, [0] * shards
    for i in range(old_shards):
        wanted = {j: amount - over[j] for j, amount in enumerate(due[i]) if amount}
        for size, key in sorted(own[i], key=lambda b: (-b[0], b[1])):
            j = max(wanted, key=lambda j: (wanted[j], j == i))
            goes[key] = j
            wanted[j] -= size
        for j, rest in wanted.items():
            over[j] = -rest
    return goes


def reshard(docs: DataFrame, old_shard: Column, old_shards: int, shards: int, folder: str) -> DataFrame:
    """Rewrite documents from ``old_shards`` shards into ``shards`` shards of near equal bytes.

    ``old_shard`` tells where a document lies now, from 0. The size of a document is the bytes of its UTF-8 text and one
    for its end; a null text has none. Writes the documents to ``folder``, one folder for each shard, and returns them as
    read from there: ``doc_id``, ``text``, ``old_shard``, ``shard`` and ``slot`` (the place in the shard, from 0).

    Equal texts of an old shard stay together, however many there are. Blocks of texts that fill more than an eighth of a new shard
    are moved in parts, so only copies of one text can make a shard larger than others. Only sizes reach the Spark driver.
    """
    spark = docs.sparkSession
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 1
    placed = docs.select(
        F.col("doc_id").cast("bigint"), F.col("text").cast("string"), old_shard.cast("int").alias("old_shard"),
        F.pmod(F.xxhash64("text"), F.lit(BLOCKS)).cast("int").alias("block"),
    )
    sizes = placed.groupBy("old_shard", "block").agg(F.sum(size).alias("bytes")).collect()
    most = sum(r.bytes for r in sizes) / shards / 8
    large = [(r.old_shard, r.block) for r in sizes if r.bytes > most]
    key = F.col("old_shard") * BLOCKS + F.col("block")
    split = key.isin([i * BLOCKS + b for i, b in large]) if large else F.lit(False)
    placed = placed.withColumn("part", F.when(split, F.pmod(F.xxhash64("text", F.lit(1)), F.lit(PARTS)).cast("int")).otherwise(0))
    counts = placed.groupBy("old_shard", "block", "part").agg(F.sum(size).alias("bytes"), F.count("*").alias("n")).collect()

    goes = plan_blocks({(r.old_shard, r.block, r.part): r.bytes for r in counts}, old_shards, shards)
    slots, plan = [0] * shards, []
    for r in sorted(counts, key=lambda r: (r.old_shard, r.block, r.part)):
        shard = goes[r.old_shard, r.block, r.part]
        plan.append((r.old_shard, r.block, r.part, shard, slots[shard]))
        slots[shard] += r.n
    block = ["old_shard", "block", "part"]
    plan = spark.createDataFrame(plan, "old_shard int, block int, part int, shard int, first_slot bigint")
    moved = placed.join(F.broadcast(plan), block)  # a row for each block: their number is fixed
    moved.write.partitionBy("shard").parquet(folder)

    stored = spark.read.schema(moved.schema).parquet(folder)
    order = Window.partitionBy(*block).orderBy("doc_id")
    return stored.select("*", (F.col("first_slot") + F.row_number().over(order) - 1).alias("slot")).drop(
        "block", "part", "first_slot"
    )
