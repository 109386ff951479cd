"""From shared buckets to groups of similar items, without all pairs of a bucket.

Items that share a bucket are candidates. The smallest id of a bucket is its hub, and
all items that meet a hub are compared together: with the hub first, and only those
unlike it with others of their buckets. Where a hub meets very many items, they are
cut into blocks of bounded size; items that stay outside the hub's group are then
compared with the whole bucket, again in blocks. So a bucket of any size is spread over
many tasks and no pair is left out. Tasks return only links that join two groups, never
all pairs.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postflow.llm.common import small_side, staged, text_chunks

#: Members and payload bytes of one block in the comparison of large buckets.
BLOCK_ROWS, BLOCK_BYTES = 1024, 8 << 20

#: Members of a block that are compared before groups are looked at again; then twice as many.
FIRST_LOOK = 8

LINKS = "a long, b long"

#: one(payload, payloads) -> which of ``payloads`` are similar to ``payload``.
Compare = Callable[[bytes, list[bytes]], list[bool]]


class Groups(dict):
    """Union-find over the groups met in one task."""

    def root(self, x: int) -> int:
        while (up := self.get(x, x)) != x:
            self[x] = x = self.get(up, up)
        return x

    def join(self, a: int, b: int) -> None:
        a, b = self.root(a), self.root(b)
        self[max(a, b)] = min(a, b)


def components(links: DataFrame, job: str) -> DataFrame:
    """(id, group) for every id in ``links`` (a, b); group is the smallest id
    that can be reached.

    Alternates the large-star and small-star steps, which need a number of
    rounds that grows with the logarithm of the longest chain.
    """
    edges = staged(links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), job)
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.where("u != v").distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u != v")
        edges = staged(small.unionByName(least.select("u", F.col("m").alias("v"))).distinct(), job)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("v").alias("id")).distinct().select("id", F.col("id").alias("group"))
    return edges.select(F.col("u").alias("id"), F.col("v").alias("group")).unionByName(roots)


def _joining(x: int, group: int, payload: bytes, others: Iterable[tuple], of: Groups, compare: Compare) -> Iterator[tuple[int, int]]:
    """Links from ``x`` to ``others`` (id, group, payload) that join two groups."""
    size = FIRST_LOOK
    #: Most of a block belongs to few groups, and one link to each is enough.
    while others := [m for m in others if of.root(m[1]) != of.root(group)]:
        some, others, size = others[:size], others[size:], 2 * size
        for (y, h, _), alike in zip(some, compare(payload, [m[2] for m in some]), strict=True):
            if alike and of.root(h) != of.root(group):
                of.join(h, group)
                yield x, y


def links_at_hub(rows: list[tuple[int, list[int], bytes]], compare: Compare) -> list[tuple[int, int]]:
    """Links among the items that meet a hub (id, buckets, payload), the hub first."""
    if len(rows) < 2:
        return []
    (hub, _, payload), *rows = rows
    alike = [compare(r[2], [payload])[0] for r in rows]
    found = [(hub, x) for (x, *_), a in zip(rows, alike, strict=True) if a]
    if len(found) == len(rows):
        return found
    of = Groups((x, hub) for _, x in found)
    buckets: dict[int, dict[int, tuple]] = defaultdict(dict)
    for _, (x, shared, payload) in sorted(zip(alike, rows, strict=True), key=lambda r: not r[0]):
        if of.root(x) != hub:
            near = {y: other for b in shared for y, other in buckets[b].items()}
            found += _joining(x, x, payload, near.values(), of, compare)
        for b in shared:
            buckets[b][x] = x, x, payload
    return found


def _table(found: list[tuple[int, int]]) -> dict[str, pa.Array]:
    return {"a": pa.array([x for x, _ in found], pa.int64()), "b": pa.array([y for _, y in found], pa.int64())}


def similar_links(members: DataFrame, payloads: Callable[[DataFrame], DataFrame], compare: Compare, job: str) -> DataFrame:
    """Links (a, b) whose connected components are those of all similar pairs.

    ``members`` has rows (bucket long, id long), which may repeat. ``payloads`` gets
    the ids that share a bucket and returns (id long, payload binary) for them.
    """
    met = members.groupBy("bucket").agg(F.min("id").alias("hub"), F.max("id").alias("last"))
    met = staged(met.where("hub < last").select("bucket", "hub"), job)
    shared = members.join(small_side(met), "bucket").groupBy("hub", "id").agg(F.collect_set("bucket").alias("buckets"))
    shared = staged(shared, job)
    data = staged(payloads(staged(shared.select("id").distinct(), job)), job)

    blocks = lambda rows, size: F.ceil(F.greatest(rows / F.lit(BLOCK_ROWS), size / F.lit(BLOCK_BYTES))).cast("int")
    place = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    width = F.length("payload")
    large = shared.join(data.select("id", width.alias("width")), "id").groupBy("hub").agg(blocks(F.count("*"), F.sum("width")).alias("parts"))
    large = staged(large.where("parts > 1"), job)
    cut = shared.join(data, "id").join(small_side(large), "hub", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    #: A hub is compared in every block.
    parts = F.when(F.col("id") == F.col("hub"), F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(F.array(place("parts")))
    cut = cut.select("hub", F.explode(parts).alias("part"), "id", "buckets", "payload")

    def at_hubs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, rows = None, []
        for chunk in text_chunks(batches, column="payload"):
            found = []
            for hub, part, *row in zip(*(c.to_pylist() for c in chunk.columns), strict=True):
                if block != (hub, part):
                    found += links_at_hub(rows, compare)
                    block, rows = (hub, part), []
                rows.append(row)
            yield pa.RecordBatch.from_pydict(_table(found))
        yield pa.RecordBatch.from_pydict(_table(links_at_hub(rows, compare)))

    cut = cut.repartition("hub", "part").sortWithinPartitions("hub", "part", F.col("id") != F.col("hub"))
    links = staged(cut.mapInArrow(at_hubs, LINKS), job)
    if large.isEmpty():
        return links
    groups = components(links, job)

    rest = shared.join(small_side(large), "hub").select(F.explode("buckets").alias("bucket"), "hub", "id")
    rest = rest.join(groups, "id", "left").withColumn("group", F.coalesce("group", "id"))
    hubs = rest.where("id = hub").select("bucket", F.col("group").alias("main"))
    rest = rest.join(hubs, "bucket")
    outside = F.col("group") != F.col("main")
    #: Buckets with the same members need one comparison.
    same = F.sum(F.xxhash64("id").cast("decimal(38,0)"))
    sizes = rest.groupBy("bucket").agg(F.count("*").alias("size"), F.count_if(outside).alias("out"), same.alias("same"))
    sizes = sizes.where("out > 0 and size > 2").groupBy("size", "out", "same").agg(F.min("bucket").alias("bucket"))
    rest = staged(rest.join(sizes.select("bucket"), "bucket").select("bucket", "id", "group", outside.alias("outside")), job)
    rest = rest.join(data, "id")

    cut = rest.groupBy("bucket").agg(
        blocks(F.count("*"), F.sum(width)).alias("columns"),
        blocks(F.count_if("outside"), F.coalesce(F.sum(F.when(F.col("outside"), width)), F.lit(0))).alias("rows"),
    )
    rest = rest.join(cut, "bucket")
    count = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    keep = ["bucket", "id", "group", "payload"]
    row = rest.where("outside").select(*keep, F.lit(True).alias("row"), place("rows").alias("i"), count("columns").alias("j"))
    column = rest.select(*keep, F.lit(False).alias("row"), count("rows").alias("i"), place("columns").alias("j"))

    def across(table: pa.Table) -> pa.Table:
        """Compare each outside member with the block; a link is returned only
        if it joins two groups."""
        of = Groups()
        cells = [table.column(c).to_pylist() for c in ("id", "group", "payload", "row")]
        inner = [(x, g, p) for x, g, p, r in zip(*cells, strict=True) if not r]
        outer = [(x, g, p) for x, g, p, r in zip(*cells, strict=True) if r]
        return pa.table(_table([link for x, g, p in outer for link in _joining(x, g, p, inner, of, compare)]))

    more = row.unionByName(column).groupBy("bucket", "i", "j").applyInArrow(across, LINKS)
    #: Groups found so far stand as links from each member to its group.
    return groups.select(F.col("id").alias("a"), F.col("group").alias("b")).unionByName(staged(more, job))
