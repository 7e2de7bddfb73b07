"""A Merkle manifest of a dataset: digests that fix every row, and for each row the proof that it belongs.

Rows are the leaves of one tree per group, ordered by key, in which every run
of 16 nodes is hashed into one; the groups' roots form a last tree in the same
way. A row's place in its group is written in digits of base 16. Grouping away
the last digit, then the next, nests 16 structs into one, so a block of 256
leaves becomes one row that holds its whole subtree. The blocks' digests are the
leaves of the level above, until every group is one block. Going down again,
each block gets the path that leads from it to the root, and ``transform`` and
``explode`` turn its nested structs back into rows with their own paths: a join
touches blocks only, never rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlake.session import keep

FAN = 16
#: Digits grouped away within one block.
DIGITS = 2
STEP = "array<struct<before:string,after:string>>"


def leaf(columns: dict[str, Column] | list[str]) -> Column:
    """Digest of a row's values: ``-`` for NULL, else the number of UTF-8 bytes, ``:`` and the value."""
    values = [v.cast("string") for v in (columns.values() if isinstance(columns, dict) else map(F.col, columns))]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-")) for v in values)), 256)


def proof_digest(path: str = "path") -> Column:
    """One digest for all sibling digests on a path, from the row up, left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s.before, s.after)), ""), 256)


def folded(leaf_digest: Column, path: str = "path") -> Column:
    """The root that a leaf leads to: it is the dataset's root only if the row is unchanged."""
    return F.aggregate(path, leaf_digest, lambda node, s: F.sha2(F.concat(s.before, node, s.after), 256))


def placed(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add ``place``, from 0, of every row within its ``tree`` by ``order``, and the tree's ``size``.

    Rows are dealt out by ranges, so a large tree is sorted by many tasks; only
    one count per task and tree is added up.
    """
    ranges = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ranges = keep(ranges.withColumn("at", F.monotonically_increasing_id()).withColumn("part", F.shiftright("at", 33)), "ordered")
    tree = Window.partitionBy("tree")
    runs = (ranges.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
            .withColumn("size", F.sum("n").over(tree))
            .withColumn("before", F.sum("n").over(tree.orderBy("part")) - F.col("n")))
    return (ranges.join(runs.drop("n"), ["tree", "part"])
            .withColumn("place", F.col("at") - F.col("first") + F.col("before")).drop("at", "part", "first", "before"))


def nested(nodes: DataFrame) -> DataFrame:
    """Nest the nodes (tree, place, size, node) of each block into one struct, digit by digit."""
    block = F.shiftright("place", 4 * DIGITS)
    rows = nodes.withColumn("block", block).repartition("tree", "block")
    for level in range(DIGITS):
        up = F.shiftright("place", 4).alias("up")
        rows = rows.groupBy("tree", "block", "size", up).agg(F.array_sort(F.collect_list(F.struct("place", "node"))).alias("below"))
        below = F.transform("below", lambda c: c.node)
        digests = F.array_join(F.transform("below", lambda c: c.node.digest), "")
        # a single node is hashed again only where its level holds others
        digest = F.when(F.col("size") > FAN**level, F.sha2(digests, 256)).otherwise(digests)
        rows = rows.select("tree", "block", "size", F.col("up").alias("place"), F.struct(digest.alias("digest"), below.alias("below")).alias("node"))
    return rows.drop("block")


def paths(nodes: DataFrame, above: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The roots (tree, digest) of the trees of ``nodes``, and the blocks from which their paths are unfolded."""
    blocks = [keep(nested(nodes), "blocks")]
    while not blocks[-1].where("place > 0").isEmpty():
        size = F.ceil(F.col("size") / FAN**DIGITS).alias("size")
        blocks.append(keep(nested(blocks[-1].select("tree", "place", size, F.struct("node.digest").alias("node"))), "blocks"))
    return blocks[-1].select("tree", "node.digest"), blocks


def unfolded(blocks: list[DataFrame], tops: DataFrame) -> DataFrame:
    """A row (tree, place, node, path, top) for every node below ``blocks``, given (tree, path, top) of each tree."""
    found = tops.withColumn("place", F.lit(0).cast("long"))
    for level in reversed(blocks):
        found = level.join(found.select("tree", "place", "path", "top"), ["tree", "place"])
        for digit in reversed(range(DIGITS)):
            digests = F.transform("node.below", lambda c: c.digest)
            step = lambda i: F.struct(F.array_join(F.slice(digests, F.lit(1), i), "").alias("before"),
                                      F.array_join(F.slice(digests, i + 2, F.lit(FAN)), "").alias("after"))
            steps = lambda i: F.when(F.col("size") > FAN**digit, F.concat(F.array(step(i)), "path")).otherwise(F.col("path"))
            children = F.transform("node.below", lambda c, i: F.struct((F.col("place") * FAN + i).alias("place"), c.alias("node"), steps(i).alias("path")))
            found = found.select("tree", "size", "top", F.inline(children))
    return found


def manifest(rows: DataFrame, group: str, key: str, columns: list[str], also: dict[str, Column] | None = None) -> DataFrame:
    """(key, leaf, subroot, root, path) and the columns ``also`` for every row.

    ``leaf`` is the digest of ``columns``; leaves ascend by ``key`` in each
    ``group`` and groups by their UTF-8 bytes, NULL first in both. ``subroot``
    is the group's root and ``root`` that of all groups. ``path`` holds for
    every level the digests before and after the row's own node. Rows with the
    same key are ordered by their digest, so repeated rows and reruns give the same
    root. A single row is its own subroot; no rows give no result.
    """
    tree = F.coalesce(F.concat(F.lit(":"), F.col(group).cast("string")), F.lit(""))
    leaves = rows.select(tree.alias("tree"), F.col(key).alias("key"), leaf(columns).alias("digest"),
                         F.struct(*(c.alias(n) for n, c in (also or {}).items()), F.lit(0).alias("none")).alias("also"), F.monotonically_increasing_id().alias("row"))
    ordered = placed(keep(leaves, "leaves"), ["key", "digest", "row"])
    subroots, blocks = paths(ordered.select("tree", "place", "size", F.struct("digest", "key", "also").alias("node")))
    groups = placed(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest"), ["name"])
    root, above = paths(groups.select("tree", "place", "size", F.struct("digest", "name").alias("node")))
    tops = unfolded(above, root.select("tree", F.array().cast(STEP).alias("path"), F.col("digest").alias("top")))
    tops = tops.select(F.col("node.name").alias("tree"), "path", F.struct(F.col("node.digest").alias("subroot"), F.col("top").alias("root")).alias("top"))
    return unfolded(blocks, keep(tops, "groups")).select(
        F.col("node.key").alias(key), F.col("node.digest").alias("leaf"), "top.subroot", "top.root", "path", *(F.col(f"node.also.{n}") for n in also or {}))
