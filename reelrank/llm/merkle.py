"""A manifest of a table that proves each row's part in one root hash.

The rows of a group, in order, are the leaves of a hash tree; the group's
roots, in order, are the leaves of another.  A row's proof lists the hashes
next to its path, so its holder can recompute the root from the row alone.

Aligned blocks of leaves are hashed in one task each.  Then the blocks swap
what they have in rounds: those that differ in one digit of their number meet,
each with the hash of its own part of the tree, and each computes the hashes
above all of them.  Every block thus knows the whole path to the root when
the rounds end, and no second pass has to carry it down.  Hashes are computed
more than once on the way; they are few next to the rows.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.session import work_path

#: Leaves of a block, and blocks that swap in one round, at most.
BLOCK_LEAVES = 4096
SWAPPING = 64
STEPS = "proof array<struct<before: string, after: string>>"


def record_hash(columns: list[str]) -> Column:
    """SHA-256 of a row: each value's UTF-8 length and text, or ``-`` if null."""
    def field(name):
        value = F.col(name).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(field, columns)), 256)


def folded(leaf: Column | str, proof: Column | str) -> Column:
    """The root that follows from a leaf and its proof."""
    return F.aggregate(proof, F.col(leaf) if isinstance(leaf, str) else leaf,
                       lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def siblings(proof: Column | str) -> Column:
    """The hashes of a proof in one text, from the leaf up and from left to right."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), "")


def _power(fanout: int, most: int) -> int:
    """The greatest number of levels whose tree has at most ``most`` leaves; at least 1."""
    levels = 1
    while fanout ** (levels + 1) <= most:
        levels += 1
    return levels


def _height(n: int, fanout: int) -> int:
    levels = 0
    while fanout ** levels < n:
        levels += 1
    return levels


def _climb(nodes: list[str], levels: int, fanout: int):
    """Hash ``levels`` levels: per level each node's siblings before and after it, and the top."""
    steps = []
    for _ in range(levels):
        runs = [nodes[i:i + fanout] for i in range(0, len(nodes), fanout)]
        steps.append((["".join(run[:k]) for run in runs for k in range(len(run))],
                      ["".join(run[k + 1:]) for run in runs for k in range(len(run))]))
        nodes = [sha256("".join(run).encode()).hexdigest() for run in runs]
    return steps, nodes


def _ordered(rows: DataFrame, order: list[str], path: str) -> DataFrame:
    """The rows with ``place``, their number in ascending order (nulls first), written to ``path``."""
    by = [F.asc_nulls_first(c) for c in order]
    (rows.repartitionByRange(*by).sortWithinPartitions(*by)
     .withColumn("_row", F.monotonically_increasing_id()).write.parquet(path))
    rows = rows.sparkSession.read.parquet(path).withColumn("_part", F.shiftright("_row", 33))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # one row per partition
    starts = (rows.groupBy("_part").agg(F.count("*").alias("_n"), F.min("_row").alias("_first"))
              .select("_part", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_start")))
    return (rows.join(F.broadcast(starts), "_part").withColumn("place", F.col("_row") + F.col("_start"))
            .drop("_part", "_row", "_start"))


def _block_roots(leaves: DataFrame, block_levels: int, fanout: int) -> DataFrame:
    """The hash above each block of leaves."""
    def top(table: pa.Table) -> pa.Table:
        first = table.slice(0, 1)
        n = first["n"][0].as_py()
        nodes = table.sort_by("at")["leaf"].to_pylist()
        _, (node,) = _climb(nodes, min(block_levels, _height(n, fanout)), fanout)
        return pa.table({"tree": first["tree"], "n": first["n"], "block": first["block"], "node": [node]})

    return (leaves.select("tree", "n", "at", "leaf", "block").groupBy("tree", "block")
            .applyInArrow(top, "tree long, n long, block long, node string"))


def _swapped(blocks: DataFrame, highest: int, block_levels: int, swap_levels: int, fanout: int) -> DataFrame:
    """Each block with its tree's root as ``node`` and the proof from the block up."""
    size = fanout ** block_levels
    count = F.ceil(F.col("n") / size)
    # Blocks up to a full tree take part, so that every real one finds its partners.
    full = F.lit(1).cast("long")
    for level in range(1, highest + 1):
        full = F.when(count > fanout ** (level - 1), F.lit(fanout ** level).cast("long")).otherwise(full)
    columns = ["tree", "n", "block", "node", "proof"]
    blocks = (blocks.select("tree", "n", "node", F.col("block").alias("_own"), full.alias("full"),
                            F.explode(F.sequence("block", full - 1, count)).alias("block"))
              .select("tree", "n", "full", "block", F.when(F.col("block") == F.col("_own"), F.col("node")).alias("node"),
                      F.expr(f"cast(array() as {STEPS.removeprefix('proof ')})").alias("proof")))
    schema = f"tree long, n long, full long, block long, node string, {STEPS}"

    def meeting(low: int):
        def meet(table: pa.Table) -> pa.Table:
            table = table.sort_by("block")
            levels = min(swap_levels, _height(table["full"][0].as_py() // low, fanout))
            steps, top = _climb([x for x in table["node"].to_pylist() if x is not None], levels, fanout)
            proofs = [
                [*proof, *({"before": before[i // fanout ** k], "after": after[i // fanout ** k]}
                           for k, (before, after) in enumerate(steps) if i // fanout ** k < len(before))]
                for i, proof in enumerate(table["proof"].to_pylist())]
            kind = table.schema.field("proof").type
            return (table.drop_columns(["node", "proof"])
                    .append_column("node", pa.array([top[0] if top else None] * len(table), pa.string()))
                    .append_column("proof", pa.array(proofs, kind)))

        return meet

    for done in range(0, highest, swap_levels):
        low = fanout ** done
        step = F.least(F.lit(fanout ** swap_levels).cast("long"), F.greatest(F.lit(1), F.expr(f"full div {low}")))
        blocks = (blocks.groupBy("tree", F.floor(F.col("block") / (step * low)).alias("_high"),
                                 (F.col("block") % low).alias("_low"))
                  .applyInArrow(meeting(low), schema))
    return blocks.filter(F.col("block") < count).select(*columns)


def _proved(leaves: DataFrame, blocks: DataFrame, block_levels: int, fanout: int) -> DataFrame:
    """The leaves with what their block knows, and their whole proof."""
    kept = [f for f in leaves.schema if f.name not in ("tree", "n", "at", "block")]
    known = [f for f in blocks.schema if f.name not in ("tree", "n", "block", "proof")]
    names = [f.name for f in kept]

    def prove(rows: pa.Table, block: pa.Table) -> pa.Table:
        rows = rows.sort_by("at")
        steps, _ = _climb(rows["leaf"].to_pylist(), min(block_levels, _height(rows["n"][0].as_py(), fanout)), fanout)
        above = block["proof"][0].as_py()
        at = np.arange(len(rows))
        sides = []
        for side in (0, 1):
            table = np.empty((len(rows), len(steps) + len(above)), object)
            for k, step in enumerate(steps):
                table[:, k] = np.array(step[side], object)[at // fanout ** k]
            for k, step in enumerate(above, len(steps)):
                table[:, k] = step["after" if side else "before"]
            sides.append(pa.array(table.ravel(), pa.string()))
        offsets = pa.array(np.arange(len(rows) + 1) * (len(steps) + len(above)), pa.int32())
        proof = pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(sides, ["before", "after"]))
        out = rows.select(names)
        for f in known:
            out = out.append_column(f.name, pa.array([block[f.name][0].as_py()] * len(rows), block.schema.field(f.name).type))
        return out.append_column("proof", proof)

    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in kept + known] + [STEPS])
    return (leaves.groupBy("tree", "block").cogroup(blocks.groupBy("tree", "block")).applyInArrow(prove, schema))


def manifest(rows: DataFrame, group: str, order: str, fanout: int = 2, block_leaves: int = BLOCK_LEAVES,
             swapping: int = SWAPPING) -> DataFrame:
    """Add subroot (of the row's group), root and proof to ``rows``.

    ``rows`` needs the hash of each row as ``leaf``; ``group`` and ``order``
    name columns, and further columns stay, but none may be called tree, n,
    at, block, place, subroot, root or proof.  Within a group leaves ascend by
    ``order``, nulls first and ties by ``leaf``; groups ascend by their value,
    null first.  At each level, every ``fanout`` neighbours become the hash of
    their texts put together; the last ones may be fewer, even one.  A tree of
    one leaf is that leaf.  An empty table gives an empty result.
    """
    spark = rows.sparkSession
    path = work_path(spark, "manifest")
    block_levels, swap_levels = _power(fanout, block_leaves), _power(fanout, swapping)
    size = fanout ** block_levels

    def placed(leaves: DataFrame) -> DataFrame:
        return leaves.withColumn("block", F.floor(F.col("at") / size))

    def above(leaves: DataFrame, most: int) -> DataFrame:
        rounds = max(0, _height(most, fanout) - block_levels)
        return _swapped(_block_roots(leaves, block_levels, fanout), rounds, block_levels, swap_levels, fanout)

    ordered = _ordered(rows, [group, order, "leaf"], f"{path}/rows")
    groups = ordered.groupBy(F.col(group).alias("_group")).agg(F.min("place").alias("_first"), F.count("*").alias("n"))
    groups = _ordered(groups, ["_group"], f"{path}/groups").withColumnRenamed("place", "tree")
    n_groups, most = groups.agg(F.count("*"), F.max("n")).first()
    leaves = placed(ordered.join(groups, F.col(group).eqNullSafe(F.col("_group")))
                    .withColumn("at", F.col("place") - F.col("_first")).drop("place", "_first", "_group"))

    above(leaves, most or 0).write.parquet(f"{path}/blocks")
    blocks = spark.read.parquet(f"{path}/blocks").withColumnRenamed("node", "subroot")
    subroots = placed(blocks.filter("block = 0").select(
        F.lit(0).cast("long").alias("tree"), F.lit(n_groups).cast("long").alias("n"), F.col("tree").alias("at"),
        F.col("tree").alias("owner"), F.col("subroot").alias("leaf")))
    top = _proved(subroots, above(subroots, n_groups).withColumnRenamed("node", "root"), block_levels, fanout)
    blocks = (blocks.join(top.select(F.col("owner").alias("tree"), "root", F.col("proof").alias("_top")), "tree")
              .withColumn("proof", F.concat("proof", "_top")).drop("_top"))
    return _proved(leaves, blocks, block_levels, fanout)
