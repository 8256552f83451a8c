"""A Merkle tree over the rows of a table, with a proof for every row.

Rows are leaves.  The leaves of a group stand in the order of a key; while
several nodes remain, each two neighbours become one node, the SHA-256 of
their digests.  The groups' last nodes, in order of the groups, are joined to
one root in the same way.

Leaves are packed into blocks of ``BLOCK`` neighbours, so the lower levels of
the tree need no exchange.  Above them the blocks of a group swap nodes in
rounds: in each one, aligned parts of ``FANOUT`` blocks, each block from
another subtree, swap the roots of their subtrees, and every block hashes the
common ancestors itself.  After the last round each block holds the upper part
of its leaves' proofs, and no pass from the root down is needed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from fuelstar.llm.storage import stored
from fuelstar.operators.positions import sorted_checkpoint

# Leaves of a block, and blocks that swap nodes in a round; both powers of two.
BLOCK = 1024
FANOUT = 32

# A proof has one step a level: the digests left and right of the node, '' where it has no neighbour.
PROOF = ArrayType(StructType([StructField("left", StringType()), StructField("right", StringType())]))
_STEP = pa.struct([("left", pa.string()), ("right", pa.string())])


def row_digest(*values: Column) -> Column:
    """SHA-256 of values as texts, each with its length in UTF-8 before it; NULL is '-'."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _parents(nodes: Sequence[str]) -> list[str]:
    return [hashlib.sha256("".join(nodes[i : i + 2]).encode()).hexdigest() for i in range(0, len(nodes), 2)]


def _levels(nodes: Sequence[str], n: int) -> list[list[str]]:
    """The nodes and the ``n`` levels above them."""
    levels = [list(nodes)]
    for _ in range(n):
        levels.append(_parents(levels[-1]))
    return levels


def _steps(levels: list[list[str]], at: int) -> list[dict[str, str]]:
    """The proof of the node at place ``at`` of the lowest level, up to the highest."""
    steps = []
    for nodes in levels[:-1]:
        if at % 2:
            steps.append({"left": nodes[at - 1], "right": ""})
        else:
            steps.append({"left": "", "right": nodes[at + 1] if at + 1 < len(nodes) else ""})
        at //= 2
    return steps


def _height(n: int) -> int:
    """Levels above ``n`` nodes."""
    return (n - 1).bit_length()


def _rows(kernel: Callable[[dict], dict]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Apply ``kernel`` to each row of Arrow batches; the other columns stay."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist([row | kernel(row) for row in batch.to_pylist()], batch.schema)

    return run


def _blocks(leaves: DataFrame, order: Sequence[str], block: int) -> DataFrame:
    """Leaves packed into rows of ``block`` neighbours: ``group, size`` (leaves of the group), ``block`` and ``leaves``."""
    placed = sorted_checkpoint(leaves, ["group", *order], stored=True)
    parts = placed.groupBy("group", "_pid").agg(F.count("*").alias("n"), F.min("_idx").alias("first"))
    whole = Window.partitionBy("group")
    before = F.sum("n").over(whole.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))
    shifts = parts.select("group", "_pid", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"), F.sum("n").over(whole).alias("size"))
    numbered = placed.join(shifts, ["group", "_pid"]).withColumn("place", F.col("_idx") + F.col("shift"))
    packed = numbered.groupBy("group", "size", F.floor(F.col("place") / block).alias("block"))
    return packed.agg(F.sort_array(F.collect_list(F.struct("place", *leaves.columns[1:]))).alias("leaves"))


def _swap(state: DataFrame, span: int, fanout: int) -> DataFrame:
    """One round: every block gets the roots of the ``fanout`` subtrees of ``span`` blocks around it, as ``nodes``."""
    last = F.col("blocks") - 1
    low, digit = F.col("block") % span, F.floor(F.col("block") / span) % fanout
    # The last subtree may lack blocks that the others have; its first block sends its root in their place.
    stands_in = (low == 0) & (digit > 0) & (F.col("block") + span > last)
    lows = F.when(stands_in & (last % span < span - 1), F.concat(F.array(low), F.sequence(last % span + 1, F.lit(span - 1).cast("long")))).otherwise(F.array(low))
    high = F.floor(F.col("block") / (span * fanout))
    sent = state.select("group", high.alias("high"), F.explode(lows).alias("low"), digit.alias("digit"), "node")
    swapped = sent.groupBy("group", "high", "low").agg(F.sort_array(F.collect_list(F.struct("digit", "node"))).getField("node").alias("nodes"))
    return state.withColumns({"high": high, "low": low, "digit": digit}).join(swapped, ["group", "high", "low"])


def _upper_proofs(roots: DataFrame, fanout: int) -> DataFrame:
    """``group, block, node`` (the group's last node) and ``proof``, from the blocks' own roots."""
    levels_a_round = _height(fanout)
    state = stored(roots.withColumn("proof", F.array().cast(PROOF)), "tree-round")
    most, span = state.agg(F.max("blocks")).first()[0] or 0, 1

    while span < most:
        def climb(row: dict, span: int = span) -> dict:
            left = _height(row["blocks"]) - _height(span)
            levels = _levels(row["nodes"], min(levels_a_round, max(left, 0)))
            # Groups that are done keep their node.
            return {"node": levels[-1][0] if left > 0 else row["node"], "proof": row["proof"] + _steps(levels, row["digit"])}

        swapped = _swap(state, span, fanout)
        state = stored(swapped.mapInArrow(_rows(climb), swapped.schema).select(state.columns), "tree-round")
        span *= fanout
    return state


def _tree(leaves: DataFrame, order: Sequence[str], block: int, fanout: int) -> tuple[DataFrame, DataFrame]:
    """The packed blocks of ``leaves`` (``group``, ``digest`` and others), and the upper proofs of the blocks."""
    packed = stored(_blocks(leaves, order, block), "tree-blocks")
    own = packed.select("group", "block", F.ceil(F.col("size") / block).alias("blocks"), F.col("leaves.digest").alias("nodes"), F.lit("").alias("node"))

    def root(row: dict) -> dict:
        return {"node": _levels(row["nodes"], _height(block if row["blocks"] > 1 else len(row["nodes"])))[-1][0], "nodes": []}

    roots = own.mapInArrow(_rows(root), own.schema).drop("nodes")
    return packed, _upper_proofs(roots, fanout)


def build_manifest(rows: DataFrame, group: str, order: str, digest: str = "digest", block: int = BLOCK, fanout: int = FANOUT) -> DataFrame:
    """The tree over ``rows`` with a proof for each: all columns, ``subroot``, ``root`` and ``proof``.

    ``digest`` holds the leaves (see ``row_digest``).  Leaves of a ``group``
    stand in ascending order of ``order``, NULL first; rows that share it are
    ordered by their digests.  Groups ascend by their UTF-8 bytes, the NULL
    group first.  A proof has one step a level, from the leaf to the root;
    ``fold`` leads a leaf along it.  Other columns come along; those named like
    a result are replaced.  An empty table gives an empty result.
    """
    kept = F.struct(*[F.col(f"`{c}`") for c in rows.columns if c.lower() not in ("subroot", "root", "proof")])
    key = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = stored(rows.select(key.alias("group"), F.col(order).alias("key"), F.col(digest).alias("digest"), kept.alias("row")), "tree-leaves")
    packed, proofs = _tree(leaves, ["key", "digest"], block, fanout)

    subroots = proofs.where("block = 0").select(F.lit("").alias("group"), F.col("group").alias("key"), F.col("node").alias("digest"))
    tops, top_proofs = _tree(subroots, ["key"], block, fanout)
    held = tops.join(top_proofs.select("group", "block", F.col("node").alias("root"), F.col("proof").alias("upper")), ["group", "block"])
    top_rows = _proved(held, ["root"], block).select(F.col("key").alias("group"), F.col("digest").alias("subroot"), "root", F.col("proof").alias("last"))

    above = proofs.select("group", "block", "proof").join(top_rows, "group")
    above = above.select("group", "block", "subroot", "root", F.concat("proof", "last").alias("upper"))
    found = _proved(packed.join(above, ["group", "block"]), ["subroot", "root"], block)
    return found.select("row.*", "subroot", "root", "proof")


def _proved(packed: DataFrame, shared: Sequence[str], block: int) -> DataFrame:
    """One row for each packed leaf, with the whole proof: its steps inside the block, then the block's ``upper`` ones."""

    def prove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                leaves, upper = batch["leaves"][i].values, batch["upper"][i].as_py()
                nodes = leaves.field("digest").to_pylist()
                levels = _levels(nodes, _height(block if batch["size"][i].as_py() > block else len(nodes)))
                proofs = pa.array([_steps(levels, at) + upper for at in range(len(nodes))], pa.list_(_STEP))
                # The place comes first in a packed leaf and isn't needed any more.
                columns = leaves.flatten()[1:] + [pa.array([batch[name][i].as_py()] * len(nodes), pa.string()) for name in shared]
                yield pa.RecordBatch.from_arrays([*columns, proofs], names)

    fields = packed.schema["leaves"].dataType.elementType.fields[1:]
    schema = StructType([*fields, *[StructField(name, StringType()) for name in shared], StructField("proof", PROOF)])
    names = schema.names
    return packed.mapInArrow(prove, schema)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest leads to along its proof."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def siblings(proof: Column) -> Column:
    """All digests of a proof as one text, from the leaf to the root."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), "")
