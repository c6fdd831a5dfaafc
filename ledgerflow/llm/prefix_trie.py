"""The prefix trie of conversations, found by hashing blocks of turns.

Each conversation is cut into blocks of BLOCK_TURNS turns, and a block is known
by the digest of everything up to its end.  Conversations are grouped by these
digests first, so a block that thousands share becomes one row.  Only where
conversations that agree up to a block differ inside it are the block's turns
told apart and grouped one by one.

No node gathers its subtree.  Each node belongs to its smallest conversation,
and the nodes that a conversation owns are the end of its path.  So a sum over
all nodes below one is a sum over its conversations of what they own, less what
the owner holds above the node.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.session import reliable_checkpoint

BLOCK_TURNS = 4
ROOT = b"\0" * 20
_BLOCKS = "number int, before binary, chars_before long, marks array<binary>, chars array<long>, last boolean"


def turn_blocks(turns: DataFrame) -> DataFrame:
    """Blocks of each conversation: conv_id and the columns of _BLOCKS.

    ``marks`` are the digests of everything up to each turn of the block and
    ``chars`` the turns' text lengths; ``before`` is the digest up to the block.
    Rows pass in order, one block at a time, so conversations may be of any length.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", *(part.split()[0] for part in _BLOCKS.split(", "))]
        block: list | None = None
        types: list[pa.DataType] = []

        def table(done: list[list]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done, strict=True), types, strict=True)], names)

        for batch in batches:
            types = [batch.column(0).type, pa.int32(), pa.binary(), pa.int64(), pa.list_(pa.binary()), pa.list_(pa.int64()), pa.bool_()]
            done = []
            for conv_id, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if block is None or conv_id != block[0]:
                    done += [block] if block else []
                    block = [conv_id, 0, ROOT, 0, [], [], True]
                elif len(block[4]) == BLOCK_TURNS:
                    done.append([*block[:-1], False])
                    block = [conv_id, block[1] + 1, block[4][-1], block[3] + sum(block[5]), [], [], True]
                digest = hashlib.sha1(block[4][-1] if block[4] else block[2])
                for part in (role.encode(), text.encode()):
                    digest.update(len(part).to_bytes(8, "little") + part)
                block[4].append(digest.digest())
                block[5].append(len(text))
            if done:
                yield table(done)
        if block:
            yield table([block])

    kind = turns.schema["conv_id"].dataType.simpleString()
    ordered = turns.select("conv_id", "turn", "role", "text").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    filled = ordered.select("conv_id", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return filled.mapInArrow(cut, f"conv_id {kind}, {_BLOCKS}")


def by_node(blocks: DataFrame, sums: list[str], smallest: str | None = None) -> DataFrame:
    """Group conversations by trie node: the sums of columns, and the smallest conversation.

    Returns mark, parent, depth, chars (of the node's text) and chars_before.
    Equal blocks are grouped whole; blocks without siblings give their nodes
    directly, and only the others' turns are grouped again.
    """
    totals = [F.sum(c).alias(c) for c in sums] + ([F.min(smallest).alias(smallest)] if smallest else [])
    carried = [*sums, *([smallest] if smallest else [])]
    end = F.element_at("marks", -1)
    whole = blocks.groupBy("number", "before", end.alias("end")).agg(
        F.any_value("marks").alias("marks"), F.any_value("chars").alias("chars"), F.any_value("chars_before").alias("chars_before"), *totals
    )
    whole = reliable_checkpoint(whole)
    siblings = whole.groupBy("before").agg((F.count("*") > 1).alias("diverges"))
    turn = F.posexplode("marks").alias("k", "mark")
    nodes = whole.join(siblings, "before").select("*", turn).select(
        "mark",
        F.when(F.col("k") == 0, F.col("before")).otherwise(F.get("marks", F.col("k") - 1)).alias("parent"),
        (F.col("number") * BLOCK_TURNS + F.col("k") + 1).cast("long").alias("depth"),
        F.get("chars", F.col("k")).alias("chars"),
        (F.col("chars_before") + F.aggregate(F.slice("chars", F.lit(1), F.col("k")), F.lit(0).cast("long"), lambda a, b: a + b)).alias("chars_before"),
        "diverges", *carried,
    )
    key = ["mark", "parent", "depth", "chars", "chars_before"]
    alone = nodes.where("not diverges").select(*key, *carried)
    return alone.unionByName(nodes.where("diverges").groupBy(*key).agg(*totals))


def joined_ids(ends: DataFrame) -> DataFrame:
    """(mark, ends_sha256): digest of the conversation ids per mark, ascending, comma-joined.

    A digest needs its ids in sequence, so one task reads each mark's ids, in constant memory.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, total = None, None
        for batch in batches:
            done = []
            for mark, conv_id in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if mark != current:
                    done += [(current, total.hexdigest())] if total else []
                    current, total = mark, hashlib.sha256(str(conv_id).encode())
                else:
                    total.update(f",{conv_id}".encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done, strict=True)], ["mark", "ends_sha256"])
        if total:
            yield pa.RecordBatch.from_arrays([pa.array([current]), pa.array([total.hexdigest()])], ["mark", "ends_sha256"])

    return ends.select("mark", "conv_id").repartition("mark").sortWithinPartitions("mark", "conv_id").mapInArrow(digest, "mark binary, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct opening of one or more conversations, from the empty one (depth 0) down.

    ``turns`` has conv_id, turn, role and text; rows go by turn, equal turns by
    role and text, null first; null roles and texts are empty and repeated rows
    are turns of their own.  ``conversations`` (conv_id) adds those without
    turns.  An empty table gives no row.

    Columns: conv_id, the smallest conversation that starts so; depth;
    parent_conv_id; n_convs, how many start so; n_children; n_leaves and
    saved_tokens over the subtree: childless nodes, and characters of text that
    storing each shared turn once saves; ends_sha256, over the ids that end here.
    """
    ids = turns.select("conv_id") if conversations is None else turns.select("conv_id").unionByName(conversations.select("conv_id"))
    blocks = reliable_checkpoint(turn_blocks(turns))
    last = blocks.where("last").select("conv_id", F.element_at("marks", -1).alias("mark"), (F.col("chars_before") + F.aggregate("chars", F.lit(0).cast("long"), lambda a, b: a + b)).alias("length"))
    ends = ids.distinct().join(last, "conv_id", "left").select("conv_id", F.coalesce("mark", F.lit(ROOT)).alias("mark"), F.coalesce("length", F.lit(0)).alias("length"))
    ends = reliable_checkpoint(ends)

    top = [F.lit(ROOT).alias("mark"), F.lit(None).cast("binary").alias("parent"), *[F.lit(0).cast("long").alias(c) for c in ("depth", "chars", "chars_before")]]
    counted = by_node(blocks.withColumn("n_convs", F.lit(1).cast("long")), ["n_convs"], "conv_id")
    root = ends.agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id")).where("n_convs > 0")
    nodes = reliable_checkpoint(counted.unionByName(root.select(*top, "n_convs", "conv_id")))

    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("mark")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, "mark", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    nodes = reliable_checkpoint(nodes)
    owned = nodes.groupBy("conv_id").agg(F.sum("chars").alias("owned"), F.count_if(F.col("n_children") == 0).alias("leaves"))
    holdings = ends.select("conv_id", "length").join(owned, "conv_id", "left").fillna(0, ["owned", "leaves"])
    # Turns of other conversations below a node that repeat turns stored already.
    holdings = reliable_checkpoint(holdings.withColumn("repeated", F.col("length") - F.col("owned")))

    below = by_node(blocks.join(holdings.select("conv_id", "repeated", "leaves"), "conv_id"), ["repeated", "leaves"])
    whole = holdings.agg(F.sum("repeated").alias("repeated"), F.sum("leaves").alias("leaves"))
    below = below.select("mark", "repeated", "leaves").unionByName(whole.select(F.lit(ROOT).alias("mark"), "repeated", "leaves"))
    owner = holdings.select("conv_id", F.col("repeated").alias("of_owner"))
    parents = nodes.select(F.col("mark").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    found = nodes.join(below, "mark").join(owner, "conv_id").join(parents, "parent", "left").join(joined_ids(ends), "mark", "left")
    return found.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", F.col("leaves").alias("n_leaves"),
        (F.col("repeated") - F.col("of_owner") - (F.col("n_convs") - 1) * F.col("chars_before")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )
