"""The prefix tree of conversations: what they share from their first turn on.

Every distinct sequence of first turns is a node, and the conversations that begin
with it are its members.  A node is named by its smallest member and its depth.
Sums over all subtrees come from parallel tree contraction.  In each round, leaves
are raked into their parents and chains of nodes with one child are compressed
into the node below them.  The compressed nodes are then expanded again, each with
the total of the node that took it in.  The number of rounds grows with the
logarithm of the tree's size, however deep it is.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waveshape.llm.storage import stored

#: Turn numbers in a window partition, as a power of two: long conversations are spread over tasks.
CHUNK_BITS = 12
#: Depths in a compressed stretch of the first round, as a power of two; each later round multiplies them.
STRETCH_BITS = 10

_BEFORE = (Window.unboundedPreceding, -1)


def with_places(turns: DataFrame, ties: list[str]) -> DataFrame:
    """Adds ``place``: the 1-based position of each turn in its conversation.

    Turns are ordered by ``turn``, null first, and equal ones by the columns
    ``ties``.  Each task orders one stretch of a conversation's turn numbers; ``chunk``,
    which is added too, names it.
    """
    chunked = turns.withColumn("chunk", F.coalesce(F.shiftright("turn", CHUNK_BITS), F.lit(-(1 << 62))))
    inside = Window.partitionBy("conv_id", "chunk").orderBy(F.col("turn").asc_nulls_first(), *ties)
    sizes = chunked.groupBy("conv_id", "chunk").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("conv_id").orderBy("chunk").rowsBetween(*_BEFORE)
    offsets = sizes.select("conv_id", "chunk", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    return (
        chunked.withColumn("place", F.row_number().over(inside)).join(offsets, ["conv_id", "chunk"])
        .withColumn("place", F.col("place") + F.col("offset")).drop("offset")
    )


def _prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """A row per conversation and depth, with 128-bit keys of the turns up to there and up to the one before.

    A key is the exclusive-or of a hash of each turn and its place, so the keys of a
    long conversation come from those of its stretches.
    """
    texts = [F.coalesce(c, F.lit("")) for c in ("role", "text")]
    hashed = turns.select(
        "conv_id", F.col("turn").cast("long").alias("turn"), F.char_length(texts[1]).cast("long").alias("size"),
        F.xxhash64(*texts).alias("a"), F.xxhash64(*reversed(texts), F.lit(1)).alias("b"),
    )
    placed = with_places(stored(hashed.where("conv_id is not null"), "turns"), ["a", "b"])
    placed = placed.withColumn("a", F.xxhash64("place", "a", "b")).withColumn("b", F.xxhash64("b", "place", "a", F.lit(2)))
    sofar = Window.partitionBy("conv_id", "chunk").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("conv_id").orderBy("chunk").rowsBetween(*_BEFORE)
    chunks = placed.groupBy("conv_id", "chunk").agg(F.bit_xor("a").alias("ca"), F.bit_xor("b").alias("cb"))
    carried = chunks.select("conv_id", "chunk", *(F.coalesce(F.bit_xor(c).over(earlier), F.lit(0)).alias(c) for c in ("ca", "cb")))
    keyed = placed.select(
        "conv_id", "chunk", "place", "size", "a", "b", F.bit_xor("a").over(sofar).alias("ka"), F.bit_xor("b").over(sofar).alias("kb")
    ).join(carried, ["conv_id", "chunk"])
    ka, kb = F.col("ka").bitwiseXOR(F.col("ca")), F.col("kb").bitwiseXOR(F.col("cb"))
    rows = keyed.select(
        "conv_id", F.col("place").cast("long").alias("depth"), "size", ka.alias("ka"), kb.alias("kb"),
        ka.bitwiseXOR(F.col("a")).alias("pa"), kb.bitwiseXOR(F.col("b")).alias("pb"),
    )
    zero = F.lit(0).cast("long")
    roots = conversations.select("conv_id", *(zero.alias(c) for c in ("depth", "size", "ka", "kb", "pa", "pb")))
    return rows.unionByName(roots)


def _kids(live: DataFrame) -> DataFrame:
    """Per parent: its open children, the smallest of them, and the totals of the closed ones."""
    return live.groupBy(F.col("up_conv").alias("conv_id"), F.col("up_depth").alias("depth")).agg(
        F.count_if(~F.col("closed")).alias("n_open"),
        F.min(F.when(~F.col("closed"), F.struct("conv_id", "depth"))).alias("only"),
        *(F.sum(F.when(F.col("closed"), F.col(c) + F.col(f"edge_{c}"))).alias(f"more_{c}") for c in ("leaves", "saved")),
    )


def _coin(conversation: Column, turn: int) -> Column:
    return F.pmod(F.xxhash64(conversation, F.lit(turn)), F.lit(2)) == 1


def _contract(live: DataFrame, turn: int) -> DataFrame:
    """One round: rakes the closed leaves, closes their childless parents, and compresses chains.

    A chain is taken in by the node below it, named by ``into_conv`` and ``into_depth``;
    ``leaves`` and ``saved`` of the others then say by how much their totals exceed that node's.
    """
    sums = ("leaves", "saved")
    kids = _kids(live).where("conv_id is not null")
    rows = live.where("not closed").drop("closed").join(kids, ["conv_id", "depth"], "left")
    rows = rows.withColumn("leaves", F.when(F.col("n_open").isNull(), 1).otherwise(F.col("leaves") + F.coalesce("more_leaves", F.lit(0))))
    rows = rows.withColumn("saved", F.col("saved") + F.coalesce("more_saved", F.lit(0)))
    rows = rows.withColumn("closed", F.coalesce("n_open", F.lit(0)) == 0)
    single = F.coalesce((F.col("n_open") == 1) & F.col("up_depth").isNotNull(), F.lit(False))
    # Nodes with the same smallest member lie on one path and meet in its stretches.  Where a path
    # goes on under another name, a coin decides whether its last node joins that one's stretch.
    moves = single & (F.col("only.conv_id") != F.col("conv_id")) & _coin(F.col("conv_id"), turn) & ~_coin(F.col("only.conv_id"), turn)
    stretch = min(60, STRETCH_BITS * (turn + 1))
    rows = rows.withColumn("single", single).withColumn("path", F.when(moves, F.col("only.conv_id")).otherwise(F.col("conv_id")))
    rows = rows.withColumn("part", F.shiftright(F.when(moves, F.col("only.depth")).otherwise(F.col("depth")), stretch))
    along = Window.partitionBy("path", "part").orderBy("depth")
    below = F.lead(F.struct("up_conv", "up_depth")).over(along)
    goes = F.col("single") & F.coalesce(below == F.struct("conv_id", "depth"), F.lit(False))
    rows = rows.withColumn("goes", goes)
    rows = rows.withColumn("run", F.coalesce(F.count_if(~F.col("goes")).over(along.rowsBetween(*_BEFORE)), F.lit(0)))
    run = Window.partitionBy("path", "part", "run")
    later = run.orderBy("depth").rowsBetween(1, Window.unboundedFollowing)
    passed = {c: F.when(F.col("goes"), F.col(c) + F.col(f"edge_{c}")).otherwise(0) for c in sums}
    bottom = F.max(F.struct("depth", "conv_id", "edge_leaves", "edge_saved")).over(run)
    top = F.min(F.struct("depth", "up_conv", "up_depth")).over(run)
    rows = rows.select(
        "*", bottom.alias("bottom"), top.alias("top"),
        *(F.sum(passed[c]).over(run).alias(f"run_{c}") for c in sums),
        *(F.coalesce(F.sum(passed[c]).over(later), F.lit(0)).alias(f"later_{c}") for c in sums),
    )
    taken = F.col("goes")
    return rows.select(
        "conv_id", "depth", F.col("top.up_conv").alias("up_conv"), F.col("top.up_depth").alias("up_depth"), "closed",
        *(F.when(taken, F.col(c) + F.col(f"later_{c}") + F.col(f"bottom.edge_{c}")).otherwise(F.col(c)).alias(c) for c in sums),
        *((F.col(f"edge_{c}") + F.col(f"run_{c}")).alias(f"edge_{c}") for c in sums),
        F.when(taken, F.col("bottom.conv_id")).alias("into_conv"), F.when(taken, F.col("bottom.depth")).alias("into_depth"),
    )


def subtree_sums(nodes: DataFrame) -> DataFrame:
    """``n_leaves`` and ``saved`` summed over the subtree of each node.

    ``nodes`` has ``conv_id, depth, up_conv, up_depth`` (null for the root) and ``saved``.
    """
    zero = F.lit(0).cast("long")
    live = nodes.select(
        "conv_id", "depth", "up_conv", "up_depth", "saved", zero.alias("leaves"), zero.alias("edge_leaves"), zero.alias("edge_saved"),
        F.lit(False).alias("closed"),
    )
    rounds: list[DataFrame] = []
    while not live.where("not closed").isEmpty():
        rounds.append(stored(_contract(live, len(rounds)), "contracted"))
        live = rounds[-1].where("into_conv is null").drop("into_conv", "into_depth")
    if not rounds:
        return live.select("conv_id", "depth", "leaves", "saved")
    every = reduce(DataFrame.unionByName, rounds)
    taken = every.where("into_conv is not null").select("conv_id", "depth", "into_conv", "into_depth", "leaves", "saved")
    for _ in range((len(rounds) - 1).bit_length()):  # a node that took others in may have been taken in itself in a later round
        further = taken.toDF("into_conv", "into_depth", "next_conv", "next_depth", "more_leaves", "more_saved")
        taken = stored(taken.join(further, ["into_conv", "into_depth"], "left").select(
            "conv_id", "depth", F.coalesce("next_conv", "into_conv").alias("into_conv"), F.coalesce("next_depth", "into_depth").alias("into_depth"),
            *((F.col(c) + F.coalesce(f"more_{c}", F.lit(0))).alias(c) for c in ("leaves", "saved")),
        ), "expanded")
    closed = every.where("closed and into_conv is null").select("conv_id", "depth", "leaves", "saved")
    totals = closed.toDF("into_conv", "into_depth", "base_leaves", "base_saved")
    expanded = taken.join(totals, ["into_conv", "into_depth"]).select(
        "conv_id", "depth", *((F.col(c) + F.col(f"base_{c}")).alias(c) for c in ("leaves", "saved"))
    )
    return closed.unionByName(expanded)


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The nodes of the prefix tree, and the node at which each conversation ends.

    ``turns`` has ``conv_id, turn, role, text``.  Turns are ordered by ``turn``, null
    first; equal numbers are ordered by a hash of role and text.  A null role or text is
    empty; turns without a ``conv_id`` are left out.  ``conversations`` may list further ``conv_id``s,
    which have no turns.  Other columns are ignored.  An empty table has no nodes.

    Nodes: ``conv_id`` (the smallest member), ``depth`` (0 for the root, which all
    share), ``parent_conv_id``, ``n_convs`` (members), ``n_children``, ``n_leaves`` (childless
    nodes in the subtree) and ``saved`` (characters of turns that sharing saves in the subtree).
    Ends: ``conv_id``, and its last node as ``node_conv_id`` and ``depth``.
    """
    everyone = turns.select("conv_id")
    if conversations is not None:
        everyone = everyone.unionByName(conversations.select("conv_id"))
    prefixes = stored(_prefixes(turns, everyone.where("conv_id is not null").distinct()), "prefixes")
    key = ["depth", "ka", "kb"]
    nodes = prefixes.groupBy(*key).agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), *(F.min(c).alias(c) for c in ("size", "pa", "pb"))
    )
    nodes = stored(nodes, "nodes")
    above = nodes.select((F.col("depth") + 1).alias("depth"), F.col("ka").alias("pa"), F.col("kb").alias("pb"), F.col("conv_id").alias("up_conv"))
    nodes = stored(
        nodes.join(above, ["depth", "pa", "pb"], "left").select(
            "conv_id", "depth", "up_conv", F.when(F.col("depth") > 0, F.col("depth") - 1).alias("up_depth"), "n_convs",
            ((F.col("n_convs") - 1) * F.col("size")).alias("saved"), "ka", "kb",
        ),
        "nodes",
    )
    children = nodes.where("up_depth is not null").groupBy(F.col("up_conv").alias("conv_id"), F.col("up_depth").alias("depth"))
    sums = subtree_sums(nodes.select("conv_id", "depth", "up_conv", "up_depth", "saved"))
    tree = (
        nodes.drop("saved").join(sums, ["conv_id", "depth"])
        .join(children.agg(F.count(F.lit(1)).alias("n_children")), ["conv_id", "depth"], "left")
        .select(
            "conv_id", "depth", F.col("up_conv").alias("parent_conv_id"), "n_convs",
            F.coalesce("n_children", F.lit(0)).alias("n_children"), F.col("leaves").alias("n_leaves"), "saved",
        )
    )
    last = prefixes.groupBy("conv_id").agg(F.max(F.struct(*key)).alias("last")).select("conv_id", "last.*")
    return tree, last.join(nodes.select(*key, F.col("conv_id").alias("node_conv_id")), key).select("conv_id", "node_conv_id", "depth")
