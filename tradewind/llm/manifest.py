"""A Merkle manifest of a dataset: one digest for all rows, and for each row a proof that it belongs.

Rows are leaves of trees with up to FANOUT children per node. Each tree is cut into blocks of
aligned leaves, and a block hashes its own subtree at once. The blocks then exchange their
tops as in a butterfly: in round r, a block meets the (at most FANOUT) blocks whose numbers
differ from its own in the r-th digit only. All of a group hash the common ancestor, and each
keeps the siblings on its own path. After the last round every block holds its leaves' whole
upper path, so nothing has to be handed down from the top.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradewind.llm.components import kept

DIGIT_BITS = 3
FANOUT = 1 << DIGIT_BITS
BLOCK_LEVELS = 4  # of a tree that lie within one block: FANOUT**4 leaves


def leaf(*values: Column) -> Column:
    """Digest of a row's values: each `-` if NULL, else its length in bytes, a colon and the value as text."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def _parent(nodes: Column) -> Column:
    return F.sha2(F.array_join(nodes, ""), 256)


def _beside(nodes: Column, at: Column) -> Column:
    """The siblings of the node at this place of a run of children, joined together, left and right of it."""
    return F.struct(F.array_join(F.slice(nodes, F.lit(1), at), "").alias("left"),
                    F.array_join(F.slice(nodes, at + 2, F.lit(FANOUT)), "").alias("right"))


def _digit(number: Column, level: int) -> Column:
    return F.shiftright(number, DIGIT_BITS * level).bitwiseAND(F.lit(FANOUT - 1)).cast("int")


def in_order(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add `at`, each row's place in its `tree` by the columns `order`, and `n`, the tree's size.

    Rows are range-partitioned, and places counted within each partition; what lies before a
    partition is known from one row per tree and partition.
    """
    placed = kept(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                  .select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("place")))
    tree = Window.partitionBy("tree")
    parts = placed.groupBy("tree", "part").agg(F.min("place").alias("first"), F.count("*").alias("size")).select(
        "tree", "part", F.sum("size").over(tree).alias("n"),
        (F.sum("size").over(tree.orderBy("part")) - F.col("size") - F.col("first")).alias("shift"))
    return placed.join(parts, ["tree", "part"]).select(*rows.columns, (F.col("place") + F.col("shift")).alias("at"), "n")


def in_blocks(rows: DataFrame) -> DataFrame:
    """One row per block: its leaves (digest and row), its runs of siblings on each level, and the node on top."""
    blocks = rows.groupBy("tree", "n", F.shiftright("at", DIGIT_BITS * BLOCK_LEVELS).alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("at", "digest", "row"))).alias("leaves")).withColumn("nodes", F.col("leaves.digest"))
    for level in range(BLOCK_LEVELS):
        starts = F.sequence(F.lit(1), F.size("nodes"), F.lit(FANOUT))
        runs = F.when(F.col("n") > FANOUT**level, F.transform(starts, lambda i: F.slice("nodes", i, F.lit(FANOUT))))
        blocks = blocks.withColumn(f"runs_{level}", runs)
        blocks = blocks.withColumn("nodes", F.coalesce(F.transform(f"runs_{level}", _parent), "nodes"))
    return kept(blocks.withColumn("top", F.col("nodes")[0]).drop("nodes"))


def exchanged(blocks: DataFrame) -> DataFrame:
    """(tree, block, top, path): the top of each block's tree and the siblings on the way there, found in rounds."""
    per_block = FANOUT**BLOCK_LEVELS
    now = blocks.select("tree", "block", F.ceil(F.col("n") / per_block).alias("blocks"), "top",
                        F.expr("cast(array() as array<struct<left: string, right: string>>)").alias("path"))
    most = now.agg(F.max("blocks")).first()[0] or 0
    level = 0
    while (stride := FANOUT**level) < most:
        offset, digit = F.col("block") % stride, _digit(F.col("block"), level)
        # The last node of a level may have fewer blocks than the others; these then stand in for the missing ones.
        width = F.least(F.lit(stride), F.col("blocks") - F.col("block") + offset)
        places = F.when(digit > 0, F.sequence(offset, F.lit(stride - 1).cast("long"), width)).otherwise(F.array(offset))
        sent = now.select("tree", "blocks", offset.alias("own"), digit.alias("digit"), "block", "top", "path", F.explode(places).alias("offset"))
        member = F.when(F.col("own") == F.col("offset"), F.struct("block", "path"))
        first = F.col("block") - F.col("block") % (stride * FANOUT)
        met = sent.groupBy("tree", "blocks", (first + F.col("offset")).alias("meeting")).agg(
            F.sort_array(F.collect_list(F.struct("digit", "top", member.alias("member")))).alias("met"))
        each = met.select("tree", "blocks", F.col("met.top").alias("tops"), F.explode("met").alias("one")).where("one.member is not null")
        grows = F.col("blocks") > stride
        now = each.select(
            "tree", "one.member.block", "blocks", F.when(grows, _parent(F.col("tops"))).otherwise(F.col("one.top")).alias("top"),
            F.when(grows, F.concat("one.member.path", F.array(_beside(F.col("tops"), F.col("one.digit"))))).otherwise(F.col("one.member.path")).alias("path"))
        level += 1
    return kept(now.drop("blocks"))


def with_paths(blocks: DataFrame, tops: DataFrame) -> DataFrame:
    """Every leaf's row and digest, the columns of `tops` of its block, and `path` from the leaf to the root."""
    def within(at: Column) -> Column:
        steps = [F.when(F.col(f"runs_{i}").isNotNull(), _beside(F.get(f"runs_{i}", F.shiftright(at, DIGIT_BITS * (i + 1))), _digit(at, i)))
                 for i in range(BLOCK_LEVELS)]
        return F.filter(F.array(*steps), lambda s: s.isNotNull())

    whole = F.transform("leaves", lambda one, at: F.struct(one["row"].alias("row"), one["digest"].alias("digest"), within(at).alias("below")))
    rest = [c for c in tops.columns if c not in ("tree", "block", "path")]
    return (blocks.drop("top").join(tops, ["tree", "block"]).select(*rest, "path", F.inline(whole))
            .select("row", "digest", *rest, F.concat("below", "path").alias("path")))


def folded(start: Column, path: Column) -> Column:
    """The root that follows from a leaf's digest and the siblings on its path."""
    return F.aggregate(path, start, lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]), 256))


def prove(rows: DataFrame, group: str, order: list[str], digest: str = "digest") -> DataFrame:
    """Build one tree per value of `group`, and one over their roots; returns each row with its proof.

    Within a group, rows are leaves in the order of the columns `order`, then of their digest.
    Returns row (the input row as a struct), digest, subroot (of its group), root (of all) and
    path: per level, the siblings left and right of the node. Groups are ordered by their
    value, NULL first. A single node is its own root, and has an empty path.
    """
    leaves = rows.select(F.struct(F.col(group).alias("value")).alias("tree"), F.struct("*").alias("row"), F.col(digest).alias("digest"),
                         *(F.col(c).alias(f"by_{i}") for i, c in enumerate(order)))
    blocks = in_blocks(in_order(leaves, [*(f"by_{i}" for i in range(len(order))), "digest"]))
    tops = exchanged(blocks).withColumnRenamed("top", "subroot")
    groups = tops.where("block = 0").select(F.struct(F.lit("all").alias("value")).alias("tree"), F.struct("tree").alias("row"),
                                            F.col("subroot").alias("digest"), F.col("tree").alias("by"))
    above = in_blocks(in_order(groups, ["by"]))
    roots = with_paths(above, exchanged(above)).select(F.col("row.tree").alias("tree"), F.col("top").alias("root"), F.col("path").alias("upper"))
    tops = tops.join(roots, "tree").select("tree", "block", "subroot", "root", F.concat("path", "upper").alias("path"))
    return with_paths(blocks, tops)


def audit(docs: DataFrame, doc_id: str = "doc_id", source: str = "source", lang: str = "lang", n_chars: str = "n_chars",
          text: str = "text") -> DataFrame:
    """Prove every document, and check a copy in which some texts were tampered with against the manifest.

    The trees are per language, in the order of ids. Where 3 divides the CRC-32 of the id, the
    copy's text has A-Z in lower case. Returns per row: doc_id, leaf, subroot, root,
    proof_sha256 (of the siblings on the path), folded_root (from the copy's leaf and the
    siblings) and verified: whether that is the root. Rows may repeat, and any value may be
    NULL; without an id, nothing is tampered with. An empty table has no rows and no root.
    """
    columns = [F.col(c) for c in (doc_id, source, lang, n_chars)]
    lower = F.translate(F.col(text), string.ascii_uppercase, string.ascii_lowercase)
    tampered = F.crc32(F.col(doc_id).cast("string")) % 3 == 0
    own = leaf(*columns, F.col(text))
    leaves = docs.select(F.col(doc_id).alias("doc_id"), F.col(lang).alias("lang"), own.alias("leaf"),
                         F.when(tampered, leaf(*columns, lower)).alias("copy"))
    proofs = prove(leaves, "lang", ["doc_id"], "leaf")
    siblings = F.array_join(F.transform("path", lambda s: F.concat(s["left"], s["right"])), "")
    return proofs.select("row.doc_id", F.col("digest").alias("leaf"), "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
                         folded(F.coalesce("row.copy", "digest"), F.col("path")).alias("folded_root")).withColumn(
                             "verified", F.col("folded_root") == F.col("root"))
