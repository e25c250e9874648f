"""A manifest of a document table as a tree of SHA-256 digests.

Every document is a leaf.  Each source has a tree of its own whose leaves lie
in the order of their ids, and the roots of the sources lie in another tree,
whose root stands for the whole table.  A parent hashes its children's digests
one after another, and keeps a copy of the hash state before each of them.  To
see what the root would be with another document in some place, folding takes
up the state kept for that place, adds the new digest and the siblings to its
right, and goes on with the parent.  Siblings to the left are never hashed
again.

Trees are cut into subtrees of 3^8 leaves, and each is worked on by one task.
The subtrees' roots are the leaves of the next, much smaller round.
"""

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendmart.llm.stored import stored
from trendmart.operators.ranking import rank_within_groups

FAN_OUT = 3
SUBTREE_LEVELS = 8
NODE_SCHEMA = "tree long, place long, nodes long, digest string"
# What lies above a node: the roots, and the digests to the left and right of each of its ancestors, lowest first.
PATH_SCHEMA = "tree long, place long, subroot string, root string, lefts array<string>, rights array<string>"


def leaf_digest(*fields: Column) -> Column:
    """SHA-256 of the fields in turn, each as its length in bytes, a colon and its text, or ``-`` if null."""
    texts = [field.cast("string") for field in fields]
    framed = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*framed), 256)


class Parent:
    """The hash states that a node keeps: one before each of its children's digests."""

    def __init__(self, children: list[str]):
        self.children = children
        self.states = []
        state = hashlib.sha256()
        for child in children:
            self.states.append(state.copy())
            state.update(child.encode())
        self.digest = state.hexdigest()

    def fold(self, place: int, replacement: str) -> str:
        """The digest of this node with another child in one place."""
        return resume(self.states[place], replacement, "".join(self.children[place + 1 :]))


def resume(state, replacement: str, right: str) -> str:
    """The digest that follows from a kept state, a new child and the siblings to its right."""
    state = state.copy()
    state.update((replacement + right).encode())
    return state.hexdigest()


def subtree(digests: list[str], height: int, whole: bool) -> list[list[Parent]]:
    """The parents over a run of nodes, level by level.

    A part of a larger tree has its full height, however few nodes it holds; a
    whole tree ends as soon as one node is left.
    """
    levels = []
    while len(digests) > 1 if whole else len(levels) < height:
        parents = [Parent(digests[at : at + FAN_OUT]) for at in range(0, len(digests), FAN_OUT)]
        levels.append(parents)
        digests = [parent.digest for parent in parents]
    return levels


def siblings(levels: list[list[Parent]], place: int) -> tuple[list[str], list[str]]:
    """The digests to the left and to the right of a leaf and of its ancestors, lowest first."""
    lefts, rights = [], []
    for parents in levels:
        place, slot = divmod(place, FAN_OUT)
        children = parents[place].children
        lefts.append("".join(children[:slot]))
        rights.append("".join(children[slot + 1 :]))
    return lefts, rights


def fold(levels: list[list[Parent]], place: int, replacement: str) -> str:
    """The root over a run of leaves, with another digest in one place."""
    for parents in levels:
        place, slot = divmod(place, FAN_OUT)
        replacement = parents[place].fold(slot, replacement)
    return replacement


def _levels(rows: pa.Table, height: int) -> list[list[Parent]]:
    """The subtree over all its nodes, which lie in order."""
    return subtree(rows["digest"].to_pylist(), height, rows["nodes"][0].as_py() <= FAN_OUT**height)


def _in_subtrees(nodes: DataFrame, height: int):
    """The nodes grouped by tree and subtree."""
    return nodes.groupBy("tree", F.expr(f"place div {FAN_OUT**height}").alias("part"))


def _by_node(above: DataFrame):
    """Paths grouped by their node; new names keep them apart from nodes of the same lineage."""
    return above.withColumnsRenamed({"tree": "_tree", "place": "_place"}).groupBy("_tree", "_place")


def _subtree_roots(nodes: DataFrame, height: int) -> DataFrame:
    """The root of every subtree, as a node of the next round."""

    def root(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("place")
        levels = _levels(rows, height)
        tree, place, nodes, digest = (rows[name][0].as_py() for name in ("tree", "place", "nodes", "digest"))
        return pa.table({
            "tree": [tree], "place": [place // FAN_OUT**height], "nodes": [-(-nodes // FAN_OUT**height)],
            "digest": [levels[-1][0].digest if levels else digest],
        })

    return _in_subtrees(nodes, height).applyInArrow(root, NODE_SCHEMA)


def _rounds(leaves: DataFrame, height: int) -> list[DataFrame]:
    """The leaves, the roots of their subtrees, and so on until every tree has one node."""
    rounds = [leaves]
    while not rounds[-1].where("nodes > 1").isEmpty():
        rounds.append(stored(_subtree_roots(rounds[-1], height), "manifest-round"))
    return rounds


def _paths(nodes: DataFrame, above: DataFrame, height: int) -> DataFrame:
    """The path of every node, given those of the subtrees' roots."""

    def paths(rows: pa.Table, tops: pa.Table) -> pa.Table:
        rows, top = rows.sort_by("place"), tops.to_pylist()[0]
        levels = _levels(rows, height)
        found = [siblings(levels, at) for at in range(len(rows))]
        return pa.table({
            "tree": rows["tree"], "place": rows["place"],
            "subroot": [top["subroot"]] * len(rows), "root": [top["root"]] * len(rows),
            "lefts": pa.array([lefts + top["lefts"] for lefts, _ in found], pa.list_(pa.string())),
            "rights": pa.array([rights + top["rights"] for _, rights in found], pa.list_(pa.string())),
        })

    return _in_subtrees(nodes, height).cogroup(_by_node(above)).applyInArrow(paths, PATH_SCHEMA)


def _paths_above_leaves(rounds: list[DataFrame], above: DataFrame, height: int) -> DataFrame:
    """The paths of the roots of the leaves' subtrees, found from the top down."""
    for nodes in reversed(rounds[1:-1]):
        above = _paths(nodes, above, height)
    return above


def _folded(leaves: DataFrame, above: DataFrame, height: int) -> DataFrame:
    """Per leaf: its roots, its proof, and the root that its replacement gives."""

    def folded(rows: pa.Table, tops: pa.Table) -> pa.Table:
        rows, top = rows.sort_by("place"), tops.to_pylist()[0]
        levels = _levels(rows, height)
        # The ancestors above the subtree keep one state each, for the place on this path.
        kept = [(hashlib.sha256(left.encode()), right) for left, right in zip(top["lefts"], top["rights"])]
        higher = "".join(left + right for left, right in zip(top["lefts"], top["rights"]))
        proofs, roots = [], []
        for at, replacement in enumerate(rows["replacement"].to_pylist()):
            proofs.append("".join(left + right for left, right in zip(*siblings(levels, at))) + higher)
            digest = fold(levels, at, replacement)
            for state, right in kept:
                digest = resume(state, digest, right)
            roots.append(digest)
        return pa.table({
            "doc_id": rows["doc_id"], "source": rows["source"], "leaf": rows["digest"], "subroot": [top["subroot"]] * len(rows),
            "root": [top["root"]] * len(rows), "proof": proofs, "folded_root": roots,
        })

    types = {name: leaves.schema[name].dataType.simpleString() for name in ("doc_id", "source")}
    schema = (
        f"doc_id {types['doc_id']}, source {types['source']}, leaf string, subroot string, root string, proof string,"
        " folded_root string"
    )
    return _in_subtrees(leaves, height).cogroup(_by_node(above)).applyInArrow(folded, schema)


def _numbered(rows: DataFrame, group: str, order: list[Column]) -> DataFrame:
    """Add ``place``, counted from 0 in each group."""
    return rank_within_groups(rows, group, order, "_rank").withColumn("place", F.col("_rank") - 1).drop("_rank")


def document_manifest(documents: DataFrame, received: str = "text", height: int = SUBTREE_LEVELS) -> DataFrame:
    """Per document: source, leaf, subroot (its source's root), root, proof, and ``folded_root``.

    ``received`` names a column with the text as it arrived somewhere else.
    ``folded_root`` is the root that follows from it and the proof, so it
    equals ``root`` only if the text is unchanged.  The proof holds the
    digests of all siblings on the way up, from left to right.  ``height`` is
    that of the subtrees which one task works on; it changes no result.

    Sources lie in the order of their bytes, null first.  Null ids lie before
    all others; rows that share an id are leaves of their own, in the order of
    their digests.  An empty table gives no rows.
    """
    fields = [F.col(name) for name in ("doc_id", "source", "lang", "n_chars")]
    leaves = stored(documents.select(
        "doc_id", "source", leaf_digest(*fields, F.col("text")).alias("digest"),
        leaf_digest(*fields, F.col(received)).alias("replacement"),
    ), "manifest-leaves")
    placed = _numbered(leaves, "source", [F.col("doc_id").asc_nulls_first(), F.col("digest"), F.col("replacement")])
    sources = leaves.groupBy("source").agg(F.count("*").alias("nodes")).withColumn("all", F.lit(0))
    numbers = _numbered(sources, "all", [F.col("source").asc_nulls_first()]).select(
        F.col("source").alias("_source"), "nodes", F.col("place").alias("tree"))
    numbers = stored(numbers, "manifest-sources")
    placed = placed.join(numbers, placed["source"].eqNullSafe(numbers["_source"])).drop("_source")

    rounds = _rounds(placed, height)
    subroots = rounds[-1].select(
        F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"), F.lit(numbers.count()).cast("long").alias("nodes"), "digest")
    top_rounds = _rounds(subroots, height)
    no_siblings = F.array().cast("array<string>")
    top = top_rounds[-1].select(
        "tree", "place", F.lit("").alias("subroot"), F.col("digest").alias("root"), no_siblings.alias("lefts"), no_siblings.alias("rights"))
    source_paths = _paths(subroots, _paths_above_leaves(top_rounds, top, height), height).drop("tree", "subroot")
    above = rounds[-1].select("tree", "place", F.col("digest").alias("subroot")).join(
        source_paths.withColumnRenamed("place", "tree"), "tree").select("tree", "place", "subroot", "root", "lefts", "rights")
    return _folded(placed, _paths_above_leaves(rounds, above, height), height)
