"""The manifest against a plain tree built in memory, and against changed copies."""

import hashlib

import pytest
from pyspark.sql import functions as F

from tests.llm.rows import documents, odd_documents
from trendmart.llm.merkle_manifest import document_manifest


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*fields):
    return digest(*["-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields])


def plain_tree(leaves):
    """The root over the leaves, and the siblings on each leaf's way up."""
    proofs = [""] * len(leaves)
    under = [[i] for i in range(len(leaves))]
    while len(leaves) > 1:
        runs = [range(at, min(at + 3, len(leaves))) for at in range(0, len(leaves), 3)]
        for run in runs:
            for node in run:
                for i in under[node]:
                    proofs[i] += "".join(leaves[other] for other in run if other != node)
        under = [[i for node in run for i in under[node]] for run in runs]
        leaves = [digest(*[leaves[node] for node in run]) for run in runs]
    return leaves[0], proofs


def plain_manifest(rows, received):
    """Rows of doc_id, source, leaf, subroot, root, proof and folded root, each replacement in a tree of its own."""
    sources = sorted({r.source for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    fields = lambda r, text: (r.doc_id, r.source, r.lang, r.n_chars, text)
    grouped = [sorted((r for r in rows if r.source == s), key=lambda r: (r.doc_id is not None, r.doc_id or 0, leaf(*fields(r, r.text))))
               for s in sources]
    trees = [[leaf(*fields(r, r.text)) for r in own] for own in grouped]
    subroots = [plain_tree(tree) for tree in trees]
    root, above = plain_tree([subroot for subroot, _ in subroots])
    found = []
    for at, own in enumerate(grouped):
        for i, r in enumerate(own):
            changed = [*trees[at][:i], leaf(*fields(r, received(r.text))), *trees[at][i + 1 :]]
            roots = [subroot for subroot, _ in subroots]
            roots[at] = plain_tree(changed)[0]
            found.append((r.doc_id, r.source, trees[at][i], subroots[at][0], root, subroots[at][1][i] + above[at], plain_tree(roots)[0]))
    return found


key = lambda row: tuple(str(v) for v in row)


@pytest.mark.parametrize("height", [1, 2, 8])
def test_manifest_equals_plain_trees(spark, height):
    # One source with most documents, one with a single one, and a source without a name.
    names = ["big"] * 31 + ["lone"] + [None] * 4 + ["é", "z"] * 5
    frame = documents(spark, [f"line {i}\nof é" if i % 3 else None for i in range(len(names))], sources=names)
    half = frame.withColumn("received", F.when(F.col("doc_id") % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text")))
    got = document_manifest(half, "received", height).collect()
    even = {r.text for r in frame.collect() if r.doc_id % 2 == 0}
    want = plain_manifest(frame.collect(), lambda text: text.replace("\n", "") if text is not None and text in even else text)
    assert sorted(map(tuple, got), key=key) == sorted(want, key=key)
    assert {r.doc_id for r in got if r.folded_root != r.root} == {i for i in range(len(names)) if i % 2 == 0 and i % 3}


def test_odd_rows_and_empty_tables(spark):
    frame = odd_documents(spark)
    got = document_manifest(frame).collect()
    assert sorted(map(tuple, got), key=key) == sorted(plain_manifest(frame.collect(), lambda text: text), key=key)
    assert all(row.folded_root == row.root for row in got)
    assert document_manifest(frame.limit(0)).count() == 0
