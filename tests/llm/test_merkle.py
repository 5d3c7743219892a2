"""Roots and proofs against a tree that is built in plain Python."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from satlake.llm import merkle

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, key string, node long"
COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def plain_tree(nodes):
    """The root, and for each node its siblings from the bottom up."""
    ways = [[] for _ in nodes]
    below = [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        above, under = [], []
        for k in range(0, len(nodes), 8):
            run = nodes[k:k + 8]
            for i in range(len(run)):
                for leaf in below[k + i]:
                    ways[leaf] += run[:i] + run[i + 1:]
            above.append(digest(*run))
            under.append(sum(below[k:k + 8], []))
        nodes, below = above, under
    return nodes[0], ways


def plain_manifest(rows):
    parts = sorted({r[2] for r in rows}, key=lambda p: (p is not None, (p or "").encode()))
    trees, leaves = [], []
    for part in parts:
        own = sorted((r for r in rows if r[2] == part), key=lambda r: (r[0] is not None, r[0] or 0, plain_leaf(r)))
        leaves.append([(r[0], plain_leaf(r)) for r in own])
        trees.append(plain_tree([leaf for _, leaf in leaves[-1]]))
    root, upper = plain_tree([t[0] for t in trees])
    return sorted(((key, leaf, subroot, root, digest(*way, *up)) for (subroot, ways), up, own in zip(trees, upper, leaves)
                   for (key, leaf), way in zip(own, ways)), key=str)


def made_up_rows(sizes):
    rows = [(1000 * p + 7 * k % 1000, f"s{k % 3}" if k % 5 else None, part, k, f"Text {k} of é{part}" if k % 4 else None, "x", 3)
            for p, (part, n) in enumerate(sizes.items()) for k in range(n)]
    return rows


@pytest.mark.parametrize("sizes, levels", [
    ({"en": 700, "de": 65, None: 9, "": 8, "fr": 1, **{f"l{k}": 2 for k in range(7)}}, 1), ({"en": 530, "é": 64}, 2), ({"en": 90}, 4), ({"en": 1}, 4)])
def test_roots_and_proofs_equal_a_plain_tree(spark, sizes, levels):
    rows = made_up_rows(sizes)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    manifest = merkle.build_manifest(docs, COLUMNS, block_levels=levels)
    got = merkle.check_rows(manifest, docs).collect()
    assert sorted((tuple(r)[:5] for r in got), key=str) == plain_manifest(rows)
    assert all(r.verified and r.folded_root == r.root for r in got)


def test_proofs_lead_to_the_root_and_changes_show(spark):
    docs = spark.createDataFrame(made_up_rows({"en": 100, None: 20}), SCHEMA)
    manifest = merkle.build_manifest(docs, COLUMNS, block_levels=1)
    for row in merkle.row_proofs(manifest).collect():
        node = row.leaf
        for step in row.proof:
            node = digest(step.before, node, step.after)
        assert node == row.root
    changed = docs.withColumn("text", F.when(F.col("doc_id") == 14, "Text 2 of another").otherwise(F.col("text"))).where("doc_id <> 21")
    bad = {r.doc_id: r.folded_root for r in merkle.check_rows(manifest, changed).where("not verified").collect()}
    assert set(bad) == {14, 21} and bad[21] is None and bad[14] is not None


def test_repeated_rows_null_keys_and_empty_table(spark):
    rows = [(1, "s", "en", 1, "same", "x", 0)] * 3 + [(None, None, None, None, None, None, None)] * 2 + [(1, "s", "en", 1, "other", "x", 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = merkle.check_rows(merkle.build_manifest(docs, COLUMNS), docs).collect()
    assert sorted((tuple(r)[:5] for r in got), key=str) == plain_manifest(rows) and all(r.verified for r in got)
    empty = spark.createDataFrame([], SCHEMA)
    assert merkle.check_rows(merkle.build_manifest(empty, COLUMNS), empty).count() == 0
