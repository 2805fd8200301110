"""The manifest equals a plain one built node by node; the rows are made up."""

from hashlib import sha256

import pytest

from pyspark.sql import functions as F
from tidewise.llm.merkle import MerkleConfig, folded_root, merkle_manifest, proof_digest, record_digest

SCHEMA = "doc_id long, lang string, text string, root string, key int"


def _hash(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _tree(leaves: list[str], fanout: int) -> tuple[str, list[str]]:
    """The root, and for each leaf its siblings from the leaf up."""
    proofs, owners, level = [""] * len(leaves), [[i] for i in range(len(leaves))], leaves
    while len(level) > 1:
        runs = [range(a, min(a + fanout, len(level))) for a in range(0, len(level), fanout)]
        for run in runs:
            for i in run:
                for leaf in owners[i]:
                    proofs[leaf] += "".join(level[j] for j in run if j != i)
        owners = [[leaf for i in run for leaf in owners[i]] for run in runs]
        level = [_hash("".join(level[i] for i in run)) for run in runs]
    return level[0], proofs


def _expected(rows, fanout):
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = {r: _hash("".join(map(field, r[:3]))) for r in rows}
    langs = sorted({r[1] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    roots, found = [], []
    for lang in langs:
        mine = sorted((r for r in rows if r[1] == lang), key=lambda r: (r[0] is not None, r[0] or 0, leaf[r]))
        root, proofs = _tree([leaf[r] for r in mine], fanout)
        roots.append(root)
        found.append([(r[0], leaf[r], root, p) for r, p in zip(mine, proofs)])
    root, tops = _tree(roots, fanout)
    return sorted(((a, b, c, root, _hash(p + top)) for part, top in zip(found, tops) for a, b, c, p in part), key=str)


@pytest.mark.parametrize("fanout,levels,many", [(2, 2, 61), (2, 8, 300), (3, 2, 100), (4, 1, 17)])
def test_manifest_equals_plain_tree(spark, fanout, levels, many):
    # Repeated rows, a null id, null and empty texts, one row alone in its partition, and clashing column names.
    rows = [(i, ("en", "fr", None)[i % 7 % 3], "é" * (i % 5), "x", i) for i in range(many)]
    rows += [(3, "de", None, "x", 1), (None, "en", "", "x", 1), (5, "en", "again", "x", 1), (5, "en", "again", "x", 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    made = merkle_manifest(docs, record_digest("doc_id", "lang", "text"), carry=("text",), config=MerkleConfig(fanout, levels))
    got = made.select("doc_id", "leaf", "subroot", "root", proof_digest("steps").alias("proof"),
                      (folded_root("leaf", "steps") == F.col("root")).alias("right")).collect()
    assert sorted((tuple(r)[:5] for r in got), key=str) == _expected(rows, fanout)
    assert all(r.right for r in got)


def test_changed_rows_do_not_verify(spark):
    docs = spark.createDataFrame([(i, "en", f"text {i}", "x", i) for i in range(20)], SCHEMA)
    other = docs.withColumn("claimed", record_digest("doc_id", "lang", F.when(F.col("doc_id") == 7, "other").otherwise(F.col("text"))))
    made = merkle_manifest(other, record_digest("doc_id", "lang", "text"), carry=("claimed",))
    assert [r.doc_id for r in made.where(folded_root("claimed", "steps") != F.col("root")).collect()] == [7]


def test_small_tables(spark):
    docs = spark.createDataFrame([(1, "en", "alone", "x", 1)], SCHEMA)
    row = merkle_manifest(docs, record_digest("doc_id")).first()
    assert row.leaf == row.subroot == row.root == _hash("1:1") and row.steps == []
    assert merkle_manifest(docs.limit(0), record_digest("doc_id")).collect() == []
