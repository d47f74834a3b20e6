"""A hash tree over the documents, with a short proof for each that it belongs to the data set.

Documents are leaves, in one tree per group (their language) and order; the roots of the
groups are leaves of one more tree. Leaves are appended one by one to a tree of open
subtrees. When a subtree gets its sibling, both become one and the proofs of all leaves
below grow by the other's digest. Blocks of leaves grow apart on the cluster. Their roots
are appended to a tree above in the same way, and a block's leaves inherit the proof of its root.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart.llm.storage import stored
from ordermart.operators.joins import skew_join
from ordermart.operators.ranking import dense_index

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: Levels of a block that grows in one task; it has 2 ** LEVELS leaves.
LEVELS = 12

_LEFT, _RIGHT, _ALONE = "<", ">", "="


def _hash(text: str) -> str:
    return sha256(text.encode()).hexdigest()


class OpenTree:
    """A binary hash tree that grows by appends; proofs[i] leads from leaf i to the top of its subtree.

    A step of a proof is `<` or `>` with the digest of the sibling on that side, or `=` for a
    node without sibling, which is hashed alone."""

    def __init__(self):
        self.open: list[tuple[int, str, int]] = []  # height, digest, first leaf
        self.proofs: list[list[str]] = []

    def append(self, digest: str) -> None:
        self.open.append((0, digest, len(self.proofs)))
        self.proofs.append([])
        self._join()

    def _join(self) -> None:
        """Make one of the last two subtrees as long as they are equally high."""
        while len(self.open) > 1 and self.open[-1][0] == self.open[-2][0]:
            height, right, middle = self.open.pop()
            _, left, first = self.open.pop()
            for proof in self.proofs[first:middle]:
                proof.append(_RIGHT + right)
            for proof in self.proofs[middle:]:
                proof.append(_LEFT + left)
            self.open.append((height + 1, _hash(left + right), first))

    def close(self, height: int = 0) -> str:
        """The root once nothing more comes, at least `height` levels above the leaves."""
        while len(self.open) > 1 or self.open[0][0] < height:
            last, digest, first = self.open.pop()
            for proof in self.proofs[first:]:
                proof.append(_ALONE)
            self.open.append((last + 1, _hash(digest), first))
            self._join()
        return self.open[0][1]


def _grown(nodes: pa.Table, levels: int) -> tuple[OpenTree, str]:
    """The tree of a block; one of several blocks of a tree reaches full height."""
    tree = OpenTree()
    for digest in nodes["digest"].to_pylist():
        tree.append(digest)
    return tree, tree.close(levels if nodes["total"][0].as_py() > 1 << levels else 0)


def _block(levels: int) -> Column:
    return F.shiftright("at", levels)


def _roots(nodes: DataFrame, levels: int) -> DataFrame:
    """The roots of all blocks, as nodes (tree, at, total, digest) of the trees above."""

    def root(key: tuple, block: pa.Table) -> pa.Table:
        total = -(-block["total"][0].as_py() >> levels)
        return pa.table({"tree": pa.array([key[0].as_py()], pa.string()), "at": [key[1].as_py()], "total": [total],
                         "digest": [_grown(block.sort_by("at"), levels)[1]]})

    return nodes.select("tree", "at", "total", "digest").groupBy("tree", _block(levels).alias("block")).applyInArrow(
        root, "tree string, at long, total long, digest string")


def _proven(nodes: DataFrame, above: DataFrame, levels: int) -> DataFrame:
    """The nodes with the proof, subroot and root that their block's root has in `above`."""
    inherited = [above.schema[c] for c in ("proof", "subroot", "root")]
    schema = T.StructType([*nodes.schema.fields, *inherited])

    def extend(block: pa.Table, root: pa.Table) -> pa.Table:
        block = block.drop_columns("block").sort_by("at")
        tree, _ = _grown(block, levels)
        rest = root["proof"][0].as_py()
        block = block.append_column("proof", pa.array([[*proof, *rest] for proof in tree.proofs], pa.list_(pa.string())))
        for name in ("subroot", "root"):
            block = block.append_column(name, pa.array([root[name][0].as_py()] * len(block), pa.string()))
        return block

    return nodes.withColumn("block", _block(levels)).groupBy("tree", "block").cogroup(
        above.select("tree", F.col("at").alias("block"), "proof", "subroot", "root").groupBy("tree", "block")).applyInArrow(extend, schema)


def _up(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """The nodes, their blocks' roots, the roots of those, and so on to one root a tree."""
    tables = [nodes]
    while True:
        tables.append(stored(_roots(tables[-1], levels), "block-roots"))
        if tables[-1].agg(F.max("total")).first()[0] == 1:
            return tables


def _down(tables: Sequence[DataFrame], above: DataFrame, levels: int) -> DataFrame:
    """Hand the proofs of the roots down to the nodes of the first table."""
    for nodes in reversed(tables[1:-1]):
        above = stored(_proven(nodes, above, levels), "proofs")
    return _proven(tables[0], above, levels)


def manifest(leaves: DataFrame, by: str, order: str, levels: int = LEVELS) -> DataFrame:
    """The rows with the columns subroot, root and proof.

    `leaves` has a column leaf (hex SHA-256) beside `by`, which names the tree of a row (null is
    a tree of its own, the first), and `order`, by which leaves ascend (null first, equal ones by
    leaf, so repeated rows are leaves each). All columns are written twice, so leave out texts.
    An empty table has no root and no row."""
    columns = leaves.columns
    # Sorts as `by` does, null first, and is never null.
    tree = F.coalesce(F.concat(F.lit("="), F.col(by).cast("string")), F.lit("-"))
    rows = leaves.select(F.struct(*columns).alias("row"), tree.alias("tree"))
    numbered, total = dense_index(rows, [F.col("tree").asc(), F.col(f"row.{order}").asc_nulls_first(), F.col("row.leaf").asc()], "place")
    if not total:
        return leaves.select("*", *[F.lit(None).cast(t).alias(c) for c, t in (("subroot", "string"), ("root", "string"), ("proof", "array<string>"))])
    trees = stored(numbered.groupBy("tree").agg(F.min("place").alias("first"), F.count("*").alias("total")), "trees")
    placed = skew_join(numbered, trees, ["tree"]).select(
        "tree", (F.col("place") - F.col("first")).alias("at"), "total", F.col("row.leaf").alias("digest"), "row")
    lower = _up(placed, levels)
    subroots, count = dense_index(lower[-1].select(F.col("tree").alias("of"), "digest"), [F.col("of").asc()], "place")
    upper = _up(subroots.select(F.lit("").alias("tree"), (F.col("place") - 1).alias("at"), F.lit(count).cast("long").alias("total"), "digest", "of"), levels)
    top = upper[-1].select("tree", "at", F.array().cast("array<string>").alias("proof"), F.lit(None).cast("string").alias("subroot"),
                           F.col("digest").alias("root"))
    above = stored(_down(upper, top, levels).select(F.col("of").alias("tree"), F.lit(0).cast("long").alias("at"), "proof", F.col("digest").alias("subroot"), "root"), "proofs")
    return _down(lower, above, levels).select("row.*", "subroot", "root", "proof")


def record_digest(fields: Sequence[Column]) -> Column:
    """Hex SHA-256 of the fields' values, each with its number of bytes before it; null is `-`."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]).cast("binary"), 256)


def proof_digest(proof: Column) -> Column:
    """Hex SHA-256 of all sibling digests in a proof, from the leaf up."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.substring(step, 2, 64)), "").cast("binary"), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to; that of the manifest only if the leaf is unchanged."""
    def step(node: Column, sibling: Column) -> Column:
        other = F.substring(sibling, 2, 64)
        return F.sha2(F.when(sibling.startswith(_LEFT), F.concat(other, node)).otherwise(F.concat(node, other)).cast("binary"), 256)

    return F.aggregate(proof, leaf, step)


def document_manifest(documents: DataFrame, now: Mapping[str, Column] | None = None, levels: int = LEVELS) -> DataFrame:
    """Leaf, roots and proof of every document, and whether its fields as they are `now` still agree.

    `now` gives the present values of fields that may have changed since the manifest was made."""
    leaf = lambda changed: record_digest([changed.get(f, F.col(f)) for f in FIELDS])
    rows = documents.select("doc_id", "lang", leaf({}).alias("leaf"), leaf(now or {}).alias("seen"))
    checked = manifest(rows, "lang", "doc_id", levels).withColumn("folded_root", folded(F.col("seen"), F.col("proof")))
    return checked.select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof")).alias("proof_sha256"), "folded_root",
                          (F.col("folded_root") == F.col("root")).alias("verified"))
