"""A Merkle manifest of a dataset: one hash for all rows, and a proof for each of them.

Rows are hashed into leaves, the leaves of each group form a tree by id, and the group roots
form the tree above them. Trees are built in blocks of consecutive nodes, so a group of any
size is spread over tasks, and each block hands one node to the next tier of blocks.

Inside a task every parent keeps a copy of its hash state before each of its children. To
check a changed child, folding resumes the state kept for its place and hashes only the new
child and its right siblings. Hash states cannot leave a process, so for the tiers above its
block a task rebuilds each state once, from the left siblings.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.operators.ordered import ordered_prefix
from tidewater.session import store_table

#: Levels of the tree that one task folds at once; a block has at most ``fanout ** LEVELS`` nodes.
LEVELS = 12
_NODE = "tree string, position long, n long, digest string"
_PATH = "tree string, position long, lefts array<string>, rights array<string>, subroot string, root string"


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row in hex: each value as byte count, colon and text, a null as ``-``."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]).cast("binary"), 256)


def levels_above(n: int, fanout: int) -> int:
    """Levels between ``n`` nodes and their root."""
    levels = 0
    while n > 1:
        n, levels = -(-n // fanout), levels + 1
    return levels


class Block:
    """The tree over some consecutive nodes; its parents keep the hash state before each child."""

    def __init__(self, digests: list[str], fanout: int, levels: int):
        self.fanout, self.parents = fanout, []
        nodes = [d.encode() for d in digests]
        for _ in range(levels):
            row, above = [], []
            for at in range(0, len(nodes), fanout):
                children, state, kept = nodes[at : at + fanout], sha256(), []
                for child in children:
                    kept.append(state.copy())
                    state.update(child)
                row.append((kept, children))
                above.append(state.hexdigest().encode())
            self.parents.append(row)
            nodes = above
        self.top = nodes[0]

    def siblings(self, position: int) -> tuple[list[bytes], list[bytes]]:
        """The digests left and right of a node and of its ancestors, level by level."""
        lefts, rights = [], []
        for row in self.parents:
            position, slot = divmod(position, self.fanout)
            children = row[position][1]
            lefts.append(b"".join(children[:slot]))
            rights.append(b"".join(children[slot + 1 :]))
        return lefts, rights

    def fold(self, position: int, digest: bytes) -> bytes:
        """The digest of the whole block with another digest at ``position``."""
        for row in self.parents:
            position, slot = divmod(position, self.fanout)
            kept, children = row[position]
            state = kept[slot].copy()
            state.update(digest + b"".join(children[slot + 1 :]))
            digest = state.hexdigest().encode()
        return digest


def _block(nodes: pd.DataFrame, fanout: int, levels: int) -> tuple[pd.DataFrame, Block]:
    nodes = nodes.sort_values("position", ignore_index=True)
    return nodes, Block(nodes["digest"].tolist(), fanout, min(levels, levels_above(int(nodes["n"][0]), fanout)))


class _Forest:
    """Trees over nodes (tree, position, n, digest), with ``n`` the number of nodes in the tree."""

    def __init__(self, nodes: DataFrame, fanout: int, levels: int):
        self.fanout, self.levels, self.size = fanout, levels, fanout**levels
        self.tiers = [nodes]
        most = nodes.agg(F.max("n")).first()[0] or 0
        while most > 1:
            self.tiers.append(store_table(self._above(self.tiers[-1]), "nodes"))
            most = -(-most // self.size)
        self.tops = self.tiers[-1]

    def _blocks(self, nodes: DataFrame):
        return nodes.withColumn("block", F.expr(f"position div {self.size}")).groupBy("tree", "block")

    def _above(self, nodes: DataFrame) -> DataFrame:
        fanout, levels, size = self.fanout, self.levels, self.size

        def top(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
            rows, block = _block(rows, fanout, levels)
            return pd.DataFrame({"tree": [key[0]], "position": [key[1]], "n": [-(-int(rows["n"][0]) // size)], "digest": [block.top.decode()]})

        return self._blocks(nodes).applyInPandas(top, _NODE)

    def paths(self, tops: DataFrame, tier: int = 1) -> DataFrame:
        """Siblings from each node of ``tier`` up to the root, given those of the top nodes."""
        fanout, levels = self.fanout, self.levels

        def extend(key: tuple, rows: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
            rows, block = _block(rows, fanout, levels)
            over = above.iloc[0]
            found = [block.siblings(i) for i in range(len(rows))]
            return pd.DataFrame({
                "tree": rows["tree"], "position": rows["position"],
                "lefts": [[*map(bytes.decode, left), *over["lefts"]] for left, _ in found],
                "rights": [[*map(bytes.decode, right), *over["rights"]] for _, right in found],
                "subroot": over["subroot"], "root": over["root"]})

        for nodes in reversed(self.tiers[tier:-1]):
            tops = self._blocks(nodes).cogroup(tops.groupBy("tree", "position")).applyInPandas(extend, _PATH)
        return tops

    def verify(self, paths: DataFrame, schema: str) -> DataFrame:
        """Fold the ``found`` digest of each first node up to the root, and hash the node's proof."""
        fanout, levels = self.fanout, self.levels

        def check(key: tuple, rows: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
            rows, block = _block(rows, fanout, levels)
            over = above.iloc[0]
            upper = [(sha256(left.encode()), right.encode()) for left, right in zip(over["lefts"], over["rights"], strict=True)]
            rest = "".join(left + right for left, right in zip(over["lefts"], over["rights"], strict=True)).encode()
            proofs, folded = [], []
            for i, digest in enumerate(rows["found"]):
                own = b"".join(left + right for left, right in zip(*block.siblings(i), strict=True))
                proofs.append(sha256(own + rest).hexdigest())
                at = block.fold(i, digest.encode())
                for kept, right in upper:
                    state = kept.copy()
                    state.update(at + right)
                    at = state.hexdigest().encode()
                folded.append(at.decode())
            return rows.assign(leaf=rows["digest"], subroot=over["subroot"], root=over["root"], proof_sha256=proofs,
                               folded_root=folded, verified=np.array(folded) == over["root"])[columns]

        columns = [c.split()[0] for c in schema.split(", ")]
        return self._blocks(self.tiers[0]).cogroup(paths.groupBy("tree", "position")).applyInPandas(check, schema)


def manifest(leaves: DataFrame, id_col: str = "doc_id", group_col: str = "lang", fanout: int = 2, levels: int = LEVELS) -> DataFrame:
    """Root, proof and check of every row.

    ``leaves`` has an id, a group, ``leaf`` (the row's digest when the manifest was made) and
    ``found`` (its digest now). Leaves of a group are ordered by id, nulls first, repeated ids by
    digest; runs of ``fanout`` nodes are hashed into one until one is left. Group roots are
    joined likewise, by the group's name, null first. ``proof_sha256`` hashes the siblings on the
    way to the root, ``folded_root`` is the root that follows from ``found``, and ``verified``
    tells whether it is the manifest's. An empty table gives no rows.
    """
    named = store_table(leaves.select(
        F.col(id_col).alias("id"), F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit("")).alias("tree"),
        F.col("leaf").alias("digest"), "found"), "leaves")
    ranked = ordered_prefix(named, [F.col("id").asc_nulls_first(), F.col("digest").asc()], group=("tree",), store_input=False)
    sizes = named.groupBy("tree").agg(F.count(F.lit(1)).alias("n"))
    # Ids travel as text, since pandas would turn integers beside a null into floats.
    placed = ranked.join(sizes, "tree").select(F.col("id").cast("string").alias("id"), "tree", (F.col("rank") - 1).alias("position"), "n", "digest", "found")
    # Read again from storage, leaves are dealt by block and not, as for the join, by whole tree.
    groups = _Forest(store_table(placed, "placed"), fanout, levels)

    subroots = store_table(groups.tops.select("tree", F.col("digest")), "subroots")
    by_name = ordered_prefix(subroots.withColumnRenamed("tree", "name"), [F.col("name").asc()], store_input=False)
    joined = _Forest(by_name.select(
        F.lit("").alias("tree"), (F.col("rank") - 1).alias("position"), F.lit(subroots.count()).cast("long").alias("n"), "digest", "name"), fanout, levels)
    nothing = F.array().cast("array<string>")
    top = joined.tops.select("tree", F.lit(0).cast("long").alias("position"), nothing.alias("lefts"), nothing.alias("rights"), F.lit("").alias("subroot"), F.col("digest").alias("root"))
    above = joined.paths(top, tier=0).join(joined.tiers[0].select("position", "name", "digest"), "position")
    tops = above.select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("position"), "lefts", "rights", F.col("digest").alias("subroot"), "root")
    checked = groups.verify(groups.paths(tops), "id string, tree string, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean")
    group = F.when(F.col("tree") != "", F.expr("substring(tree, 2)"))
    return checked.select(F.col("id").cast(leaves.schema[id_col].dataType).alias(id_col), group.alias(group_col), *checked.columns[2:])
