"""Shards, manifests and repaired conversations against brute force."""

import hashlib
import heapq
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tidewater.llm import conversation_repair, merkle, sharding

DOCS = "doc_id long, text string, slot string"


def _shards(df, n):
    found = defaultdict(list)
    for r in df.collect():
        found[r.shard].append(r)
    assert set(found) <= set(range(n))
    for rows in found.values():
        assert sorted(r.slot for r in rows) == list(range(len(rows)))
    return found


@pytest.mark.parametrize("task_bytes", [sharding.TASK_BYTES, 20_000])
def test_shards_have_equal_bytes_also_with_a_large_group_of_copies(spark, monkeypatch, task_bytes):
    monkeypatch.setattr(sharding, "TASK_BYTES", task_bytes)
    draw = random.Random(3)
    texts = [*("copy " * 10 for _ in range(1500)), *("w" * draw.randint(0, 100) for _ in range(3000)), None, "", "é" * 300]
    df = spark.createDataFrame([(k, t, "clash") for k, t in enumerate(texts)], DOCS)
    found = _shards(sharding.shard(df, 7), 7)
    assert sorted(r.doc_id for rows in found.values() for r in rows) == list(range(len(texts)))
    assert all(r.text == texts[r.doc_id] for rows in found.values() for r in rows)
    sizes = [sum(len((r.text or "").encode()) + 8 for r in rows) for rows in found.values()]
    assert len(sizes) == 7 and max(sizes) - min(sizes) <= 2 * 608
    places = defaultdict(list)
    for shard, rows in found.items():
        for r in rows:
            places[r.text or ""].append((shard, r.slot))
    assert len({shard for shard, _ in places["copy " * 10]}) <= 4  # copies lie side by side


def test_odd_inputs_of_shards(spark):
    few = spark.createDataFrame([(None, None, ""), (1, "a", ""), (1, "a", ""), (2, "x" * 100_000, "")], DOCS)
    assert sum(map(len, _shards(sharding.shard(few, 24), 24).values())) == 4
    assert sharding.shard(few.limit(0), 24).count() == 0
    assert len(_shards(sharding.shard(few, 1), 1)[0]) == 4


def _digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _tree(nodes, fanout):
    """The root over some digests, and the siblings of each on the way to it."""
    proofs, spans = [""] * len(nodes), [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        above, covered = [], []
        for at in range(0, len(nodes), fanout):
            run = nodes[at : at + fanout]
            for k in range(len(run)):
                for leaf in spans[at + k]:
                    proofs[leaf] += "".join(run[:k] + run[k + 1 :])
            above.append(_digest(*run))
            covered.append(sum(spans[at : at + fanout], []))
        nodes, spans = above, covered
    return nodes[0], proofs


@pytest.mark.parametrize("fanout,levels", [(2, 2), (3, 1), (2, 12)])
def test_manifest_equals_a_plain_tree(spark, fanout, levels):
    sizes = {"en": 37, None: 1, "de": 8, "": 2, "é": 5}
    rows = [(k * 7 % 53 if k else None, lang, f"t{k}") for lang, n in sizes.items() for k in range(n)]
    rows += [(3, "en", "t0"), (3, "en", "t0")]
    digest = merkle.row_digest(F.col("doc_id"), F.col("lang"), F.col("text"))
    df = spark.createDataFrame(rows, "doc_id long, lang string, text string").withColumn("leaf", digest)
    changed = F.coalesce(F.col("doc_id") % 5 == 0, F.lit(False))
    leaves = df.withColumn("found", F.when(changed, F.sha2(F.lit("changed").cast("binary"), 256)).otherwise(F.col("leaf")))
    got = merkle.manifest(leaves.withColumn("position", F.lit("clash")), fanout=fanout, levels=levels).collect()

    def field(v):
        return "-" if v is None else f"{len(str(v).encode())}:{v}"

    groups = defaultdict(list)
    for id_, lang, text in rows:
        groups[lang].append((id_ is not None, id_ or 0, _digest(field(id_), field(lang), field(text)), id_))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: _tree([leaf for *_, leaf, _ in sorted(groups[g], key=lambda x: x[:3])], fanout) for g in names}
    root, upper = _tree([trees[g][0] for g in names], fanout)
    expected = []
    for g, rest in zip(names, upper, strict=True):
        for (*_, leaf, id_), proof in zip(sorted(groups[g], key=lambda x: x[:3]), trees[g][1], strict=True):
            expected.append((id_, g, leaf, trees[g][0], root, _digest(proof + rest), id_ is None or id_ % 5 != 0))
    assert sorted(((r.doc_id, r.lang, r.leaf, r.subroot, r.root, r.proof_sha256, r.verified) for r in got), key=str) == sorted(expected, key=str)
    assert all((r.folded_root == r.root) == r.verified for r in got)


def test_odd_inputs_of_manifests(spark):
    none = spark.createDataFrame([], "doc_id long, lang string, leaf string, found string")
    assert merkle.manifest(none).count() == 0
    one = merkle.manifest(spark.createDataFrame([(1, None, "a", "b")], none.schema)).first()
    assert (one.subroot, one.root, one.folded_root, one.verified) == ("a", "a", "b", False)


def _cheapest_repair(turns):
    """Least cost and edits by trying all repairs, cheapest and alphabetically first of all."""
    heap, done = [(0, "", 0, "")], set()
    while heap:
        cost, edits, at, roles = heapq.heappop(heap)
        state = "" if not roles else roles if roles == "s" else roles[-1]
        if at == len(turns) and state in ("", "a"):
            return cost, edits
        if (at, state) in done:
            continue
        done.add((at, state))
        for role in {"": "su", "s": "u", "u": "a", "a": "u"}[state]:
            if role != "s":
                heapq.heappush(heap, (cost + 2, edits + "I", at, roles + role))
            if at < len(turns) and turns[at] != "x":
                extra = turns[at].isupper() or turns[at] == "_"
                if role != "s":
                    heapq.heappush(heap, (cost + 2 + extra, edits + "R", at + 1, roles + role))
                if turns[at].lower() == role:
                    heapq.heappush(heap, (cost + extra, edits + "K", at + 1, roles + role))
        if at < len(turns):
            heapq.heappush(heap, (cost + 3, edits + "D", at + 1, roles))


def test_edits_equal_an_exhaustive_search():
    draw = random.Random(5)
    for _ in range(3000):
        turns = "".join(draw.choice("suaSUA-_xuaua") for _ in range(draw.randint(0, 12)))
        assert conversation_repair.plan_edits(turns) == _cheapest_repair(turns), turns
    cost, edits = conversation_repair.plan_edits("ua" * 100_000 + "u")
    assert (cost, len(edits)) == (2, 200_002)


def test_repaired_conversations(spark):
    # Made-up chat turns with planted faults.
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 1, "user", "Hi."), (1, 4, "assistant", "Hello"),
        (2, None, "assistant", None), (2, 3, None, "What?"), (2, 5, "user", "So it is! \n"), (3, 7, "user", " \t"), (5, None, "user", "ok."),
    ]
    df = spark.createDataFrame([(*r, "clash") for r in rows], "conv_id long, turn long, role string, text string, kind string")
    expected = spark.createDataFrame([(k,) for k in (1, 1, 2, 3, 4, 5)], "conv_id long")
    got = {r.conv_id: tuple(r)[1:] for r in conversation_repair.audit(df, expected).collect()}

    def lines(*parts):
        return hashlib.sha256("\n".join(parts).encode()).hexdigest()

    assert got == {
        1: (2, 0, 1, 1, 1, 4, "KKDK", lines("system:Be kind.", "user:Hi.", "assistant:Hello")),
        2: (1, 1, 0, 0, 2, 7, "DRR", lines("user:What?", "assistant:So it is! \n")),
        3: (0, 1, 0, 0, 0, 3, "D", lines()),
        4: (0, 0, 0, 0, 0, 0, "", lines()),
        5: (0, 0, 0, 0, 0, 2, "KI", lines("user:ok.", "assistant:")),
    }
    turns = conversation_repair.repair(df).where("conv_id = 1").orderBy("turn").collect()
    assert [(r.turn, r.role, r.text) for r in turns] == [(0, "system", "Be kind."), (1, "user", "Hi."), (2, "assistant", "Hello")]
    assert conversation_repair.audit(df.limit(0)).count() == 0
