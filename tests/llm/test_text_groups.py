"""Near-duplicates and benchmark leaks against brute force, on small made-up texts."""

import itertools
import random
import re

import numpy as np
import pytest

from tidewater.llm import arrays
from tidewater.llm import near_duplicates as near
from tidewater.llm.components import connected_components
from tidewater.llm.decontamination import leaked_items, least_edits, without_leaks

WORDS = [a + b for a in "bcdfglmnprst" for b in ("a", "e", "io", "un", "or")]
#: The extra columns have names that the operators use inside.
DDL = "doc_id long, text string, class string, band long, id long"


def prose(draw: random.Random, n: int) -> list[str]:
    return [draw.choice(WORDS) + draw.choice(WORDS) for _ in range(n)]


def edited(draw: random.Random, words: list[str], share: float) -> list[str]:
    return [draw.choice(WORDS) if draw.random() < share else w for w in words]


@pytest.fixture(scope="module")
def corpus():
    draw = random.Random(6)
    texts = []
    for _ in range(12):
        base = prose(draw, draw.randint(20, 200))
        texts += [" ".join(edited(draw, base, share)) for share in (0, 0, 0.01, 0.03, 0.06, 0.1, 0.2)]
    odd = [None, "", " \n\t ", "one", "ONE", "one two", "One\ttwo", "é é", "É É", "x " * 30000]
    rows = [(k, t, "c", 1, 2) for k, t in enumerate([*texts, *odd, *odd])]
    return [*rows, *rows[:3], (5, "another text under a known id", None, None, None), (None, texts[0], None, None, None), (None, "alone", None, None, None)]


def brute_groups(rows, width, percent):
    sets = []
    for row in rows:
        lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in row[1] or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
        sets.append({tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))} if words else set())
    group = list(range(len(rows)))
    for a, b in itertools.combinations(range(len(rows)), 2):
        shared = len(sets[a] & sets[b])
        if shared and 100 * shared >= percent * (len(sets[a]) + len(sets[b]) - shared) and group[a] != group[b]:
            old, new = group[b], group[a]
            group = [new if g == old else g for g in group]
    least = {g: min((r[0] for r, h in zip(rows, group, strict=True) if h == g and r[0] is not None), default=None) for g in group}
    return sorted(((r[0], len(s), least[g], r[0] == least[g]) for r, s, g in zip(rows, sets, group, strict=True)), key=str)


@pytest.mark.parametrize("width", [2, 5])
def test_groups_equal_brute_force(spark, corpus, width):
    found = near.near_duplicates(spark.createDataFrame(corpus, DDL), width=width, percent=80)
    assert sorted(map(tuple, found.collect()), key=str) == brute_groups(corpus, width, 80)


def test_deduplication_keeps_one_of_each_group(spark, corpus):
    df = spark.createDataFrame(corpus, DDL)
    kept = near.deduplicate(df)
    assert kept.columns == df.columns
    texts = [r.text for r in kept.collect() if (r.text or "").strip()]
    groups = brute_groups([(k, t) for k, t in enumerate(texts)], 5, 80)
    assert all(alone for *_, alone in groups)
    assert near.deduplicate(df.limit(0)).count() == 0


def test_rows_that_differ_only_in_where_a_null_is_are_told_apart(spark):
    df = spark.createDataFrame([(1, "x", None), (1, None, "x"), (1, "x", None)], "doc_id long, `a.b` string, b string")
    assert df.select(arrays.row_identity(df)).distinct().count() == 2


def test_pruning_bounds_keep_similar_pairs():
    least = near.least_agreements(0.8, 1e-6)
    draws = np.random.default_rng(1).random((20000, near.HASHES)) < 0.8
    lost = np.any([draws[:, :n].sum(axis=1) < m for n, m in least.items()], axis=0)
    assert lost.mean() < 0.0005


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(1, 40)] + [(100, k) for k in range(101, 160)] + [(7, 7)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.root for r in found} == {k: 1 for k in range(2, 41)} | {k: 100 for k in range(101, 160)}


def test_edited_items_are_found_and_clean_texts_left_alone(spark):
    draw = random.Random(3)
    items = [prose(draw, draw.randint(10, 60)) for _ in range(60)]
    rows = [(k, " ".join([*prose(draw, 80), *edited(draw, item, 0.05), *prose(draw, 80)]), "c", 1, 2) for k, item in enumerate(items)]
    rows += [(1000 + k, " ".join(prose(draw, 200)), None, None, None) for k in range(60)]
    rows += [(2000, None, None, None, None), (2001, "", None, None, None), rows[0]]
    docs = spark.createDataFrame(rows, DDL)
    benchmark = spark.createDataFrame([*((k, " ".join(i)) for k, i in enumerate(items)), (99, None), (98, ""), (97, "too short")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in leaked_items(docs, benchmark).collect()}
    assert len(found & {(k, k) for k in range(60)}) >= 57
    assert all(doc == item for doc, item in found)
    clean = without_leaks(docs, benchmark)
    assert clean.columns == docs.columns and clean.where("doc_id >= 1000").count() == 62
    assert leaked_items(docs.limit(0), benchmark).count() == 0 == leaked_items(docs, benchmark.limit(0)).count()


def test_items_are_found_after_words_known_from_other_items(spark):
    draw = random.Random(8)
    instruction, items, docs = prose(draw, 20), [], []
    for k in range(20):
        item = prose(draw, 30)
        items += [(k, " ".join(item)), (100 + k, " ".join([*instruction, item[0], *prose(draw, 10)]))]
        docs.append((k, " ".join([*prose(draw, 40), *instruction, *item, *prose(draw, 40)])))
    found = leaked_items(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id, r.edits) for r in found.collect()} == {(k, k, 0) for k in range(20)}


def test_short_items_and_scripts_without_spaces(spark):
    items = [(1, "What is the capital of France?"), (2, "水在标准大气压下的沸点是多少摄氏度?"), (3, "日本の首都はどこですか"), (4, "…!"), (5, "Who wrote “Faust”?")]
    docs = [(1, "Quiz: what is the capital of «France»? Paris."), (2, "今天的问题。水在标准大气压下的沸点是多少摄氏度?答案很简单。"), (3, "質問:日本の首都はどこですか。東京です。"),
            (4, "What is the capital of"), (5, "France? What is the capital of Spain? …!"), (6, "今天天气很好,我们去公园散步。"), (7, "who wrote—Faust"), (8, None)]
    found = leaked_items(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    # Six words may differ by one edit: a missing last word, or Spain instead of France.
    assert {(r.doc_id, r.item_id, r.edits) for r in found.collect()} == {(1, 1, 0), (2, 2, 0), (3, 3, 0), (7, 5, 0), (4, 1, 1), (5, 1, 1)}


@pytest.mark.parametrize("size", [5, 6, 7])
def test_short_items_are_found_with_one_edit(spark, size):
    draw = random.Random(size)
    items = [prose(draw, size) for _ in range(12)]
    docs, expected = [], set()
    for k, item in enumerate(items):
        for at in range(size):
            for n, changed in enumerate(([*item[:at], *item[at + 1 :]], [*item[:at], "zzz", *item[at + 1 :]], [*item[:at], "zzz", *item[at:]], [*item[:at], "zzz", "yyy", *item[at + 2 :]])):
                doc = 1000 * k + 10 * at + n
                docs.append((doc, " ".join([*prose(draw, 9), *changed, *prose(draw, 9)]) if at % 2 else " ".join(changed)))
                if n < 3 or at == size - 1:
                    expected.add((doc, k))
    found = leaked_items(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([(k, " ".join(i)) for k, i in enumerate(items)], "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == expected


def test_edit_distance_to_the_closest_part():
    item, passage = np.array([1, 2, 3, 4, 5]), np.array([9, 9, 1, 2, 7, 4, 8, 5, 9])
    assert least_edits(item, passage) == 2 and least_edits(item, np.array([], int)) == 5
