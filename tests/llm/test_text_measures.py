"""Tokens, archives, quality statistics and languages against libraries and brute force."""

import base64
import gzip
import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidewater.llm import byte_bpe, language_id, quality, token_count, warc

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(2)
    mixed = ["".join(draw.choice(" \n\t\r'sdtABCé½一 \x1c\x85!1-  😀") for _ in range(draw.randint(0, 40))) for _ in range(3000)]
    return [*mixed, "", None, "x" * 30000, "ab" * 20000, " " * 3000, "a <|endoftext|> b<|endoftext|>", "<|endoftext|"]


def test_token_ids_equal_tiktoken_and_decode_back(spark, texts):
    path = byte_bpe.tokenizer_file("byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    library = tiktoken.Encoding("plain", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    df = spark.createDataFrame([(k, t, "clash") for k, t in enumerate(texts)], "doc_id long, text string, token_ids string")
    rows = byte_bpe.decode(byte_bpe.encode(df, path), path).collect()
    assert sorted(byte_bpe.encode_and_decode(df, path).collect()) == sorted(rows)
    lengths = {rank: token for token, rank in ranks.items()}
    for r in rows:
        text, ids = r.text or "", np.frombuffer(r.token_ids, "<u4").tolist()
        assert ids == library.encode_ordinary(text) and bytes(r.decoded) == text.encode()
        at, starts, split = 0, [], 0
        for i in ids if len(text) < 100 else []:
            before = text.encode()[:at]
            whole = len(before.decode(errors="ignore").encode()) == at
            starts.append(len(before.decode(errors="ignore")))
            split += not whole
            at += len(lengths[i])
        if len(text) < 100:
            assert np.frombuffer(r.token_starts, "<u4").tolist() == starts and r.split_tokens == split
    assert byte_bpe.encode(df.limit(0), path).count() == 0


def test_token_counts_equal_the_library(spark, texts):
    path = byte_bpe.tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    for r in df.select("text", token_count.token_count(F.col("text"), path).alias("n")).collect():
        assert r.n == len(library.encode(r.text or "", add_special_tokens=False).ids)


def test_archives_store_repeated_payloads_once(spark, work_dir):
    pages = [(1, "http://a", "é\r\n\r\nx"), (2, "http://b\r\nX: y", "é\r\n\r\nx"), (3, None, None), (4, "http://d", ""), (5, "http://e", "other"), (5, "http://e", "other"), (None, "http://n", "no id")]
    df = spark.createDataFrame([(*p, "clash") for p in pages], "page_id long, url string, html string, record_type string")
    warc.write_archives(df, f"{work_dir}/w")
    rows = warc.read_archives(spark, f"{work_dir}/w").collect()
    latest = {"é\r\n\r\nx": "2", "": "4"}
    expected = []
    for page, _, html in pages:
        payload, name = (html or "").encode(), None if page is None else str(page)
        revisit = latest.get(html or "", name) != name
        expected.append((name, len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(), "revisit" if revisit else "response",
                         latest[html or ""] if revisit else None, None if revisit else payload))
    got = [(r.page, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to, None if r.payload is None else bytes(r.payload)) for r in rows]
    assert sorted(got, key=str) == sorted(expected, key=str)
    warc.write_archives(df.limit(0), f"{work_dir}/none")
    assert warc.read_archives(spark, f"{work_dir}/none").count() == 0


def test_damaged_archive_raises(spark, work_dir):
    warc.write_archives(spark.createDataFrame([(1, "http://a", "payload")], "page_id long, url string, html string"), f"{work_dir}/w")
    # Empty tasks write archives without records; the page is in the largest.
    name = max((f for f in os.listdir(f"{work_dir}/w") if f.endswith(".gz")), key=lambda f: os.path.getsize(f"{work_dir}/w/{f}"))
    with gzip.open(f"{work_dir}/w/{name}") as f:
        content = f.read().replace(b"payload", b"pay1oad")
    os.makedirs(f"{work_dir}/bad")
    with gzip.open(f"{work_dir}/bad/{name}", "wb") as f:
        f.write(content)
    with pytest.raises(Exception, match="does not match its digest"):
        warc.read_archives(spark, f"{work_dir}/bad").collect()


def test_quality_statistics_and_adaptive_limits(spark):
    draw = random.Random(4)
    word = ["river", "stone", "cloud", "tree", "wind", "sand", "rain", "hill"]
    clean = [" ".join(draw.choice(word) + draw.choice(word) for _ in range(draw.randint(40, 90))) for _ in range(150)]
    odd = [None, "", " \n ", "a b\na b\n\n a b", "one two three four five six seven eight " * 6, "## ** " * 40, "x" * 50000]
    rows = [(k, t, "en" if k % 3 else None, f"s{k % 2}", 1) for k, t in enumerate([*clean, *odd])]
    found = {r.doc_id: r for r in quality.judge(spark.createDataFrame([*rows, rows[0]], "doc_id long, text string, lang string, source string, n_words int")).collect()}
    for k, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        lines = [line for line in (text or "").split("\n") if line.strip()]
        runs = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        covered = {i + j for i in range(len(words) - 7) if runs[tuple(words[i : i + 8])] > 1 for j in range(8)}
        r = found[k]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))
        assert r.base_failed == (len(words) < 20 or 100 * len(covered) > 30 * len(words))
    assert all(found[k].kept for k in range(len(clean))) and not any(found[k].kept for k in range(len(clean), len(rows)))
    assert quality.judge(spark.createDataFrame([], "doc_id long, text string, lang string, source string")).count() == 0


def test_one_more_document_changes_no_other_verdict(spark):
    draw = random.Random(9)

    def text(symbols):
        words = ["".join(draw.choice("abcdefgh") for _ in range(draw.randint(3, 8))) for _ in range(60)]
        return " ".join(words + ["#"] * symbols)

    rows = [(k, text(0), "en", "plain") for k in range(400)] + [(1000 + k, text(25 if k % 2 else 0), "en", "code") for k in range(99)]
    schema = "doc_id long, text string, lang string, source string"
    few, more = ({r.doc_id: r.kept for r in quality.judge(spark.createDataFrame(some, schema)).collect()} for some in (rows, [*rows, (5000, text(0), "en", "code")]))
    assert {k: v for k, v in more.items() if k != 5000} == few


def test_languages_of_held_out_texts(spark):
    draw = random.Random(7)
    syllables = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ung", "er", "ein"], "cc": ["é", "eau", "oi", "que"]}
    rows = [(k, " ".join("".join(draw.choice(s) for _ in range(3)) for _ in range(draw.randint(5, 60))), lang)
            for k, (lang, s) in enumerate(x for _ in range(90) for x in syllables.items())]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("score", F.lit("clash"))
    model = language_id.train(df.where("doc_id % 4 <> 1"))
    found = language_id.identify(df.where("doc_id % 4 = 1"), model).collect()
    assert np.mean([r.lang == r.lang_pred for r in found]) > 0.97 and all(0 <= r.score <= 1 for r in found)
    least = language_id.least_score(df, model, per_language=20)
    unknown = [" ".join("".join(draw.choice("\u0434\u0436\u0444\u044b\u0449") for _ in range(6)) for _ in range(30)) for _ in range(20)]
    scores = [r.score for r in language_id.identify(spark.createDataFrame([(t,) for t in unknown], "text string"), model).collect()]
    assert np.mean([r.score >= least for r in found]) > 0.95 and np.mean([s < least for s in scores]) > 0.9
    assert language_id.least_score(df.limit(0), None) == 0
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !?"), (4, "ka" * 100000)], "doc_id long, text string")
    assert [r.lang_pred for r in language_id.identify(odd, model).orderBy("doc_id").collect()] == ["und", "und", "und", "aa"]
    assert language_id.train(df.limit(0)) is None
    assert [r.lang_pred for r in language_id.identify(odd, None).collect()] == ["und"] * 4


def test_least_score_counts_every_labelled_text(spark):
    known, other = "kalo mitu lomi tuka ", "\u0434\u0436\u0444 \u044b\u0449 "
    rows = [(k, (other if k % 20 == 0 else known) * 5, "aa") for k in range(400)] + [(1000 + k, "schung erein ungsch " * 5, "bb") for k in range(400)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.train(df.where("doc_id % 20 <> 0"))
    found = language_id.identify(df, model)
    lowest = found.agg(F.min("score")).first()[0]
    assert lowest < found.where("doc_id % 20 <> 0").agg(F.min("score")).first()[0]
    # Few rows are left out as seen in training, so some of the 20 odd texts stay.
    assert language_id.least_score(df, model, lost=0.0, per_language=2) == lowest
    assert language_id.least_score_found(found, lost=0.0, per_language=2) == lowest
