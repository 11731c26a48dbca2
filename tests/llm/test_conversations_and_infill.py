"""Conversation trie, fill-in-the-middle texts and secret scans against brute force. All texts, chat turns and credentials are made up."""

import hashlib
import random
import re
import tempfile
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartwheel.llm import infill, secret_ledger
from cartwheel.llm.conversation_trie import conversation_trie
from cartwheel.llm.queries import shared_prefixes
from cartwheel.llm.skew import join_to_unique

TURNS = "conv_id long, turn long, role string, text string"


def _brute_trie(rows, conversations):
    """(conv_id, depth, parent, members, children, leaves, saved, digest of ends) of every prefix."""
    turns, members, ends, children = (defaultdict(list) for _ in range(4))
    for conv, turn, role, text in rows:
        turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    for conv in conversations:
        sequence = tuple(t[2:] for t in sorted(turns[conv]))
        ends[sequence].append(conv)
        for depth in range(len(sequence) + 1):
            members[sequence[:depth]].append(conv)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    out = {}
    for node in sorted(members, key=len, reverse=True):
        below = [out[child] for child in children[node]]
        saved = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        out[node] = (min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(below),
                     sum(x[5] for x in below) or 1, saved + sum(x[6] for x in below),
                     hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest())
    return sorted(out.values(), key=str)


def _trie_rows(spark, rows, conversations):
    found = shared_prefixes(spark.createDataFrame(rows, TURNS), spark.createDataFrame([(c,) for c in conversations], "conv_id long"))
    return sorted((tuple(r) for r in found.collect()), key=str)


def test_trie_of_deep_and_copied_conversations(spark):
    """Depths on both sides of every band's edge, copies, and conversations without turns."""
    draw = random.Random(3)
    rows = [(conv, turn, "user", "é" * (1 if turn < shared else draw.randint(2, 4)))
            for conv in range(40) for shared in [draw.choice([0, 7, 8, 9, 64, 90])]
            for turn in range(draw.choice([0, 1, 8, 9, 17, 64, 65, 90]))]
    assert _trie_rows(spark, rows, range(40)) == _brute_trie(rows, range(40))


def test_trie_of_odd_turns(spark):
    rows = [(1, None, "user", "a"), (1, 0, None, "b"), (2, 5, "user", "a"), (2, 9, "", "b"), (3, 1, "user", None), (4, 1, "user", ""),
            (5, 1, "userA", ""), (6, 1, "user", "A")]
    assert _trie_rows(spark, rows, range(1, 8)) == _brute_trie(rows, range(1, 8))
    empty = conversation_trie(spark.createDataFrame([], TURNS))
    assert empty.nodes.count() == 0 and empty.ends.count() == 0


def test_join_finds_hot_and_rare_keys_once(spark):
    rows = spark.range(5000).select("id", F.when(F.col("id") < 3000, 0).when(F.col("id") < 4990, F.col("id")).alias("key"))
    lookup = spark.range(4000).select(F.col("id").cast("int").alias("key"), (F.col("id") * 2).alias("value"))
    found = join_to_unique(rows, lookup, "key")
    assert found.columns == ["key", "id", "value"]
    assert found.agg(F.count("id"), F.count("value"), F.count_distinct("id")).first()[:] == (5000, 4000, 5000)
    assert found.filter("value != key * 2").count() == 0


def _infill_brute(key, text, seed):
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    drawn = hashlib.sha256(f"{seed}:{key}".encode()).hexdigest()
    first, second, _, order = (int(drawn[i:i + 8], 16) for i in range(0, 32, 8))
    if not text or any(mark in text for mark in infill.SENTINELS):
        return len(units), "plain", None, None, text
    low, high = sorted((first % (len(units) + 1), second % (len(units) + 1)))
    before, middle, after = ("".join(x) for x in (units[:low], units[low:high], units[high:]))
    form = "spm" if order % 100 < 50 else "psm"
    output = f"<S>{after}<P>{before}<M>{middle}" if form == "spm" else f"<P>{before}<S>{after}<M>{middle}"
    return len(units), form, len(before), len(middle), output


def test_infill_equals_a_plain_cut_and_restores(spark):
    draw = random.Random(5)
    texts = ["".join(draw.choice(["ä", "b ", "\n", "<P", ">", "水\n", "x" * 50]) for _ in range(draw.choice([1, 3, 40, 2000])))
             for _ in range(200)]
    texts += ["", None, "\n", "no line end", "has <M> inside\n", "é\n" * 700_000, "a" * 5000 + "\n" + "b" * 4095 + "\n"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("form", F.lit("clashes"))
    made = infill.fill_in_middle(docs, seed=11).withColumn("back", infill.restored(F.col("output"), F.col("form")))
    rows = made.collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id] or ""
        assert tuple(r[1:6]) == _infill_brute(r.doc_id, text, 11)
        assert r.back == text


def test_infill_keeps_broken_bytes_and_checks_sentinels(spark):
    """The bytes are no UTF-8 on purpose."""
    docs = spark.createDataFrame([(1, bytearray(b"\xff\xe4a\nb\x80\n")), (None, bytearray(b"x"))], "doc_id int, raw binary")
    docs = docs.select("doc_id", F.col("raw").cast("string").alias("text"), "raw")
    made = infill.fill_in_middle(docs)
    back = made.select("doc_id", F.hex(infill.restored(F.col("output"), F.col("form")).cast("binary")).alias("back"))
    assert {r.doc_id: r.back for r in back.collect()} == {1: b"\xff\xe4a\nb\x80\n".hex().upper(), None: b"x".hex()}
    assert infill.fill_in_middle(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        infill.fill_in_middle(docs, sentinels=("<P<", "<S>", "<M>"))


def test_unit_tree_finds_every_cut():
    data = np.frombuffer(("é\nab\n" * 5000 + "end").encode(), np.uint8)
    tree = infill.UnitTree(data, 10)
    ends = [0, *(np.flatnonzero(data == 10) + 1).tolist(), len(data)]
    assert tree.units == len(ends) - 1
    for k in (0, 1, 2, 1365, 1366, 5000, tree.units - 1, tree.units):
        assert tree.cut(k) == (ends[k], len(data[:ends[k]].tobytes().decode()))


SECRETS = [
    'password = "hunter22x" and token:abc then api_key:=zzzzzz', "secret:token:abcdef", "AKIA" + "Q" * 16 + "z AKIASHORT",
    "é" * 30 + "0123456789abcdef01234567 " + "f" * 23, None, "", "ſecret=longenough paſſwd", "PASSWD'  =  'ABCDEF==",
    "-----BEGIN RSA PRIVATE KEY-----\n", "nothing here at all"]


def _found(ledger, docs):
    return {r.doc_id: [tuple(s) for s in r.spans] for r in ledger.findings(docs, ["doc_id"]).collect()}


def test_secrets_equal_plain_patterns(spark):
    docs = spark.createDataFrame(list(enumerate(SECRETS)), "doc_id long, text string")
    ledger = secret_ledger.SecretLedger(spark, tempfile.mkdtemp(prefix="ledger-") + "/t")
    assert _found(ledger, docs) == {i: [] for i in range(len(SECRETS))}
    assert ledger.scan(docs) == len(SECRETS) - 1  # the null text and the empty one are one blob
    expected = {}
    for i, text in enumerate(SECRETS):
        spans = []
        for place, rule in enumerate(secret_ledger.RULES):
            spans += [(m.start(), place, rule.kind, m.end()) for m in re.finditer(rule.pattern, text or "", re.A) if len(m[rule.group]) >= rule.least]
        expected[i] = [(kind, start, end) for start, _, kind, end in sorted(spans)]
    assert _found(ledger, docs) == expected
    assert [s[0] for s in expected[0]] == ["assign", "assign"] and not expected[1] and not expected[6] and not expected[9]


def test_ledger_scans_only_unseen_blobs_and_rules(spark):
    path = tempfile.mkdtemp(prefix="ledger-") + "/t"
    schema = "doc_id long, text string"
    first = spark.createDataFrame([(1, SECRETS[0]), (2, SECRETS[0]), (3, "clean")], schema)
    more = first.union(spark.createDataFrame([(4, SECRETS[2]), (5, SECRETS[0])], schema))
    rules = secret_ledger.RULES[:2]
    ledger = secret_ledger.SecretLedger(spark, path, rules)
    assert ledger.scan(first) == 2
    assert ledger.scan(first) == 0
    assert ledger.scan(more) == 1
    found = _found(ledger, more)
    assert found[1] == found[2] == found[5] and len(found[4]) == 1 and not found[3]
    changed = secret_ledger.Rule("access", "AKIA[A-Z0-9]+", 5, version=2)
    newer = secret_ledger.SecretLedger(spark, path, [rules[0], changed])
    assert _found(newer, more)[4] == []  # what the old version of the rule found no longer counts
    assert newer.scan(more) == 3
    latest = newer.entries().filter(F.array_contains("rules", "access@2"))
    assert {tuple(r.rules) for r in latest.collect()} == {("access@2",)}
    assert len(_found(newer, more)[4]) == 2 and _found(newer, more)[1] == found[1]
    assert _found(ledger, more) == found
