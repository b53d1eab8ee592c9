"""Reversed search, conversation repair and packing against plain versions, on small rows made here."""

import hashlib
import heapq
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from mise.llm import packing, repair, search

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
# Made-up texts: with clashing cases, other alphabets, repeats, and none at all.
TEXTS = ["Red fox, red FOX!", "red fox", "red fox", "Öl und Wein 42", "öl", None, "", " .,; ", "fox " * 3000, "a-b a_b", "Red\x85fox 狐", "wein wein 42 fox"]


def ranked(docs, items, best):
    """BM25 in whole numbers by a loop over all pairs."""
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    low = {c: c + 32 for c in range(65, 91)}
    terms = [pattern.findall((text or "").translate(low)) for _, text in docs]
    n_docs, n_terms = sum(map(bool, terms)), sum(map(len, terms))
    held = Counter(t for words in terms for t in set(words))
    rows = []
    for item, text in items:
        found = []
        for (doc, _), words in zip(docs, terms):
            counts, score = Counter(words), 0
            for t in pattern.findall((text or "").translate(low)):
                if counts[t]:
                    length = 75 + 25 * len(words) * n_docs // n_terms
                    score += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 12 * length))
            if score:
                found.append((-score, doc is None, doc))
        rows += [(item, i + 1, doc, -score) for i, (score, _, doc) in enumerate(sorted(found, key=lambda f: f[:2] + (f[2] or 0,))[:best])]
    return rows


@pytest.mark.parametrize("block_bytes", [1 << 20, 10])
def test_search_equals_scoring_every_pair(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(search, "BLOCK_BYTES", block_bytes)
    docs = [(i, t) for i, t in enumerate(TEXTS)] + [(1, "red fox"), (None, "red fox"), (None, "wein")]
    items = [("x", "RED red fox"), ("y", "wein öl 42 missing"), ("z", None), ("z", "nothing here"), (None, "狐 a b"), ("x", "RED red fox")]
    frame = spark.createDataFrame([(i, t, 0, 0) for i, t in docs], "id int, text string, score int, item int").repartition(3)
    wanted = spark.createDataFrame(items, "id string, text string")
    found = [tuple(r) for r in search.search(frame, "id", "text", wanted, "id", "text", 4).collect()]
    assert sorted(map(repr, found)) == sorted(map(repr, ranked(docs, items, 4)))


def test_search_of_empty_tables(spark):
    none = spark.createDataFrame([], "id int, text string")
    some = spark.createDataFrame([(1, "fox")], "id int, text string")
    for docs, items in ((none, some), (some, none), (none, none), (some.selectExpr("id", "'' as text"), some)):
        assert search.search(docs, "id", "text", items, "id", "text").collect() == []


def least_repair(roles, faults):
    """The cheapest repair by trying states in the order of cost and audit."""
    follows = {0: {"s": 1, "u": 2}, 1: {"u": 2}, 2: {"a": 3}, 3: {"u": 2}}
    waiting, done = [(0, "", 0, 0, "")], set()
    while True:
        cost, audit, at, state, out = heapq.heappop(waiting)
        if at == len(roles) and state in (0, 3):
            return cost, audit, out
        if (at, state) in done:
            continue
        done.add((at, state))
        new = "a" if state == 2 else "u"
        heapq.heappush(waiting, (cost + 3, audit + "I", at, follows[state][new], out + new))
        if at < len(roles):
            heapq.heappush(waiting, (cost + 4, audit + "D", at + 1, state, out))
            if faults[at] not in "bd":
                extra = 3 * (faults[at] == "t")
                heapq.heappush(waiting, (cost + extra + 3, audit + "R", at + 1, follows[state][new], out + new))
                if roles[at] in follows[state]:
                    heapq.heappush(waiting, (cost + extra, audit + "K", at + 1, follows[state][roles[at]], out + roles[at]))


def test_repairs_are_the_cheapest_and_first():
    rng = random.Random(1)
    for _ in range(4000):
        size = rng.randint(0, 9)
        roles = "".join(rng.choice("uuuaaas?x") for _ in range(size))
        faults = "".join(rng.choice("-----ttbd") for _ in range(size))
        found = repair.cheapest_repair(roles, faults)
        assert found == least_repair(roles, faults), (roles, faults)
        assert repair.least_costs(roles, faults)[0] <= found[0]
        assert re.fullmatch("(s?(ua)+)?", found[2])


def test_conversations_are_reported_and_mended(spark):
    # Made-up chats: one in order, one with every fault, one that cannot keep anything, and one without a number.
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."),
        (2, None, "user", "Why?"), (2, 4, "user", "Why?"), (2, 4, "user", "And then"), (2, 5, "assistant", " \n"), (2, 7, "assistant", "So. "),
        (3, 0, None, None), (3, 0, "user", ""),
        (None, 3, "tool", "Done."), (None, 3, "", "Done."),
    ]
    frame = spark.createDataFrame([(*r, 0, 0) for r in rows], "conv int, turn int, role string, text string, place int, cost int").repartition(4)
    report, turns = repair.repair_conversations(frame, "conv", "turn", "role", "text")
    found = {r.conv: tuple(r)[1:] for r in report.collect()}
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (1, 1, 1, 1, 3, 12, "KDDDK"),
        3: (0, 2, 0, 0, 1, 8, "DD"),
        None: (0, 0, 0, 0, 1, 6, "RR"),
    }
    mended = {}
    for r in sorted(turns.collect(), key=lambda r: r.place):
        mended.setdefault(r.conv, []).append(f"{r.role}:{r.text}")
    assert mended == {
        1: ["system:Be brief.", "user:Hi!", "assistant:Hello."],
        2: ["user:Why?", "assistant:So. "],
        None: ["user:Done.", "assistant:Done."],
    }
    digests = {r.conv: r.sha256 for r in repair.digests(turns).collect()}
    assert digests == {k: hashlib.sha256("\n".join(v).encode()).hexdigest() for k, v in mended.items()}
    report, turns = repair.repair_conversations(frame.limit(0), "conv", "turn", "role", "text")
    assert report.collect() == turns.collect() == repair.digests(turns).collect() == []


def test_pieces_fill_sequences_without_gaps(spark):
    from tokenizers import Tokenizer

    rng = np.random.default_rng(2)
    texts = ["word " * int(n) for n in rng.integers(0, 900, 300)] + [None, "", "one more " * 5000, "a  b\n\n c <|endoftext|> d"]
    rows = [(i, t, 0) for i, t in enumerate(texts)] + [(None, "again", 0), (0, texts[0], 0)]
    frame = spark.createDataFrame(rows, "id int, text string, offset int").repartition(3)
    packed = packing.pack(frame, "id", "text", TOKENIZER).collect()
    encoder = Tokenizer.from_file(TOKENIZER)
    wanted = Counter((i, tuple(encoder.encode(t or "", add_special_tokens=False).ids) + (2,)) for i, t, _ in rows)
    parts = {}
    for r in packed:
        parts.setdefault(r.doc, {})[r.start] = tuple(np.frombuffer(r.ids, "<u4").tolist())
    assert {(doc, sum((ids for _, ids in sorted(found.items())), ())) for doc, found in parts.items()} == set(wanted)
    assert sum(r.length for r in packed) == sum(len(ids) * n for (_, ids), n in wanted.items())
    assert all(r.length == packing.SEQUENCE for r in packed if r.piece > 0)
    sequences = {}
    for r in sorted(packed, key=lambda r: r.offset):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= packing.SEQUENCE
    assert len(sequences) <= 1.05 * sum(sequences.values()) / packing.SEQUENCE + 1
    assert packing.pack(frame.limit(0), "id", "text", TOKENIZER).collect() == []


def test_the_fullest_sequence_closes_first():
    bins = packing.OpenSequences(size=10, limit=2)
    assert [bins.place(n) for n in (9, 7, 5)] == [(0, 0), (1, 0), (2, 0)]
    # The first had the least room when the third opened, so it takes no more.
    assert [bins.place(n) for n in (1, 5, 2)] == [(1, 7), (2, 5), (1, 8)]
