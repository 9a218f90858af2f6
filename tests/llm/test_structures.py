"""Conversation tries, edit-sensitive fingerprints and spelling groups against plain versions.

All conversations, texts and words here are made up for these tests.
"""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from millrace.llm import mixing, spelling, tokenfiles, turntrie
from millrace.llm.editsketch import likeness, order_minhash
from millrace.llm.words import texts_of


def plain_trie(conversations):
    """Nodes of the trie, from the definition."""
    members, children, ends = defaultdict(list), defaultdict(set), defaultdict(list)
    for conv, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
            if depth:
                children[turns[: depth - 1]].add(turns[:depth])
        ends[turns].append(conv)
    leaves, saved, rows = {}, {}, Counter()
    for node in sorted(members, key=len, reverse=True):
        size = len(node[-1][1].encode()) if node else 0
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = (len(members[node]) - 1) * size + sum(saved[c] for c in children[node])
        digest = hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest()
        above = members[node[:-1]][0] if node else None
        rows[members[node][0], len(node), above, len(members[node]), len(children[node]), leaves[node], saved[node], digest] += 1
    return rows


@pytest.mark.parametrize("shard_turns", [7, 1 << 20])
def test_trie_equals_plain_version(spark, monkeypatch, shard_turns):
    monkeypatch.setattr(turntrie, "SHARD_TURNS", shard_turns)
    rng = random.Random(5)
    turns = [("user", "hi"), ("user", "héllo"), ("assistant", "yes"), ("assistant", ""), ("", "no")]
    conversations = {c: tuple(rng.choices(turns, [9, 1, 4, 1, 1], k=rng.randint(0, 6))) for c in range(-3, 150)}
    conversations |= {c: (turns[0],) * 30 for c in range(200, 260)}
    rows = [(c, i, role or None, text or None, "x") for c, said in conversations.items() for i, (role, text) in enumerate(said)]
    rows.append((None, 0, "user", "nobody's", "x"))
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, path_a string")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    assert Counter(map(tuple, turntrie.conversation_trie(table, ids).collect())) == plain_trie(conversations)


def test_trie_of_nothing(spark):
    table = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert turntrie.conversation_trie(table).count() == 0


def test_double_array_finds_only_its_children():
    trie = turntrie.DoubleArray()
    first = trie.add(np.zeros(3, np.int64), np.array([0, 5, 4000]))
    second = trie.add(np.repeat(first, 2), np.array([1, 2, 0, 3999, 1, 2]))
    assert len({0, *first, *second}) == 10
    assert list(trie.walk(np.repeat(first, 2), np.array([1, 2, 0, 3999, 1, 2]))) == list(second)
    assert list(trie.walk(np.array([first[0], first[1], 0]), np.array([0, 1, 6]))) == [-1, -1, -1]


def test_fingerprints_follow_edit_distance(spark):
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 9))) for _ in range(500)]
    text, other = (" ".join(rng.choices(words, k=800)) for _ in range(2))
    changed = " ".join("zz" if i % 80 == 0 else w for i, w in enumerate(text.split()))
    half, quarter = len(text) // 2, len(text) // 4
    cases = {"same": text, "changed": changed, "swapped": text[half:] + " " + text[:half], "edited": text[:-quarter] + other[:quarter], "other": other}
    table = spark.createDataFrame([(text, *cases.values())], ["text", *cases])
    got = table.select(*(likeness(order_minhash("text"), order_minhash(c)).alias(c) for c in cases)).first()
    assert got.same == 1 and got.other < 0.1
    # Moving half of a text leaves all its words, but not their order.
    assert 0.75 < got.changed < 1 and 0.35 < got.swapped < 0.75 and 0.2 < got.edited < 0.6


def test_repeated_words_count_in_fingerprints(spark):
    table = spark.createDataFrame([("z " * 900, "z " * 450 + "y " * 450)], "a string, b string")
    assert 0 < table.select(likeness(order_minhash("a"), order_minhash("b"))).first()[0] < 0.7


def test_fingerprints_of_odd_texts(spark):
    table = spark.createDataFrame([(None,), ("",), (" \n",), ("a",), ("a",), ("漢字" * 50,), ("z" * 300_000,)], "text string")
    sizes = [r[0] for r in table.select(F.size(order_minhash("text"))).collect()]
    assert sizes[:3] == [0, 0, 0] and min(sizes[3:]) >= 1
    assert {r[0] for r in table.select(likeness(order_minhash("text"), order_minhash("text"))).collect()} == {1.0}


@pytest.mark.parametrize("tile", [3, 1024])
def test_spellings_equal_plain_version(spark, monkeypatch, tile):
    monkeypatch.setattr(spelling, "TILE", tile)
    rng = random.Random(7)
    counts = Counter()
    for _ in range(40):
        word = "".join(rng.choices("abé", k=rng.randint(5, 8)))
        counts[word] += rng.randint(3, 40)
        for _ in range(4):
            at = rng.randrange(len(word))
            word = word[:at] + rng.choice(["", "a", "ü", word[at] + "b"]) + word[at + 1 :]
            counts[word] += rng.randint(1, 12)
    counts["long" * 500] += 3
    counts["long" * 499 + "lon"] += 9
    rows = [(w,) for w, n in counts.items() for _ in range(n)] + [(None,), ("",), ("abc",)]

    def one_edit(a, b):
        a, b = sorted((a, b), key=len)
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b, strict=True)) == 1
        return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))

    n = {w: c for w, c in counts.items() if len(w) >= 5 and c >= 3}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    best = {w: min(near[w], key=lambda v: (-n[v], v), default=None) for w in n}
    form = {w: b if b and n[b] >= 2 * n[w] else None for w, b in best.items()}

    def root(word):
        while form[word]:
            word = form[word]
        return word

    expected = {(w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}
    table = spark.createDataFrame(rows, "word string")
    assert {tuple(r) for r in spelling.group_spellings(table).collect()} == expected
    assert spelling.group_spellings(table.limit(0)).count() == 0


def test_the_mix_does_not_depend_on_how_rows_are_split(spark, monkeypatch):
    monkeypatch.setattr(mixing, "LEAF_ROWS", 50)
    rng = random.Random(11)
    rows = [(i, rng.choice(["a", "b", None]), rng.randint(0, 90), f"t{i}") for i in range(900)]
    # Missing and repeated ids, equal rows, and rows that differ in their text only.
    rows += [(None, "a", 10, "x")] * 40 + [(7, "b", 10, f"y{i % 3}") for i in range(60)]
    mixes = []
    for splits in (2, 15):
        rng.shuffle(rows)
        table = spark.createDataFrame(rows, "doc_id int, source string, size int, key string").repartition(splits)
        mixes.append(Counter(map(tuple, mixing.mix_sources(table).collect())))
    assert mixes[0] == mixes[1] and sum(mixes[0].values()) == len(rows)
    taken, target = Counter(), {}
    for (_, source, size, _, _, goal, copies), n in mixes[0].items():
        taken[source] += n * size * copies
        target[source] = goal
    assert all(abs(taken[s] - target[s]) <= 90 for s in target)


def test_words_are_encoded_as_the_library_encodes_texts():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    assert tokenfiles.splits_at_white_space(definition)
    tokenizer, rng = tokenfiles._tokenizer(definition), random.Random(2)
    signs = "aB1 .,'\"\n\t\r\v  ́İΣéß漢😀-_‍ \x1c\x85'sdmtllrv"
    texts = ["".join(rng.choices(signs, k=rng.randint(0, 40))) for _ in range(3000)] + [None, "a<|endoftext|> b", "<|ENDOFTEXT|>."]
    ids, first = tokenfiles.encode_words(texts_of(pa.array(texts, pa.string())), tokenizer, 2)
    for text, low, high in zip(texts, first[:-1], first[1:], strict=True):
        assert list(ids[low:high]) == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
