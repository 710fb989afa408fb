"""The prefix trie against a dictionary of prefixes, on chat turns made up for the test."""

import random
from collections import Counter, defaultdict
from hashlib import sha256

import pytest

from murmur.llm import conversation_trie, queries

TURNS = "conv_id long, turn int, role string, text string, n_convs string, keys string"


def brute_force(conversations):
    """Nodes of {conv_id: [(role, text), ...]} as tuples."""
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv_id)
    leaf = {p: 1 for p in members}
    children, saved = Counter(), {p: (len(m) - 1) * len(p[-1][1]) if p else 0 for p, m in members.items()}
    for p in members:
        if p:
            children[p[:-1]] += 1
            leaf[p[:-1]] = 0
    leaves, total = Counter(), Counter()
    for p in members:
        for d in range(len(p) + 1):
            leaves[p[:d]] += leaf[p]
            total[p[:d]] += saved[p]
    ends = {p: ",".join(str(c) for c in sorted(m) if len(conversations[c]) == len(p)) for p, m in members.items()}
    return Counter((min(m), len(p), min(members[p[:-1]]) if p else None, len(m), children[p], leaves[p], total[p],
                    sha256(ends[p].encode()).hexdigest()) for p, m in members.items())


@pytest.fixture(scope="module")
def chats():
    rng = random.Random(7)
    said = [("user", "hi"), ("assistant", "hello ünï"), ("user", ""), ("", "x"), ("user", "long " * 50), ("a", "b:c"), ("a:b", "c")]
    out = {i: rng.choices(said, k=rng.choice([1, 2, 3, 3, 6])) for i in range(-3, 240)}
    return out | {300 + i: list(out[5]) for i in range(40)} | {400: [said[0]] * 150, 401: [said[0]] * 149, 500: [], 501: []}


@pytest.mark.parametrize("shard_turns", [1_000_000, 60])
def test_trie_has_every_prefix(spark, chats, monkeypatch, shard_turns):
    rows = [(c, i if i else None, r or None, t or None, "x", "y") for c, turns in chats.items() for i, (r, t) in enumerate(turns)]
    turns = spark.createDataFrame(rows + [(None, 1, "user", "lost", "x", "y")], TURNS).repartition(5)
    ids = spark.createDataFrame([(c,) for c in [*chats, 500, None]], "conv_id long")
    whole = conversation_trie.prefix_trie
    monkeypatch.setattr(conversation_trie, "prefix_trie", lambda rows: whole(rows, shard_turns=shard_turns))
    got = Counter(tuple(r) for r in queries.trie_of_conversations(turns, ids).collect())
    assert got == brute_force(chats)


def test_no_conversations_give_no_nodes(spark):
    turns = spark.createDataFrame([], TURNS)
    assert conversation_trie.prefix_trie(conversation_trie.encode_conversations(turns)).count() == 0
