"""Shared beginnings against a plain count of all of them. All turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from tessera.llm import conversation_trie
from tessera.llm.conversation_trie import prefix_trie

KINDS = "conv_id long, turn int, role string, text string, depth string"


def _expected(told: dict[int, tuple]) -> list[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv, turns in told.items():
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append(conv)
    children = {start: [s for s in members if s and s[:-1] == start] for start in members}
    leaves, saved = {}, {}
    for start in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", start[-1][1])) if start else 0
        leaves[start] = sum(leaves[s] for s in children[start]) or 1
        saved[start] = (len(members[start]) - 1) * words + sum(saved[s] for s in children[start])
    ends = lambda start: ",".join(str(c) for c in sorted(members[start]) if len(told[c]) == len(start))
    return sorted([(min(own), len(start), min(members[start[:-1]]) if start else None, len(own), len(children[start]), leaves[start], saved[start],
                    hashlib.sha256(ends(start).encode()).hexdigest()) for start, own in members.items()], key=repr)


def _conversations() -> dict[int, tuple]:
    draw = random.Random(3)
    told = {c: tuple((draw.choice(["user", "assistant"]), draw.choice(["yes", "no no", "Ünd so\tweiter", ""])) for _ in range(draw.randrange(6)))
            for c in range(150)}
    told |= {c: (("user", "hello there"), ("assistant", "hello")) for c in range(1000, 1080)}  # copies of one conversation
    return told | {-7: (("user", "word " * 50_000),), 5000: tuple(("user", f"turn {i}") for i in range(300))}


@pytest.mark.parametrize("turns_in_shard", [1_000_000, 40])
def test_against_a_plain_count(spark, monkeypatch, turns_in_shard):
    monkeypatch.setattr(conversation_trie, "SHARD_TURNS", turns_in_shard)
    told = _conversations()
    # An empty role or text stands for null as well, and the first turn has no number.
    rows = [(c, i or None, role, text or None, "x") for c, turns in told.items() for i, (role, text) in enumerate(turns)] + [(None, 1, "user", "lost", None)]
    ids = spark.createDataFrame([(c,) for c in told], "conv_id long")
    found = prefix_trie(spark.createDataFrame(rows, KINDS), ids).collect()
    assert sorted([tuple(r) for r in found], key=repr) == _expected(told)


def test_repeated_rows_are_turns_and_no_rows_give_none(spark):
    rows = [(1, 0, "user", "a b", None)] * 2 + [(2, 0, "user", "a b", None)]
    found = prefix_trie(spark.createDataFrame(rows, KINDS)).collect()
    assert sorted((r.depth, r.n_convs, r.saved_tokens) for r in found) == [(0, 2, 2), (1, 2, 2), (2, 1, 0)]
    assert prefix_trie(spark.createDataFrame([], KINDS)).count() == 0
