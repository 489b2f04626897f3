"""Manifests against trees built one digest at a time, on rows made up for the test."""

from __future__ import annotations

import hashlib

import pytest

from tessera.llm.merkle import verify_rows

KINDS = "id long, part string, text string, changed string, proof string, digest string"


def _sha(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def _leaf(*values) -> str:
    return _sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def _tree(digests: list[str]) -> tuple[str, list[list[tuple[list[str], list[str]]]]]:
    """The top and, for each leaf, its siblings to the left and right on every level."""
    paths, covered = [[] for _ in digests], [[i] for i in range(len(digests))]
    while len(digests) > 1:
        above, over = [], []
        for a in range(0, len(digests), 8):
            run = digests[a:a + 8]
            for k in range(len(run)):
                for leaf in covered[a + k]:
                    paths[leaf].append((run[:k], run[k + 1:]))
            above.append(_sha(*run))
            over.append([leaf for c in covered[a:a + 8] for leaf in c])
        digests, covered = above, over
    return digests[0], paths


def _expected(rows: list[tuple]) -> list[tuple]:
    groups: dict[str | None, list[tuple]] = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    for own in groups.values():
        own.sort(key=lambda r: (r[0] is not None, r[0] or 0, _leaf(*r[:3])))
    trees = {name: _tree([_leaf(*r[:3]) for r in groups[name]]) for name in names}
    root, up = _tree([trees[name][0] for name in names])
    found = []
    for name, above in zip(names, up):
        for row, path in zip(groups[name], trees[name][1]):
            now = _leaf(row[0], row[1], row[3])
            for left, right in path + above:
                now = _sha(*left, now, *right)
            siblings = [d for left, right in path + above for d in left + right]
            found.append((row[0], _leaf(*row[:3]), trees[name][0], root, _sha(*siblings), now, now == root))
    return sorted(found, key=repr)


@pytest.mark.parametrize("rows", [
    [(1, "a", "alone", "alone", None, None)],
    [(i, "a", f"text {i}", f"text {i}" if i % 3 else "other", "p", "d") for i in range(130)]  # more than two levels
    + [(i, f"group {i % 11}", "Ü", "Ü", None, "d") for i in range(200, 230)]  # more groups than a node takes
    + [(300, None, None, None, None, None), (301, None, "", None, None, None), (None, "a", "no key", "no key", None, None)]
    + [(5, "a", "text 5", "text 5", "p", "d")] * 9  # repeated rows
    + [(400, "Z", "long " * 50_000, "long " * 50_000, None, None)],
], ids=["one row", "odd rows"])
def test_against_a_tree_built_row_by_row(spark, rows):
    found = verify_rows(spark.createDataFrame(rows, KINDS), ["id", "part", "text"], "id", "part", {"text": "changed"})
    assert sorted([tuple(r) for r in found.collect()], key=repr) == _expected(rows)


def test_no_rows(spark):
    assert verify_rows(spark.createDataFrame([], KINDS), ["id", "text"], "id", "part", {}).count() == 0
