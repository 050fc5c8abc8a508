"""The manifest against trees built node by node in plain Python."""

import zlib
from hashlib import sha256

import pytest

from tallyhouse.llm import manifest as m

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, note string"


def H(text):
    return sha256(text.encode()).hexdigest()


def grow(nodes):
    """(root, siblings of each node level by level as lists of (before, after))."""
    where, steps = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for i, w in enumerate(where):
            a = w - w % 16
            steps[i].append(("".join(nodes[a:w]), "".join(nodes[w + 1 : a + 16])))
            where[i] = w // 16
        nodes = [H("".join(nodes[a : a + 16])) for a in range(0, len(nodes), 16)]
    return nodes[0], steps


def plain_manifest(rows):
    def leaf(r, text):
        return H("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (r[0], r[3], r[2], r[4], text)))

    sources = sorted({r[3] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for s in sources:
        members = sorted((r for r in rows if r[3] == s), key=lambda r: r[0])
        trees[s] = members, grow([leaf(r, r[1]) for r in members])
    root, above = grow([trees[s][1][0] for s in sources])
    out = {}
    for s, up in zip(sources, above):
        members, (subroot, steps) = trees[s]
        for r, way in zip(members, steps):
            way = way + up
            text = r[1]
            if text is not None and zlib.crc32(str(r[0]).encode()) % 5 == 0:
                text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
            node = leaf(r, text)
            for b, a in way:
                node = H(b + node + a)
            out[r[0]] = (leaf(r, r[1]), subroot, root, H("".join(b + a for b, a in way)), node, node == root)
    return out


def report(df):
    return {r.doc_id: tuple(r[1:]) for r in m.document_manifest(df).collect()}


@pytest.mark.parametrize("sizes", [{"a": 4097 + 16, None: 1, "": 17, "é": 3, "B": 260}, {"only": 1}, {f"host{i:02}": 1 + i % 3 for i in range(40)}])
def test_manifest_matches_plain_trees(spark, sizes):
    rows, number = [], 0
    for source, count in sizes.items():
        for _ in range(count):
            number += 7
            text = [None, "", f"Ünït {number} END", f"plain {number}"][number % 4]
            rows.append((number, text, [None, "en"][number % 2], source, number if number % 3 else None, "extra"))
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    assert report(df) == plain_manifest(rows)


def test_no_documents(spark):
    result = m.document_manifest(spark.createDataFrame([], SCHEMA))
    assert result.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"] and result.count() == 0


@pytest.mark.parametrize("leaves", [1, 2, 16, 17, 255, 256, 257, 300, 4096])
def test_positions_follow_from_subtree_sizes(leaves):
    nodes = [H(str(i)) for i in range(leaves)]
    for top in {m.height(leaves), m.LEVELS}:
        log = m.append_log(nodes, top)
        level = nodes
        for depth in range(top + 1):
            assert [log[m.position(depth, i, leaves, top)] for i in range(len(level))] == level
            level = [H("".join(level[a : a + 16])) for a in range(0, len(level), 16)]
