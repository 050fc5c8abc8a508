"""Vector codes against rounds that compare every part with every entry."""

import hashlib

import numpy as np

from tallyhouse.llm import vector_codes as vc

SCHEMA = "vec_id long, embedding array<float>, label int"


def plain_codes(rows, parts=4, entries=256, rounds=4):
    rows = sorted((r for r in rows if r[1] and all(x is not None and np.isfinite(x) for x in r[1])), key=lambda r: r[0])
    values = np.floor(np.array([r[1] for r in rows], np.float32).astype(np.float64) * 1024).astype(np.int64)
    cut = np.split(values, parts, axis=1)
    books = [c[:entries].copy() for c in cut]
    for turn in range(rounds + 1):
        squares = [((c[:, None, :] - b[None]) ** 2).sum(axis=2) for c, b in zip(cut, books)]
        best = [s.argmin(axis=1) for s in squares]
        if turn < rounds:
            for c, b, k in zip(cut, books, best):
                for entry in set(k.tolist()):
                    b[entry] = c[k == entry].sum(axis=0) // (k == entry).sum()
    errors = sum(s.min(axis=1) for s in squares)
    totals = {}
    for r, e in zip(rows, errors):
        totals[r[2]] = totals.get(r[2], 0) + int(e)
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    return {r[0]: ("".join(f"{k[i]:02x}" for k in best), int(errors[i]), totals[r[2]], digest) for i, r in enumerate(rows)}


def report(df):
    return {r.vec_id: (r.code, r.error, r.label_error, r.codebooks_sha256) for r in vc.code_report(df).collect()}


def test_codes_match_plain_rounds(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 16)) * 0.3
    rows = [(i, (centres[i % 12] + rng.normal(size=16) * 0.02).tolist(), i % 3 if i % 7 else None) for i in range(3000)]
    rows += [(5000 + i, rows[1][1], 1) for i in range(700)]  # many copies of one vector
    rows += [(9000, None, 1), (9001, [None] * 16, 2), (9002, [float("nan")] * 16, 0), (9003, [], 0), (9004, [0.0] * 16, None), (9005, [90000.0] * 16, 2)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    assert report(df) == plain_codes(rows)


def test_few_vectors_and_none(spark):
    rows = [(3, [0.5, -0.5, 0.25, 1.0], None), (1, [0.5, -0.5, 0.25, 1.0], None), (2, [-0.001, 0.0, 0.0, 0.0], 4)]
    df = spark.createDataFrame(rows, SCHEMA)
    assert report(df) == plain_codes(rows)
    assert report(df.where("false")) == {}
    assert vc.code_report(df.where("false")).columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]


def test_subtrees_are_settled_whole():
    rng = np.random.default_rng(6)
    centres = rng.integers(-1000, 1000, size=(8, 4))
    points = centres[rng.integers(0, 8, 2000)] + rng.integers(-9, 10, size=(2000, 4))
    tree = vc.grow_tree(points)
    steps = [np.column_stack(s) for s in vc.settle(points[tree["order"]], tree, centres)]
    stretches = np.concatenate(steps)
    assert (stretches[:, 1] - stretches[:, 0]).sum() == 2000 and len(stretches) < 40
    chosen = np.empty(2000, int)
    for first, last, entry in stretches:
        chosen[tree["order"][first:last]] = entry
    assert (chosen == ((points[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)).all()
