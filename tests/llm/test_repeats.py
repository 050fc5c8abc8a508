"""Repeated strings against a brute-force version, on made-up texts."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm import repeats


def brute(rows, least):
    held = {}
    for doc, text in rows:
        raw = (text or "").encode()
        for i in range(len(raw) - least + 1):
            s = raw[i : i + least]
            held[s] = min(held.get(s, doc), doc)
    out = {}
    for doc, text in rows:
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for i in range(len(raw) - least + 1):
            if held[raw[i : i + least]] < doc:
                gone[i : i + least] = b"\1" * least
        spans = sum(1 for i, g in enumerate(gone) if g and (i == 0 or not gone[i - 1]))
        kept = bytes(b for b, g in zip(raw, gone) if not g)
        out[doc] = (len(raw), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return out


def test_matches_brute_force(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("aeé nrt", k=rng.randint(2, 7)))
    passages = [" ".join(word() for _ in range(rng.randint(8, 40))) for _ in range(12)]
    rows = [(0, None), (1, ""), (2, "-" * 900), (3, "x" + "-" * 700), (4, "ab" * 300), (5, "ab" * 26), (6, "short")]
    for doc in range(7, 90):
        parts = [rng.choice(passages) if rng.random() < 0.5 else " ".join(word() for _ in range(12)) for _ in range(rng.randint(1, 6))]
        text = "|".join(parts)
        if rng.random() < 0.5:
            cut = rng.randrange(len(text))
            text = text[:cut] + "#" + text[cut + 1 :]
        rows.append((doc, text))
    rng.shuffle(rows)
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, _doc string").repartition(4)
    expected = brute(rows, 50)
    for crowd in (256, 1):  # with 1, anchors found in two batches or more are split into single strings
        found = repeats.drop_repeats(docs, crowd=crowd).drop("kept").collect()
        assert {r[0]: tuple(r[1:]) for r in found} == expected


def test_a_widely_shared_passage_spreads_over_tasks(spark):
    """Made-up texts that all hold one passage, with different words around it."""
    rows = [(i, f"{i * 7919:012d} the same opening words of a notice that everybody copies into each page {i * 104729:012d}") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(8)
    raw = docs.select("doc_id", docs.text.cast("binary").alias("text"))
    cells = {}
    for crowd in (256, 1):
        filters = repeats._filters(raw, 50, 1 << 25, crowd)
        batches = raw.toArrow().to_batches()
        texts = [r for b in repeats._texts(batches, 50, filters, 64, ["first", "last", "cell", "text"]) for r in b.to_pylist()]
        sizes = {}
        for r in texts:
            sizes[r["cell"]] = sizes.get(r["cell"], 0) + 1
        cells[crowd] = max(sizes.values()) / len(texts)
    assert cells[1] < 0.1 < cells[256]
    found = repeats.drop_repeats(docs, crowd=1).drop("kept").collect()
    assert {r[0]: tuple(r[1:]) for r in found} == brute(rows, 50)


def test_empty_table(spark):
    assert repeats.drop_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_anchors_use_the_whole_filter():
    """Anchors are smallest hashes; as such they would crowd in the first bits of the filter, and few texts be told apart."""
    anchors = repeats.stretches(random.Random(5).randbytes(40_000), 50)[0]
    counts = np.bincount((anchors >> np.uint64(61)).astype(int), minlength=8)
    assert counts.max() < 1.5 * counts.min()


def test_short_texts_are_hashed_together(monkeypatch):
    """Made-up texts of up to 120 letters, empty ones and one long line of dashes among them."""
    rng = random.Random(8)
    texts = [bytes(rng.choices(b"ab cd", k=rng.choice([0, 20, 49, 50, 51, 120]))) for _ in range(2000)] + [b"-" * 900, b"x" * 30, b""]
    alone = [(i, *row) for i, text in enumerate(texts) for row in zip(*(x.tolist() for x in repeats.stretches(text, 50)[:4]))]
    calls, found, single = [], [], repeats.stretches
    monkeypatch.setattr(repeats, "stretches", lambda *args, **named: calls.append(1) or single(*args, **named))
    for begin, text, ends in repeats._joined(pa.array(texts, pa.binary())):
        anchor, start, end, digest, owner = repeats.stretches(text, 50, ends=ends)
        before = np.append(0, ends)[owner]
        found += zip(*(x.tolist() for x in (owner + begin, anchor, start - before, end - before, digest)))
    assert found == alone
    rows = pa.record_batch({"text": pa.array(texts, pa.binary())})
    calls.clear()
    list(repeats._anchors([rows], 50, 8))
    assert 0 < len(calls) < 20


def test_packs_are_small_and_keep_every_cell():
    """Made-up stretches of common words, as a task sends them."""
    rng = random.Random(6)
    texts = [" ".join(rng.choices(["the", "station", "of", "every", "morning", "answers"], k=12)).encode() for _ in range(4000)]
    rows = pa.record_batch({"first": range(4000), "last": range(4000), "cell": [i * 7 % 24 for i in range(4000)], "text": pa.array(texts, pa.binary())})
    packed = pa.Table.from_batches(repeats._packs([rows, rows.slice(0, 0)], 5, ["pack", "packed"]))
    assert sum(map(len, packed["packed"].to_pylist())) < rows.nbytes / 2
    found = {}
    for pack in packed["pack"].to_pylist():
        for cell in repeats._cells(packed.filter(pc.equal(packed["pack"], pack))["packed"]):
            (number,) = set(cell["cell"].to_pylist())
            assert number not in found
            found[number] = cell["first"].to_pylist()
    assert found == {c: [i for i in range(4000) if i * 7 % 24 == c] for c in range(24)}


def test_equal_prefixes_of_repetitive_texts():
    rng = random.Random(7)
    for size in (1, 2, 60, 500):
        for letters in ("a", "ab", "abcd"):
            raw = "".join(rng.choices(letters, k=size)).encode()
            raw = raw[: size // 2] + raw[: size - size // 2]
            order, group = repeats.equal_prefixes(np.frombuffer(raw, np.uint8), 20)
            prefixes = [(raw * 21)[i : i + 20] for i in order.tolist()]
            assert prefixes == sorted(prefixes) and sorted(order.tolist()) == list(range(size))
            assert group.tolist() == np.cumsum([0, *(a != b for a, b in zip(prefixes, prefixes[1:]))]).tolist()
