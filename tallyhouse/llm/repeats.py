"""Exact removal of byte strings that an earlier document holds, by interval expansion on a Burrows-Wheeler transform.

Every string of ``least`` bytes contains a smallest k-gram hash, its anchor, so
equal strings have equal anchors.  Neighbouring strings with one anchor travel
together as one stretch of text, and stretches meet by anchor, equal ones merged
before they leave a task, which packs and compresses them.  There a transform
of their text is built and all intervals are extended backward one byte at a time:
step n finds the common prefixes of length n, and the search stops at ``least``.
What still shares an interval then is equal.
"""

from __future__ import annotations

import hashlib
import itertools
import zlib
from collections import deque
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.common import keyed_schema, map_arrow, saved
from tallyhouse.llm.words import FACTOR, INVERSE, mix, powers

GRAM = 18
#: A stretch holds at most so many strings; longer ones (a line of dashes) are cut.
LONGEST = 256
#: The filter of shared anchors has a bit for every two to four bytes of text, 2**29 (64 MB) at most, and that of crowded ones
#: 2**24: fuller ones let more stretches pass, or cut more of them up.  They are built in parts by the leading bits of the anchors.
LEAST_SHARED_BITS, MOST_SHARED_BITS, CROWDED_BITS = 20, 29, 24
LEAST_PART_BITS, MOST_PART_BITS = 8, 16
#: An anchor found in more batches than this is crowded: its strings travel one by one, dealt out by their own hash.
CROWD = 256
#: Short texts are hashed together, so many bytes at a time: more would leave the processor's cache.
JOINED = 1 << 15
#: A task sends the stretches that it found, equal ones once, whenever it has so many.
MERGED = 200_000
#: Anchors are dealt out in cells of well below a megabyte of text, one for each 512 KB of input, and cells travel in packs: one
#: for each 4 MB of input, but no more than so many, as small packs compress badly.
CELL_BYTES, PACK_BYTES, MOST_PACKS = 1 << 19, 1 << 22, 1024


def _prefix_sums(raw: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(raw) + 1, np.uint64)
    # The zeroth power is left out: a byte multiplied by one would hardly change the leading bits, which decide the smallest hash.
    np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * powers(FACTOR, len(raw) + 1)[1:], out=sums[1:])
    return sums


def _opened(filters: tuple[bytes, bytes]) -> list[np.ndarray]:
    return [np.frombuffer(zlib.decompress(f), np.uint8) for f in filters]


def _marked(bits: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    slot = (anchors >> np.uint64(65 - (8 * len(bits)).bit_length())).astype(np.int64)
    return (bits[slot >> 3] >> (slot & 7).astype(np.uint8) & 1).astype(bool)


def _joined(texts: pa.Array) -> Iterator[tuple[int, bytes, np.ndarray]]:
    """``texts`` in runs of about ``JOINED`` bytes: (number of the first text, the joined texts, where each of them ends)."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    run = np.cumsum(sizes) // JOINED
    begins = [0, *(np.flatnonzero(run[1:] != run[:-1]) + 1).tolist(), len(sizes)]
    for begin, end in itertools.pairwise(begins):
        yield begin, b"".join(t or b"" for t in texts[begin:end].to_pylist()), np.cumsum(sizes[begin:end])


def stretches(text: bytes, least: int, crowded: np.ndarray | None = None, ends: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """(anchor, start, end, hash, number of the text) of the stretches that hold all strings of ``least`` bytes in ``text``.

    ``text`` may be several texts in a row that end at ``ends``; no stretch crosses an end.  Where the filter ``crowded``
    marks the anchor, every string is a stretch of its own.
    """
    raw = np.frombuffer(text, np.uint8)
    if len(raw) < least:
        return (np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64))
    ends = np.array([len(raw)]) if ends is None else ends
    back = powers(INVERSE, len(raw))
    sums = _prefix_sums(raw)
    low = (sums[GRAM:] - sums[:-GRAM]) * back[: len(raw) - GRAM + 1]
    width, covered = least - GRAM + 1, 1
    while covered < width:  # smallest hash of each window, by doubling
        step = min(covered, width - covered)
        low = np.minimum(low[:-step], low[step:])
        covered += step
    split = np.zeros(len(raw) + 1, bool)
    np.not_equal(low[1:], low[:-1], out=split[1 : len(low)])
    begins = np.append(0, ends[:-1])
    beyond = np.maximum(ends - least + 1, begins)  # the first place of each text where no string starts any more
    split[begins] = split[beyond] = split[-1] = True
    starts = np.flatnonzero(split)
    starts, stops = starts[:-1], starts[1:]
    owner = np.searchsorted(ends, starts, "right")
    inside = starts < beyond[owner]
    starts, stops, owner = starts[inside], stops[inside], owner[inside]
    # Smallest hashes lie close to zero; mixed, they spread over the whole range.
    anchor = mix(low[starts])
    steps = np.full(len(starts), LONGEST) if crowded is None else np.where(_marked(crowded, anchor), 1, LONGEST)
    pieces = (stops - starts + steps - 1) // steps
    if len(pieces) and pieces.max() > 1:
        nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        anchor, starts, stops, owner, steps = (np.repeat(x, pieces) for x in (anchor, starts, stops, owner, steps))
        starts = starts + nth * steps
        stops = np.minimum(stops, starts + steps)
    stops = stops + (least - 1)
    return anchor, starts, stops, mix((sums[stops] - sums[starts]) * back[starts]), owner


def _anchors(batches, least, part_bits):
    """Per part of the hash range, the anchors of a batch: once, or twice if several documents have them."""
    for batch in batches:
        found, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for begin, text, ends in _joined(batch.column(0)):
            anchor, *_, owner = stretches(text, least, ends=ends)
            found.append(anchor)
            owners.append(owner + begin)
        found, owners = np.concatenate(found), np.concatenate(owners)
        order = np.argsort(found)
        found, owners = found[order], owners[order]
        begins = np.flatnonzero(np.append(True, found[1:] != found[:-1])[: len(found)])
        if len(begins):
            several = np.minimum.reduceat(owners, begins) != np.maximum.reduceat(owners, begins)
            found = np.repeat(found[begins], several + 1)
        parts, begins = np.unique(found >> np.uint64(64 - part_bits), return_index=True)
        rest = (found << np.uint64(part_bits) >> np.uint64(32)).astype("<u4")
        blobs = [p.tobytes() for p in np.split(rest, begins[1:])] if len(parts) else []
        yield pa.RecordBatch.from_arrays([pa.array(parts.astype(np.int32)), pa.array(blobs, pa.binary())], names=["part", "anchors"])


def _shared(table: pa.Table, part_bits: int, shared_bits: int, crowd: int) -> pa.Table:
    values, counts = np.unique(np.frombuffer(b"".join(table["anchors"].to_pylist()), "<u4"), return_counts=True)
    filters = {}
    for name, size, least in (("shared", shared_bits, 1), ("crowded", CROWDED_BITS, 2 * crowd)):
        bits = np.zeros(1 << (size - part_bits), np.uint8)
        bits[values[counts > least] >> np.uint32(32 - size + part_bits)] = 1
        filters[name] = pa.array([np.packbits(bits, bitorder="little").tobytes()], pa.binary())
    return pa.table({"part": table["part"][:1], **filters})


def _places(batches, least, filters, names):
    """Places of the stretches whose anchor several documents may have."""
    filters = _opened(filters)
    for batch in batches:
        ids, starts, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
        for begin, text, ends in _joined(batch.column(1)):
            anchor, start, _, digest, owner = stretches(text, least, filters[1], ends)
            may = np.flatnonzero(_marked(filters[0], anchor))
            owner = owner[may]
            ids.append(owner + begin)
            starts.append(start[may] - np.append(0, ends)[owner])
            hashes.append(digest[may])
        owner = batch.column(0).take(pa.array(np.concatenate(ids)))
        yield pa.RecordBatch.from_arrays([owner, pa.array(np.concatenate(hashes).view(np.int64)), pa.array(np.concatenate(starts).astype(np.int64))], names=names)


def _texts(batches, least, filters, cells, names):
    """Texts of these stretches, dealt to ``cells`` by anchor, with the first and last of the documents at hand that hold them."""
    filters = _opened(filters)
    first, last, cell = {}, {}, {}

    def send():
        columns = [pa.array(list(held.values()), pa.int64()) for held in (first, last, cell)]
        batch = pa.RecordBatch.from_arrays([*columns, pa.array(list(first), pa.binary())], names=names)
        for held in (first, last, cell):
            held.clear()
        return batch

    for batch in batches:
        batch = batch.take(pc.sort_indices(batch.column(0), sort_keys=[("", "descending")]))  # smaller documents replace larger ones
        owners = batch.column(0).to_numpy()
        for begin, text, ends in _joined(batch.column(1)):
            anchor, start, end, digest, owner = stretches(text, least, filters[1], ends)
            may = np.flatnonzero(_marked(filters[0], anchor))
            anchor, digest, held = anchor[may], digest[may], owners[owner[may] + begin].tolist()
            dealt = mix(np.where(_marked(filters[1], anchor), digest, anchor)) % np.uint64(cells)
            own = [text[s:e] for s, e in zip(start[may].tolist(), end[may].tolist())]
            first.update(zip(own, held))
            deque(map(last.setdefault, own, held), maxlen=0)
            cell.update(zip(own, dealt.tolist()))
            if len(first) > MERGED:
                yield send()
        yield send()


def _packs(batches, packs, names):
    """The rows of ``batches`` by pack, each pack of a batch compressed as one value; a cell stays in one pack."""
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    for batch in batches:
        pack = batch.column("cell").to_numpy() % packs
        order = np.argsort(pack, kind="stable")
        batch, (found, begins) = batch.take(pa.array(order)), np.unique(pack[order], return_index=True)
        packed = []
        for begin, end in itertools.pairwise([*begins.tolist(), len(pack)]):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
                writer.write_batch(batch.slice(begin, end - begin))
            packed.append(sink.getvalue().to_pybytes())
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64()), pa.array(packed, pa.binary())], names=names)


def _cells(packed: pa.ChunkedArray) -> Iterator[pa.Table]:
    """The rows of each cell in these packs."""
    rows = pa.concat_tables(pa.ipc.open_stream(p.as_buffer()).read_all() for p in packed)
    cell = rows["cell"].to_numpy()
    order = np.argsort(cell, kind="stable")
    begins = np.unique(cell[order], return_index=True)[1]
    for begin, end in itertools.pairwise([*begins.tolist(), len(cell)]):
        yield rows.take(pa.array(order[begin:end]))


def _in_company(split: np.ndarray) -> np.ndarray:
    """Places in intervals of several suffixes; ``split`` marks the first place of every interval."""
    return np.flatnonzero(~(split & np.append(split[1:], True)))


def _suffix_order(text: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the cyclic ``text`` sorted by their next ``least`` bytes or more, and where the next eight bytes change.

    Each pass joins as many ranks as fit a number, and sorts only the suffixes that are still equal to others.
    """
    # Eight bytes fit a number, and one starts at every byte.
    rank, size = np.ndarray(len(text), ">u8", np.resize(text, len(text) + 7), strides=(1,)).astype(np.uint64), 8
    order = np.argsort(rank)
    ahead = rank[order]
    split = np.append(True, ahead[1:] != ahead[:-1])
    eight = split.copy()
    rank[order] = np.maximum.accumulate(np.where(split, np.arange(len(text)), 0))  # the first place of equal ones
    bits = len(text).bit_length()
    while size < least:
        places = _in_company(split)
        equal = order[places]
        joined = rank[equal]
        for k in range(1, 64 // bits):
            joined = (joined << np.uint64(bits)) | rank.take(equal + k * size, mode="wrap")
        by = np.argsort(joined)
        equal, joined = equal[by], joined[by]
        order[places] = equal
        split[places[1:]] |= joined[1:] != joined[:-1]
        rank[equal] = np.maximum.accumulate(np.where(split[places], places, 0))
        size *= 64 // bits
    return order, eight


def equal_prefixes(text: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """(order, group): suffix order of the cyclic ``text`` and, in that order, the group of equal ``least``-byte prefixes.

    Breadth-first interval expansion: intervals of suffixes with a common prefix of length n are split by the byte
    before them and carried to its place, which gives the intervals of length n + 1 and so all common prefixes of
    length n, in increasing order of n.  Sorting gives those of length eight, the first; ``least`` may not be smaller.
    Suffixes that are alone in their interval stay so, and are left out whenever they are the majority.
    """
    order, split = _suffix_order(text, least)
    transform = text[order - 1]  # the byte before each suffix
    source = np.argsort(transform, kind="stable")  # for every place, the suffix that a step back leads from
    places, group, whole, apart = np.arange(len(text)), np.cumsum(split, dtype=np.int32), np.ones(len(text), bool), split
    for length in range(8, least + 1):
        if length > 8:
            carried = group[source]
            split = apart.copy()
            split[1:] |= carried[1:] != carried[:-1]
            group = np.cumsum(split, dtype=np.int32)
        alone = np.count_nonzero(split[:-1] & split[1:]) + np.count_nonzero(split[-1:])
        if 2 * alone > len(split):
            left = _in_company(split)
            moved = np.full(len(split), -1)
            moved[left] = np.arange(len(left))
            source = moved[source[left]]
            gone = source < 0  # a step back from a suffix that was alone
            apart = split[left] | gone
            apart[1:] |= gone[:-1]
            places, group, split = places[left], group[left], split[left]
        if not len(places):
            break
    whole[places] = split
    return order, np.cumsum(whole, dtype=np.int32) - 1


def _first_documents(table: pa.Table, least: int) -> pa.Table:
    """For every stretch, runs of its strings by the smallest document that holds them: (hash, since, until, first).

    Runs that no later document has in the same stretch are left out.
    """
    table = table.group_by("text").aggregate([("first", "min"), ("last", "max")])  # equal ones of different tasks
    texts, owners, last = table["text"].to_pylist(), table["first_min"].to_numpy(), table["last_max"].to_numpy()
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    begins = np.cumsum(sizes) - sizes
    raw = np.frombuffer(b"".join(texts), np.uint8)
    order, group = equal_prefixes(raw, least)
    interval = np.empty(len(raw), np.int32)
    interval[order] = group
    counts = sizes - least + 1  # strings that end inside their stretch
    member = np.repeat(np.arange(len(texts)), counts)
    within = np.arange(len(member)) - np.repeat(np.cumsum(counts) - counts, counts)
    interval = interval[begins[member] + within]
    smallest = np.full(len(raw), np.iinfo(np.int64).max)
    np.minimum.at(smallest, interval, owners[member])
    first = smallest[interval]
    runs = np.flatnonzero(np.r_[True, (member[1:] != member[:-1]) | (first[1:] != first[:-1])])
    until = np.r_[runs[1:], len(member)] - 1
    later = first[runs] < last[member[runs]]  # runs that a later document loses
    runs, until = runs[later], until[later]
    sums = _prefix_sums(raw)
    hashes = mix((sums[begins + sizes] - sums[begins]) * powers(INVERSE, len(raw))[begins]).view(np.int64)
    return pa.table({"hash": hashes[member[runs]], "since": within[runs], "until": within[until] + least, "first": first[runs]})


def _cut(batches, names):
    for batch in batches:
        rows = []
        for text, covers in zip(batch.column(1), batch.column(2)):
            text, spans = text.as_py() or b"", []
            for span in sorted(zip(*[iter(covers.as_py() or ())] * 2)):
                if spans and span[0] <= spans[-1][1]:
                    spans[-1][1] = max(spans[-1][1], span[1])
                else:
                    spans.append(list(span))
            kept = b"".join(text[s:e] for s, e in zip([0, *(x[1] for x in spans)], [*(x[0] for x in spans), len(text)]))
            rows.append((len(text), len(text) - len(kept), len(spans), hashlib.sha256(kept).hexdigest(), kept))
        columns = zip(*rows) if rows else [[]] * 5
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds))], names=names)


def _filters(source: DataFrame, least: int, size: int, crowd: int) -> tuple[bytes, ...]:
    """The filters of anchors that several documents have, and of crowded ones, compressed."""
    # Anchors take about a quarter of the text; a part should hold no more than some 64 MB of them.
    part_bits = min(max(LEAST_PART_BITS, (size >> 28).bit_length()), MOST_PART_BITS)
    anchors = map_arrow(source.select("text"), partial(_anchors, least=least, part_bits=part_bits), "part int, anchors binary")

    shared_bits = min(max(LEAST_SHARED_BITS, size.bit_length() - 2), MOST_SHARED_BITS)

    def shared(table: pa.Table) -> pa.Table:
        return _shared(table, part_bits, shared_bits, crowd)

    filters = [np.zeros(1 << (bits - 3), np.uint8) for bits in (shared_bits, CROWDED_BITS)]
    for part, *found in anchors.groupBy("part").applyInArrow(shared, "part int, shared binary, crowded binary").toLocalIterator():
        for whole, bits in zip(filters, found):
            whole[part * len(bits) : (part + 1) * len(bits)] = np.frombuffer(bits, np.uint8)
    return tuple(zlib.compress(f.tobytes(), 1) for f in filters)


def drop_repeats(docs: DataFrame, least: int = 50, crowd: int = CROWD) -> DataFrame:
    """Rows (doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept) for every row of ``docs``.

    Removed is each byte under a string of ``least`` bytes that also starts in a document with a smaller doc_id, as
    judged on the whole input; ``n_spans`` counts the removed runs, ``kept`` are the bytes left.  Null texts count as
    empty.  Rows that repeat a doc_id count as one document that holds all their texts; doc_id must be a 64-bit number.
    """
    source = docs.select("doc_id", F.coalesce(F.col("text").cast("string").cast("binary"), F.lit(b"")).alias("text"))
    named = source.where("doc_id is not null")
    size = source.agg(F.sum(F.length("text"))).first()[0] or 0
    filters = _filters(named, least, size, crowd)

    def expand(table: pa.Table) -> pa.Table:
        return pa.concat_tables(_first_documents(cell, least) for cell in _cells(table["packed"]))

    find = partial(_texts, least=least, filters=filters, cells=size // CELL_BYTES + 1, names=["first", "last", "cell", "text"])
    packs = min(size // PACK_BYTES + 1, MOST_PACKS)
    texts = map_arrow(named, lambda batches: _packs(find(batches), packs, ["pack", "packed"]), "pack long, packed binary")
    found = saved(texts.groupBy("pack").applyInArrow(expand, "hash long, since long, until long, first long"), "repeat-runs")
    schema = keyed_schema(docs, "doc_id", "hash long, start long")
    places = map_arrow(source, partial(_places, least=least, filters=filters, names=schema.names), schema)
    covers = (
        places.join(found, "hash").where("first < doc_id")
        .groupBy(F.col("doc_id").alias("_doc"))
        .agg(F.flatten(F.collect_list(F.array(F.col("start") + F.col("since"), F.col("start") + F.col("until")))).alias("covers"))
    )
    schema = keyed_schema(docs, "doc_id", "n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
    joined = source.join(covers, F.col("doc_id") == F.col("_doc"), "left").select("doc_id", "text", "covers")
    return map_arrow(joined, partial(_cut, names=schema.names), schema)
