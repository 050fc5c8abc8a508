"""Secret scans: fixed key patterns plus character Markov models.

Three patterns find assignments (``password = ...``), access keys and long
hexadecimal runs.  Two first-order Markov models, one of random strings and one
of ordinary identifiers, add every other long token whose characters follow the
random model far better (log-likelihood ratio), or the part of it that does.
"""

from __future__ import annotations

import re
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.common import keyed_schema, map_arrow

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
LEAST_LENGTH = 16
TOKEN = re.compile(rf"[A-Za-z0-9+/_=-]{{{LEAST_LENGTH},}}")
SYMBOLS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"

#: Words that ordinary identifiers, paths and long words are built of.
WORDS = (
    "account add address after all and array article average base before begin buffer build cache call category change "
    "check class client close code column comment common config connection content context control copy count create "
    "current customer data date default delete description detail device directory document element empty enable end "
    "entry error event example expression factory field file filter find first float folder format function general "
    "group handler header history image index information initial input instance international item key language "
    "last length level library line list load local location manager map message method middle module name network "
    "next node number object offset option order output package page parameter parent path pattern payment position "
    "process product property query queue random range read record reference remove report request resource response "
    "result return sales schema search section select server service session setting size source standard start state "
    "status stock store string summary system table target template text time token total transaction type update user "
    "value version view warehouse window write aber auch avec dans der die eine est las les los mit nicht para por que sur und une"
).split()


def labelled_samples(count: int = 4000, seed: int = 11) -> list[tuple[str, bool]]:
    """``count`` strings of either kind, made up for training: (string, is_random)."""
    rng = np.random.default_rng(seed)
    alphabets = [SYMBOLS[:64], SYMBOLS[:62], SYMBOLS[:26] + SYMBOLS[52:62], SYMBOLS[26:62]]
    rows = []
    for i in range(count):
        alphabet = alphabets[i % len(alphabets)]
        rows.append(("".join(alphabet[k] for k in rng.integers(0, len(alphabet), rng.integers(16, 49))), True))
        parts = [WORDS[k] for k in rng.integers(0, len(WORDS), rng.integers(2, 7))]
        style = i % 8
        if style == 0:
            text = parts[0] + "".join(p.title() for p in parts[1:])
        elif style == 1:
            text = "_".join(parts).upper()
        elif style == 2:
            text = "".join(str(d) for d in rng.integers(0, 10, rng.integers(12, 24)))
        elif style == 3:
            text = f"{'-'.join(parts)}-{rng.integers(1, 3000)}"
        elif style == 4:
            text = "-=_+/"[i // 8 % 5] * int(rng.integers(8, 30))
        else:
            text = ("_", "/", "")[style - 5].join(parts)
        rows.append((text, False))
    return rows


def train(samples: list[tuple[str, bool]]) -> np.ndarray:
    """Log ratio of transition probabilities, random over ordinary, by previous and next symbol.

    The last row stands for the start of a string.  Counts are smoothed by one half.
    """
    n = len(SYMBOLS)
    counts = np.full((2, n + 1, n), 0.5)
    place = {c: i for i, c in enumerate(SYMBOLS)}
    for text, is_random in samples:
        before = n
        for c in text:
            counts[int(is_random), before, place[c]] += 1
            before = place[c]
    chance = np.log(counts / counts.sum(axis=2, keepdims=True))
    return chance[1] - chance[0]


def log_ratio(model: np.ndarray, token: str) -> float:
    """How much likelier (natural log) the random model makes ``token``."""
    codes = np.frombuffer(token.encode("ascii"), np.uint8)
    places = _PLACE[codes]
    return float(model[-1, places[0]] + model[places[:-1], places[1:]].sum())


def random_parts(model: np.ndarray, token: str, least_ratio: float) -> list[tuple[int, int]]:
    """(start, end) of the parts of ``token`` that the random model makes likelier by ``least_ratio``.

    That is the whole token or else its best stretches of ``LEAST_LENGTH`` or more characters, each up to the next
    separators, so that a name or path before a secret does not hide it.
    """
    places = _PLACE[np.frombuffer(token.encode("ascii"), np.uint8)]
    sums = np.r_[0, np.cumsum(np.r_[model[-1, places[0]], model[places[:-1], places[1:]]])]
    found, pending = [], [(0, len(token))]
    while pending:
        low, high = pending.pop()
        if high - low < LEAST_LENGTH:
            continue
        part = sums[low : high + 1]
        if part[-1] - part[0] >= least_ratio:
            found.append((low, high))
            continue
        gains = part[LEAST_LENGTH:] - np.minimum.accumulate(part[:-LEAST_LENGTH])
        best = int(gains.argmax())
        if gains[best] < least_ratio:
            continue
        start, end = low + int(part[: best + 1].argmin()), low + best + LEAST_LENGTH
        start = low + len(token[low:start].rstrip(SYMBOLS[:62]))
        end = high - len(token[end:high].lstrip(SYMBOLS[:62]))
        start = end - len(token[start:end].lstrip("="))
        found.append((start, end))
        pending += [(low, start), (end, high)]
    return found


_PLACE = np.zeros(128, np.int64)
_PLACE[[ord(c) for c in SYMBOLS]] = np.arange(len(SYMBOLS))


def find_spans(text: str, model: np.ndarray, least_ratio: float) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of every secret in ``text``, in order."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 12]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 18]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    fixed = sorted(found)
    for m in TOKEN.finditer(text):
        for start, end in random_parts(model, m.group(), least_ratio):
            start, end = m.start() + start, m.start() + end
            if not any(s < end and start < e for s, _, e in fixed):
                found.append((start, 3, end))
    return sorted(found)


def _scan(batches, model, least_ratio, names):
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    for batch in batches:
        rows = [
            [{"kind": KINDS[k], "start": s, "end": e} for s, k, e in find_spans(t.as_py() or "", model, least_ratio)]
            for t in batch.column(1)
        ]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, kind)], names=names)


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_ratio: float = 12.0, model: np.ndarray | None = None) -> DataFrame:
    """One row per document: its id and ``secrets``, an ordered array of (kind, start, end).

    Offsets count code points, the end is exclusive.  Kind ``random`` marks tokens of 16 or more characters,
    or parts of them, that the Markov models tell from identifiers by ``least_ratio`` (natural log) and that no
    fixed pattern touches.  A null or empty text has no secrets; other columns are not read, repeated rows stay repeated.
    """
    model = train(labelled_samples()) if model is None else model
    schema = keyed_schema(docs, id_col, "secrets array<struct<kind:string,start:int,end:int>>")
    run = partial(_scan, model=model, least_ratio=least_ratio, names=[id_col, "secrets"])
    return map_arrow(docs.select(id_col, F.col(text_col).cast("string")), run, schema)


def secret_report(docs: DataFrame) -> DataFrame:
    """Counts per fixed kind and the spans of every document as text, for audits that must not carry secrets.

    ``base_sha256`` is the SHA-256 of the fixed patterns' spans (``kind:start:end``, comma-joined),
    ``spans`` lists all spans, ``n_random`` counts those of the Markov models.
    """
    found = find_secrets(docs)
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    listed = lambda spans: F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))
    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(listed(F.filter("secrets", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
        count("random").alias("n_random"),
    )
