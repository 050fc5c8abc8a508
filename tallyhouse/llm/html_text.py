"""Main text of web pages by a linear-chain conditional random field over leaf blocks.

A page becomes a sequence of text blocks, each described by its ancestor tags,
their class names and the shape of its text.  The field labels every block as main
text or not, neighbours included; Viterbi decoding picks the likeliest labelling.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.common import keyed_schema, map_arrow
from tallyhouse.llm.html_examples import labelled_pages

#: Elements whose content is never text of the page; a self-closed one is empty.
HIDDEN = "script|style|title|noscript|template|textarea|select|iframe|svg|object"
#: Elements that run within a line of text and so do not end a block.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Tags without a meaning here.  A head may lack its end tag; what it may hold is void or hidden, so it needs no end.
IGNORED = VOID | {"head"}
#: An open element of this kind ends when the next one of the same kind begins.
SIBLINGS = frozenset("p li dt dd tr td th option".split())
#: Quotes hold a value together only where it begins; elsewhere they are plain characters.  Nothing read is tried again.
ATTRIBUTES = r"""(?:=\s*(?:"[^"]*"|'[^']*')|[^>])*+"""
MARKUP = re.compile(
    rf"""<!--.*?(?:-->|\Z)|<(?:{HIDDEN})(?=[\s/>])[^>]*/>|<({HIDDEN})(?=[\s/>])[^>]*>.*?(?:</\1\s*>|\Z)"""
    rf"""|<(/?)([a-z][^\s/>]*)({ATTRIBUTES})(?:>|\Z)|<[!?/][^>]*(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE,
)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass
class Block:
    text: str
    features: frozenset[str]
    marked: bool


def _element(tag: str, attributes: str) -> tuple[str, tuple[str, ...], bool]:
    names = [part.lower() for m in NAMED.finditer(attributes) for part in NAME_PART.findall(m[1] or m[2] or m[3] or "")] if "=" in attributes else []
    return tag, (f"in:{tag}", *(f"named:{n}" for n in names)), "data-main" in attributes


def blocks(page: str) -> list[Block]:
    """Leaf text blocks of ``page`` in order, white space made single spaces, empty ones left out."""
    found: list[Block] = []
    opened: list[tuple[str, tuple[str, ...], bool]] = []
    pieces: list[str] = []
    linked = in_link = 0

    def close_block():
        nonlocal linked
        text = " ".join(html.unescape("".join(pieces)).split()) if pieces else ""
        if text:
            size = len(text)
            around = {f for _, features, _ in opened for f in features}
            around.add(f"size:{min(6, size.bit_length() // 2)}")
            around.add(f"links:{min(3, 4 * linked // size)}")
            around.add(f"end:{text[-1] in '.!?:;…'}")
            around.add(f"leaf:{opened[-1][0] if opened else ''}")
            found.append(Block(text, frozenset(around), any(marked for _, _, marked in opened)))
        pieces.clear()
        linked = 0

    last = 0
    for m in MARKUP.finditer(page):
        if m.start() > last:
            pieces.append(page[last : m.start()])
            linked += in_link * (m.start() - last)
        last = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            in_link = int(not m[2]) if tag == "a" else in_link
            if tag == "br":
                pieces.append(" ")
            continue
        close_block()
        in_link = 0
        if m[2]:
            place = next((i for i in range(len(opened) - 1, -1, -1) if opened[i][0] == tag), None)
            if place is not None:
                del opened[place:]
        elif tag not in IGNORED:
            if tag in SIBLINGS and opened and opened[-1][0] == tag:
                opened.pop()
            opened.append(_element(tag, m[4]))
    pieces.append(page[last:])
    close_block()
    return found


@dataclass
class Field:
    """Weights per feature (rows of two labels, 1 is main text) and per pair of neighbouring labels."""

    weights: dict[str, list[float]]
    steps: list[list[float]]
    first: list[float]


def train(pages: list[str], rounds: int = 200, penalty: float = 1e-3) -> Field:
    """Maximum likelihood by gradient steps; ``data-main`` marks the main text of the ``pages``."""
    sequences = [b for b in map(blocks, pages) if b]
    names = sorted({f for s in sequences for b in s for f in b.features})
    place = {f: i for i, f in enumerate(names)}
    longest, count = max(map(len, sequences)), len(sequences)
    given = np.zeros((longest, count, len(names)), np.float32)
    truth, real = np.zeros((longest, count), int), np.zeros((longest, count), bool)
    for i, sequence in enumerate(sequences):
        for t, block in enumerate(sequence):
            given[t, i, [place[f] for f in block.features]] = 1
            truth[t, i], real[t, i] = block.marked, True
    weights = np.zeros((len(names) + 3, 2))  # features, then the steps from either label, then the first label
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    flat = given.reshape(-1, len(names))
    for step in range(1, rounds + 1):
        scores = (flat @ weights[:-3]).reshape(longest, count, 2)
        pair = weights[-3:-1]
        ahead, behind = np.zeros((2, longest, count, 2))
        ahead[0] = scores[0] + weights[-1]
        for t in range(1, longest):
            reached = np.logaddexp(ahead[t - 1, :, :1] + pair[0], ahead[t - 1, :, 1:] + pair[1]) + scores[t]
            ahead[t] = np.where(real[t][:, None], reached, ahead[t - 1])
        for t in range(longest - 2, -1, -1):
            onward = scores[t + 1] + behind[t + 1]
            left = np.logaddexp(pair[:, 0] + onward[:, :1], pair[:, 1] + onward[:, 1:])
            behind[t] = np.where(real[t + 1][:, None], left, 0)
        whole = np.logaddexp(ahead[-1, :, 0], ahead[-1, :, 1])
        chance = np.exp(ahead + behind - whole[:, None]) * real[..., None]
        error = chance - np.eye(2)[truth] * real[..., None]
        both = np.exp(ahead[:-1, :, :, None] + pair + (scores[1:] + behind[1:])[:, :, None] - whole[:, None, None]) * real[1:, :, None, None]
        seen = np.zeros((2, 2))
        np.add.at(seen, (truth[:-1][real[1:]], truth[1:][real[1:]]), 1)
        gradient = np.concatenate([flat.T @ error.reshape(-1, 2), both.sum(axis=(0, 1)) - seen, error[:1].sum(axis=1)]) / count + penalty * weights
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        weights -= 0.1 * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return Field(dict(zip(names, weights[:-3].tolist())), weights[-3:-1].tolist(), weights[-1].tolist())


def decode(field: Field, sequence: list[Block]) -> list[bool]:
    """The likeliest labelling (Viterbi): True for main text."""
    drop, keep = field.first
    (dd, dk), (kd, kk) = field.steps
    back: list[tuple[bool, bool]] = []  # for either label, whether the best block before it was kept
    for t, block in enumerate(sequence):
        known = [field.weights[f] for f in sorted(block.features) if f in field.weights]
        if t:
            back.append((drop + dd < keep + kd, drop + dk < keep + kk))
            drop, keep = max(drop + dd, keep + kd), max(drop + dk, keep + kk)
        drop, keep = drop + sum(w[0] for w in known), keep + sum(w[1] for w in known)
    labels = [keep > drop]
    for before in reversed(back):
        labels.append(before[labels[-1]])
    return labels[::-1]


def main_text(page: str, field: Field) -> str:
    sequence = blocks(page)
    return "\n".join(b.text for b, main in zip(sequence, decode(field, sequence)) if main) if sequence else ""


def _extract(batches, field, names):
    for batch in batches:
        texts = [main_text(page.as_py() or "", field) for page in batch.column(2)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(list(map(len, texts)), pa.int64())], names=names
        )


def extract_main_text(pages: DataFrame, field: Field | None = None) -> DataFrame:
    """Rows (page_id, url, text, n_chars): the article of every page, its blocks joined by line breaks.

    Menus, page headers, footers, notices, adverts, forms and reader comments are left out.  A null, empty or
    text-free page gives an empty text.  Only page_id, url and html are read; repeated rows stay.
    """
    field = field or train(labelled_pages())
    schema = keyed_schema(pages, "page_id", "").add(pages.schema["url"]).add("text", "string").add("n_chars", "long")
    return map_arrow(pages.select("page_id", "url", F.col("html").cast("string")), partial(_extract, field=field, names=schema.names), schema)
