"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads windows of a text's UTF-8 bytes in both directions, labels every
position, and the position probabilities are averaged over the whole text.  It is
trained in numpy by backpropagation through time on a bounded sample.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.common import keyed_schema, map_arrow

UNKNOWN = "und"
WINDOW = 128


@dataclass
class Network:
    """Weights per direction: bytes to gates (3 x 256 x H), state to gates (3 x H x H); both states to classes."""

    languages: list[str]
    weights: dict[str, np.ndarray]


def _squash(x: np.ndarray) -> np.ndarray:
    """x / (1 + |x|) in place: as bounded as tanh at a fraction of its cost."""
    scale = np.abs(x)
    scale += 1
    return np.divide(x, scale, out=x)


def _gru(inputs: np.ndarray, recurrent: np.ndarray, codes: np.ndarray, keep: list | None = None) -> np.ndarray:
    """States (time, batch, H) of a gated recurrent layer over ``codes`` (time, batch).

    The three gates are update, reset and candidate; the first two are shifted to lie between 0 and 1.
    """
    states = np.empty((*codes.shape, recurrent.shape[1]), np.float32)
    state = np.zeros(states.shape[1:], np.float32)
    for t, code in enumerate(codes):
        update, reset = (state @ recurrent[g] for g in (0, 1))
        for gate, g in ((update, 0), (reset, 1)):
            gate += inputs[g].take(code, axis=0)
            _squash(gate)
            gate += 1
            gate *= 0.5
        own = state @ recurrent[2]
        fresh = reset * own
        fresh += inputs[2].take(code, axis=0)
        _squash(fresh)
        if keep is not None:
            keep.append((state, update, reset, fresh, own))
        state = np.subtract(state, fresh, out=states[t])
        state *= update
        state += fresh
    return states


def _gru_gradients(recurrent, codes, kept, above):
    """Gradients of inputs and recurrent weights, from those of the states (backpropagation through time)."""
    d_recurrent, later = np.zeros_like(recurrent), 0
    d_given = np.empty((3, *above.shape), np.float32)
    for t in range(len(codes) - 1, -1, -1):
        state, update, reset, fresh, own = kept[t]
        d_state = above[t] + later
        d_fresh = d_state * (1 - update) * (1 - np.abs(fresh)) ** 2  # the derivative of y = x / (1 + |x|) is (1 - |y|)**2
        d_given[0, t] = d_state * (state - fresh) * (1 - np.abs(2 * update - 1)) ** 2 / 2
        d_given[1, t] = d_fresh * own * (1 - np.abs(2 * reset - 1)) ** 2 / 2
        d_given[2, t] = d_fresh
        d_own = (d_given[0, t], d_given[1, t], d_fresh * reset)
        later = d_state * update
        for g, d in enumerate(d_own):
            d_recurrent[g] += state.T @ d
            later = later + d @ recurrent[g].T
    flat, places = d_given.reshape(3, codes.size, -1), codes.ravel()
    columns = [[np.bincount(places, column, 256) for column in gate.T] for gate in flat]
    return np.array(columns, np.float32).transpose(0, 2, 1).copy(), d_recurrent


def _chances(network_weights: dict[str, np.ndarray], forward: np.ndarray, backward: np.ndarray) -> np.ndarray:
    """Class probabilities (classes, positions) for the states of one or more positions."""
    size = forward.shape[1]
    logits = network_weights["out"][:, :size] @ forward.T
    logits += network_weights["out"][:, size:] @ backward.T
    logits += network_weights["bias"]
    np.exp(np.minimum(logits, 60, out=logits), out=logits)
    logits /= logits.sum(axis=0)
    return logits


def train(samples: list[tuple[bytes, str]], size: int = 16, steps: int = 300, batch: int = 128, length: int = 64, seed: int = 3) -> Network:
    """Fits a network to labelled byte strings; each step draws strings of every language and a window of each."""
    languages = sorted({label for _, label in samples})
    by_language = [[text for text, label in samples if label == name and text] for name in languages]
    languages = [name for name, texts in zip(languages, by_language) if texts]
    by_language = [texts for texts in by_language if texts]
    rng = np.random.default_rng(seed)
    normal = lambda *shape, scale: rng.normal(0, scale, shape).astype(np.float32)
    weights = {
        "in_f": normal(3, 256, size, scale=0.3), "re_f": normal(3, size, size, scale=0.25),
        "in_b": normal(3, 256, size, scale=0.3), "re_b": normal(3, size, size, scale=0.25),
        "out": normal(len(languages), 2 * size, scale=0.2), "bias": np.zeros((len(languages), 1), np.float32),
    }
    if len(languages) < 2:
        return Network(languages, weights)
    mean, square = ({k: np.zeros_like(w) for k, w in weights.items()} for _ in range(2))
    for step in range(1, steps + 1):
        labels = rng.integers(0, len(languages), batch)
        codes = np.full((length, batch), 32, np.uint8)
        for i, label in enumerate(labels):
            text = by_language[label][rng.integers(len(by_language[label]))]
            start = rng.integers(0, max(1, len(text) - length + 1))
            part = np.frombuffer(text[start : start + length], np.uint8)
            codes[: len(part), i] = part
        kept_f, kept_b = [], []
        forward = _gru(weights["in_f"], weights["re_f"], codes, kept_f)
        backward = _gru(weights["in_b"], weights["re_b"], codes[::-1], kept_b)
        both = np.concatenate([forward, backward[::-1]], axis=2).reshape(length * batch, -1)
        errors = _chances(weights, both[:, :size], both[:, size:])
        errors[np.tile(labels, length), np.arange(length * batch)] -= 1  # cross entropy at every position
        errors /= length * batch
        above = (errors.T @ weights["out"]).reshape(length, batch, -1)
        gradients = {"out": errors @ both, "bias": errors.sum(axis=1, keepdims=True)}
        gradients["in_f"], gradients["re_f"] = _gru_gradients(weights["re_f"], codes, kept_f, above[..., :size])
        gradients["in_b"], gradients["re_b"] = _gru_gradients(weights["re_b"], codes[::-1], kept_b, above[::-1, :, size:])
        rate = 0.02 * min(1, 2 * (1 - step / (steps + 1)))
        for k, g in gradients.items():  # Adam
            mean[k] = 0.9 * mean[k] + 0.1 * g
            square[k] = 0.99 * square[k] + 0.01 * g * g
            weights[k] -= rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)
    return Network(languages, weights)


def class_sums(network: Network, codes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Per window (column of ``codes``) the probabilities of each class, summed over its first ``lengths`` positions."""
    w = network.weights
    forward = _gru(w["in_f"], w["re_f"], codes)
    backward = _gru(w["in_b"], w["re_b"], codes[::-1])[::-1]
    sums = np.zeros((len(network.languages), codes.shape[1]), np.float32)
    for t in range(len(codes)):
        sums += _chances(w, forward[t], backward[t]) * (t < lengths)
    return sums


def classify(network: Network, texts: list[str], windows_at_once: int = 1024) -> np.ndarray:
    """Mean class probabilities of every text (texts x classes), over all of its bytes."""
    sums = np.zeros((len(texts), len(network.languages)))
    held: list[np.ndarray] = []
    owners: list[np.ndarray] = []

    def run(codes, owner, lengths):
        np.add.at(sums, owner, class_sums(network, np.ascontiguousarray(codes.T), lengths).T)

    sizes, pending = np.zeros(len(texts)), 0
    for i, text in enumerate(texts):
        raw = text.encode()
        sizes[i] = len(raw)
        count = -(-len(raw) // WINDOW)
        held.append(np.frombuffer(raw.ljust(count * WINDOW, b" "), np.uint8).reshape(count, WINDOW))
        owners.append(np.column_stack([np.full(count, i), np.minimum(WINDOW, len(raw) - WINDOW * np.arange(count))]))
        pending += count
        if pending >= windows_at_once or i == len(texts) - 1:
            codes, owner = np.concatenate(held), np.concatenate(owners)
            for s in range(0, len(codes), windows_at_once):
                part = slice(s, s + windows_at_once)
                run(codes[part], owner[part, 0], owner[part, 1])
            held, owners, pending = [], [], 0
    return sums / np.maximum(sizes, 1)[:, None]


def _label(batches, network, names):
    for batch in batches:
        labels, scores = [UNKNOWN] * batch.num_rows, np.zeros(batch.num_rows)
        for start in range(0, batch.num_rows, 500):
            texts = [t.as_py() or "" for t in batch.column(1)[start : start + 500]]
            lettered = [i for i, text in enumerate(texts) if any(map(str.isalpha, text))]
            if lettered and network.languages:
                chances = classify(network, [texts[i] for i in lettered])
                for i, chance in zip(lettered, chances):
                    labels[start + i], scores[start + i] = network.languages[chance.argmax()], min(1.0, chance.max())
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(labels), pa.array(scores)], names=names)


def training_sample(docs: DataFrame, per_language: int = 400, excerpt: int = 2000) -> list[tuple[bytes, str]]:
    """At most ``per_language`` excerpts of labelled texts for each value of ``lang``, chosen by a hash of doc_id."""
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    labelled = docs.where("lang is not null and text is not null")
    chosen = labelled.select("doc_id", "lang").withColumn("n", F.row_number().over(order)).where(F.col("n") <= per_language)
    start = F.expr(f"cast(1 + pmod(xxhash64(doc_id), greatest(length(text) - {excerpt}, 1)) as int)")
    texts = labelled.join(chosen.select("doc_id", "lang"), ["doc_id", "lang"]).select("doc_id", F.substring("text", start, excerpt).alias("text"), "lang")
    rows = sorted(texts.collect(), key=lambda r: (str(r.doc_id), r.lang, r.text))
    return [(r.text.encode(), r.lang) for r in rows if any(map(str.isalpha, r.text))]


def held_out(doc_id):
    """True for the quarter of the ids that training never sees."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def identify(docs: DataFrame, network: Network, id_col: str = "doc_id") -> DataFrame:
    """Rows (id, lang_pred, score): language of every whole text and its mean probability.

    A null text, or one without a letter, is ``und`` with score 0.  Only the text decides; repeated rows stay.
    """
    schema = keyed_schema(docs, id_col, "lang_pred string, score double")
    return map_arrow(docs.select(id_col, F.col("text").cast("string")), partial(_label, network=network, names=schema.names), schema)


def fit(docs: DataFrame) -> Network:
    """A network learned from the labelled texts outside the held-out quarter."""
    return train(training_sample(docs.where(~held_out("doc_id"))))


def label_languages(docs: DataFrame) -> DataFrame:
    """Rows (doc_id, held_out, lang_pred, score) for every document."""
    return identify(docs, fit(docs)).select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score")


def keep_identified(docs: DataFrame, least_score: float = 0.4) -> DataFrame:
    """``docs`` without the rows whose text has no letter or whose best language stays below ``least_score``.

    All columns pass through unchanged.
    """
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), "text")
    return identify(rows, fit(docs), "row").where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= least_score)).select("row.*")
