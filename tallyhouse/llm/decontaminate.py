"""Benchmark decontamination: seeds find passages, alignment scores them.

Short word runs of the benchmark items (seeds) are looked up in every training
text, also with one added word among them.  A similarity sets how many seeds of an
item must be left in a copy; passages with so many are aligned with the item word by
word (Smith-Waterman), which also scores edited and paraphrased copies.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.common import keyed_schema, map_arrow, saved
from tallyhouse.llm.words import ngram_hashes, spaced_hashes, word_hashes

#: Places of the seed filter, a byte each: 8 MB, whatever the benchmark's size; a fuller filter only lets more rows on to the join.
FILTER_BITS = 23


def allowance(n_words: int, least_similarity: float) -> int:
    """What edits may cost a copy of ``n_words`` words: 1 for an added word, 3 for a replaced or missing one, 2 at the item's ends."""
    return int(3 * (1 - least_similarity) * n_words + 1e-9)


def seed_width(n_words: int) -> int:
    """Words per seed of an item."""
    return 1 if n_words == 1 else 2 if n_words <= 5 else 3


def seeds_left(n_words: int, least_similarity: float) -> int:
    """How many seeds of an item every copy of that similarity keeps, with at most one word added inside each.

    An added word spoils one seed at most (it takes two to break one), a replaced or missing word as many as a seed
    has words.  At a similarity of 0.8 some are left at any length.
    """
    width = seed_width(n_words)
    return max(1, n_words - width + 1 - allowance(n_words, least_similarity) * width // 3)


def _items(batches, least_similarity, names):
    for batch in batches:
        words = [word_hashes(t.as_py() or "") for t in batch.column(1)]
        widths = [seed_width(len(w)) for w in words]
        seeds = [ngram_hashes(w, n).view(np.int64) for w, n in zip(words, widths)]
        least = [seeds_left(len(w), least_similarity) for w in words]
        long_list = pa.list_(pa.int64())
        columns = [pa.array([w.view(np.int64) for w in words], long_list), pa.array(seeds, long_list), pa.array(widths, pa.int32()), pa.array(least, pa.int64())]
        yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=names)


def _passages(batches, widths, margin, wanted, names):
    """Stretches of text around seed hits: (id, first word, words, hits).

    ``wanted`` holds, by the first bits of a seed, how many hits the least demanding item with such a seed needs; a
    hit with fewer around it is left out.
    """
    shift = np.uint64(64 - FILTER_BITS)
    for batch in batches:
        ids, starts, tokens, hits = [], [], [], []
        for i, text in enumerate(batch.column(1)):
            words = word_hashes(text.as_py() or "")
            found = [(grams, wanted[(grams >> shift).astype(np.int64)]) for n in widths for grams in spaced_hashes(words, n)]
            at = np.concatenate([np.flatnonzero(least) for _, least in found] or [np.zeros(0, np.int64)])
            if not len(at):
                continue
            grams, least = (np.concatenate([pair[k][pair[1] > 0] for pair in found]) for k in (0, 1))
            places = np.unique(at)
            around = np.searchsorted(places, at + margin, "right") - np.searchsorted(places, at - margin)
            order = np.argsort(at, kind="stable")
            order = order[around[order] >= least[order]]
            at, grams = at[order], grams[order]
            if not len(at):
                continue
            for group in np.split(np.arange(len(at)), np.flatnonzero(np.diff(at) > 2 * margin) + 1):
                start = max(0, int(at[group[0]]) - margin)
                ids.append(i)
                starts.append(start)
                tokens.append(words[start : int(at[group[-1]]) + margin].view(np.int64))
                hits.append(np.unique(grams[group]).view(np.int64))
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0).take(pa.array(ids, pa.int64())),
                pa.array(starts, pa.int64()),
                pa.array(tokens, pa.list_(pa.int64())),
                pa.array(hits, pa.list_(pa.int64())),
            ],
            names=names,
        )


def similarity(item: np.ndarray, passage: np.ndarray) -> float:
    """Share of the item's words that the best local alignment matches; inserted words count against it.

    Smith-Waterman with 2 for a match and -1 for a replaced, missing or added word.
    """
    place = np.arange(len(passage))
    row, best = np.zeros(len(passage) + 1, np.int64), 0
    for word in item:
        reached = np.maximum(row[:-1] + np.where(passage == word, 2, -1), row[1:] - 1)
        # Added words: the best start to the left, less one for each word since.
        reached = np.maximum(np.maximum.accumulate(reached + place) - place, 0)
        row = np.r_[0, reached]
        best = max(best, int(reached.max(initial=0)))
    return (best + len(item)) / (3 * len(item))


def _score(batches, names):
    for batch in batches:
        scores = [
            similarity(a.values.to_numpy(), b.values.to_numpy()) for a, b in zip(batch.column(2), batch.column(3))
        ]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(scores, pa.float64())], names=names)


def leaks(docs: DataFrame, benchmark: DataFrame, least_similarity: float = 0.8, most_items: int = 100) -> DataFrame:
    """Rows (doc_id, item_id, similarity): training texts that hold a benchmark item, whole or edited.

    A pair's similarity is the best over the text's passages, at least ``least_similarity``; from 0.8 up no such pair
    is missed.  Seeds that more than ``most_items`` different benchmark texts share are looked up only if an item's
    other seeds could all be missing in a copy.  An item of one word is in every text with that word.
    Null and empty texts or items match nothing; rows that repeat a doc_id or item_id give one row per pair.
    """
    schema = keyed_schema(benchmark, "item_id", "item_words array<long>, seeds array<long>, width int, least long")
    named = benchmark.select("item_id", F.col("text").cast("string"))
    read = map_arrow(named, partial(_items, least_similarity=least_similarity, names=schema.names), schema)
    items = saved(read.where("size(item_words) > 0 and item_id is not null").distinct(), "leak-items")
    item = ["item_id", "item_words", "least"]
    each = items.select(*item, F.explode("seeds").alias("seed")).groupBy(*item, "seed").agg(F.count("*").alias("weight"))
    per_seed = each.groupBy("seed").agg(F.countDistinct("item_words").alias("spread"))
    # A copy holds one of the item's seeds even without the commonest ones, as long as those are fewer than it must keep.
    common_first = Window.partitionBy(*item).orderBy(F.desc("spread"), "seed").rowsBetween(Window.unboundedPreceding, 0)
    judged = each.join(per_seed, "seed").withColumn("skipped", (F.col("spread") > most_items) & (F.sum("weight").over(common_first) < F.col("least")))
    spared = F.sum(F.when(F.col("skipped"), F.col("weight")).otherwise(0)).over(Window.partitionBy(*item))
    seeds = saved(judged.withColumn("needed", F.col("least") - spared).where("not skipped").select("seed", "item_id", "weight", "needed"), "leak-seeds")
    slots = seeds.groupBy(F.shiftrightunsigned("seed", 64 - FILTER_BITS).alias("slot")).agg(F.least(F.min("needed"), F.lit(255)).alias("needed"))
    wanted = np.zeros(1 << FILTER_BITS, np.uint8)
    for slot, needed in slots.toLocalIterator():  # at most one row per place of the filter
        wanted[slot] = needed
    longest, widths = items.agg(F.max(F.size("item_words")), F.sort_array(F.collect_set("width"))).first()
    margin = (longest or 0) + allowance(longest or 0, least_similarity) + 1  # no copy is longer
    schema = keyed_schema(docs, "doc_id", "start long, words array<long>, hits array<long>")
    find = partial(_passages, widths=widths, margin=margin, wanted=wanted, names=schema.names)
    passages = saved(map_arrow(docs.select("doc_id", F.col("text").cast("string")), find, schema), "leak-passages")
    shared = passages.select("doc_id", "start", F.explode("hits").alias("seed")).join(seeds, "seed").groupBy("doc_id", "start", "item_id")
    pairs = saved(shared.agg(F.sum("weight").alias("found"), F.min("needed").alias("needed")).where("found >= needed").drop("found", "needed"), "leak-pairs")
    both = pairs.join(passages.select("doc_id", "start", "words"), ["doc_id", "start"]).join(items.select("item_id", "item_words"), "item_id")
    schema = keyed_schema(docs, "doc_id", "").add(benchmark.schema["item_id"]).add("similarity", "double")
    scored = map_arrow(both.select("doc_id", "item_id", "item_words", "words"), partial(_score, names=schema.names), schema)
    return scored.groupBy("doc_id", "item_id").agg(F.max("similarity").alias("similarity")).where(F.col("similarity") >= least_similarity)


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the texts that hold a benchmark item; all columns pass through, null doc_ids stay."""
    found = saved(leaks(docs.select("doc_id", "text"), benchmark).select("doc_id").distinct(), "leak-documents")
    return docs.join(found, "doc_id", "left_anti")
