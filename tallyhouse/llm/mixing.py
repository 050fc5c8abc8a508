"""Mixing sources to target weights.

Documents are cut into blocks of words.  Each source gets a word target by
weight, met by whole passes over its blocks and a part of one more.  How many
drawn blocks of every source go to each output shard is settled by a splitting
tree: each node halves its shards and draws the left half's share of every
source from a multivariate hypergeometric distribution.  The blocks of a source,
in a random order, then fill those counts; a block is used once per pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.common import saved, word_count

#: A source may be repeated up to this many times.
MOST_PASSES = 3


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Rows (source, place, source_size, target): words each source should give.

    Sources in code-point order, null last, take ``weights`` in turn and share the whole size by them; a target
    stops at three times its source's size and the excess is shared out again by weight.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.sum("blocks").alias("source_blocks"))
    # Windows without partitions: these rows are one per source.
    placed = per_source.withColumn("place", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int")).cast("double")
    cap = MOST_PASSES * F.col("source_size").cast("double")
    everyone = Window.partitionBy()
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), "place")
    before, after = by_cap.rowsBetween(Window.unboundedPreceding, -1), by_cap.rowsBetween(0, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everyone) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    capped = placed.withColumns({"weight": weight, "cap": cap}).withColumn("full", level * F.col("weight") >= F.col("cap"))
    left = F.sum("source_size").over(everyone) - F.sum(F.when(F.col("full"), F.col("cap")).otherwise(0.0)).over(everyone)
    open_weight = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(everyone)
    target = F.when(F.col("full"), F.col("cap")).otherwise(left * F.col("weight") / open_weight)
    return capped.withColumn("target", target).select("source", "place", "source_size", "source_blocks", "target")


def _hypergeometric(pool: str, marked: str, draws: str, chance: str) -> str:
    """SQL for a hypergeometric number: marked items among ``draws`` from ``pool``, by inversion at ``chance``.

    Walks the values within nine standard deviations of the mean (the rest has a chance below 1e-17); each value's
    weight follows from the one before.
    """
    mean = f"({draws} * 1D * {marked} / {pool})"
    spread = f"(9 * sqrt({mean} * greatest(0D, 1 - {marked} * 1D / {pool}) * ({pool} - {draws}) / greatest({pool} - 1, 1)) + 2)"
    low = f"greatest(0L, {draws} - {pool} + {marked}, cast(floor({mean} - {spread}) as bigint))"
    high = f"least({marked}, {draws}, cast(ceil({mean} + {spread}) as bigint))"
    values = f"sequence({low}, {high})"
    following = f"a.w * ({marked} - k) * ({draws} - k) / ((k + 1D) * ({pool} - {marked} - {draws} + k + 1))"
    whole = f"aggregate({values}, named_struct('w', 1D, 'sum', 0D), (a, k) -> named_struct('w', {following}, 'sum', a.sum + a.w), a -> a.sum)"
    return (
        f"aggregate({values}, named_struct('w', 1D, 'left', {chance} * {whole}, 'at', {low}),"
        f" (a, k) -> named_struct('w', {following}, 'left', a.left - a.w, 'at', if(a.left > 0, k, a.at)), a -> a.at)"
    )


def split_quotas(quotas: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Rows (place, shard, n): each source's block quota dealt among ``shards`` of equal size.

    ``quotas`` has rows (place, quota), one per source.  Every level of the tree halves the nodes' shards and,
    source by source, draws how many of its blocks go left.
    """
    nodes = quotas.agg(F.sort_array(F.collect_list(F.struct("place", "quota"))).alias("q")).select(
        F.lit(0).alias("first"), F.lit(shards).alias("width"), F.col("q.place").alias("places"), F.col("q.quota").alias("counts")
    )
    total = "aggregate(counts, 0L, (s, c) -> s + c)"
    half = "cast(width / 2 as int)"
    chance = f"((shiftrightunsigned(xxhash64({seed}, first, width, size(s.taken)), 11) + 0.5D) / {float(1 << 53)}D)"
    left = (
        f"aggregate(counts, named_struct('pool', {total}, 'draws', cast(round({total} * 1D * {half} / width) as bigint), 'taken', cast(array() as array<bigint>)),"
        f" (s, c) -> aggregate(array(if(c = 0 or s.draws = 0, 0L, {_hypergeometric('s.pool', 'c', 's.draws', chance)})), s,"
        " (z, t) -> named_struct('pool', s.pool - c, 'draws', s.draws - t, 'taken', concat(s.taken, array(t)))), s -> s.taken)"
    )
    level = 1
    while shards > 1:
        nodes = nodes.repartition(min(level, nodes.sparkSession.sparkContext.defaultParallelism), "first")
        split = nodes.withColumn("taken", F.when(F.col("width") > 1, F.expr(left)).otherwise(F.col("counts")))
        nodes = saved(
            split.select(
                "places",
                F.explode(
                    F.expr(
                        f"filter(array(struct(first, if(width > 1, {half}, width) as width, taken as counts),"
                        f" struct(first + {half} as first, width - {half} as width, zip_with(counts, taken, (c, t) -> c - t) as counts)),"
                        " (n, i) -> i = 0 or width > 1)"
                    )
                ).alias("n"),
            ).select("n.first", "n.width", "places", "n.counts"),
            "mix-tree",
        )
        shards, level = (shards + 1) // 2, level * 2
    return nodes.select(F.col("first").alias("shard"), F.explode(F.arrays_zip("places", "counts")).alias("x")).select(
        F.col("x.places").alias("place"), "shard", F.col("x.counts").alias("n")
    )


def draw_blocks(rows: DataFrame, block_words: int = 256, shard_words: int = 4_000_000, seed: int = 0) -> tuple[DataFrame, DataFrame]:
    """(draws, targets) of a mix over ``rows`` (row, doc_id, source, size), one per document.

    draws: (row, block, words, pass, shard, turn), one row per use of a block; ``turn`` orders a shard's blocks.
    Every pass uses each block of the source once, the last one only a random part whose words come within
    half a block of the target.
    """
    sized = rows.withColumn("blocks", F.ceil(F.col("size") / block_words))
    targets = saved(source_targets(sized), "mix-targets")
    blocks = sized.where("size > 0").join(targets, sized.source.eqNullSafe(targets.source))
    cut = blocks.select(
        "row", "doc_id", "size", "place", "source_size", "source_blocks", "target", F.explode(F.expr("sequence(0L, blocks - 1)")).alias("block")
    ).withColumns(
        {
            "words": F.least(F.lit(block_words), F.col("size") - F.col("block") * block_words),
            "key": F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "block"), 11),
        }
    )
    # A source's random order is cut into bins of a few thousand blocks, so ranks need no task with a whole source.
    bins = F.floor(F.col("key") / float(1 << 53) * F.ceil(F.col("source_blocks") / 4096))
    binned = saved(cut.withColumn("bin", bins), "mix-blocks")
    ahead = Window.partitionBy("place").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    starts = binned.groupBy("place", "bin").agg(F.sum("words").alias("w"), F.count("*").alias("n")).select(
        "place", "bin", F.coalesce(F.sum("w").over(ahead), F.lit(0)).alias("words_before"), F.coalesce(F.sum("n").over(ahead), F.lit(0)).alias("rank_before")
    )
    inside = Window.partitionBy("place", "bin").orderBy("key", "row", "block").rowsBetween(Window.unboundedPreceding, -1)
    ranked = (
        binned.withColumns({"w": F.coalesce(F.sum("words").over(inside), F.lit(0)), "n": F.count("*").over(inside)})
        .join(starts, ["place", "bin"])
        .withColumns({"words_before": F.col("words_before") + F.col("w"), "rank": F.col("rank_before") + F.col("n")})
    )
    passes = F.floor(F.col("target") / F.col("source_size") + 1e-12)
    rest = F.col("target") - passes * F.col("source_size")
    uses = passes + F.when(F.col("words_before") + F.col("words") / 2 <= rest, 1).otherwise(0)
    used = ranked.withColumn("uses", uses).where("uses > 0").select(
        "row", "doc_id", "block", "words", "place", "rank", "source_blocks", F.explode(F.expr("sequence(0L, uses - 1)")).alias("pass")
    )
    draws = saved(used.withColumn("draw", F.col("pass") * F.col("source_blocks") + F.col("rank")), "mix-draws")
    quotas = saved(draws.groupBy("place").agg(F.count("*").alias("quota"), F.sum("words").alias("words")), "mix-quotas")
    total = quotas.agg(F.sum("words")).first()[0] or 0
    shards = max(1, -(-total // shard_words))
    dealt = split_quotas(quotas, shards, seed)
    upto = F.sum("n").over(Window.partitionBy("place").orderBy("shard"))
    # Shard ranges are listed by stretches of draws, so finding a draw's shard is an equality join.
    stretch = 1024
    ranges = dealt.withColumn("until", upto).where("n > 0").select(
        "place", "shard", (F.col("until") - F.col("n")).alias("since"), "until",
        F.explode(F.expr(f"sequence((until - n) div {stretch}, (until - 1) div {stretch})")).alias("stretch"),
    )
    placed = draws.withColumn("stretch", F.expr(f"draw div {stretch}")).join(saved(ranges, "mix-ranges"), ["place", "stretch"]).where(
        "draw >= since and draw < until"
    )
    return placed.select("row", "block", "words", "pass", "shard", F.xxhash64(F.lit(seed), "shard", "doc_id", "block", "pass").alias("turn")), targets


def mix_report(docs: DataFrame) -> DataFrame:
    """How much of every document a mix of the whole table takes.

    Rows (doc_id, size, source_size, target, taken, blocks_taken, shards): sizes in words, repeats counted.
    Empty and null texts have size 0 and give nothing; a null source is a source of its own; rows that repeat a
    doc_id are documents of their own.  The same table gives the same mix.
    """
    rows = saved(
        docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "source", word_count(F.col("text")).alias("size")),
        "mix-sizes",
    )
    draws, targets = draw_blocks(rows)
    taken = draws.groupBy("row").agg(
        F.sum("words").alias("taken"), F.count("*").alias("blocks_taken"), F.countDistinct("shard").alias("shards")
    )
    return (
        rows.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
        .join(taken, "row", "left")
        .select("doc_id", "size", "source_size", "target", *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("taken", "blocks_taken", "shards")])
    )


def mixed_blocks(docs: DataFrame, block_words: int = 256) -> DataFrame:
    """The mix itself: rows (shard, turn, doc_id, source, block, pass, text), each shard in its shuffled order.

    ``text`` is a stretch of up to ``block_words`` words with the blanks before them.  Texts without words give no row.
    """
    numbered = saved(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "source", "text"), "mix-documents")
    draws, _ = draw_blocks(numbered.select("row", "doc_id", "source", word_count(F.col("text")).alias("size")), block_words)
    words = numbered.withColumn("words", F.expr(r"regexp_extract_all(text, '[\\x20\\x09-\\x0D]*[^\\x20\\x09-\\x0D]+', 0)"))
    blocks = words.select(
        "row", "doc_id", "source",
        F.posexplode_outer(
            F.expr(f"transform(sequence(0, (size(words) - 1) div {block_words}), b -> array_join(slice(words, b * {block_words} + 1, {block_words}), ''))")
        ).alias("block", "text"),
    )
    mixed = draws.drop("words").join(blocks, ["row", "block"]).select("shard", "turn", "doc_id", "source", "block", "pass", "text")
    return mixed.repartition("shard").sortWithinPartitions("shard", "turn")
