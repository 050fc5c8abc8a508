"""Stock levels kept current as stock events stream in, in any arrival order.

The level of a product is the quantity of its latest ``set`` (by ``seq``)
plus every adjust or sale after it.  These changes are kept in ranges of
``seq``, each one entry of a state map with at most ``RANGE_EVENTS`` events, and
their sums beside the product's latest set.  A late event rewrites one such
entry, however long the product's history is; a new set drops what it replaces.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from tallyhouse.streaming.state import RANGE_EVENTS, entry_wise_state, latest_rows, write_batches

EVENTS_SCHEMA = "seq long, ts timestamp_ntz, product_id long, action string, quantity long, unit_price decimal(18,2)"
LEVEL_SCHEMA = "set_seq long, set_quantity long, last_seq long, last_ts long, ranges array<long>, sums array<long>"
OUTPUT_SCHEMA = "product_id long, quantity long, last_updated_micros long"


class StockLevel(StatefulProcessor):
    """The stock of one product; a level set by no event starts at 0."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.level = handle.getValueState("level", LEVEL_SCHEMA)
        self.changes = handle.getMapState("changes", "first long", "seqs array<long>, quantities array<long>")

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        set_seq, quantity, last_seq, last_ts, ranges, sums = self.level.get() or (None, 0, None, None, [], [])
        moves, renewed = {}, False
        for _, seq, ts, action, units in rows:
            if units is None:
                continue
            if last_seq is None or seq > last_seq:
                last_seq, last_ts = seq, ts
            if action == "set" and (set_seq is None or seq > set_seq):
                set_seq, quantity, renewed = seq, units, True
            elif action in ("adjust", "sale"):
                moves[seq] = units if action == "adjust" else -units
        totals = dict(zip(ranges, sums))
        for first, held in self._merged(list(ranges), moves, set_seq, renewed):
            if held:
                self.changes.updateValue((first,), ([s for s, _ in held], [q for _, q in held]))
                totals[first] = sum(q for _, q in held)
            elif totals.pop(first, None) is not None:
                self.changes.removeKey((first,))
        ranges = sorted(totals)
        self.level.update((set_seq, quantity, last_seq, last_ts, ranges, [totals[r] for r in ranges]))
        yield Row(product_id=key[0], quantity=quantity + sum(totals.values()), last_updated_micros=last_ts)

    def _merged(self, ranges: list[int], moves: dict[int, int], set_seq: int | None, renewed: bool):
        """Yields every range that ``moves`` or a new set change, as (first seq, changes after the set)."""
        fresh = defaultdict(dict)
        for seq, units in moves.items():
            if set_seq is None or seq > set_seq:
                fresh[ranges[max(bisect_right(ranges, seq) - 1, 0)] if ranges else seq if not fresh else next(iter(fresh))][seq] = units
        # The first range also takes events from before its own first one.
        cut = [r for r in ranges if renewed and (r <= set_seq or r == ranges[0])]
        for first in sorted({*fresh, *cut}):
            held = dict(zip(*self.changes.getValue((first,)))) if first in ranges else {}
            kept = sorted((s, q) for s, q in {**held, **fresh.get(first, {})}.items() if set_seq is None or s > set_seq)
            size = RANGE_EVENTS if len(kept) <= RANGE_EVENTS else RANGE_EVENTS // 2
            yield first, kept[:size]
            for at in range(size, len(kept), size):
                yield kept[at][0], kept[at : at + size]


def stock_level_stream(spark: SparkSession, events_path: str, products: DataFrame, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(EVENTS_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    events = reader.parquet(events_path)
    ids = products.select(F.col("id").alias("product_id")).distinct()
    known = events.join(ids, "product_id", "left_semi").select("product_id", "seq", F.unix_micros(F.col("ts").cast("timestamp")).alias("ts_micros"), "action", "quantity")
    return known.groupBy("product_id").transformWithState(StockLevel(), OUTPUT_SCHEMA, "update", "None")


def run_stock_levels(
    spark: SparkSession, events_path: str, products: DataFrame, output: str, checkpoint: str, threshold: int = 5, files_per_batch: int | None = None
) -> DataFrame:
    """Applies every available event file and returns the current level per product with events."""
    with entry_wise_state(spark):
        query = write_batches(stock_level_stream(spark, events_path, products, files_per_batch), f"{output}/levels", checkpoint)
    query.awaitTermination()
    levels = latest_rows(spark, f"{output}/levels", ["product_id"], OUTPUT_SCHEMA)
    return levels.select(
        "product_id",
        "quantity",
        F.timestamp_micros("last_updated_micros").cast("timestamp_ntz").alias("last_updated"),
        (F.col("quantity") <= threshold).alias("low_stock"),
    )
