"""Library loans replayed per book.

Books are ``(isbn, title)``, members ``(member_id, name)`` and loan actions
``(seq, event_id, member_id, isbn, action)`` with action ``borrow`` or
``return``, ordered by ``seq``.  An unknown member or book is ``not_found``;
a borrow needs an available book (else ``unavailable``); only the holder may
return it (else ``not_holder``).  Whether an action succeeds depends on the
earlier ones of the same book.

A book's log is cut into ``seq`` ranges.  A range's effect depends on who holds
the book at its start only until that member returns it, so each range is
simulated from "available", from every member who returns the book in it, and
once for any other holder (nothing succeeds); the ranges' entry holders then
follow from composing these small maps in order.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.replay import keyed_fold, range_width

# Width of the seq ranges; None sizes them from the span of seq.
RANGE_WIDTH = None

def _step(holder, taken, seq, member, action, member_known, book_known):
    """(outcome, holder, taken) after one action on a book."""
    if not book_known or not member_known:
        return "not_found", holder, taken
    if action == "borrow":
        if holder is None:
            return "ok", member, seq
        return "unavailable", holder, taken
    if holder is not None and holder == member:
        return "ok", None, None
    return "not_holder", holder, taken


def _transfer_fold(key: tuple, rows: Iterator[tuple]) -> Iterator[tuple]:
    """One range of one book, in one pass: exit (holder, taken) per possible holder at its start.

    Starting states are the available book and each member who returns the
    book in the range; a member's state is only created at that member's
    first return, since until then "held by that member" acts like any other
    holder.  States that meet are merged.  Any other starting holder keeps
    the book through the range.
    """
    sims: dict = {(None, None): [""]}
    for seq, member, action, member_known, book_known in rows:
        if action == "return" and member_known and book_known and member is not None:
            if not any(member in entries for entries in sims.values()):
                sims.setdefault((member, None), []).append(member)
        merged: dict = {}
        for (holder, taken), entries in sims.items():
            _, holder, taken = _step(holder, taken, seq, member, action, member_known, book_known)
            merged.setdefault((holder, taken), []).extend(entries)
        sims = merged
    entries, holders, taken = [], [], []
    for (holder, took), names in sims.items():
        for name in names:
            entries.append(name)
            holders.append(holder)
            taken.append(took)
    yield (entries, holders, taken)


def _compose_fold(key: tuple, rows: Iterator[tuple]) -> Iterator[tuple]:
    """Rows: (range, entries, exit holders, exit taken).  Holder and borrow seq entering each range."""
    holder, taken = None, None
    for rng, entries, exit_holders, exit_taken in rows:
        yield (rng, holder, taken)
        name = holder or ""
        entries = list(entries)
        if name in entries:
            i = entries.index(name)
            holder, taken = exit_holders[i], exit_taken[i]


def _range_replay_fold(key: tuple, rows: Iterator[tuple]) -> Iterator[tuple]:
    """Rows: (seq, event_id, member, action, member_known, book_known, entry holder, entry taken)."""
    holder = taken = None
    started = False
    for seq, event_id, member, action, member_known, book_known, entry_holder, entry_taken in rows:
        if not started:
            holder, taken, started = entry_holder, entry_taken, True
        outcome, holder, taken = _step(holder, taken, seq, member, action, member_known, book_known)
        yield ("action", seq, event_id, member, action, outcome, holder if book_known else None, None)
    if started:
        yield ("final", None, None, None, None, None, holder, taken)


def _loan_replay_ranges(marked: DataFrame, width: int | None = None) -> DataFrame:
    """Per-range transfer maps, composed per book, then each range replayed."""
    width = width or range_width(marked, "seq")
    ranged = marked.withColumn("rng", F.floor(F.col("seq") / F.lit(width)).cast("long"))
    transfers = keyed_fold(
        ranged,
        ["isbn", "rng"],
        ["seq"],
        ["seq", "member_id", "action", "member_known", "book_known"],
        _transfer_fold,
        "isbn string, rng long, entries array<string>, holders array<string>, taken array<long>",
    )
    entries = keyed_fold(
        transfers, ["isbn"], ["rng"], ["rng", "entries", "holders", "taken"], _compose_fold,
        "isbn string, rng long, entry_holder string, entry_taken long",
    )
    # Actions may lack a book id; they are refused but must keep their row.
    entry = entries.select(F.col("isbn").alias("_isbn"), F.col("rng").alias("_rng"), "entry_holder", "entry_taken")
    replayed = keyed_fold(
        ranged.join(entry, F.col("isbn").eqNullSafe(F.col("_isbn")) & (F.col("rng") == F.col("_rng"))),
        ["isbn", "rng"],
        ["seq"],
        ["seq", "event_id", "member_id", "action", "member_known", "book_known", "entry_holder", "entry_taken"],
        _range_replay_fold,
        "isbn string, rng long, kind string, seq long, event_id long, member_id string, action string, outcome string, holder string, taken_seq long",
    )
    last = replayed.filter(F.col("kind") == "final").groupBy("isbn").agg(F.max("rng").alias("rng"))
    final = replayed.filter(F.col("kind") == "final").join(last, ["isbn", "rng"])
    return replayed.filter(F.col("kind") == "action").drop("rng"), final.drop("rng")


def loan_replay(books: DataFrame, members: DataFrame, actions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(outcome and holder after each action, final holder per book that saw actions)."""
    known_books = books.select("isbn").distinct().withColumn("book_known", F.lit(True))
    known_members = members.select("member_id").distinct().withColumn("member_known", F.lit(True))
    marked = (
        actions.join(known_books, "isbn", "left")
        .join(known_members, "member_id", "left")
        .withColumns(
            {
                "book_known": F.coalesce(F.col("book_known"), F.lit(False)),
                "member_known": F.coalesce(F.col("member_known"), F.lit(False)),
            }
        )
    )
    outcomes, final = _loan_replay_ranges(marked, RANGE_WIDTH)
    return (
        outcomes.select("seq", "event_id", "member_id", "isbn", "action", "outcome", "holder"),
        final.join(books.select("isbn").distinct(), "isbn", "left_semi").select("isbn", "holder", "taken_seq"),
    )


def holdings(books: DataFrame, members: DataFrame, final: DataFrame) -> DataFrame:
    """Every member with the titles held at the end, in the order they were borrowed."""
    held = final.filter(F.col("holder").isNotNull()).join(books.select("isbn", "title"), "isbn")
    per_member = held.groupBy(F.col("holder").alias("member_id")).agg(
        F.sort_array(F.collect_list(F.struct("taken_seq", "title"))).alias("_held")
    )
    return members.select("member_id", "name").join(per_member, "member_id", "left").select(
        "member_id",
        "name",
        F.coalesce(F.transform("_held", lambda x: x["title"]), F.array().cast("array<string>")).alias("held"),
    )


def book_status(books: DataFrame, final: DataFrame) -> DataFrame:
    """Each book as Available or Borrowed after all actions."""
    return books.join(final.select("isbn", "holder"), "isbn", "left").select(
        "isbn", "title", F.when(F.col("holder").isNotNull(), F.lit("Borrowed")).otherwise(F.lit("Available")).alias("status")
    )
