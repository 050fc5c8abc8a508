"""Web shop replay: reservations, carts, checkouts, payments and restocks.

The shop log is ``(seq, ts, user_id, action, product_id, quantity, method,
order_id, reference, issued_code, otp, transaction_id, delivered)`` with
actions ``add``, ``remove``, ``checkout`` and ``confirm``; products are
``(id, name, price, stock, ...)``.

Rules, applied in ``seq`` order:

* add: accepted for a known product when quantity >= 1 and stock >= quantity;
  stock drops at once and the user's cart line grows (a new line goes last).
* remove (quantity >= 1): lowers the line, dropping it at <= 0, and returns the
  full quantity to a known product, even more than the cart held (flagged).
* checkout with a method of the rule table: a non-empty cart becomes an order
  and the cart empties; an empty cart or an unknown method is refused and an
  unknown method keeps the cart.
* confirm: settled by the method's confirmation rule; every failure returns
  all of the order's lines to stock again.

How the work splits:

* Every checkout with a known method empties the cart, so each cart event
  belongs to the user's next such checkout (its *segment*) whatever the stock;
  a reverse prefix scan assigns it.
* Payment outcomes depend only on the receipt and the confirmations of one
  reference, so they are aggregations and joins.
* Only accepting adds depends on stock.  A first pass assumes every valid
  add is accepted: cart lines are running sums floored at zero, restocks
  follow from the lines at checkout, and stock is a running sum per product
  (all prefix scans, parallel even within one product).  Where that stock
  never falls below zero at an add, every add was indeed accepted and the
  pass is exact.  Only products that run short are replayed event by event
  (products in parallel), with markers for the checkouts and failed payments
  that touch them.
* A replay can go on from an earlier one.  Lines still open in carts come back
  as adds at the place where they began, with their units put back into stock
  first, and earlier orders whose payment fails later return their lines.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import utc_wall_clock
from tallyhouse.operators.replay import carry_last, keyed_fold, running_sum
from tallyhouse.session import saved, session_time_zone

# Default payment rules: method, initial receipt status, whether it needs a
# confirmation, reference prefix and how a confirmation is judged.
DEFAULT_PAYMENT_RULES = [
    ("card", "pending", True, "VISA", "code"),
    ("upi", "success", False, "UPI", "none"),
    ("bank_transfer", "pending", True, "NEFT", "always"),
    ("cod", "pending", True, "COD", "delivered"),
]
RULE_SCHEMA = "method string, initial_status string, requires_confirmation boolean, prefix string, confirm_rule string"


def payment_rules(spark: SparkSession, rules: list[tuple] | None = None) -> DataFrame:
    """The payment rule table; pass other rows to add, replace or remove methods."""
    return spark.createDataFrame(rules if rules is not None else DEFAULT_PAYMENT_RULES, RULE_SCHEMA)


def method_rules(checkouts: DataFrame, rules: DataFrame) -> DataFrame:
    """Each checkout with its method's rule (NULLs and known=false for unknown methods)."""
    r = rules.withColumn("known", F.lit(True))
    return checkouts.join(r, "method", "left").select(
        "seq",
        "method",
        F.coalesce(F.col("known"), F.lit(False)).alias("known"),
        "initial_status",
        "requires_confirmation",
        "prefix",
    )


@dataclass
class ShopReplay:
    """Everything the replay derives; each field is a lazy DataFrame."""

    events: DataFrame  # per add/remove: seq, product_id, action, outcome, stock_after, anomaly
    lines: DataFrame  # cart lines at checkout or at the end: user_id, seg, product_id, quantity, created_seq
    stock: DataFrame  # product_id, stock after the log
    checkouts: DataFrame  # every checkout: seq, user_id, method, order_id, reference, outcome fields
    confirmations: DataFrame  # per confirm: seq, reference, method, outcome, ack, anomaly, order_id
    restocks: DataFrame  # per failed payment and product: seq, order_id, product_id, quantity
    restock_levels: DataFrame  # per restock: seq, product_id, stock_after


#: Fields of the replay to which later events only add rows; ``stock`` and the open lines are replaced.
GROWING = ("events", "checkouts", "confirmations", "restocks", "restock_levels")


def _fold(key: tuple, rows: Iterator[tuple]) -> Iterator[tuple]:
    """Stock replay of one product.

    Rows: (seq, kind, user_id, seg, quantity, last_fail, known, stock0).
    Yields (kind, seq, action, user_id, seg, outcome, stock_after, anomaly, quantity, created_seq).
    """
    stock = None
    known = None
    lines: dict = {}
    for seq, kind, user, seg, qty, last_fail, is_known, stock0 in rows:
        if known is None:
            known = bool(is_known)
            stock = int(stock0) if known and stock0 is not None else (0 if known else None)
        k = (user, seg)
        if kind == "add":
            ok = known and qty is not None and qty >= 1 and stock >= qty
            if ok:
                stock -= qty
                line = lines.get(k)
                if line is None or line[0] <= 0:
                    lines[k] = [qty, seq, None]
                else:
                    line[0] += qty
            yield ("event", seq, "add", user, seg, "accepted" if ok else "rejected", stock, False, qty, None)
        elif kind == "remove":
            if qty is not None and qty >= 1:
                line = lines.get(k)
                held = line[0] if line else 0
                if line is not None:
                    line[0] -= qty
                    if line[0] <= 0:
                        del lines[k]
                if known:
                    stock += qty
                yield ("event", seq, "remove", user, seg, "accepted", stock, qty > held, qty, None)
            else:
                yield ("event", seq, "remove", user, seg, "rejected", stock, False, qty, None)
        elif kind == "close":
            line = lines.get(k)
            if line is not None and line[0] > 0:
                yield ("line", seq, None, user, seg, None, None, None, line[0], line[1])
                if last_fail is None:
                    del lines[k]
                else:
                    line[2] = last_fail
            else:
                lines.pop(k, None)
        elif kind == "held":
            lines[k] = [qty, seq, last_fail]
        elif kind == "fail":
            line = lines.get(k)
            q = line[0] if line else 0
            if known and q > 0:
                stock += q
                yield ("restock", seq, None, user, seg, None, stock, None, q, None)
            if line is not None and line[2] == seq:
                del lines[k]
        elif kind == "probe":
            line = lines.get(k)
            q = line[0] if line else 0
            yield ("probe", seq, None, user, seg, None, None, None, q, None)
    if known:
        yield ("stock", None, None, None, None, None, stock, None, None, None)
    for (user, seg), line in lines.items():
        if seg is None and line[0] > 0:
            yield ("line", None, None, user, seg, None, None, None, line[0], line[1])


LINE_SCHEMA = "user_id string, seg long, product_id string, quantity long, created_seq long"
FOLD_SCHEMA = (
    "product_id string, kind string, seq long, action string, user_id string, seg long, outcome string, "
    "stock_after long, anomaly boolean, quantity long, created_seq long"
)


def _confirm_outcomes(confirms: DataFrame, receipts: DataFrame) -> DataFrame:
    """Outcome of each confirmation assuming its receipt exists.

    A card success clears the stored code; afterwards only an omitted code
    matches.  So the first confirmation whose code equals the issued one is
    the first success, and later ones succeed exactly when the code is NULL.
    """
    r = receipts.select(
        F.col("reference").alias("ck_reference"),
        F.col("seq").alias("ck_seq"),
        "user_id",
        "order_id",
        "method",
        "issued_code",
        "requires_confirmation",
        "confirm_rule",
    )
    # The receipt of a reference is its checkout, if that came earlier in the log.
    matched = confirms.join(r, (F.col("reference") == F.col("ck_reference")) & (F.col("ck_seq") < F.col("seq")), "left").drop(
        "ck_reference"
    )
    code_hit = (F.col("confirm_rule") == "code") & F.col("otp").eqNullSafe(F.col("issued_code"))
    first = matched.filter(code_hit).groupBy("reference").agg(F.min("seq").alias("first_success"))
    m = matched.join(first, "reference", "left")
    rule = F.col("confirm_rule")
    code_ok = F.when(F.col("seq") == F.col("first_success"), F.lit(True)).when(
        F.col("seq") > F.col("first_success"), F.col("otp").isNull()
    ).otherwise(F.lit(False))
    success = (
        F.when(rule == "code", code_ok)
        .when(rule == "always", F.lit(True))
        .when(rule == "delivered", F.coalesce(F.col("delivered"), F.lit(False)))
        .otherwise(F.lit(False))
    )
    outcome = (
        F.when(F.col("ck_seq").isNull(), F.lit("rejected"))
        .when(~F.coalesce(F.col("requires_confirmation"), F.lit(False)), F.lit("rejected"))
        .when(success, F.lit("success"))
        .otherwise(F.lit("failed"))
    )
    return m.select(
        "seq",
        "ts",
        "reference",
        "ck_seq",
        "user_id",
        "order_id",
        "method",
        outcome.alias("outcome"),
        F.when((outcome == "success") & (rule == "always"), F.coalesce(F.col("transaction_id"), F.lit("manual"))).alias("ack"),
        ((outcome == "success") & (rule == "code") & F.col("otp").isNull()).alias("anomaly"),
    )


def _optimistic(
    cart_seg: DataFrame, probe_rows: DataFrame, failures: DataFrame, stock0: DataFrame, held: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """The replay rows of every product assuming each valid add is accepted, and the products that run short.

    With every valid add accepted, a cart line is a running sum floored at
    zero, restocks follow from the lines at checkout, and stock is a running
    sum per product.  Where that stock never falls below zero at an add, every
    add was indeed accepted and these rows are exact; products where it does
    fall below zero are returned as short, for the sequential replay.
    """
    known = F.coalesce(F.col("known"), F.lit(False))
    q = F.col("quantity")
    rows = (
        cart_seg.select("seq", "user_id", "seg", "product_id", "action", "quantity")
        .unionByName(probe_rows.select("seq", "user_id", "seg", "product_id", F.lit("probe").alias("action"), F.lit(None).cast("long").alias("quantity")))
        .join(stock0, "product_id", "left")
        .withColumn("known", known)
    )
    valid_add = (F.col("action") == "add") & F.col("known") & (q >= 1)
    valid_remove = (F.col("action") == "remove") & (q >= 1)
    rows = rows.withColumns(
        {
            "valid_add": F.coalesce(valid_add, F.lit(False)),
            "valid_remove": F.coalesce(valid_remove, F.lit(False)),
        }
    )
    d = F.when(F.col("valid_add"), q).when(F.col("valid_remove"), -q).otherwise(F.lit(0))
    line = ["user_id", "seg", "product_id"]
    upto = Window.partitionBy(*line).orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("_d", d).withColumn("_s", F.sum("_d").over(upto))
    # A line floored at zero after each event: running sum minus its lowest negative dip.
    rows = rows.withColumn("x", F.col("_s") - F.least(F.lit(0), F.min("_s").over(upto)))
    rows = rows.withColumn("held", F.coalesce(F.lag("x").over(Window.partitionBy(*line).orderBy("seq")), F.lit(0)))
    created = F.col("valid_add") & (F.col("held") == 0)
    rows = rows.withColumn("created_seq", F.last(F.when(created, F.col("seq")), ignorenulls=True).over(upto))
    # Lines, restocks, levels and events all derive from these rows; compute them once.
    rows = saved(rows, "cart-rows")
    finals = rows.filter(F.col("action") != "probe").groupBy(*line).agg(
        F.max_by("x", "seq").alias("q"), F.max_by("created_seq", "seq").alias("created_seq")
    )
    ordered = finals.filter(F.col("seg").isNotNull() & (F.col("q") > 0)).select(*line, "q")
    ordered = ordered.unionByName(held.select(*line, F.col("quantity").alias("q")))
    restocks = failures.join(ordered, ["user_id", "seg"]).select(
        "product_id", "seq", "user_id", "seg", F.col("q").alias("quantity")
    )
    moves = rows.filter(F.col("action") != "probe").select(
        "product_id",
        "seq",
        F.when(F.col("valid_add"), -q).when(F.col("valid_remove") & F.col("known"), q).otherwise(F.lit(0)).alias("delta"),
    ).unionByName(restocks.select("product_id", "seq", F.col("quantity").alias("delta")))
    levels = running_sum(moves.join(stock0.select("product_id"), "product_id", "left_semi"), ["product_id"], "seq", F.col("delta"), "moved")
    levels = saved(
        levels.join(stock0.select("product_id", "stock0"), "product_id").withColumn("level", F.col("stock0") + F.col("moved")), "stock-moves"
    )
    level_at = levels.select("product_id", "seq", "level")
    # Every kind of row is matched with this short list.
    short = saved(
        rows.filter("valid_add")
        .select("product_id", "seq")
        .join(level_at, ["product_id", "seq"])
        .filter(F.col("level") < 0)
        .select("product_id")
        .distinct(),
        "short-products",
    )
    events = rows.filter(F.col("action") != "probe").join(level_at, ["product_id", "seq"], "left").select(
        "product_id",
        F.lit("event").alias("kind"),
        "seq",
        "action",
        "user_id",
        "seg",
        F.when(F.col("valid_add") | F.col("valid_remove"), F.lit("accepted")).otherwise(F.lit("rejected")).alias("outcome"),
        F.when(F.col("known"), F.col("level")).alias("stock_after"),
        (F.col("valid_remove") & (q > F.col("held"))).alias("anomaly"),
        "quantity",
        F.lit(None).cast("long").alias("created_seq"),
    )
    lines = finals.filter(F.col("q") > 0).select(
        "product_id",
        F.lit("line").alias("kind"),
        F.col("seg").alias("seq"),
        F.lit(None).cast("string").alias("action"),
        "user_id",
        "seg",
        F.lit(None).cast("string").alias("outcome"),
        F.lit(None).cast("long").alias("stock_after"),
        F.lit(None).cast("boolean").alias("anomaly"),
        F.col("q").alias("quantity"),
        "created_seq",
    )
    restock_rows = restocks.join(level_at, ["product_id", "seq"]).select(
        "product_id",
        F.lit("restock").alias("kind"),
        "seq",
        F.lit(None).cast("string").alias("action"),
        "user_id",
        "seg",
        F.lit(None).cast("string").alias("outcome"),
        F.col("level").alias("stock_after"),
        F.lit(None).cast("boolean").alias("anomaly"),
        "quantity",
        F.lit(None).cast("long").alias("created_seq"),
    )
    probes = rows.filter(F.col("action") == "probe").select(
        "product_id",
        F.lit("probe").alias("kind"),
        "seq",
        F.lit(None).cast("string").alias("action"),
        "user_id",
        "seg",
        F.lit(None).cast("string").alias("outcome"),
        F.lit(None).cast("long").alias("stock_after"),
        F.lit(None).cast("boolean").alias("anomaly"),
        F.col("x").alias("quantity"),
        F.lit(None).cast("long").alias("created_seq"),
    )
    final_stock = levels.groupBy("product_id").agg(F.max_by("level", "seq").alias("stock_after")).select(
        "product_id",
        F.lit("stock").alias("kind"),
        F.lit(None).cast("long").alias("seq"),
        F.lit(None).cast("string").alias("action"),
        F.lit(None).cast("string").alias("user_id"),
        F.lit(None).cast("long").alias("seg"),
        F.lit(None).cast("string").alias("outcome"),
        "stock_after",
        F.lit(None).cast("boolean").alias("anomaly"),
        F.lit(None).cast("long").alias("quantity"),
        F.lit(None).cast("long").alias("created_seq"),
    )
    out = events.unionByName(lines).unionByName(restock_rows).unionByName(probes).unionByName(final_stock)
    return out, short


def _after(past: ShopReplay, products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(open cart lines as adds, products with the stock before these adds) after an earlier replay."""
    open_lines = past.lines.filter(F.col("seg").isNull())
    adds = open_lines.select(F.col("created_seq").alias("seq"), "user_id", F.lit("add").alias("action"), "product_id", "quantity")
    units = open_lines.groupBy("product_id").agg(F.sum("quantity").alias("_open"))
    levels = past.stock.dropDuplicates(["product_id"]).select("product_id", F.col("stock").alias("_stock")).join(units, "product_id", "left")
    stocked = products.join(levels.withColumnRenamed("product_id", "id"), "id", "left")
    # A product listed since then starts with the stock it was listed with.
    stock = F.coalesce("_stock", "stock") + F.coalesce("_open", F.lit(0))
    return adds, stocked.withColumn("stock", stock).drop("_stock", "_open")


def _past_receipts(past: ShopReplay, rules: DataFrame, confirms: DataFrame) -> DataFrame:
    """Accepted checkouts of an earlier replay that ``confirms`` name, with the payment code they still hold."""
    named = past.checkouts.filter("accepted").join(confirms.select("reference").distinct(), "reference", "left_semi")
    used = past.confirmations.filter((F.col("outcome") == "success") & F.col("ck_seq").isNotNull()).select(F.col("ck_seq").alias("seq")).distinct()
    code = F.when(F.col("_used").isNull(), F.col("issued_code"))
    named = named.drop("initial_status").join(used.withColumn("_used", F.lit(True)), "seq", "left").withColumn("issued_code", code)
    return named.join(rules, "method")


def replay_shop(
    events: DataFrame, products: DataFrame, rules: DataFrame | None = None, materialize: bool = True, past: ShopReplay | None = None
) -> ShopReplay:
    """Replays ``events``; with ``past``, these follow the events of that replay.

    The result then holds what the new events add (see ``GROWING``, and closed lines), and stock and open cart lines as
    they are after them.
    """
    spark = events.sparkSession
    rules = rules if rules is not None else payment_rules(spark)
    e = events
    checkouts = e.filter(F.col("action") == "checkout").join(rules, "method", "left")
    valid_ck = checkouts.filter(F.col("initial_status").isNotNull())
    cart = e.filter(F.col("action").isin("add", "remove")).select("seq", "user_id", "action", "product_id", "quantity")
    first_seq = None
    if past is not None:
        adds, products = _after(past, products)
        first_seq = e.agg(F.coalesce(F.min("seq"), F.lit(2**63 - 1))).first()[0]
        cart = cart.unionByName(adds)

    # Segment: the seq of the user's next checkout with a known method.
    marks = cart.select("seq", "user_id", "action", "product_id", "quantity").unionByName(
        checkouts.select("seq", "user_id", F.when(F.col("initial_status").isNotNull(), F.lit("checkout")).otherwise(F.lit("probe")).alias("action")),
        allowMissingColumns=True,
    )
    marks = marks.withColumn("neg_seq", -F.col("seq"))
    marks = carry_last(marks, ["user_id"], "neg_seq", F.when(F.col("action") == "checkout", F.col("seq")), "next_ck", inclusive=False)
    seg_rows = saved(marks.select("seq", "user_id", "action", "product_id", "quantity", F.col("next_ck").alias("seg")), "cart-segments")
    cart_seg = seg_rows.filter(F.col("action").isin("add", "remove"))
    probes = seg_rows.filter(F.col("action") == "probe").select("seq", "user_id", "seg")

    # Payments, assuming each receipt exists; existence is settled after the stock replay.
    receipts = valid_ck.select("seq", "user_id", "method", "order_id", "reference", "issued_code", "initial_status", "requires_confirmation", "confirm_rule")
    confirms = e.filter(F.col("action") == "confirm").select("seq", "ts", "reference", "otp", "transaction_id", "delivered")
    earlier = None
    if past is not None:
        earlier = saved(_past_receipts(past, rules, confirms).select(receipts.columns), "past-receipts")
        receipts = receipts.unionByName(earlier)
    outcomes = _confirm_outcomes(confirms, receipts)
    failures = outcomes.filter(F.col("outcome") == "failed").select("seq", "user_id", F.col("ck_seq").alias("seg"))
    failures = failures.unionByName(
        valid_ck.filter(F.col("initial_status") == "failed").select("seq", "user_id", F.col("seq").alias("seg"))
    )

    # Lines of earlier orders that a payment failing now returns to stock.
    held = past.lines if past is not None else spark.createDataFrame([], LINE_SCHEMA)
    held = held.join(failures.select("user_id", "seg").distinct(), ["user_id", "seg"], "left_semi")

    # Products each segment touched (any add of the user in that segment).
    touched = cart_seg.filter(F.col("action") == "add").select("user_id", "seg", "product_id").distinct()
    closed = touched.filter(F.col("seg").isNotNull())
    last_fail = failures.groupBy("user_id", "seg").agg(F.max("seq").alias("last_fail"))
    close_rows = closed.join(last_fail, ["user_id", "seg"], "left").select(
        F.col("seg").alias("seq"), F.lit("close").alias("kind"), "user_id", "seg", "product_id", F.lit(None).cast("long").alias("quantity"), "last_fail"
    )
    held_rows = held.join(last_fail, ["user_id", "seg"]).select(
        F.col("seg").alias("seq"), F.lit("held").alias("kind"), "user_id", "seg", "product_id", "quantity", "last_fail"
    )
    fail_rows = failures.join(closed.unionByName(held.select(closed.columns)), ["user_id", "seg"]).select(
        "seq", F.lit("fail").alias("kind"), "user_id", "seg", "product_id", F.lit(None).cast("long").alias("quantity"), F.lit(None).cast("long").alias("last_fail")
    )
    t = touched.select(F.col("user_id").alias("t_user"), F.col("seg").alias("t_seg"), "product_id")
    probe_rows = probes.join(t, (F.col("user_id") == F.col("t_user")) & F.col("seg").eqNullSafe(F.col("t_seg"))).select(
        "seq", F.lit("probe").alias("kind"), "user_id", "seg", "product_id", F.lit(None).cast("long").alias("quantity"), F.lit(None).cast("long").alias("last_fail")
    )
    cart_rows = cart_seg.select(
        "seq", F.col("action").alias("kind"), "user_id", "seg", "product_id", "quantity", F.lit(None).cast("long").alias("last_fail")
    )
    stream = cart_rows.unionByName(close_rows).unionByName(fail_rows).unionByName(probe_rows).unionByName(held_rows)
    stock0 = products.select(F.col("id").alias("product_id"), F.col("stock").alias("stock0"), F.lit(True).alias("known"))
    # Products whose stock never runs short are settled in parallel; the rest are replayed per product.
    optimistic, short = _optimistic(cart_seg, probe_rows, failures, stock0, held)
    stream = stream.join(short, "product_id", "left_semi")
    stream = stream.join(stock0, "product_id", "left").withColumn("known", F.coalesce(F.col("known"), F.lit(False)))
    out = keyed_fold(
        stream,
        ["product_id"],
        ["seq"],
        ["seq", "kind", "user_id", "seg", "quantity", "last_fail", "known", "stock0"],
        _fold,
        FOLD_SCHEMA,
    )
    out = optimistic.join(short, "product_id", "left_anti").unionByName(out)
    if materialize:
        # The replay feeds several outputs; keep one reliable copy instead of replaying per output.
        out = saved(out, "shop-replay")

    event_rows = out.filter(F.col("kind") == "event").select("seq", "product_id", "action", "outcome", "stock_after", "anomaly")
    if first_seq is not None:
        event_rows = event_rows.filter(F.col("seq") >= first_seq)  # without the open lines that came back as adds
    line_rows = out.filter(F.col("kind") == "line").select("user_id", "seg", "product_id", "quantity", "created_seq")
    replayed_stock = out.filter(F.col("kind") == "stock").select("product_id", F.col("stock_after").alias("stock"))
    stock = products.select(F.col("id").alias("product_id"), F.col("stock").alias("stock0")).join(replayed_stock, "product_id", "left").select(
        "product_id", F.coalesce(F.col("stock"), F.col("stock0")).cast("bigint").alias("stock")
    )
    probe_hits = out.filter((F.col("kind") == "probe") & (F.col("quantity") > 0)).select("seq").distinct().withColumn("cart_filled", F.lit(True))

    closed_lines = line_rows.filter(F.col("seg").isNotNull())
    per_order = closed_lines.groupBy("user_id", "seg").agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"))
    ck = checkouts.join(per_order.withColumnRenamed("seg", "seq"), ["user_id", "seq"], "left").join(probe_hits, "seq", "left")
    valid = F.col("initial_status").isNotNull()
    accepted = valid & F.col("lines").isNotNull()
    reason = F.when(accepted, F.lit(None)).when(valid | ~F.coalesce(F.col("cart_filled"), F.lit(False)), F.lit("empty_cart")).otherwise(
        F.lit("unknown_method")
    )
    checkout_rows = ck.select(
        "seq",
        "ts",
        "user_id",
        "method",
        "order_id",
        "reference",
        "issued_code",
        "initial_status",
        accepted.alias("accepted"),
        reason.alias("reject_reason"),
        F.col("lines").cast("int").alias("lines"),
        F.col("units").cast("bigint").alias("units"),
    )
    orders = checkout_rows.filter("accepted").select("seq", "user_id", "order_id")
    if earlier is not None:
        orders = orders.unionByName(earlier.select(orders.columns))
    accepted_refs = orders.select(F.col("seq").alias("ck_seq"), F.lit(True).alias("_exists"))
    conf = outcomes.join(accepted_refs, "ck_seq", "left")
    exists = F.coalesce(F.col("_exists"), F.lit(False))
    confirmations = conf.select(
        "seq",
        "ts",
        "reference",
        F.when(exists, F.col("method")).alias("method"),
        F.when(exists, F.col("outcome")).otherwise(F.lit("rejected")).alias("outcome"),
        F.when(exists, F.col("ack")).alias("ack"),
        F.when(exists, F.col("anomaly")).otherwise(F.lit(False)).alias("anomaly"),
        F.when(exists, F.col("order_id")).alias("order_id"),
        F.when(exists, F.col("ck_seq")).alias("ck_seq"),
    )
    restock_rows = out.filter(F.col("kind") == "restock").select("seq", "user_id", "seg", "product_id", "quantity")
    restocks = restock_rows.join(orders.withColumnRenamed("seq", "seg"), ["user_id", "seg"]).select("seq", "order_id", "product_id", "quantity")
    restock_levels = out.filter(F.col("kind") == "restock").select("seq", "product_id", "stock_after")
    return ShopReplay(event_rows, line_rows, stock, checkout_rows, confirmations, restocks, restock_levels)


def cart_contents(replay: ShopReplay) -> DataFrame:
    """Lines left in carts after the log, numbered in cart order per user."""
    open_lines = replay.lines.filter(F.col("seg").isNull())
    w = Window.partitionBy("user_id").orderBy("created_seq", "product_id")
    return open_lines.select("user_id", "product_id", "quantity", F.row_number().over(w).cast("int").alias("position"))


def _order_lines(replay: ShopReplay, products: DataFrame) -> DataFrame:
    """Order lines keyed by the checkout seq (order ids may be missing in the log)."""
    orders = replay.checkouts.filter("accepted").select(F.col("seq").alias("seg"), "user_id", "order_id")
    lines = replay.lines.filter(F.col("seg").isNotNull()).join(orders.hint("merge"), ["user_id", "seg"])
    w = Window.partitionBy("seg").orderBy("created_seq", "product_id")
    numbered = lines.withColumn("position", F.row_number().over(w).cast("int"))
    catalog = products.select(F.col("id").alias("product_id"), "name", "price", F.lit(True).alias("_listed"))
    return numbered.join(catalog, "product_id", "left").withColumn(
        "line_total", (F.col("price") * F.col("quantity")).cast("decimal(38,2)")
    )


def order_lines(replay: ShopReplay, products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(order lines with current name and price, lines whose product is missing); ``seg`` is the seq of a line's checkout."""
    joined = _order_lines(replay, products)
    good = joined.filter(F.col("_listed")).select(
        "seg", "order_id", "position", "product_id", "name", "price", "quantity", "line_total"
    )
    missing = joined.filter(F.col("_listed").isNull()).select(
        "order_id", "position", "product_id", "quantity", F.lit("product_missing").alias("reject_reason")
    )
    return good, missing


def cart_outcomes(replay: ShopReplay, events: DataFrame, products: DataFrame) -> DataFrame:
    """The replay's add and remove events with the reason of every refusal.

    ``reject_reason`` is ``bad_quantity`` (missing or below one), ``unknown_product`` or ``out_of_stock``; null where
    the event was accepted.
    """
    asked = events.filter(F.col("action").isin("add", "remove")).select("seq", "quantity").dropDuplicates(["seq"])
    listed = products.select(F.col("id").alias("product_id"), F.lit(True).alias("_listed")).dropDuplicates(["product_id"])
    reason = (
        F.when(F.coalesce(F.col("quantity"), F.lit(0)) < 1, "bad_quantity")
        .when(F.col("_listed").isNull(), "unknown_product")
        .otherwise("out_of_stock")
    )
    joined = replay.events.join(asked, "seq", "left").join(listed, "product_id", "left")
    return joined.select(*replay.events.columns, F.when(F.col("outcome") == "rejected", reason).alias("reject_reason"))


def checkout_orders(replay: ShopReplay, products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted checkouts as orders with receipt, refused checkouts with reason)."""
    subtotal = _order_lines(replay, products).groupBy("seg").agg(F.sum("line_total").cast("decimal(38,2)").alias("subtotal"))
    ck = replay.checkouts
    accepted = ck.filter("accepted").join(subtotal.withColumnRenamed("seg", "seq").hint("merge"), "seq", "left").select(
        "order_id",
        "seq",
        "ts",
        "user_id",
        "method",
        "reference",
        F.when(F.col("initial_status") == "success", F.lit("paid"))
        .when(F.col("initial_status") == "failed", F.lit("failed"))
        .otherwise(F.lit("created"))
        .alias("status"),
        F.col("initial_status").alias("receipt_status"),
        "lines",
        "units",
        F.coalesce(F.col("subtotal"), F.lit(0).cast("decimal(38,2)")).alias("subtotal"),
    )
    refused = ck.filter(~F.col("accepted")).select("seq", "user_id", "method", "order_id", "reject_reason")
    return accepted, refused


def order_reconciliation(replay: ShopReplay, products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(final status per order with confirmation counts, stock returned per product)."""
    orders, _ = checkout_orders(replay, products)
    settled = replay.confirmations.filter(F.col("outcome").isin("success", "failed"))
    counts = settled.groupBy("ck_seq").agg(
        F.count_if(F.col("outcome") == "success").alias("successes"),
        F.count_if(F.col("outcome") == "failed").alias("failures"),
        F.max_by("outcome", "seq").alias("last_outcome"),
    )
    joined = orders.join(counts.withColumnRenamed("ck_seq", "seq").hint("merge"), "seq", "left")
    status = F.when(F.col("last_outcome") == "success", F.lit("paid")).when(F.col("last_outcome") == "failed", F.lit("failed")).otherwise(
        F.col("status")
    )
    failures = F.coalesce(F.col("failures"), F.lit(0))
    result = joined.select(
        "seq",
        "order_id",
        status.alias("status"),
        F.coalesce(F.col("successes"), F.lit(0)).cast("bigint").alias("successes"),
        failures.cast("bigint").alias("failures"),
        (failures * F.col("units")).cast("bigint").alias("restocked_units"),
    )
    deltas = replay.restocks.groupBy("product_id").agg(F.sum("quantity").cast("bigint").alias("returned_units"))
    return result, deltas


def order_summaries(replay: ShopReplay, products: DataFrame) -> DataFrame:
    lines = _order_lines(replay, products)
    text = F.concat(F.coalesce(F.col("name"), F.lit("")), F.lit(" x"), F.col("quantity").cast("string"))
    grouped = lines.groupBy("seg", "order_id").agg(
        F.sum("line_total").cast("decimal(38,2)").alias("subtotal"),
        F.sort_array(F.collect_list(F.struct("position", text.alias("text")))).alias("parts"),
    )
    return grouped.select(
        "order_id",
        F.substring("order_id", 1, 8).alias("short_id"),
        "subtotal",
        F.array_join(F.transform("parts", lambda p: p["text"]), ", ").alias("summary"),
    )


def cart_totals(replay: ShopReplay, products: DataFrame, users: DataFrame) -> DataFrame:
    open_lines = replay.lines.filter(F.col("seg").isNull())
    priced = open_lines.join(products.select(F.col("id").alias("product_id"), "price"), "product_id", "left")
    per_user = priced.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("units"),
        F.sum(F.col("price") * F.col("quantity")).alias("total"),
    )
    return users.select(F.col("id").alias("user_id")).join(per_user, "user_id", "left").select(
        "user_id",
        F.coalesce(F.col("lines"), F.lit(0)).cast("int").alias("lines"),
        F.coalesce(F.col("units"), F.lit(0)).cast("bigint").alias("units"),
        F.coalesce(F.col("total"), F.lit(0)).cast("decimal(38,2)").alias("total"),
    )


def cart_view(replay: ShopReplay, products: DataFrame) -> DataFrame:
    """Each open cart line with its product's name and line total, and the total of its cart."""
    catalog = products.select(F.col("id").alias("product_id"), "name", "price")
    lines = cart_contents(replay).join(catalog, "product_id", "left").withColumn("line_total", (F.col("price") * F.col("quantity")).cast("decimal(38,2)"))
    totals = lines.groupBy("user_id").agg(F.sum("line_total").cast("decimal(38,2)").alias("cart_total"))
    return lines.join(totals, "user_id").select("user_id", "product_id", "position", "name", "quantity", "line_total", "cart_total")


def paid_sales(replay: ShopReplay, products: DataFrame) -> DataFrame:
    """The lines of all orders that ended up paid, as rows of the sales ledger."""
    status, _ = order_reconciliation(replay, products)
    paid = status.filter(F.col("status") == "paid").select(F.col("seq").alias("seg")).join(
        replay.checkouts.select(F.col("seq").alias("seg"), "ts").hint("merge"), "seg"
    )
    price = F.col("price").cast("decimal(18,2)")
    lines = _order_lines(replay, products.drop("category_id")).join(paid.hint("merge"), "seg")
    return lines.join(products.select(F.col("id").alias("product_id"), "category_id"), "product_id", "left").select(
        F.concat(F.col("seg").cast("string"), F.lit("-"), F.col("position").cast("string")).alias("sale_id"),
        utc_wall_clock("ts", session_time_zone(products.sparkSession)).cast("date").alias("sale_date"),
        F.col("name").alias("product"),
        F.col("category_id").alias("category"),
        "quantity",
        price.alias("unit_price"),
        F.col("line_total").cast("decimal(18,2)").alias("revenue"),
        F.col("user_id").alias("customer_id"),
        F.lit(None).cast("string").alias("region"),
    )


def payment_success(replay: ShopReplay, products: DataFrame) -> DataFrame:
    """Per month and method: orders by final status, their amounts, and the mean time until the first payment."""
    orders, _ = checkout_orders(replay, products)
    status, _ = order_reconciliation(replay, products)
    paid_at = replay.confirmations.filter(F.col("outcome") == "success").groupBy(F.col("ck_seq").alias("seq")).agg(F.min_by("ts", "seq").alias("paid_at"))
    joined = orders.drop("status").join(status.select("seq", "status"), "seq").join(paid_at, "seq", "left")
    month = F.date_format(utc_wall_clock("ts", session_time_zone(products.sparkSession)), "yyyy-MM")
    paid = F.col("status") == "paid"
    hours = (F.unix_micros("paid_at") - F.unix_micros("ts")) / 3.6e9
    amount = lambda rows: F.coalesce(F.sum(F.when(rows, F.col("subtotal"))), F.lit(0)).cast("decimal(38,2)")
    report = joined.groupBy(month.alias("month"), "method").agg(
        F.count("*").alias("orders"),
        F.count_if(paid).alias("paid"),
        F.count_if(F.col("status") == "failed").alias("failed"),
        F.count_if(F.col("status") == "created").alias("open"),
        amount(paid).alias("paid_amount"),
        amount(~paid).alias("lost_amount"),
        F.avg(hours).alias("hours_to_pay"),
    )
    share = (F.col("paid") / F.col("orders") * 100).alias("paid_pct")
    return report.select("month", "method", "orders", "paid", "failed", "open", share, "paid_amount", "lost_amount", "hours_to_pay")


def open_carts(replay: ShopReplay, products: DataFrame) -> DataFrame:
    """Per product: carts still holding it after the log, units and their value at current prices."""
    open_lines = replay.lines.filter(F.col("seg").isNull())
    per_product = open_lines.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("carts"), F.sum("quantity").cast("bigint").alias("units")
    )
    return per_product.join(products.select(F.col("id").alias("product_id"), "name", "price"), "product_id", "left").select(
        "product_id", "name", "carts", "units", (F.col("units") * F.col("price")).cast("decimal(38,2)").alias("value")
    )


def stock_ledger(replay: ShopReplay) -> DataFrame:
    """Stock of each known product after every cart event and every restock from a failed payment."""
    events = replay.events.filter(F.col("stock_after").isNotNull()).select(
        "seq", "product_id", F.col("action").alias("kind"), "outcome", "stock_after"
    )
    restocks = replay.restock_levels.select("seq", "product_id", F.lit("restock").alias("kind"), F.lit("accepted").alias("outcome"), "stock_after")
    return events.unionByName(restocks)
