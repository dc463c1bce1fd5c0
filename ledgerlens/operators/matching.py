"""One-to-one matching of cancellations to the purchases they reverse.

Within a match key, events are processed in time order (purchases before
cancellations at equal times) and each cancellation closes the latest
purchase that is still open - a stack.  An as-of join would be wrong because
it can reuse a purchase.

Rows are range-partitioned once, on key and time, so a key with an enormous
history is spread over many tasks.  Every range runs its own stacks.  Only a key
that continues from one range to the next needs more, and of it only a summary:
how many purchases a range leaves open, and how many of its cancellations found
nothing to close.  Merging the summaries in order (one or two per range) tells which
stretch of such cancellations closes which stretch of an earlier range's open
purchases, and an equi-join on the place in that stack pairs them up.

Only purchases whose key occurs among the cancellations take part (a
semi-join first).  Matching is causal, so it is done once over all history;
a decision cutoff is a filter on the cancellation date of the result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.session import materialize

MATCH_KEY = ["customer_id", "stock_code", "abs_quantity", "price"]
LINE = ["invoice", "stock_code", "description", "quantity", "invoice_date", "price", "customer_id", "country"]
PURCHASE = {"invoice": "purchase_invoice", "invoice_date": "purchase_date", "description": "purchase_description",
            "country": "purchase_country"}
#: What a range finds out about a row.  For a cancellation: purchases of the range
#: open before it, cancellations of the range before it that found none, and the date
#: of the oldest open one.  For a purchase left open: its place, from the oldest.
_FOUND = "range int, continues boolean, open long, unmet long, oldest timestamp_ntz, place long"


def _match_range(batches: Iterable[pa.RecordBatch], schema: T.StructType) -> Iterator[pa.RecordBatch]:
    """Run the stacks of one range, whose rows come in order of key and time.

    Gives every cancellation, and the purchases that the last key leaves open;
    ``continues`` marks the first key, which may have begun in an earlier range.
    """
    number, key, continues, out = TaskContext.get().partitionId(), None, False, []
    stack, unmet = [], 0

    def batch_of(rows: list[dict]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{name: row.get(name) for name in schema.names} for row in rows], arrow_schema)

    arrow_schema = _arrow(schema)
    for batch in batches:
        for row in batch.to_pylist():
            own = tuple(row[k] for k in MATCH_KEY)
            if own != key:
                continues, key, stack, unmet = key is None, own, [], 0
            if row["kind"] == 0:
                stack.append(row)
                continue
            row |= {"range": number, "continues": continues, "open": len(stack), "unmet": unmet, "oldest": stack[0]["invoice_date"] if stack else None}
            if stack:
                closed = stack.pop()
                row |= {name: closed[c] for c, name in PURCHASE.items()}
            else:
                unmet += 1
            out.append(row)
        yield batch_of(out)
        out = []
    yield batch_of([row | {name: row[c] for c, name in PURCHASE.items()} | {"range": number, "continues": continues, "place": place}
                    for place, row in enumerate(stack)])


def _arrow(schema: T.StructType) -> pa.Schema:
    kinds = {"string": pa.string(), "bigint": pa.int64(), "int": pa.int32(), "double": pa.float64(), "boolean": pa.bool_(),
             "timestamp_ntz": pa.timestamp("us")}
    return pa.schema([(f.name, kinds[f.dataType.simpleString()]) for f in schema.fields])


def merge_ranges(summaries: Iterable[Row]) -> tuple[list[tuple], list[tuple]]:
    """Carry open purchases from range to range.

    Takes, per range and key, ``left`` (purchases left open), ``unmet`` (cancellations that
    found none) and ``oldest``.  Returns for each range that continues a key how many
    purchases earlier ranges left it and the date of the oldest, and stretches of
    cancellations (range, first, last) with the range whose purchases they close and
    the place that the first one closes; each next one closes the place before.
    """
    inherited, stretches, key, stack = [], [], None, []
    for s in sorted(summaries, key=lambda r: (r["range"], not r["continues"])):
        own = tuple(s[k] for k in MATCH_KEY)
        if own != key:
            key, stack = own, []
        if s["continues"] and stack:
            inherited.append((s["range"], sum(left for _, left, _ in stack), stack[0][2]))
        first, unmet = 0, s["unmet"]
        while unmet and stack:
            origin, left, oldest = stack.pop()
            taken = min(unmet, left)
            stretches.append((s["range"], first, first + taken - 1, origin, left - 1))
            first, unmet = first + taken, unmet - taken
            if left > taken:
                stack.append((origin, left - taken, oldest))
        if s["left"]:
            stack.append((s["range"], s["left"], s["oldest"]))
    return inherited, stretches


def match_cancellations(purchases: DataFrame, cancellations: DataFrame) -> DataFrame:
    """Match every cancellation line to at most one purchase line.

    Both inputs carry invoice, stock_code, description, quantity, invoice_date,
    price, customer_id and country.  Returns one row per cancellation with the
    cancellation's columns plus ``matched``, ``purchase_invoice``,
    ``purchase_date``, ``purchase_description``, ``purchase_country``,
    ``open_purchases`` (open purchases of the key just before closing),
    ``ambiguous`` and ``earliest_open_date`` (the bottom of the stack then).
    """
    spark = purchases.sparkSession
    with_key = lambda df, kind: df.select(*LINE, F.abs("quantity").alias("abs_quantity"), F.lit(kind).alias("kind"))
    canc = with_key(cancellations, 1)
    purch = with_key(purchases, 0).join(canc.select(*MATCH_KEY).distinct(), on=MATCH_KEY, how="left_semi")
    order = [*[F.col(k).asc_nulls_first() for k in MATCH_KEY], "invoice_date", "kind", "invoice",
             F.col("description").asc_nulls_first(), F.col("country").asc_nulls_first()]
    events = purch.unionByName(canc)
    schema = T.StructType([*events.schema.fields, *[T.StructField(name, events.schema[c].dataType) for c, name in PURCHASE.items()],
                           *spark.createDataFrame([], _FOUND).schema.fields])
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Written once, so every later step sees the same ranges.
    found = materialize(events.repartitionByRange(ranges, *order).sortWithinPartitions(*order)
                        .mapInArrow(lambda batches: _match_range(batches, schema), schema))
    left, cancels = found.where("kind = 0"), found.where("kind = 1")

    # One or two rows per range: its first key and its last.
    summaries = (found.where("continues or kind = 0").groupBy("range", "continues", *MATCH_KEY)
                 .agg(F.count_if(F.col("kind") == 0).alias("left"), F.count_if((F.col("kind") == 1) & (F.col("open") == 0)).alias("unmet"),
                      F.min(F.when(F.col("kind") == 0, F.col("invoice_date"))).alias("oldest")).collect())
    inherited, stretches = merge_ranges(summaries)
    inherited = spark.createDataFrame(inherited, "range int, earlier long, earliest timestamp_ntz").withColumn("continues", F.lit(True))
    stretches = spark.createDataFrame(stretches, "in_range int, first long, last long, origin int, top long")

    cancels = (cancels.join(F.broadcast(inherited), ["range", "continues"], "left")
               .withColumn("earlier", F.greatest(F.coalesce("earlier", F.lit(0)) - F.col("unmet"), F.lit(0))))
    inside = cancels.where((F.col("open") > 0) | (F.col("earlier") == 0))
    across = (cancels.where((F.col("open") == 0) & (F.col("earlier") > 0)).drop(*PURCHASE.values(), "place")
              .join(F.broadcast(stretches), (F.col("range") == F.col("in_range")) & F.col("unmet").between(F.col("first"), F.col("last")))
              .withColumn("place", F.col("top") - (F.col("unmet") - F.col("first")))
              .join(left.select(F.col("range").alias("origin"), "place", *PURCHASE.values()), ["origin", "place"]))
    height = F.col("open") + F.col("earlier")
    return inside.unionByName(across.select(*inside.columns)).select(
        *LINE, (height > 0).alias("matched"), *PURCHASE.values(), height.cast("int").alias("open_purchases"), (height > 1).alias("ambiguous"),
        F.when(F.col("earlier") > 0, F.col("earliest")).otherwise(F.col("oldest")).alias("earliest_open_date"))


def closed_purchases(matches: DataFrame, cutoff=None) -> DataFrame:
    """Identity of purchases closed by a cancellation dated before ``cutoff``
    (all matched cancellations when it is None)."""
    m = matches.where(F.col("matched"))
    if cutoff is not None:
        m = m.where(F.col("invoice_date") < F.lit(cutoff).cast("timestamp_ntz"))
    return m.select(
        F.col("purchase_invoice").alias("invoice"), "stock_code", "customer_id", "price",
        F.abs(F.col("quantity")).alias("quantity"), F.col("purchase_date").alias("invoice_date"),
        F.col("purchase_description").alias("description"), F.col("purchase_country").alias("country"),
        F.col("invoice").alias("cancel_invoice"), F.col("invoice_date").alias("cancel_date"))
