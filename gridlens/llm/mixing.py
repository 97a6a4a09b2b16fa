"""Mixing of sources to target weights with a low-discrepancy schedule.

The words of each source form an axis of shuffled documents, cut into blocks of
equal size.  Slots of the mix are given to sources by golden-ratio points on the
line of cumulative weights, so every stretch of the mix has nearly the right
shares.  The k-th slot of a source takes the k-th block of its axis.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_WORDS = 2048
BUCKET_ROWS = 20_000  # rows of a source that one task puts in order
GOLDEN = 0.6180339887498949
GOLDEN_MILLION = (2**20 * 0.6180339887498949) % 1  # the same for 2**20 steps, which keeps the fraction exact


def count_words(docs: DataFrame) -> DataFrame:
    """doc_id, source and size, the number of words between ASCII white space.  docs: doc_id, text, source."""
    size = F.coalesce(F.size(F.regexp_extract_all("text", F.lit(r"([^\x20\x09-\x0D]+)"), F.lit(0))), F.lit(0))
    return docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), F.when(F.col("text").isNull(), 0).otherwise(size).cast("long").alias("size"))


def cycled_weights(docs: DataFrame, weights: list[int]) -> DataFrame:
    """source, weight: sources in the order of their code points, null last, take the weights in turn."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return docs.select("source").distinct().select("source", F.element_at(F.array(*map(F.lit, weights)), F.pmod(place, F.lit(len(weights))) + 1).alias("weight"))


def source_targets(docs: DataFrame, weights: DataFrame, share: float, most: float) -> DataFrame:
    """source, source_size, target: shares by weight of ``share`` times all words, none above ``most`` times its source.

    What a source cannot give is shared out again by weight among the others.
    """
    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size")).join(weights.withColumnRenamed("source", "named"), F.col("source").eqNullSafe(F.col("named")))
    everything = Window.partitionBy(F.lit(1))
    order = everything.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_first())
    full = most * F.col("source_size")
    before = F.coalesce(F.sum(full).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    leveled = sizes.withColumn("level", (share * F.sum("source_size").over(everything) - before) / left)
    common = F.max(F.when(F.col("level") * F.col("weight") < full, F.col("level"))).over(everything)
    return leveled.select("source", "source_size", F.least(full, F.coalesce(common * F.col("weight"), full)).alias("target"))


def _positions(docs: DataFrame) -> DataFrame:
    """Shuffle the documents of each source and find where each begins on the source's axis; large sources in buckets."""
    buckets = max(1, docs.count() // BUCKET_ROWS)
    mixed = docs.withColumn("order", F.xxhash64("doc_id", "size")).withColumn("bucket", F.pmod(F.shiftright("order", 20), F.lit(buckets)))
    sums = mixed.groupBy("source", "bucket").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(F.col("source").alias("s"), F.col("bucket").alias("b"), F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("base"))
    inside = Window.partitionBy("source", "bucket").orderBy("order", "doc_id")
    return (
        mixed.withColumn("end", F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("nth", F.row_number().over(inside))
        .join(sums, F.col("source").eqNullSafe(F.col("s")) & (F.col("bucket") == F.col("b")))
        .select("doc_id", "source", "size", "bucket", "nth", (F.col("base") + F.col("end") - F.col("size")).alias("begin"))
    )


def source_schedule(targets: DataFrame, block: int = BLOCK_WORDS) -> DataFrame:
    """slot, source, nth: which source fills each slot of the mix, and the how manieth slot of the source it is.

    Slots that the points leave a source short of follow at the end.
    """
    total = Window.partitionBy(F.lit(1))
    running = total.orderBy(F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    need = F.ceil(F.col("target") / block)
    line = targets.select("source", need.alias("need"), F.sum(need).over(running).alias("high"), F.sum(need).over(total).alias("slots")).where("need > 0").checkpoint()
    first = line.select("slots", F.count(F.lit(1)).over(total).alias("sources")).first()
    slots, sources = (first["slots"], first["sources"]) if first else (0, 1)

    point = (F.col("id") % 2**20 * GOLDEN + F.floor(F.col("id") / 2**20) * GOLDEN_MILLION) % 1
    points = targets.sparkSession.range(slots).select(F.col("id").alias("slot"), (point * slots).alias("at"))
    low = F.col("high") - F.col("need")
    cell = slots / sources
    cells = line.select("source", "need", low.alias("low"), "high", F.explode(F.sequence(F.floor(low / cell), F.floor(F.col("high") / cell))).alias("cell"))
    given = points.withColumn("cell", F.floor(F.col("at") / cell)).join(cells, "cell").where("at >= low and at < high").select("slot", "source", "need", F.floor(F.col("slot") / BUCKET_ROWS).alias("stretch"))

    counts = given.groupBy("source", "need", "stretch").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("source").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    base = counts.select(F.col("source").alias("s"), F.col("stretch").alias("t"), F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))
    inside = Window.partitionBy("source", "stretch").orderBy("slot")
    ranked = given.withColumn("nth", F.row_number().over(inside) - 1).join(base, F.col("source").eqNullSafe(F.col("s")) & (F.col("stretch") == F.col("t")))
    ranked = ranked.withColumn("nth", F.col("base") + F.col("nth")).where("nth < need").select("slot", "source", "nth")

    had = counts.groupBy("source").agg(F.sum("n").alias("had")).withColumnRenamed("source", "s")
    short = line.join(had, F.col("source").eqNullSafe(F.col("s")), "left").withColumn("had", F.coalesce("had", F.lit(0))).where("had < need")
    missing = short.select((slots + F.col("high")).alias("slot"), "source", F.explode(F.sequence("had", F.col("need") - 1)).alias("nth"))
    return ranked.union(missing)


def mix_pieces(docs: DataFrame, targets: DataFrame, block: int = BLOCK_WORDS) -> DataFrame:
    """What each slot takes of each document: the columns of docs and target, slot, first (word of the document) and words.

    docs: doc_id, source, size.  A document that no slot takes has one row
    without slot and with 0 words.
    """
    joined = _positions(docs).withColumnRenamed("nth", "place").join(targets.withColumnRenamed("source", "named"), F.col("source").eqNullSafe(F.col("named"))).drop("named")
    # The axis is read again from its start until the target is reached.
    rounds = F.sequence(F.lit(0).cast("long"), F.greatest(F.ceil(F.col("target") / F.greatest("source_size", F.lit(1))) - 1, F.lit(0).cast("long")))
    read = joined.withColumn("round", F.explode(rounds)).withColumn("from", F.col("begin") + F.col("round") * F.col("source_size"))
    until = F.greatest(F.least(F.col("from") + F.col("size"), F.ceil("target")), "from")
    read = read.withColumn("to", until)
    last = F.greatest(F.floor((F.col("to") - 1) / block), F.floor(F.col("from") / block))
    parts = read.withColumn("part", F.explode(F.sequence(F.floor(F.col("from") / block), last)))
    schedule = source_schedule(targets, block).select("slot", F.col("source").alias("s"), "nth")
    low, high = F.greatest("from", F.col("part") * block), F.least("to", (F.col("part") + 1) * block)
    words = F.when(F.col("slot").isNotNull(), F.greatest(high - low, F.lit(0))).otherwise(0).cast("long")
    return parts.join(schedule, F.col("source").eqNullSafe(F.col("s")) & (F.col("part") == F.col("nth")), "left").select(
        "doc_id", "source", "size", "source_size", "target", "bucket", "place", "slot", (low - F.col("from")).alias("first"), words.alias("words")
    )


def mix_sources(docs: DataFrame, weights: DataFrame, share: float, most: float = 2, block: int = BLOCK_WORDS) -> DataFrame:
    """How many words the mix takes of every document, repeats counted.

    docs: doc_id, source, size; other columns are ignored.  weights: source,
    weight (positive).  Returns one row per input row: doc_id, size,
    source_size, target and taken.  A null source is a source like any other;
    empty documents give nothing; the same input gives the same mix.
    """
    docs = docs.select("doc_id", "source", "size").checkpoint()
    targets = source_targets(docs, weights, share, most).checkpoint()
    pieces = mix_pieces(docs, targets, block)
    return pieces.groupBy("source", "bucket", "place", "doc_id", "size", "source_size", "target").agg(F.sum("words").alias("taken")).drop("bucket", "place", "source")


def scheduled_documents(docs: DataFrame, weights: DataFrame, share: float, most: float = 2, block: int = BLOCK_WORDS) -> DataFrame:
    """doc_id and slot for each time that the mix takes a document, to the nearest whole number.

    Arguments as for mix_sources.  Of rows that share a doc_id, the one taken
    most often counts.
    """
    docs = docs.select("doc_id", "source", "size").checkpoint()
    pieces = mix_pieces(docs, source_targets(docs, weights, share, most).checkpoint(), block).where("words > 0")
    begins = F.array_sort(F.collect_list(F.when(F.col("first") == 0, F.col("slot"))))
    taken = pieces.groupBy("source", "bucket", "place", "doc_id", "size").agg(F.round(F.sum("words") / F.col("size")).cast("int").alias("times"), begins.alias("slots"))
    slots = taken.where("times > 0").groupBy("doc_id").agg(F.max(F.struct("times", F.slice("slots", 1, F.col("times")).alias("slots"))).alias("most"))
    return slots.select("doc_id", F.explode("most.slots").alias("slot"))
