"""Mixing sources to target weights by weighted sampling without replacement.

Every document draws an exponential key divided by its quality weight, so a
better document tends to come first. A source that is due more than its own
size is taken whole as often as fits; the rest of its budget goes to documents
in key order, up to the word where the budget ends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlake.sources.warehouse import cut_lineage

WEIGHTS = (5, 2, 1)
SHARE = 1.5
EPOCHS = 2
SEED = 17
BUCKETS = 4096


def word_count(text: str = "text") -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("long")


def quality(text: str = "text") -> Column:
    """A quality weight from 0.5 to 1, higher the more of a text is letters, spaces and plain marks."""
    whole = F.length(text)
    odd = F.length(F.regexp_replace(F.col(text), r"[\p{L}\s.,;:?'-]++", ""))
    return F.when(whole > 0, 1 - odd / whole / 2).otherwise(F.lit(0.5))


def source_targets(sizes: DataFrame, share: float = SHARE, epochs: int = EPOCHS) -> DataFrame:
    """(source, source_size, target) for one row (source, source_size) a source.

    Sources in code-point order, null last, weigh 5, 2, 1 and so on. They
    divide ``share`` of all words by weight; a target stops at ``epochs``
    times its source, and the excess goes to the others by weight. A target is
    therefore the smaller of its stop and a common level times its weight, and
    the level is found from running sums in the order in which sources stop.
    """
    position = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in WEIGHTS)), (position % len(WEIGHTS) + 1).cast("int"))
    weighed = sizes.withColumn("weight", weight).withColumn("stop", F.col("source_size") * float(epochs))
    by_level = Window.orderBy(F.col("stop") / F.col("weight"), F.col("source").asc_nulls_last())
    everyone = Window.partitionBy()
    running = weighed.select(
        "*",
        F.row_number().over(by_level).alias("at"),
        (F.sum("stop").over(by_level.rowsBetween(Window.unboundedPreceding, 0)) - F.col("stop")).alias("stopped"),
        F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing)).alias("open"),
        (F.sum("source_size").over(everyone) * share).alias("budget"),
    )
    level = (F.col("budget") - F.col("stopped")) / F.col("open")
    enough = F.col("stopped") + F.col("stop") / F.col("weight") * F.col("open") >= F.col("budget")
    leveled = running.withColumn("level", F.min_by(F.when(enough, level), F.when(enough, F.col("at"))).over(everyone))
    target = F.least(F.col("stop"), F.coalesce("level", F.col("stop") / F.col("weight")) * F.col("weight"))
    return leveled.select("source", "source_size", target.alias("target"))


def mix(docs: DataFrame, seed: int = SEED, share: float = SHARE, epochs: int = EPOCHS) -> DataFrame:
    """(doc_id, source, size, source_size, target, taken) for every row of ``docs``.

    ``taken`` is how many of a document's words the mix holds, repeats
    counted: whole epochs first, then once more for documents early in key
    order. The document where the budget ends gives only the words up to it.
    A source's taken words are its target rounded down. Null and blank texts
    have size 0 and null sources form one source; repeated rows draw one key
    and stand side by side. Other columns are ignored.
    """
    drawn = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) + 1) / float((1 << 53) + 1)
    rows = cut_lineage(docs.select("doc_id", "source", word_count().alias("size"), quality().alias("quality")).select(
        "doc_id", "source", "size", (-F.log(drawn) / F.col("quality")).alias("key")))
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, share, epochs)
    # A large source is summed in parallel, one range of keys at a time.
    bucket = F.floor((1 - F.exp(-F.col("key"))) * BUCKETS).cast("int")
    keyed = rows.withColumn("bucket", bucket)
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = keyed.groupBy("source", "bucket").agg(F.sum("size").alias("n")).select(
        F.col("source").alias("s"), F.col("bucket").alias("b"), F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    order = Window.partitionBy("source", "bucket").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = keyed.withColumn("within", F.coalesce(F.sum("size").over(order), F.lit(0)))
    placed = placed.join(before, F.col("source").eqNullSafe(F.col("s")) & (F.col("bucket") == F.col("b"))).drop("s", "b")
    named = targets.withColumnRenamed("source", "t")
    due = placed.join(named, F.col("source").eqNullSafe(F.col("t")))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    rest = F.floor(F.col("target")) - whole * F.col("source_size")
    once_more = F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("before") - F.col("within")))
    return due.select("doc_id", "source", "size", "source_size", "target",
                      (whole * F.col("size") + once_more).cast("long").alias("taken"))


def mixed_documents(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """``docs`` as the mix holds them: each row as often as it is taken, in whole documents.

    A document of which at least half is taken beyond its whole epochs
    appears once more; one without words is left out. All columns are kept.
    """
    taken = mix(docs, seed).where("size > 0").withColumn("times", F.floor(F.col("taken") / F.col("size") + 0.5).cast("int"))
    times = taken.where("times > 0").groupBy(F.col("doc_id").alias("_id")).agg(F.max("times").alias("_times"))
    joined = docs.join(times, F.col("doc_id").eqNullSafe(F.col("_id")))
    return joined.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_times"))).select(*docs.columns)
