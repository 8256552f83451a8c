"""A training mix of sources at target weights, drawn by document quality."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

WORD = "[^\\x20\\x09-\\x0D]+"
# Ranges that the keys of a source are cut into; each is ordered by its own task.
KEY_RANGES = 64


def letter_share(text: Column) -> Column:
    """Quality weight of a text: the share of letters among its characters, from 0.05 to 1."""
    letters = F.length(F.regexp_replace(text, "[^\\p{L}]+", ""))
    return F.greatest(F.lit(0.05), F.coalesce(letters / F.nullif(F.length(text), F.lit(0)), F.lit(0.05)))


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Word targets of the sources in ``sizes`` (``source, source_size``).

    Sources in code point order, NULL last, take the ``weights`` in turn and
    divide ``share`` times all words.  No source gets more than ``most`` times
    its own words; what it can't take goes to the others by weight.  The table
    has one row per source.
    """
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.pmod(F.col("place") - 1, F.lit(len(weights))) + 1).cast("int"))
    ranked = sizes.withColumn("place", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
    ranked = ranked.withColumn("weight", weight).withColumn("limit", F.col("source_size") * float(most))
    # Sources fill up in the order of limit to weight; the level is what a unit of weight gets once they are full.
    order = Window.orderBy(F.col("limit") / F.col("weight"), "place")
    full = F.coalesce(F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    everything = F.sum("source_size").over(Window.partitionBy()) * float(share)
    levels = ranked.withColumn("level", (everything - full) / left)
    # From the first source that isn't filled on, all get the level of that source.
    own = F.min(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.struct(F.col("limit") / F.col("weight"), "place", "level")))
    level = own.over(Window.partitionBy())["level"]
    return levels.withColumn("target", F.coalesce(F.least("limit", level * F.col("weight")), F.col("limit"))).select(
        "source", "source_size", "target"
    )


def mix_sources(
    docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: int = 2, quality: Column | None = None
) -> DataFrame:
    """Decide how many words the mix takes from every document.

    A source whose target is at least its size is taken whole as often as it
    fits.  The rest is a weighted sample without replacement: each document
    gets an exponential key divided by its quality, and documents are taken in
    key order until the budget is used; the one on the border is taken if more
    than half of it fits.  Keys come from hashes, so reruns agree.

    Adds ``size`` (words of ``text``; a NULL text has none), ``source_size``,
    ``target`` (of the document's source) and ``taken`` (words taken, repeats
    counted).  Columns of these names in the input are replaced.  NULL sources
    form one source.
    """
    text = F.col("text").cast("string")
    uniform = (F.pmod(F.xxhash64(F.col("doc_id").cast("string"), F.lit(11)), F.lit((1 << 52) - 1)) + 1) / float(1 << 52)
    rate = letter_share(text) if quality is None else F.greatest(F.coalesce(quality.cast("double"), F.lit(0.0)), F.lit(1e-6))
    rows = (
        docs.drop("source_size", "target", "taken")
        .withColumn("size", F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long"))
        .withColumn("__key", -F.log(uniform) / rate)
        .withColumn("__range", F.floor((1 - F.exp(-F.col("__key"))) * KEY_RANGES).cast("int"))
    )
    ranges = rows.groupBy("source", "__range").agg(F.sum("size").alias("words"))
    targets = source_targets(ranges.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share, most)
    earlier = Window.partitionBy("source").orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.withColumn("__start", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
    starts = starts.withColumnRenamed("source", "s").join(targets, F.col("s").eqNullSafe(F.col("source"))).drop("source", "words")
    starts = starts.withColumnRenamed("__range", "r")

    order = Window.partitionBy("source", "__range").orderBy("__key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("__before", F.coalesce(F.sum("size").over(order), F.lit(0)))
    located = placed.join(starts, F.col("source").eqNullSafe(F.col("s")) & (F.col("__range") == F.col("r")))
    epochs = F.floor(F.col("target") / F.nullif(F.col("source_size"), F.lit(0)))
    rest = F.col("target") - epochs * F.col("source_size")
    more = F.col("__start") + F.col("__before") + F.col("size") / 2 <= rest
    taken = F.col("size") * (F.coalesce(epochs, F.lit(0)) + F.coalesce(more & (epochs < most), F.lit(False)).cast("int"))
    return located.withColumn("taken", taken.cast("long")).drop("__key", "__range", "__before", "__start", "s", "r")
