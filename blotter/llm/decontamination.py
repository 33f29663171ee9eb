"""Find benchmark passages in training documents, also with words replaced.

Spaced seeds: a mask takes two words and ignores those between them.  If enough
words of an item agree with a document, two that agree are close together,
however the replaced ones lie, so a few fixed masks hit every such pair.  The
masked words of all items and documents are hashed and joined; around each hit
the stretch of the item is compared first, then the whole item word by word.
No pair within the rule is missed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.session import scratch_path

#: The most words in a stretch that is compared around a hit.
STRETCH = 12
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The words of a text in lower case, hashed; null if it has none."""
    trimmed = F.btrim(F.lower(text), F.lit(" \t\n\x0b\f\r"))
    return F.transform(F.split(F.nullif(trimmed, F.lit("")), WHITE_SPACE), lambda w: F.xxhash64(w))


def _with_masks(items: DataFrame) -> DataFrame:
    """Add how an item is cut into stretches and how far its masks reach.

    One of the stretches has at least ``n_near`` of the words that agree, and
    two of those lie at most ``reach`` words apart.  An item that needs one
    word only has the mask of that word, with a reach of 0.
    """
    n_stretches = F.greatest(F.lit(1), F.least(F.ceil(F.col("n_item_words") / STRETCH), F.expr("(n_needed - 1) div 2")))
    reach = F.when(F.col("n_near") > 1, F.floor((F.col("length") - 1) / (F.col("n_near") - 1))).otherwise(0)
    return (items.withColumn("_n", n_stretches)
                 .withColumns({"length": F.ceil(F.col("n_item_words") / F.col("_n")).cast("int"),
                               "n_near": F.ceil(F.col("n_needed") / F.col("_n")).cast("int")})
                 .withColumn("reach", reach.cast("int")).drop("_n"))


def _seed(word: Column, other: Column, gap: Column) -> Column:
    return F.xxhash64(word, other, gap)


def _item_seeds(items: DataFrame) -> DataFrame:
    """A row per mask and place in an item, with the stretch around it as
    ``near_0`` and so on.  Longer stretches are left to the whole comparison."""
    begin = F.col("item_at") - F.col("item_at") % F.col("length")
    end = F.least("n_item_words", F.col("begin") + F.col("length"))
    near = [F.when(F.col("begin") + k < F.col("end"), F.get("_item", F.col("begin") + k)).alias(f"near_{k}")
            for k in range(STRETCH)]
    return (items.select("*", F.posexplode("_item").alias("item_at", "word"))
                 .withColumn("begin", begin).withColumn("end", end)
                 .withColumn("gap", F.explode(F.sequence(F.least("reach", F.lit(1)), "reach")))
                 .where("item_at + gap < end")
                 .select("item_id", "n_item_words", "item_at", "begin",
                         F.when(F.col("length") <= STRETCH, F.col("n_near")).otherwise(0).alias("n_near"),
                         _seed(F.col("word"), F.get("_item", F.col("item_at") + F.col("gap")), F.col("gap")).alias("_seed"), *near))


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, min_words: int = 12, min_share: float = 0.75,
                            block_seeds: int = 500_000) -> DataFrame:
    """Pairs of a document and a benchmark item whose words it repeats.

    A pair is returned when, aligned, at least ``min_words`` words agree, or
    ``min_share`` of the item where that is fewer.  Columns: ``doc_id``,
    ``item_id``, ``n_matched``, ``n_item_words`` and ``at_word`` (where the
    item begins in the document; below 0 if its beginning is cut off), once
    for each pair, with its best alignment.

    The benchmark is sent to the executors in blocks of about ``block_seeds``
    masked places, whatever its size.  The longer the items, the more masks
    are tried: one for items of up to 16 words, five for those of 60, by
    default.  Null texts have no words.  Rows without an id are not searched,
    as a pair could not name them.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "benchmark-items")
    n_words = F.size("_item")
    (benchmark.where(F.col("item_id").isNotNull()).select("item_id", words(F.col("text")).alias("_item"))
              .where(F.col("_item").isNotNull()).distinct()
              .select("item_id", "_item", n_words.alias("n_item_words"),
                      F.least(F.lit(min_words), F.ceil(n_words * min_share)).cast("int").alias("n_needed"))
              .write.parquet(path))
    items = _with_masks(spark.read.schema("item_id long, _item array<long>, n_item_words int, n_needed int").parquet(path))
    n_seeds, least, most = items.agg(F.sum(F.col("n_item_words") * F.greatest("reach", F.lit(1))), F.min("reach"), F.max("reach")).first()
    n_blocks = (n_seeds or 0) // block_seeds + 1
    # Outer, as Spark otherwise adds a filter that finds the words a second time.
    texts = (docs.where(F.col("doc_id").isNotNull()).select("doc_id", words(F.col("text")).alias("_words"))
                 .select("doc_id", "_words", F.posexplode_outer("_words").alias("at", "word")))
    masks = [_seed(F.col("word"), F.get("_words", F.col("at") + gap), F.lit(gap)) for gap in range(min(least or 0, 1), (most or 0) + 1)]
    seeds = texts.select("doc_id", "_words", "at", F.explode(F.array(*masks)).alias("seed"))
    near = sum((F.when(F.get("_words", F.col("at") - F.col("item_at") + F.col("begin") + k) == F.col(f"near_{k}"), 1).otherwise(0)
                for k in range(STRETCH)), F.lit(0))
    # The part of the document that lies beside the item.
    beside = F.slice("_words", F.greatest("at_word", F.lit(0)) + 1, F.col("n_item_words"))
    agree = F.size(F.filter(F.sequence(F.lit(0), F.col("n_item_words") - 1),
                            lambda i: F.get("_item", i) == F.get("_beside", i + F.least("at_word", F.lit(0)))))
    found = None
    for block in range(n_blocks):
        some = items.where(F.pmod(F.xxhash64("item_id"), F.lit(n_blocks)) == block)
        hits = seeds.join(F.broadcast(_item_seeds(some)), (F.col("seed") == F.col("_seed")) & (near >= F.col("n_near")))
        pairs = (hits.withColumn("at_word", F.col("at") - F.col("item_at"))
                     .select("doc_id", "item_id", "at_word", beside.alias("_beside"))
                     .join(F.broadcast(some.select("item_id", "_item", "n_item_words", "n_needed")), "item_id")
                     .select("doc_id", "item_id", agree.alias("n_matched"), "n_item_words", "at_word", "n_needed")
                     .where("n_matched >= n_needed").drop("n_needed"))
        found = pairs if found is None else found.union(pairs)
    best = Window.partitionBy("doc_id", "item_id").orderBy(F.desc("n_matched"), "at_word")
    return found.withColumn("_n", F.row_number().over(best)).where("_n = 1").drop("_n")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that repeat no benchmark item, with all their columns."""
    found = find_benchmark_passages(docs, benchmark).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)
