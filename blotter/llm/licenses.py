"""Find license notices in texts, word for word and reworded.

A notice is found where a block of text holds at least nine tenths of its
distinct words.  That is an exact set-similarity join of blocks and notices:
words are ordered from rare to frequent over the whole corpus, a pair must
share one of the notice's rarest words, and its size and the places of the
shared word must leave room for enough common words before both sets are
compared.  Blocks overlap, so a notice never falls between two of them.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from blotter.llm.license_texts import NOTICES, PHRASES
from blotter.llm.line_dedup import LOWER, UPPER
from blotter.session import scratch_path

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
STORED = ("row long, doc_id long, n_words long, n_base long, first_word long, last_word long, "
          "base array<string>, words string")


def words_of(text: Column) -> Column:
    """The words of a text with one space around each; null and empty texts are one space."""
    spaced = F.concat(F.lit(" "), F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), F.lit(" "))
    return F.regexp_replace(spaced, SEPARATORS, " ")


def _n_words(words: Column) -> Column:
    return (F.octet_length(words) - F.octet_length(F.replace(words, F.lit(" "))) - 1).cast("long")


def _phrase_places(words: Column, phrase: str) -> Column:
    """``n, first, last``: how often a phrase stands in a text, and the words before its first and last place."""
    around = F.split(words, f"(?<= ){phrase}(?= )")
    last = _n_words(words) - _n_words(F.element_at(around, -1)) - len(phrase.split())
    found = F.struct((F.size(around) - 1).cast("long").alias("n"), _n_words(around[0]).alias("first"), last.alias("last"))
    return F.when(F.contains(words, F.lit(f" {phrase} ")), found)


def _notice_words(docs: DataFrame, notices: list[tuple[str, str]], threshold: float) -> DataFrame:
    """A row per notice and distinct word: ``notice, label, step, size, need, word, rank, place``.

    ``rank`` orders all words of notices by their frequency in ``docs``,
    rarest first, and ``place`` the words of one notice.  ``step`` is the
    number of words a notice may be spread over: 16, or a larger power of 2.
    """
    rows = []
    for number, (label, text) in enumerate(notices):
        own = sorted(set(text.split()))
        step = max(16, 1 << math.ceil(math.log2(len(text.split()))))
        rows += [(number, label, step, len(own), math.ceil(threshold * len(own)), word) for word in own]
    known = docs.sparkSession.createDataFrame(rows, "notice int, label string, step int, size int, need int, word string")
    vocabulary = sorted({row[-1] for row in rows})
    counts = (docs.select(F.explode(F.split("words", " ")).alias("word")).where(F.col("word").isin(vocabulary))
                  .groupBy("word").agg(F.count(F.lit(1)).alias("n")))
    rarest = Window.orderBy(F.coalesce("n", F.lit(0)), "word")
    ranks = known.select("word").distinct().join(counts, "word", "left").select("word", F.row_number().over(rarest).alias("rank"))
    in_notice = Window.partitionBy("notice").orderBy("rank")
    return known.join(ranks, "word").withColumn("place", F.row_number().over(in_notice) - 1)


def _matching_blocks(texts: DataFrame, notices: DataFrame) -> DataFrame:
    """``row, label, start, share``: every block of every text that holds enough words of a notice."""
    step = F.explode(F.array(*(F.lit(r.step) for r in notices.select("step").distinct().collect()))).alias("step")
    placed = texts.select("row", F.posexplode(F.split(F.trim("words"), " ")).alias("at", "word"))
    ranked = placed.join(notices.select("word", "rank").distinct(), "word").select("row", "at", "rank", step)
    number = F.floor(F.col("at") / F.col("step"))
    blocks = (ranked.select("row", "step", "rank", F.explode(F.array(number, F.greatest(number - 1, F.lit(0)))).alias("block"))
                    .groupBy("row", "step", "block").agg(F.array_sort(F.collect_set("rank")).alias("held")))
    sets = notices.groupBy("notice").agg(F.collect_set("rank").alias("wanted"))
    # One of the (size - need + 1) rarest words must be there.
    rare = notices.where("place <= size - need").join(sets, "notice")
    shared = blocks.select("*", F.size("held").alias("n_held"), F.posexplode("held").alias("held_place", "rank"))
    after = F.least(F.col("size") - F.col("place"), F.col("n_held") - F.col("held_place"))
    possible = (F.col("n_held") >= F.col("need")) & (F.least("place", "held_place") + after >= F.col("need"))
    common = F.size(F.array_intersect("held", "wanted"))
    found = (shared.join(rare, ["step", "rank"]).where(possible).where(common >= F.col("need"))
                   .select("row", "step", "block", "notice", "label", "wanted", (common / F.col("size")).alias("share")).distinct())
    # "CC BY" is within "CC BY-NC": a notice gives way to a longer one in its block that has all its words.
    wider = found.select("row", "step", "block", F.col("wanted").alias("wider"))
    within = (F.size("wanted") < F.size("wider")) & (F.size(F.array_except("wanted", "wider")) == 0)
    own = found.alias("a").join(wider.alias("b"), [F.col(f"a.{c}") == F.col(f"b.{c}") for c in ("row", "step", "block")] + [within], "left_anti")
    return own.select("row", "label", (F.col("block") * F.col("step")).alias("start"), "share")


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: list[tuple[str, str]] = NOTICES,
                  threshold: float = 0.9) -> DataFrame:
    """Name the licenses that each text mentions.

    ``docs`` has ``doc_id`` and ``text``; other columns are not read.  The
    result has one row per input row, repeated ones too: ``doc_id``;
    ``n_words``; ``n_base``, the places of all ``phrases``, with the first
    word of the smallest and largest in ``first_word`` and ``last_word``
    (else null); ``base_labels``, the labels of these phrases, and
    ``labels``, with those of ``notices`` too, both distinct, sorted and
    joined by commas; ``score``, the largest share of a notice's words in a
    block of the text (a phrase: 1, nothing: 0); and ``blocks``, the first
    word, label and share of each such block.  Null and empty texts have no
    words and no labels.
    """
    spark, path = docs.sparkSession, scratch_path(docs.sparkSession, "license-words")
    texts = docs.select(F.col("doc_id").cast("long"), words_of(F.col("text")).alias("words"))
    notice_words = _notice_words(texts, notices, threshold)
    notice_words.write.parquet(f"{path}/notices")
    notice_words = spark.read.schema(notice_words.schema).parquet(f"{path}/notices")
    rare = [r.word for r in notice_words.where("place <= size - need").select("word").distinct().collect()]
    places = [_phrase_places(F.col("words"), phrase).alias(f"p{k}") for k, phrase in enumerate(phrases)]
    found = texts.select("*", *places)
    each = [F.col(f"p{k}") for k in range(len(phrases))]
    labels = F.array(*(F.when(p.isNotNull(), F.lit(label)) for p, label in zip(each, phrases.values())))
    among = F.array(*each)
    stored = found.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", _n_words(F.col("words")).alias("n_words"),
        F.aggregate(among, F.lit(0).cast("long"), lambda total, p: total + F.coalesce(p["n"], F.lit(0))).alias("n_base"),
        F.array_min(F.transform(among, lambda p: p["first"])).alias("first_word"),
        F.array_max(F.transform(among, lambda p: p["last"])).alias("last_word"),
        F.array_sort(F.array_distinct(F.array_compact(labels))).alias("base"),
        F.when(F.arrays_overlap(F.split("words", " "), F.lit(rare)), F.col("words")).alias("words"))
    stored.write.parquet(f"{path}/texts")
    rows = spark.read.schema(STORED).parquet(f"{path}/texts")
    blocks = (_matching_blocks(rows.where("words is not null"), notice_words)
              .groupBy("row").agg(F.array_sort(F.collect_set(F.struct("start", "label", "share"))).alias("blocks")))
    none = F.array().cast("array<struct<start:bigint,label:string,share:double>>")
    joined = rows.join(blocks, "row", "left").withColumn("blocks", F.coalesce("blocks", none))
    every = F.array_sort(F.array_union("base", F.transform("blocks", lambda b: b["label"])))
    return joined.select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", F.array_join("base", ",").alias("base_labels"),
        F.array_join(every, ",").alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce(F.array_max(F.transform("blocks", lambda b: b["share"])), F.lit(0.0))).alias("score"),
        "blocks")
