"""Benchmark passages in training documents, found even where words were substituted.

Spaced seeds hash a few words of a short stretch and ignore the words between
them.  Two seeds of four words each are enough that any 13 aligned words with
at most three substitutions share a seed; shorter items need all five ways to
leave out a word.  Documents and benchmark items are joined on these hashes,
and the aligned words around each hit are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Word places that each seed reads, in a stretch of ``SPAN`` words.
SEEDS, SPAN = ((0, 1, 2, 4), (0, 1, 3, 4)), 5
#: As well as these for benchmarks with items of less than a passage.
SHORT_SEEDS = ((0, 1, 2, 3), (0, 2, 3, 4), (1, 2, 3, 4))
#: A passage is this many aligned words (a shorter item as a whole) with at most so many substitutions.
PASSAGE, SUBSTITUTED = 13, 3
#: Benchmark hashes are broadcast up to this many (about 100 MB); beyond it both sides are shuffled.
BROADCAST_SEEDS = 2_000_000


def _words(text: str) -> Column:
    """Hashes of the words (runs of letters and digits) of a text, in any case."""
    words = F.array_remove(F.split(F.lower(F.col(text).cast("string")), r"[^\p{L}\p{N}]+"), "")
    return F.transform(words, lambda w: F.xxhash64(w))


def _seeded(rows: DataFrame, key: str, text: str, masks: tuple[tuple[int, ...], ...]) -> DataFrame:
    """Rows (key, words, place, seed): one for each of the seeds at each place of a text."""
    def hashes(words: Column, k: int) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(words) - SPAN),
                           lambda i: F.xxhash64(F.lit(k), *(F.get(words, i + o) for o in masks[k])))

    def with_seeds(words: Column) -> Column:
        seeds = F.concat(*(hashes(words, k) for k in range(len(masks))))
        return F.struct(words.alias("words"), F.when(F.size(words) >= SPAN, seeds).alias("seeds"))

    # inline() keeps the optimizer from splitting a text anew for each seed.  The second explode is compiled
    # and passes the words on by reference, so only hits copy them.
    return (rows.select(key, F.inline(F.transform(F.array(_words(text)), with_seeds)))
            .select(key, "words", F.posexplode("seeds").alias("at", "seed"))
            .withColumn("place", F.col("at") % (F.size("words") - SPAN + 1)).drop("at"))


def _exact(documents: DataFrame, items: DataFrame, size: int) -> DataFrame:
    """Documents that hold an item of ``size`` words as it is."""
    def hashed(words: str, i: Column) -> Column:
        return F.xxhash64(*(F.get(words, i + o) for o in range(size)))

    wanted = items.where(F.size("item_words") == size).select("item_id", hashed("item_words", F.lit(0)).alias("seed"))
    return (documents.select("doc_id", _words("text").alias("words")).where(F.size("words") >= size)
            .select("doc_id", F.posexplode(F.transform(F.sequence(F.lit(0), F.size("words") - size), lambda i: hashed("words", i)))
                    .alias("start_word", "seed"))
            .join(wanted, "seed").select("doc_id", "item_id", "start_word", F.lit(size).alias("matched_words")))


def benchmark_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Rows (doc_id, item_id, start_word, matched_words): documents that hold a benchmark passage.

    There is one row for each document (doc_id, text) and benchmark item
    (item_id, text) with 13 aligned words, or all of a shorter item's, of which
    at most three (3/13 of a shorter item, rounded down) differ.  It names the
    alignment with most equal words: where the item would begin in the document,
    from 0 and negative if the document starts within the item, and how many of
    the item's words are equal there.  Null texts and texts without words match
    nothing.  Other columns are ignored, and repeated rows change nothing.
    """
    texts = benchmark.select("item_id", _words("text").alias("item_words")).where(F.size("item_words") > 0).distinct()
    sizes = {r[0] for r in texts.select(F.least(F.size("item_words"), F.lit(PASSAGE))).distinct().collect()}
    masks = SEEDS + SHORT_SEEDS if any(SPAN <= n < PASSAGE for n in sizes) else SEEDS
    items = _seeded(benchmark.select(F.col("item_id"), F.col("text").alias("item_text")).distinct(), "item_id", "item_text", masks)
    items = items.select("item_id", "seed", F.col("place").alias("item_place"), F.size("words").alias("item_size"),
                         F.xxhash64("words").alias("item_hash"))
    if items.count() <= BROADCAST_SEEDS:
        items = F.broadcast(items)
    shift = F.col("place") - F.col("item_place")
    hits = _seeded(documents.select("doc_id", "text"), "doc_id", "text", masks).join(items, "seed").select(
        "doc_id", "item_id", "item_hash", shift.alias("start_word"),
        F.slice("words", F.greatest(shift, F.lit(0)) + 1, F.col("item_size") + F.least(shift, F.lit(0))).alias("own_words"))
    # Only hits are put beside the words of their item.
    hits = (hits.dropDuplicates(["doc_id", "item_id", "item_hash", "start_word", "own_words"])
            .join(texts.withColumn("item_hash", F.xxhash64("item_words")), ["item_id", "item_hash"]))

    length = F.size("item_words")
    equal = F.transform("item_words", lambda w, i: F.when(
        F.get("own_words", i + F.least(F.col("start_word"), F.lit(0))) == w, 1).otherwise(0))
    window = F.least(length, F.lit(PASSAGE))
    best = F.array_max(F.transform(F.sequence(F.lit(1), length - window + 1), lambda s: F.aggregate(
        F.slice("equal", s, window), F.lit(0), lambda a, b: a + b)))
    found = (hits.withColumn("equal", equal).where(best >= window - F.floor(window * SUBSTITUTED / PASSAGE))
             .withColumn("matched_words", F.aggregate("equal", F.lit(0), lambda a, b: a + b))
             .select("doc_id", "item_id", "start_word", "matched_words"))
    for size in sorted(n for n in sizes if n < SPAN):
        found = found.union(_exact(documents, texts, size))
    return (found.groupBy("doc_id", "item_id")
            .agg(F.max(F.struct("matched_words", (-F.col("start_word")).alias("back"))).alias("best"))
            .select("doc_id", "item_id", (-F.col("best.back")).alias("start_word"), "best.matched_words"))
