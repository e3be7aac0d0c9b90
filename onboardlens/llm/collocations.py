"""Phrases whose words stand together more often than apart, for each language.

Phrases of up to four words are counted exactly.  A phrase can only be frequent
if every phrase inside it is, so each pass over the texts counts longer phrases
and leaves out those that hold a rare one.  Counts are then kept as streams
sorted by phrase.  A phrase is the row of its words' hashes, eight bytes each,
so in one stream all phrases with the same beginning lie together, and in the
other all with the same end.  Merging the sorted streams side by side gives
every phrase the counts of its parts and of its extensions.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from onboardlens.llm.tables import stored
from onboardlens.llm.text_arrays import SpanHashes, mix, runs, slices

#: Words in the longest phrase.
LONGEST = 4
UNDETERMINED = "und"
#: Bits of the filter of frequent phrases: 16 MB, whatever the size of the corpus.  Phrases that
#: share a bit are only counted in vain.
FILTER_BITS, PIECE_BITS = 1 << 27, 1 << 18

_GAPS = np.zeros(256, bool)
_GAPS[[0x09, 0x20]] = True
_ENDS = np.zeros(256, bool)
_ENDS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _language_keys(languages: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """For each row the place of its language in a short list, that list, and a 64-bit key of each."""
    coded = languages.dictionary_encode()
    keys = [int.from_bytes(hashlib.blake2b(k.encode(), digest_size=8).digest(), "little") for k in coded.dictionary.to_pylist()]
    return np.asarray(coded.indices), coded.dictionary, np.array(keys, np.uint64)


def _keys(language: np.ndarray, words: list[np.ndarray]) -> np.ndarray:
    """One number for a phrase in its language."""
    key = language
    for word in words:
        key = mix(key) + word
    return mix(key)


def _has(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    cells = keys & np.uint64(FILTER_BITS - 1)
    return (table[(cells >> np.uint64(3)).astype(np.int64)] >> (cells & np.uint64(7)).astype(np.uint8)) & 1 > 0


def _counts(orders: tuple[int, ...], frequent):
    """Counts (lang, phrase, word, n) of phrases of these lengths in one slice after another.

    ``frequent``: the filter of the phrases one shorter than the first of
    ``orders``.  ``word`` is the text of a single word.
    """
    names = ["lang", "phrase", "word", "n"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in slices(batch, "text"):
                data = _LOWER[data]
                starts, ends, first = runs(~(_GAPS | _ENDS)[data], offsets)
                if not len(starts):
                    continue
                words = SpanHashes(data).of(starts, ends)
                place, languages, language_keys = _language_keys(rows.column("lang"))
                place = np.repeat(place, np.diff(first))
                language = language_keys[place]
                # A word is followed by the next one if they are in the same text and piece.
                piece = np.cumsum(_ENDS[data], dtype=np.int32)[starts]
                follows = np.r_[piece[1:] == piece[:-1], False]
                follows[first[1:][first[1:] > 0] - 1] = False
                inside = np.ones(len(words), bool)
                if frequent is not None:
                    shorter = orders[0] - 1
                    at = np.arange(len(words) - shorter + 1)
                    inside[len(at):] = False
                    inside[:len(at)] = _has(frequent.value, _keys(language[at], [words[at + k] for k in range(shorter)]))
                for order in orders:
                    at = np.flatnonzero(inside[:len(words) - order + 1])
                    for k in range(order - 1):
                        at = at[follows[at + k]]
                    if frequent is not None:
                        for k in range(1, order - shorter + 1):
                            at = at[inside[at + k]]
                    _, one, n = np.unique(_keys(language[at], [words[at + k] for k in range(order)]), return_index=True, return_counts=True)
                    at = at[one]
                    spelled = pa.nulls(len(at), pa.string())
                    if order == 1:
                        sizes = ends[at] - starts[at]
                        after = np.cumsum(sizes)
                        letters = data[np.arange(sizes.sum()) + np.repeat(starts[at] - after + sizes, sizes)]
                        spelled = pa.StringArray.from_buffers(len(at), pa.py_buffer(np.r_[0, after].astype(np.int32)), pa.py_buffer(letters))
                    phrases = np.stack([words[at + k] for k in range(order)], axis=1)
                    bounds = np.arange(len(at) + 1, dtype=np.int32) * 8 * order
                    yield pa.RecordBatch.from_arrays([
                        languages.take(pa.array(place[at])),
                        pa.Array.from_buffers(pa.binary(), len(at), [None, pa.py_buffer(bounds), pa.py_buffer(phrases)]),
                        spelled, pa.array(n)], names)
    return run


def _cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The filter's bits of phrases of equal length."""
    for batch in batches:
        if batch.num_rows:
            place, _, language_keys = _language_keys(batch.column("lang"))
            words = np.frombuffer(b"".join(batch.column("phrase").to_pylist()), np.uint64).reshape(batch.num_rows, -1)
            cells = (_keys(language_keys[place], list(words.T)) & np.uint64(FILTER_BITS - 1)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(cells // PIECE_BITS), pa.array(cells % PIECE_BITS)], ["piece", "cell"])


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pieces: dict[int, np.ndarray] = {}
    for batch in batches:
        piece, cell = (np.asarray(c) for c in batch.columns)
        for p in np.unique(piece).tolist():
            pieces.setdefault(p, np.zeros(PIECE_BITS, np.uint8))[cell[piece == p]] = 1
    yield pa.RecordBatch.from_arrays([pa.array(pieces, pa.int64()), pa.array(
        [np.packbits(bits, bitorder="little").tobytes() for bits in pieces.values()], pa.binary())], ["piece", "bits"])


def _filter(phrases: DataFrame):
    """A filter of fixed size that every one of these phrases passes, for all tasks."""
    table = np.zeros(FILTER_BITS // 8, np.uint8)
    cells = phrases.select("lang", "phrase").mapInArrow(_cells, "piece long, cell long")
    for piece, bits in cells.repartition("piece").mapInArrow(_packed, "piece long, bits binary").collect():
        table[piece * PIECE_BITS // 8:(piece + 1) * PIECE_BITS // 8] = np.frombuffer(bits, np.uint8)
    return phrases.sparkSession.sparkContext.broadcast(table)


def _part(phrase: str, begin: Column | int, length: Column | int) -> Column:
    """Some words of a phrase, counted from 0."""
    return F.substring(F.col(phrase), F.lit(begin) * 8 + 1, F.lit(length) * 8)


def collocations(documents: DataFrame, least: int = 30, top: int = 2000, absorbed: int = 80) -> DataFrame:
    """Rows (lang, rank, phrase, a, l, r, n, score): the ``top`` phrases of each language.

    Texts of ``documents`` (text, lang) are lower-cased (A-Z), cut into pieces at
    ``.,;:!?`` and line ends, and these into words at blanks and tabs.  A phrase
    of 2 to 4 words within a piece is a candidate if it occurs ``a`` >= ``least``
    times in its language.  Its score is that of its weakest cut into two parts,
    which occur ``l`` and ``r`` times: 2,000,000 a / (l + r), rounded down; equal
    scores go to the earliest cut.  A candidate inside a longer one that has at
    least ``absorbed`` hundredths of its occurrences is left out.  ``n`` counts
    all words of the language.  Equal scores are ordered by ``a``, then by the
    phrase's bytes.  A null lang is ``und`` and a null text is empty.  Repeated
    rows each count; other columns are ignored.
    """
    texts = documents.select(F.coalesce(F.col("lang").cast("string"), F.lit(UNDETERMINED)).alias("lang"),
                             F.col("text").cast("string").alias("text")).where("text != ''")
    kind = "lang string, phrase binary, word string, n long"

    def counted(orders: tuple[int, ...], frequent=None) -> DataFrame:
        keys = ["lang", "phrase", "word"] if orders == (1,) else ["lang", "phrase"]
        return texts.mapInArrow(_counts(orders, frequent), kind).groupBy(*keys).agg(F.sum("n").alias("n"))

    words = stored(counted((1,)), "word-counts")
    sizes = words.groupBy("lang").agg(F.sum("n").alias("words"))
    words = words.where(F.col("n") >= least)
    pairs = stored(counted((2,), _filter(words)).where(F.col("n") >= least), "pair-counts")
    longer = stored(counted(tuple(range(3, LONGEST + 1)), _filter(pairs)).where(F.col("n") >= least), "phrase-counts")

    streams = words.select("lang", "phrase", "n").union(pairs).union(longer)
    length = (F.octet_length("phrase") / 8).cast("int")
    candidates = streams.where(length > 1).select("lang", "phrase", F.col("n").alias("a"), length.alias("size"))
    cuts = candidates.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).select(
        "*", _part("phrase", 0, F.col("cut")).alias("left"), _part("phrase", F.col("cut"), F.col("size")).alias("right"))
    score = F.expr("cast(a as decimal(20, 0)) * 2000000 div (cast(l as decimal(20, 0)) + r)")
    scored = (cuts.join(streams.toDF("lang", "left", "l").hint("merge"), ["lang", "left"])
              .join(streams.toDF("lang", "right", "r").hint("merge"), ["lang", "right"])
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("weakest")))
    # A phrase inside a much longer one is also inside one that is a word longer and at least as frequent.
    inner = F.explode(F.array(_part("phrase", 0, F.col("size") - 1), _part("phrase", 1, F.col("size")))).alias("phrase")
    extended = candidates.where("size > 2").select("lang", "a", inner).groupBy("lang", "phrase").agg(F.max("a").alias("most"))
    kept = (scored.join(extended.hint("merge"), ["lang", "phrase"], "left")
            .where(F.col("most").isNull() | (F.col("most").cast("decimal(20,0)") * 100 < F.col("a").cast("decimal(20,0)") * absorbed))
            .select("lang", "phrase", "a", "weakest.*"))

    # Phrases that tie with the last one stay until their words are spelled out.
    best = stored(kept.withColumn("place", F.rank().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))))
                  .where(F.col("place") <= top), "best-phrases")
    spelled = (best.select("lang", "phrase", F.posexplode(F.sequence(F.lit(0), (F.octet_length("phrase") / 8).cast("int") - 1)).alias("at", "_"))
               .withColumn("own", _part("phrase", F.col("at"), 1))
               .join(words.select("lang", F.col("phrase").alias("own"), "word"), ["lang", "own"])
               .groupBy("lang", "phrase").agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "word"))), lambda w: w["word"]), " ").alias("spelled")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (best.join(spelled, ["lang", "phrase"]).join(sizes, "lang")
            .select("lang", F.col("spelled").alias("phrase"), "a", "l", "r", F.col("words").alias("n"), F.col("score").cast("long").alias("score"))
            .withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
