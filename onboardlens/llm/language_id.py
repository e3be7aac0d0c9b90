"""Language of whole texts, and the spans of each language in mixed ones.

A word's script leaves only the languages that are written in it.  These are
scored by the word's letter sequences, and the best path through a text pays a
penalty for each change of language, so one odd word does not open a span.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from onboardlens.llm.letters import SCRIPTS, LetterRuns, tables
from onboardlens.llm.text_arrays import slices

#: Hash cells for letter pairs and triples each.
CELLS = 1 << 15
#: A language is a candidate in a script that holds at least this share of its words.
SCRIPT_SHARE = 0.01
UNDETERMINED = "und"
#: Bytes of text whose paths are searched together.  Letters take much more memory than words, so fewer are scored at a time.
PATH_BYTES = 1 << 22
#: Longer texts are left out of the sample that a model learns from.
LONGEST_LESSON = 1 << 17


def _cells(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash cells of the pair and the triple of code points around each place; 0 marks a word's edge."""
    before, after = np.zeros_like(points), np.zeros_like(points)
    before[1:], after[:-1] = points[:-1], points[1:]
    pair = (before * np.uint32(0x9E3779B1)) ^ (points * np.uint32(0x85EBCA77))
    triple = pair ^ (after * np.uint32(0xC2B2AE3D))
    mixed = [(h ^ (h >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(17) for h in (pair, triple)]
    return mixed[0], mixed[1] + np.uint32(CELLS)


class LanguageModel:
    """Letter statistics of each language, learned from labelled texts."""

    def __init__(self, texts: list[tuple[str, str]]):
        self.languages = sorted({lang for lang, _ in texts})
        if not texts:
            return
        counts = np.zeros((2 * CELLS, len(self.languages)))
        scripts = np.zeros((len(SCRIPTS), len(self.languages)))
        for k, lang in enumerate(self.languages):
            data = np.frombuffer("\n".join(t for own, t in texts if own == lang).encode(), np.uint8)
            words = LetterRuns(data, np.array([0, len(data)]))
            for cells in _cells(words.points):
                counts[:, k] += np.bincount(cells[words.points > 0], minlength=2 * CELLS)
            scripts[:, k] = np.bincount(tables()[2][words.points[words.starts]], minlength=len(SCRIPTS))
        smooth = counts + 0.1
        halves = smooth.reshape(2, CELLS, -1)
        scores = np.log(halves / halves.sum(axis=1, keepdims=True)).reshape(2 * CELLS, -1) / 2
        self._scores = (scores - scores.mean(axis=1, keepdims=True)).astype(np.float32)
        self._written = scripts >= SCRIPT_SHARE * np.maximum(1, scripts.sum(axis=0))

    def word_scores(self, words: LetterRuns) -> np.ndarray:
        """Log-likelihood of each word in each language, -inf where the script rules it out."""
        if not len(words.starts):
            return np.zeros((0, len(self.languages)), np.float32)
        pair, triple = _cells(words.points)
        places = self._scores[pair] + self._scores[triple]
        places[words.points == 0] = 0
        scores = np.add.reduceat(places, words.starts, axis=0)
        allowed = self._written[tables()[2][words.points[words.starts]]]
        allowed[~allowed.any(axis=1)] = True
        scores[~allowed] = -np.inf
        return scores


def best_path(scores: np.ndarray, first: np.ndarray, penalty: float) -> np.ndarray:
    """The label of each word on its row's best path; all rows advance together, word by word.

    ``first`` holds each row's first word.  A change of label costs ``penalty``.
    """
    lengths = np.diff(first)
    order = np.argsort(-lengths, kind="stable")
    begins, lengths = first[:-1][order], lengths[order]
    steps = int(lengths[0]) if len(lengths) else 0
    active = np.searchsorted(-lengths, -np.arange(1, steps + 1), "right") if steps else []
    labels = np.zeros(len(scores), np.int16)
    changed = np.zeros(scores.shape, bool)
    source = np.zeros(len(scores), np.int16)
    best = np.zeros((len(lengths), scores.shape[1]), np.float64)
    for t, n in enumerate(active):
        at = begins[:n] + t
        if t:
            top = best[:n].argmax(axis=1)
            switch = best[np.arange(n), top][:, None] - penalty
            changed[at] = switch > best[:n]
            source[at] = top
            best[:n] = np.maximum(best[:n], switch)
        best[:n] += scores[at]
    label = best.argmax(axis=1)
    for t in range(steps - 1, -1, -1):
        n = active[t]
        at = begins[:n] + t
        labels[at] = label[:n]
        label[:n] = np.where(changed[at, label[:n]], source[at], label[:n])
    return labels


def _scored_words(rules: LanguageModel, rows: pa.RecordBatch, text: int) -> Iterator[tuple[np.ndarray, ...]]:
    """For some rows at a time: their numbers of words, and each word's start and end in its text and its scores."""
    for _, data, offsets in slices(rows, text):
        words = LetterRuns(data, offsets)
        counts = np.diff(words.first)
        begun = np.repeat(words.offsets[:-1], counts)
        yield counts, words.starts - begun, words.ends - begun, rules.word_scores(words)


def _labelled(model, penalty: float, kept: int, text: int):
    """``kept``: how many leading columns of a batch are passed on; ``text``: the place of the texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rules = model.value
        names = np.array(rules.languages, object)
        for batch in batches:
            for rows, _, _ in slices(batch, text, size=PATH_BYTES):
                counts, starts, ends, scores = map(np.concatenate, zip(*_scored_words(rules, rows, text)))
                labels = best_path(scores, np.r_[0, np.cumsum(counts)], penalty)
                row = np.repeat(np.arange(len(counts)), counts)
                letters = np.bincount(row * len(names) + labels, ends - starts, len(counts) * len(names)).reshape(len(counts), -1)
                total, top = letters.sum(axis=1), letters.argmax(axis=1)
                share = np.divide(letters.max(axis=1), total, out=np.zeros(len(counts)), where=total > 0)
                opens = np.flatnonzero(np.r_[True, (labels[1:] != labels[:-1]) | (row[1:] != row[:-1])][:len(row)])
                closes = np.r_[opens[1:], len(row)][:len(opens)] - 1
                spans = pa.StructArray.from_arrays(
                    [pa.array(starts[opens], pa.int32()), pa.array(ends[closes], pa.int32()),
                     pa.array(names[labels[opens]], pa.string())], ["start", "end", "lang"])
                lists = pa.ListArray.from_arrays(np.searchsorted(row[opens], np.arange(len(counts) + 1)).astype(np.int32), spans)
                lang = pa.array(np.where(total > 0, names[top], UNDETERMINED), pa.string())
                yield pa.RecordBatch.from_arrays([*rows.columns[:kept], lang, pa.array(share), lists],
                                                 [*batch.schema.names[:kept], "lang_pred", "score", "spans"])
    return run


def labelled_sample(documents: DataFrame, label: str, most: int) -> DataFrame:
    """At most ``most`` rows (doc_id, label) of each label, picked by a hash of doc_id.

    The winners of each of 64 hash ranges are found first, so that no task sees all rows of a common label.
    """
    rows = (documents.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", label)
            .withColumn("order", F.xxhash64("doc_id")).withColumn("range", F.shiftrightunsigned("order", 58)))
    for keys in ([label, "range"], [label]):
        order = Window.partitionBy(*keys).orderBy("order", "doc_id")
        rows = rows.withColumn("place", F.row_number().over(order)).where(F.col("place") <= most).drop("place")
    return rows.select("doc_id", label)


def lessons(documents: DataFrame, labels: DataFrame, label: str, most: int) -> list[tuple[str, object]]:
    """Whole texts with their label, for at most ``most`` documents of each label and one row for each of them.

    Texts over ``LONGEST_LESSON`` bytes are not used, which bounds what the driver holds.
    """
    usable = documents.where(F.octet_length(F.col("text").cast("string")) <= LONGEST_LESSON).select("doc_id", "text")
    # The sample has at most ``most`` ids for each label, whatever the size of the corpus.
    picked = labelled_sample(labels, label, most).dropDuplicates(["doc_id"])
    rows = usable.join(F.broadcast(picked), "doc_id").groupBy("doc_id").agg(F.min(F.struct("text", label)).alias("own"))
    return [(r.own[0], r.own[1]) for r in rows.collect()]


def learn_languages(documents: DataFrame, most: int = 500) -> LanguageModel:
    """Learn every non-null ``lang`` of ``documents`` (doc_id, text, lang) from at most ``most`` whole texts of it."""
    known = documents.where(F.octet_length(F.col("text").cast("string")) <= LONGEST_LESSON)
    return LanguageModel([(lang, text) for text, lang in lessons(documents, known, "lang", most)])


def identify_languages(documents: DataFrame, model: LanguageModel, penalty: float = 12.0,
                       keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` and lang_pred, score, spans, for each row of ``documents`` (with a column text).

    ``spans`` lists the stretches of one language (start and end in characters,
    lang).  ``lang_pred`` is the language with most letters and ``score`` its
    share of all letters; equal shares go to the first by name.  A null text or
    one without letters is ``und`` with score 0, and so is every text if the
    model has no language.  A kept column may have the name of a result; both
    are returned, the kept ones first.
    """
    rows = documents.select(*keep)
    if not model.languages:
        return documents.select(*keep, F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"),
                                F.array().cast("array<struct<start:int,end:int,lang:string>>").alias("spans"))
    rules = documents.sparkSession.sparkContext.broadcast(model)
    # Columns travel under numbers, as a kept one may have the name of a result.
    own = [str(i) for i in range(len(keep))]
    passed = rows.toDF(*own)
    text = keep.index("text") if "text" in keep and rows.schema["text"].dataType == StringType() else len(keep)
    if text == len(keep):
        passed = documents.select(*keep, F.col("text").cast("string")).toDF(*own, "text")
    schema = StructType([*(StructField(n, f.dataType) for n, f in zip(own, rows.schema)), *StructType.fromDDL(
        "lang_pred string, score double, spans array<struct<start:int,end:int,lang:string>>")])
    return passed.mapInArrow(_labelled(rules, penalty, len(keep), text), schema).toDF(*keep, "lang_pred", "score", "spans")
