"""Personal data in texts, and the words that would give it away once it is removed.

Addresses and numbers are found by their form.  Removing them is not enough
where a word nearby, such as a nickname, hardly ever stands without the same
number: it still says whose number it was.  How much a word reveals is taken
from the corpus, as the share of the value's information that the word carries
(pointwise mutual information over self-information; 1 if the word never
stands without the value).  Words above one threshold are generalised, and
above a higher one removed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onboardlens.llm.letters import LetterRuns
from onboardlens.llm.tables import stored
from onboardlens.llm.text_arrays import SpanHashes, slices

#: Kinds of personal data, in the order in which spans of one start are listed.
KINDS = ("email", "ip", "card", "phone")
GENERALISED, REMOVED = "generalised", "removed"
#: Words on each side of a value that count as its surroundings.
REACH = 25
#: Distinct words whose counts a task holds before it passes them on.
HELD_WORDS = 1 << 20

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGITS = re.compile(r"[^0-9]+")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Searched from each @, so that long words without one cost nothing."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            free = domain.end()
            yield start, free
        at = text.find("@", max(at + 1, free))


def _luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit of a card number."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def base_spans(text: str) -> list[tuple[int, int, int, str]]:
    """(start, end, place in KINDS, value) of all personal data, in order; values are written in one way."""
    found = [(a, b, 0, text[a:b].lower()) for a, b in _emails(text)]
    for m in _IP.finditer(text):
        parts = [p.lstrip("0") or "0" for p in m[0].split(".")]
        if all(len(p) <= 3 and int(p) <= 255 for p in parts):
            found.append((*m.span(), 1, ".".join(parts)))
    for kind, pattern, least, most in ((2, _CARD, 12, 19), (3, _PHONE, 9, 15)):
        for m in pattern.finditer(text):
            if m.end() - m.start() >= least and least <= len(digits := _DIGITS.sub("", m[0])) <= most:
                if kind != 2 or _luhn(digits):
                    found.append((*m.span(), kind, digits))
    return sorted(found, key=lambda s: (s[0], s[2]))


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[LetterRuns, np.ndarray]:
    words = LetterRuns(data, offsets)
    return words, SpanHashes(words.points).of(words.starts, words.ends).view(np.int64)


def _outside(starts: np.ndarray, ends: np.ndarray, spans: list[tuple]) -> np.ndarray:
    """Which words of a text lie outside all its personal data."""
    free = np.ones(len(starts), bool)
    for a, b, *_ in spans:
        free[np.searchsorted(ends, a, "right"):np.searchsorted(starts, b)] = False
    return free


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document and value the words around it; per task in how many texts each word stands."""
    names = ["doc_id", "entity", "around", "term", "texts"]
    held: list[tuple[np.ndarray, np.ndarray]] = []

    def merged() -> tuple[np.ndarray, np.ndarray]:
        terms, where = np.unique(np.concatenate([t for t, _ in held]), return_inverse=True)
        return terms, np.bincount(where, np.concatenate([n for _, n in held])).astype(np.int64)

    def counted(terms: np.ndarray, texts: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.nulls(len(terms), pa.int64()), pa.nulls(len(terms), pa.string()),
                                           pa.nulls(len(terms), pa.list_(pa.int64())), pa.array(terms), pa.array(texts)], names)

    for batch in batches:
        for rows, data, offsets in slices(batch, "text"):
            words, hashes = _words(data, offsets)
            row = np.repeat(np.arange(rows.num_rows), np.diff(words.first))
            order = np.lexsort((row, hashes))
            fresh = np.r_[True, (np.diff(hashes[order]) != 0) | (np.diff(row[order]) != 0)][:len(order)]
            terms, texts = np.unique(hashes[order][fresh], return_counts=True)
            held.append((terms, texts))
            if sum(len(t) for t, _ in held) > HELD_WORDS:
                held = [merged()]
                if len(held[0][0]) > HELD_WORDS // 2:
                    yield counted(*held.pop())
            ids, entities, around = [], [], []
            for i, (doc_id, text) in enumerate(zip(rows.column("doc_id").to_pylist(), rows.column("text").to_pylist())):
                if not text or not (spans := base_spans(text)):
                    continue
                own = slice(words.first[i], words.first[i + 1])
                starts, ends = words.starts[own] - words.offsets[i], words.ends[own] - words.offsets[i]
                free = np.flatnonzero(_outside(starts, ends, spans))
                near: dict[str, list[np.ndarray]] = {}
                for a, _, kind, value in spans:
                    at = np.searchsorted(starts[free], a)
                    near.setdefault(f"{KINDS[kind]}:{value}", []).append(free[max(0, at - REACH):at + REACH])
                for entity, places in near.items():
                    ids.append(doc_id)
                    entities.append(entity)
                    around.append(np.unique(hashes[own][np.concatenate(places)]))
            if ids:
                yield pa.RecordBatch.from_arrays([
                    pa.array(ids, pa.int64()), pa.array(entities),
                    pa.ListArray.from_arrays(np.cumsum([0, *map(len, around)]).astype(np.int32), pa.array(np.concatenate(around))),
                    pa.nulls(len(ids), pa.int64()), pa.nulls(len(ids), pa.int64())], names)
    if held:
        yield counted(*merged())


def revealing_words(documents: DataFrame, general: float = 0.85, removed: float = 0.95, least: int = 3) -> DataFrame:
    """Rows (doc_id, terms, actions): the words of each document that reveal personal data in it.

    ``terms`` are hashes of lower-cased words, and ``actions`` say what to do
    with each.  A word counts if it stands near the value in ``least`` different
    surroundings, so that copies of one text prove nothing.
    """
    seen = stored(documents.mapInArrow(_surroundings, "doc_id long, entity string, around array<long>, term long, texts long"),
                  "surroundings")
    near = seen.where("entity is not null").select("doc_id", "entity", "around")
    alike = near.groupBy("entity", "around").agg(F.count("*").alias("n"))  # copies become one row before words are listed
    values = alike.groupBy("entity").agg(F.sum("n").alias("with_entity"), F.count("*").alias("different")).where(F.col("different") >= least)
    both = (alike.join(values, "entity").select("entity", "with_entity", "n", F.explode("around").alias("term"))
            .groupBy("entity", "term").agg(F.first("with_entity").alias("with_entity"), F.sum("n").alias("with_both"),
                                           F.count("*").alias("different"))
            .where(F.col("different") >= least))
    texts = seen.where("term is not null").groupBy("term").agg(F.sum("texts").alias("with_term"))
    every = documents.count()
    known = -F.log2(F.col("with_entity") / every)
    told = F.log2(F.col("with_both") * F.lit(float(every)) / F.col("with_entity") / F.col("with_term"))
    telling = (both.join(texts, "term").where((known > 0) & (told >= known * general))
               .select("entity", "term", F.when(told >= known * removed, REMOVED).otherwise(GENERALISED).alias("action")))
    return stored(near.select("doc_id", "entity", F.explode("around").alias("term")).join(telling, ["entity", "term"])
                  .groupBy("doc_id", "term").agg(F.max("action").alias("action"))
                  .groupBy("doc_id").agg(F.collect_list(F.struct("term", "action")).alias("found"))
                  .select("doc_id", F.col("found.term").alias("terms"), F.col("found.action").alias("actions")), "revealing-words")


def _sanitised(text: str, spans: list[tuple[int, int, str]]) -> str:
    parts, done = [], 0
    for a, b, kind in spans:
        if b > done:
            word = text[a:b]
            general = "[name]" if word[:1].isupper() else "[word]"
            parts += [text[done:max(a, done)], "" if kind == REMOVED else general if kind == GENERALISED else f"[{kind}]"]
            done = b
    return "".join([*parts, text[done:]])


def _marked(texts: bool):
    names = ["doc_id", "spans", "sanitised"][:3 if texts else 2]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in slices(batch, "text"):
                found, clean = [], []
                for i, (text, terms, actions) in enumerate(zip(*(rows.column(c).to_pylist() for c in ("text", "terms", "actions")))):
                    base = base_spans(text) if text else []
                    spans = [(a, b, KINDS[k]) for a, b, k, _ in base]
                    if terms:
                        words, hashes = _words(data[offsets[i]:offsets[i + 1]], np.array([0, offsets[i + 1] - offsets[i]]))
                        action = dict(zip(terms, actions))
                        hit = np.flatnonzero(np.isin(hashes, terms) & _outside(words.starts, words.ends, base))
                        spans += [(int(words.starts[j]), int(words.ends[j]), action[int(hashes[j])]) for j in hit]
                        spans.sort(key=lambda s: s[0])
                    found.append([{"kind": k, "start": a, "end": b} for a, b, k in spans])
                    if texts:
                        clean.append(_sanitised(text, spans) if spans else text)
                kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
                columns = [rows.column("doc_id"), pa.array(found, kind)] + ([pa.array(clean, pa.string())] if texts else [])
                yield pa.RecordBatch.from_arrays(columns, names)
    return run


def personal_data(documents: DataFrame, general: float = 0.85, removed: float = 0.95, least: int = 3, texts: bool = False) -> DataFrame:
    """Rows (doc_id, spans), one for each row of ``documents`` (doc_id, text); with ``texts`` also the sanitised text.

    ``spans`` lists kind, start and end (characters, end exclusive) in order:
    email, ip, card and phone for personal data, then words that reveal it:
    ``generalised`` ones carry the share ``general`` of its information, and
    ``removed`` ones the share ``removed``, in ``least`` different surroundings.
    In the sanitised text a kind in brackets stands for personal data, [name] or
    [word] for a generalised word, and nothing for a removed one.  Null and empty
    texts have no spans and stay as they are.  Rows without doc_id have no
    revealing words.  Repeated rows each keep their row; other columns are
    ignored.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    telling = revealing_words(documents, general, removed, least)
    kind = "doc_id long, spans array<struct<kind:string,start:int,end:int>>" + (", sanitised string" if texts else "")
    return documents.join(telling, "doc_id", "left").select("doc_id", "text", "terms", "actions").mapInArrow(_marked(texts), kind)
