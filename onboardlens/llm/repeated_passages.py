"""Removal of passages that an earlier document already has, exact to the byte.

A byte goes if some 50-byte string over it also occurs in a document with a
smaller id.  The strings are never all compared.  Each one is assigned to the
20-byte string inside it with the smallest hash, its anchor, so equal strings
have equal anchors, and neighbouring strings mostly share one.  Only anchors
that several documents have are looked at.  Stretches that are equal as a whole
are settled by their hashes.  Those that differ, as at the edges of a copied
passage, are split once more by anchors of 35 bytes, which leaves phrases that
are merely common behind.  What still differs then goes into a suffix array for
each anchor, which finds the strings that the stretches share; a stretch without
a string whose hash another one has is left out of it.

A line that many documents have in different surroundings gives one anchor any
number of stretches.  Such a group is dealt into parts of bounded size.  The
smallest doc_id with each string is found over all parts, and a part also gets
the stretches of those documents for the strings it has, so its suffix array
finds the same repeats as one over the whole group.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from onboardlens.llm.suffix_array import suffix_array
from onboardlens.llm.tables import stored
from onboardlens.llm.text_arrays import SpanHashes, mix, slices

#: Bytes of an anchor.  The longer ones lie halfway between this and the length of the strings.
ANCHOR = 20
#: Bytes of stretches that go into one suffix array; an anchor with more is dealt into parts.
PART_BYTES = 1 << 16
_DOCUMENT = StructType().add("doc_id", "long").add("text", "string")
_STRETCH = "anchor long, passage long, doc_id long, start int, size int"
_CUT = "doc_id long, passage long, start int, size int, cut_from int, cut_to int"
_CUT_KIND = pa.schema([("doc_id", pa.int64()), ("passage", pa.int64()), ("start", pa.int32()), ("size", pa.int32()),
                       ("cut_from", pa.int32()), ("cut_to", pa.int32())])


def _stretches(length: int, anchor: int, carry: bool = False):
    """The stretches of each text whose strings of ``length`` bytes have one anchor, with their bytes if ``carry``.

    ``start`` counts from the row's own start, if it has one.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in slices(batch, "text"):
                if len(data) < length:
                    continue
                hashes, at = SpanHashes(data), np.arange(len(data) - anchor + 1)
                lowest, width = hashes.of(at, at + anchor), 1
                while width < length - anchor + 1:
                    step = min(width, length - anchor + 1 - width)
                    lowest, width = np.minimum(lowest[:-step], lowest[step:]), width + step
                row = np.repeat(np.arange(rows.num_rows), np.diff(offsets))[:len(lowest)]
                inside = np.arange(len(lowest)) + length <= offsets[row + 1]
                opens = np.flatnonzero(inside & np.r_[True, (lowest[1:] != lowest[:-1]) | (row[1:] != row[:-1])])
                strings = np.diff(np.r_[np.cumsum(inside)[opens] - 1, inside.sum()])
                ends = opens + strings + length - 1
                start = opens - offsets[row[opens]]
                if "start" in rows.schema.names:
                    start += np.asarray(rows.column("start"))[row[opens]]
                columns = {
                    "anchor": pa.array((lowest[opens] >> np.uint64(16)).view(np.int64)),
                    "passage": pa.array((hashes.of(opens, ends) >> np.uint64(8)).view(np.int64)),
                    "doc_id": rows.column("doc_id").take(pa.array(row[opens])),
                    "start": pa.array(start.astype(np.int32)), "size": pa.array((ends - opens).astype(np.int32))}
                if carry:
                    columns["bytes"] = pa.array([data[a:b].tobytes() for a, b in zip(opens.tolist(), ends.tolist())], pa.binary())
                yield pa.RecordBatch.from_pydict(columns)
    return run


def _settled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of stretches sorted by anchor, passage and doc_id: those that repeat an earlier document, and those still open.

    Stretches equal to one of a smaller doc_id are ``whole`` repeats.  Of the
    others, those are open whose anchor differing stretches of several documents
    have.  Only rows of one document are held back, until another one shows up.
    """
    last, held, shared = None, None, None
    for batch in batches:
        if not batch.num_rows:
            continue
        anchor, passage, doc = (np.asarray(batch.column(c)) for c in ("anchor", "passage", "doc_id"))
        first = np.r_[last is None or (anchor[0], passage[0]) != last[:2],
                      (anchor[1:] != anchor[:-1]) | (passage[1:] != passage[:-1])]
        at = np.maximum.accumulate(np.where(first, np.arange(len(doc)), -1))
        holder = np.where(at >= 0, doc[at], last[2] if last else 0)
        last = anchor[-1], passage[-1], holder[-1]
        whole = doc > holder
        if whole.any():
            yield _marked(batch.filter(pa.array(whole)), True)
        rows = batch.filter(pa.array(~whole))
        if held is not None:
            rows = pa.Table.from_batches([held, rows]).combine_chunks().to_batches()[0]
        if not rows.num_rows:
            continue
        anchor, doc = np.asarray(rows.column("anchor")), np.asarray(rows.column("doc_id"))
        groups = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])
        sizes = np.diff(np.r_[groups, len(anchor)])
        several = np.logical_or.reduceat(doc != np.repeat(doc[groups], sizes), groups)
        several[0] |= anchor[0] == shared
        held, shared = (None, anchor[-1]) if several[-1] else (rows.slice(groups[-1]), None)
        if several.any():
            yield _marked(rows.filter(pa.array(np.repeat(several, sizes))), False)


def _marked(rows: pa.RecordBatch, whole: bool) -> pa.RecordBatch:
    return rows.append_column("whole", pa.array(np.full(rows.num_rows, whole)))


def shared_strings(passages: list[tuple[bytes, int]], length: int) -> list[list[tuple[int, int]]]:
    """For each (bytes, doc_id): the spans covered by strings that a passage of a smaller doc_id has too."""
    text: list[int] = []
    starts, owner = [], []
    for k, (passage, _) in enumerate(passages):
        starts.append(len(text))
        text += [b + 2 for b in passage]
        text.append(1)
        owner += [k] * (len(passage) + 1)
    joined = b"\0".join(p for p, _ in passages) + b"\0"
    classes: list[list[int]] = []
    before = None
    for i in suffix_array([*text, 0])[1:]:
        if i + length <= starts[owner[i]] + len(passages[owner[i]][0]):
            string = joined[i:i + length]
            if string != before:
                classes.append([])
                before = string
            classes[-1].append(i)
    spans: list[list[tuple[int, int]]] = [[] for _ in passages]
    for same in classes:
        lowest = min(passages[owner[i]][1] for i in same)
        for i in same:
            if passages[owner[i]][1] > lowest:
                spans[owner[i]].append((i - starts[owner[i]], i - starts[owner[i]] + length))
    return [_merged(s) for s in spans]


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def _strings(rows: pa.RecordBatch, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all strings in the rows' bytes, and the row of each."""
    _, data, offsets = next(slices(rows, "bytes", whole=True))
    at = np.arange(max(len(data) - length + 1, 0))
    row = np.repeat(np.arange(rows.num_rows), np.diff(offsets))[:len(at)]
    inside = at + length <= offsets[row + 1]
    return SpanHashes(data).of(at[inside], at[inside] + length), row[inside]


def _related(rows: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """The rows with a string whose hash a row of the same anchor and another document has too."""
    strings, row = _strings(rows, length)
    anchor, doc = np.asarray(rows.column("anchor")), np.asarray(rows.column("doc_id"))[row]
    strings = strings ^ mix(anchor.view(np.uint64))[row]
    order = np.argsort(strings)
    strings, doc, row = strings[order], doc[order], row[order]
    first = np.flatnonzero(np.r_[True, strings[1:] != strings[:-1]])
    sizes = np.diff(np.r_[first, len(strings)])
    several = np.logical_or.reduceat(doc != np.repeat(doc[first], sizes), first)
    return rows.take(pa.array(np.unique(row[np.repeat(several, sizes)])))


def _shared_cuts(rows: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Cuts in the stretches of whole anchors, by a suffix array for each; rows without a start only lend their strings."""
    found: list[dict] = []
    for _, some in groupby(_related(rows, length).to_pylist(), itemgetter("anchor")):
        group = list(some)
        for row, spans in zip(group, shared_strings([(row["bytes"], row["doc_id"]) for row in group], length)):
            if row["start"] is not None:
                found += [{**row, "cut_from": a, "cut_to": b} for a, b in spans]
    return pa.RecordBatch.from_pylist(found, _CUT_KIND)


def _joined(held: pa.RecordBatch | None, batch: pa.RecordBatch) -> pa.RecordBatch:
    return batch if held is None else pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]


def _edges(length: int, part_bytes: int = PART_BYTES):
    """Cuts in stretches that only share a part, from rows sorted by anchor, passage and doc_id.

    Stretches of an anchor with more than ``part_bytes`` are passed on with their bytes and the ``part`` they are dealt to.
    """
    kind = _CUT_KIND.append(pa.field("part", pa.int64())).append(pa.field("bytes", pa.binary()))

    def filled(rows: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([rows.column(f.name) if f.name in rows.schema.names else pa.nulls(rows.num_rows, f.type)
                                           for f in kind], schema=kind)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, large, before = None, None, 0
        for batch in _settled(batches):
            if batch.column("whole")[0].as_py():
                yield filled(batch.drop_columns(["bytes"]).append_column("cut_from", pa.array(np.zeros(batch.num_rows, np.int32)))
                             .append_column("cut_to", batch.column("size")))
                continue
            rows = _joined(held, batch)
            anchor, upto = np.asarray(rows.column("anchor")), np.cumsum(np.asarray(rows.column("size")), dtype=np.int64)
            first = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])
            sizes = np.diff(np.r_[first, len(anchor)])
            upto -= np.repeat(np.r_[0, upto[first[1:] - 1]], sizes)
            if anchor[0] == large:
                upto[:sizes[0]] += before
            over = upto[first + sizes - 1] > part_bytes
            dealt = np.repeat(over, sizes)
            if over.any():
                part = mix(mix(anchor.view(np.uint64)) + (upto // part_bytes).astype(np.uint64)).view(np.int64)
                yield filled(rows.append_column("part", pa.array(part)).filter(pa.array(dealt)))
            # The last anchor may go on in the next batch.
            large, before = (anchor[-1], upto[-1]) if over[-1] else (None, 0)
            held = None if over[-1] else rows.slice(first[-1])
            dealt[first[-1]:] = True
            if not dealt.all():
                yield filled(_shared_cuts(rows.filter(pa.array(~dealt)), length))
        if held is not None:
            yield filled(_shared_cuts(held, length))
    return run


def _lowest(length: int):
    """For each part and string hash, the stretch of the smallest doc_id among the rows at hand."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            if not rows.num_rows:
                continue
            strings, row = _strings(rows, length)
            key = strings ^ mix(np.asarray(rows.column("part")).view(np.uint64))[row]
            order = np.lexsort((np.asarray(rows.column("doc_id"))[row], key))
            order = order[np.r_[True, key[order[1:]] != key[order[:-1]]]]
            of = rows.select(["part", "doc_id", "passage"]).take(pa.array(row[order]))
            yield of.append_column("string", pa.array(strings[order].view(np.int64)))
    return run


def _part_cuts(length: int):
    """Cuts in the stretches of each part, from rows sorted by part, which is their ``anchor`` here."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = _joined(held, batch)
            anchor = np.asarray(rows.column("anchor"))
            last = int(np.searchsorted(anchor, anchor[-1]))
            held = rows.slice(last)
            if last:
                yield _shared_cuts(rows.slice(0, last), length)
        if held is not None:
            yield _shared_cuts(held, length)
    return run


def _cuts_by_part(dealt: DataFrame, length: int) -> DataFrame:
    """Cuts in stretches dealt to parts, each part completed by the first stretch with each of its strings."""
    first = F.min(F.struct("doc_id", "passage")).over(Window.partitionBy("string"))
    missing = (dealt.select("part", "doc_id", "passage", "bytes")
               .mapInArrow(_lowest(length), "part long, doc_id long, passage long, string long")
               .withColumn("first", first).where("first.doc_id < doc_id").select("part", "first.doc_id", "first.passage").distinct())
    lent = (dealt.select("doc_id", "passage", "size", "bytes").dropDuplicates(["doc_id", "passage"]).join(missing, ["doc_id", "passage"])
            .withColumn("start", F.lit(None).cast("int")))
    columns = [F.col("part").alias("anchor"), "passage", "doc_id", "start", "size", "bytes"]
    return (dealt.select(*columns).union(lent.select(*columns)).repartition("anchor").sortWithinPartitions("anchor")
            .mapInArrow(_part_cuts(length), _CUT))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()),
                      ("kept_sha256", pa.string()), ("kept", pa.binary())])
    for batch in batches:
        for rows, data, offsets in slices(batch, "text"):
            out, hashes = [], SpanHashes(data)
            for doc_id, cuts, begin, end in zip(rows.column("doc_id").to_pylist(), rows.column("cuts"), offsets[:-1], offsets[1:]):
                text, spans = data[begin:end], []
                if cuts.is_valid and len(cuts.values):
                    passage, start, size, a, b = (np.asarray(cuts.values.field(k)).astype(np.int64)
                                                  for k in ("passage", "start", "size", "cut_from", "cut_to"))
                    # Rows that share a doc_id but not their text have cuts of their own.
                    own = np.flatnonzero(start + size <= len(text))
                    at = begin + start[own]
                    own = own[(hashes.of(at, at + size[own]) >> np.uint64(8)).view(np.int64) == passage[own]]
                    spans = _merged(list(zip((start + a)[own].tolist(), (start + b)[own].tolist())))
                keep = np.ones(len(text), bool)
                for a, b in spans:
                    keep[a:b] = False
                kept = text[keep].tobytes()
                out.append((doc_id, len(text), len(text) - len(kept), len(spans), hashlib.sha256(kept).hexdigest(), kept))
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kind.types)], schema=kind)


def without_repeated_passages(documents: DataFrame, length: int = 50, part_bytes: int = PART_BYTES) -> DataFrame:
    """Rows (doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept), one for each row of ``documents`` (doc_id, text).

    Texts are UTF-8 bytes, null ones empty.  ``kept`` has the bytes that are not
    covered by a string of ``length`` bytes that also occurs in a document with
    a smaller doc_id, judged on the texts as given; it may end within a
    character.  ``n_spans`` counts the removed runs.  Rows of one doc_id do not
    cut each other, and a row without doc_id is kept whole.  Other columns are
    ignored.  ``part_bytes`` bounds the work of one suffix array, not the result.
    """
    if length <= ANCHOR:
        raise ValueError(f"length must exceed {ANCHOR}")
    documents = documents.select("doc_id", "text").to(_DOCUMENT)
    named = documents.where("doc_id is not null")
    settled = stored(named.mapInArrow(_stretches(length, ANCHOR), _STRETCH).repartition("anchor")
                     .sortWithinPartitions("anchor", "passage", "doc_id")
                     .mapInArrow(_settled, f"{_STRETCH}, whole boolean").drop("anchor"), "stretches")
    whole = settled.where("whole").select("doc_id", "passage", "start", "size", F.lit(0).alias("cut_from"),
                                          F.col("size").alias("cut_to"))
    edges = stored(
        named.join(settled.where("not whole").select("doc_id", "start", "size"), "doc_id")
        .select("doc_id", "start", F.substring(F.col("text").cast("binary"), F.col("start") + 1, F.col("size")).alias("text"))
        .mapInArrow(_stretches(length, (ANCHOR + length) // 2, carry=True), f"{_STRETCH}, bytes binary")
        .repartition("anchor").sortWithinPartitions("anchor", "passage", "doc_id")
        .mapInArrow(_edges(length, part_bytes), f"{_CUT}, part long, bytes binary"), "edges")
    cuts = (whole.union(edges.where("part is null").drop("part", "bytes"))
            .union(_cuts_by_part(edges.where("part is not null"), length)).groupBy("doc_id")
            .agg(F.collect_list(F.struct("passage", "start", "size", "cut_from", "cut_to")).alias("cuts")))
    # Named rows are joined in the same form as above, so that Spark shuffles the texts once.
    return (named.join(cuts, "doc_id", "left").select("doc_id", "text", "cuts")
            .union(documents.where("doc_id is null").select("doc_id", "text", F.lit(None).cast(cuts.schema["cuts"].dataType)))
            .mapInArrow(_cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"))
