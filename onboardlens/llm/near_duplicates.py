"""Exact similarity join of documents on their word shingles, and the classes it links.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold.  The join is a prefix-filter join:

1. Shingles are put in one order for all documents, rare ones first.  Rareness
   comes from a counting table of fixed size over every shingle of the corpus;
   an inexact count only changes the order, never the result.
2. Two linked sets must share a shingle among the first few of this order, so
   only these prefixes are shuffled and matched.
3. Length, positional and suffix filters bound the overlap that a match can
   still reach.  The positional filter looks at a pair where it shares its
   first shingle, so all that follows is an upper bound.  The suffix filter
   compares the parities of how many shingles fall into each of many hash
   ranges: where they differ, one set has a shingle that the other lacks.
4. Only pairs that may still link are verified, each one once, on whole sets.

Documents with equal sets act as one node.  Within a large group of near
copies not every pair is formed.  Each shingle leads its documents to one of a
few pivots, and a document is verified against two of those it may link to: the
one that looks nearest and the one that most others may link to.  Afterwards
only documents that are still in different components are compared, and filter
3 applies before a pair is formed.  No link between two components can be
missed this way.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from onboardlens.llm.components import connected_components
from onboardlens.llm.text_arrays import SpanHashes, mix, runs, slices
from onboardlens.llm.tables import stored

#: Counters of the rareness table (a power of two), and how many of them travel in one row.
COUNTER_BITS, PIECE = 18, 1 << 12
COUNTERS = 1 << COUNTER_BITS
#: Members of a large group of near copies are first compared with about this many of them.
PIVOTS = 16
#: Hash ranges for each shingle, at least.  With few of them, unshared shingles often meet in one and go unseen.
RANGES = 4
#: A shingle that more sets than this have in their prefixes forms many pairs, so these are filtered more sharply.
CROWD = 64

_BREAKS = np.zeros(256, bool)
_BREAKS[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each row.

    Words are runs of bytes other than ASCII white space, with A-Z lower-cased.
    A row with fewer than ``words`` words has its whole sequence as its one
    shingle, and a row without words has none.
    """
    starts, ends, first = runs(~_BREAKS[data], offsets)
    hashes = SpanHashes(_LOWER[data]).of(starts, ends)
    rolled = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
    for k in range(words):
        rolled = mix(rolled) + hashes[k:k + len(rolled)]
    rolled = mix(rolled)
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= words:
            yield np.unique(rolled[a:b - words + 1])
        elif b > a:
            whole = np.uint64(b - a)[None]
            for h in hashes[a:b]:
                whole = mix(whole) + h
            yield mix(whole)
        else:
            yield hashes[:0]


def _node(shingles: np.ndarray) -> int:
    """One number for a whole set; equal sets have the same, and an empty set has 0."""
    return int(mix(shingles).sum(dtype=np.uint64).astype(np.int64))


def _summaries(words: int):
    """Per row its set's size, node and parities by hash range; per task the counts of all shingles."""
    names = ["doc_id", "node", "n", "parities", "piece", "counts"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for rows, data, offsets in slices(batch, "text"):
                sets = list(shingle_sets(data, offsets, words))
                sizes = np.array([len(s) for s in sets])
                every = np.concatenate(sets)
                counts += np.bincount((every & np.uint64(COUNTERS - 1)).astype(np.int64), minlength=COUNTERS)
                bits = np.exp2(np.ceil(np.log2(np.maximum(sizes * RANGES, 64)))).astype(np.int64)
                ends = np.cumsum(bits)
                cells = np.repeat(ends - bits, sizes) + (every & np.repeat(bits - 1, sizes).astype(np.uint64)).astype(np.int64)
                parities = np.packbits(np.bincount(cells, minlength=ends[-1]) & 1, bitorder="little").view(np.int64)
                yield pa.RecordBatch.from_arrays([
                    rows.column("doc_id"), pa.array([_node(s) for s in sets], pa.int64()), pa.array(sizes, pa.int32()),
                    pa.ListArray.from_arrays((np.r_[0, ends] // 64).astype(np.int32), pa.array(parities)),
                    pa.nulls(len(sets), pa.int32()), pa.nulls(len(sets), pa.binary())], names)
        pieces = COUNTERS // PIECE
        yield pa.RecordBatch.from_arrays([
            *(pa.nulls(pieces, kind) for kind in (pa.int64(), pa.int64(), pa.int32(), pa.list_(pa.int64()))),
            pa.array(range(pieces), pa.int32()), pa.array([c.tobytes() for c in counts.reshape(pieces, PIECE)])], names)
    return run


def _added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for piece, counts in zip(batch.column("piece").to_pylist(), batch.column("counts")):
            sums[piece] = sums.get(piece, 0) + np.frombuffer(counts.as_buffer(), np.int64)
    yield pa.RecordBatch.from_arrays([pa.array(sums, pa.int32()), pa.array([c.tobytes() for c in sums.values()],
                                                                           pa.binary())], ["piece", "counts"])


def _rareness(summaries: DataFrame) -> np.ndarray:
    """The rank of each counter, lowest counts first; its size does not depend on the corpus."""
    pieces = (summaries.where("piece is not null").select("piece", "counts").repartition("piece")
              .mapInArrow(_added, "piece int, counts binary").collect())
    counts = np.zeros(COUNTERS, np.int64)
    for piece, part in pieces:
        counts[piece * PIECE:(piece + 1) * PIECE] = np.frombuffer(part, np.int64)
    ranks = np.empty(COUNTERS, np.uint64)
    ranks[np.argsort(counts, kind="stable")] = np.arange(COUNTERS, dtype=np.uint64)
    return ranks


def _prefixes(words: int, percent: int, ranks):
    """The rarest shingles of each distinct set, enough that two linked sets share one."""
    names = ["token", "node", "at", "n"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, seen = ranks.value, {0}
        for batch in batches:
            for _, data, offsets in slices(batch, "text"):
                tokens, nodes, sizes = [], [], []
                for s in shingle_sets(data, offsets, words):
                    if (node := _node(s)) not in seen:
                        seen.add(node)
                        order = (table[(s & np.uint64(COUNTERS - 1)).astype(np.int64)] << np.uint64(64 - COUNTER_BITS)
                                 | s >> np.uint64(COUNTER_BITS))
                        order.sort()
                        tokens.append(order[:len(s) + (-percent * len(s)) // 100 + 1])
                        nodes.append(node)
                        sizes.append(len(s))
                if tokens:
                    lengths = [len(t) for t in tokens]
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.concatenate(tokens).view(np.int64)), pa.array(np.repeat(nodes, lengths)),
                        pa.array(np.concatenate([np.arange(k, dtype=np.int32) for k in lengths])),
                        pa.array(np.repeat(np.array(sizes, np.int32), lengths))], names)
    return run


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows that lie together by token and by node, those whose token has several nodes, each beside the token's first node."""
    names = ["token", "node", "at", "n", "pivot", "pivot_at", "pivot_n"]
    held = last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = [np.asarray(c) for c in batch.columns]
        token, node = rows[0], rows[1]
        # Each task that met a set has sent its shingles; they count once.
        once = np.r_[last != (token[0], node[0]), (token[1:] != token[:-1]) | (node[1:] != node[:-1])]
        last = token[-1], node[-1]
        rows = [c[once] for c in rows]
        if held is not None:
            rows = [np.r_[h, c] for h, c in zip(held, rows)]
        token, node = rows[0], rows[1]
        opens = np.r_[True, token[1:] != token[:-1]]
        first = np.maximum.accumulate(np.where(opens, np.arange(len(token)), 0))
        follows = node != node[first]
        keep = follows.copy()
        keep[first[follows]] = True
        if held is not None:
            keep[0] &= not shown
        shown = bool(follows[first == first[-1]].any()) or (held is not None and first[-1] == 0 and shown)
        held = [c[first[-1]:first[-1] + 1] for c in rows]
        if keep.any():
            yield pa.RecordBatch.from_arrays([pa.array(c[keep]) for c in rows]
                                             + [pa.array(c[first[keep]]) for c in rows[1:]], names)


def _may_link(percent: int, n: Column, at: Column, m: Column, m_at: Column, before: Column | int = 0) -> Column:
    """Length and positional filter for sets of n and m shingles that share the ones at these positions.

    ``before``: how many shingles they may share before these, none if these are the first.
    """
    return ((F.least(n, m) * 100 >= F.greatest(n, m) * percent)
            & ((F.least(n - at, m - m_at) + before) * (100 + percent) >= (n + m) * percent))


def _folded(parities: str, size: Column) -> Column:
    """The parities of ``size`` * 64 wider ranges."""
    return F.transform(F.sequence(F.lit(0), size - 1), lambda i: F.aggregate(
        F.sequence(F.lit(0), (F.size(parities) / size).cast("int") - 1), F.lit(0).cast("long"),
        lambda x, k: x.bitwiseXOR(F.get(parities, i + k * size))))


def _unlike(x: str, y: str) -> Column:
    """The number of ranges with unlike parities: so many shingles at least are not shared."""
    size = F.least(F.size(x), F.size(y))
    return F.aggregate(F.zip_with(_folded(x, size), _folded(y, size), lambda a, b: F.bit_count(a.bitwiseXOR(b))),
                       F.lit(0), lambda a, b: a + b)


def _overlaps(words: int, percent: int):
    """Pairs of texts whose shingle sets reach the similarity."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in slices(batch, "text"):
                other = [s for _, d, o in slices(rows, "other") for s in shingle_sets(d, o, words)]
                keep = []
                for a, b in zip(shingle_sets(data, offsets, words), other):
                    common = len(a) + len(b) - len(np.union1d(a, b))
                    keep.append(common * (100 + percent) >= (len(a) + len(b)) * percent)
                yield rows.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return run


def _may_reach(percent: int, n: Column, m: Column, unlike: Column) -> Column:
    """Suffix filter for sets of n and m shingles, of which ``unlike`` at least are not shared."""
    return (n + m - unlike) * (100 + percent) >= (n + m) * 2 * percent


def _likely(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that pass the suffix filter, and how many shingles at least they do not share."""
    sizes = nodes.select("node", "n", "parities")
    return (pairs.join(sizes.toDF("a", "n", "own"), "a").join(sizes.toDF("b", "m", "others"), "b")
            .withColumn("unlike", _unlike("own", "others"))
            .where(_may_reach(percent, F.col("n"), F.col("m"), F.col("unlike"))).select("a", "b", "unlike"))


def _with_two_pivots(likely: DataFrame) -> DataFrame:
    """Of likely pairs (pivot a, node b), those of each node with its nearest pivot and with its most common one."""
    common = likely.groupBy("a").agg(F.count("*").alias("nodes"))
    return (likely.join(common, "a").groupBy("b")
            .agg(F.array(F.min(F.struct("unlike", "a"))["a"], F.max(F.struct("nodes", "a"))["a"]).alias("pivots"))
            .select(F.explode("pivots").alias("a"), "b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def _verified(likely: DataFrame, nodes: DataFrame, documents: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole sets link."""
    wanted = likely.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(nodes.select("node", "doc_id"), "node")
    texts = documents.join(wanted, "doc_id").groupBy("node").agg(F.first("text").alias("text"))
    return stored(likely.join(texts.toDF("a", "text"), "a").join(texts.toDF("b", "other"), "b")
                  .select("a", "b", "text", "other")
                  .mapInArrow(_overlaps(words, percent), "a long, b long"), "links")


def near_duplicate_classes(documents: DataFrame, words: int = 5, percent: int = 75) -> DataFrame:
    """Rows (doc_id, n_shingles, component_id), one for each row of ``documents`` (doc_id, text).

    Documents link when their sets of ``words``-word shingles have a Jaccard
    similarity of ``percent`` hundredths or more.  ``component_id`` is the
    smallest doc_id that links reach, the row's own included.  Null texts and
    texts without words have no shingles and link with nothing.  Repeated rows
    each keep their row.  A row without doc_id gets the class of equal sets
    that have one, else a null class.  Other columns are ignored.
    """
    spark = documents.sparkSession
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    summaries = stored(documents.mapInArrow(
        _summaries(words), "doc_id long, node long, n int, parities array<long>, piece int, counts binary"), "shingle-sets")
    rows = summaries.where("piece is null").select("doc_id", "node", "n", "parities")
    nodes = (rows.where("n > 0 and doc_id is not null").groupBy("node")
             .agg(F.min("doc_id").alias("doc_id"), F.first("n").alias("n"), F.first("parities").alias("parities")))
    ranks = spark.sparkContext.broadcast(_rareness(summaries))
    tokens = documents.where("doc_id is not null").mapInArrow(
        _prefixes(words, percent, ranks), "token long, node long, at int, n int")
    # Which node of a token comes first depends on the token, so that a group of copies meets several pivots.
    turn = F.xxhash64("node", F.col("token") % PIVOTS)
    shared = stored(tokens.repartition("token").sortWithinPartitions("token", turn, "node").mapInArrow(
        _shared, "token long, node long, at int, n int, pivot long, pivot_at int, pivot_n int"), "shared-shingles")

    pairs = (shared.where(_may_link(percent, F.col("n"), F.col("at"), F.col("pivot_n"), F.col("pivot_at"),
                                    before=F.least("at", "pivot_at")))
             .where("node != pivot").select(F.col("pivot").alias("a"), F.col("node").alias("b")).distinct())
    pairs = stored(_with_two_pivots(stored(_likely(pairs, nodes, percent), "near-pivots")), "likely-links")
    near = _verified(pairs, nodes, documents, words, percent)

    member = connected_components(near)
    placed = (shared.join(member, "node", "left").withColumn("part", F.coalesce("component", "node"))
              .select("token", "node", "at", "n", "part"))
    apart = (placed.groupBy("token").agg(F.min("part").alias("main"), F.max("part").alias("last"), (F.count("*") > CROWD).alias("crowded"))
             .where("main != last").select("token", "main", "crowded"))
    # Many rows take part here, so most carry the parities of wider ranges only.
    outlines = nodes.select("node", "parities", _folded("parities", F.greatest(F.lit(1), (F.size("parities") / RANGES).cast("int"))).alias("outline"))
    placed = (placed.join(apart, "token").join(outlines, "node")
              .withColumn("outline", F.when(F.col("crowded"), F.col("parities")).otherwise(F.col("outline"))).drop("parities", "crowded"))
    left, right = placed.where("part != main").alias("x"), placed.alias("y")
    rest = (left.join(right, F.expr("x.token = y.token and x.part != y.part")
                      & _may_link(percent, F.col("x.n"), F.col("x.at"), F.col("y.n"), F.col("y.at"))
                      & _may_reach(percent, F.col("x.n"), F.col("y.n"), _unlike("x.outline", "y.outline")))
            .select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct()
            .join(pairs, ["a", "b"], "left_anti"))
    links = near.union(_verified(stored(_likely(rest, nodes, percent).drop("unlike"), "likely-links"), nodes, documents, words, percent))

    classes = connected_components(links)
    linked = nodes.select("node", "doc_id").join(classes, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    lowest = linked.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return (rows.select("doc_id", "node", "n")
            .join(linked.join(lowest, "component").select("node", "component_id"), "node", "left")
            .select("doc_id", F.col("n").cast("long").alias("n_shingles"),
                    F.when(F.col("n") == 0, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id")))
