"""Sampled segmentations of texts into the pieces of a SentencePiece model, without repeats.

All ways to cut a text into pieces form a lattice.  A piece's probability falls
with its rank in the vocabulary (Zipf's law), and a segmentation's is the
product.  Distinct segmentations are drawn by the Gumbel top-k method: a best-
first search keeps sets of segmentations that share a start and exclude some
next pieces, each with a perturbed bound on its members.  The set with the
highest bound yields its best member, then splits into what is left of it.
No piece of these models spans the start of a new word, so the lattices of a
text's distinct words are enough, and the texts of a slice advance together.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cached_property
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onboardlens.llm.text_arrays import HashTable, SpanHashes, mix, numbered, slices

SPACE = "▁"
_WORDS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
#: Log-probability of each byte of a character that no piece covers.
BYTE_SCORE = -12.0
#: Characters of words whose lattices a Python process remembers, at about 260 bytes each.
KEPT_PLACES = 1 << 17
#: Cells of the table that tells which words a process has met before.
MET_CELLS = 1 << 22
#: Bytes of text whose segmentations are drawn together, which takes several hundred bytes of memory for each.
TOGETHER = 1 << 18


class PieceTable:
    """The pieces of a SentencePiece model file with byte fallback."""

    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        every = range(model.get_piece_size())
        self.size, self.first_byte = len(every), model.piece_to_id("<0x00>")
        plain = [i for i in every if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        texts = [model.id_to_piece(i) for i in plain]
        if self.first_byte == model.unk_id() or any(re.search(f"[^{SPACE}]{SPACE}", t) for t in texts):
            raise ValueError(f"{path}: needs byte fallback and pieces that stay within words")
        self.longest = max(map(len, texts))
        # Starts of pieces that are no piece themselves have a number past the last piece, so that a search knows when to end.
        begun = {t[:k] for t in texts for k in range(1, len(t))}.difference(texts)
        points = np.frombuffer("".join(chain(texts, begun)).encode("utf-32-le"), np.uint32)
        ends = np.cumsum([*map(len, texts), *map(len, begun)])
        self.table = HashTable(SpanHashes(points).of(np.r_[0, ends[:-1]], ends),
                               np.r_[plain, np.full(len(begun), self.size)].astype(np.int32))
        scores = -np.log(np.arange(2, len(plain) + 2))
        self.scores = np.full(len(every) + 1, -np.inf)  # the last is that of no piece, -1
        self.scores[plain] = scores - np.log(np.exp(scores).sum())
        spelled = [bytes([i - self.first_byte]) if model.is_byte(i) else b"" if model.is_control(i) or model.is_unknown(i)
                   else model.id_to_piece(i).replace(SPACE, " ").encode() for i in every]
        self._spelled = np.frombuffer(b"".join(spelled), np.uint8)
        self._lengths = np.fromiter(map(len, spelled), np.int64, len(spelled))
        self._begins = np.cumsum(self._lengths) - self._lengths

    @cached_property
    def lattices(self) -> KnownWords:
        """The words met so far by this Python process, which serves many tasks."""
        return KnownWords(self)

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "lattices"}

    def spell(self, ids: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of a row of pieces, and where they end for each of these ends in it."""
        lengths = self._lengths[ids]
        after = np.cumsum(lengths)
        at = np.arange(after[-1] if len(after) else 0) + np.repeat(self._begins[ids] - after + lengths, lengths)
        return self._spelled[at], np.r_[0, after][ends]


class Lattices:
    """The lattices of many words: for each place the pieces that start there and their probabilities."""

    def __init__(self, words: list[str], pieces: PieceTable):
        self.points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(sizes)
        self.starts = ends - sizes
        self.left = np.repeat(ends, sizes) - np.arange(len(self.points))
        self.bytes = 1 + (self.points > 0x7F) + (self.points > 0x7FF) + (self.points > 0xFFFF)
        # Until they are complete, rows lie in the order of their distance from the end of the word.
        order = np.argsort(self.left, kind="stable")
        steps = np.searchsorted(self.left[order], np.arange(1, max(self.left.max(initial=0), pieces.longest) + 2))
        hashes = SpanHashes(self.points)
        ids = np.full((len(order), pieces.longest), -1, np.int32)
        rows = np.arange(len(order))
        for k in range(pieces.longest):
            rows = rows[np.searchsorted(rows, steps[k]):]
            at = order[rows]
            found = pieces.table.find(hashes.of(at, at + k + 1))
            ids[rows, k] = np.where(found < pieces.size, found, -1)
            rows = rows[found >= 0]
        exists = ids >= 0
        exists[:, 0] = True
        row, k = np.nonzero(exists)
        counts = np.bincount(row, minlength=len(order))
        first = np.r_[0, np.cumsum(counts)]
        at, found = order[row], ids[row, k]
        score = np.where(found < 0, BYTE_SCORE * self.bytes[at], pieces.scores[found])
        # Mass of all ways to finish the word from each place, from the last place backwards; the extra one is that of its end.
        mass = np.zeros(len(order) + 1)
        follows = np.where(k + 1 == self.left[at], len(order), at + k + 1)
        for a, b in zip(steps[:-1], steps[1:]):
            if a == b:
                continue
            own, opens = slice(first[a], first[b]), first[a:b] - first[a]
            ways = score[own] + mass[follows[own]]
            top = np.maximum.reduceat(ways, opens)
            ways = np.exp(ways - np.repeat(top, counts[a:b]))
            total = np.add.reduceat(ways, opens)
            mass[order[a:b]] = top + np.log(total)
            score[own] = ways / np.repeat(total, counts[a:b])
        self.odds = np.zeros(ids.shape)
        self.odds[at, k] = score
        self.sums = np.cumsum(self.odds, axis=1).astype(np.float32)
        self.ids = np.empty_like(ids)
        self.ids[order] = ids


class KnownWords:
    """The lattices of the words that a process has met.

    Words that are met again soon are the common ones: their lattices stay, up
    to ``KEPT_PLACES`` places, and those of other words last for one slice.
    """

    _FIELDS = ("points", "left", "bytes", "ids", "odds", "sums")

    def __init__(self, pieces: PieceTable):
        self._pieces, self._starts, self._kept, self._met = pieces, {}, 0, np.zeros(MET_CELLS, bool)
        self._add(Lattices([], pieces))

    def _add(self, lattices: Lattices) -> None:
        end = self._kept + len(lattices.left)
        for name in self._FIELDS:
            new, own = getattr(lattices, name), getattr(self, name, None)
            if own is None or len(own) < end:
                own, old = np.empty((end + end // 4, *new.shape[1:]), new.dtype), own
                if old is not None:
                    own[:self._kept] = old[:self._kept]
                setattr(self, name, own)
            own[self._kept:end] = new

    def places(self, words: list[str]) -> np.ndarray:
        """The first place of each of these distinct words."""
        places = np.fromiter(map(self._starts.get, words, repeat(-1)), np.int64, len(words))
        at = np.flatnonzero(places < 0)
        cells = np.fromiter((hash(words[i]) for i in at), np.int64, len(at)) % MET_CELLS
        again = self._met[cells]
        self._met[cells] = True
        # Words met again come first, as what follows them is written over by the next slice.
        at = np.r_[at[again], at[~again]]
        fresh = [words[i] for i in at]
        lattices = Lattices(fresh, self._pieces)
        self._add(lattices)
        places[at] = lattices.starts + self._kept
        stay = np.count_nonzero(again)
        end = int(np.r_[lattices.starts, len(lattices.left)][stay])
        if self._kept + end <= KEPT_PLACES:
            self._starts.update(zip(fresh[:stay], places[at[:stay]].tolist()))
            self._kept += end
        return places


def _uniform(seeds: np.ndarray, counter: np.ndarray) -> np.ndarray:
    """Numbers in (0, 1) that depend on the seed and the counter only."""
    return ((mix(seeds + counter.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(12)).astype(np.float64) + 0.5) / 2 ** 52


def _gumbel(u: np.ndarray) -> np.ndarray:
    return -np.log(-np.log(u))


class _Sample:
    """One segmentation of each text: its choices in order, and the sets left over beside each choice."""

    def __init__(self, lattices: KnownWords, nodes: np.ndarray, first: np.ndarray, seeds: np.ndarray, bound: np.ndarray,
                 parent: _Sample | None = None, at: np.ndarray | None = None):
        text = np.repeat(np.arange(len(first) - 1), np.diff(first))
        word, place, barred, rest = np.arange(len(text)), nodes.copy(), np.zeros(len(text), np.int64), None
        if parent is not None:
            # Choices before the split are the parent's; the word at the split goes on from there.
            own = np.flatnonzero(np.arange(len(parent.word)) < at[parent.text])
            rest = [c[own] for c in (parent.word, parent.place, parent.size, parent.chance, parent.barred)]
            split_word = parent.word[at]
            place[split_word] = parent.place[at]
            barred[split_word] = parent.barred[at] | 1 << parent.size[at]
            fresh = word >= split_word[text]
            word = word[fresh]
            place, barred = place[word], barred[word]
        parts, step, longest = [], 0, lattices.odds.shape[1]
        while len(word):
            sums = lattices.sums[place]
            shut = np.flatnonzero(barred)
            sums[shut] = np.cumsum(np.where(barred[shut, None] >> np.arange(longest) & 1, 0, lattices.odds[place[shut]]), axis=1)
            draw = _uniform(seeds[text[word]], (word - first[text[word]]) * 64 + step % 64 + (step // 64 << 40)) * sums[:, -1]
            # The highest number of the sums' own precision that does not exceed the draw compares like it, and faster.
            near = draw.astype(np.float32)
            near = np.where(near > draw, np.nextafter(near, np.float32(-1)), near)
            passed = np.bitwise_count(np.packbits(sums <= near[:, None], axis=1)).sum(axis=1, dtype=np.int64)
            size = np.minimum(passed, longest - 1)
            parts.append((word, place, size, lattices.odds[place, size], barred))
            go = size + 1 < lattices.left[place]
            word, place, step = word[go], (place + size + 1)[go], step + 1
            barred = np.zeros(len(word), np.int64)
        chosen = [np.concatenate(c) for c in zip(*parts)]
        order = np.argsort(chosen[0], kind="stable")
        chosen = [c[order] for c in chosen]
        if rest is not None:
            # Kept choices of a text come before its new ones, also within the word at the split.
            chosen = [np.concatenate([a, b]) for a, b in zip(rest, chosen)]
            order = np.argsort(chosen[0], kind="stable")
            chosen = [c[order] for c in chosen]
        self.word, self.place, self.size, self.chance, self.barred = chosen
        self.text, self.bound = text[self.word], bound
        self.first = np.searchsorted(self.text, np.arange(len(first)))
        logs = np.log(self.chance)
        sums = np.concatenate([[0], np.cumsum(logs)])
        self.log_prob = sums[self.first[1:]] - sums[self.first[:-1]]
        before = sums[:-1] - sums[self.first[self.text]]
        others = 1 - self.chance
        shut = np.flatnonzero(self.barred)
        others[shut] -= np.where(self.barred[shut, None] >> np.arange(longest) & 1, lattices.odds[self.place[shut]], 0).sum(axis=1)
        with np.errstate(divide="ignore", over="ignore"):
            free = np.log(np.where(others > 1e-13, others, 0)) + before + _gumbel(
                _uniform(seeds[self.text] ^ np.uint64(0xA5A5A5A5), np.arange(len(self.text)) - self.first[self.text]))
            # What a split leaves behind lies below the bound of the set it came from.
            self.left_over = -np.logaddexp(-bound[self.text], -free)
        if parent is not None:
            kept = np.arange(len(self.text)) - self.first[self.text] < (at - parent.first[:-1])[self.text]
            self.left_over[kept] = -np.inf

    def best(self) -> tuple[np.ndarray, np.ndarray]:
        """The highest bound among the sets left over in each text, and the choice it belongs to."""
        top = np.maximum.reduceat(self.left_over, self.first[:-1])
        hit = np.flatnonzero(self.left_over == top[self.text])
        at = np.zeros(len(top), np.int64)
        at[self.text[hit[::-1]]] = hit[::-1]
        return top, at


def _pieces(sample: _Sample, lattices: KnownWords, pieces: PieceTable) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all texts in a row, with bytes where no piece covers a character, and each text's number."""
    ids = lattices.ids[sample.place, sample.size]
    bare = ids < 0
    counts = np.where(bare, lattices.bytes[sample.place], 1)
    out = np.repeat(ids, counts)
    spelled = lattices.points[sample.place[bare]].tobytes().decode("utf-32-le").encode()
    out[np.repeat(bare, counts)] = np.frombuffer(spelled, np.uint8).astype(np.int32) + pieces.first_byte
    return out, np.bincount(sample.text, counts, len(sample.first) - 1).astype(np.int64)


def sample_texts(texts: list[str], seeds: np.ndarray, pieces: PieceTable, k: int) -> Iterator[tuple]:
    """For each rank: texts that have such a sample, their piece ids and counts, log-probabilities and inclusion scores."""
    split = [_WORDS.findall(SPACE + t.replace(" ", SPACE)) for t in texts]
    number, known = numbered(list(chain.from_iterable(split)))
    lattices = pieces.lattices
    nodes, first = lattices.places(known)[number], np.cumsum([0, *map(len, split)])
    start = _gumbel(_uniform(seeds, np.zeros(len(seeds))))
    samples = [_Sample(lattices, nodes, first, mix(seeds + np.uint64(1)), start)]
    heights = [start]
    for rank in range(1, k + 1):
        bests = [s.best() for s in samples]
        source = np.argmax([top for top, _ in bests], axis=0)
        height = np.max([top for top, _ in bests], axis=0)
        heights.append(height)
        if rank == k:
            break
        samples.append(_continued(samples, source, [at for _, at in bests], lattices, nodes, first,
                                  mix(seeds + np.uint64(rank + 1)), height))
    for rank, sample in enumerate(samples):
        ids, counts = _pieces(sample, lattices, pieces)
        with np.errstate(over="ignore"):
            inclusion = -np.expm1(-np.exp(sample.log_prob - heights[-1]))
        yield np.isfinite(heights[rank]), ids, counts, sample.log_prob, np.where(np.isfinite(heights[-1]), inclusion, 1.0)


def _continued(samples, source, places, lattices, nodes, first, seeds, height) -> _Sample:
    """The next sample of each text, split off from whichever earlier sample has its highest bound."""
    parent = object.__new__(_Sample)
    take = [source[s.text] == k for k, s in enumerate(samples)]
    order = np.argsort(np.concatenate([s.text[t] for s, t in zip(samples, take)]), kind="stable")
    for name in ("text", "word", "place", "size", "chance", "barred"):
        setattr(parent, name, np.concatenate([getattr(s, name)[t] for s, t in zip(samples, take)])[order])
    parent.first = np.searchsorted(parent.text, np.arange(len(first)))
    inside = np.choose(source, [at - s.first[:-1] for s, at in zip(samples, places)])
    for k, (s, at) in enumerate(zip(samples, places)):
        s.left_over[at[source == k]] = -np.inf
    return _Sample(lattices, nodes, first, seeds, height, parent, parent.first[:-1] + inside)


def _sampled(pieces, k: int):
    names = ["doc_id", "rank", "pieces", "log_prob", "inclusion"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, _, _ in slices(batch, "text", size=TOGETHER):
                full = [i for i, t in enumerate(rows.column("text").to_pylist()) if t]
                rows = rows.take(pa.array(full, pa.int64()))
                if not full:
                    continue
                seeds = mix(np.asarray(rows.column("seed")).view(np.uint64))
                for rank, (exists, ids, counts, log_prob, inclusion) in enumerate(
                        sample_texts(rows.column("text").to_pylist(), seeds, pieces.value, k), 1):
                    lists = pa.ListArray.from_arrays(np.r_[0, np.cumsum(counts)].astype(np.int32), pa.array(ids, pa.int32()))
                    yield pa.RecordBatch.from_arrays(
                        [rows.column("doc_id"), pa.array(np.full(len(counts), rank, np.int32)), lists,
                         pa.array(log_prob), pa.array(inclusion)], names).filter(pa.array(exists))
    return run


def _model_file(given: str | None) -> str:
    return given or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def sampled_segmentations(documents: DataFrame, k: int = 2, model_file: str | None = None) -> DataFrame:
    """Rows (doc_id, rank, pieces, log_prob, inclusion): up to ``k`` distinct segmentations of each text.

    ``pieces`` are ids of the SentencePiece model ``model_file``, by default
    piece_bpe_32k.model in the folder that TOKENIZER_DIR names; any of them
    decodes to the text.  ``inclusion`` estimates the chance that a segmentation
    is among the k drawn, for weighting.  Draws depend on doc_id and text only,
    so equal rows get equal samples.  A text with fewer than k segmentations has
    fewer rows; null and empty texts have none.  Other columns are ignored.
    """
    pieces = documents.sparkSession.sparkContext.broadcast(PieceTable(_model_file(model_file)))
    return (documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .withColumn("seed", F.xxhash64("doc_id"))
            .mapInArrow(_sampled(pieces, k), "doc_id long, rank int, pieces array<int>, log_prob double, inclusion double"))


def _decoded(pieces):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(batch.num_columns - 1)
            ids = pc.fill_null(lists.flatten(), -1)
            if pc.any(pc.or_(pc.less(ids, 0), pc.greater_equal(ids, pieces.value.size))).as_py():
                raise ValueError("not a piece of this model")
            sizes = np.asarray(pc.fill_null(pc.list_value_length(lists), 0))
            data, ends = pieces.value.spell(np.asarray(ids), np.r_[0, np.cumsum(sizes)])
            # Without the space that encoding puts before a text.
            texts = [data[a + 1:b].tobytes().decode("utf-8", "replace") for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string(), mask=np.asarray(pc.is_null(lists)))],
                                             [*batch.schema.names[:-1], "decoded"])
    return run


def decoded_segmentations(segmentations: DataFrame, model_file: str | None = None) -> DataFrame:
    """Rows (doc_id, rank, decoded), one for each row of ``segmentations`` (doc_id, rank, pieces).

    ``decoded`` is the text that the pieces spell, with U+FFFD for bytes that
    are no character; null pieces have a null text, and no pieces an empty one.
    An id that the model does not have is an error.  The model file is that of
    :func:`sampled_segmentations`.
    """
    pieces = segmentations.sparkSession.sparkContext.broadcast(PieceTable(_model_file(model_file)))
    return segmentations.select(F.col("doc_id").cast("long"), F.col("rank").cast("int"), F.col("pieces").cast("array<int>")).mapInArrow(
        _decoded(pieces), "doc_id long, rank int, decoded string")
