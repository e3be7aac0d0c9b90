"""Which tokens of two tokenizers stand for the same letters.

Byte offsets where a token of both tokenizers ends cut a text into groups, and
tokens of one group are linked.  Tokens and bytes form incidence matrices, kept
as compressed sparse rows; products of their rows give the tokens that overlap,
and products with the tokens' groups give the links.  No token of either
tokenizer goes over a blank that follows a letter, so a text is aligned stretch
by stretch, and each distinct stretch only once.  Each text's links are stored,
so that counting them over all texts and adding up the counts need no tokens.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import cached_property
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onboardlens.llm.tables import stored
from onboardlens.llm.text_arrays import numbered, slices

#: Stretches of text whose alignment a Python process remembers: the first ones, which are the common ones.
REMEMBERED = 400_000
#: Stretches that are encoded together.
TOGETHER = 500
#: Most pairs of tokens whose counts are sent to all tasks (24 MB); the counts of rarer pairs are joined.
SENT_PAIRS = 2_000_000
#: Texts whose links are scored together.
SCORED_TOGETHER = 1000

_STRETCHES = re.compile(r"\s*+\S++(?:[^\S ]\s*+\S++)*+(?:[^\S ]\s*+\Z)?+|\s++")
#: The second tokenizer writes a blank with this letter, so texts that have it cannot be told from others.
_BLANK = "▁"


class Rows(NamedTuple):
    """A sparse matrix of ones: the columns of row i are ``columns[begins[i]:begins[i + 1]]``."""

    begins: np.ndarray
    columns: np.ndarray


def spans(sizes: np.ndarray) -> Rows:
    """Rows of so many columns each, every column in one row."""
    return Rows(np.r_[0, np.cumsum(sizes)], np.arange(sizes.sum()))


def membership(groups: np.ndarray) -> Rows:
    """Rows of one column each."""
    return Rows(np.arange(len(groups) + 1), groups)


def product(x: Rows, y: Rows) -> tuple[np.ndarray, np.ndarray]:
    """The product x · y, row by row: for each one of x the row of y that it picks, as (row, column) with repeats."""
    picked = y.begins[x.columns + 1] - y.begins[x.columns]
    row = np.repeat(np.repeat(np.arange(len(x.begins) - 1), np.diff(x.begins)), picked)
    at = np.repeat(y.begins[x.columns] - np.cumsum(picked) + picked, picked) + np.arange(picked.sum())
    return row, y.columns[at]


class _Aligned(NamedTuple):
    """Per stretch: sums (tokens a, tokens b, groups, links, overlaps), its pairs with their links, its groups as text."""

    sums: np.ndarray
    begins: np.ndarray
    pairs: np.ndarray
    links: np.ndarray
    texts: list[str]


class TokenPair:
    """Two tokenizers and the stretches that a Python process has aligned with them."""

    def __init__(self, bytes_file: str, pieces_file: str):
        self._files = bytes_file, pieces_file
        self.width = self._pieces.get_piece_size()
        self.height = self._bytes.get_vocab_size()

    def __getstate__(self) -> dict:
        return {"width": self.width, "height": self.height, "sent": (open(self._files[0], encoding="utf-8").read(), self._pieces.serialized_model_proto())}

    @cached_property
    def _bytes(self):
        import tokenizers

        found = tokenizers.Tokenizer.from_str(self.sent[0]) if "sent" in self.__dict__ else tokenizers.Tokenizer.from_file(self._files[0])
        found.encode_special_tokens = True  # their strings in a text are plain text
        return found

    @cached_property
    def _pieces(self):
        import sentencepiece

        if "sent" in self.__dict__:
            return sentencepiece.SentencePieceProcessor(model_proto=self.sent[1])
        return sentencepiece.SentencePieceProcessor(model_file=self._files[1])

    @cached_property
    def _sizes(self) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of each token: byte-level tokens have a letter for each byte."""
        a = np.array([len(self._bytes.id_to_token(i) or "") for i in range(self.height)])
        b = np.array([1 if self._pieces.is_byte(i) else len(self._pieces.id_to_piece(i).replace(_BLANK, " ").encode())
                      for i in range(self.width)])
        return a, b

    def _encoded(self, text: str) -> tuple[list[int], list[int]]:
        """Both tokenizers' ids of a text that starts with a blank."""
        if text == " ":  # as the end of a text; alone it would count as empty
            return self._bytes.encode(" ", add_special_tokens=False).ids, [self._pieces.piece_to_id(_BLANK)]
        return self._bytes.encode(text, add_special_tokens=False).ids, self._pieces.encode(text[1:])

    def _align(self, stretches: list[str]) -> tuple[_Aligned, list[int]]:
        """The alignment of these stretches, and the order in which it lists them."""
        # Stretches that end in white space would grow together with the next one.
        joined = []
        order = sorted(range(len(stretches)), key=lambda i: stretches[i][-1].isspace())
        closed = sum(not s[-1].isspace() for s in stretches)
        for at in range(0, closed, TOGETHER):
            joined.append("".join(stretches[i] for i in order[at:min(at + TOGETHER, closed)]))
        parts = [self._encoded(t) for t in [*joined, *(stretches[i] for i in order[closed:])]]
        a, b = (np.fromiter(chain.from_iterable(p[k] for p in parts), np.int64) for k in (0, 1))
        a_sizes, b_sizes = self._sizes[0][a], self._sizes[1][b]
        a_ends, b_ends = np.cumsum(a_sizes), np.cumsum(b_sizes)
        ends = np.cumsum([len(stretches[i].encode()) for i in order])
        if not len(a) or a_ends[-1] != ends[-1] or b_ends[-1] != ends[-1]:
            raise ValueError("tokens do not spell the text")

        cuts = np.intersect1d(a_ends, b_ends, assume_unique=True)
        a_group, b_group = np.searchsorted(cuts, a_ends), np.searchsorted(cuts, b_ends)
        own = np.searchsorted(ends, cuts)  # the stretch of each group
        b_rows = Rows(np.searchsorted(b_group, np.arange(len(cuts) + 1)), np.arange(len(b)))
        row, column = product(membership(a_group), b_rows)
        over_row, over_column = product(spans(a_sizes), membership(np.repeat(np.arange(len(b)), b_sizes)))
        overlaps = np.flatnonzero(np.r_[True, (np.diff(over_row) != 0) | (np.diff(over_column) != 0)])

        n = len(stretches)
        sums = np.stack([np.bincount(s, minlength=n) for s in (
            own[a_group], own[b_group], own, own[a_group[row]], own[a_group[over_row[overlaps]]])], axis=1)
        keys, links = np.unique(own[a_group[row]] << 32 | a[row] * self.width + b[column], return_counts=True)
        # All ids in the order of groups, those of A first, each with the mark that follows it.
        side = np.concatenate([2 * a_group, 2 * b_group + 1])
        order_in_groups = np.argsort(side, kind="stable")
        side, ids = side[order_in_groups], np.concatenate([a, b])[order_in_groups]
        after = np.diff(side, append=2 * len(cuts))
        spelled = [""] * (2 * len(ids))
        spelled[::2] = map(str, ids.tolist())
        spelled[1::2] = np.array([",", "|", ";"], object)[np.where(after == 0, 0, np.where(side % 2 == 0, 1, 2))].tolist()
        bounds = (2 * np.searchsorted(own[side // 2], np.arange(n + 1))).tolist()
        texts = ["".join(spelled[x:y - 1]) for x, y in zip(bounds, bounds[1:])]
        return _Aligned(sums, np.searchsorted(keys >> 32, np.arange(n + 1)), keys & 0xFFFFFFFF, links, texts), order

    @cached_property
    def _known(self) -> tuple[dict[str, int], _Aligned]:
        nothing = np.zeros(0, np.int64)
        return {}, _Aligned(np.zeros((0, 5), np.int64), np.zeros(1, np.int64), nothing, nothing, [])

    def look_up(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, _Aligned]:
        """Each stretch of the texts as the text's number and its place among aligned stretches."""
        split = [_STRETCHES.findall(" " + t) if t and _BLANK not in t else [] for t in texts]
        number, distinct = numbered(list(chain.from_iterable(split)))
        at, known = self._known
        fresh, places = [s for s in distinct if s not in at], {}
        if fresh:
            new, order = self._align(fresh)
            places = dict(zip((fresh[i] for i in order), range(len(at), len(at) + len(fresh))))
            known = _Aligned(np.concatenate([known.sums, new.sums]), np.r_[known.begins, known.begins[-1] + new.begins[1:]],
                             np.concatenate([known.pairs, new.pairs]), np.concatenate([known.links, new.links]), known.texts + new.texts)
            if len(at) + len(fresh) <= REMEMBERED:
                at.update(places)
                self._known = at, known
        own = np.fromiter((at[s] if s in at else places[s] for s in distinct), np.int64, len(distinct))
        return np.repeat(np.arange(len(texts)), list(map(len, split))), own[number], known


_SUMS = ("n_a", "n_b", "n_groups", "n_links", "n_overlaps")
_LINKED = "array<struct<pair:long,links:long>>"


def _pair_lists(begins: np.ndarray, pairs: np.ndarray, links: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(begins.astype(np.int32), pa.StructArray.from_arrays([pa.array(pairs), pa.array(links)], ["pair", "links"]))


def _aligned(both):
    """Per text its sums, the hash of its groups, and its distinct pairs with their links."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, _, _ in slices(batch, "text"):
                row, place, known = both.value.look_up(rows.column("text").to_pylist())
                begins = np.searchsorted(row, np.arange(rows.num_rows + 1))
                after = np.concatenate([np.zeros((1, len(_SUMS)), np.int64), np.cumsum(known.sums[place], axis=0)])
                at, own = product(membership(place), Rows(known.begins, np.arange(len(known.pairs))))
                keys, where = np.unique(row[at] << 32 | known.pairs[own], return_inverse=True)
                links = np.bincount(where, known.links[own], len(keys)).astype(np.int64)
                hashes = [hashlib.sha256(";".join(map(known.texts.__getitem__, place[x:y].tolist())).encode()).hexdigest()
                          if y > x else "" for x, y in zip(begins.tolist(), begins[1:].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), *map(pa.array, (after[begins[1:]] - after[begins[:-1]]).T), pa.array(hashes, pa.string()),
                     _pair_lists(np.searchsorted(keys >> 32, np.arange(rows.num_rows + 1)), keys & 0xFFFFFFFF, links)],
                    ["doc_id", *_SUMS, "groups_sha256", "linked"])
    return run


def _scored(sent, width: int):
    """Adds up the counts of each text's pairs; ``linked`` keeps the pairs whose counts were not sent."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (pairs, counts), highest = sent.value
        for rows in (b.slice(k, SCORED_TOGETHER) for b in batches for k in range(0, b.num_rows, SCORED_TOGETHER)):
            linked = rows.column("linked")
            pair, links = (np.asarray(c) for c in linked.flatten().flatten())
            begins = np.r_[0, np.cumsum(np.asarray(linked.value_lengths()))]
            found = np.minimum(np.searchsorted(pairs, pair), max(len(pairs) - 1, 0))
            hit = pairs[found] == pair if len(pairs) else np.zeros(len(pair), bool)
            count = np.where(hit, counts[found] if len(pairs) else 0, 0)
            best = hit & (count == highest[pair // width])
            sums = [np.diff(np.r_[0, np.cumsum(links * c)][begins]) for c in (best, count)]
            rest = _pair_lists(np.r_[0, np.cumsum(~hit)][begins], pair[~hit], links[~hit])
            yield pa.RecordBatch.from_arrays([*rows.columns[:-1], *map(pa.array, sums), rest],
                                             [*rows.schema.names[:-1], "n_best", "count_sum", "linked"])
    return run


def token_alignment(documents: DataFrame, bytes_file: str | None = None, pieces_file: str | None = None,
                    sent_pairs: int = SENT_PAIRS) -> DataFrame:
    """How two tokenizers cut each text of ``documents`` (doc_id, text), and how usual their links are.

    A is the byte-level tokenizer ``bytes_file`` (.json) on a blank and the text,
    B the SentencePiece model ``pieces_file`` on the text; by default
    byte_bpe_50k.json and piece_bpe_32k.model in the folder that TOKENIZER_DIR
    names.  There is one row for each row of ``documents``: doc_id, the numbers
    of tokens (n_a, n_b), groups, links (pairs of an A and a B token in one
    group) and overlaps (links that share a byte).  A pair of ids counts once
    for each text that links it; ``count_sum`` adds these counts over the links
    and ``n_best`` is the number of links whose count is the highest of their A
    id.  ``groups_sha256`` hashes the ids of all groups, as ``a1,a2|b1;a3|b2``.
    Null and empty texts and those with U+2581, which B cannot tell from a
    blank, have no tokens: zeros and an empty hash.  Repeated rows each count;
    other columns are ignored.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    pair = TokenPair(bytes_file or os.path.join(folder, "byte_bpe_50k.json"), pieces_file or os.path.join(folder, "piece_bpe_32k.model"))
    context = documents.sparkSession.sparkContext
    both = context.broadcast(pair)
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    kind = "doc_id long, " + ", ".join(f"{c} long" for c in _SUMS) + ", groups_sha256 string, "
    aligned = stored(documents.mapInArrow(_aligned(both), kind + f"linked {_LINKED}"), "alignments")
    counts = stored(aligned.select(F.explode("linked.pair").alias("pair")).groupBy("pair").agg(F.count("*").alias("texts")), "pair-counts")
    highest = np.zeros(pair.height, np.int64)  # one for each id of A
    top = counts.groupBy(F.floor(F.col("pair") / pair.width).alias("a")).agg(F.max("texts").alias("most")).toPandas()
    highest[top.a.astype(np.int64)] = top.most
    complete = counts.count() <= sent_pairs
    known = (counts if complete else counts.orderBy(F.desc("texts"), "pair").limit(sent_pairs)).toPandas().sort_values("pair")
    sent = context.broadcast(((known.pair.to_numpy(np.int64), known.texts.to_numpy(np.int64)), highest))
    rows = aligned.mapInArrow(_scored(sent, pair.width), kind + f"n_best long, count_sum long, linked {_LINKED}")
    names = ["doc_id", *_SUMS, "n_best", "count_sum", "groups_sha256"]
    if complete:
        return rows.select(*names)

    rows = stored(rows, "scored-alignments")
    best = documents.sparkSession.createDataFrame(top).toDF("a", "most")
    # Equal rows have equal links, so one of them stands for all.
    rest = (rows.where(F.size("linked") > 0).dropDuplicates(["doc_id", "groups_sha256"])
            .select(F.col("doc_id").alias("own"), F.col("groups_sha256").alias("hash"), F.inline("linked"))
            .join(counts, "pair").join(F.broadcast(best), F.floor(F.col("pair") / pair.width) == F.col("a"))
            .groupBy("own", "hash").agg(F.sum(F.when(F.col("texts") == F.col("most"), F.col("links")).otherwise(0)).alias("more_best"),
                                        F.sum(F.col("texts") * F.col("links")).alias("more_counts")))
    more = {"n_best": "more_best", "count_sum": "more_counts"}
    return (rows.join(rest, F.col("doc_id").eqNullSafe(F.col("own")) & (F.col("groups_sha256") == F.col("hash")), "left")
            .select(*((F.col(c) + F.coalesce(more[c], F.lit(0))).alias(c) if c in more else c for c in names)))
