"""Token counts of byte-level BPE tokenizers, merged for many words at a time.

Texts are cut into words by the tokenizer's own split pattern.  The distinct
words of a run of rows are then held as one ragged array of symbols.  In each
step every word merges its own lowest-ranked pair, all words at once, until no
pair is left to merge; the symbols that remain are counted.  Very long words
take turns by rank instead, so that each step only touches the places around
its merges.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onboardlens.llm.text_arrays import HashTable, slices

#: Words whose counts a task remembers; beyond it the memory starts afresh.
REMEMBERED_WORDS = 400_000

#: Bytes from which on a word counts as very long: it has too many steps to look at all of it in each.
LONG_WORD = 512

#: The split pattern of this tokenizer family; white space as Unicode defines it.
WORDS = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
         r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")

_NONE = np.int32(1 << 30)


def _byte_letters() -> list[str]:
    """The printable letter that stands for each byte in vocabulary files of this family."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


class ByteMerges:
    """The merge rules of a byte-level BPE tokenizer file (.json)."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        split, model = spec["pre_tokenizer"] or {}, spec["model"]
        if (spec["normalizer"] or split.get("type") != "ByteLevel" or split.get("add_prefix_space")
                or model["type"] != "BPE" or model.get("ignore_merges")):
            raise ValueError(f"{path}: not a plain byte-level BPE tokenizer")
        ids = model["vocab"]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self._first = np.array([ids[c] for c in _byte_letters()], np.int64)
        self._merged = np.array([ids[a + b] for a, b in pairs], np.int64)
        self._ranks = HashTable(np.array([ids[a] << 32 | ids[b] for a, b in pairs], np.uint64),
                                np.arange(len(pairs), dtype=np.int32))
        self._special = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)

    @cached_property
    def _special_pattern(self) -> re.Pattern:
        return re.compile("|".join(map(re.escape, self._special)))

    @cached_property
    def _words(self) -> regex.Pattern:
        return regex.compile(WORDS)

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("_words", "_special_pattern")}

    def split(self, text: str) -> tuple[int, list[str]]:
        """The number of special tokens written out in a text, and its other words."""
        if not any(token in text for token in self._special):
            return 0, self._words.findall(text)
        parts = self._special_pattern.split(text)
        return len(parts) - 1, [w for part in parts for w in self._words.findall(part)]

    def count(self, words: list[str]) -> np.ndarray:
        """The number of tokens of each word."""
        coded = [w.encode() for w in words]
        owner = np.repeat(np.arange(len(words)), np.fromiter(map(len, coded), np.int64, len(coded)))
        symbols = self._first[np.frombuffer(b"".join(coded), np.uint8)]
        counts = np.zeros(len(words), np.int64)
        long = (np.bincount(owner, minlength=len(words)) >= LONG_WORD)[owner]
        if long.any():
            counts += np.bincount(self._merged_by_turns(symbols[long], owner[long]), minlength=len(words))
            symbols, owner = symbols[~long], owner[~long]
        while len(symbols):
            keys = (symbols[:-1] << 32 | symbols[1:]).astype(np.uint64)
            ranks = np.full(len(symbols), _NONE, np.int32)
            found = self._ranks.find(keys)
            joined = (found >= 0) & (owner[:-1] == owner[1:])
            ranks[:-1][joined] = found[joined]
            opens = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            sizes = np.diff(np.r_[opens, len(owner)])
            lowest = np.minimum.reduceat(ranks, opens)
            done = lowest == _NONE
            counts[owner[opens[done]]] = sizes[done]
            merge = (ranks == np.repeat(lowest, sizes)) & (ranks != _NONE)
            at = np.flatnonzero(merge)
            if not len(at):
                break
            # In a run such as "aaaa" pairs overlap: every other one merges, from the left.
            run = np.r_[True, np.diff(at) > 1]
            start = np.maximum.accumulate(np.where(run, at, 0))
            at = at[(at - start) % 2 == 0]
            symbols[at] = self._merged[ranks[at]]
            keep = ~np.repeat(done, sizes)
            keep[at + 1] = False
            symbols, owner = symbols[keep], owner[keep]
        return counts

    def _merged_by_turns(self, symbols: np.ndarray, owner: np.ndarray) -> np.ndarray:
        """Merge the lowest rank of all words, wherever it stands, until none is left; the owners of the remaining symbols."""
        n = len(symbols)
        symbols, owner = np.append(symbols, 0), np.append(owner, -1)
        after, before = np.arange(1, n + 2), np.arange(-1, n)
        ranks, places, turns = np.full(n + 1, _NONE, np.int32), {}, []

        def rank(at: np.ndarray) -> None:
            """Rank the pairs that start at these places and queue them."""
            following = after[at]
            found = self._ranks.find((symbols[at] << 32 | symbols[following]).astype(np.uint64))
            ranks[at] = np.where((found >= 0) & (owner[at] == owner[following]), found, _NONE)
            at = at[ranks[at] != _NONE]
            at = at[np.argsort(ranks[at], kind="stable")]
            if len(at):
                for group in np.split(at, np.flatnonzero(np.diff(ranks[at])) + 1):
                    turn = int(ranks[group[0]])
                    if turn not in places:
                        places[turn] = []
                        heapq.heappush(turns, turn)
                    places[turn].append(group)

        rank(np.arange(n))
        alive = np.ones(n, bool)
        while turns:
            turn = heapq.heappop(turns)
            at = np.unique(np.concatenate(places.pop(turn)))
            at = at[ranks[at] == turn]  # others have merged since, or have a new neighbour
            if not len(at):
                continue
            # Overlapping pairs: every other one merges, from the left.
            i = np.arange(len(at))
            start = np.maximum.accumulate(np.where(np.r_[True, at[1:] != after[at[:-1]]], i, 0))
            at = at[(i - start) % 2 == 0]
            gone = after[at]
            symbols[at], ranks[gone], alive[gone] = self._merged[turn], _NONE, False
            after[at] = after[gone]
            before[after[at]] = at
            left = before[at]
            rank(np.unique(np.r_[left[left >= 0], at]))
        return owner[:n][alive]


def _counted(merges, limit: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rules, known = merges.value, {}
        for batch in batches:
            for rows, _, offsets in slices(batch, "text"):
                split = [rules.split(text or "") for text in rows.column("text").to_pylist()]
                fresh = list({w for _, words in split for w in words if w not in known})
                if len(known) + len(fresh) > REMEMBERED_WORDS:
                    known.clear()
                    fresh = list({w for _, words in split for w in words})
                known.update(zip(fresh, rules.count(fresh).tolist()))
                totals = np.array([special + sum(map(known.__getitem__, words)) for special, words in split], np.int64)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(np.diff(offsets)), pa.array(totals), pa.array(totals > limit)],
                    ["doc_id", "n_bytes", "n_tokens", "over_limit"])
    return run


def token_counts(documents: DataFrame, tokenizer_file: str | None = None, limit: int = 512) -> DataFrame:
    """Rows (doc_id, n_bytes, n_tokens, over_limit), one for each row of ``documents`` (doc_id, text).

    Counts equal those of the tokenizer's own library without begin or end
    tokens; a special token written out in a text counts as one token.
    ``tokenizer_file`` is a byte-level BPE file (.json), by default
    byte_bpe_50k.json in the folder that TOKENIZER_DIR names; the session's
    driver reads it and sends its rules to the tasks.  A null text counts as
    empty, with no tokens.  Other columns are ignored.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    merges = documents.sparkSession.sparkContext.broadcast(ByteMerges(path))
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        _counted(merges, limit), "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
