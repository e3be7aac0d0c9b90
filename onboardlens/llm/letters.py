"""Letters, scripts and words of whole columns of text, as flat arrays of code points."""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache

import numpy as np

from onboardlens.llm.text_arrays import runs

#: First code points of the blocks whose letters belong to one script; 0 stands for letters of no listed script.
SCRIPT_STARTS = [
    (0x0041, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"),
    (0x0600, "arabic"), (0x0900, "devanagari"), (0x0980, "bengali"), (0x0A00, "gurmukhi"), (0x0A80, "gujarati"),
    (0x0B00, "oriya"), (0x0B80, "tamil"), (0x0C00, "telugu"), (0x0C80, "kannada"), (0x0D00, "malayalam"),
    (0x0D80, "sinhala"), (0x0E00, "thai"), (0x0E80, "lao"), (0x0F00, "tibetan"), (0x1000, "myanmar"),
    (0x10A0, "georgian"), (0x1100, "hangul"), (0x1200, "ethiopic"), (0x1380, "other"), (0x1780, "khmer"),
    (0x1800, "mongolian"), (0x18B0, "other"), (0x1E00, "latin"), (0x1F00, "greek"), (0x2000, "other"),
    (0x3040, "japanese"), (0x3100, "other"), (0x3130, "hangul"), (0x3190, "other"), (0x3400, "han"),
    (0xA000, "other"), (0xAC00, "hangul"), (0xD7B0, "other"), (0xF900, "han"), (0xFB00, "other"),
    (0x20000, "han"), (0x32000, "other"),
]
SCRIPTS = sorted({name for _, name in SCRIPT_STARTS})


@lru_cache(maxsize=1)
def tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """By code point: 2 for a letter and 1 for a mark on one; its lower case; its script."""
    every = range(sys.maxunicode + 1)
    kinds = np.fromiter(({"L": 2, "M": 1}.get(unicodedata.category(chr(c))[0], 0) for c in every), np.uint8)
    lower = np.arange(len(kinds), dtype=np.uint32)
    for c in np.flatnonzero(kinds == 2).tolist():
        if len(small := chr(c).lower()) == 1:
            lower[c] = ord(small)
    starts = np.array([s for s, _ in SCRIPT_STARTS])
    names = np.array([SCRIPTS.index("other"), *(SCRIPTS.index(n) for _, n in SCRIPT_STARTS)], np.uint8)
    return kinds, lower, names[np.searchsorted(starts, np.arange(len(kinds)), "right")]


class LetterRuns:
    """The words (runs of letters and their marks) of a run of rows.

    ``points``: lower-cased code points, 0 where there is no letter;
    ``starts``, ``ends``: each word's place in them; ``first``: each row's first
    word; ``offsets``: each row's first code point.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        kinds, lower, _ = tables()
        raw = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
        begun = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        self.offsets = begun[offsets]
        inside = kinds[raw] > 0
        self.points = np.where(inside, lower[raw], 0).astype(np.uint32)
        self.starts, self.ends, self.first = runs(inside, self.offsets)
