"""Phrases against a brute-force count, on texts made up for the test."""

import random
import re
import tracemalloc
from collections import Counter

import pyarrow as pa

from onboardlens.llm.collocations import _counts, collocations


def _expected(rows, least, top):
    counts, sizes = {}, Counter()
    for _, text, lang, *_ in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            for n in range(1, 5):
                counts.setdefault(lang, Counter()).update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        found = []
        for p, a in candidates.items():
            if any(len(q) > len(p) and 100 * b >= 80 * a and any(q[i:i + len(p)] == p for i in range(len(q))) for q, b in candidates.items()):
                continue
            score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, rank, p.decode(), -a, left, right, sizes[lang], -s) for rank, (s, a, p, left, right) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


def test_phrases_match_brute_force(spark):
    rng = random.Random(7)
    words = ["new", "York", "city", "the", "of", "é", "日本", "a-b", "x\x00y", "zz"]
    rows = []
    for i in range(300):
        text = "".join(rng.choice(words) + rng.choice([" "] * 8 + ["\t", ", ", "\n", ".", "  "]) for _ in range(rng.randint(0, 25)))
        text += " new york city hall" * (i % 3) + " The the"
        rows.append((i, text, rng.choice(["en", "de", None]), "clash", 1))
    rows += [(900, None, "en", "x", 1), (901, "", "fr", "x", 1), (902, " . ", "fr", "x", 1), (None, "only once", "fr", "x", 1), rows[0]]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, phrase string, n int").repartition(5)
    for least, top in ((5, 2000), (2, 7)):
        got = sorted(map(tuple, collocations(table, least=least, top=top).collect()))
        assert got == _expected(rows, least, top) and got


def test_no_phrases(spark):
    kind = "doc_id long, text string, lang string"
    assert collocations(spark.createDataFrame([], kind)).count() == 0
    assert collocations(spark.createDataFrame([(1, "a b c", "en")], kind)).count() == 0


def test_phrases_are_counted_in_bounded_memory():
    rng = random.Random(3)
    texts = [" ".join(rng.choices(["new", "york", "city", "of", "the"], k=500)) for _ in range(3000)]
    batch = pa.RecordBatch.from_pydict({"lang": ["en"] * len(texts), "text": texts})
    tracemalloc.start()
    words = sum(sum(b.column("n").to_pylist()) for b in _counts((1,), None)(iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert words == 500 * len(texts)
    assert peak < 120e6
