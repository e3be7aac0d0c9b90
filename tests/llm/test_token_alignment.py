"""Alignments of two tokenizers against a plain count over both libraries' tokens, on texts made up for the test."""

import hashlib
import os
import random
from collections import Counter

import sentencepiece
import tokenizers

from onboardlens.llm import token_alignment as module
from onboardlens.llm.token_alignment import token_alignment

_LETTERS = {c: b for b, c in enumerate(
    [chr(b) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174 else None for b in range(256)]) if c}
_LETTERS |= {chr(256 + k): b for k, b in enumerate(b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174))}


def _expected(texts):
    folder = os.environ["TOKENIZER_DIR"]
    a_side = tokenizers.Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a_side.encode_special_tokens = True
    b_side = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    links, rows = [], []
    for text in texts:
        a = a_side.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = b_side.encode(text) if text else []
        a_bytes = [bytes(_LETTERS[c] for c in a_side.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(b_side.id_to_piece(i)[1:-1], 16)]) if b_side.is_byte(i) else b_side.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
            links.append([])
            rows.append((0, 0, 0, 0, ""))
            continue
        ends = [[sum(map(len, side[:k + 1])) for k in range(len(side))] for side in (a_bytes, b_bytes)]
        groups, i, j = [], 0, 0
        for cut in sorted(set(ends[0]) & set(ends[1])):
            x, y = ends[0].index(cut) + 1, ends[1].index(cut) + 1
            groups.append((a[i:x], b[j:y]))
            i, j = x, y
        links.append([(p, q) for x, y in groups for p in x for q in y])
        spelled = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        rows.append((len(a), len(b), len(groups), len(links[-1]), hashlib.sha256(spelled.encode()).hexdigest()))
    counts = Counter(p for own in links for p in set(own))
    best = Counter()
    for (p, _), n in counts.items():
        best[p] = max(best[p], n)
    return [(*row[:4], sum(counts[p] == best[p[0]] for p in own), sum(counts[p] for p in own), row[4]) for row, own in zip(rows, links)]


def test_alignments_match_the_libraries(spark, monkeypatch):
    rng = random.Random(3)
    parts = ["the", " ", " ", "  ", "\n", "\t ", "ing", "é", "日本語", "🙂", "<|endoftext|>", "</s>", "12345", "a" * 40, "'s", ".", " ", " ", "\x1c", "\0"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(1, 30))) for _ in range(150)]
    texts += [None, "", " ", "  ", "\n", "x ", " x", "a ▁ b", texts[0], "word " * 3000]
    table = spark.createDataFrame([(i, t, "clash", 1) for i, t in enumerate(texts)], "doc_id long, text string, pair string, n_a int").repartition(3)
    expected = _expected(texts)
    for sent in (module.SENT_PAIRS, 50, 0):
        got = {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups_sha256)
               for r in token_alignment(table, sent_pairs=sent).collect()}
        assert got == dict(enumerate(expected))


def test_empty_table(spark):
    assert token_alignment(spark.createDataFrame([], "doc_id long, text string")).count() == 0
