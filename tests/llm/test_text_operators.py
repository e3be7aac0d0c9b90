"""Text operators on small invented rows, against brute force, the tokenizers' own libraries or held-out labels."""

import hashlib
import os
import random
import re
import time
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from onboardlens.llm import language_id, near_duplicates, repeated_passages, segment_sampling
from onboardlens.llm.language_id import best_path, identify_languages, learn_languages
from onboardlens.llm.near_duplicates import near_duplicate_classes
from onboardlens.llm.repeated_passages import without_repeated_passages
from onboardlens.llm.segment_sampling import PieceTable, decoded_segmentations, sample_texts, sampled_segmentations
from onboardlens.llm.suffix_array import suffix_array
from onboardlens.llm.tables import stored
from onboardlens.llm.text_arrays import mix
from onboardlens.llm.token_counts import ByteMerges, token_counts
from onboardlens.llm.toxicity import learn_toxicity, toxicity_scores

SCHEMA = "doc_id long, text string, node string, score double"  # the last two clash with names used inside
WORDS = "alpha beta gamma delta river stone cloud ember frost grain hazel ivory".split()


def _rows(texts):
    return [(i, t, "x", 0.5) for i, t in enumerate(texts)]


def _prose(rng, n):
    return " ".join(rng.choice(WORDS) + rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def odd_texts():
    rng = random.Random(3)
    base = _prose(rng, 60)
    near = base.split()
    near[30] = "changed"
    shared = _prose(rng, 15)
    return [None, "", "  \n ", "one two", "ONE  two", base, base, " ".join(near), _prose(rng, 40) + " " + shared,
            shared + " " + _prose(rng, 50), "é" * 80, "é" * 81, "a" * 300, _prose(rng, 3000), "日本語のテキスト 🙂", "<|endoftext|> x", "nul nul\0one nul\0two"]


def _shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicate_classes_match_all_pairs(spark, odd_texts):
    rows = _rows(odd_texts) + [(5, odd_texts[5], "x", 0.5)]
    sets = [_shingles(r[1]) for r in rows]
    lowest = [r[0] for r in rows]
    for _ in rows:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= 75 * len(x | y):
                    lowest[a] = min(lowest[a], lowest[b])
    got = near_duplicate_classes(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, got)) == sorted((r[0], len(s), low) for r, s, low in zip(rows, sets, lowest))


def test_near_duplicates_in_a_large_group_all_join(spark):
    rng = random.Random(5)
    base = _prose(rng, 400).split()
    texts = []
    for _ in range(60):  # each copy differs from the first by three words, and more from the others
        copy = list(base)
        for _ in range(3):
            copy[rng.randrange(400)] = "edit" + str(rng.random())
        texts.append(" ".join(copy))
    got = near_duplicate_classes(spark.createDataFrame(_rows(texts), SCHEMA)).collect()
    assert {r.component_id for r in got} == {0}


def test_removed_passages_match_every_string(spark, odd_texts):
    rows = _rows(odd_texts) + [(9, odd_texts[9], "x", 0.5)]
    first = {}
    coded = [(r[0], (r[1] or "").encode()) for r in rows]
    for i, text in coded:
        for p in range(len(text) - 49):
            first[text[p:p + 50]] = min(i, first.get(text[p:p + 50], i))
    expected = []
    for i, text in coded:
        keep = bytearray(b"1" * len(text))
        for p in range(len(text) - 49):
            if first[text[p:p + 50]] < i:
                keep[p:p + 50] = b"0" * 50
        kept = bytes(b for b, k in zip(text, keep) if k == 49)
        expected.append((i, len(text), len(text) - len(kept), len(re.findall(b"0+", bytes(keep))), hashlib.sha256(kept).hexdigest()))
    got = without_repeated_passages(spark.createDataFrame(rows, SCHEMA)).drop("kept").collect()
    assert sorted(map(tuple, got)) == sorted(expected)


def test_suffix_array_matches_sorting():
    rng = random.Random(1)
    for _ in range(500):
        text = [rng.randint(1, rng.choice([1, 2, 26])) for _ in range(rng.randint(0, 40))] + [0]
        assert suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


def test_token_counts_match_the_library(spark, odd_texts):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(file)
    texts = odd_texts + ["\x1c \x85 x", "aaaa" * 99, "it's we'll DON'T  12345\n\n  end "]
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts(spark.createDataFrame(_rows(texts), SCHEMA), file).collect()}
    assert got == {i: (len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False).ids))
                   for i, t in enumerate(texts)}


def test_long_words_merge_like_short_ones(monkeypatch):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, merges, rng = Tokenizer.from_file(file), ByteMerges(file), random.Random(4)
    words = ["a" * 50_001, "é" * 700, "=" * 600]
    words += ["".join(rng.choice("thequickbrownfoxaaaeee") for _ in range(rng.randint(1, 900))) for _ in range(60)]
    expected = [len(tokenizer.encode(w, add_special_tokens=False).ids) for w in words]
    for long_word in (1, 512, 1 << 30):
        monkeypatch.setattr("onboardlens.llm.token_counts.LONG_WORD", long_word)
        assert merges.count(words).tolist() == expected


def test_languages_and_mixed_spans(spark):
    rng = random.Random(2)
    own = {"aa": "tion the ing wor ble".split(), "bb": "ñor qué ció mente llo".split(), "ru": "про ста вет мир нов".split()}

    def text(lang, n):
        return " ".join(rng.choice(own[lang]) + rng.choice(own[lang]) for _ in range(n))

    known = [(i, text(lang, 40), lang) for i, lang in enumerate(["aa", "bb", "ru"] * 20)]
    model = learn_languages(spark.createDataFrame(known, "doc_id long, text string, lang string"))
    mixed = text("aa", 30) + " " + text("bb", 20)
    rows = [(0, text("aa", 9)), (1, text("bb", 9)), (2, text("ru", 9)), (3, mixed), (4, None), (5, "12 !"), (6, "")]
    got = {r.doc_id: r for r in identify_languages(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()}
    assert [got[i].lang_pred for i in range(7)] == ["aa", "bb", "ru", "aa", "und", "und", "und"]
    assert [s.lang for s in got[3].spans] == ["aa", "bb"] and got[4].spans == []


def test_languages_are_scored_for_a_bounded_amount_of_text(monkeypatch):
    sizes = []

    class Counted(language_id.LetterRuns):
        def __init__(self, data, offsets):
            sizes.append(len(data))
            super().__init__(data, offsets)

    model = language_id.LanguageModel([("en", "the cat and the dog"), ("de", "der Hund und die Katze")])
    monkeypatch.setattr(language_id, "LetterRuns", Counted)
    texts = ["the dog and " * 20_000, None, "", "die Katze und " * 20_000] * 4
    batch = pa.RecordBatch.from_arrays([pa.array(texts)], ["text"])
    got = [lang for b in language_id._labelled(SimpleNamespace(value=model), 12.0, 0, 0)(iter([batch])) for lang in b.column(0).to_pylist()]
    assert got == ["en", "und", "und", "de"] * 4
    assert max(sizes) <= 1 << 20 and sum(sizes) == sum(len(t or "") for t in texts)


def test_best_path_matches_enumeration():
    rng = np.random.default_rng(4)
    first = np.array([0, 4, 4, 9])
    scores = rng.normal(size=(9, 2)) * 3
    labels = best_path(scores, first, 2.0)

    def value(path, rows):
        return sum(scores[r, k] for r, k in zip(rows, path)) - 2.0 * sum(a != b for a, b in zip(path, path[1:]))

    for a, b in zip(first, first[1:]):
        paths = [[n >> k & 1 for k in range(b - a)] for n in range(1 << (b - a))]
        assert value(labels[a:b].tolist(), range(a, b)) == pytest.approx(max(value(p, range(a, b)) for p in paths))


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(6)
    rows = []
    for i in range(600):  # "grumbork" stands in for an insult
        words = _prose(rng, rng.randint(5, 120)).split()
        if i % 4 == 0:
            words[rng.randrange(len(words))] = "grumbork"
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = learn_toxicity(table.where("doc_id < 400"), table.where("doc_id < 400").select("doc_id", "toxic"))
    got = {r.doc_id: r for r in toxicity_scores(table.select("doc_id", "text"), model).collect()}
    assert sum(got[i].predicted == toxic for i, _, toxic in rows[400:]) >= 190
    empty = toxicity_scores(spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string"), model).collect()
    assert [(r.score, r.predicted) for r in empty] == [(0.0, 0)] * 2


def test_segmentations_are_distinct_decode_and_follow_their_odds(spark, odd_texts):
    pieces = PieceTable(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    table = sampled_segmentations(spark.createDataFrame(_rows(odd_texts), SCHEMA), k=3)
    assert all(r.decoded == odd_texts[r.doc_id] for r in decoded_segmentations(table).collect())
    rows, by = table.collect(), {}
    for r in rows:
        by.setdefault(r.doc_id, []).append(tuple(r.pieces))
    assert all(len(set(v)) == len(v) for v in by.values()) and set(by) == {i for i, t in enumerate(odd_texts) if t}
    n = 20_000
    first, second = list(sample_texts(["the a"] * n, mix(np.arange(n, dtype=np.uint64)), pieces, 2))
    likeliest = np.exp(first[3].max())
    assert np.isclose(first[3], first[3].max()).mean() == pytest.approx(likeliest, abs=0.01)


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert near_duplicate_classes(none).count() == 0
    assert without_repeated_passages(none).count() == 0
    assert token_counts(none).count() == 0
    assert sampled_segmentations(none).count() == 0


def test_shared_strings_do_not_depend_on_batches():
    """Texts made up for the test: copies with other edges, and a phrase that only repeats within one document."""
    rng = np.random.default_rng(5)
    passage = bytes(rng.integers(97, 123, 200, np.uint8))
    texts = [bytes(rng.integers(97, 123, 40, np.uint8)) + passage[k:150 + k] + bytes(rng.integers(97, 123, 40, np.uint8))
             for k in range(0, 50, 5)] + [bytes(rng.integers(97, 123, 60, np.uint8)) * 4]
    rows = pa.record_batch({"doc_id": list(range(len(texts))), "text": texts})
    stretches = pa.Table.from_batches(repeated_passages._stretches(50, 35, carry=True)(iter([rows])))
    stretches = stretches.sort_by([(c, "ascending") for c in ("anchor", "passage", "doc_id")]).combine_chunks()
    cuts = []
    for size in (1, 2, 7, 1000):
        found = repeated_passages._edges(50)(iter(stretches.to_batches(max_chunksize=size)))
        cuts.append(sorted(tuple(row.values()) for batch in found for row in batch.to_pylist()))
    assert cuts[0] and all(c == cuts[0] for c in cuts)
    assert {row[0] for row in cuts[0]} == set(range(1, 10))


def test_suffix_arrays_stay_bounded_for_a_common_line(spark, monkeypatch):
    """Texts made up for the test: one line in every document, in surroundings that some of them share."""
    rng = np.random.default_rng(6)
    line, *sides = (bytes(rng.integers(97, 123, n, np.uint8)).decode() for n in (60, *[45] * 3000))
    texts = [sides[i if i % 3 else i % 7] + line + sides[-i if i % 2 else i % 5] for i in range(2000)]
    rows = pa.record_batch({"doc_id": list(range(len(texts))), "text": texts})
    stretches = pa.Table.from_batches(repeated_passages._stretches(50, 35, carry=True)(iter([rows])))
    stretches = stretches.sort_by([(c, "ascending") for c in ("anchor", "passage", "doc_id")]).combine_chunks()
    sizes = [0]
    monkeypatch.setattr(repeated_passages, "suffix_array", lambda text: sizes.append(len(text)) or suffix_array(text))
    list(repeated_passages._edges(50)(iter(stretches.to_batches(max_chunksize=700))))
    assert max(sizes) < 70_000

    few = [(i, text) for i, text in enumerate(texts[:300])]
    first = {}
    for i, text in few:
        for p in range(len(text) - 49):
            first.setdefault(text[p:p + 50], i)
    kept = {}
    for i, text in few:
        cut = {q for p in range(len(text) - 49) if first[text[p:p + 50]] < i for q in range(p, p + 50)}
        kept[i] = "".join(c for q, c in enumerate(text) if q not in cut)
    documents = spark.createDataFrame(few, "doc_id long, text string")
    for part_bytes in (300, 4000, 1 << 16):
        got = repeated_passages.without_repeated_passages(documents, part_bytes=part_bytes).collect()
        assert {r.doc_id: r.kept.decode() for r in got} == kept


def test_segmentations_are_drawn_for_a_bounded_amount_of_text(monkeypatch):
    sizes = []
    monkeypatch.setattr(segment_sampling, "sample_texts", lambda texts, *rest: sizes.append(sum(map(len, texts))) or [])
    rows = pa.RecordBatch.from_pydict({"doc_id": range(100), "text": ["some words " * 1000] * 100, "seed": range(100)})
    list(segment_sampling._sampled(SimpleNamespace(value=None), 2)(iter([rows])))
    assert sum(sizes) == 1_100_000 and max(sizes) <= segment_sampling.TOGETHER <= 1 << 18


def test_pairs_grow_with_the_members_of_a_group(spark, monkeypatch):
    rng, sizes = random.Random(5), {}
    base = [f"{rng.choice(WORDS)}{i}" for i in range(200)]
    texts = []
    for _ in range(300):
        near = base[:]
        for at in rng.sample(range(200), 1):
            near[at] = f"{rng.choice(WORDS)}{rng.random()}"
        texts.append(" ".join(near))

    def counted(rows, name):
        table = stored(rows, name)
        sizes[name] = sizes.get(name, 0) + table.count()
        return table
    monkeypatch.setattr(near_duplicates, "stored", counted)
    classes = near_duplicate_classes(spark.createDataFrame(_rows(texts), SCHEMA)).collect()
    assert {r.component_id for r in classes} == {0} and sizes["likely-links"] <= 2 * len(texts)


def test_few_pairs_form_among_copies_that_do_not_link(spark, monkeypatch):
    rng, formed, likely = random.Random(9), [], near_duplicates._likely
    base = [f"{rng.choice(WORDS)}{i}" for i in range(200)]
    texts = []
    for _ in range(120):
        unlike = base[:]
        for at in rng.sample(range(200), 4):
            unlike[at] = f"{rng.choice(WORDS)}{rng.random()}"
        texts.append(" ".join(unlike))

    def counted(pairs, *rest):
        formed.append(pairs.count())
        return likely(pairs, *rest)
    monkeypatch.setattr(near_duplicates, "_likely", counted)
    near_duplicate_classes(spark.createDataFrame(_rows(texts), SCHEMA)).collect()
    assert formed[-1] <= 4 * len(texts)


def test_sets_met_by_several_tasks_share_a_shingle_once():
    rows = [(1, 5), (1, 5), (1, 7), (1, 7), (1, 7), (1, 9), (2, 4), (2, 4), (3, 8), (3, 8), (3, 6)]
    columns = [pa.array(c, pa.int64()) for c in zip(*((*r, 0, 1) for r in rows))]
    table = pa.RecordBatch.from_arrays(columns, ["token", "node", "at", "n"])
    for size in range(1, len(rows) + 1):
        batches = [table.slice(k, size) for k in range(0, len(rows), size)]
        got = [r for b in near_duplicates._shared(iter(batches)) for r in zip(*(b.column(c).to_pylist() for c in ("token", "node", "pivot")))]
        assert sorted(got) == [(1, 5, 5), (1, 7, 5), (1, 9, 5), (3, 6, 8), (3, 8, 8)]


def test_lattices_of_words_met_once_are_not_kept():
    known = PieceTable(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).lattices
    for words, kept in ((["once", "twice"], 0), (["twice", "new"], 5), (["twice"], 5)):
        places = known.places(words)
        assert known._kept == kept and [chr(known.points[p]) for p in places] == [w[0] for w in words]


def test_shuffled_rows_go_once_a_table_is_stored(spark):
    def shuffled():
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().mkString("\n").split("\n")
        return {f for f in files if f.endswith(".data") and "shuffle_" in f}
    before = shuffled()
    table = stored(spark.range(1000).repartition("id"), "shuffled")
    until = time.monotonic() + 10
    while shuffled() - before and time.monotonic() < until:
        time.sleep(0.1)
    assert not shuffled() - before and table.count() == 1000
