"""Archives, benchmark passages, preference rows and code search on small invented rows."""

import base64
import hashlib
import random
from itertools import combinations

from onboardlens.llm.code_search import nearest_codes
from onboardlens.llm.components import connected_components
from onboardlens.llm.decontamination import PASSAGE, SEEDS, SPAN, SUBSTITUTED, benchmark_passages
from onboardlens.llm.preference_format import preference_pairs
from onboardlens.llm.web_archive import find_captures, read_archives, write_archives


def test_archives_round_trip(spark):
    pages = [(3, "http://B.example.org/x?q=1", "<p>one</p>"), (1, "https://a.example.org", "<p>one</p>"), (2, None, None),
             (4, "http://a.example.org/y", ""), (5, "http://[bad", "WARC/1.1\r\n\r\nfake"),
             (2 ** 60 + 1, "http://d.org", "twin"), (2 ** 60 + 2, "http://d.org", "twin"), (None, "http://c.org/", "<p>one</p>")]
    index = write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"))
    first = {"<p>one</p>": 1, "": 2, "twin": 2 ** 60 + 1}
    expected = []
    for page, _, html in pages:
        payload = (html or "").encode()
        other = first.get(html or "")
        revisit = page is not None and other is not None and other < page
        expected.append((page, len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                         "revisit" if revisit else "response", other if revisit else None))
    assert sorted(map(str, map(tuple, read_archives(index).collect()))) == sorted(map(str, expected))
    found = find_captures(index, ["https://A.example.org/", "http://nowhere.org/"])
    assert [(url, page, body) for url, page, _, body in found] == [("https://A.example.org/", 1, b"<p>one</p>")]


def test_seeds_meet_every_allowed_substitution():
    for wrong in combinations(range(PASSAGE), SUBSTITUTED):
        assert any(all(i + o not in wrong for o in seed) for seed in SEEDS for i in range(PASSAGE - SPAN + 1))


def test_benchmark_passages_with_substitutions(spark):
    rng = random.Random(8)
    item = [f"w{rng.randrange(10 ** 6)}" for _ in range(20)]
    filler = [f"f{i}" for i in range(30)]

    def changed(*places):
        return ["other" if i in places else w for i, w in enumerate(item)]

    docs = {0: filler + item, 1: filler + changed(2, 7, 12) + filler, 2: item[7:] + filler, 3: filler + item[:9], 4: filler,
            5: changed(*range(0, 20, 2)), 6: [w.upper() for w in item]}
    rows = [(i, " ".join(w), "x") for i, w in docs.items()] + [(7, None, "x"), (8, "", "x"), (0, " ".join(docs[0]), "x")]
    got = benchmark_passages(spark.createDataFrame(rows, "doc_id long, text string, item_id string"),
                             spark.createDataFrame([(9, " ".join(item)), (10, "a b"), (11, None)], "item_id long, text string"))
    assert sorted(map(tuple, got.collect())) == [(0, 9, 30, 20), (1, 9, 30, 17), (2, 9, -7, 13), (6, 9, 0, 20)]


def test_short_items_with_every_allowed_substitution(spark):
    words = "one two three four five six seven eight nine ten eleven twelve".split()
    items = [(n, " ".join(words[:n])) for n in range(1, 13)]
    docs, expected = [], set()
    for n, text in items:
        for wrong in combinations(range(n), n * SUBSTITUTED // PASSAGE):
            expected.add((len(docs), n))
            docs.append((len(docs), "x y " + " ".join("other" if i in wrong else w for i, w in enumerate(text.split())) + " z"))
    got = benchmark_passages(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert expected <= {(r.doc_id, r.item_id) for r in got.where("start_word = 2").collect()}


def test_preference_pairs(spark):
    kind = "conv_id long, turn long, role string, text string"
    ours = [(1, 0, "user", "hi"), (1, 1, "assistant", "good"), (1, 1, "assistant", "good"), (2, 0, "user", "q"), (3, 0, None, None)]
    theirs = [(1, 0, "user", "hi"), (1, 1, "assistant", "bad <|im_end|>"), (1, 2, "user", "more"), (2, 0, "user", "q")]
    got = {r.conv_id: r for r in preference_pairs(spark.createDataFrame(ours, kind), spark.createDataFrame(theirs, kind)).collect()}
    assert set(got) == {1, 2}
    assert got[1].prompt == "<|im_start|>user\nhi<|im_end|>\n" and got[1].n_prompt_turns == 1
    assert [tuple(s) for s in got[1].chosen] == [("<|im_start|>assistant\n", False), ("good<|im_end|>\n", True)]
    assert [s.train for s in got[1].rejected] == [False, True, False, False]
    assert got[1].rejected[1].text == "bad <| im_end |><|im_end|>\n"
    assert got[2].n_prompt_turns == 1 and got[2].chosen == [] == got[2].rejected


def test_nearest_codes_match_brute_force(spark):
    rng = random.Random(9)
    vectors = [(i, [rng.choice([-1.0, 1.0]) for _ in range(20)]) for i in range(60)] + [(60 + i, [1.0] * 20) for i in range(15)]
    rows = vectors + [(None, [1.0] * 20), (99, None), (98, []), vectors[3]]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = nearest_codes(table, table.where("vec_id % 15 = 0"), k=4).collect()
    expected = []
    for q, v in vectors:
        if q % 15 == 0:
            near = sorted((sum((a > 0) != (b > 0) for a, b in zip(v, w)), i) for i, w in vectors if i != q)[:4]
            expected += [(q, k, i, d) for k, (d, i) in enumerate(near, 1)]
    assert sorted(map(tuple, got)) == sorted(expected)
    few = table.where("vec_id < 4")  # as many vectors as neighbours, asked by one of them and by one from outside
    got = nearest_codes(few, table.where("vec_id in (3, 50)"), k=4).collect()
    assert [(r.query_id, r.rank) for r in sorted(got)] == [(3, 1), (3, 2), (3, 3), (50, 1), (50, 2), (50, 3), (50, 4)]


def test_components_of_a_chain_and_a_ring(spark):
    edges = [(i, i + 1) for i in range(10, 30)] + [(41, 42), (42, 43), (43, 41), (50, 50), (None, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 10 for i in range(10, 31)}, **{i: 41 for i in (41, 42, 43)}}
