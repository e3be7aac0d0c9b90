"""Personal data and revealing words, on rows that are made up for the test."""

import random
import re

import pytest

from onboardlens.llm.personal_data import base_spans, personal_data
from onboardlens.llm.queries import document_personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _plain(text):
    """Every match of the plain patterns that is valid."""
    out = []
    for place, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub(r"\D", "", m[0])
            total = sum(int(d) if k % 2 == 0 else int(d) * 2 - 9 * (int(d) > 4) for k, d in enumerate(reversed(digits)))
            if (kind == "email" or kind == "ip" and all(int(p) < 256 for p in m[0].split("."))
                    or kind == "card" and 12 <= len(digits) <= 19 and total % 10 == 0 or kind == "phone" and 9 <= len(digits) <= 15):
                out.append((*m.span(), place))
    return sorted(out, key=lambda s: (s[0], s[2]))


def test_spans_match_plain_patterns():
    rng = random.Random(4)
    pieces = ["a", "b.", "@", "x@y.z", "1", "12", "255", ".", "-", " ", "+", "(", "+4", "4111 1111 1111 1111", "é", "10.0.0.1", "5500005555555559", "_"]
    for _ in range(20_000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randint(0, 14)))
        assert [s[:3] for s in base_spans(text)] == _plain(text), text


def test_long_runs_take_linear_time():
    assert base_spans("a" * 300_000 + "1" * 300_000 + "a" * 300_000) == []


@pytest.fixture(scope="module")
def table(spark):
    rng = random.Random(5)

    def prose(n):
        return " ".join("".join(rng.choice("abcdefgh") for _ in range(3)) for _ in range(n))

    rows = [(i, prose(60)) for i in range(200)]
    rows += [(200 + i, f"{prose(30)} Zorro rang +1 (212) 555-0100 {prose(40)} zorro") for i in range(5)]
    copies = f"{prose(30)} Quixote wrote to jane.q@example.org {prose(5)}"
    rows += [(300 + i, copies) for i in range(5)] + [(400, None), (401, ""), (None, "x@y.org"), (402, "Zorro"), (200, rows[200][1])]
    return spark.createDataFrame([(*r, "clash", 1) for r in rows], "doc_id long, text string, entity string, term long")


def test_revealing_words(table):
    got = personal_data(table, texts=True).collect()
    assert len(got) == table.count()
    by = {r.doc_id: r for r in got}
    for i in range(200, 205):
        kinds = [s.kind for s in by[i].spans]
        assert sorted(kinds) == ["phone", "removed", "removed", "removed"]  # "rang" tells as much as the name
        assert "555" not in by[i].sanitised and "orro" not in by[i].sanitised
    assert [s.kind for s in by[300].spans] == ["email"] and "[email]" in by[300].sanitised
    assert by[402].spans == [] and by[400].sanitised is None and by[401].sanitised == "" and by[None].sanitised == "[email]"
    assert all(by[i].spans == [] for i in range(200))


def test_query_columns(spark, table, tmp_path):
    table.write.parquet(f"{tmp_path}/documents.parquet")
    row = document_personal_data(spark, str(tmp_path)).where("doc_id = 300").first()
    assert (row.n_email, row.n_ip, row.n_card, row.n_phone) == (1, 0, 0, 0) and re.fullmatch(r"email:\d+:\d+", row.spans)


def test_empty_table(spark):
    assert personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0
