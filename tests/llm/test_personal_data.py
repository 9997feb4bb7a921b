"""Base spans of personal data against plain Python over made-up texts, and a text full of addresses."""

import random
import re

from pyspark.sql import functions as F

from strata.llm import personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def holds(kind: str, value: str) -> bool:
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(part) <= 255 for part in value.split("."))
    if kind == "card":
        return 16 <= len(digits) <= 19 and luhn(digits)
    return kind == "email" or 8 <= len(digits) <= 15


def plain_spans(text: str | None) -> list[tuple[str, int, int]]:
    return [(k, m.start(), m.end()) for k, p in PATTERNS.items() for m in re.finditer(p, text or "") if holds(k, m.group())]


def test_base_spans_equal_plain_matching(spark):
    # Made-up pieces that patterns may join, split or refuse.
    pieces = ["a.b@mail.example.com", "x@y", "x@y.z.", "10.0.0.1", "1.2.3.4.5.6.7.8", "300.1.1.1", "0001.2.3.4", "4111 1111 1111 1111", "4111-1111-1111-1112",
              "+44 (20) 7946-0958", "+1", "+12 ", " ", " ", "-", ".", "@", "é", "𝒳", "\n", "7", "word", "\x01"]
    rng = random.Random(5)
    texts = [None, "", *("".join(rng.choices(pieces, k=rng.choice([3, 10, 600]))) for _ in range(150))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in personal_data.find_personal_data(docs).collect():
        assert [(s.kind, s.start, s.end) for s in row.spans if s.base] == plain_spans(texts[row.doc_id]), texts[row.doc_id]


def test_text_before_a_match_crosses_blocks(spark):
    text = "".join(f"no{k} u{k}@example.com, " for k in range(1_000))
    spans = spark.createDataFrame([(text,)], "text string").select(F.inline(personal_data._matches(F.col("text"), personal_data.BASE["email"]))).collect()
    assert len(spans) == 1_000
    assert all(s.value == text[s.start : s.end] and s.before == text[max(0, s.start - personal_data.CONTEXT) : s.start] for s in spans)


def test_text_with_very_many_addresses(spark):
    docs = spark.createDataFrame([(1, " ".join(f"u{k}@example.com" for k in range(20_000)))], "doc_id long, text string")
    assert personal_data.find_personal_data(docs).select(F.size("spans")).first()[0] == 20_000
