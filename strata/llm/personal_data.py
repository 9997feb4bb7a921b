"""Personal data in texts, by weak supervision, in DataFrame operations alone.

Strict patterns find the base spans: mail addresses, IP addresses, payment cards and phone
numbers. Looser patterns propose further spans. Three labelers vote on every span: its format,
a gazetteer (top-level domains, reserved networks, card issuers, calling codes) and the words
before it. Expectation maximisation over the counts of vote patterns estimates how reliable
each labeler is, without any labelled text, and so how likely each span is personal. On these
likelihoods a naive Bayes classifier of the span's own features is trained; it decides which of
the looser spans are added. Base spans always stay.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.session import checkpoint_root

KINDS = ("email", "ip", "card", "phone")
#: Possessive and anchored forms of the base patterns: the same matches, in time linear in the text.
BASE = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:(?![ -](?![0-9]))[0-9 -])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
LOOSE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64} ?[\[(] ?at ?[\])] ?[A-Za-z0-9-]{1,63}(?: ?(?:\.|[\[(] ?dot ?[\])]) ?[A-Za-z0-9-]{1,63}){1,8}",
    "phone": r"(?<![0-9A-Za-z+.-])(?<!\+[0-9]{1,3} )\(?[0-9]{2,5}\)?[ .-][0-9]{3,4}(?:[ .-][0-9]{2,4}){1,3}(?![0-9A-Za-z-]|\.[0-9])",
}
TOP_DOMAINS = "com|org|net|edu|gov|info|biz|io|eu|uk|de|fr|es|it|nl|us|ca|au|in|jp|br"
RESERVED_NETWORKS = r"^(?:0|10|127|169\.254|192\.168|172\.(?:1[6-9]|2[0-9]|3[01])|22[4-9]|2[3-5][0-9])\."
CARD_ISSUERS = r"^(?:4|5[1-5]|2[2-7]|3[47]|35|6011|65)"
CALLING_CODES = r"^\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])"
CUES = r"(?i)\b(?:e-?mail|mail|contact|phone|tel|telefon|téléphone|teléfono|call|mobile|cell|fax|whatsapp|card|visa|karte|carte|tarjeta|ip|host|login|reach me)\W*(?:\w+\W+){0,2}$"
OTHER_CUES = r"(?i)\b(?:version|isbn|issn|page|chapter|section|order|invoice|ref|part|serial|date|art|fig|no)\W*$"
CONTEXT = 40
#: Votes of a labeler.
NO, YES, ABSTAIN = 0, 1, 2
_MARK = "\u0001"
#: Parts of a text whose matches are listed at once. Even, so that each block starts outside a match,
#: and with more than CONTEXT characters in a full block.
BLOCK = 128


def _last(text: Column) -> Column:
    return F.substring(text, -CONTEXT, CONTEXT)


def _matches(text: Column, pattern: str) -> Column:
    """array<struct<start, end, value, before>> of all matches, in code points from 0, end exclusive.

    ``before`` is the text ahead of a match. Every second part of the marked text is a match.
    Lists grow by copies, so the parts are taken in blocks, each from its own start: the time of a
    text with very many matches stays in proportion to them.
    """
    place = "struct<at: int, before: string, starts: array<struct<at: int, before: string>>>"
    walk = "struct<at: int, before: string, inside: boolean, found: array<struct<start: int, end: int, value: string, before: string>>>"

    def begin(state: Column, block: Column) -> Column:
        part = F.array_join(block, "")
        here = F.struct(state["at"].alias("at"), state["before"].alias("before"))
        return F.struct(state["at"] + F.length(part), _last(part), F.concat(state["starts"], F.array(here))).cast(place)

    def step(state: Column, part: Column) -> Column:
        end = state["at"] + F.length(part)
        span = F.struct(state["at"].alias("start"), end.alias("end"), part.alias("value"), state["before"].alias("before"))
        found = F.when(state["inside"], F.concat(state["found"], F.array(span))).otherwise(state["found"])
        return F.struct(end, _last(F.concat(state["before"], _last(part))), ~state["inside"], found).cast(walk)

    def found(block: Column) -> Column:
        first = F.struct(block["start"]["at"], block["start"]["before"], F.lit(False), F.array()).cast(walk)
        return F.aggregate(block["parts"], first, step, lambda state: state["found"])

    def listed(parts: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(0), F.size(parts) - 1, F.lit(BLOCK)), lambda at: F.slice(parts, at + 1, BLOCK))
        starts = F.aggregate(blocks, F.struct(F.lit(0), F.lit(""), F.array()).cast(place), begin, lambda state: state["starts"])
        return F.flatten(F.transform(F.arrays_zip(starts.alias("start"), blocks.alias("parts")), found))

    # As an element of a list, the marked text is computed once for all blocks.
    marked = F.split(F.regexp_replace(text, pattern, f"{_MARK}$0{_MARK}"), _MARK)
    return F.transform(F.array(marked), listed)[0]


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Every second digit from the right is doubled; the digits of all must add up to tens."""
    each = F.transform(F.split(F.reverse(digits), ""), lambda digit, k: digit.cast("int") * (k % 2 + 1))
    total = F.aggregate(each, F.lit(0), lambda total, x: total + F.when(x > 9, x - 9).otherwise(x))
    return total % 10 == 0


def _holds(kind: str, value: Column) -> Column:
    """Whether a match of a base pattern is personal data of its kind."""
    n = F.length(_digits(value))
    if kind == "ip":
        part = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
        return value.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        return F.when(n.between(16, 19), _luhn(_digits(value))).otherwise(False)
    return n.between(8, 15) if kind == "phone" else F.lit(True)


def base_spans(text: Column) -> dict[str, Column]:
    """For each kind, the matches of its base pattern that hold."""

    def holding(kind: str) -> Column:
        return F.filter(_matches(text, BASE[kind]), lambda span: _holds(kind, span["value"]))

    return {kind: holding(kind) for kind in KINDS}


def _votes(kind: str, span: Column, before: Column, is_base: bool) -> list[Column]:
    """Format, gazetteer and context."""
    value = span["value"]
    dated = value.rlike(r"^(?:19|20)[0-9]{2}[ .-]|[ .-](?:19|20)[0-9]{2}$")
    form = F.lit(YES) if is_base else F.when(dated, NO).when(F.length(_digits(value)).between(9, 12) | F.lit(kind == "email"), YES).otherwise(NO)
    known = {
        "email": F.when(value.rlike(rf"(?i)\b(?:{TOP_DOMAINS})$"), YES).otherwise(NO),
        "ip": F.when(value.rlike(RESERVED_NETWORKS), NO).otherwise(YES),
        "card": F.when(_digits(value).rlike(CARD_ISSUERS), YES).otherwise(NO),
        "phone": F.when(value.rlike(CALLING_CODES), YES).when(value.startswith("+"), NO).otherwise(ABSTAIN),
    }[kind]
    context = F.when(before.rlike(OTHER_CUES), NO).when(before.rlike(CUES), YES).otherwise(ABSTAIN)
    return [form, known, context]


def _judged(kind: str, spans: Column, is_base: bool) -> Column:
    """The spans with votes and with the classifier's features, each of a few values."""

    def judge(span: Column) -> Column:
        before, value = span["before"], span["value"]
        features = [
            F.lit(kind),
            F.least(F.length(_digits(value)), F.lit(20)).cast("string"),
            F.when(value.contains("("), "round").when(value.contains("-"), "dash").when(value.contains("."), "dot").when(value.contains(" "), "space").otherwise("none"),
            F.when(before.rlike(r"\w\W{0,2}$"), "word").when(before == "", "start").otherwise("other"),
        ]
        return F.struct(
            F.lit(kind).alias("kind"), span["start"].alias("start"), span["end"].alias("end"), F.lit(is_base).alias("base"),
            F.array(*_votes(kind, span, before, is_base)).alias("votes"), F.array(*features).alias("features"),
        )

    return F.transform(spans, judge)


def estimate_reliabilities(patterns: DataFrame, steps: int = 50) -> tuple[float, list[list[list[float]]]]:
    """Expectation maximisation over (votes, n) rows, of which there are at most 27.

    Returns the share of personal spans and, for each labeler, the probability of each vote on
    spans that are not personal and on those that are. Labelers err independently; the start
    takes each to be right four times in five.
    """
    counts = [(row["votes"], row["n"]) for row in patterns.collect()]
    share, rates = 0.5, [[[0.6, 0.15, 0.25], [0.15, 0.6, 0.25]] for _ in range(3)]
    for _ in range(steps if counts else 0):
        seen = [[[0.1] * 3 for _ in range(2)] for _ in range(3)]
        likely = 1.0
        for votes, n in counts:
            no, yes = 1 - share, share
            for rate, vote in zip(rates, votes):
                no, yes = no * rate[0][vote], yes * rate[1][vote]
            likely += n * yes / (no + yes)
            for cells, vote in zip(seen, votes):
                cells[0][vote] += n * no / (no + yes)
                cells[1][vote] += n * yes / (no + yes)
        share = likely / (sum(n for _, n in counts) + 2)
        rates = [[[cell / sum(row) for cell in row] for row in cells] for cells in seen]
    return share, rates


def personal(share: float, rates: list[list[list[float]]], votes: Column) -> Column:
    """The probability that a span with these votes is personal."""
    odds = F.lit(math.log(share / (1 - share)))
    for k, (no, yes) in enumerate(rates):
        odds += F.array(*[F.lit(math.log(y / n)) for n, y in zip(no, yes)])[votes[k]]
    return 1 / (1 + F.exp(-odds))


def train_classifier(spans: DataFrame, likely: Column) -> tuple[float, dict[str, float]]:
    """Naive Bayes over the features: the log odds of a personal span, and what each value adds."""
    values = spans.select(likely.alias("p"), F.posexplode("features").alias("place", "value"))
    rows = values.groupBy("place", "value").agg(F.sum("p").alias("yes"), F.sum(1 - F.col("p")).alias("no")).collect()
    totals = {place: [sum(r[x] for r in rows if r["place"] == place) for x in ("yes", "no")] for place in {r["place"] for r in rows}}
    if not rows:
        return 0.0, {}
    yes, no = totals[0]
    return math.log((yes + 1) / (no + 1)), {
        f"{r['place']}:{r['value']}": math.log((r["yes"] + 1) / (totals[r["place"]][0] + 20) * (totals[r["place"]][1] + 20) / (r["no"] + 1)) for r in rows
    }


def find_personal_data(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """(doc_id, spans) for each row of (doc_id, text).

    ``spans`` has kind, start, end (code points, end exclusive) and base, ordered by kind as
    listed in KINDS, then start. A null text is an empty one, without spans. Looser spans that
    overlap a base span are left out, the others stay from a probability of ``threshold`` on.
    """
    checkpoint_root(docs.sparkSession)
    text = F.translate(F.coalesce(F.col("text").cast("string"), F.lit("")), _MARK, "\u0002")
    rows = docs.select("doc_id", text.alias("text")).select("doc_id", "text", *[spans.alias(k) for k, spans in base_spans(F.col("text")).items()])
    rows = rows.withColumn("firm", F.concat(*KINDS))
    loose = [
        _judged(kind, F.filter(_matches(F.col("text"), pattern), lambda span: ~F.exists("firm", lambda b: (b["start"] < span["end"]) & (span["start"] < b["end"]))), False)
        for kind, pattern in LOOSE.items()
    ]
    firm = [_judged(kind, F.col(kind), True) for kind in KINDS]
    judged = rows.select("doc_id", F.concat(*firm, *loose).alias("spans")).checkpoint()

    each = judged.select(F.inline("spans"))
    patterns = each.groupBy("votes").agg(F.count(F.lit(1)).alias("n"))
    share, rates = estimate_reliabilities(patterns)
    start, weights = train_classifier(each, personal(share, rates, F.col("votes")))
    table = F.create_map(*[F.lit(x) for pair in (weights or {"": 0.0}).items() for x in pair])

    def stays(span: Column) -> Column:
        added = F.transform(span["features"], lambda value, k: F.coalesce(F.element_at(table, F.concat_ws(":", k, value)), F.lit(0.0)))
        odds = F.aggregate(added, F.lit(start), lambda total, x: total + x)
        return span["base"] | (odds >= math.log(threshold / (1 - threshold)))

    order = F.array(*[F.lit(kind) for kind in KINDS])
    kept = F.transform(
        F.filter("spans", stays),
        lambda s: F.struct(F.array_position(order, s["kind"]).alias("place"), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"), s["base"].alias("base")),
    )
    return judged.select(
        "doc_id", F.transform(F.array_sort(kept), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["base"].alias("base"))).alias("spans")
    )
