"""The corpus operators against plain Python on small texts that the tests make up."""

from __future__ import annotations

import os
import random
import re
import sys
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strata.llm import decontamination, fingerprints, language_id, language_model, line_dedup, near_duplicates, packing, personal_data, resampling, token_files
from strata.llm.elias_fano import EliasFano
from strata.llm.encoding import KEPT_WORDS, TextEncoder, encode_whole, read_tokenizer
from strata.llm.words import hash_words, shingles, text_bytes

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORDS = [a + b for a in ("ba", "ko", "mi", "ru", "te", "so", "la") for b in ("n", "r", "st", "lo", "pe")]
#: Names that operators use inside; they must not clash with a table's own.
EXTRA = ("row", "n", "a", "b", "word", "line", "spans", "task", "seed", "first", "component", "rep", "_at", "ids", "start")


def made_up(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    """Invented texts: copies, near copies, repeated lines, null, empty and very long ones, a repeated row."""
    rng = random.Random(3)
    base = [made_up(rng, rng.randint(20, 120)) for _ in range(25)]
    near = [re.sub(r"^\w+ \w+", "changed start", base[k]) for k in range(5)]
    lined = ["\n".join(made_up(rng, 12) for _ in range(3)) for _ in range(6)]
    lined += [lined[0] + "\n" + base[0], lined[1].replace("ban", "kor", 1), lined[2].upper()]
    odd = [None, "", " \t\n", "one", "A b", "é ñ 中文 🙂 ok", made_up(rng, 20_000), "x" * 50_000]
    rows: list[tuple[int | None, str | None]] = list(enumerate(base + near + base[:3] + lined + odd))
    return [*rows, rows[4], (None, base[1])]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(texts, "doc_id long, text string").repartition(3).withColumns({name: F.lit("extra") for name in EXTRA})


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], "doc_id long, text string")


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def test_word_hashes_follow_words():
    texts = ["Ba ko\tba", None, "", " ko  ba ko ", "c"]
    found = hash_words(*text_bytes(pa.array(texts)))
    assert found.counts().tolist() == [3, 0, 0, 3, 1]
    assert found.of(0)[0] == found.of(0)[2] == found.of(3)[1] != found.of(0)[1]
    assert shingles(found, 2).counts().tolist() == [2, 0, 0, 2, 0]
    assert shingles(found, 2, whole_if_short=True).counts().tolist() == [2, 0, 0, 2, 1]


def test_encoding_equals_the_library(texts):
    encoder, library = TextEncoder(read_tokenizer(TOKENIZER)), Tokenizer.from_file(TOKENIZER)
    odd = ["a  b", "a \n\n b", "x,. y!", ". ,", "a\n", "\n", "<|endoftext|> a", "don't 's", "a\x1c b", "\0a", "a b "]
    for text in [text for _, text in texts if text] + odd:
        assert encoder.encode(text) == encode_whole(library, text)


def test_kept_word_encodings_fit_beside_spark():
    encoder, rng = TextEncoder(read_tokenizer(TOKENIZER)), random.Random(5)
    encoder.encode(" ".join("".join(rng.choice(WORDS) for _ in range(3)) for _ in range(20_000)))
    each = sum(sys.getsizeof(word) + sys.getsizeof(ids) for word, ids in encoder.words.items()) / len(encoder.words)
    assert each * KEPT_WORDS < 100 << 20


def test_packing_loses_no_token(docs, none, texts):
    rows = packing.pack(docs, TOKENIZER, longest=64).collect()
    library = Tokenizer.from_file(TOKENIZER)
    whole = sorted((doc_id or -1, *library.encode(text or "", add_special_tokens=False).ids, 1) for doc_id, text in texts)
    pieces: dict[int, list] = {}
    for r in rows:
        assert r.length & (r.length - 1) == 0 and r.length <= 64 and len(r.ids) == 4 * r.length
        pieces.setdefault(r.doc_id if r.doc_id is not None else -1, []).append(r)
    assert len({r.sequence_id for r in rows}) == len(rows)
    assert sum(r.length for r in rows) == sum(len(w) - 1 for w in whole)
    for doc_id in (0, 46, 47):
        ids = b"".join(r.ids for r in sorted(pieces[doc_id], key=lambda r: r.start))
        assert np.frombuffer(ids, "<u4").tolist() == [*library.encode(dict(texts)[doc_id] or "", add_special_tokens=False).ids, 1]
    assert packing.pack(none, TOKENIZER).count() == 0


def test_token_files_give_back_every_document(spark, docs, none, texts, workdir):
    token_files.write_token_files(docs, f"{workdir}/ids", TOKENIZER)
    rows = sorted(token_files.read_token_files(spark, f"{workdir}/ids").collect(), key=lambda r: r.start)
    library, start = Tokenizer.from_file(TOKENIZER), 0
    for r, (doc_id, text) in zip(rows, sorted(texts, key=lambda t: (t[0] is not None, t[0] or 0)), strict=True):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        assert (r.doc_id, r.start, np.frombuffer(r.ids, "<u4").tolist()) == (doc_id, start, ids)
        start += len(ids)
    token_files.write_token_files(none, f"{workdir}/none", TOKENIZER)
    assert token_files.read_token_files(spark, f"{workdir}/none").count() == 0


def test_elias_fano_round_trip():
    rng = np.random.default_rng(1)
    for numbers in ([], [0], [7], [5, 5, 5], np.sort(rng.integers(0, 10**7, 3000)), [0, 2**40]):
        found = EliasFano.encode(np.array(numbers, np.int64))
        assert found.all().tolist() == list(numbers)
        assert [found[k] for k in range(0, len(found), 97)] == list(numbers)[::97]


def components(sets: dict, percent: int) -> dict:
    part = {k: k for k in sets}
    for k in sets:
        for m in sets:
            common = len(sets[k] & sets[m])
            if k < m and common and 100 * common >= percent * len(sets[k] | sets[m]) and part[k] != part[m]:
                low, high = sorted((part[k], part[m]))
                part = {x: low if p == high else p for x, p in part.items()}
    return part


def test_near_duplicates_equal_all_pairs(docs, none, texts):
    sets = {}
    for doc_id, text in texts:
        w = words_of(text)
        if doc_id is not None:
            sets[doc_id] = {tuple(w[k : k + 4]) for k in range(max(len(w) - 3, 1))} if w else set()
    rows = near_duplicates.near_duplicates(docs, size=4).collect()
    assert len(rows) == len(texts)
    assert {r.doc_id: r.component_id for r in rows if r.doc_id is not None} == components(sets, 80)
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows) and near_duplicates.near_duplicates(none).count() == 0


def test_large_groups_meet_block_by_block(spark, monkeypatch):
    """Invented variants of one text, more than fit a block."""
    monkeypatch.setattr(near_duplicates, "BLOCK", 8)
    rng = random.Random(5)
    base = made_up(rng, 80).split()
    rows = []
    for k in range(60):
        own = list(base)
        for _ in range(rng.randint(0, 5)):
            own[rng.randrange(80)] = f"new{rng.randrange(10**6)}"
        rows.append((k, " ".join(own)))
    sets = {k: {tuple(w[i : i + 4]) for i in range(77)} for k, t in rows for w in [t.split()]}
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), size=4).collect()
    assert {r.doc_id: r.component_id for r in found} == components(sets, 80)


def test_repeated_lines_equal_all_pairs(docs, none, texts):
    lines = sorted({(doc_id is not None, doc_id or 0, k, frozenset(words_of(line))) for doc_id, text in texts for k, line in enumerate((text or "").split("\n"))}, key=lambda x: x[:3])
    lines = [x for x in lines if x[3]]
    want = {x[:3] for at, x in enumerate(lines) if any(100 * len(x[3] & y[3]) >= 80 * len(x[3] | y[3]) for y in lines[:at])}
    found = line_dedup.repeated_lines(docs).collect()
    assert {(r.doc_id is not None, r.doc_id or 0, r.line) for r in found} == want and want
    left = line_dedup.drop_repeated_lines(docs)
    assert left.count() == len(texts) and left.columns == docs.columns
    assert line_dedup.repeated_lines(none).count() == 0


def test_short_lines_and_lines_without_spaces_repeat(spark):
    """Invented lines: one to five words, and a long Chinese one that counts as a single word."""
    chinese = "这是一行为测试而编写的没有空格的长文字"
    texts = [f"one\n\n{chinese}\nab cd ef\nba ko mi ru", f"{chinese}\n\nab cd eg\nAB cd ef\nba ko mi ru te\nonly", "one\nba ko"]
    found = line_dedup.repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.line, r.first_doc_id, r.first_line) for r in found) == [(1, 0, 0, 2), (1, 3, 0, 3), (1, 4, 0, 4), (2, 0, 0, 0)]


def test_long_lines_whose_earliest_candidates_fail_still_meet_their_copies(spark):
    """Invented lines of 400 of the same 1000 words; the last five are edited copies of later ones."""
    rng = random.Random(5)
    lines = [rng.sample(range(1000), 400) for _ in range(30)]
    lines += [[*lines[k][:-10], *range(2000, 2010)] for k in range(20, 25)]
    docs = spark.createDataFrame([(k, " ".join(f"v{w}" for w in line)) for k, line in enumerate(lines)], "doc_id long, text string")
    found = line_dedup.repeated_lines(docs).collect()
    assert sorted((r.doc_id, r.first_doc_id) for r in found) == [(30 + k, 20 + k) for k in range(5)]


def test_benchmark_copies_with_edits_are_found(spark, docs, none):
    """Invented items, one copied whole, one with changed, missing and added words, one not at all."""
    rng = random.Random(9)
    items = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(30)) for _ in range(3)]
    edited = items[1].split()
    edited[7], edited[15:17] = "other", []
    edited.insert(22, "added")
    more = [(100, f"{made_up(rng, 50)} {items[0].upper()} {made_up(rng, 50)}"), (101, f"{made_up(rng, 9)}\n{' '.join(edited)}")]
    bench = spark.createDataFrame([*enumerate(items), (3, None), (4, ""), (None, "a b c d")], "item_id long, text string")
    corpus = docs.select("doc_id", "text").unionByName(spark.createDataFrame(more, "doc_id long, text string"))
    found = {(r.doc_id, r.item_id): r for r in decontamination.find_copies(corpus, bench).collect()}
    assert set(found) == {(100, 0), (101, 1)}
    assert (found[100, 0].score, found[100, 0].first_word, found[100, 0].last_word) == (1.0, 50, 80)
    assert 0.7 < found[101, 1].score < 1
    assert decontamination.find_copies(none, bench).count() == decontamination.find_copies(corpus, none.withColumnRenamed("doc_id", "item_id")).count() == 0


def test_benchmark_copies_with_every_fifth_word_replaced_are_found(spark):
    """Invented items; the second one stands in the corpus word for word as well."""
    rng = random.Random(11)
    items = [[f"w{rng.randrange(10**6)}" for _ in range(30)] for _ in range(2)]
    edited = [[f"new{k}" if k % 5 == 4 else w for k, w in enumerate(item)] for item in items]
    corpus = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate([*edited, items[1]])], "doc_id long, text string")
    bench = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.score for r in decontamination.find_copies(corpus, bench).collect()}
    assert set(found) == {(0, 0), (1, 1), (2, 1)} and found[2, 1] == 1 and 0.6 < found[0, 0] < 0.8


def test_passages_are_left_out_only_if_no_alignment_can_reach_the_score():
    rng = np.random.default_rng(2)
    for _ in range(300):
        item, passage = rng.integers(0, 12, rng.integers(1, 15)), rng.integers(0, 20, rng.integers(1, 40))
        assert decontamination.align(item, passage)[0] <= decontamination.reachable(item, passage)


def test_fingerprints_follow_the_texts(docs, none, texts):
    rows = fingerprints.edited_fingerprints(docs).collect()
    assert len(rows) == len(texts)
    order = sorted(((-1 if i is None else i, t or "") for i, t in texts), reverse=True)
    want = sorted((i, t, t[: len(t) - len(t) // 2] + after[: len(t) // 2]) for (i, t), (_, after) in zip(order, order[1:] + order[:1]))
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.text, r.edited) for r in rows) == want
    by_text = {r.text: r.fingerprint for r in rows}
    assert len(set(by_text.values())) == len(by_text)
    assert all(0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 for r in rows)
    assert fingerprints.edited_fingerprints(none).count() == 0


def test_longest_common_extension():
    a, b = fingerprints.PrefixHashes("xxabcdefgh!"), fingerprints.PrefixHashes("abcdefgh?")
    assert fingerprints.common_extension(a, 2, b, 0) == 8 and a.span(2, 10) == b.span(0, 8)
    assert fingerprints.common_extension(a, 0, b, 0) == 0


def test_personal_data(spark, none):
    """Invented contact data."""
    text = "é write ann@mail.example.com or ip 10.0.0.256 8.8.8.8, card 4111 1111 1111 1111, +1 (555) 010-9999, no 4111 1111 1111 1112"
    long = "1" * 200_000 + " a" * 10 + "." * 100_000 + "a" * 200_000
    rows = personal_data.find_personal_data(spark.createDataFrame([(1, text), (2, None), (3, ""), (4, long)], "doc_id long, text string")).collect()
    spans = {r.doc_id: [(s.kind, text[s.start : s.end]) for s in r.spans if s.base] for r in rows}
    assert spans[1] == [("email", "ann@mail.example.com"), ("ip", "8.8.8.8"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")]
    assert spans[2] == spans[3] == spans[4] == []
    assert personal_data.find_personal_data(none).count() == 0


def test_languages(spark, none):
    """Two invented languages with words of their own."""
    rng = random.Random(2)
    kinds = {"aa": ["bako", "miru", "teso", "lano"], "bb": ["xyzzy", "qwert", "plugh", "frotz"]}
    rows = [(k, " ".join(rng.choice(kinds[lang]) for _ in range(30)), lang) for k, lang in enumerate(["aa", "bb"] * 30)]
    known = language_id.learn_dictionaries(spark.createDataFrame(rows[:40] + [(90, None, "aa"), (91, "text", None)], "doc_id long, text string, lang string"))
    odd = [(92, None, "und"), (93, "12 !", "und"), (94, "", "und")]
    found = language_id.identify_languages(spark.createDataFrame(rows[40:] + odd, "doc_id long, text string, want string"), known).collect()
    assert all(r.lang_pred == r.want and r.rejected == (r.want == "und") and 0 <= r.score <= 1 for r in found)
    assert language_id.learn_dictionaries(none.withColumn("lang", F.lit("aa"))) == {}


def test_language_model_counts(docs, none, texts):
    split = docs.withColumn("held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False)))
    rows = language_model.score_documents(split).collect()
    tokens = [(doc_id, [*words_of(text), None]) for doc_id, text in texts]
    seen: dict = {}
    for doc_id, own in tokens:
        if doc_id is None or zlib.crc32(str(doc_id).encode()) % 7 != 2:
            for w in own:
                seen[w] = seen.get(w, 0) + 1
    total, size = sum(seen.values()), len(seen)
    want = sorted((doc_id or -1, len(own), sum(w in seen for w in own), round(sum(np.log10((seen.get(w, 0) + 1) / (total + size + 1)) for w in own), 3)) for doc_id, own in tokens)
    assert sorted((r.doc_id or -1, r.n_tokens, r.n_known, round(r.base_score, 3)) for r in rows) == want
    assert all(r.train_tokens == total and r.score < 0 for r in rows)
    assert language_model.score_documents(none.withColumn("held_out", F.lit(False))).count() == 0


@pytest.mark.parametrize("sent", [1 << 20, 300, 0])
def test_every_context_counts_however_rare(spark, monkeypatch, sent):
    """Invented texts, against a plain model of all contexts; few of them are states, and few n-grams are sent."""
    monkeypatch.setattr(language_model, "CONTEXTS", 40)
    monkeypatch.setattr(language_model, "SENT", sent)
    rng = random.Random(8)
    rows = [(k, k % 5 == 0, made_up(rng, rng.randint(0, 30)) + (f" new{k}" if k % 3 == 0 else "")) for k in range(40)]
    follow: dict = {}
    seen: dict = {}
    for _, held_out, text in rows:
        spelled = "\0" + "".join(w + " " for w in text.split()) + "\0"
        for w in [] if held_out else [*text.split(), None]:
            seen[w] = seen.get(w, 0) + 1
        for at in range(1, 1 if held_out else len(spelled)):
            for length in range(min(at, 5) + 1):
                after = follow.setdefault(spelled[at - length : at], {})
                after[spelled[at]] = after.get(spelled[at], 0) + 1

    def chance(context: str, symbol: str) -> float:
        lower = chance(context[1:], symbol) if context else 1 / 256
        after = follow.get(context, {})
        return (after.get(symbol, 0) + len(after) * lower) / (sum(after.values()) + len(after)) if after else lower

    want = {}
    for doc_id, _, text in rows:
        before, want[doc_id] = "\0", 0.0
        for w in [*text.split(), None]:
            spelling = 1.0
            for symbol in "\0" if w is None else w + " ":
                spelling *= chance(before[-5:], symbol)
                before += symbol
            want[doc_id] += np.log10(0.3 * seen.get(w, 0) / sum(seen.values()) + 0.7 * spelling)
    found = language_model.score_documents(spark.createDataFrame(rows, "doc_id long, held_out boolean, text string")).collect()
    assert {r.doc_id: r.score for r in found} == pytest.approx(want, abs=1e-3)


def test_automaton_walks_like_one_pass():
    counts = {0: {(): {97: 5, 98: 3}}, 1: {(97,): {98: 3, 97: 1}, (98,): {97: 2}}, 2: {(97, 98): {97: 2}}}
    automaton = language_model.Automaton(counts)
    text = np.array([97, 98, 97, 0, 98, 97, 98, 99] * 3000, np.uint8)
    state, want = 0, []
    for symbol in text:
        want.append(automaton.log10[state, symbol])
        state = automaton.next[state, symbol]
    assert np.allclose(automaton.walk(text), want) and np.allclose((10.0 ** automaton.log10).sum(axis=1), 1, atol=1e-4)


def test_resampling_prefers_the_target(spark, docs, none):
    rng = random.Random(4)
    rows = [(k, made_up(rng, 60) if k % 2 else " ".join(f"junk{rng.randrange(9)}" for _ in range(60))) for k in range(200)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    good = table.where("doc_id % 4 = 1").select("doc_id")
    found = resampling.resample(table, good, share=0.5).collect()
    assert {r.doc_id for r in found if r.selected} == set(range(1, 200, 2))
    assert resampling.resample(docs, good).count() == docs.count() and resampling.resample(none, good).count() == 0


def test_resampling_weighs_by_the_ratio_of_probabilities(spark):
    """Invented texts of 3 to 300 words."""
    rng = random.Random(6)
    rows = [(k, made_up(rng, n)) for k, n in enumerate([3, 30, 300] * 5)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    good = table.where("doc_id < 6").select("doc_id")
    ratios = resampling.log_ratios(table, good)
    want = {k: sum(ratios[found.values].sum() for found in resampling._buckets(pa.array([text]))) for k, text in rows}
    assert {r.doc_id: r.log_weight for r in resampling.resample(table, good).collect()} == pytest.approx(want)
