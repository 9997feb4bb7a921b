"""Language-model scores of whole texts by a weighted backoff automaton.

The model has every character context of the corpus. The most frequent ones are states. A state knows the smoothed
probability of each next character, in which unseen ones get the failure arc's weight times
their probability in the next shorter context, and the state that follows. One walk from left
to right carries the state and adds up log probabilities. Words the corpus has seen are scored
by their own counts as well: a word's probability mixes its share of all tokens with the
automaton's probability of its spelling, which alone scores unknown words.

Where the corpus has a longer context than any state, the n-gram's own probability counts. It is
worked out by the same rule for all n-grams of the texts. The most frequent of these, at most
``SENT``, and the counts of frequent words, at most ``FREQUENT``, travel with the tasks. All
others are looked up by joins, so n-grams and vocabulary may grow with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from strata.llm.words import Hashes, hash_words, slices, text_bytes
from strata.session import checkpoint_root, ship_package

#: Characters (bytes) in an n-gram; a state is a context of up to one less.
ORDER = 6
#: A context is a state if it makes up one part in so many of all characters, so at most
#: so many contexts of each length are.
CONTEXTS = 50_000
#: N-grams sent with the tasks beside the automaton, 12 bytes each.
SENT = 1 << 21
#: A word is frequent if it makes up one part in so many of all tokens.
FREQUENT = 1 << 20
#: The part of a word's probability that comes from its spelling, the rest from its own count.
SPELLED = 0.7
#: Words or n-grams counted together in a task before they are passed on.
COUNTED = 1 << 22
#: Stretches of text that are walked side by side.
LANES = 4096
END, SPACE = 0, ord(" ")

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_LOWER[0] = 1  # END is no character of a text
_IN_WORD = ~np.isin(np.arange(256), list(b" \t\n\v\f\r"))


def symbols(data: np.ndarray, offsets: np.ndarray, words: Hashes) -> tuple[np.ndarray, np.ndarray]:
    """The characters of all texts, a space after each word and END after each text, and where
    each token ends. Tokens are the words and END."""
    counts = words.counts()
    inside = np.flatnonzero(_IN_WORD[data])
    text_of = np.repeat(np.arange(len(counts)), counts)
    # A word begins at a character that follows none, or that is the first of its text.
    begins = np.concatenate([[True], np.diff(inside) > 1])[: len(inside)]
    firsts = np.searchsorted(inside, offsets[:-1])
    begins[firsts[(firsts < len(inside)) & (counts > 0)]] = True
    word_of = np.cumsum(begins) - 1
    out = np.full(len(inside) + len(text_of) + len(counts), SPACE, np.uint8)
    out[np.arange(len(inside)) + word_of + text_of[word_of]] = _LOWER[data[inside]]
    ends = np.zeros(len(text_of) + len(counts), np.int64)
    is_end = np.zeros(len(ends), bool)
    is_end[np.cumsum(counts + 1) - 1] = True
    lengths = np.bincount(word_of, minlength=len(text_of))[: len(text_of)]
    ends[~is_end], ends[is_end] = lengths + 1, 1
    ends = np.cumsum(ends)
    out[ends[is_end] - 1] = END
    return out, ends


def _grams(text: np.ndarray) -> np.ndarray:
    """The last ORDER symbols up to each place as one number; those before an END count as END."""
    place = np.arange(len(text))
    begun = np.maximum.accumulate(np.concatenate([[0], np.where(text[:-1] == END, place[1:], 0)]))
    grams = text.astype(np.int64)
    for back in range(1, ORDER):
        grams[back:] += np.where(place[back:] - back >= begun[back:], text[:-back], END).astype(np.int64) << 8 * back
    return grams


class _Counter:
    """Counts values slice by slice and gives them back merged now and then."""

    def __init__(self, kind: int):
        self.kind, self.values, self.counts, self.held = kind, [], [], 0

    def add(self, values: np.ndarray, times: int = 1) -> Iterator[pa.RecordBatch]:
        found, counts = np.unique(values, return_counts=True)
        self.values.append(found)
        self.counts.append(counts * times)
        self.held += len(found)
        if self.held > COUNTED:
            yield from self.flush()

    def flush(self) -> Iterator[pa.RecordBatch]:
        if self.held:
            found, where = np.unique(np.concatenate(self.values), return_inverse=True)
            counts = np.bincount(where, np.concatenate(self.counts)).astype(np.int64)
            kinds = np.full(len(found), self.kind, np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(kinds), pa.array(found), pa.array(counts)], ["kind", "value", "n"])
        self.values, self.counts, self.held = [], [], 0


WORD, GRAM = 0, 1


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words and n-grams of the texts to learn from, and with a count of 0 the n-grams of the others."""
    counters = _Counter(WORD), _Counter(GRAM)
    for batch in slices(batches):
        for learned in (True, False):
            data, offsets = text_bytes(batch.filter(pc.equal(batch.column("learned"), learned)).column("text"))
            words = hash_words(data, offsets)
            if learned:
                yield from counters[WORD].add(word_keys(words.values))
            yield from counters[GRAM].add(_grams(symbols(data, offsets, words)[0]), int(learned))
    for counter in counters:
        yield from counter.flush()


def word_keys(hashes: np.ndarray) -> np.ndarray:
    """Word hashes as non-negative numbers."""
    return (hashes >> np.uint64(1)).astype(np.int64)


class Automaton:
    """States with, for each symbol, its log10 probability and the state that follows."""

    def __init__(self, contexts: dict[int, dict[tuple[int, ...], dict[int, int]]]):
        """``contexts`` has for each length the counts of what follows each context."""
        names = [h for length in sorted(contexts) for h in sorted(contexts[length])] or [()]
        number = {h: k for k, h in enumerate(names)}
        longer: dict[tuple[int, ...], list[tuple[int, int]]] = {}
        for k, h in enumerate(names):
            if h:
                longer.setdefault(h[:-1], []).append((h[-1], k))
        chances = np.full((len(names), 256), 1 / 256)
        self.next = np.zeros((len(names), 256), np.int32)
        for k, h in enumerate(names):
            followers = contexts.get(len(h), {}).get(h, {})
            shorter = number[h[1:]] if h else None  # the failure arc
            lower = chances[shorter] if h else chances[k]
            if h:
                self.next[k] = self.next[shorter]
            seen = np.zeros(256)
            seen[list(followers)] = list(followers.values())
            if followers:  # Witten-Bell: as much weight for the failure arc as kinds of symbols seen
                chances[k] = (seen + len(followers) * lower) / (seen.sum() + len(followers))
            else:
                chances[k] = lower
            for symbol, state in longer.get(h, ()):
                self.next[k, symbol] = state
        self.log10 = np.log10(chances).astype(np.float32)
        #: States that no longer context can replace: those of full length or from a text's start.
        self.longest = np.array([len(h) == ORDER - 1 or h[:1] == (END,) for h in names])

    def walk(self, text: np.ndarray) -> np.ndarray:
        """The log10 probability of each symbol.

        The text is cut into stretches that are walked side by side. Each starts ORDER - 1
        symbols early, after which its state is the one a single walk would have.
        """
        steps = max(-(-len(text) // LANES), ORDER)
        lanes = -(-len(text) // steps)
        padded = np.full(ORDER - 1 + steps * lanes, END, np.uint8)
        padded[ORDER - 1 : ORDER - 1 + len(text)] = text
        follow, log10 = self.next.ravel(), self.log10.ravel()
        state, out = np.zeros(lanes, np.int64), np.empty((steps, lanes), np.float32)
        for step in range(1 - ORDER, steps):
            arcs = state * 256 + padded[ORDER - 1 + step :: steps][:lanes]
            if step >= 0:
                out[step] = log10[arcs]
            state = follow[arcs]
        return out.T.ravel()[: len(text)]


def _ends(grams: DataFrame) -> DataFrame:
    """From (value, n) rows of n-grams, each counted also by all its shorter ends."""
    lengths = F.explode(F.sequence(F.lit(0), F.lit(ORDER - 1))).alias("length")
    return (
        grams.select("value", "n", lengths)
        .select("length", F.expr("value & (shiftleft(1L, 8 * (length + 1)) - 1)").alias("gram"), "n")
        .groupBy("length", "gram").agg(F.sum("n").alias("n"))
        .withColumn("context", F.shiftright("gram", 8))
        .checkpoint()
    )


def _automaton(ends: DataFrame, total: int) -> Automaton:
    """Of the frequent contexts. What other contexts may replace has no probability (NaN)."""
    ends = ends.where("n > 0")
    frequent = ends.groupBy("length", "context").agg(F.sum("n").alias("all")).where(F.col("all") * CONTEXTS >= total)
    contexts: dict[int, dict[tuple[int, ...], dict[int, int]]] = {}
    for length, gram, n in ends.join(frequent, ["length", "context"]).select("length", "gram", "n").toLocalIterator():
        *context, symbol = gram.to_bytes(length + 1, "big")
        if END not in context[1:]:
            contexts.setdefault(length, {}).setdefault(tuple(context), {})[symbol] = n
    automaton = Automaton(contexts)
    automaton.log10[~automaton.longest] = np.nan
    return automaton


def _other_grams(ends: DataFrame, total: int) -> DataFrame:
    """(gram, n, log10) of the n-grams whose longest context is no state, by the automaton's rule."""
    context = W.partitionBy("context")
    shorter = None
    for length in range(ORDER):
        level = ends.where(F.col("length") == length).select(
            "gram", "context", "n", F.sum("n").over(context).alias("all"), F.sum((F.col("n") > 0).cast("long")).over(context).alias("kinds")
        )
        if shorter is None:
            level = level.withColumns({"lower": F.lit(1 / 256), "lower_all": F.lit(0).cast("long")})
        else:
            level = level.withColumn("end", F.col("gram").bitwiseAND(F.lit((1 << 8 * length) - 1))).join(shorter, "end")
        # A context that goes on before its text's start is the one from the start.
        same = F.shiftright("context", 8 * (length - 2)).bitwiseAND(F.lit(255)) == END if length > 1 else F.lit(False)
        chance = F.when(same | (F.col("all") == 0), F.col("lower")).otherwise((F.col("n") + F.col("kinds") * F.col("lower")) / (F.col("all") + F.col("kinds")))
        level = level.select("gram", "n", chance.alias("chance"), F.when(same, F.col("lower_all")).otherwise(F.col("all")).alias("all"))
        shorter = level.select(F.col("gram").alias("end"), F.col("chance").alias("lower"), F.col("all").alias("lower_all"))
    return level.where((F.col("all") == 0) | (F.col("all") * CONTEXTS < total)).select("gram", "n", F.log10("chance").alias("log10")).checkpoint()


def _split(grams: DataFrame) -> tuple[np.ndarray, np.ndarray, DataFrame | None]:
    """The most frequent n-grams in order and their log10 probabilities, and the table of the others, if any."""
    level = F.floor(8 * F.log2(F.col("n") + 1))
    sizes = sorted(grams.groupBy(level.alias("level")).count().collect(), reverse=True)
    held = np.cumsum([size for _, size in sizes]) <= SENT
    least = min((k for (k, _), fits in zip(sizes, held) if fits), default=None)
    sent = grams.where(level >= least if least is not None else F.lit(False)).select("gram", "log10").toArrow()
    keys, log10 = sent.column("gram").to_numpy(), sent.column("log10").to_numpy().astype(np.float32)
    order = np.argsort(keys)
    rest = None if held.all() else grams.where(level < least if least is not None else F.lit(True)).select("gram", "log10")
    return keys[order], log10[order], rest


def score_documents(docs: DataFrame) -> DataFrame:
    """Scores each row of (doc_id, held_out, text) by a model of the rows that are not held out.

    Columns: doc_id, held_out, n_tokens (words and one end), n_known (tokens that the model has
    seen), train_tokens, base_score (log10 probability by word counts with one added) and score
    (log10 probability by the model). A null or empty text is the end token alone. Rows that
    share a doc_id are scored each on its own. With nothing to learn from, characters are
    equally likely.
    """
    ship_package(docs.sparkSession)
    checkpoint_root(docs.sparkSession)
    docs = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "held_out", F.col("text").cast("string"))
    learned = F.coalesce(~F.col("held_out"), F.lit(False)).alias("learned")
    counts = docs.select(learned, "text").mapInArrow(_count, "kind int, value long, n long").groupBy("kind", "value").agg(F.sum("n").alias("n")).checkpoint()
    vocabulary = counts.where(F.col("kind") == WORD).select(F.col("value").alias("word"), "n")
    ends = docs.where("NOT held_out").count()
    known, total = vocabulary.agg(F.count("n"), F.coalesce(F.sum("n"), F.lit(0))).first()
    known, total = known + bool(ends), total + ends
    grams = _ends(counts.where(F.col("kind") == GRAM).select("value", "n"))
    characters = grams.where("length = 0").agg(F.sum("n")).first()[0] or 0
    automaton = _automaton(grams, characters)
    gram_keys, gram_log10, other_grams = _split(_other_grams(grams, characters))
    spelled = SPELLED if total else 1.0

    frequent = np.array(vocabulary.where(F.col("n") * FREQUENT >= total).orderBy("word").collect(), np.int64).reshape(-1, 2)
    # END is a token as any word; -1 is no word's key.
    keys, seen = np.concatenate([[-1], frequent[:, 0]]), np.concatenate([[ends], frequent[:, 1]])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            data, offsets = text_bytes(batch.column("text"))
            words = hash_words(data, offsets)
            text, token_ends = symbols(data, offsets, words)
            log10 = automaton.walk(text)
            unsure = np.flatnonzero(np.isnan(log10))
            grams = _grams(text)[unsure]
            found = np.searchsorted(gram_keys, grams)
            sent = np.zeros(len(grams), bool)
            inside = found < len(gram_keys)
            sent[inside] = gram_keys[found[inside]] == grams[inside]
            log10[unsure] = 0
            log10[unsure[sent]] = gram_log10[found[sent]]
            # What the join has to add to each token's spelling.
            grams, lacking = grams[~sent], np.bincount(np.searchsorted(token_ends, unsure[~sent], "right"), minlength=len(token_ends))
            spelling = np.diff(np.cumsum(np.concatenate([[0.0], log10]))[np.concatenate([[0], token_ends])])
            owner = np.repeat(np.arange(len(batch)), words.counts() + 1)
            token = np.full(len(owner), -1, np.int64)
            is_word = np.ones(len(owner), bool)
            is_word[np.cumsum(words.counts() + 1) - 1] = False
            token[is_word] = word_keys(words.values)
            place = np.minimum(np.searchsorted(keys, token), len(keys) - 1)
            here = (keys[place] == token) & (lacking == 0)
            c, near = seen[place[here]], spelling[here]
            base = np.log10((c + 1) / (total + known + 1))
            own = np.where(c > 0, np.log10(np.maximum((1 - spelled) * c / max(total, 1) + spelled * 10.0 ** near, 1e-300)), np.log10(spelled) + near)
            sums = [np.bincount(owner[here], weights, len(batch)).astype(float) for weights in (c > 0, base, own)]
            rare = ~here
            n, texts = int(rare.sum()), len(batch)
            rows = batch.column("row").to_numpy()

            def column(of_text: pa.Array) -> pa.Array:
                return pa.concat_arrays([of_text, pa.nulls(n, of_text.type)])

            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate([rows, rows[owner[rare]]])),
                    # One row sums up each text; its key is no word's, and differs from text to text.
                    pa.array(np.concatenate([-2 - rows, token[rare]])),
                    pa.concat_arrays([pa.nulls(texts, pa.float64()), pa.array(spelling[rare])]),
                    column(batch.column("doc_id")),
                    column(batch.column("held_out")),
                    column(pa.array(words.counts() + 1)),
                    column(pa.array(sums[0].astype(np.int64))),
                    column(pa.array(sums[1])),
                    column(pa.array(sums[2])),
                    pa.array(np.concatenate([np.full(texts, -1), np.flatnonzero(rare)])),
                    pa.ListArray.from_arrays(pa.array(np.concatenate([np.zeros(texts + 1, np.int64), np.cumsum(lacking[rare])]), pa.int32()), pa.array(grams)),
                ],
                ["row", "word", "spelling", "doc_id", "held_out", "n_tokens", "known", "base", "own", "token", "grams"],
            )

    schema = "row long, word long, spelling double, doc_id long, held_out boolean, n_tokens long, known long, base double, own double, token long, grams array<long>"
    tokens = docs.mapInArrow(score, schema)
    if other_grams is None:
        tokens = tokens.drop("token", "grams")
    else:
        # Tokens that lack nothing get keys that are no n-gram's and differ from text to text.
        each = tokens.withColumn("gram", F.explode_outer("grams")).withColumn("gram", F.coalesce("gram", -1 - F.col("row"))).drop("grams")
        same = [c for c in each.columns if c not in ("row", "token", "gram", "spelling")]
        spelling = (F.first("spelling") + F.coalesce(F.sum("log10"), F.lit(0.0))).alias("spelling")
        tokens = each.join(other_grams, "gram", "left").groupBy("row", "token").agg(spelling, *(F.first(c).alias(c) for c in same))
    if ends:
        vocabulary = vocabulary.unionByName(docs.sparkSession.createDataFrame([(-1, ends)], "word long, n long"))
    tokens = tokens.join(vocabulary, "word", "left")
    n, rare = F.coalesce("n", F.lit(0)), F.col("spelling").isNotNull()
    own = F.when(n > 0, F.log10((1 - spelled) * n / max(total, 1) + spelled * F.pow(F.lit(10.0), "spelling"))).otherwise(F.col("spelling") + float(np.log10(spelled)))
    return (
        tokens.groupBy("row")
        .agg(
            F.max("doc_id").alias("doc_id"),
            F.max("held_out").alias("held_out"),
            F.max("n_tokens").alias("n_tokens"),
            F.sum(F.when(rare, (n > 0).cast("long")).otherwise(F.col("known"))).alias("n_known"),
            F.sum(F.when(rare, F.log10((n + 1) / (total + known + 1))).otherwise(F.col("base"))).alias("base_score"),
            F.sum(F.when(rare, own).otherwise(F.col("own"))).alias("score"),
        )
        .withColumn("train_tokens", F.lit(total).cast("long"))
        .select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
    )
