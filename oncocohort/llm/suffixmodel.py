"""Language-model scoring with a probabilistic suffix tree over words.

Words of the training texts, and every run of up to three words with the word that
follows, are counted over the whole corpus.  Such a run is a context.  Its next-word
distribution is smoothed with that of its longest kept suffix, which weighs as much as
the context has different next words.  The context is kept when it predicts its own
next words better than the suffix does, each occurrence left out of the counts that
predict it; so one that occurs once is never kept.  A word scores its probability
after the longest kept context; words never seen in training share what discounting
the seen ones leaves.

Every word travels once, packed with the three words before it, to the partition of the
word just before it.  All contexts that end in that word lie there, so the partition grows
their part of the tree and scores its words with it.  Contexts with more than ``CROWDED``
words are grown through joins instead, and their words are dealt by a longer context.
The most frequent words are known to every task; counts of others are joined in.
Words and contexts are told apart by 64-bit hashes.

Rules for odd rows: a null text counts as empty and scores its end mark; a row
without an id is not held out; an empty table gives no rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pandas.util import hash_array
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import cut_lineage, ship_library
from .common import id_remainder, table

LONGEST = 3
DIVERGENCE = 8.0
NONE, START = 0, 1  # hashes of words are negative
FREQUENT = 262_144
CROWDED = 2_000_000
PART_WORDS = 2_000_000
SLICE_BYTES = 8_000_000


@dataclass
class Words:
    """Words of some texts as places in ``hashes``, with the text of each and its place there."""

    hashes: np.ndarray
    word: np.ndarray
    text: np.ndarray
    at: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        """Split at white space with A-Z lower-cased; an empty word ends each text."""
        split = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
        words, owner = pc.list_flatten(split), pc.list_parent_indices(split)
        full = pc.not_equal(words, "")
        words, owner = words.filter(full).dictionary_encode(), owner.filter(full).to_numpy()
        kinds = np.concatenate([words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False), np.array([b""], object)])
        hashes = hash_array(kinds, categorize=False).view(np.int64) | np.iinfo(np.int64).min
        count = np.bincount(owner, minlength=len(texts)) + 1
        ends = np.cumsum(count) - 1
        word = np.full(count.sum(), len(kinds) + 1)
        inner = np.ones(len(word), bool)
        inner[ends] = False
        word[inner] = words.indices.to_numpy() + 2
        at = np.arange(len(word)) - np.repeat(ends - count + 1, count)
        return cls(np.concatenate([[NONE, START], hashes]), word, np.repeat(np.arange(len(texts)), count), at)

    def before(self, back: int, rows: np.ndarray | slice = slice(None)) -> np.ndarray:
        """The word so many words before each; the start counts as a word."""
        at = self.at[rows]
        earlier = self.word[np.maximum(np.arange(len(self.word))[rows] - back, 0)]
        return np.where(at >= back, earlier, np.where(at == back - 1, START, NONE))


def joined(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Hash of a context's hash and one more word."""
    x = context.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + word.view(np.uint64)
    for factor in (0xD6E8FEB86659FD93, 0xC2B2AE3D27D4EB4F):
        x = (x ^ (x >> np.uint64(32))) * np.uint64(factor)
    return (x ^ (x >> np.uint64(32))).view(np.int64)


@dataclass
class Runs:
    """Contexts of each word by length, and how long its longest crowded context is."""

    word: np.ndarray
    contexts: list[np.ndarray]
    valid: list[np.ndarray]
    depth: np.ndarray

    @classmethod
    def of(cls, word: np.ndarray, before: list[np.ndarray], crowded: list[np.ndarray]) -> Runs:
        contexts, valid, depth = [np.zeros(len(word), np.int64)], [np.ones(len(word), bool)], np.zeros(len(word), int)
        for length, earlier in enumerate(before, 1):
            contexts.append(joined(contexts[-1], earlier))
            valid.append(earlier != NONE)
            if length <= len(crowded):
                depth += (depth == length - 1) & valid[-1] & np.isin(contexts[-1], crowded[length - 1])
        return cls(word, contexts, valid, depth)

    def keys(self, length: int, rows: np.ndarray | slice = slice(None)) -> np.ndarray:
        """One key for each word after each context of a length; the word itself without context."""
        return joined(self.contexts[length][rows], self.word[rows]) if length else self.word[rows]

    def known(self) -> np.ndarray:
        """Keys of the words after their longest crowded contexts."""
        keys = self.word.copy()
        for length in range(1, self.depth.max(initial=0) + 1):
            rows = np.flatnonzero(self.depth == length)
            keys[rows] = self.keys(length, rows)
        return keys

    def parts(self, count: int, spread: np.ndarray) -> np.ndarray:
        """The partition of the shortest context that is not crowded; words without one go where ``spread`` says."""
        place = joined(self.word, spread)
        for length in range(1, len(self.contexts)):
            place = np.where((self.depth == length - 1) & self.valid[length], self.contexts[length], place)
        return (place.view(np.uint64) % np.uint64(count)).astype(np.uint16 if count < 65_536 else np.int32)


def runs_of(words: Words, crowded: list[np.ndarray], rows: np.ndarray | slice = slice(None)) -> Runs:
    """Contexts up to one word longer than the crowded ones."""
    before = [words.hashes[words.before(back, rows)] for back in range(1, min(LONGEST, len(crowded) + 1) + 1)]
    return Runs.of(words.hashes[words.word[rows]], before, crowded)


@dataclass
class Frequent:
    """The most frequent words, numbered, with their counts in training."""

    hashes: np.ndarray
    seen: np.ndarray

    def __post_init__(self):
        self.order = np.argsort(self.hashes)

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Numbers of words; for all others, how many numbers there are."""
        at = self.order[np.minimum(np.searchsorted(self.hashes, hashes, sorter=self.order), len(self.order) - 1)]
        return np.where(self.hashes[at] == hashes, at, len(self.hashes)).astype(np.uint32)

    def baseline(self, numbers: np.ndarray, whole: float) -> tuple[np.ndarray, np.ndarray]:
        """What words add to a text's baseline score and to its known words; nothing for other words."""
        own = numbers < len(self.hashes)
        seen = self.seen[np.where(own, numbers, 0)]
        return np.where(own, np.log10((seen + 0.1) / whole), 0.0), own & (seen > 0)


def squeezed(values: np.ndarray) -> bytes:
    return pa.compress(values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), codec="zstd", asbytes=True)


def restored(data: bytes, kind: type, count: int) -> np.ndarray:
    size = np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data, count * size, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(size, count).T).view(kind).ravel()


def smoothed(n, shorter, total, kinds):
    """Probability of a word seen ``n`` times after a context of ``total`` words, ``kinds`` of them different."""
    return (n + kinds * shorter) / (total + kinds)


def grow(p: np.ndarray, keys: np.ndarray, contexts: np.ndarray, learn: np.ndarray) -> np.ndarray:
    """Probabilities after contexts one word longer, where these are kept; ``p`` has those after their suffixes."""
    pair, kinds = pd.factorize(keys)
    shorter, context = np.empty(len(kinds)), np.empty(len(kinds), np.int64)
    shorter[pair], context[pair] = p, contexts  # the same for all words of a pair
    n, owner = np.bincount(pair, learn, len(kinds)), pd.factorize(context)[0]
    total, kinds = np.bincount(owner, n)[owner], np.bincount(owner, n > 0)[owner]
    told = np.flatnonzero((n > 0) & (total > 1))
    left_out = smoothed(n[told] - 1, shorter[told], total[told] - 1, kinds[told])
    gain = np.bincount(owner[told], n[told] * np.log(left_out / shorter[told]), minlength=len(owner))
    longer = smoothed(n, shorter, total, np.maximum(kinds, 1))
    return np.where(gain[owner] > DIVERGENCE, longer, shorter)[pair]


def sliced(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, Words]]:
    """Texts in slices of bounded size, with their words."""
    for batch in batches:
        rows = max(1, batch.num_rows * SLICE_BYTES // max(1, batch.nbytes))
        for start in range(0, batch.num_rows, rows):
            some = batch.slice(start, rows)
            yield some, Words.of(some["text"])


def totals(of: np.ndarray, learn: np.ndarray, kinds: int) -> dict[str, np.ndarray]:
    """How often each kind of word occurs in training (``seen``) and in all texts (``here``)."""
    return {"seen": np.bincount(of, learn, kinds).astype(np.int64), "here": np.bincount(of, minlength=kinds)}


def spread_of(some: pa.RecordBatch, words: Words) -> np.ndarray:
    """A number for each word, from its text's id and its place there."""
    return pc.fill_null(some["doc_id"], 0).to_numpy()[words.text] + words.at


def count_words(texts: DataFrame) -> DataFrame:
    """Counts of every word: key, seen (in training) and here (in all texts)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some, words in sliced(batches):
            learn = some["learn"].to_numpy(zero_copy_only=False)[words.text]
            yield pa.RecordBatch.from_pydict({"key": words.hashes[2:]} | totals(words.word - 2, learn, len(words.hashes) - 2))

    return texts.mapInArrow(run, "key long, seen long, here long").groupBy("key").agg(
        F.sum("seen").alias("seen"), F.sum("here").alias("here"))


def grow_crowded(texts: DataFrame, crowded: list[np.ndarray], shorter: DataFrame, share: float) -> tuple[DataFrame, np.ndarray]:
    """``grow`` for the longest crowded contexts, through joins: key, n (count of the word in training) and p.

    ``shorter`` has the same columns for contexts one word shorter.  Also returns the crowded
    contexts one word longer.  Slices report those with a quarter of a crowded context's ``share``
    of all words, so at least three quarters of its words are reported.
    """
    length = len(crowded)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some, words in sliced(batches):
            runs, learn = runs_of(words, crowded), some["learn"].to_numpy(zero_copy_only=False)[words.text]
            rows = np.flatnonzero(runs.depth == length)
            keys, first, of = np.unique(runs.keys(length, rows), return_index=True, return_inverse=True)
            yield pa.RecordBatch.from_pydict({
                "key": keys, "context": runs.contexts[length][rows[first]], "suffix": runs.keys(length - 1, rows[first])
            } | totals(of, learn[rows], len(keys)))
            if length < LONGEST:
                longer, count = np.unique(runs.contexts[-1][rows[runs.valid[-1][rows]]], return_counts=True)
                many = count >= share * len(words.word) / 4
                none = np.zeros(many.sum(), np.int64)
                yield pa.RecordBatch.from_pydict({"key": longer[many], "context": none, "suffix": none, "seen": none,
                                                  "here": count[many]})

    runs = cut_lineage(texts.mapInArrow(run, "key long, context long, suffix long, seen long, here long").groupBy(
        "key", "context", "suffix").agg(F.sum("seen").alias("seen"), F.sum("here").alias("here")))
    longer = runs.filter((F.col("context") == 0) & (F.col("here") > 0.75 * CROWDED)).select("key").collect()
    runs = cut_lineage(runs.filter("context != 0").drop("here").join(
        shorter.withColumnRenamed("key", "suffix"), "suffix").drop("suffix"))
    n, p, total, kinds = (F.col(c) for c in ("seen", "p", "total", "kinds"))
    sums = runs.groupBy("context").agg(F.sum(n).alias("total"), F.count(F.when(n > 0, 1)).alias("kinds"))
    gain = F.sum(F.when((n > 0) & (total > 1), n * F.log(smoothed(n - 1, p, total - 1, kinds) / p)))
    kept = runs.join(F.broadcast(sums), "context").groupBy("context", "total", "kinds").agg(
        gain.alias("gain")).filter(F.col("gain") > DIVERGENCE).drop("gain")
    after = F.when(total.isNull(), p).otherwise(smoothed(n, p, total, kinds))
    grown = cut_lineage(runs.join(F.broadcast(kept), "context", "left").select("key", "n", after.alias("p")))
    return grown, np.array([r.key for r in longer], dtype=np.int64)


def deal(texts: DataFrame, frequent: Frequent, crowded: list[np.ndarray], parts: int, whole: float) -> DataFrame:
    """All words with the words before them, packed by partition.

    One block of each slice has the ids of its texts, and what frequent words add to their baselines.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 33
        for some, words in sliced(batches):
            hashes, numbers = words.hashes, frequent.numbers(words.hashes)
            part = runs_of(words, crowded).parts(parts, spread_of(some, words))
            before = [words.before(back) for back in range(1, LONGEST + 1)]
            flags = [some[c].to_numpy(zero_copy_only=False).astype(np.uint32) for c in ("ask", "learn")]
            text = (np.arange(some.num_rows, dtype=np.uint32) * 4 + flags[0] * 2 + flags[1])[words.text]
            order = np.argsort(part, kind="stable")
            starts = np.flatnonzero(np.diff(part[order].astype(int), prepend=-1))
            base, known = frequent.baseline(numbers, whole)
            asked = np.flatnonzero(flags[0])
            sums = [np.bincount(words.text, w, some.num_rows)[asked] for w in (None, known[words.word], base[words.word])]
            ids = {"rows": row + asked, "ids": some["doc_id"].take(pa.array(asked)).to_pylist(), "tokens": sums[0],
                   "known": sums[1].astype(int), "base": sums[2]}
            blocks = []
            for rows in np.split(order, starts[1:]):
                symbols = np.concatenate([column[rows] for column in (words.word, *before)])
                known = numbers[symbols]
                rare = hashes[symbols[known == len(frequent.hashes)]]
                blocks.append({"part": int(part[rows[0]]), "row": row, "words": len(rows), "rare": len(rare),
                               "text": squeezed(np.diff(text[rows], prepend=np.uint32(0))), "numbers": squeezed(known),
                               "hashes": squeezed(rare)} | ids)
                ids = dict.fromkeys(ids, [])
            yield pa.RecordBatch.from_pylist(blocks, schema=pa.schema([
                ("part", pa.int32()), ("row", pa.int64()), ("words", pa.int32()), ("rare", pa.int32()),
                ("text", pa.binary()), ("numbers", pa.binary()), ("hashes", pa.binary()),
                *[(c, pa.list_(pa.int64())) for c in ("rows", "ids", "tokens", "known")], ("base", pa.list_(pa.float64()))]))
            row += some.num_rows

    return texts.mapInArrow(run, "part int, row long, words int, rare int, text binary, numbers binary, hashes binary, "
                                 "rows array<long>, ids array<long>, tokens array<long>, known array<long>, base array<double>")


def wanted(texts: DataFrame, frequent: Frequent, crowded: list[np.ndarray], parts: int) -> DataFrame:
    """Keys of the words whose counts a partition lacks: rare ones, and those after crowded contexts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some, words in sliced(batches):
            lacking = frequent.numbers(words.hashes)[words.word] == len(frequent.hashes)
            if crowded:
                lacking |= runs_of(words, crowded).depth > 0
            rows = np.flatnonzero(lacking)
            runs = runs_of(words, crowded, rows)
            key, part = runs.known(), runs.parts(parts, spread_of(some, words)[rows]).astype(np.int64)
            _, first = np.unique(joined(key, part), return_index=True)
            yield pa.RecordBatch.from_pydict({"key": key[first], "part": part[first].astype(np.int32)})

    return texts.mapInArrow(run, "key long, part int")


def score_corpus(texts: DataFrame) -> DataFrame:
    """``score_texts`` for one table (doc_id, text, learn, ask): texts to learn from and texts to score."""
    ship_library(texts.sparkSession)
    counts = cut_lineage(count_words(texts))
    seen = F.col("seen")
    tokens, distinct, once, twice, here = counts.agg(
        F.coalesce(F.sum(seen), F.lit(0)), F.count(F.when(seen > 0, 1)), F.count(F.when(seen == 1, 1)),
        F.count(F.when(seen == 2, 1)), F.coalesce(F.sum("here"), F.lit(0))).first()
    discount = min(0.95, max(0.05, once / max(1, once + 2 * twice)))
    unseen = discount * max(1, distinct) / max(1, tokens)

    top = counts.orderBy(F.desc("here"), "key").limit(FREQUENT).toArrow()
    numbered = np.concatenate([[NONE, START], top["key"].to_numpy()])
    frequent = Frequent(numbered, np.concatenate([[0, 0], top["seen"].to_numpy()]))
    known = counts.select("key", seen.alias("n"), F.when(seen > 0, (seen - discount) / max(1, tokens)).otherwise(unseen).alias("p"))
    end = Words.of(pa.array([""])).hashes[-1]
    many = numbered[np.concatenate([[0, 0], top["here"].to_numpy()]) > CROWDED]
    many = np.concatenate([many, [START][:int(end in many)]]).astype(np.int64)  # as many texts start as end
    found, crowded, shorter = joined(np.zeros(len(many), np.int64), many), [], known
    while len(found):
        crowded.append(found)
        shorter, found = grow_crowded(texts, crowded, shorter, CROWDED / here)
        known = known.union(shorter)

    cores = texts.sparkSession.sparkContext.defaultParallelism
    parts = max(1, math.ceil(here / PART_WORDS), min(4 * cores, here // 100_000))
    whole = tokens + 0.1 * (distinct + 1)

    def score(blocks: pa.Table, counts: pa.Table) -> pa.Table:
        columns = []
        for b in blocks.select(["row", "words", "rare", "text", "numbers", "hashes"]).to_pylist():
            number = restored(b["numbers"], np.uint32, (LONGEST + 1) * b["words"])
            rare = number == len(frequent.hashes)
            symbols = frequent.hashes[np.where(rare, 0, number)]
            symbols[rare] = restored(b["hashes"], np.int64, b["rare"])
            count = np.where(rare, 0, frequent.seen[np.where(rare, 0, number)])[:b["words"]]
            text = np.cumsum(restored(b["text"], np.uint32, b["words"]), dtype=np.uint32)
            columns.append([*symbols.reshape(LONGEST + 1, -1), count, rare[:b["words"]], b["row"] + (text >> 2).astype(np.int64),
                            text & 3])
        if not columns:
            return pa.Table.from_pylist([], schema=SCORES)
        word, *before, count, rare, row, flags = (np.concatenate(c) for c in zip(*columns))
        runs = Runs.of(word, before, crowded)
        p = np.where(count > 0, (count - discount) / max(1, tokens), unseen)
        if counts.num_rows:
            keys = counts["key"].to_numpy()
            order = np.argsort(keys)
            asked = runs.known()
            at = order[np.minimum(np.searchsorted(keys, asked, sorter=order), len(order) - 1)]
            found = keys[at] == asked
            p[found] = counts["p"].to_numpy()[at[found]]
            count[found] = counts["n"].to_numpy()[at[found]]
        for length in range(1, LONGEST + 1):
            rows = np.flatnonzero(runs.valid[length] & (runs.depth < length))
            p[rows] = grow(p[rows], runs.keys(length, rows), runs.contexts[length][rows], flags[rows] & 1)
        asked = flags >= 2
        row, count, rare = row[asked], count[asked], rare[asked]
        of, rows = pd.factorize(row)
        base = np.where(rare, np.log10((count + 0.1) / whole), 0)
        sums = [np.bincount(of, w, len(rows)) for w in (rare & (count > 0), base, np.log10(p[asked]))]
        texts = [pc.list_flatten(blocks[c]) for c in ("rows", "ids", "tokens", "known", "base")]
        return pa.concat_tables([
            pa.table([rows, pa.nulls(len(rows), pa.int64()), np.zeros(len(rows), np.int64), sums[0].astype(np.int64), *sums[1:]],
                     schema=SCORES),
            pa.table([*texts, np.zeros(len(texts[0]))], schema=SCORES)])

    lacking = wanted(texts, frequent, crowded, parts).join(known, "key").dropDuplicates(["key", "part"])
    scored = deal(texts, frequent, crowded, parts, whole).groupBy("part").cogroup(lacking.groupBy("part")).applyInArrow(
        score, "row long, doc_id long, n_tokens long, n_known long, base_score double, score double")
    return scored.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.sum("n_tokens").alias("n_tokens"), F.sum("n_known").alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"), F.sum("base_score").alias("base_score"),
        F.sum("score").alias("score")).drop("row")


SCORES = pa.schema([("row", pa.int64()), ("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("n_known", pa.int64()),
                    ("base_score", pa.float64()), ("score", pa.float64())])


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Score every text of ``docs`` (doc_id, text) with a model of the texts of ``training``.

    Returns doc_id, n_tokens, n_known (tokens seen in training), train_tokens,
    base_score (log10 probability under single-word counts with 0.1 added to each)
    and score (log10 probability under the suffix tree).
    """
    def marked(df: DataFrame, ask: bool) -> DataFrame:
        return df.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.lit(not ask).alias("learn"), F.lit(ask).alias("ask"))

    return score_corpus(marked(docs, True).union(marked(training, False)))


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document; a tenth of the ids is held out from learning."""
    held_out = F.coalesce(id_remainder("doc_id", 10) == 0, F.lit(False))
    docs = table(spark, folder, "documents").select(
        F.col("doc_id").cast("long").alias("doc_id"), "text", (~held_out).alias("learn"), F.lit(True).alias("ask"))
    return score_corpus(docs).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
