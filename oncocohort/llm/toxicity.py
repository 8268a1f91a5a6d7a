"""Toxic documents by a small convolutional network over words.

Words are lower-cased and hashed, once whole and once by their first letters, so that an
unseen form of a known word still counts.  A word's embedding is the sum of those of its
two hashes; a hash that too few training texts share adds nothing.  Filters that span one, two and three
words slide over the whole text, and each keeps its strongest response anywhere, so one
insult in a very long text counts as much as in a short one.  The network is trained in
numpy on a bounded sample of the labelled texts: ``SAMPLE_TEXTS`` of each label by the
hash of their ids, as far as they hold at most ``SAMPLE_CHARS`` characters in all.  A fifth
of the labels is kept apart and calibrates the result: the score is shifted so that one
half is the best cut overall, and every language gets a threshold of its own.

Rules for odd rows: a null text counts as empty and is scored like any other; a null label
takes no part; repeated rows score alike; with labels of one kind only, every text scores
that label (0 without any).  A language with few labels, or none, uses one half.  An empty table gives an empty result.  Columns of ``docs`` are kept, but for those
named like the outputs, which are replaced.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import cut_lineage, ship_library
from .common import id_remainder, per_text, table, text_or_empty

WORDS = re.compile(r"\w+")
WIDTHS = (1, 2, 3)
FILTERS = 12
DIMENSIONS = 12
MIN_TEXTS = 5
STEM_LETTERS = 5
HALF = (1 << 32) - 1
SAMPLE_TEXTS = 3000
SAMPLE_CHARS = 30_000_000
MIN_CALIBRATION = 20
CACHED_WORDS = 500_000
BLOCK = 1 << 15
CUT = 0.5
STEPS = 4


def hash_pair(word: str) -> int:
    """31-bit hashes of a word and of its first letters, in the upper and lower half of one number."""
    whole = crc32(word.encode("utf-8", "replace")) >> 1
    return whole << 32 | crc32(f"{word[:STEM_LETTERS]}-".encode("utf-8", "replace")) >> 1


def words_as_numbers(text: str, cache: dict[str, int], number: Callable[[str], int] = hash_pair) -> np.ndarray:
    """A number for each word, in the order of the text; the cache saves working it out again."""
    words = WORDS.findall(text.lower())
    if not cache.keys() >= (new := set(words)):
        if len(cache) > CACHED_WORDS:
            cache.clear()
        cache.update((w, number(w)) for w in new if w not in cache)
    return np.array([cache[w] for w in words], dtype=np.int64)


@dataclass
class TextFilters:
    """The network: embeddings by word hash, filters over one to three words, one output."""

    hashes: np.ndarray
    vectors: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    weights: np.ndarray
    bias: float
    shift: float = 0.0

    def row_pairs(self) -> Callable[[str], int]:
        """A function that gives the embedding rows of a word's two hashes, packed like these."""
        rows = {int(h): i + 1 for i, h in enumerate(self.hashes)}

        def find(word: str) -> int:
            pair = hash_pair(word)
            return rows.get(pair >> 32, 0) << 32 | rows.get(pair & HALF, 0)

        return find

    def responses(self) -> list[np.ndarray]:
        """For each place in a window, what each word adds to each filter there."""
        d = self.vectors.shape[1]
        return [self.vectors @ self.filters[j * d:(j + 1) * d] for j in range(max(WIDTHS))]

    def logit(self, rows: np.ndarray, responses: list[np.ndarray]) -> float:
        """The output for one text, given as packed rows and read in blocks of bounded size."""
        padded = np.concatenate([rows if len(rows) else np.zeros(1, np.int64), np.zeros(len(responses) - 1, np.int64)])
        count = len(padded) - len(responses) + 1
        strongest = np.full(len(self.filter_bias), -np.inf, np.float32)
        for start in range(0, count, BLOCK):
            end = min(start + BLOCK, count)
            found = np.zeros((end - start, len(strongest)), np.float32)
            for j, added in enumerate(responses):
                part = padded[start + j:end + j]
                found += added[part >> 32]
                found += added[part & HALF]
            strongest = np.maximum(strongest, found.max(axis=0))
        return float(np.maximum(strongest + self.filter_bias, 0) @ self.weights) + self.bias + self.shift


def _filter_shape() -> np.ndarray:
    """1 where a filter of its width may have a weight."""
    widths = np.repeat(WIDTHS, FILTERS)
    return (np.repeat(np.arange(max(WIDTHS)), DIMENSIONS)[:, None] < widths[None, :]).astype(np.float32)


def train_filters(texts: list[np.ndarray], labels: np.ndarray, epochs: int = 6, batch: int = 32, steps: int = 400, rate: float = 0.01,
                  dropout: float = 0.3, decay: float = 1e-5, seed: int = 11) -> TextFilters:
    """Fit the network by Adam on hashed texts; embeddings go to hashes that ``MIN_TEXTS`` texts share.

    Few texts are passed through more than ``epochs`` times, until ``steps`` batches were seen.
    """
    draw = np.random.default_rng(seed)
    pairs = [np.stack([t >> 32, t & HALF], axis=1).astype(np.int32) for t in texts]
    seen, times = np.unique(np.concatenate([np.unique(p) for p in pairs]), return_counts=True)
    hashes = seen[times >= MIN_TEXTS]
    rows = []
    for p in pairs:
        at = np.minimum(np.searchsorted(hashes, p), max(len(hashes) - 1, 0))
        found = np.where(hashes[at] == p, at + 1, 0) if len(hashes) and len(p) else np.zeros((max(len(p), 1), 2), np.int64)
        rows.append(np.concatenate([found, np.zeros((max(WIDTHS) - 1, 2))]).astype(np.int32))
    shape, count, span = _filter_shape(), FILTERS * len(WIDTHS), max(WIDTHS)
    values = {
        "vectors": draw.normal(0, 0.1, (len(hashes) + 1, DIMENSIONS)).astype(np.float32),
        "filters": (draw.normal(0, 0.3, shape.shape) * shape).astype(np.float32),
        "filter_bias": np.zeros(count, np.float32),
        "weights": draw.normal(0, 0.3, count).astype(np.float32),
        "bias": np.zeros(1, np.float32),
    }
    values["vectors"][0] = 0
    first = {k: np.zeros_like(v) for k, v in values.items()}
    second = {k: np.zeros_like(v) for k, v in values.items()}
    step = 0
    for _ in range(max(epochs, -(-steps * batch // len(texts)))):
        order = draw.permutation(len(texts))
        for start in range(0, len(order), batch):
            chosen = order[start:start + batch]
            grads, step = {k: np.zeros_like(v) for k, v in values.items()}, step + 1
            places = np.zeros((len(chosen), count, span, 2), np.int64)
            pooled = np.zeros((len(chosen), count), np.float32)
            joined = values["vectors"][np.concatenate([rows[c] for c in chosen])].sum(axis=1)
            added = [joined @ values["filters"][j * DIMENSIONS:(j + 1) * DIMENSIONS] for j in range(span)]
            end = 0
            for i, c in enumerate(chosen):
                ids, n = rows[c], len(rows[c]) - span + 1
                found = sum(added[j][end + j:end + j + n] for j in range(span))
                end += len(ids)
                best = found.argmax(axis=0)
                pooled[i] = found[best, np.arange(count)] + values["filter_bias"]
                places[i] = ids[best[:, None] + np.arange(span)]
            kept = (draw.random(pooled.shape) >= dropout) / np.float32(1 - dropout)
            active = np.maximum(pooled, 0) * kept
            logits = active @ values["weights"] + values["bias"][0]
            wrong = (1 / (1 + np.exp(-np.clip(logits, -60, 60))) - labels[chosen]) / len(chosen)
            back = wrong[:, None] * values["weights"] * kept * (pooled > 0)
            grads["weights"], grads["bias"][0] = active.T @ wrong, wrong.sum()
            grads["filter_bias"] = back.sum(axis=0)
            for j in range(span):
                part = slice(j * DIMENSIONS, (j + 1) * DIMENSIONS)
                grads["filters"][part] = np.einsum("if,ifd->df", back, values["vectors"][places[:, :, j]].sum(axis=2))
                to_words = (back[:, :, None] * values["filters"][part].T[None]).reshape(-1, DIMENSIONS)
                for half in range(2):
                    np.add.at(grads["vectors"], places[:, :, j, half].ravel(), to_words)
            grads["filters"] *= shape
            grads["vectors"][0] = 0
            for k, v in values.items():
                g = grads[k] + decay * v
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.999 * second[k] + 0.001 * g * g
                v -= (rate * (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)).astype(
                    np.float32)
    return TextFilters(hashes, values["vectors"], values["filters"], values["filter_bias"], values["weights"],
                       float(values["bias"][0]))


def learn_filters(docs: DataFrame, labels: DataFrame) -> TextFilters | float:
    """Train on the texts of ``docs`` that ``labels`` (doc_id, label) names; the only label if there is one kind.

    The sample is chosen from the ids alone, so only its own texts leave the scan.
    """
    ship_library(docs.sparkSession)
    order = [F.xxhash64("doc_id"), "doc_id"]
    chosen = [labels.filter(F.col("label") == y).orderBy(*order).limit(SAMPLE_TEXTS) for y in (0, 1)]
    texts = cut_lineage(docs.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(chosen[0].union(chosen[1])), "doc_id"))
    so_far = F.sum(F.length("text")).over(Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    within = texts.select("doc_id", so_far.alias("chars")).filter(F.col("chars") <= SAMPLE_CHARS).select("doc_id")
    rows = (texts.join(F.broadcast(within.distinct()), "doc_id").select(
        "doc_id", "label", per_text(lambda text: words_as_numbers(text, {}).tobytes(), "binary", F.col("text")).alias("words"))
            .toPandas().sort_values(["doc_id", "label"]))
    kinds = rows["label"].unique()
    if len(kinds) < 2:
        return float(kinds[0]) if len(kinds) else 0.0
    return train_filters([np.frombuffer(t, np.int64) for t in rows["words"]],
                         rows["label"].to_numpy(np.float32))


def text_logits(model: TextFilters | float, text: Column) -> Column:
    """Log odds of each whole text being toxic."""
    if not isinstance(model, TextFilters):
        return F.lit(100.0 if model else -100.0)

    @F.pandas_udf("double")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        cache: dict[str, int] = {}
        responses, number = model.responses(), model.row_pairs()
        for texts in batches:
            yield pd.Series([model.logit(words_as_numbers(t, cache, number), responses) for t in texts],
                            dtype="float64")

    return run(text)


def _best_cut(rows: list) -> float:
    """The log odds that best part toxic from other labels (by F1), in the middle of equally good ones."""
    rows = sorted(rows, key=lambda r: r.step)
    toxic, marked = sum(r.toxic for r in rows), sum(r.labels for r in rows)
    found, cuts = [], []
    hits = toxic
    for r in rows:
        found.append(2 * hits / max(toxic + marked, 1))
        cuts.append(r.step)
        hits, marked = hits - r.toxic, marked - r.labels
    best = max(range(len(found)), key=found.__getitem__)
    return (cuts[best] + (cuts[best - 1] + 1 if best else cuts[best])) / 2 / STEPS


def calibrated_cuts(labelled: DataFrame) -> tuple[float, dict[str, float]]:
    """Best cut of the log odds over all of ``labelled`` (lang, logit, label), and that of each language.

    Only counts per language and step of the log odds reach the driver.
    """
    steps = F.floor(F.greatest(F.lit(-25.0), F.least(F.lit(25.0), F.col("logit"))) * STEPS).alias("step")
    rows = labelled.groupBy("lang", steps).agg(F.sum("label").alias("toxic"), F.count(F.lit(1)).alias("labels")).collect()
    by_lang: dict[str, list] = {}
    for r in rows:
        by_lang.setdefault(r.lang, []).append(r)

    def enough(part: list) -> bool:
        toxic = sum(r.toxic for r in part)
        return min(toxic, sum(r.labels for r in part) - toxic) >= MIN_CALIBRATION

    overall = _best_cut(rows) if enough(rows) else 0.0
    return overall, {k: _best_cut(part) for k, part in by_lang.items() if k is not None and enough(part)}


def score_toxicity(docs: DataFrame, labels: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Score all ``docs`` (doc_id, text, lang), learning from ``labels`` (doc_id, label 0 or 1).

    Returns the columns ``keep`` with score (0 to 1), threshold (of the language) and
    is_toxic (score at or above that threshold).
    """
    labels = labels.filter(F.col("label").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", "label").distinct()
    apart = F.xxhash64(F.lit("calibrate"), "doc_id") % 5 == 0
    model = learn_filters(docs, labels.filter(~apart))
    scored = cut_lineage(docs.select(*dict.fromkeys([*keep, "doc_id", "lang"]),
                                     text_logits(model, text_or_empty()).alias("_logit")))
    overall, by_lang = calibrated_cuts(scored.select("doc_id", "lang", F.col("_logit").alias("logit")).join(
        labels.filter(apart), "doc_id"))
    own = F.lit(None).cast("double")
    if by_lang:
        own = F.create_map(*[F.lit(v) for k, cut in by_lang.items() for v in (k, cut)])[F.col("lang")]

    def share(odds: Column) -> Column:
        return 1 / (1 + F.exp(-odds))

    shown = scored.select(*keep, share(F.col("_logit") - overall).alias("score"),
                          F.coalesce(share(own - overall), F.lit(CUT)).alias("threshold"))
    return shown.withColumn("is_toxic", F.col("score") >= F.col("threshold"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; a fifth of the ids is held out from learning.

    Returns doc_id, held_out, score, predicted (1 from a score of one half on), and the
    threshold and decision for the document's language.
    """
    labels = table(spark, folder, "labels").filter(id_remainder("doc_id", 5) != 0).select(
        "doc_id", F.col("toxic").alias("label"))
    scored = score_toxicity(table(spark, folder, "documents"), labels)
    return scored.select("doc_id", F.coalesce(id_remainder("doc_id", 5) == 0, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= CUT).cast("int").alias("predicted"), "threshold", "is_toxic")
