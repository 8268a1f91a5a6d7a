"""The toxicity network on made-up words: held-out accuracy, a plain version of the score, odd rows."""

from __future__ import annotations

import random

import numpy as np
import pytest

from oncocohort.llm import toxicity

CALM = [f"{a}{b}" for a in ("mel", "tor", "sun", "pal", "ven") for b in ("do", "ri", "ka", "mu", "es", "lo")]
RUDE = ["grumbak", "snorfel", "blargit"]  # made-up insults


def made_up(count: int, seed: int) -> list[tuple[int, str, str, int]]:
    draw = random.Random(seed)
    rows = []
    for i in range(count):
        words = draw.choices(CALM, k=draw.randint(3, 60))
        toxic = int(draw.random() < 0.3)
        if toxic:
            words[draw.randrange(len(words))] = draw.choice(RUDE) + draw.choice(["", "en", "s"])
        rows.append((i, " ".join(words), draw.choice(["xx", "yy"]), toxic))
    return rows


@pytest.fixture(scope="module")
def model():
    rows = made_up(300, 1)
    return toxicity.train_filters([toxicity.words_as_numbers(t, {}) for _, t, _, _ in rows],
                                  np.array([y for *_, y in rows], np.float32), steps=200)


def test_logit_equals_plain_version(model, monkeypatch):
    monkeypatch.setattr(toxicity, "BLOCK", 7)
    number, d = model.row_pairs(), toxicity.DIMENSIONS
    for text in ["", "one", "grumbak", *[t for _, t, _, _ in made_up(20, 2)]]:
        packed = toxicity.words_as_numbers(text, {}, number)
        words = [model.vectors[p >> 32] + model.vectors[p & toxicity.HALF] for p in packed] or [np.zeros(d)]
        words += [np.zeros(d)] * 2
        strongest = np.max([np.concatenate(words[i:i + 3]) @ model.filters for i in range(len(words) - 2)], axis=0)
        expected = np.maximum(strongest + model.filter_bias, 0) @ model.weights + model.bias
        assert model.logit(packed, model.responses()) == pytest.approx(float(expected), abs=1e-3)


def test_one_insult_in_a_very_long_text(model):
    number = model.row_pairs()
    calm = " ".join(random.Random(3).choices(CALM, k=100_000))
    quiet, rude = (model.logit(toxicity.words_as_numbers(t, {}, number), model.responses())
                   for t in (calm, f"{calm} snorfel {calm}"))
    assert quiet < 0 < rude


def test_held_out_texts(spark):
    rows = made_up(900, 4)
    docs = spark.createDataFrame([(i, t, lang, 0.0) for i, t, lang, _ in rows]
                                 + [(900, None, None, 1.0), (901, "", "xx", 1.0), (None, "grumbak", "zz", 1.0)],
                                 "doc_id long, text string, lang string, score double")
    labels = spark.createDataFrame([(i, y) for i, _, _, y in rows if i % 4] + [(5000, 1), (900, None), (None, 1)],
                                   "doc_id long, label int")
    found = toxicity.score_toxicity(docs, labels).collect()
    assert len(found) == 903 and all(0 <= r.score <= 1 for r in found)
    truth = {i: y for i, _, _, y in rows}
    held = [r for r in found if r.doc_id is not None and r.doc_id < 900 and r.doc_id % 4 == 0]
    for decided in (lambda r: r.score >= toxicity.CUT, lambda r: r.is_toxic):
        assert np.mean([decided(r) == truth[r.doc_id] for r in held]) > 0.97
    assert len({r.threshold for r in found if r.doc_id is None or r.doc_id >= 900}) <= 2


@pytest.mark.parametrize("kinds, expected", [([], 0.0), ([0], 0.0), ([1], 1.0)])
def test_labels_of_one_kind(spark, kinds, expected):
    docs = spark.createDataFrame([(i, "a b", "xx") for i in range(20)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, y) for i in range(20) for y in kinds], "doc_id long, label int")
    assert [round(r.score, 6) for r in toxicity.score_toxicity(docs, labels).collect()] == [expected] * 20


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert toxicity.score_toxicity(docs, spark.createDataFrame([], "doc_id long, label int")).count() == 0
