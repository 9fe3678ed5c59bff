"""Word-class scores: exact counts, a better fit of texts not learnt from, and the exchange's arithmetic."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from runstats.llm import class_model


def tokens(text):
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return [*re.findall("[^\x20\x09-\x0d]+", low), None]


def test_counts_and_base_score(frame, corpus):
    held = F.coalesce(F.col("doc_id"), F.lit(0)) % 4 == 0
    out = class_model.class_scores(frame(corpus), held, n_classes=4, rounds=2, block_bytes=2000).collect()
    count = Counter(w for i, t in corpus if (i or 0) % 4 for w in tokens(t))
    n, v = sum(count.values()), len(count)

    def row(i, text):
        found = tokens(text)
        base = sum(math.log10((count[w] + 0.1) / (n + 0.1 * (v + 1))) for w in found)
        return i, not (i or 0) % 4, len(found), sum(count[w] > 0 for w in found), n, round(base, 6)

    assert Counter((*tuple(r)[:5], round(r.base_score, 6)) for r in out) == Counter(row(i, t) for i, t in corpus)
    assert all(math.isfinite(r.score) and r.score <= 1e-9 for r in out)


def test_classes_predict_texts_not_learnt_from(frame):
    r = random.Random(3)
    # made-up language in which each kind of word follows the one before
    kinds = [[f"{k}{i}" for i in range(30)] for k in "abcde"]
    rows = [(i, " ".join(r.choice(kinds[(i + j) % 5]) for j in range(80))) for i in range(200)]
    out = class_model.class_scores(frame(rows), F.col("doc_id") % 5 == 0, n_classes=8).collect()
    held = [x for x in out if x.held_out]
    # the next kind is certain, so a word is one of 30 rather than of 150
    gain = sum(x.score - x.base_score for x in held) / sum(x.n_tokens for x in held)
    assert gain > 0.8 * math.log10(5)


def test_chances_of_all_words_add_up(frame):
    texts = ["a b", "a a c", "b c a d"]
    rows = [(1, t) for t in texts] + [(0, t) for t in ["", "a", "b", "c", "d", "new"]]
    out = class_model.class_scores(frame(rows), F.col("doc_id") == 0, n_classes=2, rounds=1).collect()
    # one word and the end, or the end alone; what remains is for longer texts
    assert 0 < sum(10 ** x.score for x in out if x.held_out) <= 1 + 1e-9


@pytest.mark.parametrize("rows", [[], [(0, "nothing to learn from"), (0, None)]])
def test_nothing_to_learn_from(frame, rows):
    out = class_model.class_scores(frame(rows), F.col("doc_id") == 0).collect()
    assert len(out) == len(rows) and all(x.train_tokens == x.n_known == 0 and x.base_score == 0 for x in out)


def test_a_move_takes_the_best_class():
    r = np.random.default_rng(5)
    pairs = r.integers(0, 9, (12, 12)).astype(float)
    classes = r.integers(0, 4, 12)

    def counts(of):
        return np.array([[pairs[np.ix_(of == a, of == b)].sum() for b in range(4)] for a in range(4)])

    for unit in range(12):
        before, behind = (np.bincount(classes, p, 4) for p in (pairs[:, unit], pairs[unit]))
        moved = counts(classes)
        to = class_model.move_unit(moved, classes[unit], before, behind, pairs[unit, unit])
        tried = [np.where(np.arange(12) == unit, c, classes) for c in range(4)]
        assert np.isclose(class_model.likelihood(moved), max(class_model.likelihood(counts(t)) for t in tried))
        assert (moved == counts(tried[to])).all()
        classes = tried[to]
