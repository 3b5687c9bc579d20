"""Suffix-tree scores against counts in plain Python; all texts are made up."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fundbars.llm import suffix_tree
from tests.llm.corpus import ODD_TEXTS, documents, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SMALL = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _model(rows, training, priors, min_count, min_gain):
    """(n_tokens, n_known, N, base, score) of each text, one token after the other."""
    tokens = [[*WORD.findall((t or "").translate(SMALL)), None] for _, t in rows]
    places = [[(w, *([*reversed(line[:i]), "<s>", "<s>"][:2])) for i, w in enumerate(line)] for line in tokens]
    learned = [p for line, t in zip(places, training) if t for p in line]
    n = [Counter(p[: k + 1] for p in learned) for k in range(3)]
    of = [Counter(p[1 : k + 1] for p in learned) for k in range(3)]
    total, known = len(learned), len(n[0])

    def estimates(p, less=0):
        out = [(n[0][p[:1]] - less + 0.5) / (total + 0.5 * (known + 1))]
        for k in (1, 2):
            out.append((n[k][p[: k + 1]] - less + priors[k - 1] * out[-1]) / (of[k][p[1 : k + 1]] - less + priors[k - 1]))
        return out

    gain = Counter()
    for p in learned:
        e = estimates(p, 1)
        for k in (1, 2):
            gain[p[1 : k + 1]] += math.log(e[k] / e[k - 1])
    states = {s for s, g in gain.items() if g > min_gain and of[len(s)][s] >= min_count}
    out = []
    for line in places:
        e = [estimates(p) for p in line]
        k = [max(k for k in range(3) if not k or p[1 : k + 1] in states) for p in line]
        out.append((len(line), sum(n[0][p[:1]] > 0 for p in line), total, sum(math.log10(x[0]) for x in e), sum(math.log10(x[i]) for x, i in zip(e, k))))
    return out, states


def test_scores_equal_a_walk_through_the_tree(spark):
    rows = [(i, f"{prose(i % 25, 30)} The river stone {prose(i, 10)}") for i in range(60)] + [(100 + i, t) for i, t in enumerate(ODD_TEXTS)] + [(7, "twice"), (7, "twice")]
    expected, states = _model(rows, [i % 3 != 0 for i, _ in rows], (20.0, 5.0), 3, 1.0)
    assert {len(s) for s in states} == {1, 2}
    found = suffix_tree.score_documents(documents(spark, rows), F.col("doc_id") % 3 != 0, priors=(20.0, 5.0), min_count=3, min_gain=1.0).collect()

    def key(r):
        return r[0], r[1], round(r[4], 6)

    expected = sorted(((i, *e) for (i, _), e in zip(rows, expected)), key=key)
    for got, right in zip(sorted(found, key=key), expected, strict=True):
        assert tuple(got)[:4] == right[:4] and tuple(got)[4:] == pytest.approx(right[4:], abs=1e-6)


def test_contexts_make_unseen_texts_more_probable(spark):
    phrases = [prose(i, 6) for i in range(30)]
    rows = [(i, " ".join(phrases[(i * 7 + k * k) % 30] for k in range(12))) for i in range(200)]
    found = suffix_tree.score_documents(documents(spark, rows), F.col("doc_id") % 5 != 1, priors=(20.0, 5.0)).where("doc_id % 5 = 1").collect()
    assert all(r.score > 0.6 * r.base_score for r in found)


def test_scores_without_rows_or_training_texts(spark):
    docs = documents(spark, [(1, "one two"), (2, None)])
    assert suffix_tree.score_documents(docs.limit(0), F.lit(True)).count() == 0
    assert [tuple(r) for r in suffix_tree.score_documents(docs, F.lit(None).cast("boolean")).orderBy("doc_id").collect()] == [(1, 3, 0, 0, 0.0, 0.0), (2, 1, 0, 0, 0.0, 0.0)]
