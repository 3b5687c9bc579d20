"""Term counts and source differences against plain Python; all texts are made up."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from fundbars.llm import source_divergence, terms
from tests.llm.corpus import ODD_TEXTS, prose

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
SMALL = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
TEXTS = ODD_TEXTS + ["Ab aB ab-AB_ab", "sixteenletterabc sixteenletterabcd eightabc nineabcde", "seventeenlettersa seventeenlettersb SEVENTEENLETTERSA", "ÀÉ àé Straße日本語 x1y", "[a]{b}`c@d\x7fe"]


def _terms(text):
    return [t.translate(SMALL) for t in TERM.findall(text or "")]


def test_terms_are_counted_once_a_group():
    raw = [(t or "").encode() for t in TEXTS + ["".join(np.random.default_rng(i).choice(list("abAB é"), 60)) for i in range(80)]]
    group = np.arange(len(raw)) % 3
    expected, texts = Counter(), Counter()
    for g, t in zip(group, raw):
        found = _terms(t.decode())
        expected.update((g, x) for x in found)
        texts.update((g, x) for x in set(found))
    found = list(terms.count_terms(np.frombuffer(b"".join(raw), np.uint8), np.cumsum([0, *map(len, raw)]), group))
    rows = [(g, t, n, k) for part in found for g, t, n, k in zip(part[0], part[1].to_pylist(), part[2], part[3])]
    assert len(rows) == len(expected) and {(g, t): n for g, t, n, _ in rows} == expected and {(g, t): k for g, t, _, k in rows} == texts
    assert not list(terms.count_terms(np.empty(0, np.uint8), np.array([0, 0]), np.array([0])))


def _expected(rows, min_texts, top):
    rows = [tuple(x or "" for x in r) for r in rows]
    texts, counts, groups = Counter(), defaultdict(Counter), defaultdict(set)
    for lang, source, text in rows:
        found = _terms(text)
        texts.update((lang, t) for t in set(found))
        counts[lang, source].update(found)
        counts[lang, None].update(found)
        groups[lang].add(source)
    out = set()
    for lang, sources in groups.items():
        kept = [t for (x, t), n in texts.items() if x == lang and n >= min_texts]

        def shares(source):
            total = sum(counts[lang, source][t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (counts[lang, source][t] + 5) // total for t in kept}

        share = {s: shares(s) for s in [*sources, None]}
        for s in sources:
            pairs = [(-sum(abs(share[s][t] - share[o][t]) for t in kept), o.encode(), o) for o in sources - {s}]
            over = [(share[None][t] - share[s][t], t.encode(), t) for t in kept if counts[lang, s][t] and share[s][t] > share[None][t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(over)[:top])):
                out |= {(lang, s, part, item, -value, i) for i, (value, _, item) in enumerate(found, 1)}
    return out


@pytest.mark.parametrize("blocks", [(64, 4096), (2, 7)])
def test_sources_differ_as_counted_by_hand(spark, blocks):
    rows = [("en", f"s{i % 5}", prose(i, 30)) for i in range(60)] + [("de", "s1" if i % 3 else "s2", prose(i, 20, "de")) for i in range(30)]
    rows += [(None, None, t) for t in TEXTS] + [("en", None, None), ("fr", "a", "un"), ("fr", "b", None), ("en", "s1", "the " * 50), ("en", "s1", "the " * 50)]
    table = spark.createDataFrame([(*r, 1) for r in rows], "lang string, source string, text string, term int")
    found = source_divergence.source_divergence(table, min_texts=4, top=6, block_sources=blocks[0], block_terms=blocks[1]).collect()
    expected = _expected(rows, 4, 6)
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_divergence_of_no_rows(spark):
    assert source_divergence.source_divergence(spark.createDataFrame([], "lang string, source string, text string")).count() == 0
