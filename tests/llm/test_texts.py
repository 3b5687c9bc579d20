"""Operators on document texts against brute-force versions, with odd rows in every table."""

import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from fundbars.llm import language_id, near_duplicates, repeated_passages
from fundbars.llm.arrays import Words
from tests.llm.corpus import ODD_TEXTS, documents, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_words_and_sequences_follow_the_pattern():
    texts = [t or "" for t in ODD_TEXTS] + [" lead  and trail ", "Same same SAME same"]
    raw = [t.encode() for t in texts]
    data, offsets = np.frombuffer(b"".join(raw), np.uint8), np.cumsum([0, *map(len, raw)])
    words = Words(data, offsets)
    found = [[bytes(data[a:b]).decode() for a, b in zip(words.begin[low:high], words.end[low:high])] for low, high in zip(words.first[:-1], words.first[1:])]
    assert found == [WORD.findall(t) for t in texts]
    last = Words(data, offsets, fold_case=True).hash[-4:]
    assert len(set(words.hash[-4:])) == 3 and len(set(last)) == 1


def test_languages_of_held_out_texts(spark):
    rows = [(i, prose(i, 40, lang), lang) for i, lang in enumerate(["en", "de"] * 40)]
    known = language_id.learn_languages(documents(spark, rows[:60] + [(900, None, "en"), (901, "text", None)]))
    assert known.languages == ("de", "en")
    odd = [(1000 + i, t, None) for i, t in enumerate(ODD_TEXTS)]
    found = language_id.identify_languages(documents(spark, rows[60:] + odd), known).select("row.doc_id", "lang_pred", "score").collect()
    got = {r.doc_id: r.lang_pred for r in found}
    assert all(got[i] == lang for i, _, lang in rows[60:])
    assert [got[1000 + i] for i in range(3)] == ["und"] * 3 and all(0 <= r.score <= 1 for r in found)


def test_language_stage_labels_documents_and_drops_those_without_letters(spark):
    rows = [(i, prose(i, 40, lang), lang) for i, lang in enumerate(["en", "de"] * 10)] + [(50, prose(50, 40, "de"), None), (51, "12 !?", "en"), (52, None, "en")]
    docs = documents(spark, rows)
    left = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert left.columns == docs.columns
    assert {r.doc_id: r.lang for r in left.collect()} == {i: lang for i, _, lang in rows[:20]} | {50: "de"}
    left = corpus_pipeline.keep_known_languages(spark, documents(spark, [(i, t) for i, t, _ in rows]), "")
    assert {r.doc_id for r in left.collect()} == {*range(20), 50}


def test_language_errors_and_empty_tables(spark):
    docs = documents(spark, [(1, "ein", "de"), (2, "one", "en")])
    with pytest.raises(ValueError):
        language_id.learn_languages(docs, max_languages=1)
    none = language_id.learn_languages(docs.limit(0))
    assert [r.lang_pred for r in language_id.identify_languages(docs, none).collect()] == ["und", "und"]


def test_profiles_of_few_texts_are_held_at_once():
    known = language_id.LanguageProfiles(("a", "b"), language_id.text_profiles(["tree", "wood"], [0, 1], 2))
    texts = pa.array(["a tree", None, "the wood", "1"] * 5000)
    language_id.tell_languages(texts[:4], known)
    tracemalloc.start()
    found, _ = language_id.tell_languages(texts, known)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == ["a", "und", "b", "und"] * 5000
    # All profiles together take 164 MB.
    assert peak < 100_000_000


def _sets(text, n):
    words = WORD.findall((text or "").lower())
    return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if len(words) >= n else {tuple(words)} - {()}


def test_near_duplicates_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_CLASSES", 8)  # so that a family spans several blocks
    rows, base = list(enumerate(ODD_TEXTS)), prose(1, 150).split()
    for i in range(40):
        words = list(base)
        for k in range(i % 12):
            words[(i * 31 + k * 13) % 150] = f"edit{i}-{k}"
        rows.append((100 - i, " ".join(words)))
    rows += [(200, "ONE"), (201, "Two Words"), (300, rows[-1][1]), (300, rows[-1][1]), (None, "without an id"), (400, prose(3, 80))]
    sets, least = [_sets(t, 3) for _, t in rows], list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    least[i] = least[j] = min(least[i], least[j])
    of = {g: min((r[0] for r, k in zip(rows, least) if k == g and r[0] is not None), default=None) for g in least}
    expected = Counter((r[0], len(s), of[k]) for r, s, k in zip(rows, sets, least))
    found = near_duplicates.link_near_duplicates(documents(spark, rows), percent=85, shingle_words=3).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in found) == expected
    assert near_duplicates.link_near_duplicates(documents(spark, rows).limit(0)).count() == 0


def test_copies_without_an_id_leave_their_group_whole(spark):
    text, alone = prose(1, 150), prose(2, 150)
    near, alone_near = text + " end", alone + " end"
    rows = [(5, text), (None, text), (3, text), (4, near), (None, near), (None, alone), (None, alone), (8, alone_near)]
    found = near_duplicates.link_near_duplicates(documents(spark, rows)).collect()
    assert Counter((r.doc_id, r.component_id, r.kept) for r in found) == Counter({(3, 3, True): 1, (4, 3, False): 1, (5, 3, False): 1, (None, 3, None): 2, (None, 8, None): 2, (8, 8, True): 1})


def test_sketches_agree_as_often_as_sets_overlap():
    rng = np.random.default_rng(0)
    pool = rng.integers(0, 1 << 63, 3000, dtype=np.uint64)
    sets = [np.unique(pool[:2000]), np.unique(pool[1000:]), pool[:1], pool[:0]]
    sketches = near_duplicates.similarity_sketches(sets)
    assert (sketches[:3] != near_duplicates._EMPTY).all()
    assert abs((sketches[0] == sketches[1]).mean() - 1 / 3) < 0.12


@pytest.mark.parametrize("window", [5, 6])
def test_repeated_passages_match_a_count_of_all_windows(spark, window):
    shared = prose(9, 9)
    rows = [(i, f"{prose(i, 7 + i)} {shared} {prose(50 + i, 5)}") for i in range(12)]
    rows += [(i + 100, t) for i, t in enumerate(ODD_TEXTS)] + [(200, "ha " * 30), (300, prose(70, 20)), (300, prose(70, 20))]
    words = [WORD.findall(t or "") for _, t in rows]
    seen = Counter(tuple(w[i : i + window]) for w in words for i in range(len(w) - window + 1))
    expected = Counter()
    for (doc_id, _), w in zip(rows, words):
        gone = {k for i in range(len(w) - window + 1) if seen[tuple(w[i : i + window])] > 1 for k in range(i, i + window)}
        expected[doc_id, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)] += 1
    found = repeated_passages.remove_repeated_passages(documents(spark, rows), window=window)
    assert Counter(tuple(r) for r in found.select("row.doc_id", "n_words", "n_removed", "kept").collect()) == expected


def test_passages_are_found_in_every_chunk_of_a_task(spark):
    shared = prose(9, 60)
    rows = [(i, f"{prose(i, 180_000)} {shared}") for i in range(4)]
    assert all(len(t) > 1_000_000 for _, t in rows)
    docs = documents(spark, rows).coalesce(1)
    found = repeated_passages.remove_repeated_passages(docs, window=50, chunk_words=1000)
    assert sorted(found.select("row.doc_id", "n_removed").collect()) == [(i, 60) for i in range(4)]


def test_hubs_and_chains_of_near_copies(spark):
    base = prose(1, 60).split()
    # Each text of the chain is near the next one, but not near those further on.
    chain = [" ".join([f"step{k}" if k < i else w for k, w in enumerate(base)]) for i in range(12)]
    hub = [f"{prose(2, 120)} end{i}" for i in range(400)]
    rows = [*enumerate(chain), *enumerate(hub, 1000), *((5000 + i, prose(100 + i, 40)) for i in range(50))]
    found = near_duplicates.link_near_duplicates(documents(spark, rows), percent=85, shingle_words=3).collect()
    of = {r.doc_id: r.component_id for r in found}
    assert {of[i] for i in range(12)} == {0} and {of[i] for i in range(1000, 1400)} == {1000}
    assert all(of[5000 + i] == 5000 + i for i in range(50))


def test_near_copies_stage_keeps_one_of_each_group(spark):
    text = prose(1, 150)
    docs = documents(spark, [(5, text), (3, text + " end"), (8, prose(2, 90)), (None, prose(3, 9)), (7, None), (7, None), (9, "")])
    left = corpus_pipeline.keep_one_of_near_copies(spark, docs, "")
    assert left.columns == docs.columns and Counter(r.doc_id for r in left.collect()) == Counter([3, 8, None, 7, 9])
    assert corpus_pipeline.keep_one_of_near_copies(spark, docs.limit(0), "").count() == 0


def test_passages_stage_cuts_texts_and_keeps_their_columns(spark):
    shared, own = prose(9, 60), prose(1, 20)
    docs = documents(spark, [(1, f"{own} {shared}"), (2, shared), (3, own), (4, None), (5, "  spaced   out ")]).withColumn("n_chars", F.char_length("text").cast("bigint"))
    left = corpus_pipeline.drop_repeated_passages(spark, docs, "")
    assert left.schema == docs.schema
    assert {(r.doc_id, r.text, r.n_chars) for r in left.collect()} == {(1, own, len(own)), (3, own, len(own)), (4, None, None), (5, "  spaced   out ", 15)}


def test_whole_pipeline_places_what_its_stages_keep(spark, scratch_dir):
    rows = [(i, prose(i, 40 + i, lang), lang) for i, lang in enumerate(["en", "de"] * 10)]
    rows += [(100, rows[0][1] + " end", "en"), (101, "12 !?", "en"), (102, None, "en"), (103, "", None)]
    table = documents(spark, rows).withColumn("n_chars", F.char_length("text").cast("bigint"))
    table.write.parquet(f"{scratch_dir}/documents.parquet")
    placed = corpus_pipeline.run(spark, scratch_dir).collect()
    assert {r.doc_id for r in placed} == set(range(20)) and all(r.length <= corpus_pipeline.SEQUENCE_IDS for r in placed)
