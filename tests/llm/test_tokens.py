"""Token ids, their store and their packing against the tokenizers library."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from fundbars.llm import packing, pair_index_bpe, token_store, tokens
from fundbars.llm.tokens import library_encoder
from tests.llm.corpus import ODD_TEXTS, documents, prose

TEXTS = ODD_TEXTS + ["a   b \n c  ", "<|endoftext|> in <|endoftext|>text", "aaaa aaaaaaa", "don't we'll", "日本語 1234"]


def _path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _expected(name, texts):
    return [np.array(e.ids, "<u4").tobytes() for e in Tokenizer.from_file(_path(name)).encode_batch([t or "" for t in texts], add_special_tokens=False)]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_wordwise_encoding_equals_the_library(name):
    rng = random.Random(0)
    texts = TEXTS + ["".join(rng.choice(" ab\n\t's1!.éΣ") for _ in range(rng.randint(1, 30))) for _ in range(3000)]
    assert library_encoder(_path(name))(texts) == _expected(name, texts)
    if name.startswith("byte"):
        assert pair_index_bpe.PairMerger(_path(name)).encode([t or "" for t in texts]) == _expected(name, texts)


def test_forgotten_words_are_encoded_again(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_CHARACTERS", 60)
    asked = []

    def encode(strings):
        asked.extend(s for s in strings if s)
        return [s.encode() for s in strings]

    texts = [f" common word{i // 2 % 40} rare{i}" for i in range(200)]
    assert tokens.WordwiseEncoder(encode, texts_at_once=1)(texts) == [t.encode() for t in texts]
    # A word in constant use is never forgotten, others are.
    assert asked.count(" common") == 1
    assert asked.count(" word0") == 3


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_a_word_is_encoded_once_whatever_signs_stand_beside_it(name):
    encoder = library_encoder.__wrapped__(_path(name))
    asked, encode = [], encoder.encode
    encoder.encode = lambda strings: asked.extend(strings) or encode(strings)
    texts = ["A tree, tree. tree!", "The tree; tree?\nTree (tree) don't tree,tree", "é,e\u0301 bush:\n\nb 1,2a <|endoftext|>tree."]
    assert encoder(texts) == _expected(name, texts)
    assert [s for s in asked if s.startswith(" tree")] == [" tree"]


def test_ids_are_made_for_a_few_texts_at_a_time():
    asked = []
    encoder = tokens.WordwiseEncoder(lambda strings: asked.append(strings) or [s.encode() for s in strings], texts_at_once=2)
    assert next(encoder.each(["a b", None, "c d", "e"])) == b"a b"
    assert asked == [["a", "", " b"]]


def test_texts_are_split_together_up_to_a_number_of_bytes(monkeypatch):
    monkeypatch.setattr(tokens, "BYTES_AT_ONCE", 7, raising=False)
    asked = []
    encoder = tokens.WordwiseEncoder(lambda strings: asked.append(strings) or [s.encode() for s in strings])
    assert encoder(["a b", "c d", "a longer text", "e b", ""]) == [b"a b", b"c d", b"a longer text", b"e b", b""]
    assert asked == [["a", "c", " b", " d"], ["a", " longer", " text"], ["e", ""]]


def test_a_caller_can_have_fewer_bytes_encoded_together():
    asked = []
    encoder = tokens.WordwiseEncoder(lambda strings: asked.append(strings) or [s.encode() for s in strings])
    assert next(encoder.each(["a b", "c d", "e f"], 7)) == b"a b"
    assert asked == [["a", "c", " b", " d"]]


def test_plain_words_have_the_ids_that_the_library_gives_them():
    texts = ["Tree iPhone TeX\nTree", "s t re ve", " a B", "x" * 300 + " " + "Ab" * 200]
    assert library_encoder(_path("byte_bpe_50k.json"))(texts) == _expected("byte_bpe_50k.json", texts)


def test_pair_index_round_trip(spark):
    path = _path("byte_bpe_50k.json")
    encoded = pair_index_bpe.encode_documents(documents(spark, list(enumerate(TEXTS))), path)
    assert {r.doc_id: bytes(r.ids) for r in encoded.select("row.doc_id", "ids").collect()} == dict(enumerate(_expected("byte_bpe_50k.json", TEXTS)))
    decoded = pair_index_bpe.decode_documents(encoded, path).select("row.row.doc_id", "decoded").collect()
    assert {r.doc_id: r.decoded for r in decoded} == {i: t or "" for i, t in enumerate(TEXTS)}


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 32])
def test_bits_unpack_from_any_place(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 100, dtype=np.uint64).astype("<u4")
    packed = token_store.pack(ids, bits)
    assert len(packed) == -(-100 * bits // 8)
    assert all((token_store.unpack(packed, bits, a, b - a) == ids[a:b]).all() for a, b in [(0, 100), (3, 3), (13, 57), (99, 100)])
    if bits < 32:
        with pytest.raises(ValueError):
            token_store.pack(np.array([1 << bits]), bits)


def test_token_store_keeps_order_places_and_ids(spark, scratch_dir, monkeypatch):
    rows = [(i * 7 % 31, t) for i, t in enumerate(TEXTS + [prose(i, 30) for i in range(12)])]
    token_store.write_tokens(documents(spark, rows), f"{scratch_dir}/store", _path("byte_bpe_50k.json"), 50257)
    rows.sort(key=lambda r: r[0])
    ids = [x + bytes(4) for x in _expected("byte_bpe_50k.json", [t for _, t in rows])]
    starts = np.cumsum([0, *(len(x) // 4 for x in ids)])
    found = token_store.read_documents(spark, f"{scratch_dir}/store").orderBy("start").collect()
    assert [tuple(r) for r in found] == [(d, s, len(x) // 4, zlib.crc32(x)) for (d, _), s, x in zip(rows, starts, ids)]
    whole = np.frombuffer(b"".join(ids), "<u4")
    assert (token_store.read_ids(spark, f"{scratch_dir}/store", 40, 300) == whole[40:340]).all()


def test_documents_are_cut_as_the_library_encodes_them(spark):
    texts = TEXTS + [f"Tree, {prose(i, 40)}. tree!" for i in range(20)]
    found = packing.cut_documents(documents(spark, list(enumerate(texts))), 16, _path("word_bpe_49k.json")).collect()
    whole = [x + bytes(4) for x in _expected("word_bpe_49k.json", texts)]
    pieces = [(i, k, low // 4, len(x[low : low + 64]) // 4, zlib.crc32(x[low : low + 64])) for i, x in enumerate(whole) for k, low in enumerate(range(0, len(x), 64))]
    assert sorted(map(tuple, found)) == pieces


def test_packing_fills_sequences_without_gaps(spark):
    rows = [(i, prose(i, 5 + i * 3)) for i in range(60)] + [(None, None), (7, ""), (7, "")]
    found = packing.pack_documents(documents(spark, rows), 64, _path("word_bpe_49k.json")).collect()
    lengths = sorted(len(x) // 4 + 1 for x in _expected("word_bpe_49k.json", [t for _, t in rows]))
    of, sequences = defaultdict(int), defaultdict(list)
    for r in found:
        sequences[r.sequence_id].append((r.offset, r.length))
        of[r.doc_id] += r.length
    assert sum(of.values()) == sum(lengths) and of[None] == 1
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))] and sum(n for _, n in parts) <= 64
    assert len(sequences) <= -(-sum(lengths) // 64) + 1


def test_two_pieces_replace_the_smallest():
    # 6 and 3 leave a gap of 1; 2 and 2 fill it in place of the 3.
    assert [sorted([6, 3, 2, 2][i] for i in held) for held in packing.pack_lengths([6, 3, 2, 2], 10)] == [[2, 2, 6], [3]]
