"""Token ids of whole texts, made from the distinct words a worker meets.

Byte-pair encoders with a word split never merge across a space that stands
before a word, so a text's ids are those of its words one after the other.
Arrow splits the texts and numbers their distinct words; each of these is encoded
once and remembered as bytes (little-endian unsigned 32-bit ids).  A text in which
three white-space characters meet, or two at its end, is encoded as it is.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Characters of remembered words; beyond them a worker forgets those it hasn't met since it last did so.
REMEMBERED_CHARACTERS = 4_000_000
#: Bytes of text that are split together; a longer text is by itself.
BYTES_AT_ONCE = 12_000_000
#: Words that go through the tokenizer in one string, and what stands after each of them.
_JOINED = 16
_MARK = " \x01"
#: Strings that the tokenizer gets in one call.
_ENCODED_AT_ONCE = 256

#: White space whose splitting depends on more than its next neighbour.
_SPACE = r"[\s\v\x1c-\x1f\x{85}\p{Z}]"
_LONG_GAP = rf"{_SPACE}{_SPACE}(?:{_SPACE}|\z)"

#: Letters in every version of Unicode, and signs that neither join a letter nor begin an ending such as 's.
_LETTERS = "A-Za-zÀ-ÖØ-öø-ʯΑ-ΡΣ-ώЀ-ҁҊ-ԓ"
_SIGNS = r"\n!-&(-@\[-`{-~"
#: Words that stay whole: they have other characters, or line breaks that may join white space beside them.
_WHOLE_WORD = rf"[^{_LETTERS}{_SIGNS}]|\n\n|\A\n"

_EMPTY, _BLANK = (pa.scalar(x, pa.large_string()) for x in ("", " "))


def _stretches(ids: pa.LargeBinaryArray, first: np.ndarray) -> pa.LargeBinaryArray:
    """Neighbouring values as one: each stretch goes from one place in ``first`` to the next."""
    ends = np.append(0, np.cumsum(pc.binary_length(ids))).astype(np.int64)[first]
    return pa.Array.from_buffers(pa.large_binary(), len(first) - 1, [None, pa.py_buffer(ends), ids.buffers()[2] or pa.py_buffer(b"")])


class WordwiseEncoder:
    """Encodes texts with ``encode``, a function from a list of strings to the bytes of their ids.

    Where a vocabulary never merges letters with the signs beside them, these can be encoded and
    remembered apart: in all words but those that match ``whole_word``.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]], texts_at_once: int = 10_000, whole_word: str | None = None):
        self.encode = encode
        self.texts_at_once = texts_at_once
        self.whole_word = whole_word
        # Remembered words with their ids, whether each was met since words were last forgotten, and the characters of those.
        self.known = pa.array([], pa.large_string())
        self.ids = pa.array([], pa.large_binary())
        self.met = np.zeros(0, bool)
        self.held = 0

    def __call__(self, texts: Sequence[str | None] | pa.Array) -> list[bytes]:
        """The ids of each text; a null text has none."""
        return list(self.each(texts))

    def each(self, texts: Sequence[str | None] | pa.Array, bytes_at_once: int | None = None) -> Iterator[bytes]:
        """The same one after the other, with those of ``texts_at_once`` texts or ``bytes_at_once`` (else ``BYTES_AT_ONCE``) in memory."""
        column = texts.cast(pa.large_string()) if isinstance(texts, pa.Array) else pa.array(texts, pa.large_string())
        column = column.fill_null("")
        ends = np.cumsum(pc.binary_length(column).to_numpy())
        low = 0
        while low < len(column):
            fitting = np.searchsorted(ends, (ends[low - 1] if low else 0) + (bytes_at_once or BYTES_AT_ONCE), "right")
            high = min(max(int(fitting), low + 1), low + self.texts_at_once)
            yield from self._encode(column[low:high])
            low = high

    def _encode(self, column: pa.LargeStringArray) -> list[bytes]:
        whole = pc.match_substring_regex(column, _LONG_GAP)
        split = pc.split_pattern(pc.if_else(whole, "", column), " ")
        first = split.offsets.to_numpy()
        heads = pc.if_else(whole, column, split.values.take(split.offsets[:-1])).to_pylist()
        later = np.ones(len(split.values), bool)
        later[first[:-1]] = False
        tails = split.values.filter(pa.array(later)).dictionary_encode()
        del split, later  # several times the size of the texts
        found, words = self._encode_words(heads, tails.dictionary)
        joined = _stretches(words.take(tails.indices), first - np.arange(len(first)))
        return [head + tail for head, tail in zip(found, joined.to_pylist(), strict=True)]

    def _encode_words(self, heads: list[str], words: pa.LargeStringArray) -> tuple[list[bytes], pa.LargeBinaryArray]:
        """The ids of each head, and of each word with a space before it."""
        if self.whole_word is None:
            return self._look_up(heads, pc.binary_join_element_wise(_EMPTY, words, _BLANK))
        apart = pc.utf8_trim(pc.replace_substring_regex(words, f"[{_SIGNS}]+", r" \0 "), " ")
        split = pc.split_pattern(pc.if_else(pc.match_substring_regex(words, self.whole_word), words, apart), " ")
        first = split.offsets.to_numpy()
        space = np.zeros(len(split.values), np.int8)
        space[first[:-1]] = 1
        parts = pc.binary_join_element_wise(pa.array(["", " "], pa.large_string()).take(pa.array(space)), split.values, _EMPTY).dictionary_encode()
        found, ids = self._look_up(heads, parts.dictionary)
        return found, _stretches(ids.take(parts.indices), first)

    def _look_up(self, heads: list[str], strings: pa.LargeStringArray) -> tuple[list[bytes], pa.LargeBinaryArray]:
        """The ids of each head, and of distinct strings, which are remembered."""
        if self.held > REMEMBERED_CHARACTERS:
            kept = pa.array(self.met)
            self.known, self.ids = self.known.filter(kept), self.ids.filter(kept)
            self.met, self.held = np.zeros(len(self.known), bool), 0
        place = pc.index_in(strings, value_set=self.known)
        new = strings.filter(place.is_null())
        found = self.encode(heads + new.to_pylist())
        at = place.fill_null(-1).to_numpy().astype(np.int64)
        at[at < 0] = np.arange(len(self.known), len(self.known) + len(new))
        self.known = pa.concat_arrays([self.known, new])
        self.ids = pa.concat_arrays([self.ids, pa.array(found[len(heads) :], pa.large_binary())])
        self.met = np.append(self.met, np.zeros(len(new), bool))
        self.held += pc.sum(pc.utf8_length(strings.filter(pa.array(~self.met[at])))).as_py() or 0
        self.met[at] = True
        return found[: len(heads)], self.ids.take(pa.array(at))


@lru_cache(maxsize=4)
def library_encoder(path: str) -> WordwiseEncoder:
    """The encoder of a ``tokenizers`` file, without added special tokens; kept by each worker."""
    from tokenizers import Tokenizer
    from tokenizers.pre_tokenizers import CharDelimiterSplit

    # Spark runs a task on every core already; more threads in each only wait for one another.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def ids_of(strings: list[str], by: Tokenizer = tokenizer) -> list[array]:
        # What the tokenizer returns takes many times the bytes of the ids, so only these are kept.
        parts = (strings[low : low + _ENCODED_AT_ONCE] for low in range(0, len(strings), _ENCODED_AT_ONCE))
        return [array("I", e.ids) for part in parts for e in by.encode_batch_fast(part, add_special_tokens=False)]

    def ids_between(words: list[str], mark: str, by: Tokenizer = tokenizer) -> list[bytes] | None:
        """The ids of words, many of them in one string; None if the ids don't show where each word ends."""
        [between] = ids_of([mark], by)
        data = b"".join(ids_of([mark.join([*words[low : low + _JOINED], ""]) for low in range(0, len(words), _JOINED)], by))
        ends = np.flatnonzero(np.frombuffer(data, "<u4") == between[-1]) + 1 if between else []
        if len(ends) != len(words):
            return None
        begins = [0, *(4 * ends[:-1]).tolist()]
        return [data[low:high] for low, high in zip(begins, (4 * (ends - len(between))).tolist(), strict=True)]

    splitter = tokenizer.pre_tokenizer
    added = [token.content for token in tokenizer.get_added_tokens_decoder().values()]

    def pieces(text: str) -> list[str]:
        return [part for part, _ in splitter.pre_tokenize_str(text)] if splitter else []

    # Where the model gets English letters as they are, behind a sign for the space, splitting at spaces does for them.
    lead = pieces(" a")[0][:-1] if pieces(" a") else ""
    simple = None
    if tokenizer.normalizer is None and pieces("aB abCd ABcd") == ["aB", f"{lead}abCd", f"{lead}ABcd"] and all(re.search("[^A-Za-z ]", x) for x in added):
        simple = Tokenizer(tokenizer.model)
        simple.pre_tokenizer = CharDelimiterSplit(" ")
        simple_mark = f" {pieces(_MARK[-1])[0]} "

    def encode_alone(strings: list[str]) -> list[bytes]:
        return [ids.tobytes() for ids in ids_of(strings)]

    def encode_simple(words: list[str]) -> list[bytes]:
        """The ids of English letters, with or without a space before them."""
        return ids_between([word.replace(" ", lead) for word in words], simple_mark, simple) or encode_words(words)

    def encode_words(words: list[str]) -> list[bytes]:
        """The ids of strings that start with a space or letter."""
        # A control character after a space is a word of its own, so its id shows where the word before it ends.
        return ids_between(words, _MARK) or encode_alone(words)

    def encode(strings: list[str]) -> list[bytes]:
        found: list[bytes] = [b""] * len(strings)
        groups: dict[Callable[[list[str]], list[bytes]], list[int]] = {encode_simple: [], encode_words: [], encode_alone: []}
        for i, s in enumerate(strings):
            if simple and s.isascii() and (s.isalpha() or s[:1] == " " and s[1:].isalpha()):
                groups[encode_simple].append(i)
            elif (s[:1] == " " or s[:1].isalpha()) and _MARK[-1] not in s:
                groups[encode_words].append(i)
            elif s:  # a sign would join the mark before it
                groups[encode_alone].append(i)
        for way, places in groups.items():
            if not places:
                continue
            for i, ids in zip(places, way([strings[i] for i in places]), strict=True):
                found[i] = ids
        return found

    apart = pieces("ab,cd") == ["ab", ",", "cd"]
    return WordwiseEncoder(encode, whole_word="|".join([_WHOLE_WORD, *map(re.escape, added)]) if apart else None)
