"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  A run of three symbols
(letters, or the gap between words) becomes one vector by binding: the first
letter's vector is rotated by two places, the second's by one, and the three
are multiplied.  The vectors of all runs of a text, added up, are its profile;
the profiles of all texts of a language, added up, are the language's
prototype.  A text has the language whose prototype makes the smallest angle
with its profile.

Defined results: a null text or one without a letter is ``und`` with score 0;
of equally near languages the first by name wins; rows with a null label or
text teach nothing; without any labelled text every text is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundbars.llm.arrays import mix

DIMENSIONS = 1024
UNDETERMINED = "und"

#: Symbols whose runs are counted at once; longer texts are counted piece by piece.
_PIECE = 500_000
#: Distinct runs whose vectors are held at once.
_RUNS = 4096
#: Texts whose profiles are held at once when their languages are told.
_TEXTS = 1024


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)


def _symbol_vectors(symbols: np.ndarray) -> np.ndarray:
    """The random +1/-1 vector of each symbol, the same on every machine."""
    words = mix(symbols.astype(np.uint64)[:, None] * np.uint64(DIMENSIONS) + np.arange(1, DIMENSIONS // 64 + 1, dtype=np.uint64))
    bits = np.unpackbits(mix(words).view(np.uint8), axis=1)
    return bits.astype(np.float32) * 2 - 1


def _symbols(text: str) -> np.ndarray:
    """Code points of the lower-cased letters, with one 0 for each gap, also at both ends."""
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    points = np.where(_letters()[points], points, 0)
    return points[(points != 0) | np.append(True, points[:-1] != 0)]


def _add_runs(profiles: np.ndarray, symbols: list[np.ndarray], owners: list[int]) -> None:
    """Add the vectors of all runs in ``symbols`` to the profiles of their owners."""
    import pandas as pd

    codes = np.concatenate([(s[:-2].astype(np.uint64) << np.uint64(42)) | (s[1:-1].astype(np.uint64) << np.uint64(21)) | s[2:] for s in symbols])
    rows, row = np.unique(owners, return_inverse=True)
    row = np.repeat(row, [len(s) - 2 for s in symbols])
    which, runs = pd.factorize(codes)
    for low in range(0, len(runs), _RUNS):
        part = runs[low : low + _RUNS]
        here = slice(None) if len(part) == len(runs) else (which >= low) & (which < low + len(part))
        counts = np.bincount(row[here] * len(part) + which[here] - low, minlength=len(rows) * len(part))
        used, at = np.unique(np.stack([part >> np.uint64(42), (part >> np.uint64(21)) & np.uint64(0x1FFFFF), part & np.uint64(0x1FFFFF)]), return_inverse=True)
        first, second, third = at.reshape(3, -1)
        vectors = _symbol_vectors(used)
        bound = np.roll(vectors, 2, axis=1)[first]
        bound *= np.roll(vectors, 1, axis=1)[second]
        bound *= vectors[third]
        profiles[rows] += counts.reshape(len(rows), len(part)).astype(np.float32) @ bound


def text_profiles(texts: Iterable[str | None], owners: Iterable[int], n: int) -> np.ndarray:
    """Bundled profiles of ``n`` owners; each text adds to its owner's."""
    profiles = np.zeros((n, DIMENSIONS), dtype=np.float64)
    symbols: list[np.ndarray] = []
    held: list[int] = []
    size = 0
    for text, owner in zip(texts, owners, strict=True):
        for low in range(0, len(text or ""), _PIECE):
            # The next piece starts two characters early, so no run within a word is lost.
            piece = _symbols(text[max(0, low - 2) : low + _PIECE])
            if len(piece) < 3:
                continue
            symbols.append(piece)
            held.append(owner)
            size += len(piece)
            if size >= _PIECE or len(held) >= 256 <= len(set(held)):
                _add_runs(profiles, symbols, held)
                symbols, held, size = [], [], 0
    if symbols:
        _add_runs(profiles, symbols, held)
    return profiles


@dataclass(frozen=True)
class LanguageProfiles:
    """Prototype directions, one row of unit length per language, in order of name."""

    languages: tuple[str, ...]
    prototypes: np.ndarray


def learn_languages(labelled: DataFrame, text: str = "text", language: str = "lang", max_languages: int = 1000) -> LanguageProfiles:
    """Prototypes of all languages in ``labelled``, from every row with a text and a label.

    Tasks bundle their texts first, so one vector per task and language is
    shuffled.  The prototypes come to the driver: more than ``max_languages``
    distinct labels are an error.
    """

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, np.ndarray] = {}
        for batch in batches:
            labels = batch.column(1).to_pylist()
            names = sorted(set(labels))
            place = {name: i for i, name in enumerate(names)}
            profiles = text_profiles(batch.column(0).to_pylist(), [place[x] for x in labels], len(names))
            for name, profile in zip(names, profiles, strict=True):
                found[name] = found.get(name, 0) + profile
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(list(found)), pa.array([list(v) for v in found.values()], pa.list_(pa.float64()))], ["language", "profile"])

    rows = labelled.select(F.col(text).alias("text"), F.col(language).alias("language")).where("text is not null and language is not null")
    parts = rows.mapInArrow(bundle, "language string, profile array<double>").select("language", F.posexplode("profile").alias("place", "value"))
    sums = parts.groupBy("language", "place").agg(F.sum("value").alias("value"))
    whole = sums.groupBy("language").agg(F.array_sort(F.collect_list(F.struct("place", "value"))).getField("value").alias("profile"))
    found = sorted((r.language, np.array(r.profile)) for r in whole.limit(max_languages + 1).collect())
    if len(found) > max_languages:
        raise ValueError(f"more than {max_languages} languages are labelled")
    found = [(name, v / length) for name, v in found if (length := np.linalg.norm(v))]
    return LanguageProfiles(tuple(name for name, _ in found), np.array([v for _, v in found]).reshape(-1, DIMENSIONS))


def tell_languages(texts: pa.Array, known: LanguageProfiles) -> tuple[list[str], np.ndarray]:
    """The language of each text, and its score."""
    names = np.array([*known.languages, UNDETERMINED], dtype=object)
    found: list[str] = []
    scores = np.zeros(len(texts))
    for low in range(0, len(texts), _TEXTS):
        part = texts[low : low + _TEXTS].to_pylist()
        profiles = text_profiles(part, range(len(part)), len(part))
        length = np.linalg.norm(profiles, axis=1)
        told = (length > 0) & bool(known.languages)
        cosines = np.zeros((len(part), len(names)))
        cosines[told, :-1] = profiles[told] @ known.prototypes.T / length[told, None]
        best = np.where(told, cosines[:, :-1].argmax(axis=1) if known.languages else 0, len(names) - 1)
        found += names[best].tolist()
        scores[low : low + _TEXTS] = np.clip(cosines[np.arange(len(part)), best], 0.0, 1.0)
    return found, scores


def identify_languages(documents: DataFrame, known: LanguageProfiles, text: str = "text") -> DataFrame:
    """Every row as struct ``row``, with ``lang_pred`` and ``score`` (the cosine, 0 to 1)."""
    rows = documents.select(F.struct("*").alias("row"), F.col(text).alias("text"))

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, scores = tell_languages(batch.column(1), known)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.string()), pa.array(scores)], ["row", "lang_pred", "score"])

    schema = T.StructType([rows.schema["row"], T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    return rows.mapInArrow(identify, schema)
