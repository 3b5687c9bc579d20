"""Small document tables for the tests; all texts are made up."""

import random

WORDS = {
    "en": "the of and to in that is was with for river stone house water light over under small great yellow".split(),
    "de": "der die und nicht von zu das mit sich auf haus wasser licht über unter klein gross gelb strasse zwischen".split(),
}
ODD_TEXTS = [None, "", "   \n\t ", "one", "two words", "été \U0001f600 123 !?", "a\x00b \x1c c", "x" * 5000]


def prose(seed: int, n: int, lang: str = "en") -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS[lang]) + rng.choice(["", "", "s", "er", "ing", str(rng.randint(0, 99))]) for _ in range(n))


def documents(spark, rows):
    """Rows (doc_id, text) or (doc_id, text, lang), with extra columns whose names clash with results."""
    rows = [(*r, None)[:3] for r in rows]
    return spark.createDataFrame([(i, t, lang, 7, "x") for i, t, lang in rows], "doc_id bigint, text string, lang string, score int, row string")
