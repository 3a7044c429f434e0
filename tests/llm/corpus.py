"""Small invented texts for the corpus tests, odd rows included."""

import random

import pytest

DOCS = "doc_id long, text string, family string, size int, place int"


def prose(rng: random.Random, words: int) -> list[str]:
    """Invented words, not taken from any real text."""
    parts = ["ba", "lo", "mi", "né", "tur", "ska", "ve", "on", "dri", "ü"]
    return ["".join(rng.choice(parts) for _ in range(rng.randrange(1, 5))) for _ in range(words)]


def documents() -> list[tuple]:
    """Texts with copies, near copies, shared passages, repetition and odd rows; the
    extra columns have names that the operators use themselves."""
    rng = random.Random(5)
    texts: list[str | None] = [None, "", " ", "\n\n", "one", "two words", "Two Words", "!!! ??? 12", "日本語 テキスト", "a\0b  c\t\r\n d "]
    passage = prose(rng, 70)
    for k in range(40):
        words = prose(rng, rng.randrange(60, 400))
        texts.append(" ".join(words))
        if k % 4 == 0:
            near = words.copy()
            near[len(near) // 2] = "changed"
            texts += [" ".join(near), "\n".join(words).upper().lower(), " ".join(words)]
        if k % 5 == 0:
            at = rng.randrange(len(words))
            texts.append(" ".join(prose(rng, 80) + passage + words[at:at + 30]))
        if k % 10 == 0:
            texts.append(" ".join(words[:20] * 12) + "\nsame line here\nsame line here")
    texts.append(" ".join(prose(rng, 30_000)))
    return [(i * 3 + 1, t, "x", 1, 2) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(documents(), DOCS).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)
