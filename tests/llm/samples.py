"""Small tables for the tests. All texts and personal data here are made up."""

from __future__ import annotations

import random

ODD_TEXTS = [None, "", " \t\n", "a", "same same same", "é́ 中文 \U0001f600", "12345 67890", "x" * 5000, "no end " * 3000]


def passages(seed: int, rows: int = 120, words: int = 60) -> list[tuple[int, str]]:
    """Texts that share passages, repeat words and repeat lines."""
    pick, pool, out = random.Random(seed), [], []
    vocabulary = [f"w{k}" for k in range(words)]
    for doc in range(rows):
        text: list[str] = []
        while len(text) < pick.choice([5, 60, 200]):
            kind = pick.random()
            if kind < 0.3 and pool:
                source = pick.choice(pool)
                start = pick.randrange(len(source))
                text += source[start:start + pick.randint(20, 90)]
            elif kind < 0.45:
                text += [pick.choice(vocabulary)] * pick.randint(1, 120)
            elif kind < 0.55:
                text += [pick.choice(vocabulary) for _ in range(pick.randint(2, 12))] * pick.randint(2, 12)
            else:
                text += [pick.choice(vocabulary) for _ in range(pick.randint(1, 80))]
        pool.append(text)
        out.append((doc, " ".join(text)))
    return out


def odd_documents(spark, more: list[tuple[int | None, str | None]] = ()):
    """Null and odd texts, a repeated row, a repeated id, a row without id, and columns whose names
    the operators use themselves."""
    rows = [*enumerate(ODD_TEXTS), (3, "a"), (4, "another text of id four"), (None, "a text without id"), *more]
    return spark.createDataFrame([(i, t, "own", 1.5) for i, t in rows], "doc_id long, text string, id string, row double")


def empty_documents(spark):
    return spark.createDataFrame([], "doc_id long, text string, lang string")
