"""Small tables that the tests build; all texts are made up."""

from __future__ import annotations

import random

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, bucket string, label int, part int"


def words(seed: int, count: int, vocabulary: int = 400) -> list[str]:
    pick = random.Random(seed)
    return [f"w{pick.randrange(vocabulary)}" for _ in range(count)]


def odd_texts() -> list[str | None]:
    """Null, empty and blank texts, one word, other scripts, signs and a very long text."""
    return [
        None, "", "  \t\n", "word", "Word", "İstanbul ÉCOLE école", "日本語 です。 abc", "a\u00a0b \u3000 c\x85d",
        "$$$ %%% ***", "12 34", "don't it's 'll", "x" * 5000, " ".join(words(5, 30_000)), "word",
    ]


def documents(spark, texts, first: int = 0):
    """Documents with these texts, and extra columns whose names the operators use themselves."""
    rows = [(first + i, t, None, "made", None, "b", 1, 2) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS)
