"""Small documents made up for the tests, odd ones included, and plain versions of the text rules."""

from __future__ import annotations

import random
import re

WORD = r"[^\x20\x09-\x0D]+"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, lang string, source string, n_words string, lost_lines int"


def words(text: str | None) -> list[str]:
    return re.findall(WORD, text or "")


def documents(n: int = 120, seed: int = 1) -> list[tuple]:
    """Invented prose with copies, near copies, shared lines and passages, and rows that are null or empty.

    Two columns have names that operators add or use themselves.
    """
    r = random.Random(seed)
    vocabulary = ["".join(r.choice("abcdefghijklmnoprstuvé") for _ in range(r.randint(2, 8))) for _ in range(400)]
    prose = lambda k: " ".join(r.choice(vocabulary) for _ in range(k))
    passage, line = prose(45), "  A line that MANY texts share \t"
    texts: list[str | None] = []
    for i in range(n):
        text = prose(r.choice([3, 30, 120, 400]))
        if i % 7 == 1:
            text = f"{text}\n{line}\n{prose(8)}"
        if i % 9 == 2:
            text = f"{text} {passage}\n{prose(5)}"
        if i % 11 == 3 and texts[-1]:
            text = texts[-1]
        if i % 13 == 4 and texts[-1]:
            near = texts[-1].split(" ")
            near[len(near) // 2] = "changed"
            text = " ".join(near)
        texts.append(text)
    texts += [None, "", " \n\t ", "a", "a a a", "a " * 60, "\n\n", prose(20000), "x" * 70000, line, line.upper()]
    return [(i * 3, t, None if i % 10 == 0 else "fr" if i % 2 else "en", None if i % 17 == 0 else f"s{i % 4}", "clash", i) for i, t in enumerate(texts)]
