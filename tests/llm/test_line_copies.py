"""Removal of repeated lines against a comparison of all pairs of lines, on made-up texts."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from tarmac.llm.repeated_lines import MIN_MARKS, MIN_NEAR_WORDS, remove_repeated_lines


def _near(a: list[str], b: list[str]) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def _plain(texts):
    earlier: list[list[str]] = []
    for text in texts:
        if text is None:
            yield None, 0, 0
            continue
        lines, kept = text.split("\n"), []
        for line in lines:
            words = line.split()
            if not re.search(r"[^\W_]", line) and len(words or [""]) < MIN_MARKS:
                kept.append(line)
                continue
            long = [w for w in earlier if min(len(w), len(words)) >= MIN_NEAR_WORDS - 1]
            if words not in earlier and not any(_near(words, w) for w in long):
                kept.append(line)
            earlier.append(words)
        yield "\n".join(kept), len(lines), len(lines) - len(kept)


def test_lines_match_a_comparison_of_all_pairs(spark):
    draw = random.Random(2)
    bases = [[draw.choice("abcdefgh") for _ in range(n)] for n in (3, 7, 8, 9, 12, 13)]

    def line() -> str:
        words = list(draw.choice(bases))
        for _ in range(draw.randrange(3)):
            at = draw.randrange(len(words))
            words[at : at + draw.randrange(2)] = draw.choice([[], [draw.choice("abcxyz")]])
        return draw.choice([" ", "  "]).join(words)

    texts = ["\n".join(line() for _ in range(draw.randrange(1, 7))) for _ in range(70)]
    texts += [None, "", "}", "\n\n", "- - - - -", "- - - - -", "word " * 3000, "word " * 3001]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("line", F.lit(1))
    found = {r.doc_id: (r.text, r.n_lines, r.n_removed) for r in remove_repeated_lines(docs).collect()}
    wanted = dict(enumerate(_plain(texts)))
    assert {i: (w, found[i]) for i, w in wanted.items() if found[i] != w} == {}

