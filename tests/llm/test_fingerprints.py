"""Fingerprints and neighbours against plain versions, on small made-up documents."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

from tarmac.llm import neighbours
from tarmac.llm.fingerprints import fingerprint, fit_lexicon, likeness
from tarmac.llm.neighbours import before, in_runs


def _plain_fingerprint(text, subsets):
    found = defaultdict(set)
    for word in set(re.findall(r"[^\W_]+", (text or "").lower())):
        term = xxhash.xxh64(word.encode(), seed=42).intdigest()
        if term in subsets:
            found[subsets[term]].add(word)
    return found


def test_likeness_is_the_share_of_equal_subsets(spark):
    words, rng = [f"w{i}" for i in range(600)], random.Random(3)
    texts = [" ".join(rng.choices(words, k=k)) for k in (1, 5, 40, 40, 300, 2000)]
    texts += [texts[3] + " extra", texts[3].upper(), "", None, "!? --", "only0 here0"]
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    lexicon = fit_lexicon(docs, 0.0, 0.5)
    subsets = {row.term % 2**64: row.subset for row in lexicon.collect()}
    plain = [_plain_fingerprint(text, subsets) for text in texts]
    prints = fingerprint(docs, lexicon, ["id"])
    pairs = prints.toDF("a", "fa").crossJoin(prints.toDF("b", "fb"))
    rows = pairs.select("a", "b", likeness(F.col("fa"), F.col("fb")).alias("near"), (F.col("fa") == F.col("fb")).alias("same")).collect()
    assert len(rows) == len(texts) ** 2
    for a, b, near, same in rows:
        used = plain[a].keys() | plain[b].keys()
        share = sum(plain[a].get(s) == plain[b].get(s) for s in used) / len(used) if used else 0.0
        assert near == pytest.approx(1.0 if same else share)
    equal = {(a, b) for a, b, _, same in rows if same and a < b}
    assert equal == {(3, 7), (8, 9), (8, 10), (9, 10)}


@pytest.mark.parametrize("run_rows", [1, 3, 64])
def test_every_row_meets_the_one_before_it(spark, monkeypatch, run_rows):
    monkeypatch.setattr(neighbours, "RUN_ROWS", run_rows)
    monkeypatch.setattr(neighbours, "_BLOCK", 4)
    # Far-off, repeated and missing ids.
    ids = [None, None, -(2**62), 2**60 + 1, 2**60 + 2, 7, 7, 7, *range(20, 60)]
    rows = [(i, f"t{n:02}", "clash") for n, i in enumerate(ids)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, at string").repartition(5)
    found = in_runs(docs).withColumn("last", before(F.col("text"))).where("not is_head").collect()
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    expected = {row[1]: ordered[i - 1][1] for i, row in enumerate(ordered)}
    assert {r.text: r["last"] for r in found} == expected and len(found) == len(rows)
    if run_rows == 1:
        assert len({r.run for r in found}) > 20


def test_neighbours_of_few_rows(spark):
    docs = spark.createDataFrame([(5, "only")], "doc_id long, text string")
    assert [r["last"] for r in in_runs(docs).withColumn("last", before(F.col("text"))).where("not is_head").collect()] == ["only"]
    assert in_runs(docs.where("false")).count() == 0
    nameless = docs.selectExpr("cast(null as bigint) as doc_id", "text")
    assert [r["last"] for r in in_runs(nameless).withColumn("last", before(F.col("text"))).collect()] == [None]
