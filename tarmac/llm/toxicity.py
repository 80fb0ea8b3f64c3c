"""Toxicity scores from the nearest labelled examples, with the evidence for each score.

Texts are compared by TF-IDF cosine over terms that mark toxic examples: words, and the first
letters of longer words for inflected languages.  Other words count neither in the cosine nor in
the length of a text, as texts on the same subject would come before toxic ones.  The nearest
examples are found exactly,
through an inverted index that keeps the largest weight of every term in every block of
examples: blocks whose bound cannot reach the nearest ones found so far are never opened.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Container, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.batches import in_small_batches

#: Labelled documents that the examples are drawn from, at most; chosen by a hash of their id.
MAX_EXAMPLES = 20_000
#: A term marks toxic texts if it is in so many times as many of them as of the others, and in
#: so many standard deviations (and ``MARGIN`` texts) more than chance would put there.
MIN_LIFT, DEVIATIONS, MARGIN = 20.0, 4, 3
#: Terms of the model, the most telling first.
MAX_TERMS = 5_000
NEIGHBOURS = 15
BLOCK = 64
_PREFIX = 5
#: Weight of the average label beside those of the neighbours.
_PRIOR_WEIGHT = 0.5

_words = re.compile(r"\w+").findall


def text_terms(text: str | None) -> Counter:
    """Terms of a text with their counts."""
    counts = Counter(_words((text or "").lower()))
    starts: Counter = Counter()
    for word, n in counts.items():
        if len(word) > _PREFIX:
            starts[word[:_PREFIX] + "*"] += n
    return counts + starts


def known_terms(text: str | None, model: Container[str]) -> dict[str, int]:
    """Terms of a model in a text, with counts; a word's start counts only if the word is unknown."""
    found: dict[str, int] = {}
    for word, n in Counter(_words((text or "").lower())).items():
        if word not in model:
            word = word[:_PREFIX] + "*"
            if word not in model:
                continue
        found[word] = found.get(word, 0) + n
    return found


class ExampleIndex:
    """Labelled examples with exact search for the nearest by cosine."""

    def __init__(self, idf: dict[str, float], examples: list[tuple[int, float, dict[str, int]]]) -> None:
        self.idf = idf
        self.column = {term: i for i, term in enumerate(idf)}
        self.weights = np.array(list(idf.values()), np.float64)
        vectors = [(doc_id, label, *self.vector(terms)) for doc_id, label, terms in examples]
        silent = [label for _, label, columns, _ in vectors if not len(columns)]
        self.rate = sum(label for _, label, *_ in vectors) / max(1, len(vectors))
        #: Score of a text without any term of the model.
        self.silent_score = (sum(silent) + self.rate) / (len(silent) + 1)
        # Examples with the same strongest term lie together, which keeps block bounds tight.
        vectors = sorted((v for v in vectors if len(v[2])), key=lambda v: (v[2][np.argmax(v[3])], v[0]))
        self.ids = np.array([v[0] for v in vectors], np.int64)
        self.labels = np.array([v[1] for v in vectors], np.float64)
        self.starts = np.concatenate([[0], np.cumsum([len(v[2]) for v in vectors])]).astype(np.int64)
        self.columns = np.concatenate([v[2] for v in vectors]) if vectors else np.empty(0, np.int64)
        self.values = np.concatenate([v[3] for v in vectors]) if vectors else np.empty(0)
        blocks = np.repeat(np.arange(len(vectors)) // BLOCK, np.diff(self.starts))
        self.blocks = -(-len(vectors) // BLOCK)
        largest: dict[tuple[int, int], float] = {}
        for column, block, value in zip(self.columns.tolist(), blocks.tolist(), self.values.tolist(), strict=True):
            largest[column, block] = max(value, largest.get((column, block), 0.0))
        self.postings: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for column in {c for c, _ in largest}:
            self.postings[column] = (np.empty(0, np.int64), np.empty(0))
        by_column: dict[int, list[tuple[int, float]]] = {c: [] for c in self.postings}
        for (column, block), value in largest.items():
            by_column[column].append((block, value))
        for column, found in by_column.items():
            self.postings[column] = (np.array([b for b, _ in found]), np.array([v for _, v in found]))

    def vector(self, terms: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
        """Columns and normalised weights of the model's terms in a text."""
        known = sorted((self.column[t], n) for t, n in terms.items())
        columns = np.array([c for c, _ in known], np.int64)
        values = (1 + np.log([n for _, n in known])) * self.weights[columns] if known else np.empty(0)
        return columns, values / (np.sqrt((values**2).sum()) or 1.0)

    def nearest(self, columns: np.ndarray, values: np.ndarray, k: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` examples of the highest positive cosine: places and cosines."""
        bounds = np.zeros(self.blocks)
        for column, value in zip(columns.tolist(), values, strict=True):
            if column in self.postings:
                blocks, largest = self.postings[column]
                bounds[blocks] += value * largest
        query = np.zeros(len(self.weights))
        query[columns] = values
        places, cosines = np.empty(0, np.int64), np.empty(0)
        for block in np.argsort(-bounds, kind="stable"):
            if bounds[block] <= 0 or (len(cosines) == k and bounds[block] < cosines[-1]):
                break
            first, last = block * BLOCK, min((block + 1) * BLOCK, len(self.ids))
            start = self.starts[first:last]
            own = slice(start[0], self.starts[last])
            scores = np.add.reduceat(self.values[own] * query[self.columns[own]], start - start[0])
            places = np.concatenate([places, np.arange(first, last)])
            cosines = np.concatenate([cosines, scores])
            best = np.lexsort((places, -cosines))[:k]
            places, cosines = places[best], cosines[best]
        return places[cosines > 0], cosines[cosines > 0]

    def score(self, text: str | None) -> tuple[float, list[int], list[str]]:
        """Toxicity of a text, the ids of its nearest examples, and the terms that led there."""
        terms = known_terms(text, self.column)
        places, cosines = self.nearest(*self.vector(terms)) if terms else ((), ())
        if not len(places):
            return self.silent_score, [], []
        votes = float((cosines * self.labels[places]).sum()) + _PRIOR_WEIGHT * self.rate
        return votes / (float(cosines.sum()) + _PRIOR_WEIGHT), self.ids[places].tolist(), sorted(terms)


def fit_examples(docs: DataFrame, labels: DataFrame) -> ExampleIndex:
    """Learn from labelled documents: ``labels`` has ``doc_id`` and ``toxic`` (0 or 1).

    At most about ``MAX_EXAMPLES`` labelled documents are used; how common each term is, is
    counted over all documents.  Rows with a NULL id or label are ignored.
    """
    known = labels.select("doc_id", F.col("toxic").cast("double").alias("toxic")).dropna()
    share = MAX_EXAMPLES / max(MAX_EXAMPLES, known.count())
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    # Bounded by MAX_EXAMPLES, so the texts stay where they are.
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "toxic", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[bool, Counter] = {True: Counter(), False: Counter()}
        for batch in batches:
            for toxic, text in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                found[toxic > 0.5].update(text_terms(text).keys())
                found[toxic > 0.5][""] += 1
        rows = [(term, found[True][term], found[False][term]) for term in {"", *found[True], *found[False]}]
        columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.string(), pa.int64(), pa.int64()), strict=True)]
        yield pa.RecordBatch.from_arrays(columns, ["term", "toxic", "other"])

    counts = texts.mapInArrow(count, "term string, toxic bigint, other bigint").groupBy("term")
    counts = counts.agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    totals = counts.where("term = ''").first() or {"toxic": 0, "other": 0}
    odds = F.col("toxic") / max(1, totals["toxic"]) / ((F.col("other") + 0.5) / (totals["other"] + 1))
    chance = (F.col("toxic") + F.col("other")) * totals["toxic"] / max(1, totals["toxic"] + totals["other"])
    above = F.col("toxic") > chance + DEVIATIONS * F.sqrt(chance) + MARGIN
    telling = counts.where((F.col("term") != "") & (odds >= MIN_LIFT) & above)
    rows = telling.orderBy(F.desc(F.col("toxic") * F.log(odds)), "term").limit(MAX_TERMS).collect()
    terms = frozenset(row.term for row in rows)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                found.update(known_terms(text, terms).keys())
                found[""] += 1
        yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["term", "n"])

    everywhere = docs.select("text").mapInArrow(spread, "term string, n bigint").groupBy("term").agg(F.sum("n").alias("n"))
    spreads = {row.term: row.n for row in everywhere.collect()}
    total = spreads.pop("", 0)
    idf = {term: float(np.log(1 + total / n)) for term, n in sorted(spreads.items())}

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [known_terms(text, idf) for text in batch.column(2).to_pylist()]
            names, counts = [list(f) for f in found], [list(f.values()) for f in found]
            arrays = [batch.column(0), batch.column(1), pa.array(names, pa.list_(pa.string())), pa.array(counts, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "toxic", "terms", "counts"])

    examples = texts.withColumn("doc_id", F.col("doc_id").cast("bigint")).mapInArrow(
        describe, "doc_id bigint, toxic double, terms array<string>, counts array<bigint>"
    )
    return ExampleIndex(idf, [(r.doc_id, r.toxic, dict(zip(r.terms, r.counts, strict=True))) for r in examples.collect()])


def score_documents(docs: DataFrame, index: ExampleIndex) -> DataFrame:
    """Toxicity of every document: ``doc_id, score, neighbours, terms``.

    ``score`` is between 0 and 1: the labels of the nearest examples, weighted by cosine.
    ``neighbours`` holds the ids of those examples, nearest first, and ``terms`` what the
    text shares with the model.  Texts without such terms, NULL and empty ones included, get
    the share of toxic examples among texts like them.  Repeated rows score alike; other
    columns are not read.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = (pa.float64(), pa.list_(pa.int64()), pa.list_(pa.string()))
        for batch in batches:
            rows = [index.score(text) for text in batch.column(1).to_pylist()]
            columns = zip(*rows, strict=True) if rows else ((), (), ())
            arrays = [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *arrays], ["doc_id", "score", "neighbours", "terms"])

    schema = f"doc_id {kind}, score double, neighbours array<bigint>, terms array<string>"
    return docs.select("doc_id", "text").mapInArrow(score, schema)


def without_toxic(docs: DataFrame, index: ExampleIndex, limit: float = 0.5) -> DataFrame:
    """The documents that score under ``limit``, with all their columns."""
    at = docs.columns.index("text")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_small_batches(batches):
            kept = [index.score(text)[0] < limit for text in batch.column(at).to_pylist()]
            yield batch.filter(pa.array(kept, pa.bool_()))

    return docs.mapInArrow(clean, docs.schema)


def is_held_out(doc_id: Column) -> Column:
    """A fixed fifth of all ids, never learned from, to measure scores on."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside the held-out fifth."""
    docs, labels = (spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("documents", "labels"))
    index = fit_examples(docs, labels.where(~is_held_out(F.col("doc_id"))))
    return score_documents(docs, index).select(
        "doc_id",
        is_held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "neighbours",
        "terms",
    )
