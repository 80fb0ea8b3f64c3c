"""Removal of passages that recur in a corpus.

A passage recurs when 35 words in a row also stand somewhere else, in the same document or in
another.  The job first narrows the places to look at: every window of 35 words holds a
*phrase*, its ten-word run of the smallest hash, and equal windows hold equal phrases.  Only
windows whose phrase occurs twice can recur.  These are counted, which confirms the recurring
passages.  Then every block of documents streams through an Aho-Corasick automaton of the
passages confirmed in it, which finds all their occurrences word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.hashing import Words, chunks, is_marked, mark_values
from tarmac.session import materialize

PASSAGE_WORDS = 35
_PHRASE_WORDS = 10
_PHRASES = PASSAGE_WORDS - _PHRASE_WORDS + 1


def _spread(values: np.ndarray, pick: np.ufunc) -> np.ndarray:
    """``pick`` over each run of ``_PHRASES`` neighbours."""
    width = 1
    while 2 * width <= _PHRASES:
        values = pick(values[:-width], values[width:])
        width *= 2
    rest = _PHRASES - width
    return pick(values[:-rest], values[rest:]) if rest else values


def _phrases(words: Words) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each text that has windows: its number, its ten-word runs, each window's phrase."""
    hashes, bounds = words.windows(_PHRASE_WORDS)
    for i in range(len(words)):
        if bounds[i + 1] - bounds[i] >= _PHRASES:
            runs = hashes[bounds[i] : bounds[i + 1]]
            yield i, runs, _spread(runs, np.minimum)


def _phrase_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The phrases of all texts, one row for each place where one stands."""
    for batch in batches:
        for _, words in chunks(batch.column(0)):
            found = [np.empty(0, np.uint64)]
            for _, runs, phrases in _phrases(words):
                edge = np.zeros(_PHRASES - 1, np.uint64)
                around = _spread(np.concatenate([edge, phrases, edge]), np.maximum)
                found.append(runs[runs == around])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found).view(np.int64))], ["phrase"])


def _recurring_phrases(texts: DataFrame) -> np.ndarray:
    """A bit table of the phrases that stand in two places or more."""
    counts = texts.select("text").mapInArrow(_phrase_places, "phrase bigint").groupBy("phrase").count()
    return mark_values(counts.where("count > 1"), "phrase")


def _recurring_windows(texts: DataFrame) -> DataFrame:
    """Where windows that recur start: ``doc_id`` and ``starts``, word numbers from 0."""
    table = _recurring_phrases(texts)

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, words in chunks(batch.column(1)):
                windows, bounds = words.windows(PASSAGE_WORDS)
                rows, starts, hashes = [], [], []
                for i, _, phrases in _phrases(words):
                    known = np.flatnonzero(is_marked(table, phrases))
                    rows.append(np.full(len(known), row + i))
                    starts.append(known)
                    hashes.append(windows[bounds[i] + known])
                if rows:
                    ids = batch.column(0).take(pa.array(np.concatenate(rows)))
                    window = pa.array(np.concatenate(hashes).view(np.int64))
                    start = pa.array(np.concatenate(starts).astype(np.int32))
                    yield pa.RecordBatch.from_arrays([ids, start, window], ["row_id", "start", "window"])

    found = texts.mapInArrow(candidates, "row_id bigint, start int, window bigint")
    again = found.groupBy("window").count().where("count > 1").select("window")
    # Stored, so that the join can split a window that very many documents hold.
    again = materialize(texts.sparkSession, again, "recurring-windows")
    return found.join(again, "window").groupBy("row_id").agg(F.collect_list("start").alias("starts"))


def _cover(starts: np.ndarray) -> Iterator[int]:
    """Few of the windows that start at ``starts``, together covering the same words."""
    last = None
    for i, start in enumerate(starts):
        following = starts[i + 1] if i + 1 < len(starts) else None
        if last is None or following is None or following > last + PASSAGE_WORDS:
            yield int(start)
            last = start


def _covered(words: Words, confirmed: list[np.ndarray | None]) -> list[np.ndarray]:
    """For each text, which of its words stand in a confirmed passage of any of the texts."""
    numbers = np.unique(words.hashes, return_inverse=True)[1].tolist()
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH, ahocorasick.KEY_SEQUENCE)
    for i, starts in enumerate(confirmed):
        if starts is not None:
            for start in _cover(np.sort(starts)):
                first = int(words.bounds[i]) + start
                automaton.add_word(tuple(numbers[first : first + PASSAGE_WORDS]))
    if len(automaton):
        automaton.make_automaton()
    out = []
    for i in range(len(words)):
        own = tuple(numbers[words.bounds[i] : words.bounds[i + 1]])
        edges = np.zeros(len(own) + 1, np.int64)
        if len(automaton) and len(own) >= PASSAGE_WORDS:
            for end, length in automaton.iter(own):
                edges[end + 1 - length] += 1
                edges[end + 1] -= 1
        out.append(np.cumsum(edges[:-1]) > 0)
    return out


def remove_recurring(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Documents without the passages that recur, one row per input row.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the other words joined by
    one space.  Words are runs without ASCII white space, compared as they are.  A word goes
    if any window of 35 words around it also starts at another place; all occurrences go,
    the first included.  Texts of fewer words stay whole; NULL and empty texts have none.
    Repeated rows recur in each other.  Other columns are not read.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    # Rows are told apart by id and text, so rows that repeat an id keep their own passages.
    row_id = F.xxhash64(id_column, text_column)
    texts = docs.select(row_id.alias("row_id"), F.col(text_column).alias("text"), F.col(id_column).alias("doc_id"))
    places = _recurring_windows(texts.select("row_id", "text"))

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts = [None if s is None else np.array(s) for s in batch.column(2).to_pylist()]
            for row, words in chunks(batch.column(1)):
                sizes, removed, kept = [], [], []
                for i, gone in enumerate(_covered(words, starts[row : row + len(words)])):
                    text = (batch.column(1)[row + i].as_py() or "").encode()
                    left = compress(text.split(), ~gone) if gone.any() else text.split()
                    sizes.append(len(gone))
                    removed.append(int(gone.sum()))
                    kept.append(b" ".join(left).decode())
                arrays = [pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())]
                ids = batch.column(0).slice(row, len(words))
                yield pa.RecordBatch.from_arrays([ids, *arrays], ["doc_id", "n_words", "n_removed", "kept"])

    joined = texts.join(places, "row_id", "left").select("doc_id", "text", "starts")
    return joined.mapInArrow(strip, f"doc_id {kind}, n_words bigint, n_removed bigint, kept string")


def recurring_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words removed from every document, and a checksum of what is left."""
    stripped = remove_recurring(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return stripped.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
