"""Corpus jobs against plain versions of what they compute, on small made-up documents."""

from __future__ import annotations

import os
import random
import tempfile
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tarmac.llm import near_duplicates as near_duplicates_module
from tarmac.llm.batches import in_small_batches
from tarmac.llm.decontamination import find_items, without_items
from tarmac.llm.fingerprints import fingerprint, fit_lexicon, likeness
from tarmac.llm.licenses import scan_licenses
from tarmac.llm.near_duplicates import near_duplicates
from tarmac.llm.packing import pack_documents
from tarmac.llm.passages import PASSAGE_WORDS, remove_recurring
from tarmac.llm.repeated_lines import remove_repeated_lines
from tarmac.llm.token_counts import token_counts
from tarmac.llm.tokens import PrefixCounter, WordEncoder, tokenizer_spec
from tarmac.llm.toxicity import fit_examples, score_documents
from tarmac.llm.wavelet import WaveletMatrix, find_token, read_documents, write_archive

WORD_BPE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
BYTE_BPE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")

_random = random.Random(5)


def _prose(n: int, words: int = 3000) -> str:
    return " ".join(f"w{_random.randrange(words)}" for _ in range(n))


_LONG = _prose(400)
_EDITED = " ".join("new" if i == 200 else w for i, w in enumerate(_LONG.split()))
#: Made-up documents: copies, near copies, shared passages, odd white space, NULL and empty texts.
TEXTS = [
    _LONG, _LONG, _EDITED, _prose(50) + "\n" + " ".join(_LONG.split()[100:160]) + "\n" + _prose(40),
    None, "", " \n\t ", "one two", "One two", "it's 12 cafés… <|endoftext|> x", "a  b \n c", "\x1c odd   spaces",
    "again " * 90, _prose(5000), "日本語 " * 30, _prose(120), _prose(120),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "clash", i) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, kept string, n_lines long")


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def _sets(texts):
    table = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
    for text in texts:
        words = (text or "").encode().translate(table).split()
        yield {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_match_all_pairs(spark, docs, empty):
    sets = list(_sets(TEXTS))
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(spark, docs).collect()}
    assert got == {i: (len(s), group[i], group[i] == i) for i, s in enumerate(sets)}
    assert group[2] == 0
    assert near_duplicates(spark, empty).count() == 0


def test_near_duplicates_send_few_texts_at_a_time(spark, monkeypatch):
    describe = near_duplicates_module._describe

    def checked(batches):
        for batch in batches:
            if batch.num_rows > 1000:
                raise ValueError(f"{batch.num_rows} texts at once")
            yield from describe([batch])

    monkeypatch.setattr(near_duplicates_module, "_describe", checked)
    docs = spark.range(0, 2500, numPartitions=1).selectExpr("id as doc_id", "concat('text ', id div 2) as text")
    assert near_duplicates(spark, docs).where("kept").count() == 1250


def test_small_batches_hold_the_same_rows():
    batches = [pa.RecordBatch.from_pydict({"n": pa.array(range(n), pa.int64())}) for n in (0, 1, 2500)]
    small = list(in_small_batches(batches))
    assert [b.num_rows for b in small] == [0, 1, 1000, 1000, 500]
    assert pa.Table.from_batches(small) == pa.Table.from_batches(batches)


def test_recurring_passages_match_window_counts(docs, empty):
    words = [(text or "").encode().split() for text in TEXTS]
    counts = Counter(tuple(w[i : i + PASSAGE_WORDS]) for w in words for i in range(len(w) - PASSAGE_WORDS + 1))
    want = {}
    for doc_id, own in enumerate(words):
        gone = set()
        for i in range(len(own) - PASSAGE_WORDS + 1):
            if counts[tuple(own[i : i + PASSAGE_WORDS])] > 1:
                gone.update(range(i, i + PASSAGE_WORDS))
        want[doc_id] = (len(own), len(gone), b" ".join(w for i, w in enumerate(own) if i not in gone).decode())
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in remove_recurring(docs).collect()} == want
    assert want[3][1] == 60 and want[12][1] == 90
    assert remove_recurring(empty).count() == 0


def test_prefix_counts_match_the_tokenizer(docs, empty):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(WORD_BPE)
    rows = token_counts(docs.where("doc_id <> 13"), WORD_BPE, budgets=(10,), keep_prefixes=True).collect()
    for row in rows:
        text = (TEXTS[row.doc_id] or "")
        cuts = [text[:i] for i in range(len(text) + 1)]
        want = [len(e.ids) for e in tokenizer.encode_batch(cuts, add_special_tokens=False)]
        assert np.frombuffer(row.prefix_tokens, "<i4").tolist() == want
        assert row.n_tokens == want[-1]
        assert row.fit_10 == max(i for i, n in enumerate(want) if n <= 10)
    assert token_counts(empty, WORD_BPE).count() == 0


def test_ids_equal_those_of_the_library():
    """Invented strings of characters that are easy to cut wrongly: marks, accents, spaces, special strings."""
    parts = [
        *"aBéÉßİΣς=<.#*%)$\"&_²٠中\t\x85\x1c\0\u030c\u0338\n", " ", " ", "  ", "\n\n", "\r\n", "'s", "'S", "the", "The", "12",
        "<|endoftext|>", "<|ENDOFTEXT|>",
    ]
    texts = ["".join(_random.choices(parts, k=_random.randrange(12))) for _ in range(20_000)]
    for file in (WORD_BPE, BYTE_BPE):
        encoder = WordEncoder(tokenizer_spec(file))
        found = encoder.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        for text, expected in zip(texts, found, strict=True):
            assert np.frombuffer(encoder.encode(text), "<u4").tolist() == expected.ids, repr(text)
    counter = PrefixCounter(tokenizer_spec(WORD_BPE))
    for text in texts[:2000]:
        cuts = counter.encoder.tokenizer.encode_batch_fast([text[:i] for i in range(len(text) + 1)], add_special_tokens=False)
        assert counter.prefixes(text).tolist() == [len(c.ids) for c in cuts], repr(text)


def test_packing_keeps_every_id_once(docs, empty):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(BYTE_BPE)
    rows = pack_documents(docs, BYTE_BPE, length=256, with_ids=True).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in rows:
        pieces[row.doc_id].append((row.piece, row.start, bytes(row.ids)))
        sequences[row.sequence_id].append((row.offset, row.length))
        assert row.ids_crc32 == zlib.crc32(row.ids)
    for doc_id, text in enumerate(TEXTS):
        own = sorted(pieces[doc_id])
        ids = np.frombuffer(b"".join(p[2] for p in own), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert all(len(p[2]) == 4 * 256 for p in own[1:])
    for places in sequences.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert [o for o, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 256
    assert pack_documents(empty, BYTE_BPE).count() == 0


def test_archive_round_trip_and_search(spark, docs, empty):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    write_archive(docs, f"{folder}/ids", WORD_BPE, shard_tokens=500)
    rows = sorted(read_documents(spark, f"{folder}/ids", with_ids=True).collect())
    ids = [np.frombuffer(row.ids, "<u4") for row in rows]
    assert [r.doc_id for r in rows] == list(range(len(TEXTS)))
    assert [r.start for r in rows] == [0, *np.cumsum([len(i) for i in ids])[:-1]]
    token = int(ids[0][0])
    want = {(d, int(p)) for d, own in enumerate(ids) for p in np.flatnonzero(own == token)}
    assert {tuple(r) for r in find_token(spark, f"{folder}/ids", token).collect()} == want
    write_archive(empty, f"{folder}/none", WORD_BPE)
    assert read_documents(spark, f"{folder}/none").count() == 0


def test_wavelet_matrix_answers():
    ids = np.random.default_rng(1).integers(0, 50, 3000).astype(np.uint32)
    matrix = WaveletMatrix.build(ids)
    assert (matrix.ids() == ids).all()
    assert [matrix.access(i) for i in range(0, 3000, 97)] == ids[::97].tolist()
    for value in (0, 7, 49, 50, 64):
        assert matrix.count(value) == (ids == value).sum()
        assert matrix.positions(value) == np.flatnonzero(ids == value).tolist()


def test_contained_items(spark, docs, empty):
    # Made-up benchmark items: a passage, the same with one word changed, an unseen one, odd ones.
    part = _LONG.split()[30:70]
    changed = [*part[:20], "other", *part[21:]]
    items = [(0, " ".join(part)), (1, " ".join(changed)), (2, _prose(40)), (3, None), (4, "one two")]
    items = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in find_items(docs, items).collect()}
    assert found == {(d, i) for d in (0, 1, 2) for i in (0, 1)} | {(7, 4), (8, 4)}
    clean = without_items(docs, items)
    assert clean.columns == docs.columns
    assert {r.doc_id for r in clean.collect()} == set(range(len(TEXTS))) - {d for d, _ in found}
    assert find_items(empty, items).count() == find_items(docs, items.where("false")).count() == 0


def test_repeated_lines(spark, empty):
    line = "the quick brown fox jumps over the lazy dog"
    texts = [
        f"{line}\nshort one", f"short one\n{line}", line.replace("quick", "slow"), line.replace("quick ", ""),
        f"{line} again", "a b c d e f g h i j", None, "", f"{line} twice again",
    ]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, row_id string")
    rows = {r.doc_id: (r.text, r.n_lines, r.n_removed, r.row_id) for r in remove_repeated_lines(docs).collect()}
    assert rows == {
        0: (texts[0], 2, 0, "x"), 1: ("", 2, 2, "x"), 2: ("", 1, 1, "x"), 3: ("", 1, 1, "x"), 4: ("", 1, 1, "x"),
        5: (texts[5], 1, 0, "x"), 6: (None, 0, 0, "x"), 7: ("", 1, 0, "x"), 8: ("", 1, 1, "x"),
    }
    assert remove_repeated_lines(empty).count() == 0


def test_repeated_short_lines(spark):
    texts = ["All rights reserved.\n}\n\nMenu", " All rights  reserved.\n}\n\nMenus\nMenu", "one two three four five six\n- - - - -\n- - - - -"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: (r.text, r.n_removed) for r in remove_repeated_lines(docs).collect()}
    assert rows == {0: (texts[0], 0), 1: ("}\n\nMenus", 2), 2: ("one two three four five six\n- - - - -", 1)}


def test_license_notices(spark, empty):
    texts = ["Intro\nReleased under the MIT License.\nEnd", "Licensed under CC BY-NC 4.0", None, "", "no licence here"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {(r.doc_id, r.license) for r in scan_licenses(docs).collect()} == {(0, "MIT"), (1, "CC-BY-NC-4.0")}
    assert scan_licenses(empty).count() == 0


def test_fingerprints_follow_the_text(docs, empty):
    prints = fingerprint(docs, fit_lexicon(docs, 0.0, 1.0), ["doc_id"])
    pairs = prints.toDF("a", "fa").crossJoin(prints.toDF("b", "fb")).where("a = 0")
    near = {r.b: r.near for r in pairs.select("b", likeness(F.col("fa"), F.col("fb")).alias("near")).collect()}
    assert len(near) == len(TEXTS)
    assert near[0] == near[1] == 1
    assert near[2] > 0.5 > near[15]
    assert fingerprint(empty, fit_lexicon(docs), ["doc_id"]).count() == 0


def test_every_lexicon_term_reaches_a_fingerprint(spark):
    docs = spark.createDataFrame([(i, f"term{i % 40}") for i in range(80)], "doc_id long, text string")
    prints = fingerprint(docs, fit_lexicon(docs, 0.0, 1.0), ["doc_id"]).collect()
    assert [sum(h != 0 for h in row.fingerprint[1:]) for row in prints] == [1] * 80


def test_toxicity_on_held_out_documents(spark, empty):
    # Made-up documents; the toxic ones hold invented insults.
    insults = [f"badword{i}" for i in range(8)]
    rows = []
    for i in range(600):
        toxic = int(i % 5 == 0)
        rows.append((i, _prose(60) + (" " + " ".join(_random.sample(insults, 3))) * toxic, toxic))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    index = fit_examples(docs, docs.where("doc_id < 400").select("doc_id", "toxic"))
    scores = score_documents(docs, index).join(docs.select("doc_id", "toxic"), "doc_id").where("doc_id >= 400")
    assert all((r.score >= 0.5) == bool(r.toxic) for r in scores.collect())
    # Exact search: the same neighbours as comparing with every example.
    columns, values = index.vector({insults[0]: 1, insults[3]: 2})
    every = [
        float(sum(v * values[list(columns).index(c)] for c, v in zip(index.columns[a:b], index.values[a:b], strict=True) if c in columns))
        for a, b in zip(index.starts, index.starts[1:], strict=False)
    ]
    assert np.allclose(index.nearest(columns, values)[1], sorted(every, reverse=True)[:15])
    assert score_documents(empty, index).count() == 0
    assert fit_examples(empty, docs.where("false")).score("any") == (0.0, [], [])


def test_toxicity_terms_do_not_depend_on_partitions(spark):
    # Made-up documents: "common" is in all toxic ones and in every eighth other one, "insult" in toxic ones alone.
    rows = []
    for i in range(200):
        toxic = int(i % 5 == 0)
        rows.append((i, _prose(5) + " common" * (toxic or i % 10 == 2) + " insult" * toxic, toxic))
    models = []
    for parts in (1, 100):
        docs = spark.createDataFrame(spark.sparkContext.parallelize(rows, parts), "doc_id long, text string, toxic int")
        models.append(fit_examples(docs, docs.select("doc_id", "toxic")).idf)
    assert models[0] == models[1]
    assert "insult" in models[0] and "common" not in models[0]
