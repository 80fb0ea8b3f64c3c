"""Encoding, alignment and clustering against plain versions, on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import os
import random
from collections import Counter

import numpy as np
import pytest

from tarmac.llm.alignment import align_documents, build_index, pack_planes, pair_counts, unpack_planes
from tarmac.llm.clustering import candidates, cluster_vectors, hilbert_keys
from tarmac.llm.encoding import FragmentEncoder, decode_ids, encode_texts, fragment_encoder
from tarmac.llm.tokens import tokenizer_spec

FOLDER = os.environ.get("TOKENIZER_DIR", "")
WORD_BPE, BYTE_BPE, PIECES = (os.path.join(FOLDER, f) for f in ("word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"))

_random = random.Random(7)
#: Characters and strings that are easy to cut wrongly: marks, accents, digits, odd white space, special strings.
PARTS = [
    *"aBéÉßİΣς=<.#*%)$\"&_²٠中'\t\x85\xa0\x1c\0̸̌\n\r▁;{", " ", " ", " ", "\n\n", "\r\n", "'s", "'S", "'re", "'ll",
    "the", "The", "12", "zq", "qxj", "<|endoftext|>", "<|ENDOFTEXT|>", "<s>", "<0x41>", "日本語", "　",
]
STRINGS = ["".join(_random.choices(PARTS, k=_random.randrange(12))) for _ in range(3000)]
TEXTS = [None, "", " ", "the cat's hat. The end", "the cat's hat. The end", *STRINGS[:60], "very long " * 20_000, "x" * 5000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i if i % 9 else None, text, "clash", i) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, token_ids string, place int")


def test_fragments_give_the_ids_of_the_library():
    from tokenizers import Tokenizer

    encoder = FragmentEncoder(tokenizer_spec(WORD_BPE))
    expected = Tokenizer.from_file(WORD_BPE).encode_batch_fast(STRINGS, add_special_tokens=False)
    for text, ids, wanted in zip(STRINGS, encoder.encode(STRINGS), expected, strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == wanted.ids, repr(text)
    assert any(f.endswith(b"\xff") for f in encoder.fragments(["qxjzq"])[0])


@pytest.mark.parametrize("file", [WORD_BPE])
def test_encoding_and_decoding_keep_every_row(docs, file):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(file)
    encoded = encode_texts(docs, file)
    assert encoded.columns == ["doc_id", "place", "token_ids"]
    rows = sorted(decode_ids(encoded, file).collect(), key=lambda r: r.place)
    assert len(rows) == len(TEXTS)
    for row, text in zip(rows, TEXTS, strict=True):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert row.token_ids == ids
        assert row.decoded == tokenizer.decode(ids, skip_special_tokens=False)
    assert decode_ids(encode_texts(docs.where("false"), file), file).count() == 0


def test_a_decoding_worker_holds_no_encoder(docs, monkeypatch):
    encoded = encode_texts(docs, WORD_BPE)
    handed = []
    monkeypatch.setattr(type(encoded), "mapInArrow", lambda self, work, schema: handed.append(work) or self)
    decode_ids(encoded, WORD_BPE)
    fragment_encoder(tokenizer_spec(WORD_BPE))
    assert list(handed[0](iter([]))) == []
    assert fragment_encoder.cache_info().currsize == 0


def _plain_links(text, first, second):
    """Tokens, groups and links of one text, by comparing all token ranges."""
    if not text:
        return [], [], [], []
    a, b = first.encode(" " + text, add_special_tokens=False), second.encode(text)
    pieces = [
        bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()
        for i, p in ((i, second.id_to_piece(i)) for i in b)
    ]
    if b"".join(pieces) != (" " + text).encode():
        return [], [], [], []
    a_ends, b_ends = (np.cumsum([len(t) for t in tokens]).tolist() for tokens in (a.tokens, pieces))
    groups, i, j = [], 0, 0
    for end in sorted(set(a_ends) & set(b_ends)):
        i_end, j_end = a_ends.index(end) + 1, b_ends.index(end) + 1
        groups.append(",".join(map(str, a.ids[i:i_end])) + "|" + ",".join(map(str, b[j:j_end])))
        i, j = i_end, j_end
    spans = [list(zip([0, *ends], ends, ids, strict=False)) for ends, ids in ((a_ends, a.ids), (b_ends, b))]
    return a.ids, b, groups, [(x, y) for s, e, x in spans[0] for t, f, y in spans[1] if max(s, t) < min(e, f)]


def test_alignment_matches_all_overlaps(spark, docs):
    import sentencepiece
    from tokenizers import Tokenizer

    first = Tokenizer.from_file(BYTE_BPE)
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    texts = [*STRINGS[:800], None, "", "same text, twice", "same text, twice"]
    plain = [_plain_links(t, first, second) for t in texts]
    counts = Counter(link for p in plain for link in p[3])
    highest = Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    rows = {r.doc_id: r for r in align_documents(spark, table, BYTE_BPE, PIECES, keep_groups=True).collect()}
    assert len(rows) == len(texts)
    for i, (a, b, groups, links) in enumerate(plain):
        row = rows[i]
        assert (row.n_a, row.n_b, row.n_groups, row.n_links) == (len(a), len(b), len(groups), len(links)), repr(texts[i])
        assert row.groups == ";".join(groups)
        assert row.groups_sha256 == (hashlib.sha256(row.groups.encode()).hexdigest() if groups else "")
        assert row.count_sum == sum(counts[link] for link in links)
        assert row.n_best == sum(counts[link] == highest[link[1]] for link in links)
    found = {(r.a, r.b): (r.documents, r.links) for r in pair_counts(build_index(table, BYTE_BPE, PIECES)).collect()}
    holders = Counter(link for p in plain for link in set(p[3]))
    assert found == {link: (holders[link], n) for link, n in counts.items()}
    assert align_documents(spark, docs, BYTE_BPE, PIECES).count() == len(TEXTS)
    assert align_documents(spark, docs.where("false"), BYTE_BPE, PIECES).count() == 0


@pytest.mark.parametrize("n_documents", [1, 15, 16, 400, 16_000])
def test_planes_return_what_was_packed(n_documents):
    entries = sorted({(_random.randrange(6) ** 2, _random.randrange(n_documents)) for _ in range(900)})
    pairs, documents = np.array(entries).T
    counts = np.array([_random.choice([1, 1, 2, 5, 1000]) for _ in entries])
    distinct, planes = pack_planes(pairs, documents, counts, n_documents)
    rows, numbers, links = unpack_planes(planes, n_documents)
    found = Counter()
    for row, number, n in zip(rows, numbers, links, strict=True):
        found[int(distinct[row]), int(number)] += int(n)
    assert found == {entry: int(n) for entry, n in zip(entries, counts, strict=True)}


def test_neighbours_on_the_curve_touch():
    grid = np.array([(x, y, z) for x in range(8) for y in range(8) for z in range(8)])
    keys = [k.tobytes() for k in hilbert_keys(grid, 3)]
    path = grid[sorted(range(len(grid)), key=keys.__getitem__)]
    assert len(set(keys)) == 512
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_box_bounds_keep_the_nearest_centroid():
    draw = np.random.default_rng(1)
    for _ in range(200):
        vectors, centroids = draw.integers(-50, 50, (10, 3)) // 4, draw.integers(-50, 50, (6, 3))
        near = candidates(vectors.min(axis=0), vectors.max(axis=0), centroids)
        assert set(((vectors[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)) <= set(near)


def _plain_clusters(rows, clusters, rounds):
    rows = sorted(rows, key=lambda r: (r[0] is None, hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))
    vectors = [[math.floor(1024 * x) for x in v] for _, v in rows]
    centroids = vectors[:clusters]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        own = [nearest(v)[1] for v in vectors]
        groups = [[v for v, k in zip(vectors, own, strict=True) if k == cluster] for cluster in range(len(centroids))]
        centroids = [[sum(x) // len(g) for x in zip(*g, strict=True)] if g else c for g, c in zip(groups, centroids, strict=True)]
    final = [nearest(v) for v in vectors]
    total = Counter()
    for distance, cluster in final:
        total[cluster] += distance
    return Counter(
        (r[0], cluster, distance, total[cluster], sum(total.values()), tuple(centroids[cluster]))
        for r, (distance, cluster) in zip(rows, final, strict=True)
    )


@pytest.mark.parametrize("size", [1.0, 20_000.0])
def test_clusters_match_plain_rounds(spark, size):
    good = [(i, [_random.randrange(-8, 8) / 7 * size for _ in range(3)]) for i in range(300)]
    good += [(1000 + i, [0.5, 0.25, -0.5]) for i in range(200)] + [(None, [1.0, 2.0, 3.0]), good[0]]
    odd = [(1, None), (2, []), (3, [1.0, 2.0]), (4, [1.0, None, 2.0]), (5, [float("nan"), 0.0, 0.0]), (6, [0.0, float("-inf"), 1.0])]
    table = spark.createDataFrame([(i, v, 7) for i, v in good + odd], "vec_id long, embedding array<double>, cluster int")
    for rows, wanted in ((table, good), (table.where("vec_id < 3"), [r for r in good if r[0] is not None and r[0] < 3])):
        found = cluster_vectors(spark, rows, clusters=5, rounds=4, dimensions=3).collect()
        got = Counter((r.vec_id, r.cluster, r.distance, r.cluster_inertia, r.inertia, tuple(r.centroid)) for r in found)
        assert got == _plain_clusters(wanted, 5, 4)
    assert cluster_vectors(spark, table.where("false")).count() == 0
