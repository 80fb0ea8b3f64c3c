"""How the tokens of two vocabularies lie over each other in a corpus.

Two tokenizers cut the same bytes differently.  A token of one is linked with each token of the
other that shares a byte with it, and places where both end split a document into groups.

How often two ids are linked in the whole corpus is kept in an index of bitmaps.  Documents are
numbered inside blocks of bounded size.  For each pair of ids a block holds one bitmap for every
binary digit of the number of links in a document (a multiplicity plane): their union names the
documents that hold the pair, and weighted by the digits their bit counts add up to the links.
Blocks share no document, so counts of blocks simply add up.  To score documents, the totals of
its pairs go back to each block, whose bitmaps tell which documents receive them.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.tokens import tokenizer_spec
from tarmac.session import materialize

#: A block of documents is closed at this number of documents or of links.  One longer text is a block.
BLOCK_DOCUMENTS, BLOCK_LINKS = 1 << 14, 1 << 21
#: Distinct stretches of text that one Python worker remembers.
CACHE_STRETCHES = 800_000

_OTHER_SPACES = r"\t\x0b\x0c\r\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_SPACES = r" \n" + _OTHER_SPACES
#: Stretches between places where text ends and a space or line end begins: no token of either kind crosses them.
_STRETCHES = re.compile(
    f"[{_SPACES}]*[^{_SPACES}]+(?:[{_OTHER_SPACES}][{_SPACES}]*[^{_SPACES}]+)*(?:[{_OTHER_SPACES}][{_SPACES}]*\\Z)?|[{_SPACES}]+"
)
#: More than the ids of either vocabulary, which have 16 bits.
_IDS = 1 << 16
#: No token joins a letter or digit with such a mark after it, so words are kept without the mark.
_MARK = re.compile(r"""[.,;:!?*%&$#)"](?<=[^\W_²].)""")
#: White space other than single spaces, line ends and empty lines.
_ODD_SPACES = re.compile(f"[{_OTHER_SPACES}\0]|[{_SPACES}]{{3}}| [ \n]|\n | \\Z|\n\\Z")
_BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")


def _stretches(text: str | None) -> list[str]:
    """The text, after one space, in stretches that no token of either kind leaves."""
    if not text:
        return []
    if _ODD_SPACES.search(text) or text[0] in " \n":
        return _STRETCHES.findall(" " + text)
    return (" " + _MARK.sub("\0\\g<0>", text).replace(" ", "\0 ").replace("\n", "\0\n")).split("\0")


class _Rows:
    """An array that grows by appending rows."""

    def __init__(self, width: tuple[int, ...] = ()) -> None:
        self.room = np.zeros((1 << 16, *width), np.int64)
        self.size = 0

    def extend(self, rows: np.ndarray) -> None:
        end = self.size + len(rows)
        if end > len(self.room):
            self.room = np.concatenate([self.room, np.zeros((end, *self.room.shape[1:]), np.int64)])
        self.room[self.size : end] = rows
        self.size = end


class Aligner:
    """Aligns texts stretch by stretch; each distinct stretch is encoded once."""

    def __init__(self, byte_spec: str, piece_model: bytes) -> None:
        import sentencepiece
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.first = Tokenizer.from_str(byte_spec)
        self.first.encode_special_tokens = True
        self.first.no_truncation()
        self.first.no_padding()
        self.second = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        pieces = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        if any("▁" in p.lstrip("▁") or " " in p or "\n" in p for p in pieces):
            raise ValueError("pieces of the second vocabulary may not reach across a space or line end")
        self.pieces = [self._piece_bytes(i, p) for i, p in enumerate(pieces)]
        self.b_bytes = np.fromiter(map(len, self.pieces), np.int64)
        # The characters of the first kind's tokens stand for bytes.
        self.a_bytes = np.zeros(_IDS, np.int64)
        for token, number in self.first.get_vocab().items():
            self.a_bytes[number] = len(token)
        self.names = [f"{i}{mark}" for mark in ",|;" for i in range(_IDS)]
        self._clear()

    def _piece_bytes(self, number: int, piece: str) -> bytes:
        if self.second.is_byte(number):
            return bytes([int(_BYTE_PIECE.fullmatch(piece)[1], 16)])
        return piece.replace("▁", " ").encode()

    def _clear(self) -> None:
        self.known: dict[str, int] = {}
        self.groups: list[str] = []
        self.sizes = _Rows((4,))  # tokens of both kinds, groups, links; -1 if the bytes differ
        self.links = _Rows()
        self.link_starts = _Rows()

    def _learn(self, stretches: list[str]) -> None:
        """Align new stretches, laid end to end."""
        firsts = [e.ids for e in self.first.encode_batch_fast(stretches, add_special_tokens=False)]
        # A letter in front keeps the leading space of a stretch; it is one token of its own.
        seconds = [ids[1:] for ids in self.second.encode(["a" + s for s in stretches], num_threads=1)]
        same = [b"".join(map(self.pieces.__getitem__, b)) == s.encode() for b, s in zip(seconds, stretches, strict=True)]
        firsts = [a if ok else [] for a, ok in zip(firsts, same, strict=True)]
        seconds = [b if ok else [] for b, ok in zip(seconds, same, strict=True)]
        a, b = (np.fromiter(chain.from_iterable(ids), np.int64) for ids in (firsts, seconds))
        n_a, n_b = (np.fromiter(map(len, ids), np.int64, len(ids)) for ids in (firsts, seconds))
        a_ends, b_ends = np.cumsum(self.a_bytes[a]), np.cumsum(self.b_bytes[b])
        ends = np.concatenate([[0], a_ends])[np.cumsum(n_a)]  # of the stretches

        # Between two neighbouring ends of tokens lies one link; where both kinds end, a group ends.
        is_end = np.zeros((2, int(ends[-1]) + 1), bool)
        is_end[0, a_ends] = is_end[1, b_ends] = True
        either, both = is_end.any(axis=0), is_end.all(axis=0)
        links = np.repeat(a, np.diff(np.cumsum(either)[a_ends], prepend=0)) << 32
        links |= np.repeat(b, np.diff(np.cumsum(either)[b_ends], prepend=0))
        n_links = np.diff(np.cumsum(either)[ends], prepend=0)
        n_groups = np.diff(np.cumsum(both)[ends], prepend=0)

        # Groups as text: the ids of each group in order, those of the first kind before the others.
        group = np.cumsum(both) - both
        a_group, b_group = group[a_ends], group[b_ends]
        a_names, b_names = a + _IDS * both[a_ends], b + 2 * _IDS * both[b_ends]
        order = np.argsort(np.concatenate([2 * a_group, 2 * b_group + 1]), kind="stable")
        names = list(map(self.names.__getitem__, np.concatenate([a_names, b_names])[order].tolist()))
        stops = np.cumsum(n_a + n_b).tolist()
        self.known.update(zip(stretches, range(len(self.groups), len(self.groups) + len(stretches)), strict=True))
        self.groups += ["".join(names[i:j]) for i, j in zip([0, *stops], stops, strict=False)]

        self.link_starts.extend(self.links.size + np.cumsum(n_links) - n_links)
        self.links.extend(links)
        self.sizes.extend(np.stack([np.where(same, n_a, -1), n_b, n_groups, n_links], axis=1))

    def align(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, list[str]]:
        """Per text: sizes (tokens of both kinds, groups, links); all links in order; groups as text."""
        stretches = list(map(_stretches, texts))
        every = [s for own in stretches for s in own]
        new = [s for s in set(every) if s not in self.known]
        if len(self.known) + len(new) > CACHE_STRETCHES and self.known:
            self._clear()
            new = list(set(every))
        if new:
            self._learn(new)
        rows = np.fromiter(map(self.known.__getitem__, every), np.int64, len(every))
        bounds = np.concatenate([[0], np.cumsum([len(s) for s in stretches])])
        own = self.sizes.room[rows]
        sums = np.concatenate([np.zeros((1, 4), np.int64), np.cumsum(own, axis=0)])
        sizes = sums[bounds[1:]] - sums[bounds[:-1]]
        wrong = np.concatenate([[0], np.cumsum(own[:, 0] < 0)])
        good = wrong[bounds[1:]] == wrong[bounds[:-1]]
        sizes[~good] = 0
        counts = np.where(np.repeat(good, np.diff(bounds)), own[:, 3], 0)
        first = self.link_starts.room[rows] - (np.cumsum(counts) - counts)
        at = np.arange(counts.sum()) + np.repeat(first, counts)
        names = rows.tolist()
        groups = [
            "".join(map(self.groups.__getitem__, names[a:b]))[:-1] if ok else ""
            for a, b, ok in zip(bounds[:-1].tolist(), bounds[1:].tolist(), good.tolist(), strict=True)
        ]
        return sizes, self.links.room[at], groups


@lru_cache(maxsize=2)
def _aligner(byte_spec: str, piece_model: bytes) -> Aligner:
    return Aligner(byte_spec, piece_model)


# Bitmaps -----------------------------------------------------------------------------------


def pack_planes(pairs: np.ndarray, documents: np.ndarray, counts: np.ndarray, n_documents: int) -> tuple[np.ndarray, pa.Array]:
    """Multiplicity planes of each distinct pair: (pairs, one list of bitmaps for each).

    ``pairs`` and ``documents`` are sorted, with ``counts`` links each.  A bitmap is a list of
    16-bit document numbers, or one bit for every document of the block where that is shorter.
    """
    distinct, first = np.unique(pairs, return_index=True)
    owner = np.repeat(np.arange(len(distinct)), np.diff([*first, len(pairs)]))
    planes = int(counts.max()).bit_length() if len(counts) else 0
    entries, digits = np.nonzero((counts[:, None] >> np.arange(planes)) & 1)
    order = np.lexsort((entries, digits, owner[entries]))
    entries, digits = entries[order], digits[order]
    # Every pair has all planes up to its highest one, so a plane's place tells its digit.
    high = np.zeros(len(distinct), np.int64)
    np.maximum.at(high, owner[entries], digits + 1)
    lists = np.concatenate([[0], np.cumsum(high)])
    bitmap = lists[owner[entries]] + digits
    sizes = np.bincount(bitmap, minlength=lists[-1])
    words = -(-n_documents // 16)
    dense = sizes >= words
    ends = np.concatenate([[0], np.cumsum(np.where(dense, words, sizes))])
    data = np.zeros(ends[-1], "<u2")
    numbers = documents[entries]
    rank = np.arange(len(entries)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    sparse = ~dense[bitmap]
    data[(ends[bitmap] + rank)[sparse]] = numbers[sparse]
    at = (ends[bitmap] + numbers // 16)[~sparse]
    np.bitwise_or.at(data, at, (1 << (numbers[~sparse] % 16)).astype("<u2"))
    bitmaps = pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer((ends * 2).astype(np.int32)), pa.py_buffer(data)])
    return distinct, pa.ListArray.from_arrays(pa.array(lists.astype(np.int32)), bitmaps)


def unpack_planes(planes: pa.Array, n_documents: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Entries of bitmaps: (row of ``planes``, document number, links that the digit stands for)."""
    lists = np.asarray(planes.offsets)
    bitmaps = planes.values
    if not len(bitmaps):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    _, offsets, data = bitmaps.buffers()
    ends = np.frombuffer(offsets, np.int32)[bitmaps.offset : bitmaps.offset + len(bitmaps) + 1].astype(np.int64) // 2
    data = np.frombuffer(data, "<u2", ends[-1])
    owner = np.repeat(np.arange(len(planes)), np.diff(lists))
    digit = np.arange(lists[0], lists[-1]) - np.repeat(lists[:-1], np.diff(lists))
    ends = ends[lists[0] : lists[-1] + 1]
    sizes = np.diff(ends)
    words = -(-n_documents // 16)
    dense = sizes >= words
    inside = np.repeat(~dense, sizes)
    sparse_rows = np.repeat(np.arange(len(sizes)), sizes)[inside]
    numbers = data[ends[0] : ends[-1]][inside].astype(np.int64)
    dense_rows = np.flatnonzero(dense)
    bits = data[ends[dense_rows][:, None] + np.arange(words)]
    found, dense_numbers = np.nonzero(np.unpackbits(bits.view(np.uint8), axis=1, bitorder="little"))
    rows = np.concatenate([sparse_rows, dense_rows[found]])
    return owner[rows], np.concatenate([numbers, dense_numbers]), np.int64(1) << digit[rows]


# Jobs --------------------------------------------------------------------------------------

_DOCUMENT = "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string"
_INDEX = f"block bigint, number int, {_DOCUMENT}, groups string, a int, b int, planes array<binary>, n_documents bigint, links bigint"


def _arrow_schema() -> pa.Schema:
    kinds = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string(), "array<binary>": pa.list_(pa.binary())}
    return pa.schema([(name, kinds[kind]) for name, kind in (c.split(" ") for c in _INDEX.split(", "))])


def _rows(schema: pa.Schema, size: int, columns: dict) -> pa.RecordBatch:
    arrays = [pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(size, f.type) for f in schema]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def build_index(
    docs: DataFrame, byte_tokenizer: str, piece_model: str, keep_groups: bool = False,
    id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """Align all documents, and index which of them hold which pairs of ids.

    Rows with a ``number`` are documents, numbered inside their ``block``; the others hold the
    ``planes`` of a pair of ids ``a`` and ``b`` in a block, with the ``n_documents`` and
    ``links`` that they stand for.  ``groups`` is only filled with ``keep_groups``.
    """
    spec = tokenizer_spec(byte_tokenizer)
    with open(piece_model, "rb") as file:
        model = file.read()

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(spec, model)
        schema = _arrow_schema()
        block = TaskContext.get().partitionId() << 32
        parts: list[np.ndarray] = []
        held = documents = 0

        def close() -> pa.RecordBatch:
            # A pair and a document number fit one integer: ids have 16 bits, numbers 14.
            codes, counts = np.unique(np.concatenate(parts), return_counts=True)
            own = codes >> 14
            pairs, planes = pack_planes(own, codes & 0x3FFF, counts, documents)
            first = np.searchsorted(own, pairs)
            links = np.add.reduceat(counts, first) if len(first) else first
            return _rows(schema, len(pairs), {
                "block": np.full(len(pairs), block), "a": (pairs >> 32).astype(np.int32), "b": (pairs & 0xFFFFFFFF).astype(np.int32),
                "planes": planes, "n_documents": np.diff([*first, len(own)]), "links": links,
            })

        for batch in batches:
            for start in range(0, batch.num_rows, 64):
                part = batch.slice(start, 64)
                sizes, links, groups = aligner.align(part.column(1).to_pylist())
                numbers = np.arange(documents, documents + len(sizes))
                columns = dict(zip(("n_a", "n_b", "n_groups", "n_links"), sizes.T, strict=True))
                digests = [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in groups]
                columns |= {"block": np.full(len(sizes), block), "number": numbers.astype(np.int32), "groups_sha256": digests}
                yield _rows(schema, len(sizes), columns | {"doc_id": part.column(0)} | ({"groups": groups} if keep_groups else {}))
                parts.append(links << 14 | np.repeat(numbers, sizes[:, 3]))
                documents += len(sizes)
                held += len(links)
                if documents + 64 > BLOCK_DOCUMENTS or held >= BLOCK_LINKS:
                    yield close()
                    block, parts, held, documents = block + 1, [], 0, 0
        if parts:
            yield close()

    return docs.select(F.col(id_column).cast("bigint").alias("doc_id"), F.col(text_column).alias("text")).mapInArrow(index, _INDEX)


def pair_counts(index: DataFrame) -> DataFrame:
    """Documents and links of every pair of ids in the corpus: ``a, b, documents, links``."""
    pairs = index.where("number is null")
    return pairs.groupBy("a", "b").agg(F.sum("n_documents").alias("documents"), F.sum("links").alias("links"))


def _score_block(rows: pa.Table) -> pa.Table:
    """Give the documents of a block the scores of the pairs that its bitmaps list for them."""
    rows = rows.combine_chunks()
    number = rows.column("number")
    docs = rows.filter(number.is_valid()).sort_by("number")
    pairs = rows.filter(rows.column("planes").is_valid()).sort_by([("a", "ascending"), ("b", "ascending")])
    totals = rows.filter(rows.column("total").is_valid()).sort_by([("a", "ascending"), ("b", "ascending")])
    best, sums = np.zeros(len(docs), np.int64), np.zeros(len(docs), np.int64)
    if len(pairs):
        planes = pairs.column("planes").combine_chunks()
        planes = planes.chunk(0) if isinstance(planes, pa.ChunkedArray) else planes
        row, document, links = unpack_planes(planes, len(docs))
        np.add.at(sums, document, links * totals.column("total").to_numpy()[row])
        np.add.at(best, document, links * totals.column("is_best").to_numpy().astype(np.int64)[row])
    names = [c.split(" ")[0] for c in _DOCUMENT.split(", ")] + ["groups"]
    return docs.select(names).append_column("n_best", pa.array(best)).append_column("count_sum", pa.array(sums))


def align_documents(
    spark: SparkSession, docs: DataFrame, byte_tokenizer: str, piece_model: str, keep_groups: bool = False,
    id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """How each document's tokens by a byte-level BPE (a) and a piece vocabulary (b) lie over each other.

    One row per input row: ``doc_id``, tokens ``n_a`` and ``n_b``, ``n_groups``, ``n_links``;
    ``n_best``, the links whose pair is linked as often in the corpus as any pair with the same
    ``b``; ``count_sum``, the corpus-wide counts of the document's links added up; the groups'
    digest and, with ``keep_groups``, the ``groups`` as text (ids of a, ``|``, ids of b, ``;``).

    Both see the text after one space.  Special strings are plain text.  NULL and empty texts,
    and texts whose tokens do not give their bytes back, have no tokens: zeros and empty text.
    Rows with repeated or NULL ids are scored like any other; other columns are not read.
    """
    index = materialize(spark, build_index(docs, byte_tokenizer, piece_model, keep_groups, id_column, text_column), "token-pairs")
    counts = materialize(spark, pair_counts(index).select("a", "b", F.col("links").alias("total")), "pair-counts")
    highest = counts.groupBy("b").agg(F.max("total").alias("highest"))  # at most one row per id
    scores = counts.join(highest, "b").select("a", "b", "total", (F.col("total") == F.col("highest")).alias("is_best"))
    # Only keys meet the totals here: a pair that every block holds brings no bitmaps into one task.
    sent = index.where("number is null").select("block", "a", "b").join(scores, ["a", "b"])
    both = index.drop("n_documents", "links").unionByName(sent, allowMissingColumns=True)
    result = f"{_DOCUMENT}, groups string, n_best bigint, count_sum bigint"
    scored = both.groupBy("block").applyInArrow(_score_block, result)
    return scored if keep_groups else scored.drop("groups")


def aligned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The alignment of all documents under a byte-level and a piece vocabulary."""
    folder = os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return align_documents(spark, docs, f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
