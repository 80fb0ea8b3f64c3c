"""Token ids of whole documents, and texts from token ids, for BPE vocabularies with word ends.

Texts are cut where no token can lie across.  Two bytes that stand side by side in no token of
the vocabulary are never merged, so a text may be cut between them and each fragment encoded
on its own; the ids of the fragments in order are the ids of the text.  Most fragments are
words or shorter and come again and again, so each distinct one is encoded once per Python
worker.  Cuts are found for many texts at once, in a few passes over their bytes.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.tokens import tokenizer_spec

#: Characters cut and encoded at once; a longer text is handled alone.
CHUNK_CHARS = 1 << 20
#: Distinct fragments that one Python worker remembers, and the longest of them in bytes.
CACHE_FRAGMENTS, CACHE_BYTES = 400_000, 64

#: The pieces that the vocabulary's merges stay inside: contractions, letters, single digits, the rest.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_SPACE, _LETTER, _DIGIT, _OTHER, _UNKNOWN = range(5)
_QUOTE = ord("'")
#: Ends a fragment that does not end its piece; the byte occurs in no text.
_OPEN = b"\xff"


def _byte_characters() -> str:
    """The character by which byte-level vocabularies write each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return "".join(chr(b if b in plain else next(others)) for b in range(256))


class FragmentEncoder:
    """Encodes texts as the tokenizers library does, by fragments between forced cuts."""

    def __init__(self, spec: str) -> None:
        from tokenizers import Regex, Tokenizer, models, pre_tokenizers

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        data = json.loads(spec)
        model = data["model"]
        if PIECES not in json.dumps(data["pre_tokenizer"]).replace("\\\\", "\\") or not model["end_of_word_suffix"]:
            raise ValueError("the tokenizer is not a word-end BPE with the expected pieces")
        self.normalize = Tokenizer.from_str(spec).normalizer.normalize_str
        self.special = {t["content"]: np.array([t["id"]], "<u4").tobytes() for t in data["added_tokens"]}
        self.find_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")").split

        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        end = model["end_of_word_suffix"]
        self.closed = Tokenizer(models.BPE(model["vocab"], merges, end_of_word_suffix=end))
        self.open = Tokenizer(models.BPE(model["vocab"], merges))
        self.characters = _byte_characters()
        self.inside = self._neighbours(model["vocab"], end)
        self.splits = [
            (kind, pre_tokenizers.Split(Regex(f"{pattern}+"), "removed", invert=True))
            for kind, pattern in ((_SPACE, r"\s"), (_LETTER, r"\p{L}"), (_DIGIT, r"\p{N}"))
        ]
        self.kinds = np.full(0x110000, _UNKNOWN, np.uint8)
        self._classify(np.arange(128))
        self.spaces = np.arange(256) < 128
        self.spaces[:128] &= self.kinds[:128] == _SPACE
        self.cache: dict[bytes, bytes] = {}

    def _neighbours(self, vocab: dict[str, int], end: str) -> np.ndarray:
        """For each pair of bytes, whether it stands inside some token."""
        value = {c: b for b, c in enumerate(self.characters)}
        inside = np.zeros(1 << 16, bool)
        for token in vocab:
            if token in self.special:
                continue
            coded = [value[c] for c in token.removesuffix(end)]
            for a, b in zip(coded, coded[1:], strict=False):
                inside[a << 8 | b] = True
        return inside

    def _classify(self, codes: np.ndarray) -> None:
        """Enter the kinds of characters, as the library's own patterns see them."""
        every = "".join(map(chr, codes.tolist()))
        self.kinds[codes] = _OTHER
        for kind, split in self.splits:
            for _, (start, stop) in split.pre_tokenize_str(every):
                self.kinds[codes[start:stop]] = kind

    def _normal(self, text: str) -> str:
        """The text as the vocabulary sees it: composed and in lower case."""
        if not text.isascii():
            try:
                text.encode("latin-1")  # composed already, and lower case changes single characters only
            except UnicodeEncodeError:
                return self.normalize(text)
            if "\x85" in text or "\xa0" in text:
                return self.normalize(text)
        return text.lower()

    def _piece_starts(self, codes: np.ndarray) -> np.ndarray:
        """Whether each character starts a piece; ``codes`` ends in white space."""
        kinds = self.kinds[codes]
        if (unknown := codes[kinds == _UNKNOWN]).size:
            self._classify(np.unique(unknown))
            kinds = self.kinds[codes]
        starts = np.ones(len(codes), bool)
        starts[1:] = (kinds[1:] != kinds[:-1]) | (kinds[1:] == _DIGIT)
        quotes = np.flatnonzero((codes[:-3] == _QUOTE) & starts[:-3])
        first, second = codes[quotes + 1], codes[quotes + 2]
        for ending in ("s", "t", "m", "d", "re", "ve", "ll"):
            found = first == ord(ending[0])
            if len(ending) == 2:
                found &= second == ord(ending[1])
            starts[quotes[found] + 1] = False
            starts[quotes[found] + 1 + len(ending)] = True
        return starts

    def fragments(self, texts: list[str]) -> tuple[list[bytes], np.ndarray]:
        """Fragments of normal texts, and where those of each text begin and end in the list."""
        joined = "\n".join([*texts, "\n\n"])
        data = np.frombuffer(joined.encode(), np.uint8)
        codes = data if joined.isascii() else np.frombuffer(joined.encode("utf-32-le"), "<u4")
        piece = self._piece_starts(codes)
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        bounds = np.concatenate([[0], np.cumsum(sizes + 1)])
        if len(codes) < len(data):
            at = np.flatnonzero(data & 0xC0 != 0x80)
            piece, char_starts = np.zeros(len(data), bool), piece
            piece[at] = char_starts
            bounds = at[bounds]
        forced = np.zeros(len(data), bool)
        forced[1:] = ~self.inside[data[:-1].astype(np.uint16) << 8 | data[1:]]
        space = self.spaces[data]
        forced &= ~piece & ~space
        begun = np.concatenate([[0], np.cumsum((piece | forced) & ~space)])
        # White space before every cut makes the fragments the words of the result.
        at = np.arange(len(data)) + np.cumsum(piece + 2 * forced.astype(np.int64))
        spread = np.full(at[-1] + 1, 0x20, np.uint8)
        spread[at] = data
        spread[at[forced] - 2] = _OPEN[0]
        return spread.tobytes().split(), begun[bounds]

    def _encode_new(self, fragments: list[bytes]) -> dict[bytes, bytes]:
        found = {}
        for tokenizer, is_open in ((self.closed, False), (self.open, True)):
            own = [f for f in fragments if f.endswith(_OPEN) == is_open]
            coded = ["".join(map(self.characters.__getitem__, f.removesuffix(_OPEN))) for f in own]
            for fragment, result in zip(own, tokenizer.encode_batch_fast(coded), strict=True):
                found[fragment] = np.array(result.ids, "<u4").tobytes()
        return found

    def _encode_plain(self, texts: list[str]) -> list[bytes]:
        """Ids of texts without special strings."""
        fragments, bounds = self.fragments([self._normal(t) for t in texts])
        new = [f for f in set(fragments) if f not in self.cache]
        if len(self.cache) + len(new) > CACHE_FRAGMENTS:
            self.cache.clear()
            new = list(set(fragments))
        known = self._encode_new(new)
        self.cache.update(known)
        ids = list(map(self.cache.__getitem__, fragments))
        for fragment in known:
            if len(fragment) > CACHE_BYTES:
                del self.cache[fragment]
        return [b"".join(ids[a:b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers; none for NULL."""
        sections = [self.find_special(t) if t and "<|" in t else [t or ""] for t in texts]
        plain = iter(self._encode_plain([s for parts in sections for s in parts[::2]]))
        return [
            b"".join([self.special[s] if i % 2 else next(plain) for i, s in enumerate(parts)]) for parts in sections
        ]


@lru_cache(maxsize=2)
def fragment_encoder(spec: str) -> FragmentEncoder:
    """The encoder of this Python worker for a tokenizer, kept from task to task."""
    return FragmentEncoder(spec)


def _text_chunks(texts: list[str | None]) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about ``CHUNK_CHARS`` characters."""
    start = held = 0
    for i, text in enumerate(texts):
        held += len(text or "")
        if held >= CHUNK_CHARS:
            yield start, i + 1
            start, held = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def encode_texts(docs: DataFrame, tokenizer_file: str, text_column: str = "text", ids_column: str = "token_ids") -> DataFrame:
    """``docs`` with the text column replaced by ``ids_column``, the token ids as an array.

    The tokenizer is a word-end BPE vocabulary of the tokenizers library; ids equal the
    library's own, without added special tokens.  Special strings inside texts get their
    special ids.  NULL and empty texts have no ids.  Every row is kept, repeated ones too, with
    its other columns; one that is called like the ids column is replaced.  No rows move
    between tasks.
    """
    spec = tokenizer_spec(tokenizer_file)
    kept = [c for c in docs.columns if c not in (text_column, ids_column)]
    plain = docs.select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{text_column}`")).toDF(
        *[f"column_{i}" for i in range(len(kept))], "text"
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = fragment_encoder(spec)
        for batch in batches:
            texts = batch.column(len(kept)).to_pylist()
            for start, stop in _text_chunks(texts):
                found = encoder.encode(texts[start:stop])
                ends = np.concatenate([[0], np.cumsum([len(f) // 4 for f in found])]).astype(np.int32)
                ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(found), "<i4")))
                part = batch.slice(start, stop - start)
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], ids], [*part.schema.names[:-1], "ids"])

    fields = "".join(f"{f.name} {f.dataType.simpleString()}, " for f in plain.schema.fields[:-1])
    return plain.mapInArrow(encode, f"{fields}ids array<int>").toDF(*kept, ids_column)


def decode_ids(docs: DataFrame, tokenizer_file: str, ids_column: str = "token_ids", text_column: str = "decoded") -> DataFrame:
    """``docs`` with ``text_column``: the text that the tokenizers library decodes from the ids.

    Special tokens are kept.  A vocabulary without a decoder gives its tokens joined by spaces,
    word ends included.  NULL and empty arrays give an empty text.  All rows and other columns
    are kept; one that is called like the text column is replaced.
    """
    spec = tokenizer_spec(tokenizer_file)
    kept = [c for c in docs.columns if c != text_column]
    plain = docs.select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{ids_column}`")).toDF(
        *[f"column_{i}" for i in range(len(kept))], "ids"
    )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark runs a decoding worker beside each encoding one and lets them change roles, so
        # every worker would come to hold the encoder's fragments.
        fragment_encoder.cache_clear()
        data = json.loads(spec)
        known = data["model"]["vocab"] | {t["content"]: t["id"] for t in data["added_tokens"]}
        names = [""] * (max(known.values()) + 1)
        for token, number in known.items():
            names[number] = token
        if data["decoder"] is None:
            decoded = None
        else:
            from tokenizers import Tokenizer

            decoded = Tokenizer.from_str(spec).decode_batch
        del data, known
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                ids = [i or [] for i in part.column(len(kept)).to_pylist()]
                if decoded is None:
                    texts = [" ".join(map(names.__getitem__, i)) for i in ids]
                else:
                    texts = decoded(ids, skip_special_tokens=False)
                arrays = [*part.columns[:-1], pa.array(texts, pa.string())]
                yield pa.RecordBatch.from_arrays(arrays, [*part.schema.names[:-1], "text"])

    fields = "".join(f"{f.name} {f.dataType.simpleString()}, " for f in plain.schema.fields[:-1])
    return plain.mapInArrow(decode, f"{fields}text string").toDF(*kept, text_column)


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the text decoded from them."""
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    decoded = decode_ids(encode_texts(docs, tokenizer_file), tokenizer_file)
    return decoded.select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
