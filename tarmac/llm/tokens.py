"""Token ids of whole texts by a public tokenizer, for use inside Python tasks.

The vocabularies handled here never join characters across the start of a word, so the ids
of a text are the ids of its words in order.  Each distinct word is encoded once per Python
worker and then looked up, which is far cheaper than encoding running text.  Texts whose
white space does not allow that cut are given whole to the tokenizers library, and so the
ids always equal the library's own.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np

#: Distinct words that one Python worker remembers, and the longest of them in characters.
CACHE_WORDS = 1_200_000
CACHE_CHARS = 64
#: Starts of words whose prefix counts are remembered: characters of the longest, and how many.
START_CHARS, MAX_STARTS = 8, 500_000

#: White space as the tokenizers see it (the White_Space property).
_SPACES = (9, 10, 11, 12, 13, 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)
_SPACE_TABLE = np.zeros(0x3001, bool)
_SPACE_TABLE[list(_SPACES)] = True
_SPACE_CLASS = "".join(map(chr, _SPACES))
_NOT_SPACE = f"[^{_SPACE_CLASS}]+"

#: Control characters that are white space for ``str.split`` but not for the tokenizers.
CONTROLS = ("\x1c", "\x1d", "\x1e", "\x1f")
#: A space that the byte-level split keeps together with the white space around it.
_LOOSE_SPACE = re.compile(r"\s \s|\s \Z|[\x00\x1c-\x1f]")
_TWO_SPACES = re.compile(r"\s\s")
#: Tokens never join a letter or digit with a mark after it, so words are kept without the mark.
#: (The lower case of İ ends in a combining dot, which does join.)
_MARK = re.compile(r"""[.,;:!?*%&$#)"](?<=[^\W_İ].)""")


def _fold(text: str) -> str:
    """Lower case where it changes nothing else: not beside combining characters or special strings."""
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return text
    return text if "<|" in text else text.lower()


def tokenizer_spec(path: str) -> str:
    """Contents of a tokenizers ``.json`` file, read where the job is defined.

    Tasks get the contents (a few MB, fixed by the vocabulary), so the file need not exist
    on the machines that run them.
    """
    with open(path, encoding="utf-8") as file:
        return file.read()


class WordEncoder:
    """Encodes texts as the library does, one distinct word at a time."""

    def __init__(self, spec: str) -> None:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        # Byte-level vocabularies keep the space before a word; the others drop white space.
        self.spaced = len(self.tokenizer.encode("a b", add_special_tokens=False).ids) != len(
            self.tokenizer.encode("a  b", add_special_tokens=False).ids
        )
        self.folds = self._ids(["Ab"]) == self._ids(["ab"])
        self.cache: dict[str, bytes] = {}

    def _ids(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in found]

    def _words(self, text: str) -> list[str] | None:
        if self.spaced:
            # Single spaces, line ends and empty lines between words need no closer look.
            plain = " ".join(text.split()) == text.replace("\n\n", " ").replace("\n", " ")
            plain = plain and "\0" not in text and "\n\n<|" not in text
            if not plain and _LOOSE_SPACE.search(text):
                return None
            if plain or not _TWO_SPACES.search(text):
                text = text.replace("\n", "\0\n\0")
            return _MARK.sub("\0\\g<0>", text).replace(" ", "\0 ").split("\0")
        if any(c in text for c in CONTROLS):
            return None
        return _MARK.sub(r" \g<0>", _fold(text) if self.folds else text).split()

    def encode(self, text: str | None) -> bytes:
        """Ids of ``text`` as little-endian unsigned 32-bit integers; none for NULL."""
        if not text:
            return b""
        words = self._words(text)
        if words is None:
            return self._ids([text])[0]
        try:
            return b"".join(map(self.cache.__getitem__, words))
        except KeyError:
            new = [word for word in set(words) if word not in self.cache]
        if len(self.cache) + len(new) > CACHE_WORDS:
            self.cache.clear()
            new = list(set(words))
        known = dict(zip(new, self._ids(new), strict=True))
        self.cache.update((w, ids) for w, ids in known.items() if len(w) <= CACHE_CHARS)
        return b"".join([known[w] if w in known else self.cache[w] for w in words])


@lru_cache(maxsize=4)
def word_encoder(spec: str) -> WordEncoder:
    """The encoder of this Python worker for a tokenizer, kept from task to task."""
    return WordEncoder(spec)


def with_end(ids: bytes, end_id: int) -> np.ndarray:
    """Ids of a document followed by its end id."""
    return np.frombuffer(ids + int(end_id).to_bytes(4, "little"), "<u4")


class PrefixCounter:
    """Exact token counts of every prefix of a text, for BPE with a word-end mark.

    Byte pair encoding of a prefix differs from that of a longer prefix only by its last
    tokens: a sequence of tokens is an encoding exactly when each adjacent pair is one.  So
    the encoding of ``piece[:i]`` is that of some shorter ``piece[:j]`` plus one token, and
    a table over ``i`` holds the last token and the count of every prefix.  A text cut at
    ``i`` ends a word there, so each prefix is closed by a token that carries the end mark.
    """

    def __init__(self, spec: str) -> None:
        import json

        import regex

        self.encoder = word_encoder(spec)
        model = json.loads(spec)["model"]
        self.end = model["end_of_word_suffix"]
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.rank = {(a, b): i for i, (a, b) in enumerate(merges)}
        self.parts = {a + b: (a, b) for a, b in merges}
        self.vocab = set(model["vocab"])
        self.longest = max(len(t) - len(self.end) * t.endswith(self.end) for t in self.vocab)
        pattern = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{L}\p{N}" + _SPACE_CLASS + "]+"
        self.split = regex.compile(pattern).findall
        self.pairs: dict[tuple[str, str], bool] = {}
        self.edges: dict[tuple[str, int], list[tuple[str, float, float]]] = {}
        self.starts: dict[str, tuple[str, int, int]] = {}
        self.cache: dict[str, bytes] = {}

    def _edge(self, token: str, side: int) -> list[tuple[str, float, float]]:
        """Tokens at one edge while ``token`` is built: (token, rank made at, rank used at)."""
        if (found := self.edges.get((token, side))) is None:
            found, used, edge = [], float("inf"), token
            while parts := self.parts.get(edge):
                made = self.rank[parts]
                found.append((edge, made, used))
                edge, used = parts[side], made
            found.append((edge, -1, used))
            self.edges[token, side] = found
        return found

    def _stay_apart(self, left: str, right: str) -> bool:
        """Whether encoding ``left + right`` gives just these two tokens."""
        if (apart := self.pairs.get((left, right))) is None:
            apart = True
            for a, made_a, used_a in self._edge(left, 1):
                for b, made_b, used_b in self._edge(right, 0):
                    rank = self.rank.get((a, b))
                    # At equal ranks the pair further left is merged first.
                    if rank is not None and made_a < rank < used_a and made_b < rank <= used_b:
                        apart = False
            if len(self.pairs) > 500_000:
                self.pairs.clear()
            self.pairs[left, right] = apart
        return apart

    def piece(self, piece: str) -> list[int]:
        """Token counts of ``piece[:i]`` for i from 1, each closed by the end mark."""
        vocab, apart, end = self.vocab, self._stay_apart, self.end
        last, open_count, closed = [""], [0], []
        if len(self.starts) > MAX_STARTS:
            self.starts.clear()
        for i in range(1, len(piece) + 1):
            # Words that start alike share the first rows of their tables.
            if i <= START_CHARS and (known := self.starts.get(piece[:i])):
                last.append(known[0])
                open_count.append(known[1])
                closed.append(known[2])
                continue
            count = 0
            token = None
            for j in range(max(0, i - self.longest), i):
                part = piece[j:i]
                before = last[j]
                if token is None and part in vocab and (not j or (before and apart(before, part))):
                    token, total = part, open_count[j] + 1
                if not count and part + end in vocab and (not j or (before and apart(before, part + end))):
                    count = open_count[j] + 1
                if count and token is not None:
                    break
            last.append(token or "")
            open_count.append(total if token else 0)
            closed.append(count)
            if i <= START_CHARS:
                self.starts[piece[:i]] = last[-1], open_count[-1], count
        return closed

    def _by_library(self, word: str) -> list[int]:
        tokenizer = self.encoder.tokenizer
        cuts = [word[:i] for i in range(1, len(word) + 1)]
        return [len(e.ids) for e in tokenizer.encode_batch_fast(cuts, add_special_tokens=False)]

    def word(self, word: str) -> list[int]:
        """Token counts of ``word[:i]`` for i from 1; ``word`` holds no white space."""
        plain = word.lower() if word.isascii() else self.encoder.tokenizer.normalizer.normalize_str(word)
        if len(plain) != len(word) or "İ" in word or "<|" in word:
            return self._by_library(word)  # a cut may change what stands before it
        counts: list[int] = []
        done = 0
        for piece in self.split(plain):
            if piece[0] == "'" and len(piece) > 1 and piece[1].isalpha():
                own = [1, *[len(self.piece_tokens(piece[:i])) for i in range(2, len(piece) + 1)]]
            elif piece.isascii() and piece.isprintable():
                own = self.piece(piece)
            else:
                coded = piece.encode()
                ends = np.cumsum([len(c.encode()) for c in piece]) - 1
                every = self.piece("".join(map(_BYTE_CHARS.__getitem__, coded)))
                own = [every[e] for e in ends]
            counts += [done + n for n in own]
            done = counts[-1]
        return counts

    def piece_tokens(self, text: str) -> list[int]:
        return self.encoder.tokenizer.encode(text, add_special_tokens=False).ids

    def prefixes(self, text: str | None) -> np.ndarray:
        """Token count of ``text[:i]`` for every i from 0 to the length of the text."""
        text = text or ""
        counts = np.zeros(len(text) + 1, np.int64)
        parts = _MARK.sub(r" \g<0>", _fold(text))
        words = parts.split() if not any(c in text for c in CONTROLS) else re.findall(_NOT_SPACE, parts)
        if not words:
            return counts
        tables = []
        for word in words:
            if (table := self.cache.get(word)) is None:
                table = np.array(self.word(word), "<i4").tobytes()
                if len(word) <= CACHE_CHARS:
                    if len(self.cache) >= CACHE_WORDS:
                        self.cache.clear()
                    self.cache[word] = table
            tables.append(table)
        inner = np.frombuffer(b"".join(tables), "<i4")
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(sizes)
        totals = np.concatenate([[0], np.cumsum(inner[ends - 1])])
        # Characters inside words, in order; the white space between them adds nothing.
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
        inside = ~_is_space(codes)
        counts[1:][inside] = inner + np.repeat(totals[:-1], sizes)
        return _carry(counts, inside)


def _is_space(codes: np.ndarray) -> np.ndarray:
    return _SPACE_TABLE[np.minimum(codes, 0x3000)] & (codes <= 0x3000)


def _carry(counts: np.ndarray, inside: np.ndarray) -> np.ndarray:
    """White space keeps the count of the word before it."""
    at = np.where(np.concatenate([[True], inside]), np.arange(len(counts)), 0)
    return counts[np.maximum.accumulate(at)]


def _byte_characters() -> list[str]:
    """The printable character by which byte-level vocabularies write each byte."""
    kept = set(chain(range(33, 127), range(161, 173), range(174, 256)))
    table, extra = [], 256
    for byte in range(256):
        table.append(chr(byte if byte in kept else extra))
        extra += byte not in kept
    return table


_BYTE_CHARS = _byte_characters()


@lru_cache(maxsize=2)
def prefix_counter(spec: str) -> PrefixCounter:
    """The prefix counter of this Python worker for a tokenizer."""
    return PrefixCounter(spec)
