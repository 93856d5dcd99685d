"""Streaming byte-pair encoding and decoding.

Encoding reads a word byte by byte and keeps, for every prefix, the last token
of that prefix's encoding. A prefix has exactly one such token: one that ends
there and whose boundary with the encoding before it no merge would cross. The
token sequence of any later prefix runs through one of the last ``lookahead``
positions (no token is longer), so as soon as the paths back from all of them
meet, everything before the meeting point can never change and is emitted. The
state kept is a window of a few lookaheads, whatever the length of the word.

Decoding joins the tokens' bytes and turns them into text with an incremental
UTF-8 state machine; bytes that are not UTF-8 become U+FFFD.
"""

from __future__ import annotations

import array
import codecs
import hashlib
import heapq
import json
import re
import sys
from collections.abc import Iterable, Iterator

import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from cohortcast.llm.columns import with_text_columns

# How byte-level tokenizers of this family cut text into words before merging.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# A blank before visible text always starts a word, so a text can be cut there.
CUT = re.compile(r" (?!\s|$)")
NEVER = 1 << 60
MOST_KEPT = 100_000  # words and prefixes remembered, about 40 MB
SHORT = 64


def byte_alphabet() -> dict[str, int]:
    """The printable stand-in character of each byte in a byte-level vocabulary file."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class BytePairCoder:
    """Encoder and decoder of one byte-level tokenizer file (JSON text)."""

    def __init__(self, tokenizer_json: str) -> None:
        spec = json.loads(tokenizer_json)
        alphabet = byte_alphabet()
        raw = lambda token: bytes(alphabet[c] for c in token)
        vocab = spec["model"]["vocab"]
        self.ids = {raw(t): i for t, i in vocab.items() if all(c in alphabet for c in t)}
        self.bytes_of = {i: b for b, i in self.ids.items()}
        self.rank: dict[tuple[int, int], int] = {}
        self.halves: dict[int, tuple[int, int]] = {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = (vocab[t] for t in (pair.split(" ") if isinstance(pair, str) else pair))
            self.rank[left, right] = rank
            self.halves.setdefault(self.ids[self.bytes_of[left] + self.bytes_of[right]], (left, right))
        self.specials = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.bytes_of |= {i: s.encode() for s, i in self.specials.items()}
        self.special_split = re.compile("(" + "|".join(map(re.escape, self.specials)) + ")") if self.specials else None
        self.lookahead = max(map(len, self.ids))
        self._edges: dict[tuple[int, int], list[tuple[int, int]]] = {}
        self._meets: dict[tuple[int, int], bool] = {}
        self._whole: dict[int, bool] = {}
        self._prefixes: dict[bytes, tuple[int, bytes]] = {b"": (-1, b"")}
        self._kept: dict[str, bytes] = {}

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """The pieces that stand at one end of a token while it is built, and when each is merged away."""
        if (found := self._edges.get((token, side))) is None:
            found, piece, gone = [], token, NEVER
            while True:
                found.append((piece, gone))
                if piece not in self.halves:
                    break
                gone = self.rank[self.halves[piece]]
                piece = self.halves[piece][side]
            found.reverse()
            self._edges[token, side] = found
        return found

    def _apart(self, left: int, right: int, until: int = NEVER) -> bool:
        """Whether no merge before ``until`` joins the end of one token to the start of the next."""
        a, b = self._edge(left, 1), self._edge(right, 0)
        i = j = 0
        while True:
            (x, x_gone), (y, y_gone) = a[i], b[j]
            joined = self.rank.get((x, y), NEVER)
            if joined < until and joined < x_gone and joined <= y_gone:
                return False
            if x_gone == y_gone == NEVER:
                return True
            if x_gone <= y_gone:
                i += 1
            else:
                j += 1

    def _reachable(self, token: int) -> bool:
        """Whether a token's own bytes encode to that token."""
        if (known := self._whole.get(token)) is None:
            halves = self.halves.get(token)
            known = halves is None or (all(map(self._reachable, halves))
                                       and self._apart(*halves, until=self.rank[halves]))
            self._whole[token] = known
        return known

    def _fits(self, before: int, token: int) -> bool:
        if before < 0:
            return self._reachable(token)
        if (known := self._meets.get((before, token))) is None:
            if len(self._meets) > MOST_KEPT:
                self._meets.clear()
            known = self._meets[before, token] = self._reachable(token) and self._apart(before, token)
        return known

    def _short(self, word: bytes) -> tuple[int, bytes]:
        """``encode_word`` for a word within one lookahead, where nothing is settled before its end.

        Gives the last token and all ids. Words share most of their prefixes, so those are kept.
        """
        if (known := self._prefixes.get(word)) is None:
            ids, fits = self.ids, self._meets
            for start in range(len(word)):
                token = ids.get(word[start:])
                if token is not None:
                    before, code = self._short(word[:start])
                    if fits.get((before, token)) or self._fits(before, token):
                        known = self._prefixes[word] = token, code + token.to_bytes(4, "little")
                        break
        return known

    def encode_word(self, word: bytes) -> Iterator[int]:
        """The tokens of one word, each as soon as no later byte can change it."""
        last, size, base = [-1], [0], 0
        ids, most = self.ids, self.lookahead
        for end in range(1, len(word) + 1):
            for start in range(max(base, end - most), end):
                token = ids.get(word[start:end])
                if token is not None and last[start - base] is not None and self._fits(last[start - base], token):
                    last.append(token)
                    size.append(end - start)
                    break
            else:
                last.append(None)
                size.append(0)
            if len(last) > 4 * most:
                settled = self._settled(size, most)
                yield from self._path(last, size, settled)
                del last[:settled], size[:settled]
                base += settled
        yield from self._path(last, size, len(last) - 1)

    @staticmethod
    def _settled(size: list[int], lookahead: int) -> int:
        """The latest position that the paths from all recent positions share."""
        heads = [-i for i in range(len(size) - lookahead, len(size))]
        heapq.heapify(heads)
        while heads[0] != -(low := -max(heads)):
            at = -heapq.heappop(heads)
            while heads and -heads[0] == at:
                heapq.heappop(heads)
            heapq.heappush(heads, -(at - size[at]))
        return low

    @staticmethod
    def _path(last: list[int], size: list[int], end: int) -> list[int]:
        out = []
        while end > 0:
            out.append(last[end])
            end -= size[end]
        return out[::-1]

    def _word(self, word: str) -> bytes:
        raw = word.encode("utf-8", "replace")
        if len(raw) > SHORT:
            return b"".join(t.to_bytes(4, "little") for t in self.encode_word(raw))
        if len(self._prefixes) > MOST_KEPT:
            self._prefixes = {b"": (-1, b"")}
        return self._short(raw)[1]

    def _piece(self, piece: str) -> bytes:
        """Token ids of a piece of text as little-endian 32-bit integers."""
        if (known := self._kept.get(piece)) is None:
            known = b"".join(map(self._word, SPLIT.findall(piece)))
            if len(piece) < 100:
                if len(self._kept) > MOST_KEPT:
                    self._kept.clear()
                self._kept[piece] = known
        return known

    def encode(self, text: str | None) -> bytes:
        """Token ids of a text as little-endian 32-bit integers; null and empty texts have none."""
        if not text:
            return b""
        parts = self.special_split.split(text) if self.special_split else [text]
        out = []
        for i, part in enumerate(parts):
            if i % 2:
                out.append(self.specials[part].to_bytes(4, "little"))
            elif part:
                first, *rest = CUT.split(part)
                out.append(self._piece(first))
                known = self._kept.get
                out.extend([known(p) or self._piece(p) for p in [" " + r for r in rest]])
        return b"".join(out)

    def decode(self, ids: Iterable[int]) -> str:
        """The text of token ids."""
        machine = codecs.getincrementaldecoder("utf-8")("replace")
        out, some = [], []
        for token in map(self.bytes_of.__getitem__, ids):
            some.append(token)
            if len(some) == 4096:
                out.append(machine.decode(b"".join(some)))
                some = []
        return "".join([*out, machine.decode(b"".join(some), final=True)])


def read_ids(ids: bytes) -> array.array:
    out = array.array("I", ids)
    if sys.byteorder == "big":
        out.byteswap()
    return out


_CODERS: dict[str, BytePairCoder] = {}


def coder_of(tokenizer_json: str) -> BytePairCoder:
    """The coder of a tokenizer file, kept while the worker process lives."""
    key = hashlib.sha256(tokenizer_json.encode()).hexdigest()
    if key not in _CODERS:
        _CODERS.clear()
        _CODERS[key] = BytePairCoder(tokenizer_json)
    return _CODERS[key]


def encode_texts(docs: DataFrame, tokenizer_json: str, text_col: str = "text", ids_name: str = "token_ids",
                 decoded_name: str = "decoded") -> DataFrame:
    """``docs`` with each text's token ids (binary, little-endian 32-bit) and the text decoded from them.

    Null and empty texts have no tokens and decode to an empty text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def make():
        coder = coder_of(shared.value)

        def run(texts):
            ids = [coder.encode(t) for t in texts]
            return ids, [coder.decode(read_ids(i)) for i in ids]
        return run

    return with_text_columns(docs, text_col, [(ids_name, T.BinaryType()), (decoded_name, T.StringType())], make)
