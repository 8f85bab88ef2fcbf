"""BPE encoding and decoding with any ``tokenizers`` BPE file whose text is split at white space.

Text is cut at ASCII white space (``bytes.split``), which such a tokenizer never joins across;
each distinct piece is encoded once and remembered. A piece without
white space may still be very long (a data dump, a script without spaces).
Such a piece is encoded as a tree: its halves are encoded on their own, and
around each join a growing window is encoded again until it repeats a token
of the left half and a token of the right half at the same places. Adjacent
tokens of a BPE result are valid whatever surrounds them, so the three parts
then form exactly the encoding of the whole.

Null and empty texts give no ids and an empty decoded text.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from schoolrisk.llm.common import map_batches

#: Pieces longer than this are encoded as a tree of halves of at most this length.
LONG_PIECE = 4096
#: Distinct pieces remembered by a worker before it starts afresh.
CACHE_PIECES = 500_000
#: Remembered pieces are at most this long.
CACHE_LENGTH = 64

Tokens = list[tuple[int, int]]  #: (token id, length in UTF-8 bytes of the model's symbols)


class BpeEncoder:
    """Encodes and decodes texts exactly as the tokenizer file prescribes."""

    def __init__(self, tokenizer_json: str, long_piece: int = LONG_PIECE):
        self.long_piece = max(2, long_piece)
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        added = self.tokenizer.get_added_tokens_decoder()
        self.added = {token.content: i for i, token in added.items()}
        self.split_added = re.compile("(" + "|".join(map(re.escape, self.added)) + ")") if added else None
        self.known: dict[bytes, tuple[bytes, str]] = {}

    def _symbols(self, part: str) -> Tokens:
        return [(t.id, t.offsets[1] - t.offsets[0]) for t in self.tokenizer.model.tokenize(part)]

    def _tree(self, word: str) -> Tokens:
        """Tokens of one unsplit word given in the model's own symbols."""
        parts = [word[i:i + self.long_piece // 2] for i in range(0, len(word), self.long_piece // 2)]
        level = [(part.encode(), self._symbols(part)) for part in parts]
        if any(sum(n for _, n in tokens) != len(part) for part, tokens in level):
            return self._symbols(word)  # the model leaves out symbols it does not know, so lengths tell no places
        while len(level) > 1:
            joined = [self._join(*level[i], *level[i + 1]) for i in range(0, len(level) - 1, 2)]
            level = joined + level[len(joined) * 2:]
        return level[0][1]

    def _join(self, left: bytes, a: Tokens, right: bytes, b: Tokens) -> tuple[bytes, Tokens]:
        """Tokens of ``left + right`` from the tokens of both."""
        whole, reach = left + right, 32
        while reach < max(len(left), len(right)):
            start, stop = max(0, len(left) - reach), min(len(whole), len(left) + reach)
            ends_a, ends_b = _ends(a, 0), _ends(b, len(left))
            start = max((e for e in ends_a if e <= start and not _inside(whole, e)), default=0)
            while _inside(whole, stop):
                stop += 1
            window = self._symbols(whole[start:stop].decode())
            head = _first_common(ends_a, a, _ends(window, start), window, limit=len(left))
            tail = _last_common(ends_b, b, _ends(window, start), window, stop, len(whole))
            if head and tail and head[1] <= tail[1]:
                return whole, a[:head[0]] + window[head[1]:tail[1]] + b[tail[0]:]
            reach *= 2
        return whole, self._symbols(whole.decode())

    def _long(self, piece: str) -> list[int]:
        ids: list[int] = []
        for part in self.split_added.split(piece) if self.split_added else [piece]:
            if part in self.added:
                ids.append(self.added[part])
            elif part:
                text = self.tokenizer.normalizer.normalize_str(part) if self.tokenizer.normalizer else part
                for word, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text):
                    ids += [i for i, _ in (self._tree(word) if len(word) > self.long_piece
                                           else self._symbols(word))]
        return ids

    def _learn(self, pieces: set[bytes]) -> dict[bytes, tuple[bytes, str]]:
        found: dict[bytes, list[int]] = {p: [] for p in pieces}
        short = [p for p in pieces if len(p) <= self.long_piece]
        for start in range(0, len(short), 1000):
            part = short[start:start + 1000]
            coded = self.tokenizer.encode([p.decode() for p in part], is_pretokenized=True, add_special_tokens=False)
            for word, token in zip(coded.word_ids, coded.ids):
                found[part[word]].append(token)
        for piece in pieces:
            if len(piece) > self.long_piece:
                found[piece] = self._long(piece.decode())
        return {p: (np.array(ids, "<u4").tobytes(), self.tokenizer.decode(ids, skip_special_tokens=False))
                for p, ids in found.items()}

    def __call__(self, texts: list[bytes | None]) -> list[tuple[bytes, str]]:
        """For each UTF-8 text its ids as little-endian 32-bit integers, and the text decoded from them."""
        split = [text.split() if text else [] for text in texts]
        known = self.known
        new = self._learn({p for pieces in split for p in pieces if p not in known})
        table = known | new if len(new) > 50_000 else known
        if table is known:
            known.update(new)
        out = []
        for pieces in split:
            pairs = [pair for pair in map(table.__getitem__, pieces) if pair[0]]
            out.append((b"".join([p[0] for p in pairs]), " ".join([p[1] for p in pairs])))
        if len(known) > CACHE_PIECES:
            known.clear()
        else:
            for piece in new:
                if len(piece) > CACHE_LENGTH:
                    known.pop(piece, None)
        return out


@lru_cache(maxsize=1)
def shared_encoder(tokenizer_json: str, long_piece: int) -> BpeEncoder:
    """The encoder of a Python worker: its remembered pieces serve all tasks that the worker runs."""
    return BpeEncoder(tokenizer_json, long_piece)


def _inside(text: bytes, at: int) -> bool:
    """Whether a cut there would divide a character of a UTF-8 text."""
    return at < len(text) and text[at] & 0xC0 == 0x80


def _ends(tokens: Tokens, start: int) -> list[int]:
    """Where each token ends, from the start of the joined text."""
    out = []
    for _, n in tokens:
        out.append(start := start + n)
    return out


def _first_common(ends_a: list[int], a: Tokens, ends_w: list[int], window: Tokens, limit: int) -> tuple[int, int] | None:
    """Positions just after the first token that ``a`` and the window share; the last token of ``a`` is not firm."""
    at = {(end, a[i][0], a[i][1]): i for i, end in enumerate(ends_a[:-1]) if end < limit}
    for j, end in enumerate(ends_w[:-1]):
        if (i := at.get((end, *window[j]))) is not None:
            return i + 1, j + 1
    return None


def _last_common(ends_b: list[int], b: Tokens, ends_w: list[int], window: Tokens, stop: int, length: int) -> tuple[int, int] | None:
    """Positions of the last token that ``b`` and the window share; a cut window's last token is not firm."""
    at = {(end, b[i][0], b[i][1]): i for i, end in enumerate(ends_b)}
    for j in range(len(window) - 1 - (stop < length), -1, -1):
        if (i := at.get((ends_w[j], *window[j]))) is not None:
            return i, j
    return None


def encode_documents(docs: DataFrame, tokenizer_json: str, long_piece: int = LONG_PIECE) -> DataFrame:
    """Per document ``doc_id``, ``ids`` (binary, little-endian unsigned 32-bit) and ``decoded`` text.

    ``tokenizer_json`` is the content of the tokenizer file. Other columns of
    ``docs`` are not read.
    """
    def encode(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = shared_encoder(tokenizer_json, long_piece)(batch["text"].cast(pa.binary()).to_pylist())
        return pa.record_batch({"doc_id": batch["doc_id"],
                                "ids": pa.array([f[0] for f in found], pa.binary()),
                                "decoded": pa.array([f[1] for f in found], pa.string())})

    return map_batches(docs.select("doc_id", "text"), encode, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids binary, decoded string")
