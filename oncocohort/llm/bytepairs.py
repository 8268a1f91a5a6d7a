"""Byte-level BPE in linear time, without replaying the merges.

An Aho-Corasick automaton over the vocabulary, with bytes mapped to Latin-1
characters, finds the longest token that starts at each byte.  The encoder takes
longest tokens from the left and steps back to shorter ones whenever two neighbours
could not stand side by side after merging.  Whether two tokens may be neighbours
follows from undoing their last merges one at a time, and is remembered per pair.
The result is the one that merging by rank gives.

A null text counts as empty and has no tokens.
"""

from __future__ import annotations

import base64
import hashlib

import ahocorasick
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_library
from .common import per_text, table, text_or_empty, tokenizer_file

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
REMEMBERED = 1 << 19
_LOADED: dict[str, BytePairs] = {}


class BytePairs:
    """Encoder and decoder for one vocabulary of byte strings and ranks."""

    def __init__(self, ranks: dict[bytes, int], split: str = SPLIT):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.sizes = {rank: len(token) for rank, token in self.tokens.items()}
        self.pieces = regex.compile(split)
        self.shorter: dict[int, int] = {}
        self.halves: dict[int, tuple[int, int]] = {}
        self.merged: dict[tuple[int, int], int] = {}
        self.neighbours: dict[tuple[int, int], bool] = {}
        self.known: dict[str, tuple[int, ...]] = {}
        self.automaton = ahocorasick.Automaton()
        for rank, token in sorted(self.tokens.items()):
            self.automaton.add_word(token.decode("latin-1"), (rank, len(token)))
            prefix = next((ranks[token[:n]] for n in range(len(token) - 1, 0, -1) if token[:n] in ranks), None)
            if prefix is not None:
                self.shorter[rank] = prefix
            self._learn_halves(rank, token)
        self.automaton.make_automaton()

    def _learn_halves(self, rank: int, token: bytes) -> None:
        """Find the two tokens whose merge makes this one; lower ranks are known already."""
        for n in range(len(token) - 1, 0, -1):
            left, right = self.ranks.get(token[:n]), self.ranks.get(token[n:])
            if left is None or right is None or max(left, right) >= rank:
                continue
            if self._may_touch(left, right):
                self.halves[rank] = (left, right)
                self.merged[left, right] = rank
                return

    def _may_touch(self, left: int, right: int) -> bool:
        """Whether merging by rank can leave ``left`` and ``right`` side by side.

        The later of the two merges is undone each time; if the tokens that then
        touch would have merged with each other before it, the pair cannot occur.
        """
        before = None
        while True:
            joint = self.merged.get((left, right))
            if joint is not None and (before is None or joint < before):
                return False
            split_left, split_right = self.halves.get(left), self.halves.get(right)
            if split_left and (left > right or not split_right):
                before, left = left, split_left[1]
            elif split_right:
                before, right = right + 1, split_right[0]
            else:
                return True

    def _fits(self, left: int, right: int) -> bool:
        """Decide and remember whether two tokens may be neighbours."""
        if len(self.neighbours) >= REMEMBERED:
            self.neighbours.clear()
        fits = self.neighbours[left, right] = self._may_touch(left, right)
        return fits

    def encode_piece(self, piece: bytes) -> tuple[int, ...]:
        """Token ids of one piece of the split pattern."""
        whole = self.ranks.get(piece)
        if whole is not None:
            return (whole,)
        longest = [-1] * len(piece)
        for end, (rank, size) in self.automaton.iter(piece.decode("latin-1")):
            longest[end - size + 1] = rank
        sizes, shorter, neighbours, out, closed = self.sizes, self.shorter, self.neighbours, [], set()
        at, token, last = 0, longest[0] if piece else None, None
        while at < len(piece):
            while token is not None:
                end = at + sizes[token]
                if end not in closed:
                    if last is None:
                        break
                    fits = neighbours.get((last, token))
                    if self._fits(last, token) if fits is None else fits:
                        break
                token = shorter.get(token)
            if token is None:
                closed.add(at)
                token = out.pop()
                last = out[-1] if out else None
                at -= sizes[token]
                token = shorter.get(token)
                continue
            out.append(token)
            at, last = end, token
            token = longest[at] if at < len(piece) else None
        return tuple(out)

    def encode(self, text: str) -> list[int]:
        """Token ids of a whole text, each piece encoded by itself."""
        known, out = self.known, []
        for piece in self.pieces.findall(text):
            ids = known.get(piece)
            if ids is None:
                ids = self.encode_piece(piece.encode("utf-8"))
                if len(piece) <= 64:
                    if len(known) >= REMEMBERED:
                        known.clear()
                    known[piece] = ids
            out += ids
        return out

    def decode(self, ids: list[int]) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.tokens.__getitem__, ids))


def read_ranks(raw: bytes) -> dict[bytes, int]:
    """Parse a rank file: one base64 token and its rank per line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, raw.splitlines()) if token}


def load_encoder(raw: bytes) -> BytePairs:
    """The encoder for a rank file's content, built once per Python process."""
    key = hashlib.sha256(raw).hexdigest()
    if key not in _LOADED:
        _LOADED[key] = BytePairs(read_ranks(raw))
    return _LOADED[key]


def share_file(spark: SparkSession, path: str):
    """Broadcast a vocabulary file, whose size does not depend on the corpus."""
    with open(path, "rb") as f:
        return spark.sparkContext.broadcast(f.read())


def encode_texts(docs: DataFrame, ranks_path: str, text: str = "text", output: str = "ids") -> DataFrame:
    """``docs`` with the token ids of each whole text."""
    ship_library(docs.sparkSession)
    raw = share_file(docs.sparkSession, ranks_path)
    return docs.withColumn(output, per_text(lambda t: load_encoder(raw.value).encode(t), "array<int>",
                                            text_or_empty(text)))


def decode_ids(rows: DataFrame, ranks_path: str, ids: str = "ids", output: str = "decoded") -> DataFrame:
    """``rows`` with the bytes that each list of ids stands for (no bytes for a null list)."""
    ship_library(rows.sparkSession)
    raw = share_file(rows.sparkSession, ranks_path)
    return rows.withColumn(output, per_text(
        lambda x: load_encoder(raw.value).decode([] if x is None else list(x)), "binary", F.col(ids)))


def round_trip_digests(docs: DataFrame, ranks_path: str, text: str = "text") -> DataFrame:
    """Encode and decode each text in one pass: n_tokens, ids_sha256 and decoded_sha256.

    The ids are hashed in decimal, joined by commas.
    """
    ship_library(docs.sparkSession)
    raw = share_file(docs.sparkSession, ranks_path)

    def digest(t: str) -> tuple[int, str, str]:
        encoder = load_encoder(raw.value)
        ids = encoder.encode(t)
        return (len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
                hashlib.sha256(encoder.decode(ids)).hexdigest())

    found = per_text(digest, "struct<n_tokens:long,ids_sha256:string,decoded_sha256:string>", text_or_empty(text))
    return docs.withColumn("_found", found).select(
        *[c for c in docs.columns if c != text], "_found.n_tokens", "_found.ids_sha256", "_found.decoded_sha256")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes of every document."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return round_trip_digests(docs, tokenizer_file("byte_bpe_multi_50k.tiktoken"))
