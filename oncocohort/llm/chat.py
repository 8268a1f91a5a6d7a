"""Chat formatting from typed content parts.

A message is a list of parts: text, image, audio or document.  A visitor flattens
them in order; text is kept, every other part leaves a numbered placeholder and a
record of the attachment with the number of tokens that it expands to.  Messages are
then framed by turn markers, and the spans that the model learns from are recorded.

Control strings inside roles and texts get one more backslash after their ``<``, so
no text can open or close a turn, and reading takes exactly that backslash away.

Rules for odd rows: turns are ordered by turn, then role, then text, nulls first;
null texts and roles count as empty; a part of unknown kind counts as text; rows
without a conversation id form one conversation.  A conversation is one value, so it
is gathered in one task whatever its length.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_library
from .common import per_text

LEARNED_ROLE = "assistant"
PART = "struct<kind:string,text:string,uri:string,width:int,height:int,seconds:double,pages:int>"
FORMATTED = ("struct<formatted:string,loss_starts:array<int>,loss_ends:array<int>,attachment_kinds:array<string>,"
             "attachment_uris:array<string>,attachment_tokens:array<int>>")
_CONTROL = r"(/?turn>|attachment [0-9]+/>)"
_ESCAPE = re.compile(r"<(\\*)" + _CONTROL)
_UNESCAPE = re.compile(r"<\\(\\*)" + _CONTROL)
_TURN = re.compile(r"<turn>(.*?)\n(.*?)</turn>\n", re.DOTALL)


@dataclass(frozen=True)
class TokenRates:
    """Tokens that attachments expand to: per image tile, second of audio and page."""

    tile_pixels: int = 28
    per_second: float = 25.0
    per_page: int = 512


@dataclass
class PartVisitor:
    """Flattens parts into text with placeholders, and records the attachments."""

    rates: TokenRates = field(default_factory=TokenRates)
    attachments: list[tuple[str, str, int]] = field(default_factory=list)

    def visit(self, part: dict) -> str:
        """The text that stands for one part."""
        return getattr(self, f"visit_{part.get('kind')}", self.visit_text)(part)

    def visit_text(self, part: dict) -> str:
        return escape(part.get("text") or "")

    def visit_image(self, part: dict) -> str:
        tile = self.rates.tile_pixels
        return self._attach(part, math.ceil((part.get("width") or 0) / tile) * math.ceil((part.get("height") or 0) / tile))

    def visit_audio(self, part: dict) -> str:
        return self._attach(part, math.ceil((part.get("seconds") or 0.0) * self.rates.per_second))

    def visit_document(self, part: dict) -> str:
        return self._attach(part, (part.get("pages") or 0) * self.rates.per_page)

    def _attach(self, part: dict, tokens: int) -> str:
        self.attachments.append((part["kind"], part.get("uri") or "", max(1, tokens)))
        return f"<attachment {len(self.attachments) - 1}/>"


def escape(text: str) -> str:
    """Make control strings in a text harmless."""
    return _ESCAPE.sub(r"<\\\1\2", text)


def unescape(text: str) -> str:
    """The inverse of ``escape``."""
    return _UNESCAPE.sub(r"<\1\2", text)


def format_messages(messages: Iterable[tuple[str, list[dict]]], rates: TokenRates = TokenRates()) -> tuple:
    """Format (role, parts) pairs; the result has the fields of ``FORMATTED``."""
    visitor, pieces, starts, ends, length = PartVisitor(rates), [], [], [], 0
    for role, parts in messages:
        opening = "<turn>" + escape(role).replace("\\", "\\\\").replace("\n", "\\n") + "\n"
        body = "".join(map(visitor.visit, parts))
        if role == LEARNED_ROLE:
            starts.append(length + len(opening))
            ends.append(length + len(opening) + len(body))
        pieces += [opening, body, "</turn>\n"]
        length += len(opening) + len(body) + len("</turn>\n")
    kinds, uris, tokens = map(list, zip(*visitor.attachments)) if visitor.attachments else ([], [], [])
    return "".join(pieces), starts, ends, kinds, uris, tokens


def read_messages(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) pairs of a formatted conversation; placeholders stay in the text."""
    return [(unescape(re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], role)), unescape(body))
            for role, body in _TURN.findall(formatted)]


def _digests(formatted: str, starts: Iterable[int], ends: Iterable[int]) -> tuple:
    turns = read_messages(formatted)
    learned = "".join(unescape(formatted[a:b]) for a, b in zip(starts, ends))
    said = hashlib.sha256("".join(f"{role}\n{text}\n" for role, text in turns).encode()).hexdigest()
    return len(turns), said, len(learned), hashlib.sha256(learned.encode()).hexdigest(), len(formatted)


def gather_messages(turns: DataFrame, parts: str | None = None) -> DataFrame:
    """One row per conv_id with its ordered ``messages`` of role and parts.

    ``turns`` has conv_id, turn, role and either text or a column of parts.
    """
    text = F.coalesce(F.col("text") if parts is None else F.to_json(parts), F.lit(""))
    message = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), text.alias("text"))
    return turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(message)).alias("messages"))


def _as_messages(rows: Iterable, typed: bool) -> list[tuple[str, list[dict]]]:
    import json

    return [(r["role"], json.loads(r["text"] or "[]") if typed else [{"kind": "text", "text": r["text"]}])
            for r in rows]


def _per_conversation(turns: DataFrame, parts: str | None, finish: Callable, returns: str) -> DataFrame:
    ship_library(turns.sparkSession)
    typed = parts is not None
    found = per_text(lambda rows: finish(*format_messages(_as_messages(rows, typed))), returns, F.col("messages"))
    return gather_messages(turns, parts).select("conv_id", found.alias("_found")).select("conv_id", "_found.*")


def format_conversations(turns: DataFrame, parts: str | None = None) -> DataFrame:
    """Formatted text, loss spans (code points) and attachments of every conversation."""
    return _per_conversation(turns, parts, lambda *formatted: formatted, FORMATTED)


def conversation_digests(turns: DataFrame, parts: str | None = None) -> DataFrame:
    """What can be read back from each formatted conversation.

    Returns conv_id, n_turns, turns_sha256 (role and text of each turn, a line break
    after each), loss_chars and loss_sha256 (the text under the loss mask) and
    formatted_chars.
    """
    return _per_conversation(
        turns, parts, lambda text, starts, ends, *_: _digests(text, starts, ends),
        "struct<n_turns:long,turns_sha256:string,loss_chars:long,loss_sha256:string,formatted_chars:long>")
