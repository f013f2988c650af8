"""Token counts of the sections of a text.

A text is encoded once, as a whole, since tokens depend on what stands around them. The
byte lengths of its tokens give each token's place, and every token counts for the section
that holds its first byte. A token that crosses a border therefore belongs to the section
where it begins, and the counts of all sections add up to the count of the whole text.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How the vocabulary splits a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space too long for that pattern; it is one piece, but for the last character before a word.
LONG_SPACE, ONE_PIECE = regex.compile(r"\s{1000,}"), r"(?s).+"
LINES = r"[^\n]*\n|[^\n]+$"
SECTION = "struct<section: int, start: int, end: int, n_tokens: int, n_crossing: int>"


@lru_cache(maxsize=4)
def _encoding(ranks: bytes, pattern: str = PATTERN) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The encoding of a rank file and the byte length of each token."""
    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    lengths = np.zeros(max(merges.values()) + 1, np.int64)
    for token, rank in merges.items():
        lengths[rank] = len(token)
    return tiktoken.Encoding("sections", pat_str=pattern, mergeable_ranks=merges, special_tokens={}), lengths


def _tokens(text: str, encoding: tiktoken.Encoding, pieces: tiktoken.Encoding) -> np.ndarray:
    """Tokens of a whole text; `pieces` encodes very long white space without splitting it."""
    found, at = [], 0
    for space in LONG_SPACE.finditer(text) if len(text) >= 1000 else ():
        end = space.end() - (space.end() < len(text))
        found += [encoding.encode_to_numpy(text[at : space.start()]), pieces.encode_to_numpy(text[space.start() : end])]
        at = end
    return np.concatenate([*found, encoding.encode_to_numpy(text[at:])]) if found else encoding.encode_to_numpy(text)


def _sections(text: str, spans: list[tuple[int, int]], encoding: tiktoken.Encoding, pieces: tiktoken.Encoding, lengths: np.ndarray) -> list[dict]:
    ends = np.cumsum(lengths[_tokens(text, encoding, pieces)])
    begins = np.concatenate([[0], ends[:-1]]).astype(np.int64)
    if text.isascii():
        at = np.asarray(spans)
    else:
        data = np.frombuffer(text.encode(), np.uint8)
        at = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))[np.asarray(spans)]
    first, last = np.searchsorted(begins, at[:, 0]), np.searchsorted(begins, at[:, 1])
    crossing = (last > first) & (ends[np.maximum(last, 1) - 1] > at[:, 1])
    return [{"section": i, "start": a, "end": b, "n_tokens": n, "n_crossing": c} for i, ((a, b), n, c) in enumerate(zip(spans, (last - first).tolist(), crossing.astype(int).tolist()))]


def section_tokens(documents: DataFrame, ranks_file: str, sections: str = LINES) -> DataFrame:
    """(doc_id, section, start, end, n_tokens, n_crossing) for each section of each text.

    Sections are the matches of the pattern `sections`, lines by default; start and end
    are character offsets. n_tokens counts the tokens that begin in the section,
    n_crossing those of them that go on past its end. A null or empty text, or one
    without a match, has no section and no row. Repeated rows are counted each. The rank
    file is read here and broadcast (about a megabyte).
    """
    with open(ranks_file, "rb") as file:
        ranks = documents.sparkSession.sparkContext.broadcast(file.read())

    @F.arrow_udf(f"array<{SECTION}>")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        (encoding, lengths), (pieces, _) = _encoding(ranks.value), _encoding(ranks.value, ONE_PIECE)
        cut = re.compile(sections)
        kind = pa.list_(pa.struct([(n, pa.int32()) for n in ("section", "start", "end", "n_tokens", "n_crossing")]))

        def of(text: str | None) -> list[dict]:
            spans = [m.span() for m in cut.finditer(text or "") if m.end() > m.start()]
            return _sections(text, spans, encoding, pieces, lengths) if spans else []

        for batch in batches:
            yield pa.array((of(t.as_py()) for t in batch), kind)

    return documents.select("doc_id", F.inline(count("text")))
