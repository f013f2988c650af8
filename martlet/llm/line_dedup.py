"""Removal of passages that repeat within or across documents.

Texts are cut into units: lines, the sentences inside them, and sentences that run over line
ends, so that a passage is found whether or not it has lines of its own and however it is
wrapped. Short ones are joined with their neighbours, so verse, lists and addresses count
too. Units are compared by a 128-bit digest of their lower-case words. Of all places of a unit, the one in the document with the smallest
doc_id stays (there the first one), and the others go.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator
from itertools import chain

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.llm.text_bytes import unused

MIN_WORDS = 8
UNITS = "array<struct<start: int, end: int, words: int, digest: binary, again: boolean>>"
Piece = tuple[int, int, float]  # start, end, words

#: Scripts without spaces between words: Han and kana, where about two characters make a word,
#: and Thai, Lao, Burmese and Khmer, where it takes about four with the vowel signs.
HAN = "、-ヿㇰ-ㇿ㐀-䶿一-鿿豈-﫿！-ﾟ\U00020000-\U0003ffff"
THAI = "฀-໿က-႟ក-៿"
HAN_RUN, THAI_RUN, SPACED_WORD = re.compile(f"[{HAN}]+"), re.compile(f"[{THAI}]+"), re.compile(f"[^\\s{HAN}{THAI}]+")
UNSPACED, WRAP = re.compile(f"[{HAN}{THAI}]"), re.compile(f"(?<=[{HAN}{THAI}])\\s+(?=[{HAN}{THAI}])")

#: Ends of lines and sentences. A mark inside a word, as in 3.14 or example.com, ends nothing;
#: before a capitalised word it does, as the space may be missing.
BREAK = re.compile(
    r"(?P<line>\r\n?|\n)|[.!?]++[\"'”’»)\]*_]*+(?!\w)|(?<=\w)[.!?]++(?=[A-ZÀ-ÖØ-ÞΑ-ΩА-Я][^\W\d_])|[。！？｡।؟۔។]++[」』”’）]*+")


def _spaced_words(text: str) -> float:
    return len(text.split())


def _mixed_words(text: str) -> float:
    """Words by spaces, and by length where the script has none."""
    return len(SPACED_WORD.findall(text)) + sum(map(len, HAN_RUN.findall(text))) / 2 + sum(map(len, THAI_RUN.findall(text))) / 4


def _pieces(text: str, count: Callable[[str], float]) -> tuple[list[Piece], list[Piece], list[Piece]]:
    """`text` cut at line ends, at sentence ends, and at both.

    Sentences run on over line ends, but not over empty lines.
    """
    lines, sentences, both = [], [], []
    start = line = sentence = 0  # the open piece in the text; the first piece of the open line and sentence

    def close(whole: list[Piece], first: int) -> int:
        if first < len(both):
            whole.append((both[first][0], both[-1][1], sum(n for _, _, n in both[first:])))
        return len(both)

    for found in chain(BREAK.finditer(text), [None]):
        end = found.end() if found else len(text)
        piece = text[start:end].lstrip()
        at, piece = end - len(piece), piece.rstrip()
        if piece:
            both.append((at, at + len(piece), count(piece)))
        line_ends = found is None or found["line"] is not None
        if found is None or not line_ends or line == len(both):
            sentence = close(sentences, sentence)
        if line_ends:
            line = close(lines, line)
        start = end
    return lines, sentences, both


def _runs(pieces: list[Piece], min_words: int) -> Iterator[Piece]:
    """Every piece of at least `min_words` words, and each shorter one joined with as many
    after it, and with as many before it, as make up that length.

    Any row of whole pieces that reaches the length is covered by the runs inside it.
    """
    for i, (start, end, n) in enumerate(pieces):
        last, total = i, n
        while total < min_words and last + 1 < len(pieces):
            last += 1
            total += pieces[last][2]
        if total >= min_words:
            yield start, pieces[last][1], total
        first, total = i, n
        while total < min_words and first:
            first -= 1
            total += pieces[first][2]
        if total >= min_words:
            yield pieces[first][0], end, total


def _units(text: str, min_words: int) -> list[dict]:
    """Passages of at least `min_words` words to compare, with character offsets.

    `again` marks a unit that stands earlier in the text as well, apart from this place: a
    longer unit around it is no earlier place of it.
    """
    unspaced = UNSPACED.search(text) is not None
    lines, sentences, both = _pieces(text, _mixed_words if unspaced else _spaced_words)
    units = {line for line in lines if line[2] >= min_words}.union(_runs(sentences, min_words), _runs(both, min_words))
    found, first_end = [], {}
    for start, end, n in sorted(units):
        passage = WRAP.sub("", text[start:end]) if unspaced else text[start:end]
        digest = xxhash.xxh3_128_digest(" ".join(passage.lower().split()).encode())
        found.append({"start": start, "end": end, "words": int(n), "digest": digest, "again": first_end.setdefault(digest, end) <= start})
    return found


def repeated_passages(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """(doc_id, start, end, words, kept_doc_id): the units to remove from `documents`.

    start and end are character offsets in the original text, end exclusive. kept_doc_id
    has the occurrence that stays; it equals doc_id if the unit repeats inside its own
    document. Passages under `min_words` words never count, as short ones coincide by
    chance; in scripts without spaces, words are reckoned from the number of characters.
    Units may overlap. Rows without a text or doc_id have no units. Rows that share a doc_id count
    as one document. Digests are grouped with partial minima, so a unit found in very
    many documents is no burden on one task.
    """

    @F.arrow_udf(UNITS)
    def units(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("words", pa.int32()), ("digest", pa.binary()), ("again", pa.bool_())]))
        for batch in batches:
            yield pa.array((_units(t.as_py(), min_words) for t in batch), kind)

    spark = documents.sparkSession

    def stored(rows: DataFrame) -> DataFrame:
        """Written to the shared folder as compressed columns, at a fraction of a checkpoint's size."""
        path = f"{spark.conf.get('spark.checkpoint.dir').rstrip('/')}/passages-{uuid.uuid4().hex}"
        rows.write.option("compression", "zstd").parquet(path)
        return spark.read.parquet(path)

    rows = stored(documents.where("doc_id is not null and text is not null").select("doc_id", F.inline(units("text"))))
    owners = rows.groupBy("digest").agg(F.min("doc_id").alias("kept_doc_id"), F.max("doc_id").alias("last"), F.max("again").alias("own"))
    # Only repeated digests are left here. As a table of their own they are joined by a broadcast
    # where they are few; otherwise the places of a very frequent one are split over tasks.
    owners = stored(owners.where("kept_doc_id <> last or own").select("digest", "kept_doc_id"))
    found = rows.join(owners, "digest").where("again or doc_id <> kept_doc_id")
    return found.select("doc_id", "start", "end", "words", "kept_doc_id").distinct()


def remove_spans(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """`documents` without the characters in `spans` (doc_id, start, end).

    A document's spans may overlap. Where text goes, one line break stays between what
    was before and after it. Documents without spans keep their text as it is; a text of
    which nothing is left becomes empty.
    """

    @F.arrow_udf("string")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array((_cut(t.as_py(), s.as_py()) for t, s in zip(texts, spans)), pa.string())

    gone = unused(documents, "gone")
    per_document = spans.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias(gone))
    both = documents.join(per_document, "doc_id", "left")
    return both.withColumn("text", F.when(F.col(gone).isNull(), F.col("text")).otherwise(cut("text", gone))).select(documents.columns)


def _cut(text: str | None, spans: list[dict] | None) -> str | None:
    if text is None or not spans:
        return text
    kept, at = [], 0
    for span in spans:
        if span["start"] > at:
            kept.append(text[at : span["start"]].strip())
        at = max(at, span["end"])
    kept.append(text[at:].strip())
    return "\n".join(k for k in kept if k)
