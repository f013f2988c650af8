"""Word-level BPE encoding with shared prefixes, and decoding.

The tokens of a word's prefix end in exactly one last token, whatever follows. Distinct
words are visited in the depth-first order of their trie, which is their sorted order, and
the last token of every prefix on the path is kept. The next word goes on from the prefix
that it shares with the word before, so a shared prefix is encoded once.

A token can follow another if merging the characters of both leaves the two as they are.
That is settled by undoing their merges, latest first, and looking for a merge across the
border that would have come earlier.

The vocabulary is a tokenizer file in JSON with a BPE model that marks word ends, such as
`word_bpe_49k.json`; its texts are composed (NFC), in lower case and without white space.
"""

from __future__ import annotations

import json
import unicodedata
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain
from os.path import commonprefix

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from martlet.llm.text_bytes import chunks

CACHE_PIECES = 350_000
CACHE_PAIRS = 1_000_000
#: White space as the vocabulary's normalizer sees it; str.split() also splits at U+001C to U+001F.
SPACE = regex.compile("[\t-\r \x85\xa0  -     　]+")
UNUSUAL_SPACE = regex.compile("[\x1c-\x1f]")


def _byte_letters() -> dict[int, str]:
    """Byte -> the printable character that stands for it: itself where it is printable,
    else the next free one from U+0100 on."""
    printable = {*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (b for b in range(256) if b not in printable)
    return {b: chr(b) for b in printable} | {b: chr(0x100 + i) for i, b in enumerate(others)}


class WordBpe:
    """Encodes white-space separated pieces of text; keeps what it has seen, up to a bound."""

    def __init__(self, spec: dict):
        model = spec["model"]
        vocabulary: dict[str, int] = model["vocab"]
        end = model["end_of_word_suffix"]
        #: Tokens inside a word, and those at its end without their mark.
        self.inner = {t: i for t, i in vocabulary.items() if not t.endswith(end)}
        self.final = {t.removesuffix(end): i for t, i in vocabulary.items() if t.endswith(end)}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.pattern = regex.compile(next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split"))
        self.letters = _byte_letters()
        self.merge_rank: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}  # token -> rank of its merge, left, right
        for rank, (left, right) in enumerate(m if isinstance(m, list) else m.split(" ") for m in model["merges"]):
            pair = vocabulary[left], vocabulary[right]
            self.merge_rank[pair] = rank
            self.parts.setdefault(vocabulary[left + right], (rank, *pair))
        self.pairs: dict[int, bool] = {}  # left << 32 | right
        self.special_words = {t: array("i", [i]).tobytes() for t, i in self.special.items()}
        self.words = dict(self.special_words)
        self.pieces: dict[str, bytes] = {"": b""}

    def _follows(self, left: int, right: int) -> bool:
        """Whether merging the characters of both tokens gives these two tokens again."""
        if len(self.pairs) >= CACHE_PAIRS:
            self.pairs.clear()
        a, b, until = left, right, len(self.merge_rank)
        while True:
            rank = self.merge_rank.get((a, b))
            if rank is not None and rank < until:
                break
            made_a, made_b = self.parts.get(a), self.parts.get(b)
            if made_a is None and made_b is None:
                self.pairs[left << 32 | right] = True
                return True
            if made_b is None or made_a is not None and made_a[0] > made_b[0]:
                until, a = made_a[0], made_a[2]
            else:  # at equal rank the merge further left comes first
                until, b = made_b[0] + 1, made_b[1]
        self.pairs[left << 32 | right] = False
        return False

    def encode_words(self, words: Iterable[str]) -> dict[str, bytes]:
        """Packed token ids of each distinct word, given in the vocabulary's byte letters."""
        found, before = {}, ""
        inner, final, pairs, follows = self.inner.get, self.final.get, self.pairs.get, self._follows
        last, begin = [-1], [0]  # of each prefix by length: its last token, and where that begins
        for word in sorted(set(words)):
            shared = len(commonprefix((before, word)))
            del last[shared + 1 :], begin[shared + 1 :]
            length = len(word)
            for end in range(len(last), length):
                for start in range(end - 1, -1, -1):
                    token = inner(word[start:end])
                    if token is not None:
                        if not start:
                            break
                        fits = pairs(last[start] << 32 | token)
                        if fits or fits is None and follows(last[start], token):
                            break
                last.append(token)
                begin.append(start)
            # The word's end is marked in its last token alone, so it is no other's prefix.
            for start in range(length - 1, -1, -1):
                token = final(word[start:])
                if token is not None:
                    if not start:
                        break
                    fits = pairs(last[start] << 32 | token)
                    if fits or fits is None and follows(last[start], token):
                        break
            ids = [token]
            while start:
                ids.append(last[start])
                start = begin[start]
            ids.reverse()
            found[word] = array("i", ids).tobytes()
            before = word
        return found

    def _words(self, piece: str) -> list[str]:
        """Words of a piece in byte letters; special tokens as they are."""
        if piece.isascii():
            if piece.isalpha():
                return [piece.lower()]
            if piece[:-1].isalpha() and piece[-1] in ".,!?;:":
                return [piece[:-1].lower(), piece[-1]]
        found: list[str] = []
        for part in self.special_pattern.split(piece) if self.special_pattern else [piece]:
            if part in self.special:
                found.append(part)
            else:
                found += self.pattern.findall(unicodedata.normalize("NFC", part).replace("Σ", "σ").lower())
        return [w if w.isascii() and w.isprintable() else w.encode().decode("latin-1").translate(self.letters) for w in found]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as 32-bit integers in the machine's byte order."""
        split = [(SPACE.split(t.strip()) if UNUSUAL_SPACE.search(t) else t.split()) for t in texts]
        if len(self.pieces) > CACHE_PIECES:
            self.pieces = {"": b""}
        if len(self.words) > CACHE_PIECES:
            self.words = dict(self.special_words)
        new = {p: self._words(p) for p in set(chain.from_iterable(split)) - self.pieces.keys()}
        ids = self.words
        ids |= self.encode_words(set(chain.from_iterable(new.values())) - ids.keys())
        for piece, words in new.items():
            self.pieces[piece] = ids[words[0]] if len(words) == 1 else b"".join([ids[w] for w in words])
        return [b"".join([self.pieces[p] for p in pieces]) for pieces in split]


@lru_cache(maxsize=2)
def _coder(spec: str) -> WordBpe:
    return WordBpe(json.loads(spec))


@lru_cache(maxsize=2)
def _names(spec: str) -> pa.Array:
    parsed = json.loads(spec)
    ids = {i: t for t, i in parsed["model"]["vocab"].items()} | {t["id"]: t["content"] for t in parsed["added_tokens"]}
    return pa.array([ids.get(i, "") for i in range(max(ids) + 1)])


def _with_column(schema: T.StructType, name: str, kind: T.DataType) -> T.StructType:
    return T.StructType([f for f in schema.fields if f.name != name]).add(name, kind)


def encode_documents(documents: DataFrame, vocabulary_file: str) -> DataFrame:
    """`documents` with `token_ids`, the BPE tokens of the whole text.

    The tokens are those of the tokenizers library for the same file without special
    tokens added; special tokens written out in a text are recognised. Null and empty
    texts have no tokens. A column token_ids is replaced; all others stay. The file is
    read here and broadcast (some megabytes), so executors need not see it.
    """
    with open(vocabulary_file, encoding="utf-8") as file:
        spec = documents.sparkSession.sparkContext.broadcast(file.read())
    documents = documents.drop("token_ids")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(spec.value)
        for batch in batches:
            done = 0
            for _, offsets in chunks(batch.column("text")):
                own = batch.slice(done, len(offsets) - 1)
                done += len(own)
                ids = coder.encode([t or "" for t in own.column("text").to_pylist()])
                ends = array("i", [0])
                for x in ids:
                    ends.append(ends[-1] + len(x) // 4)
                values = pa.Array.from_buffers(pa.int32(), ends[-1], [None, pa.py_buffer(b"".join(ids))])
                lists = pa.ListArray.from_arrays(pa.Array.from_buffers(pa.int32(), len(ends), [None, pa.py_buffer(ends)]), values)
                yield pa.RecordBatch.from_arrays([*own.columns, lists], [*own.schema.names, "token_ids"])

    return documents.mapInArrow(encode, _with_column(documents.schema, "token_ids", T.ArrayType(T.IntegerType())))


def decode_documents(documents: DataFrame, vocabulary_file: str) -> DataFrame:
    """`documents` with `decoded`, the text of `token_ids` as the library decodes them
    without a decoder: the tokens as the vocabulary writes them, joined by spaces.

    Null and empty id lists give an empty text. A column decoded is replaced.
    """
    with open(vocabulary_file, encoding="utf-8") as file:
        spec = documents.sparkSession.sparkContext.broadcast(file.read())
    documents = documents.drop("decoded")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = _names(spec.value)
        for batch in batches:
            for start in range(0, len(batch), 256):
                own = batch.slice(start, 256)
                ids = own.column("token_ids")
                ids = ids.fill_null([]) if ids.null_count else ids
                ends = pc.subtract(ids.offsets, ids.offsets[0])
                texts = pc.binary_join(pa.ListArray.from_arrays(ends, names.take(ids.flatten())), " ")
                yield pa.RecordBatch.from_arrays([*own.columns, texts], [*own.schema.names, "decoded"])

    return documents.mapInArrow(decode, _with_column(documents.schema, "decoded", T.StringType()))
