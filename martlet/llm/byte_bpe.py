"""Byte-level BPE of whole texts, equal to the tokenizers library but at lower cost.

tiktoken merges the same vocabulary about four times faster. The few texts on which the two
may differ, or which tiktoken can't take, go to the tokenizers library itself.
"""

from __future__ import annotations

import json

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

from martlet.llm.bpe import _byte_letters

#: The split of byte-level vocabularies: English endings, words, numbers, marks, white space.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Characters outside the blocks of widely used scripts, where Unicode versions disagree on
#: what is a letter, and runs of white space that are too long for tiktoken's pattern.
LEFT_TO_LIBRARY = regex.compile(
    r"[^\0-ԯ֑-߿ऀ-௿฀-࿿Ḁ-⁯₠-⯿　-ꒌ가-힣豈-￿\U0001f000-\U0001ffff\U00020000-\U0002a6df]|\s{2000}")


class ByteBpe:
    """Encodes texts as the tokenizers library does with the same file, given as JSON text,
    without adding special tokens; those written out in a text are recognised."""

    def __init__(self, spec: str):
        self.library = Tokenizer.from_str(spec)
        self.library.no_truncation()
        self.library.no_padding()
        parsed = json.loads(spec)
        vocabulary = parsed["model"]["vocab"]
        special = {token["content"]: token["id"] for token in parsed["added_tokens"]}
        merged = [vocabulary["".join(m) if isinstance(m, list) else m.replace(" ", "")] for m in parsed["model"]["merges"]]
        #: tiktoken merges in the order of ids, so they must rise with the merges.
        self.fast = None
        if all(a < b for a, b in zip(merged, merged[1:])):
            byte = {letter: b for b, letter in _byte_letters().items()}
            ranks = {bytes(byte[c] for c in token): i for token, i in vocabulary.items() if token not in special}
            self.fast = tiktoken.Encoding("byte-level", pat_str=PIECES, mergeable_ranks=ranks, special_tokens=special)

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text as unsigned 32-bit integers."""
        if self.fast is None or LEFT_TO_LIBRARY.search(text):
            return np.array(self.library.encode(text, add_special_tokens=False).ids, np.uint32)
        return self.fast.encode_to_numpy(text, allowed_special="all")
