"""Words of a text as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: The two characters outside ASCII whose lower case holds an ASCII letter.
FOLDS_TO_ASCII = ("İ", "K")


def words(text: Column) -> Column:
    """Lower-case words of a text: runs of ASCII letters, digits and non-ASCII characters.

    Null and empty texts have none.
    """
    plain = F.coalesce(text, F.lit(""))
    for character in FOLDS_TO_ASCII:
        plain = F.replace(plain, F.lit(character), F.lit("å"))
    return F.array_remove(F.split(F.lower(plain), SEPARATORS), "")


def gram_hash(words: Column, at: Column, size: int) -> Column:
    """Hash of the `size` words from index `at` on; past the end it is of fewer words."""
    return F.xxhash64(*(F.get(words, at + i) for i in range(size)))
