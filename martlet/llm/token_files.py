"""Token ids in compressed files that can be searched without being unpacked.

A file holds one shard: the tokens of consecutive documents as a wavelet matrix (see
`martlet.llm.wavelet`), with the ids of the documents and where each one ends. Shards
follow each other in the order of doc_id, so a corpus of such files is one long sequence.
The files are Parquet, so any store that Spark writes to can hold them, and the places of
shards are read without their tokens.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlet.llm.byte_bpe import ByteBpe
from martlet.llm.wavelet import WaveletMatrix

#: A shard is closed once it has so many tokens; a document is never split.
SHARD_TOKENS = 4_000_000
END_OF_DOCUMENT = 0
SHARD = "part int, first long, n_tokens long, doc_ids array<long>, ends array<long>, tokens binary"
TOKENS = "doc_id long, start long, token_ids binary"


def write_token_files(documents: DataFrame, vocabulary_file: str, path: str, shard_tokens: int = SHARD_TOKENS, end_id: int = END_OF_DOCUMENT) -> None:
    """Encode the whole texts of `documents` and write them to a new folder `path`.

    Tokens are those of the tokenizers library for the same byte-level vocabulary without
    special tokens added; `end_id` follows every document. Null texts count as empty. Documents
    are dealt over tasks in ranges of doc_id; rows without a doc_id come first, and rows that
    share one stand side by side. A task holds one shard and one document at most.
    """
    with open(vocabulary_file, encoding="utf-8") as file:
        spec = documents.sparkSession.sparkContext.broadcast(file.read())

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, part = ByteBpe(spec.value), TaskContext.get().partitionId()
        first, ids, ends, tokens = 0, [], [0], []

        def shard() -> pa.RecordBatch:
            packed = WaveletMatrix.pack(np.concatenate(tokens))
            columns = [[part], [first], [ends[-1]], [ids], [ends[1:]], [packed]]
            kinds = [pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["part", "first", "n_tokens", "doc_ids", "ends", "tokens"])

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
                own = np.append(coder.encode(text.as_py() or ""), np.uint32(end_id))
                ids.append(doc_id.as_py())
                ends.append(ends[-1] + len(own))
                tokens.append(own)
                if ends[-1] >= shard_tokens:
                    yield shard()
                    first, ids, ends, tokens = first + ends[-1], [], [0], []
        if ids:
            yield shard()

    ordered = documents.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(pack, SHARD).write.option("maxRecordsPerFile", 1).option("compression", "uncompressed").parquet(path)


def token_shards(spark: SparkSession, path: str) -> DataFrame:
    """The shards in the folder `path`: `start` is the number of tokens before each one.

    Only the lengths are read for that; there is one row for each task that wrote.
    """
    shards = spark.read.schema(SHARD).parquet(path)
    lengths = shards.groupBy("part").agg(F.sum("n_tokens").alias("length"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = lengths.select("part", F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset"))
    return shards.join(F.broadcast(offsets), "part").select((F.col("offset") + F.col("first")).alias("start"), "n_tokens", "doc_ids", "ends", "tokens")


def _each(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Shards one by one, with `tokens` as a wavelet matrix and `ends` with a leading 0."""
    for batch in batches:
        for row in range(len(batch)):
            shard = batch.slice(row, 1).to_pylist()[0]
            yield shard | {"tokens": WaveletMatrix(shard["tokens"]), "ends": np.array([0, *shard["ends"]])}


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, token_ids) of every document in the folder `path`.

    start is the number of tokens of all documents before it; token_ids has the ids as
    unsigned 32-bit integers, lowest byte first.
    """

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _each(batches):
            ends = shard["ends"]
            buffers = [None, pa.py_buffer((4 * ends).astype(np.int32)), pa.py_buffer(shard["tokens"].unpack().astype("<u4"))]
            tokens = pa.Array.from_buffers(pa.binary(), len(ends) - 1, buffers)
            yield pa.RecordBatch.from_arrays([pa.array(shard["doc_ids"], pa.int64()), pa.array(ends[:-1] + shard["start"]), tokens], ["doc_id", "start", "token_ids"])

    return token_shards(spark, path).select("start", "doc_ids", "ends", "tokens").mapInArrow(unpack, TOKENS)


def count_tokens(spark: SparkSession, path: str, token_ids: list[int]) -> DataFrame:
    """(token_id, occurrences) over all files; tokens that never occur have 0, if there is a file."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _each(batches):
            yield pa.RecordBatch.from_pydict({"token_id": token_ids, "n": [shard["tokens"].count(t) for t in token_ids]})

    counts = token_shards(spark, path).select("ends", "tokens").mapInArrow(count, "token_id long, n long")
    return counts.groupBy("token_id").agg(F.sum("n").alias("occurrences"))


def find_token(spark: SparkSession, path: str, token_id: int, around: int = 0) -> DataFrame:
    """(doc_id, place, context) of every occurrence of a token.

    place counts the tokens of all files from 0. context holds the tokens from `around`
    before it to `around` after it, as far as the document goes. Only these are unpacked.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _each(batches):
            every, ends = shard["tokens"].find(token_id), shard["ends"]
            for low in range(0, len(every), 10_000):
                places = every[low : low + 10_000]
                document = np.searchsorted(ends, places, "right") - 1
                begin, end = np.maximum(places - around, ends[document]), np.minimum(places + around + 1, ends[document + 1])
                offsets = np.concatenate([[0], np.cumsum(end - begin)])
                wanted = np.arange(offsets[-1]) + np.repeat(begin - offsets[:-1], end - begin)
                context = pa.ListArray.from_arrays(offsets.astype(np.int32), shard["tokens"].access(wanted).astype(np.int64))
                ids = pa.array([shard["doc_ids"][d] for d in document], pa.int64())
                yield pa.RecordBatch.from_arrays([ids, pa.array(places + shard["start"]), context], ["doc_id", "place", "context"])

    found = "doc_id long, place long, context array<long>"
    return token_shards(spark, path).select("start", "doc_ids", "ends", "tokens").mapInArrow(find, found)
