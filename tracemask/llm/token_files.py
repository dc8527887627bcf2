"""Token ids of a corpus in binary files, in ascending document order.

Documents are dealt into key ranges, one file each. A file row holds one packed
block of ids and an index of the documents in it; long documents run over several
blocks. Files can be read in any order and split anywhere between blocks.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tracemask.llm.id_coder import BLOCK_IDS, LANES, pack, unpack
from tracemask.llm.key_ranges import LOWEST, range_bounds, range_number
from tracemask.llm.words import text_batches
from tracemask.session import shuffle_partitions, work_path

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 0

_BLOCKS = "file int, block long, first long, n_ids long, docs array<struct<doc_id:bigint,nth:bigint,ids:int>>, data binary"
_POLYNOMIAL = 0xEDB88320


@lru_cache(maxsize=1)
def _tokenizer(path: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Tokenizer.from_file(path)


def _writer(path: str) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def rows_of(file: int, block: int, stream: np.ndarray, docs: list[list[tuple[int, int, int]]]) -> pd.DataFrame:
        parts = [stream[i:i + BLOCK_IDS] for i in range(0, len(stream), BLOCK_IDS)]
        return pd.DataFrame({"file": file, "block": range(block, block + len(parts)), "first": [(block + i) * BLOCK_IDS for i in range(len(parts))],
                             "n_ids": list(map(len, parts)), "docs": docs[:len(parts)], "data": pack(parts)})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer, held, docs = _tokenizer(path), [np.empty(0, np.int32)], [[]]
        file = block = nth = size = 0
        for rows in batches:
            file, keys = int(rows["part"].iloc[0]), iter(rows["place"])
            for texts in text_batches(rows["body"]):
                for encoded in tokenizer.encode_batch(texts, add_special_tokens=False):
                    ids = np.array([*encoded.ids, END_ID], np.int32)
                    key, left = next(keys), len(ids)
                    held.append(ids)
                    while left:
                        room = min(left, BLOCK_IDS - size % BLOCK_IDS)
                        docs[-1].append((key, nth, room))
                        size, left = size + room, left - room
                        if size % BLOCK_IDS == 0:
                            docs.append([])
                    nth += 1
                if size >= LANES * BLOCK_IDS:
                    stream, full = np.concatenate(held), size // BLOCK_IDS
                    yield rows_of(file, block, stream[:full * BLOCK_IDS], docs)
                    held, docs, size, block = [stream[full * BLOCK_IDS:]], docs[full:], size % BLOCK_IDS, block + full
        if size:
            yield rows_of(file, block, np.concatenate(held), docs)
    return run


def write_token_files(docs: DataFrame, path: str, tokenizer: str, text: str = "text", key: str = "doc_id") -> None:
    """Encode every text and write the ids to ``path`` in ascending ``key`` order.

    Each document ends with END_ID. Null text counts as empty; null keys come
    first, under the lowest long; rows with equal keys are ordered by text. The key
    is an integer and ``tokenizer`` a file that every machine has. Other columns
    are not read. An empty table writes no blocks. Fails if ``path`` exists.
    """
    rows = docs.select(F.coalesce(F.col(key), F.lit(LOWEST)).cast("long").alias("place"), F.coalesce(F.col(text), F.lit("")).alias("body"))
    bounds = range_bounds(rows, "place", shuffle_partitions(docs.sparkSession))
    dealt = rows.withColumn("part", range_number(F.col("place"), bounds)).repartitionById(len(bounds) + 1, F.col("part"))
    dealt.sortWithinPartitions("place", "body").mapInPandas(_writer(tokenizer), _BLOCKS).write.option("compression", "none").parquet(path)


def joined_crc32(first: int, second: int, size: int) -> int:
    """The crc32 of two byte strings together, the second of ``size`` bytes, from their own."""
    def times(a: int, b: int) -> int:  # polynomials modulo the checksum's, highest bit first
        out = 0
        for bit in range(31, -1, -1):
            if a >> bit & 1:
                out ^= b
            b = b >> 1 ^ (_POLYNOMIAL if b & 1 else 0)
        return out

    power, shift = 1 << 23, 1 << 31  # the eighth power of x, and one
    while size:
        if size & 1:
            shift = times(shift, power)
        power, size = times(power, power), size >> 1
    return times(shift, first) ^ second


def _read_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        found = []
        for file, first, docs, ids in zip(rows["file"], rows["first"], rows["docs"], unpack(rows["data"].tolist()), strict=True):
            at = 0
            for doc in docs:
                part = ids[at:at + doc["ids"]]
                found.append((file, doc["nth"], doc["doc_id"], first + at, len(part), zlib.crc32(part.astype("<u4").tobytes())))
                at += len(part)
        yield pd.DataFrame(found, columns=["file", "nth", "doc_id", "first", "ids", "crc"])


def _joiner(starts: dict[int, int]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = []
            for file, key, parts in zip(rows["file"], rows["doc_id"], rows["parts"], strict=True):
                crc = parts[0]["crc"]
                for part in parts[1:]:
                    crc = joined_crc32(crc, part["crc"], 4 * part["ids"])
                found.append((key, starts[file] + parts[0]["first"], sum(x["ids"] for x in parts), crc))
            yield pd.DataFrame(found, columns=["doc_id", "start", "n_tokens", "ids_crc32"])
    return run


def read_token_index(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document in the files.

    Unpacks and checks every block. ``start`` counts the ids of all documents
    before it. Only the number of ids in each file reaches the driver.
    """
    blocks = spark.read.schema(_BLOCKS).parquet(path)
    starts, total = {}, 0
    for x in sorted(blocks.groupBy("file").agg(F.sum("n_ids").alias("ids")).collect()):
        starts[x["file"]] = total
        total += x["ids"]
    parts = blocks.mapInPandas(_read_blocks, "file int, nth long, doc_id long, first long, ids long, crc long")
    whole = parts.groupBy("file", "nth", "doc_id").agg(F.sort_array(F.collect_list(F.struct("first", "ids", "crc"))).alias("parts"))
    return whole.mapInPandas(_joiner(starts), "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ids of every document with the tokenizer in TOKENIZER_DIR and read them back."""
    path = work_path(spark, "token-files")
    write_token_files(spark.read.parquet(f"{data_dir}/documents.parquet"), path, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    return read_token_index(spark, path)
