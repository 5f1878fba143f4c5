"""Token ids of a corpus as flat binary files that training jobs map into memory.

A shard has three files: ``.tokens`` (unsigned 16- or 32-bit ids of all its documents, back to back),
``.offsets`` (64-bit places in it where documents start, and its end) and ``.ids`` (64-bit document ids), all
little-endian. Shards follow one another in document order; the index says where each begins in the whole.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnforge.llm.batches import map_columns, read_table
from churnforge.llm.tokens import tokenizer_path, text_encoder
from churnforge.session import materialize, new_output_dir

#: Documents in a shard, unless there are fewer shards than two for each core.
SHARD_DOCUMENTS = 50_000
#: Stands in the ``.ids`` file for a document without an id.
NO_ID = -(1 << 63)


def _storage(folder: str) -> tuple:
    """The file system of ``folder`` and its path there; local files are mapped into memory."""
    from pyarrow import fs

    system, path = fs.FileSystem.from_uri(folder)
    return (fs.LocalFileSystem(use_mmap=True) if isinstance(system, fs.LocalFileSystem) else system), path


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int, id_bytes: int = 4) -> DataFrame:
    """Write ``docs`` (doc_id, text) to ``folder`` in ascending doc_id order and return the index of its shards.

    Each document's ids are followed by ``end_id``. Every attempt at a shard writes files of a new name, and the
    index, cut off by a checkpoint, names those of the attempt that succeeded, so lost executors do no harm.
    Null texts are empty; documents with a null doc_id come first; equal doc_ids are ordered by their text's hash.
    """
    cores = docs.sparkSession.sparkContext.defaultParallelism
    shards = max(2 * cores, docs.count() // SHARD_DOCUMENTS + 1)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = text_encoder(tokenizer), np.array([end_id], "<u4").tobytes()
        system, path = _storage(folder)
        system.create_dir(path, recursive=True)
        name, documents, place = uuid.uuid4().hex, 0, 0
        with ExitStack() as stack:
            tokens, offsets, ids = (stack.enter_context(system.open_output_stream(f"{path}/{name}.{kind}"))
                                    for kind in ("tokens", "offsets", "ids"))
            for batch in batches:
                for doc_id, text in zip(batch["doc_id"], batch["text"]):
                    own = np.frombuffer(encode(text.as_py() or "") + end, "<u4")
                    tokens.write(own.astype(f"<u{id_bytes}").tobytes())
                    offsets.write(place.to_bytes(8, "little"))
                    ids.write((NO_ID if doc_id.as_py() is None else doc_id.as_py()).to_bytes(8, "little", signed=True))
                    documents, place = documents + 1, place + len(own)
            offsets.write(place.to_bytes(8, "little"))
        yield pa.RecordBatch.from_pydict({"shard": [TaskContext.get().partitionId()], "name": [name],
                                          "documents": [documents], "tokens": [place]})

    ordered = (docs.select("doc_id", "text", F.xxhash64("text").alias("tie"))
               .repartitionByRange(shards, "doc_id", "tie").sortWithinPartitions("doc_id", "tie").select("doc_id", "text"))
    index = materialize(ordered.mapInArrow(write, "shard long, name string, documents long, tokens long"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return index.select("*", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"),
                        F.lit(folder).alias("folder"), F.lit(id_bytes).alias("id_bytes"))


def read_token_files(index: DataFrame) -> DataFrame:
    """``doc_id``, ``start`` (tokens of all documents before it), ``n_tokens`` and ``ids_crc32`` of every document in the files."""

    def start():
        def read(shards, names, counts, sizes, starts, folders, widths):
            columns = [[], [], [], []]
            for name, base, folder, width in zip(names, starts, folders, widths):
                system, path = _storage(folder)
                tokens, offsets, ids = (system.open_input_file(f"{path}/{name}.{x}") for x in ("tokens", "offsets", "ids"))
                ids = np.frombuffer(ids.read_buffer(), "<i8")
                offsets = np.frombuffer(offsets.read_buffer(), "<i8")
                for doc_id, first, end in zip(ids.tolist(), offsets.tolist(), offsets[1:].tolist()):
                    own = np.frombuffer(tokens.read_at((end - first) * width, first * width), f"<u{width}")
                    columns[0].append(None if doc_id == NO_ID else doc_id)
                    columns[1].append(base + first)
                    columns[2].append(len(own))
                    columns[3].append(zlib.crc32(own.astype("<u4").tobytes()))
            return columns

        return read

    files = index.repartition(max(1, index.count()), "shard")
    return map_columns(files, start, {"doc_id": "long", "start": "long", "n_tokens": "long", "ids_crc32": "long"}, rows=1)


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as token ids in files, and what the files hold of it.

    The vocabulary has fewer than 65,536 ids, so 16 bits an id are enough.
    """
    index = write_token_files(read_table(spark, folder, "documents"), new_output_dir(spark, "token_files"),
                              tokenizer_path("word_bpe_49k.json"), end_id=2, id_bytes=2)
    return read_token_files(index)
