"""Write and read a corpus as bit-packed token files sorted by document id.

The output directory holds `token_format` files and `manifest`, a Parquet table that lists them.
Each task attempt writes to unique file names, and the manifest is written last from successful
attempts only, so partial files left by a lost executor are never read.
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatwarden.llm.arrays import binary_runs
from chatwarden.llm.tasks import Batches, Columns, iter_chunks, map_partitions
from chatwarden.llm.token_format import TokenReader, TokenWriter
from chatwarden.llm.tokenization import Vocabulary
from chatwarden.operators.scans import add_exclusive_prefix_sum
from chatwarden.sources.folders import Folder
from chatwarden.sources.scratch import workspace

_MANIFEST_SCHEMA = "file string, first_doc_id bigint, n_tokens bigint, start bigint"


def write_token_files(
    documents: DataFrame,
    path: str,
    vocabulary: Vocabulary,
    tokens_per_file: int = 2**27,
    block_text_bytes: int = 2 * 1024**2,
) -> None:
    """Tokenize `(doc_id, text)` and write it to a new path at the vocabulary's minimum bit width.

    The manifest lists each `file` with its `first_doc_id`, `n_tokens` and global token offset
    `start`. The writer rolls over to a new file after the block that reaches `tokens_per_file`.

    A null or empty text encodes to just the end-of-document token, and a long text is never split
    across blocks. Duplicate rows are kept, rows with a null id are dropped, and other columns are
    ignored. Empty input produces an empty manifest.
    """
    folder = Folder(documents.sparkSession, path)
    if folder.holds_files():
        raise FileExistsError(path)
    folder.create()
    valid_docs = documents.select(F.col("doc_id").cast("bigint"), "text").filter(
        F.isnotnull("doc_id")
    )
    write = partial(
        _write_partition,
        uri=folder.uri(),
        vocabulary=vocabulary,
        bits=vocabulary.id_bits(),
        tokens_per_file=tokens_per_file,
        block_text_bytes=block_text_bytes,
    )
    schema = "file string, first_doc_id bigint, n_tokens bigint"
    files = map_partitions(
        valid_docs.orderBy("doc_id", F.xxhash64("text")), write, schema
    )
    with workspace(documents.sparkSession, "token-files") as store:
        manifest = add_exclusive_prefix_sum(
            store(files), ["file"], F.col("n_tokens"), "start", store
        )
        manifest.write.parquet(f"{path}/manifest")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return `(doc_id, start, n_tokens, ids)` for every stored document.

    `start` is the document's global token offset, and `ids` are little-endian 32-bit integers.
    """
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{path}/manifest")
    read = partial(_read_files, uri=Folder(spark, path).uri())
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    return map_partitions(manifest.repartition(max(manifest.count(), 1)), read, schema)


def _file_system(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _write_partition(
    batches: Batches,
    uri: str,
    vocabulary: Vocabulary,
    bits: int,
    tokens_per_file: int,
    block_text_bytes: int,
) -> Iterator[Columns]:
    task = TaskContext.get()
    file_system, folder = _file_system(uri)
    blocks = iter_chunks(batches, chunk_bytes=block_text_bytes)
    for file_index, first_block in enumerate(blocks):
        file_name = f"tokens-{task.partitionId():07d}-{file_index:05d}-{task.taskAttemptId()}.bin"
        first_doc_id = first_block["doc_id"][0].as_py()
        with file_system.open_output_stream(f"{folder}/{file_name}") as stream:
            writer = TokenWriter(stream, bits)
            for block in chain([first_block], blocks):
                writer.add_block(
                    block["doc_id"].to_numpy(), *vocabulary.encode(block["text"])
                )
                if writer.n_tokens >= tokens_per_file:
                    break
            writer.finish()
        yield [file_name], [first_doc_id], [writer.n_tokens]


def _read_files(batches: Batches, uri: str) -> Iterator[Columns]:
    file_system, folder = _file_system(uri)
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with file_system.open_input_file(f"{folder}/{entry['file']}") as file:
            for doc_ids, offsets, token_ids in TokenReader(file).blocks():
                lengths = np.diff(offsets)
                yield doc_ids, entry["start"] + offsets[:-1], lengths, binary_runs(
                    token_ids, lengths
                )
