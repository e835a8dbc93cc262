"""Store token ids in Arrow IPC stream files for zero-copy random access during training.

Each file contains fixed-size record batches with one sequence per row:

* ``input_ids``: a fixed-size list of 16-bit ids, or 32-bit ids if the vocabulary requires them;
* ``attention_mask``: a fixed-size list of booleans, false for the padding at the end of the file;
* ``doc_ids`` and ``doc_ends``: the documents that end in this sequence and their exclusive end offsets.

The ``manifest`` table in the same folder lists the files in order, with the byte offsets of their batches. Each task
attempt writes to a unique file name, and only attempts that Spark commits are recorded in the manifest. A lost
executor can therefore leave an orphaned file behind, but readers never see it.
"""

import uuid
from collections.abc import Iterator, Sequence
from itertools import chain
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, xxhash64

from feedmend.llm.arrays import binary_array, list_array, lengths_to_offsets
from feedmend.llm.corpus import partition_count, text_bytes, text_chunks, select_texts
from feedmend.llm.tokens import ID_TYPE, broadcast_tokenizer, get_encoder
from feedmend.storage.files import Folder
from feedmend.workers import ship_library

MANIFEST = "manifest"

_FILE_METADATA_SCHEMA = "part int, file string, n_documents long, n_tokens long, n_sequences long, batch_offsets array<long>"
_BATCH_SIZE_KEY = b"sequences_per_batch"


def write_token_files(
    documents: DataFrame,
    folder: str,
    end_id: int,
    tokenizer_path: str | None = None,
    sequence_length: int = 2048,
    sequences_per_batch: int = 256,
    text_bytes_per_file: int = 32 << 20,
    escape_special: bool = False,
) -> DataFrame:
    """Tokenize all texts, append ``end_id`` to each, write them in ``doc_id`` order, and return the manifest.

    Every row is written. A null or empty text becomes just ``end_id``. Null ids sort first, and duplicate ids are
    ordered by text hash. A long text spans as many sequences as needed. Empty input produces an empty manifest.
    ``folder`` must be shared by all executors and must not already contain a manifest. A special token that appears
    literally in a text is encoded as its special id unless ``escape_special`` is set.
    """
    spark = documents.sparkSession
    output_folder = Folder(spark, folder)
    if output_folder.holds(MANIFEST):
        raise FileExistsError(f"{folder} already holds token files.")
    ship_library(spark)
    folder_uri = output_folder.uri()
    tokenizer = broadcast_tokenizer(spark, tokenizer_path)
    texts_df = select_texts(documents)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = text_chunks(batches)
        if (first_chunk := next(chunks, None)) is None:
            return
        encoder = get_encoder(tokenizer.value, escape_special)
        partition_id = TaskContext.get().partitionId()
        id_type = (
            np.uint16 if max(encoder.id_limit - 1, end_id) < 1 << 16 else np.uint32
        )
        file_name = f"part-{partition_id:07d}-{uuid.uuid4().hex}.arrows"
        filesystem, path = FileSystem.from_uri(folder_uri)
        filesystem.create_dir(path)
        with filesystem.open_output_stream(f"{path}/{file_name}") as sink:
            writer = _SequenceWriter(
                sink, id_type, sequence_length, sequences_per_batch
            )
            for chunk in chain([first_chunk], chunks):
                writer.add(chunk["doc_id"], *encoder.encode(chunk["text"], end_id))
            file_metadata = writer.finish()
        yield pa.RecordBatch.from_pylist(
            [{"part": np.int32(partition_id), "file": file_name, **file_metadata}]
        )

    sort_keys = ["doc_id", xxhash64("text")]
    num_files = partition_count(spark, text_bytes(texts_df), text_bytes_per_file)
    sorted_df = texts_df.repartitionByRange(num_files, *sort_keys).sortWithinPartitions(
        *sort_keys
    )
    # An unpartitioned window is safe here because there is only one row per file.
    preceding_files = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    manifest_df = sorted_df.mapInArrow(write_partition, _FILE_METADATA_SCHEMA).select(
        "*",
        coalesce(F.sum("n_tokens").over(preceding_files), lit(0)).alias("first_token"),
        coalesce(F.sum("n_sequences").over(preceding_files), lit(0)).alias(
            "first_sequence"
        ),
    )
    manifest_df.write.parquet(f"{output_folder.path}/{MANIFEST}")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{MANIFEST}")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per stored document: ``doc_id``, ``start`` and ``ids`` (packed little-endian uint32).

    ``start`` is the total token count of all preceding documents, excluding padding.
    """
    ship_library(spark)
    folder_uri = Folder(spark, folder).uri()
    manifest_df = read_manifest(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with TokenFile(
                f"{folder_uri}/{entry['file']}", entry["batch_offsets"]
            ) as file:
                yield from file.documents(entry["first_token"])

    partitioned_manifest_df = manifest_df.repartitionById(
        max(manifest_df.count(), 1), "part"
    )
    return partitioned_manifest_df.mapInArrow(
        read_partition, "doc_id long, start long, ids binary"
    )


class TokenFile:
    """Random-access reader for one file in a manifest. Local files are memory-mapped and read as zero-copy views."""

    def __init__(self, uri: str, batch_offsets: Sequence[int]):
        filesystem, path = FileSystem.from_uri(uri)
        self._source = (
            pa.memory_map(path)
            if isinstance(filesystem, LocalFileSystem)
            else filesystem.open_input_file(path)
        )
        self._schema = pa.ipc.read_schema(pa.ipc.read_message(self._source))
        self._batch_size = int(self._schema.metadata[_BATCH_SIZE_KEY])
        self._batch_offsets = batch_offsets

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self._source.close()

    def batch(self, index: int) -> pa.RecordBatch:
        self._source.seek(self._batch_offsets[index])
        return pa.ipc.read_record_batch(pa.ipc.read_message(self._source), self._schema)

    def sequence(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return the token ids and attention mask of the sequence at a zero-based index in this file."""
        batch_index, row_index = divmod(index, self._batch_size)
        batch = self.batch(batch_index)
        return (
            batch["input_ids"][row_index].values.to_numpy(zero_copy_only=True),
            batch["attention_mask"][row_index].values,
        )

    def documents(self, first_token: int) -> Iterator[pa.RecordBatch]:
        """Reassemble documents from the packed sequences, one batch at a time."""
        pending_ids = np.empty(0, ID_TYPE)
        for batch in map(self.batch, range(len(self._batch_offsets))):
            sequences = batch["input_ids"]
            doc_ends = batch["doc_ends"]
            ids = np.concatenate(
                [pending_ids, sequences.flatten().to_numpy()], dtype=ID_TYPE
            )
            ends_in_batch = (
                doc_ends.value_parent_indices().to_numpy() * sequences.type.list_size
                + doc_ends.flatten().to_numpy()
            )
            offsets = np.concatenate([[0], len(pending_ids) + ends_in_batch])
            columns = [
                batch["doc_ids"].flatten(),
                first_token + offsets[:-1],
                binary_array(offsets, ids),
            ]
            yield pa.record_batch(columns, ["doc_id", "start", "ids"])
            pending_ids = ids[offsets[-1] :]
            first_token = first_token + offsets[-1]


class TokenSequences(Sequence):
    """Indexed access to all sequences in a folder as ``(ids, mask)``, for training without a Spark session.

    Only the manifest is held in memory and no files stay open, so instances can be passed to other processes.
    """

    def __init__(self, uri: str):
        filesystem, path = FileSystem.from_uri(uri)
        self._address = uri
        self._manifest = pq.read_table(
            f"{path}/{MANIFEST}", filesystem=filesystem
        ).sort_by("part")
        self._firsts = lengths_to_offsets(self._manifest["n_sequences"].to_numpy())

    def __len__(self) -> int:
        return int(self._firsts[-1])

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        index = range(len(self))[index]
        file_index = int(self._firsts.searchsorted(index, "right")) - 1
        (entry,) = self._manifest.slice(file_index, 1).to_pylist()
        with TokenFile(
            f"{self._address}/{entry['file']}", entry["batch_offsets"]
        ) as file:
            return file.sequence(index - entry["first_sequence"])


class _SequenceWriter:
    """Packs a stream of documents into fixed-length sequences and flushes each batch once it is full."""

    def __init__(
        self, sink: pa.NativeFile, id_type: type, sequence_length: int, batch_size: int
    ):
        fields = {
            "input_ids": pa.list_(pa.from_numpy_dtype(id_type), sequence_length),
            "attention_mask": pa.list_(pa.bool_(), sequence_length),
            "doc_ids": pa.list_(pa.int64()),
            "doc_ends": pa.list_(pa.int32()),
        }
        self._schema = pa.schema(fields, {_BATCH_SIZE_KEY: str(batch_size)})
        self._sink, self._stream = sink, pa.ipc.new_stream(sink, self._schema)
        self._length = sequence_length
        self._batch_tokens = sequence_length * batch_size
        self._ids = np.empty(0, id_type)
        self._doc_ids = pa.array([], pa.int64())
        self._ends = np.empty(0, np.int64)
        self._facts = {
            "n_documents": 0,
            "n_tokens": 0,
            "n_sequences": 0,
            "batch_offsets": [],
        }

    def add(self, doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray) -> None:
        self._doc_ids = pa.concat_arrays([self._doc_ids, doc_ids])
        self._ends = np.concatenate([self._ends, len(self._ids) + offsets[1:]])
        self._ids = np.concatenate([self._ids, ids], dtype=self._ids.dtype)
        while len(self._ids) >= self._batch_tokens:
            self._write(self._batch_tokens)

    def finish(self) -> dict:
        """Flush any buffered tokens, close the stream, and return the file's metadata for the manifest."""
        if len(self._ids):
            self._write(len(self._ids))
        self._stream.close()
        return self._facts

    def _write(self, num_tokens: int) -> None:
        padding = (0, -num_tokens % self._length)
        ids = np.pad(self._ids[:num_tokens], padding)
        mask = np.pad(np.ones(num_tokens, bool), padding)
        num_docs = int(np.searchsorted(self._ends, num_tokens, "right"))
        row_indices, last_positions = np.divmod(self._ends[:num_docs] - 1, self._length)
        doc_ends_per_row = np.bincount(row_indices, minlength=len(ids) // self._length)
        columns = [
            pa.FixedSizeListArray.from_arrays(ids, self._length),
            pa.FixedSizeListArray.from_arrays(mask, self._length),
            list_array(doc_ends_per_row, self._doc_ids[:num_docs]),
            list_array(doc_ends_per_row, (last_positions + 1).astype(np.int32)),
        ]
        batch = pa.record_batch(columns, self._schema)
        self._stream.write_batch(batch)
        self._facts["batch_offsets"].append(
            self._sink.tell() - pa.ipc.get_record_batch_size(batch)
        )
        self._facts["n_documents"] += num_docs
        self._facts["n_tokens"] += num_tokens
        self._facts["n_sequences"] += batch.num_rows
        self._ids, self._doc_ids, self._ends = (
            self._ids[num_tokens:],
            self._doc_ids[num_docs:],
            self._ends[num_docs:] - num_tokens,
        )
