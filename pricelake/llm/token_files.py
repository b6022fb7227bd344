"""Token ids of a corpus in ORC files, sorted by document id.

ORC stores the ids with its integer run-length encoding, in stripes that separate tasks can read, and
keeps for each stripe and group of rows the range of document ids and a Bloom filter over them. A
reader that filters on document ids skips all other parts of the files.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelake.llm.batches import map_batches, small_batches
from pricelake.llm.pieces import piece_encoder, read_tokenizer

ENCODED_CHARS = 1 << 20


def write_token_files(docs: DataFrame, path: str, end_id: int | None = 0, tokenizer: str = "byte_bpe_50k.json", folder: str | None = None, stripe_rows: int = 1_000, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text and write the ids to ORC files at ``path``, in ascending order of document ids.

    Each file holds one range of ids. Rows: ``doc_id``, ``part`` (number of the file), ``start`` (ids
    before the document within its file), ``n_tokens`` and ``ids``. ``end_id`` is appended to every
    document unless it is None. Null texts count as empty. Null ids come first; rows with the same id are
    all kept, in order of their texts' hashes. An index entry covers ``stripe_rows`` rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer, folder))
    end = b"" if end_id is None else np.array([end_id], np.int32).tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, start = piece_encoder(shared.value), TaskContext.get().partitionId(), 0
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            cuts = np.flatnonzero(np.diff(np.cumsum([0, *map(len, texts)]) // ENCODED_CHARS)).tolist()
            for a, b in zip([0, *(c + 1 for c in cuts)], [*(c + 1 for c in cuts), len(texts)]):
                if a == b:
                    continue
                ids = [found + end for found in encoder.encode(texts[a:b])]
                offsets = np.cumsum([0, *map(len, ids)]) // 4
                lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[a:b], pa.array(np.full(b - a, part, np.int32)), pa.array(start + offsets[:-1]), pa.array(np.diff(offsets)), lists],
                    ["doc_id", "part", "start", "n_tokens", "ids"],
                )
                start += int(offsets[-1])

    small_batches(docs.sparkSession)
    order = [F.col(id_col), F.xxhash64(text_col)]
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    kind = docs.schema[id_col].dataType.simpleString()
    made = docs.select(id_col, text_col).repartitionByRange(n, *order).sortWithinPartitions(*order)
    made = made.mapInArrow(encode, f"doc_id {kind}, part int, start long, n_tokens long, ids array<int>")
    options = {"orc.compress": "ZSTD", "orc.row.index.stride": stripe_rows, "orc.bloom.filter.columns": "doc_id", "orc.bloom.filter.fpp": 0.01}
    made.write.options(**options).orc(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The rows of the files at ``path``; filters on ``doc_id`` skip stripes and row groups."""
    return spark.read.orc(path)


def document_positions(files: DataFrame) -> DataFrame:
    """Where each document lies in the sequence of all ids, with a checksum of its ids.

    Returns one row for each row of the files: ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids_crc32`` (of the ids as little-endian unsigned 32-bit integers).
    """

    def sums(batch: pa.RecordBatch) -> dict[str, object]:
        import zlib

        ids = batch.column(4)
        values, at = ids.values.to_numpy(zero_copy_only=False).astype("<u4"), ids.offsets.to_numpy()
        crc = [zlib.crc32(values[a:b]) for a, b in zip(at, at[1:])]
        return {c: batch.column(k) for k, c in enumerate(("doc_id", "part", "start", "n_tokens"))} | {"ids_crc32": pa.array(crc, pa.int64())}

    kind = files.schema["doc_id"].dataType.simpleString()
    rows = map_batches(files.select("doc_id", "part", "start", "n_tokens", "ids"), sums, f"doc_id {kind}, part int, start long, n_tokens long, ids_crc32 long")
    parts = files.groupBy("part").agg(F.sum("n_tokens").alias("n"))  # one row for each file
    before = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    return rows.join(before, "part").select("doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids_crc32")
