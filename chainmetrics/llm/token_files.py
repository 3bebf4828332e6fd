"""Token-id files: documents compressed one by one with a shared dictionary.

A folder of token files has three Parquet tables:

* ``dictionary``: the shared zstandard dictionary and its SHA-256 digest;
* ``segments``: about 4 MB of compressed documents per row, in the order of the files. A row also has the
  documents' ids, token counts and byte offsets and the digest of the dictionary, so that a reader
  opens one document by reading one row and decompressing one frame;
* ``starts``: for each segment, the number of ids in all segments before it.

Ids are little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chainmetrics.llm.sampling import sampled_texts
from chainmetrics.llm.storage import stored
from chainmetrics.llm.text_hashing import CHUNK_BYTES
from chainmetrics.llm.tokenizing import id_bytes, task_encoder

_SEGMENTS = (
    "part int, segment int, first_id long, last_id long, n_ids long, dictionary string, "
    "doc_ids array<long>, counts array<long>, offsets array<long>, data binary"
)


@dataclass(frozen=True)
class TokenFileSettings:
    """``end_id`` closes every document. The dictionary is trained on ``sample_docs`` documents."""

    end_id: int = 1
    level: int = 3
    sample_docs: int = 1000
    dictionary_bytes: int = 65_536
    segment_bytes: int = 4 << 20


def _train_dictionary(docs: DataFrame, tokenizer_path: str, settings: TokenFileSettings) -> bytes:
    """Dictionary from the serialized ids of a fixed sample; empty if there is too little to learn."""
    with task_encoder(tokenizer_path, id_bytes) as encoder:
        samples = [b"".join(pieces) for pieces in encoder.values(sampled_texts(docs, settings.sample_docs))]
    pieces = [ids[i : i + 8192] for ids in samples for i in range(0, len(ids), 8192)]
    try:
        return zstandard.train_dictionary(settings.dictionary_bytes, pieces).as_bytes()
    except zstandard.ZstdError:
        return b""


@cache
def _dictionary(data: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(data) if data else None


def write_token_files(
    docs: DataFrame, tokenizer_path: str, folder: str, settings: TokenFileSettings = TokenFileSettings(),
    order: Sequence[Column] = (),
) -> None:
    """Encode every whole text of ``docs`` and write the ids to ``folder``, ascending by ``order`` or else by ``doc_id``.

    ``docs`` needs ``doc_id`` and ``text``; columns that ``order`` doesn't use are ignored. Null and empty texts have
    only the end id. In ``doc_id`` order rows without an id come first; rows that repeat one are all kept.
    """
    spark = docs.sparkSession
    places = [f"place_{k}" for k in range(len(order))]
    docs = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
        *(column.alias(place) for column, place in zip(order, places, strict=True)),
    )
    dictionary = _train_dictionary(docs, tokenizer_path, settings)
    name = hashlib.sha256(dictionary).hexdigest()
    spark.createDataFrame([(name, dictionary)], "name string, data binary").coalesce(1).write.parquet(f"{folder}/dictionary")
    end = np.asarray([settings.end_id], "<u4").tobytes()

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        compressor = zstandard.ZstdCompressor(level=settings.level, dict_data=_dictionary(dictionary))
        with task_encoder(tokenizer_path, id_bytes) as encoder:
            for batch in batches:
                size = max(1, int(len(batch) * CHUNK_BYTES / (1 + batch["text"].str.len().sum())))
                for start in range(0, len(batch), size):
                    part = batch.iloc[start : start + size]
                    ids = [b"".join([*pieces, end]) for pieces in encoder.values(part["text"])]
                    yield pd.DataFrame(
                        {
                            "doc_id": part["doc_id"].array,
                            "n_tokens": [len(i) // 4 for i in ids],
                            "frame": [compressor.compress(i) for i in ids],
                            **{place: part[place].array for place in places},
                        }
                    )

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, segment, held, size = TaskContext.get().partitionId(), 0, [], 0
        for batch in batches:
            for row in batch.itertuples(index=False):
                held.append(row)
                size += len(row.frame)
                if size >= settings.segment_bytes:
                    yield _segment(part, segment, name, held)
                    segment, held, size = segment + 1, [], 0
        if held:
            yield _segment(part, segment, name, held)

    # The encoded table is written first: a range partitioning reads its input twice.
    columns = StructType.fromDDL("doc_id long, n_tokens long, frame binary")
    encoded = stored(docs.mapInPandas(encode, StructType(columns.fields + docs.select(places).schema.fields)), "encoded")
    ordered = encoded.repartitionByRange(*(places or ["doc_id"])).sortWithinPartitions(*places, "doc_id", "n_tokens", "frame")
    ordered.select(columns.names).mapInPandas(pack, _SEGMENTS).write.parquet(f"{folder}/segments")
    _segment_starts(spark.read.parquet(f"{folder}/segments")).write.parquet(f"{folder}/starts")


def _segment(part: int, segment: int, dictionary: str, rows: list) -> pd.DataFrame:
    ids = [None if pd.isna(r.doc_id) else int(r.doc_id) for r in rows]
    known = [i for i in ids if i is not None]
    row = {
        "part": part, "segment": segment, "first_id": min(known, default=None), "last_id": max(known, default=None),
        "n_ids": sum(r.n_tokens for r in rows), "dictionary": dictionary, "doc_ids": ids, "counts": [r.n_tokens for r in rows],
        "offsets": np.cumsum([0] + [len(r.frame) for r in rows]).tolist(), "data": b"".join(r.frame for r in rows),
    }
    return pd.DataFrame({k: pd.Series([v], dtype=object) for k, v in row.items()})


def _segment_starts(segments: DataFrame) -> DataFrame:
    """Ids before each segment: sums by part are added up first, then those within a part."""
    before = lambda *keys: Window.partitionBy(*keys[:-1]).orderBy(keys[-1]).rowsBetween(Window.unboundedPreceding, -1)
    running = lambda column, window: F.coalesce(F.sum(column).over(window), F.lit(0))
    parts = segments.groupBy("part").agg(F.sum("n_ids").alias("part_ids"))
    parts = parts.select("part", running("part_ids", before("part")).alias("part_start"))
    rows = segments.select("part", "segment", running("n_ids", before("part", "segment")).alias("start"))
    return rows.join(parts, "part").select("part", "segment", (F.col("start") + F.col("part_start")).alias("start"))


def _decode(segments: DataFrame, dictionaries: DataFrame, wanted: int | None = None) -> DataFrame:
    data = {row["name"]: bytes(row["data"]) for row in dictionaries.collect()}

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                decompressor = zstandard.ZstdDecompressor(dict_data=_dictionary(data[row.dictionary]))
                starts = row.start + np.cumsum(np.append(0, row.counts))[:-1]
                chosen = [k for k, i in enumerate(row.doc_ids) if wanted is None or i == wanted]
                for some in np.array_split(chosen, 1 + len(chosen) // 1000):
                    yield pd.DataFrame(
                        {
                            "doc_id": pd.array([None if pd.isna(row.doc_ids[k]) else row.doc_ids[k] for k in some], "Int64"),
                            "start": [starts[k] for k in some],
                            "ids": [decompressor.decompress(row.data[row.offsets[k] : row.offsets[k + 1]]) for k in some],
                        }
                    )

    return segments.mapInPandas(decode, "doc_id long, start long, ids binary")


def read_token_files(spark: SparkSession, folder: str, doc_id: int | None = None) -> DataFrame:
    """``(doc_id, start, ids)`` of all documents, or of one. ``start`` counts the ids before a document."""
    segments = spark.read.parquet(f"{folder}/segments")
    if doc_id is not None:
        segments = segments.where((F.col("first_id") <= doc_id) & (F.col("last_id") >= doc_id))
    segments = segments.join(spark.read.parquet(f"{folder}/starts"), ["part", "segment"])
    columns = ["start", "dictionary", "doc_ids", "counts", "offsets", "data"]
    return _decode(segments.select(columns), spark.read.parquet(f"{folder}/dictionary"), doc_id)
