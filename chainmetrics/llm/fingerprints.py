"""Order-independent document fingerprints that can be updated in place.

A fingerprint is a wide vector of 32-bit numbers, the sum modulo 2**32 of the vectors of a text's
paragraphs. Texts with the same paragraphs in any order are equal; a paragraph is inserted by
adding its vector and deleted by subtracting it. The first lanes hash each paragraph as a
whole and decide equality. The others count its word pairs, each in one lane with a sign, so
that the angle between two fingerprints tells how much two texts have in common.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainmetrics.llm.text_hashing import CHUNK_BYTES, shingle_hashes

EQUALITY_LANES = 32
LIKENESS_LANES = 512
RANGES_PER_TASK = 4

_EDITS = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double"
)


def fingerprint_texts(texts: list[str | None]) -> np.ndarray:
    """One fingerprint (``uint32`` lanes) per text; null and empty texts are all zero."""
    paragraphs = [[p.encode("utf-8", "replace") for p in (text or "").split("\n") if p] for text in texts]
    owner = np.repeat(np.arange(len(texts)), [len(p) for p in paragraphs])
    flat = [p for own in paragraphs for p in own]
    out = np.zeros((len(texts), EQUALITY_LANES + LIKENESS_LANES), np.uint32)
    if flat:
        digests = b"".join(hashlib.blake2b(p, digest_size=2 * EQUALITY_LANES).digest() for p in flat)
        first = np.flatnonzero(np.diff(owner, prepend=-1))
        whole = np.frombuffer(digests, "<u2").reshape(-1, EQUALITY_LANES)
        out[owner[first], :EQUALITY_LANES] = np.add.reduceat(whole, first, dtype=np.uint32)
        pairs, offsets = shingle_hashes(flat, 2)
        lane = np.repeat(owner, np.diff(offsets)) * LIKENESS_LANES + (pairs % np.uint64(LIKENESS_LANES)).astype(np.int64)
        signs = np.where(pairs >> np.uint64(63), 1, -1)
        counts = np.bincount(lane, signs, len(texts) * LIKENESS_LANES).astype(np.int64).astype(np.uint32)
        out[:, EQUALITY_LANES:] = counts.reshape(len(texts), -1)
    return out


def insert_paragraph(fingerprint: np.ndarray, paragraph: str) -> np.ndarray:
    """Fingerprint of the text with one more paragraph."""
    return fingerprint + fingerprint_texts([paragraph])[0]


def delete_paragraph(fingerprint: np.ndarray, paragraph: str) -> np.ndarray:
    """Fingerprint of the text without one of its paragraphs."""
    return fingerprint - fingerprint_texts([paragraph])[0]


def likeness(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Row by row, 1 for equal fingerprints and else about the cosine of the word pairs' counts."""
    a, b = (side[:, EQUALITY_LANES:].view(np.int32).astype(np.float64) for side in (left, right))
    size = np.sqrt((a * a).sum(1) * (b * b).sum(1))
    cosine = np.divide((a * b).sum(1), size, out=np.zeros(len(a)), where=size > 0)
    return np.where((left == right).all(1), 1.0, np.clip(cosine, 0, 1))


def _digests(fingerprints: np.ndarray) -> list[str]:
    return [hashlib.sha256(row.tobytes()).hexdigest() for row in fingerprints]


def _with_neighbours(docs: DataFrame) -> DataFrame:
    """``docs`` dealt into ranges of ids, each followed by the first row of the next lower one.

    Ranges are cut from the ids alone, so the texts move once. Only the highest id of each
    range is known to the driver. ``lap`` is 1 for the added row. The numbers of ranges and tasks are set outright:
    left to adaptive execution, they would follow the size of the ids and not that of the texts.
    """
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ids = docs.select("id").repartitionByRange(RANGES_PER_TASK * tasks, "id")
    tops = sorted(row["top"] for row in ids.groupBy(F.spark_partition_id()).agg(F.max("id").alias("top")).collect())

    @F.pandas_udf("array<struct<part:int,lap:int>>")
    def places(column: pd.Series) -> pd.Series:
        own = np.searchsorted(tops, column.to_numpy(np.int64))
        last = np.array(tops)[own] == column.to_numpy(np.int64)
        follows = (own + 1) % len(tops)
        return pd.Series([[(int(p), 0)] + [(int(q), 1)] * bool(e) for p, q, e in zip(own, follows, last, strict=True)])

    placed = docs.withColumn("place", F.explode(places("id"))).select("*", "place.part", "place.lap").drop("place")
    order = ["part", "lap", F.col("id").desc(), F.xxhash64("text"), "doc_id"]
    return placed.repartition(tasks, "part").sortWithinPartitions(*order)


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of its edited text, and how alike they are.

    In the edited text, the last half of the characters (rounded down) is replaced by as many of the first ones
    of the next document in descending order of ``doc_id``; the first document follows the last. Returns
    ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next``; fingerprints
    are given as SHA-256 digests of their lanes. ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.
    Null texts count as empty, rows without an id come last, and rows with equal ids are ordered by their text's hash.
    """
    lowest = F.lit(-(2**63)).cast("long")
    docs = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text"), F.lit("")).alias("text"),
        F.coalesce(F.col("doc_id").cast("long"), lowest).alias("id"),
    )
    if docs.isEmpty():
        return docs.sparkSession.createDataFrame([], _EDITS)

    def compare(rows: list) -> pd.DataFrame:
        texts = [row.text for row in rows]
        edited = [t[: len(t) - len(t) // 2] + n[: len(t) // 2] for t, n in zip(texts, texts[1:], strict=False)]
        own, changed = fingerprint_texts(texts), fingerprint_texts(edited)
        return pd.DataFrame(
            {
                "doc_id": pd.array([None if pd.isna(row.doc_id) else int(row.doc_id) for row in rows[:-1]], "Int64"),
                "n_chars": [len(t) for t in texts[:-1]],
                "edited_sha256": [hashlib.sha256(t.encode("utf-8", "replace")).hexdigest() for t in edited],
                "fingerprint": _digests(own[:-1]),
                "edited_fingerprint": _digests(changed),
                "near_edited": likeness(own[:-1], changed),
                "near_next": likeness(own[:-1], own[1:]),
            }
        )

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for batch in batches:
            for row in batch.itertuples(index=False):
                if held and (held[-1].part != row.part or held[-1].lap):
                    if len(held) > 1:
                        yield compare(held)
                    held, size = [], 0
                    if row.lap:
                        continue  # a further row with the id of the one that was added
                held.append(row)
                size += len(row.text)
                if size > CHUNK_BYTES and len(held) > 1:
                    yield compare(held)
                    held, size = [row], len(row.text)
        if len(held) > 1:
            yield compare(held)

    return _with_neighbours(docs).select("doc_id", "text", "part", "lap").mapInPandas(
        walk, _EDITS
    )
