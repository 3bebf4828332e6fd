"""Near-duplicate groups by an inverted join over MinHash signatures.

Each text is reduced to the set of its word shingles, and the set to a signature of minimum
hashes. Texts are posted under their signature's coordinate values. Two sets that are as similar
as asked agree in at least ``min_matches`` coordinates (but for a chance of about one in a
million), so they share one of the ``n_hashes - min_matches + 1`` rarest values of either; only
those are posted, and values that a single text has are not posted at all. A passage that very
many texts share therefore brings no texts together by itself.

Texts that meet in posting lists form clusters. Inside a cluster, texts meet again through posting lists
of their rarest shingles. The colliding coordinates of these pairs are counted, pairs below the match
threshold are dropped, pairs that are already connected are skipped, and the rest are confirmed on their
full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainmetrics.llm.components import connected_components
from chainmetrics.llm.storage import stored
from chainmetrics.llm.text_hashing import chunks, mix, shingle_hashes

_BITMAP_BITS = 1 << 25
_COMPARED_AT_ONCE = 64


@dataclass(frozen=True)
class NearDuplicateSettings:
    """Parameters of the search.

    ``percent`` is the least similarity (intersection over union, in per cent) of a link.
    ``min_matches`` must lie well below ``n_hashes * percent / 100``. ``block_shingles`` bounds
    the shingles that one task compares at once: larger clusters are compared block by block.
    """

    shingle_words: int = 5
    percent: int = 85
    n_hashes: int = 48
    min_matches: int = 28
    block_shingles: int = 600_000


def _signatures(hashes: np.ndarray, offsets: np.ndarray, n_hashes: int) -> np.ndarray:
    """Minimum of each hash function over every text's shingles; no text may be empty."""
    random = np.random.Generator(np.random.PCG64(7))
    factors = random.integers(0, 1 << 63, n_hashes, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    salts = random.integers(0, 1 << 63, n_hashes, dtype=np.uint64)
    out = np.empty((len(offsets) - 1, n_hashes), np.uint64)
    for k in range(n_hashes):
        out[:, k] = np.minimum.reduceat((hashes ^ salts[k]) * factors[k], offsets[:-1])
    return out


def _sets(hashes: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    return [np.unique(hashes[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]


def sign_texts(docs: DataFrame, settings: NearDuplicateSettings) -> DataFrame:
    """``(doc_id, n_shingles, set_hash, signature)``; the last two are null for empty sets."""

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            done = 0
            for group in chunks(batch["text"]):
                hashes, offsets = shingle_hashes(group, settings.shingle_words)
                sets = _sets(hashes, offsets)
                filled = np.flatnonzero(np.diff(offsets) > 0)
                signatures: list = [None] * len(group)
                set_hashes: list = [None] * len(group)
                if len(filled):
                    ends = np.append(offsets[filled], offsets[-1])
                    for i, row in zip(filled, _signatures(hashes, ends, settings.n_hashes).view(np.int64), strict=True):
                        signatures[i] = row
                        total = np.bitwise_xor.reduce(mix(sets[i] + np.uint64(len(sets[i]))))
                        set_hashes[i] = int(total.view(np.int64))
                yield pd.DataFrame(
                    {
                        "doc_id": batch["doc_id"].iloc[done : done + len(group)].array,
                        "n_shingles": [len(s) for s in sets],
                        "set_hash": pd.array(set_hashes, "Int64"),
                        "signature": signatures,
                    }
                )
                done += len(group)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInPandas(
        sign, "doc_id long, n_shingles long, set_hash long, signature array<long>"
    )


def _meeting_texts(classes: DataFrame, settings: NearDuplicateSettings) -> DataFrame:
    """Edges from each text to the first text of every posting list that it is in."""
    values = classes.select("text_id", F.explode("signature").alias("value"))
    common = values.groupBy("value").agg(F.count("*").alias("texts")).where("texts > 1")
    by_text = Window.partitionBy("text_id")
    rank = F.row_number().over(by_text.orderBy("texts", "value"))
    alone = settings.n_hashes - F.count("*").over(by_text)
    posted = (
        values.join(common, "value")
        .select("text_id", "value", (rank + alone).alias("position"))
        .where(F.col("position") <= settings.n_hashes - settings.min_matches + 1)
        .select("text_id", "value")
    )
    posted = stored(posted, "postings")
    first = posted.groupBy("value").agg(F.min("text_id").alias("first"))
    return posted.join(first, "value").select(F.col("text_id").alias("a"), F.col("first").alias("b"))


def _linked(ids: np.ndarray, side: np.ndarray, texts: pd.Series, settings: NearDuplicateSettings) -> np.ndarray:
    """Smallest id that each text is linked to, directly or through others of the block pair; ``ids`` ascend.

    ``side`` tells the two blocks apart; if both occur, only pairs across them are compared. Texts meet through
    posting lists of their rarest shingles. Two sets that are as similar as asked share one of these, so texts that have only
    common passages in common are never compared.
    """
    sets: list[np.ndarray] = []
    signatures = []
    for group in chunks(texts):
        hashes, offsets = shingle_hashes(group, settings.shingle_words)
        sets += _sets(hashes, offsets)
        signatures.append(_signatures(hashes, offsets, settings.n_hashes))
    signature = np.concatenate(signatures)
    sizes = np.array([len(s) for s in sets])
    starts = np.cumsum(sizes) - sizes
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, shingle, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shingle = shingle[np.lexsort((shingle, count[shingle], owner))]
    n_rarest = sizes - -(-settings.percent * sizes // 100) + 1
    posted = (np.arange(len(shingle)) - starts[owner] < n_rarest[owner]) & (count[shingle] > 1)
    posting = owner[posted][np.argsort(shingle[posted], kind="stable")]
    ends = np.cumsum(np.bincount(shingle[posted], minlength=len(count)))

    across = len(np.unique(side)) > 1
    root = np.arange(len(sets))
    own = np.zeros(len(count), bool)
    for i in np.unique(posting):
        if not root.any():
            break  # all are linked already
        met = np.zeros(len(sets), bool)
        rarest = slice(starts[i], starts[i] + n_rarest[i])
        for value in shingle[rarest][posted[rarest]]:
            met[posting[ends[value - 1] if value else 0 : ends[value]]] = True
        met[: i + 1] = False
        later = np.flatnonzero(met & (root != root[i]))
        if across:
            later = later[side[later] != side[i]]
        small, large = np.minimum(sizes[later], sizes[i]), np.maximum(sizes[later], sizes[i])
        later = later[100 * small >= settings.percent * large]
        matches = (signature[later] == signature[i]).sum(1)
        likeliest = np.argsort(-matches, kind="stable")
        later = later[likeliest][matches[likeliest] >= settings.min_matches]
        own[shingle[starts[i] : starts[i] + sizes[i]]] = True
        while len(later):
            some, later = later[:_COMPARED_AT_ONCE], later[_COMPARED_AT_ONCE:]
            both = np.array([np.count_nonzero(own[shingle[starts[j] : starts[j] + sizes[j]]]) for j in some])
            alike = some[100 * both >= settings.percent * (sizes[some] + sizes[i] - both)]
            if len(alike):
                joined = np.append(root[alike], root[i])
                root[np.isin(root, joined)] = joined.min()
                later = later[root[later] != root[i]]
        own[shingle[starts[i] : starts[i] + sizes[i]]] = False
    return ids[root]


def _possible_members(docs: DataFrame, clusters: DataFrame) -> DataFrame:
    """``docs`` without most of the rows that are in no cluster, so that their texts stay in place.

    The ids in clusters set bits of a bitmap of at most 4 MB, whatever their number; a document
    whose bit is not set cannot be in a cluster.
    """
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(_BITMAP_BITS)) + 1
    bits = clusters.groupBy(F.bitmap_bucket_number(slot).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")
    )
    position = F.bitmap_bit_position(slot)
    byte = F.expr("conv(hex(substring(bits, int(position div 8) + 1, 1)), 16, 10)").cast("int")
    return (
        docs.withColumn("position", position)
        .withColumn("bucket", F.bitmap_bucket_number(slot))
        .join(F.broadcast(bits), "bucket")
        .where(byte.bitwiseAND(F.expr("shiftleft(1, int(position % 8))")) != 0)
        .select("doc_id", "text")
    )


def _confirmed_links(docs: DataFrame, clusters: DataFrame, settings: NearDuplicateSettings) -> DataFrame:
    """Edges that connect the texts of every cluster as their confirmed links do."""
    total = clusters.groupBy("cluster").agg(
        F.ceil(F.sum("n_shingles") / settings.block_shingles).cast("int").alias("blocks")
    )
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    members = (
        _possible_members(docs.select("doc_id", "text"), clusters)
        .join(clusters.join(total, "cluster"), "doc_id")
        .select("doc_id", "text", "cluster", block.alias("block"), other.alias("other"))
        .select(
            "doc_id", "text", "cluster", "block",
            F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"),
        )
    )

    def confirm(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("doc_id", kind="stable")
        ids = rows["doc_id"].to_numpy()
        return pd.DataFrame({"a": ids, "b": _linked(ids, rows["block"].to_numpy(), rows["text"], settings)})

    return members.groupBy("cluster", "first", "second").applyInPandas(confirm, "a long, b long").where("a != b")


def near_duplicates(docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, n_shingles, component_id, kept``.

    ``docs`` needs ``doc_id`` (a whole number) and ``text``; other columns are ignored. Texts
    are linked if their shingle sets are at least ``settings.percent`` per cent alike; a
    text shorter than a shingle is one shingle, and texts without words are linked with nothing.
    ``component_id`` is the smallest ``doc_id`` reachable over links and ``kept`` marks the rows
    that carry it. Repeated rows get the same result. Rows with a null ``doc_id`` stay alone with a null
    component and are kept.
    """
    signed = stored(sign_texts(docs, settings), "signatures")
    classes = (
        signed.where("doc_id IS NOT NULL AND set_hash IS NOT NULL")
        .groupBy("set_hash")
        .agg(F.min("doc_id").alias("text_id"), F.first("signature").alias("signature"), F.first("n_shingles").alias("n_shingles"))
    )
    classes = stored(classes, "classes")
    clusters = connected_components(_meeting_texts(classes, settings))
    sized = clusters.join(classes, F.col("node") == F.col("text_id")).select(
        F.col("node").alias("doc_id"), F.col("component").alias("cluster"), "n_shingles"
    )
    components = connected_components(_confirmed_links(docs, stored(sized, "clusters"), settings))
    component = F.coalesce("component", "text_id", "doc_id")
    return (
        signed.select("doc_id", "n_shingles", "set_hash")
        .join(classes.select("set_hash", "text_id"), "set_hash", "left")
        .join(components, F.col("text_id") == F.col("node"), "left")
        .select(
            "doc_id", "n_shingles",
            F.when(F.col("doc_id").isNotNull(), component).alias("component_id"),
            F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"),
        )
    )
