"""Near-duplicate documents by SimHash fingerprints and anchor-point covering.

A document's fingerprint has 64 bits, each the majority vote of its
shingles' hashes.  Documents whose fingerprints differ in few bits are
linked, and linked documents form a group.

To find the close fingerprints without comparing all, each is cut in two
halves; of two fingerprints that differ in at most ``max_bits``, one half
differs in at most ``max_bits // 2``.  The codewords of the perfect (31, 26)
Hamming code serve as anchors of a half: every value lies within one bit of
an anchor (the covering radius), so a fingerprint placed at every anchor
within radius plus threshold meets each close fingerprint at that one's
nearest anchor.  Only fingerprints at the same anchor are compared.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.llm.common import keep_one_of_each, shared_table, text_key
from spokewise.llm.components import component_roots

HASH_SEED = 42
CODE_BITS = 31
COVERING_RADIUS = 1
# Nearest fingerprints per anchor that one task compares with all others there.
ANCHOR_SHARE = 8192
_SMALL_GROUP = 48


# --- fingerprints ------------------------------------------------------------

# For each byte value, which of its eight bits are set, lowest first.
_BYTE_BITS = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(np.int64)
_BYTE_PLACES = np.arange(8) * 256


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The 64-bit SimHash of a text's word shingles, A-Z in lower case.

    A text with fewer words than a shingle is one shingle; one without words
    (or NULL) has fingerprint 0.
    """
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    if len(tokens) <= shingle_words:
        hashes = np.array([xxhash.xxh64_intdigest(joined, HASH_SEED)], dtype=np.uint64)
    else:
        lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
        ends = np.cumsum(lengths + 1) - 1
        starts = (ends - lengths).tolist()
        digest = xxhash.xxh64_intdigest
        hashes = np.fromiter((digest(joined[a:b], HASH_SEED) for a, b in zip(starts, ends[shingle_words - 1:].tolist())),
                             np.uint64, len(tokens) - shingle_words + 1)
    planes = hashes.astype("<u8").view(np.uint8).reshape(-1, 8) + _BYTE_PLACES
    counts = np.einsum("pv,vb->pb", np.bincount(planes.ravel(), minlength=2048).reshape(8, 256), _BYTE_BITS).ravel()
    bits = np.flatnonzero(counts * 2 > len(hashes)).tolist()
    return sum(1 << bit for bit in bits)


def _fingerprint_batches(shingle_words: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(text.as_py(), shingle_words) for text in batch.column(2)),
                                np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found.view(np.int64))],
                                              ["id", "key", "print"])
    return run


# --- anchors -----------------------------------------------------------------

@lru_cache
def _offsets(reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Per syndrome (0-31) the bit patterns of at most ``reach`` bits that lead to an anchor.

    Returned as one flat array and the 33 positions where each syndrome's patterns begin.
    """
    patterns: list[list[int]] = [[] for _ in range(CODE_BITS + 1)]
    for size in range(reach + 1):
        for places in combinations(range(1, CODE_BITS + 1), size):
            syndrome = 0
            for place in places:
                syndrome ^= place
            patterns[syndrome].append(sum(1 << (place - 1) for place in places))
    begins = np.cumsum([0, *map(len, patterns)])
    return np.array([p for group in patterns for p in group], dtype=np.int64), begins


def anchors(prints: np.ndarray, half: int, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the anchors within ``reach`` bits of one half, with the row each belongs to."""
    value = (prints.view(np.uint64) >> np.uint64(32 * half)).astype(np.int64) & (2**CODE_BITS - 1)
    syndrome = np.zeros(len(value), dtype=np.int64)
    for place in range(1, CODE_BITS + 1):
        syndrome ^= ((value >> (place - 1)) & 1) * place
    flat, begins = _offsets(reach)
    counts = begins[syndrome + 1] - begins[syndrome]
    rows = np.repeat(np.arange(len(value)), counts)
    within = np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)
    keys = value[rows] ^ flat[begins[syndrome][rows] + within]
    return keys | (half << CODE_BITS), rows


def _anchor_batches(reach: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = batch.column(0).to_numpy()
            for half in (0, 1):
                for begin in range(0, len(prints), 4096):
                    part = prints[begin:begin + 4096]
                    keys, rows = anchors(part, half, reach)
                    yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(part[rows])], ["anchor", "print"])
    return run


# --- comparison --------------------------------------------------------------

def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same nodes as (a, b), at most one per node."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = ends[:len(a)], ends[len(a):]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[left], label[right])
        new = label.copy()
        np.minimum.at(new, label[left], low)
        np.minimum.at(new, label[right], low)
        new = new[new]
        if (new == label).all():
            break
        label = new
    child = np.flatnonzero(label != np.arange(len(nodes)))
    return nodes[child], nodes[label[child]]


def _close_in_group(prints: np.ndarray, nearest: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links of one anchor: fingerprints nearest to it against all there, in blocks."""
    a = b = np.empty(0, dtype=np.uint64)
    own = prints[nearest]
    step = max(1, 1_000_000 // len(prints))
    for begin in range(0, len(own), step):
        block = own[begin:begin + step]
        i, j = np.nonzero(np.bitwise_count(block[:, None] ^ prints[None, :]) <= max_bits)
        a, b = spanning_links(np.concatenate([a, block[i]]), np.concatenate([b, prints[j]]))
    return a, b


def _close_links(anchor: np.ndarray, share: np.ndarray, shares: np.ndarray, prints: np.ndarray,
                 max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between close fingerprints at the same anchor; rows come sorted by anchor and share."""
    half = anchor >> CODE_BITS
    value = (prints >> (32 * half).astype(np.uint64)).astype(np.int64) & (2**CODE_BITS - 1)
    nearest = np.bitwise_count(value ^ (anchor & (2**CODE_BITS - 1))) <= COVERING_RADIUS
    nearest &= _share_of(prints, shares) == share
    begins = np.flatnonzero(np.r_[True, (anchor[1:] != anchor[:-1]) | (share[1:] != share[:-1])])
    sizes = np.diff(np.r_[begins, len(anchor)])
    found = []
    for begin, size in zip(begins[sizes > _SMALL_GROUP].tolist(), sizes[sizes > _SMALL_GROUP].tolist()):
        rows = slice(begin, begin + size)
        found.append(_close_in_group(prints[rows], nearest[rows], max_bits))
    # Small groups are compared together: each row with the one k places further on.
    left = np.repeat(np.where(sizes <= _SMALL_GROUP, sizes, 0), sizes) - (np.arange(len(anchor)) - np.repeat(begins, sizes))
    rows = np.flatnonzero(left > 1)
    k = 1
    while len(rows):
        near = (np.bitwise_count(prints[rows] ^ prints[rows + k]) <= max_bits) & (nearest[rows] | nearest[rows + k])
        found.append((prints[rows[near]], prints[rows[near] + k]))
        k += 1
        rows = rows[left[rows] > k]
    if not found:
        return np.empty(0, np.uint64), np.empty(0, np.uint64)
    return spanning_links(np.concatenate([x[0] for x in found]), np.concatenate([x[1] for x in found]))


def _share_of(prints: np.ndarray, shares: np.ndarray) -> np.ndarray:
    mixed = (prints * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(33)
    return (mixed % shares.astype(np.uint64)).astype(np.int64)


def _link_batches(max_bits: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = None
        for batch in batches:
            part = [c.to_numpy() for c in batch.columns]
            if kept is not None:
                part = [np.concatenate(x) for x in zip(kept, part)]
            # The last anchor may go on in the next batch.
            last = (part[0] == part[0][-1]) & (part[1] == part[1][-1]) if len(part[0]) else np.empty(0, bool)
            kept = [c[last] for c in part]
            yield from emit([c[~last] for c in part])
        if kept is not None:
            yield from emit(kept)

    def emit(part: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        if len(part[0]) > 1:
            a, b = _close_links(part[0], part[1], part[2], part[3].view(np.uint64), max_bits)
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])
    return run


def close_fingerprints(prints: DataFrame, max_bits: int = 3, anchor_share: int = ANCHOR_SHARE) -> DataFrame:
    """Links (a, b) that connect all fingerprints differing in at most ``max_bits`` bits.

    ``prints`` has one column ``print`` of distinct fingerprints.  Links
    between fingerprints of one group that others already connect are left
    out, so a dense group yields links in proportion to its size.  An anchor
    that is the nearest of many fingerprints is shared out: each task takes
    about ``anchor_share`` of them and compares those with all others there.
    """
    at_nearest = prints.mapInArrow(_anchor_batches(COVERING_RADIUS), "anchor long, print long")
    crowded = shared_table(at_nearest.groupBy("anchor").count().where(F.col("count") > anchor_share)
                           .select("anchor", F.ceil(F.col("count") / anchor_share).alias("shares")), "crowded_anchors")
    placed = prints.mapInArrow(_anchor_batches(COVERING_RADIUS + max_bits // 2), "anchor long, print long")
    shared = (placed.join(crowded, "anchor", "left").withColumn("shares", F.coalesce("shares", F.lit(1)))
              .select("anchor", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shares") - 1)).alias("share"),
                      "shares", "print"))
    return (shared.repartition("anchor", "share").sortWithinPartitions("anchor", "share")
            .mapInArrow(_link_batches(max_bits), "a long, b long"))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """One row per document: ``id``, ``key`` (of its text), ``print`` (64-bit fingerprint), ``group_id``, ``kept``.

    ``group_id`` is the smallest id among the documents reachable over
    links, the document itself included; links join fingerprints that differ
    in at most ``max_bits`` bits.  ``kept`` marks the document with that id.
    NULL and blank texts have fingerprint 0 and are linked like any other.
    NULL ids are passed over when the smallest is taken, unless a group has
    no other.  Of different texts under the smallest id one is marked;
    repeated rows each come back, with the same values.
    """
    texts = docs.select(F.col(id_col).alias("id"), text_key(F.col(text_col)).alias("key"), F.col(text_col).alias("text"))
    schema = f"id {texts.schema['id'].dataType.simpleString()}, key long, print long"
    prints = shared_table(texts.mapInArrow(_fingerprint_batches(shingle_words), schema), "fingerprints")
    # Copies collapse here, before any comparison.
    first = F.min(F.struct(F.isnull("id").alias("no_id"), "id", "key"))
    distinct = shared_table(prints.groupBy("print").agg(first.alias("low")), "distinct_fingerprints")
    roots = component_roots(close_fingerprints(distinct.select("print"), max_bits))
    rooted = (distinct.join(roots, distinct["print"] == roots["node"], "left")
              .select("print", "low", F.coalesce("root", "print").alias("root")))
    lowest = rooted.groupBy("root").agg(F.min("low").alias("first"))
    groups = rooted.join(lowest, "root").select(F.col("print").alias("_print"), "first")
    return (prints.join(groups, prints["print"] == groups["_print"])
            .select("id", "key", "print", F.col("first.id").alias("group_id"),
                    (F.col("id").eqNullSafe(F.col("first.id")) & (F.col("key") == F.col("first.key"))).alias("kept")))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """The documents with one of each near-duplicate group, all columns kept (see ``near_duplicate_groups``)."""
    groups = near_duplicate_groups(docs, id_col, text_col, shingle_words, max_bits)
    return keep_one_of_each(docs, groups, id_col, text_col)
