"""Exact duplicates through an extendible-hash index kept on shared files.

The index has one entry per distinct text: a 64-bit key, a digest, the id
that stays and the number of rows.  A directory maps the leading bits of a
key to a bucket.  It doubles while a bucket is overfull: that bucket splits
on its next bit, the others stay.  A bucket is a folder of the index with a
range of keys.  Documents are dealt to the buckets, and one task owns each:
it finds the keys that repeat, and there compares the texts themselves, so
that different texts with one key form a chain of entries.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.llm.common import keep_one_of_each, lower_ascii, shared_table, text_key
from spokewise.session import scratch_path

# Entries in a bucket before it splits; one takes about 60 bytes.
BUCKET_ENTRIES = 1_000_000
# Leading key bits in use: 2**FIRST_DEPTH buckets at first, at most 2**LAST_DEPTH.
FIRST_DEPTH = 4
LAST_DEPTH = 16
# Copies collapse in so many groups before they are dealt, so a very common text costs its bucket this many rows.
SLOTS = 16


@dataclass(frozen=True)
class DuplicateIndex:
    """``documents``: (id, text_id, key, digest) per row; ``entries``: (bucket, key, digest, keep_id, group_size)."""

    documents: DataFrame
    entries: DataFrame


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _key(text: Column, key_bits: int) -> Column:
    return F.shiftleft(F.shiftright(F.xxhash64(text), 64 - key_bits), 64 - key_bits)


def split_buckets(keys: DataFrame, bucket_entries: int = BUCKET_ENTRIES, first_depth: int = FIRST_DEPTH,
                  last_depth: int = LAST_DEPTH) -> DataFrame:
    """The directory: (cell, bucket) for each cell, the ``last_depth`` leading bits of a key.

    ``keys`` has one row per entry.  Each doubling splits the overfull
    buckets; it works on counts per cell, at most 2**last_depth rows.  A
    bucket's name is its leading bits, written as 0s and 1s.
    """
    bits = F.lpad(F.bin(F.shiftrightunsigned("key", 64 - last_depth)), last_depth, "0")
    waiting = shared_table(keys.groupBy(bits.alias("cell")).agg(F.count("*").alias("entries")), "index_cells")
    settled = []
    for depth in range(first_depth, last_depth + 1):
        named = waiting.withColumn("bucket", F.substring("cell", 1, depth))
        sizes = named.groupBy("bucket").agg(F.sum("entries").alias("held"))
        overfull = F.col("held") > bucket_entries if depth < last_depth else F.lit(False)
        held = shared_table(named.join(sizes, "bucket").withColumn("overfull", overfull), "index_directory")
        settled.append(held.where(~F.col("overfull")).select("cell", "bucket"))
        waiting = held.where("overfull").select("cell", "entries")
        if waiting.isEmpty():
            break
    return reduce(DataFrame.union, settled)


def _owned(rows: DataFrame, directory: DataFrame, value: str) -> DataFrame:
    """Deal (key, value, keep_id, group_size) to the owners of the buckets, who join equal values of a key."""
    cell = F.lpad(F.bin(F.shiftrightunsigned("key", 64 - LAST_DEPTH)), LAST_DEPTH, "0")
    # The directory has at most 2**LAST_DEPTH rows of two short strings, under 5 MB.
    return (rows.withColumn("cell", cell).join(F.broadcast(directory), "cell").repartition("bucket")
            .groupBy("bucket", "key", value).agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")))


def _collapsed(rows: DataFrame, value: str) -> DataFrame:
    """Rows (id, key, value) with the copies of each slot as one row; tasks combine theirs before the shuffle."""
    slot = F.pmod(F.xxhash64("id"), F.lit(SLOTS))
    return (rows.groupBy(slot.alias("slot"), "key", value)
            .agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size")).drop("slot"))


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", key_bits: int = 64,
                bucket_entries: int = BUCKET_ENTRIES) -> DuplicateIndex:
    """Index the distinct texts of ``docs``, equal when identical after lower-casing A-Z only.

    The owners get keys and digests first.  Only texts whose key repeats are
    read again and dealt to the same buckets, where they are compared.
    """
    text = lower_ascii(F.col(text_col))
    rows = docs.select(F.col(id_col).alias("id"), text_key(F.col(text_col)).alias("text_id"), F.col(text_col).alias("text"))
    documents = shared_table(rows.select("id", "text_id", lower_ascii(F.col("text")).alias("text"))
                             .select("id", "text_id", _key(F.col("text"), key_bits).alias("key"),
                                     _digest(F.col("text")).alias("digest")), "index_documents")
    arriving = shared_table(_collapsed(documents, "digest"), "index_arriving")
    directory = shared_table(split_buckets(arriving.select("key"), bucket_entries), "index_cells")
    found = shared_table(_owned(arriving, directory, "digest"), "index_found")
    repeated = found.groupBy("key").agg(F.sum("group_size").alias("n")).where(F.col("n") > 1)
    to_compare = shared_table(documents.join(repeated, "key", "left_semi").select("id").distinct(), "index_to_compare")
    texts = (docs.join(to_compare, docs[id_col].eqNullSafe(to_compare["id"]), "left_semi")
             .select(F.col(id_col).alias("id"), _key(text, key_bits).alias("key"), text.alias("text")))
    chained = (_owned(_collapsed(texts, "text"), directory, "text").join(repeated, "key", "left_semi")
               .withColumn("digest", _digest(F.col("text"))))
    columns = ["key", "digest", "keep_id", "group_size", "bucket"]
    entries = found.join(repeated, "key", "left_anti").select(columns).union(chained.select(columns))
    path = scratch_path(docs.sparkSession, "duplicate_index")
    entries.repartition("bucket").write.partitionBy("bucket").parquet(path)
    return DuplicateIndex(documents, docs.sparkSession.read.schema(entries.schema).parquet(path))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", key_bits: int = 64,
                     bucket_entries: int = BUCKET_ENTRIES) -> DataFrame:
    """One row per document: id, key (of its text as written), ``keep_id``, ``group_size``, ``kept`` and ``digest``.

    Of equal texts, the row with the largest id stays; NULL texts count as
    empty.  NULL ids lose to any other; a group of only NULL ids keeps them
    in name.  Repeated rows each come back, all marked alike.
    """
    index = build_index(docs, id_col, text_col, key_bits, bucket_entries)
    rows, entries = index.documents, index.entries.drop("bucket")
    joined = rows.join(entries, (rows["key"] == entries["key"]) & (rows["digest"] == entries["digest"]))
    return joined.select("id", F.col("text_id").alias("key"), "keep_id", "group_size",
                         F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), rows["digest"])


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with one of each group of equal texts, all columns kept (see ``exact_duplicates``)."""
    return keep_one_of_each(docs, exact_duplicates(docs, id_col, text_col), id_col, text_col)
