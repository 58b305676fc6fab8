"""Ranked word search of a whole corpus for a set of items, by pipelined term partitioning.

The index holds, for every segment of documents, one posting list per term.
Terms have owners by rarity: the first stage owns the rarest, the last the
most common.  A bundle of items passes from stage to stage; each stage adds
its terms' contributions to the bundle's accumulators, a sparse table of
item, document and score so far.  Scores are whole numbers, so the order of
additions changes nothing.

After each stage, a document is let go if ten others of its segment already
score more than it can still reach.  That never changes the ten best.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokewise.llm.common import lower_ascii, shared_table

BEST = 10
# Items whose accumulators travel together, on average.
ITEMS_TOGETHER = 256
# Terms in more than a hundredth, and in more than a tenth, of the documents belong to later stages.
STAGE_SHARES = (0.01, 0.1)
# Bytes of text in a segment of the index; a segment also ends with its Arrow batch.
SEGMENT_BYTES = 32_000_000
# Cells of the filter that keeps terms of no item out of the index; it takes this many bits.
FILTER_CELLS = 1 << 22
# No contribution is above this many times the term's weight.
_MOST_PER_WEIGHT = 1_000_000

_TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _segments(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch cut so that no part has more text than a segment, but for a single longer document."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    first = 0
    while first < len(ends):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + SEGMENT_BYTES, side="right")))
        yield batch.slice(first, last - first)
        first = last


def _lists(values: np.ndarray, edges: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(values, pa.int32()))


def _index_batches(wanted):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in _segments(batch):
                yield indexed(part, number)
                number += 1

    def indexed(part: pa.RecordBatch, segment: int) -> pa.RecordBatch:
        part = part.take(pc.sort_indices(part.column(0)))  # places follow the ids, NULL last
        text = pc.ascii_lower(pc.fill_null(part.column(1).cast(pa.large_string()), ""))
        pieces = pc.split_pattern(pc.replace_substring_regex(text, _BETWEEN, " "), " ")
        terms, place = pieces.flatten(), pc.list_parent_indices(pieces)
        real = pc.not_equal(terms, "")
        coded = terms.filter(real).dictionary_encode()
        place = place.filter(real).to_numpy(zero_copy_only=False).astype(np.int64)
        sizes = np.bincount(place, minlength=len(part))
        cells = np.array([zlib.crc32(t.encode()) % FILTER_CELLS for t in coded.dictionary.to_pylist()], dtype=np.int64)
        bits = np.frombuffer(wanted.value, dtype=np.uint8)
        useful = (bits[cells >> 3] >> (cells & 7).astype(np.uint8)) & 1 == 1
        codes = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        found = useful[codes] if len(codes) else np.empty(0, dtype=bool)
        postings, counts = np.unique(codes[found] * len(part) + place[found], return_counts=True)
        term, place = postings // len(part), postings % len(part)
        used, begin = np.unique(term, return_index=True)
        # First a row without a term: the documents' ids and sizes.
        n = len(used) + 1
        docs_edges = np.r_[0, np.full(n, len(part))]
        return pa.RecordBatch.from_arrays(
            [pa.array(np.full(n, segment), pa.int64()),
             pa.concat_arrays([pa.nulls(1, pa.string()), coded.dictionary.take(pa.array(used)).cast(pa.string())]),
             _lists(place, np.r_[0, 0, begin[1:], len(place)] if len(used) else np.array([0, 0])),
             _lists(np.r_[sizes, counts], np.r_[0, len(part) + np.r_[begin, len(place)]] if len(used) else np.array([0, len(part)])),
             pa.ListArray.from_arrays(pa.array(docs_edges, pa.int32()), part.column(0)),
             pa.array(np.r_[np.count_nonzero(sizes), np.zeros(n - 1, int)], pa.int64()), pa.array(np.r_[sizes.sum(), np.zeros(n - 1, int)], pa.int64())],
            ["segment", "term", "places", "counts", "ids", "n_docs", "n_terms"])
    return run


def _stage_groups(stage: int, n_docs: int, n_terms: int):
    """One stage for a bundle and a segment: posting lists (right) are added to the accumulators (left, one row)."""
    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        state = {name: left.column(name)[0].values.to_numpy() for name in ("sizes", "ahead", "item", "place", "score")}
        ahead = state["ahead"].reshape(len(STAGE_SHARES) + 1, -1)[stage]
        scores = np.zeros((len(ahead), len(state["sizes"])), dtype=np.int64)
        scores[state["item"], state["place"]] = state["score"]
        length = 100 - 75 + 75 * state["sizes"].astype(np.int64) * n_docs // max(n_terms, 1)
        for weight, *lists in zip(*(right.column(c) for c in ("weight", "items", "repeats", "places", "counts"))):
            items, repeats, places, counts = (x.values.to_numpy().astype(np.int64) for x in lists)
            part = weight.as_py() * (1_000_000_000 * counts // (1000 * counts + 8 * length[places]))
            scores[np.ix_(items, places)] += repeats[:, None] * part
        item, place = _contenders(scores, ahead)
        if stage == len(STAGE_SHARES):
            item, place = _first_of_each(item, place, scores[item, place])
        for name, values in (("item", item), ("place", place), ("score", scores[item, place])):
            at = left.schema.get_field_index(name)
            left = left.set_column(at, name, pa.array([values], left.schema.field(at).type))
        return left
    return run


def _contenders(scores: np.ndarray, ahead: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Items and places of the documents that may still be among the best of their item."""
    best = min(BEST, scores.shape[1])
    floor = np.partition(scores, -best, axis=1)[:, -best] if scores.shape[1] >= BEST else np.zeros(len(scores), np.int64)
    return np.nonzero((scores > 0) & (scores + ahead[:, None] >= floor[:, None]))


def _first_of_each(item: np.ndarray, place: np.ndarray, score: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((place, -score, item))
    item, place = item[order], place[order]
    first = np.searchsorted(item, item, side="left")
    chosen = np.arange(len(item)) - first < BEST
    return item[chosen], place[chosen]


def build_index(docs: DataFrame, terms: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The index of ``docs`` for the terms of a table with column ``term``, and few others.

    One row per segment and term: the places of the documents that hold it
    and how often they do.  A segment's row without a term has the ids and
    sizes of its documents.  Terms are the maximal stretches of letters and
    digits, with all characters beyond ASCII, and only A-Z lower-cased.
    """
    cells = terms.select((F.crc32("term") % FILTER_CELLS).cast("int").alias("cell")).distinct().toArrow().column("cell")
    bits = np.zeros(FILTER_CELLS, dtype=bool)
    bits[cells.to_numpy()] = True
    wanted = docs.sparkSession.sparkContext.broadcast(np.packbits(bits, bitorder="little").tobytes())
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = ("segment long, term string, places array<int>, counts array<int>, "
              f"ids array<{rows.schema['id'].dataType.simpleString()}>, n_docs long, n_terms long")
    return shared_table(rows.mapInArrow(_index_batches(wanted), schema), "term_index")


def _bundles(items: DataFrame, item_col: str, text_col: str) -> DataFrame:
    """Distinct items with their bundle and their number in it."""
    rows = items.select(F.col(item_col).alias("item_id"), F.col(text_col).alias("text")).distinct()
    bundles = max(1, -(-rows.count() // ITEMS_TOGETHER))
    dealt = rows.withColumn("bundle", F.pmod(F.xxhash64("item_id", "text"), F.lit(bundles)).cast("int"))
    return shared_table(dealt.withColumn("item", F.row_number().over(Window.partitionBy("bundle").orderBy("item_id", "text")) - 1), "items")


def _weighed_terms(terms: DataFrame, index: DataFrame, n_docs: int) -> DataFrame:
    """Each item's terms with their weight and the stage that owns them; terms of no document are left out."""
    held = index.where("term is not null").groupBy("term").agg(F.sum(F.size("places")).alias("df"))
    stage = F.lit(0)
    for share in STAGE_SHARES:
        stage = stage + (F.col("df") > share * n_docs).cast("int")
    weight = F.floor(1000 * F.log((2.0 * n_docs + 2) / (2 * F.col("df") + 1)))
    return shared_table(terms.join(held, "term").select("bundle", "item", "term", "repeats", weight.alias("weight"), stage.alias("stage")), "item_terms")


def _empty_accumulators(index: DataFrame, bundles: DataFrame, weighed: DataFrame) -> DataFrame:
    """A row per bundle and segment.  ``ahead`` bounds, per stage and item, what later stages can add."""
    most = F.col("repeats") * F.col("weight") * _MOST_PER_WEIGHT
    later = [F.sum(F.when(F.col("stage") > s, most).otherwise(0)).alias(f"after{s}") for s in range(len(STAGE_SHARES) + 1)]
    bounds = bundles.select("bundle", "item").join(weighed, ["bundle", "item"], "left").groupBy("bundle", "item").agg(*later)
    # A bundle has few items: its bounds are one short list, by stage, then item number.
    listed = bounds.groupBy("bundle").agg(F.array_sort(F.collect_list(F.struct("item", *bounds.columns[2:]))).alias("of"))
    ahead = listed.select("bundle", F.concat(*[F.col(f"of.{c}") for c in bounds.columns[2:]]).alias("ahead"))
    names = [r["bundle"] for r in listed.select("bundle").collect()]
    segments = index.where("term is null").select("segment", "ids", F.col("counts").alias("sizes"),
                                                  F.explode(F.array(*map(F.lit, names)).cast("array<int>")).alias("bundle"))
    return segments.join(ahead, "bundle").select("segment", "bundle", "ids", "sizes", "ahead", F.array().cast("array<int>").alias("item"),
                                                 F.array().cast("array<int>").alias("place"), F.array().cast("array<bigint>").alias("score"))


def ranked_documents(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """(item_id, rank, id, score): the ten documents that score highest for each item, from rank 1.

    A document scores for each term of the item, repeats included: the
    term's rarity times a share that grows with its occurrences and shrinks
    with the document's size.  Equal scores go by ascending id, NULL last.
    Items without a scoring document have no rows; NULL texts have no terms.
    Rows that repeat a document's id each count as a document.  Items equal
    in id and text count once; items that share only the id are ranked
    separately.
    """
    bundles = _bundles(items, item_col, item_text_col)
    terms = (bundles.select("bundle", "item", F.explode(F.regexp_extract_all(lower_ascii(F.col("text")), F.lit(_TERM), F.lit(0))).alias("term"))
             .groupBy("bundle", "item", "term").agg(F.count("*").alias("repeats")))
    index = build_index(docs, terms, id_col, text_col)
    n_docs, n_terms = (int(x or 0) for x in index.where("term is null").agg(F.sum("n_docs"), F.sum("n_terms")).first())
    weighed = _weighed_terms(terms, index, n_docs)
    state = _empty_accumulators(index, bundles, weighed)
    lists = weighed.groupBy("stage", "bundle", "term", "weight").agg(F.collect_list(F.struct("item", "repeats")).alias("of"))
    for stage in range(len(STAGE_SHARES) + 1):
        owned = lists.where(F.col("stage") == stage).select("bundle", "term", "weight", F.col("of.item").alias("items"), F.col("of.repeats").alias("repeats"))
        postings = index.where("term is not null").join(owned, "term").select(F.col("segment").alias("segment"), F.col("bundle").alias("bundle"), "weight", "items", "repeats", "places", "counts")
        state = shared_table(state.groupBy("segment", "bundle").cogroup(postings.groupBy("segment", "bundle"))
                             .applyInArrow(_stage_groups(stage, n_docs, n_terms), state.schema), "accumulators")
    found = state.select("bundle", F.explode(F.arrays_zip("item", "score", F.transform("place", lambda p: F.get("ids", p)).alias("id"))).alias("hit"))
    hits = found.select("bundle", F.col("hit.item").alias("item"), F.col("hit.score").alias("score"), F.col("hit.id").alias("id"))
    order = Window.partitionBy("bundle", "item").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    best = hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= BEST)
    return best.join(bundles.drop("text"), ["bundle", "item"]).select("item_id", "rank", "id", "score")
