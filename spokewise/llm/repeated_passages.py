"""Removing passages that occur more than once, within a text or across texts.

A passage is any window of 35 consecutive words.  Comparing all windows of
a corpus would shuffle a row per word, so a count-min sketch goes first:
each task counts its own, the sketches are merged, and only windows that
the merged sketch estimates to repeat are grouped exactly.  Estimates are
never too low, so no repeated window is missed.

The sketch grows with the text.  It is split by hash into blocks, each for a
fixed amount of text, and no task holds more than one block at a time: the
phrases go to their block's task, and those that repeat come back to their text.

The sketch counts each window by its smallest phrase of eight words in hash
order.  Neighbouring windows mostly share that phrase, so there are far
fewer phrases to count than windows; windows with equal words have equal
phrases, so a window repeats no more often than its phrase.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 35
PHRASE = 8
# A block of the sketch has two rows of 2**BLOCK_BITS counters and serves so many bytes of text.  With words of one
# letter, the most there can be, one counter in four is in use.
BLOCK_BITS = 20
BLOCK_TEXT = 8_000_000
# Bytes of text hashed at a time, and phrases gathered before they are passed on.
_TEXT_BYTES = 2_000_000
_GATHERED = 4_000_000
# Groups over which texts are spread when they send phrases that need no counting.
_SPREAD = 1024
# Stands in for a window's second hash where its task has already found it twice.
_SETTLED = -1

_BYTE_BASE, _WORD_BASE, _OTHER_BASE = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93
_ROW_FACTORS = (np.uint64(0x9FB21C651E98DF25), np.uint64(0xA24BAED4963EE407))
# Bits for the place of a phrase among those hashed together; one text may have 2**30 words.
_PLACE = 2**30 - 1
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


@lru_cache(maxsize=6)
def _powers(base: int, size: int) -> np.ndarray:
    return np.multiply.accumulate(np.r_[np.uint64(1), np.full(size - 1, base, dtype=np.uint64)])


def _spans(values: np.ndarray, begin: np.ndarray, end: np.ndarray, base: int) -> np.ndarray:
    """Polynomial hash of values[begin:end] for each pair, from one running sum (modulo 2**64)."""
    size = 1 << max(16, int(len(values)).bit_length())
    sums = np.r_[np.uint64(0), np.cumsum(values * _powers(base, size)[:len(values)])]
    return (sums[end] - sums[begin]) * _powers(pow(base, -1, 2**64), size)[begin]


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(29))


def word_hashes(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The words of all texts as hashes, some texts at a time.

    Yields the number of the first text, each text's words (their count) and
    the hashes of all those words in order.
    """
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + _TEXT_BYTES, side="right")) - 1)
        part = data[offsets[first]:offsets[last]]
        edges = offsets[first:last + 1] - offsets[first]
        space = np.r_[True, _SPACE[part], True]
        new_text = np.zeros(len(part) + 1, dtype=bool)
        new_text[edges] = True
        begin = np.flatnonzero(~space[1:-1] & (space[:-2] | new_text[:-1]))
        end = np.flatnonzero(~space[1:-1] & (space[2:] | new_text[1:])) + 1
        counts = np.diff(np.searchsorted(begin, edges))
        yield first, counts, _mixed(_spans(part.astype(np.uint64) + np.uint64(1), begin, end, _BYTE_BASE))
        first = last


def _rolling(hashes: np.ndarray, width: int, base: int) -> np.ndarray:
    begin = np.arange(max(0, len(hashes) - width + 1))
    return _mixed(_spans(hashes, begin, begin + width, base))


def _windows(counts: np.ndarray, hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows that lie within one text: their first word, the place of their phrase, and all phrases' hashes."""
    phrase = min(PHRASE, window)
    phrases = _rolling(hashes, phrase, _WORD_BASE)
    # Order by hash, then place: equal windows choose the phrase at the same distance from their start.
    low = (phrases & ~np.uint64(_PLACE)) | np.arange(len(phrases), dtype=np.uint64)
    reach, width = 1, window - phrase + 1
    while reach * 2 <= width:
        low = np.minimum(low[:len(low) - reach], low[reach:])
        reach *= 2
    low = np.minimum(low[:len(low) - (width - reach)], low[width - reach:]) if width > reach else low
    whole = np.repeat(np.cumsum(counts), counts)[:len(low)] - np.arange(len(low)) >= window
    begin = np.flatnonzero(whole)
    return begin, (low[begin] & np.uint64(_PLACE)).astype(np.int64), phrases


def _cells(phrases: np.ndarray, blocks: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Each phrase's block and its two counters there; those of the second row follow those of the first."""
    one, two = (_mixed(phrases * factor) for factor in _ROW_FACTORS)
    block = ((one >> np.uint64(32)) * np.uint64(blocks)) >> np.uint64(32)
    low = np.uint64((1 << bits) - 1)
    return block.astype(np.int64), np.stack([one & low, (two & low) + low + np.uint64(1)]).astype(np.int64)


def _at_most_two(values: np.ndarray) -> np.ndarray:
    """The values in order, each once or twice: more doesn't matter."""
    values = np.sort(values)
    return values[np.r_[True, True, values[2:] != values[:-2]][:len(values)]]


def _starts(values: np.ndarray) -> np.ndarray:
    """Where each stretch of equal values begins."""
    return np.flatnonzero(np.r_[True, values[1:] != values[:-1]][:len(values)])


def _sketch_batches(window: int, blocks: int, bits: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered, size = [], 0
        for batch in batches:
            for _, counts, hashes in word_hashes(batch.column(0)):
                if len(hashes) >= window:
                    _, places, phrases = _windows(counts, hashes, window)
                    gathered.append(phrases[np.unique(places)])
                    size += len(gathered[-1])
            if size > _GATHERED:
                yield counted(gathered)
                gathered, size = [], 0
        if size:
            yield counted(gathered)

    def counted(gathered: list[np.ndarray]) -> pa.RecordBatch:
        """A task's sketch by blocks: the counters above zero, named twice if they are above one."""
        block, cells = _cells(np.concatenate(gathered), blocks, bits)
        cells = _at_most_two(((block << (bits + 1)) | cells).ravel())
        block = cells >> (bits + 1)
        begin = _starts(block)
        offsets = (np.r_[begin, len(cells)] * 4).astype(np.int32)
        low = (cells & ((2 << bits) - 1)).astype(np.uint32)
        parts = pa.Array.from_buffers(pa.binary(), len(begin), [None, pa.py_buffer(offsets), pa.py_buffer(low)])
        return pa.RecordBatch.from_arrays([pa.array(block[begin].astype(np.int32)), parts], ["block", "cells"])
    return run


def _merge_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the tasks' sketches block by block (rows come sorted by block); return the counters of two or more."""
    current, parts, size = None, [], 0

    def done() -> pa.RecordBatch:
        cells = _at_most_two(np.concatenate(parts))
        repeated = cells[1:][cells[1:] == cells[:-1]]
        return pa.RecordBatch.from_arrays([pa.array([current], pa.int32()), pa.array([repeated.tobytes()], pa.binary())],
                                          ["block", "repeated"])
    for batch in batches:
        for block, cells in zip(batch.column(0).to_pylist(), batch.column(1)):
            if block != current:
                if current is not None:
                    yield done()
                current, parts, size = block, [], 0
            parts.append(np.frombuffer(cells.as_buffer(), dtype=np.uint32))
            size += len(parts[-1])
            if size > _GATHERED:
                parts = [_at_most_two(np.concatenate(parts))]
                size = 0
    if current is not None:
        yield done()


def _phrase_batches(window: int, blocks: int, bits: int):
    """The phrases of every text, each with the block that counts it; copies of a text send them once a batch.

    A phrase found twice here is known to repeat.  It goes to a group below zero, chosen by its text, so that a
    phrase of very many texts doesn't gather in one block.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = np.stack([batch.column(0).to_numpy(), batch.column(1).to_numpy()])
            batch = batch.take(pa.array(np.sort(np.unique(names, axis=1, return_index=True)[1])))
            for first, counts, hashes in word_hashes(batch.column(2)):
                if len(hashes) >= window:
                    _, places, phrases = _windows(counts, hashes, window)
                    places = np.unique(places)
                    text = pa.array(first + np.repeat(np.arange(len(counts)), counts)[places])
                    phrases, keys = phrases[places], batch.column(0).take(text)
                    _, of, times = np.unique(phrases, return_inverse=True, return_counts=True)
                    block = np.where(times[of] > 1, -1 - keys.to_numpy() % _SPREAD, _cells(phrases, blocks, bits)[0])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(block.astype(np.int32)), pa.nulls(len(phrases), pa.binary()),
                         pa.array(phrases.view(np.int64)), keys, batch.column(1).take(text)],
                        ["block", "repeated", "phrase", "key", "check"])
    return run


def _likely_batches(blocks: int, bits: int):
    """The phrases whose counters are both two or more; each block's sketch comes before its phrases."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repeated = np.zeros(2 << bits, dtype=bool)
        marked = np.empty(0, dtype=np.uint32)
        for batch in batches:
            block, phrase = batch.column(0).to_numpy(), batch.column(2).to_numpy().view(np.uint64)
            likely = np.zeros(len(block), dtype=bool)
            begin = _starts(block)
            for start, end in zip(begin.tolist(), [*begin[1:].tolist(), len(block)]):
                if block[start] < 0:
                    likely[start:end] = True
                    continue
                sketch = batch.column(1)[start]
                if sketch.is_valid:
                    repeated[marked] = False
                    marked = np.frombuffer(sketch.as_buffer(), dtype=np.uint32)
                    repeated[marked] = True
                    start += 1
                likely[start:end] = repeated[_cells(phrase[start:end], blocks, bits)[1]].all(axis=0)
            found = pa.array(np.flatnonzero(likely))
            yield pa.RecordBatch.from_arrays([batch.column(k).take(found) for k in (2, 3, 4)], ["phrase", "key", "check"])
    return run


def _candidate_batches(window: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch.column(3).is_valid())
            repeated = np.unique(batch.column(3).flatten().to_numpy())
            rows, places, first_hash, second_hash = [], [], [], []
            for first, counts, hashes in word_hashes(batch.column(2).field("text")):
                if len(hashes) < window:
                    continue
                begin, phrase_at, phrases = _windows(counts, hashes, window)
                chosen, phrase_at = np.unique(phrase_at, return_inverse=True)
                begin = begin[np.isin(phrases[chosen].view(np.int64), repeated)[phrase_at]]
                text = np.repeat(np.arange(len(counts)), counts)[begin]
                rows.append(first + text)
                places.append(begin - (np.cumsum(counts) - counts)[text])
                first_hash.append(_mixed(_spans(hashes, begin, begin + window, _WORD_BASE)))
                second_hash.append(_mixed(_spans(hashes, begin, begin + window, _OTHER_BASE)) >> np.uint64(32))
            if rows:
                yield from matched(batch, *map(np.concatenate, (rows, places, first_hash, second_hash)))

    def matched(batch: pa.RecordBatch, row, place, one, two) -> Iterator[pa.RecordBatch]:
        order = np.lexsort((two, one))
        one, two, row, place = one[order], two[order], row[order], place[order]
        fresh = np.r_[True, (one[1:] != one[:-1]) | (two[1:] != two[:-1])] if len(one) else np.empty(0, bool)
        alone = fresh & np.r_[fresh[1:], True] if len(one) else fresh
        # A window found twice here is settled; other tasks only have to learn that it exists.
        yield output(batch, row[fresh], place[fresh], np.where(alone[fresh], 1, 0), one[fresh].view(np.int64), two[fresh])
        row, place = row[~alone], place[~alone]
        order = np.lexsort((place, row))
        row, place = row[order], place[order]
        if len(row):
            begin = np.flatnonzero(np.r_[True, (row[1:] != row[:-1]) | (place[1:] != place[:-1] + 1)])
            runs = np.stack([batch.column(0).to_numpy()[row[begin]], place[begin], np.diff(np.r_[begin, len(row)])])
            _, once = np.unique(runs, axis=1, return_index=True)  # copies of a text have the same runs
            yield output(batch, row[begin[once]], place[begin[once]], runs[2, once], runs[0, once], np.full(len(once), _SETTLED))

    def output(batch: pa.RecordBatch, row, place, run, one, two) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(one), pa.array(two.astype(np.int64)), batch.column(0).take(pa.array(row)), batch.column(1).take(pa.array(row)),
             pa.array(place.astype(np.int32)), pa.array(run.astype(np.int32))],
            ["one", "two", "key", "check", "place", "run"])
    return run


def _match_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows that several tasks found, and those settled before; rows come sorted by both hashes."""
    def emit(part: list[np.ndarray]) -> pa.RecordBatch:
        one, two, *rest, run = part
        alike = (one[1:] == one[:-1]) & (two[1:] == two[:-1])
        again = np.r_[False, alike] | np.r_[alike, False] if len(one) else np.empty(0, bool)
        found = (two == _SETTLED) | (again & (run == 1))
        return pa.RecordBatch.from_arrays([pa.array(c[found]) for c in (*rest, run)], ["key", "check", "place", "run"])

    kept = None
    for batch in batches:
        if batch.num_rows:
            part = [c.to_numpy() for c in batch.columns]
            if kept is not None:
                part = [np.concatenate(x) for x in zip(kept, part)]
            last = part[0] == part[0][-1]  # may go on in the next batch
            kept = [c[last] for c in part]
            yield emit([c[~last] for c in part])
    if kept is not None:
        yield emit(kept)


def _kept_batches(window: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, removed, kept = [], [], []
            for text, found in zip(batch.column(0).field("text"), batch.column(1)):
                tokens = (text.as_py() or "").encode().split()
                total.append(len(tokens))
                if found.is_valid and len(found.values):
                    keep = np.ones(len(tokens) + 1, dtype=np.int64)
                    place, size = (found.values.field(k).to_numpy() for k in ("place", "run"))
                    change = np.zeros(len(tokens) + 1, dtype=np.int64)
                    np.add.at(change, place, 1)
                    np.add.at(change, place + size + window - 1, -1)
                    keep = np.cumsum(change)[:-1] == 0
                    tokens = [tokens[k] for k in np.flatnonzero(keep).tolist()]
                removed.append(total[-1] - len(tokens))
                kept.append(b" ".join(tokens).decode())
            yield pa.RecordBatch.from_arrays([batch.column(0).field("id"), pa.array(total, pa.int64()), pa.array(removed, pa.int64()),
                                              pa.array(kept, pa.string())], ["id", "n_words", "n_removed", "kept_text"])
    return run


def repeated_phrases(texts: DataFrame, window: int = WINDOW, block_bits: int = BLOCK_BITS,
                     block_text: int = BLOCK_TEXT) -> DataFrame:
    """(phrase, key, check) for the phrases that the sketch estimates to occur twice or more.

    ``texts`` has the columns key, check and text; the first two name a text.
    """
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // block_text
    parts = texts.select("text").mapInArrow(_sketch_batches(window, blocks, block_bits), "block int, cells binary")
    sketch = parts.repartition("block").sortWithinPartitions("block").mapInArrow(_merge_batches, "block int, repeated binary")
    none = F.lit(0).cast("long")
    phrases = texts.select("key", "check", "text").mapInArrow(
        _phrase_batches(window, blocks, block_bits), "block int, repeated binary, phrase long, key long, check int")
    return (sketch.select("block", "repeated", none.alias("phrase"), none.alias("key"), F.lit(0).alias("check")).union(phrases)
            .repartition("block").sortWithinPartitions("block", F.col("repeated").isNull())
            .mapInArrow(_likely_batches(blocks, block_bits), "phrase long, key long, check int"))


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW,
                             block_bits: int = BLOCK_BITS, block_text: int = BLOCK_TEXT) -> DataFrame:
    """One row per document: id, n_words, n_removed and ``kept_text``.

    A word goes if any window of ``window`` words that covers it starts
    anywhere else too, in the same document or another; so all copies of a
    passage go.  The words that stay are joined by one space.  Texts shorter
    than a window stay whole; NULL texts are empty.  Repeated rows count as
    copies of each other.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    # Two hashes of the text stand for it; copies share their findings.  Both joins below take the same columns of
    # the documents, so that Spark shuffles these once.
    texts = docs.select(F.xxhash64(text).alias("key"), F.hash(text).alias("check"),
                        F.struct(F.col(id_col).alias("id"), text.alias("text")).alias("doc"))

    def with_findings(found: DataFrame, value: Column, name: str) -> DataFrame:
        named = found.groupBy(F.col("key").alias("_key"), F.col("check").alias("_check")).agg(F.collect_set(value).alias(name))
        return texts.join(named, (F.col("key") == F.col("_key")) & (F.col("check") == F.col("_check")), "left")

    phrases = repeated_phrases(texts.select("key", "check", "doc.text"), window, block_bits, block_text)
    windows = (with_findings(phrases, F.col("phrase"), "phrases").select("key", "check", "doc", "phrases")
               .mapInArrow(_candidate_batches(window), "one long, two long, key long, check int, place int, run int"))
    # A window has a row per batch of texts at most, so even a very common one is a small group.
    spans = (windows.repartition("one").sortWithinPartitions("one", "two")
             .mapInArrow(_match_batches, "key long, check int, place int, run int"))
    schema = f"id {docs.schema[id_col].dataType.simpleString()}, n_words long, n_removed long, kept_text string"
    return with_findings(spans, F.struct("place", "run"), "spans").select("doc", "spans").mapInArrow(_kept_batches(window), schema)
