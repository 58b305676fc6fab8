"""Finding and collapsing periodic runs: stretches of a text that repeat a phrase over and over.

A run is a stretch of consecutive words with smallest period q that no
neighbouring word extends, at least three periods and 24 words long.

Periods up to eight are found by comparing each word with the one so many
places on.  Longer ones come from string synchronising sets.  At every
dyadic scale some positions are selected by hashes of the words after them,
so equal surroundings select equal positions.  Within a run of period p a
selected position is selected again p words later, and the nearest later
position with an equal context proposes that period; comparing the words
then gives the exact run.

Inside highly periodic regions every position would look alike.  These
regions have been found before, with their own small periods, so positions
whose context lies in one are left out of the larger scales.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHORTEST_RUN = 24
LEAST_PERIODS = 3
# Periods up to this are compared directly.
SMALL_PERIODS = 8
# Words of text searched together; a longer text is searched alone, as a whole.
_WORDS_TOGETHER = 400_000

_FACTOR, _OTHER = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)

Run = tuple[int, int, int]  # start, length, period


def _ahead(values: np.ndarray, by: int) -> np.ndarray:
    """The value ``by`` places on; 0 past the end."""
    out = np.zeros_like(values)
    out[:max(0, len(values) - by)] = values[by:]
    return out


def _joined(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    mixed = first * _FACTOR + (second ^ (second >> np.uint64(31))) * _OTHER
    return mixed ^ (mixed >> np.uint64(29))


def _synchronised(names: np.ndarray, width: int) -> np.ndarray:
    """Selected positions: the least name among the next ``width`` + 1 stands at either end.

    ``names`` are hashes of the ``width`` words from each position, so the choice depends on the
    2 * ``width`` words from there alone.  Any ``width`` positions in a row hold a selected one.
    """
    low, reach = names, 1
    while reach < width + 1:
        step = min(reach, width + 1 - reach)
        low = np.minimum(low, _ahead(low, step))
        reach += step
    return (names == low) | (_ahead(names, width) == low)


def _equal_stretches(words: np.ndarray, period: int) -> list[Run]:
    """All maximal stretches in which words ``period`` apart are equal, at least three periods long."""
    differ = np.flatnonzero(words[:-period] != words[period:])
    begin, end = np.r_[0, differ + 1], np.r_[differ, len(words) - period]
    long = end - begin + period >= max(LEAST_PERIODS * period, SHORTEST_RUN // 2)
    return [(int(a), int(b - a) + period, period) for a, b in zip(begin[long], end[long])]


def find_runs(codes: np.ndarray, sizes: np.ndarray) -> list[list[Run]]:
    """The runs of several texts, by start and period.

    ``codes`` are the texts' words as numbers, one text after another and the longest text first;
    ``sizes`` are the texts' numbers of words.
    """
    edges = np.r_[0, np.cumsum(sizes)]
    regions: list[dict[tuple[int, int], int]] = [{} for _ in sizes]  # (start, length) to smallest period

    def compare(text: int, period: int) -> None:
        for start, length, _ in _equal_stretches(codes[edges[text]:edges[text + 1]], period):
            regions[text].setdefault((start, length), period)

    for period in range(1, SMALL_PERIODS + 1):
        active = int(edges[np.searchsorted(-sizes, -max(SHORTEST_RUN // 2, LEAST_PERIODS * period), side="right")])
        equal = np.cumsum(np.r_[0, codes[:active][:-period] == codes[:active][period:]])
        width = max(LEAST_PERIODS * period, SHORTEST_RUN // 2) - period
        likely = np.flatnonzero(equal[width:] - equal[:-width] == width) if len(equal) > width else np.empty(0, int)
        for text in np.unique(np.searchsorted(edges, likely, side="right") - 1).tolist():
            compare(text, period)

    # Hashes of 2**k words from every position, doubled from scale to scale.
    names = {1: _joined(codes.astype(np.uint64), codes.astype(np.uint64) + _FACTOR)}
    scale = 1
    while True:
        names[scale * 2] = _joined(names[scale], _ahead(names[scale], scale))
        names.pop(scale // 8, None)
        scale *= 2
        if scale < SMALL_PERIODS:
            continue
        # Contexts of 1 and 1.5 times the scale, each for the periods between the last context and itself.
        for shorter, context in ((scale * 3 // 4, scale), (scale, scale * 3 // 2)):
            least = max(shorter, SMALL_PERIODS) + 1
            active = int(edges[np.searchsorted(-sizes, -LEAST_PERIODS * least, side="right")])
            if not active:
                return [[(s, n, q) for (s, n), q in sorted(found.items(), key=lambda r: (r[0][0], r[1])) if n >= SHORTEST_RUN]
                        for found in regions]
            if context <= SMALL_PERIODS:
                continue
            chosen = _synchronised(names[scale // 4][:active], scale // 4)
            for text in range(int(np.searchsorted(edges, active))):
                for (start, length), period in regions[text].items():
                    if period <= context // 8 and length >= context:
                        begin = int(edges[text]) + start
                        chosen[begin:begin + length - context + 1] = False
            at = np.flatnonzero(chosen)
            contexts = names[scale][at]
            if context > scale:
                contexts = _joined(contexts, _ahead(names[scale // 2], scale)[at])
            order = np.argsort(contexts, kind="stable")
            at, contexts = at[order], contexts[order]
            apart = at[1:] - at[:-1]
            text = np.searchsorted(edges, at, side="right") - 1
            pairs = (contexts[1:] == contexts[:-1]) & (text[1:] == text[:-1]) & (apart >= least) & (apart <= context)
            proposed = sorted({(int(p), int(t)) for p, t in zip(apart[pairs], text[1:][pairs])})
            for period, of in proposed:
                compare(of, period)


def _collapsed(words: list[bytes], runs: list[Run]) -> list[bytes]:
    """The words that stay: of every run only its first period."""
    change = np.zeros(len(words) + 1, dtype=np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return [words[k] for k in np.flatnonzero(np.cumsum(change)[:-1] == 0).tolist()]


def _run_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    runs_type = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def searched(rows: list[int], texts: list[list[bytes]], ids: pa.Array) -> pa.RecordBatch:
        order = sorted(range(len(texts)), key=lambda k: -len(texts[k]))
        texts, rows = [texts[k] for k in order], [rows[k] for k in order]
        codes = pa.array(chain.from_iterable(texts), pa.large_binary()).dictionary_encode().indices.to_numpy()
        found = find_runs(codes, np.array([len(t) for t in texts], dtype=np.int64))
        kept = [b" ".join(_collapsed(t, runs) if runs else t).decode() for t, runs in zip(texts, found)]
        runs = [[{"start": s, "length": n, "period": q} for s, n, q in one] for one in found]
        return pa.RecordBatch.from_arrays(
            [ids.take(pa.array(rows, pa.int64())), pa.array(map(len, texts), pa.int64()), pa.array(runs, runs_type), pa.array(kept, pa.string())],
            ["id", "n_words", "runs", "collapsed_text"])

    for batch in batches:
        rows, texts, size = [], [], 0
        for row, text in enumerate(batch.column(1)):
            rows.append(row)
            texts.append((text.as_py() or "").encode().split())
            size += len(texts[-1])
            if size > _WORDS_TOGETHER:
                yield searched(rows, texts, batch.column(0))
                rows, texts, size = [], [], 0
        if rows:
            yield searched(rows, texts, batch.column(0))


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, n_words, ``runs`` and ``collapsed_text``.

    ``runs`` lists every run's start (word number from 0), length and
    smallest period, by start, then period.  ``collapsed_text`` has the words
    that lie in no run after that run's first period, joined by one space.
    Whole texts are searched, however long.  NULL and empty texts have no
    words and no runs.  Repeated rows each come back; an id may be NULL.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = (f"id {rows.schema['id'].dataType.simpleString()}, n_words long, "
              "runs array<struct<start: long, length: long, period: long>>, collapsed_text string")
    return rows.mapInArrow(_run_batches, schema)
