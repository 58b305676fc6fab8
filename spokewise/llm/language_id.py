"""Language identification by cross-parsing with suffix automata.

For every language, a suffix automaton is built of a sample of labelled
text; it recognises all substrings of the sample.  A text is parsed into
phrases, each the longest match from where the last one ended.  In its own
language a text has long matches and so few phrases.  The count, times the
logarithm of the sample's length and divided by the text's, estimates the
bits per byte that the language needs for the text; the lowest wins.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.llm.common import text_key

UNDETERMINED = "und"
# Bounds of the labelled sample: documents and bytes per language.
SAMPLE_DOCS = 64
SAMPLE_BYTES = 32_768
# Texts are parsed in pieces of so many bytes, many side by side.
PIECE_BYTES = 512
_SIDE_BY_SIDE = 16_384


def letters(text: Column) -> Column:
    """The text in lower case with single spaces for everything but letters; empty if it has none."""
    return F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"\P{L}+", " "))


def suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """Transitions by byte of the automaton of all substrings of ``text``; state 0 is the start."""
    moves: list[dict[int, int]] = [{}]
    link, length = [-1], [0]
    last = 0
    for byte in text:
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and byte not in moves[at]:
            moves[at][byte] = new
            at = link[at]
        if at >= 0:
            target = moves[at][byte]
            if length[at] + 1 == length[target]:
                link[new] = target
            else:
                copy = len(moves)
                moves.append(dict(moves[target]))
                length.append(length[at] + 1)
                link.append(link[target])
                while at >= 0 and moves[at].get(byte) == target:
                    moves[at][byte] = copy
                    at = link[at]
                link[target] = link[new] = copy
        last = new
    return moves


@lru_cache(maxsize=1)
def _parsers(samples: tuple[tuple[str, bytes], ...]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """One table of all languages' automata: next state by state and symbol, 0 for none.

    Returns also the symbol of each byte (0: in no sample), each language's
    start state and the bits that one of its phrases takes.
    """
    used = sorted(set(b"".join(text for _, text in samples)))
    symbol = np.zeros(256, dtype=np.int64)
    symbol[used] = np.arange(1, len(used) + 1)
    automata = [suffix_automaton(text) for _, text in samples]
    starts = 1 + np.cumsum([0, *map(len, automata[:-1])])
    table = np.zeros((1 + sum(map(len, automata)), len(used) + 1), dtype=np.int32)
    for start, moves in zip(starts, automata):
        for state, found in enumerate(moves):
            for byte, target in found.items():
                table[start + state, symbol[byte]] = start + target
    bits = np.log2([max(2, len(text)) for _, text in samples])
    return table, symbol, starts, bits


def count_phrases(texts: list[bytes], samples: tuple[tuple[str, bytes], ...]) -> np.ndarray:
    """Phrases of each text (rows) in each language (columns).

    At first every piece of a text starts a phrase.  Then a piece is parsed
    again from where the one before it ended, until no piece changes: mostly
    once, as both parses soon end a phrase at the same place.
    """
    table, symbol, starts, _ = _parsers(samples)
    flat, width = table.ravel(), table.shape[1]
    data = symbol[np.frombuffer(b"".join(texts), dtype=np.uint8)]
    sizes = np.array([len(t) for t in texts], dtype=np.int64)
    pieces = -(-sizes // PIECE_BYTES)
    of = np.repeat(np.arange(len(texts)), pieces)
    within = np.arange(len(of)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    begin = (np.cumsum(sizes) - sizes)[of] + within * PIECE_BYTES
    length = np.minimum(PIECE_BYTES, sizes[of] - within * PIECE_BYTES)
    initial = np.repeat(starts[:, None], len(of), axis=1)
    final, breaks = np.empty_like(initial), np.zeros_like(initial)
    waiting = np.arange(len(of))
    while len(waiting):
        waiting = waiting[np.argsort(-length[waiting], kind="stable")]
        for first in range(0, len(waiting), _SIDE_BY_SIDE):
            rows = waiting[first:first + _SIDE_BY_SIDE]
            lengths = length[rows]
            counts = np.zeros((len(starts), len(rows)), dtype=np.int64)
            state = initial[:, rows]
            for step in range(int(lengths[0])):
                active = int(np.searchsorted(-lengths, -step, side="left"))  # pieces longer than step come first
                now = data[begin[rows[:active]] + step]
                after = flat[state[:, :active] * width + now]
                ended = after == 0
                counts[:, :active] += ended
                restarted = flat[starts[:, None] * width + now]
                after = np.where(ended, np.where(restarted == 0, starts[:, None], restarted), after)
                state[:, :active] = after
            final[:, rows], breaks[:, rows] = state, counts
        carried = np.where(within > 0, np.roll(final, 1, axis=1), starts[:, None])
        waiting = np.flatnonzero((carried != initial).any(axis=0))
        initial = carried
    return 1 + np.stack([np.bincount(of, row, len(texts)) for row in breaks], axis=1).astype(np.int64)


def _language_batches(samples: tuple[tuple[str, bytes], ...]):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([name for name, _ in samples] + [UNDETERMINED], dtype=object)
        for batch in batches:
            for begin in range(0, batch.num_rows, 2000):
                part = batch.slice(begin, 2000)
                texts = [t.as_py().encode() for t in part.column(1)]
                sizes = np.array([len(t) for t in texts])
                best, score = np.full(len(texts), len(samples)), np.zeros(len(texts))
                if samples and sizes.any():
                    bits = count_phrases(texts, samples) * _parsers(samples)[3] / np.maximum(sizes, 1)[:, None]
                    ranked = np.sort(bits, axis=1)
                    best = np.where(sizes > 0, bits.argmin(axis=1), len(samples))
                    next_best = ranked[:, 1] if len(samples) > 1 else ranked[:, 0] * 2
                    score = np.where(sizes > 0, next_best / (ranked[:, 0] + next_best), 0.0)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(names[best].tolist(), pa.string()), pa.array(score, pa.float64())],
                    ["id", "lang_pred", "score"])
    return run


def language_samples(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                     sample_docs: int = SAMPLE_DOCS, sample_bytes: int = SAMPLE_BYTES) -> tuple[tuple[str, bytes], ...]:
    """A bounded sample of text per language: up to ``sample_docs`` documents and ``sample_bytes`` bytes.

    The documents are those with the smallest hash of their id in as many
    slots, so the choice is the same at every run.  Each gives an equal share
    of the bytes.  Languages without any letters in their sample are left out.
    """
    slot = F.pmod(F.xxhash64(F.col(id_col), F.lit("slot")), F.lit(sample_docs))
    chosen = (labelled.where(F.col(lang_col).isNotNull()).groupBy(F.col(lang_col).alias("lang"), slot.alias("slot"))
              .agg(F.min(F.struct(F.xxhash64(id_col), F.col(id_col))).alias("first")).select(F.col("lang").alias("_lang"), F.col(f"first.{id_col}").alias("_id")))
    rows = (labelled.join(F.broadcast(chosen), F.col(id_col).eqNullSafe(F.col("_id")) & (F.col(lang_col) == F.col("_lang")))
            .select(F.col("_lang").alias("lang"), F.col("_id").alias("id"), F.substring(letters(F.col(text_col)), 1, sample_bytes).alias("text")).where("text != ''")
            .orderBy("lang", "id", "text").collect())
    samples = []
    for lang in sorted({r["lang"] for r in rows}):
        texts = sorted((r["text"].encode() for r in rows if r["lang"] == lang), key=len)
        left, parts = sample_bytes, []
        for k, text in enumerate(texts):  # short texts leave their share to longer ones
            parts.append(text[:left // (len(texts) - k)])
            left -= len(parts[-1])
        samples.append((lang, b" ".join(parts)))
    return tuple(samples)


def identify_languages(docs: DataFrame, samples: tuple[tuple[str, bytes], ...], id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """(id, lang_pred, score) per document, from its text alone.

    ``score`` is between 0.5 (the two best languages are alike) and 1.  A
    text that is NULL or has no letter is ``und`` with score 0, and so is
    every text if there are no samples.  Ties go to the language first in
    code point order.  Repeated rows each come back.
    """
    texts = docs.select(F.col(id_col).alias("id"), letters(F.col(text_col)).alias("text"))
    schema = f"id {texts.schema['id'].dataType.simpleString()}, lang_pred string, score double"
    return texts.mapInArrow(_language_batches(samples), schema)
