"""Token counts of documents under a byte-level BPE tokenizer, without making token ids per document.

The tokenizer first splits a text into pre-tokens and then encodes each on
its own.  So every distinct pre-token is encoded once, and a document's
count is the sum over its pre-tokens of their counts.  The most frequent
pre-tokens, which make up nearly all of a text, travel to the tasks as a
table of bounded size; the others are joined to the documents they occur in.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from spokewise.llm.common import shared_table, text_key

# The split pattern of byte-level BPE tokenizers.
PRE_TOKENS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# The same for texts of ASCII alone, which the standard library splits in half the time.
ASCII_PRE_TOKENS = re.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\t-\r A-Za-z0-9]+|[\t-\r ]+(?![^\t-\r ])|[\t-\r ]+")
# Characters whose class (letter, number, space, other) has been settled for long.  Texts with any other are
# split by the tokenizer itself, whose Unicode tables may be of another version.
_SETTLED = ((0x0, 0x52F), (0x2000, 0x2064), (0x20A0, 0x20B5), (0x3000, 0x30FF), (0x4E00, 0x9FA5), (0xAC00, 0xD7A3))
_NEWER = regex.compile("[^" + "".join(f"{chr(a)}-{chr(b)}" for a, b in _SETTLED) + "]")

# The table of frequent pre-tokens holds at most this many; each 32 characters of a longer one count as another.
FREQUENT = 250_000
_CHARS = 32
# Bytes of text that a task splits at a time.
_PORTION = 8 << 20
# A space that no word follows.  Only such a space can lie inside a pre-token; all others begin one.
_INNER_SPACE = re.compile(r" (?!\S)")


@lru_cache(maxsize=2)
def _tokenizer(definition: str) -> tuple[Tokenizer, regex.Pattern | None]:
    """The tokenizer and a pattern of the special strings that it takes out of texts."""
    tokenizer = Tokenizer.from_str(definition)
    special = sorted((t.content for t in tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
    return tokenizer, regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None


def check_definition(definition: str) -> None:
    """Raise unless the tokenizer splits texts by the byte-level pattern and its special strings stand alone."""
    parts = json.loads(definition)
    split = parts.get("pre_tokenizer") or {}
    if split.get("type") != "ByteLevel" or not split.get("use_regex", True) or split.get("add_prefix_space") \
            or parts.get("normalizer") or any(t[k] for t in parts["added_tokens"] for k in ("single_word", "lstrip", "rstrip")):
        raise ValueError("only byte-level tokenizers without a normalizer or prefix space can be counted by pre-token")


def _plain_pieces(part: str, tokenizer: Tokenizer) -> list[str]:
    """The pre-tokens of a text without special strings."""
    if part.isascii():
        return ASCII_PRE_TOKENS.findall(part)
    if _NEWER.search(part):
        return [part[a:b] for _, (a, b) in tokenizer.pre_tokenizer.pre_tokenize_str(part)]
    return PRE_TOKENS.findall(part)


def pre_tokens(text: str, definition: str) -> list[str]:
    """The pieces of a text that the tokenizer encodes one by one; special strings are pieces of their own."""
    tokenizer, special = _tokenizer(definition)
    pieces: list[str] = []
    for k, part in enumerate(special.split(text) if special else [text]):
        pieces.extend([part] if k % 2 else _plain_pieces(part, tokenizer))
    return pieces


def _pieces_of_words(words: list[str], tokenizer: Tokenizer) -> tuple[list[str], np.ndarray]:
    """The pre-tokens of words that each follow a space, and the number of each one's word.

    The words are joined and split at once; a pre-token that starts with a
    space starts the next word.
    """
    kinds: tuple[list[int], ...] = ([], [], [])
    for k, word in enumerate(words):
        kinds[0 if word.isascii() else 2 if _NEWER.search(word) else 1].append(k)
    pieces: list[str] = []
    owners = [np.empty(0, np.int64)]
    for kind in filter(None, kinds):
        found = _plain_pieces(" " + " ".join([words[k] for k in kind]), tokenizer)
        starts = np.fromiter((piece[0] == " " for piece in found), np.int64, len(found))
        pieces += found
        owners.append(np.array(kind)[np.cumsum(starts) - 1])
    return pieces, np.concatenate(owners)


class SplitTexts(NamedTuple):
    """Texts as words, numbered by what they say, with the pre-tokens of each; and pre-tokens beside those words."""

    word_text: np.ndarray  # for each word of each text: the text's position
    word: np.ndarray  # and the word's number
    words: int
    pieces: list[str]
    piece_word: np.ndarray
    others: list[str]
    other_text: np.ndarray


def split_texts(texts: pa.Array, definition: str) -> SplitTexts:
    """Split texts into pre-tokens, each different word once.

    A pre-token never crosses the space before a word, so a word that follows
    a space has the same pre-tokens in every text.  A text's first word is
    split by itself, and a text with special strings, or with spaces that no
    word follows, as a whole.
    """
    tokenizer, special = _tokenizer(definition)
    texts = texts.fill_null("")
    values = texts.to_pylist()
    whole = np.array([bool(_INNER_SPACE.search(v) or (special and special.search(v))) for v in values], bool)
    lists = pc.split_pattern(texts.filter(pa.array(~whole)), " ")
    sizes = pc.list_value_length(lists).to_numpy()
    flat = lists.flatten()
    later = np.ones(len(flat), bool)
    later[np.cumsum(sizes) - sizes] = False
    encoded = flat.filter(pa.array(later)).dictionary_encode()
    pieces, piece_word = _pieces_of_words(encoded.dictionary.to_pylist(), tokenizer)
    others = [pre_tokens(v if all_of_it else v.split(" ", 1)[0], definition) for v, all_of_it in zip(values, whole)]
    return SplitTexts(np.repeat(np.flatnonzero(~whole), sizes - 1), encoded.indices.to_numpy(), len(encoded.dictionary),
                      pieces, piece_word, list(chain.from_iterable(others)),
                      np.repeat(np.arange(len(values)), [len(o) for o in others]))


def _portions(batches: Iterable[pa.RecordBatch], column: int) -> Iterator[pa.RecordBatch]:
    """The batches in slices of about ``_PORTION`` bytes of text."""
    for batch in batches:
        read = np.cumsum(pc.binary_length(batch.column(column)).fill_null(0).to_numpy().astype(np.int64))
        starts = np.flatnonzero(np.diff(read // _PORTION, prepend=-1))
        for start, end in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(start, end - start)


def _vocabulary_batches(definition: str):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _portions(batches, 0):
            split = split_texts(batch.column(0), definition)
            times = np.bincount(split.word, minlength=split.words)[split.piece_word]
            found = pa.table({"piece": pa.array(split.pieces + split.others, pa.string()),
                              "n": np.concatenate([times, np.ones(len(split.others), np.int64)])})
            yield from (found.group_by("piece", use_threads=False).aggregate([("n", "sum")])
                        .rename_columns(["piece", "n"]).to_batches())
    return run


def _encoded_batches(definition: str):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(definition)[0]
        for batch in batches:
            sizes = [len(e) for begin in range(0, batch.num_rows, 2000)
                     for e in tokenizer.encode_batch_fast(batch.column(0)[begin:begin + 2000].to_pylist(),
                                                          add_special_tokens=False)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(sizes, pa.int64())], ["piece", "n", "tokens"])
    return run


def _rare_pieces(split: SplitTexts, rare: np.ndarray, rare_others: np.ndarray, texts: int) -> pa.Array:
    """For each text, its pieces marked as rare and how often it has each."""
    of_word = pa.table({"word": split.piece_word[rare], "piece": pa.array(split.pieces, pa.string()).filter(pa.array(rare))})
    has_rare = np.zeros(split.words, bool)
    has_rare[split.piece_word[rare]] = True
    placed = has_rare[split.word]
    found = pa.table({"text": split.word_text[placed], "word": split.word[placed].astype(np.int64)}).join(
        of_word, "word", join_type="inner", use_threads=False).select(["text", "piece"])
    beside = pa.table({"text": split.other_text[rare_others],
                       "piece": pa.array(split.others, pa.string()).filter(pa.array(rare_others))})
    counted = (pa.concat_tables([found, beside]).group_by(["text", "piece"], use_threads=False)
               .aggregate([([], "count_all")]).sort_by("text").combine_chunks())
    ends = np.searchsorted(counted["text"].to_numpy(), np.arange(texts + 1)).astype(np.int32)
    entries = pa.StructArray.from_arrays([pa.concat_arrays([pa.array([], t), *counted[c].chunks])
                                          for c, t in (("piece", pa.string()), ("count_all", pa.int64()))], ["piece", "n"])
    return pa.ListArray.from_arrays(pa.array(ends), entries)


def _document_batches(definition: str, frequent):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = frequent.value
        for batch in _portions(batches, 3):
            n = batch.num_rows
            split = split_texts(batch.column(3), definition)
            tokens, others = (np.fromiter((known.get(piece, -1) for piece in pieces), np.int64, len(pieces))
                              for pieces in (split.pieces, split.others))
            of_word = np.bincount(split.piece_word, np.maximum(tokens, 0), split.words)
            sums = (np.bincount(split.word_text, of_word[split.word], n)
                    + np.bincount(split.other_text, np.maximum(others, 0), n)).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(sums), _rare_pieces(split, tokens < 0, others < 0, n)],
                ["id", "key", "n_bytes", "tokens", "rare"])
    return run


def frequent_pieces(pieces: DataFrame, frequent: int) -> DataFrame:
    """The pieces (piece, n, ...) of the highest counts ``n``, at most ``frequent`` of them.

    Counts fall into classes, eight to each doubling; whole classes are taken from the top while they fit.
    """
    level = F.floor(F.log2("n") * 8)
    sizes = pieces.groupBy(level.alias("level")).agg(F.sum(1 + F.floor(F.length("piece") / _CHARS)).alias("size")).collect()
    lowest, held = None, 0
    for row in sorted(sizes, reverse=True):
        held += row["size"]
        if held > frequent:
            break
        lowest = row["level"]
    return pieces.where(F.lit(False) if lowest is None else level >= lowest)


def count_tokens(docs: DataFrame, definition: str, id_col: str = "doc_id", text_col: str = "text",
                 frequent: int = FREQUENT) -> DataFrame:
    """(id, n_bytes, n_tokens) per document, as the tokenizer defined by ``definition`` (its JSON text) counts them.

    No begin, end or padding tokens are added and nothing is cut off.
    Special strings inside a text count as the tokenizer takes them: one
    token each.  NULL and empty texts have no tokens.  Rows that repeat an id
    each come back with the count of their own text.
    """
    check_definition(definition)
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("id"), text_key(F.col(text_col)).alias("key"),
                        F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"), F.col(text_col).alias("text"))
    pieces = (texts.select("text").mapInArrow(_vocabulary_batches(definition), "piece string, n long")
              .groupBy("piece").agg(F.sum("n").alias("n")))
    encoded = shared_table(pieces.mapInArrow(_encoded_batches(definition), "piece string, n long, tokens long"), "pieces")
    top = frequent_pieces(encoded, frequent).select("piece", "tokens").toArrow()
    known = spark.sparkContext.broadcast(dict(zip(top["piece"].to_pylist(), top["tokens"].to_pylist())))
    schema = (f"id {texts.schema['id'].dataType.simpleString()}, key long, n_bytes long, tokens long, "
              "rare array<struct<piece: string, n: long>>")
    counted = shared_table(texts.mapInArrow(_document_batches(definition, known), schema), "document_pieces")
    rare = counted.select("id", "key", F.explode("rare").alias("rare")).select("id", "key", "rare.*").distinct()
    rest = (rare.join(encoded.select("piece", F.col("tokens").alias("each")), "piece")
            .groupBy(F.col("id").alias("_id"), F.col("key").alias("_key")).agg(F.sum(F.col("n") * F.col("each")).alias("rest")))
    return (counted.join(rest, F.col("id").eqNullSafe(F.col("_id")) & (F.col("key") == F.col("_key")), "left")
            .select("id", "n_bytes", (F.col("tokens") + F.coalesce("rest", F.lit(0))).alias("n_tokens")))
