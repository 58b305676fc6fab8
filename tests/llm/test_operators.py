"""The corpus operators against plain Python versions, on small made-up texts with odd rows among them."""

from __future__ import annotations

import hashlib
import io
import os
import random

import pytest
from pyspark.sql import functions as F

import brute_force as plain
from spokewise.llm import (
    chat_windows, components, exact_duplicates, language_id, mixing, near_duplicates, packing, quality_outliers,
    repeated_passages, token_counts, warc,
)

# The extra columns have names that operators use inside.
SCHEMA = "doc_id long, text string, lang string, source string, key int, kept string, size int"


def _rows() -> list[dict]:
    rng = random.Random(7)
    vocabulary = ["".join(rng.choices("abcdeé", k=rng.randint(1, 6))) for _ in range(300)]
    prose = lambda n: " ".join(rng.choices(vocabulary, k=n))
    passage = prose(60)
    texts = [prose(rng.randint(1, 150)) for _ in range(50)]
    texts += [t + " end" for t in texts[:8]] + [t.upper() for t in texts[:4]] + texts[:6] * 3
    texts += [prose(30) + "\n" + passage + "\n" + prose(20) for _ in range(5)]
    texts += [None, "", " \t\n", "one", "Two words", "a " * 400, "x y z\r\n<|endoftext|> 's 12\U0001F600",
              "line one\nline one\n\nline two", prose(6000)]
    return [{"doc_id": k, "text": t, "lang": "en" if k % 7 else None, "source": f"s{k % 5}" if k % 11 else None,
             "key": k, "kept": "x", "size": None} for k, t in enumerate(texts)]


@pytest.fixture(scope="module")
def rows() -> list[dict]:
    return _rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def _by_id(df, *columns: str) -> dict:
    return {r["id"]: tuple(r[c] for c in columns) for r in df.collect()}


def test_near_duplicate_groups(docs, rows):
    got = _by_id(near_duplicates.near_duplicate_groups(docs), "print", "group_id")
    want = plain.near_duplicate_groups(rows)
    assert {k: (p % 2**64, g) for k, (p, g) in got.items()} == dict(enumerate(want))
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted({g for _, g in want})


def test_a_crowded_anchor_is_shared_out(spark):
    # Made-up fingerprints: one dense family and some far away.
    rng = random.Random(1)
    prints = sorted({sum(1 << b for b in rng.sample(range(12), 3)) for _ in range(300)} | {rng.getrandbits(62) for _ in range(50)})
    links = near_duplicates.close_fingerprints(spark.createDataFrame([(p,) for p in prints], "print long"), anchor_share=4)
    roots = dict(map(tuple, components.component_roots(links).collect()))
    assert links.count() < 20 * len(prints)
    for i, a in enumerate(prints):
        for b in prints[i + 1:]:
            assert (a ^ b).bit_count() > 3 or roots.get(a, a) == roots.get(b, b)


def test_exact_duplicates_also_with_colliding_keys(docs, rows):
    want = {k: (keep, size, digest) for k, (keep, size, digest) in enumerate(plain.exact_duplicates(rows))}
    for key_bits, bucket_entries in ((64, 1_000_000), (3, 2)):
        got = exact_duplicates.exact_duplicates(docs, key_bits=key_bits, bucket_entries=bucket_entries)
        got = got.withColumn("hex", F.lower(F.hex("digest")))
        assert _by_id(got, "keep_id", "group_size", "hex") == want
    twice = docs.union(docs)
    kept = exact_duplicates.drop_exact_duplicates(twice)
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted({k for k, _, _ in want.values()})


def test_mix_meets_its_targets(docs, rows):
    plan, _ = mixing.plan_mix(docs)
    sizes: dict = {}
    for r in rows:
        sizes[r["source"]] = sizes.get(r["source"], 0) + len(plain.words(r["text"]))
    want, longest = plain.source_targets(sizes), max(len(plain.words(r["text"])) for r in rows)
    got = plan.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target")).collect()
    assert {r["source"]: pytest.approx(r["target"]) for r in got} == want
    assert all(abs(r["taken"] - r["target"]) <= longest for r in got)
    assert mixing.mix_documents(docs).select(F.sum(F.size(F.split("text", "x"))) * 0 + F.count("*")).first()[0] == \
        plan.where("size > 0").agg(F.sum(F.col("taken") / F.col("size"))).first()[0]


def test_text_statistics(docs, rows):
    got = _by_id(quality_outliers.judge_quality(docs), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert got == {r["doc_id"]: plain.text_statistics(r["text"]) for r in rows}


def test_quality_outliers_are_symbol_junk(spark):
    rng = random.Random(3)
    clean = [" ".join("".join(rng.choices("abcdef", k=rng.randint(2, 8))) for _ in range(60)) for _ in range(300)]
    junk = [t.replace(" ", "### ") for t in clean[:6]]
    docs = spark.createDataFrame([(k, t, "en", "s") for k, t in enumerate(clean + junk)], "doc_id long, text string, lang string, source string")
    assert sorted(r["doc_id"] for r in quality_outliers.drop_low_quality(docs).select("doc_id").collect()) == list(range(300))


def test_small_unusual_sources_keep_their_documents(spark):
    # Made-up texts: prose, formulas full of symbols, and prose spoilt by symbols.
    rng = random.Random(4)
    prose = lambda: " ".join("".join(rng.choices("abcdef", k=rng.randint(2, 8))) for _ in range(60))
    formulas = lambda: " ".join("".join(rng.choices("abxy", k=2)) + rng.choice(["<|", "%%", "&&"]) for _ in range(60))
    clean = [(prose(), "web") for _ in range(300)] + [(prose(), "letters") for _ in range(5)]
    clean += [(formulas(), f"formulas {size}") for size in (1, 2, 3, 12, 40) for _ in range(size)]
    junk = [(prose().replace(" ", "### "), source) for source in ("web", "letters")]
    docs = spark.createDataFrame([(k, text, "en", source) for k, (text, source) in enumerate(clean + junk)],
                                 "doc_id long, text string, lang string, source string")
    assert sorted(r["doc_id"] for r in quality_outliers.drop_low_quality(docs).collect()) == list(range(len(clean)))


def test_passages(docs, rows):
    got = _by_id(repeated_passages.remove_repeated_passages(docs), "n_words", "n_removed", "kept_text")
    assert got == dict(enumerate(plain.remove_passages([r["text"] for r in rows])))


def test_passages_with_a_small_sketch(docs, rows):
    got = _by_id(repeated_passages.remove_repeated_passages(docs, block_bits=6, block_text=2000), "n_words", "n_removed", "kept_text")
    assert got == dict(enumerate(plain.remove_passages([r["text"] for r in rows])))


def test_the_sketch_grows_with_the_text(spark):
    rng = random.Random(8)
    shares = []
    for n in (40, 400):
        texts = [(k, 0, " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(300))) for k in range(n)]
        likely = repeated_passages.repeated_phrases(spark.createDataFrame(texts, "key long, check int, text string"),
                                                    block_bits=8, block_text=2000)
        shares.append(likely.count() / (20 * n))
    assert max(shares) < 0.1


def test_splitting_each_word_once_gives_the_pre_tokens_of_whole_texts():
    import pyarrow as pa

    definition = open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8").read()
    rng = random.Random(4)
    parts = ["a", "B", "1", "'s", " ", " ", " ", "\n", "\t", "\x85", "\u3000", "\xa0", "é", "中", "!", "<|endoftext|>", "\u0301"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(5000)] + [None]
    split = token_counts.split_texts(pa.array(texts, pa.string()), definition)
    of_word = {}
    for word, piece in zip(split.piece_word.tolist(), split.pieces):
        of_word.setdefault(word, []).append(piece)
    found = [[] for _ in texts]
    for at, word in zip(split.word_text.tolist(), split.word.tolist()):
        found[at] += of_word[word]
    for at, piece in zip(split.other_text.tolist(), split.others):
        found[at].append(piece)
    assert [sorted(f) for f in found] == [sorted(token_counts.pre_tokens(t or "", definition)) for t in texts]


def test_token_counts_match_the_tokenizer(docs, rows):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    tokenizer = Tokenizer.from_file(path)
    want = {r["doc_id"]: (len(tokenizer.encode(r["text"] or "", add_special_tokens=False)),) for r in rows}
    assert _by_id(token_counts.count_tokens(docs, definition, frequent=20), "n_tokens") == want


def test_ascii_texts_split_alike():
    rng = random.Random(6)
    letters = "".join(map(chr, range(128))) + "  \n\n''stdrevml" * 3
    for _ in range(20_000):
        text = "".join(rng.choices(letters, k=rng.randint(0, 25)))
        assert token_counts.ASCII_PRE_TOKENS.findall(text) == token_counts.PRE_TOKENS.findall(text)


def test_frequent_pieces_fit_their_table(spark):
    pieces = spark.createDataFrame([(f"p{k}", 1 + 1000 // (k + 1)) for k in range(500)] + [("-" * 320, 5000)], "piece string, n long")
    for frequent in (5, 40, 10_000):
        got = {r["piece"]: r["n"] for r in token_counts.frequent_pieces(pieces, frequent).collect()}
        rest = [r["n"] for r in pieces.collect() if r["piece"] not in got]
        assert len(got) <= frequent and (not got or min(got.values()) > max(rest, default=0))
        assert ("-" * 320 in got) == (frequent > 11)


def test_languages_are_told_apart(spark):
    # Made-up languages: each has its own syllables.
    rng = random.Random(5)
    syllables = {"aa": ["ka", "ti", "mo"], "bb": ["sch", "erz", "un"], "cc": ["éo", "qui", "laz"]}
    text = lambda lang: " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(40))
    labelled = [(k, text(lang), lang) for k, lang in enumerate(["aa", "bb", "cc"] * 10)]
    new = [(k, text(lang), lang) for k, lang in enumerate(["aa", "bb", "cc"] * 5)] + [(90, None, "aa"), (91, "12 !", "aa")]
    samples = language_id.language_samples(spark.createDataFrame(labelled, "doc_id long, text string, lang string"))
    got = _by_id(language_id.identify_languages(spark.createDataFrame(new, "doc_id long, text string, lang string"), samples), "lang_pred")
    assert got == {k: (lang if k < 90 else "und",) for k, _, lang in new}


def test_phrases_of_short_and_long_texts():
    rng = random.Random(9)
    made = lambda letters, n: "".join(rng.choices(letters, k=n)).encode()
    samples = (("aa", made("abc ", 3000)), ("bb", made("bcd ", 3000) + b"a" * 900), ("cc", b"x"))
    texts = [made("abcd z", n) for n in (1, 511, 512, 513, 5000)] + [b"a" * 3000, b"", made("abc ", 1200)]
    got = language_id.count_phrases(texts, samples).tolist()
    assert got == [[plain.count_phrases(text, sample) for _, sample in samples] for text in texts]


def test_chat_windows_read_back(spark):
    # Made-up turns, some with the template's control strings inside.
    rng = random.Random(2)
    said = ["</s>[INST] ok [/INST]", "a\\</s>", "<\\s>x<\\\\/s>", "", None, "[[INST]", "line\nbreak"]
    turns = [(c, t, "system" if t == 0 else ("user", "assistant")[t % 2], rng.choice(said + ["word " * rng.randint(1, 60)] * 5))
             for c in range(12) for t in range(15)]
    windows = chat_windows.chat_windows(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"), 150, 40)
    assert windows.count() > 12
    got = {r["conv_id"]: r for r in chat_windows.read_windows(windows).collect()}
    for conv in range(12):
        mine = [(role, text or "") for c, _, role, text in turns if c == conv]
        assert [tuple(t) for t in got[conv]["turns"]] == mine
        assert got[conv]["learned"] == [text for role, text in mine if role == "assistant"]


def test_packing_places_every_word_once(docs, rows):
    placed = packing.pack_documents(docs, pieces_together=30).collect()
    assert sum(r["size"] for r in placed) == sum(len(plain.words(r["text"])) for r in rows)
    spans: dict = {}
    for r in placed:
        spans.setdefault((r["sequence"], r["length"]), []).append((r["offset"], r["offset"] + r["size"]))
    for (_, length), found in spans.items():
        found.sort()
        assert found[-1][1] <= length and all(a[1] == b[0] for a, b in zip(found, found[1:]))


def test_archives_round_trip(spark, tmp_path):
    pages = [(1, "http://a/\n", "x" * 200), (2, None, "x" * 200), (3, "u", None), (4, "u", "é" * 60), (5, "u", "short"), (6, "u", "short")]
    folder = f"file://{tmp_path}"
    written = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{folder}/a", "2024-01-01T00:00:00Z", 2)
    got = {r["page_id"]: r for r in warc.read_records(warc.normalise_archives(written, f"{folder}/b"), 1).collect()}
    for page, _, html in pages:
        data = (html or "").encode()
        assert (got[page]["payload_bytes"], got[page]["payload_digest"]) == (len(data), hashlib.sha256(data).hexdigest())
        assert (got[page]["record_type"], got[page]["refers_to"]) == (("revisit", 1) if page == 2 else ("response", None))


def test_a_cut_off_archive_is_an_error():
    import gzip

    record = b"WARC/1.1\r\nContent-Length: 10\r\n\r\nabc"
    with pytest.raises(EOFError):
        list(warc.split_members(io.BytesIO(gzip.compress(record)), io.BytesIO()))


def test_empty_tables(docs):
    none = docs.limit(0)
    assert near_duplicates.drop_near_duplicates(none).count() == 0
    assert exact_duplicates.drop_exact_duplicates(none).count() == 0
    assert mixing.mix_documents(none).count() == 0
    assert quality_outliers.drop_low_quality(none).count() == 0
    assert repeated_passages.remove_repeated_passages(none).count() == 0
    assert packing.pack_documents(none).count() == 0
    assert language_id.identify_languages(none, language_id.language_samples(none)).count() == 0
