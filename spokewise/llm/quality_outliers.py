"""Quality rules: fixed limits, then robust multivariate outliers per language and source.

A document is first held to two fixed rules: enough words, and not mostly
repeated phrases.  Four statistics of its text, transformed to comparable
scales, then form a vector.  For each language and source, the
minimum-covariance-determinant estimate describes the usual vectors without
being drawn towards odd ones: from robust medians and spreads, repeated
concentration steps re-estimate mean and covariance from the three quarters
of the documents nearest to the last estimate.  Documents at a large
Mahalanobis distance are rejected.

Every language and source has its own centre, however few its documents, so
one that is unlike the others keeps its usual documents.  Few documents say
little about a covariance, so each group's is a weighted mean of its own and
of the one pooled within all groups; the own part grows with the group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.llm.common import shared_table, text_key, without, words

SYMBOLS = "#*$%&|<>"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

# The vector, and the standard deviation that each part is taken to have at least: differences of that
# order are no defect, even where a source shows none at all.
PARTS = {"word_length": 0.15, "symbols": 0.06, "repeated_lines": 0.25, "repeated_words": 0.2}
NEAREST_SHARE = 0.75
# Makes the covariance of the nearest three quarters match that of all, for normal data in four dimensions.
CONSISTENCY = 1.487
CONCENTRATION_STEPS = 3
MAX_DISTANCE = 4.5
# The pooled covariance counts as much as this many documents of the group.
POOLED_WEIGHT = 50
# One group may hold most documents, so each group is joined in this many slots.
SLOTS = 64


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                    source_col: str = "source") -> DataFrame:
    """Counts per document: n_words, word_chars, n_symbols, n_lines, n_dup_lines and n_repeat_words.

    ``n_repeat_words`` are the words in windows of eight that occur twice or
    more in the text.  Windows are hashed by doubling: pairs of words, pairs
    of pairs, and pairs of those.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, " \t\x0b\x0c\r", "")) > 0)
    found = docs.select(F.col(id_col).alias("id"), text_key(F.col(text_col)).alias("key"), F.col(lang_col).alias("lang"),
                        F.col(source_col).alias("source"), words(F.col(text_col)).alias("words"), lines.alias("lines"),
                        F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"))

    def pairs(name: str, apart: int) -> Column:
        return F.transform(name, lambda x, i: F.xxhash64(x, F.get(F.col(name), i + apart)))

    counted = found.select("id", "key", "lang", "source", "n_symbols", F.size("words").cast("long").alias("n_words"),
                           F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
                           F.size("lines").cast("long").alias("n_lines"),
                           (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
                           pairs("words", 1).alias("hashes"))
    for apart in (2, 4):
        counted = counted.withColumn("hashes", pairs("hashes", apart))
    counted = counted.withColumn("hashes", F.slice("hashes", 1, F.greatest(F.size("hashes") - WINDOW + 1, F.lit(0))))
    # Most texts repeat no window, and are spared the sort.
    ranked = counted.withColumn("ranked", F.when(F.size(F.array_distinct("hashes")) < F.size("hashes"), F.sort_array(
        F.transform("hashes", lambda x, i: F.struct(x.alias("hash"), i.alias("at"))))))
    alike = lambda x, other: F.coalesce(x["hash"] == other["hash"], F.lit(False))
    repeated = ranked.withColumn("repeated", F.sort_array(F.transform(
        F.filter("ranked", lambda x, i: alike(x, F.get(F.col("ranked"), i - 1)) | alike(x, F.get(F.col("ranked"), i + 1))),
        lambda x: x["at"])))
    covered = F.aggregate("repeated", F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")),
                          lambda s, at: F.struct((s["n"] + F.least(F.lit(WINDOW), at - s["last"])).alias("n"), at.alias("last")),
                          lambda s: s["n"])
    return repeated.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("hashes", "ranked", "repeated")


def _vector() -> dict[str, Column]:
    """The transformed statistics; square roots spread out small shares."""
    share = lambda part, whole: F.sqrt(F.col(part) / F.greatest(F.col(whole), F.lit(1)))
    return {
        "word_length": F.log(F.greatest(F.col("word_chars"), F.lit(1)) / F.greatest(F.col("n_words"), F.lit(1))),
        "symbols": share("n_symbols", "word_chars"),
        "repeated_lines": share("n_dup_lines", "n_lines"),
        "repeated_words": share("n_repeat_words", "n_words"),
    }


def _squared_distance() -> Column:
    """Mahalanobis distance, squared, from ``centre`` under ``factor``, the lower Cholesky factor by rows."""
    solved: list[Column] = []
    for i, name in enumerate(PARTS):
        rest = F.col(name) - F.col(f"centre.{name}")
        for j, earlier in enumerate(solved):
            rest = rest - F.col(f"factor.l{i}{j}") * earlier
        solved.append(rest / F.col(f"factor.l{i}{i}"))
    return sum((x * x for x in solved[1:]), solved[0] * solved[0])


def _with_factor(estimates: DataFrame) -> DataFrame:
    """Add the Cholesky factor of the covariances ``c00``, ``c10``, ... with the least variances added."""
    for i, (name, least) in enumerate(PARTS.items()):
        for j in range(i + 1):
            rest = F.coalesce(F.col(f"c{i}{j}"), F.lit(0.0)) + (F.lit(least**2) if i == j else F.lit(0.0))
            for k in range(j):
                rest = rest - F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
            estimates = estimates.withColumn(f"l{i}{j}", F.sqrt(rest) if i == j else rest / F.col(f"l{j}{j}"))
    names = [f"l{i}{j}" for i in range(len(PARTS)) for j in range(i + 1)]
    return estimates.select("group", "centre", F.struct(*names).alias("factor"))


def _shrunk(estimates: DataFrame) -> DataFrame:
    """Draw the covariances ``c00``, ``c10``, ... of groups of ``n`` towards the one pooled within groups."""
    names = [f"c{i}{j}" for i in range(len(PARTS)) for j in range(i + 1)]
    freedom = F.col("n") - 1
    own = {c: freedom * F.coalesce(F.col(c), F.lit(0.0)) for c in names}
    pooled = estimates.agg(*[(F.sum(own[c]) / F.greatest(F.sum(freedom), F.lit(1))).alias(f"pooled_{c}") for c in names])
    return estimates.crossJoin(F.broadcast(pooled)).withColumns(
        {c: (own[c] + POOLED_WEIGHT * F.col(f"pooled_{c}")) / (freedom + POOLED_WEIGHT) for c in names})


def _join_group(rows: DataFrame, groups: DataFrame, how: str = "inner") -> DataFrame:
    """Join a table of one row per group to rows that have a slot, so that no task gets a whole group."""
    return rows.join(groups.withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(SLOTS - 1)))), ["group", "slot"], how)


def usual_vectors(vectors: DataFrame) -> DataFrame:
    """Minimum-covariance-determinant estimates (group, centre, factor); ``vectors`` has group, slot and the parts."""
    medians = F.struct(*[F.percentile_approx(p, 0.5).alias(p) for p in PARTS]).alias("centre")
    start = shared_table(vectors.groupBy("group").agg(medians), "medians")
    spreads = [F.percentile_approx(F.abs(F.col(p) - F.col(f"centre.{p}")), 0.5).alias(f"s{i}") for i, p in enumerate(PARTS)]
    spread = _join_group(vectors, start).groupBy("group").agg(F.count("*").alias("n"), F.first("centre").alias("centre"), *spreads)
    diagonal = {f"c{i}{j}": F.pow(1.4826 * F.col(f"s{i}"), 2) if i == j else F.lit(0.0)
                for i in range(len(PARTS)) for j in range(i + 1)}
    estimates = shared_table(_with_factor(_shrunk(shared_table(spread.withColumns(diagonal), "spreads"))), "estimates")
    parts = list(PARTS)
    for _ in range(CONCENTRATION_STEPS):
        placed = _join_group(vectors, estimates).select("group", "slot", *parts, _squared_distance().alias("distance"))
        # Two more documents at each centre make the share leave out someone in a group of two, too.
        centres = estimates.select("group", F.explode(F.array(F.lit(0.0), F.lit(0.0))).alias("distance"))
        limits = shared_table(placed.select("group", "distance").union(centres).groupBy("group")
                              .agg(F.percentile_approx("distance", NEAREST_SHARE).alias("limit")), "limits")
        nearest = _join_group(placed, limits).where(F.col("distance") <= F.col("limit"))
        moments = {f"c{i}{j}": CONSISTENCY * F.covar_samp(parts[i], parts[j]) for i in range(len(parts)) for j in range(i + 1)}
        means = F.struct(*[F.avg(p).alias(p) for p in parts]).alias("centre")
        again = nearest.groupBy("group").agg(F.count("*").alias("n"), means, *[c.alias(k) for k, c in moments.items()])
        estimates = shared_table(_with_factor(_shrunk(shared_table(again, "spreads"))), "estimates")
    return estimates


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                  source_col: str = "source", max_distance: float = MAX_DISTANCE) -> DataFrame:
    """Statistics and verdict per document: id, key (of its text), the counts, base_failed, distance and kept.

    NULL and blank texts have no words and fail the fixed rules.  Only
    documents that pass those enter the estimates; where none of a language
    and source does, distance is NULL.  NULL languages and sources form
    groups of their own.  Repeated rows each come back, judged alike.
    """
    counts = shared_table(text_statistics(docs, id_col, text_col, lang_col, source_col), "text_statistics")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    rows = (counts.withColumns({"base_failed": failed, **_vector()})
            .withColumns({"group": F.to_json(F.struct("lang", "source")),
                          "slot": F.pmod(F.xxhash64("id", "key"), F.lit(SLOTS)).cast("int")}))
    passed = rows.where(~F.col("base_failed"))
    estimates = usual_vectors(passed.select("group", "slot", *PARTS))
    judged = _join_group(rows, estimates, "left").withColumn("distance", F.sqrt(_squared_distance()))
    kept = ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= max_distance)
    return judged.select("id", "key", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "distance", kept.alias("kept"))


def drop_low_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                     source_col: str = "source") -> DataFrame:
    """The documents that pass ``judge_quality``, all columns kept."""
    rejected = judge_quality(docs, id_col, text_col, lang_col, source_col).where(~F.col("kept")).select("id", "key")
    return without(docs, shared_table(rejected, "rejected"), id_col, text_col)
