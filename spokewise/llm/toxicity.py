"""Toxicity scores from a weighted finite-state grammar of insults and threats.

Words of a clause become symbols (insult, threat, target, negation, report,
other), which pass through three transducers composed into one:

* negation: an insult or threat up to three words after "not" is denied;
* reported speech: one after "said" or "called" is reported;
* aim: a threat counts only with a target in its clause, and an insult with
  one ("you are an ...") counts for more.

So a clause yields matches such as "aimed" or "denied", each with a weight,
and a text's score comes from its clauses' sum, not from isolated words.

Which words insult is learned: whole words, and beginnings of longer words,
that labelled toxic documents share and others lack.  Each has its own
weight.  Last, a logistic curve over a text's sum and length, fitted on the
same documents, turns both into a probability.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.llm.common import shared_table

# Labelled documents that are learned from, about; more are sampled by a hash of their id.
SAMPLE_DOCS = 20_000
# Learned words and word beginnings are at most so many; a beginning has 3 to 8 letters.
STEMS = 2_000
STEM_LETTERS = range(3, 9)
# A stem must occur next to so many different neighbours: copies of one text don't count again.
LEAST_NEIGHBOURS = 4
_GATHERED = 400_000

# English, Spanish, French and German.
TARGETS = frozenset("you your yours he him she her they them their tú te usted ustedes vosotros vous toi tu ils elles du dich dir ihr euch sie".split())
THREATS = frozenset("kill hurt destroy shoot stab strangle matar matará golpear tuer tuerai frapper töten umbringen erschießen".split())
NEGATIONS = frozenset("not never no isn't aren't don't nunca jamás ne pas jamais nicht kein keine niemals".split())
REPORTS = frozenset("said says called wrote claimed dijo llamó escribió dit appelé écrit sagte nannte schrieb".split())

# What a match counts, times the weight of its insult or threat.  A target after an insult adds the rest of its aim.
FACTORS = {"insult": 1.0, "aimed": 1.25, "aimed after": 0.25, "threat": 1.0, "denied": 0.5, "reported": 0.5}
THREAT_WEIGHT = 3.0

_CLAUSE_ENDS = re.compile(r"[.!?;:\n]+")
_WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")


@dataclass(frozen=True)
class Transducer:
    """Rules (state, symbol) to (next state, output).  Without a rule, the state stays and the symbol passes through.

    ``fades`` lists states that any other symbol moves on from.
    """

    start: str
    rules: dict[tuple[str, str], tuple[str, str]]
    fades: dict[str, str]

    def step(self, state: str, symbol: str) -> tuple[str, str]:
        return self.rules.get((state, symbol), (self.fades.get(state, state), symbol))


_SCOPE = ("not 3", "not 2", "not 1")
NEGATION = Transducer(
    "plain",
    {(state, "negation"): ("not 3", "other") for state in ("plain", *_SCOPE)}
    | {(state, kind): (after, "denied") for state, after in zip(_SCOPE, (*_SCOPE[1:], "plain")) for kind in ("insult", "threat")},
    dict(zip(_SCOPE, (*_SCOPE[1:], "plain"))))
REPORTED = Transducer(
    "own", {("own", "report"): ("reported", "other")} | {("reported", kind): ("reported", "reported") for kind in ("insult", "threat")}, {})
AIM = Transducer(
    "start",
    {("start", "target"): ("aimed", "other"), ("start", "insult"): ("insulted", "insult"), ("start", "threat"): ("threatened", "other"),
     ("insulted", "target"): ("aimed", "aimed after"), ("threatened", "target"): ("aimed", "threat"), ("threatened", "insult"): ("insulted", "insult"),
     ("aimed", "insult"): ("aimed", "aimed"), ("aimed", "threat"): ("aimed", "threat"), ("insulted", "threat"): ("insulted", "other")}, {})
PARTS = (NEGATION, REPORTED, AIM)


@lru_cache(maxsize=1)
def clause_grammar() -> dict[tuple[tuple[str, ...], str], tuple[tuple[str, ...], str]]:
    """The composition of the transducers: (states, symbol) to (next states, output), for all states that can be reached."""
    start = tuple(p.start for p in PARTS)
    moves, waiting, seen = {}, [start], {start}
    while waiting:
        states = waiting.pop()
        for first in ("insult", "threat", "target", "negation", "report", "other"):
            symbol, after = first, []
            for part, state in zip(PARTS, states):
                state, symbol = part.step(state, symbol)
                after.append(state)
            moves[states, first] = (tuple(after), symbol)
            if tuple(after) not in seen:
                seen.add(tuple(after))
                waiting.append(tuple(after))
    return moves


def _insult(word: str, stems: Mapping[str, float]) -> float:
    """The weight of a word as an insult, 0 if it is none.  Whole words are listed with a space after them."""
    whole = stems.get(word + " ", 0.0)
    return whole or next((stems[word[:n]] for n in STEM_LETTERS if n < len(word) and word[:n] in stems), 0.0)


def clause_weight(words: Iterable[str], stems: Mapping[str, float]) -> float:
    """The summed weight of the matches in a clause of lower-case words."""
    grammar, state, total, last = clause_grammar(), tuple(p.start for p in PARTS), 0.0, 0.0
    for word in words:
        weight = _insult(word, stems)
        if weight:
            symbol, last = "insult", weight
        else:
            symbol = next((name for name, listed in (("threat", THREATS), ("target", TARGETS), ("negation", NEGATIONS), ("report", REPORTS))
                           if word in listed), "other")
        state, output = grammar[state, symbol]
        if output in FACTORS:
            total += FACTORS[output] * (THREAT_WEIGHT if output == "threat" else weight or last)
    return total


@lru_cache(maxsize=4)
def _suspicious(stems: tuple[str, ...]) -> re.Pattern:
    """Finds a word that could start a match; most texts have none."""
    whole = sorted({s[:-1] for s in stems if s.endswith(" ")} | THREATS)
    begun = sorted(s for s in stems if not s.endswith(" "))
    return re.compile(rf"\b(?:(?:{'|'.join(map(re.escape, whole))})\b" + (rf"|(?:{'|'.join(map(re.escape, begun))})\w)" if begun else ")"))


@dataclass(frozen=True)
class ToxicityModel:
    """The learned words with their weights, and the logistic curve's constant and factors for a text's weight and length."""

    stems: dict[str, float]
    curve: tuple[float, float, float]

    def weight(self, text: str) -> float:
        """The summed weight of all clauses."""
        find, lower = _suspicious(tuple(self.stems)), text.lower()
        if not find.search(lower):
            return 0.0
        return sum(clause_weight(_WORD.findall(clause), self.stems) for clause in _CLAUSE_ENDS.split(lower) if find.search(clause))

    def score(self, text: str | None) -> float:
        at = float(np.dot(self.curve, _features(self.weight(text or ""), len(text or ""))))
        return 1 / (1 + math.exp(-max(-50.0, min(50.0, at))))


def _features(weight: float, length: int) -> tuple[float, float, float]:
    return 1.0, math.log1p(weight), math.log1p(length) / 10


def fit_curve(features: np.ndarray, toxic: np.ndarray) -> tuple[float, ...]:
    """Logistic regression by Newton's method; a small ridge keeps it finite when the classes separate."""
    curve, ridge = np.zeros(features.shape[1]), np.diag([0.01, 0.01, 0.01])
    for _ in range(50):
        given = 1 / (1 + np.exp(-np.clip(features @ curve, -50, 50)))
        slope = features.T @ (toxic - given) - ridge @ curve
        step = np.linalg.solve((features * (given * (1 - given))[:, None]).T @ features + ridge, slope)
        curve = curve + step * min(1.0, 5 / max(np.abs(step).max(), 1e-9))
    return tuple(float(c) for c in curve)


def _stem_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per word and word beginning: documents and uses in toxic and clean texts, and a bit for each of 64 classes of neighbours in toxic ones."""
    counts: dict[str, list[int]] = {}

    def out() -> pa.RecordBatch:
        columns = list(zip(*((k, *v[:4], v[4] - (1 << 64) if v[4] >> 63 else v[4]) for k, v in counts.items()))) or [()] * 6
        return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.string()), *(pa.array(c, pa.int64()) for c in columns[1:])],
                                          ["stem", "toxic", "clean", "toxic_uses", "clean_uses", "neighbours"])
    for batch in batches:
        for toxic, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            words = _WORD.findall((text.as_py() or "").lower())
            first: dict[str, int] = {}
            for k, word in enumerate(words):
                first.setdefault(word, k)
            uses: Counter[str] = Counter()
            place: dict[str, int] = {}
            for word, n in Counter(words).items():
                for stem in (word + " ", *(word[:n] for n in STEM_LETTERS if n < len(word))):
                    uses[stem] += n
                    place.setdefault(stem, first[word])
            for stem, n in uses.items():
                count = counts.setdefault(stem, [0, 0, 0, 0, 0])
                count[0 if toxic else 1] += 1
                count[2 if toxic else 3] += n
                if toxic:
                    k = place[stem]
                    count[4] |= 1 << sum(map(ord, "".join(words[max(0, k - 1):k] + words[k + 1:k + 2]))) % 64
            if len(counts) > _GATHERED:
                yield out()
                counts.clear()
    yield out()


def _learn_stems(sample: DataFrame, toxic_docs: int, clean_docs: int) -> dict[str, float]:
    """Words and word beginnings that mark toxic documents beyond chance; of nested ones, the most telling and longest."""
    sums = [F.sum(c).alias(c) for c in ("toxic", "clean", "toxic_uses", "clean_uses")]
    counts = (sample.mapInArrow(_stem_batches, "stem string, toxic long, clean long, toxic_uses long, clean_uses long, neighbours long")
              .groupBy("stem").agg(*sums, F.bit_or("neighbours").alias("neighbours")))
    counts = shared_table(counts.where(f"toxic > 1 and bit_count(neighbours) >= {LEAST_NEIGHBOURS}"), "stems")
    usual = min(max(toxic_docs / max(toxic_docs + clean_docs, 1), 0.001), 0.999)
    share = F.col("toxic") / (F.col("toxic") + F.col("clean"))
    telling = F.col("toxic") * F.log(share / usual) + F.when(F.col("clean") > 0, F.col("clean") * F.log((1 - share) / (1 - usual))).otherwise(0)
    # Among all stems tried, hardly one should pass by chance.
    passed = counts.where((share > max(0.5, usual)) & (telling > math.log(max(counts.count(), 1)) + 1))
    chosen: dict[str, float] = {}
    for row in passed.orderBy(F.desc(F.round(telling, 6)), F.desc(F.length("stem")), "stem").limit(STEMS).collect():
        stem = row["stem"].strip()
        if not any(stem.startswith(c.strip()) or c.startswith(stem) for c in chosen):
            chosen[row["stem"]] = math.log((row["toxic_uses"] + 0.5) / toxic_docs) - math.log((row["clean_uses"] + 0.5) / max(clean_docs, 1))
    return {stem: weight for stem, weight in chosen.items() if weight > 0}


def learn_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
                   sample_docs: int = SAMPLE_DOCS) -> ToxicityModel:
    """Learn from documents with a label of 1 (toxic) or 0; NULL labels and ids are left out.

    About ``sample_docs`` of the labelled documents are used, chosen by a hash
    of their id.  An id labelled twice is toxic if one label says so.  Without
    labelled documents every score is 0.5.
    """
    given = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("_id")).agg(F.max(label_col).alias("label"))
    share = min(1.0, sample_docs / max(given.count(), 1))
    chosen = given.where(F.pmod(F.xxhash64("_id"), F.lit(1_000_000)) < math.ceil(share * 1_000_000))
    # About sample_docs rows of an id and a label: small enough to broadcast.
    sample = shared_table(docs.join(F.broadcast(chosen), docs[id_col] == F.col("_id"))
                          .select((F.col("label") > 0).alias("toxic"), F.col(text_col).alias("text")), "labelled_sample")
    sizes = {r["toxic"]: r["n"] for r in sample.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    stems = _learn_stems(sample, sizes[True], sizes.get(False, 0)) if sizes.get(True) else {}
    model = ToxicityModel(stems, (0.0, 0.0, 0.0))

    def weighed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.as_py() or "" for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([model.weight(t) for t in texts], pa.float64()), pa.array(map(len, texts), pa.int64())],
                                             ["toxic", "weight", "length"])

    seen = sample.mapInArrow(weighed, "toxic boolean, weight double, length long").toArrow()
    seen = seen.sort_by([(name, "ascending") for name in seen.column_names])  # sums don't depend on the order of arrival
    features = np.array([_features(w, n) for w, n in zip(seen["weight"].to_pylist(), seen["length"].to_pylist())]).reshape(-1, 3)
    return ToxicityModel(stems, fit_curve(features, seen["toxic"].to_numpy().astype(float)))


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, score) per document, from its whole text alone; 0 to 1, higher for likelier toxic.

    NULL and empty texts have no match and length 0.
    Repeated rows each come back; an id may be NULL.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([model.score(t.as_py()) for t in batch.column(1)], pa.float64())], ["id", "score"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, score double")
