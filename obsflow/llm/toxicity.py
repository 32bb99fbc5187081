"""Toxicity scores from a weighted finite-state pattern grammar.

A text is read clause by clause.  Its words are symbols: insults and threats
(with a weight each), words that name a target, negations and words of
reported speech.  One small transducer watches each of targets, negation and
reports; composed, they turn every insult or threat into a matched clause
such as "insult at a target" or "negated threat".  These clauses, not isolated
words, make the score: negated ones count nothing, and reported, plain and
direct ones each at least as much as the kind before.  A verb such as "kill" is
a threat only with a target as its object.

Which stems insult and how much each clause counts is learned from labelled
documents.  The starting word lists below are English; learned stems cover
whatever other languages the labelled texts hold.  Some stems also occur in
clean texts now and then; those count only where a text has several different
words with them, more the longer it is.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import product, takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsflow.llm.tables import add_columns, texts
from obsflow.llm.words import letter_words
from obsflow.session import written

INSULTS = "idiot moron stupid scum trash loser clown pathetic worthless disgusting".split()
THREATS = "kill hurt destroy murder strangle".split()
TARGETS = "you your yours he him she her they them du dich ihr euch tu te vous usted".split()
NEGATIONS = "not never no nobody nicht kein keine nie ne pas jamais nunca".split()
REPORTS = "said says say told called calls wrote claims sagte dit dijo".split()

#: Labelled documents that the grammar is learned from, at most.
MAX_TRAINING = 20_000
#: In characters.
STEM_LENGTHS = range(4, 11)
#: Every toxic text should match so many different stems, where it can.
COVER = 3
#: A stem is repeated in a text that has so many different words with it, and
#: one more for every ``REPEAT_WORDS`` words, since long texts repeat by chance.
REPEATS = 2
REPEAT_WORDS = 500
#: Words after a negation that it reaches.
NEGATION_REACH = 3
#: Words after a threatening verb among which its object is.
OBJECT_REACH = 3

TOKEN = re.compile(rb"[0-9a-z\x80-\xff]+|[.,;:!?\n]")
CLAUSE_END = frozenset(b".,;:!?\n")

#: A stem, and whether it counts only where it is repeated.
Sign = tuple[bytes, bool]

# Each transducer maps (state, symbol) to the next state and marks hits while
# its state is not 0.  Symbols without an entry lead to the state in DECAY.
TARGETED = {(0, "target"): 1, (1, "target"): 1}
REPORTED = {(0, "report"): 1, (1, "report"): 1}
NEGATED = {(state, "negation"): NEGATION_REACH for state in range(NEGATION_REACH + 1)}
DECAY = {"targeted": lambda state: state, "reported": lambda state: state, "negated": lambda state: max(0, state - 1)}
MACHINES = {"targeted": TARGETED, "reported": REPORTED, "negated": NEGATED}
#: Weights of reported, plain and direct clauses, each on top of the one before,
#: and the intercept.  Labels move them; what no label shows stays near these.
START_WEIGHTS = np.array([2.0, 4.0, 2.0, -3.0])
SYMBOLS = ("insult", "threat", "target", "negation", "report", "other")
CLAUSES = [(hit, *marks) for hit in ("insult", "threat") for marks in product((False, True), repeat=len(MACHINES))]


def _level(hit: str, targeted: bool, reported: bool, negated: bool) -> int:
    """0 for negated clauses, then 1 for reported, 2 for plain and 3 for direct ones."""
    return 0 if negated else 1 if reported else 3 if targeted or hit == "threat" else 2


LEVELS = np.array([_level(*clause) for clause in CLAUSES])


def _compose() -> dict:
    """The product of all machines: (states, symbol) to (states, matched clause or None)."""
    table, waiting = {}, [(0,) * len(MACHINES)]
    while waiting:
        states = waiting.pop()
        for symbol in SYMBOLS:
            if (states, symbol) in table:
                continue
            after = tuple(
                machine.get((state, symbol), DECAY[name](state)) for (name, machine), state in zip(MACHINES.items(), states)
            )
            clause = (symbol, *map(bool, states)) if symbol in ("insult", "threat") else None
            table[states, symbol] = after, clause and CLAUSES.index(clause)
            waiting.append(after)
    return table


GRAMMAR = _compose()
FIXED = {
    word.encode(): symbol
    for symbol, words in (("threat", THREATS), ("target", TARGETS), ("negation", NEGATIONS), ("report", REPORTS))
    for word in words
}


def _is_repeated(different: int, n_words: int) -> bool:
    return different >= REPEATS + n_words // REPEAT_WORDS


def _has_object(following: list[bytes]) -> bool:
    """Whether a target comes in these words, before the clause ends."""
    clause = takewhile(lambda token: token[0] not in CLAUSE_END, following)
    return any(FIXED.get(token) == "target" for token in clause)


class Lexicon:
    """Insult stems; the weight of a hit is the longest matching stem's.

    Stems in ``repeated`` insult only where a text repeats them.
    """

    def __init__(self, stems: dict[bytes, float], repeated: Iterable[bytes] = ()):
        self.stems = dict(stems)
        self.repeated = frozenset(repeated)
        self.heads = {s[:4] for s in stems} | {w.encode()[:4] for w in THREATS}
        self.by_head = defaultdict(list)
        for stem in sorted(stems, key=len, reverse=True):
            self.by_head[stem[:4]].append(stem)

    def symbol(self, word: bytes) -> tuple[str, float, bytes | None]:
        """A word's symbol, its weight and the stem that it matches."""
        for stem in self.by_head.get(word[:4], ()):
            if word.startswith(stem):
                return "insult", self.stems[stem], stem
        return FIXED.get(word, "other"), 1.0, None

    def clauses(self, text: bytes) -> np.ndarray:
        """The summed weights of a text's matched clauses, by kind."""
        found = np.zeros(len(CLAUSES))
        heads = self.heads
        words = letter_words(text)
        if not any(word[:4] in heads for word in words):
            return found
        waiting = defaultdict(lambda: (set(), np.zeros(len(CLAUSES))))
        start = (0,) * len(MACHINES)
        states = start
        tokens = TOKEN.findall(text.lower())
        for place, token in enumerate(tokens, 1):
            if token[0] in CLAUSE_END:
                states = start
                continue
            symbol, weight, stem = self.symbol(token)
            if symbol == "threat" and not _has_object(tokens[place : place + OBJECT_REACH]):
                symbol = "other"
            states, clause = GRAMMAR[states, symbol]
            if clause is None:
                continue
            if stem in self.repeated:
                different, sums = waiting[stem]
                different.add(token)
                sums[clause] += weight
            else:
                found[clause] += weight
        for different, sums in waiting.values():
            if _is_repeated(len(different), len(words)):
                found += sums
        return found


@dataclass
class ToxicityModel:
    lexicon: Lexicon
    weights: np.ndarray
    """As ``START_WEIGHTS``."""

    def score(self, text: bytes) -> float:
        return float(1 / (1 + np.exp(-(features(self.lexicon.clauses(text)) @ self.weights))))


def features(clauses: np.ndarray) -> np.ndarray:
    """Clauses that are at least reported, plain and direct, and 1 for the intercept."""
    return np.array([*(np.log1p(clauses[LEVELS >= level].sum()) for level in (1, 2, 3)), 1.0])


def fit_weights(rows: np.ndarray, toxic: np.ndarray, ridge: float = 0.01) -> np.ndarray:
    """Logistic regression by Newton's method, from ``START_WEIGHTS``.

    Clause weights are never negative, which keeps the order of the clauses.
    """
    weights = START_WEIGHTS.copy()
    penalty = np.full(len(weights), ridge)
    penalty[-1] = 1e-6
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (p - toxic) + penalty * (weights - START_WEIGHTS)
        curve = (rows * (p * (1 - p))[:, None]).T @ rows + np.diag(penalty)
        step = np.linalg.solve(curve, slope)
        weights -= step
        weights[:-1] = np.maximum(weights[:-1], 0)
        if np.abs(step).max() < 1e-6:
            break
    return weights


def _stems(text: bytes) -> tuple[list[bytes], list[bytes]]:
    """All stems of a text's words, and those that it repeats."""
    words = letter_words(text)
    whole = [w.decode("utf-8", "surrogateescape") for w in set(words)]
    counts = Counter(w[:n] for w in whole for n in STEM_LENGTHS if len(w) >= n)
    coded = {stem.encode("utf-8", "surrogateescape"): n for stem, n in counts.items()}
    return list(coded), [stem for stem, n in coded.items() if _is_repeated(n, len(words))]


def _least_texts(toxic: int) -> float:
    """How many of the toxic texts must hold a stem that is learned."""
    return max(3, toxic / 50)


def _choose_stems(counts: dict[Sign, tuple[int, int]], matches: list[set[Sign]]) -> dict[Sign, float]:
    """Signs that mark the toxic texts, greedily, until each has ``COVER`` of them.

    ``counts`` has the toxic and clean texts with each candidate, ``matches`` the
    candidates in each toxic text.  Of equally common stems, the longest is
    taken, and only if it helps at least one toxic text in 50, and three.  A
    sign must also mark more toxic texts that had none than it has clean ones.
    Its weight is the share of its texts that are toxic.
    """
    weight = {sign: toxic / (toxic + clean) for sign, (toxic, clean) in counts.items()}
    missing = [COVER] * len(matches)
    holders = defaultdict(set)
    for i, signs in enumerate(matches):
        for sign in signs:
            holders[sign].add(i)
    chosen: dict[Sign, float] = {}
    while holders:
        sign = max(holders, key=lambda s: (len(holders[s]) * weight[s], len(s[0]), s))
        texts_ = holders.pop(sign)
        if len(texts_) < _least_texts(len(matches)):
            break
        if any(sign[0].startswith(s) or s.startswith(sign[0]) for s, _ in chosen):
            continue
        if (clean := counts[sign][1]) and sum(missing[i] == COVER for i in texts_) <= clean:
            continue
        chosen[sign] = weight[sign]
        for i in texts_:
            missing[i] -= 1
            if not missing[i]:
                for other in matches[i]:
                    if other in holders:
                        holders[other].discard(i)
    return chosen


def fit_toxicity(docs: DataFrame, labels: DataFrame, key: str, text: str, label: str) -> ToxicityModel:
    """Learn a model from ``docs`` that ``labels`` marks with 1 (toxic) or 0.

    At most ``MAX_TRAINING`` labelled documents are used, chosen by a hash of
    their key; equal texts count once, as toxic if one of them is.  Without toxic examples, the model has
    the starting word lists and scores clean and toxic clauses by default
    weights.
    """
    marked = labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull())
    sample = marked.groupBy(F.col(key).alias("_key")).agg(F.max(label).alias("_toxic"))
    sample = sample.orderBy(F.xxhash64("_key"), "_key").limit(MAX_TRAINING)
    # The sample has MAX_TRAINING rows of two numbers, so it is safe to broadcast.
    train = docs.select(F.col(key).alias("_key"), F.coalesce(text, F.lit("")).alias("_body")).join(F.broadcast(sample), "_key")
    train = train.groupBy("_body").agg(F.max("_toxic").alias("_toxic"))

    def stems(batch: pa.RecordBatch) -> list[pa.Array]:
        found = [_stems(t) for t in texts(batch, "_body")]
        return [pa.array([row[i] for row in found], pa.list_(pa.binary())) for i in range(2)]

    train = written(add_columns(train, "stems array<binary>, repeated array<binary>", stems), "toxicity-training")
    sizes = {r["_toxic"]: r["count"] for r in train.groupBy("_toxic").count().collect()}
    n_toxic, n_clean = sizes.get(1, 0), sizes.get(0, 0)
    signs = F.concat(
        F.transform("stems", lambda s: F.struct(s.alias("stem"), F.lit(False).alias("repeated"))),
        F.transform("repeated", lambda s: F.struct(s.alias("stem"), F.lit(True).alias("repeated"))),
    )
    counts = train.select("_toxic", F.explode(signs).alias("sign")).groupBy("sign.stem", "sign.repeated").agg(
        F.sum("_toxic").alias("toxic"), F.sum(1 - F.col("_toxic")).alias("clean")
    )
    rare_if_clean = F.col("clean") * max(n_toxic, 1) * 50 <= F.col("toxic") * max(n_clean, 1)
    # A text has a bounded number of stems, so few can stand in so many texts.
    top = counts.where((F.col("toxic") >= _least_texts(n_toxic)) & rare_if_clean).collect()
    candidates = {(bytes(r.stem), r.repeated): (r.toxic, r.clean) for r in top}
    single, several = ({stem for stem, repeated in candidates if repeated == kind} for kind in (False, True))

    def known(batch: pa.RecordBatch) -> list[pa.Array]:
        return [
            pa.array([[s for s in row if s in wanted] for row in batch.column(column).to_pylist()], pa.list_(pa.binary()))
            for column, wanted in (("stems", single), ("repeated", several))
        ]

    toxic = add_columns(train.where("_toxic = 1").select("stems", "repeated"), "stems array<binary>, repeated array<binary>", known)
    learned = _choose_stems(candidates, [
        {(bytes(s), False) for s in r.stems} | {(bytes(s), True) for s in r.repeated} for r in toxic.collect()
    ])
    insults = {word.encode(): 1.0 for word in INSULTS}
    lexicon = Lexicon(
        insults | {stem: weight for (stem, _), weight in learned.items()},
        {stem for stem, repeated in learned if repeated} - insults.keys(),
    )

    def count(batch: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array([features(lexicon.clauses(t)).tolist() for t in texts(batch, "_body")], pa.list_(pa.float64()))]

    rows = add_columns(train.select("_body", "_toxic"), "row array<double>", count).select("row", "_toxic").collect()
    if not n_toxic or not n_clean:
        weights = START_WEIGHTS
    else:
        weights = fit_weights(np.array([r.row for r in rows]), np.array([r._toxic for r in rows], float))
    return ToxicityModel(lexicon, weights)


def score_toxicity(docs: DataFrame, text: str, model: ToxicityModel, score: str = "toxicity") -> DataFrame:
    """``docs`` with a column ``score``, from 0 to 1.

    Null and empty texts score as texts without a matched clause.  An existing
    column of that name is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array([shared.value.score(t) for t in texts(batch, text)], pa.float64())]

    return add_columns(docs, f"`{score}` double", compute)
