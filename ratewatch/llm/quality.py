"""Document quality by weak supervision.

Simple rules look at a text and vote good, bad, or abstain. No rule decides alone:
expectation-maximisation over the votes of all documents estimates how often each rule
is right, on good text and on text with each kind of defect, and the posterior
probability of good text is the verdict. Only the counts of the distinct vote patterns
reach the driver, at most 3 to the power of the number of rules.

A null text counts as empty, very long texts are measured whole, and repeated rows are
judged each. An empty table gives no rows. Columns of the input are kept; a column
that has the name of a new one is replaced.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratewatch.sources.storage import durable

WHITE = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
UPPER = bytes(range(ord("A"), ord("Z") + 1))
LOWER = bytes(range(ord("a"), ord("z") + 1))

MEASURES = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_distinct",
    "n_upper",
    "n_lower",
    "n_shouts",
]


def repeated_window_words(words: list[bytes], size: int = 5) -> int:
    """Words that lie in a window of `size` words found twice or more."""
    count = len(words) - size + 1
    if count < 2:
        return 0
    index: dict[bytes, int] = {}
    ids = np.fromiter((index.setdefault(w, len(index)) for w in words), np.int64, len(words))
    # Windows get exact numbers: digits in base `len(index)`, renumbered before they overflow.
    codes, distinct = ids, len(index)
    for k in range(1, size):
        if distinct > 2**62 // len(index):
            codes = np.unique(codes, return_inverse=True)[1]
            distinct = int(codes.max()) + 1
        codes = codes[: len(ids) - k] * len(index) + ids[k:]
        distinct *= len(index)
    order = np.argsort(codes, kind="stable")
    same = codes[order[1:]] == codes[order[:-1]]
    if not same.any():
        return 0
    repeated = np.zeros(count, bool)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    covered = np.zeros(len(words), bool)
    for k in range(size):
        covered[k : k + count] |= repeated
    return int(covered.sum())


def measure(text: bytes) -> tuple[int, ...]:
    """The values of MEASURES for one UTF-8 text."""
    words = text.split()  # on bytes: the six ASCII white-space characters only
    lines = [line for line in text.split(b"\n") if line.strip()]
    without = lambda chars: len(text) - len(text.translate(None, chars))
    return (
        len(words),
        len(text.decode("utf-8", "replace")) - without(WHITE),
        without(SYMBOLS),
        len(lines) - len(set(lines)),
        repeated_window_words(words),
        len(lines),
        len(set(words)),
        without(UPPER),
        without(LOWER),
        without(b"!"),
    )


def measured(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The columns `keep` of every document and the measures of its text."""

    def rows(batches):
        for batch in batches:
            values = [measure(t or b"") for t in batch.column(len(keep)).to_pylist()]
            columns = [pa.array(v, pa.int64()) for v in zip(*values)] or [
                pa.array([], pa.int64()) for _ in MEASURES
            ]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[: len(keep)], *columns], [*keep, *MEASURES]
            )

    kept = docs.select(*keep)
    schema = T.StructType([*kept.schema.fields, *(T.StructField(m, T.LongType()) for m in MEASURES)])
    texts = F.col("text").cast("binary").alias("__text")
    return docs.select(*keep, texts).mapInArrow(rows, schema)


@dataclass(frozen=True)
class Rule:
    """Votes bad (-1) or good (1) where the condition holds, else abstains (0)."""

    name: str
    bad: Column
    good: Column

    def vote(self) -> Column:
        return F.when(self.bad, -1).when(self.good, 1).otherwise(0).cast("int")


def share(part: str, whole: str) -> Column:
    return F.col(part) / F.greatest(F.col(whole), F.lit(1))


def default_rules() -> list[Rule]:
    """Rules for prose in any language written with spaces. Each knows one
    defect; it abstains in doubt and where a text is too short to show it."""
    symbols = share("n_symbols", "n_words")
    length = share("word_chars", "n_words")
    repeats = share("n_repeat_words", "n_words")
    lines = share("n_dup_lines", "n_lines")
    letters = F.col("n_upper") + F.col("n_lower")
    upper = share("n_upper", "n_lower")
    shouts = share("n_shouts", "n_words")
    variety = share("n_distinct", "n_words")
    some, many = F.col("n_words") >= 5, F.col("n_words") >= 50
    return [
        Rule("symbols", some & (symbols > 0.2), symbols < 0.1),
        Rule("word_length", some & ((length < 2) | (length > 20)), some & length.between(3, 12)),
        Rule("repeated_windows", repeats > 0.3, (F.col("n_words") >= 10) & (repeats < 0.2)),
        Rule("repeated_lines", lines > 0.4, (F.col("n_lines") >= 2) & (lines < 0.2)),
        Rule("capitals", (letters >= 20) & (upper > 1), (letters >= 20) & (upper < 0.4)),
        Rule("shouting", some & (shouts > 0.3), some & (shouts < 0.1)),
        Rule("variety", many & (variety < 0.15), many & (variety > 0.3)),
    ]


@dataclass(frozen=True)
class VoteModel:
    """Kinds of text: one of bad text for each rule, the kind with its defect, then
    good text. `share` holds how much of all text is of each kind, `says_bad` per
    rule and kind how often the rule votes bad when it votes at all."""

    share: np.ndarray
    says_bad: np.ndarray

    def p_good(self, votes: list[Column]) -> Column:
        """The posterior probability that a text with these votes is good."""
        against = []  # the odds of each kind of bad text against good text
        for kind, share in enumerate(self.share[:-1]):
            if_bad = np.log(self.says_bad[:, kind] / self.says_bad[:, -1])
            if_good = np.log((1 - self.says_bad[:, kind]) / (1 - self.says_bad[:, -1]))
            terms = [
                F.when(v == -1, float(b)).when(v == 1, float(g)).otherwise(0.0)
                for v, b, g in zip(votes, if_bad, if_good)
            ]
            against.append(F.exp(reduce(Column.__add__, terms, F.lit(float(np.log(share / self.share[-1]))))))
        return 1 / reduce(Column.__add__, against, F.lit(1.0))


#: What is believed before any vote is seen: four texts in five are good; a rule
#: nearly always sees its own defect, and seldom accuses other text.
GOOD, SEES, ACCUSES = 0.8, 0.9, 0.01
#: No defect is believed to spoil more of all texts than this. Votes can't tell a
#: common defect that one rule sees from a rule that is wrong; beyond about twice
#: this share of accused texts, the rule is taken to be wrong.
MOST_SPOILT = 0.1


def fit_votes(patterns: np.ndarray, counts: np.ndarray, rounds: int = 300) -> VoteModel:
    """Expectation-maximisation over vote patterns (rows of -1, 0, 1) and how many
    documents have each. What is believed beforehand is where it starts, which ties
    the kinds to their rules, and weighs as much as a hundredth of the documents."""
    rules = patterns.shape[1]
    believed = np.full((rules, rules + 1), ACCUSES)
    np.fill_diagonal(believed, SEES)
    expected = np.append(np.full(rules, (1 - GOOD) / rules), GOOD)
    says_bad, share = believed, expected
    bad, good = (patterns == -1).astype(float), (patterns == 1).astype(float)
    prior = (1 + 0.01 * counts.sum()) * expected
    for _ in range(rounds if len(counts) else 0):
        scores = bad @ np.log(says_bad) + good @ np.log(1 - says_bad) + np.log(share)
        weight = np.exp(scores - scores.max(axis=1, keepdims=True))
        weight *= counts[:, None] / weight.sum(axis=1, keepdims=True)
        before = says_bad
        says_bad = (bad.T @ weight + prior * believed) / ((bad + good).T @ weight + prior)
        share = (weight.sum(axis=0) + prior) / (counts.sum() + prior.sum())
        spoilt = np.minimum(share[:-1], MOST_SPOILT)
        share = np.append(spoilt, 1 - spoilt.sum())
        if np.abs(says_bad - before).max() < 1e-6:
            break
    return VoteModel(share, says_bad)


def judge_quality(
    docs: DataFrame, keep: list[str], rules: list[Rule] | None = None, threshold: float = 0.5
) -> DataFrame:
    """Each document's measures, the posterior probability `p_good`, the verdict
    `good` (at least `threshold`), and two plain limits joined in `base_failed`:
    fewer than 10 words, or over a fifth of the words in repeated windows."""
    rules = rules or default_rules()
    names = [f"vote_{r.name}" for r in rules]
    voted = durable(
        measured(docs, keep).withColumns({n: r.vote() for n, r in zip(names, rules)})
    )
    table = voted.groupBy(*names).count().collect()
    patterns = np.array([[r[n] for n in names] for r in table], float).reshape(-1, len(names))
    model = fit_votes(patterns, np.array([r["count"] for r in table], float))
    return (
        voted.withColumn("p_good", model.p_good([F.col(n) for n in names]))
        .withColumn("good", F.col("p_good") >= threshold)
        .withColumn(
            "base_failed",
            (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")),
        )
        .drop(*names)
    )
