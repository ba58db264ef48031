"""Keep or drop documents by weighing simple quality rules against each other.

No single rule decides.  Each rule looks at a few measures of a text and votes
*good*, *bad* or abstains.  How far a rule can be trusted is learned from the
corpus itself, without labels: expectation-maximisation alternates between the
probability that each voting pattern belongs to a good text and how often each
rule votes on good and on bad texts.  A document is kept when its posterior
probability of being good reaches ``MIN_GOOD``.

The learning step sees one row for each distinct voting pattern (at most
3 ** rules of them) with the number of all documents that show it.

A text is split into words at ASCII white space.  Null or empty text has no
words; such documents fail.  An empty table gives an empty result.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm.staging import stored, text_of
from lodestar.sources.tables import read_table

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW = 5
EM_ROUNDS = 50
# Before any document is seen: this share of texts is good, and a rule votes on
# this share of the bad ones.  The prior counts as a few documents.
PRIOR_GOOD = 0.8
PRIOR_RATE = 0.3
PRIOR_WEIGHT = 20.0
# A rule belongs in the set only if it speaks against at most this share of good texts.
MAX_MISFIRE = 0.005
# Keeping a doubtful text costs less than losing a good one.
MIN_GOOD = 0.4


def _repeated_words(words: Column) -> Column:
    """Words inside any five-word window that the text holds twice or more.

    Windows are sorted by hash with their position; equal neighbours are
    repeats.  Positions covered by repeated windows are then counted without
    counting an overlap twice.
    """
    hashed = F.transform(
        F.sequence(F.lit(0), F.size(words) - WINDOW),
        lambda i: F.struct(F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)]).alias("h"), i.alias("i")))

    def repeats(s: Column) -> Column:
        same = lambda x, j: F.coalesce(x["h"] == F.get(s, j)["h"], F.lit(False))
        return F.array_sort(F.transform(
            F.filter(F.transform(s, lambda x, j: F.struct(
                (same(x, j - 1) | same(x, j + 1)).alias("twice"), x["i"].alias("i"))), lambda x: x["twice"]),
            lambda x: x["i"]))

    def covered(starts: Column) -> Column:
        gaps = F.transform(starts, lambda x, j: F.least(
            F.lit(WINDOW), F.coalesce(F.get(starts, j + 1) - x, F.lit(WINDOW))))
        return F.aggregate(gaps, F.lit(0), lambda a, x: a + x)

    bound = F.transform(F.array(F.array_sort(hashed)), repeats)
    return F.when(F.size(words) > WINDOW, F.get(F.transform(bound, covered), F.lit(0))).otherwise(0).cast("long")


def _duplicate_lines(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike("[^\\x20\\x09-\\x0D]"))
    return F.get(F.transform(F.array(lines), lambda x: F.size(x) - F.size(F.array_distinct(x))), F.lit(0)).cast("long")


def measure(df: DataFrame, text: str = "text") -> DataFrame:
    """Columns ``row`` (the input row), ``n_words`` and the measures the rules use."""
    prepared = df.select(F.struct("*").alias("row"), text_of(text).alias("text")).withColumn(
        "words", F.array_remove(F.split("text", "[\\x20\\x09-\\x0D]+"), ""))
    chars = lambda pattern: F.length("text") - F.length(F.regexp_replace("text", pattern, ""))
    return prepared.select(
        "row", F.size("words").cast("long").alias("n_words"),
        chars("[^\\x20\\x09-\\x0D]+").cast("long").alias("word_chars"),
        chars("[#*$%&|<>]+").cast("long").alias("n_symbols"),
        _duplicate_lines(F.col("text")).alias("n_dup_lines"),
        _repeated_words(F.col("words")).alias("n_repeat_words"),
        chars("\\p{Lu}+").cast("long").alias("n_capitals"),
        (F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit(""))) + 1).cast("long").alias("n_lines"))


def rules() -> dict[str, Column]:
    """Each rule's vote: 1 for good, -1 for bad, 0 to abstain.

    A text that passes one check may still fail another, so most rules speak up
    only against a text; ``prose`` is the one that speaks for it.
    """
    words, chars = F.greatest(F.col("n_words"), F.lit(1)), F.greatest(F.col("word_chars"), F.lit(1))
    length = F.col("word_chars") / words
    against = {
        "symbols": F.col("n_symbols") > 0.1 * words,
        "repetition": F.col("n_repeat_words") > 0.2 * words,
        "capitals": F.col("n_capitals") > 0.3 * chars,
        "repeated_lines": (F.col("n_dup_lines") >= 2) & (F.col("n_dup_lines") > 0.3 * F.col("n_lines")),
        "word_length": (length < 2.5) | (length > 12),
    }
    votes = {name: F.when(bad, -1).otherwise(0).cast("int") for name, bad in against.items()}
    votes["prose"] = F.when((F.col("n_words") >= 20) & length.between(3.5, 7), 1).otherwise(0).cast("int")
    return votes


def learn_weights(patterns: list[tuple[tuple[int, ...], int]], rounds: int = EM_ROUNDS) -> tuple[float, list[dict[int, float]]]:
    """Log-odds that a text is good: a base value, and what each vote of each rule adds.

    ``patterns`` holds each distinct tuple of votes with its number of texts.
    For every rule the share of good and of bad texts that get each vote (or
    none, vote 0) is estimated; a vote weighs as much as these shares differ.
    """
    size = len(patterns[0][0]) if patterns else 0
    good, rate = PRIOR_GOOD, [{-1: (MAX_MISFIRE, PRIOR_RATE), 1: (PRIOR_RATE, PRIOR_RATE)} for _ in range(size)]

    def weights() -> tuple[float, list[dict[int, float]]]:
        return math.log(good / (1 - good)), [
            {v: math.log(g / b) for v, (g, b) in r.items()}
            | {0: math.log((1 - r[-1][0] - r[1][0]) / (1 - r[-1][1] - r[1][1]))} for r in rate]

    for _ in range(rounds):
        base, added = weights()
        share = [(votes, n * p, n * (1 - p)) for votes, n in patterns for p in [posterior(base, added, votes)]]
        n_good = sum(x[1] for x in share) + PRIOR_WEIGHT * PRIOR_GOOD
        n_bad = sum(x[2] for x in share) + PRIOR_WEIGHT * (1 - PRIOR_GOOD)
        good = n_good / (n_good + n_bad)
        for r in range(size):
            for vote in (-1, 1):
                g = (sum(x[1] for x in share if x[0][r] == vote) + 0.01) / (n_good + 0.03)
                b = (sum(x[2] for x in share if x[0][r] == vote) + 0.01) / (n_bad + 0.03)
                rate[r][vote] = (min(g, MAX_MISFIRE), b) if vote == -1 else (g, b)
    return weights()


def posterior(base: float, added: list[dict[int, float]], votes: tuple[int, ...]) -> float:
    score = base + sum(a[v] for a, v in zip(added, votes))
    return 1 / (1 + math.exp(-max(-50.0, min(50.0, score))))


def judge(measured: DataFrame) -> DataFrame:
    """Add ``base_failed``, ``good_probability`` and ``kept`` to measured rows.

    ``measured`` is read twice, once to learn and once to judge, so it should be
    a stored table or cheap to compute.
    """
    votes = rules()
    patterns = measured.select(*[v.alias(k) for k, v in votes.items()]).groupBy(*votes).agg(
        F.count(F.lit(1)).alias("texts")).collect()
    base, added = learn_weights(sorted((tuple(r[k] for k in votes), r["texts"]) for r in patterns))
    score = F.lit(float(base))
    for vote, weight in zip(votes.values(), added):
        score = score + F.when(vote == 1, weight[1]).when(vote == -1, weight[-1]).otherwise(weight[0])
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return (measured.withColumn("base_failed", failed)
            .withColumn("good_probability", 1 / (1 + F.exp(-score)))
            .withColumn("kept", ~F.col("base_failed") & (F.col("good_probability") >= MIN_GOOD)))


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document."""
    measured = measure(read_table(spark, folder, "documents").select("doc_id", "text"))
    narrow = measured.select(F.col("row.doc_id").alias("doc_id"), *measured.columns[1:])
    return judge(stored(narrow, "quality-measures")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "good_probability")
