"""Quality filtering by weak supervision.

Simple rules about a text each vote good or bad, or abstain. None is reliable alone, and demanding
that all agree throws away good texts. Expectation maximisation estimates each rule's accuracy from how
the rules agree over the whole corpus, without labels, and a text is kept if it is probably good given
its votes and these accuracies.

Everything is built from Spark's own expressions. What comes back to the driver is a count per
combination of votes, of which there are three to the power of the number of rules at most.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotlog.llm.frames import materialised, once

SPACE = r"[\x20\x09-\x0D]"
SYMBOLS = "#*$%&|<>"


@dataclass(frozen=True)
class Rule:
    """A measure that speaks against a text from ``bad`` on and for it from ``good`` on, if given.

    The measure falls towards ``bad`` where ``falling`` is set. Everywhere else the rule abstains.
    """

    name: str
    measure: str
    bad: float
    good: float | None = None
    falling: bool = False

    def vote(self) -> Column:
        value = F.expr(self.measure)
        against = value <= self.bad if self.falling else value >= self.bad
        if self.good is None:
            return F.when(against, -1).otherwise(0)
        return F.when(against, -1).when(value >= self.good if self.falling else value <= self.good, 1).otherwise(0)


RULES = (
    Rule("length", "n_words", bad=20, good=100, falling=True),
    Rule("long_words", "word_chars / greatest(n_words, 1)", bad=12),
    Rule("short_words", "word_chars / greatest(n_words, 1)", bad=2.5, falling=True),
    Rule("symbols", "n_symbols / greatest(n_words, 1)", bad=0.15),
    Rule("repeated_lines", "n_dup_lines / greatest(n_lines, 1)", bad=0.5),
    Rule("repeated_words", "n_repeat_words / greatest(n_words, 1)", bad=0.4),
)
# How often a rule is first taken to vote against, abstain and vote for, on bad and on good texts. These
# rates also count as evidence, as if seen on this share of the corpus, which keeps the two kinds apart.
FIRST_RATES = ((0.5, 0.3, 0.2), (0.01, 0.49, 0.5))
FIRST_SHARE = 0.2
# Rules are written to spare good texts. Without this bound on their false alarms, a common fault that
# only one rule sees would pass for a trait of good texts.
MOST_FALSE_ALARMS = 0.02


def _repeat_words(windows: str, size: int) -> Column:
    """Words that lie in a window occurring more than once, from the hashes of all windows."""
    placed = F.array_sort(F.transform(windows, lambda rank, at: F.struct(rank.alias("rank"), at.alias("at"))))

    def is_repeated(places: Column, at: Column) -> Column:
        rank = F.get(places, at)["rank"]
        return rank.eqNullSafe(F.get(places, at - 1)["rank"]) | rank.eqNullSafe(F.get(places, at + 1)["rank"])

    repeated = once(placed, lambda p: F.transform(F.filter(p, lambda one, at: is_repeated(p, at)), lambda one: one["at"]))
    count = F.aggregate(
        F.sort_array(repeated),
        F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0).alias("end")),
        lambda so_far, at: F.struct(
            (so_far["n"] + at + size - F.greatest(at, so_far["end"])).alias("n"), (at + size).alias("end")
        ),
        lambda done: done["n"],
    )
    return F.when(F.size(F.array_distinct(windows)) < F.size(windows), count).otherwise(F.lit(0).cast("bigint"))


def text_measures(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = 3) -> DataFrame:
    """Per document: ``n_words``, ``word_chars``, ``n_symbols``, ``n_lines``, ``n_dup_lines``, ``n_repeat_words``.

    Words are runs of anything but ASCII white space; a null text has none. ``n_lines`` counts lines with
    a word, ``n_dup_lines`` those equal to an earlier one, and ``n_repeat_words`` the words that lie in a
    run of ``window`` words found at least twice in the text.
    """
    blank = " \t\n\x0b\x0c\r"
    plain = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(doc_id).alias("doc_id"), plain.alias("text"))
    trimmed = F.btrim("text", F.lit(blank))
    bare = F.col("text")
    for symbol in SYMBOLS:
        bare = F.replace(bare, F.lit(symbol), F.lit(""))
    rows = rows.select(
        "doc_id",
        F.when(trimmed != "", F.split(trimmed, SPACE + "+")).otherwise(F.array().cast("array<string>")).alias("words"),
        F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(blank)) != "").alias("lines"),
        (F.octet_length("text") - F.octet_length(bare)).cast("long").alias("n_symbols"),
    )
    last = F.size("words") - window
    ranks = F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*(F.get("words", i + n) for n in range(window))))
    rows = rows.withColumn("windows", F.when(last >= 0, ranks).otherwise(F.array().cast("array<bigint>")))
    return rows.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        "n_symbols",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeat_words("windows", window).alias("n_repeat_words"),
    )


def estimate_rates(votes: list[tuple[tuple[int, ...], int]], good: float, rounds: int = 100) -> list[list[list[float]]]:
    """Per rule, how often it votes -1, 0 and 1 on bad and on good texts, ``good`` being the share of these.

    ``votes`` counts each combination of votes.
    """
    total = sum(n for _, n in votes)
    rates = [[list(kind) for kind in FIRST_RATES] for _ in (votes[0][0] if votes else ())]
    for _ in range(rounds if total else 0):
        seen = [[[FIRST_SHARE * total * rate for rate in kind] for kind in FIRST_RATES] for _ in rates]
        for vote, n in votes:
            chance = 1 / (1 + math.exp(-_odds(good) - sum(_weight(rate, v) for rate, v in zip(rates, vote))))
            for counts, v in zip(seen, vote):
                counts[0][v + 1] += n * (1 - chance)
                counts[1][v + 1] += n * chance
        rates = [[[c / sum(kind) for c in kind] for kind in counts] for counts in seen]
        for _, on_good in rates:
            excess = max(on_good[0] - MOST_FALSE_ALARMS, 0)
            on_good[0] -= excess
            on_good[1] += excess
    return rates


def _odds(chance: float) -> float:
    return math.log(chance / (1 - chance))


def _weight(rate: list[list[float]], vote: int) -> float:
    """How much a rule's vote speaks for a text; an abstention says nothing."""
    return 0.0 if vote == 0 else math.log(rate[1][vote + 1] / rate[0][vote + 1])


def quality_verdicts(measures: DataFrame, rules: tuple[Rule, ...] = RULES, good: float = 0.8, threshold: float = 0.5) -> DataFrame:
    """``measures`` with ``quality``, the probability that a text is good, and ``kept``, if it reaches ``threshold``.

    ``good`` is the share of good texts to expect before any vote. The measures are computed once and kept in the checkpoint folder, as all of them are needed before
    the first verdict. Columns of these names in ``measures`` give way.
    """
    measures = materialised(measures.drop("quality", "kept"))
    votes = measures.groupBy(*(rule.vote().alias(f"vote_{i}") for i, rule in enumerate(rules))).count().collect()
    rates = estimate_rates([(tuple(row[:-1]), row[-1]) for row in votes], good)
    odds = F.lit(_odds(good))
    for rule, rate in zip(rules, rates):
        vote = rule.vote()
        odds = odds + F.when(vote < 0, _weight(rate, -1)).when(vote > 0, _weight(rate, 1)).otherwise(0.0)
    return measures.withColumn("quality", 1 / (1 + F.exp(-odds))).withColumn("kept", F.col("quality") >= threshold)
