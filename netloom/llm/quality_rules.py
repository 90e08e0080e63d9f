"""Quality rules whose cutoffs carry a guarantee.

Each rule rejects documents whose share of some flaw (symbols, capitals,
repeated words, repeated lines) is over a cutoff.  Cutoffs are not set by hand:
in each stratum (a language), labelled good documents show how many of them a
cutoff would reject, and the strictest cutoff is taken for which an exact
binomial test proves that it wrongly rejects at most a given share.  Languages
with too few labels to prove anything alone, and texts without a language, are
pooled into one stratum.

The tests are corrected for their number.  The allowed share of wrong
rejections is divided among the rules, so their union keeps the limit.  The
allowed probability of any error is divided among all rules and strata.
Within one rule, cutoffs are tried from the most lenient on and the search
ends at the first that fails, which needs no further correction.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netloom.llm.tables import column, id_and_text, read_table, set_aside, with_text_columns
from netloom.sources.store import stored

STATISTICS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
              "n_lines long, n_capitals long")
SYMBOLS = b"#*$%&|<>"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SPACES = b" \t\n\r\x0b\x0c"

#: Each rule's share: one count over another.
RULES = {
    "symbols": ("n_symbols", "n_words"),
    "capitals": ("n_capitals", "word_chars"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
}
#: Cutoffs tried, most lenient first.
CUTOFFS = (2.0, 1.5, 1.0, 0.9, 0.8, 0.7, 0.6, 0.5, 0.45, 0.4, 0.35, 0.3, 0.25, 0.2, 0.15, 0.1)
#: At most this share of a stratum's good documents may be rejected ...
FALSE_REJECTIONS = 0.04
#: ... but for this probability that any of the cutoffs breaks its limit.
ERROR = 0.05


def repeated_words(words: list[bytes]) -> int:
    """Words in three-word windows that occur twice or more in ``words``."""
    windows = list(zip(words, words[1:], words[2:]))
    once, twice = set(), set()
    if len(set(windows)) == len(windows):
        return 0
    for w in windows:
        (twice if w in once else once).add(w)
    total = end = 0
    for i, w in enumerate(windows):
        if w in twice:
            total += i + 3 - max(i, end)
            end = i + 3
    return total


def statistics_of(text: str) -> tuple[int, ...]:
    data = text.encode()
    words, lines = data.split(), [x for x in data.split(b"\n") if x.strip()]
    return (len(words), len(text) - sum(map(data.count, (SPACES[i:i + 1] for i in range(6)))),
            len(data) - len(data.translate(None, SYMBOLS)), len(lines) - len(set(lines)), repeated_words(words),
            len(lines), len(data) - len(data.translate(None, CAPITALS)))


def text_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with the counts that the rules use, over each whole ``text``.

    Words are runs of characters other than ASCII white space.  Lines count if
    they have a word; a line is repeated if it equals an earlier one.  A null
    or empty text has zeros.
    """
    return with_text_columns(docs, STATISTICS, lambda: lambda texts: list(zip(*map(statistics_of, texts))))


def at_most(n: int, rejected: int, share: float) -> float:
    """Probability of ``rejected`` or fewer hits in ``n`` draws that each hit with ``share``."""
    if rejected >= n * share:
        return 1.0
    term = math.exp(math.lgamma(n + 1) - math.lgamma(rejected + 1) - math.lgamma(n - rejected + 1)
                    + rejected * math.log(share) + (n - rejected) * math.log1p(-share))
    total = term
    for k in range(rejected, 0, -1):
        term *= k * (1 - share) / ((n - k + 1) * share)
        total += term
        if term < total * 1e-16:
            break
    return total


def _share(rule: str):
    part, whole = RULES[rule]
    return F.col(part) / F.greatest(F.col(whole), F.lit(1))


def own_strata(sizes: dict[str | None, int], provable: Callable[[int, int], bool]) -> tuple[list[str], bool]:
    """The strata that get cutoffs of their own, and whether the others together get some.

    ``sizes`` has the good documents of each stratum, and ``provable(n, k)``
    tells if ``n`` of them can prove a cutoff when ``k`` strata are tested.  The
    smallest strata are pooled, as many as it takes for the pool to prove some
    too.  Where only all strata together could, the largest stay alone, and
    nothing is proven for the others.
    """
    named = sorted((s for s in sizes if s is not None), key=lambda s: (-sizes[s], s))
    alone: list[str] = []
    for k in range(len(named), -1, -1):
        own, pooled = named[:k], [n for s, n in sizes.items() if s not in named[:k]]
        if pooled and provable(sum(pooled), k + 1) and all(provable(sizes[s], k + 1) for s in own):
            return (own, True) if own or not alone else (alone, False)
        if own and all(provable(sizes[s], k) for s in own):
            if not pooled:
                return own, False
            alone = alone or own
    return alone, False


def learn_cutoffs(statistics: DataFrame, labels: DataFrame, stratum: str = "lang",
                  false_rejections: float = FALSE_REJECTIONS, error: float = ERROR) -> dict[str | None, dict[str, float]]:
    """The strictest proven cutoff of each rule in each stratum; under ``None``, those of all strata that aren't named.

    ``labels`` has ``doc_id`` and ``quality`` (1: good); every labelled good
    document counts, once.  A stratum should be a column of few values.  Without
    an entry for ``None``, there were too few good documents to prove anything
    for the strata that aren't named, so nothing there is rejected.
    """
    good = labels.filter(F.col("quality") == 1).select("doc_id", F.lit(True).alias("_good")).distinct()
    counts = [F.count(F.when(F.col("_good") & (_share(r) > c), 1)).alias(f"{r}_{i}") for r in RULES for i, c in enumerate(CUTOFFS)]
    limit = false_rejections / len(RULES)
    found = {row["stratum"]: row.asDict() for row in statistics.join(good, "doc_id", "left")
             .groupBy(column(stratum).alias("stratum")).agg(F.count("_good").alias("n"), *counts).collect()}
    # None rejected is the strongest evidence there is.
    own, pool = own_strata({s: row["n"] for s, row in found.items()},
                           lambda n, k: at_most(n, 0, limit) <= error / (len(RULES) * k))
    strata = {s: found.pop(s) for s in own}
    if pool:
        strata[None] = {c: sum(row[c] for row in found.values()) for c in next(iter(found.values())) if c != "stratum"}
    cutoffs: dict[str | None, dict[str, float]] = {s: {} for s in strata}
    for s, row in strata.items():
        for rule in RULES:
            for i, cutoff in enumerate(CUTOFFS):
                if at_most(row["n"], row[f"{rule}_{i}"], limit) > error / (len(RULES) * len(strata)):
                    break
                cutoffs[s][rule] = cutoff
    return cutoffs


def apply_cutoffs(statistics: DataFrame, cutoffs: dict[str | None, dict[str, float]], stratum: str = "lang") -> DataFrame:
    """``statistics`` with ``base_failed`` and ``kept``.

    ``base_failed`` marks texts under 50 words, or with over half of their
    words in repeated windows.  ``kept`` is false for those, and for documents
    over a cutoff of their stratum.
    """
    rejected = F.lit(False)
    named = F.coalesce(column(stratum).isin([s for s in cutoffs if s is not None]), F.lit(False))
    for value, own in cutoffs.items():
        for rule, cutoff in own.items():
            own_rows = ~named if value is None else column(stratum).eqNullSafe(F.lit(value))
            rejected |= own_rows & (_share(rule) > cutoff)
    return (statistics
            .withColumn("base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))
            .withColumn("kept", ~F.col("base_failed") & ~rejected))


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of every document."""
    docs = id_and_text(read_table(spark, folder, "documents"), "lang")
    statistics = stored(text_statistics(docs).drop("text"), "text-statistics")
    cutoffs = learn_cutoffs(statistics, read_table(spark, folder, "labels"))
    return apply_cutoffs(statistics, cutoffs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "n_lines", "n_capitals")


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass the rules, with their columns as they were.

    Cutoffs are learned from those of ``docs`` that ``labels`` marks as good.
    """
    statistics = stored(text_statistics(id_and_text(docs, "lang")).drop("text"), "text-statistics")
    rows, own = set_aside(docs, "text", "lang")
    return apply_cutoffs(text_statistics(rows), learn_cutoffs(statistics, labels)).filter("kept").select(*own)
