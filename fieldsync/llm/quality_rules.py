"""Quality rules: text statistics, two fixed checks, and a learned decision list.

Everything runs as Spark expressions. ``text_statistics`` derives the
statistics, ``learn_rules`` finds threshold conjunctions that mark poor text by
sequential covering, and ``verdict`` turns them into one ordered conditional
expression.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldsync.llm.common import SPACE_GAP, array_total, bind, gram_hashes, stored, words_of

WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
# Labelled rows that rules are learned from, at most; chosen by a hash of the id.
MAX_LABELLED = 10_000
CUT_POINTS = 24
MAX_RULES = 8
MAX_CONDITIONS = 3
# A rule rejects text, so it is kept only if it is nearly always right on rows it was not grown on.
MIN_PRECISION = 0.95
MIN_COVERED = 5

FEATURES = ("word_length", "symbols_per_word", "dup_line_share", "repeat_share",
            "capital_share", "distinct_share", "mark_share", "n_words")


@dataclass(frozen=True)
class Condition:
    """``feature <= cut`` or ``feature > cut``."""

    feature: str
    above: bool
    cut: float

    def column(self) -> Column:
        value = F.col(self.feature).cast("double")
        return value > F.lit(self.cut) if self.above else value <= F.lit(self.cut)


Rule = tuple[Condition, ...]


def _repeated_words(words: Column) -> Column:
    """Words inside five-word windows that the text holds twice or more."""
    def covered(grams: Column) -> Column:
        placed = F.sort_array(F.transform(grams, lambda g, i: F.struct(g.alias("g"), i.alias("i"))))

        def twice(rows: Column) -> Column:
            same = F.filter(rows, lambda r, i: F.coalesce(F.get(rows, i - 1)["g"] == r["g"], F.lit(False))
                            | F.coalesce(F.get(rows, i + 1)["g"] == r["g"], F.lit(False)))
            return bind(F.sort_array(F.transform(same, lambda r: r["i"])), lambda starts: array_total(
                F.transform(starts, lambda s, i: F.least(
                    F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - s, F.lit(WINDOW))).cast("long"))))

        return bind(placed, twice)

    return bind(F.transform(words, lambda w: F.xxhash64(w)), lambda hashes: bind(
        gram_hashes(hashes, WINDOW),
        lambda grams: F.when(F.size(F.array_distinct(grams)) == F.size(grams), F.lit(0).cast("long"))
        .otherwise(covered(grams))))


def _only(text: Column, chars: str) -> Column:
    """How many characters of ``text`` belong to the class."""
    return F.length(F.regexp_replace(text, f"[^{chars}]+", "")).cast("long")


def _duplicate_lines(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return bind(lines, lambda rows: (F.size(rows) - F.size(F.array_distinct(rows))).cast("long"))


def text_statistics(documents: DataFrame, *keep: str) -> DataFrame:
    """Statistics of every whole text, beside the columns named in ``keep``.

    A null or empty text has no words and zero in every statistic. Other input
    columns are left out, so none can clash with a statistic.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    counted = bind(words_of(text, SPACE_GAP), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.size(F.array_distinct(words)).cast("long").alias("n_distinct"),
        _repeated_words(words).alias("n_repeat_words")))
    base = documents.select(
        *keep, counted.alias("_counted"),
        F.length(F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")).cast("long").alias("word_chars"),
        _only(text, "#*$%&|<>").alias("n_symbols"),
        _duplicate_lines(text).alias("n_dup_lines"),
        _only(text, r"\p{Lu}").alias("_capitals"),
        _only(text, "!?:;").alias("_marks"),
        F.size(F.split(text, "\n")).alias("_lines"))
    words = F.greatest(F.col("n_words"), F.lit(1))
    chars = F.greatest(F.col("word_chars"), F.lit(1))
    return (base.select("*", "_counted.*").drop("_counted")
            .withColumns({
                "word_length": F.col("word_chars") / words,
                "symbols_per_word": F.col("n_symbols") / words,
                "dup_line_share": F.col("n_dup_lines") / F.col("_lines"),
                "repeat_share": F.col("n_repeat_words") / words,
                "capital_share": F.col("_capitals") / chars,
                "distinct_share": F.col("n_distinct") / words,
                "mark_share": F.col("_marks") / chars})
            .drop("_capitals", "_marks", "_lines", "n_distinct"))


def base_failed() -> Column:
    """Too few words, or too many of them in repeated windows."""
    return ((F.col("n_words") < MIN_WORDS)
            | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))


def labelled_statistics(documents: DataFrame, labels: DataFrame, limit: int = MAX_LABELLED) -> DataFrame:
    """Statistics of at most ``limit`` labelled documents, with ``poor`` 1 for quality 0."""
    chosen = (labels.where("doc_id is not null and quality is not null")
              .groupBy("doc_id").agg(F.min("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    return text_statistics(texts, "doc_id", "quality").withColumn(
        "poor", (F.col("quality") == 0).cast("int"))


def _best_condition(rows: DataFrame, cuts: dict[str, list[float]]) -> tuple[Condition, float] | None:
    """The threshold that separates poor rows best, by information gain over the rule so far."""
    if not any(cuts.values()):
        return None
    binned = F.explode(F.array(*[F.struct(
        F.lit(name).alias("feature"),
        sum([(F.col(name) > F.lit(c)).cast("int") for c in points], F.lit(0)).alias("bin"))
        for name, points in cuts.items() if points]))
    counts: dict[str, dict[int, tuple[int, int]]] = {}
    grouped = (rows.select("poor", binned.alias("b")).groupBy("b.feature", "b.bin")
               .agg(F.sum("poor").alias("p"), F.count("*").alias("n")))
    for r in grouped.collect():  # at most features x (cut points + 1) rows
        counts.setdefault(r["feature"], {})[r["bin"]] = (r["p"], r["n"])
    best, best_gain = None, 0.0
    for name, bins in sorted(counts.items()):
        p_all, n_all = (sum(v[k] for v in bins.values()) for k in (0, 1))
        if not p_all:
            return None
        before = math.log2(p_all / n_all)
        p = n = 0
        for i, cut in enumerate(cuts[name]):
            p, n = p + bins.get(i, (0, 0))[0], n + bins.get(i, (0, 0))[1]
            for above, pos, size in ((False, p, n), (True, p_all - p, n_all - n)):
                if pos >= MIN_COVERED and size < n_all:
                    gain = pos * (math.log2(pos / size) - before)
                    if gain > best_gain + 1e-9:
                        best, best_gain = Condition(name, above, cut), gain
    return (best, best_gain) if best else None


def _all_of(rule: Rule) -> Column:
    out = F.lit(True)
    for condition in rule:
        out = out & condition.column()
    return out


def _pruned(rows: DataFrame, rule: Rule) -> tuple[Rule, float]:
    """The prefix of the rule with the best precision on rows it was not grown on."""
    sums = []
    for k in range(1, len(rule) + 1):
        hit = _all_of(rule[:k])
        sums += [F.coalesce(F.sum(F.when(hit, F.col("poor"))), F.lit(0)).alias(f"p{k}"),
                 F.count(F.when(hit, 1)).alias(f"n{k}")]
    found = rows.agg(*sums).first()
    scored = [((found[f"p{k}"] + 1) / (found[f"n{k}"] + 1.05), -k) for k in range(1, len(rule) + 1)
              if found[f"n{k}"]]
    if not scored:
        return (), 0.0
    precision, k = max(scored)
    return rule[:-k], precision


def _between(values: list[float]) -> list[float]:
    """Cuts halfway between neighbouring values, away from the rows on either side."""
    return [(a + b) / 2 for a, b in zip(values, values[1:])]


def _cut_points(rows: DataFrame) -> dict[str, list[float]]:
    """Cuts for every statistic, between its percentiles.

    They are taken over all rows, over those where it is not zero, and over the poor of these. A statistic
    that is zero in nearly all rows has its cuts from the few others.
    """
    steps = [i / (CUT_POINTS + 1) for i in range(CUT_POINTS + 1)]
    groups = {"all": lambda f: F.lit(True), "some": lambda f: F.col(f) != 0,
              "poor": lambda f: (F.col(f) != 0) & (F.col("poor") == 1)}
    found = rows.agg(*[F.percentile_approx(F.when(group(f), F.col(f)), steps, 10_000).alias(f"{f}_{name}")
                       for f in FEATURES for name, group in groups.items()]).first()
    return {f: _between(sorted({v for name in groups for v in found[f"{f}_{name}"] or []})) for f in FEATURES}


def learn_rules(statistics: DataFrame) -> list[Rule]:
    """Ordered rejection rules from labelled statistics (columns of FEATURES and ``poor``).

    Two thirds of the rows grow a rule by one threshold after another; the rest
    prune it. Rows that an accepted rule covers leave before the next one is
    grown, with cut points from the rows left. No labelled rows, or none that are poor, give no rules.
    """
    # Stored before the checks filter it: a filter on statistics would run on every document, not on the sample.
    rows = stored(statistics.select(
        "poor", *[F.col(f).cast("double").alias(f) for f in FEATURES], base_failed().alias("failed"),
        (F.pmod(F.xxhash64("doc_id"), F.lit(3)) < 2).alias("grow")), "labelled-statistics").where("not failed")
    rules: list[Rule] = []
    left = rows
    while len(rules) < MAX_RULES:
        rule: Rule = ()
        cuts = _cut_points(left.where("grow"))
        while len(rule) < MAX_CONDITIONS:
            step = _best_condition(left.where(F.col("grow") & _all_of(rule)), cuts)
            if step is None:
                break
            rule += (step[0],)
        if not rule:
            break
        rule, precision = _pruned(left.where(~F.col("grow")), rule)
        if precision < MIN_PRECISION:
            break
        rules.append(rule)
        left = left.where(~_all_of(rule))
    return rules


def verdict(rules: list[Rule]) -> Column:
    """True for text to keep: false where the fixed checks fail or the first matching rule rejects."""
    out = F.when(base_failed(), F.lit(False))
    for rule in rules:
        out = out.when(_all_of(rule), F.lit(False))
    return out.otherwise(F.lit(True))


def judge_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Base statistics and the verdict for every document.

    One row per input row; repeated rows repeat. A null or empty text fails the
    base checks. Documents without an id are judged too.
    """
    rules = learn_rules(labelled_statistics(documents, labels))
    return text_statistics(documents, "doc_id").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed().alias("base_failed"), verdict(rules).alias("kept"))


def keep_good(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass, with their own columns unchanged."""
    rules = learn_rules(labelled_statistics(documents, labels))
    row = F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("_row")
    judged = text_statistics(documents.select(row, "text"), "_row")
    return judged.where(verdict(rules)).select("_row.*")
