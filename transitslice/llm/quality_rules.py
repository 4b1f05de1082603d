"""Quality rules whose cutoffs come with a proven bound on false rejections.

Texts are measured with built-in SQL functions only. A fixed base rule drops
fragments and looping texts. Beyond it, every rule of :data:`RULES` tightens in
steps. For every stratum (by default a language) the labelled good documents
tell how many each step would wrongly reject; an exact binomial test certifies
a step when a true rate above the allowed one would hardly show so few. The
steps of a rule are tested from lenient to strict and testing stops at the
first that fails (fixed-sequence testing); the error level is shared out among
all rules and strata (Bonferroni), and so is the allowed rate among the rules.
So with probability ``1 - error`` no stratum loses more than the share
``max_false_rejection`` of its good documents to the certified cutoffs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .shared import BROADCAST_ROWS, stored, table

SPACES = r"[\x20\x09-\x0D]+"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

# Measure, and its cutoff at the most lenient and at the strictest step: a text above it is rejected.
RULES = {
    "symbol_share": (0.60, 0.02),
    "capital_share": (0.98, 0.25),
    "dup_line_share": (0.90, 0.10),
}
STEPS = 12
MAX_FALSE_REJECTION = 0.03
ERROR = 0.05


def bound_to(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` refers to it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def repeated_words(words: Column) -> Column:
    """Number of words inside a window of five words that occurs twice or more in the text."""
    def positions(keys: Column) -> Column:
        pairs = F.sort_array(F.transform(keys, lambda k, i: F.struct(k.alias("k"), i.alias("i"))))
        twice = bound_to(pairs, lambda s: F.transform(s, lambda x, j: F.when(
            F.coalesce(F.get(s, j - 1)["k"] == x["k"], F.lit(False))
            | F.coalesce(F.get(s, j + 1)["k"] == x["k"], F.lit(False)), x["i"])))
        return F.sort_array(F.array_compact(twice))

    def covered(starts: Column) -> Column:
        return F.aggregate(
            starts, F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).cast("long").alias("n")),
            lambda a, p: F.struct(p.alias("last"), (a["n"] + F.least(F.lit(WINDOW), p - a["last"])).alias("n")),
            lambda a: a["n"])

    windows = bound_to(words, lambda w: F.transform(
        F.slice(w, F.lit(1), F.greatest(F.size(w) - (WINDOW - 1), F.lit(0))),
        lambda x, i: F.xxhash64(x, *[F.get(w, i + k) for k in range(1, WINDOW)])))
    return bound_to(windows, lambda keys: F.when(
        F.size(F.array_distinct(keys)) < F.size(keys), covered(positions(keys))).otherwise(F.lit(0).cast("long")))


def text_measures(text: Column) -> Column:
    """Struct of counts and shares of a text; a null text has no words."""
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, SPACES), "")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    counts = F.struct(
        bound_to(words, lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            repeated_words(w).alias("n_repeat_words"))).alias("w"),
        bound_to(lines, lambda x: F.struct(
            F.size(x).cast("long").alias("n_lines"),
            (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))).alias("l"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
    )
    return bound_to(counts, lambda c: F.struct(
        c["w"]["n_words"].alias("n_words"), c["w"]["word_chars"].alias("word_chars"),
        c["n_symbols"].alias("n_symbols"), c["l"]["n_dup_lines"].alias("n_dup_lines"),
        c["w"]["n_repeat_words"].alias("n_repeat_words"),
        share(c["n_symbols"], c["w"]["word_chars"]).alias("symbol_share"),
        share(c["n_capitals"], c["w"]["word_chars"]).alias("capital_share"),
        share(c["l"]["n_dup_lines"], c["l"]["n_lines"]).alias("dup_line_share"),
        ((c["w"]["n_words"] < MIN_WORDS)
         | (100 * c["w"]["n_repeat_words"] > MAX_REPEATED_PERCENT * c["w"]["n_words"])).alias("base_failed"),
    ))


def share(part: Column, whole: Column) -> Column:
    return F.coalesce(part / F.nullif(whole, F.lit(0)), F.lit(0.0))


def rejecting_step(rule: str, value: Column) -> Column:
    """First step (1 is the most lenient) at which the rule rejects a value; one past the last if none does."""
    grid = F.array(*[F.lit(cutoff(*RULES[rule], step)) for step in range(1, STEPS + 1)])
    # cutoffs fall from step to step, so the first below the value is one past those at or above it
    return F.size(F.filter(grid, lambda c: value <= c)) + 1


def cutoff(lenient: float, strict: float, step: int) -> float:
    """Cutoff of a rule at a step: steps are spaced evenly on a logarithmic scale."""
    return lenient * (strict / lenient) ** ((step - 1) / (STEPS - 1))


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """Exact P(X <= k) for X ~ Binomial(n, p), summed in logarithms; meant for k below n * p."""
    odds = F.lit(p / (1 - p))
    start = n * F.log1p(F.lit(-p))

    def add(a: Column, j: Column) -> Column:
        term = a["term"] + F.log((n - j + 1) / j * odds)
        top = F.greatest(a["total"], term)
        return F.struct(term.alias("term"),
                        (top + F.log1p(F.exp(F.least(a["total"], term) - top))).alias("total"))

    terms = F.when(k > 0, F.sequence(F.lit(1).cast("long"), k)).otherwise(F.array().cast("array<bigint>"))
    return F.aggregate(terms, F.struct(start.alias("term"), start.alias("total")), add, lambda a: F.exp(a["total"]))


def certified_steps(good: DataFrame, max_false_rejection: float = MAX_FALSE_REJECTION, error: float = ERROR) -> DataFrame:
    """Strictest certified step of every rule and stratum: columns stratum, n_good, one per rule (0: none).

    ``good`` holds one row per labelled good document that passes the base
    rule: its stratum and, under the name of each rule, the first step that
    rejects it.
    """
    lost = {(rule, s): f"{rule}_{s}" for rule in RULES for s in range(1, STEPS + 1)}
    counts = good.groupBy("stratum").agg(
        F.count("*").alias("n_good"), *[F.count_if(F.col(rule) <= s).alias(name) for (rule, s), name in lost.items()])
    strata = counts.agg(F.count("*").alias("strata"))
    tests = counts.crossJoin(F.broadcast(strata))  # one row: the number of strata to correct for
    rate = max_false_rejection / len(RULES)

    def strictest(rule: str) -> Column:
        passed = F.array(*[
            F.when(F.col(lost[rule, s]) < F.col("n_good") * rate,
                   binomial_tail(F.col(lost[rule, s]), F.col("n_good"), rate) <= error / len(RULES) / F.col("strata"))
            .otherwise(False) for s in range(1, STEPS + 1)])
        failed_at = F.array_position(passed, F.lit(False))
        return F.when(failed_at == 0, STEPS).otherwise(failed_at - 1).cast("int").alias(rule)

    return tests.select("stratum", "n_good", *[strictest(rule) for rule in RULES])


def apply_quality_rules(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        stratum_col: str = "lang", label_col: str = "quality", keep_text: bool = True,
                        max_false_rejection: float = MAX_FALSE_REJECTION, error: float = ERROR) -> DataFrame:
    """Every row with a struct ``quality_rules``: the measures, ``base_failed`` and ``kept``.

    A column of that name is replaced; all others stay, except the text when
    ``keep_text`` is false. Null strata form a stratum of their own. A stratum
    with too few good documents to certify anything only has the base rule.
    """
    into = "quality_rules"
    measured = docs.withColumn(into, text_measures(F.col(text_col)))
    measured = stored(measured if keep_text else measured.drop(text_col), "quality-measures")
    stratum = F.coalesce(F.col(stratum_col).cast("string"), F.lit(""))
    marked = labels.where(F.col(label_col) == 1).select(F.col(id_col).alias("good_id")).distinct()
    good = (
        measured.where(~F.col(f"{into}.base_failed"))
        .select(F.col(id_col).alias("good_id"), stratum.alias("stratum"),
                *[rejecting_step(rule, F.col(f"{into}.{rule}")).alias(rule) for rule in RULES])
        .join(marked, "good_id", "left_semi")
    )
    steps = stored(certified_steps(good, max_false_rejection, error), "quality-steps").select(
        F.col("stratum").alias("_stratum"), F.struct(*RULES).alias("_steps"))
    if steps.count() <= BROADCAST_ROWS:
        steps = F.broadcast(steps)
    passed = F.lit(True)
    for rule in RULES:
        passed &= rejecting_step(rule, measured[into][rule]) > F.coalesce(steps["_steps"][rule], F.lit(0))
    judged = measured[into].withField("kept", ~measured[into]["base_failed"] & passed).alias(into)
    own = F.coalesce(measured[stratum_col].cast("string"), F.lit(""))
    # columns are taken from their table, as the documents may have any names
    return measured.join(steps, own == steps["_stratum"], "left").select(
        *[judged if c == into else measured[f"`{c}`"] for c in measured.columns])


def document_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measures of every document and whether the quality rules keep it."""
    judged = apply_quality_rules(table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels"), keep_text=False)
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select("doc_id", *[F.col(f"quality_rules.{x}").alias(x) for x in names])
