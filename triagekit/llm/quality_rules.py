"""Quality rules kept as a ledger: every rule is judged once per document, policies are applied later.

The ledger holds one row per document with its measurements and ``failed_rules``, a bit mask with
one bit per rule. A policy is a set of rules under a version name; applying it, or asking what a
rule contributes to it, is bitwise arithmetic on the stored mask and never reads the texts again.

Everything is built from Spark SQL functions. Words are maximal runs of characters other than
space, tab, line feed, vertical tab, form feed and carriage return.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "[#*$%&|<>]"
WINDOW_WORDS = 5

#: Rule name to the SQL condition under which a document fails it, in bit order. Append only:
#: the bits of stored ledgers keep their meaning.
RULES = {
    "too_few_words": "n_words < 10",
    "repeated_windows": "100 * n_repeat_words > 20 * n_words",
    "symbol_heavy": "10 * n_symbols > n_words",
    "exclamation_heavy": "10 * n_exclamations > n_words",
    "shouting": "10 * n_capitals > 4 * word_chars",
    "repeated_lines": "10 * n_dup_lines > 4 * n_lines",
    # Vocabulary grows about as the square root of a long text, so both bounds hold at every length.
    "few_different_words": "4 * n_distinct_words < n_words AND n_distinct_words * n_distinct_words < 40 * n_words",
}

#: Versioned policies. ``base`` is the part that any later version contains.
POLICIES = {
    "base": ("too_few_words", "repeated_windows"),
    "v1": ("too_few_words", "repeated_windows", "symbol_heavy", "shouting"),
    "v2": tuple(RULES),
}
CURRENT_POLICY = "v2"

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words",
            "n_exclamations", "n_capitals", "n_distinct_words")


def policy_mask(policy: str) -> int:
    """The bits of a policy's rules."""
    return sum(1 << list(RULES).index(rule) for rule in POLICIES[policy])


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """One row per document: ``row`` (the document as it came) and the measurements.

    A null text counts as empty and measures 0 everywhere. Repeated words are those inside a
    window of five words that occurs at least twice in the same text; windows are told apart by
    64-bit hashes. Only texts with a repeat pay for finding where it is.
    """
    content = F.coalesce(F.col("row").getField(text), F.lit(""))
    out = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    out = out.select(
        "row",
        F.array_remove(F.split(content, "[\\x20\\x09-\\x0D]+"), "").alias("words"),
        F.filter(F.split(content, "\n"),
                 lambda line: F.length(F.btrim(line, F.lit(SPACES))) > 0).alias("lines"),
        F.regexp_count(content, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.regexp_count(content, F.lit("!")).cast("long").alias("n_exclamations"),
        F.length(F.regexp_replace(content, "[^\\p{Lu}]+", "")).cast("long").alias("n_capitals"))
    kept = ["row", "n_symbols", "n_exclamations", "n_capitals"]
    out = out.select(
        *kept,
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    kept += ["n_words", "word_chars", "n_lines", "n_dup_lines"]
    hashes, pairs, windows = F.col("hashes"), F.col("pairs"), F.col("windows")
    out = out.select(
        *kept, "hashes", F.size(F.array_distinct(hashes)).cast("long").alias("n_distinct_words"),
        F.slice(F.transform(hashes, lambda h, i: F.xxhash64(h, F.get(hashes, i + 1))),
                1, F.greatest(F.size(hashes) - 1, F.lit(0))).alias("pairs"))
    kept += ["n_distinct_words"]
    out = out.select(*kept, F.transform(
        F.slice(pairs, 1, F.greatest(F.size(hashes) - WINDOW_WORDS + 1, F.lit(0))),
        lambda pair, i: F.xxhash64(pair, F.get(pairs, i + 2), F.get(hashes, i + 4))).alias("windows"))
    placed = F.when(F.size(F.array_distinct(windows)) < F.size(windows), F.sort_array(F.transform(
        windows, lambda w, i: F.struct(w.alias("window"), i.alias("start")))))
    out = out.select(*kept, placed.alias("placed"))
    placed = F.col("placed")
    same = lambda x, i: F.coalesce(F.get(placed, i)["window"] == x["window"], F.lit(False))
    starts = F.sort_array(F.transform(
        F.filter(placed, lambda x, i: same(x, i - 1) | same(x, i + 1)), lambda x: x["start"]))
    covered = F.aggregate(
        starts,
        F.struct(F.lit(0).alias("covered"), F.lit(-WINDOW_WORDS).alias("last")),
        lambda a, start: F.struct(
            (a["covered"] + F.least(F.lit(WINDOW_WORDS), start - a["last"])).alias("covered"),
            start.alias("last")),
        lambda a: a["covered"])
    return out.select(*kept, F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words")).select(
        "row", *MEASURES)


def rule_ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """``row``, the measurements and ``failed_rules``: the bits of all rules the document fails."""
    bits = [F.when(F.expr(condition), F.lit(1 << bit)).otherwise(F.lit(0)).cast("long")
            for bit, condition in enumerate(RULES.values())]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return measure(docs, text).withColumn("failed_rules", failed)


def passes(policy: str = CURRENT_POLICY) -> Column:
    """Whether a ledger row fails none of the policy's rules."""
    return F.col("failed_rules").bitwiseAND(F.lit(policy_mask(policy)).cast("long")) == 0


def keep_good_documents(docs: DataFrame, text: str = "text", policy: str = CURRENT_POLICY) -> DataFrame:
    """The documents that pass the policy, with the columns they came with."""
    # Without the row number, Spark would move the filter below the measurements and repeat them in it.
    failed = F.when(F.monotonically_increasing_id() >= 0, F.col("failed_rules")).alias("failed_rules")
    return rule_ledger(docs, text).select("row", failed).where(passes(policy)).select("row.*")


def policy_ablation(ledger: DataFrame, policy: str = CURRENT_POLICY) -> DataFrame:
    """What each rule of a policy does, from the stored bits alone.

    One row per rule: documents that fail it, documents that only this rule rejects, and documents
    the policy would keep without it. An empty ledger gives zeros.
    """
    mask = policy_mask(policy)
    failed = F.col("failed_rules").bitwiseAND(F.lit(mask).cast("long"))
    names = [name for name in RULES if name in POLICIES[policy]]
    bit = {name: 1 << list(RULES).index(name) for name in names}
    counts = ledger.agg(
        F.count_if(failed == 0).alias("kept"),
        *[F.count_if(failed.bitwiseAND(F.lit(bit[n]).cast("long")) != 0).alias(f"failed_{n}") for n in names],
        *[F.count_if(failed == bit[n]).alias(f"only_{n}") for n in names])
    return counts.select(F.inline(F.array(*[F.struct(
        F.lit(policy).alias("policy"), F.lit(n).alias("rule"), F.col(f"failed_{n}").alias("failed"),
        F.col(f"only_{n}").alias("failed_only_this"),
        (F.col("kept") + F.col(f"only_{n}")).alias("kept_without")) for n in names])))
