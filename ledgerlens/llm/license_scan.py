"""Licence mentions in whole texts, by ordered signature rules, in built-in functions only.

A text is reduced to its words, parted by single spaces.  Only texts that
pass a cheap gate meet the rules, and of those only the rules whose keyword
they contain.  Every match is an interval of words.  An interval inside
another one of the same or a surer tier is suppressed, so "Apache License,
Version 2.0" is one mention of one licence; base phrases always count.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.license_rules import BETWEEN_WORDS, FORMS, GATES, NOT_A_WORD, Rule, rules

WORD = f"[^{BETWEEN_WORDS}]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _spaces(text: str) -> str:
    return f"length({text}) - length(replace({text}, ' ', ''))"


def _table(rules: list[Rule]) -> Column:
    """The rules as one constant array; as SQL text it takes one call to build."""
    return F.expr("array(" + ", ".join(
        f"named_struct('label', '{r.label}', 'pattern', r'(?<= ){r.pattern}(?= )', 'keyword', ' {r.keyword}',"
        f" 'tier', {r.tier}, 'sureness', {r.sureness}D, 'base', {r.base})" for r in rules
    ) + ")")


def _may_mention(text: Column) -> Column:
    small = F.lower(text)
    tests = [F.contains(small, F.lit(t)) if p is None else F.contains(small, F.lit(t)) & text.rlike(p) for t, p in GATES]
    return functools.reduce(lambda a, b: a | b, tests)


def licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs`` with its licence mentions.

    ``doc_id, n_words, n_base`` (places of base phrases), ``first_word,
    last_word`` (least and greatest start of a base phrase, in words from 0),
    ``base_labels, labels`` (distinct, sorted, joined by commas), ``score``
    (sureness of the surest mention, 0 without one) and ``mentions`` (label,
    first and last word of every mention that was not suppressed).  A null
    text counts as empty.  Repeated rows and null ids stay as they are, an
    empty table gives an empty result, and other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    spaced = F.regexp_replace(F.concat(F.lit(" "), "text", F.lit(" ")), NOT_A_WORD, " ")
    gated = rows.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", F.regexp_count("text", F.lit(WORD)).cast("long").alias("n_words"),
        F.when(_may_mention(F.col("text")), F.translate(spaced, UPPER, LOWER)).alias("words"),
    )
    # The first rule is always tried, so every row goes on.
    tried = gated.select(
        "row", "doc_id", "n_words", "words",
        F.posexplode_outer(F.when(F.col("words").isNotNull(), _table(rules()))).alias("rule_no", "rule"),
    ).where("words IS NULL OR rule_no = 0 OR contains(words, rule.keyword)")
    # The text between matches and the matches themselves, as numbers of spaces, give every match its words.
    places = tried.select(
        "row", "doc_id", "n_words", "rule_no", "rule.label", "rule.tier", "rule.sureness", "rule.base",
        F.expr(f"transform(split(words, rule.pattern, -1), x -> {_spaces('x')})").alias("gaps"),
        F.expr(f"transform(regexp_extract_all(words, rule.pattern, 0), x -> {_spaces('x')})").alias("inside"),
    ).withColumn("gap", F.expr("slice(gaps, 1, size(inside))")).selectExpr(
        "*", "posexplode_outer(arrays_zip(gap, inside)) AS (place, at)"
    ).selectExpr(
        "row", "doc_id", "n_words", "rule_no", "label", "tier", "sureness", "base", "at.inside",
        "sum(at.gap + at.inside) OVER (PARTITION BY row, rule_no ORDER BY place) - at.inside - 1 AS first",
    ).withColumn("last", F.expr("first + inside"))
    # Sorted by start and then by length, an interval lies inside an earlier one if that one ends no sooner.
    before = "OVER (PARTITION BY row ORDER BY first, last DESC, tier, rule_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    covered = " OR ".join(
        f"(tier >= {t} AND coalesce(max(CASE WHEN tier <= {t} THEN last END) {before} >= last, false))"
        for t in (0, *(tier for tier, _, _ in FORMS))
    )
    found = places.withColumn("counts", F.expr(f"first IS NOT NULL AND (base OR NOT ({covered}))"))
    return found.groupBy("row").agg(
        F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"),
        F.expr("count_if(base AND first IS NOT NULL) AS n_base"),
        F.expr("CAST(min(CASE WHEN base THEN first END) AS LONG) AS first_word"),
        F.expr("CAST(max(CASE WHEN base THEN first END) AS LONG) AS last_word"),
        F.expr("array_join(array_sort(collect_set(CASE WHEN base AND first IS NOT NULL THEN label END)), ',') AS base_labels"),
        F.expr("array_join(array_sort(collect_set(CASE WHEN counts THEN label END)), ',') AS labels"),
        F.expr("coalesce(max(CASE WHEN counts THEN sureness END), 0D) AS score"),
        F.expr("array_sort(collect_set(CASE WHEN counts THEN struct(first, last, label) END)) AS mentions"),
    ).drop("row")
