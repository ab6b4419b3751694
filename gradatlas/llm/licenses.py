"""Licence detection by sentence matching, in a single scan and without Python UDFs.

Based on German, Manabe and Inoue, "A sentence-matching method for automatic license identification
of source code files", 2010. Each text is split into sentences, the legal sentences are normalised
and mapped to sentence IDs, and rules map each sequence of IDs to a licence.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    arrays_zip,
    coalesce,
    col,
    concat,
    exists,
    flatten,
    get,
    lit,
    lower,
    regexp_extract_all,
    regexp_instr,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
)

from gradatlas.functions.values import bind
from gradatlas.llm.license_rules import (
    CATEGORIES,
    FALLBACK_RULE,
    LEGAL_KEYWORDS,
    INFORMATIONAL_CLAUSES,
    LICENSE_RULES,
    SENTENCE_PATTERNS,
    UNKNOWN,
    LicenseRule,
)
from gradatlas.llm.rows import unpack_row, pack_row

# Don't split on a single newline, since licence headers are line-wrapped, or after "v." or "ver.".
_SENTENCE_END_PATTERN = r"[.!?](?<!\bv\.)(?<!\bver\.)\s|\n[ \t\r#*/;-]*\n"
_NON_WORD_PATTERN = r"[^\p{L}\p{N}]+"
_LICENSE_MENTION_PATTERN = r"\blicense[ds]?\b"


def scan_licenses(documents: DataFrame) -> DataFrame:
    """Add ``license_sentences``, ``licenses`` and ``license_category`` columns.

    ``license_sentences`` lists the legal sentence IDs in text order, with ``unknown`` for a sentence
    that mentions a licence but matches no pattern. ``licenses`` lists the distinct licences matched
    by the rules, and ``license_category`` is their most restrictive category. If no rule matches,
    the category is ``unknown`` when the text contains licence terms and ``none`` otherwise,
    including for null or empty text. Texts are scanned in full and each row is processed
    independently, including duplicates. Empty input returns no rows.
    """
    sentence_ids = bind(lower(coalesce("text", lit(""))), _extract_sentence_ids)
    matched_df = pack_row(documents, sentences=sentence_ids).withColumn(
        "rules", _match_license_rules("sentences")
    )
    strictest_category = get(array_intersect(lit(CATEGORIES), "rules.category"), 0)
    license_terms = array_except("sentences", lit(list(INFORMATIONAL_CLAUSES)))
    fallback_category = when(size(license_terms) > 0, UNKNOWN).otherwise("none")
    return unpack_row(
        matched_df,
        license_sentences=col("sentences"),
        licenses=array_distinct("rules.license"),
        license_category=coalesce(strictest_category, fallback_category),
    )


def _extract_sentence_ids(text: Column) -> Column:
    legal_sentences = F.filter(split(text, _SENTENCE_END_PATTERN), _has_legal_keyword)
    sentence_ids = flatten(
        transform(
            transform(legal_sentences, _normalise_sentence), _match_sentence_patterns
        )
    )
    return when(_has_legal_keyword(text), sentence_ids).otherwise(array())


def _has_legal_keyword(text: Column) -> Column:
    return exists(lit(list(LEGAL_KEYWORDS)), lambda keyword: text.contains(keyword))


def _normalise_sentence(sentence: Column) -> Column:
    cleaned = regexp_replace(
        replace(sentence, lit("©"), lit(" copyright ")), _NON_WORD_PATTERN, " "
    )
    return replace(trim(cleaned), lit("licence"), lit("license"))


def _match_sentence_patterns(sentence: Column) -> Column:
    """Return the matching sentence IDs in text order. Unpunctuated text may contain several."""
    match_starts = [
        regexp_instr(sentence, lit(rf"\b{pattern}\b"))
        for pattern in SENTENCE_PATTERNS.values()
    ]
    candidates = arrays_zip(
        array(*match_starts).alias("start"), lit(list(SENTENCE_PATTERNS)).alias("name")
    )
    matched_ids = sort_array(F.filter(candidates, lambda entry: entry["start"] > 0))[
        "name"
    ]
    fallback_ids = when(
        sentence.rlike(_LICENSE_MENTION_PATTERN), lit([UNKNOWN])
    ).otherwise(array())
    return bind(
        matched_ids, lambda ids: when(size(ids) > 0, ids).otherwise(fallback_ids)
    )


def _match_license_rules(sentences_col: str) -> Column:
    """Return the licence and category of the first matching rule at each position, left to right."""

    def rule_to_struct(rule: LicenseRule) -> Column:
        name = lit(rule.license)
        category = lit(rule.category)
        return struct(name.alias("license"), category.alias("category"))

    def resolve_rule(matched_ids: Column) -> Column:
        candidates = (
            when(matched_ids.rlike(f"^{_rule_to_regex(rule)}$"), rule_to_struct(rule))
            for rule in LICENSE_RULES
        )
        return coalesce(*candidates)

    id_sequence = concat(lit("<"), array_join(sentences_col, "><"), lit(">"))
    rules_pattern = "|".join(map(_rule_to_regex, LICENSE_RULES))
    matches = regexp_extract_all(id_sequence, lit(rules_pattern), 0)
    use_fallback = id_sequence.rlike(
        _rule_to_regex(FALLBACK_RULE)
    ) & ~id_sequence.rlike(rules_pattern)
    return when(use_fallback, array(rule_to_struct(FALLBACK_RULE))).otherwise(
        transform(matches, resolve_rule)
    )


def _rule_to_regex(rule: LicenseRule) -> str:
    return "".join(
        f"(?:<{re.escape(sentence_id.removesuffix('?'))}>){'?' if sentence_id.endswith('?') else ''}"
        for sentence_id in rule.sentences.split()
    )
