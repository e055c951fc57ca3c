"""Offline, rule-based classification and field extraction for incident descriptions.

The rules are SQL expressions, so DataFrame code and analyst-facing functions share one definition.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from lanecast import rules
from lanecast.functions.wording import sql_literal


def _contains_any_sql(text: str, words: Sequence[str]) -> str:
    return (
        "("
        + " OR ".join(f"contains({text}, {sql_literal(word)})" for word in words)
        + ")"
    )


def _alternation_pattern(words: Sequence[str]) -> str:
    return "|".join(re.escape(word) for word in words)


def _whole_word_pattern(pattern: str) -> str:
    return rf"(?<!\p{{Alnum}})(?:{pattern})(?!\p{{Alnum}})"


def _has_word_sql(text: str, words: Sequence[str]) -> str:
    # Prefilter with a substring check, which is far cheaper than the regex and rejects most rows.
    pattern = sql_literal(_whole_word_pattern(_alternation_pattern(words)))
    return f"({_contains_any_sql(text, words)} AND {text} RLIKE {pattern})"


def _first_match_sql(text: str, pattern: str, prefilter_terms: Sequence[str]) -> str:
    matches = f"regexp_extract_all({text}, {sql_literal(pattern)}, 0)"
    return f"CASE WHEN {_contains_any_sql(text, prefilter_terms)} THEN get({matches}, 0) END"


def keyword_category_sql(
    description_expr: str,
    keyword_rules: rules.KeywordRules = rules.KEYWORD_RULES,
    whole_words: bool = False,
) -> str:
    """Build SQL that applies :func:`keyword_category` to an expression."""
    text = f"lower({description_expr})"
    build_predicate = _has_word_sql if whole_words else _contains_any_sql
    case_exprs = [
        f"CASE WHEN {build_predicate(text, words)} THEN {sql_literal(category)} END"
        for category, words in keyword_rules
    ]
    return f"coalesce({', '.join([*case_exprs, sql_literal(rules.OTHER)])})"


def keyword_category(
    description_col: str,
    keyword_rules: rules.KeywordRules = rules.KEYWORD_RULES,
    whole_words: bool = False,
) -> Column:
    """Return the category of the first keyword rule that matches the description, or 'Other'.

    Keywords match as substrings, so 'ice' matches 'Police'. With ``whole_words``, a keyword must
    not be adjacent to an ASCII letter or digit. Matching is always case-insensitive.
    """
    return F.expr(keyword_category_sql(description_col, keyword_rules, whole_words))


def extracted_fields_sql(description_expr: str) -> str:
    """Build SQL that applies :func:`extracted_fields` to an expression."""
    text = f"upper({description_expr})"
    severity_pattern = _whole_word_pattern(_alternation_pattern(rules.SEVERITIES))
    return f"""named_struct(
        'road', {_first_match_sql(text, _whole_word_pattern(rules.ROUTE_PATTERN), ["-"])},
        'direction', {_first_match_sql(text, _alternation_pattern(rules.DIRECTIONS), rules.DIRECTIONS)},
        'severity', {_first_match_sql(text, severity_pattern, rules.SEVERITIES)},
        'involves_emergency_vehicles', string({_has_word_sql(text, rules.EMERGENCY_SERVICES)})
    )"""


def extracted_fields(description_col: str) -> Column:
    """Extract the road, direction, severity and emergency involvement into a struct.

    All four fields are strings. The leftmost match is returned in uppercase; a field with no match
    is null, except for emergency involvement, which is 'true' or 'false'.
    """
    return F.expr(extracted_fields_sql(description_col))
