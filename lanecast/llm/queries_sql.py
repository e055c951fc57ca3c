"""Reference implementations of some queries in plain DuckDB SQL, not designed to scale.

Each statement reads views named after the tables and returns the query's leading columns.
"""

_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _ascii_lower_sql(expr: str) -> str:
    return f"translate({expr}, '{_ASCII_UPPERCASE}', '{_ASCII_UPPERCASE.lower()}')"


def _with_words_sql(expr: str = "text") -> str:
    return f"SELECT *, regexp_extract_all(coalesce({expr}, ''), {_WORD_PATTERN}) AS words FROM documents"


def _word_windows_sql(window_size: int) -> str:
    starts = f"range(1, len(words) - {window_size} + 2)"
    content = f"list_transform({starts}, lambda i: array_to_string(words[i:i + {window_size - 1}], ' '))"
    return f"SELECT doc_id, unnest({starts}) AS start, unnest({content}) AS content FROM split"


REPEAT_REMOVALS_SQL = f"""
WITH split AS ({_with_words_sql()}),
repeated AS (FROM ({_word_windows_sql(50)}) QUALIFY doc_id > min(doc_id) OVER (PARTITION BY content)),
covered AS (SELECT DISTINCT doc_id, unnest(range(start, start + 50)) AS place FROM repeated),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
kept AS (
    SELECT doc_id, count(*) AS n, string_agg(word, ' ' ORDER BY place) AS rest
    FROM placed ANTI JOIN covered USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n, 0) AS n_removed,
       sha256(coalesce(rest, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)"""

QUALITY_COUNTS_SQL = f"""
WITH split AS ({_with_words_sql()}),
repeated AS (FROM ({_word_windows_sql(8)}) QUALIFY count(*) OVER (PARTITION BY doc_id, content) > 1),
covered AS (SELECT DISTINCT doc_id, unnest(range(start, start + 8)) FROM repeated),
lined AS (
    SELECT *, list_filter(
        string_split(coalesce(text, ''), chr(10)), lambda line: regexp_matches(line, {_WORD_PATTERN})
    ) AS lines
    FROM split
)
SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
       len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM lined LEFT JOIN (SELECT doc_id, count(*) AS n FROM covered GROUP BY doc_id) USING (doc_id)"""

_URL_PART_SQL = "regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', {})"

URL_RULES_SQL = f"""
WITH rules (domain, prefix) AS (
    VALUES ('net', '/'), ('example.net', '/en/'), ('example.com', '/de/'), ('org', '/fr/')
),
parsed AS (
    SELECT page_id, {_ascii_lower_sql(_URL_PART_SQL.format(1))} AS host, {_URL_PART_SQL.format(2)} AS path FROM pages
)
SELECT page_id, host, path, arg_max(domain || prefix, length(domain || prefix)) AS rule
FROM parsed LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
GROUP BY ALL"""
