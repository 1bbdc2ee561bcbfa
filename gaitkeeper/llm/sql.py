"""DuckDB SQL equivalents of some of this package's queries."""

_WORDS_EXPR = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
_LOWERCASE_EXPR = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

NEAR_DUPLICATE_GROUPS = f"""
    WITH RECURSIVE
    worded AS (SELECT doc_id, {_WORDS_EXPR.format(_LOWERCASE_EXPR)} AS words FROM documents),
    shingles AS (
        SELECT DISTINCT doc_id, unnest([concat_ws(' ', words[n], words[n + 1], words[n + 2])
            FOR n IN generate_series(1, greatest(len(words) - 2, 1))]) AS shingle
        FROM worded WHERE len(words) > 0),
    sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY ALL),
    sized AS (FROM shingles JOIN sizes USING (doc_id)),
    links AS (
        SELECT a.doc_id AS a, b.doc_id AS b FROM sized a JOIN sized b USING (shingle)
        GROUP BY a.doc_id, b.doc_id, a.size, b.size
        HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))),
    reached(doc_id, other) AS (
        SELECT doc_id, doc_id FROM documents
        UNION SELECT doc_id, b FROM reached JOIN links ON a = other)
    SELECT doc_id, coalesce(size, 0) AS n_shingles, min(other) AS component_id
    FROM reached LEFT JOIN sizes USING (doc_id) GROUP BY ALL
"""

ARCHIVED_PAGES = """
    WITH payloads AS (
        SELECT page_id, coalesce(html, '') AS payload, unhex(sha1(payload))::BIT::VARCHAR AS bits,
            max(page_id) OVER (PARTITION BY payload) AS stored
        FROM pages)
    SELECT page_id, strlen(payload) AS payload_bytes,
        array_to_string(['ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || bits[n : n + 4])::INT + 1]
            FOR n IN range(1, 160, 5)], '') AS payload_digest,
        if(page_id = stored, 'response', 'revisit') AS record_type,
        nullif(stored, page_id) AS refers_to
    FROM payloads
"""

# The quality result columns that do not depend on the fitted model.
BASE_QUALITY_METRICS = rf"""
    WITH worded AS (
        SELECT doc_id, coalesce(text, '') AS whole, {_WORDS_EXPR.format("text")} AS words,
            [line FOR line IN string_split(whole, chr(10))
                IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
        FROM documents),
    windows AS (
        SELECT doc_id, unnest([
            {{n: n, content: concat_ws(' ', words[n], words[n + 1], words[n + 2])}}
            FOR n IN range(1, len(words) - 1)], recursive := true)
        FROM worded),
    twins AS (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, content) > 1),
    covered AS (
        SELECT doc_id, count(DISTINCT n + step) AS repeats FROM twins, range(3) steps(step)
        GROUP BY ALL)
    SELECT doc_id, len(words) AS n_words,
        length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        length(regexp_replace(whole, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(repeats, 0) AS n_repeat_words,
        n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
    FROM worded LEFT JOIN covered USING (doc_id)
"""
