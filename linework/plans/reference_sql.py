"""DuckDB SQL stating what the batch jobs return, for testing them.

Each constant is a complete query over the landing tables registered as
views under their own names (``text_lines``, ``score_lines``, ...).  The
SQL is written independently of the Spark plans: windows where the jobs
use aggregations, ``QUALIFY`` where they use struct maxima.  DuckDB's
regular expressions (RE2) read ``\\t``, ``\\n``, ``\\r`` and ``\\f`` like Java's.
"""

from __future__ import annotations

from linework.functions.numbers import _digit_table

_SRC_DIGITS, _ASCII_DIGITS = _digit_table()

# Line text: the stored line without one trailing CR.
_TEXT = "CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END"

_TOKENS = r"""tok AS (
  SELECT file_path, line_no, line_id, landed_at,
         unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word
  FROM text_lines)"""

_COUNTS = _TOKENS + ", counts AS (SELECT word, count(*) AS n FROM tok GROUP BY word)"

TOKEN_COUNTS_SQL = f"WITH {_COUNTS} SELECT word, n FROM counts"

TOKEN_COUNTS_A_TO_C_SQL = f"WITH {_COUNTS} SELECT word, n FROM counts WHERE word BETWEEN 'a' AND 'c'"

DISTINCT_TOKENS_SQL = f"WITH {_TOKENS} SELECT DISTINCT word FROM tok"

TOKEN_OCCURRENCES_SQL = f"WITH {_TOKENS} SELECT word, CAST(0 AS BIGINT) AS n FROM tok"

TOKEN_COUNTS_PER_FILE_SQL = f"WITH {_TOKENS} SELECT file_path, word, count(*) AS n FROM tok GROUP BY ALL"

TOP_100_TOKENS_SQL = f"""WITH {_COUNTS}
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n
FROM counts ORDER BY n DESC, word LIMIT 100"""

TOKEN_FILE_FREQUENCY_SQL = f"WITH {_TOKENS} SELECT word, count(DISTINCT file_path) AS files FROM tok GROUP BY word"

DISTINCT_TOKENS_PER_FILE_SQL = (
    f"WITH {_TOKENS} SELECT file_path, count(DISTINCT word) AS distinct_words FROM tok GROUP BY file_path"
)

TOKEN_COUNTS_PER_DAY_SQL = (
    f"WITH {_TOKENS} SELECT CAST(landed_at AS DATE) AS day, word, count(*) AS n FROM tok GROUP BY ALL"
)

TOKEN_COUNTS_LATEST_DELIVERY_SQL = r"""WITH kept AS (
  SELECT * FROM text_lines
  QUALIFY row_number() OVER (PARTITION BY file_path, line_no
                             ORDER BY landed_at DESC NULLS LAST, line_id) = 1),
tok AS (SELECT unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM kept)
SELECT word, count(*) AS n FROM tok GROUP BY word"""

TOKEN_COUNTS_PER_FILE_LATEST_DELIVERY_SQL = r"""WITH kept AS (
  SELECT * FROM text_lines
  QUALIFY row_number() OVER (PARTITION BY file_path, line_no
                             ORDER BY landed_at DESC NULLS LAST, line_id) = 1),
tok AS (SELECT file_path, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM kept)
SELECT file_path, word, count(*) AS n FROM tok GROUP BY ALL"""

CORPUS_TOTALS_SQL = r"""WITH t AS (
  SELECT *, len(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS ntok FROM text_lines)
SELECT count(line) AS lines,
       count(*) FILTER (WHERE line IS NULL) AS null_lines,
       count(*) FILTER (WHERE line IS NOT NULL AND ntok = 0) AS blank_lines,
       CAST(coalesce(sum(ntok), 0) AS BIGINT) AS tokens,
       (SELECT count(DISTINCT w) FROM (SELECT unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS w
                                       FROM text_lines)) AS distinct_tokens,
       count(DISTINCT file_path) AS files,
       CAST(coalesce(sum(strlen(line) + 1), 0) AS BIGINT) AS bytes
FROM t"""

FILE_LINE_STATS_SQL = f"""WITH t AS (SELECT *, {_TEXT} AS text FROM text_lines),
first_copy AS (
  SELECT file_path, coalesce(strlen(line), 0) + 1 AS b FROM text_lines
  QUALIFY row_number() OVER (PARTITION BY file_path, line_no ORDER BY line_id) = 1),
sizes AS (SELECT file_path, CAST(sum(b) AS BIGINT) AS bytes FROM first_copy GROUP BY file_path),
stats AS (
  SELECT file_path, count(*) AS rows,
         count(DISTINCT coalesce(CAST(landed_at AS VARCHAR), 'none')) AS deliveries,
         count(*) FILTER (WHERE line IS NULL) AS null_lines,
         count(*) FILTER (WHERE line IS NOT NULL AND regexp_full_match(text, '[ \\t\\f]*')) AS blank_lines,
         CAST(max(length(text)) AS INTEGER) AS max_chars
  FROM t GROUP BY file_path)
SELECT file_path, rows, deliveries, null_lines, blank_lines, bytes, max_chars
FROM stats JOIN sizes USING (file_path)"""

# ---------------------------------------------------------------- scores

_SCORES = f"""s AS (SELECT *, rtrim({_TEXT}, chr(9)) AS st FROM score_lines),
p AS (SELECT *, strpos(st, chr(9)) > 0 AS has2, split_part(st, chr(9), 1) AS name0,
             translate(split_part(st, chr(9), 2), '{_SRC_DIGITS}', '{_ASCII_DIGITS}') AS f2 FROM s),
v AS (SELECT *, CASE WHEN has2 THEN name0 END AS name,
             CASE WHEN has2 AND regexp_full_match(f2, '[+-]?[0-9]+') THEN try_cast(f2 AS INTEGER) END AS score
      FROM p),
ok AS (SELECT * FROM v WHERE score IS NOT NULL)"""

SCORE_FIXED_DIVISOR_AVERAGE_SQL = f"""WITH {_SCORES}
SELECT name, CAST(CAST(sum(score) AS FLOAT) / CAST(3 AS FLOAT) AS FLOAT) AS average FROM ok GROUP BY name"""

TYPED_SCORES_SQL = f"WITH {_SCORES} SELECT line_id, name, score FROM ok"

SCORE_ERRORS_SQL = f"""WITH {_SCORES}
SELECT line_id, file_path, line_no,
       CASE WHEN line IS NULL THEN 'null_line' WHEN NOT has2 THEN 'missing_field' ELSE 'bad_integer' END AS reason
FROM v WHERE score IS NULL"""

SCORE_ERRORS_PER_FILE_SQL = f"""WITH {_SCORES}
SELECT file_path,
       CASE WHEN line IS NULL THEN 'null_line' WHEN NOT has2 THEN 'missing_field' ELSE 'bad_integer' END AS reason,
       count(*) AS n
FROM v WHERE score IS NULL GROUP BY ALL"""

SCORE_STATS_SQL = f"""WITH {_SCORES}
SELECT name, count(*) AS n, CAST(sum(score) AS BIGINT) AS total, min(score) AS min_score,
       max(score) AS max_score, CAST(sum(score) AS DOUBLE) / count(*) AS mean
FROM ok GROUP BY name"""

SCORE_MEAN_SQL = f"""WITH {_SCORES}
SELECT name, CAST(sum(score) AS DOUBLE) / count(*) AS mean, count(*) AS n FROM ok GROUP BY name"""

SCORE_MEDIAN_SQL = f"""WITH {_SCORES}
SELECT name, count(*) AS n, CAST(median(score) AS DOUBLE) AS median FROM ok GROUP BY name"""

SCORE_TOTALS_SQL = f"""WITH {_SCORES}
SELECT name, count(*) AS n, CAST(sum(score) AS BIGINT) AS total FROM ok GROUP BY name"""

LATEST_DELIVERY_ROWS_SQL = """WITH latest AS (
  SELECT * FROM score_lines
  QUALIFY landed_at IS NOT DISTINCT FROM max(landed_at) OVER (PARTITION BY file_path))
SELECT file_path, line_no, line, landed_at FROM latest
QUALIFY row_number() OVER (PARTITION BY file_path, line_no ORDER BY line_id) = 1"""

LATEST_DELIVERY_SCORE_TOTALS_SQL = f"""WITH latest AS (
  SELECT * FROM score_lines
  QUALIFY landed_at IS NOT DISTINCT FROM max(landed_at) OVER (PARTITION BY file_path)),
kept AS (SELECT * FROM latest QUALIFY row_number() OVER (PARTITION BY file_path, line_no ORDER BY line_id) = 1),
{_SCORES.replace("FROM score_lines", "FROM kept")}
SELECT name, count(*) AS n, CAST(sum(score) AS BIGINT) AS total FROM ok GROUP BY name"""

# -------------------------------------------------------------- readings

_READINGS = f"""t AS (SELECT *, {_TEXT} AS text FROM reading_lines WHERE line IS NOT NULL),
r AS (SELECT *, CASE WHEN length(text) >= 4 THEN substr(text, 1, 4) END AS yr,
             CASE WHEN regexp_full_match(translate(text, '{_SRC_DIGITS}', '{_ASCII_DIGITS}'), '[+-]?[0-9]+')
                  THEN try_cast(translate(text, '{_SRC_DIGITS}', '{_ASCII_DIGITS}') AS INTEGER) END AS whole,
             CASE WHEN length(text) >= 10 AND regexp_full_match(substr(text, 9, 2), '[0-9]{{2}}')
                  THEN CAST(substr(text, 9, 2) AS INTEGER) END AS reading,
             regexp_full_match(text, '[0-9]{{10}}') AS exact
      FROM t)"""

PARSED_READINGS_SQL = f"WITH {_READINGS} SELECT line_id, yr, whole, reading FROM r"

YEARLY_MAX_WHOLE_LINE_SQL = f"""WITH {_READINGS}
SELECT yr, max(whole) AS max_value FROM r WHERE length(text) >= 4 AND whole IS NOT NULL GROUP BY yr"""

YEARLY_MAX_READING_SQL = f"""WITH {_READINGS}
SELECT yr, max(reading) AS max_reading, count(*) AS n FROM r WHERE exact GROUP BY yr"""

YEARLY_HOTTEST_DAY_SQL = f"""WITH {_READINGS}, e AS (SELECT *, substr(text, 1, 8) AS day FROM r WHERE exact)
SELECT yr, max_reading, min(day) AS day
FROM (SELECT *, max(reading) OVER (PARTITION BY yr) AS max_reading FROM e)
WHERE reading = max_reading GROUP BY yr, max_reading"""

FILE_MAX_READING_SQL = f"""WITH {_READINGS}
SELECT file_path, max(reading) AS max_reading, count(*) AS n FROM r WHERE exact GROUP BY file_path"""

# ------------------------------------------------------------- relations

_RELATIONS = f"""rel AS (SELECT *, {_TEXT} AS text, string_split(file_path, '/')[-1] AS file_name
                      FROM relation_lines WHERE line IS NOT NULL)"""

_SECOND = f"""{_RELATIONS}, sf AS (
  SELECT *, strpos(rtrim(text, chr(9)), chr(9)) > 0 AS ok,
         split_part(rtrim(text, chr(9)), chr(9), 2) AS field FROM rel)"""

LATEST_DAY_NEW_LINES_SQL = f"""WITH {_RELATIONS}, days AS (
  SELECT text AS line, CAST(landed_at AS DATE) IS NOT DISTINCT FROM (SELECT max(CAST(landed_at AS DATE)) FROM relation_lines) AS latest
  FROM rel)
SELECT line FROM days GROUP BY line HAVING bool_and(latest)"""

DISTINCT_LINES_SQL = f"WITH {_RELATIONS} SELECT DISTINCT text AS line FROM rel"

REPEATED_LINES_SQL = f"WITH {_RELATIONS} SELECT text AS line FROM rel GROUP BY text HAVING count(*) >= 2"

LINES_NOT_IN_B_SQL = f"""WITH {_RELATIONS}
SELECT DISTINCT text AS line FROM rel
WHERE text NOT IN (SELECT text FROM rel WHERE file_name = 'B.txt')"""

DISTINCT_SECOND_FIELDS_SQL = f"WITH {_SECOND} SELECT DISTINCT field FROM sf WHERE ok"

SECOND_FIELD_COUNTS_SQL = f"WITH {_SECOND} SELECT field, count(*) AS n FROM sf WHERE ok GROUP BY field"

LINE_FILES_SQL = f"""WITH {_RELATIONS}
SELECT text AS line, list_sort(list(DISTINCT file_name)) AS files, count(*) AS n FROM rel GROUP BY text"""

LINES_IN_EVERY_FILE_SQL = f"""WITH {_RELATIONS}
SELECT text AS line FROM rel GROUP BY text
HAVING count(DISTINCT file_path) = (SELECT count(DISTINCT file_path) FROM relation_lines)"""

LINES_IN_MANY_FILES_SQL = f"""WITH {_RELATIONS}
SELECT text AS line, count(DISTINCT file_path) AS files FROM rel GROUP BY text
HAVING count(DISTINCT file_path) >= 2"""

A_AND_B_SQL = f"""WITH {_RELATIONS}
SELECT text AS line FROM rel WHERE file_name = 'A.txt'
INTERSECT SELECT text FROM rel WHERE file_name = 'B.txt'"""

A_MINUS_B_SQL = f"""WITH {_RELATIONS}
SELECT text AS line FROM rel WHERE file_name = 'A.txt'
EXCEPT SELECT text FROM rel WHERE file_name = 'B.txt'"""

A_XOR_B_SQL = f"""WITH {_RELATIONS},
a AS (SELECT text FROM rel WHERE file_name = 'A.txt'), b AS (SELECT text FROM rel WHERE file_name = 'B.txt')
SELECT text AS line, 'A.txt' AS file_name FROM (SELECT text FROM a EXCEPT SELECT text FROM b)
UNION ALL
SELECT text AS line, 'B.txt' AS file_name FROM (SELECT text FROM b EXCEPT SELECT text FROM a)"""

LINES_WITH_FILE_NAME_SQL = f"WITH {_RELATIONS} SELECT line_id, text AS line, file_name FROM rel"

# ------------------------------------------------------------- addresses

_ADDRESSES = f"""adr AS (SELECT {_TEXT} AS address FROM address_lines WHERE line IS NOT NULL),
cnt AS (SELECT address, count(*) AS n FROM adr GROUP BY address),
fd AS (SELECT *, strpos(address, '@') AS a, strpos(address, '.') AS d FROM cnt)"""

_AFTER_AT = r"'^[^@]+@([^@.]+)\.'"

ADDRESS_COUNTS_SQL = f"WITH {_ADDRESSES} SELECT address, n FROM cnt"

FIRST_DOT_ROUTED_COUNTS_SQL = f"""WITH {_ADDRESSES}
SELECT address, n, substr(address, a + 1, d - a - 1) AS provider FROM fd WHERE a < d"""

FIRST_DOT_UNROUTED_SQL = f"WITH {_ADDRESSES} SELECT address, n FROM fd WHERE NOT (a < d)"

FIRST_DOT_PROVIDER_COUNTS_SQL = f"""WITH {_ADDRESSES}
SELECT substr(address, a + 1, d - a - 1) AS provider, count(*) AS addresses, CAST(sum(n) AS BIGINT) AS n
FROM fd WHERE a < d GROUP BY provider"""

AFTER_AT_ROUTED_COUNTS_SQL = f"""WITH {_ADDRESSES}
SELECT address, n, regexp_extract(address, {_AFTER_AT}, 1) AS provider FROM cnt
WHERE regexp_matches(address, {_AFTER_AT})"""

AFTER_AT_PROVIDER_COUNTS_SQL = f"""WITH {_ADDRESSES}
SELECT regexp_extract(address, {_AFTER_AT}, 1) AS provider, count(*) AS addresses, CAST(sum(n) AS BIGINT) AS n
FROM cnt WHERE regexp_matches(address, {_AFTER_AT}) GROUP BY provider"""

AFTER_AT_PROVIDERS_SQL = f"""WITH {_ADDRESSES}
SELECT address, regexp_extract(address, {_AFTER_AT}, 1) AS provider FROM adr
WHERE regexp_matches(address, {_AFTER_AT})"""

# --------------------------------------------------------------- records

_OFFSETS = f"""first_copy AS (
  SELECT file_path, line_no, coalesce(strlen(line), 0) + 1 AS b FROM record_lines
  QUALIFY row_number() OVER (PARTITION BY file_path, line_no ORDER BY line_id) = 1),
o AS (SELECT file_path, line_no,
             CAST(coalesce(sum(b) OVER (PARTITION BY file_path ORDER BY line_no
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT)
               AS byte_offset
      FROM first_copy),
ro AS (SELECT r.line_id, o.byte_offset, {_TEXT.replace("line", "r.line")} AS line
       FROM record_lines r JOIN o USING (file_path, line_no))"""

LINE_OFFSETS_SQL = f"WITH {_OFFSETS} SELECT line_id, byte_offset, line FROM ro"

XML_RECORDS_SQL = f"""WITH {_OFFSETS}
SELECT byte_offset AS key, split_part(line, ',', 1) AS content FROM ro WHERE contains(line, ' ')"""

# ------------------------------------------------------------- streaming

TOKEN_FIRST_ARRIVAL_SQL = f"WITH {_TOKENS} SELECT word, min(landed_at) AS first_seen FROM tok GROUP BY word"

TOKEN_COUNTS_PER_HOUR_SQL = f"""WITH {_TOKENS}
SELECT date_trunc('hour', landed_at) AS window_start, word, count(*) AS n
FROM tok WHERE landed_at IS NOT NULL GROUP BY ALL"""


# --------------------------------------------------- further daily reports

FILE_DAY_MAX_READING_SQL = f"""WITH {_READINGS}
SELECT file_path, left(text, 8) AS day, max(reading) AS max_reading, count(*) AS n FROM r WHERE exact GROUP BY ALL"""

MONTHLY_NORMALS_SQL = f"""WITH t AS (
  SELECT regexp_replace(file_path, '/[^/]*$', '') AS station, {_TEXT} AS text FROM reading_lines),
v AS (SELECT station, left(text, 6) AS month, CAST(right(text, 2) AS INTEGER) AS x FROM t WHERE regexp_full_match(text, '[0-9]{{10}}')),
normals AS (SELECT station, right(month, 2) AS m, avg(x) AS normal FROM v GROUP BY ALL)
SELECT station, month, count(*) AS n, avg(x) AS mean, any_value(normal) AS normal
FROM v JOIN normals USING (station) WHERE m = right(month, 2) GROUP BY station, month"""

SECOND_FIELDS_OF_EVEN_IDS_SQL = f"""WITH {_SECOND},
i AS (SELECT field, translate(split_part(text, chr(9), 1), '{_SRC_DIGITS}', '{_ASCII_DIGITS}') AS id FROM sf WHERE ok)
SELECT DISTINCT field FROM i WHERE regexp_full_match(id, '[+-]?[0-9]+') AND try_cast(id AS INTEGER) % 2 = 0"""

A_JOIN_B_SQL = f"""WITH {_SECOND}, p AS (SELECT DISTINCT file_name, split_part(text, chr(9), 1) AS id, field FROM sf WHERE ok)
SELECT a.id, a.field AS a_value, b.field AS b_value FROM p a JOIN p b USING (id)
WHERE a.file_name = 'A.txt' AND b.file_name = 'B.txt'"""

CLASS_RANKING_SQL = f"""WITH {_SCORES}, kept AS (
  SELECT *, rank() OVER (PARTITION BY file_path ORDER BY landed_at DESC NULLS LAST) AS delivery FROM v),
one AS (SELECT * FROM kept WHERE delivery = 1 QUALIFY row_number() OVER (PARTITION BY file_path, line_no ORDER BY line_id) = 1),
t AS (SELECT file_path, name, CAST(sum(score) AS BIGINT) AS total FROM one WHERE score IS NOT NULL GROUP BY ALL)
SELECT file_path, name, total, rank() OVER (PARTITION BY file_path ORDER BY total DESC) AS place FROM t"""

MAILING_LIST_SQL = f"""WITH t AS (SELECT trim({_TEXT}, ' ') AS text, landed_at FROM address_lines WHERE line IS NOT NULL),
p AS (SELECT split_part(text, '@', 1) AS box, string_split(translate(split_part(text, '@', 2), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
             'abcdefghijklmnopqrstuvwxyz'), '.') AS host, landed_at
      FROM t WHERE len(string_split(text, '@')) = 2)
SELECT box || '@' || array_to_string(host, '.') AS address, any_value(host[1]) AS provider, count(*) AS n,
       min(landed_at) AS first_seen, max(landed_at) AS last_seen
FROM p WHERE box <> '' AND len(host) >= 2 AND NOT list_contains(host, '') GROUP BY ALL"""

TOKEN_WEIGHTS_SQL = f"""WITH {_TOKENS}, c AS (SELECT file_path, word, count(*) AS n FROM tok GROUP BY ALL)
SELECT file_path, word, n * ln((SELECT count(DISTINCT file_path) FROM text_lines) / count(*) OVER (PARTITION BY word)) AS weight FROM c"""

TOP_10_TOKEN_WEIGHTS_SQL = f"""WITH w AS ({TOKEN_WEIGHTS_SQL})
SELECT file_path, CAST(row_number() OVER (PARTITION BY file_path ORDER BY round(weight, 6) DESC, word) AS INTEGER) AS rank, word, weight
FROM w QUALIFY rank <= 10"""

TOKEN_PAIRS_SQL = r"""WITH t AS (SELECT regexp_extract_all(line, '[^ \t\n\r\f]+') AS t FROM text_lines),
p AS (SELECT unnest(t[:len(t) - 1]) AS word, unnest(t[2:]) AS next_word FROM t WHERE len(t) > 1),
c AS (SELECT word, next_word, count(*) AS n FROM p GROUP BY ALL)
SELECT word, next_word, n, n::DOUBLE * (sum(n) OVER ())::DOUBLE
  / ((sum(n) OVER (PARTITION BY word))::DOUBLE * (sum(n) OVER (PARTITION BY next_word))::DOUBLE) AS lift FROM c"""

HOT_SPELLS_SQL = f"""WITH t AS (
  SELECT regexp_replace(file_path, '/[^/]*$', '') AS station, {_TEXT} AS text FROM reading_lines),
v AS (SELECT station, CAST(try_strptime(left(text, 8), '%Y%m%d') AS DATE) AS date, CAST(right(text, 2) AS INTEGER) AS x
      FROM t WHERE regexp_full_match(text, '[0-9]{{10}}')),
d AS (SELECT station, date, max(x) AS peak FROM v WHERE date IS NOT NULL GROUP BY station, date HAVING max(x) >= 30),
r AS (SELECT *, date - CAST(row_number() OVER (PARTITION BY station ORDER BY date) AS INTEGER) AS run FROM d)
SELECT station, min(date) AS first_day, max(date) AS last_day, CAST(count(*) AS INTEGER) AS days, max(peak) AS peak
FROM r GROUP BY station, run"""

FILE_OVERLAP_SQL = f"""SELECT array_to_string(files, '/') AS files, count(*) AS lines FROM ({LINE_FILES_SQL}) GROUP BY 1"""
