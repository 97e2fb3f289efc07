import os

from linework.plans import free_text
from linework.session import fresh_dir
from tests.conftest import duck, duck_rows, rows

# Reference SQL for the token counts, used only in this test: DuckDB's
# regexp_extract_all uses RE2, where \t, \n, \r and \f mean the same bytes.
TOKEN_COUNTS_SQL = r"""
SELECT word, count(*) AS n
FROM (SELECT unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM text_lines)
GROUP BY word
"""


def test_word_count_job_matches_sql_and_writes_sorted_lines(spark, odd):
    out = fresh_dir(spark, "test_wc")
    got = free_text.word_count_job(spark, odd, out)
    assert rows(got) == duck_rows(duck(odd), TOKEN_COUNTS_SQL)
    text = "".join(
        open(os.path.join(out.removeprefix("file:"), f), encoding="utf-8").read()
        for f in sorted(os.listdir(out.removeprefix("file:")))
        if f.startswith("part-")
    )
    words = [line.split("\t")[0] for line in text.split("\n")[:-1]]
    assert words == sorted(words, key=lambda w: w.encode("utf-8"))
