"""Landing-table reads."""

from __future__ import annotations

from linework.sources.landing import LANDING_SCHEMA, read_table


def test_landing_tables_read_with_the_explicit_schema(spark, small):
    df = read_table(spark, small, "text_lines")
    assert df.schema == LANDING_SCHEMA
    assert read_table(spark, small, "address_lines").columns == ["file_path", "line_no", "line", "landed_at"]
