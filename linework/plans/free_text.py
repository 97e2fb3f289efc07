"""Jobs over ``text_lines``: free prose landed one row per line.

Tokens are maximal runs of characters other than space, TAB, LF, CR and FF;
case, punctuation and Unicode form are kept.  Unless a job says otherwise,
every row counts, including both copies of a redelivered file, and null
lines are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linework.functions.text import token_array, utf8_length
from linework.operators.relational import arg_max, count_by_key, sum_by_key
from linework.operators.tokens import (
    distinct_count_by,
    distinct_tokens_by,
    distinct_words,
    explode_tokens,
    top_words as rank_top_words,
    word_count,
)
from linework.plans.common import lines, output_dir
from linework.plans.exports import tokens_to_binary
from linework.session import materialize
from linework.sinks.ordered import read_between, write_ordered
from linework.sinks.text import read_text_fields, write_text
from linework.sources.binary import read_binary_records

TABLE = "text_lines"


def _text(spark: SparkSession, tables_dir: str) -> DataFrame:
    # Tokens never contain CR, so tokenizing the stored line equals
    # tokenizing the CR-stripped text; null lines produce no token.
    return lines(spark, tables_dir, TABLE)


def word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(word, n)``: occurrences of every token over all lines."""
    return word_count(_text(spark, tables_dir), "line")


def word_count_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Count every token and write ``word TAB n`` lines sorted by token.

    Refuses to write into an existing folder.  Returns the written rows.
    """
    out = output_dir(spark, out_dir, "word_count")
    write_text(word_counts(spark, tables_dir), out, ["word", "n"], order_by=["word"])
    return read_text_fields(spark, out, "word string, n bigint")


def words_between(
    spark: SparkSession, tables_dir: str, first: str = "a", last: str = "c", out_dir: str | None = None
) -> DataFrame:
    """``(word, n)`` of the tokens from ``first`` to ``last``, looked up in the sorted counts of all tokens.

    Only part files that can hold such tokens are read.
    """
    out = output_dir(spark, out_dir, "ordered_word_counts")
    write_ordered(word_counts(spark, tables_dir), out, "word")
    return read_between(spark, out, "word", first, last)


def distinct_words_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each distinct token once, one per line, in token order."""
    out = output_dir(spark, out_dir, "distinct_words")
    write_text(distinct_words(_text(spark, tables_dir), "line"), out, ["word"], order_by=["word"])
    return read_text_fields(spark, out, "word string")


def tokens_to_binary_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export one binary record per token occurrence, each with value 0.

    Occurrences are not summed: a token seen k times gives k identical
    records, each with the value 0.  Records ascend by token bytes; previous output is
    replaced.
    """
    out = output_dir(spark, out_dir, "tokens_to_binary")
    tokens_to_binary(_text(spark, tables_dir), "line", out, aggregate=False)
    return read_binary_records(spark, out).select("word", "n")


def tokens_to_binary_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export each token's occurrence count as a binary record."""
    out = output_dir(spark, out_dir, "tokens_to_binary_counts")
    tokens_to_binary(_text(spark, tables_dir), "line", out, aggregate=True)
    return read_binary_records(spark, out).select("word", "n")


def word_count_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(file_path, word, n)``: token counts per source file."""
    return word_count(_text(spark, tables_dir), "line", by=["file_path"])


def top_words(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """``(rank, word, n)``: the ``k`` most frequent tokens, ties by token."""
    return rank_top_words(word_counts(spark, tables_dir), k)


def word_document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(word, files)``: number of distinct files containing each token."""
    pairs = distinct_tokens_by(_text(spark, tables_dir), ["file_path"])
    return pairs.groupBy("word").agg(F.count(F.lit(1)).alias("files"))


def distinct_words_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(file_path, distinct_words)``: exact distinct tokens per file."""
    return distinct_count_by(_text(spark, tables_dir), ["file_path"], "line")


def daily_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(day, word, n)``: token counts per landing day; null day for rows
    of unknown arrival."""
    df = _text(spark, tables_dir).withColumn("day", F.to_date("landed_at"))
    return word_count(df, "line", by=["day"])


def _latest_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per ``(file_path, line_no)``: the line of its latest delivery
    (null arrival oldest, ties to the smallest line_id)."""
    df = _text(spark, tables_dir)
    return df.groupBy("file_path", "line_no").agg(
        arg_max(
            [F.col("landed_at").isNotNull(), F.col("landed_at"), -F.col("line_id")],
            F.col("line"),
        ).alias("line")
    )


def word_count_latest_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts where every ``(file_path, line_no)`` counts once, from
    its latest delivery (null arrival oldest, ties to the smallest line_id)."""
    return word_count(_latest_copies(spark, tables_dir), "line")


def word_count_latest_delivery_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(file_path, word, n)`` after redelivery resolution: a redelivered
    file counts once, so each n is at most that of word_count_per_file."""
    return word_count(_latest_copies(spark, tables_dir), "line", by=["file_path"])


def corpus_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: lines, null_lines, blank_lines, tokens, distinct_tokens,
    files and bytes of the whole table.

    One scan feeds one two-level aggregation: every row contributes a
    line-statistics fact, a file fact and one fact per token, grouped by
    ``(kind, key)``; the second level counts the distinct tokens and files
    and adds up the line statistics.  The single line-statistics group is
    combined inside each task before the shuffle.
    """
    df = _text(spark, tables_dir)
    toks = token_array("line")
    present = F.col("line").isNotNull()
    zero = F.lit(0).cast("bigint")

    def fact(kind: int, key, lines=zero, nulls=zero, blanks=zero, tokens=zero, size=zero):
        return F.struct(
            F.lit(kind).alias("kind"),
            key.cast("string").alias("key"),
            lines.cast("bigint").alias("lines"),
            nulls.cast("bigint").alias("null_lines"),
            blanks.cast("bigint").alias("blank_lines"),
            tokens.cast("bigint").alias("tokens"),
            size.cast("bigint").alias("bytes"),
        )

    line_fact = fact(
        0,
        F.lit(None),
        present.cast("int"),
        (~present).cast("int"),
        (present & (F.size(toks) == 0)).cast("int"),
        F.when(present, F.size(toks)).otherwise(0),
        F.when(present, utf8_length("line") + 1).otherwise(0),
    )
    facts = F.concat(
        F.array(line_fact, fact(2, F.col("file_path"))),
        F.transform(F.coalesce(toks, F.array().cast("array<string>")), lambda t: fact(1, t)),
    )
    stats = ["lines", "null_lines", "blank_lines", "tokens", "bytes"]
    grouped = (
        df.select(F.explode(facts).alias("f"))
        .select("f.*")
        .groupBy("kind", "key")
        .agg(*[F.sum(c).alias(c) for c in stats])
    )
    totals = grouped.agg(
        *[F.coalesce(F.sum(F.when(F.col("kind") == 0, F.col(c))), zero).alias(c) for c in stats],
        F.count(F.when(F.col("kind") == 1, 1)).alias("distinct_tokens"),
        F.count(F.when(F.col("kind") == 2, 1)).alias("files"),
    )
    return totals.select("lines", "null_lines", "blank_lines", "tokens", "distinct_tokens", "files", "bytes")


def file_line_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-file landing report: rows, deliveries, null and blank lines,
    bytes of the file (each line_no once) and the longest line in characters.

    One scan feeds two aggregation levels.  Each row yields a line fact
    keyed by ``(file_path, line_no)`` and a delivery fact keyed by
    ``(file_path, landed_at)``; the second level adds up the line facts and
    counts the delivery facts per file.  A null arrival is one delivery
    value of its own, as grouping keeps NULL as a group.
    """
    df = _text(spark, tables_dir)
    present = F.col("line").isNotNull()
    blank = present & F.col("text").rlike(r"\A[ \t\f]*\z")
    size = F.coalesce(utf8_length("line"), F.lit(0))
    facts = F.array(
        F.struct(
            F.lit(0).alias("kind"),
            F.col("line_no").alias("line_no"),
            F.lit(None).cast("timestamp_ntz").alias("landed_at"),
            F.col("line_id").alias("line_id"),
            present.cast("int").alias("present"),
            blank.cast("int").alias("blank"),
            size.alias("size"),
            F.length("text").alias("chars"),
        ),
        F.struct(
            F.lit(1).alias("kind"),
            F.lit(None).cast("bigint").alias("line_no"),
            F.col("landed_at").alias("landed_at"),
            F.lit(None).cast("bigint").alias("line_id"),
            F.lit(0).alias("present"),
            F.lit(0).alias("blank"),
            F.lit(0).alias("size"),
            F.lit(None).cast("int").alias("chars"),
        ),
    )
    per_key = (
        df.select("file_path", F.explode(facts).alias("f"))
        .select("file_path", "f.*")
        .groupBy("file_path", "kind", "line_no", "landed_at")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum("present").alias("present"),
            F.sum("blank").alias("blank"),
            F.max("chars").alias("chars"),
            # The size of the copy with the smallest line_id: a null line as
            # 0 bytes of text, plus 1 for its LF.
            F.min(F.struct("line_id", "size"))["size"].alias("first_size"),
        )
    )
    line = F.col("kind") == 0
    return per_key.groupBy("file_path").agg(
        F.sum(F.when(line, F.col("rows"))).cast("bigint").alias("rows"),
        F.count(F.when(~line, 1)).alias("deliveries"),
        F.sum(F.when(line, F.col("rows") - F.col("present"))).cast("bigint").alias("null_lines"),
        F.sum(F.when(line, F.col("blank"))).cast("bigint").alias("blank_lines"),
        F.sum(F.when(line, F.col("first_size") + 1)).cast("bigint").alias("bytes"),
        F.max(F.when(line, F.col("chars"))).cast("int").alias("max_chars"),
    )


def approx_distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(distinct_words)``: estimated number of distinct tokens.

    HyperLogLog sketches (``lgConfigK=16``, about 0.4% relative standard
    error) are built per task and merged, so no token list is shuffled.
    """
    tokens = explode_tokens(_text(spark, tables_dir), "line")
    return tokens.agg(F.hll_sketch_estimate(F.hll_sketch_agg("word", 16)).cast("double").alias("distinct_words"))


def approx_distinct_words_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(file_path, distinct_words)``: estimated distinct tokens per file.

    Small files stay in the sketch's exact list mode, so only large files
    carry a full sketch.
    """
    tokens = explode_tokens(_text(spark, tables_dir), "line", keep=["file_path"])
    return tokens.groupBy("file_path").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("word", 16)).cast("double").alias("distinct_words")
    )


def approx_top_words(spark: SparkSession, tables_dir: str, share: float = 0.001) -> DataFrame:
    """``(word, n)``: the heavy hitters, tokens holding at least ``share`` of
    all token occurrences.

    Tasks keep frequent-items sketches, whose size doesn't depend on the number
    of distinct tokens; see :func:`linework.operators.heavy_hitters.heavy_hitters`.
    """
    from linework.operators.heavy_hitters import heavy_hitters

    tokens = explode_tokens(_text(spark, tables_dir), "line")
    return heavy_hitters(tokens, "word", share)


def token_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(file_path, word, weight)``: how characteristic each token is of each file.

    The weight is the token's count in the file times the logarithm of the
    number of files over those that hold it, so a token of every file has 0.
    """
    text = _text(spark, tables_dir)
    counts = materialize(word_count(text, "line", by=["file_path"]), "file-word-counts")
    holding = counts.groupBy("word").agg(F.count(F.lit(1)).alias("_f"))
    files = text.agg(F.count_distinct("file_path").alias("_files"))
    weight = F.col("n") * F.log(F.col("_files") / F.col("_f"))
    return counts.join(holding, "word").join(F.broadcast(files)).select("file_path", "word", weight.alias("weight"))


def token_weights_top(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """``(file_path, rank, word, weight)``: the ``k`` keywords of each file.

    They are the tokens of the highest :func:`token_weights`, compared to six
    decimals, ties by token.  Each task keeps ``k`` rows a file before the rows of a file
    meet, so a large file sends few.
    """
    order = Window.partitionBy("file_path").orderBy(F.round("weight", 6).desc(), "word")
    ranked = token_weights(spark, tables_dir).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("file_path", "rank", "word", "weight")


def word_pairs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(word, next_word, n, lift)``: how often two tokens follow each other in a line.

    ``lift`` is ``n`` over what chance would give for tokens that start and end
    pairs as often as these two.
    """
    tokens = _text(spark, tables_dir).select(token_array("line").alias("t")).where(F.size("t") > 1)
    places = F.explode(F.sequence(F.lit(0), F.size("t") - 2)).alias("i")
    pairs = tokens.select("t", places).select(F.get("t", F.col("i")).alias("word"), F.get("t", F.col("i") + 1).alias("next_word"))
    counts = materialize(count_by_key(pairs, ["word", "next_word"]), "word-pairs")
    first, last = sum_by_key(counts, ["word"], "n", "_a"), sum_by_key(counts, ["next_word"], "n", "_b")
    total = counts.agg(F.sum("n").alias("_all"))
    lift = F.col("n").cast("double") * F.col("_all") / (F.col("_a").cast("double") * F.col("_b"))
    joined = counts.join(first, "word").join(last, "next_word").join(F.broadcast(total))  # one row
    return joined.select("word", "next_word", "n", lift.alias("lift"))
