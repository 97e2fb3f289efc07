"""Jobs over ``address_lines``: one email address per line.

The address is the line text unchanged (one trailing CR removed): spaces
and case are kept and the empty line is an address.  Every row counts,
exact duplicate rows and redelivered files included.  Providers follow the
first-dot or the after-at rule of :mod:`linework.functions.email`.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.functions.email import after_at_provider, first_dot_provider
from linework.operators.relational import count_by_key
from linework.plans.common import non_null_lines, output_dir, require_absent, write_rejects
from linework.plans.exports import emails_by_provider
from linework.sinks.text import read_text_fields

TABLE = "address_lines"
RULES = {"first_dot": first_dot_provider, "after_at": after_at_provider}


def addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-null address rows as ``address``."""
    return non_null_lines(spark, tables_dir, TABLE).select(F.col("text").alias("address"))


def address_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(address, n)``: rows per distinct address, routable or not."""
    return count_by_key(addresses(spark, tables_dir), ["address"])


def routed_counts(spark: SparkSession, tables_dir: str, rule: str = "first_dot") -> DataFrame:
    """``(address, n, provider)`` for every routed address.

    The provider is a function of the address, so rows are counted per
    address first (partial aggregation) and the rule is applied to the
    distinct addresses only.
    """
    provider = RULES[rule]
    counts = address_counts(spark, tables_dir).withColumn("provider", provider("address"))
    return counts.where(F.col("provider").isNotNull()).select("address", "n", "provider")


def unroutable_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(address, n)``: addresses the first-dot rule does not route."""
    counts = address_counts(spark, tables_dir)
    return counts.where(first_dot_provider("address").isNull())


def provider_counts(spark: SparkSession, tables_dir: str, rule: str = "first_dot") -> DataFrame:
    """``(provider, addresses, n)``: distinct routed addresses per provider
    and the rows holding them."""
    return routed_counts(spark, tables_dir, rule).groupBy("provider").agg(
        F.count(F.lit(1)).alias("addresses"), F.sum("n").alias("n")
    )


def provider_counts_after_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(provider, addresses, n)`` under the after-at rule."""
    return provider_counts(spark, tables_dir, "after_at")


def email_provider_after_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(address, provider)`` for every row kept by the after-at rule."""
    a = addresses(spark, tables_dir).withColumn("provider", after_at_provider("address"))
    return a.where(F.col("provider").isNotNull())


def _emails_by_provider(spark: SparkSession, tables_dir: str, out_dir: str | None, rule: str) -> DataFrame:
    out = output_dir(spark, out_dir, f"emails_by_provider_{rule}")
    emails_by_provider(addresses(spark, tables_dir), "address", out, rule)
    return read_text_fields(spark, out, "address string, n bigint, provider string", route="provider")


def emails_by_provider_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Count each address and write ``address TAB n`` lines into one folder
    per provider under the first-dot rule,
    the empty provider included; previous output is replaced."""
    return _emails_by_provider(spark, tables_dir, out_dir, "first_dot")


def emails_by_provider_after_at(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Like :func:`emails_by_provider_job` with the conventional after-at rule."""
    return _emails_by_provider(spark, tables_dir, out_dir, "after_at")


def approx_distinct_addresses_per_provider(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(provider, addresses)``: estimated distinct addresses per provider
    (after-at rule), from HyperLogLog sketches merged across tasks.

    With ``lgConfigK=16`` the relative standard error is about 0.4%; small
    providers stay in the sketch's exact list mode.
    """
    a = email_provider_after_at(spark, tables_dir)
    return a.groupBy("provider").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("address", 16)).cast("double").alias("addresses")
    )


def mailing_list_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """``(address, provider, n, first_seen, last_seen)``: each usable mailbox once.

    Spaces around an address and the case of its host don't matter.  Writes one
    folder per provider, and unusable lines to ``<out>_rejects``.
    """
    out = output_dir(spark, out_dir, "mailing_list")
    require_absent(spark, out, out + "_rejects")
    rows = non_null_lines(spark, tables_dir, TABLE).withColumn("text", F.trim("text"))
    usable = F.col("text").rlike(r"(?s)\A[^@]+@[^@.]+(?:\.[^@.]+)+\z")
    host = F.substring_index("text", "@", -1)
    # Only the letters A-Z of the host change.
    host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    address = F.concat(F.substring_index("text", "@", 1), F.lit("@"), host)
    found = rows.where(usable).groupBy(address.alias("address")).agg(
        F.count(F.lit(1)).alias("n"), F.min("landed_at").alias("first_seen"), F.max("landed_at").alias("last_seen")
    )
    provider = F.substring_index(F.substring_index("address", "@", -1), ".", 1)
    result = found.select("address", provider.alias("provider"), "n", "first_seen", "last_seen")
    folders = result.withColumn("list", F.col("provider")).repartitionByRange("list", "address")
    folders.write.mode("error").partitionBy("list").parquet(out)
    write_rejects(rows.where(~usable).select("file_path", "line_no"), out + "_rejects", "mailing list")
    return spark.read.parquet(out).drop("list")
