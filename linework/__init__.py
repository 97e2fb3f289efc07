"""linework: batch and streaming analytics over landed text lines, on Spark.

The library loads plain, delimited and fixed-width text lines, counts and
deduplicates tokens, computes grouped sums, averages, maxima and medians,
takes unions, intersections and differences of line sets, routes email
addresses by provider and exports results as sorted text, partitioned
text, XML or binary records.  Every operator is a function over Spark
DataFrames built from Spark's own expressions, so Catalyst plans it and it
runs at cluster scale.

Sub-packages:

* ``functions``  column expressions (line text, tokens, strict integers, providers)
* ``sources``    readers for landing tables and raw text files
* ``operators``  DataFrame -> DataFrame transformations
* ``sinks``      text, routed text, XML and binary-record writers
* ``plans``      end-to-end jobs over a folder of landing tables
* ``streaming``  Structured Streaming versions of the jobs
"""

__version__ = "0.1.0"
