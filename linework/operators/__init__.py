"""DataFrame -> DataFrame transformations built from Spark expressions.

* ``tokens``         token rows, counts, distinct tokens, top-k
* ``relational``     projection, grouped count/sum/average/max, repeats, sort
* ``sets``           union, intersection, difference as one tagged aggregation
* ``text``           substring filter, first field, provider extraction
* ``parse``          delimited and fixed-width fields, score and reading lines
* ``offsets``        byte offsets of lines, block-bounded running sums
* ``stats``          exact medians without gathering a group
* ``heavy_hitters``  mergeable Misra-Gries summaries
* ``joins``          joins with small aggregates behind a measured bound
"""
