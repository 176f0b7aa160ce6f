"""Batch and streaming text and citation analytics on Spark DataFrames.

The library turns line-oriented inputs (free text, ``key TAB value`` files,
citation edge lists, title and count files) into word and n-gram counts,
citation statistics, top-N rankings and labelled joins.  Every operator is a
function from DataFrame to DataFrame built from Spark's own expressions, so
Catalyst plans, prunes and pushes down the whole pipeline.

Packages:

* ``textcite.sources``   - line tables and text folders in, text files out.
* ``textcite.functions`` - column expressions: tokenizers, n-grams, parsing.
* ``textcite.operators`` - counting, ranking, joins, graph and sketch operators.
* ``textcite.plans``     - end-to-end batch jobs and incremental table upkeep.
* ``textcite.streaming`` - Structured Streaming versions of the counters.
* ``textcite.queries``   - each named query over a folder of line tables.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
