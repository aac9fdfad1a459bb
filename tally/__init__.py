"""tally: Spark jobs for time-use survey roll-ups and term rankings over article dumps.

The package is organised by role:

* ``tally.functions``  column expressions (line parsing, tokens, labels, wide sums)
* ``tally.sources``    readers that turn landed raw lines into typed tables
* ``tally.operators``  DataFrame-in, DataFrame-out transformations
* ``tally.plans``      end-to-end jobs that take a folder of tables and return a result
* ``tally.streaming``  Structured Streaming versions of the ingestion and ranking jobs

Every operator is built from Spark's own expressions so that Catalyst can prune
columns, push filters to the scan and keep the work inside whole-stage codegen.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
