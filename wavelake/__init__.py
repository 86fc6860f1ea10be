"""wavelake: harmonize and analyze repeated international student surveys on Spark.

The package turns per-cycle raw deliveries, whose column names, codes, scales and
identifiers drift between cycles, into one harmonized student-level dataset, and then
describes, reshapes, imputes and estimates from it. Every step is a DataFrame to
DataFrame function, so Catalyst sees one lazy plan per job.

Layout:

- ``functions``: column expressions (padding, keys, rounding, repeatable uniforms).
- ``sources``: readers for raw deliveries, lookup sheets, partitioned datasets.
- ``operators``: the harmonization, description, imputation and estimation steps.
- ``plans``: end-to-end jobs that chain operators and materialize layouts.
- ``sinks``: partitioned, CSV and delta-encoded writers.
- ``streaming``: incremental ingestion of new deliveries.
"""

CYCLES = (2000, 2003, 2006, 2009, 2012, 2015, 2018, 2022)
"""The survey's cycle years, in order; ``nth_cycle`` is the 1-based position here."""

__all__ = ["CYCLES"]
