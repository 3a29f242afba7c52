"""courtside: college-basketball analytics as Spark jobs.

The package turns landed feed payloads and league tables into clean tables,
team / player / matchup features, a versioned feature store, leak-free
training sets and splits, MLlib models, and graded predictions.

Layout:

* ``sources``   - table catalog (explicit schemas), feed parsing, payload landing, sinks
* ``functions`` - scalar column expressions (tiers, formats, decoders)
* ``operators`` - reusable DataFrame operators (latest row per key, exact
  group ranks and running totals, exact AUC, size-checked broadcast joins)
* ``plans``     - the jobs themselves, one function per job
* ``streaming`` - incremental feed loading with Structured Streaming
"""

__all__ = ["session"]
