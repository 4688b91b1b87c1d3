"""tessera: rule-governed tables and keyed event streams on Spark.

The library is a set of DataFrame functions. Operators live in
``tessera.operators`` (validation, relations, listing, table changes,
event and traffic analytics), scalar column builders in
``tessera.functions``, readers and writers in ``tessera.sources``,
Structured Streaming jobs in ``tessera.streaming`` and the named jobs over
the order-service tables in ``tessera.plans``.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
