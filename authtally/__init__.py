"""authtally: per-tenant authentication event counting on Apache Spark.

The library decodes keyed topic records whose values mix registered schema
versions, gives each event its event time, counts events per tenant per UTC day
with a grace period measured on one shared stream clock, keeps a queryable
history of window counts, answers last-N-days reports, routes events by tenant,
enriches them from a changing user table and turns ingest requests into
conformed events. Every job is a DataFrame plan (batch) or a Structured
Streaming query built from the same operators.

Layout:

* ``sources``   – table readers, the schema registry, topic record handling
* ``functions`` – column expressions (wire format, conformance, event time)
* ``operators`` – DataFrame -> DataFrame building blocks
* ``plans``     – named batch jobs taking ``(spark, base_dir)``
* ``streaming`` – Structured Streaming forms of the jobs
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
