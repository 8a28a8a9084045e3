"""vigil: event analytics and data reliability on Spark.

Ingest JSON event messages with validation, key and id deduplication and
dead letters; compute daily revenue, funnel and cohort retention; check
tables for row-count anomalies, null rates and schema drift; group repeated
check failures into classified incidents; keep an incident store; and answer
upstream, downstream and impact questions over a lineage graph.

Every operator is a DataFrame-to-DataFrame function; jobs in
``vigil.plans.jobs`` wire them to tables in a data folder.
"""

__version__ = "0.1.0"
