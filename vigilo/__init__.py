"""vigilo: content-protection reporting on Apache Spark.

Matches (copies of customers' titles found on sites), takedown notices,
removals, view counters and peer-to-peer sightings become daily facts,
monthly and trailing-year rankings, compliance metrics, operational KPIs and
data-quality checks.  Every operator is a ``DataFrame -> DataFrame``
function built from Spark's own relational operators, so Catalyst plans the
work and the cluster runs it.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming", "jobs"]
