"""Co-collector networks: people linked by sharing collecting trips.

The graph is bipartite: people and trips, one edge per trip and person in the
claim evidence.  Its connected components are the networks; the rounds they
take grow with the logarithm of the longest chain of shared trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from collectorlink.operators.components import connected_components

CID = "cluster_stage1_id"


def networks(edges: DataFrame) -> DataFrame:
    """``(Object, component)`` for ``(cluster_stage1_id, Object)`` edges: the smallest id reachable over shared trips."""
    # marked by a character that sorts after person ids, trips never name a network
    trip = F.concat(F.lit("~"), F.col(CID).cast("string"))
    found = connected_components(edges.select("Object", trip.alias("trip")))
    return found.filter(~F.col("node").startswith("~")).select(F.col("node").alias("Object"), "component")


def co_collector_components(evidence: DataFrame) -> DataFrame:
    """Each person in the evidence, its network (smallest id) and network size."""
    comp = networks(evidence)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component").select("Object", "component", "size")


# --- DuckDB statement of the result, over the input tables -----------------

def _components_sql() -> str:
    from collectorlink import sqlparts as q

    return f"""WITH RECURSIVE {q.EVIDENCE_CTE},
e AS (SELECT DISTINCT cluster_stage1_id AS t, Object AS o FROM ev),
adj AS (SELECT DISTINCT x.o AS a, y.o AS b FROM e x JOIN e y ON x.t = y.t),
reach(a, b) AS (SELECT a, b FROM adj UNION SELECT r.a, adj.b FROM reach r JOIN adj ON r.b = adj.a),
comp AS (SELECT a AS Object, min(b) AS component FROM reach GROUP BY a)
SELECT Object, component, count(*) OVER (PARTITION BY component) AS size FROM comp"""


CO_COLLECTOR_COMPONENTS_SQL = _components_sql()
