"""The bipartite patient-to-outcome graph.

Vertex ids derive from keys, so they are stable across runs and partitionings: a patient is
``2 * id`` and an outcome ``2 * stroke + 1``. Every patient is a vertex; an edge links a
patient to its outcome only when its smoking status is known, so patients of unknown
smoking status stay isolated. Outcome vertices exist for the outcomes seen among patients
with known smoking status.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.codebooks import MODEL
from cohortflow.operators import graph

UNKNOWN_SMOKING = MODEL["smoking_status"]["Unknown"]


def patient_vertex(id_col: str = "id"):
    """Vertex id of a patient: twice its id."""
    return F.col(id_col) * F.lit(2)


def outcome_vertex(outcome_col: str = "stroke"):
    """Vertex id of an outcome: twice the outcome plus one."""
    return F.col(outcome_col).cast("long") * F.lit(2) + F.lit(1)


def bipartite_graph(records: DataFrame, outcome_col: str = "stroke") -> tuple[DataFrame, DataFrame]:
    """``vertices(vertex_id, kind, entity_key)`` and ``edges(src, dst, weight)`` from coded patient
    records (model codes). ``weight`` counts the records behind an edge."""
    patients = records.select(
        patient_vertex().alias("vertex_id"), F.lit("patient").alias("kind"), F.col("id").cast("long").alias("entity_key")
    ).distinct()
    linked = records.where(F.col("smoking_status") != F.lit(UNKNOWN_SMOKING)).where(F.col(outcome_col).isNotNull())
    outcomes = linked.select(
        outcome_vertex(outcome_col).alias("vertex_id"), F.lit("outcome").alias("kind"), F.col(outcome_col).cast("long").alias("entity_key")
    ).distinct()
    edges = linked.groupBy(patient_vertex().alias("src"), outcome_vertex(outcome_col).alias("dst")).agg(
        F.count("*").alias("weight")
    )
    return patients.unionByName(outcomes), edges


def components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Vertices with the smallest vertex id of their connected component."""
    labels = graph.connected_components(vertices.select(F.col("vertex_id").alias("id")), edges)
    return vertices.join(labels.withColumnRenamed("id", "vertex_id"), "vertex_id").select(
        "vertex_id", "kind", "entity_key", "component"
    )


def summary(vertices: DataFrame, edges: DataFrame, comps: DataFrame) -> DataFrame:
    """One row: vertex, edge and component counts."""
    return graph.graph_totals(vertices, edges, comps)


def component_size_histogram(comps: DataFrame) -> DataFrame:
    """Number of components of each size, ascending."""
    return graph.size_histogram(comps)


def cohort_top_in_degree(model: DataFrame, k: int = 5, max_age: int = 60, outcome_col: str = "stroke") -> DataFrame:
    """Top-``k`` in-degree in the subgraph of all outcomes and the patients with hypertension
    younger than ``max_age`` (rounded age); an edge survives when both ends do. Ties go to the
    smaller vertex id.

    Every outcome vertex is kept, so the surviving edges are exactly the edges of cohort
    patients; they are built from one filtered pass over the records.
    """
    cohort = model.where((F.col("hypertension") == 1) & (F.col("age") < max_age))
    _, kept = bipartite_graph(cohort, outcome_col)
    return graph.in_degrees(kept).orderBy(F.col("in_degree").desc(), F.col("vertex_id").asc()).limit(k)


def triplets(edges: DataFrame, comps: DataFrame) -> DataFrame:
    """Every edge with the component labels of both ends.

    The destination side is the outcome vertices only: one row per outcome value, a bounded
    set, so it is broadcast and the edges are never shuffled onto the few outcome keys.
    """
    src = comps.select(F.col("vertex_id").alias("src"), F.col("component").alias("src_component"))
    dst = comps.where(F.col("kind") == "outcome").select(F.col("vertex_id").alias("dst"), F.col("component").alias("dst_component"))
    return edges.join(src, "src").join(F.broadcast(dst), "dst").select("src", "src_component", "weight", "dst", "dst_component")


def vertex_lookup(records: DataFrame, ids: list[int], outcome_col: str = "stroke") -> DataFrame:
    """The vertices among ``ids`` (repeats count once), with what they stand for.

    Ids name the patients and outcomes that can match, so one filtered pass over the records finds them.
    """
    wanted = sorted({int(i) for i in ids})
    keys = [[i // 2 for i in wanted if i % 2 == odd] for odd in (0, 1)]
    patient = F.struct(patient_vertex().alias("vertex_id"), F.lit("patient").alias("kind"), F.col("id").cast("long").alias("entity_key"))
    outcome = F.struct(
        outcome_vertex(outcome_col).alias("vertex_id"), F.lit("outcome").alias("kind"), F.col(outcome_col).cast("long").alias("entity_key")
    )
    linked = F.when(F.col("smoking_status") != F.lit(UNKNOWN_SMOKING), outcome)
    near = records.where(F.col("id").isin(keys[0]) | F.col(outcome_col).isin(keys[1]))
    return near.select(F.inline(F.array(patient, linked))).where(F.col("vertex_id").isin(wanted)).distinct()


_GRAPH_CTE = """
m AS (SELECT id, hypertension, floor(age + 0.5) AS age, stroke, smoking_status FROM stroke_patients WHERE gender <> 'Other'),
v AS (SELECT 2 * id AS vertex_id, 'patient' AS kind, id AS entity_key FROM m
      UNION ALL SELECT DISTINCT 2 * stroke + 1, 'outcome', stroke FROM m WHERE smoking_status <> 'Unknown'),
e AS (SELECT 2 * id AS src, 2 * stroke + 1 AS dst, count(*) AS weight FROM m WHERE smoking_status <> 'Unknown' GROUP BY ALL),
mn AS (SELECT dst, least(dst, min(src)) AS c FROM e GROUP BY dst),
comp AS (SELECT v.vertex_id, v.kind, v.entity_key,
                coalesce(mn_out.c, mn_in.c, v.vertex_id) AS component
         FROM v LEFT JOIN mn AS mn_out ON v.vertex_id = mn_out.dst
                LEFT JOIN e ON e.src = v.vertex_id LEFT JOIN mn AS mn_in ON mn_in.dst = e.dst)
"""

PATIENT_OUTCOME_COMPONENTS_SQL = f"WITH {_GRAPH_CTE} SELECT vertex_id, kind, entity_key, component FROM comp"
PATIENT_GRAPH_SUMMARY_SQL = f"""WITH {_GRAPH_CTE}
SELECT (SELECT count(*) FROM v) AS n_vertices, (SELECT count(*) FROM e) AS n_edges,
       (SELECT count(DISTINCT component) FROM comp) AS n_components"""
COMPONENT_SIZE_HISTOGRAM_SQL = f"""WITH {_GRAPH_CTE},
s AS (SELECT component, count(*) AS size FROM comp GROUP BY component)
SELECT size, count(*) AS n_components FROM s GROUP BY size ORDER BY size"""
HYPERTENSIVE_COHORT_TOP_IN_DEGREE_SQL = f"""WITH {_GRAPH_CTE}
SELECT e.dst AS vertex_id, count(*) AS in_degree FROM e JOIN m ON e.src = 2 * m.id
WHERE m.hypertension = 1 AND m.age < 60 GROUP BY e.dst ORDER BY in_degree DESC, vertex_id LIMIT 5"""
PATIENT_GRAPH_TRIPLETS_SQL = f"""WITH {_GRAPH_CTE}
SELECT e.src, cs.component AS src_component, e.weight, e.dst, cd.component AS dst_component
FROM e JOIN comp cs ON cs.vertex_id = e.src JOIN comp cd ON cd.vertex_id = e.dst"""
GRAPH_VERTEX_LOOKUP_SQL = f"WITH {_GRAPH_CTE} SELECT vertex_id, kind, entity_key FROM v WHERE vertex_id IN (1, 3)"
