"""Jobs over the label history of past segmentation runs and the run catalogue."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.functions.columns import BASE_MEASURES, CUSTOMER_ID
from basketlens.operators import agreement
from basketlens.operators import clustering as km
from basketlens.operators import labels as lab
from basketlens.plans import segmentation as seg
from basketlens.plans.common import cleaned_lines, write_stage
from basketlens.plans.customers import CUSTOMER_BASE_TABLE_SQL
from basketlens.plans.features import scaled_base_items
from basketlens.plans.lines import CLEANED_LINES_SQL
from basketlens.plans.stages import Stages
from basketlens.session import job_dir
from basketlens.sources import tables
from basketlens.sources.versioned import VersionedTable

LATEST_LABELS_SQL = """
SELECT run_id, customer_id, cluster, assigned_at FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id, customer_id
                               ORDER BY assigned_at DESC, cluster DESC NULLS LAST) AS rn
  FROM segment_runs) WHERE rn = 1
"""

_CURRENT_SQL = f"SELECT run_id, customer_id, cluster FROM ({LATEST_LABELS_SQL}) WHERE cluster IS NOT NULL"


def _labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.segment_runs(spark, data_dir)


def _catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.run_catalog(spark, data_dir)


MERGE_SEGMENT_LABELS_SQL = LATEST_LABELS_SQL


def merge_labels_into(table: VersionedTable, incoming: DataFrame) -> DataFrame:
    """Upsert label rows into the current label table; commit the next version."""
    current = table.current()
    rows = incoming.select(*lab.LABEL_COLUMNS)
    if current is not None:
        rows = current.select(*lab.LABEL_COLUMNS).unionByName(rows)
    return table.commit(lab.latest_labels(rows))


def merge_segment_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current label per run and customer, upserted into the label table."""
    table = VersionedTable(spark, f"{job_dir(spark, 'merge_segment_labels', data_dir)}/labels")
    return merge_labels_into(table, _labels(spark, data_dir))


RUN_OVERVIEW_SQL = f"""
WITH labelled AS (SELECT run_id, count(*) AS n FROM ({_CURRENT_SQL}) GROUP BY run_id),
corrected AS (
  SELECT run_id, count(*) AS n FROM (
    SELECT run_id, customer_id FROM segment_runs WHERE cluster IS NOT NULL
    GROUP BY run_id, customer_id HAVING count(DISTINCT cluster) >= 2) GROUP BY run_id)
SELECT c.run_id, c.k, c.feature_set, c.started_at, trim(c.note) AS note,
       coalesce(l.n, 0) AS n_labelled, coalesce(x.n, 0) AS n_corrected
FROM run_catalog c LEFT JOIN labelled l USING (run_id) LEFT JOIN corrected x USING (run_id)
"""


def run_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """One summary row per catalogued run."""
    return lab.run_overview(_catalog(spark, data_dir), _labels(spark, data_dir))


SEGMENT_SIZES_SQL = f"""
SELECT run_id, cluster, count(*) AS n_customers,
       count(*) / sum(count(*)) OVER (PARTITION BY run_id) AS share
FROM ({_CURRENT_SQL}) GROUP BY run_id, cluster
"""


def segment_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and share of customers per run and segment."""
    return lab.segment_sizes(_labels(spark, data_dir))


SEGMENT_PROFILES_SQL = f"""
SELECT l.run_id, l.cluster, count(*) AS n_customers,
       {", ".join(f"avg(CAST(b.{m} AS DOUBLE)) AS mean_{m}" for m in BASE_MEASURES)}
FROM ({_CURRENT_SQL}) l JOIN ({CUSTOMER_BASE_TABLE_SQL}) b USING (customer_id)
GROUP BY l.run_id, l.cluster
"""


def segment_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean spending and cart measures per run and segment."""
    base = Stages(spark, data_dir, "segment_profiles").base()
    return lab.segment_profiles(_labels(spark, data_dir), base)


_CELLS_SQL = f"""
SELECT a.run_id AS run_a, b.run_id AS run_b, a.cluster AS cluster_a, b.cluster AS cluster_b,
       count(*) AS n
FROM ({_CURRENT_SQL}) a JOIN ({_CURRENT_SQL}) b
  ON a.customer_id = b.customer_id AND a.run_id < b.run_id
GROUP BY ALL
"""

RUN_CONTINGENCY_SQL = _CELLS_SQL


def run_contingency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers cross-counted by their labels in every two runs."""
    return lab.run_contingency(_labels(spark, data_dir))


def _ari_sql(cells: str, group: str) -> str:
    g = f"{group}, " if group else ""
    on = " AND ".join(f"i.{c} = {t}.{c}" for c in group.split(", ") for t in ("a",)) if group else "TRUE"
    on_b = " AND ".join(f"i.{c} = b.{c}" for c in group.split(", ")) if group else "TRUE"
    sel = ", ".join(f"i.{c}" for c in group.split(", ")) + ", " if group else ""
    return f"""
WITH cells AS ({cells}),
i AS (SELECT {g}sum(CAST(n AS HUGEINT) * (n - 1) // 2) AS ii, sum(CAST(n AS HUGEINT)) AS nn
      FROM cells {"GROUP BY " + group if group else ""}),
a AS (SELECT {g}sum(t * (t - 1) // 2) AS aa FROM (
        SELECT {g}cluster_a, sum(CAST(n AS HUGEINT)) AS t FROM cells GROUP BY ALL) {"GROUP BY " + group if group else ""}),
b AS (SELECT {g}sum(t * (t - 1) // 2) AS bb FROM (
        SELECT {g}cluster_b, sum(CAST(n AS HUGEINT)) AS t FROM cells GROUP BY ALL) {"GROUP BY " + group if group else ""}),
parts AS (SELECT {sel}i.ii, i.nn, a.aa, b.bb, i.nn * (i.nn - 1) // 2 AS tt
          FROM i JOIN a ON {on} JOIN b ON {on_b})
SELECT {g}CAST(nn AS BIGINT) AS n,
       CASE WHEN (aa + bb) * tt - 2 * aa * bb = 0 THEN 1.0
            ELSE CAST(2 * (ii * tt - aa * bb) AS DOUBLE) / CAST((aa + bb) * tt - 2 * aa * bb AS DOUBLE) END AS ari
FROM parts
"""


RUN_AGREEMENT_SQL = _ari_sql(_CELLS_SQL, "run_a, run_b")


def run_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjusted Rand agreement of every two runs."""
    return lab.run_agreement(_labels(spark, data_dir))


def _latest_two_sql(feature_set: str) -> str:
    return f"""
SELECT run_id FROM run_catalog WHERE feature_set = '{feature_set}'
ORDER BY started_at DESC, run_id DESC LIMIT 2
"""


ADJUSTED_RAND_INDEX_SQL = _ari_sql(f"""
SELECT a.cluster AS cluster_a, b.cluster AS cluster_b, count(*) AS n
FROM ({_CURRENT_SQL}) a JOIN ({_CURRENT_SQL}) b ON a.customer_id = b.customer_id
WHERE a.run_id = (SELECT max(run_id) FILTER (WHERE rk = 1) FROM (
        SELECT run_id, row_number() OVER (ORDER BY started_at DESC, run_id DESC) AS rk
        FROM run_catalog WHERE feature_set = 'base_items'))
  AND b.run_id = (SELECT max(run_id) FILTER (WHERE rk = 2) FROM (
        SELECT run_id, row_number() OVER (ORDER BY started_at DESC, run_id DESC) AS rk
        FROM run_catalog WHERE feature_set = 'base_items'))
GROUP BY ALL
""", "")


def adjusted_rand_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agreement of the two latest spending-and-items runs."""
    labels = _labels(spark, data_dir)
    runs = lab.latest_runs(_catalog(spark, data_dir), "base_items", 2)
    if len(runs) < 2:
        raise ValueError("need two catalogued base_items runs")
    a = lab.run_labels(labels, runs[0], "label_a")
    b = lab.run_labels(labels, runs[1], "label_b")
    return agreement.adjusted_rand_index(a, b, CUSTOMER_ID)


UNLABELLED_ACTIVE_CUSTOMERS_SQL = f"""
SELECT b.customer_id, b.total_transactions, b.total_sales
FROM ({CUSTOMER_BASE_TABLE_SQL}) b
WHERE NOT EXISTS (
  SELECT 1 FROM ({_CURRENT_SQL}) l
  WHERE l.customer_id = b.customer_id
    AND l.run_id = (SELECT run_id FROM run_catalog ORDER BY started_at DESC, run_id DESC LIMIT 1))
"""


def unlabelled_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base-table customers with no label in the most recent run."""
    run = lab.latest_run(_catalog(spark, data_dir))
    base = Stages(spark, data_dir, "unlabelled_active_customers").base()
    labelled = lab.run_labels(_labels(spark, data_dir), run)
    return (base.join(labelled, CUSTOMER_ID, "left_anti")
            .select(CUSTOMER_ID, "total_transactions", "total_sales"))


def _latest_run_sql(feature_set: str) -> str:
    return (f"(SELECT run_id FROM run_catalog WHERE feature_set = '{feature_set}' "
            f"ORDER BY started_at DESC, run_id DESC LIMIT 1)")


LATEST_BASE_ITEMS_LABELS_SQL = f"SELECT customer_id, cluster FROM ({_CURRENT_SQL}) WHERE run_id = {_latest_run_sql('base_items')}"


LABEL_LINES_WITH_RUNS_SQL = f"""
SELECT c.*, t.cluster AS threshold_cluster, p.cluster AS pca_cluster
FROM ({CLEANED_LINES_SQL}) c
LEFT JOIN (SELECT customer_id, cluster FROM ({_CURRENT_SQL}) WHERE run_id = {_latest_run_sql('items')}) t
  USING (customer_id)
LEFT JOIN (SELECT customer_id, cluster FROM ({_CURRENT_SQL}) WHERE run_id = {_latest_run_sql('components')}) p
  USING (customer_id)
"""


def label_lines_with_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cleaned line with its customer's labels from the latest item and component runs.

    Both runs' labels are first combined into one row per customer and written,
    so the lines take part in a single join.
    """
    catalog, labels = _catalog(spark, data_dir), _labels(spark, data_dir)
    item_run = lab.latest_run(catalog, "items")
    pca_run = lab.latest_run(catalog, "components")
    cur = lab.current_labels(labels).filter(F.col(lab.RUN_ID).isin([r for r in (item_run, pca_run) if r]))
    per_customer = cur.groupBy(CUSTOMER_ID).agg(
        F.max(F.when(F.col(lab.RUN_ID) == F.lit(item_run), F.col(lab.CLUSTER))).alias("threshold_cluster"),
        F.max(F.when(F.col(lab.RUN_ID) == F.lit(pca_run), F.col(lab.CLUSTER))).alias("pca_cluster"))
    stages = Stages(spark, data_dir, "label_lines_with_runs")
    both = stages.table("labels", lambda: per_customer)
    return stages.table("labelled_lines", lambda: lab.label_lines(stages.cleaned(), both))


def run_centres(features: DataFrame, labels: DataFrame, column: str = "_x") -> tuple[list[int], list[list[float]]]:
    """The clusters of ``labels(customer_id, run_label)`` in ascending order and the mean features of their customers."""
    rows = (features.join(labels, CUSTOMER_ID, "inner").groupBy("run_label")
            .agg(Summarizer.mean(array_to_vector(column)).alias("m")).orderBy("run_label").collect())
    return [r["run_label"] for r in rows], [r["m"].toArray().tolist() for r in rows]


def reassign_to_run_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centres from the latest spending-and-items run; every customer to its nearest.

    Centres are the mean standardized features of the run's labelled customers
    (one vector aggregate per label), so only ``k x d`` numbers reach the
    driver; assignment runs on the executors.
    """
    catalog, labels = _catalog(spark, data_dir), _labels(spark, data_dir)
    run = lab.latest_run(catalog, "base_items")
    stages = Stages(spark, data_dir, "reassign_to_run_centroids")
    scaled = scaled_base_items(stages)
    x = F.concat(F.array(*[F.col(m) for m in BASE_MEASURES]), F.col("item_scaled"))
    feats = scaled.select(CUSTOMER_ID, x.alias("_x"))
    complete = feats.filter(~F.exists("_x", lambda v: v.isNull())).checkpoint(eager=True)
    names, centres = run_centres(complete, lab.run_labels(labels, run, "run_label"))
    base = stages.base().select(CUSTOMER_ID)
    latest = lab.latest_labels(labels).filter(F.col(lab.RUN_ID) == F.lit(run)).select(
        CUSTOMER_ID, F.col(lab.CLUSTER).alias("run_label"))
    if centres:
        nearest = km.nearest_labels(complete, centres, CUSTOMER_ID, "_x", "_i")
        label_of = F.create_map(*[v for i, n in enumerate(names) for v in (F.lit(i), F.lit(n))])
        assigned = nearest.select(CUSTOMER_ID, F.try_element_at(label_of, F.col("_i")).cast("int").alias("cluster"))
    else:
        assigned = complete.select(CUSTOMER_ID, F.lit(None).cast("int").alias("cluster"))
    return (base.join(latest, CUSTOMER_ID, "left").join(assigned, CUSTOMER_ID, "left")
            .select(CUSTOMER_ID, F.col("run_label").cast("int"), F.col("cluster").cast("int")))


def segment_agreement_with_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agreement of a fresh spending-and-items segmentation with the latest such run."""
    run = lab.latest_run(_catalog(spark, data_dir), "base_items")
    fresh = seg.segment_base_items(spark, data_dir).select(CUSTOMER_ID, F.col("cluster").alias("label_a"))
    past = lab.run_labels(_labels(spark, data_dir), run, "label_b")
    return agreement.adjusted_rand_index(fresh, past, CUSTOMER_ID).select(
        F.lit(run).alias("run_id"), "n", "ari")


SEGMENT_SIGNATURE_ITEMS_SQL = f"""
WITH bought AS (
  SELECT cluster, stock_code, customer_id FROM ({CLEANED_LINES_SQL}) JOIN ({_CURRENT_SQL}) USING (customer_id)
  WHERE stock_code IS NOT NULL AND run_id = {_latest_run_sql('base_items')})
SELECT cluster, stock_code, count(*) AS n_lines, count(DISTINCT customer_id) AS n_customers,
       count(*) / sum(count(*)) OVER (PARTITION BY cluster) AS share,
       count(*) / sum(count(*)) OVER (PARTITION BY cluster)
         / (sum(count(*)) OVER (PARTITION BY stock_code) / sum(count(*)) OVER ()) AS lift
FROM bought GROUP BY cluster, stock_code
"""


def segment_signature_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each segment of the latest spending-and-items run buys more or less often than others."""
    run = lab.latest_run(_catalog(spark, data_dir), "base_items")
    counts = lab.segment_item_counts(cleaned_lines(spark, data_dir), lab.run_labels(_labels(spark, data_dir), run))
    return lab.signature_items(write_stage(spark, counts, "segment_signature_items", "counts"))


def segment_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers followed over the runs of each feature set, under segment names that last."""
    return lab.segment_moves(_catalog(spark, data_dir), _labels(spark, data_dir))
