"""Jobs that build item features, standardized features and principal components."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.functions.columns import BASE_MEASURES, CUSTOMER_ID
from basketlens.operators import components as pca_ops
from basketlens.operators import items as item_ops
from basketlens.operators.scaling import fit_scaling, scaled_expressions
from basketlens.plans.common import cleaned_lines
from basketlens.plans.customers import CUSTOMER_BASE_TABLE_SQL
from basketlens.plans.stages import WHITEN_FLOOR, Stages
from basketlens.session import job_dir
from basketlens.sources.csv_io import gather_array, read_features, write_features

# Cleaned lines with a stock code, as SQL over the tables.
_CODED_LINES_SQL = """
SELECT CAST(trunc(customer_id) AS BIGINT) AS customer_id, stock_code
FROM invoice_lines
WHERE customer_id IS NOT NULL AND NOT isnan(customer_id) AND stock_code IS NOT NULL
"""

CUSTOMER_ITEM_COUNTS_SQL = f"""
SELECT customer_id, stock_code, count(*) AS n_lines FROM ({_CODED_LINES_SQL}) l
GROUP BY customer_id, stock_code
"""


def customer_item_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per customer and item code."""
    return item_ops.customer_item_counts(cleaned_lines(spark, data_dir))


ITEM_POPULARITY_SQL = f"""
SELECT stock_code, count(*) AS n_lines FROM ({_CODED_LINES_SQL}) l GROUP BY stock_code
"""


def item_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned lines per item code."""
    return item_ops.item_popularity(cleaned_lines(spark, data_dir))


TOP_ITEMS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n_lines DESC, stock_code) AS INTEGER) AS rank, stock_code, n_lines
FROM ({ITEM_POPULARITY_SQL}) p ORDER BY n_lines DESC, stock_code LIMIT 120
"""


def top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 120 most frequent item codes, ranked."""
    return item_ops.top_items(item_ops.item_popularity(cleaned_lines(spark, data_dir)))


TOP_ITEM_MATRIX_SQL = f"""
WITH top AS ({TOP_ITEMS_SQL}),
customers AS (
  SELECT DISTINCT CAST(trunc(customer_id) AS BIGINT) AS customer_id FROM invoice_lines
  WHERE customer_id IS NOT NULL AND NOT isnan(customer_id)),
counts AS ({CUSTOMER_ITEM_COUNTS_SQL}),
grid AS (SELECT c.customer_id, t.rank, t.stock_code FROM customers c, top t)
SELECT g.customer_id, list(coalesce(n.n_lines, 0) ORDER BY g.rank) AS item_counts
FROM grid g LEFT JOIN counts n ON n.customer_id = g.customer_id AND n.stock_code = g.stock_code
GROUP BY g.customer_id
"""


def top_item_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-customer counts of the top items, every customer kept."""
    return Stages(spark, data_dir, "top_item_matrix").items()


ONE_HOT_ITEMS_SQL = """
WITH cleaned AS (
  SELECT CAST(trunc(customer_id) AS BIGINT) AS customer_id, stock_code FROM invoice_lines
  WHERE customer_id IS NOT NULL AND NOT isnan(customer_id)),
vocab AS (
  SELECT stock_code, CAST(row_number() OVER (ORDER BY stock_code) AS INTEGER) AS item_index
  FROM (SELECT DISTINCT stock_code FROM cleaned WHERE stock_code IS NOT NULL))
SELECT c.customer_id, c.stock_code, v.item_index FROM cleaned c LEFT JOIN vocab v USING (stock_code)
"""


def one_hot_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cleaned line with its code's position in the sorted vocabulary."""
    lines = cleaned_lines(spark, data_dir)
    return item_ops.one_hot_items(lines, item_ops.item_vocabulary(lines))


BASE_WITH_ITEMS_COLUMNS = (CUSTOMER_ID, *BASE_MEASURES, "item_counts")


def base_with_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base measures next to the 120 top-item counts."""
    return Stages(spark, data_dir, "base_with_items").base_with_items()


def base_with_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base measures next to the 120 component scores."""
    return Stages(spark, data_dir, "base_with_components").base_with_components()


def approx_top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate top-120 items with bounded error."""
    return item_ops.approx_top_items(cleaned_lines(spark, data_dir))


# ------------------------------------------------------------ standardization

def _population_scaling(measure: str) -> str:
    return (f"CASE WHEN {measure} IS NULL THEN NULL WHEN stddev_pop({measure}) OVER () = 0 THEN 0.0 "
            f"ELSE ({measure} - avg({measure}) OVER ()) / stddev_pop({measure}) OVER () END")


STANDARDIZE_BASE_SQL = f"""
SELECT customer_id, {", ".join(f"{_population_scaling(m)} AS {m}" for m in BASE_MEASURES)}
FROM ({CUSTOMER_BASE_TABLE_SQL}) b
"""


def standardize_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight base measures on a common scale."""
    base = Stages(spark, data_dir, "standardize_base").base()
    stats = fit_scaling(base, BASE_MEASURES)
    exprs = scaled_expressions(stats)
    return base.select(CUSTOMER_ID, *[exprs[m].alias(m) for m in BASE_MEASURES])


def standardize_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top-item counts on a common scale."""
    return Stages(spark, data_dir, "standardize_items").item_scaled()


def scaled_base_items(stages: Stages) -> DataFrame:
    """Standardized base measures and item counts (128 features)."""
    df = stages.base_with_items()
    stats = fit_scaling(df, BASE_MEASURES, {"item_counts": stages.n_item_columns()})
    exprs = scaled_expressions(stats)
    return df.select(CUSTOMER_ID, *[exprs[m].alias(m) for m in BASE_MEASURES],
                     exprs["item_counts"].alias("item_scaled"))


def scaled_base_components(stages: Stages) -> DataFrame:
    """Standardized base measures and whitened component scores (128 features)."""
    df = stages.base_with_components()
    n = stages.n_items
    stats = fit_scaling(df, BASE_MEASURES, {"scores": n})
    exprs = scaled_expressions(stats, WHITEN_FLOOR)
    return df.select(CUSTOMER_ID, *[exprs[m].alias(m) for m in BASE_MEASURES],
                     exprs["scores"].alias("scores"))


def standardize_base_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 128 features of the spending-and-items segmentation, standardized."""
    return scaled_base_items(Stages(spark, data_dir, "standardize_base_items"))


def standardize_base_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 128 features of the spending-and-components segmentation, standardized."""
    return scaled_base_components(Stages(spark, data_dir, "standardize_base_components"))


# --------------------------------------------------------------------- PCA

def pca_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variance and share of variance of each principal component."""
    model = Stages(spark, data_dir, "pca_variance").pca()
    return pca_ops.variance_table(spark, model)


def cumulative_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running share of variance by number of components."""
    model = Stages(spark, data_dir, "cumulative_variance").pca()
    return pca_ops.cumulative_variance(pca_ops.variance_table(spark, model))


def variance_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of variance kept by the first 300 components (no row if fewer)."""
    model = Stages(spark, data_dir, "variance_at").pca()
    return pca_ops.variance_at(pca_ops.variance_table(spark, model), pca_ops.MAX_COMPONENTS)


def pca_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loadings of every component on every item column."""
    model = Stages(spark, data_dir, "pca_loadings").pca()
    return pca_ops.loadings_table(spark, model, item_ops.item_columns(model.n_features))


def item_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Component scores of every customer, written as a table, key first."""
    return Stages(spark, data_dir, "item_components").components()


FEATURE_TABLES = ("base", "items", "components", "base_items", "base_components")


def feature_table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and feature counts of the five per-customer feature tables."""
    st = Stages(spark, data_dir, "feature_table_shapes")
    n_items = st.n_item_columns()
    n_scores = st.n_items
    tables = {
        "base": (st.base(), len(BASE_MEASURES)),
        "items": (st.items(), n_items),
        "components": (st.components(), n_scores),
        "base_items": (st.base_with_items(), len(BASE_MEASURES) + n_items),
        "base_components": (st.base_with_components(), len(BASE_MEASURES) + n_scores),
    }
    parts = [df.agg(F.count(F.lit(1)).alias("n_rows"))
             .select(F.lit(name).alias("table"), "n_rows", F.lit(n_cols).cast("int").alias("n_cols"))
             for name, (df, n_cols) in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def export_item_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the item matrix and the component scores as CSV; read the matrix back."""
    st = Stages(spark, data_dir, "export_item_matrix")
    folder = job_dir(spark, "export_item_matrix", data_dir)
    n_items = st.n_item_columns()
    names = item_ops.item_columns(n_items)
    write_features(st.items(), f"{folder}/threshold_item_data", array_columns={"item_counts": names})
    n_scores = st.n_items
    pcs = [f"PC{i}" for i in range(1, n_scores + 1)]
    write_features(st.components(), f"{folder}/pca_item_data", array_columns={"scores": pcs})
    back = read_features(spark, f"{folder}/threshold_item_data", key=CUSTOMER_ID)
    return back.select(CUSTOMER_ID, gather_array(back, names, "item_counts", "bigint"))
