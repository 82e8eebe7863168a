"""Operators over the label history written by past segmentation runs.

Label rows are ``(run_id, customer_id, cluster, assigned_at)``.  The current
label of a ``(run, customer)`` pair is its row with the greatest
``assigned_at``; ties go to the greater cluster with null last, exact repeats
collapse, and a winning null cluster means "no label".  That rule is one
``max`` over a struct, a grouped aggregate with map-side partial merging, and
it is idempotent: merging a merged table changes nothing, and merging in any
batch order gives the same result.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions.columns import BASE_MEASURES, CUSTOMER_ID, STOCK_CODE
from basketlens.operators.agreement import ari_from_cells

RUN_ID = "run_id"
CLUSTER = "cluster"
ASSIGNED_AT = "assigned_at"
LABEL_COLUMNS = (RUN_ID, CUSTOMER_ID, CLUSTER, ASSIGNED_AT)


def latest_labels(labels: DataFrame) -> DataFrame:
    """One row per ``(run_id, customer_id)``: the winning cluster and its time.

    Struct ordering compares ``assigned_at`` first, then ``cluster`` with null
    below every value, which is exactly "greater cluster, nulls last".
    """
    best = F.max(F.struct(F.col(ASSIGNED_AT).alias("t"), F.col(CLUSTER).alias("c")))
    return (labels.groupBy(RUN_ID, CUSTOMER_ID).agg(best.alias("_w"))
            .select(RUN_ID, CUSTOMER_ID, F.col("_w.c").alias(CLUSTER),
                    F.col("_w.t").alias(ASSIGNED_AT)))


def current_labels(labels: DataFrame) -> DataFrame:
    """Latest labels that are not null: ``(run_id, customer_id, cluster)``."""
    return latest_labels(labels).filter(F.col(CLUSTER).isNotNull()).select(RUN_ID, CUSTOMER_ID, CLUSTER)


def latest_run(catalog: DataFrame, feature_set: str | None = None) -> str | None:
    """The run id with the latest ``started_at`` (of one feature set, if given).

    The catalogue holds one row per run, so this reads a handful of rows.
    """
    runs = catalog if feature_set is None else catalog.filter(F.col("feature_set") == feature_set)
    row = runs.orderBy(F.desc("started_at"), F.desc(RUN_ID)).select(RUN_ID).first()
    return row[RUN_ID] if row else None


def latest_runs(catalog: DataFrame, feature_set: str, n: int) -> list[str]:
    """The ``n`` latest run ids of one feature set, newest first."""
    rows = (catalog.filter(F.col("feature_set") == feature_set)
            .orderBy(F.desc("started_at"), F.desc(RUN_ID)).select(RUN_ID).limit(n).collect())
    return [r[RUN_ID] for r in rows]


def run_labels(labels: DataFrame, run_id: str | None, out: str = CLUSTER) -> DataFrame:
    """``(customer_id, out)``: current non-null labels of one run."""
    cur = current_labels(labels)
    return cur.filter(F.col(RUN_ID) == F.lit(run_id)).select(CUSTOMER_ID, F.col(CLUSTER).alias(out))


def label_lines(lines: DataFrame, labels: DataFrame) -> DataFrame:
    """Every line with the other columns of ``labels``, null where its customer has none.

    ``labels`` is a stored table with one row per customer.  Spark splits the lines of a
    very large customer over several tasks only if both sides are dealt out for this join
    alone, which the result of another join or an aggregate would not be.
    """
    return (lines.join(labels, CUSTOMER_ID, "left")
            .select(*lines.columns, *[c for c in labels.columns if c != CUSTOMER_ID]))


def run_pairs(labels: DataFrame) -> DataFrame:
    """Label pairs of one customer in two runs, ``run_a < run_b``.

    A customer has at most one current label per run, so it contributes at
    most ``R (R - 1) / 2`` rows for ``R`` runs; the number of runs is the size
    of the run catalogue, not of the data.
    """
    cur = current_labels(labels)
    a = cur.select(CUSTOMER_ID, F.col(RUN_ID).alias("run_a"), F.col(CLUSTER).alias("cluster_a"))
    b = cur.select(CUSTOMER_ID, F.col(RUN_ID).alias("run_b"), F.col(CLUSTER).alias("cluster_b"))
    return a.join(b, CUSTOMER_ID, "inner").filter(F.col("run_a") < F.col("run_b"))


def run_contingency(labels: DataFrame) -> DataFrame:
    """Customers per ``(run_a, run_b, cluster_a, cluster_b)`` cell."""
    return (run_pairs(labels).groupBy("run_a", "run_b", "cluster_a", "cluster_b")
            .agg(F.count(F.lit(1)).alias("n")))


def run_agreement(labels: DataFrame) -> DataFrame:
    """Adjusted Rand index of every two runs; 1 over 0 customers if they share none."""
    runs = current_labels(labels).agg(F.collect_set(RUN_ID).alias("runs"))
    pairs = (runs.select("runs", F.explode("runs").alias("run_a"))
             .select("run_a", F.explode(F.filter("runs", lambda r: r > F.col("run_a"))).alias("run_b")))
    found = ari_from_cells(run_contingency(labels), ["run_a", "run_b"])
    return (pairs.join(found, ["run_a", "run_b"], "left")
            .select("run_a", "run_b", F.coalesce("n", F.lit(0).cast("long")).alias("n"),
                    F.coalesce("ari", F.lit(1.0)).alias("ari")))


def segment_sizes(labels: DataFrame) -> DataFrame:
    """Customers per run and cluster, and their share of the run's labelled customers."""
    counts = current_labels(labels).groupBy(RUN_ID, CLUSTER).agg(F.count(F.lit(1)).alias("n_customers"))
    totals = counts.groupBy(RUN_ID).agg(F.sum("n_customers").alias("_total"))
    return (counts.join(totals, RUN_ID, "inner")
            .select(RUN_ID, CLUSTER, "n_customers",
                    (F.col("n_customers") / F.col("_total")).alias("share")))


def segment_profiles(labels: DataFrame, base: DataFrame) -> DataFrame:
    """Mean base measures of each run's segments (labelled customers with a base row)."""
    joined = current_labels(labels).join(base, CUSTOMER_ID, "inner")
    return (joined.groupBy(RUN_ID, CLUSTER)
            .agg(F.count(F.lit(1)).alias("n_customers"),
                 *[F.avg(F.col(m).cast("double")).alias(f"mean_{m}") for m in BASE_MEASURES]))


def run_overview(catalog: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per catalogued run: settings, labelled and corrected customers."""
    labelled = (current_labels(labels).groupBy(RUN_ID)
                .agg(F.count(F.lit(1)).alias("n_labelled")))
    corrected = (labels.filter(F.col(CLUSTER).isNotNull())
                 .groupBy(RUN_ID, CUSTOMER_ID).agg(F.count_distinct(CLUSTER).alias("_k"))
                 .filter(F.col("_k") >= 2)
                 .groupBy(RUN_ID).agg(F.count(F.lit(1)).alias("n_corrected")))
    return (catalog.join(labelled, RUN_ID, "left").join(corrected, RUN_ID, "left")
            .select(RUN_ID, "k", "feature_set", "started_at", F.trim("note").alias("note"),
                    F.coalesce("n_labelled", F.lit(0)).cast("long").alias("n_labelled"),
                    F.coalesce("n_corrected", F.lit(0)).cast("long").alias("n_corrected")))


def segment_item_counts(lines: DataFrame, labels: DataFrame) -> DataFrame:
    """Lines and customers per cluster and item code, for ``labels(customer_id, cluster)``.

    Lines are counted per customer and code before the join, so a customer with
    very many lines brings one row for each of its codes.
    """
    bought = (lines.filter(F.col(STOCK_CODE).isNotNull())
              .groupBy(CUSTOMER_ID, STOCK_CODE).agg(F.count(F.lit(1)).alias("n")))
    return (bought.join(labels, CUSTOMER_ID).groupBy(CLUSTER, STOCK_CODE)
            .agg(F.sum("n").alias("n_lines"), F.count(F.lit(1)).alias("n_customers")))


def signature_items(counts: DataFrame) -> DataFrame:
    """Each item's share of its cluster's lines, and that share over the item's share of all lines (``lift``)."""
    of_cluster = counts.groupBy(CLUSTER).agg(F.sum("n_lines").alias("cluster_lines"))
    of_item = counts.groupBy(STOCK_CODE).agg(F.sum("n_lines").alias("item_lines"))
    total = counts.agg(F.sum("n_lines")).first()[0]
    share = F.col("n_lines") / F.col("cluster_lines")
    return (counts.join(of_cluster, CLUSTER).join(of_item, STOCK_CODE)
            .select(CLUSTER, STOCK_CODE, "n_lines", "n_customers", share.alias("share"),
                    (share / (F.col("item_lines") / F.lit(total))).alias("lift")))


def cheapest_assignment(costs: list[list[int]]) -> list[int]:
    """The column of each row, all different, with the least total cost; there are at least as many columns as rows.

    The Hungarian method: rows are added one at a time, each along the cheapest chain of reassignments.
    """
    columns = range(len(costs[0])) if costs else ()
    row_price, column_price = [0] * len(costs), [0] * len(columns)
    owner: list[int | None] = [None] * len(columns)
    for new in range(len(costs)):
        slack: list[int | None] = [None] * len(columns)
        came_from: list[int | None] = [None] * len(columns)
        row, last, done = new, None, set()
        while True:
            for j in columns:
                if j not in done:
                    extra = costs[row][j] - row_price[row] - column_price[j]
                    if slack[j] is None or extra < slack[j]:
                        slack[j], came_from[j] = extra, last
            nearest = min((j for j in columns if j not in done), key=lambda j: slack[j])
            step = slack[nearest]
            row_price[new] += step
            for j in columns:
                if j in done:
                    row_price[owner[j]] += step
                    column_price[j] -= step
                else:
                    slack[j] -= step
            done.add(nearest)
            last = nearest
            if owner[nearest] is None:
                break
            row = owner[nearest]
        while last is not None:  # hand each column of the chain on
            before = came_from[last]
            owner[last] = new if before is None else owner[before]
            last = before
    found = {row: j for j, row in enumerate(owner) if row is not None}
    return [found[i] for i in range(len(costs))]


def match_clusters(clusters: Iterable[int], segments: Iterable[int],
                   shared: Mapping[tuple[int, int], int]) -> dict[int, int]:
    """Pair clusters one to one with earlier segments so that most customers keep theirs.

    ``shared`` counts the customers of each (cluster, segment).  As many pairs as
    possible are made; among equally good pairings the lowest cluster gets the
    lowest segment, then the next.
    """
    clusters, segments = sorted(clusters), sorted(segments)
    places: list[int | None] = [*segments, *[None] * (len(clusters) - len(segments))]
    # One digit for each cluster, the lowest first, ranks equally good pairings; customers count above all digits.
    digit = [len(places) ** (len(clusters) - 1 - i) for i in range(len(clusters))]
    customer = len(places) ** len(clusters)
    costs = [[min(j, len(segments)) * digit[i] - shared.get((c, s), 0) * customer for j, s in enumerate(places)]
             for i, c in enumerate(clusters)]
    return {c: places[j] for c, j in zip(clusters, cheapest_assignment(costs)) if places[j] is not None}


def segment_names(catalog: DataFrame, labels: DataFrame) -> list[tuple[str, str | None, int, int]]:
    """``(run_id, previous_run, cluster, segment)``: each run's clusters under names that last over the runs.

    ``labels`` are current labels.  Only the cross-counts of successive runs reach
    the driver, a few numbers for each run of the catalogue.
    """
    sizes = labels.groupBy(RUN_ID).agg(F.collect_set(CLUSTER).alias("clusters"))
    runs = catalog.join(sizes, RUN_ID).orderBy("feature_set", "started_at", RUN_ID).select("feature_set", RUN_ID, "clusters").collect()
    before = {b[RUN_ID]: a[RUN_ID] for a, b in zip(runs, runs[1:]) if a["feature_set"] == b["feature_set"]}
    shared: dict[str, dict[tuple[int, int], int]] = {}
    if before:
        pairs = labels.sparkSession.createDataFrame(list(before.items()), "run_id string, previous string")
        then = labels.select(F.col(RUN_ID).alias("previous"), CUSTOMER_ID, F.col(CLUSTER).alias("old"))
        cells = labels.join(pairs, RUN_ID).join(then, ["previous", CUSTOMER_ID]).groupBy(RUN_ID, CLUSTER, "old").count()
        for run, cluster, old, n in cells.collect():
            shared.setdefault(run, {})[cluster, old] = n
    found, names, top = [], {}, -1
    for run in runs:
        previous, clusters = before.get(run[RUN_ID]), sorted(run["clusters"])
        if previous is None:
            names, top = {c: c for c in clusters}, max(clusters)
        else:
            cells = {(c, names[old]): n for (c, old), n in shared.get(run[RUN_ID], {}).items()}
            names = match_clusters(clusters, names.values(), cells)
            for c in clusters:
                if c not in names:
                    names[c] = top = top + 1
        found += [(run[RUN_ID], previous, c, names[c]) for c in clusters]
    return found


def segment_moves(catalog: DataFrame, labels: DataFrame) -> DataFrame:
    """Each labelled customer's lasting segment in each run, the one before, and whether they differ."""
    current = current_labels(labels)
    names = labels.sparkSession.createDataFrame(
        segment_names(catalog, current), "run_id string, previous_run string, cluster int, segment int")
    named = current.join(names, [RUN_ID, CLUSTER])
    then = named.select(F.col(RUN_ID).alias("previous_run"), CUSTOMER_ID, F.col("segment").alias("previous_segment"))
    return (named.join(then, ["previous_run", CUSTOMER_ID], "left")
            .select(RUN_ID, CUSTOMER_ID, CLUSTER, "segment", "previous_segment",
                    (F.col("segment") != F.col("previous_segment")).alias("moved")))
