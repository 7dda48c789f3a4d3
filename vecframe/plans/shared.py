"""Named jobs over the shared tables: ``embeddings``, ``orders``, ``lineitem``, ``events``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vecframe.functions import vectors as V
from vecframe.functions.hashing import in_sample
from vecframe.operators import binning, classification, clustering as C
from vecframe.operators.ranking import exact_ranks
from vecframe.plans.common import work_dir
from vecframe.sources import tables
from vecframe.sources.tables import EMBEDDING_DIMS

# The first k embedding rows (by vec_id) seed the clusters.
K = 10
# Components used by the reduced four-dimensional embedding jobs.
SMALL_DIMS = 4


def _embeddings(spark, folder, work, d: int, keep=("vec_id", "label")) -> DataFrame:
    valid = tables.valid_embeddings(spark, folder)
    return work.materialize(valid.select(*keep, *V.flat_columns("features", d)), f"embeddings-{d}", persist=True)


def _seed_centers(flat: DataFrame, d: int, k: int = K) -> tuple[dict[int, list[float]], dict[int, int]]:
    rows = flat.filter(F.col("vec_id").between(0, k - 1)).collect()
    centers = {int(r["vec_id"]): [float(r[f"x{j}"]) for j in range(d)] for r in rows}
    return centers, {c: c for c in centers}


def kmeans_embedding_sizes(spark: SparkSession, folder: str, max_iter: int = 3, tol: float = 0.0,
                           out: str | None = None) -> DataFrame:
    """K-means on the 64-d embeddings from rows 0..9; size of each final cluster."""
    work = work_dir(spark, "kmeans-embeddings", out)
    flat = _embeddings(spark, folder, work, EMBEDDING_DIMS)
    centers, _ = _seed_centers(flat, EMBEDDING_DIMS)
    fit = C.kmeans(flat, centers, EMBEDDING_DIMS, max_iter, tol)
    final = C.assign_nearest(flat, fit.centers)
    return final.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"))


def kmedoids_embedding_medoids(spark: SparkSession, folder: str, max_iter: int = 15, tol: float = 0.0,
                               out: str | None = None) -> DataFrame:
    """K-medoids on embedding components 0..3 from rows 0..9; final medoids and iterations."""
    work = work_dir(spark, "kmedoids-embeddings", out)
    flat = _embeddings(spark, folder, work, SMALL_DIMS)
    centers, ids = _seed_centers(flat, SMALL_DIMS)
    fit = C.kmedoids(flat, centers, "vec_id", SMALL_DIMS, max_iter, tol, init_ids=ids)
    rows = [(c, m, fit.iterations) for c, m in sorted(fit.medoid_ids.items())]
    return spark.createDataFrame(rows, "cluster int, medoid_id long, iterations int")


def _derived(flat: DataFrame) -> DataFrame:
    """Label 1 when the first two components sum to more than 0; test rows are vec_id % 5 = 0."""
    return flat.select(
        "vec_id",
        F.when(F.col("x0") + F.col("x1") > 0, 1).otherwise(0).alias("label"),
        F.when(F.pmod("vec_id", F.lit(5)) == 0, "test").otherwise("train").alias("split"),
        *[f"x{j}" for j in range(SMALL_DIMS)],
    )


def logistic_embedding_derived(spark: SparkSession, folder: str, eta: float = 0.1, lam: float = 0.01,
                               tol: float = 0.075, max_iter: int = 100, out: str | None = None) -> DataFrame:
    """Logistic fit on four embedding components with a derived label: iterations and held-out hits."""
    work = work_dir(spark, "logistic-embeddings", out)
    flat = _derived(_embeddings(spark, folder, work, SMALL_DIMS, keep=("vec_id",)))
    train, test = flat.filter("split = 'train'"), flat.filter("split = 'test'")
    fit = classification.logistic_fit(train, SMALL_DIMS, eta, lam, tol, max_iter)
    scored = classification.logistic_predict(test, fit.weights)
    hit = F.coalesce(F.col("label") == F.col("prediction"), F.lit(False))
    return scored.agg(
        F.lit(fit.iterations).cast("int").alias("iterations"),
        F.count_if(hit).cast("long").alias("correct"), F.count(F.lit(1)).cast("long").alias("total"),
    )


def naive_bayes_embedding_derived(spark: SparkSession, folder: str, bins: int = 8,
                                  out: str | None = None) -> DataFrame:
    """8-bin vote-count classifier on four embedding components with a derived label."""
    work = work_dir(spark, "votes-embeddings", out)
    flat = _derived(_embeddings(spark, folder, work, SMALL_DIMS, keep=("vec_id",)))
    vec = flat.select("vec_id", "label", "split", V.pack_columns(SMALL_DIMS).alias("features"))
    cuts = binning.collect_cuts(binning.fit_cuts(flat.filter("split = 'train'"), V.flat_names(SMALL_DIMS), work, bins))
    binned = binning.apply_bins(vec, cuts)
    model = classification.fit_votes(binned.filter("split = 'train'"))
    test = binned.filter("split = 'test'")
    predicted = classification.predict_votes(model, test, "vec_id", keep=["label"])
    hit = F.coalesce(F.col("label") == F.col("prediction"), F.lit(False))
    return predicted.agg(
        F.count_if(hit).cast("long").alias("correct"), F.count(F.lit(1)).cast("long").alias("total"),
        F.count_if("tied").cast("long").alias("ties"),
    )


def fit_cuts_orders(spark: SparkSession, folder: str, bins: int = 64, fraction: float = 0.1, seed: int = 42,
                    out: str | None = None) -> DataFrame:
    """64-bin cuts of order totals from a seeded 10% sample of orders."""
    work = work_dir(spark, "cuts-orders", out)
    orders = tables.table(spark, folder, "orders").select("o_orderkey", "o_totalprice")
    kept = orders.filter(V.is_finite(F.col("o_totalprice")) & in_sample("o_orderkey", fraction, seed))
    return binning.fit_cuts(work.materialize(kept, "sample"), ["o_totalprice"], work, bins).select("cut_index", "cut")


# Line-item measures used as the four dimensions, in dimension order.
LINEITEM_MEASURES = ("l_quantity", "l_extendedprice", "l_discount", "l_tax")


def fit_cuts_lineitem(spark: SparkSession, folder: str, bins: int = 64, out: str | None = None) -> DataFrame:
    """64-bin cuts over four line-item measures; repeated values give repeated cuts."""
    work = work_dir(spark, "cuts-lineitem", out)
    items = tables.table(spark, folder, "lineitem").select(*LINEITEM_MEASURES)
    ok = None
    for m in LINEITEM_MEASURES:
        check = V.is_finite(F.col(m).cast("double"))
        ok = check if ok is None else ok & check
    return binning.fit_cuts(items.filter(ok), LINEITEM_MEASURES, work, bins)  # a Parquet scan with a filter, cheap to repeat


def rank_event_values(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Ascending 0-based rank of each distinct (event_id, value), repeats counted before it."""
    work = work_dir(spark, "rank-event-values", out)
    ev = tables.table(spark, folder, "events").select("event_id", "value")
    kept = ev.filter(F.col("value").isNotNull() & ~F.isnan("value"))
    weighted = kept.groupBy("event_id", "value").agg(F.count(F.lit(1)).alias("_w"))
    ranked = exact_ranks(weighted, ["value", "event_id"], work, weight="_w")
    return ranked.select("event_id", "value", "rank")

