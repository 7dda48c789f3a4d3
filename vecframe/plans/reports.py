"""Jobs that look into models and input quality: near-ties, errors by kind, repeated and rejected lines."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vecframe.functions import vectors as V
from vecframe.operators import classification, clustering as C
from vecframe.operators.ranking import exact_ranks
from vecframe.plans.common import events_with_split, valid_flat_points, work_dir
from vecframe.plans.points import KMEANS_MAX_ITER, KMEANS_TOL
from vecframe.plans.text import split_lines
from vecframe.sources import tables, text_lines


def vote_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Votes of every class for every binned test row, to inspect near-ties of the vote-count classifier."""
    train, test = tables.binned_sets(spark, folder)
    classes = sorted(r["label"] for r in train.select("label").distinct().collect())
    if not classes:
        return spark.createDataFrame([], "event_id long, class int, votes long")
    cell = F.posexplode("bins").alias("dim", "bin")
    counts = train.select("label", cell).groupBy("dim", "bin").agg(
        *(F.count_if(F.col("label") == c).alias(f"v{i}") for i, c in enumerate(classes)))
    # A row without a matching bin keeps its cells, so every test row gets all classes.
    cells = test.select("event_id", F.posexplode_outer("bins").alias("dim", "bin"))
    sums = cells.join(counts, ["dim", "bin"], "left").groupBy("event_id").agg(
        *(F.coalesce(F.sum(f"v{i}"), F.lit(0)).alias(f"v{i}") for i in range(len(classes))))
    scores = F.array(*(F.struct(F.lit(c).cast("int").alias("class"), F.col(f"v{i}").alias("votes")) for i, c in enumerate(classes)))
    return sums.select("event_id", F.inline(scores))


def kmeans_cost_history(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The k-means objective after every iteration from the saved centers; it should never rise."""
    flat = valid_flat_points(spark, folder, work_dir(spark, "kmeans-cost-history", out))
    costs = []

    def note(iteration: int, centers: C.Centers) -> None:
        square = F.col("distance") * F.col("distance")
        costs.append((iteration, C.assign_nearest(flat, centers).agg(F.sum(square)).first()[0]))

    C.kmeans(flat, tables.start_centers(spark, folder), tables.POINT_DIMS, KMEANS_MAX_ITER, KMEANS_TOL, on_iteration=note)
    return spark.createDataFrame(costs, "iteration int, cost double")


def midpoint_to_center(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Every valid point moved halfway to its nearest saved center."""
    flat = valid_flat_points(spark, folder, work_dir(spark, "midpoint", out))
    centers = tables.start_centers(spark, folder)
    near = C.assign_nearest(flat, centers).join(F.broadcast(C.centers_frame(spark, centers)), "cluster")
    return near.select("point_id", "cluster", V.divide(V.add(V.pack_columns(tables.POINT_DIMS), "center"), 2).alias("midpoint"))


def evaluate_saved_model(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Confusion counts, precision, recall and area under the ROC curve of the saved weights on held-out events."""
    work = work_dir(spark, "evaluate-saved-model", out)
    test = events_with_split(spark, folder, work).filter("_valid and split = 'test'")
    flat = test.select("label", *V.flat_columns("features", tables.EVENT_DIMS))
    scored = classification.logistic_predict(flat, tables.model_weights(spark, folder)).select("label", "margin", "prediction")
    by_margin = scored.groupBy("margin", "prediction").agg(F.count_if(F.col("label") == 1).alias("p"), F.count_if(F.col("label") == 0).alias("n"))
    # Equal margins are one row, whose rank counts the label-0 events strictly below it.
    ranked = exact_ranks(by_margin, ["margin"], work, weight="n", rank_col="below")
    count = lambda column, kind: F.coalesce(F.sum(F.when(F.expr(kind), F.col(column))), F.lit(0))
    total = ranked.agg(
        count("p", "prediction = 1").alias("tp"), count("p", "prediction = 0").alias("fn"),
        count("n", "prediction = 1").alias("fp"), count("n", "prediction = 0").alias("tn"),
        F.coalesce(F.sum(F.when(F.col("prediction").isNull(), F.col("p") + F.col("n"))), F.lit(0)).alias("undecided"),
        F.sum("p").alias("_p"), F.sum("n").alias("_n"), F.sum(F.col("p") * (F.col("below") + F.col("n") / 2)).alias("_won"))
    return total.select("tp", "fn", "fp", "tn", "undecided", F.try_divide("tp", F.expr("tp + fp")).alias("precision"),
                        F.try_divide("tp", "_p").alias("recall"), F.try_divide("_won", F.expr("cast(_p as double) * _n")).alias("auc"))


def repeated_test_lines(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Held-out raw lines whose measurements also occur in train lines, with the number of those."""
    work = work_dir(spark, "repeated-test-lines", out)
    good = text_lines.valid(text_lines.parse_labeled(split_lines(spark, folder, work), keep=("line_id", "split")))
    good = work.materialize(good.select("line_id", "split", *V.flat_columns("features", text_lines.LABELED_DIMS)), "lines")
    names = V.flat_names(text_lines.LABELED_DIMS)
    train = good.filter("split = 'train'").groupBy(*names).agg(F.count("*").alias("train_copies"))
    return good.filter("split = 'test'").join(train, names).select("line_id", "train_copies")


def quarantine_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected raw lines per file and reason, with their share of the file's lines."""
    kinds = {"collision_lines": text_lines.parse_labeled, "export_lines": text_lines.parse_labeled, "point_lines": text_lines.parse_points}
    counts = reduce(DataFrame.unionByName, (
        parse(tables.table(spark, folder, name), keep=("file_name",)).groupBy(F.lit(name).alias("source"), "file_name", "reason")
        .agg(F.count("*").alias("rejected")) for name, parse in kinds.items()))
    # One more aggregate of the few rows per file, which keeps each reason's count in a map.
    files = counts.groupBy("source", "file_name").agg(
        F.sum("rejected").alias("file_lines"),
        F.collect_list(F.when(F.col("reason").isNotNull(), F.struct("reason", "rejected"))).alias("reasons"))
    return files.select("source", "file_name", "file_lines", F.inline("reasons")).select(
        "source", "file_name", "reason", "rejected", "file_lines", (F.col("rejected") / F.col("file_lines")).alias("share"))


def delivery_drift(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """How far each export's features lie from those of the earlier lines: ``(export, dim, n, ks)``.

    ``ks`` is the largest difference between the shares of values up to any number. It is reached at a value of the
    export or just below one, so only those places are looked up. An export is what follows the last dash of a file's name.
    """
    work = work_dir(spark, "delivery-drift", out)
    d = text_lines.LABELED_DIMS
    parse = lambda name, keep: text_lines.valid(text_lines.parse_labeled(tables.table(spark, folder, name), keep=keep))
    export = F.regexp_replace(F.regexp_extract("file_name", r"(?s)([^-]*)\z", 1), r"\.csv\z", "")
    known = work.materialize(parse("collision_lines", ("line_id",)).select("features"), "known")
    new = work.materialize(parse("export_lines", ("file_name",)).select(export.alias("export"), "features"), "new")
    total = known.count()
    count = lambda rows, keys: rows.select(*keys, F.posexplode("features").alias("dim", "value")).groupBy(*keys, "dim", "value").agg(F.count(F.lit(1)).alias("n"))
    # Ranks over all values of a dimension, repeats as weights: how many earlier values lie below each.
    own = work.materialize(count(new, ["export"]), "own")
    both = count(known, []).withColumnRenamed("n", "w").unionByName(own.select("dim", "value", F.lit(0).cast("long").alias("w")))
    below = exact_ranks(both.groupBy("dim", "value").agg(F.sum("w").alias("w")), ["value"], work, ["dim"], "w", "below")
    within = exact_ranks(own, ["value"], work, ["export", "dim"], "n", "before")
    sizes = new.groupBy("export").agg(F.count(F.lit(1)).alias("size"))
    placed = within.join(below, ["dim", "value"]).join(sizes, "export")
    share = lambda count: F.try_divide(count.cast("double"), F.lit(float(total)))
    apart = F.greatest(F.abs(share(F.col("below")) - F.col("before") / F.col("size")),
                       F.abs(share(F.col("below") + F.col("w")) - (F.col("before") + F.col("n")) / F.col("size")))
    return placed.groupBy("export", F.col("dim").cast("int").alias("dim")).agg(F.max("size").alias("n"), F.max(apart).alias("ks"))


def select_features(spark: SparkSession, folder: str, every: int = 5, out: str | None = None) -> DataFrame:
    """Drop the dimension that the vote-count classifier misses least, again and again: ``(step, dropped, correct, test_correct, test_accuracy)``.

    One of ``every`` train rows by id is a validation row and decides; the others are counted. Of equally
    good dimensions the lowest is dropped. Each step is one pass over the validation rows.
    """
    work = work_dir(spark, "select-features", out)
    train, test = tables.binned_sets(spark, folder)
    ranked = work.materialize(exact_ranks(train, ["event_id"], work, rank_col="_at").withColumn("_held", F.pmod("_at", F.lit(every)) == 0), "train")
    model = classification.fit_votes(ranked.filter("not _held"), inline=1_000_000)
    labels, d = sorted(model.counts), len(next(iter(model.counts.values())))
    # Every row gets the votes of each dimension for each class as columns.
    votes = [F.expr(f"cast(coalesce(get(array({', '.join(map(str, model.counts[c][j]))}), get(bins, {j})), 0) as long)").alias(f"v{j}_{i}")
             for i, c in enumerate(labels) for j in range(d)]
    voted = lambda rows, name: work.materialize(rows.select("label", *votes), name, persist=True)
    validation, test = voted(ranked.filter("_held"), "validation"), voted(test, "test")

    def right(dims: list[int]) -> F.Column:
        """Rows whose label has the most votes of these dimensions, or the lowest label among equals."""
        sums = ", ".join("+".join(f"v{j}_{i}" for j in dims) for i in range(len(labels)))
        best = f"array_position(array({sums}), array_max(array({sums})))"
        return F.count_if(F.expr(f"label = element_at(array({', '.join(map(str, labels))}), cast({best} as int))"))

    left = list(range(d))
    steps = [(None, left, validation.agg(right(left)).first()[0])]
    while len(left) > 1:
        found = validation.agg(*(right([j for j in left if j != drop]) for drop in left)).first()
        correct, drop = max(zip(found, left), key=lambda x: (x[0], -x[1]))
        left = [j for j in left if j != drop]
        steps.append((drop, left, correct))
    tested = test.agg(F.count(F.lit(1)), *(right(dims) for _, dims, _ in steps)).first()
    validation.unpersist()
    test.unpersist()
    rows = [(i, drop, correct, hits, hits / tested[0] if tested[0] else None) for i, ((drop, _, correct), hits) in enumerate(zip(steps, tested[1:]))]
    return spark.createDataFrame(rows, "step int, dropped int, correct long, test_correct long, test_accuracy double")
