"""Walk-forward training: labels, fold assignment, per-fold gradient boosting, metrics.

Folds are rows of a table, not driver-side slices: each feature row is assigned to its
test fold and to every fold whose training window holds it with one `explode`. Each
fold's model is fitted with MLlib's distributed `GBTRegressor`; only the list of fold
numbers (one per `step_days`) is brought to the driver to start the fits, some side by side.
"""

from __future__ import annotations

from collections.abc import Sequence
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.columns import hour_interval
from marketlake.settings import FEATURES, WALK_FORWARD_DAYS

DAY_S = 86_400
#: Rows of a training set that one task holds.
ROWS_IN_TASK = 200_000
#: Folds that are fitted side by side.
FITS_AT_ONCE = 8


def with_label(features: DataFrame) -> DataFrame:
    """label = next close / close - 1 when the pair's next bar opens exactly one hour later."""
    nxt = features.select("pair", (F.col("open_time") - hour_interval()).alias("open_time"), F.col("close").alias("_next"))
    return features.join(nxt, ["pair", "open_time"], "left") \
        .withColumn("label", F.col("_next") / F.col("close") - 1.0).drop("_next")


def first_midnight(features: DataFrame) -> int:
    """Epoch seconds of the UTC midnight at or before the earliest open_time (one scalar)."""
    return features.agg(F.unix_seconds(F.date_trunc("day", F.min("open_time")))).first()[0]


def walk_forward_splits(features: DataFrame, train_days: int = WALK_FORWARD_DAYS,
                        step_days: int = WALK_FORWARD_DAYS) -> DataFrame:
    """(fold, role, pair, open_time, label): every row in its test fold, and in the
    train role of each fold whose window holds it once its label is known by that
    fold's test start."""
    labelled = with_label(features)
    t0 = first_midnight(features)
    df = labelled.withColumn("t0", F.lit(t0)).withColumn("_t", F.unix_seconds("open_time") - F.col("t0"))
    train_s, step_s = train_days * DAY_S, step_days * DAY_S
    test_fold = F.floor((F.col("_t") - train_s) / step_s)
    tests = (df.where(F.col("_t") >= train_s)
             .select(test_fold.cast("int").alias("fold"), F.lit("test").alias("role"), "pair", "open_time", "label"))
    # Folds whose training window [start - train_s, start) holds t: start in (t, t + train_s].
    k_lo = F.floor((F.col("_t") - train_s) / step_s).cast("long") + 1
    k_hi = F.floor(F.col("_t") / step_s).cast("long")
    known = F.unix_seconds("available_at") + 3600 - F.col("t0")
    # A training window shorter than the step leaves rows that no fold trains on.
    trains = (df.where(F.col("label").isNotNull() & (F.greatest(k_lo, F.lit(0)) <= k_hi))
              .withColumn("fold", F.explode(F.sequence(F.greatest(k_lo, F.lit(0)), k_hi)))
              .where(known <= F.lit(train_s) + F.col("fold") * step_s)
              .select(F.col("fold").cast("int"), F.lit("train").alias("role"), "pair", "open_time", "label"))
    folds = tests.select("fold").distinct()
    return tests.unionByName(trains.join(folds, ["fold"], "left_semi"))


def training_rows(features: DataFrame, start: int, train_days: int = WALK_FORWARD_DAYS) -> DataFrame:
    """What a model retrained at `start` (epoch seconds) learns from: labelled rows of the `train_days` before
    it whose label is known by then."""
    rows = features.where(F.unix_seconds("open_time").between(start - train_days * DAY_S, start - 1))
    return with_label(rows).where(F.col("label").isNotNull() & (F.unix_seconds("available_at") + 3600 <= start))


def _complete(df: DataFrame, features: Sequence[str]) -> DataFrame:
    cond = F.lit(True)
    for f in features:
        cond = cond & F.col(f).isNotNull()
    return df.where(cond)


def _settled(rows: DataFrame, *values: str) -> DataFrame:
    """These values of the rows in an order of their own, however the rows were stored: sums of doubles
    depend on the order, and a tree's splits on the sums."""
    rows = rows.select(*values)
    return rows.repartition(rows.count() // ROWS_IN_TASK + 1, *values).sortWithinPartitions(*values)


def fit_fold(train: DataFrame, features: Sequence[str] = FEATURES, seed: int = 42, max_iter: int = 20,
             max_depth: int = 4):
    """A seeded gradient-boosted tree model fitted on one fold's complete train rows. The same rows
    give the same model."""
    assembler = VectorAssembler(inputCols=list(features), outputCol="_x")
    gbt = GBTRegressor(featuresCol="_x", labelCol="label", predictionCol="score", seed=seed,
                       maxIter=max_iter, maxDepth=max_depth)
    return Pipeline(stages=[assembler, gbt]).fit(_settled(_complete(train, features), *features, "label"))


def fold_rows(splits: DataFrame, features_df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """The folds' rows with their features; rows with a null feature are left out."""
    return _complete(splits.join(features_df.select("pair", "open_time", *features), ["pair", "open_time"], "inner"), features)


def walk_forward_scores(rows: DataFrame, features: Sequence[str] = FEATURES, seed: int = 42, max_iter: int = 20,
                        max_depth: int = 4) -> DataFrame:
    """Per fold, train on its train rows and score its test rows. `rows` come from `fold_rows`,
    best read from a table partitioned by fold and role. Returns (pair, date, fold, score)."""
    folds = sorted(r["fold"] for r in rows.where(F.col("role") == "test").select("fold").distinct().collect())

    def score(fold: int) -> DataFrame | None:
        train = rows.where((F.col("fold") == fold) & (F.col("role") == "train"))
        if train.limit(1).count() == 0:
            return None
        model = fit_fold(train, features, seed, max_iter, max_depth)
        test = rows.where((F.col("fold") == fold) & (F.col("role") == "test"))
        return model.transform(test).select("pair", F.col("open_time").alias("date"), "fold", F.col("score").cast("double"))
    # A fit is many jobs of few tasks, one after the other, so one fold alone leaves most of a cluster idle.
    with ThreadPool(FITS_AT_ONCE) as pool:
        parts = [p for p in pool.map(inheritable_thread_target(rows.sparkSession)(score), folds, chunksize=1) if p is not None]
    if not parts:
        return rows.sparkSession.createDataFrame([], "pair string, date timestamp, fold int, score double")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


#: Settings that are tried for each fold: tree depth and boosting rounds.
SETTINGS = ((2, 10), (2, 20), (4, 10), (4, 20))


def scores_by_setting(rows: DataFrame, path: str, settings: Sequence[tuple[int, int]] = SETTINGS) -> DataFrame:
    """The walk-forward scores of every setting, with its `depth` and `rounds`, written to `path` and read back.
    Fits are many small jobs, so settings are fitted side by side."""
    def score(setting: tuple[int, int]) -> None:
        depth, rounds = setting
        found = walk_forward_scores(rows, max_iter=rounds, max_depth=depth)
        found.withColumn("depth", F.lit(depth)).withColumn("rounds", F.lit(rounds)).write.parquet(f"{path}/{depth}-{rounds}")
    with ThreadPool(len(settings)) as pool:
        pool.map(inheritable_thread_target(rows.sparkSession)(score), settings)
    return rows.sparkSession.read.parquet(*(f"{path}/{depth}-{rounds}" for depth, rounds in settings))


def choose_settings(scores: DataFrame, splits: DataFrame, first: int, train_days: int = WALK_FORWARD_DAYS,
                    step_days: int = WALK_FORWARD_DAYS) -> DataFrame:
    """One row per fold and setting with its error in this fold and in all earlier ones, and whether it is chosen.

    Only the earlier error decides, so a fold's setting doesn't depend on its own test rows. Rows are judged
    if their label is known by the end of their test window; `first` is the midnight that folds are counted from."""
    tests = splits.where(F.col("role") == "test").select("fold", "pair", F.col("open_time").alias("date"), "label")
    end = first + (train_days + (F.col("fold") + 1) * step_days) * DAY_S
    off = F.when(F.unix_seconds("date") + 7200 <= end, F.abs(F.col("score") - F.col("label")))
    setting = ["depth", "rounds"]
    judged = scores.join(tests, ["fold", "pair", "date"], "left").groupBy("fold", *setting).agg(
        F.count(off).alias("judged_rows"), F.sum(off).alias("_off"))
    # These windows hold a row for each fold or setting.
    earlier = Window.partitionBy(*setting).orderBy("fold").rowsBetween(Window.unboundedPreceding, -1)
    best = Window.partitionBy("fold").orderBy(F.round("past_mae", 9).asc_nulls_last(), *setting)
    past = F.try_divide(F.sum("_off").over(earlier), F.sum("judged_rows").over(earlier))
    return (judged.withColumn("past_mae", past)
            .select("fold", *setting, "judged_rows", F.try_divide("_off", "judged_rows").alias("mae"), "past_mae",
                    (F.row_number().over(best) == 1).alias("chosen")))


def score_deciles(scores: DataFrame, splits: DataFrame) -> DataFrame:
    """Returns by score: each bar's pairs are ranked by score, and every fold reports on each tenth of the
    ranks. A bar with fewer than ten pairs leaves some tenths out."""
    tests = splits.where((F.col("role") == "test") & F.col("label").isNotNull())
    ranked = scores.join(tests.select("fold", "pair", F.col("open_time").alias("date"), "label"), ["fold", "pair", "date"])
    rank = F.row_number().over(Window.partitionBy("date").orderBy("score", "pair"))
    n = F.count(F.lit(1)).over(Window.partitionBy("date"))
    return (ranked.withColumn("decile", (F.floor(10 * (rank - 1) / n) + 1).cast("int")).groupBy("fold", "decile")
            .agg(F.count(F.lit(1)).alias("ranked_rows"), F.avg("score").alias("mean_score"), F.avg("label").alias("mean_return"),
                 F.avg((F.col("label") > 0).cast("double")).alias("win_share")))


def average_ranks(df: DataFrame, key: str, value: str, work: str) -> DataFrame:
    """(key, value, rank) of every different value of each key; ties share their average rank.

    Values are sorted across tasks, and each task's row counts are added up afterwards, so no task
    holds a whole key. The sorted values are written to the new folder `work`."""
    counts = df.groupBy(key, value).agg(F.count(F.lit(1)).alias("_n"))
    ordered = counts.repartitionByRange(key, value).sortWithinPartitions(key, value)
    # The upper bits of this number tell the task, the lower 33 the row in it.
    ordered.withColumn("_at", F.monotonically_increasing_id()).write.parquet(work)
    rows = df.sparkSession.read.parquet(work).withColumn("_task", F.shiftright("_at", 33))
    before = Window.partitionBy(key).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = rows.groupBy(key, "_task").agg(F.sum("_n").alias("_rows")).select(
        key, "_task", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    inside = F.sum("_n").over(Window.partitionBy(key, "_task").orderBy("_at"))
    return rows.withColumn("_upto", inside).join(tasks, [key, "_task"]).select(
        key, value, (F.col("_before") + F.col("_upto") - (F.col("_n") - 1) / 2.0).alias("rank"))


def spearman(df: DataFrame, key: str, x: str, y: str, work: str) -> DataFrame:
    """Spearman rank correlation of x and y per key, with average ranks for ties; null
    if either is constant. `work` is a new folder for the ranks."""
    ranked = df
    for c, name in ((x, "_rx"), (y, "_ry")):
        ranked = ranked.join(average_ranks(df, key, c, f"{work}/{c}").withColumnRenamed("rank", name), [key, c])
    return ranked.groupBy(key).agg(
        F.try_divide(F.covar_pop("_rx", "_ry"), F.stddev_pop("_rx") * F.stddev_pop("_ry")).alias("rank_corr"), F.count(F.lit(1)).alias("_n"))


def walk_forward_metrics(splits: DataFrame, scores: DataFrame, features_df: DataFrame, work: str,
                         train_days: int = WALK_FORWARD_DAYS, step_days: int = WALK_FORWARD_DAYS,
                         features: Sequence[str] = FEATURES) -> DataFrame:
    """Per scored fold: test window start, complete train rows, scored and labelled rows,
    mean absolute error and Spearman rank correlation of score against label. `work` is a new folder
    for ranks."""
    t0 = first_midnight(features_df)
    train_rows = (_complete(splits.where(F.col("role") == "train")
                            .join(features_df.select("pair", "open_time", *features), ["pair", "open_time"]),
                            features)
                  .groupBy("fold").agg(F.count(F.lit(1)).alias("train_rows")))
    tests = splits.where(F.col("role") == "test").select("fold", "pair", F.col("open_time").alias("date"), "label")
    scored = scores.join(tests, ["fold", "pair", "date"], "left")
    labelled = scored.where(F.col("label").isNotNull())
    base = scored.groupBy("fold").agg(F.count(F.lit(1)).alias("scored_rows"),
                                      F.count("label").alias("labelled_rows"))
    err = labelled.groupBy("fold").agg(F.avg(F.abs(F.col("score") - F.col("label"))).alias("mae"))
    corr = spearman(labelled, "fold", "score", "label", work)
    out = base.join(train_rows, ["fold"], "left").join(err, ["fold"], "left").join(corr, ["fold"], "left")
    test_start = F.timestamp_seconds(F.lit(t0) + (F.lit(train_days) + F.col("fold") * step_days) * DAY_S)
    return out.select(F.col("fold").cast("int"), test_start.alias("test_start"),
                      F.coalesce("train_rows", F.lit(0)).cast("long").alias("train_rows"),
                      "scored_rows", "labelled_rows", "mae",
                      F.when(F.col("_n") >= 2, F.col("rank_corr")).alias("rank_corr"))
