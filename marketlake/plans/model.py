"""Walk-forward model jobs over the feature matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators import model as md
from marketlake.plans.features import Inputs, build_feature_matrix, read_features, write_features
from marketlake.session import run_dir
from marketlake.settings import FEATURES
from marketlake.sources import store


def _features(spark: SparkSession, root: str, out: str) -> DataFrame:
    write_features(build_feature_matrix(Inputs(spark, root), f"{out}/stage"), f"{out}/features")
    return read_features(spark, f"{out}/features")


def walk_forward_splits(spark: SparkSession, root: str) -> DataFrame:
    """Next-bar labels and walk-forward fold roles of every feature row."""
    return md.walk_forward_splits(_features(spark, root, run_dir(spark, "walk_forward_splits")))


def _folds(spark: SparkSession, root: str, out: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Features, splits, and the folds' complete rows from a table partitioned by fold and role."""
    features = _features(spark, root, out)
    splits = md.walk_forward_splits(features)
    splits.write.mode("overwrite").parquet(f"{out}/splits")
    splits = spark.read.parquet(f"{out}/splits")
    rows = md.fold_rows(splits, features)
    store.write_table(rows, f"{out}/folds", ["fold", "role"])
    return features, splits, store.read_table(spark, f"{out}/folds", schema=rows.schema).select(*rows.columns)


def _scores(spark: SparkSession, root: str, out: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    features, splits, rows = _folds(spark, root, out)
    md.walk_forward_scores(rows).write.mode("overwrite").parquet(f"{out}/scores")
    return features, splits, spark.read.parquet(f"{out}/scores")


def walk_forward_scores(spark: SparkSession, root: str) -> DataFrame:
    """One seeded gradient-boosted model per fold; scores of each fold's test rows,
    written as the scores table and read back."""
    return _scores(spark, root, run_dir(spark, "walk_forward_scores"))[2]


def walk_forward_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per-fold window, rows used and out-of-sample error of the walk-forward scores."""
    out = run_dir(spark, "walk_forward_metrics")
    features, splits, scores = _scores(spark, root, out)
    return md.walk_forward_metrics(splits, scores, features, f"{out}/ranks")


def walk_forward_tuning(spark: SparkSession, root: str) -> DataFrame:
    """Tree depth and boosting rounds chosen anew for each fold by how they did in earlier folds. The scores of
    the chosen settings are written beside the report."""
    out = run_dir(spark, "walk_forward_tuning")
    features, splits, rows = _folds(spark, root, out)
    scores = md.scores_by_setting(rows, f"{out}/tried")
    md.choose_settings(scores, splits, md.first_midnight(features)).write.parquet(f"{out}/settings")
    report = spark.read.parquet(f"{out}/settings")
    chosen = report.where("chosen").select("fold", "depth", "rounds")
    scores.join(chosen, ["fold", "depth", "rounds"], "left_semi").write.parquet(f"{out}/scores")
    return report


def score_deciles(spark: SparkSession, root: str) -> DataFrame:
    """Whether higher model scores go with higher returns: mean return per fold and tenth of the scores."""
    _, splits, scores = _scores(spark, root, run_dir(spark, "score_deciles"))
    return md.score_deciles(scores, splits)


def live_scores(spark: SparkSession, root: str, train_days: int = md.WALK_FORWARD_DAYS) -> DataFrame:
    """Score new feature rows with the most recently retrained model, that of the latest
    walk-forward fold. New rows are those from the start of its test window on; the model
    knows only the `train_days` before it."""
    out = run_dir(spark, "live_scores")
    features = _features(spark, root, out)
    span = features.agg(F.max(F.unix_seconds("open_time"))).first()[0]
    if span is None:
        return spark.createDataFrame([], "pair string, date timestamp, trained_until timestamp, score double")
    window = train_days * md.DAY_S
    first = md.first_midnight(features)
    start = first + max(1, (span - first) // window) * window
    until = F.timestamp_seconds(F.lit(start))
    model = md.fit_fold(md.training_rows(features, start, train_days))
    fresh = features.where(F.col("open_time") >= until)
    for f in FEATURES:
        fresh = fresh.where(F.col(f).isNotNull())
    return model.transform(fresh).select("pair", F.col("open_time").alias("date"),
                                         until.alias("trained_until"), F.col("score").cast("double"))
