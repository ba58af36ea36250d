"""Multi-site learning jobs over prepared samples (``site_samples``).

Sample preparation (scan, balance, splits, site partitions, scaling),
scoring and metrics, and federated training runs with their weight and
run-log outputs.
"""

from __future__ import annotations

import json
import os
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortkit.functions import unit_hash
from cohortkit.operators import federation, metrics, sampling, training
from cohortkit.plans.context import JobContext, write_table
from cohortkit.session import materialize

# The fixed linear model used to score samples: w_i = 0.1 x (i mod 5) - 0.2, bias -1.
FIXED_BIAS = -1.0


def fixed_weights(width: int) -> list[float]:
    return [0.1 * (i % 5) - 0.2 for i in range(width)]


def _samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return JobContext(spark, tables_dir).table("site_samples")


def _width(samples: DataFrame) -> int:
    widths = samples.agg(F.min(F.size("features")).alias("lo"), F.max(F.size("features")).alias("hi")).first()
    if widths["lo"] != widths["hi"]:
        raise ValueError(f"feature widths differ: {widths['lo']} to {widths['hi']}")
    return int(widths["lo"] or 0)


def scan_samples_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, positives and feature width per split; fails on unequal widths."""
    samples = _samples(spark, tables_dir)
    width = _width(samples)
    return samples.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("label") == 1).alias("positives")).withColumn(
        "width", F.lit(width).cast("int"))


def site_label_balance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, positives, positive rate and share of the split per hospital."""
    samples = _samples(spark, tables_dir)
    per = samples.groupBy("hospital_id", "split").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("label") == 1).alias("positives"))
    totals = samples.groupBy("split").agg(F.count(F.lit(1)).alias("__total"))
    return per.join(F.broadcast(totals), "split").select(
        "hospital_id", "split", "rows", "positives", (F.col("positives") / F.col("rows")).alias("positive_rate"),
        (F.col("rows") / F.col("__total")).alias("share"))


def sample_cohort_job(spark: SparkSession, tables_dir: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """A seeded 10 percent sample of the samples."""
    return sampling.sample_rows(_samples(spark, tables_dir), fraction, seed).select("row_id", "hospital_id", "label")


def oversample_minority_job(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Training rows balanced by seeded copies of the minority class."""
    train = _samples(spark, tables_dir).where(F.col("split") == "train")
    return sampling.oversample_minority(train, seed).select("row_id", "copy", "label")


def split_train_test_job(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """A fresh seeded 70/30 split of all samples."""
    return sampling.split_train_test(_samples(spark, tables_dir), 0.3, seed).select("row_id", "split")


def split_site_validation_job(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """20 percent of each hospital's training rows set aside for validation."""
    train = _samples(spark, tables_dir).where(F.col("split") == "train").withColumn("site_id", F.col("hospital_id"))
    return sampling.split_site_validation(train, "site_id", 0.2, seed).select("row_id", "site_id", "role")


def partition_iid_job(spark: SparkSession, tables_dir: str, k: int = 10, seed: int = 42) -> DataFrame:
    """Training rows cut into 10 near-equal seeded shards."""
    train = _samples(spark, tables_dir).where(F.col("split") == "train")
    return sampling.partition_iid(train, k, seed).select("row_id", "site_id")


def partition_natural_job(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """Training rows of the first three hospitals, one site each."""
    train = _samples(spark, tables_dir).where(F.col("split") == "train")
    return sampling.partition_natural(train, k).select("row_id", "hospital_id", "site_id")


def partition_dirichlet_job(spark: SparkSession, tables_dir: str, k: int = 10, alpha: float = 0.8,
                            min_rows: int = 20, seed: int = 42) -> DataFrame:
    """Training rows shared over 10 sites by label-skewed Dirichlet draws."""
    train = JobContext(spark, tables_dir).table("learning_samples").where(F.col("split") == "train")
    return sampling.partition_dirichlet(train, k, alpha, min_rows, seed).select("row_id", "site_id", "label")


def fit_scaler_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and population deviation per feature position over training rows."""
    return training.fit_scaler(_samples(spark, tables_dir).where(F.col("split") == "train"))


def standardize_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sample scaled with the training statistics."""
    samples = _samples(spark, tables_dir)
    mean, std = training.scaler_arrays(training.fit_scaler(samples.where(F.col("split") == "train")))
    return training.standardize(samples, mean, std).select("row_id", "split", "features", "label")


def _fixed_scores(samples: DataFrame) -> DataFrame:
    return metrics.linear_scores(samples, fixed_weights(_width(samples)), FIXED_BIAS)


def score_samples_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logit and probability of every sample under the fixed linear model."""
    return _fixed_scores(_samples(spark, tables_dir)).select("row_id", "z", "p")


def binary_metrics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loss, accuracy, ROC area and average precision of test rows per hospital and overall."""
    scored = _fixed_scores(_samples(spark, tables_dir).where(F.col("split") == "test"))
    return metrics.binary_metrics(scored, "hospital_id")


def auroc_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact ROC area of all samples per hospital."""
    return metrics.auroc(_fixed_scores(_samples(spark, tables_dir)), "hospital_id")


def auroc_approx_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Binned ROC area of all samples per hospital."""
    return metrics.auroc_approx(_fixed_scores(_samples(spark, tables_dir)), "hospital_id")


def aggregate_site_metrics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row-weighted mean, variance and minimum of the per-hospital test metrics."""
    per_site = binary_metrics_job(spark, tables_dir).where(F.col("hospital_id").isNotNull())
    return metrics.aggregate_site_metrics(per_site)


def average_parameters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row-weighted average of per-hospital mean feature vectors (as site weights)."""
    train = _samples(spark, tables_dir).where(F.col("split") == "train")
    cells = train.select(F.col("hospital_id").alias("site_id"), F.posexplode("features").alias("position", "x"))
    means = cells.groupBy("site_id", "position").agg(
        F.avg(F.when(~F.isnan("x"), F.col("x").cast("double"))).alias("w"))
    sizes = train.groupBy(F.col("hospital_id").alias("site_id")).agg(F.count(F.lit(1)).alias("n"))
    site_cells = means.join(sizes, "site_id").select(
        "site_id", F.lit("head").alias("part"), F.lit("w").alias("tensor"), "n", "position", "w")
    return training.average_parameters(site_cells).select(F.col("position").cast("int"), "value")


# ----------------------------------------------------------------------------
# Federated runs

class FederatedRun:
    """Training over the hospitals of the prepared samples, with what each round achieved.

    Every hospital is a site and keeps a fifth of its training rows for validation;
    features are scaled by all training rows.  ``strategy`` is shared (one model),
    personalized (a shared body, each site its own head) or local (nothing shared).
    ``out_dir`` holds the weights of every round, from which a stopped run goes on
    and all metrics follow, and the run's log.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, strategy: str = "shared", rounds: int = 30, steps: int = 2,
                 seed: int = 42, fraction_evaluate: float = 1.0, frozen: str | None = None, out_dir: str | None = None):
        if strategy not in self.STRATEGIES:
            raise ValueError(f"unknown strategy {strategy!r}; choose one of {self.STRATEGIES}")
        ctx = JobContext(spark, tables_dir)
        self.spark, self.strategy, self.fraction_evaluate = spark, strategy, fraction_evaluate
        self.settings = federation.Settings(rounds=rounds, epochs=steps, seed=seed, frozen=frozen)
        self.out_dir = out_dir or ctx.output_dir(f"run-{strategy}")
        samples = ctx.table("site_samples")
        _width(samples)
        train = samples.where(F.col("split") == "train")
        mean, std = training.scaler_arrays(training.fit_scaler(train))
        self.width = len(mean)
        roles = sampling.split_site_validation(train.select("row_id", F.col("hospital_id").alias("site_id")), "site_id", 0.2, seed)
        scaled = training.standardize(samples.select("row_id", "split", "features", "label", F.col("hospital_id").alias("site_id")), mean, std)
        dealt = scaled.join(roles.select("row_id", "role"), "row_id", "left").select(
            F.coalesce("role", "split").alias("partitioner"), F.when(F.col("role").isNull(), federation.EVERYONE).otherwise(F.col("site_id")).alias("site_id"),
            "row_id", "features", "label")
        self.shards = federation.pack_shards(dealt, seed)

    STRATEGIES = ("shared", "personalized", "local")

    def saved_rounds(self) -> list[int]:
        return [r for r in federation.saved_rounds(self.spark, self.out_dir) if r > 0]

    def state(self, until: int | None = None) -> DataFrame:
        """Weights, rows and losses of every site and round up to ``until``, trained as far as they are not stored yet."""
        settings = replace(self.settings, rounds=until or self.settings.rounds)
        return federation.train_rounds(self.shards.where("partitioner = 'fit'"), F.array(F.lit(self.strategy)), self.width, self.out_dir, settings)

    def run(self, until: int | None = None) -> DataFrame:
        """(round, scope, metric, value) of all rounds up to ``until`` (default: all), also written as a run log."""
        state = self.state(until).where("round > 0")
        rows = write_table(self._measured(state), os.path.join(self.out_dir, "metrics"))
        config = {"strategy": self.strategy, "fraction-evaluate": self.fraction_evaluate, **self.settings.log()}
        write_run_log(self.spark, rows, os.path.join(self.out_dir, "log"), state.where("site_id is not null").select("site_id").distinct().count(), config)
        return rows

    def _measured(self, state: DataFrame) -> DataFrame:
        """All rounds are scored in one pass: sites by their validation rows, the shared model by the test rows."""
        keys = ["round", "site_id"]
        used = federation.effective_weights(state).select(*keys, "weights", F.lit("val").alias("partitioner"))
        if self.fraction_evaluate < 1:
            # As many sites as the share asks for, drawn anew in each round.
            drawn = Window.partitionBy("round").orderBy(unit_hash(f"{self.settings.seed}:evaluate", F.concat_ws(":", *keys)))
            sites = Window.partitionBy("round")
            used = (used.withColumns({"place": F.row_number().over(drawn), "sites": F.count("*").over(sites)})
                    .where(F.col("place") <= F.greatest(F.lit(1), F.round(F.col("sites") * self.fraction_evaluate))).drop("place", "sites"))
        if self.strategy != "local":
            used = used.unionByName(state.where("site_id is null").select("round", F.lit(federation.EVERYONE).cast("long").alias("site_id"), "weights", F.lit("test").alias("partitioner")))
        scored = federation.score_shards(self.shards, used, keys, ["partitioner", "site_id"])
        # One number for round and site, as metrics are grouped by one.
        rounds = self.settings.rounds + 1
        scored = materialize(scored.withColumn("key", F.col("site_id") * rounds + F.col("round")))
        measured = materialize(metrics.binary_metrics(scored, "key", overall=False).withColumns(
            {"round": F.pmod("key", F.lit(rounds)).cast("int"), "site_id": F.floor(F.col("key") / rounds)}))
        per_site = metrics.aggregate_site_metrics(measured.where(F.col("site_id") != federation.EVERYONE), by=["round"])
        named = lambda suffix, value: F.struct(F.concat("metric", F.lit(suffix)).alias("metric"), F.col(value).alias("value"))
        sites = per_site.select("round", F.lit("sites").alias("scope"), F.inline(F.array(named("", "mean"), named("_var", "var"), named("_min", "min"))))
        central = long_metrics(measured.where(F.col("site_id") == federation.EVERYONE), "central", metrics.METRICS)
        losses = state.where("site_id is not null").groupBy("round").agg((F.sum(F.col("n") * F.col("train_loss")) / F.sum("n")).alias("train_loss"))
        return sites.unionByName(central).unionByName(long_metrics(losses, "train", ("train_loss",)))


def long_metrics(rows: DataFrame, scope: str, names: Sequence[str]) -> DataFrame:
    """(round, scope, metric, value) from one column per metric, as run logs hold them."""
    pairs = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in names])
    return rows.select("round", F.lit(scope).alias("scope"), F.inline(pairs))


def write_run_log(spark: SparkSession, metric_rows: DataFrame, path: str, sites: int, config: dict) -> DataFrame:
    """One JSON document per run: site count, settings and, in round order,
    each round's metrics by scope."""
    per_round = metric_rows.groupBy("round").agg(F.array_sort(F.collect_list(F.struct(
        F.concat("scope", F.lit("."), "metric").alias("name"), F.col("value").alias("value")))).alias("metrics"))
    doc = per_round.agg(F.sort_array(F.collect_list(F.struct("round", "metrics"))).alias("round_res")).select(
        F.lit(sites).alias("number_of_nodes"), F.lit(json.dumps(config, sort_keys=True)).alias("run_config"),
        "round_res")
    doc.coalesce(1).write.mode("overwrite").json(path)
    return doc


def train_per_site_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One round of local training per hospital: rows, mean loss and the new weights."""
    state = FederatedRun(spark, tables_dir, "local", rounds=1).state().where("round = 1")
    return federation.weight_parts(state).select("site_id", "n", "train_loss", "part", "values")


def train_shared_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Federated averaging over hospitals; metrics per round, weights saved."""
    return FederatedRun(spark, tables_dir, "shared").run()


def train_personalized_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shared body, per-hospital head; metrics per round, weights saved."""
    return FederatedRun(spark, tables_dir, "personalized").run()


def train_local_only_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each hospital trains alone; per-site metrics per round."""
    return FederatedRun(spark, tables_dir, "local").run()


def resume_training_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A four-round run stopped after round two and resumed from its saved weights."""
    first = FederatedRun(spark, tables_dir, rounds=4)
    first.state(until=2)
    return FederatedRun(spark, tables_dir, rounds=4, out_dir=first.out_dir).run()


def sink_model_params_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved weights of a two-round personalized run: those of each site, and the shared ones without a site."""
    state = FederatedRun(spark, tables_dir, "personalized", rounds=2).state().where("round > 0")
    return federation.weight_parts(state.select("round", "site_id", "n", "weights"))


def round_metrics_fixed(spark: SparkSession, tables_dir: str, rounds: int = 3) -> DataFrame:
    """Rounds 1..3 of the fixed linear model: aggregated per-hospital metrics
    (scope 'sites') and the overall test metrics (scope 'central')."""
    per_all = binary_metrics_job(spark, tables_dir)
    agg = metrics.aggregate_site_metrics(per_all.where(F.col("hospital_id").isNotNull()))
    sites = (agg.select("metric", F.col("mean").alias("value"))
             .unionByName(agg.select(F.concat("metric", F.lit("_var")).alias("metric"), F.col("var").alias("value")))
             .unionByName(agg.select(F.concat("metric", F.lit("_min")).alias("metric"), F.col("min").alias("value")))
             .withColumn("scope", F.lit("sites")))
    overall = per_all.where(F.col("hospital_id").isNull())
    central = None
    for m in metrics.METRICS:
        part = overall.select(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
        central = part if central is None else central.unionByName(part)
    one = sites.unionByName(central.withColumn("scope", F.lit("central")))
    rounds_df = spark.range(1, rounds + 1).select(F.col("id").cast("int").alias("round"))
    return rounds_df.crossJoin(F.broadcast(one)).select("round", "scope", "metric", "value")


def _logged_rounds(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, str]:
    """Per-round metrics of the fixed model, and the log they were written to."""
    ctx = JobContext(spark, tables_dir)
    rows = materialize(round_metrics_fixed(spark, tables_dir))
    sites = ctx.table("site_samples").select("hospital_id").distinct().count()
    log = os.path.join(ctx.output_dir("round-metrics"), "log")
    write_run_log(spark, rows, log, sites, {"model": "fixed-linear", "num-server-rounds": 3})
    return rows, log


def sink_round_metrics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-round metrics written as one run log, and returned as rows."""
    return _logged_rounds(spark, tables_dir)[0]


def learning_curve(spark: SparkSession, logs_dir: str) -> DataFrame:
    """Every run log under ``logs_dir`` as (run, round, auroc, auprc, accuracy)
    of the site-level scope."""
    docs = spark.read.json(logs_dir).withColumn("run", F.input_file_name())
    rounds = docs.select("run", F.explode("round_res").alias("r"))
    def metric(name: str) -> F.Column:
        found = F.filter("r.metrics", lambda m: m.getField("name") == F.lit(f"sites.{name}"))
        return F.get(found, F.lit(0)).getField("value").cast("double").alias(name)

    return rounds.select("run", F.col("r.round").cast("int").alias("round"),
                         metric("auroc"), metric("auprc"), metric("accuracy"))


def learning_curve_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log of the round metrics read back as a curve."""
    return learning_curve(spark, _logged_rounds(spark, tables_dir)[1])
