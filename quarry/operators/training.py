"""Model training, tuning, evaluation and scoring with pyspark.ml.

Cross-validation refits preprocessing on each fold's training part, as a
pipeline inside the search would, but once per fold rather than once per
(fold, parameter) pair.
"""

from __future__ import annotations

import itertools
import json
import math
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.forests import BinnedForest, forest_scores

MAX_COMBINATIONS = 60
ROWS_PER_TASK = 50_000  # Every step of a fit starts all tasks again, so small ones cost more than they save.
MAX_STEPS = 100
STEP_TOLERANCE = 1e-7  # Relative to the largest coefficient; a Newton step squares the error.
ROUNDING = 1e-12
# Default search lists of the random forest.
RF_DEFAULT_GRID = {
    "n_estimators": [100, 200, 300],
    "max_depth": [None, 5, 10],
    "min_samples_split": [2, 5, 10],
}


@dataclass(frozen=True)
class Candidate:
    """A kind of model to tune: the settings to try, the earlier the better on a tie.

    ``fit`` takes settings and featurised rows and returns a fitted model.
    ``search`` may score all settings at once where they can share work; it takes
    what ``cross_validate`` takes, without ``fit``.
    """

    name: str
    combos: list[dict]
    fit: Callable[[dict, DataFrame], Model]
    search: Callable[..., list[float]] | None = None


def expand_grid(grid: dict[str, list] | None, defaults: dict[str, list] = RF_DEFAULT_GRID,
                max_combinations: int = MAX_COMBINATIONS) -> list[dict]:
    """Every combination, parameters sorted by name with the last one varying fastest.

    Omitted names take their default list; repeated values are dropped,
    keeping order. Invalid values and oversized grids are rejected before any
    training starts.
    """
    merged: dict[str, list] = {}
    for name in sorted({*defaults, *(grid or {})}):
        values = (grid or {}).get(name) or defaults.get(name) or []
        seen: list = []
        for v in values:
            if v not in seen:
                seen.append(v)
        merged[name] = seen
    for v in merged.get("n_estimators", []):
        if v is None or v < 1:
            raise ValueError("n_estimators must be at least 1")
    for v in merged.get("min_samples_split", []):
        if v is None or v < 2:
            raise ValueError("min_samples_split must be at least 2")
    total = math.prod(len(v) for v in merged.values())
    if total > max_combinations:
        raise ValueError(f"grid has {total} combinations, more than {max_combinations}")
    names = list(merged)
    return [dict(zip(names, combo)) for combo in itertools.product(*[merged[n] for n in names])]


def random_forest(params: dict, n_features: int, seed: int = 42) -> BinnedForest:
    """A forest for these settings that tries floor(sqrt(d)) features per split."""
    return BinnedForest(int(params.get("n_estimators", 100)), max(1, math.isqrt(n_features)), params.get("max_depth"),
                        int(params.get("min_samples_split", 2)), seed)


def logistic_regression(c: float, n_rows: int, weight_col: str | None = None) -> LogisticRegression:
    """L2 logistic regression minimising 0.5 |w|^2 + C * sum(log loss), intercept free.

    Spark minimises mean loss + regParam / 2 |w|^2, so regParam = 1 / (C n);
    without standardisation the penalty is on the raw coefficients.
    """
    lr = LogisticRegression(labelCol="label", featuresCol="features", regParam=1.0 / (c * n_rows),
                            elasticNetParam=0.0, standardization=False, fitIntercept=True,
                            maxIter=10000, tol=1e-12, family="binomial")
    if weight_col:
        lr.setWeightCol(weight_col)
    return lr


def fit_logistic(params: dict, rows: DataFrame) -> Model:
    """Logistic regression with ``C`` and ``class_weight``, none or balanced.

    Balanced rows weigh n / (2 n_c), n_c being the rows of their class, so both classes count alike.
    """
    sizes = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}  # one row per class
    n = sum(sizes.values())
    if params.get("class_weight", "none") == "none":
        return logistic_regression(params["C"], n).fit(rows)
    weight = F.lit(n / 2) / F.when(F.col("label") == 1, sizes.get(1.0, 0)).otherwise(sizes.get(0.0, 0))
    return logistic_regression(params["C"], n, "weight").fit(rows.withColumn("weight", weight))


def accuracy(predictions: DataFrame, label: str = "label", pred: str = "prediction") -> float:
    row = predictions.agg(F.avg((F.col(label) == F.col(pred)).cast("double")).alias("a")).first()
    return float(row["a"] or 0.0)


def gathered(rows: DataFrame) -> DataFrame:
    """Cached training rows in as few tasks as they need: fits go over them many times."""
    return rows.coalesce(math.ceil(rows.count() / ROWS_PER_TASK) or 1).cache()


def fold_parts(df: DataFrame, fold_col: str, k: int, featurize: Callable[[DataFrame], Callable],
               pool: ThreadPoolExecutor) -> list[tuple[DataFrame, DataFrame]]:
    """The cached, featurised training and validation rows of each fold."""
    tasks = math.ceil(df.count() / ROWS_PER_TASK) or 1

    def prepare(fold: int) -> tuple[DataFrame, DataFrame]:
        train = df.where(F.col(fold_col) != fold)
        apply = featurize(train)
        return tuple(apply(part).select("features", "label").coalesce(tasks).cache()
                     for part in (train, df.where(F.col(fold_col) == fold)))

    return list(pool.map(prepare, range(k)))


def cross_validate(df: DataFrame, fold_col: str, k: int, featurize: Callable[[DataFrame], Callable],
                   combos: list[dict], fit: Callable[[dict, DataFrame], Model], parallelism: int = 8) -> list[float]:
    """Mean accuracy over k folds for each of ``combos``, each fitted on its own."""
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        parts = fold_parts(df, fold_col, k, featurize, pool)
        found = list(pool.map(lambda job: accuracy(fit(job[0], job[1][0]).transform(job[1][1])),
                              itertools.product(combos, parts)))
    for part in itertools.chain(*parts):
        part.unpersist()
    return [sum(found[i * k:(i + 1) * k]) / k for i in range(len(combos))]


def fold_rows(df: DataFrame, fold_col: str, k: int, featurize: Callable[[DataFrame], Callable],
              parallelism: int) -> DataFrame:
    """All rows once for each fold: part (the fold), held (whether it is theirs), x and label.

    ``featurize(train_part)`` returns a function that turns rows into a featurised frame.
    """
    def prepare(fold: int) -> DataFrame:
        held = F.col(fold_col) == fold
        rows = featurize(df.where(~held))(df.withColumn("held", held))
        return rows.select(F.lit(fold).alias("part"), "held", vector_to_array("features").alias("x"), "label")

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        return reduce(DataFrame.unionAll, pool.map(prepare, range(k)))


def cross_validate_forests(df: DataFrame, fold_col: str, k: int, featurize: Callable[[DataFrame], Callable],
                           combos: list[dict], make_forest: Callable[[dict, int], BinnedForest],
                           seed: int = 42, parallelism: int = 8) -> list[float]:
    """Mean accuracy over k folds for each parameter combination of a random forest.

    All combinations share a fold's trees (see ``forest_scores``).
    """
    rows = fold_rows(df, fold_col, k, featurize, parallelism)
    forests = [make_forest(combo, seed) for combo in combos]
    limits = sorted({forest.limits for forest in forests})
    found = forest_scores(rows, len(rows.first()["x"]), forests[0].tries, limits, sorted({f.size for f in forests}), seed)
    return [sum(found.get((fold, limits.index(f.limits), f.size), 0.0) for fold in range(k)) / k for f in forests]


def logistic_sums(rows: DataFrame, weights: dict[tuple[int, int], np.ndarray],
                  scales: dict[tuple[int, int], np.ndarray]) -> dict[tuple[int, int], np.ndarray]:
    """What a Newton step needs of ``rows(part, held, x, label)``, by part and setting, from one pass.

    The sums are the log loss of training rows, its slope and its curvature, then the held
    rows and those of them predicted right. ``scales`` holds the weight of a row of each class.
    """
    def sums(x: np.ndarray, label: np.ndarray, held: np.ndarray, weight: np.ndarray, scale: np.ndarray) -> np.ndarray:
        score = x @ weight
        right = held & ((score > 0) == (label == 1))
        counts = np.where(held, 0.0, scale[label.astype(int)])
        chance = 0.5 * (1 + np.tanh(score / 2))
        loss = counts @ np.logaddexp(0, np.where(label == 1, -score, score))
        curve = (x * (counts * chance * (1 - chance))[:, None]).T @ x
        return np.concatenate([[loss], x.T @ (counts * (chance - label)), curve.ravel(), [held.sum(), right.sum()]])

    width = len(next(iter(weights.values()))) - 1

    def add_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            part, held, label = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("part", "held", "label"))
            x = batch.column("x").flatten().to_numpy().reshape(-1, width)
            x = np.column_stack([x, np.ones(len(x))])
            for key, weight in weights.items():
                if (mine := part == key[0]).any():
                    total[key] = total.get(key, 0) + sums(x[mine], label[mine], held[mine], weight, scales[key])
        yield pa.RecordBatch.from_pylist([{"part": p, "setting": s, "sums": v.tolist()} for (p, s), v in total.items()],
                                         pa.schema([("part", pa.int32()), ("setting", pa.int32()), ("sums", pa.list_(pa.float64()))]))

    found = (rows.mapInArrow(add_rows, "part int, setting int, sums array<double>")
             .select("part", "setting", F.posexplode("sums")).groupBy("part", "setting", "pos").agg(F.sum("col").alias("value"))
             .groupBy("part", "setting").agg(F.array_sort(F.collect_list(F.struct("pos", "value"))).alias("sums")))
    return {(r["part"], r["setting"]): np.array([v["value"] for v in r["sums"]]) for r in found.collect()}


def cross_validate_logistic(df: DataFrame, fold_col: str, k: int, featurize: Callable[[DataFrame], Callable],
                            combos: list[dict], parallelism: int = 8) -> list[float]:
    """Mean accuracy over k folds for each setting of ``fit_logistic``.

    All folds and settings are fitted side by side by Newton's method, so a step of all of them is
    one pass over the rows, and few steps lead to the optimum. A step that raises the loss is halved.
    """
    rows = fold_rows(df, fold_col, k, featurize, parallelism).cache()
    sizes = {part: np.zeros(2) for part in range(k)}
    for r in rows.where("not held").groupBy("part", "label").count().collect():  # one row per fold and class
        sizes[r["part"]][int(r["label"])] = r["count"]
    scales = {(part, i): np.ones(2) if combo.get("class_weight", "none") == "none" else n.sum() / (2 * np.maximum(n, 1))
              for part, n in sizes.items() for i, combo in enumerate(combos)}
    width = len(rows.first()["x"]) + 1
    penalty = np.append(np.ones(width - 1), 0)  # the intercept is free
    reached = {key: (math.inf, np.zeros(width)) for key in scales}
    steps, accuracies = {key: np.zeros(width) for key in scales}, dict.fromkeys(scales, 0.0)
    for _ in range(MAX_STEPS):
        found = logistic_sums(rows, {key: reached[key][1] + step for key, step in steps.items()}, scales)
        for key, sums in found.items():
            best, weight = reached[key]
            c, tried = combos[key[1]]["C"], weight + steps[key]
            loss = c * sums[0] + penalty @ tried ** 2 / 2
            if loss > best * (1 + ROUNDING):
                steps[key] = steps[key] / 2
            else:
                slope = c * sums[1:width + 1] + penalty * tried
                curve = c * sums[width + 1:-2].reshape(width, width) + np.diag(penalty)
                reached[key], steps[key] = (loss, tried), -np.linalg.lstsq(curve, slope)[0]
                accuracies[key] = float(sums[-1] / max(sums[-2], 1))
            if np.abs(steps[key]).max() <= STEP_TOLERANCE * max(1, np.abs(tried).max()):
                del steps[key]
        steps = {key: step for key, step in steps.items() if key in found}
        if not steps:
            break
    rows.unpersist()
    return [sum(accuracies[part, i] for part in range(k)) / k for i in range(len(combos))]


def positive_probability(col: str = "probability") -> Column:
    return vector_to_array(F.col(col))[1]


class HasFitted(Params):
    fitted = Param(Params._dummy(), "fitted", "fitted statistics as JSON", typeConverter=TypeConverters.toString)

    def getFitted(self) -> dict:
        return json.loads(self.getOrDefault(self.fitted))


class FeaturizerModel(Model, HasFitted, DefaultParamsReadable, DefaultParamsWritable):
    """Applies fitted fill values and categories; see ``Featurizer``.

    The feature function is looked up by name so the saved stage needs no
    pickled code: ``builder`` names a function registered in ``FEATURE_BUILDERS``.
    """

    builder = Param(Params._dummy(), "builder", "feature builder name", typeConverter=TypeConverters.toString)

    def __init__(self, fitted: str = "{}", builder: str = ""):
        super().__init__()
        self._set(fitted=fitted, builder=builder)

    def _transform(self, df: DataFrame) -> DataFrame:
        build = FEATURE_BUILDERS[self.getOrDefault(self.builder)]
        return build(df, self.getFitted())


class Featurizer(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Fits fill values and categories on training rows (see ``FEATURE_FITTERS``)."""

    builder = Param(Params._dummy(), "builder", "feature builder name", typeConverter=TypeConverters.toString)

    def __init__(self, builder: str = ""):
        super().__init__()
        self._set(builder=builder)

    def _fit(self, df: DataFrame) -> FeaturizerModel:
        name = self.getOrDefault(self.builder)
        fitted = FEATURE_FITTERS[name](df)
        return FeaturizerModel(fitted=json.dumps(fitted), builder=name)


# Registries of feature fitters and builders, filled by the modules that define them.
FEATURE_FITTERS: dict[str, Callable[[DataFrame], dict]] = {}
FEATURE_BUILDERS: dict[str, Callable[[DataFrame, dict], DataFrame]] = {}


def save_model(model: PipelineModel, report: DataFrame, path: str) -> str:
    """Save the fitted pipeline and then its report under ``path``, which must be new."""
    model.save(f"{path}/model")
    report.coalesce(1).write.json(f"{path}/report", ignoreNullFields=False)
    return path


def newest_model(spark, folder: str) -> str | None:
    """The path below ``folder`` where a model and its report were last saved in full, if any."""
    reports = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/*/report/_SUCCESS")
    found = reports.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(reports)
    newest = max(found or [], key=lambda status: status.getModificationTime(), default=None)
    return newest and newest.getPath().getParent().getParent().toString()


def load_model(spark, path: str) -> tuple[PipelineModel, DataFrame] | None:
    """Load the pipeline and report only when both were saved; else None."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not (fs.exists(spark._jvm.org.apache.hadoop.fs.Path(f"{path}/model/metadata"))
            and fs.exists(spark._jvm.org.apache.hadoop.fs.Path(f"{path}/report/_SUCCESS"))):
        return None
    return PipelineModel.load(f"{path}/model"), spark.read.json(f"{path}/report")
