"""Survival model: training with cross-validated tuning, holdout evaluation,
champion selection, persistence and scoring of uploaded rows."""

from __future__ import annotations

import datetime
import hashlib
import uuid
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.functions.strings import percent_text
from quarry.operators import evaluation as ev
from quarry.operators import training as tr
from quarry.operators.features import stratified_folds as assign_folds
from quarry.operators.ranking import with_position
from quarry.plans import features as fp
from quarry.plans.registry import passengers, training_rows
from quarry.session import run_dir, shared_dir

LABEL = "survived"
KEY = "passenger_id"
N_FEATURES = len(fp.FEATURE_NAMES)
# Reference forest of the single-fit report.
RF_FIXED = {"n_estimators": 200, "max_depth": None, "min_samples_split": 20}
LOGISTIC_C = 0.1
# Settings searched for the logistic regression.
LOGISTIC_CS = (0.01, 0.1, 1.0, 10.0)
CLASS_WEIGHTS = ("none", "balanced")
SHUFFLES = 5
# Labels shown for the predicted class: survived, did not survive.
CLASS_TEXT = {1: "存活", 0: "未存活"}
REPORT_SCHEMA = (
    "name string, n_samples bigint, holdout_rows bigint, best_params map<string,string>, cv_score double, "
    "test_accuracy double, precision double, recall double, f1 double, auc double, "
    "confusion_matrix array<array<bigint>>, roc_points array<struct<fpr:double,tpr:double>>, "
    "started_at timestamp, finished_at timestamp, position int")
REPORT_COLUMNS = [c.split()[0] for c in REPORT_SCHEMA.split(", ")[:12]]


def fit_passenger_inputs(train: DataFrame) -> dict:
    """Fill values and categories fitted on ``train`` (one aggregated row)."""
    row = fp.fitted_inputs(train).first().asDict()
    return {k: (list(v) if isinstance(v, list) else v) for k, v in row.items()}


def _lit_fill(c: str, fitted: dict) -> Column:
    v = fitted.get(f"fill_{c}")
    return F.coalesce(F.col(c), F.lit(v)) if v is not None else F.col(c)


def build_passenger_features(df: DataFrame, fitted: dict) -> DataFrame:
    """Adds ``features`` (10-value vector) and, when the label is present, ``label``.

    Rows with a scoring ``error`` get a zero vector here; scoring blanks their
    predictions afterwards.
    """
    def ind(c: str, v: str) -> Column:
        return F.coalesce((_lit_fill(c, fitted) == F.lit(v)).cast("double"), F.lit(0.0))
    values = F.array(
        _lit_fill("age", fitted).cast("double"), _lit_fill("fare", fitted).cast("double"),
        ind("sex", "female"), ind("sex", "male"), ind("embarked", "C"), ind("embarked", "Q"), ind("embarked", "S"),
        _lit_fill("pclass", fitted).cast("double"), _lit_fill("sibsp", fitted).cast("double"),
        _lit_fill("parch", fitted).cast("double"))
    values = F.transform(values, lambda x: F.coalesce(x, F.lit(0.0)))
    if "error" in df.columns:
        values = F.when(F.col("error").isNull(), values).otherwise(F.array_repeat(F.lit(0.0), N_FEATURES))
    out = df.withColumn("features", array_to_vector(values))
    if LABEL in df.columns:
        out = out.withColumn("label", F.col(LABEL).cast("double"))
    return out


tr.FEATURE_FITTERS["passenger"] = fit_passenger_inputs
tr.FEATURE_BUILDERS["passenger"] = build_passenger_features


def featurize_on(train: DataFrame):
    fitted = fit_passenger_inputs(train)
    return lambda rows: build_passenger_features(rows, fitted)


def registry_split(spark: SparkSession, base: str) -> DataFrame:
    """Training rows with their holdout split, label and key (checkpointed once)."""
    rows = training_rows(passengers(spark, base))
    return fp.holdout_split(rows)


def with_prediction(scored: DataFrame) -> DataFrame:
    p = tr.positive_probability()
    return scored.withColumn("probability_1", p).withColumn("predicted", (p > 0.5).cast("int"))


def holdout_report(pred: DataFrame) -> dict:
    """Metrics, matrix and thinned ROC points of holdout predictions, which are made once."""
    pred = pred.select(LABEL, "predicted", "probability_1").checkpoint()
    m = ev.classification_metrics(pred, LABEL, "predicted").first()
    auc = ev.roc_auc(pred, LABEL, "probability_1").first()["auc"]
    curve = ev.thin_curve(ev.roc_curve(pred, LABEL, "probability_1"), 60).orderBy("idx").collect()
    return {
        "test_accuracy": m["accuracy"], "precision": m["precision"], "recall": m["recall"], "f1": m["f1"],
        "auc": auc, "confusion_matrix": [[m["tn"], m["fp"]], [m["fn"], m["tp"]]],
        "roc_points": [{"fpr": r["fpr"], "tpr": r["tpr"]} for r in curve],
    }


def forest_candidate(grid: dict | None = None) -> tr.Candidate:
    """Random forests over ``grid``; omitted parameters take their default lists."""
    def make(params: dict, seed: int = fp.SEED):
        return tr.random_forest(params, N_FEATURES, seed)

    return tr.Candidate("RandomForest", tr.expand_grid(grid), lambda params, rows: make(params).fit(rows),
                        lambda *args, parallelism: tr.cross_validate_forests(*args, make, fp.SEED, parallelism))


def logistic_candidate(cs: tuple = LOGISTIC_CS, weights: tuple = CLASS_WEIGHTS) -> tr.Candidate:
    """Logistic regressions over every C and class weighting."""
    return tr.Candidate("LogisticRegression", [{"C": c, "class_weight": w} for c in cs for w in weights],
                        tr.fit_logistic, tr.cross_validate_logistic)


def grid_scores(train: DataFrame, candidate: tr.Candidate, parallelism: int = 8) -> list[float]:
    """Cross-validated accuracy of each of the candidate's settings."""
    folded = assign_folds(train, LABEL, KEY, fp.FOLDS, fp.SEED).cache()
    args = folded, "fold", fp.FOLDS, featurize_on, candidate.combos
    scores = (candidate.search(*args, parallelism=parallelism) if candidate.search
              else tr.cross_validate(*args, candidate.fit, parallelism))
    folded.unpersist()
    return scores


CV_SCHEMA = "n_estimators int, max_depth int, min_samples_split int, mean_accuracy double, rank int"


def grid_table(spark: SparkSession, combos: list[dict], scores: list[float]) -> DataFrame:
    """One row per combination with its mean accuracy and rank (grid order breaks ties)."""
    order = sorted(range(len(combos)), key=lambda i: (-scores[i], i))
    rank = {i: r + 1 for r, i in enumerate(order)}
    rows = [(int(c["n_estimators"]), None if c["max_depth"] is None else int(c["max_depth"]),
             int(c["min_samples_split"]), float(s), rank[i]) for i, (c, s) in enumerate(zip(combos, scores))]
    return spark.createDataFrame(rows, CV_SCHEMA)


def grid_search_random_forest(spark: SparkSession, base: str) -> DataFrame:
    """Cross-validated accuracy of every forest in the default grid, ranked.

    The search is the one the champion training runs; its table is saved
    beside the champion and reused.
    """
    return spark.read.schema(CV_SCHEMA).parquet(f"{champion_path(spark, base)}/cv")


def train_and_evaluate(spark: SparkSession, base: str, candidates: list[tr.Candidate],
                       parallelism: int = 8) -> tuple[DataFrame, PipelineModel, list[list[float]]]:
    """Split, tune each candidate by 5-fold CV, refit, evaluate on the holdout.

    Returns the report (one row per candidate, in order), the pipeline of the
    champion, and the cross-validated accuracy of every candidate's settings.
    """
    started = datetime.datetime.now(datetime.timezone.utc).replace(tzinfo=None)
    split = registry_split(spark, base).checkpoint()
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test")
    n_samples, holdout = split.count(), test.count()
    featurizer = tr.Featurizer("passenger").fit(train)
    rows = tr.gathered(featurizer.transform(train).select("features", "label"))
    reports, models, searches = [], [], []
    for candidate in candidates:
        scores = grid_scores(train, candidate, parallelism)
        best = max(range(len(scores)), key=lambda i: (scores[i], -i))
        settings = candidate.combos[best]
        model = PipelineModel([featurizer, candidate.fit(settings, rows)])
        reports.append({"name": candidate.name, "n_samples": n_samples, "holdout_rows": holdout,
                        "best_params": {k: (None if v is None else str(v)) for k, v in settings.items()},
                        "cv_score": scores[best], **holdout_report(with_prediction(model.transform(test)))})
        models.append(model)
        searches.append(scores)
    rows.unpersist()
    finished = datetime.datetime.now(datetime.timezone.utc).replace(tzinfo=None)
    lines = [{**r, "started_at": started, "finished_at": finished, "position": i} for i, r in enumerate(reports)]
    report = spark.createDataFrame([tuple(r[c.split()[0]] for c in REPORT_SCHEMA.split(", ")) for r in lines],
                                   REPORT_SCHEMA)
    champ = max(range(len(reports)), key=lambda i: (reports[i]["test_accuracy"], -i))
    return report, models[champ], searches


def model_folder(spark: SparkSession, base: str) -> str:
    """Where models of the registry at ``base`` are saved; other rows or settings lead to another folder."""
    rows = passengers(spark, base)
    content = rows.agg(F.count("*"), F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)"))).first()
    settings = (tr.RF_DEFAULT_GRID, fp.SEED, fp.FOLDS, fp.TEST_SIZE)
    digest = hashlib.sha1(repr((tuple(content), settings)).encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/models/passenger-{digest}"


def train_champion(spark: SparkSession, base: str) -> str:
    """Train, then save the champion, its search table and its report; returns their path."""
    path = f"{model_folder(spark, base)}/{uuid.uuid4().hex[:12]}"
    forests = forest_candidate()
    report, model, (scores,) = train_and_evaluate(spark, base, [forests])
    grid_table(spark, forests.combos, scores).write.parquet(f"{path}/cv")
    return tr.save_model(model, report, path)


def champion_path(spark: SparkSession, base: str) -> str:
    """The newest champion for the registry as it is now, trained first when there is none."""
    return tr.newest_model(spark, model_folder(spark, base)) or train_champion(spark, base)


def read_report(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(REPORT_SCHEMA).json(f"{path}/report")


def champion(spark: SparkSession, base: str) -> tuple[PipelineModel, DataFrame]:
    """The saved champion and its report."""
    path = champion_path(spark, base)
    return tr.load_model(spark, path)[0], read_report(spark, path)


def train_passenger_model(spark: SparkSession, base: str) -> DataFrame:
    """Search, train and save a new champion; returns the run's report, one row per candidate."""
    return read_report(spark, train_champion(spark, base)).select(*REPORT_COLUMNS)


def compare_candidates(spark: SparkSession, base: str, candidates: list[tr.Candidate]) -> DataFrame:
    """Train all ``candidates``, save the best with the report of all, and return that report.

    ``champion`` marks the highest holdout accuracy, the first on a tie.
    """
    report, model, _ = train_and_evaluate(spark, base, candidates)
    path = tr.save_model(model, report, run_dir(spark, "compared-models"))
    best = Window.orderBy(F.desc("test_accuracy"), "position")  # one row per candidate
    return read_report(spark, path).withColumn("champion", F.row_number().over(best) == 1).select(
        "name", "best_params", "cv_score", "test_accuracy", "precision", "recall", "f1", "auc", "champion")


def compare_survival_models(spark: SparkSession, base: str) -> DataFrame:
    """Random forests against logistic regressions, each tuned on its own grid."""
    return compare_candidates(spark, base, [forest_candidate(), logistic_candidate()])


def input_reliance(model: PipelineModel, rows: DataFrame, inputs: tuple = tuple(fp.SCORE_INPUTS),
                   shuffles: int = SHUFFLES, seed: int = fp.SEED) -> DataFrame:
    """Accuracy that ``model`` loses on ``rows`` when one input's values are shuffled among them.

    Each shuffle numbers the rows in another hashed order; the row at a place
    takes the value of the row that this order puts there. Returns input,
    shuffled_accuracy (the mean over all shuffles), loss and rank.
    """
    placed = with_position(rows.select(KEY, LABEL, *inputs), [F.col(KEY)], "place")
    shuffled = []
    for i in range(shuffles):
        donors = with_position(placed.select(KEY, *inputs), [F.xxhash64(KEY, F.lit(seed + i)), F.col(KEY)], "place")
        shuffled.append(placed.join(donors.select("place", F.struct(*inputs).alias("donor")), "place"))
    # Besides one variant per input there is one, named by an empty text, that changes nothing.
    variants = reduce(DataFrame.unionAll, shuffled).withColumn("input", F.explode(F.array(*map(F.lit, ("", *inputs)))))
    values = [F.when(F.col("input") == c, F.col(f"donor.{c}")).otherwise(F.col(c)).alias(c) for c in inputs]
    right = (F.col(LABEL) == F.col("predicted")).cast("double")
    found = (with_prediction(model.transform(variants.select("input", LABEL, *values)))
             .groupBy("input").agg(F.avg(right).alias("shuffled_accuracy")))
    whole = found.where("input = ''").select(F.col("shuffled_accuracy").alias("accuracy"))
    by_loss = Window.orderBy(F.desc("loss"), F.array_position(F.array(*map(F.lit, inputs)), F.col("input")))
    return (found.where("input <> ''").crossJoin(whole)  # one row
            .select("input", "shuffled_accuracy", (F.col("accuracy") - F.col("shuffled_accuracy")).alias("loss"))
            .withColumn("rank", F.row_number().over(by_loss)))


def explain_survival_model(spark: SparkSession, base: str) -> DataFrame:
    """How much the saved champion relies on each passenger input, measured on its holdout rows."""
    model, _ = champion(spark, base)
    return input_reliance(model, registry_split(spark, base).where(F.col("split") == "test"))


def select_champion(spark: SparkSession, base: str) -> DataFrame:
    """The candidate with the highest holdout accuracy; the earliest wins a tie."""
    report = read_report(spark, champion_path(spark, base))
    return report.orderBy(F.col("test_accuracy").desc(), "position").limit(1).select(
        "name", "test_accuracy", "cv_score")


def persist_passenger_model(spark: SparkSession, base: str) -> DataFrame:
    """Save the champion with its report at a new path, load both back, and confirm they agree.

    One row per candidate of the loaded report, with the saved path and
    whether the reloaded pipeline reproduces the holdout probabilities of the
    one in memory.
    """
    model, report = champion(spark, base)
    path = tr.save_model(model, report, run_dir(spark, "passenger-model"))
    reloaded, report = tr.load_model(spark, path)[0], read_report(spark, path)
    test = registry_split(spark, base).where(F.col("split") == "test")
    a = with_prediction(model.transform(test)).select(KEY, F.col("probability_1").alias("a"))
    b = with_prediction(reloaded.transform(test)).select(KEY, F.col("probability_1").alias("b"))
    same = a.join(b, KEY).agg(F.coalesce(F.max(F.abs(F.col("a") - F.col("b"))), F.lit(0.0)).alias("d"))
    return report.select("name", "test_accuracy", "cv_score", "started_at", "finished_at").crossJoin(
        same.select((F.col("d") == 0).alias("reload_identical"))).withColumn("model_path", F.lit(path))


def _holdout_fit(spark: SparkSession, base: str, estimator) -> DataFrame:
    split = registry_split(spark, base).checkpoint()
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test")
    featurizer = tr.Featurizer("passenger").fit(train)
    rows = tr.gathered(featurizer.transform(train).select("features", "label"))
    pred = with_prediction(PipelineModel([featurizer, estimator(rows).fit(rows)]).transform(test))
    rows.unpersist()
    return pred.select(KEY, LABEL, F.col("probability_1").alias("probability"), "predicted")


def fit_random_forest(spark: SparkSession, base: str) -> DataFrame:
    """Holdout predictions of a 200-tree forest with split size 20."""
    return _holdout_fit(spark, base, lambda train: tr.random_forest(RF_FIXED, N_FEATURES, fp.SEED))


def fit_logistic_regression(spark: SparkSession, base: str) -> DataFrame:
    """Holdout probabilities of L2 logistic regression with C = 0.1 at its optimum."""
    return _holdout_fit(spark, base, lambda train: tr.logistic_regression(LOGISTIC_C, train.count()))


def score_rows(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Keeps every input column; adds class, probability and their report texts."""
    scored = with_prediction(model.transform(rows))
    ok = F.col("error").isNull()
    prob = F.when(ok, F.col("probability_1"))
    pred = F.when(ok, F.col("predicted"))
    text = F.when(pred == 1, F.lit(CLASS_TEXT[1])).when(pred == 0, F.lit(CLASS_TEXT[0])).otherwise(F.lit(""))
    return scored.select(*rows.columns, pred.cast("int").alias("predicted_survived"), prob.alias("probability"),
                         text.alias("predicted_text"), percent_text(prob).alias("probability_text"))


def score_uploaded_passengers(spark: SparkSession, base: str) -> DataFrame:
    """Score every uploaded row with the saved champion; the records are written by upload to a new folder."""
    model, _ = champion(spark, base)
    path = run_dir(spark, "scored-uploads")
    rows = score_rows(model, fp.coerce_score_requests(spark, base))
    write_scored_uploads(rows, path)
    return read_scored_uploads(spark, path, rows.schema)


def write_scored_uploads(scored: DataFrame, path: str) -> str:
    """UTF-8 JSON records, one folder per upload, null fields kept."""
    (scored.withColumn("upload", F.col("upload_id")).write.mode("errorifexists").partitionBy("upload")
     .json(path, ignoreNullFields=False))
    return path


def read_scored_uploads(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).json(path).select(schema.names)
