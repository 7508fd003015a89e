"""Model inputs for survival scoring: typed upload rows, fill values, encodings,
feature vectors and seeded stratified splits of the registry's training rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import features as fx
from quarry.plans.registry import REGISTRY_TRAINING_ROWS_SQL, passengers, training_rows
from quarry.sources.csv_files import read_uploads
from quarry.sources.files import read_attachments
from quarry.sources.tables import read_table

LABEL = "survived"
KEY = "passenger_id"
SEED = 42
TEST_SIZE = 0.2
FOLDS = 5

# The seven model inputs of an upload, in the order problems are reported.
SCORE_INPUTS = ["pclass", "sex", "age", "sibsp", "parch", "fare", "embarked"]
NUMBER_INPUTS = {"pclass": "int", "age": "double", "sibsp": "int", "parch": "int", "fare": "double"}
TEXT_INPUTS = ["sex", "embarked"]
INPUT_DEFAULTS = {"sibsp": 0, "parch": 0}
REQUIRED_INPUTS = ["pclass", "sex"]
# Other columns of an upload that scoring passes on.
UPLOAD_EXTRAS = ("row_id", "row_no", "name", "ticket")
MEDIAN_COLUMNS = ["age", "fare"]
MODE_COLUMNS = ["pclass", "sex", "embarked", "sibsp", "parch"]
CATEGORY_COLUMNS = ["sex", "embarked"]
# Ten features in model order: numbers, sex and port indicators, then counts.
FEATURE_NAMES = ["age", "fare", "sex=female", "sex=male", "embarked=C", "embarked=Q", "embarked=S",
                 "pclass", "sibsp", "parch"]
SCORE_COLUMNS = ["row_id", "upload_id", "row_no", "pclass", "sex", "age", "sibsp", "parch", "fare",
                 "embarked", "name", "ticket", "error"]


def coerce_requests(df: DataFrame) -> DataFrame:
    """Typed model inputs from uploaded text cells, with an ``error`` per row."""
    fx.select_required(df, SCORE_INPUTS)
    out = fx.coerce_columns(df, NUMBER_INPUTS, TEXT_INPUTS, INPUT_DEFAULTS, REQUIRED_INPUTS, SCORE_INPUTS)
    return out.select(*[c for c in SCORE_COLUMNS if c in out.columns])


def coerce_score_requests(spark: SparkSession, base: str) -> DataFrame:
    return coerce_requests(read_table(spark, base, "score_requests"))


def land_uploads(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Scoring rows of all ``UPLOAD_ID.csv`` files in ``folder``, and the files refused.

    A file that lacks a model input is refused whole, with every missing input
    named. Cells stay text as uploaded; empty and NaN cells are null.
    """
    found = read_uploads(read_attachments(spark, folder, "*.csv"), tuple(SCORE_INPUTS), UPLOAD_EXTRAS)
    rows = found.where("missing is null").select(
        F.col("row_id").cast("long").alias("row_id"),
        F.regexp_extract("file_name", r"^(\d+)\.csv$", 1).cast("long").alias("upload_id"),
        F.col("row_no").cast("int").alias("row_no"), *SCORE_INPUTS, "name", "ticket")
    return rows, found.where("missing is not null").select("file_name", "missing")


def registry_train(spark: SparkSession, base: str) -> DataFrame:
    return training_rows(passengers(spark, base))


def median_fills(train: DataFrame, cols: list[str] = MEDIAN_COLUMNS) -> DataFrame:
    """Per column: exact median of the training values and the rows missing it."""
    return fx.column_fills(train, cols, []).select("column", F.col("median").alias("fill_value"), "missing_rows")


def mode_fills(train: DataFrame, cols: list[str] = MODE_COLUMNS) -> DataFrame:
    """Per column: most frequent training value as text, and the rows missing it."""
    return fx.column_fills(train, [], cols).select("column", F.col("mode").alias("fill_value"), "missing_rows")


def impute_passenger_numbers(spark: SparkSession, base: str) -> DataFrame:
    return median_fills(registry_train(spark, base))


def impute_passenger_categories(spark: SparkSession, base: str) -> DataFrame:
    return mode_fills(registry_train(spark, base))


def approx_medians(train: DataFrame, cols: list[str] = MEDIAN_COLUMNS, accuracy: int = 10000) -> DataFrame:
    """Per column: a median within 1/accuracy of the rank, from one pass of sketches."""
    aggs = []
    for c in cols:
        aggs.append(F.percentile_approx(F.col(c), 0.5, accuracy).cast("double").alias(f"m_{c}"))
        aggs.append(fx.missing_count(train, c).alias(f"n_{c}"))
    one = train.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"m_{c}").alias("fill_value"),
                              F.col(f"n_{c}").alias("missing_rows")) for c in cols])
    return one.select(F.inline(rows))


def approx_passenger_medians(spark: SparkSession, base: str) -> DataFrame:
    return approx_medians(registry_train(spark, base))


def fitted_inputs(train: DataFrame) -> DataFrame:
    """One row of everything fitted on training rows: medians, modes, categories."""
    def of(c: str, value: str) -> Column:
        return F.first(F.when(F.col("column") == c, F.col(value)), ignorenulls=True)
    fills = fx.column_fills(train, MEDIAN_COLUMNS, MODE_COLUMNS)
    return fills.agg(*[of(c, "median").alias(f"fill_{c}") for c in MEDIAN_COLUMNS],
                     *[of(c, "mode").cast(train.schema[c].dataType).alias(f"fill_{c}") for c in MODE_COLUMNS],
                     *[of(c, "categories").alias(f"cats_{c}") for c in CATEGORY_COLUMNS])


def with_fitted(rows: DataFrame, fitted: DataFrame) -> DataFrame:
    # ``fitted`` is a single aggregated row: broadcasting it is bounded.
    return rows.crossJoin(F.broadcast(fitted))


def filled(c: str) -> Column:
    return F.coalesce(F.col(c), F.col(f"fill_{c}"))


def one_hot_rows(rows: DataFrame, fitted: DataFrame) -> DataFrame:
    """Sex and port indicators over the training categories; unseen values give zeros."""
    joined = with_fitted(rows, fitted)
    out = joined.select(
        "row_id",
        fx.one_hot(filled("sex"), F.col("cats_sex")).alias("sex_onehot"),
        fx.one_hot(filled("embarked"), F.col("cats_embarked")).alias("embarked_onehot"),
        F.col("cats_sex").alias("sex_categories"), F.col("cats_embarked").alias("embarked_categories"))
    return out


def one_hot_score_categories(spark: SparkSession, base: str) -> DataFrame:
    fitted = fitted_inputs(registry_train(spark, base))
    return one_hot_rows(coerce_score_requests(spark, base), fitted)


def feature_array() -> Column:
    """The ten model inputs as doubles, after filling nulls with the fitted values."""
    def ind(c: str, v: str) -> Column:
        return F.coalesce((filled(c) == F.lit(v)).cast("double"), F.lit(0.0))
    return F.array(
        filled("age").cast("double"), filled("fare").cast("double"),
        ind("sex", "female"), ind("sex", "male"),
        ind("embarked", "C"), ind("embarked", "Q"), ind("embarked", "S"),
        filled("pclass").cast("double"), filled("sibsp").cast("double"), filled("parch").cast("double"))


def feature_rows(rows: DataFrame, fitted: DataFrame, error: str | None = "error") -> DataFrame:
    joined = with_fitted(rows, fitted)
    feats = feature_array()
    if error:
        feats = F.when(F.col(error).isNull(), feats)
    return joined.withColumn("features", feats).drop(*[c for c in fitted.columns])


def passenger_feature_vectors(spark: SparkSession, base: str) -> DataFrame:
    fitted = fitted_inputs(registry_train(spark, base))
    return feature_rows(coerce_score_requests(spark, base), fitted).select("row_id", "features")


def holdout_split(train: DataFrame) -> DataFrame:
    return fx.stratified_split(train, LABEL, KEY, TEST_SIZE, SEED)


def stratified_holdout_split(spark: SparkSession, base: str) -> DataFrame:
    rows = registry_train(spark, base).select(KEY, LABEL)
    return holdout_split(rows).select(KEY, LABEL, "split")


def stratified_folds(spark: SparkSession, base: str) -> DataFrame:
    rows = registry_train(spark, base).select(KEY, LABEL)
    return fx.stratified_folds(rows, LABEL, KEY, FOLDS, SEED).select(KEY, LABEL, "fold")


_NUM = r"'^[+-]?[0-9]+$'"
_DEC = r"'^[+-]?[0-9]+(\.[0-9]+)?$'"


def _cell(c: str) -> str:
    return f"CASE WHEN trim({c}) IN ('', 'NaN', 'nan') THEN NULL ELSE trim({c}) END"


def _num_sql(c: str, kind: str) -> tuple[str, str]:
    pattern = _NUM if kind == "int" else _DEC
    sql_type = "INTEGER" if kind == "int" else "DOUBLE"
    v = _cell(c)
    value = f"CASE WHEN regexp_matches({v}, {pattern}) THEN TRY_CAST({v} AS {sql_type}) END"
    if c in INPUT_DEFAULTS:
        value = f"CASE WHEN ({v}) IS NULL THEN {INPUT_DEFAULTS[c]} ELSE {value} END"
    problem = f"CASE WHEN ({v}) IS NOT NULL AND NOT regexp_matches({v}, {pattern}) THEN 'malformed:{c}'"
    if c in REQUIRED_INPUTS:
        problem += f" WHEN ({v}) IS NULL THEN 'missing:{c}'"
    return f"CAST({value} AS {sql_type})", problem + " END"


def _coerce_sql() -> str:
    cols, problems = {}, {}
    for c in SCORE_INPUTS:
        if c in NUMBER_INPUTS:
            cols[c], problems[c] = _num_sql(c, NUMBER_INPUTS[c])
        else:
            cols[c] = _cell(c)
            if c in REQUIRED_INPUTS:
                problems[c] = f"CASE WHEN ({_cell(c)}) IS NULL THEN 'missing:{c}' END"
    errs = "list_filter([" + ", ".join(problems[c] for c in SCORE_INPUTS if c in problems) + "], lambda x: x IS NOT NULL)"
    return (f"SELECT row_id, upload_id, row_no, {', '.join(f'{v} AS {c}' for c, v in cols.items())}, name, ticket, "
            f"CASE WHEN len({errs}) > 0 THEN array_to_string({errs}, ',') END AS error FROM score_requests")


COERCE_SCORE_REQUESTS_SQL = (
    "SELECT row_id, upload_id, row_no, pclass, sex, age, sibsp, parch, fare, embarked, name, ticket, error FROM ("
    + _coerce_sql() + ")")

IMPUTE_PASSENGER_NUMBERS_SQL = f"""
WITH t AS ({REGISTRY_TRAINING_ROWS_SQL})
SELECT 'age' AS column, median(age)::DOUBLE AS fill_value, count(*) FILTER (WHERE age IS NULL) AS missing_rows FROM t
UNION ALL
SELECT 'fare', median(fare)::DOUBLE, count(*) FILTER (WHERE fare IS NULL) FROM t
"""

IMPUTE_PASSENGER_CATEGORIES_SQL = f"WITH t AS ({REGISTRY_TRAINING_ROWS_SQL}) " + " UNION ALL ".join(
    f"SELECT '{c}' AS column, (SELECT CAST({c} AS VARCHAR) FROM t WHERE {c} IS NOT NULL GROUP BY {c} "
    f"ORDER BY count(*) DESC, {c} ASC LIMIT 1) AS fill_value, "
    f"(SELECT count(*) FROM t WHERE {c} IS NULL) AS missing_rows"
    for c in MODE_COLUMNS)

_FITTED_SQL = f"""
t AS ({REGISTRY_TRAINING_ROWS_SQL}),
f AS (SELECT (SELECT median(age)::DOUBLE FROM t) AS fill_age, (SELECT median(fare)::DOUBLE FROM t) AS fill_fare,
  {', '.join(f"(SELECT {c} FROM t WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1) AS fill_{c}"
             for c in MODE_COLUMNS)}),
cats AS (SELECT (SELECT list_sort(list(DISTINCT coalesce(sex, f.fill_sex))) FROM t) AS cats_sex,
                (SELECT list_sort(list(DISTINCT coalesce(embarked, f.fill_embarked))) FROM t) AS cats_embarked FROM f),
r AS ({COERCE_SCORE_REQUESTS_SQL})
"""

ONE_HOT_SCORE_CATEGORIES_SQL = f"""
WITH {_FITTED_SQL}
SELECT row_id,
  list_transform(cats_sex, lambda x: CAST(coalesce(x = coalesce(r.sex, f.fill_sex), FALSE) AS INTEGER)) AS sex_onehot,
  list_transform(cats_embarked, lambda x: CAST(coalesce(x = coalesce(r.embarked, f.fill_embarked), FALSE) AS INTEGER))
    AS embarked_onehot,
  cats_sex AS sex_categories, cats_embarked AS embarked_categories
FROM r, f, cats
"""


def _ind(c: str, v: str) -> str:
    return f"CAST(coalesce(coalesce(r.{c}, f.fill_{c}) = '{v}', FALSE) AS DOUBLE)"


PASSENGER_FEATURE_VECTORS_SQL = f"""
WITH {_FITTED_SQL}
SELECT row_id, CASE WHEN error IS NULL THEN [
  coalesce(r.age, f.fill_age), coalesce(r.fare, f.fill_fare), {_ind('sex', 'female')}, {_ind('sex', 'male')},
  {_ind('embarked', 'C')}, {_ind('embarked', 'Q')}, {_ind('embarked', 'S')},
  CAST(coalesce(r.pclass, f.fill_pclass) AS DOUBLE), CAST(coalesce(r.sibsp, f.fill_sibsp) AS DOUBLE),
  CAST(coalesce(r.parch, f.fill_parch) AS DOUBLE)] END AS features
FROM r, f
"""
