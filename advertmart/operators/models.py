"""MLlib models that impute advert attributes: pay, role and hiring area."""

from datetime import date
from functools import partial

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from advertmart.functions.salary import annual_salary
from advertmart.functions.text import string_array
from advertmart.operators.adverts import get_latest_adverts
from advertmart.operators.geocoding import geocode
from advertmart.scratch import materialize
from advertmart.session import run_concurrently

# Role to title substring. The first match determines the role.
TITLE_ROLES = {
    "data_engineering": "Data Engineer",
    "cloud": "Cloud",
    "analyst": "Analyst",
    "other": "",
}

# Fallback estimate, in GBP per year, when there is no training data.
DEFAULT_PAY = 35_000.0

_HASHED_FEATURES = 1 << 16

# Most hashed features never occur, so the default smoothing of 1 would outweigh the word counts of
# the minority classes.
_SMOOTHING = 0.05


def estimate_pay(postings: DataFrame, split_date: date) -> DataFrame:
    """Return each advert's ``stated_pay`` and an ``estimated_pay`` from title, location and board.

    Fits a ridge regression on log pay using adverts loaded before ``split_date``. The remaining
    adverts with a stated pay form the 'test' ``split``. Outliers, such as an hourly rate labelled
    'a year', are clipped to bounds derived from the interquartile range.
    """
    columns = ["load_date", "job_title", "location", "website_name", "salary_range"]
    adverts = get_latest_adverts(postings, columns)
    adverts = adverts.withColumn(
        "stated_pay", annual_salary(F.col("salary_range")).cast("double")
    )
    adverts = materialize(
        adverts.withColumn(
            "split", _assign_train_test_split("stated_pay", "unpriced", split_date)
        )
    )
    output_cols = ["job_url", "split", "stated_pay"]

    tokens = F.concat(
        *(
            _tokenize_with_prefix(name)
            for name in ("job_title", "location", "website_name")
        )
    )
    features_df = _with_features(adverts, tokens)
    with_pay = features_df.filter("split = 'train' AND stated_pay > 0")
    train_df = with_pay.withColumn("label", F.log("stated_pay"))
    quartiles = train_df.approxQuantile("label", [0.25, 0.75], 0.001)
    if not quartiles:
        return adverts.select(*output_cols, F.lit(DEFAULT_PAY).alias("estimated_pay"))
    q1, q3 = quartiles
    margin = max(2 * (q3 - q1), 0.5)

    def clip_outliers(log_pay_col: str) -> Column:
        return F.least(F.greatest(log_pay_col, F.lit(q1 - margin)), F.lit(q3 + margin))

    regression = LinearRegression(
        regParam=0.01, standardization=False, maxIter=20, solver="l-bfgs"
    )
    model = regression.fit(train_df.withColumn("label", clip_outliers("label")))
    estimate = F.exp(clip_outliers("prediction")).alias("estimated_pay")
    return model.transform(features_df).select(*output_cols, estimate)


def classify_roles(postings: DataFrame, split_date: date) -> DataFrame:
    """Return ``title_role`` and ``predicted_role`` for each advert that has a description.

    Predictions use only the description's words. The Naive Bayes model is trained in a single pass
    on adverts that have a title and were loaded before ``split_date``.
    """
    title = F.col("job_title")
    title_role = F.coalesce(
        *(F.when(title.contains(t), role) for role, t in TITLE_ROLES.items())
    )
    adverts = (
        get_latest_adverts(postings, ["load_date", "job_title", "job_description"])
        .filter("job_description IS NOT NULL")
        .withColumn("title_role", title_role)
        .withColumn(
            "split", _assign_train_test_split("title_role", "unlabelled", split_date)
        )
    )
    output_cols = ["job_url", "split", "title_role"]
    features_df = _with_features(adverts, _tokenize("job_description"))
    features_df = materialize(features_df.select(*output_cols, "features"))
    train_df = features_df.filter("split = 'train'")

    # MLlib indexes only the classes seen in training, so only roles with examples get a label.
    classes = sorted(
        row.title_role for row in train_df.select("title_role").distinct().collect()
    )
    if not classes:
        return features_df.select(*output_cols, F.lit("other").alias("predicted_role"))
    roles = string_array(classes)
    label = F.array_position(roles, F.col("title_role")) - 1
    model = NaiveBayes(smoothing=_SMOOTHING).fit(train_df.withColumn("label", label))
    predicted_role = roles[F.col("prediction").cast("int")].alias("predicted_role")
    return model.transform(features_df).select(*output_cols, predicted_role)


def cluster_locations(
    postings: DataFrame, gazetteer: DataFrame, num_clusters: int = 12, num_runs: int = 2
) -> DataFrame:
    """Cluster geocoded locations into areas using k-means weighted by their ``adverts`` count.

    K-means can converge to a poor local optimum, so this tries several seeds and keeps the model
    with the lowest training cost.
    """
    counts = postings.filter("job_url IS NOT NULL").groupBy("location")
    counts = counts.agg(F.count_distinct("job_url").alias("adverts"))
    geocoded = materialize(geocode(counts, gazetteer).dropna(subset="latitude"))
    features = array_to_vector(F.array("latitude", "longitude").cast("array<double>"))
    points = geocoded.groupBy("latitude", "longitude").agg(
        F.sum("adverts").alias("adverts")
    )
    points = points.withColumn("features", features)

    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=num_clusters, weightCol="adverts", maxIter=30, tol=0.01, seed=seed
        ).fit(points)

    if geocoded.isEmpty():
        centroids = []
        clustered = geocoded.withColumn("prediction", F.lit(0))
    else:
        runs = (partial(fit, seed) for seed in range(num_runs))
        best_model = min(
            run_concurrently(postings.sparkSession, *runs),
            key=lambda m: m.summary.trainingCost,
        )
        centroids = [centroid.tolist() for centroid in best_model.clusterCenters()]
        clustered = best_model.transform(geocoded.withColumn("features", features))
    centroid = F.get(F.lit(centroids).cast("array<array<double>>"), "prediction")
    return clustered.select(
        "location",
        "adverts",
        (F.col("prediction") + 1).alias("area_id"),
        centroid[0].alias("centre_latitude"),
        centroid[1].alias("centre_longitude"),
    )


def _assign_train_test_split(
    label_col: str, unlabelled_split: str, split_date: date
) -> Column:
    return (
        F.when(F.isnull(label_col), unlabelled_split)
        .when(F.col("load_date") < F.lit(split_date.isoformat()).cast("date"), "train")
        .otherwise("test")
    )


def _tokenize(column: str) -> Column:
    return F.regexp_extract_all(
        F.lower(F.ifnull(column, F.lit(""))), F.lit(r"\p{L}+"), 0
    )


def _tokenize_with_prefix(column: str) -> Column:
    return F.transform(
        _tokenize(column), lambda token: F.concat(F.lit(f"{column}:"), token)
    )


def _with_features(df: DataFrame, tokens: Column) -> DataFrame:
    hashing_tf = HashingTF(
        inputCol="tokens",
        outputCol="features",
        numFeatures=_HASHED_FEATURES,
        binary=True,
    )
    return hashing_tf.transform(df.withColumn("tokens", tokens))
