"""Predict whether a user will like a movie from only age, gender, occupation and genres.

No rating history is needed, so this works for cold-start users and movies. The model is a logistic
regression on hashed user features, genres and their feature crosses.
"""

from datetime import UTC, datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmill.operators.frames import literal_rows
from reelmill.operators.genres import with_genres
from reelmill.operators.joins import lookup_join
from reelmill.schemas import LIKE_THRESHOLD, RATING
from reelmill.workspace import materialize

_USER_FEATURES = ("decade", "gender", "occupation")
_MAX_AGE_DECADE = 8


def build_rating_features(
    ratings: DataFrame, users: DataFrame, genres: DataFrame
) -> DataFrame:
    """Join ratings with cleaned user features and genres, and add the `liked` label."""
    user_features = users.select(
        "user_id",
        F.least(F.floor(F.col("age") / 10), F.lit(_MAX_AGE_DECADE)).alias("decade"),
        "gender",
        F.trim(F.lower("occupation")).alias("occupation"),
    )
    enriched = with_genres(
        lookup_join(ratings, user_features, "user_id"), genres, traffic=ratings
    )
    liked = (F.col("rating") >= LIKE_THRESHOLD).alias("liked")
    return enriched.select(*RATING, *_USER_FEATURES, "genres", liked)


def _feature_terms() -> Column:
    def cross_with_genres(name: str) -> Column:
        feature = F.concat(F.lit(f"{name}="), F.col(name).cast("string"))
        crosses = F.transform(
            "genres", lambda genre: F.concat(feature, F.lit("|"), genre)
        )
        return F.array_append(crosses, feature)

    return F.concat("genres", *map(cross_with_genres, _USER_FEATURES)).alias("terms")


def fit(examples: DataFrame, reg_param: float = 0.1) -> PipelineModel:
    """Train the model on the output of `build_rating_features`.

    Identical examples are aggregated into one weighted row, so iteration cost scales with the
    number of distinct profiles and genre lists, not ratings. One positive and one negative example
    without features keep the model well defined when the input is empty or has only one class.
    """
    counts = examples.groupBy(*_USER_FEATURES, "genres", "liked").count()
    weighted = counts.select(
        _feature_terms(), F.col("liked").cast("double").alias("label"), "count"
    )
    prior = literal_rows(
        examples.sparkSession,
        dict(weighted.dtypes),
        [{"terms": [], "label": label, "count": 1} for label in (0.0, 1.0)],
    )
    stages = [
        HashingTF(inputCol="terms", outputCol="features", numFeatures=1 << 15),
        LogisticRegression(weightCol="count", regParam=reg_param, maxIter=20, tol=1e-4),
    ]
    return Pipeline(stages=stages).fit(
        materialize(weighted.unionByName(prior), "examples")
    )


def save_and_reload(model: PipelineModel, base_path: str) -> PipelineModel:
    """Save the model to a new timestamped subdirectory and return the reloaded copy.

    Use that copy for prediction. A freshly trained model serializes its training summary, and with
    it the Spark session, into every task, which fails once the session has observed metrics.
    """
    path = f"{base_path}/{datetime.now(UTC):%Y%m%dT%H%M%S%f}"
    model.save(path)
    return PipelineModel.load(path)


def predict(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Add the `probability` that the user likes the movie."""
    scored = model.transform(examples.select("*", _feature_terms()))
    return scored.select(
        *examples.columns, vector_to_array("probability")[1].alias("probability")
    )


def quality(predictions: DataFrame) -> DataFrame:
    """Return one row of metrics: the `pairs` and `liked` counts, and the `area_under_roc`."""
    num_pairs, num_liked = predictions.agg(F.count("*"), F.count_if("liked")).first()
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="probability", labelCol="label"
    )
    # Round probabilities to limit the number of ROC curve points that the evaluator has to sort.
    scores_and_labels = predictions.select(
        F.round("probability", 4).alias("probability"),
        F.col("liked").cast("double").alias("label"),
    )
    auc = evaluator.evaluate(scores_and_labels) if 0 < num_liked < num_pairs else None
    return literal_rows(
        predictions.sparkSession,
        {"pairs": "bigint", "liked": "bigint", "area_under_roc": "double"},
        [{"pairs": num_pairs, "liked": num_liked, "area_under_roc": auc}],
    )
