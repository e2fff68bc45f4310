"""Classification and clustering helpers that handle empty and degenerate inputs."""

from collections.abc import Sequence
from functools import partial

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlake.operators.joins import skew_join
from firmlake.session import run_concurrently
from firmlake.workspace import materialize, new_scratch_path

# Feature hashing keeps the model size fixed regardless of the cardinality of dirty columns.
_HASHED_FEATURES = 1 << 13

# L2 regularization strength, expressed as a number of training rows.
_SHRINKAGE_ROWS = 5.0

# Training stops when the relative loss improvement falls below this tolerance; there is no iteration limit.
_TOLERANCE = 1e-4
_UNLIMITED = 2**31 - 1

# Smoothing pseudo-count: the number of occurrences a word needs to outweigh the class priors.
_WORD_SMOOTHING = 10.0


def log_bin(amount: Column | str, per_decade: int) -> Column:
    """Return the logarithmic bin index of a non-negative amount."""
    amount = F.col(amount) if isinstance(amount, str) else amount
    return F.floor(F.log10(amount + 1) * per_decade)


def class_probabilities(
    df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> DataFrame:
    """Add ``probabilities``, a map from each observed label to its probability, using logistic regression.

    Trains on rows with a non-null ``label_col``, which must have low cardinality. ``feature_cols`` are
    categorical string columns, with null treated as a category. ``df`` is read twice: the optimizer
    iterates only over the distinct feature combinations, each weighted by its row count.
    """
    combinations = materialize(
        df.dropna(subset=label_col).groupBy(*feature_cols, label_col).count()
    )
    class_counts = dict(combinations.groupBy(label_col).sum("count").collect())
    classes = F.lit(sorted(class_counts)).cast(
        f"array<{df.schema[label_col].dataType.simpleString()}>"
    )
    if len(class_counts) < 2:
        return df.withColumn(
            "probabilities",
            F.map_from_arrays(classes, F.array_repeat(F.lit(1.0), len(class_counts))),
        )

    inputs = {f"_{name}": F.coalesce(name, F.lit("unknown")) for name in feature_cols}
    hasher = FeatureHasher(
        numFeatures=_HASHED_FEATURES, inputCols=list(inputs), outputCol="_features"
    )
    encoded, training = (
        hasher.transform(frame.withColumns(inputs)) for frame in (df, combinations)
    )
    model = LogisticRegression(
        featuresCol="_features",
        labelCol="_class",
        weightCol="count",
        regParam=_SHRINKAGE_ROWS / sum(class_counts.values()),
        standardization=False,
        maxIter=_UNLIMITED,
        tol=_TOLERANCE,
    ).fit(
        training.withColumn("_class", F.array_position(classes, F.col(label_col)) - 1)
    )
    if len(class_counts) == 2:
        # A newly fitted binary model references the session, which isn't always serializable. A reloaded one doesn't.
        model_path = new_scratch_path(df.sparkSession)
        model.save(model_path)
        model = LogisticRegressionModel.load(model_path)
    probabilities = F.map_from_arrays(classes, vector_to_array("probability"))
    return model.transform(encoded).select(
        *df.columns, probabilities.alias("probabilities")
    )


def classify_texts(df: DataFrame, text_col: str, label_col: str) -> DataFrame:
    """Add ``predicted``, the most likely label for the space-separated words in ``text_col``, using naive Bayes.

    Trains on rows with a non-null ``label_col``, which must have low cardinality. The model is a table
    applied with a join, so the vocabulary can be any size. A word only counts as evidence for labels it
    co-occurs with significantly more often than by chance. ``df`` is read several times.
    """
    words = F.explode(F.array_distinct(F.split(text_col, " "))).alias("word")
    training = df.dropna(subset=label_col).withColumnRenamed(label_col, "predicted")
    priors = materialize(
        training.groupBy("predicted")
        .count()
        .select(
            "predicted",
            (F.col("count") / training.selectExpr("count(*)").scalar()).alias("prior"),
        )
    )
    word_label_counts = (
        training.select("predicted", words).groupBy("word", "predicted").count()
    )
    word_counts = word_label_counts.groupBy("word").agg(F.sum("count").alias("uses"))
    word_weights = materialize(
        skew_join(word_label_counts.join(word_counts, "word"), priors, "predicted")
        .where("count > uses * prior + 2 * sqrt(uses * prior * (1 - prior))")
        .selectExpr(
            "word",
            "predicted",
            "prior",
            f"ln(1 + count / prior / {_WORD_SMOOTHING}) AS evidence",
        )
    )
    predictions = materialize(
        skew_join(
            df.select(text_col).distinct().select(text_col, words), word_weights, "word"
        )
        .groupBy(text_col, "predicted", "prior")
        # Decimal sums are order-independent, which keeps predictions deterministic.
        .agg(F.expr("ln(prior) + sum(CAST(evidence AS DECIMAL(8, 6))) AS score"))
        .groupBy(text_col)
        .agg(F.expr("max(struct(score, predicted)).predicted AS predicted"))
    )
    majority_class = priors.selectExpr(
        "max(struct(prior, predicted)).predicted"
    ).scalar()
    return skew_join(df, predictions, text_col, "left").withColumn(
        "predicted", F.coalesce("predicted", majority_class)
    )


def k_means(df: DataFrame, point_col: str, k: int, restarts: int = 3) -> DataFrame:
    """Cluster the arrays in ``point_col``, adding the cluster ID (``segment``) and squared ``distance`` to its centroid.

    Keeps the random restart with the fewest empty clusters, breaking ties by lowest training cost.
    With ``k`` or fewer distinct points, each is its own cluster. ``df`` is read several times.
    """
    distinct_points = (
        df.select(point_col)
        .distinct()
        .limit(k + 1)
        .agg(F.sort_array(F.collect_list(point_col)))
        .first()[0]
    )
    if len(distinct_points) <= k:
        segment = (
            F.array_position(
                F.lit(distinct_points).cast("array<array<double>>"), F.col(point_col)
            )
            - 1
        )
        return df.withColumns({"segment": segment.cast("int"), "distance": F.lit(0.0)})
    vectors = df.withColumn("features", array_to_vector(F.col(point_col)))
    # Unlike the block solver, the row solver handles an initialization that finds fewer than k centroids.
    params = {
        "initSteps": 4,
        "maxIter": _UNLIMITED,
        "tol": 1e-9,
        "solver": "row",
        "predictionCol": "segment",
    }
    estimators = (KMeans(k=k, seed=seed, **params) for seed in range(restarts))
    models = run_concurrently(
        *(partial(estimator.fit, vectors) for estimator in estimators)
    )
    best_model = min(
        models,
        key=lambda model: (
            model.summary.clusterSizes.count(0),
            model.summary.trainingCost,
        ),
    )
    clustered = best_model.transform(vectors)
    centroids = clustered.groupBy("segment").agg(
        vector_to_array(Summarizer.mean(F.col("features"))).alias("mean")
    )
    distance_expr = f"aggregate(zip_with({point_col}, mean, (x, m) -> (x - m) * (x - m)), 0D, (total, square) -> total + square)"
    # Safe to broadcast: there are at most k centroids.
    return clustered.join(F.broadcast(centroids), "segment").selectExpr(
        *df.columns, "segment", f"{distance_expr} AS distance"
    )
