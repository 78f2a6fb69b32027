"""Review text models: low-score classification and complaint topic modelling."""

from collections.abc import Sequence
from datetime import date

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    count,
    explode,
    isnotnull,
    lit,
    max_by,
    pmod,
    posexplode,
    size,
    struct,
    to_date,
    transform,
    trim,
    xxhash64,
)

from sellerhouse.functions.measures import is_low_score
from sellerhouse.functions.text import words
from sellerhouse.ml.linear import WEIGHT_DIGITS, pad_with_both_labels
from sellerhouse.model.entities import count_lines_by_order_seller
from sellerhouse.operators.joins import spread_join
from sellerhouse.session import new_scratch_path
from sellerhouse.sources.parquet import write_measured

NUM_HASH_BUCKETS = 2**16
TERMS_PER_TOPIC = 8
LDA_MAX_ITER = 20

_TOPIC_MIX_SCHEMA = "seller_id string, topic int, top_terms string, complaint_count bigint, topic_share double"


def tokenize_reviews(raw_reviews: DataFrame) -> DataFrame:
    """Keep reviews with a non-blank message, adding its ``words`` and the ``is_low`` label."""
    return raw_reviews.where(trim("review_comment_message") != "").withColumns(
        {"words": words("review_comment_message"), "is_low": is_low_score()}
    )


def fit_low_review(reviews: DataFrame, cutoff: date, model_dir: str) -> None:
    """Fit and save a low-score text classifier on labelled reviews created before ``cutoff``."""
    labelled = reviews.where(
        isnotnull("is_low") & (to_date("review_creation_date") < cutoff)
    )
    training_data = pad_with_both_labels(
        labelled.select(col("is_low").cast("double").alias("label"), "words"),
        blank={"words": array()},
    )
    estimator = LogisticRegression(
        regParam=0.002, standardization=False, maxIter=30, tol=1e-4
    )
    estimator.fit(_hash_features(training_data)).write().overwrite().save(
        f"{model_dir}/classifier"
    )


def score_low_review(reviews: DataFrame, model_dir: str) -> DataFrame:
    """Return each review's ``low_probability``, predicted from text alone, and its actual label."""
    reader = LogisticRegressionModel.read().session(reviews.sparkSession)
    model = reader.load(f"{model_dir}/classifier")
    probability = F.round(vector_to_array(col("probability"))[1], WEIGHT_DIGITS)
    return model.transform(_hash_features(reviews)).select(
        "review_id", "order_id", "is_low", probability.alias("low_probability")
    )


def extract_complaint_topics(
    reviews: DataFrame, raw_items: DataFrame, topics: int = 6, seed: int = 1
) -> DataFrame:
    """Fit LDA on low-score reviews and return each seller's topic distribution.

    The result has one row per seller and topic, with the topic's top terms. A complaint counts
    once for each seller in its order, and a seller's shares sum to 1. Messages with no words have
    no topic and are not counted as complaints.

    Every word of every complaint is used. Words are hashed into ``NUM_HASH_BUCKETS`` buckets and
    weighted by inverse document frequency (IDF).
    """
    spark = reviews.sparkSession
    low_score_reviews = reviews.where(col("is_low") & (size("words") > 0))
    complaints, metrics = write_measured(
        low_score_reviews.select("review_id", "order_id", "words").distinct(),
        new_scratch_path(spark, "complaints"),
        "complaints",
        count=count("*"),
    )
    if not metrics["count"]:
        return spark.createDataFrame([], _TOPIC_MIX_SCHEMA)
    buckets, terms, doc_freqs = zip(*_collect_bucket_stats(complaints), strict=True)
    idf = np.log((metrics["count"] + 1) / np.minimum(doc_freqs, metrics["count"]))
    vectorizer = CountVectorizerModel.from_vocabulary(
        list(buckets), "buckets", "counts"
    )
    term_counts = vectorizer.transform(
        complaints.withColumn("buckets", transform("words", _hash_bucket))
    )
    idf_scaler = ElementwiseProduct(
        scalingVec=idf, inputCol="counts", outputCol="features"
    )
    tfidf = idf_scaler.transform(term_counts)
    estimator = LDA(
        k=topics,
        seed=seed,
        maxIter=LDA_MAX_ITER,
        subsamplingRate=1.0,
        learningOffset=1.0,
    )
    model = estimator.fit(tfidf)
    topic_labels = _label_topics(model.topicsMatrix().toArray(), terms)
    topic_distribution = vector_to_array(col("topicDistribution")).alias("mix")
    complaint_topics = model.transform(tfidf).select("order_id", topic_distribution)
    mean_distribution = array(*(avg(col("mix")[topic]) for topic in range(topics)))
    return (
        spread_join(
            complaint_topics, count_lines_by_order_seller(raw_items), "order_id"
        )
        .groupBy("seller_id")
        .agg(count("*").alias("complaint_count"), mean_distribution.alias("mix"))
        .select("*", posexplode("mix").alias("topic", "topic_share"))
        .withColumn("top_terms", lit(topic_labels)[col("topic")])
        .select("seller_id", "topic", "top_terms", "complaint_count", "topic_share")
    )


def _hash_features(reviews: DataFrame) -> DataFrame:
    hasher = HashingTF(
        inputCol="words",
        outputCol="features",
        numFeatures=NUM_HASH_BUCKETS,
        binary=True,
    )
    return hasher.transform(reviews)


def _hash_bucket(word: Column) -> Column:
    return pmod(xxhash64(word), NUM_HASH_BUCKETS).cast("string")


def _collect_bucket_stats(complaints: DataFrame) -> list[Row]:
    """Collect each bucket with its most frequent word and its words' summed document frequency.

    At most ``NUM_HASH_BUCKETS`` rows reach the driver.
    """
    tokens = complaints.select(explode(array_distinct("words")).alias("word"))
    buckets = tokens.groupBy("word").count().groupBy(_hash_bucket(col("word")))
    most_frequent_word = max_by("word", struct("count", "word"))
    return sorted(buckets.agg(most_frequent_word, F.sum("count")).collect())


def _label_topics(topics_matrix: np.ndarray, terms: Sequence[str]) -> list[str]:
    """Label each topic with the terms that are frequent in it and rare in other topics."""
    term_probs = topics_matrix / topics_matrix.sum(axis=0)
    scores = term_probs * (
        np.log(term_probs) - np.log(term_probs).mean(axis=1, keepdims=True)
    )
    top_indices = np.lexsort((-term_probs, -scores), axis=0)[:TERMS_PER_TOPIC]
    return [" ".join(terms[i] for i in term_indices) for term_indices in top_indices.T]
