"""Quality classifier that also weighs where a document comes from.

A logistic regression judges each document by its text.  Its scores are summed
up by host and by path within the host.  Each site's rate of good documents is
shrunk toward its host's rate, and the host's toward the global one: the fewer
documents a site has, the more.  How strongly is itself estimated from the
spread between sites (empirical Bayes).  Both kinds of evidence then add up as
log-odds.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from satlake.llm.quality_rules import MEASURES, apply_quality_rules
from satlake.llm.text import stage

#: Labelled documents that the regression is fitted on at most; which ones is decided by a hash of the id.
MAX_TRAINING_ROWS = 100_000

FEATURES = {**MEASURES, "log_words": "log1p(n_words)", "repeated_ratio": "n_repeat_words / nullif(n_words, 0)"}


def text_features(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` and one number for each of :data:`FEATURES`; 0 where a text has no words."""
    counted = apply_quality_rules(docs.select(*keep, "text"))
    return counted.select(*keep, *(F.coalesce(F.expr(sql), F.lit(0.0)).cast("double").alias(name) for name, sql in FEATURES.items()))


def _assembled(features: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(features)


def fit_document_classifier(features: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> LogisticRegressionModel:
    """Fit good (1) against poor (0) documents; ``labels`` has ``id`` and ``quality``, rows without either are skipped."""
    train = features.join(labels.select("id", F.col("quality").cast("double").alias("quality")).dropna(), "id")
    train = train.orderBy(F.xxhash64("id")).limit(max_rows)
    return LogisticRegression(labelCol="quality", regParam=0.001, maxIter=50).fit(_assembled(train))


def document_score(model: LogisticRegressionModel) -> Column:
    """Probability that a document with the columns :data:`FEATURES` is good.

    It is written out instead of left to ``model.transform``: a fitted model
    holds on to its session, which Spark cannot send to executors once any
    query of the session was observed.
    """
    odds = sum((F.col(name) * float(weight) for name, weight in zip(FEATURES, model.coefficients)), F.lit(float(model.intercept)))
    return 1 / (1 + F.exp(-odds))


def _log_odds(p: Column) -> Column:
    p = F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), p))
    return F.log(p / (1 - p))


def _strength(sites: DataFrame, rate: Column, prior: Column) -> float:
    """Number of documents that the prior is worth, from how far the rates of sites lie from it."""
    noise = prior * (1 - prior) / F.col("n")
    row = sites.agg(F.avg(F.pow(rate - prior, 2) - noise), F.avg(prior * (1 - prior))).first()
    spread, variance = row[0] or 0.0, row[1] or 0.0
    return min(1e6, max(1.0, variance / max(spread, 1e-9) - 1))


def weigh_by_site(scored: DataFrame) -> DataFrame:
    """Add ``site_rate`` and ``score`` to documents with ``host``, ``path`` and the classifier's ``text_score``.

    A document's own score is left out of what its site says about it.
    """
    paths = stage(scored.groupBy("host", "path").agg(F.count(F.lit(1)).alias("n"), F.sum("text_score").alias("good")), "site-scores")
    mean = paths.agg((F.sum("good") + 0.5) / (F.sum("n") + 1)).first()[0] or 0.5
    hosts = paths.groupBy("host").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    among_hosts = _strength(hosts, F.col("good") / F.col("n"), F.lit(mean))
    hosts = hosts.select("host", F.col("n").alias("host_n"), F.col("good").alias("host_good"))
    both = paths.join(hosts, "host")
    host_rate = (F.col("host_good") + among_hosts * mean) / (F.col("host_n") + among_hosts)
    among_paths = _strength(both, F.col("good") / F.col("n"), host_rate)
    sites = stage(both, "sites")
    own = F.col("text_score")
    other_host = (F.col("host_good") - own + among_hosts * mean) / (F.col("host_n") - 1 + among_hosts)
    rate = (F.col("good") - own + among_paths * other_host) / (F.col("n") - 1 + among_paths)
    odds = _log_odds(own) + _log_odds(F.col("site_rate")) - _log_odds(F.lit(mean))
    return (scored.join(sites, ["host", "path"]).withColumn("site_rate", rate)
            .withColumn("score", 1 / (1 + F.exp(-odds))).select(*scored.columns, "site_rate", "score"))


def classify_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", host_col: str = "source",
                     path_col: str = "lang", text_col: str = "text", label_col: str = "quality",
                     least_score: float = 0.5) -> DataFrame:
    """Per row of ``docs``: its id, ``text_score``, ``site_rate``, ``score`` and ``kept``.

    ``labels`` has the id and 0 or 1 for some documents.  A null host or path is
    a site of its own.  Null and empty texts are scored as texts without words.
    Repeated rows are all scored.  Without labels of both kinds there is
    nothing to learn: the text scores are then the share of good labels, or
    one half.  Other columns are ignored.
    """
    named = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(host_col).cast("string"), F.lit("")).alias("host"),
                        F.coalesce(F.col(path_col).cast("string"), F.lit("")).alias("path"), F.col(text_col).alias("text"))
    features = stage(text_features(named, ["id", "host", "path"]), "quality-features")
    labels = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("quality")).dropna()
    share, kinds = labels.agg(F.avg("quality"), F.countDistinct("quality")).first()
    if kinds > 1:
        model = fit_document_classifier(features, labels)
        scored = features.select("id", "host", "path", document_score(model).alias("text_score"))
    else:
        scored = features.select("id", "host", "path", F.lit(0.5 if share is None else float(share)).alias("text_score"))
    return weigh_by_site(scored).select(
        F.col("id").alias(id_col), "text_score", "site_rate", "score", (F.col("score") >= least_score).alias("kept"))
