"""Jobs over the vote log: member scores and weights, ensemble votes and evaluation.

Inputs: ``member_votes`` (repeated votes count once), ``members`` (registry) and
``flow_samples`` (labels only; the feature arrays are never read here).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlearn.functions.classes import CLASS_NAMES
from flowlearn.operators import features, metrics, scoring, voting
from flowlearn.operators.ledger import upsert_by_key
from flowlearn.session import work_dir
from flowlearn.sources.tables import read_members, read_votes, sample_labels


def _inputs(spark: SparkSession, data_dir: str):
    return read_votes(spark, data_dir), sample_labels(spark, data_dir)


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Right and wrong vote counts and rates per member over every labelled row it scored."""
    votes, labels = _inputs(spark, data_dir)
    return scoring.accuracy(votes, labels)


def member_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct votes per member on its evaluation rows (labelled train rows it scored)."""
    votes, labels = _inputs(spark, data_dir)
    return scoring.member_scores(votes, labels)


def admit_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members whose correct count reaches chance level for six classes."""
    return scoring.admit_members(member_scores(spark, data_dir))


def weibull_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weibull weight of every incremental member from its evaluation accuracy and batch."""
    return scoring.weibull_weights(member_scores(spark, data_dir), read_members(spark, data_dir, "incremental"))


def log_error_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """log10 error-count weight of every incremental member."""
    return scoring.log_error_weights(member_scores(spark, data_dir), read_members(spark, data_dir, "incremental"))


def _boosting_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    votes, labels = _inputs(spark, data_dir)
    return scoring.boosting_member_errors(votes, labels, read_members(spark, data_dir, "boosting"))


def boosting_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted error, beta and vote weight of every boosting member at equal row weights."""
    return scoring.boosting_weights(_boosting_errors(spark, data_dir))


def beta_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alternative boosting betas beside the standard ratio."""
    return scoring.beta_variants(_boosting_errors(spark, data_dir))


def reweight_rows(spark: SparkSession, data_dir: str, normalize: bool = True) -> DataFrame:
    """Row weights after one boosting round by the position-0 member."""
    votes, labels = _inputs(spark, data_dir)
    return scoring.reweight_rows(votes, labels, read_members(spark, data_dir, "boosting"), normalize)


def weighted_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weibull-weighted vote of each incremental trial on every test row its members scored."""
    votes, labels = _inputs(spark, data_dir)
    members = read_members(spark, data_dir, "incremental")
    w = scoring.weibull_weights(scoring.member_scores(votes, labels), members)
    test_rows = labels.where(F.col("role") == "test").select("row_id")
    return voting.weighted_vote(votes, members, w, test_rows)


def signed_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosting vote: greatest vote-weight total among voted classes, even if negative."""
    votes, labels = _inputs(spark, data_dir)
    members = read_members(spark, data_dir, "boosting")
    bw = scoring.boosting_weights(scoring.boosting_member_errors(votes, labels, members))
    return voting.signed_vote(votes, bw, registry_rows=members.count())


def majority_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plurality vote of each committee on every row its members scored."""
    votes = read_votes(spark, data_dir)
    return voting.majority_vote(votes, read_members(spark, data_dir, "committee"))


def committee_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of each committee's plurality vote on labelled train rows."""
    votes, labels = _inputs(spark, data_dir)
    preds = voting.majority_vote(votes, read_members(spark, data_dir, "committee"))
    return voting.committee_weights(preds, labels)


def committee_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Committee plurality votes combined across committees, weighted by committee accuracy."""
    votes, labels = _inputs(spark, data_dir)
    members = read_members(spark, data_dir, "committee")
    preds = voting.majority_vote(votes, members)
    return voting.committee_vote(preds, voting.committee_weights(preds, labels), registry_rows=members.count())


def pseudo_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows relabelled by the teacher committee (committee 0)."""
    votes, labels = _inputs(spark, data_dir)
    preds = voting.majority_vote(votes, read_members(spark, data_dir, "committee"))
    return voting.pseudo_label(preds, labels)


def _incremental_row_votes(spark: SparkSession, data_dir: str, with_comparison: bool = False) -> DataFrame:
    votes, labels = _inputs(spark, data_dir)
    members = read_members(spark, data_dir, "incremental").select("member_id", "trial", "batch_id")
    scores = scoring.member_scores(votes, labels)
    weighted = (members
                .join(scoring.weibull_weights(scores, members).select("member_id", F.col("weight").alias("weibull")),
                      "member_id", "left"))
    weightings = {"weibull": F.col("weibull")}
    if with_comparison:
        weighted = weighted.join(
            scoring.log_error_weights(scores, members).select("member_id", F.col("weight").alias("log_error")),
            "member_id", "left")
        weightings["log_error"] = F.col("log_error")
        weightings["majority"] = F.lit(1.0)
    return metrics.ensemble_row_votes(votes, weighted, labels, weightings, registry_rows=members.count())


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (trial, test batch): newest member's accuracy beside the weighted ensemble's."""
    return metrics.learning_curve(_incremental_row_votes(spark, data_dir)).select(
        "trial", "batch_id", "n", "single_accuracy", "ensemble_accuracy", "ensemble_error")


def member_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of every incremental member on its own and each later test batch, by age in batches."""
    votes, labels = _inputs(spark, data_dir)
    members = read_members(spark, data_dir, "incremental")
    return metrics.member_aging(votes, members, labels, registry_rows=members.count())


def trial_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The learning curves averaged per batch over trials."""
    return metrics.trial_mean(learning_curve(spark, data_dir))


def weighting_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ensemble accuracy per (trial, batch) under Weibull, log-error and unit weights."""
    rv = _incremental_row_votes(spark, data_dir, with_comparison=True)
    return metrics.weighting_comparison(rv, ("weibull", "log_error", "majority")).select(
        "trial", "batch_id", "n", "weibull_accuracy", "log_error_accuracy", "majority_accuracy")


def _ensemble_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return (_incremental_row_votes(spark, data_dir)
            .select("trial", "batch_id", "row_id", "label", F.col("weibull_prediction").alias("prediction")))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense actual-by-predicted counts of the weighted ensemble per trial and test batch."""
    return metrics.confusion_matrix(_ensemble_predictions(spark, data_dir), ["trial", "batch_id"])


def per_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and F1 per class of the weighted ensemble over all test batches of a trial."""
    return metrics.per_class_metrics(_ensemble_predictions(spark, data_dir), ["trial"])


def select_predictions(spark: SparkSession, data_dir: str, member_id: int | None = None,
                       only_matches: bool = True, n: int | None = None) -> DataFrame:
    """One member's votes beside the true labels (by default the lowest member id in the registry)."""
    votes, labels = _inputs(spark, data_dir)
    if member_id is None:
        member_id = read_members(spark, data_dir).agg(F.min("member_id")).first()[0]
    return features.select_predictions(votes, labels, int(member_id), only_matches, n)


def decode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vote log with each predicted code mapped back to its class name."""
    votes = read_votes(spark, data_dir)
    return features.decode_labels(votes, names=CLASS_NAMES).select(
        "row_id", F.col("member_id").cast("int"), "prediction", "label_name")


def member_ledger_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger rows of the incremental members: scores, Weibull weight and model path."""
    votes, labels = _inputs(spark, data_dir)
    members = read_members(spark, data_dir, "incremental").select("member_id", "trial", "batch_id", "model_path")
    scores = scoring.member_scores(votes, labels).select("member_id", "n_correct", "n_eval")
    from flowlearn.functions.weights import weibull_weight
    acc = F.col("n_correct") / F.col("n_eval")
    return (members.join(scores, "member_id", "left")
            .select(F.col("member_id").cast("int"), F.col("trial").cast("int"), F.col("batch_id").cast("int"),
                    F.coalesce(F.col("n_correct"), F.lit(0)).cast("bigint").alias("n_correct"),
                    F.coalesce(F.col("n_eval"), F.lit(0)).cast("bigint").alias("n_eval"),
                    F.when(F.col("n_eval") > 0, weibull_weight(acc, F.col("batch_id"))).alias("weight"),
                    "model_path"))


def upsert_member_ledger(spark: SparkSession, data_dir: str, ledger_dir: str | None = None) -> DataFrame:
    """Merges incremental members' scores and weights into the ledger, keyed by member_id."""
    ledger_dir = ledger_dir or work_dir(spark, "member-ledger")
    rows = member_ledger_rows(spark, data_dir)
    return upsert_by_key(spark, rows, ledger_dir, "member_id")
