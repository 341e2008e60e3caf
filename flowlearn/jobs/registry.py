"""Every job by name, for the command line and the tests."""

from __future__ import annotations

from flowlearn.jobs import bot, learning, samples, streams, votes

JOBS = {
    # vote log: scores, weights, votes, evaluation
    "accuracy": votes.accuracy,
    "member_scores": votes.member_scores,
    "admit_members": votes.admit_members,
    "weibull_weights": votes.weibull_weights,
    "log_error_weights": votes.log_error_weights,
    "boosting_weights": votes.boosting_weights,
    "beta_variants": votes.beta_variants,
    "reweight_rows": votes.reweight_rows,
    "weighted_vote": votes.weighted_vote,
    "signed_vote": votes.signed_vote,
    "majority_vote": votes.majority_vote,
    "committee_weights": votes.committee_weights,
    "committee_vote": votes.committee_vote,
    "pseudo_label": votes.pseudo_label,
    "learning_curve": votes.learning_curve,
    "trial_mean": votes.trial_mean,
    "member_aging": votes.member_aging,
    "weighting_comparison": votes.weighting_comparison,
    "confusion_matrix": votes.confusion_matrix,
    "per_class_metrics": votes.per_class_metrics,
    "select_predictions": votes.select_predictions,
    "decode_labels": votes.decode_labels,
    "upsert_member_ledger": votes.upsert_member_ledger,
    "boosting_replay": learning.boosting_replay,
    # sample table
    "sanitize_features": samples.sanitize_features,
    "encode_labels": samples.encode_labels,
    "class_counts": samples.class_counts,
    "random_split": samples.random_split,
    "cumulative_batches": samples.cumulative_batches,
    "feature_drift": samples.feature_drift,
    "weighted_split": samples.weighted_split,
    "weighted_distinct_sample": samples.weighted_distinct_sample,
    "mix_training_set": samples.mix_training_set,
    # named-column traffic table
    "read_header_csv": bot.read_header_csv,
    "cast_features": bot.cast_features,
    "assemble_features": bot.assemble_features,
    "index_labels": bot.index_labels,
    "ingest_bot_flows": bot.ingest_bot_flows,
    "replicate_rows": bot.replicate_rows,
    # learners and ensembles
    "decision_tree": learning.decision_tree,
    "random_forest": learning.random_forest,
    "naive_bayes": learning.naive_bayes,
    "linear_svm": learning.linear_svm,
    "mlp": learning.mlp,
    "holdout_perceptron": learning.holdout_perceptron,
    "score_members": learning.score_members,
    "bot_flows_ensemble": learning.bot_flows_ensemble,
    "incremental_ensemble": learning.incremental_ensemble,
    "incremental_ensemble_log_weights": learning.incremental_ensemble_log_weights,
    "incremental_ensemble_nb": learning.incremental_ensemble_nb,
    "incremental_confusion": learning.incremental_confusion,
    "student_model": learning.student_model,
    "boosted_ensemble": learning.boosted_ensemble,
    "self_training_committees": learning.self_training_committees,
    "retrain_baselines": learning.retrain_baselines,
    # records and streams
    "publish_records": streams.publish_records,
    "stream_records": streams.stream_records,
    "stream_batch_counts": streams.stream_batch_counts,
    "stream_predict": streams.stream_predict,
    "stream_logistic_sgd": streams.stream_logistic_sgd,
    "stream_incremental_ensemble": streams.stream_incremental_ensemble,
    "stream_quarantine": streams.stream_quarantine,
}
