"""flowlearn: incremental ensemble classification of labelled traffic on Spark.

The library turns captured traffic statistics into labelled samples, fits
per-batch classifiers with ``pyspark.ml``, weighs and combines them by vote,
and evaluates them, all as DataFrame jobs.  Sub-packages:

* ``functions`` - column expressions: class dictionary, number grammar,
  member weights, vote arg-max.
* ``sources``   - readers for raw capture lines, the named-column CSV table and
  the project tables (samples, member registry, vote log).
* ``operators`` - DataFrame-to-DataFrame building blocks: features, sampling,
  scores, votes, metrics, ledger, learners.
* ``plans``     - end-to-end workflows: incremental ensemble, boosting,
  self-training committees, retrain-from-scratch baselines.
* ``streaming`` - record publishing and Structured Streaming consumers.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
