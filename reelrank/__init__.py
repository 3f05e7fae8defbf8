"""reelrank: movie recommendation and clustering analytics on Spark DataFrames.

The package turns a raw movie-rating log into recommendations and model
diagnostics with distributed DataFrame jobs:

* ``sources``    -- typed readers for the rating log, raw ``::`` rating lines,
                    the movie catalogue and sparse movie feature vectors.
* ``functions``  -- column expressions shared by the jobs (line parsing,
                    partition-independent hashing, sparse vectors).
* ``operators``  -- DataFrame -> DataFrame building blocks: rating clean-up,
                    neighbour search and scoring, splits and folds, feature
                    scaling, k-means and hold-out evaluation.
* ``plans``      -- end-to-end jobs of the form ``job(spark, data_dir)`` that
                    read the tables and compose the operators.
* ``streaming``  -- Structured Streaming versions of the ingest and upsert
                    jobs with checkpointed, restartable progress.

Every function takes and returns DataFrames; nothing creates a session.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
