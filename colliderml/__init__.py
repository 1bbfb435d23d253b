"""colliderml: distributed binary classification of collider events on Spark.

The package turns landed detector data into model-ready features, trains and
tunes MLlib classifiers, evaluates them with exact distributed metrics, and
exports scores. Every operator takes and returns DataFrames (or MLlib models);
none creates, configures or stops a SparkSession.

Subpackages:
    functions   column expressions (validity rules, keyed hashing, cleaning)
    sources     table reads and writes, CSV landing and parsing, storage helpers
    operators   reusable DataFrame operators (dedup, profiling, splits, ranks, metrics, models)
    plans       end-to-end jobs and the named reports built from the operators
    streaming   Structured Streaming versions of ingestion, profiling and scoring
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
