"""sensorwatch: anomaly detection over sensor and network telemetry on Apache Spark.

The package turns raw message topics, CSV exports and point-store write logs into
clean readings, scores them with attack classifiers, runs statistical detectors and
writes alerts and time-series points.  Every operator is a DataFrame -> DataFrame
function, so the same code serves batch jobs and Structured Streaming queries.

Subpackages:
    sources    reading tables, message topics and CSV exports
    functions  column-level helpers (lenient numbers, text, time formats)
    operators  the data work: parsing, scoring, detectors, profiles, points, logs, ML
    plans      end-to-end jobs, one function per job, each taking (spark, data_dir)
    streaming  streaming versions of the jobs, run from the earliest offset with checkpoints
"""

__version__ = "0.1.0"
