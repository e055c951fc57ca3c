"""Road corridor risk from incident history and a stream of weather readings, on Apache Spark."""

__version__ = "0.1.0"
