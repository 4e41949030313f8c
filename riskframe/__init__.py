"""Entity feature engineering and binary risk scoring on Apache Spark."""

__version__ = "0.1.0"
