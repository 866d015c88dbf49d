"""Clean, profile and classify fetal heart-rate exams, or any labelled table, on Apache Spark."""

__version__ = "0.1.0"
