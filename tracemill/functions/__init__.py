"""Reusable column expressions; all are Spark built-ins under the hood."""
