"""Runnable jobs: each academy job as ``job(spark, path, **params)``."""
