"""shoptrail: customer-behaviour and model-evaluation analytics as Spark DataFrame jobs.

The library turns a retail purchase log into point-in-time labels and look-back
features, trains cross-validated purchase models with MLlib, and provides segment,
basket, embedding, forecasting, event-sequence, ensembling and metric operators over
prediction tables.  Every operator takes DataFrames and returns a DataFrame; the
``plans`` package composes them into jobs that read a folder of Parquet tables.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
