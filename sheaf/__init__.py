"""sheaf: the data work around supervised learning, as Spark jobs.

Profiling and cleaning tables, encoding features, reproducible splits and
samples, time-series bars and windows, grouped evaluation metrics, model
fitting and scoring, and the analysis of hyper-parameter searches. Every
operator is a DataFrame -> DataFrame function built from Spark SQL
expressions; Python runs inside tasks only where model arithmetic needs it.

Layout:
    sheaf.functions  column helpers (keyed uniforms, parsing, formatting, maths)
    sheaf.sources    table schemas, readers and writers
    sheaf.operators  generic operators (ranks, encoders, splits, stats, metrics,
                     time series, tuning, models)
    sheaf.plans      end-to-end jobs over the churn, digit, sweep, trial and
                     price tables
    sheaf.streaming  incremental daily bars from a stream of minute bars
"""

__version__ = "0.1.0"
