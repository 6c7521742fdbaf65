"""demandscope: Spark-native analytics for demand-forecast evaluation and experiment review.

The library reads tables of predictions, actual sales, training runs, reviewer
replies, logs and file snapshots, and answers the questions a forecasting team
asks every day: how good is each run, where does it fail, should a candidate
replace its baseline, what did the reviewers decide, and what does the
experiment history look like.  All work is expressed with DataFrame operations
so it scales from a laptop to a cluster.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
