"""demandspark: retail demand forecasting as Spark DataFrame jobs.

Three workloads share this package:

* hourly zone features (orders per warehouse zone and hour, hour weights,
  availability matrix),
* the rule-based daily forecast (facts from orders and stock, weekday factors,
  availability uplift, elasticity, capping, planners' overrides),
* the learned forecast over a daily store-item panel (features, profiling,
  evaluation, MLlib models and backtests).

Every operator is a function from DataFrames to a DataFrame; key, time and
target columns are arguments.  Jobs that read tables take the folder holding
them as an argument.
"""

__version__ = "0.1.0"
