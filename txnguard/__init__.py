"""Card-payment risk engine on Spark.

Prepares labelled transaction history, trains and tunes logistic-regression fraud
classifiers, scores tables, uploaded CSV files and JSON message streams with one
saved linear model, flags outliers with a distributed isolation forest, and returns
every evaluation result (ROC curve and AUC, confusion matrix, feature importance,
amount distributions, anomaly counts) as an ordinary DataFrame.
"""

from txnguard.schema import FEATURES, ID_COL, LABEL

__all__ = ["FEATURES", "ID_COL", "LABEL"]
