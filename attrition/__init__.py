"""Customer-retention analytics on Spark.

The package cleans and splits a labelled customer table, checks it against a
contract, detects drift, prepares features, rebalances classes, trains and
evaluates classifiers, explains tree models and scores customers in batches
or as a stream. Every job is a DataFrame plan; only fitted statistics and
model tables of bounded size reach the Spark driver.
"""

__all__ = ["contract", "session"]
