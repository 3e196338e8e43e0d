"""Churn models. Training aggregates all rows on the executors; scoring is a column expression."""
