"""Distributed building blocks: quantiles, profiling, cleaning, features,
joins, splits, model helpers and an exact linear SVM."""
