"""Spark ML jobs that train models on the readings.

Points are aggregated into features with the DataFrame API, so the training sets are much smaller than
the raw readings. Supervised models are evaluated on held-out data.
"""
