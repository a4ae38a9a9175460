"""Operators that prepare text for training language models: filtering, deduplication,
decontamination, tokenisation, scoring, chat formatting and sharding.

Every operator takes a DataFrame and the names of the columns it needs, ignores all other
columns and keeps no state outside Spark.
"""
