"""Jobs: each reads the raw tables under a base folder and returns one result.

Every job takes ``(spark, base_dir)`` plus keyword parameters with defaults, so
it can be scheduled as is; the result is a lazy DataFrame for the caller to
write or inspect.
"""
