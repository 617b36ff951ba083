"""Jobs: named, end-to-end computations over the input tables under a base folder.

Each job takes ``(spark, base_dir)`` plus optional parameters, reads the input
tables it needs from ``base_dir`` and returns a DataFrame.  Jobs that store
tables write them under a fresh run folder in the session's shared folder and
return what they read back.
"""
