"""Jobs: one function per report, mart, pipeline or model run.

Each job takes the session and the folder holding the raw tables, plus its own
parameters with defaults, and returns a DataFrame.  Jobs that write tables take
their output location as a parameter and default to a fresh folder under the
cluster's shared folder (``spark.checkpoint.dir``).
"""
