"""wardlake: hospital clinical and operations analytics on Spark.

The package lands raw clinical tables, cleans and merges them into warehouse
and lake tables, parses HL7 v2 and FHIR R4 messages into canonical events,
raises rule-based alerts on batch and streaming data with the same code,
builds model feature frames, trains and evaluates MLlib models, serves the
aggregates behind dashboards and reports, meters tenant usage and runs
privacy jobs.  Every job is a DataFrame plan; nothing is pulled through the
driver except small per-run reports.
"""

__version__ = "0.1.0"
