"""trialframe: sequential target-trial emulation on longitudinal health records, on Spark.

The package is a set of ``DataFrame -> DataFrame`` operators (``trialframe.operators``),
readers and writers for the raw extract (``trialframe.sources``), column helpers
(``trialframe.functions``), whole analyses built from them (``trialframe.plans``) and
incremental versions of two of them (``trialframe.streaming``).
"""

__version__ = "0.1.0"
