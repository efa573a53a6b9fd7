"""claimflow: medical-billing data preparation and analysis on Apache Spark.

Every operator is a lazy ``DataFrame -> DataFrame`` function built from
Spark's own column expressions, so Catalyst can prune, push down and plan
the work.  Jobs in :mod:`claimflow.plans` compose the operators over a
folder of tables; :mod:`claimflow.streaming` runs the incremental forms.
"""

__version__ = "0.1.0"
