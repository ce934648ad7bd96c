"""barwatch: daily price-and-volume anomaly detection as Spark DataFrame jobs.

Raw vendor downloads are collapsed to one clean bar per symbol and day,
fifteen indicators are computed with window functions, five detectors vote on
every bar, and the vote is graded into severities, reports and alerts.
"""
