"""topupflow: Spark analytics for mobile top-up (recharge) payment logs.

Raw Kafka records or archived JSON-lines files are parsed into typed,
province-enriched events, and five serving reports are computed from them:
the business overview, failures by province over the last hour, the top
provinces with their success rates, the hourly recharge profile and the
last-minute recharge view per province. Every report is a DataFrame
transformation shared by batch jobs and Structured Streaming jobs.
"""

__version__ = "0.1.0"
