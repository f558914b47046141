"""Clickstream, ad-click and log analytics on Spark DataFrames.

The package turns raw action logs, ad-click topics, promotion calendars and
operations logs into rankings, funnels, conversion rates and running totals.
Every job is a lazy DataFrame plan; nothing is collected to the driver.

Layout:
    sources    readers and parsers for the raw tables, text files, Kafka, JDBC
    functions  column expressions shared by the jobs (splitting, dates, shares)
    operators  reusable DataFrame operators (top-k, interval merge, ordered
               successors, keyed state merges)
    plans      the analyses themselves, as DataFrame -> DataFrame functions
    streaming  Structured Streaming jobs (ad blacklist, per-batch word count)
    jobs       one function per named query, taking (spark, table_dir)
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming", "jobs"]
