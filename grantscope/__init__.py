"""grantscope: Spark-native analytics for research-grant records.

The package turns landed API pages and event streams into validated, keyword-tagged
grant records, keeps their load history, and derives the signal, landscape and growth
marts together with the reports and data-quality checks built on them.

Layout:
    sources/    reading landed pages, tables, the taxonomy and the live API
    functions/  column expressions and the one vectorised Python helper
    operators/  DataFrame -> DataFrame building blocks (records, tagging, marts, ...)
    sinks/      raw-table and CSV writers
    streaming/  Structured Streaming jobs over the message stream
    plans/      runnable jobs of (spark, tables_root) that wire the above together
"""

__version__ = "0.1.0"
