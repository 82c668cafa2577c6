"""haulwise: analytics for a two-sided freight marketplace on Spark.

Carriers post contracts (freights), drivers visit and apply, and money moves
through advances, payments and reimbursements. The library turns the
operational tables into fact tables, risk scores, forecasts and feature
tables with lazy Spark DataFrame plans.

Layout:
    sources    declared table schemas, readers and writers (CSV, JDBC,
               warehouse, workbooks, upload folders, SQL folders, sinks)
    functions  Column expressions (text cleaning, time parsing, geometry,
               distribution tails)
    operators  reusable DataFrame -> DataFrame operators (windows,
               quantiles, statistics, reshaping, MLlib wrappers)
    plans      the analyses, one module per business question
    streaming  incremental versions of the ingest jobs
    llm        operators that prepare text corpora for language models
"""

__version__ = "0.1.0"
