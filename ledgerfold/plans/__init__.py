"""Job orchestration: the reporting calendar, predefined queries, and the pipeline from source files to serving."""
