"""Built-in jobs, one module per input table. Each reads from a directory of Parquet tables and returns a DataFrame.

Jobs that also write reports, exports or models take an ``output_dir``; see ``foldwise.sources.outputs``.
"""
