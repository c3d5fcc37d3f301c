"""Jobs that prepare text, pages and embeddings as training data.

Every job takes DataFrames and returns DataFrames; `wrenchbay.llm.jobs` runs
them on a folder of Parquet tables.
"""
