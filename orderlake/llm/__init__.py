"""Training-data preparation: quality scoring, deduplication, mixing, packing,
token files, web archives and similarity search over document tables.

Each module holds one operator as functions over DataFrames; ``queries`` applies
them to a folder of Parquet tables.  Nothing outside this subpackage imports it.
"""
