"""Training-data preparation: deduplication, filtering, mixing, search and sharding of text.

Every operator takes a DataFrame and the names of its columns and returns a
DataFrame. ``queries`` applies each of them to a folder of stored tables.
"""
