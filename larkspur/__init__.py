"""larkspur: bank, emergency-call, blog, candy, device and call-record analytics on Spark.

Every job is a plain function from DataFrames (or input paths) to a DataFrame,
declared with the DataFrame API so that Catalyst prunes columns, pushes
filters into the scans and plans partial aggregation before each shuffle.

Subpackages
-----------
functions   column expressions: strict date parsing, flags, keys, rounding
operators   grouped counts, sums, quantiles, ordering and top-k
sources     CSV, JSON and Avro readers and writers, the per-row callback sink
plans       the bank, emergency-call, blog, candy, device and call analyses
streaming   file-stream counts, windowed counts, keyed upserts and
            incremental CSV ingestion with schema evolution
"""

__version__ = "0.1.0"
