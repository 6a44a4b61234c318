"""Jobs of (spark, data_dir): read the input tables, chain operators, write sinks.

Every job reads whole tables from `data_dir` (one Parquet file or folder per
table) and returns its result as a lazy DataFrame. Jobs with side outputs
write them only when given an output folder.
"""
