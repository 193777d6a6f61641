"""Export large relational tables and streams to files with Spark.

sources    readers for databases, file-based tables, changing tables and previous exports
plans      key range planning and reports on how well the ranges fit the data
functions  column expressions for text formatting, CSV records and hourly folders
operators  DataFrame transformations: binding, encoding, layout, file rolling and reconciliation
sinks      publishing of named files through numbered commits
jobs       end-to-end exports that can be stopped and rerun
streaming  continuously running exports and monitors
queries    predefined runs over a folder of Parquet tables
"""
