"""Job entry points: `query(spark, data_dir)` reads the raw feeds in a directory and returns the result.

Jobs that materialise a table write it to a new store in the cluster's shared directory, then read it back and
return it. Reports return a lazy DataFrame; those that depend only on cleaned tables also accept a refreshed store as
`data_dir`, in which case cleaning is skipped. Studies accept such a `store` in addition to the directory of their own
feeds. The files in `sql/` define the same results in plain SQL.
"""
