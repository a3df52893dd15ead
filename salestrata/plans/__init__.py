"""Named jobs that read a directory of input tables and return a result.

Each plan is a function that takes a Spark session, the input directory and keyword parameters.
Plans that write tables use a new warehouse under `spark.checkpoint.dir`, so they can run in any
order without affecting a production warehouse. If a plan can be expressed in SQL, the equivalent
query is in `sql/` under the plan's name.
"""
