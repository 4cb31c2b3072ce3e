"""Predefined pipelines (plans) over a dataset, each a function of `(spark, data_dir)`.

Plans that write data use a new workspace under `spark.checkpoint.dir` and return the output read
back from it. Where a plan can be expressed in plain SQL, the equivalent query is stored next to it.
"""
