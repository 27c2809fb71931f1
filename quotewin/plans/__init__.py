"""Jobs: each reads the stored tables of a data folder and returns a DataFrame.

Every job takes ``(spark, tables_dir)``. Jobs that write (tables, text files,
streams) put their output in a fresh folder under the session's checkpoint
directory, the shared folder a cluster names in ``spark.checkpoint.dir``, and
return what they read back.
"""
