"""Runnable jobs. Each takes a session and the root folder of the stored tables
and returns its answer as a DataFrame; jobs that write put their tables below the
shared folder named by ``spark.checkpoint.dir``."""
