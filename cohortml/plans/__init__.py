"""The study's jobs. Each takes ``(spark, tables_dir)``, reads the tables it
needs from that folder and returns its result as a DataFrame; jobs that
produce a table write it first (to ``output`` or a fresh folder under the
session's checkpoint root) and return the written table."""
