"""Whole jobs over the tables of one folder.

Each public function takes ``(spark, tables_dir)``, reads the Parquet tables
it needs from that folder and returns the result DataFrame. Parameters have
documented defaults and can be passed by keyword.
"""
