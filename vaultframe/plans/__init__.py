"""Whole jobs over a folder of bank tables.

Every job here takes ``(spark, data_dir)`` plus keyword parameters, reads the
tables it needs with their declared schemas, runs the operators and returns the
job's main result as a DataFrame. Jobs whose result is a new table or an audit
also write it, under a fresh run folder (see ``vaultframe.session``), and return
the written table read back.
"""
