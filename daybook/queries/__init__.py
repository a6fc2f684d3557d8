"""Predefined jobs and reports, each called with `(spark, data_dir)` on a directory of input tables.

The directory may also be the root of a store, which then supplies the stored bars, instrument
master, quarantine log and manifests. Dates, tickers and thresholds are keyword arguments. Queries
never modify their input: those that write use a new store in the scratch directory and return the
data read back from it.

The `*_SQL` constant next to a query is a simple reference implementation in DuckDB SQL, using the
default arguments. The tests compare each query's output against it.
"""
