"""Built-in jobs over the raw tables, with one package per business domain.

A job is a function that takes a Spark session and the raw table directory and returns a DataFrame.
Its keyword arguments set the reporting range or the output directory. Jobs with exact results have
a DuckDB reference query in a ``.sql`` file of the same name in the same package, and the tests
compare the job's output against it.
"""
