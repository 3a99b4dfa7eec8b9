"""Column expressions shared by the operators: text parsing, encodings and
distribution functions.  All are built-in Spark expressions, so they compile
into whole-stage generated code; only the tail probabilities of the tests run
as a vectorised pandas UDF, over one row per test.
"""
