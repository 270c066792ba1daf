"""Column expressions shared by the operators.

Everything here builds on Spark's built-in functions, so it runs inside
whole-stage code generation; nothing is a Python UDF.
"""
