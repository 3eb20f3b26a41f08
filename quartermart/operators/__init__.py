"""General DataFrame-to-DataFrame operators.

They take column names as arguments, know nothing about rentals, and run no Spark
actions unless their docstring says so.
"""
