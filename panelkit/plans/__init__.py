"""The jobs of the pain registry and of the brewing study, composed from the general operators.

In each package, ``jobs`` holds the jobs that write a folder of tables, and ``queries`` gives every
result as a function of a session and a data folder. The other modules work on DataFrames.
"""
