"""Ready-made jobs over the repository tables.

Each job takes a session and the folder holding the Parquet tables and
returns a DataFrame; composing the operators is all they do.
"""
