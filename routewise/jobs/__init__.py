"""Ready-made jobs over a folder of operational tables.

Each function takes a session and the folder holding the tables (one
Parquet table per name), reads what it needs with declared schemas and
returns the answer as a lazy DataFrame.  They are the entry points a
scheduler or notebook calls; the operators they compose live in
``routewise.operators``.
"""
