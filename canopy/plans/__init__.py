"""Ready-made jobs over a folder of landed tables.

Each job takes (spark, tables_dir) and returns a DataFrame; jobs that write
outputs put them in a fresh folder under the session's checkpoint root.
"""
