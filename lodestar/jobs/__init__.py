"""Named jobs over a data folder.

Each job takes a SparkSession and the folder holding the stored tables
(``<folder>/<table>.parquet``), runs one piece of the places or indicators
work over the whole tables and returns its result as a DataFrame.  Jobs that
store output write under a fresh folder inside the session's shared folder
(see ``lodestar.storage``).
"""
