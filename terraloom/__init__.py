"""terraloom: national address and boundary analytics as Spark DataFrame jobs.

The package turns a raw, normalised address release and its boundary layers
into flat address, street and locality tables, tags addresses with the areas
that contain them, checks each release, and runs census, elevation and
weather jobs on top.  Every job is a function over DataFrames; Spark plans,
partitions and shuffles the work.
"""

__version__ = "0.1.0"
