"""orderlake: a Spark-native batch lakehouse for marketplace order data.

Raw order files land in append-only bronze tables, are cleaned into typed
silver tables, modelled as a star schema in gold (three dimensions, a date
dimension and an item-grain fact laid out by purchase month), reported on by
four analytical views, and guarded by data-quality checks.  Every step is a
DataFrame function; Spark plans, partitions and shuffles all the work.
"""

__version__ = "0.1.0"
