"""A clickstream warehouse for web shops, built on PySpark.

The package loads shop events from a database or from files into five warehouse tables, maintains
those tables, and runs reports, streaming jobs and models on the same events.
"""

__version__ = "0.1.0"
