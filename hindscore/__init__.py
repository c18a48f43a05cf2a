"""Verify weather forecasts against station observations with Spark.

``functions`` contains column expressions, ``operators`` DataFrame transformations, ``sources``
readers and stores, ``plans`` batch jobs, ``streaming`` their streaming equivalents, and
``queries`` predefined analyses over a directory of tables.
"""

__version__ = "0.1.0"
