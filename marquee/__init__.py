"""Pre-sale reporting for a cinema chain and its competitors, built on PySpark."""

__version__ = "0.1.0"
