"""petmart: a Spark-native sales warehouse.

Flat pet-shop sales records go in; a typed staging layer, a star schema with
repeatable natural and surrogate keys, six report marts and the questions
answered from them come out. Every step is a DataFrame -> DataFrame operator
built from Spark built-ins, so Catalyst plans the whole chain.
"""

__version__ = "0.1.0"
