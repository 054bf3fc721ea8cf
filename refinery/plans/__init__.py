"""Jobs over a deployment folder of input tables.

Each public function takes ``(spark, base_dir)``, reads the tables it needs
from ``base_dir`` and returns its result as a DataFrame. Jobs that store
layers write them below the session's shared folder and return what they
read back. ``*_SQL`` constants state the same results as plain SQL over the
input tables, for cross-checking with another engine.
"""
