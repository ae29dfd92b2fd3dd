"""Entry points for ``spark-submit`` and ``python -m visitmart``."""
